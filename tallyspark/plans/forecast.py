"""Monthly demand forecasts, fitted inside Spark by aggregation."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.plans.models import Models

HORIZON = 3


def product_demand_forecast(models: Models, first_month: dt.date = dt.date(2025, 10, 1)) -> DataFrame:
    """Units each product should sell in ``first_month`` and the two months after it.

    A forecast lies between two others: the same month a year before, and the mean of the last
    twelve months.  How much each counts is fitted per product by least squares on its own past
    months, from the second year on; without such months the mean alone counts.  Nothing dated
    ``first_month`` or later takes part.
    """
    start = F.lit(first_month)
    lines = models.columns("stg_sales_transactions", "product_id", "order_date", "quantity")
    month = F.trunc("order_date", "month")
    sold = lines.groupBy("product_id", month.alias("month")).agg(F.sum("quantity").alias("sold"))
    past = sold.filter(F.col("month") < start)
    grid = past.groupBy("product_id").agg(F.min("month").alias("since")).withColumn(
        "month", F.explode(F.sequence("since", F.add_months(start, HORIZON - 1), F.expr("interval 1 month"))))
    units = F.coalesce(F.col("sold"), F.lit(0)).cast("double")
    number = F.months_between("month", F.lit(dt.date(2000, 1, 1))).cast("int")
    series = grid.join(sold, ["product_id", "month"], "left").withColumns(
        {"known": F.when(F.col("month") < start, units), "number": number})
    by_month = Window.partitionBy("product_id").orderBy("number")
    series = series.withColumns({
        "year_before": F.first("known").over(by_month.rangeBetween(-12, -12)),
        "level": F.avg("known").over(by_month.rangeBetween(-12, -1))})
    gain = F.col("year_before") - F.col("level")
    fitted = F.try_divide(F.sum(gain * (F.col("known") - F.col("level"))), F.sum(gain * gain))
    weights = series.filter("known IS NOT NULL AND year_before IS NOT NULL").groupBy("product_id").agg(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(fitted, F.lit(0.0)))).alias("weight"))
    weight = F.coalesce("weight", F.lit(0.0))
    level = F.coalesce("level", F.lit(0.0))
    forecast = level + weight * (F.coalesce("year_before", level) - level)
    return series.filter(F.col("month") >= start).join(weights, "product_id", "left").select(
        "product_id", F.year("month").alias("year"), F.month("month").alias("month"),
        F.greatest(forecast, F.lit(0.0)).alias("forecast_quantity"),
        F.coalesce("sold", F.lit(0)).cast(T.DecimalType(30, 4)).alias("actual_quantity"))
