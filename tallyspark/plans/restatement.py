"""Reported sales as they stood at each month-end, before later loads corrected them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.operators.latest import keep_latest, load_order
from tallyspark.plans import silver
from tallyspark.plans.models import Models
from tallyspark.sources import specs


def sales_restatement_by_month_end(models: Models) -> DataFrame:
    """Lines and net sales of each month at every month-end from its own on.

    An order line counts with the newest load that had arrived by then.  Each line keeps one
    version a load month; a version adds its amount in that month and takes back the one it
    replaces, maybe from another sales month.  Running totals of these differences are the
    state at each month-end, so no state is built anew.
    """
    raw = models.raw(specs.SALES.table)
    key = list(specs.SALES.dedup_key)
    month = F.trunc("order_date", "month")
    lines = silver.typed(raw, specs.SALES).select(
        *key, "order_date", "net_amount", "_ingested_at", "_source_file", "_batch_id",
        F.trunc(F.col("_ingested_at").cast("date"), "month").alias("closing_month"))
    versions = keep_latest(lines, [*key, "closing_month"], load_order() + [
        F.col("order_date").desc(), F.col("net_amount").desc_nulls_last()])
    entry = F.struct(month.alias("sales_month"), F.lit(1).alias("lines"),
                     F.coalesce("net_amount", F.lit(0).cast("decimal(20,4)")).alias("net"))
    versions = versions.select(*key, "closing_month", entry.alias("now"))
    versions = versions.withColumn("was", F.lag("now").over(Window.partitionBy(*key).orderBy("closing_month")))
    taken_back = F.when(F.col("was").isNotNull(), F.struct(
        F.col("was.sales_month").alias("sales_month"), (-F.col("was.lines")).alias("lines"),
        (-F.col("was.net")).alias("net")))
    steps = (versions.select("closing_month", F.explode(F.array("now", taken_back)).alias("step"))
             .filter("step IS NOT NULL").groupBy("step.sales_month", "closing_month")
             .agg(F.sum("step.lines").alias("lines"), F.sum("step.net").alias("net")))

    # From here on there is one row per pair of months.
    last = F.trunc(F.lit(raw.agg(F.max("_ingested_at").cast("date")).first()[0]).cast("date"), "month")
    closings = steps.groupBy("sales_month").agg(F.explode(F.sequence(
        F.min("closing_month"), last, F.expr("interval 1 month"))).alias("closing_month"))
    by_closing = Window.partitionBy("sales_month").orderBy("closing_month")
    states = (closings.join(steps, ["sales_month", "closing_month"], "left")
              .select("sales_month", "closing_month",
                      F.coalesce(F.sum("lines").over(by_closing), F.lit(0)).alias("line_count"),
                      F.sum("net").over(by_closing).cast("decimal(30,4)").alias("net_sales"))
              .filter("line_count > 0 AND closing_month >= sales_month"))
    follows = F.lag("closing_month").over(by_closing) == F.add_months("closing_month", -1)
    return states.withColumn("change", F.when(
        follows, F.col("net_sales") - F.lag("net_sales").over(by_closing)).cast("decimal(31,4)"))
