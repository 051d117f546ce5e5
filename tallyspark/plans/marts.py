"""Marts: sales against target, and distributor performance."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.measures import (achievement_pct, mean, parse_flag,
                                           target_variance)


def monthly_actuals(sales: DataFrame, date_col: str = "date_key") -> DataFrame:
    """Net sales per employee and calendar month; NULL employees skipped.

    Hash aggregation with a map-side partial step, so a salesperson holding
    a large share of lines costs one partial row per task, not a hot reducer.
    """
    d = F.col(date_col)
    return (sales.filter(F.col("employee_id").isNotNull())
                 .groupBy("employee_id", F.year(d).alias("year"), F.month(d).alias("month"))
                 .agg(F.sum("net_amount").alias("actual_sales")))


def latest_targets(targets: DataFrame) -> DataFrame:
    return (targets.filter(F.col("is_latest"))
                   .select("employee_id", "year", "month", "target_revenue"))


def mart_sales_vs_target(sales: DataFrame, targets: DataFrame,
                         date_col: str = "date_key") -> DataFrame:
    """Monthly actuals against the latest target version of the month.

    ``sales`` is the sales fact or the silver sales table (then
    ``date_col`` is order_date): the mart reads no dimension key, so feeding
    it silver spares three joins.  Aggregation happens before the join;
    months with a target but no sales have no row.
    """
    actual = monthly_actuals(sales, date_col)
    joined = actual.join(latest_targets(targets), ["employee_id", "year", "month"], "left")
    return joined.select(
        "employee_id", "year", "month",
        F.col("actual_sales").cast(T.DecimalType(30, 4)).alias("actual_sales"),
        "target_revenue",
        target_variance(F.col("actual_sales"), F.col("target_revenue")).alias("variance_abs"),
        achievement_pct(F.col("actual_sales"), F.col("target_revenue")).alias("achievement_pct"),
    )


def distributor_order_totals(orders: DataFrame) -> DataFrame:
    """Per distributor: orders, value sums and the pieces of two means."""
    return (orders.groupBy("distributor_id")
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       F.sum("gross_amount").alias("total_gross_amount"),
                       F.sum("delivered_amount").alias("total_delivered_amount"),
                       mean(F.col("fill_rate_pct")).alias("avg_fill_rate_pct"),
                       F.sum(parse_flag(F.col("ontime_delivery"))).alias("_ontime")))


def mart_distributor_performance(orders: DataFrame, distributors: DataFrame) -> DataFrame:
    """Per distributor with orders: count, gross, delivered, fill rate, on-time share.

    Orders are aggregated first (one partial row per distributor and task),
    then matched to the dimension; the dimension key is unique, so this
    equals joining first.  Orders of unknown distributors drop out.
    """
    totals = distributor_order_totals(orders)
    dim = distributors.select("distributor_id", "distributor_name", "tier", "channel")
    joined = totals.join(dim, "distributor_id", "inner")
    return joined.select(
        "distributor_id", "distributor_name", "tier", "channel",
        F.col("order_count").cast("long").alias("order_count"),
        F.col("total_gross_amount").cast(T.DecimalType(30, 4)).alias("total_gross_amount"),
        F.col("total_delivered_amount").cast(T.DecimalType(30, 4))
         .alias("total_delivered_amount"),
        "avg_fill_rate_pct",
        (F.col("_ontime").cast("double") / F.col("order_count").cast("double"))
        .alias("ontime_rate"),
    )
