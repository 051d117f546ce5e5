"""Analytical queries over the star schema.

Every query aggregates with hash aggregation (a partial step on the map
side, so a hot customer, employee or channel never lands whole on one
reducer) and joins only on equality keys.  Where a query needs no
dimension column it reads silver sales directly instead of the fact, which
spares the three dimension joins.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.dates import day_name, day_of_week_sunday0, fiscal_year
from tallyspark.functions.measures import (achievement_pct, mean, parse_flag, ratio)
from tallyspark.functions.text import normalized_label
from tallyspark.operators.cleaning import is_filled
from tallyspark.plans.models import Models

DEC30 = T.DecimalType(30, 4)
DEC38 = T.DecimalType(38, 4)
AS_OF = dt.date(2025, 12, 31)


def _sales(m: Models, *columns: str) -> DataFrame:
    """``date_key`` and the given columns of every order line; nothing else is read."""
    return (m.columns("stg_sales_transactions", "order_date", *columns)
            .withColumnRenamed("order_date", "date_key"))


def _returns(m: Models, *columns: str) -> DataFrame:
    """``date_key`` and the given columns of every return."""
    return (m.columns("stg_return_transactions", "return_date", *columns)
            .withColumnRenamed("return_date", "date_key"))


def _ym(col: str = "date_key") -> list:
    return [F.year(col).alias("year"), F.month(col).alias("month")]


def sales_by_team_at_sale_time(m: Models) -> DataFrame:
    """Net sales per team and region of the employee version valid at each sale."""
    emp = m["dim_employees"].select("employee_sk", "team", "region")
    lines = (m["fact_sales"].filter(F.col("employee_sk").isNotNull())
             .select("employee_sk", "employee_id", "date_key", "net_amount"))
    joined = lines.join(emp, "employee_sk")
    return (joined.groupBy("team", "region", *_ym())
                  .agg(F.sum("net_amount").cast(DEC30).alias("net_sales"),
                       F.count(F.lit(1)).alias("line_count"),
                       F.count_distinct("employee_id").alias("employee_count")))


def monthly_sales_by_region_channel(m: Models) -> DataFrame:
    """Monthly sales by customer region and channel, dirty labels merged."""
    lines = (_sales(m, "region", "channel", "order_id", "net_amount", "gross_amount")
             .select(*_ym(), normalized_label(F.col("region")).alias("region"),
                     normalized_label(F.col("channel")).alias("channel"),
                     "order_id", "net_amount", "gross_amount"))
    return (lines.groupBy("year", "month", "region", "channel")
                 .agg(F.sum("net_amount").cast(DEC30).alias("net_sales"),
                      F.sum("gross_amount").cast(DEC30).alias("gross_sales"),
                      F.count(F.lit(1)).alias("line_count"),
                      F.count_distinct("order_id").alias("order_count")))


def fiscal_year_sales_summary(m: Models) -> DataFrame:
    """Totals, orders and active customers per September-start fiscal year."""
    lines = _sales(m, "order_id", "customer_id", "net_amount", "gross_amount").withColumn(
        "fiscal_year", fiscal_year(F.col("date_key")))
    return (lines.groupBy("fiscal_year")
                 .agg(F.sum("net_amount").cast(DEC30).alias("net_sales"),
                      F.sum("gross_amount").cast(DEC30).alias("gross_sales"),
                      F.count(F.lit(1)).alias("line_count"),
                      F.count_distinct("order_id").alias("order_count"),
                      F.count_distinct("customer_id").alias("customer_count"),
                      F.min("date_key").alias("first_date"),
                      F.max("date_key").alias("last_date")))


def _null_safe_outer(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Full outer join on ``keys`` where NULL equals NULL, keys coalesced."""
    l = left.select(*[F.col(k).alias("_l_" + k) for k in keys],
                    *[c for c in left.columns if c not in keys])
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        part = l["_l_" + k].eqNullSafe(r["_r_" + k])
        cond = part if cond is None else cond & part
    joined = l.join(r, cond, "full_outer")
    out = [F.coalesce(F.col("_l_" + k), F.col("_r_" + k)).alias(k) for k in keys]
    rest = [c for c in joined.columns if not c.startswith(("_l_", "_r_"))]
    return joined.select(*out, *rest)


def net_sales_after_returns(m: Models) -> DataFrame:
    """Monthly net sales per salesperson less returns booked to them that month."""
    keys = ["employee_id", "year", "month"]
    sales = (_sales(m, "employee_id", "net_amount").filter(F.col("employee_id").isNotNull())
             .groupBy("employee_id", *_ym()).agg(F.sum("net_amount").alias("sales")))
    returns = (_returns(m, "employee_id", "return_amount").filter(F.col("employee_id").isNotNull())
               .groupBy("employee_id", *_ym()).agg(F.sum("return_amount").alias("returns")))
    joined = _null_safe_outer(sales, returns, keys)
    return joined.select(
        *keys, F.col("sales").cast(DEC30).alias("sales"),
        F.col("returns").cast(DEC30).alias("returns"),
        (F.coalesce(F.col("sales"), F.lit(0)) - F.coalesce(F.col("returns"), F.lit(0)))
        .cast(T.DecimalType(31, 4)).alias("net_after_returns"))


def return_rate_by_product(m: Models) -> DataFrame:
    """Units sold, units returned and their ratio per product."""
    sold = (_sales(m, "product_id", "quantity").groupBy("product_id")
            .agg(F.sum("quantity").alias("sold_quantity")))
    returned = (_returns(m, "product_id", "return_quantity")
                .filter(F.col("product_id").isNotNull()).groupBy("product_id")
                .agg(F.sum("return_quantity").alias("returned_quantity")))
    joined = sold.join(returned, "product_id", "full_outer")
    return joined.select(
        "product_id", F.col("sold_quantity").cast(DEC30).alias("sold_quantity"),
        F.col("returned_quantity").cast(DEC30).alias("returned_quantity"),
        ratio(F.col("returned_quantity"), F.col("sold_quantity")).alias("return_rate"))


def top_customers_by_net_sales(m: Models, k: int = 20) -> DataFrame:
    """The ``k`` customers with the greatest net sales, with their names.

    The top-k runs on per-customer totals (``TakeOrderedAndProject`` keeps
    ``k`` rows per task); only those ``k`` rows meet the dimension.
    """
    totals = (_sales(m, "customer_id", "net_amount")
              .filter(F.col("customer_id").isNotNull()).groupBy("customer_id")
              .agg(F.sum("net_amount").alias("net_sales"),
                   F.count(F.lit(1)).alias("line_count"))
              .filter(F.col("net_sales").isNotNull()))
    top = totals.orderBy(F.col("net_sales").desc(), F.col("customer_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(
        Window.orderBy(F.col("net_sales").desc(), F.col("customer_id").asc())))
    names = m["dim_customers"].select("customer_id", "customer_name")
    return ranked.join(names, "customer_id", "left").select(
        F.col("rank").cast("int"), "customer_id", "customer_name",
        F.col("net_sales").cast(DEC30).alias("net_sales"), "line_count")


def _promotion_totals(m: Models) -> DataFrame:
    """Per promotion: sales lines inside its running dates, and their net sales.

    Lines are summed per product and day first, and from there per day over all products
    (``product_id`` NULL).  A promotion for 'ALL' products joins the totals of the day,
    others those of their products, so no single line meets a promotion.
    """
    daily = (_sales(m, "product_id", "net_amount").groupBy("product_id", "date_key")
             .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net"))
             .groupingSets([["product_id", "date_key"], ["date_key"]], "product_id", "date_key")
             .agg(F.sum("lines").alias("lines"), F.sum("net").alias("net")))
    listed = F.array_distinct(F.transform(F.split("applicable_products", ","), lambda x: F.trim(x)))
    items = (m["stg_promotion_program"].filter(F.col("applicable_products").isNotNull())
             .select("promotion_id", "start_date", "end_date", F.explode(
                 F.when(F.trim("applicable_products") == "ALL", F.array(F.lit(None).cast("string")))
                 .otherwise(listed)).alias("item")))
    sold = daily.join(items, daily["product_id"].eqNullSafe(items["item"])
                      & F.col("date_key").between(F.col("start_date"), F.col("end_date")))
    return sold.groupBy("promotion_id").agg(F.sum("lines").alias("line_count"),
                                            F.sum("net").alias("net_sales"))


def promotion_window_sales(m: Models) -> DataFrame:
    """Sales of each promotion's products while it runs (a line may count for
    several promotions; channel and region targets are not applied)."""
    promos = m["stg_promotion_program"].select(
        "promotion_id", "promotion_name", "start_date", "end_date")
    return promos.join(_promotion_totals(m), "promotion_id", "left").select(
        "promotion_id", "promotion_name", "start_date", "end_date",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.col("net_sales").cast(DEC30).alias("net_sales"))


def promotion_cost_efficiency(m: Models) -> DataFrame:
    """Spend of each promotion against its budget and against the net sales of
    its products while it ran."""
    promos = m["stg_promotion_program"].select(
        "promotion_id", "promotion_name", "promotion_type", "budget_vnd", "actual_cost_vnd")
    joined = promos.join(_promotion_totals(m), "promotion_id", "left")
    return joined.select(
        "promotion_id", "promotion_name", "promotion_type", "budget_vnd", "actual_cost_vnd",
        F.coalesce(F.col("line_count"), F.lit(0)).cast("long").alias("line_count"),
        F.col("net_sales").cast(DEC30).alias("net_sales"),
        ratio(F.col("actual_cost_vnd"), F.col("budget_vnd")).alias("budget_used"),
        ratio(F.col("actual_cost_vnd"), F.col("net_sales")).alias("cost_per_net_sales"))


def distributor_monthly_fill_rate(m: Models) -> DataFrame:
    """Monthly volume, fill rate and undelivered orders per distributor id."""
    orders = m.columns("stg_distributor_orders", "distributor_id", "order_date", "fill_rate_pct",
                       "gross_amount", "delivered_amount", "qty_delivered")
    return (orders.groupBy("distributor_id", *_ym("order_date"))
                  .agg(F.count(F.lit(1)).alias("order_count"),
                       mean(F.col("fill_rate_pct")).alias("avg_fill_rate_pct"),
                       F.sum("gross_amount").cast(DEC30).alias("total_gross_amount"),
                       F.sum("delivered_amount").cast(DEC30).alias("total_delivered_amount"),
                       F.count_if(F.col("qty_delivered").isNull()).cast("long")
                        .alias("undelivered_orders")))


def ontime_rate_by_region(m: Models) -> DataFrame:
    """Yearly on-time share of distributor orders per normalised region."""
    orders = m.columns("stg_distributor_orders", "region", "order_date", "ontime_delivery")
    as_stored = (orders.groupBy("region", F.year("order_date").alias("year"))
                 .agg(F.count(F.lit(1)).alias("orders"),
                      F.sum(parse_flag(F.col("ontime_delivery"))).alias("ontime")))
    agg = (as_stored.groupBy(normalized_label(F.col("region")).alias("region"), "year")
           .agg(F.sum("orders").alias("order_count"),
                F.sum("ontime").cast("long").alias("ontime_orders")))
    return agg.withColumn("ontime_rate", F.col("ontime_orders").cast("double")
                          / F.col("order_count").cast("double"))


def target_revision_history(m: Models) -> DataFrame:
    """For revised employee-months: original against latest target.

    The original is the last row in version order, i.e. the least of the
    struct (effective_from, version_date, _ingested_at, _source_file) with
    NULLs first; ``min_by`` finds it with partial aggregation, so a month
    with very many versions never gathers in one task.
    """
    keys = ["employee_id", "year", "month"]
    order = F.struct("effective_from", "version_date", "_ingested_at", "_source_file")
    agg = (m["stg_sales_targets_versioned"].groupBy(*keys)
           .agg(F.count(F.lit(1)).alias("version_count"),
                F.max_by("plan_version", "is_latest").alias("latest_plan_version"),
                F.max_by("target_revenue", "is_latest").alias("latest_target"),
                F.min_by("target_revenue", order).alias("original_target"))
           .filter(F.col("version_count") >= 2))
    return agg.withColumn("revision", (F.col("latest_target") - F.col("original_target"))
                          .cast(T.DecimalType(21, 4)))


def sales_vs_target_by_team(m: Models) -> DataFrame:
    """Monthly sales against latest targets, rolled up to the plan's team and region."""
    keys = ["employee_id", "year", "month"]
    mart = m["mart_sales_vs_target"].filter(F.col("target_revenue").isNotNull())
    plan = (m["fact_targets"].filter(F.col("is_latest"))
            .select(*keys, "team", "region"))
    joined = mart.join(plan, keys)
    agg = (joined.groupBy("team", "region", "year", "month")
                 .agg(F.count(F.lit(1)).alias("employees"),
                      F.sum("actual_sales").cast(DEC30).alias("actual_sales"),
                      F.sum("target_revenue").cast(DEC30).alias("target_revenue")))
    return agg.withColumn("achievement_pct",
                          achievement_pct(F.col("actual_sales"), F.col("target_revenue")))


def _active_assignments(territories: DataFrame, as_of: dt.date) -> DataFrame:
    d = F.lit(as_of)
    return territories.filter((F.col("effective_date") <= d)
                              & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= d)))


def customers_without_territory(m: Models, as_of: dt.date = AS_OF) -> DataFrame:
    """Customers no territory assignment covers on ``as_of`` (an anti join)."""
    covered = (_active_assignments(m["stg_territory_mapping"], as_of)
               .filter(F.col("customer_id").isNotNull()).select("customer_id"))
    return (m["dim_customers"].join(covered, "customer_id", "left_anti")
            .select("customer_id", "customer_name", "province", "region", "channel"))


def late_arriving_sales_lines(m: Models) -> DataFrame:
    """Per landed sales file: lines, lines over two days late, worst delay."""
    raw = m.raw("sales_transactions")
    order_date = F.when(F.col("order_date").rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                        F.col("order_date").try_cast("date"))
    lines = (raw.filter(is_filled(F.col("order_date")))
                .select("_source_file", "_ingested_at", order_date.alias("d"))
                .filter(F.col("d").isNotNull())
                .withColumn("lag_days", F.datediff(F.to_date("_ingested_at"), F.col("d"))))
    return (lines.groupBy("_source_file")
                 .agg(F.count(F.lit(1)).alias("lines"),
                      F.count_if(F.col("lag_days") > 2).cast("long").alias("late_lines"),
                      F.max("lag_days").cast("int").alias("max_lag_days"),
                      F.min("_ingested_at").alias("first_ingested_at")))


def employee_region_changes(m: Models) -> DataFrame:
    """Employees whose versions show more than one region."""
    emp = m["dim_employees"]
    agg = (emp.groupBy("employee_id")
              .agg(F.count(F.lit(1)).alias("version_count"),
                   F.count_distinct("region").alias("region_count"),
                   F.min_by("region", "employee_sk").alias("first_region"),
                   F.max_by("region", "is_current").alias("current_region")))
    return agg.filter(F.col("region_count") >= 2)


def employee_territory_coverage(m: Models, as_of: dt.date = AS_OF) -> DataFrame:
    """Territories, customers and active rows per salesperson on ``as_of``."""
    active = (_active_assignments(m["stg_territory_mapping"], as_of)
              .filter(F.col("employee_id").isNotNull()))
    return (active.groupBy("employee_id")
                  .agg(F.count_distinct("territory_id").alias("territories"),
                       F.count_distinct("customer_id").alias("customers"),
                       F.count(F.lit(1)).alias("active_rows")))


def distributor_tier_summary(m: Models) -> DataFrame:
    """Distributor performance rolled up to tier and channel."""
    perf = m["mart_distributor_performance"]
    agg = (perf.groupBy("tier", "channel")
               .agg(F.count(F.lit(1)).alias("distributors"),
                    F.sum("order_count").cast("long").alias("order_count"),
                    F.sum("total_gross_amount").cast(DEC38).alias("total_gross_amount"),
                    F.sum("total_delivered_amount").cast(DEC38)
                     .alias("total_delivered_amount"),
                    mean(F.col("ontime_rate")).alias("mean_ontime_rate")))
    return agg.select("tier", "channel", "distributors", "order_count", "total_gross_amount",
                      "total_delivered_amount",
                      ratio(F.col("total_delivered_amount"), F.col("total_gross_amount"))
                      .alias("delivered_share"),
                      "mean_ontime_rate")


def sales_by_weekday(m: Models) -> DataFrame:
    """Net sales by weekday within each fiscal year, for dates of any year."""
    day = F.col("date_key")
    lines = (_sales(m, "net_amount").filter(day.isNotNull())
             .select(day, "net_amount", fiscal_year(day).alias("fiscal_year"),
                     day_of_week_sunday0(day).alias("day_of_week"), day_name(day).alias("day_name")))
    return (lines.groupBy("fiscal_year", "day_of_week", "day_name")
                 .agg(F.sum("net_amount").cast(DEC30).alias("net_sales"),
                      F.count(F.lit(1)).alias("line_count"),
                      F.count_distinct("date_key").alias("active_days")))


def product_category_monthly_sales(m: Models) -> DataFrame:
    """Monthly sales by the product master's category."""
    products = m["dim_products"].select("product_sk", "category")
    lines = (m["fact_sales"].select("product_sk", "date_key", "net_amount", "gross_amount",
                                    "quantity")
             .join(products, "product_sk", "left"))
    return (lines.groupBy("category", *_ym())
                 .agg(F.sum("net_amount").cast(DEC30).alias("net_sales"),
                      F.sum("gross_amount").cast(DEC30).alias("gross_sales"),
                      F.sum("quantity").cast(DEC30).alias("quantity"),
                      F.count(F.lit(1)).alias("line_count")))


def delivery_delay_by_distributor(m: Models) -> DataFrame:
    """Delivery delay against the promised date, per distributor."""
    orders = (m.columns("stg_distributor_orders", "distributor_id", "expected_delivery_date",
                        "actual_delivery_date")
              .filter(F.col("expected_delivery_date").isNotNull()
                      & F.col("actual_delivery_date").isNotNull())
              .withColumn("delay", F.datediff("actual_delivery_date", "expected_delivery_date")))
    return (orders.groupBy("distributor_id")
                  .agg(F.count(F.lit(1)).alias("delivered_orders"),
                       F.count_if(F.col("delay") < 0).cast("long").alias("early_orders"),
                       F.count_if(F.col("delay") == 0).cast("long").alias("on_date_orders"),
                       F.count_if(F.col("delay") > 0).cast("long").alias("late_orders"),
                       mean(F.col("delay")).alias("mean_delay_days"),
                       F.max("delay").cast("int").alias("max_delay_days")))


def returns_by_reason_month(m: Models) -> DataFrame:
    """Monthly count, quantity and value of returns by reason and status."""
    as_stored = (_returns(m, "return_reason", "status", "return_quantity", "return_amount")
                 .groupBy("return_reason", "status", *_ym())
                 .agg(F.count(F.lit(1)).alias("returns"),
                      F.sum("return_quantity").alias("return_quantity"),
                      F.sum("return_amount").alias("return_amount")))
    return (as_stored.groupBy(normalized_label(F.col("return_reason")).alias("return_reason"),
                              "status", "year", "month")
            .agg(F.sum("returns").alias("returns"),
                 F.sum("return_quantity").cast(DEC30).alias("return_quantity"),
                 F.sum("return_amount").cast(DEC30).alias("return_amount")))


def approx_distinct_customers_by_month(m: Models, rsd: float = 0.01) -> DataFrame:
    """Exact lines and a HyperLogLog++ estimate of distinct customers per month.

    The sketch merges partial states, so no task holds a month's customers.
    """
    return (_sales(m, "customer_id").groupBy(*_ym())
            .agg(F.count(F.lit(1)).alias("line_count"),
                 F.approx_count_distinct("customer_id", rsd).cast("long").alias("approx_customers")))


def approx_net_amount_quantiles(m: Models, accuracy: int = 10000) -> DataFrame:
    """Estimated median, 90th and 99th percentile line net amount per channel."""
    lines = (_sales(m, "channel", "net_amount").filter(F.col("net_amount").isNotNull())
             .select(normalized_label(F.col("channel")).alias("channel"),
                     F.col("net_amount").cast("double").alias("net")))
    agg = (lines.groupBy("channel")
                .agg(F.count(F.lit(1)).alias("line_count"),
                     F.percentile_approx("net", [0.5, 0.9, 0.99], accuracy).alias("q")))
    return agg.select("channel", "line_count", F.col("q")[0].alias("p50"),
                      F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))


def distributor_sell_in_vs_sell_out(m: Models) -> DataFrame:
    """Monthly goods delivered to distributors (sell-in) against sales to
    customers (sell-out), per normalised region and product category.

    Each side is aggregated first (a partial step per task), so the full
    outer join meets one row per month, region and category on each side.
    """
    keys = ["year", "month", "region", "product_category"]

    def monthly(rows: DataFrame, date: str, amount: str, count: str, total: str) -> DataFrame:
        """Sums per label as stored, then per normalised label."""
        as_stored = (rows.groupBy(*_ym(date), "region", "product_category")
                     .agg(F.count(F.lit(1)).alias("rows"), F.sum(amount).alias("amount")))
        labels = [normalized_label(F.col(c)).alias(c) for c in keys[2:]]
        return as_stored.groupBy("year", "month", *labels).agg(F.sum("rows").alias(count),
                                                               F.sum("amount").alias(total))

    orders = m.columns("stg_distributor_orders", "order_date", "region", "product_category",
                       "delivered_amount")
    sell_in = monthly(orders, "order_date", "delivered_amount", "sell_in_orders", "sell_in_delivered")
    sell_out = monthly(_sales(m, "region", "product_category", "net_amount"), "date_key",
                       "net_amount", "sell_out_lines", "sell_out_net")
    joined = _null_safe_outer(sell_in, sell_out, keys)
    return joined.select(
        *keys,
        F.coalesce(F.col("sell_in_orders"), F.lit(0)).cast("long").alias("sell_in_orders"),
        F.col("sell_in_delivered").cast(DEC30).alias("sell_in_delivered"),
        F.coalesce(F.col("sell_out_lines"), F.lit(0)).cast("long").alias("sell_out_lines"),
        F.col("sell_out_net").cast(DEC30).alias("sell_out_net"),
        ratio(F.col("sell_out_net"), F.col("sell_in_delivered")).alias("sell_through"))
