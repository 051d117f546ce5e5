"""What sales earn, and what customers still owe."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.measures import achievement_pct
from tallyspark.functions.text import normalized_label
from tallyspark.plans.models import Models

TOTAL = T.DecimalType(30, 4)
# Statuses that settle a line, or undo it.
PAID, UNDONE = "paid", ("cancelled", "returned")


def product_margin_by_month(models: Models) -> DataFrame:
    """Net sales of each product and month less what its units cost, at the master's current price.

    Lines without an amount, a quantity or a cost price are counted apart.  A product has one
    cost price, so its units are added up before they are priced.
    """
    lines = models.columns("stg_sales_transactions", "order_id", "product_id", "order_date", "quantity", "net_amount")
    whole = F.col("quantity").isNotNull() & F.col("net_amount").isNotNull()
    monthly = lines.groupBy("product_id", F.year("order_date").alias("year"), F.month("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(whole).alias("whole_lines"),
        F.sum(F.when(whole, F.col("net_amount"))).alias("net"), F.sum(F.when(whole, F.col("quantity"))).alias("units"))
    priced = monthly.join(models.columns("dim_products", "product_id", "cost_price"), "product_id", "left")
    has_price = F.col("cost_price").isNotNull()
    # Operands short enough for an exact product with eight decimal places.
    cost = F.col("units").cast(T.DecimalType(19, 4)) * F.col("cost_price").cast(T.DecimalType(18, 4))
    sums = priced.select("product_id", "year", "month", F.when(has_price, F.col("net")).cast(TOTAL).alias("net_sales"),
                         cost.cast(TOTAL).alias("cost_of_sales"),
                         (F.col("lines") - F.when(has_price, F.col("whole_lines")).otherwise(0)).alias("uncosted_lines"))
    margin = (F.col("net_sales") - F.col("cost_of_sales")).cast(TOTAL)
    return sums.select("product_id", "year", "month", "net_sales", "cost_of_sales", margin.alias("margin"),
                       achievement_pct(margin, F.col("net_sales")).alias("margin_pct"), "uncosted_lines")


def receivables_ageing(models: Models, as_of: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """What each customer owes on ``as_of``, by age of the debt, and whether that exceeds their limit.

    A line is owed in full until it is paid, cancelled or returned.  The few distinct
    pairs of statuses are normalised, not those of every line.
    """
    lines = models.columns("stg_sales_transactions", "order_id", "product_id", "customer_id", "order_date", "net_amount",
                           "payment_status", "delivery_status").filter(F.col("order_date") <= F.lit(as_of))
    pairs = lines.select(F.col("payment_status").alias("_paid"), F.col("delivery_status").alias("_delivered")).distinct()
    settled = pairs.filter((F.coalesce(normalized_label("_paid"), F.lit("")) == PAID)
                           | F.coalesce(normalized_label("_delivered"), F.lit("")).isin(*UNDONE))
    owed = lines.join(settled, F.col("payment_status").eqNullSafe(F.col("_paid"))
                      & F.col("delivery_status").eqNullSafe(F.col("_delivered")), "left_anti")
    age = F.date_diff(F.lit(as_of), "order_date")

    def part(holds: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(holds, F.col("net_amount"))), F.lit(0)).cast(TOTAL).alias(name)

    debts = owed.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("open_lines"), part(F.lit(True), "open_amount"), part(age <= 30, "days_0_30"),
        part(age.between(31, 60), "days_31_60"), part(age.between(61, 90), "days_61_90"), part(age > 90, "days_over_90"))
    return debts.join(models.columns("dim_customers", "customer_id", "customer_name", "credit_limit"), "customer_id", "left").select(
        "customer_id", "customer_name", "credit_limit", *debts.columns[1:],
        (F.col("open_amount") > F.col("credit_limit")).alias("over_limit"))
