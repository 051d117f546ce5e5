"""What customers buy, from whom, and whether they come back or return it."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.functions.measures import achievement_pct
from tallyspark.operators.cleaning import is_filled
from tallyspark.plans.models import Models
from tallyspark.session import shared_dir

TOTAL = T.DecimalType(30, 4)


def _total(column: str) -> F.Column:
    return F.coalesce(F.sum(column), F.lit(0)).cast(TOTAL)


def products_bought_together(models: Models) -> DataFrame:
    """Pairs of products that share an order, with support, confidence and lift.

    Orders become sets of products, and equal sets are counted before they are split into
    pairs.  The lines are never joined with themselves.
    """
    shared_dir(models.spark)
    lines = models.columns("stg_sales_transactions", "order_id", "product_id")
    baskets = (lines.groupBy("order_id").agg(F.array_sort(F.collect_set("product_id")).alias("products"))
               .groupBy("products").agg(F.count(F.lit(1)).alias("orders"))).checkpoint()
    later = F.transform("products", lambda a, i: F.transform(
        F.slice("products", i + 2, F.size("products")), lambda b: F.struct(a.alias("product_a"), b.alias("product_b"))))
    pairs = (baskets.filter(F.size("products") > 1).select("orders", F.inline(F.flatten(later)))
             .groupBy("product_a", "product_b").agg(F.sum("orders").alias("order_count")))
    single = baskets.select("orders", F.explode("products").alias("product")).groupBy("product").agg(
        F.sum("orders").cast("double").alias("n"))
    both, total = F.col("order_count").cast("double"), baskets.agg(F.sum("orders").cast("double")).scalar()
    return (pairs.join(single.toDF("product_a", "n_a"), "product_a").join(single.toDF("product_b", "n_b"), "product_b")
            .select("product_a", "product_b", "order_count", (both / total).alias("support"),
                    (both / F.col("n_a")).alias("confidence_a_to_b"), (both / F.col("n_b")).alias("confidence_b_to_a"),
                    (both * total / (F.col("n_a") * F.col("n_b"))).alias("lift")))


def customer_cohort_retention(models: Models) -> DataFrame:
    """Customers of each first-purchase month: how many still buy in every later month, and how much."""
    lines = models.columns("stg_sales_transactions", "customer_id", "order_date", "net_amount")
    month = F.trunc("order_date", "month").alias("month")
    monthly = lines.filter(is_filled(F.col("customer_id"))).groupBy("customer_id", month).agg(_total("net_amount").alias("net"))
    active = (monthly.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active"), F.sum("net").alias("net")))
    shared_dir(models.spark)
    active = active.checkpoint()
    sizes = active.filter("month = cohort_month").select("cohort_month", F.col("active").alias("cohort_size"))
    last = active.agg(F.max("month")).scalar()
    grid = sizes.withColumn("month", F.explode(F.sequence("cohort_month", last, F.expr("interval 1 month"))))
    customers = F.coalesce("active", F.lit(0)).cast("long")
    return grid.join(active, ["cohort_month", "month"], "left").select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"), "cohort_size",
        customers.alias("active_customers"), (customers / F.col("cohort_size")).alias("retention"),
        F.coalesce("net", F.lit(0)).cast(TOTAL).alias("net_sales"))


def sales_outside_territory(models: Models) -> DataFrame:
    """Sales per salesperson and year to customers assigned to them, to a colleague or to nobody.

    Lines of one customer, salesperson and day are added up before they meet the customer's
    assignments, and each such sum is decided once, however many assignments cover it.
    """
    lines = models.columns("stg_sales_transactions", "order_id", "product_id", "customer_id", "employee_id",
                           "order_date", "net_amount").filter(is_filled(F.col("employee_id")))
    keys = ["employee_id", "customer_id", "order_date"]
    daily = lines.groupBy(*keys).agg(F.count(F.lit(1)).alias("lines"), _total("net_amount").alias("net"))
    assigned = models["stg_territory_mapping"].filter(is_filled(F.col("customer_id"))).select(
        F.col("customer_id").alias("_customer"), F.col("employee_id").alias("_employee"), "effective_date", "expiry_date").distinct()
    covers = ((F.col("customer_id") == F.col("_customer")) & (F.col("effective_date") <= F.col("order_date"))
              & (F.col("expiry_date").isNull() | (F.col("expiry_date") >= F.col("order_date"))))
    own = F.max(F.coalesce(F.col("_employee") == F.col("employee_id"), F.lit(False)))
    decided = (daily.join(assigned, covers, "left").groupBy(*keys, "lines", "net")
               .agg(F.when(own, "own").when(F.count("_customer") > 0, "other").otherwise("unassigned").alias("kind")))

    def of_kind(column: str, kind: str) -> F.Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col(column))), F.lit(0))

    kinds = ("own", "other", "unassigned")
    return decided.groupBy("employee_id", F.year("order_date").alias("year")).agg(
        *[of_kind("lines", kind).cast("long").alias(f"{kind}_lines") for kind in kinds],
        *[of_kind("net", kind).cast(TOTAL).alias(f"{kind}_net") for kind in kinds])


def return_claim_check(models: Models) -> DataFrame:
    """Does each return name a sale that happened, before it, of at least that quantity?"""
    returns = models.columns("stg_return_transactions", "return_id", "original_order_id", "product_id",
                             "return_date", "return_quantity")
    named = F.when(is_filled(F.col("original_order_id")), F.col("original_order_id")).alias("order_id")
    claims = returns.select(named, "product_id", "return_quantity").groupBy("order_id", "product_id").agg(
        F.sum("return_quantity").cast(TOTAL).alias("claimed_quantity"))
    sales = models.columns("stg_sales_transactions", "order_id", "product_id", "order_date", "quantity")
    sold = claims.join(sales, ["order_id", "product_id"]).select(
        F.col("order_id").alias("_order"), F.col("product_id").alias("_product"), F.col("order_date").alias("sale_date"),
        F.col("quantity").alias("sold_quantity"), "claimed_quantity")
    orders = sales.select("order_id").join(claims.select("order_id").distinct(), "order_id", "left_semi").distinct()
    finding = (F.when(F.col("order_id").isNull(), "no order").when(F.col("_order").isNull(), "not in order")
               .when(F.col("return_date") < F.col("sale_date"), "before sale")
               .when(F.col("claimed_quantity") > F.col("sold_quantity"), "too many").otherwise("ok"))
    return (returns.join(orders, F.col("original_order_id") == F.col("order_id"), "left")
            .join(sold, (F.col("original_order_id") == F.col("_order")) & (F.col("product_id") == F.col("_product")), "left")
            .select("return_id", "original_order_id", "product_id", "sale_date", "sold_quantity", "claimed_quantity",
                    finding.alias("finding")))


def volume_and_new_customer_targets(models: Models) -> DataFrame:
    """Units sold and customers won per salesperson and month, against the latest plan.

    A customer is won on the first day they buy, by everyone who sells to them that day.
    Months with only sales or only a plan stay.
    """
    lines = models.columns("stg_sales_transactions", "employee_id", "customer_id", "order_date", "quantity")
    key = ["employee_id", "year", "month"]
    month = [F.year("order_date").alias("year"), F.month("order_date").alias("month")]
    units = lines.filter("employee_id IS NOT NULL").groupBy("employee_id", *month).agg(_total("quantity").alias("actual_quantity"))
    days = lines.filter(is_filled(F.col("customer_id"))).select("customer_id", "employee_id", "order_date").distinct()
    first = days.groupBy("customer_id").agg(F.min("order_date").alias("order_date"))
    won = (days.join(first, ["customer_id", "order_date"]).groupBy("employee_id", *month)
           .agg(F.count(F.lit(1)).alias("actual_new_customers")))
    plan = models["fact_targets"].filter("is_latest AND employee_id IS NOT NULL").select(
        *key, "target_quantity", "target_new_customers")
    new = F.coalesce("actual_new_customers", F.lit(0)).cast("long")
    quantity = F.coalesce("actual_quantity", F.lit(0)).cast(TOTAL)
    return units.join(won, key, "left").join(plan, key, "full").select(
        *key, quantity.alias("actual_quantity"), "target_quantity",
        achievement_pct(quantity, F.col("target_quantity")).alias("quantity_pct"), new.alias("actual_new_customers"),
        "target_new_customers", achievement_pct(new.cast(T.DecimalType(20, 0)), F.col("target_new_customers")).alias("new_customers_pct"))
