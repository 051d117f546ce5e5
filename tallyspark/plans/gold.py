"""Gold models: calendar, dimensions and facts of the sales star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.functions import dates
from tallyspark.operators.joins import lookup_key, near_facts, point_in_time_join
from tallyspark.operators.keys import surrogate_key
from tallyspark.operators.scd import scd2_from_versions

CUSTOMER_COLUMNS = ("customer_id", "customer_name", "customer_type", "channel", "province",
                    "region", "address", "phone", "tax_code", "join_date", "credit_limit",
                    "status")
PRODUCT_COLUMNS = ("product_id", "product_name", "category", "sub_category", "unit",
                   "unit_price", "cost_price", "weight_gram", "status", "launch_date")
DISTRIBUTOR_COLUMNS = ("distributor_id", "distributor_name", "tier", "channel", "province",
                       "region", "contact_person", "phone", "email", "tax_code", "join_date",
                       "credit_limit", "status", "assigned_supervisor_id")
EMPLOYEE_COLUMNS = ("employee_id", "full_name", "gender", "date_of_birth", "join_date",
                    "position", "region", "team", "email", "phone", "status", "version")
FACT_SALES_COLUMNS = ("order_id", "product_id", "customer_id", "employee_id", "date_key",
                      "customer_sk", "product_sk", "employee_sk", "quantity", "unit_price",
                      "discount_pct", "discount_amount", "gross_amount", "net_amount", "region",
                      "province", "channel", "delivery_status", "payment_method",
                      "payment_status")
FACT_TARGET_COLUMNS = ("employee_id", "employee_name", "region", "team", "plan_version",
                       "effective_from", "effective_to", "year", "month", "target_revenue",
                       "target_quantity", "target_new_customers", "is_latest")
FACT_RETURN_COLUMNS = ("return_id", "original_order_id", "date_key", "customer_id",
                       "employee_id", "product_id", "region", "province", "return_quantity",
                       "unit_price", "return_amount", "return_reason", "status")


def employee_version_order() -> list:
    """Version order of the employee dimension; employee_sk follows it."""
    return [F.col("employee_id").asc(), F.col("effective_date").asc(),
            F.col("version").asc_nulls_last(), F.col("_ingested_at").asc()]


def dim_date(spark: SparkSession, start: dt.date = dates.DEFAULT_START,
             end: dt.date = dates.DEFAULT_END,
             fiscal_start_month: int = dates.FISCAL_START_MONTH) -> DataFrame:
    """One row per day with calendar parts, padded names and the fiscal year."""
    d = F.col("date_key")
    return dates.date_spine(spark, start, end).select(
        d,
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        dates.month_name(d).alias("month_name"),
        F.weekofyear(d).alias("week_of_year"),
        F.dayofmonth(d).alias("day_of_month"),
        dates.day_of_week_sunday0(d).alias("day_of_week"),
        dates.day_name(d).alias("day_name"),
        dates.fiscal_year(d, fiscal_start_month).alias("fiscal_year"),
    )


def dim_customers(stg: DataFrame) -> DataFrame:
    """Type-1 customers: ``customer_sk`` numbered in customer_id order."""
    return surrogate_key(stg.select(*CUSTOMER_COLUMNS), ["customer_id"], "customer_sk")


def dim_products(stg: DataFrame) -> DataFrame:
    """Type-1 products: ``product_sk`` numbered in product_id order."""
    return surrogate_key(stg.select(*PRODUCT_COLUMNS), ["product_id"], "product_sk")


def dim_distributors(stg: DataFrame) -> DataFrame:
    """One snapshot in type-2 shape: open-ended and current from join_date."""
    numbered = surrogate_key(stg.select(*DISTRIBUTOR_COLUMNS), ["distributor_id"],
                             "distributor_sk")
    return numbered.select(
        "distributor_sk", *DISTRIBUTOR_COLUMNS,
        F.col("join_date").alias("effective_from"),
        F.lit(None).cast("date").alias("effective_to"),
        F.lit(True).alias("is_current"))


def dim_employees(stg: DataFrame) -> DataFrame:
    """Type-2 employees: one row per dated version with its validity interval.

    A version loaded twice yields a row that ends the day before it starts,
    and a resigned employee's last row stays current, as in the source
    rules.
    """
    scd = scd2_from_versions(stg, key="employee_id", start="effective_date",
                             end="resign_date", order_by=employee_version_order(),
                             sk="employee_sk")
    return scd.select("employee_sk", *EMPLOYEE_COLUMNS, "effective_from", "effective_to",
                      "is_current")


def fact_sales(stg_sales: DataFrame, customers: DataFrame, products: DataFrame,
               employees: DataFrame) -> DataFrame:
    """One row per silver order line with three surrogate keys.

    Customer and product keys are equality lookups; the employee key is the
    version valid on the order date.  Every join is a left join on a unique
    dimension key (the employee intervals never overlap), so the fact keeps
    the silver row count.  Whole lines are shuffled only for a dimension too large to broadcast.
    """
    f = stg_sales.withColumnRenamed("order_date", "date_key")
    f = lookup_key(f, near_facts(customers), "customer_id", "customer_sk")
    f = lookup_key(f, near_facts(products), "product_id", "product_sk")
    f = point_in_time_join(f, near_facts(employees), "employee_id", "date_key", ["employee_sk"])
    return f.select(*FACT_SALES_COLUMNS)


def fact_targets(stg_targets: DataFrame) -> DataFrame:
    """Every plan version with its latest flag, without lineage."""
    return stg_targets.select(*FACT_TARGET_COLUMNS)


def fact_returns(stg_returns: DataFrame) -> DataFrame:
    """One row per return keyed by its date."""
    return (stg_returns.withColumnRenamed("return_date", "date_key")
                       .select(*FACT_RETURN_COLUMNS))
