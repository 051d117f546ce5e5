"""Silver models: typed, key-filtered, latest-load tables built from raw.

Each model is ``raw DataFrame -> silver DataFrame``.  The shape is the same
for all ten: drop rows with blank required keys (on the raw text, so the
filter reaches the scan), cast with strict types, then keep the newest load
per key where the source has one.  Whole rows are shuffled only if their key repeats.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame

from tallyspark.operators.cleaning import cast_columns, require_non_blank
from tallyspark.operators.latest import flag_latest, keep_latest, load_order, split_by_repeats
from tallyspark.sources import specs
from tallyspark.sources.specs import RawSpec


# Version order of a target plan month, greatest first with NULLs last: the
# newest effective_from, then the newest version_date, then the newest load.
TARGET_VERSION_ORDER = ("effective_from", "version_date", "_ingested_at", "_source_file")

TARGET_COLUMNS = ("employee_id", "employee_name", "region", "team", "plan_version",
                  "version_date", "effective_from", "effective_to", "year", "month",
                  "target_revenue", "target_quantity", "target_new_customers",
                  "_source_file", "_ingested_at", "is_latest")


def typed(raw: DataFrame, spec: RawSpec) -> DataFrame:
    """Required keys present, then every column cast to its silver type."""
    kept = require_non_blank(raw, spec.required)
    return cast_columns(kept, spec.columns, spec.blank_is_null)


def silver_model(raw: DataFrame, spec: RawSpec, columns: Collection[str] | None = None) -> DataFrame:
    """The silver table of any source with a dedup key, or none.

    With ``columns``, only those, and only they and the load order are read.  Rows tied on
    the load order are interchangeable; the columns returned break the tie, so the result
    never depends on input order.  If only key columns are returned, the load order is not read.

    Of whole rows, only those whose key repeats are shuffled, and sorted after that only: ranking
    them before as well would sort each input split, which spills most of the table to disk.
    """
    names = [c for c in spec.names if columns is None or c in columns]
    out = [*names, *(lineage(spec) if columns is None else ())]
    if not spec.dedup_key:
        return typed(raw, spec).select(*out)
    once = None
    if columns is None:
        once, raw = split_by_repeats(require_non_blank(raw, spec.required), spec.dedup_key)
    df = typed(raw, spec)
    if set(names) <= set(spec.dedup_key):
        return keep_latest(df.select(*spec.dedup_key), spec.dedup_key).select(*out)
    if once is not None:
        df = df.repartition(*spec.dedup_key)
    rest = [df[c].desc_nulls_last() for c in names if c not in spec.dedup_key]
    latest = keep_latest(df, spec.dedup_key, load_order() + rest).select(*out)
    return latest if once is None else typed(once, spec).select(*out).unionByName(latest)


def lineage(spec: RawSpec) -> list[str]:
    """The lineage columns that a silver table keeps."""
    return ["_source_file", "_ingested_at"] if spec.keep_source_file else ["_ingested_at"]


def stg_sales_transactions(raw: DataFrame) -> DataFrame:
    """Order lines: latest load per (order_id, product_id)."""
    return silver_model(raw, specs.SALES)


def stg_customers(raw: DataFrame) -> DataFrame:
    return silver_model(raw, specs.CUSTOMERS)


def stg_products(raw: DataFrame) -> DataFrame:
    return silver_model(raw, specs.PRODUCTS)


def stg_employees(raw: DataFrame) -> DataFrame:
    """Every version row stays: the source carries its own history."""
    return silver_model(raw, specs.EMPLOYEES)


def stg_distributor_master(raw: DataFrame) -> DataFrame:
    return silver_model(raw, specs.DISTRIBUTORS)


def stg_distributor_orders(raw: DataFrame) -> DataFrame:
    return silver_model(raw, specs.DISTRIBUTOR_ORDERS)


def stg_territory_mapping(raw: DataFrame) -> DataFrame:
    """Every assignment row stays; territory ids repeat by design."""
    return silver_model(raw, specs.TERRITORIES)


def stg_promotion_program(raw: DataFrame) -> DataFrame:
    return silver_model(raw, specs.PROMOTIONS)


def stg_return_transactions(raw: DataFrame) -> DataFrame:
    return silver_model(raw, specs.RETURNS)


def stg_sales_targets_versioned(raw: DataFrame) -> DataFrame:
    """All plan versions, exactly one flagged latest per employee-month."""
    df = typed(raw, specs.TARGET_PLAN)
    df = flag_latest(df, ["employee_id", "year", "month"], TARGET_VERSION_ORDER)
    return df.select(*TARGET_COLUMNS)


BUILDERS = {
    "stg_sales_transactions": (specs.SALES, stg_sales_transactions),
    "stg_customers": (specs.CUSTOMERS, stg_customers),
    "stg_products": (specs.PRODUCTS, stg_products),
    "stg_employees": (specs.EMPLOYEES, stg_employees),
    "stg_distributor_master": (specs.DISTRIBUTORS, stg_distributor_master),
    "stg_distributor_orders": (specs.DISTRIBUTOR_ORDERS, stg_distributor_orders),
    "stg_sales_targets_versioned": (specs.TARGET_PLAN, stg_sales_targets_versioned),
    "stg_territory_mapping": (specs.TERRITORIES, stg_territory_mapping),
    "stg_promotion_program": (specs.PROMOTIONS, stg_promotion_program),
    "stg_return_transactions": (specs.RETURNS, stg_return_transactions),
}


def silver_columns(name: str) -> list[str]:
    """The columns of a silver table."""
    if name == "stg_sales_targets_versioned":
        return list(TARGET_COLUMNS)
    spec, _ = BUILDERS[name]
    return [*spec.names, *lineage(spec)]
