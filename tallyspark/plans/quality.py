"""Data-quality checks: each returns a DataFrame of findings, never raises.

Checks are aggregates (one pass with partial aggregation per table); a
report of several tables is a union of those aggregates, planned as one job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import is_filled
from tallyspark.operators.joins import lookup_key, point_in_time_join
from tallyspark.plans.marts import monthly_actuals
from tallyspark.plans.models import BUILD_ORDER, RAW_TABLES, SAME_ROWS, Models
from tallyspark.plans.silver import BUILDERS
from tallyspark.sources.specs import BY_TABLE

NULL_KEYS = (("stg_sales_transactions", "order_id"), ("stg_customers", "customer_id"),
             ("stg_products", "product_id"), ("stg_employees", "employee_id"))

UNIQUE_KEYS = (
    ("stg_sales_transactions", ("order_id", "product_id")),
    ("stg_customers", ("customer_id",)),
    ("stg_products", ("product_id",)),
    ("stg_employees", ("employee_id", "version")),
    ("stg_distributor_master", ("distributor_id",)),
    ("stg_distributor_orders", ("order_id",)),
    ("stg_promotion_program", ("promotion_id",)),
    ("stg_return_transactions", ("return_id",)),
    ("dim_customers", ("customer_id",)),
    ("dim_products", ("product_id",)),
    ("dim_distributors", ("distributor_id",)),
)

REPEATED_KEYS = (("stg_territory_mapping", "territory_id"), ("dim_employees", "employee_id"))

ORPHAN_KEYS = ("customer_sk", "product_sk", "employee_sk")


def _union(frames: Sequence[DataFrame]) -> DataFrame:
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df)
    return out


def null_key_count(df: DataFrame, table: str, key: str) -> DataFrame:
    """One row: how many rows have a NULL ``key`` ('' is not NULL)."""
    return df.agg(F.count_if(F.col(key).isNull()).alias("null_count")).select(
        F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
        F.col("null_count").cast("long"))


def null_key_counts(m: Models) -> DataFrame:
    return _union([null_key_count(m.columns(t, k), t, k) for t, k in NULL_KEYS])


def duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Key values held by two or more rows (NULL equal to NULL), with their count."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("row_count"))
              .filter(F.col("row_count") > 1))


def duplicate_key_report(m: Models) -> DataFrame:
    frames = []
    for table, keys in UNIQUE_KEYS:
        dup = duplicate_keys(m.columns(table, *keys), keys)
        second = F.col(keys[1]) if len(keys) > 1 else F.lit(None).cast("string")
        frames.append(dup.select(F.lit(table).alias("table_name"),
                                 F.col(keys[0]).alias("key_1"), second.alias("key_2"),
                                 F.col("row_count").cast("long")))
    return _union(frames)


def repeated_key_report(m: Models) -> DataFrame:
    frames = []
    for table, key in REPEATED_KEYS:
        dup = duplicate_keys(counted_rows(m, table, key), [key])
        frames.append(dup.select(F.lit(table).alias("table_name"),
                                 F.col(key).alias("key_value"),
                                 F.col("row_count").cast("long")))
    return _union(frames)


def exactly_one(df: DataFrame, keys: Sequence[str], flag: str) -> DataFrame:
    """Groups of ``keys`` whose count of true ``flag`` is not exactly one."""
    return (df.groupBy(*keys).agg(F.count_if(F.col(flag)).alias("flagged_count"))
              .filter(F.col("flagged_count") != 1))


def exactly_one_flag_check(m: Models) -> DataFrame:
    targets = exactly_one(m["stg_sales_targets_versioned"], ["employee_id", "year", "month"],
                          "is_latest").select(
        F.lit("target_latest").alias("check_name"), "employee_id", "year", "month",
        F.col("flagged_count").cast("long"))
    employees = exactly_one(m["dim_employees"], ["employee_id"], "is_current").select(
        F.lit("employee_current").alias("check_name"), "employee_id",
        F.lit(None).cast("int").alias("year"), F.lit(None).cast("int").alias("month"),
        F.col("flagged_count").cast("long"))
    return targets.unionByName(employees)


def orphan_counts(fact: DataFrame, sks: Sequence[str] = ORPHAN_KEYS) -> DataFrame:
    """One row: per surrogate key, the fact rows that found no dimension row."""
    aggs = [F.count_if(F.col(sk).isNull()).cast("long").alias(
        "orphan_" + sk.removesuffix("_sk") + "s") for sk in sks]
    return fact.agg(*aggs, F.count(F.lit(1)).cast("long").alias("fact_rows"))


def fact_orphan_counts(m: Models) -> DataFrame:
    """Orphans of the fact, or of the lines it is built from: any key that is found will do."""
    if m.is_stored("fact_sales"):
        return orphan_counts(m["fact_sales"])
    lines = m.columns("stg_sales_transactions", "order_id", "product_id", "customer_id", "employee_id", "order_date")
    for dim, key, sk in (("dim_customers", "customer_id", "customer_sk"), ("dim_products", "product_id", "product_sk")):
        lines = lookup_key(lines, m.columns(dim, key).withColumn(sk, F.lit(1)), key, sk)
    return orphan_counts(point_in_time_join(lines, m["dim_employees"], "employee_id", "order_date", ["employee_sk"]))


def row_count(df: DataFrame, layer: str, table: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).cast("long").alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(table).alias("table_name"), "row_count")


def counted_rows(m: Models, name: str, *columns: str) -> DataFrame:
    """The rows of a table with few columns, built without keys, flags and joins that add no row."""
    if m.is_stored(name):
        return m[name]
    if name == "dim_employees":
        return m.columns("stg_employees", "employee_id", "effective_date").filter("effective_date IS NOT NULL")
    if name == "mart_sales_vs_target":
        return monthly_actuals(m.columns("stg_sales_transactions", "order_date", "employee_id", "net_amount"), "order_date")
    source = SAME_ROWS.get(name, name)
    if source in BUILDERS:
        spec, _ = BUILDERS[source]
        return m.columns(name, *(columns or spec.dedup_key or spec.required))
    return m[name]


def layer_row_reconciliation(m: Models) -> DataFrame:
    """Row counts of all raw, silver and gold tables side by side, in one job."""
    frames = [row_count(m.raw(t), "raw", t) for t in RAW_TABLES]
    return _union(frames + [row_count(counted_rows(m, name), layer, name) for layer, name in BUILD_ORDER])


def target_coverage_check(m: Models) -> DataFrame:
    mart = m["mart_sales_vs_target"]
    return mart.agg(F.count(F.lit(1)).cast("long").alias("mart_rows"),
                    F.count_if(F.col("target_revenue").isNull()).cast("long")
                     .alias("rows_without_target"),
                    F.count_if(F.col("target_revenue") == 0).cast("long").alias("zero_targets"))


def profile_keys(raw: DataFrame, table: str, keys: Sequence[str]) -> DataFrame:
    """Total rows, blank keys, distinct keys and surplus duplicates of a raw table."""
    filled = None
    for k in keys:
        part = is_filled(F.col(k))
        filled = part if filled is None else filled & part
    agg = raw.agg(
        F.count(F.lit(1)).cast("long").alias("total_rows"),
        F.count_if(~filled).cast("long").alias("blank_keys"),
        F.count_distinct(*[F.when(filled, F.col(k)) for k in keys]).cast("long")
         .alias("distinct_keys"))
    return agg.select(F.lit(table).alias("table_name"), "total_rows", "blank_keys",
                      "distinct_keys",
                      (F.col("total_rows") - F.col("blank_keys") - F.col("distinct_keys"))
                      .alias("surplus_rows"))


def raw_key_profile(m: Models) -> DataFrame:
    return _union([profile_keys(m.raw(t), t, BY_TABLE[t].profile_key) for t in RAW_TABLES])


def top_groups(df: DataFrame, keys: Sequence[str], k: int = 20,
               count_name: str = "version_count") -> DataFrame:
    """The ``k`` groups with the most rows; ties by the keys ascending."""
    counted = df.groupBy(*keys).agg(F.count(F.lit(1)).cast("long").alias(count_name))
    order = [F.col(count_name).desc()] + [F.col(c).asc() for c in keys]
    return counted.orderBy(*order).limit(k)


def top_target_version_groups(m: Models) -> DataFrame:
    keys = ["employee_id", "year", "month"]
    return top_groups(m.columns("stg_sales_targets_versioned", *keys), keys)


def fact_findings(m: Models) -> DataFrame:
    """Orphans per key of the sales fact, and by how many rows it differs from silver.

    One aggregate over the fact gives all its counts; silver's count enters negated, so the
    difference is a sum.
    """
    finding = lambda check, table, count: F.struct(
        F.lit(check).alias("check_name"), F.lit(table).alias("table_name"), count.alias("violations"))
    counts = [finding("orphan", f"fact_sales.{sk}", F.col("orphan_" + sk.removesuffix("_sk") + "s"))
              for sk in ORPHAN_KEYS]
    counts.append(finding("fact_vs_silver", "fact_sales", F.col("fact_rows")))
    fact = fact_orphan_counts(m).select(F.inline(F.array(*counts)))
    silver = row_count(m.columns("stg_sales_transactions", "order_id"), "dwh", "fact_sales").select(
        F.lit("fact_vs_silver").alias("check_name"), "table_name", (-F.col("row_count")).alias("violations"))
    return (fact.unionByName(silver).groupBy("check_name", "table_name")
            .agg(F.abs(F.sum("violations")).cast("long").alias("violations")))


def data_quality_report(m: Models) -> DataFrame:
    """All blocking checks in one pass: violations and pass or fail per table."""
    frames = [null_key_count(m.columns(t, k), t, k).select(
        F.lit("null_key").alias("check_name"), "table_name",
        F.col("null_count").alias("violations")) for t, k in NULL_KEYS]
    for table, keys in UNIQUE_KEYS:
        dup = duplicate_keys(m.columns(table, *keys), keys).agg(F.count(F.lit(1)).alias("violations"))
        frames.append(dup.select(F.lit("duplicate_key").alias("check_name"),
                                 F.lit(table).alias("table_name"),
                                 F.col("violations").cast("long")))
    flags = exactly_one_flag_check(m)
    for check, table in (("target_latest", "stg_sales_targets_versioned"),
                         ("employee_current", "dim_employees")):
        frames.append(flags.filter(F.col("check_name") == check)
                      .agg(F.count(F.lit(1)).cast("long").alias("violations"))
                      .select(F.lit("exactly_one").alias("check_name"),
                              F.lit(table).alias("table_name"), "violations"))
    frames.append(fact_findings(m))
    report = _union(frames)
    return report.withColumn("passed", F.col("violations") == 0)


def calendar_checkpoints(m: Models, layers: list[str] | None = None) -> DataFrame:
    """Fixed expectations of the calendar, and of the layers when given.

    Two dates of fiscal year 2023 (2023-10-01 and 2024-01-01), the first and
    last day and the day count of the default calendar, and the three layers.
    """
    cal = m["dim_date"]
    fy = lambda day: F.max(F.when(F.col("date_key") == F.lit(day).cast("date"),
                                  F.col("fiscal_year"))).cast("string")
    facts = cal.agg(fy("2023-10-01").alias("fy_2023_10_01"),
                    fy("2024-01-01").alias("fy_2024_01_01"),
                    F.min("date_key").cast("string").alias("first_day"),
                    F.max("date_key").cast("string").alias("last_day"),
                    F.count(F.lit(1)).cast("string").alias("days"))
    expected = [("fiscal_year_2023_10_01", "fy_2023_10_01", "2023"),
                ("fiscal_year_2024_01_01", "fy_2024_01_01", "2023"),
                ("calendar_first_day", "first_day", "2022-01-01"),
                ("calendar_last_day", "last_day", "2026-12-31"),
                ("calendar_days", "days", "1826")]
    rows = _union([facts.select(F.lit(name).alias("check_name"),
                                F.lit(want).alias("expected"), F.col(col).alias("actual"))
                   for name, col, want in expected])
    if layers is not None:
        found = m.spark.createDataFrame([(",".join(layers),)], "actual string")
        rows = rows.unionByName(found.select(F.lit("layers_exist").alias("check_name"),
                                             F.lit("raw,staging,dwh").alias("expected"),
                                             "actual"))
    return rows.withColumn("passed", F.col("expected") == F.col("actual"))
