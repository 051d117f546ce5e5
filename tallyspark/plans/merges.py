"""Dimensions whose surrogate keys stay the same across loads.

The rebuilt dimensions renumber their keys on every run.  These are the alternative for
consumers that store keys.  Each dimension has a stored table of natural keys and their
numbers that only grows: a run numbers the keys it sees for the first time, after the highest
number ever given, and leaves the rest alone.  A second table stores the newest row of each
natural key.  New loads are merged into it, so they need not repeat what earlier ones held, and
a load that arrives late neither changes a key nor replaces newer values.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.keys import surrogate_key
from tallyspark.operators.latest import keep_latest, load_order
from tallyspark.operators.scd import scd2_from_versions
from tallyspark.plans import gold, silver
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import specs


def with_lasting_keys(warehouse: Warehouse, table: str, rows: DataFrame, keys: Sequence[str],
                      sk: str) -> DataFrame:
    """``rows`` with the number that each natural key got when it first appeared.

    ``table`` stores the numbers.  NULL key parts are equal.  A run that stops before its new
    numbers are stored has given none.
    """
    schema = T.StructType([*(rows.schema[k] for k in keys), T.StructField(sk, T.LongType())])

    def same(known: DataFrame) -> Column:
        return reduce(Column.__and__, [rows[k].eqNullSafe(known[f"_{k}"]) for k in keys])

    def numbers() -> DataFrame:
        known = warehouse.read_or_empty("dwh", table, schema)
        return known.select(sk, *[F.col(k).alias(f"_{k}") for k in keys])

    known = numbers()
    highest = known.agg(F.max(sk)).first()[0] or 0
    fresh = rows.join(known, same(known), "left_anti").select(*keys).distinct()
    warehouse.append(surrogate_key(fresh, keys, sk, offset=highest), "dwh", table)
    known = numbers()
    return rows.join(known, same(known)).select(sk, *[rows[c] for c in rows.columns])


def merge_rows(warehouse: Warehouse, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The newest row of each key among ``rows`` and those stored as ``table``, which it then holds.

    Rows are ordered by load; their other columns tell tied ones apart.  The merge is stored
    beside the table before it replaces it, and a stopped run is finished by the next one.
    """
    merged = f"{table}_merged"

    def publish() -> None:
        if warehouse.exists("dwh", f"{merged}/_SUCCESS"):
            warehouse.overwrite(warehouse.read_or_empty("dwh", merged, rows.schema), "dwh", table)

    publish()
    known = warehouse.read_or_empty("dwh", table, rows.schema)
    values = [F.col(c).desc_nulls_last() for c in rows.columns if c not in keys]
    newest = keep_latest(known.unionByName(rows), keys, load_order() + values)
    newest.write.mode("overwrite").parquet(warehouse.path("dwh", merged))
    publish()
    return warehouse.read_or_empty("dwh", table, rows.schema)


def merge_customers(warehouse: Warehouse, raw_customers: DataFrame) -> DataFrame:
    """Type-1 customers: the newest values of each, under a lasting ``customer_sk``."""
    newest = merge_rows(warehouse, "customer_rows", silver.typed(raw_customers, specs.CUSTOMERS), ["customer_id"])
    return with_lasting_keys(warehouse, "customer_keys", newest.select(*gold.CUSTOMER_COLUMNS), ["customer_id"],
                             "customer_sk")


def merge_employees(warehouse: Warehouse, raw_employees: DataFrame) -> DataFrame:
    """Type-2 employees: a version sent again replaces the earlier one and keeps its key.

    Each dated version ends the day before the next one of its employee begins.
    """
    typed = silver.typed(raw_employees, specs.EMPLOYEES)
    identity = ["employee_id", "version"]
    versions = scd2_from_versions(merge_rows(warehouse, "employee_rows", typed, identity),
                                  key="employee_id", start="effective_date", end="resign_date",
                                  order_by=gold.employee_version_order(), sk="_position")
    columns = [*gold.EMPLOYEE_COLUMNS, "effective_from", "effective_to", "is_current"]
    return with_lasting_keys(warehouse, "employee_keys", versions.select(*columns), identity,
                             "employee_sk")
