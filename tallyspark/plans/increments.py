"""Incremental warehouse refresh: take in new loads and rebuild only what they touch.

Tables are stored in slices: transactions, targets and the sales mart by month, all others by
a hash of their key.  A refresh finds the raw loads that a table has not taken in, merges their
rows into the slices they belong to, and follows them through dimensions, facts and marts.
Slices that nothing new reaches keep their files.

Every refresh writes to folders of its own, and one small record at its end makes all of them
current at once.  A refresh that stops before leaves the warehouse as it was, and the next one
takes in the same loads.  Files of earlier refreshes stay until someone removes them.

Surrogate keys last: new rows get new numbers, so old facts keep theirs.  Facts are looked up
again only in months with sales of a customer, product or employee whose dimension rows changed.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tallyspark.operators.latest import flag_latest, keep_latest, load_order
from tallyspark.operators.scd import scd2_from_versions
from tallyspark.plans import gold, marts, silver
from tallyspark.plans.merges import with_lasting_keys
from tallyspark.plans.models import BUILD_ORDER
from tallyspark.plans.warehouse import Warehouse

LAYER_OF = {name: layer for layer, name in BUILD_ORDER}
LOAD = ["_ingested_at", "_source_file", "_batch_id"]
LOADS_SCHEMA = "table_name string, _ingested_at timestamp_ntz, _source_file string, _batch_id string, _refresh int"
RECORD_SCHEMA = "table_name string, columns string, slices map<int, int>"

MONTH = "coalesce(year({0}) * 12 + month({0}), 0)"
PLAN_MONTH = "coalesce(year * 12 + month, 0)"
KEY = "pmod(hash({0}), 16)"
SLICES = {
    "stg_sales_transactions": MONTH.format("order_date"),
    "stg_customers": KEY.format("customer_id"),
    "stg_products": KEY.format("product_id"),
    "stg_employees": KEY.format("employee_id"),
    "stg_distributor_master": KEY.format("distributor_id"),
    "stg_distributor_orders": MONTH.format("order_date"),
    "stg_sales_targets_versioned": PLAN_MONTH,
    "stg_territory_mapping": KEY.format("territory_id"),
    "stg_promotion_program": KEY.format("promotion_id"),
    "stg_return_transactions": MONTH.format("return_date"),
    "dim_date": "year",
    "dim_employees": KEY.format("employee_id"),
    "dim_customers": KEY.format("customer_id"),
    "dim_products": KEY.format("product_id"),
    "dim_distributors": KEY.format("distributor_id"),
    "fact_sales": MONTH.format("date_key"),
    "fact_targets": PLAN_MONTH,
    "fact_returns": MONTH.format("date_key"),
    "mart_sales_vs_target": PLAN_MONTH,
    "mart_distributor_performance": KEY.format("distributor_id"),
}


def slices_of(rows: DataFrame, slice_of: str) -> set[int]:
    """The slices that hold ``rows``: at most one value a month, or 16."""
    return {row[0] for row in rows.select(F.expr(slice_of)).distinct().collect()}


class IncrementalWarehouse:
    """The twenty silver, gold and mart tables, kept current load by load."""

    def __init__(self, warehouse: Warehouse, max_parallel: int = 4):
        self.warehouse = warehouse
        self.spark = warehouse.spark
        self.max_parallel = max_parallel
        self._recall()

    def _recall(self) -> None:
        """Take up the tables as the last complete refresh left them."""
        numbers = [int(name.split("=")[1]) for name in self.warehouse.folders("control", "refreshes")]
        done = (n for n in sorted(numbers, reverse=True)
                if self.warehouse.exists("control", f"refreshes/_refresh={n}/_SUCCESS"))
        self.refreshes = next(done, 0)
        self._columns: dict[str, T.StructType] = {}
        self._slices: dict[str, dict[int, int]] = {}
        if self.refreshes:
            record = self.spark.read.schema(RECORD_SCHEMA).parquet(
                self.warehouse.path("control", f"refreshes/_refresh={self.refreshes}"))
            for name, columns, slices in record.collect():
                self._columns[name] = T.StructType.fromJson(json.loads(columns))
                self._slices[name] = slices

    def _commit(self) -> None:
        record = [(name, self._columns[name].json(), slices) for name, slices in self._slices.items()]
        self.refreshes += 1
        (self.spark.createDataFrame(record, RECORD_SCHEMA).coalesce(1).write.mode("overwrite")
         .parquet(self.warehouse.path("control", f"refreshes/_refresh={self.refreshes}")))

    def table(self, name: str) -> DataFrame:
        """A silver, gold or mart table, with the columns that a full rebuild gives it."""
        rows = self._rows(name)
        return rows.select(*silver.silver_columns(name)) if name in silver.BUILDERS else rows

    def _rows(self, name: str, slices: Collection[int] | None = None) -> DataFrame:
        """All stored columns of a table, or of some of its slices."""
        folder = self.warehouse.path(LAYER_OF[name], name)
        paths = [f"{folder}/_refresh={number}/_slice={s}" for s, number in self._slices[name].items()
                 if slices is None or s in slices]
        if not paths:
            return self.spark.createDataFrame([], self._columns[name])
        return self.spark.read.schema(self._columns[name]).parquet(*paths)

    def _replace(self, name: str, rows: DataFrame, slices: Collection[int]) -> None:
        """Let ``rows`` stand in for all that ``slices`` of a table held."""
        number = self.refreshes + 1
        folder = f"{name}/_refresh={number}"
        # Adaptive execution splits a large slice over several tasks and files.
        (rows.withColumn("_slice", F.expr(SLICES[name])).hint("rebalance", F.col("_slice"))
         .write.mode("overwrite").partitionBy("_slice").parquet(self.warehouse.path(LAYER_OF[name], folder)))
        written = [int(s.split("=")[1]) for s in self.warehouse.folders(LAYER_OF[name], folder)]
        kept = {s: n for s, n in self._slices.get(name, {}).items() if s not in slices}
        self._columns[name] = rows.schema
        self._slices[name] = kept | dict.fromkeys(written, number)

    def _new_loads(self, raw: Callable[[str], DataFrame]) -> dict[str, DataFrame]:
        """The rows of each raw table's new loads; tables without any are left out.

        Only the lineage columns of earlier loads are read, to tell which ones are new.
        """
        sources = [spec.table for spec, _ in silver.BUILDERS.values()]
        present = reduce(DataFrame.unionAll, [raw(t).select(F.lit(t).alias("table_name"), *LOAD).distinct()
                                              for t in sources])
        taken = self.warehouse.read_or_empty("control", "loads", LOADS_SCHEMA)
        taken = taken.filter(F.col("_refresh") <= self.refreshes).drop("_refresh")
        path = self.warehouse.path("control", f"loads/_refresh={self.refreshes + 1}")
        present.join(taken, ["table_name", *LOAD], "left_anti").write.mode("overwrite").parquet(path)
        new = self.spark.read.schema(present.schema).parquet(path)
        first = new.groupBy("table_name").agg(F.min("_ingested_at").cast("string")).collect()
        # The scan skips row groups of earlier loads; the join tells loads of one moment apart.
        return {table: raw(table).filter(F.col("_ingested_at") >= F.lit(since).cast("timestamp_ntz"))
                .join(new.filter(F.col("table_name") == table).select(*LOAD), LOAD, "left_semi")
                for table, since in first}

    def refresh(self, raw: Callable[[str], DataFrame]) -> bool:
        """Take in the loads of the raw tables that are new; False if there are none.

        ``raw`` returns a raw table by its name.  Every row carries the lineage of its load,
        and a load is complete once its first row is there.
        """
        self._recall()
        loads = self._new_loads(raw)
        if not loads:
            return False
        first = not self._slices
        with ThreadPoolExecutor(self.max_parallel) as pool:
            def each(build: Callable, names: Collection[str]) -> dict:
                return dict(zip(names, pool.map(build, names), strict=True))

            def merge(name: str) -> tuple[set[int], set[int]]:
                table = silver.BUILDERS[name][0].table
                if table not in loads and not first:
                    return set(), set()
                return self._merge(name, loads.get(table, raw(table).limit(0)))

            merged = each(merge, list(silver.BUILDERS))
            changed = {name: slices for name, (slices, _) in merged.items()}
            sellers = merged["stg_distributor_orders"][1]
            if first:
                self._replace("dim_date", gold.dim_date(self.spark), [])
            again = each(lambda build: build(changed, first), [
                self._customers, self._products, self._employees, self._distributors,
                self._targets, self._returns])
            months = changed["stg_sales_transactions"].union(*(found for found in again.values() if found))
            if months or first:
                self._replace("fact_sales", gold.fact_sales(
                    self._rows("stg_sales_transactions", months), self._rows("dim_customers"),
                    self._rows("dim_products"), self._rows("dim_employees")), months)
            months = changed["stg_sales_transactions"] | changed["stg_sales_targets_versioned"]
            if months or first:
                self._replace("mart_sales_vs_target", marts.mart_sales_vs_target(
                    self._rows("fact_sales", months), self._rows("fact_targets", months)), months)
            sellers = sellers | changed["stg_distributor_master"]
            if sellers or first:
                orders = self._rows("stg_distributor_orders").filter(
                    F.expr(KEY.format("distributor_id")).isin(sellers))
                self._replace("mart_distributor_performance", marts.mart_distributor_performance(
                    orders, self._rows("dim_distributors", sellers)), sellers)
        self._commit()
        return True

    def _merge(self, name: str, rows: DataFrame) -> tuple[set[int], set[int]]:
        """Merge new raw rows into a silver table.

        Returns the slices that changed and, for distributor orders, the slices of the
        distributors whose orders did.
        """
        spec, _ = silver.BUILDERS[name]
        new = silver.typed(rows, spec)
        touched = new
        stored = name in self._slices
        if stored and spec.dedup_key:  # a correction may move a row to another month
            old = self._rows(name).join(new.select(*spec.dedup_key).distinct(), list(spec.dedup_key), "left_semi")
            touched = new.unionByName(old)
        slices = slices_of(touched, SLICES[name])
        sellers = slices_of(touched, KEY.format("distributor_id")) if name == "stg_distributor_orders" else set()
        if stored:
            new = new.unionByName(self._rows(name, slices).select(*new.columns))
        if spec.dedup_key:
            values = [F.col(c).desc_nulls_last() for c in spec.names if c not in spec.dedup_key]
            new = keep_latest(new.repartition(*spec.dedup_key), spec.dedup_key, load_order() + values)
        elif name == "stg_sales_targets_versioned":
            new = flag_latest(new, ["employee_id", "year", "month"], silver.TARGET_VERSION_ORDER)
        self._replace(name, new, slices)
        return slices, sellers

    def _dimension(self, name: str, source: str, columns: Collection[str], key: str, sk: str,
                   slices: set[int]) -> DataFrame:
        """Rebuild slices of a type-1 dimension; returns the ids that it did not have before."""
        known = self._rows(name, slices).select(key) if name in self._slices else None
        rows = with_lasting_keys(self.warehouse, key.replace("_id", "_keys"),
                                 self._rows(source, slices).select(*columns), [key], sk)
        if name == "dim_distributors":
            rows = rows.select("*", F.col("join_date").alias("effective_from"),
                               F.lit(None).cast("date").alias("effective_to"), F.lit(True).alias("is_current"))
        self._replace(name, rows, slices)
        ids = self._rows(name, slices).select(key)
        return ids if known is None else ids.join(known, key, "left_anti")

    def _months_with(self, ids: DataFrame) -> set[int]:
        """The months with sales of some customers, products or employees."""
        sales = self._rows("stg_sales_transactions").join(ids.distinct(), ids.columns, "left_semi")
        return slices_of(sales, SLICES["stg_sales_transactions"])

    def _customers(self, changed: dict[str, set[int]], first: bool) -> set[int] | None:
        if changed["stg_customers"] or first:
            ids = self._dimension("dim_customers", "stg_customers", gold.CUSTOMER_COLUMNS, "customer_id",
                                  "customer_sk", changed["stg_customers"])
            return None if first else self._months_with(ids)

    def _products(self, changed: dict[str, set[int]], first: bool) -> set[int] | None:
        if changed["stg_products"] or first:
            ids = self._dimension("dim_products", "stg_products", gold.PRODUCT_COLUMNS, "product_id",
                                  "product_sk", changed["stg_products"])
            return None if first else self._months_with(ids)

    def _distributors(self, changed: dict[str, set[int]], first: bool) -> None:
        if changed["stg_distributor_master"] or first:
            self._dimension("dim_distributors", "stg_distributor_master", gold.DISTRIBUTOR_COLUMNS,
                            "distributor_id", "distributor_sk", changed["stg_distributor_master"])

    def _employees(self, changed: dict[str, set[int]], first: bool) -> set[int] | None:
        """Rebuild the histories in changed slices; returns the months whose facts they move."""
        slices = changed["stg_employees"]
        if not slices and not first:
            return None

        def valid() -> DataFrame:
            return (self._rows("dim_employees", slices)
                    .filter("effective_to IS NULL OR effective_from <= effective_to")
                    .select("employee_id", "employee_sk", "effective_from", "effective_to"))

        before = None if first else valid()
        versions = scd2_from_versions(self._rows("stg_employees", slices), key="employee_id",
                                      start="effective_date", end="resign_date",
                                      order_by=gold.employee_version_order(), sk="_position")
        # Of a version loaded again, the newest row is the valid one; it takes over the number.
        identity = ["employee_id", "effective_from", "version"]
        newest = Window.partitionBy(*identity).orderBy(F.desc("_position"))
        versions = versions.withColumn("_repeat", F.row_number().over(newest))
        columns = [*gold.EMPLOYEE_COLUMNS, "effective_from", "effective_to", "is_current"]
        numbered = with_lasting_keys(self.warehouse, "employee_version_keys", versions.select(*columns, "_repeat"),
                                     [*identity, "_repeat"], "employee_sk")
        self._replace("dim_employees", numbered.select("employee_sk", *columns), slices)
        if before is None:
            return None
        after = valid()
        return self._months_with(after.exceptAll(before).unionAll(before.exceptAll(after)).select("employee_id"))

    def _targets(self, changed: dict[str, set[int]], first: bool) -> None:
        slices = changed["stg_sales_targets_versioned"]
        if slices or first:
            self._replace("fact_targets", gold.fact_targets(self._rows("stg_sales_targets_versioned", slices)), slices)

    def _returns(self, changed: dict[str, set[int]], first: bool) -> None:
        slices = changed["stg_return_transactions"]
        if slices or first:
            self._replace("fact_returns", gold.fact_returns(self._rows("stg_return_transactions", slices)), slices)


def sales_mart_with_previous(tables: IncrementalWarehouse, previous: DataFrame) -> DataFrame:
    """Sales against target, beside the actual sales that an earlier state of the mart held."""
    keys = ["employee_id", "year", "month"]
    before = previous.select(*keys, F.col("actual_sales").alias("previous_sales"))
    return tables.table("mart_sales_vs_target").join(before, keys, "left")
