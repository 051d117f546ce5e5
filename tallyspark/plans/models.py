"""The model graph: every silver and gold table as a lazily built DataFrame.

``Models`` builds each table on first use from the raw tables and remembers
it, so one job that needs fact_sales twice plans it once.  A materialized
copy can replace any table (``put``); later models then read it instead of
recomputing, which is how the layered refresh cuts lineage.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyspark.functions import dates
from tallyspark.plans import gold, marts, silver
from tallyspark.sources.specs import BY_TABLE
from tallyspark.sources.tables import read_raw

# Tables of the refresh in dependency order, with their layer.
BUILD_ORDER = (
    ("staging", "stg_sales_transactions"),
    ("staging", "stg_customers"),
    ("staging", "stg_products"),
    ("staging", "stg_employees"),
    ("staging", "stg_distributor_master"),
    ("staging", "stg_distributor_orders"),
    ("staging", "stg_sales_targets_versioned"),
    ("staging", "stg_territory_mapping"),
    ("staging", "stg_promotion_program"),
    ("staging", "stg_return_transactions"),
    ("dwh", "dim_date"),
    ("dwh", "dim_employees"),
    ("dwh", "dim_customers"),
    ("dwh", "dim_products"),
    ("dwh", "dim_distributors"),
    ("dwh", "fact_sales"),
    ("dwh", "fact_targets"),
    ("dwh", "fact_returns"),
    ("dwh", "mart_sales_vs_target"),
    ("dwh", "mart_distributor_performance"),
)

RAW_TABLES = tuple(BY_TABLE)

# Gold tables with the rows of a silver table.
SAME_ROWS = {"dim_customers": "stg_customers", "dim_products": "stg_products",
             "dim_distributors": "stg_distributor_master", "fact_sales": "stg_sales_transactions",
             "fact_targets": "stg_sales_targets_versioned", "fact_returns": "stg_return_transactions"}


class Models:
    """Lazily built, memoized warehouse tables over one set of raw tables."""

    def __init__(self, spark: SparkSession, raw_reader: Callable[[str], DataFrame],
                 calendar_start: dt.date = dates.DEFAULT_START,
                 calendar_end: dt.date = dates.DEFAULT_END):
        self.spark = spark
        self._raw_reader = raw_reader
        self.calendar = (calendar_start, calendar_end)
        self._tables: dict[str, DataFrame] = {}
        self._stored: set[str] = set()

    @classmethod
    def from_folder(cls, spark: SparkSession, data_dir: str, **kw) -> "Models":
        """Models over raw tables stored as ``<table>.parquet`` in ``data_dir``."""
        return cls(spark, lambda table: read_raw(spark, data_dir, table), **kw)

    @classmethod
    def from_warehouse(cls, spark: SparkSession, warehouse, data_dir: str, **kw) -> "Models":
        """Models over a refreshed warehouse: every stored silver and gold table
        is read as stored (so scans prune columns), raw tables from ``data_dir``."""
        models = cls.from_folder(spark, data_dir, **kw)
        for layer, name in BUILD_ORDER:
            if warehouse.exists(layer, name):
                models.put(name, warehouse.read(layer, name))
        return models

    def raw(self, table: str) -> DataFrame:
        key = "raw." + table
        if key not in self._tables:
            self._tables[key] = self._raw_reader(table)
        return self._tables[key]

    def put(self, name: str, df: DataFrame) -> None:
        """Use a stored copy of ``name`` from now on."""
        self._tables[name] = df
        self._stored.add(name)

    def is_stored(self, name: str) -> bool:
        return name in self._stored

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            self._tables[name] = self._build(name)
        return self._tables[name]

    def columns(self, name: str, *columns: str) -> DataFrame:
        """Some columns of a table; a table not yet stored reads only them from raw.

        Columns that a gold table takes over from silver are read there, so nothing is
        numbered or flagged for them.
        """
        source = SAME_ROWS.get(name, name)
        if name not in self._stored and source in silver.BUILDERS:
            spec, _ = silver.BUILDERS[source]
            if source in self._stored and set(columns) <= set(spec.names):
                return self[source].select(*columns)
            if set(columns) <= set(spec.names):
                return silver.silver_model(self.raw(spec.table), spec, columns).select(*columns)
        return self[name].select(*columns)

    def _build(self, name: str) -> DataFrame:
        if name in silver.BUILDERS:
            spec, builder = silver.BUILDERS[name]
            return builder(self.raw(spec.table))
        if name == "dim_date":
            return gold.dim_date(self.spark, *self.calendar)
        if name == "dim_customers":
            return gold.dim_customers(self["stg_customers"])
        if name == "dim_products":
            return gold.dim_products(self["stg_products"])
        if name == "dim_distributors":
            return gold.dim_distributors(self["stg_distributor_master"])
        if name == "dim_employees":
            return gold.dim_employees(self["stg_employees"])
        if name == "fact_sales":
            return gold.fact_sales(self["stg_sales_transactions"], self["dim_customers"],
                                   self["dim_products"], self["dim_employees"])
        if name == "fact_targets":
            return gold.fact_targets(self["stg_sales_targets_versioned"])
        if name == "fact_returns":
            return gold.fact_returns(self["stg_return_transactions"])
        if name == "mart_sales_vs_target":
            # The stored fact is the cheapest input; a lazily built one would
            # drag three dimension joins the mart does not need.
            if "fact_sales" in self._stored:
                return marts.mart_sales_vs_target(self["fact_sales"], self["fact_targets"])
            sales = self.columns("stg_sales_transactions", "order_date", "employee_id", "net_amount")
            return marts.mart_sales_vs_target(sales, self["fact_targets"], date_col="order_date")
        if name == "mart_distributor_performance":
            orders = self.columns("stg_distributor_orders", "distributor_id", "gross_amount",
                                  "delivered_amount", "fill_rate_pct", "ontime_delivery")
            distributors = self.columns("dim_distributors", "distributor_id", "distributor_name", "tier", "channel")
            return marts.mart_distributor_performance(orders, distributors)
        raise KeyError(f"unknown warehouse table: {name}")
