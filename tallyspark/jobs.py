"""Runnable jobs: each takes a session and the folder of raw tables.

A job reads the raw tables stored as ``<table>.parquet`` in ``data_dir``,
builds its result with the warehouse models and returns a DataFrame.  Jobs
that produce a warehouse table overwrite it in the session's warehouse
folder (under ``spark.checkpoint.dir``) and return the stored copy.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans import (analytics, catalog, customers, finance, forecast, history, merges, quality,
                              quarantine, restatement, suggestions)
from tallyspark.plans.increments import IncrementalWarehouse, sales_mart_with_previous
from tallyspark.plans.models import BUILD_ORDER, RAW_TABLES, Models
from tallyspark.plans.refresh import refresh_warehouse
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import ingest, specs
from tallyspark.sources.tables import read_table, table_path
from tallyspark.streaming.files import run_sales_file_stream
from tallyspark.streaming.sales import SalesLines, read_raw_sales_stream, run_sales_stream


def over_folder(build: Callable[[Models], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """A job that builds its result from the raw tables of a folder."""
    return lambda spark, data_dir: build(Models.from_folder(spark, data_dir))


def models(spark: SparkSession, data_dir: str) -> Models:
    return Models.from_folder(spark, data_dir)


def _tag(*parts: str) -> str:
    return uuid.uuid5(uuid.NAMESPACE_URL, "tallyspark/" + "/".join(parts)).hex[:12]


def warehouse_for(spark: SparkSession, data_dir: str, kind: str = "warehouse") -> Warehouse:
    """The session's warehouse built from one raw folder (one per folder)."""
    return Warehouse.in_shared_dir(spark, f"{kind}-{_tag(kind, data_dir)}")


def build_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Build one silver or gold table from raw, overwrite it, return the stored copy."""
    layer = "staging" if name.startswith("stg_") else "dwh"
    warehouse = warehouse_for(spark, data_dir)
    return warehouse.overwrite(models(spark, data_dir)[name], layer, name)


# Silver tables.

def stg_sales_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_sales_transactions")


def stg_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_customers")


def stg_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_products")


def stg_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_employees")


def stg_distributor_master(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_distributor_master")


def stg_distributor_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_distributor_orders")


def stg_sales_targets_versioned(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_sales_targets_versioned")


def stg_territory_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_territory_mapping")


def stg_promotion_program(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_promotion_program")


def stg_return_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "stg_return_transactions")


# Gold tables.

def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "dim_date")


def dim_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "dim_employees")


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "dim_customers")


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "dim_products")


def dim_distributors(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "dim_distributors")


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "fact_sales")


def fact_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "fact_targets")


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "fact_returns")


def mart_sales_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "mart_sales_vs_target")


def mart_distributor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_table(spark, data_dir, "mart_distributor_performance")


# Data-quality checks.

def null_key_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.null_key_counts(models(spark, data_dir))


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.duplicate_key_report(models(spark, data_dir))


def repeated_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.repeated_key_report(models(spark, data_dir))


def exactly_one_flag_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.exactly_one_flag_check(models(spark, data_dir))


def fact_orphan_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.fact_orphan_counts(models(spark, data_dir))


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.layer_row_reconciliation(models(spark, data_dir))


def target_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.target_coverage_check(models(spark, data_dir))


def raw_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.raw_key_profile(models(spark, data_dir))


def top_target_version_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.top_target_version_groups(models(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.data_quality_report(models(spark, data_dir))


# Analytical queries.

def sales_by_team_at_sale_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_by_team_at_sale_time(models(spark, data_dir))


def monthly_sales_by_region_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.monthly_sales_by_region_channel(models(spark, data_dir))


def fiscal_year_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.fiscal_year_sales_summary(models(spark, data_dir))


def net_sales_after_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.net_sales_after_returns(models(spark, data_dir))


def return_rate_by_product(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.return_rate_by_product(models(spark, data_dir))


def top_customers_by_net_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.top_customers_by_net_sales(models(spark, data_dir))


def promotion_window_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.promotion_window_sales(models(spark, data_dir))


def promotion_cost_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.promotion_cost_efficiency(models(spark, data_dir))


def distributor_sell_in_vs_sell_out(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_sell_in_vs_sell_out(models(spark, data_dir))


def distributor_monthly_fill_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_monthly_fill_rate(models(spark, data_dir))


def ontime_rate_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.ontime_rate_by_region(models(spark, data_dir))


def target_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.target_revision_history(models(spark, data_dir))


def sales_vs_target_by_team(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_vs_target_by_team(models(spark, data_dir))


def customers_without_territory(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.customers_without_territory(models(spark, data_dir))


def late_arriving_sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.late_arriving_sales_lines(models(spark, data_dir))


def employee_region_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.employee_region_changes(models(spark, data_dir))


def employee_territory_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.employee_territory_coverage(models(spark, data_dir))


def distributor_tier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.distributor_tier_summary(models(spark, data_dir))


def sales_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.sales_by_weekday(models(spark, data_dir))


def product_category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.product_category_monthly_sales(models(spark, data_dir))


def delivery_delay_by_distributor(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.delivery_delay_by_distributor(models(spark, data_dir))


def returns_by_reason_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.returns_by_reason_month(models(spark, data_dir))


def approx_distinct_customers_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_distinct_customers_by_month(models(spark, data_dir))


def approx_net_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return analytics.approx_net_amount_quantiles(models(spark, data_dir))


products_bought_together = over_folder(customers.products_bought_together)
customer_cohort_retention = over_folder(customers.customer_cohort_retention)
sales_outside_territory = over_folder(customers.sales_outside_territory)
return_claim_check = over_folder(customers.return_claim_check)
volume_and_new_customer_targets = over_folder(customers.volume_and_new_customer_targets)
product_margin_by_month = over_folder(finance.product_margin_by_month)
receivables_ageing = over_folder(finance.receivables_ageing)
customer_product_suggestions = over_folder(suggestions.customer_product_suggestions)
sales_restatement_by_month_end = over_folder(restatement.sales_restatement_by_month_end)
product_demand_forecast = over_folder(forecast.product_demand_forecast)


def distributor_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distributors as a true type-2 dimension, overwritten on each run."""
    history_table = history.distributor_history(models(spark, data_dir))
    return warehouse_for(spark, data_dir).overwrite(history_table, "dwh", "distributor_history")


def silver_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every fault of the raw tables; silver is built from the rows without any."""
    return quarantine.build_silver_with_quarantine(models(spark, data_dir), warehouse_for(spark, data_dir, "quarantine"))


# Ingestion from the file drop.

def ingestor(spark: SparkSession, data_dir: str, job: str, batch_id: str | None = None,
             loaded_at: dt.datetime | None = None) -> ingest.Ingestor:
    """An ingestor for one run: a new batch at the current time unless given.

    Every run adds its own batch, so nothing an earlier run loaded is replaced.
    Passing the batch id of a stopped run replays that batch alone.
    """
    return ingest.Ingestor(spark, warehouse_for(spark, data_dir, f"ingest-{job}"),
                           batch_id or ingest.new_batch_id(),
                           loaded_at or dt.datetime.now(dt.UTC).replace(tzinfo=None))


def landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "landed_files")


def _ingest_source(spark, data_dir, job, spec, mode, extensions, newest, **run):
    return ingestor(spark, data_dir, job, **run).load_source(
        landed_files(spark, data_dir), spec, mode, extensions, newest)


# Each job takes ``batch_id`` and ``loaded_at`` of the run as optional arguments.

def ingest_sales_files(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "sales", specs.SALES, ingest.CSV, (".csv",), False, **run)


def ingest_return_files(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "returns", specs.RETURNS, ingest.CSV, (".csv",),
                          False, **run)


def ingest_distributor_order_files(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "distributor-orders", specs.DISTRIBUTOR_ORDERS,
                          ingest.CSV, (".csv",), False, **run)


def ingest_target_plan_file(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "target-plan", specs.TARGET_PLAN, ingest.CSV,
                          (".csv",), False, **run)


def ingest_customer_file(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "customers", specs.CUSTOMERS, ingest.CSV,
                          (".csv",), True, **run)


def ingest_distributor_master_file(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "distributors", specs.DISTRIBUTORS, ingest.CSV,
                          (".csv",), True, **run)


def ingest_product_workbook(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "products", specs.PRODUCTS, ingest.DATA_SHEET,
                          (".xlsm",), True, **run)


def ingest_employee_workbook(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "employees", specs.EMPLOYEES,
                          ingest.FIRST_SHEET, (".xlsx",), True, **run)


def ingest_territory_workbook(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "territories", specs.TERRITORIES,
                          ingest.FIRST_SHEET, (".xlsx",), True, **run)


def ingest_promotion_workbook(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return _ingest_source(spark, data_dir, "promotions", specs.PROMOTIONS,
                          ingest.ALL_SHEETS, (".xlsx",), True, **run)


def ingest_inbox_by_prefix(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Route and load the whole inbox; the audit rows of the run."""
    return ingestor(spark, data_dir, "inbox", **run).load_inbox(landed_files(spark, data_dir))


def incremental_inbox_load(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Load the inbox files no earlier batch loaded successfully; the run's audit."""
    return ingestor(spark, data_dir, "incremental", **run).load_inbox(
        landed_files(spark, data_dir), only_new=True)


def ingest_log_source_coverage(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Per raw table of the ten routes: successful and failed files, rows loaded."""
    audit = ingest_inbox_by_prefix(spark, data_dir, **run)
    return ingest.source_coverage(spark, audit)


def ingest_wide_targets(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    return ingestor(spark, data_dir, "wide-targets", **run).load_wide_targets(
        landed_files(spark, data_dir))


def target_archive_version_summary(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    loader = ingestor(spark, data_dir, "wide-targets", **run)
    archive = loader.load_wide_targets(landed_files(spark, data_dir))
    return ingest.archive_summary(archive, loader.registry_rows())


def landed_rows_reconciliation(spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Does the load log agree with the rows that the raw tables hold?

    Lands the inbox and the target workbooks in one warehouse, a new one unless given, and
    names its tables in SQL, such as ``raw.ingest_log``.
    """
    warehouse = warehouse or Warehouse.in_shared_dir(spark, f"landed-{uuid.uuid4().hex}")
    warehouse.init_layers(tuple(ingest.STORED_SCHEMAS))
    files = landed_files(spark, data_dir)
    for load in (ingest.Ingestor.load_inbox, ingest.Ingestor.load_wide_targets):
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        load(ingest.Ingestor(spark, warehouse, ingest.new_batch_id(), now), files)
    for table, columns in ingest.STORED_SCHEMAS.items():
        catalog.name_loads(spark, "raw", table, warehouse.path("raw", table), columns)
    return ingest.reconcile_landed_rows(spark.table(f"raw.{ingest.LOG}"), {
        table: spark.table(f"raw.{table}") for table in (*RAW_TABLES, ingest.ARCHIVE)})


# Streaming over the raw sales table.

def _sales_stream(spark: SparkSession, data_dir: str, job: str) -> SalesLines:
    warehouse = warehouse_for(spark, data_dir, f"stream-{job}")
    # As a pattern, the path may name a single file as well as a folder of part files.
    stream = read_raw_sales_stream(spark, f"{data_dir}/sales_transactions.{{parquet}}")
    return run_sales_stream(stream, SalesLines(warehouse), f"{warehouse.root}/_checkpoint")


def streaming_sales_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The silver sales table kept by merging the raw sales stream."""
    return _sales_stream(spark, data_dir, "upsert").silver()


def streaming_monthly_actuals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly net sales per salesperson maintained from the raw sales stream."""
    return _sales_stream(spark, data_dir, "monthly").monthly_actuals()


def streaming_sales_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw sales rows of the landed sales files, loaded as a stream, each file once."""
    warehouse = warehouse_for(spark, data_dir, "stream-files")
    landed = (spark.readStream.schema(landed_files(spark, data_dir).schema)
              .parquet(f"{data_dir}/landed_files.{{parquet}}"))
    return run_sales_file_stream(landed, warehouse, f"{warehouse.root}/_checkpoint").rows(spark)


# Whole-warehouse and incremental dimension jobs.

def warehouse_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all silver and gold tables from raw; one row per stored table."""
    return refresh_warehouse(models(spark, data_dir), warehouse_for(spark, data_dir))


def incremental_warehouse_refresh(spark: SparkSession, data_dir: str,
                                  split: dt.datetime = dt.datetime(2025, 12, 1)) -> DataFrame:
    """How did loads that arrived from ``split`` on change the sales mart?

    A new warehouse takes in the loads before ``split`` and then, in a second refresh, the rest.
    """
    raw = models(spark, data_dir).raw
    tables = IncrementalWarehouse(Warehouse.in_shared_dir(spark, f"increments-{uuid.uuid4().hex}"))
    arrived = F.col("_ingested_at") < F.lit(split.isoformat(" ")).cast("timestamp_ntz")
    tables.refresh(lambda table: raw(table).filter(arrived))
    previous = tables.table("mart_sales_vs_target")
    tables.refresh(raw)
    return sales_mart_with_previous(tables, previous)


def customer_dimension_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-1 customers whose surrogate keys stay the same from run to run."""
    warehouse = warehouse_for(spark, data_dir)
    merged = merges.merge_customers(warehouse, models(spark, data_dir).raw("customer_master"))
    return warehouse.overwrite(merged, "dwh", "dim_customers_merged")


def employee_scd2_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type-2 employees whose surrogate keys stay the same from run to run."""
    warehouse = warehouse_for(spark, data_dir)
    merged = merges.merge_employees(warehouse, models(spark, data_dir).raw("employee_master"))
    return warehouse.overwrite(merged, "dwh", "dim_employees_merged")


def file_drop_to_sales_mart(spark: SparkSession, data_dir: str, **run) -> DataFrame:
    """Sales against target from the files of the drop: land the new ones, rebuild all tables.

    The tables are built from everything landed so far; files that landed before are skipped.
    """
    loader = ingestor(spark, data_dir, "drop-to-mart", **run)
    loader.load_inbox(landed_files(spark, data_dir), only_new=True)
    landed = Models(spark, lambda table: loader.committed(specs.BY_TABLE[table]))
    refresh_warehouse(landed, loader.warehouse)
    return loader.warehouse.read("dwh", "mart_sales_vs_target")


def warehouse_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the raw, staging and dwh tables, and how well it is filled.

    Afterwards SQL finds the tables by name, such as ``raw.customer_master``.
    """
    warehouse = warehouse_for(spark, data_dir)
    refresh_warehouse(models(spark, data_dir), warehouse, run_checks=False)
    names = [("raw", t, table_path(data_dir, t)) for t in RAW_TABLES]
    names += [(layer, t, warehouse.path(layer, t)) for layer, t in BUILD_ORDER]
    for name in names:
        catalog.name_table(spark, *name)
    return catalog.describe_tables(spark, [name[:2] for name in names])


def calendar_checkpoints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fixed calendar expectations and the presence of the three layers."""
    warehouse = warehouse_for(spark, data_dir)
    warehouse.init_layers()
    return quality.calendar_checkpoints(models(spark, data_dir), warehouse.layers())
