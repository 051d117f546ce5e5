"""Streaming upsert, monthly actuals, dimension merges and the full refresh."""

import os
import tempfile

import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import expected_sql as X
from tallyspark.plans import merges
from tallyspark.plans.models import Models
from tallyspark.plans.refresh import refresh_warehouse
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import specs
from tallyspark.streaming.sales import SalesLines, read_raw_sales_stream, run_sales_stream
from tests.compare import assert_same, duck


def split_sales(data_dir: str, folder: str, replay: bool = True) -> list[str]:
    """Write the raw sales table as one file per source file, newest first."""
    table = pq.read_table(os.path.join(data_dir, "sales_transactions.parquet"))
    loads = sorted(set(zip(table.column("_ingested_at").to_pylist(),
                           table.column("_source_file").to_pylist())), reverse=True)
    paths = []
    for i, (at, name) in enumerate(loads):
        mask = pc.and_(pc.equal(table.column("_ingested_at"), at),
                       pc.equal(table.column("_source_file"), name))
        path = os.path.join(folder, f"part-{i:05d}.parquet")
        pq.write_table(table.filter(mask), path)
        os.utime(path, (1_000_000 + i, 1_000_000 + i))
        paths.append(path)
    if replay:  # the oldest load arrives a second time, last
        path = os.path.join(folder, "part-replay.parquet")
        pq.write_table(pq.read_table(paths[-1]), path)
        os.utime(path, (2_000_000, 2_000_000))
    return paths


def stored_lines(spark) -> SalesLines:
    return SalesLines(Warehouse(spark, tempfile.mkdtemp(prefix="stream-")), folders=5)


def test_stream_in_scrambled_batches_equals_silver(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="raw-sales-")
    split_sales(sf0001, folder)
    lines = stored_lines(spark)
    run_sales_stream(read_raw_sales_stream(spark, folder, files_per_trigger=150), lines,
                     f"{lines.warehouse.root}/checkpoint")
    con = duck(sf0001)
    assert_same(lines.silver(), con, X.STREAMING_SALES_UPSERT_SQL, "upsert")
    assert_same(lines.monthly_actuals(), con, X.STREAMING_MONTHLY_ACTUALS_SQL, "monthly")


def test_stream_restart_gives_same_result(spark, sf0001):
    source = tempfile.mkdtemp(prefix="raw-all-")
    paths = split_sales(sf0001, source, replay=False)
    folder = tempfile.mkdtemp(prefix="raw-arriving-")
    lines = stored_lines(spark)
    half = len(paths) // 2
    for arriving in (paths[:half], paths[half:]):
        for p in arriving:
            os.link(p, os.path.join(folder, os.path.basename(p)))
        run_sales_stream(read_raw_sales_stream(spark, folder, files_per_trigger=200), lines,
                         f"{lines.warehouse.root}/checkpoint")
    assert_same(lines.monthly_actuals(), duck(sf0001), X.STREAMING_MONTHLY_ACTUALS_SQL,
                "monthly after restart")


def test_stream_merges_all_waiting_files_at_once(spark):
    folder = tempfile.mkdtemp(prefix="raw-sales-")
    rows = [(f"O{i}", "E1", "2025-01-05", "1", "2025-02-02") for i in range(6)]
    raw_sales(spark, *rows).repartition(3).write.mode("append").parquet(folder)
    raw_sales(spark, *rows).repartition(3).write.mode("append").parquet(folder)
    batches = []

    class Counted(SalesLines):
        def merge(self, raw, epoch=None):
            batches.append(epoch)
            super().merge(raw, epoch)

    lines = Counted(Warehouse(spark, tempfile.mkdtemp(prefix="stream-")), folders=5)
    run_sales_stream(read_raw_sales_stream(spark, folder), lines, f"{lines.warehouse.root}/checkpoint")
    assert batches == [0] and lines.silver().count() == 6


def raw_sales(spark, *rows):
    """Made-up raw rows of (order_id, employee_id, order_date, net_amount, load day)."""
    names = ["order_id", "employee_id", "order_date", "net_amount", "_batch_id"]
    loads = spark.createDataFrame(rows, [*names]).withColumns({
        "product_id": F.lit("P1"), "customer_id": F.lit("C1"),
        "_ingested_at": F.col("_batch_id").cast("timestamp_ntz")})
    return loads.select(*[F.col(f.name) if f.name in loads.columns
                          else F.lit(None).cast(f.dataType).alias(f.name)
                          for f in specs.SALES.raw_schema()])


def test_replaced_line_moves_its_amount_and_old_loads_change_nothing(spark):
    lines = stored_lines(spark)

    def actuals(*rows):
        lines.merge(raw_sales(spark, *rows))
        return {(r.employee_id, r.year, r.month): int(r.actual_sales)
                for r in lines.monthly_actuals().collect()}

    first = ("O1", "E1", "2025-01-31", "100", "2025-02-02")
    assert actuals(first, ("O2", "E1", "2025-01-05", "7", "2025-02-02")) == {("E1", 2025, 1): 107}
    moved = {("E1", 2025, 1): 7, ("E2", 2025, 2): 90}
    assert actuals(("O1", "E2", "2025-02-01", "90", "2025-02-03")) == moved
    assert actuals(first, ("O1", "E3", "2025-03-01", "1", "2025-02-01")) == moved


def test_interrupted_replacement_is_finished_by_the_next_run(spark):
    lines = stored_lines(spark)
    lines.merge(raw_sales(spark, *[(f"O{i}", "E1", "2025-01-05", "1", "2025-02-02") for i in range(40)]))
    # As if the run had stopped after some folders were taken away: the merge is all that is left.
    after = SalesLines(Warehouse(spark, tempfile.mkdtemp(prefix="stream-")), folders=5)
    after.warehouse.overwrite(lines.warehouse.read("staging", "sales_lines_merged"),
                              "staging", "sales_lines_merged")
    after.publish()
    assert after.silver().count() == 40
    assert int(after.monthly_actuals().first().actual_sales) == 40


def raw_customers(spark, *rows):
    """Made-up raw rows of (customer_id, customer_name, load day)."""
    loads = spark.createDataFrame([(*r[:2], f"2025-01-0{r[2]}") for r in rows],
                                  "customer_id string, customer_name string, day string")
    given = {"customer_id": F.col("customer_id"), "customer_name": F.col("customer_name"),
             "_ingested_at": F.col("day").cast("timestamp_ntz"), "_batch_id": F.col("day")}
    return loads.select(*[given.get(f.name, F.lit(None).cast(f.dataType)).alias(f.name)
                          for f in specs.CUSTOMERS.raw_schema()])


def test_late_load_changes_no_customer_key_and_no_newer_value(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    first = [("C1", "one", 2), ("C5", "five", 2)]
    late = [("C0", "zero", 1), ("C5", "old five", 1)]

    def merged(*rows):
        rows = merges.merge_customers(warehouse, raw_customers(spark, *rows)).collect()
        return {r.customer_id: (r.customer_sk, r.customer_name) for r in rows}

    assert merged() == {}
    assert merged(*first) == {"C1": (1, "one"), "C5": (2, "five")}
    assert merged(*first, *late) == {"C0": (3, "zero"), "C1": (1, "one"), "C5": (2, "five")}
    # A load adds to what is stored; it need not repeat it.
    assert merged(*late) == {"C0": (3, "zero"), "C1": (1, "one"), "C5": (2, "five")}
    assert merged(("C9", "nine", 3), ("C1", "new one", 3)) == {
        "C0": (3, "zero"), "C1": (1, "new one"), "C5": (2, "five"), "C9": (4, "nine")}


def test_customers_survive_a_run_that_stops_while_it_replaces_them(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    merges.merge_customers(warehouse, raw_customers(spark, ("C1", "one", 2)))
    # As if the run had stopped after the table was taken away: the merge beside it is all that is left.
    after = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    after.overwrite(warehouse.read("dwh", "customer_rows_merged"), "dwh", "customer_rows_merged")
    rows = merges.merge_customers(after, raw_customers(spark, ("C2", "two", 3))).collect()
    assert {r.customer_name for r in rows} == {"one", "two"}


def test_employee_versions_arrive_load_by_load(spark):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))

    def merged(day, version, start):
        given = {"employee_id": "E1", "version": version, "effective_date": start, "_ingested_at": f"2025-01-0{day}"}
        raw = spark.range(1).select(*[F.lit(given.get(f.name)).cast(f.dataType).alias(f.name)
                                      for f in specs.EMPLOYEES.raw_schema()])
        return {r.version: (r.employee_sk, str(r.effective_to), r.is_current)
                for r in merges.merge_employees(warehouse, raw).collect()}

    assert merged(1, "v1", "2024-01-01") == {"v1": (1, "None", True)}
    assert merged(2, "v2", "2024-06-01") == {"v1": (1, "2024-05-31", False), "v2": (2, "None", True)}
    assert merged(3, "v2", "2024-07-01") == {"v1": (1, "2024-06-30", False), "v2": (2, "None", True)}


def test_sales_streams_of_an_empty_table_return_no_rows(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="raw-")
    spark.read.parquet(f"{sf0001}/sales_transactions.parquet").limit(0).write.parquet(
        f"{folder}/sales_transactions.parquet")
    silver = jobs.streaming_sales_upsert(spark, folder)
    assert silver.count() == 0 and "order_date" in silver.columns
    assert jobs.streaming_monthly_actuals(spark, folder).count() == 0


def test_employee_merge_replaces_resent_versions(spark, sf001):
    merged = jobs.employee_scd2_merge(spark, sf001)
    assert merged.select("employee_sk").distinct().count() == merged.count()
    assert_same(merged.drop("employee_sk"), duck(sf001), X.EMPLOYEE_SCD2_MERGE_ROWS_SQL,
                "employee merge")


def test_refresh_counts_rerun_and_reload(spark, sf0001):
    root = tempfile.mkdtemp(prefix="wh-")
    warehouse = Warehouse(spark, root)
    counts = refresh_warehouse(Models.from_folder(spark, sf0001), warehouse)
    stored = {(r.layer, r.table_name): r.row_count for r in counts.collect()}
    assert len(stored) == 20
    assert all(warehouse.read(*table).count() == n for table, n in stored.items())
    marts = {n: warehouse.read("dwh", n).collect()
             for n in ("mart_sales_vs_target", "mart_distributor_performance")}
    report = warehouse.read("dwh", "data_quality_report")
    assert report.count() == 21
    checkpoints = warehouse.read("dwh", "calendar_checkpoints").collect()
    assert len(checkpoints) == 6 and all(r.passed for r in checkpoints)

    # Every raw row loaded again, one day later: marts are unchanged.
    def reloaded(table):
        raw = Models.from_folder(spark, sf0001).raw(table)
        later = raw.withColumn("_ingested_at", F.col("_ingested_at") + F.expr("INTERVAL 1 DAY"))
        return raw.unionByName(later)

    again = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    refresh_warehouse(Models(spark, reloaded), again, run_checks=False)
    for name, rows in marts.items():
        assert sorted(map(tuple, again.read("dwh", name).collect()), key=str) == \
            sorted(map(tuple, rows), key=str)


def test_queries_over_a_refreshed_warehouse(spark, sf0001):
    from tallyspark.plans import analytics

    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    refresh_warehouse(Models.from_folder(spark, sf0001), warehouse, run_checks=False)
    stored = Models.from_warehouse(spark, warehouse, sf0001)
    con = duck(sf0001)
    lazy = analytics.sales_by_team_at_sale_time(Models.from_folder(spark, sf0001))
    assert analytics.sales_by_team_at_sale_time(stored).exceptAll(lazy).count() == 0
    assert_same(analytics.monthly_sales_by_region_channel(stored), con,
                X.MONTHLY_SALES_BY_REGION_CHANNEL_SQL, "region over stored tables")


def test_sales_streams_read_one_file_and_a_folder_of_parts(spark, sf0001):
    folder = tempfile.mkdtemp(prefix="raw-")
    spark.read.parquet(f"{sf0001}/sales_transactions.parquet").repartition(3).write.parquet(
        f"{folder}/sales_transactions.parquet")
    one, parts = (jobs.streaming_monthly_actuals(spark, x) for x in (sf0001, folder))
    assert one.count() > 0
    assert one.exceptAll(parts).count() == parts.exceptAll(one).count() == 0


def test_tables_answer_to_their_names_in_sql(spark, sf0001):
    told = {(r.table_schema, r.table_name, r.column_name): r
            for r in jobs.warehouse_data_dictionary(spark, sf0001).collect()}
    assert len({k[:2] for k in told}) == 30
    stored = spark.sql("SELECT count(*) AS n, count(NULLIF(phone, '')) AS phones "
                       "FROM raw.customer_master").first()
    phone = told["raw", "customer_master", "phone"]
    assert (phone.row_count, phone.filled_count) == (stored.n, stored.phones) and stored.n > 0
    assert told["dwh", "fact_sales", "order_id"].ordinal_position == 1
    assert jobs.warehouse_data_dictionary(spark, sf0001).count() == len(told)
