"""All loads in one warehouse, by name in SQL, and the load log against the rows landed."""

import tempfile

from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import ingest


def test_log_agrees_with_landed_rows(spark, sf0001):
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="landed-"))
    once = jobs.landed_rows_reconciliation(spark, sf0001, warehouse)
    first = {(r.table_name, r.source_file): r for r in once.collect()}
    assert all(r.matches for r in first.values())
    assert any(r.failed_loads for r in first.values())
    assert {name for name, _ in first} == {*ingest.STORED_SCHEMAS} - {ingest.LOG, ingest.REGISTRY}
    for table in (ingest.LOG, ingest.ARCHIVE, ingest.REGISTRY):
        assert spark.sql(f"SELECT count(*) FROM raw.{table}").first()[0] > 0

    twice = jobs.landed_rows_reconciliation(spark, sf0001, warehouse).collect()
    assert len(twice) == len(first)
    for row in twice:
        before = first[row.table_name, row.source_file]
        assert row.matches and row[2:6] == tuple(2 * n for n in before[2:6])

    sales = spark.table("raw.sales_transactions")
    lost = sales.agg(F.min("_source_file")).first()[0]
    tables = {"sales_transactions": sales.filter(F.col("_source_file") != lost)}
    log = spark.table("raw.ingest_log").filter(F.col("source_name") == "sales_transactions")
    checked = ingest.reconcile_landed_rows(log, tables)
    assert [r.source_file for r in checked.filter("NOT matches").collect()] == [lost]
