"""The incremental refresh against a full rebuild."""

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans.increments import SLICES, IncrementalWarehouse
from tallyspark.plans.models import Models
from tallyspark.plans.warehouse import Warehouse
from tests.compare import rows_of_spark
from tests.conftest import data_root

SURROGATES = {"customer_sk", "product_sk", "employee_sk", "distributor_sk"}


def before(raw, day):
    return lambda table: raw(table).filter(F.col("_ingested_at") < F.lit(day).cast("timestamp_ntz"))


def comparable(name, read):
    """A table's rows; surrogate keys are replaced by what they lead to, as their values are open."""
    df = read(name)
    if name == "fact_sales":
        for dim, sk, columns in (("dim_customers", "customer_sk", ["customer_id"]),
                                 ("dim_products", "product_sk", ["product_id"]),
                                 ("dim_employees", "employee_sk", ["employee_id", "effective_from", "version"])):
            found = read(dim).select(sk, F.struct(*columns).cast("string").alias(f"by_{sk}"))
            df = df.join(found, sk, "left")
    return rows_of_spark(df.select(*sorted(set(df.columns) - SURROGATES)))


def assert_like_rebuild(tables, raw, names=tuple(SLICES)):
    rebuilt = Models(tables.spark, raw)
    for name in SLICES:  # as in a full refresh, each table reads the whole rows of earlier ones
        rebuilt.put(name, rebuilt[name])
    for name in names:
        assert tables.table(name).columns == rebuilt[name].columns, name
        assert comparable(name, tables.table) == comparable(name, rebuilt.__getitem__), name
        for sk in SURROGATES & set(tables.table(name).columns) if name.startswith("dim_") else ():
            keys = [row[0] for row in tables.table(name).select(sk).collect()]
            assert None not in keys and len(set(keys)) == len(keys), name


@pytest.fixture
def tables(spark):
    return IncrementalWarehouse(Warehouse(spark, tempfile.mkdtemp(prefix="increments-")))


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_refreshes_in_steps_equal_a_rebuild(spark, tables, folder):
    raw = Models.from_folder(spark, os.path.join(data_root(), folder)).raw
    for day in ("2024-03-01", "2025-12-01"):
        assert tables.refresh(before(raw, day))
    assert_like_rebuild(tables, before(raw, "2025-12-01"), ["fact_sales", "mart_sales_vs_target"])
    assert tables.refresh(raw)
    assert_like_rebuild(tables, raw)


def test_stopped_refresh_changes_nothing_and_runs_again(spark, tables, sf0001, monkeypatch):
    raw = Models.from_folder(spark, sf0001).raw
    tables.refresh(before(raw, "2025-12-01"))
    mart = rows_of_spark(tables.table("mart_sales_vs_target"))
    replace = IncrementalWarehouse._replace

    def stop(self, name, *rest):
        if name == "mart_sales_vs_target":
            raise RuntimeError("stopped")
        replace(self, name, *rest)

    with monkeypatch.context() as patch:
        patch.setattr(IncrementalWarehouse, "_replace", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            tables.refresh(raw)
    again = IncrementalWarehouse(tables.warehouse)
    assert rows_of_spark(again.table("mart_sales_vs_target")) == mart
    assert again.refresh(raw)
    assert_like_rebuild(again, raw, ["stg_employees", "dim_employees", "fact_sales", "mart_sales_vs_target"])


def test_old_loads_are_not_read_again(spark, tables, sf0001):
    raw = Models.from_folder(spark, sf0001).raw
    day = F.lit("2025-12-01").cast("timestamp_ntz")
    tables.refresh(before(raw, "2025-12-01"))

    def spoiled(table):  # a malformed year or date in an old row would fail the refresh
        bad = {"sales_transactions": "order_date", "sales_target_plan_raw": "year"}.get(table)
        rows = raw(table)
        return rows.withColumn(bad, F.when(F.col("_ingested_at") < day, "bad").otherwise(F.col(bad))) if bad else rows

    assert tables.refresh(spoiled)
    assert_like_rebuild(tables, raw, ["fact_sales", "fact_targets"])
    done = dict(tables._slices)
    assert not tables.refresh(raw)
    assert tables._slices == done


def test_split_changes_only_previous_sales(spark, sf0001):
    early, late = (jobs.incremental_warehouse_refresh(spark, sf0001, dt.datetime(year, 6, 1)) for year in (2023, 2030))
    assert rows_of_spark(early.drop("previous_sales")) == rows_of_spark(late.drop("previous_sales"))
    assert late.filter("NOT previous_sales <=> actual_sales").isEmpty()
    assert early.filter("previous_sales IS NULL").count() > 0
