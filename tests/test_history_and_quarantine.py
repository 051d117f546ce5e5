"""Distributor versions and quarantined rows, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.plans.history import distributor_history
from tallyspark.plans.models import Models
from tallyspark.plans.quarantine import build_silver_with_quarantine
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources import specs
from tests.compare import rows_of_spark


def models_of(spark, rows):
    """Models over raw rows given as (spec, load time, values)."""
    def read(table):
        spec = specs.BY_TABLE[table]
        own = [(*(values.get(n) for n in spec.names), "f.csv", "local", loaded, "b") for s, loaded, values in rows if s is spec]
        return spark.createDataFrame(own, spec.raw_schema())
    return Models(spark, read)


def load(day, hour=0, **values):
    return specs.DISTRIBUTORS, dt.datetime(2025, 1, day, hour), {"distributor_id": "D1", "join_date": "2024-05-01", **values}


LOADS = [load(1, tier="Gold", region="Miền Bắc"), load(2, tier=" GOLD ", region="MIỀN BẮC", email=""),
         load(3, 1, tier="Bronze"), load(3, 9, tier="Silver"), load(5, tier="Gold", region="Miền Bắc"),
         load(1, distributor_id="D2", join_date="2025-03-01"), load(4, distributor_id="D3", join_date=""),
         load(9, distributor_id="D3", join_date="", credit_limit="5"), load(9, distributor_id="")]


@pytest.mark.parametrize("times", [1, 2])
def test_each_change_opens_a_version(spark, times):
    found = distributor_history(models_of(spark, LOADS * times)).collect()
    day = dt.date
    assert sorted((r.distributor_id, r.tier or "", str(r.effective_from), str(r.effective_to), r.is_current)
                  for r in found) == sorted([
        ("D1", "Gold", str(day(2024, 5, 1)), str(day(2025, 1, 2)), False),
        ("D1", "Silver", str(day(2025, 1, 3)), str(day(2025, 1, 4)), False),
        ("D1", "Gold", str(day(2025, 1, 5)), "None", True),
        ("D2", "", str(day(2025, 1, 1)), "None", True),
        ("D3", "", "None", str(day(2025, 1, 8)), False),
        ("D3", "", str(day(2025, 1, 9)), "None", True)])
    assert sorted(r.distributor_sk for r in found) == [1, 2, 3, 4, 5, 6]


def test_faults_are_reported_and_sound_rows_enter_silver(spark, tmp_path):
    loaded = dt.datetime(2025, 1, 1)

    def sale(order, **values):
        return specs.SALES, loaded, {"order_id": order, "product_id": "P", "order_date": "2024-02-29", **values}

    rows = [sale("ok", quantity=" +7.5 ", order_date=" 2024-02-29", order_year="07"), sale(" ", quantity=""),
            sale("", order_date="2023-02-29"), sale("a", quantity=" ", order_year="7.0"), sale("b", quantity="1e3"),
            sale("c", quantity="12345678901234567"), sale("c", quantity="1234567890123456.7"), sale("d", order_date="2024"),
            sale("twice", product_id=None), sale("twice", product_id=None),
            (specs.PRODUCTS, loaded, {"product_id": "P1", "unit_price": "free"})]
    warehouse = Warehouse(spark, str(tmp_path))
    found = build_silver_with_quarantine(models_of(spark, rows), warehouse)
    assert sorted((r.table_name[:5], r.column_name, r.reason, r.value or "") for r in found.collect()) == sorted([
        ("sales", "order_id", "missing", ""), ("sales", "order_date", "malformed", "2023-02-29"),
        ("sales", "quantity", "malformed", " "), ("sales", "order_year", "malformed", "7.0"),
        ("sales", "quantity", "malformed", "1e3"), ("sales", "quantity", "malformed", "12345678901234567"),
        ("sales", "order_date", "malformed", "2024"), *[("sales", "product_id", "missing", "")] * 2,
        ("produ", "unit_price", "malformed", "free")])
    silver = warehouse.read("staging", "stg_sales_transactions").select("order_id", "order_date", "order_year", "quantity")
    assert {r[0]: r[1:] for r in silver.collect()} == {
        "ok": (dt.date(2024, 2, 29), 7, Decimal("7.5")), " ": (dt.date(2024, 2, 29), None, None),
        "c": (dt.date(2024, 2, 29), None, Decimal("1234567890123456.7"))}
    assert warehouse.read("staging", "stg_products").count() == 0


def test_silver_is_the_same_without_malformed_values(spark, sf0001, tmp_path):
    models, warehouse = Models.from_folder(spark, sf0001), Warehouse(spark, str(tmp_path))
    build_silver_with_quarantine(models, warehouse)
    for name in ("stg_sales_transactions", "stg_sales_targets_versioned", "stg_territory_mapping"):
        assert rows_of_spark(warehouse.read("staging", name)) == rows_of_spark(models[name])
