"""The sales fact and what is built on it, on hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest

from tallyspark.plans import analytics, quality
from tallyspark.plans.models import Models
from tallyspark.sources import specs

LOADED = dt.datetime(2026, 1, 1)
ROWS = {
    specs.CUSTOMERS: [{"customer_id": "C1"}, {"customer_id": "C2"}],
    specs.PRODUCTS: [{"product_id": "P1", "category": "Milk"}],
    specs.EMPLOYEES: [
        {"employee_id": "E1", "team": "A", "region": "North", "version": "v1", "effective_date": "2024-01-01"},
        {"employee_id": "E1", "team": "B", "region": "South", "version": "v2", "effective_date": "2024-07-01"}],
    specs.SALES: [
        {"order_id": "O1", "product_id": "P1", "customer_id": "C1", "employee_id": "E1",
         "order_date": "2024-06-30", "net_amount": "100", "quantity": "2"},
        {"order_id": "O2", "product_id": "P1", "customer_id": "C9", "employee_id": "E1",
         "order_date": "2024-07-01", "net_amount": "50", "quantity": "1"},
        {"order_id": "O3", "product_id": "P9", "customer_id": "C2", "employee_id": "E2",
         "order_date": "2027-02-01", "net_amount": "7", "quantity": "1"}],
}


@pytest.fixture(scope="module")
def models(spark):
    def read(table):
        spec = specs.BY_TABLE[table]
        rows = [tuple(r.get(n) for n in spec.names) + ("f.csv", "local", LOADED, "b1") for r in ROWS.get(spec, [])]
        return spark.createDataFrame(rows, spec.raw_schema())
    return Models(spark, {s.table: read(s.table) for s in specs.SILVER_ORDER}.__getitem__)


def test_fact_finds_the_employee_version_of_the_day(models):
    rows = models["fact_sales"].select("order_id", "customer_sk", "product_sk", "employee_sk").collect()
    assert sorted(map(tuple, rows)) == [("O1", 1, 1, 1), ("O2", None, 1, 2), ("O3", 2, None, None)]


def test_orphans_are_counted_per_dimension(models):
    assert tuple(quality.fact_orphan_counts(models).first()) == (1, 1, 1, 3)


def test_sales_belong_to_the_team_at_sale_time(models):
    rows = analytics.sales_by_team_at_sale_time(models).collect()
    assert sorted((r.team, r.month, r.net_sales, r.line_count) for r in rows) == [
        ("A", 6, Decimal(100), 1), ("B", 7, Decimal(50), 1)]


def test_category_comes_from_the_product_master(models):
    rows = analytics.product_category_monthly_sales(models).collect()
    assert {(r.category, r.year, r.month): (r.net_sales, r.quantity) for r in rows} == {
        ("Milk", 2024, 6): (100, 2), ("Milk", 2024, 7): (50, 1), (None, 2027, 2): (7, 1)}


def test_weekdays_cover_sales_of_any_year(models):
    rows = analytics.sales_by_weekday(models).collect()
    assert {(r.fiscal_year, r.day_of_week, r.day_name.strip()): r.net_sales for r in rows} == {
        (2023, 0, "Sunday"): 100, (2023, 1, "Monday"): 50, (2026, 1, "Monday"): 7}


def test_layers_reconcile(models):
    counts = {(r.layer, r.table_name): r.row_count for r in quality.layer_row_reconciliation(models).collect()}
    for layer, table in (("raw", "sales_transactions"), ("staging", "stg_sales_transactions"), ("dwh", "fact_sales")):
        assert counts[layer, table] == 3
    assert counts["dwh", "dim_employees"] == 2 and counts["raw", "return_transactions"] == 0


def test_report_names_the_orphans_only(models):
    failed = {(r.check_name, r.table_name): r.violations
              for r in quality.data_quality_report(models).collect() if not r.passed}
    assert failed == {("orphan", f"fact_sales.{k}_sk"): 1 for k in ("customer", "product", "employee")}
