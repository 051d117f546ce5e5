"""The two marts and the queries on them, on hand-worked rows."""

import datetime as dt
from decimal import Decimal as D

import pytest

from tallyspark.plans import analytics, quality
from tallyspark.plans.models import Models
from tallyspark.sources import specs
from tests.compare import rows_of_spark

LOADED = dt.datetime(2026, 1, 1)


def sale(order, day, employee, net):
    return {"order_id": order, "product_id": "P", "order_date": day, "employee_id": employee, "net_amount": net}


def target(employee, month, revenue, start="2024-01-01", team="A"):
    return {"employee_id": employee, "year": "2024", "month": month, "target_revenue": revenue, "effective_from": start,
            "team": team, "region": "North"}


def order(number, distributor, gross, delivered, rate, ontime):
    return {"order_id": number, "distributor_id": distributor, "gross_amount": gross, "delivered_amount": delivered,
            "fill_rate_pct": rate, "ontime_delivery": ontime}


ROWS = {
    specs.SALES: [sale("1", "2024-01-05", "E1", "60"), sale("2", "2024-01-31", "E1", "2.5"), sale("3", "2024-02-01", "E1", "9"),
                  sale("4", "2024-01-09", "E2", "-10"), sale("5", "2024-03-01", "E3", "7"), sale("6", "2024-01-09", None, "5")],
    specs.TARGET_PLAN: [target("E1", "1", "500"), target("E1", "1", "1000", "2024-07-01"), target("E2", "1", "80"),
                        target("E3", "3", "0", team="B"), target("E9", "1", "70")],
    specs.DISTRIBUTORS: [{"distributor_id": d, "distributor_name": d.lower(), "tier": t, "channel": "GT"}
                         for d, t in (("D1", "Gold"), ("D2", "Gold"), ("D3", "Silver"))],
    specs.DISTRIBUTOR_ORDERS: [order("1", "D1", "100", "50", "50", "Y"), order("2", "D1", "100", "", "", "yes"),
                               order("3", "D1", "200", "200", "100", "1"), order("4", "D2", "10", "10", "100", "True"),
                               order("5", "D8", "10", "10", "100", "Y")],
}


@pytest.fixture(scope="module")
def models(spark):
    def read(table):
        spec = specs.BY_TABLE[table]
        rows = [(*(r.get(n) for n in spec.names), "f.csv", "local", LOADED, "b") for r in ROWS.get(spec, [])]
        return spark.createDataFrame(rows, spec.raw_schema())
    return Models(spark, read)


def test_sales_meet_the_latest_target_of_their_month(models):
    assert rows_of_spark(models["mart_sales_vs_target"]) == [
        ("E1", 2024, 1, D("62.5"), D(1000), D("-937.5"), D("6.3")),     # 6.25 % rounds away from zero
        ("E1", 2024, 2, D(9), None, D(9), None),
        ("E2", 2024, 1, D(-10), D(80), D(-90), D("-12.5")),
        ("E3", 2024, 3, D(7), D(0), D(7), None)]


def test_months_without_a_target_are_counted(models):
    assert tuple(quality.target_coverage_check(models).first()) == (4, 1, 1)


def test_teams_add_up_sales_and_targets(models):
    assert rows_of_spark(analytics.sales_vs_target_by_team(models)) == [
        ("A", "North", 2024, 1, 2, D("52.5"), D(1080), D("4.9")), ("B", "North", 2024, 3, 1, D(7), D(0), None)]


def test_distributors_without_orders_or_unknown_drop_out(models):
    assert rows_of_spark(models["mart_distributor_performance"]) == [
        ("D1", "d1", "Gold", "GT", 3, D(400), D(250), 75.0, round(2 / 3, 9)), ("D2", "d2", "Gold", "GT", 1, D(10), D(10), 100.0, 1.0)]


def test_tiers_average_their_distributors(models):
    assert rows_of_spark(analytics.distributor_tier_summary(models)) == [
        ("Gold", "GT", 2, 4, D(410), D(260), round(260 / 410, 9), round(5 / 6, 9))]


def test_counting_rows_writes_no_checkpoint(spark, sf0001):
    stored = Models.from_folder(spark, sf0001)
    for counts in (quality.layer_row_reconciliation, quality.duplicate_key_report, quality.top_target_version_groups):
        assert "ExistingRDD" not in counts(stored)._jdf.queryExecution().sparkPlan().toString()
    assert "ExistingRDD" in stored["dim_customers"]._jdf.queryExecution().sparkPlan().toString()
