"""Queries on customers, margins and debts against reference SQL, and the forecast against the year before."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans import customers_sql
from tallyspark.plans.expected_sql import STG_SALES_TRANSACTIONS_SQL
from tallyspark.plans.forecast import product_demand_forecast
from tallyspark.plans.models import Models
from tests.compare import assert_same, duck
from tests.conftest import data_root

QUERIES = ["products_bought_together", "customer_cohort_retention", "sales_outside_territory", "return_claim_check",
           "volume_and_new_customer_targets", "product_margin_by_month", "receivables_ageing"]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir),
                getattr(customers_sql, name.upper() + "_SQL"), name)


def test_forecast_beats_the_year_before(spark, sf001):
    rows = jobs.product_demand_forecast(spark, sf001).collect()
    before = {(p, m): float(q or 0) for p, m, q in duck(sf001).execute(
        f"SELECT product_id, month(order_date), sum(quantity) FROM ({STG_SALES_TRANSACTIONS_SQL}) "
        "WHERE order_date BETWEEN '2024-10-01' AND '2024-12-31' GROUP BY 1, 2").fetchall()}
    error = sum((r.forecast_quantity - float(r.actual_quantity)) ** 2 for r in rows)
    naive = sum((before.get((r.product_id, r.month), 0) - float(r.actual_quantity)) ** 2 for r in rows)
    assert error < naive
    assert all(r.forecast_quantity >= 0 for r in rows) and len({r.product_id for r in rows}) * 3 == len(rows)


def test_forecast_learns_from_the_past_alone(spark, sf001):
    models = Models.from_folder(spark, sf001)
    past = Models(spark, lambda table: models.raw(table).filter(F.col("order_date") < "2025-10-01"))

    def forecasts(m):
        return {(r.product_id, r.month): r.forecast_quantity
                for r in product_demand_forecast(m, dt.date(2025, 10, 1)).collect()}

    assert forecasts(models) == pytest.approx(forecasts(past))
