"""Checks and analytical queries against their reference SQL."""

import math
import os

import pytest

from tallyspark import jobs
from tallyspark.plans import expected_sql as X
from tests.compare import assert_same, duck
from tests.conftest import data_root

QUERIES = [
    "null_key_counts", "duplicate_key_report", "repeated_key_report", "exactly_one_flag_check",
    "raw_key_profile",
    "top_target_version_groups",
    "monthly_sales_by_region_channel", "fiscal_year_sales_summary", "net_sales_after_returns",
    "return_rate_by_product", "top_customers_by_net_sales", "promotion_window_sales",
    "distributor_monthly_fill_rate", "ontime_rate_by_region", "target_revision_history",
    "customers_without_territory", "late_arriving_sales_lines",
    "employee_region_changes", "employee_territory_coverage",
    "sales_by_weekday", "delivery_delay_by_distributor",
    "returns_by_reason_month", "promotion_cost_efficiency", "distributor_sell_in_vs_sell_out",
]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference(spark, name, folder):
    data_dir = os.path.join(data_root(), folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same(df, duck(data_dir), getattr(X, name.upper() + "_SQL"), name)


def test_approx_distinct_customers_within_five_percent(spark, sf001):
    got = {(r.year, r.month): r for r in jobs.approx_distinct_customers_by_month(spark, sf001)
           .collect()}
    exact = duck(sf001).execute(
        "SELECT year(order_date), month(order_date), count(*), count(DISTINCT customer_id) "
        "FROM (" + X.STG_SALES_TRANSACTIONS_SQL + ") GROUP BY 1, 2").fetchall()
    assert len(got) == len(exact)
    for y, mth, lines, distinct in exact:
        row = got[(y, mth)]
        assert row.line_count == lines
        assert abs(row.approx_customers - distinct) <= 0.05 * distinct


def test_approx_quantiles_within_rank_band(spark, sf001):
    got = {r.channel: r for r in jobs.approx_net_amount_quantiles(spark, sf001).collect()}
    con = duck(sf001)
    from tests.compare import _label_sql
    rows = con.execute(
        f"SELECT {_label_sql('channel')} AS ch, CAST(net_amount AS DOUBLE) AS v FROM ("
        + X.STG_SALES_TRANSACTIONS_SQL + ") WHERE net_amount IS NOT NULL").fetchall()
    by = {}
    for ch, v in rows:
        by.setdefault(ch, []).append(v)
    assert set(by) == set(got)
    for ch, values in by.items():
        values.sort()
        n = len(values)
        row = got[ch]
        assert row.line_count == n
        for q, est in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            lo = values[min(max(math.ceil((q - 0.01) * n), 1), n) - 1]
            hi = values[min(max(math.ceil((q + 0.01) * n), 1), n) - 1]
            assert lo <= est <= hi
