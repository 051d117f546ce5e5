"""Distributed surrogate keys and latest flags."""

import os

import pytest

from tallyspark import jobs
from tallyspark.operators.latest import flag_latest
from tallyspark.plans import expected_sql as X
from tests.compare import assert_same, duck
from tests.conftest import data_root


@pytest.mark.parametrize("name,sql", [
    ("dim_customers", X.DIM_CUSTOMERS_SQL), ("dim_employees", X.DIM_EMPLOYEES_SQL),
    ("stg_sales_targets_versioned", X.STG_SALES_TARGETS_VERSIONED_SQL)])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_distributed_paths_match_reference(spark, name, sql, folder):
    data_dir = os.path.join(data_root(), folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql, name)


def test_distributed_flag_marks_one_of_identical_copies(spark):
    rows = [("K1", 1, "a")] * 5 + [("K1", 0, "b"), ("K2", 3, "c"), ("K2", 3, "c")]
    df = spark.createDataFrame(rows, "k string, t int, v string")
    flagged = flag_latest(df, ["k"], ["t"]).collect()
    assert len(flagged) == len(rows)
    winners = sorted((r.k, r.t, r.v) for r in flagged if r.is_latest)
    assert winners == [("K1", 1, "a"), ("K2", 3, "c")]
