"""Operator-level cases: strict casts, exact rounding, checks that must fire, laws."""

import datetime as dt
import decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PySparkException
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark.functions.measures import achievement_pct, target_variance
from tallyspark.operators.cleaning import cast_columns, require_non_blank
from tallyspark.operators.latest import flag_latest, keep_latest
from tallyspark.plans import quality
from tallyspark.plans.models import Models

D = decimal.Decimal


def test_strict_casts_accept_clean_text(spark):
    df = spark.createDataFrame([("2024-02-29", "07", "7.5", ""), (None, " 3", "12500", "x")],
                               "d string, i string, n string, s string")
    rows = cast_columns(df, [("d", "date"), ("i", "int"), ("n", "dec")]).collect()
    assert rows[0].d == dt.date(2024, 2, 29) and rows[0].i == 7 and rows[0].n == D("7.5")
    assert rows[0].s == ""  # text keeps ''
    assert rows[1].d is None and rows[1].i == 3


@pytest.mark.parametrize("kind,value", [("date", "2024"), ("date", "2024-02-30"),
                                        ("date", "45292"), ("int", "3.0"), ("dec", "abc")])
def test_strict_casts_fail_the_job(spark, kind, value):
    df = spark.createDataFrame([(value,)], "v string")
    with pytest.raises(PySparkException):
        cast_columns(df, [("v", kind)]).collect()


@pytest.mark.parametrize("kind", ["date", "int", "dec"])
def test_strict_casts_parse_a_value_once(spark, kind):
    plan = cast_columns(spark.createDataFrame([("",)], "v string"), [("v", kind)])._jdf.queryExecution().analyzed()
    assert plan.toString().count("cast(v#") == 1


def test_blank_keys_are_dropped_but_a_space_is_kept(spark):
    df = spark.createDataFrame([("a",), ("",), (None,), (" ",)], "k string")
    assert sorted(r.k for r in require_non_blank(df, ["k"]).collect()) == [" ", "a"]


@pytest.mark.parametrize("actual,target,pct", [
    ("624999.9999", "10000000", "6.2"), ("62.5", "1000", "6.3"), ("-62.5", "1000", "-6.3"),
    ("125", "2000", "6.3"), ("300", "0", None), ("50", None, None), ("1", "3", "33.3"),
    ("2", "3", "66.7"), ("0.0005", "1", "0.1"), ("-0.0004", "1", "0.0")])
def test_achievement_rounds_half_away_from_zero_exactly(spark, actual, target, pct):
    schema = "a decimal(30,4), t decimal(20,4)"
    df = spark.createDataFrame([(D(actual), D(target) if target else None)], schema)
    got = df.select(achievement_pct(F.col("a"), F.col("t")).alias("p")).first().p
    assert got == (D(pct) if pct is not None else None)


def test_variance_is_signed_and_missing_target_is_zero(spark):
    df = spark.createDataFrame([(D("125"), D("2000")), (D("50"), None)],
                               "a decimal(30,4), t decimal(20,4)")
    got = [r.v for r in df.select(target_variance(F.col("a"), F.col("t")).alias("v")).collect()]
    assert got == [D("-1875.00"), D("50.00")]


def test_checks_fire_on_broken_input(spark):
    rows = spark.createDataFrame([("K1", "a", True), ("K1", "b", True), (None, "c", False),
                                  ("K2", "d", False)], "k string, v string, f boolean")
    assert quality.null_key_count(rows, "t", "k").first().null_count == 1
    assert [r.k for r in quality.duplicate_keys(rows, ["k"]).collect()] == ["K1"]
    flagged = {r.k: r.flagged_count for r in quality.exactly_one(rows, ["k"], "f").collect()}
    assert flagged == {"K1": 2, None: 0, "K2": 0}
    fact = spark.createDataFrame([(1, None, 3), (None, 2, None)],
                                 "customer_sk long, product_sk long, employee_sk long")
    orphans = quality.orphan_counts(fact).first()
    assert (orphans.orphan_customers, orphans.orphan_products, orphans.orphan_employees,
            orphans.fact_rows) == (1, 1, 1, 2)


def test_clean_warehouse_passes_every_blocking_check(spark, sf001):
    report = quality.data_quality_report(Models.from_folder(spark, sf001)).collect()
    assert len(report) == 21
    failing = {(r.check_name, r.table_name) for r in report if not r.passed}
    # Orphans are real in this data (ids missing from the masters); the
    # others hold on clean input.
    assert all(check == "orphan" or table == "stg_employees" for check, table in failing)


loads = st.lists(st.tuples(st.sampled_from(["K1", "K2", "K3"]),
                           st.integers(min_value=0, max_value=3),
                           st.sampled_from(["f1", "f2"]),
                           st.integers(min_value=0, max_value=9)),
                 min_size=1, max_size=12)


@settings(max_examples=8, deadline=None)
@given(loads, st.randoms())
def test_latest_ignores_order_and_repeats(spark, rows, rnd):
    def run(data):
        df = spark.createDataFrame(
            [(k, dt.datetime(2025, 1, 1 + t), f, "b", v) for k, t, f, v in data],
            "k string, _ingested_at timestamp_ntz, _source_file string, _batch_id string, "
            "v int")
        order = [F.col("_ingested_at").desc(), F.col("_source_file").desc(),
                 F.col("_batch_id").desc(), F.col("v").desc()]
        return sorted(tuple(r) for r in keep_latest(df, ["k"], order).collect())

    shuffled = list(rows)
    rnd.shuffle(shuffled)
    assert run(rows) == run(shuffled) == run(rows + rows)


def test_latest_of_keys_alone_needs_no_sort_and_uses_all_partitions(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), ("a", 2), (None, 1), (None, 1)], "k string, n int")
    kept = keep_latest(df, ["k", "n"])
    assert sorted(map(str, kept.collect())) == sorted(map(str, df.distinct().collect()))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert "Sort" not in plan and "REPARTITION_BY_NUM" in plan


@settings(max_examples=6, deadline=None)
@given(loads)
def test_flag_latest_marks_exactly_one_per_key(spark, rows):
    df = spark.createDataFrame([(k, t, f, v) for k, t, f, v in rows],
                               "k string, t int, f string, v int")
    flagged = flag_latest(df, ["k"], ["t", "f"]).collect()
    assert len(flagged) == len(rows)
    per_key = {}
    for r in flagged:
        per_key[r.k] = per_key.get(r.k, 0) + int(r.is_latest)
    assert set(per_key.values()) == {1}
    for r in flagged:
        if r.is_latest:
            assert (r.t, r.f) == max((t, f) for k, t, f, _ in rows if k == r.k)


def test_scd2_intervals_never_overlap_and_fact_keeps_rows(spark, sf001):
    m = Models.from_folder(spark, sf001)
    dim = m["dim_employees"]
    w = Window.partitionBy("employee_id").orderBy("employee_sk")
    overlaps = (dim.withColumn("next_from", F.lead("effective_from").over(w))
                .filter(F.col("effective_to").isNull() & F.col("next_from").isNotNull()
                        | (F.col("effective_to") >= F.col("next_from"))))
    assert overlaps.count() == 0
    assert m["fact_sales"].count() == m["stg_sales_transactions"].count()
    fact_total = (m["fact_sales"].filter(F.col("employee_id").isNotNull())
                  .agg(F.sum("net_amount")).first()[0])
    mart_total = m["mart_sales_vs_target"].agg(F.sum("actual_sales")).first()[0]
    assert fact_total == mart_total


def test_rejected_rows_name_the_failing_columns(spark):
    from tallyspark.operators.cleaning import rejected_rows

    df = spark.createDataFrame([("1", "2024-01-02", "7"), ("2", "2024", "x"),
                                ("3", "", None)], "id string, d string, n string")
    bad = {r.id: r.rejected_columns
           for r in rejected_rows(df, [("d", "date"), ("n", "dec")]).collect()}
    assert bad == {"2": ["d", "n"]}


def test_rows_whose_key_comes_once_are_told_apart(spark):
    from tallyspark.operators.latest import split_by_repeats

    df = spark.createDataFrame([("a", 1), ("a", 2), ("b", 3), (None, 4), (None, 5)], "k string, v int")
    once, rest = split_by_repeats(df, ["k"])
    assert [tuple(r) for r in once.collect()] == [("b", 3)]
    assert sorted(r.v for r in rest.collect()) == [1, 2, 4, 5]
