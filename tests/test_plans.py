"""Physical plans: no nested loops or cartesian products, pushdown and pruning."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyspark.operators.joins import near_facts
from tallyspark.plans import analytics, catalog, gold, quality, silver
from tallyspark.plans.models import BUILD_ORDER, Models
from tallyspark.sources import specs

ANALYTICS = ["sales_by_team_at_sale_time", "monthly_sales_by_region_channel",
             "fiscal_year_sales_summary", "net_sales_after_returns", "return_rate_by_product",
             "top_customers_by_net_sales", "promotion_window_sales",
             "promotion_cost_efficiency", "distributor_sell_in_vs_sell_out",
             "distributor_monthly_fill_rate", "ontime_rate_by_region",
             "target_revision_history", "sales_vs_target_by_team",
             "customers_without_territory", "late_arriving_sales_lines",
             "employee_region_changes", "employee_territory_coverage",
             "distributor_tier_summary", "sales_by_weekday", "product_category_monthly_sales",
             "delivery_delay_by_distributor", "returns_by_reason_month",
             "approx_distinct_customers_by_month", "approx_net_amount_quantiles"]
CHECKS = ["null_key_counts", "duplicate_key_report", "repeated_key_report",
          "exactly_one_flag_check", "fact_orphan_counts", "layer_row_reconciliation",
          "target_coverage_check", "raw_key_profile", "top_target_version_groups",
          "data_quality_report"]
# Queries allowed to run Python: label normalisation (NFC has no Spark function).
PYTHON_OK = {"monthly_sales_by_region_channel", "ontime_rate_by_region",
             "distributor_sell_in_vs_sell_out",
             "returns_by_reason_month", "approx_net_amount_quantiles"}


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def models(spark, sf0001):
    return Models.from_folder(spark, sf0001)


def frames(models):
    for _, name in BUILD_ORDER:
        yield name, models[name]
    for name in ANALYTICS:
        yield name, getattr(analytics, name)(models)
    for name in CHECKS:
        yield name, getattr(quality, name)(models)


def test_no_nested_loops_and_python_only_where_needed(models):
    for name, df in frames(models):
        plan = plan_of(df)
        assert "NestedLoopJoin" not in plan, name
        assert "CartesianProduct" not in plan, name
        if name not in PYTHON_OK:
            assert "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan, name


def test_blank_key_filter_reaches_the_scan(models):
    plan = models["stg_sales_transactions"]._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(order_id)" in plan


def test_mart_reads_only_needed_columns(spark, sf0001):
    # The refresh stores silver sales once; the mart then reads few columns of it.
    import tempfile

    from tallyspark.plans.warehouse import Warehouse

    m = Models.from_folder(spark, sf0001)
    warehouse = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"))
    m.put("stg_sales_transactions",
          warehouse.overwrite(m["stg_sales_transactions"], "staging",
                              "stg_sales_transactions"))
    plan = plan_of(m["mart_sales_vs_target"])
    scan = [line for line in plan.splitlines() if "stg_sales_transactions" in line
            and "ReadSchema" in line][0]
    read = scan.split("ReadSchema: struct<")[1]
    assert "customer_id" not in read and "payment_method" not in read
    assert "net_amount" in read


def test_point_in_time_join_keeps_the_equality(models):
    plan = plan_of(models["fact_sales"])
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_latest_row_is_limited_before_the_shuffle(models):
    plan = plan_of(models.columns("stg_sales_transactions", "order_date", "employee_id"))
    before = plan[plan.rindex("Exchange"):]
    assert "WindowGroupLimit" in before and "Partial" in before


def test_distributed_latest_flag_has_no_window(spark, sf0001):
    plan = plan_of(Models.from_folder(spark, sf0001)["stg_sales_targets_versioned"])
    assert "Window" not in plan
    assert "HashAggregate" in plan or "SortAggregate" in plan


def test_queries_over_raw_sales_read_only_their_columns(models):
    plan = plan_of(analytics.approx_distinct_customers_by_month(models))
    read = plan.split("FileScan parquet [")[1].split("]")[0]
    assert {column.split("#")[0] for column in read.split(",")} == {
        "order_id", "product_id", "order_date", "customer_id",
        "_ingested_at", "_source_file", "_batch_id"}


def test_promotions_read_sales_once(models):
    plan = plan_of(analytics.promotion_window_sales(models))
    assert plan.count("sales_transactions.parquet") == 1


def test_quality_report_builds_the_sales_fact_once(models):
    plan = plan_of(quality.fact_findings(models))
    assert plan.count("sales_transactions.parquet") == 2  # the fact, and the silver row count


def test_whole_silver_rows_are_sorted_only_after_the_shuffle(spark):
    raw = spark.createDataFrame([], specs.SALES.raw_schema())
    plan = silver.stg_sales_transactions(raw)._jdf.queryExecution().executedPlan().toString()
    after, _, before = plan.partition("REPARTITION_BY_COL")
    assert "Sort" in after and "Sort" not in before and "REPARTITION_BY_COL" not in before
    # Besides, only hashes of keys and their marks go anywhere.
    others = [line for line in plan.splitlines() if "Exchange" in line and "REPARTITION_BY_COL" not in line]
    assert all("[_word#" in line or "(_word#" in line or "(_hash#" in line or "Broadcast" in line for line in others)


def test_the_check_for_repeated_keys_reads_keys_alone(spark):
    # Made-up lines: the first key comes in two loads, the blank one enters no silver table.
    rows = [("O1", "P1", "2024-01-01"), ("O1", "P1", "2024-01-02"), ("O1", "P2", "2024-01-01"), ("", "P1", "2024-01-01")]
    raw = spark.createDataFrame(rows, "order_id string, product_id string, order_date string")
    schema = specs.SALES.raw_schema()
    lines = raw.select(*[F.col(f.name) if f.name in raw.columns else F.lit(None).cast(f.dataType).alias(f.name)
                         for f in schema])
    keys = silver.silver_model(lines, specs.SALES, ["order_id", "product_id"])
    assert sorted(map(tuple, keys.collect())) == [("O1", "P1"), ("O1", "P2")]
    assert quality.duplicate_keys(keys, ["order_id", "product_id"]).count() == 0
    plan = plan_of(keys)
    assert "Window" not in plan and "_ingested_at" not in plan


def test_sales_lines_stay_in_place_for_their_dimension_keys(spark):
    day = dt.date(2024, 6, 30)
    lines = spark.createDataFrame([("O1", "P1", "C1", "E1", day), ("O2", "P9", None, "E1", day)],
                                  "order_id string, product_id string, customer_id string, employee_id string, "
                                  "order_date date")
    rest = [c for c in gold.FACT_SALES_COLUMNS if c not in (*lines.columns, "date_key") and not c.endswith("_sk")]
    lines = lines.select("*", *[F.lit(None).cast("string").alias(c) for c in rest])
    customers = spark.createDataFrame([("C1", 1)], "customer_id string, customer_sk long")
    products = spark.createDataFrame([("P1", 1)], "product_id string, product_sk long")
    employees = spark.createDataFrame([("E1", 1, day, None)], "employee_id string, employee_sk long, "
                                      "effective_from date, effective_to date")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        fact = gold.fact_sales(lines, customers, products, employees)
        assert "hashpartitioning" not in plan_of(fact)
        found = fact.select("order_id", "customer_sk", "product_sk", "employee_sk").collect()
        assert sorted(map(tuple, found)) == [("O1", 1, 1, 1), ("O2", None, None, 1)]
        assert "Broadcast" not in plan_of(lines.join(near_facts(customers, max_rows=0), "customer_id", "left"))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)


def test_columns_are_described_without_turning_numbers_into_text(spark, tmp_path):
    path = str(tmp_path / "described")
    spark.sql("SELECT * FROM VALUES ('a', 1, DATE'2024-01-01'), ('', NULL, NULL), (' ', 2, NULL) AS t(name, n, d)"
              ).write.parquet(path)
    catalog.name_table(spark, "staging", "described", path)
    told = catalog.describe_table(spark, "staging", "described")
    assert {r.column_name: (r.row_count, r.filled_count) for r in told.collect()} == {
        "name": (3, 2), "n": (3, 2), "d": (3, 1)}
    assert "as string" not in plan_of(told)
