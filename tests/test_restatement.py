"""Sales at each month-end against silver built from the loads that had arrived by then."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tallyspark.plans import silver
from tallyspark.plans.models import Models
from tallyspark.plans.restatement import sales_restatement_by_month_end
from tallyspark.sources import specs
from tests.conftest import data_root


def raw_lines(spark, rows):
    """Made-up raw lines of (order_id, order_date, net_amount, load time)."""
    df = spark.createDataFrame(rows, "order_id string, order_date string, net_amount string, loaded string")
    df = df.withColumns({"product_id": F.lit("P1"), "_ingested_at": F.col("loaded").cast("timestamp_ntz")})
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in specs.SALES.raw_schema()])


def test_late_lines_and_corrections_move_later_closings_only(spark):
    rows = [("A", "2025-01-10", "100", "2025-01-11 08:00:00"),
            ("B", "2025-01-20", "50", "2025-01-21 08:00:00"),
            ("A", "2025-01-10", "80", "2025-03-02 08:00:00"),   # corrected in March
            ("B", "2025-02-01", None, "2025-04-01 00:00:00"),   # moved to February, no amount
            ("", "2025-01-01", "9", "2025-05-05 08:00:00")]     # no order: only its load month counts
    raw = raw_lines(spark, rows + rows)
    got = sales_restatement_by_month_end(Models(spark, lambda table: raw))
    assert [f.dataType.simpleString() for f in got.schema] == [
        "date", "date", "bigint", "decimal(30,4)", "decimal(31,4)"]

    def row(month, closing, lines, net, change):
        return (dt.date(2025, month, 1), dt.date(2025, closing, 1), lines, Decimal(net),
                None if change is None else Decimal(change))

    assert sorted(map(tuple, got.collect())) == [
        row(1, 1, 2, 150, None), row(1, 2, 2, 150, 0), row(1, 3, 2, 130, -20), row(1, 4, 1, 80, -50),
        row(1, 5, 1, 80, 0), row(2, 4, 1, 0, None), row(2, 5, 1, 0, 0)]
    assert sales_restatement_by_month_end(Models(spark, lambda table: raw.limit(0))).isEmpty()


@pytest.mark.parametrize("closing,following", [("2024-02-01", "2024-03-01"), ("2025-12-01", "2026-01-01")])
def test_a_closing_equals_silver_of_the_loads_so_far(spark, closing, following):
    models = Models.from_folder(spark, os.path.join(data_root(), "sf0.001"))
    arrived = models.raw("sales_transactions").filter(F.col("_ingested_at") < F.lit(following).cast("timestamp_ntz"))
    month = F.trunc("order_date", "month")
    want = (silver.stg_sales_transactions(arrived).filter(month <= F.lit(closing).cast("date"))
            .groupBy(month.alias("sales_month")).agg(F.count("*"), F.coalesce(F.sum("net_amount"), F.lit(0))))
    got = sales_restatement_by_month_end(models).filter(F.col("closing_month") == F.lit(closing).cast("date"))
    assert sorted(map(tuple, got.select("sales_month", "line_count", "net_sales").collect())) == sorted(
        map(tuple, want.collect()))
