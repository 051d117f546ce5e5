"""Suggested products on hand-worked rows, and against suggesting the most popular ones."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyspark import jobs
from tallyspark.plans.models import Models
from tallyspark.plans.suggestions import customer_product_suggestions
from tallyspark.sources import specs


def models_of(spark, purchases):
    """Made-up order lines of (customer, product, date)."""
    rows = [(f"O{i}", *p) for i, p in enumerate(purchases)]
    df = spark.createDataFrame(rows, "order_id string, customer_id string, product_id string, order_date string")
    raw = df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                      for f in specs.SALES.raw_schema()])
    return Models(spark, lambda table: raw)


def test_products_of_similar_customers_come_first(spark):
    early, late = "2025-09-30", "2025-10-01"
    known = [("c1", "milk", early), ("c1", "milk", early), ("c2", "milk", early), ("c2", "tea", early),
             ("c3", "milk", early), ("c3", "tea", early), ("c4", "rice", early),
             (None, "soap", early), ("", "soap", early)]
    after = [("c1", "tea", late), ("c4", "tea", "2026-01-01"), ("c5", "milk", late)]

    def suggested(purchases, **options):
        result = customer_product_suggestions(models_of(spark, purchases), dt.date(2025, 10, 1), **options)
        return sorted(map(tuple, result.collect()))

    got = suggested(known + after)
    assert got == [
        ("c1", 1, "tea", pytest.approx(2 / 3), True), ("c1", 2, "rice", 0.0, False),
        ("c2", 1, "rice", 0.0, False), ("c3", 1, "rice", 0.0, False),
        ("c4", 1, "milk", 0.0, False), ("c4", 2, "tea", 0.0, False)]
    assert [row[:4] for row in suggested(known)] == [row[:4] for row in got]
    assert suggested(known, k=1) == [(*row[:4], False) for row in got if row[1] == 1]
    assert suggested(after) == []
    assert suggested(known + after, block_rows=1) == got


def test_hits_are_close_to_those_of_popular_products(spark, sf001):
    got = jobs.customer_product_suggestions(spark, sf001).cache()
    pair = ["customer_id", "product_id"]
    lines = Models.from_folder(spark, sf001).columns("stg_sales_transactions", *pair, "order_date").filter(
        "customer_id <> ''")
    known = lines.filter("order_date < '2025-10-01'").select(*pair).distinct()
    later = lines.filter("order_date >= '2025-10-01' AND order_date < '2026-01-01'").select(*pair).distinct()
    popular = known.groupBy("product_id").agg(F.count("*").alias("n"))
    lacking = known.select("customer_id").distinct().join(popular).join(known, pair, "left_anti")
    first = Window.partitionBy("customer_id").orderBy(F.desc("n"), "product_id")
    baseline = lacking.withColumn("r", F.row_number().over(first)).filter("r <= 10")
    assert got.count() == baseline.count()
    assert got.filter("bought_later").count() >= baseline.join(later, pair).count() / 2 - 10
