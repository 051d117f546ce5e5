"""Calendar functions: date spine, fiscal year and day and month names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# The business calendar covered by default, and the first fiscal month.
DEFAULT_START = dt.date(2022, 1, 1)
DEFAULT_END = dt.date(2026, 12, 31)
FISCAL_START_MONTH = 9


def date_spine(spark: SparkSession, start: dt.date, end: dt.date,
               name: str = "date_key") -> DataFrame:
    """One row per day from ``start`` to ``end``, both included.

    Generated as a ``range`` over day offsets, so the days are spread across
    tasks instead of exploding one array in a single row.
    """
    days = (end - start).days + 1
    if days <= 0:
        return spark.range(0).select(F.lit(None).cast("date").alias(name))
    return spark.range(days).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias(name))


def fiscal_year(d: Column, start_month: int = FISCAL_START_MONTH) -> Column:
    """The calendar year if the month is at least ``start_month``, else the year before."""
    return F.when(F.month(d) >= start_month, F.year(d)).otherwise(F.year(d) - 1)


def day_of_week_sunday0(d: Column) -> Column:
    """Sunday = 0 to Saturday = 6 (Spark's ``dayofweek`` gives Sunday = 1)."""
    return F.dayofweek(d) - 1


def padded_name(d: Column, pattern: str, width: int = 9) -> Column:
    """English month or day name, blank-padded on the right to ``width``."""
    return F.rpad(F.date_format(d, pattern), width, " ")


def month_name(d: Column) -> Column:
    return padded_name(d, "MMMM")


def day_name(d: Column) -> Column:
    return padded_name(d, "EEEE")
