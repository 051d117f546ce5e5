"""Reading the raw tables of a warehouse folder."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tallyspark.sources.specs import BY_TABLE, RawSpec


def table_path(data_dir: str, name: str) -> str:
    """Location of a table stored as ``<name>.parquet`` in ``data_dir``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one stored table; filters and projections push into the scan."""
    return spark.read.parquet(table_path(data_dir, name))


def read_raw(spark: SparkSession, data_dir: str, spec: RawSpec | str) -> DataFrame:
    """Read a raw source table with its declared schema (nothing is inferred).

    Columns are matched by name, so stored column order does not matter.
    """
    if isinstance(spec, str):
        spec = BY_TABLE[spec]
    return spark.read.schema(spec.raw_schema()).parquet(table_path(data_dir, spec.table))
