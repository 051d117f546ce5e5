"""Stored tables by name in SQL, and a description of their columns."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _forget_link(spark: SparkSession, name: str) -> None:
    """Remove a name that points to files elsewhere; a table that owns its rows stays."""
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType == "EXTERNAL":
        spark.sql(f"DROP TABLE {name}")


def name_table(spark: SparkSession, schema: str, table: str, path: str) -> None:
    """Let SQL find the Parquet data at ``path`` as ``schema.table``; nothing is copied.

    A name that pointed to other files points to ``path`` from now on.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    _forget_link(spark, f"{schema}.{table}")
    spark.catalog.createTable(f"{schema}.{table}", path=path, source="parquet")


def name_loads(spark: SparkSession, schema: str, table: str, path: str, columns: T.StructType) -> None:
    """Let SQL find a table that is stored as one ``_load=<batch>`` folder a load.

    The table may be empty.  After further loads, call this again.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    name = f"{schema}.{table}"
    _forget_link(spark, name)
    listed = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in columns)
    quoted = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE TABLE {name} ({listed}, `_load` string) USING parquet PARTITIONED BY (`_load`) "
              f"LOCATION '{quoted}'")
    spark.catalog.recoverPartitions(name)


def describe_table(spark: SparkSession, schema: str, table: str) -> DataFrame:
    """One row per column: position, type, rows of the table, and rows with a value.

    An empty text is no value; a space is one.  One pass counts all columns, and only
    texts are compared with the empty one.
    """
    rows = spark.table(f"{schema}.{table}")
    filled = [F.count(F.nullif(F.col(f.name), F.lit("")) if isinstance(f.dataType, T.StringType) else F.col(f.name))
              .alias(f"filled_{i}") for i, f in enumerate(rows.schema)]
    columns = [F.struct(F.lit(f.name).alias("column_name"), F.lit(i + 1).alias("ordinal_position"),
                        F.lit(f.dataType.simpleString()).alias("data_type"), F.col("row_count"),
                        F.col(f"filled_{i}").alias("filled_count")) for i, f in enumerate(rows.schema)]
    counts = rows.agg(F.count(F.lit(1)).alias("row_count"), *filled)
    return counts.select(F.lit(schema).alias("table_schema"), F.lit(table).alias("table_name"),
                         F.inline(F.array(*columns)))


def describe_tables(spark: SparkSession, names: Sequence[tuple[str, str]]) -> DataFrame:
    return reduce(DataFrame.unionByName, [describe_table(spark, *name) for name in names])
