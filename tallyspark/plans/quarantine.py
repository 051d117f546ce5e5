"""Raw rows that cannot enter silver, with the reason, and silver without them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.cleaning import column_faults, is_sound
from tallyspark.plans.models import Models
from tallyspark.plans.warehouse import Warehouse
from tallyspark.sources.specs import BY_TABLE, RawSpec


def row_faults(raw: DataFrame, spec: RawSpec) -> DataFrame:
    """One row per raw row and column at fault: a required value missing, or one malformed."""
    return raw.select(F.lit(spec.table).alias("table_name"), F.inline(column_faults(spec.columns, spec.required)),
                      "_source_file", "_ingested_at", "_batch_id")


def sound_rows(raw: DataFrame, spec: RawSpec) -> DataFrame:
    return raw.filter(is_sound(spec.columns, spec.required))


def build_silver_with_quarantine(models: Models, warehouse: Warehouse) -> DataFrame:
    """Store all faults and the ten silver tables of the rows without any; returns the faults.

    A malformed value is reported instead of failing the build.
    """
    faults = reduce(DataFrame.unionByName, [row_faults(models.raw(t), spec) for t, spec in BY_TABLE.items()])
    stored = warehouse.overwrite(faults, "staging", "quarantine")
    sound = Models(models.spark, lambda table: sound_rows(models.raw(table), BY_TABLE[table]))
    for spec in BY_TABLE.values():
        warehouse.overwrite(sound[spec.silver], "staging", spec.silver)
    return stored
