"""Type-2 dimensions from successive snapshots of a master that keeps no history itself."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.functions.text import normalized_label
from tallyspark.operators.keys import surrogate_key
from tallyspark.operators.latest import keep_latest, load_order
from tallyspark.plans import gold, silver
from tallyspark.plans.models import Models
from tallyspark.sources import specs

_SPACES = " \t\n\r\f\v"


def _fingerprint(columns: Sequence[str]) -> Column:
    """One text that is equal for rows of equal values, whatever their case, spaces and Unicode form."""
    parts = [F.coalesce(F.btrim(F.col(c).cast("string"), F.lit(_SPACES)), F.lit("")) for c in columns]
    return normalized_label(F.concat_ws("\x1f", *parts))


def versions_from_snapshots(rows: DataFrame, key: str, day: str, columns: Sequence[str], first_from: Column) -> DataFrame:
    """Runs of equal snapshots of each ``key`` as versions with their validity.

    ``rows`` has one row per key and ``day``.  A row opens a version unless its ``columns``
    equal those of the day before it.  The first version starts at ``first_from``, later ones on
    their day; each ends the day before the next.  A key missing from a later load stays.
    """
    by_day = Window.partitionBy(key).orderBy(day)
    compared = (rows.withColumn("_values", _fingerprint(columns))
                .withColumn("_before", F.lag("_values").over(by_day)))
    opened = compared.filter(F.col("_before").isNull() | (F.col("_before") != F.col("_values")))
    following = F.lead(day).over(by_day)
    return (opened.withColumn("effective_from", F.when(F.col("_before").isNull(), first_from).otherwise(F.col(day)))
            .withColumn("effective_to", F.date_sub(following, 1))
            .withColumn("is_current", following.isNull()).drop("_values", "_before"))


def distributor_history(models: Models) -> DataFrame:
    """Distributors with their past tiers, channels and other values, from all loads of the master.

    The first version starts when the distributor joined, or at its first load if that was earlier.
    """
    typed = silver.typed(models.raw("distributor_master"), specs.DISTRIBUTORS).withColumn(
        "_day", F.col("_ingested_at").cast("date"))
    columns = gold.DISTRIBUTOR_COLUMNS
    ties = [F.col(c).desc_nulls_last() for c in columns if c != "distributor_id"]
    daily = keep_latest(typed, ["distributor_id", "_day"], load_order() + ties)
    joined = F.when(F.col("join_date").isNotNull(), F.least("join_date", "_day"))
    versions = versions_from_snapshots(daily, "distributor_id", "_day",
                                       [c for c in columns if c != "distributor_id"], joined)
    numbered = surrogate_key(versions, ["distributor_id", "_day"], "distributor_sk")
    return numbered.select("distributor_sk", *columns, "effective_from", "effective_to", "is_current")
