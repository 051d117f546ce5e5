"""Latest-row selection: keep or flag the first row per key in a given order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import shared_dir


# Words of 64 bits in which repeated keys are marked: 16 MB at most.
REPEAT_WORDS = 1 << 20


def load_order() -> list[Column]:
    """Load order of the raw layer: the newest load, then the greatest file
    name, then the greatest batch id comes first."""
    return [F.col("_ingested_at").desc_nulls_last(),
            F.col("_source_file").desc_nulls_last(),
            F.col("_batch_id").desc_nulls_last()]


def keep_latest(df: DataFrame, keys: Sequence[str],
                order: Sequence[Column] | None = None) -> DataFrame:
    """One row per key: the first in ``order``.

    A ranking window filtered to rank 1.  Catalyst plans it as a
    ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps
    one row per key before shipping, so a key repeated millions of times
    (a file replayed over and over) reaches its reducer as one row per task.
    Unlike ``dropDuplicates`` the winner is defined, and the whole winning
    row is kept.

    Rows of key columns alone are equal within a key, so they need no order and no sort. They are
    dealt to all shuffle partitions: keys compress so well that partitions merged by their size
    would give one task many millions of them.
    """
    if set(df.columns) == set(keys):
        partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        return df.repartition(partitions, *keys).dropDuplicates(list(keys))
    w = Window.partitionBy(*keys).orderBy(*(order or load_order()))
    return (df.withColumn("_rank", F.row_number().over(w))
              .filter(F.col("_rank") == 1)
              .drop("_rank"))


def split_by_repeats(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key no other row has, and the rest; no whole row is shuffled.

    Hashes of repeated keys are marked in a bitmap of fixed size, which every task gets.  A key
    that shares its bit with a repeated one goes to the rest, so the first part is always right.
    """
    place = F.pmod(F.xxhash64(*keys), F.lit(64 * REPEAT_WORDS))
    word, bit = F.shiftright(place, 6).alias("_word"), (place % 64).cast("int").alias("_bit")
    repeated = (df.select(F.xxhash64(*keys).alias("_hash"), word, bit).groupBy("_hash", "_word", "_bit")
                .agg(F.count(F.lit(1)).alias("_rows")).filter("_rows > 1"))
    marks = repeated.groupBy("_word").agg(F.bit_or(F.expr("shiftleft(1L, _bit)")).alias("_marks"))
    marked = df.select("*", word, bit).join(F.broadcast(marks), "_word", "left")
    again = F.coalesce(F.getbit("_marks", "_bit"), F.lit(0)) == 1
    return marked.filter(~again).select(*df.columns), marked.filter(again).select(*df.columns)


def flag_latest(df: DataFrame, keys: Sequence[str], greatest_first: Sequence[str],
                flag: str = "is_latest") -> DataFrame:
    """Keep every row; ``flag`` is true for exactly one row per key: the first
    by ``greatest_first`` columns, each descending with NULLs last.

    No window gathers a key.  Rows get an id (checkpointed, so it is fixed);
    each key's winner is the maximum of (order columns, id), found by
    aggregation with a map-side partial step, and rows are flagged by a join
    on the unique id, which no hot key or pile of copies can skew.
    """
    shared_dir(df.sparkSession)
    tagged = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    # Struct ordering puts NULL fields first, so the maximum has them last.
    rank = F.struct(*[F.col(c) for c in greatest_first], F.col("_row"))
    winners = (tagged.groupBy(*keys).agg(F.max(rank).alias("_win"))
               .select(F.col("_win._row").alias("_row"), F.lit(True).alias(flag)))
    return (tagged.join(winners, "_row", "left")
                  .withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
                  .drop("_row"))
