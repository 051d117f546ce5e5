"""Gap-free surrogate keys numbered in a global order, without a single-task sort.

An unpartitioned ``row_number()`` window moves every row into one task.  Here
the rows are range-partitioned and sorted within partitions, each row gets
its position inside its partition, and a tiny table of per-partition counts
(one row per partition, so its size is bounded by the partition count) turns
positions into global numbers.  The ranged data is checkpointed first so the
counting job and the numbering job see the same partition boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.session import shared_dir

_PART = "_sk_part"
_LOCAL = "_sk_local"


def _as_columns(order_by: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order_by]


def surrogate_key(df: DataFrame, order_by: Sequence[Column | str], name: str,
                  num_partitions: int | None = None, offset: Column | int = 0) -> DataFrame:
    """Add ``name`` = 1, 2, 3, ... (plus ``offset``) in ``order_by`` order, as bigint.

    Rows tied on every ordering column get distinct, adjacent numbers in an
    unspecified order.  The new column comes first.
    """
    spark = df.sparkSession
    order = _as_columns(order_by)
    if isinstance(offset, int):
        offset = F.lit(offset)
    keep = [c for c in df.columns if c != name]
    shared_dir(spark)  # checkpoints need the session's shared folder
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(num_partitions, *order)
                .sortWithinPartitions(*order)
                .withColumn(_PART, F.spark_partition_id())
                # monotonically_increasing_id is (partition << 33) + position.
                .withColumn(_LOCAL, F.monotonically_increasing_id()
                            - F.shiftleft(F.col(_PART).cast("long"), 33)))
    ranged = ranged.checkpoint(eager=True)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (ranged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_sk_rows"))
                     .withColumn("_sk_base", F.coalesce(F.sum("_sk_rows").over(before),
                                                        F.lit(0)))
                     .select(_PART, "_sk_base"))
    numbered = (ranged.join(F.broadcast(offsets), _PART)
                      .withColumn(name, (F.col("_sk_base") + F.col(_LOCAL) + 1 + offset)
                                  .cast("long")))
    return numbered.select(name, *keep)
