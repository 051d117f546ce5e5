"""Type-2 slowly changing dimension built from a table of dated versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.operators.keys import surrogate_key


def scd2_from_versions(df: DataFrame, key: str, start: str, end: str | None,
                       order_by: Sequence[Column], sk: str,
                       effective_from: str = "effective_from",
                       effective_to: str = "effective_to",
                       is_current: str = "is_current") -> DataFrame:
    """Number versions and close each one the day before the next starts.

    Rows with a NULL ``start`` are dropped.  ``sk`` is the row's position in
    ``order_by`` (which must begin with ``key`` and ``start``); the next
    version of a key is the following row in that same order.
    ``effective_to`` is the next start minus one day, else ``end`` (when
    given), else NULL; ``is_current`` is true when there is no next version.

    Because the keys are consecutive in version order, the next version is
    the row numbered ``sk + 1`` when it has the same key.  That is an
    equi-join on a unique number, so an employee with a huge history is
    spread like any other rows instead of landing in one window partition.
    """
    dated = df.filter(F.col(start).isNotNull())
    numbered = surrogate_key(dated, order_by, sk)
    following = numbered.select((F.col(sk) - 1).alias(sk), F.col(key).alias("_next_key"),
                                F.col(start).alias("_next_start"))
    joined = numbered.join(following, sk, "left")
    same = F.col("_next_key").isNotNull() & (F.col("_next_key") == F.col(key))
    nxt = F.when(same, F.col("_next_start"))
    close = F.date_sub(nxt, 1)
    if end is not None:
        close = F.coalesce(close, F.col(end))
    return (joined.withColumn(effective_from, F.col(start))
                  .withColumn(effective_to, close)
                  .withColumn(is_current, ~same)
                  .drop("_next_key", "_next_start"))
