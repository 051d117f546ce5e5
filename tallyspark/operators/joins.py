"""Dimension lookups: equality and point-in-time joins that never fan out.

Dimensions grow with the business, so a broadcast is asked for only up to a fixed
number of rows.  Beyond it the choice is left to the planner's size threshold and to
adaptive execution, which also splits a fact partition skewed on a hot key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

OPEN_END = "9999-12-31"

# Rows of a key and a few numbers or dates that every process may hold: some 250 MB.
BROADCAST_ROWS = 2_000_000


def near_facts(dim: DataFrame, max_rows: int = BROADCAST_ROWS) -> DataFrame:
    """``dim`` marked for broadcast if it has at most ``max_rows`` rows; it is counted for that.

    Joined to it, wide fact rows stay where they are.  The planner's own threshold is in bytes and
    so low that a few hundred thousand keys would send every fact row through a shuffle and a sort.
    Meant for stored dimensions, which are cheap to count, and for joins that read few of their columns.
    """
    return F.broadcast(dim) if dim.count() <= max_rows else dim


def lookup_key(fact: DataFrame, dim: DataFrame, key: str, sk: str) -> DataFrame:
    """Left equi-join adding ``sk``; facts without a dimension row keep NULL.

    The dimension's key must be unique, so the fact's row count is kept.
    """
    return fact.join(dim.select(key, sk), on=key, how="left")


def point_in_time_join(fact: DataFrame, dim: DataFrame, key: str, at: str,
                       columns: list[str], valid_from: str = "effective_from",
                       valid_to: str = "effective_to", how: str = "left") -> DataFrame:
    """Join each fact row to the dimension version valid at ``fact[at]``.

    Valid means equal key and ``valid_from <= at <= valid_to``, a NULL
    ``valid_to`` being open.  This is an interval join, not an as-of join:
    a date after the last interval matches nothing.  The equality stays in
    the condition so the join plans as a hash or sort-merge join with a
    range residual, never a nested loop.
    """
    d = dim.select(F.col(key).alias("_pit_key"), F.col(valid_from).alias("_pit_from"),
                   F.col(valid_to).alias("_pit_to"), *columns)
    cond = ((fact[key] == d["_pit_key"])
            & (fact[at] >= d["_pit_from"])
            & (fact[at] <= F.coalesce(d["_pit_to"], F.lit(OPEN_END).cast("date"))))
    return fact.join(d, cond, how).drop("_pit_key", "_pit_from", "_pit_to")
