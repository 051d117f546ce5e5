"""A similarity join over chosen paths.

Each run splits the rows recursively on sampled tokens of their sets: rows that agree on
the token stay together.  A group small enough is a leaf.  Two rows of similarity s stay
together through d splits with probability s ** d, so the number of runs follows from
the recall wanted at the deepest split.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.links import Compare, compare_blocks, components, in_blocks
from tallyspark.llm.storage import stored

LEAF_ROWS = 256
#: Most rows of a chunk when sketches are compared, and when whole rows are.
SKETCH_CHUNK, ROW_CHUNK = 512, 128


def runs_for(recall: float, agreement: float, levels: int) -> int:
    """Runs after which a pair that agrees on a token with ``agreement`` met with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - agreement ** levels))


def chosen_paths(rows: DataFrame, runs: int, levels: int, leaf_rows: int) -> DataFrame:
    """(id, path, size): the leaf groups of two or more rows, of all runs.

    ``rows`` (stored) has a unique ``id`` and an array ``tokens`` with ``runs * levels``
    sampled tokens.  Leaves of the last level can be larger than ``leaf_rows``.
    """
    active = rows.select("id", "tokens", F.explode(F.sequence(F.lit(0), F.lit(runs - 1))).alias("run"),
                         F.lit(0).cast("long").alias("path"))
    leaves = []
    for level in range(levels):
        active = active.withColumn("path", F.xxhash64(
            "path", "run", F.get("tokens", F.col("run") * levels + level)))
        sizes = stored(active.groupBy("path").agg(F.count("*").alias("size")).filter("size > 1"), "paths")
        kept = active.select("id", "run", "path").join(sizes, "path")
        if level + 1 == levels:
            leaves.append(kept.select("id", "path", "size"))
            break
        kept = stored(kept, "members")
        leaves.append(kept.filter(F.col("size") <= leaf_rows).select("id", "path", "size"))
        crowded = kept.filter(F.col("size") > leaf_rows)
        if crowded.isEmpty():
            break
        active = crowded.select("id", "run", "path").join(rows.select("id", "tokens"), "id")
    out = leaves[0]
    for more in leaves[1:]:
        out = out.unionAll(more)
    return out


def similarity_join(sketches: DataFrame, rows: DataFrame, runs: int, levels: int,
                    may_link: Compare, links: Compare) -> DataFrame:
    """Count each row's links and find what it can reach by them.

    ``rows`` has an ``id`` and what ``links`` compares.  Rows that repeat count as one; rows
    without an id link with nothing, and one row with ``kept`` stands for them.  ``sketches`` has the ``id``
    of each row that can link at all, ``content`` (equal for copies), the sampled
    ``tokens`` and what ``may_link`` compares.  Returns one row for each id of ``rows``:
    ``id``, ``class_id`` (smallest id of its copies), ``n_links`` (other rows linked to
    it, copies included), ``component_id`` (smallest id reachable by links, itself
    included) and ``kept`` (``id`` is that one).

    Copies form a class and take part once.  Sketches are compared within the leaf groups
    of the chosen paths; what may be linked there is connected, and all pairs of a
    connected group are then decided on the rows themselves.
    """
    sketches = stored(sketches.filter("id is not null").dropDuplicates(["id", "content"]), "sketches")
    sketch = [c for c in sketches.columns if c not in ("id", "content")]
    classes = stored(sketches.groupBy("content").agg(
        F.min("id").alias("id"), F.count("*").alias("weight"), *(F.first(c).alias(c) for c in sketch)), "classes")

    paths = in_blocks(chosen_paths(classes, runs, levels, LEAF_ROWS), "path", "size", SKETCH_CHUNK)
    close = components(compare_blocks(paths.join(classes.drop("content"), "id"), may_link))

    sizes = close.groupBy("component").agg(F.count("*").alias("size"))
    members = in_blocks(close.join(sizes, "component").join(classes.select("id", "weight"), "id"),
                        "component", "size", ROW_CHUNK)
    linked = stored(compare_blocks(members.join(rows, "id"), links), "links")
    found = stored(components(linked)
                   .join(linked.groupBy("id").agg(F.sum("n_links").alias("links")), "id")
                   .join(classes.select("id", "content"), "id")
                   .select("content", "component", "links"), "found")

    known = (sketches.select("id", "content")
             .join(classes.select("content", "weight", F.col("id").alias("class_id")), "content")
             .join(found, "content", "left")
             .select("id", "class_id", (F.col("weight") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
                     F.coalesce("component", "class_id").alias("component_id")))
    return (rows.select("id").distinct().join(known, "id", "left")
            .select("id", F.coalesce("class_id", "id").alias("class_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col("id").eqNullSafe(F.col("component_id"))))
