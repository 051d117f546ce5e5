"""Links between similar rows: pairwise comparison in bounded blocks, and components.

Rows that may be similar share a group.  ``in_blocks`` deals each group to tasks of
bounded size so that every pair of a group meets exactly once, whatever the group's size.
``compare_blocks`` decides all pairs of a block at once and returns one row per member:
its links are counted, never written out as pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

#: Prepares a table of whole groups; the result decides all pairs of rows begin..end.
Compare = Callable[[pa.Table], Callable[[int, int], np.ndarray]]


def in_blocks(members: DataFrame, group: str, size: str, limit: int) -> DataFrame:
    """Add ``block``, ``side`` and ``across``; members repeat for each block they visit.

    A group of up to ``limit`` rows (column ``size``) is one block.  A larger one is cut
    into chunks by a hash of ``id``, and each two chunks meet in a block of their own,
    where only pairs across the two count.
    """
    chunks = F.ceil(F.col(size) / limit).cast("int")
    own = F.pmod(F.xxhash64("id", F.lit(7)), chunks).cast("int")
    return (members.withColumn("own", own)
            .withColumn("other", F.explode(F.sequence(F.lit(0), chunks - 1)))
            .withColumn("block", F.xxhash64(group, F.least("own", "other"), F.greatest("own", "other")))
            .withColumn("side", (F.col("own") > F.col("other")).cast("int"))
            .withColumn("across", F.col("own") != F.col("other"))
            .drop("own", "other"))


def whole_groups(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of complete groups from a stream sorted by ``key``, with the groups' bounds."""
    held: list[pa.RecordBatch] = []

    def cut(table: pa.Table) -> np.ndarray:
        return np.flatnonzero(np.diff(table.column(key).to_numpy())) + 1

    for batch in batches:
        if not batch.num_rows:
            continue
        if held and batch.column(key)[-1] == held[-1].column(key)[-1]:
            held.append(batch)
            continue
        table = pa.Table.from_batches([*held, batch])
        bounds = cut(table)
        last = int(bounds[-1]) if len(bounds) else 0
        if last:
            yield table.slice(0, last), np.concatenate([[0], bounds])
        held = table.slice(last).to_batches()
    if held:
        table = pa.Table.from_batches(held)
        yield table, np.concatenate([[0], cut(table), [table.num_rows]])


def local_components(linked: np.ndarray) -> np.ndarray:
    """The smallest row index that each row of a symmetric link matrix can reach."""
    n = len(linked)
    labels = np.arange(n)
    while True:
        best = np.minimum(labels, np.where(linked, labels, n).min(1))
        best = best[best]
        if np.array_equal(best, labels):
            return labels
        labels = best


def _parents(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """The smallest id of each row's component; most blocks of a group agree on it."""
    smallest = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(smallest, labels, ids)
    return smallest[labels]


def _members_once(table: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """``table``, sorted by block and id, without repeated members; and the blocks' bounds."""
    block, ids = table.column("block").to_numpy(), table.column("id").to_numpy()
    again = (block[1:] == block[:-1]) & (ids[1:] == ids[:-1])
    if again.any():
        once = np.append(True, ~again)
        table, block = table.filter(pa.array(once)), block[once]
    return table, np.concatenate([[0], np.flatnonzero(np.diff(block)) + 1, [len(block)]])


def compare_blocks(members: DataFrame, compare: Compare) -> DataFrame:
    """(id, parent, n_links) for each member with a link in one of its blocks.

    ``members`` has ``id``, ``weight``, the columns of ``in_blocks`` and what ``compare``
    reads.  ``n_links`` sums the weights of the linked rows; ``parent`` is the
    smallest id of the same component in the block, so that (id, parent) connects what is linked.
    A member that is there twice counts once.
    """
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, _ in whole_groups(batches, "block"):
            table, bounds = _members_once(table)
            decide = compare(table)
            ids, weight, side = (table.column(c).to_numpy() for c in ("id", "weight", "side"))
            across = table.column("across").to_numpy()
            out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                if end - begin < 2:
                    continue
                linked = decide(begin, end)
                np.fill_diagonal(linked, False)
                if across[begin]:
                    linked &= side[begin:end, None] != side[None, begin:end]
                found = np.flatnonzero(linked.any(1))
                if len(found):
                    linked = linked[np.ix_(found, found)]
                    own = ids[begin:end][found]
                    out.append((own, _parents(local_components(linked), own),
                                linked @ weight[begin:end][found]))
            if out:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.concatenate(x)) for x in zip(*out, strict=True)],
                    ["id", "parent", "n_links"])

    return (members.repartition("block").sortWithinPartitions("block", "id")
            .mapInArrow(task, "id long, parent long, n_links long"))


def components(edges: DataFrame) -> DataFrame:
    """(id, component): the smallest id that each id of ``edges`` (id, parent) reaches.

    An id of a large group has a parent in each block it visits.  It keeps the smallest one,
    and its other parents are tied to that one instead; ids with the same parents do so once.
    So the passes work on a few edges an id, however large its group.

    Every pass takes the smallest label among an id's neighbours and then that label's
    own label, so the distance covered doubles.  Each pass is stored; its joins are plain
    joins of stored rows, which adaptive execution can split at a popular label.
    """
    parents = stored(edges.groupBy("id").agg(F.array_sort(F.collect_set("parent")).alias("parents")), "parents")
    first = F.col("parents")[0]
    few = (parents.select("id", first.alias("parent"))
           .unionAll(parents.select("parents").distinct().select(F.explode("parents").alias("id"), first.alias("parent"))))
    both = stored(few.unionAll(few.select(F.col("parent").alias("id"), F.col("id").alias("parent")))
                  .unionAll(few.selectExpr("id", "id")).distinct(), "edges")
    labels = stored(both.groupBy("id").agg(F.min("parent").alias("component")), "labels")
    while True:
        near = (both.join(labels.withColumnRenamed("id", "parent"), "parent")
                .groupBy("id").agg(F.min("component").alias("near")))
        ahead = labels.select(F.col("id").alias("near"), F.col("component").alias("ahead"))
        after = stored(near.join(ahead, "near").select("id", F.least("near", "ahead").alias("component")),
                       "labels")
        total = [x.agg(F.sum(F.col("component").cast("decimal(38,0)"))).first()[0] for x in (labels, after)]
        labels = after
        if total[0] == total[1]:
            return labels
