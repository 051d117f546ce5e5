"""Hard negatives for contrastive training, mined by a secondary-sort shuffle.

For each anchor, its best rows of the same label are positives; the best rows of other labels
that score nearly as high as a positive are its hard negatives.  All anchors are scored
against all rows, in blocks of bounded size.  A block sends on, per anchor, only the pairs
that can be among the first ones overall.  These are shuffled by anchor and sorted by
descending score within partitions; one pass over the stream opens a window at each positive
and hands negatives to the windows that are open, so that no anchor's pairs are gathered.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

SCALE = 256
BLOCK_ROWS = 4096
SLICE_PAIRS = 1 << 19
LIMITS = np.iinfo(np.int64)


@dataclass(frozen=True)
class Mining:
    """``positives`` per anchor, ``negatives`` per positive, and their least score in percent."""

    positives: int = 5
    negatives: int = 5
    least_percent: int = 80


def _usable(vectors: DataFrame, is_anchor: Column) -> DataFrame:
    """(id, label, is_anchor, vector of whole numbers); of rows with one id the smallest counts."""
    finite = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    rows = (vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite)
            .select(F.col("vec_id").cast("long").alias("id"), F.struct(
                F.col("label").cast("long").alias("label"), is_anchor.alias("is_anchor"), whole.alias("vector")).alias("row")))
    return rows.groupBy("id").agg(F.min("row").alias("row")).select("id", "row.*")


def _matrix(vectors: pa.ChunkedArray, width: int) -> np.ndarray:
    """One row per vector, filled up with zeros to ``width``."""
    vectors = vectors.combine_chunks()
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def _width(table: pa.Table) -> int:
    return max(table.column("vector").combine_chunks().value_lengths().to_numpy().max(initial=0), 1)


def inner_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products; those beyond 64 bits become the nearest 64-bit number."""
    if float(np.abs(a.astype(float)).max(initial=0)) * np.abs(b.astype(float)).max(initial=0) * a.shape[1] < 2 ** 52:
        return (a.astype(float) @ b.T.astype(float)).astype(np.int64)
    exact = a.astype(object) @ b.T.astype(object)
    return np.clip(exact, LIMITS.min, LIMITS.max).astype(np.int64)


def _in_blocks(anchors: DataFrame, rows: DataFrame, find, schema: str) -> DataFrame:
    """``find`` on each block of anchors with each block of rows, both dealt by a hash of ``id``."""
    n_anchors, n_rows = (max(-(-df.count() // BLOCK_ROWS), 1) for df in (anchors, rows))

    def dealt(df: DataFrame, own: str, own_blocks: int, other: str, blocks: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("id", F.lit(12)), F.lit(own_blocks)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long")))))

    key = ["anchor_block", "row_block"]
    left = dealt(anchors, *("anchor_block", n_anchors, "row_block", n_rows)).groupBy(*key)
    right = dealt(rows, *("row_block", n_rows, "anchor_block", n_anchors)).groupBy(*key)

    def pairs(a: pa.Table, r: pa.Table) -> pa.Table:
        r = r.sort_by("id")
        width = max(_width(a), _width(r))
        vectors, label, ids = _matrix(r.column("vector"), width), *(r.column(c).to_numpy() for c in ("label", "id"))
        step = max(SLICE_PAIRS // max(len(ids), 1), 1)
        found = []
        for begin in range(0, a.num_rows if len(ids) else 0, step):
            part = a.slice(begin, step)
            anchor = part.column("id").to_numpy()
            scores = inner_products(_matrix(part.column("vector"), width), vectors)
            order = np.argsort(~scores, 1, kind="stable")     # highest first, ties by smaller id
            scores = np.take_along_axis(scores, order, 1)
            same = label[order] == part.column("label").to_numpy()[:, None]
            take = find(part, scores, same, ids[order] == anchor[:, None])
            at = np.nonzero(take)
            found.append((anchor[at[0]], scores[at], ids[order[at]]))
        columns = [np.concatenate(x) for x in zip(*found, strict=True)] if found else [np.zeros(0, np.int64)] * 3
        return pa.table([pa.array(c) for c in columns], ["anchor_id", "score", "id"])

    return left.cogroup(right).applyInArrow(pairs, schema)


def _first(wanted: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` true values of each row."""
    return wanted & (np.cumsum(wanted, 1) <= count)


def _least_score(positive: int, percent: int) -> int:
    return -(-percent * positive // 100)


def _windows(rows: Iterator[pa.RecordBatch], mining: Mining) -> Iterator[pa.RecordBatch]:
    """Negatives of each positive, from pairs sorted by anchor and descending score."""
    anchor, opened = None, []
    for batch in rows:
        out = []
        for now, score, positive, row in zip(*(batch.column(c).to_pylist() for c in (
                "anchor_id", "score", "positive", "id")), strict=True):
            if now != anchor:
                anchor, opened = now, []
            if positive:
                opened.append([row, score, 0])
                continue
            for window in opened:
                if _least_score(window[1], mining.least_percent) <= score <= window[1]:
                    window[2] += 1
                    out.append((anchor, window[0], window[2], row, window[1], score))
            opened = [w for w in opened if w[2] < mining.negatives]
        if out:
            ids, positives, ranks, negatives, *scores = zip(*out, strict=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids), pa.array(positives), pa.array(ranks, pa.int32()), pa.array(negatives),
                 *(pa.array(s, pa.int64()) for s in scores)],
                ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"])


def mine_hard_negatives(vectors: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells which rows are
    anchors.  A score is the inner product of the vectors, each component times 256 rounded
    down; equal scores go by the smaller id.  An anchor's positives are its first other rows of
    the same label.  Negatives score at most as high as their positive, and at least
    ``least_percent`` of it.  Rows without an id, label or vector, or with a component that is
    null or not finite, take no part.  Of rows with one id, one counts.  A shorter vector
    counts as filled up with zeros.
    """
    rows = stored(_usable(vectors.select("vec_id", "embedding", "label"), F.coalesce(is_anchor, F.lit(False))), "vectors")
    anchors = rows.filter("is_anchor")
    rows = rows.select("id", "label", "vector")
    schema = "anchor_id long, score long, id long"

    def nearest(part: pa.Table, scores: np.ndarray, same: np.ndarray, own: np.ndarray) -> np.ndarray:
        return _first(same & ~own, mining.positives)

    best = Window.partitionBy("anchor_id").orderBy(F.desc("score"), "id")
    positives = stored(_in_blocks(anchors, rows, nearest, schema).withColumn("rank", F.row_number().over(best))
                       .filter(F.col("rank") <= mining.positives).drop("rank"), "positives")

    def in_windows(part: pa.Table, scores: np.ndarray, same: np.ndarray, own: np.ndarray) -> np.ndarray:
        take = np.zeros_like(same)
        tops = part.column("positives").to_pylist()
        for i in range(mining.positives):
            top = [t[i] if i < len(t) else None for t in tops]
            high = np.array([LIMITS.min if t is None else t for t in top])[:, None]
            low = np.array([LIMITS.max if t is None else min(_least_score(t, mining.least_percent), LIMITS.max)
                            for t in top])[:, None]
            take |= _first(~same & (low <= scores) & (scores <= high), mining.negatives)
        return take

    scores = positives.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list("score").alias("positives"))
    negatives = _in_blocks(stored(anchors.join(scores, "id"), "anchors"), rows, in_windows, schema)
    pairs = positives.withColumn("positive", F.lit(True)).unionByName(negatives.withColumn("positive", F.lit(False)))
    return (pairs.repartition("anchor_id")
            .sortWithinPartitions("anchor_id", F.desc("score"), F.desc("positive"), "id")
            .mapInArrow(lambda rows: _windows(rows, mining),
                        "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, "
                        "negative_score long"))
