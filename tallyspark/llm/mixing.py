"""Mixing sources to target weights by Sainte-Laguë apportionment of equal word blocks."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import text_slices, words_of


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight; no target exceeds ``most`` times its size."""
    targets = [most * s for s in sizes]
    left, open_ = float(sum(sizes)), [i for i, s in enumerate(sizes) if s]
    while open_:
        per_weight = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * per_weight > targets[i]}
        if not full:
            for i in open_:
                targets[i] = weights[i] * per_weight
            break
        left -= sum(targets[i] for i in full)
        open_ = [i for i in open_ if i not in full]
    return targets


def apportion(votes: Sequence[float], seats: int) -> list[int]:
    """Seats by the highest quotients votes / (2 * seats so far + 1); ties go to the first."""
    total = sum(votes)
    if not total:
        return [0] * len(votes)
    # With a quota of one seat more than there are, rounding down gives nobody too many.
    given = [max(int(v * seats / total - len(votes) / 2), 0) for v in votes]
    queue = [(-v / (2 * n + 1), i) for i, (v, n) in enumerate(zip(votes, given, strict=True))]
    heapq.heapify(queue)
    for _ in range(seats - sum(given)):
        _, i = queue[0]
        given[i] += 1
        heapq.heapreplace(queue, (-votes[i] / (2 * given[i] + 1), i))
    return given


def _sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        counts = words_of(part.column("text")).counts.astype(np.int64)
        yield pa.RecordBatch.from_arrays([*(part.column(c) for c in ("doc_id", "source", "row_key")), pa.array(counts)],
                                         ["doc_id", "source", "row_key", "size"])


def mix_sources(docs: DataFrame, weights: Sequence[float], most: float = 3.0, block_words: int = 32,
                shard_documents: int = 512, seed: int = 0) -> DataFrame:
    """How many words of each document a mix with the wanted source shares takes.

    Takes ``doc_id``, ``text`` and ``source``.  Sources in code-point order, null last,
    weigh ``weights`` in turn, again and again.  Together they take as many words as the
    documents have; a source that would be read more than ``most`` times stops there, and
    the others share the rest by weight.  Returns one row per document: ``doc_id``,
    ``source``, ``size`` (its words), ``source_size``, ``target`` (words wanted of its
    source) and ``taken`` (repeats counted, at most ``most`` times ``size``).

    Targets become blocks of ``block_words`` by Sainte-Laguë: first for each source, then
    for each of its shards of about ``shard_documents`` documents.  A shard lays its
    documents out in an order seeded by ``seed`` and takes its quota of blocks from the
    start, round after round.  A null or empty text has size 0 and is never taken.  The result
    does not depend on the order of the rows, also where ids are missing or repeated.

    The driver sees one row per source.
    """
    keyed = docs.select("doc_id", "source", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    sized = stored(keyed.mapInArrow(_sizes, "doc_id long, source string, row_key long, size long"), "sizes")
    sources = [tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()]
    sources.sort(key=lambda r: (r[0] is None, r[0] or ""))
    totals = [r[1] for r in sources]
    targets = capped_targets(totals, [weights[i % len(weights)] for i in range(len(sources))], most)
    quotas = apportion(targets, round(sum(totals) / block_words))
    plan = sized.sparkSession.createDataFrame(
        [(name, size, float(target), quota, -(-n // shard_documents))
         for (name, size, n), target, quota in zip(sources, targets, quotas, strict=True)],
        "name string, source_size long, target double, source_quota long, shards long")
    placed = stored(sized.join(plan, sized["source"].eqNullSafe(plan["name"]), "left").drop("name").withColumn(
        "shard", F.pmod(F.xxhash64("row_key", F.lit(seed)), "shards")), "placed")

    of_source = Window.partitionBy("source")
    shards = (placed.groupBy("source", "shard").agg(
        F.sum("size").alias("shard_size"), F.first("source_size").alias("all"), F.first("source_quota").alias("quota"))
        .filter("shard_size > 0")
        .withColumn("votes", F.col("quota") * F.col("shard_size") / F.col("all"))
        .withColumn("seats", F.round("votes").cast("long"))
        .withColumn("left", F.col("quota") - F.sum("seats").over(of_source))
        # Rounding is Sainte-Laguë with a divisor of one; the next quotients settle the sum.
        .withColumn("more", F.row_number().over(of_source.orderBy(
            F.desc(F.col("votes") / (2 * F.col("seats") + 1)), "shard")))
        .withColumn("less", F.row_number().over(of_source.orderBy(
            F.col("seats") == 0, F.col("votes") / (2 * F.col("seats") - 1), "shard")))
        .withColumn("seats", F.col("seats") + F.when(F.col("more") <= F.col("left"), 1)
                    .when(F.col("less") <= -F.col("left"), -1).otherwise(0))
        .withColumn("words", F.least(F.greatest(F.col("seats"), F.lit(0)) * block_words,
                                     F.floor(F.col("shard_size") * most)))
        .select(F.col("source").alias("name"), F.col("shard").alias("number"), "words", "shard_size"))
    line = Window.partitionBy("source", "shard").orderBy(F.xxhash64("row_key", F.lit(seed + 1)), "row_key", "size")
    laid = placed.withColumn("start", F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, 0))
                             - F.col("size"))
    rest = F.col("words") % F.col("shard_size") - F.col("start")
    taken = (F.floor(F.col("words") / F.col("shard_size")) * F.col("size")
             + F.greatest(F.lit(0), F.least(rest, F.col("size"))))
    return (laid.join(shards, laid["source"].eqNullSafe(shards["name"]) & (laid["shard"] == shards["number"]), "left")
            .select("doc_id", "source", "size", "source_size", "target",
                    F.coalesce(taken, F.lit(0)).cast("long").alias("taken")))
