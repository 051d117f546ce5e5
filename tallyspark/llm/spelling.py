"""Spelling variants: words one edit apart, found with k-d trees over their letter counts.

An inserted, deleted or replaced letter changes a word's letter counts by at most two in all.
So the words near a given one lie in a small ball around its counts.  A tree fitted on a
sample of words cuts the space of counts into cells; every word belongs to one cell and
visits each cell that its ball touches.  Within a cell, each word length has a tree of its own,
whose boxes prune the search; letter order decides between the words that are left.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.links import whole_groups
from tallyspark.llm.storage import hash_sample, stored
from tallyspark.llm.words import text_slices

WORD = re.compile("[A-Za-zÀ-ÿ]+")
#: Letters a to z have a count of their own; all others share the remaining ones.
AXES = 32
SAMPLE_WORDS = 50_000
CELL_WORDS = 20_000
LEAF_WORDS = 96
SLICE_QUERIES = 1 << 14


def count_words(docs: DataFrame) -> DataFrame:
    """(word, n) over all texts: runs of Latin letters, with only A to Z in lower case."""
    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches):
            seen: Counter[str] = Counter()
            for text in batch.column("text").to_pylist():
                if text:
                    seen.update(WORD.findall(text.encode().lower().decode()))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())],
                                             ["word", "n"])

    return docs.select("text").mapInArrow(task, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _codes(words: pa.Array, length: int) -> np.ndarray:
    """The code points of words of one length, a row for each word."""
    return np.frombuffer("".join(words.to_pylist()).encode("utf-32-le"), np.uint32).reshape(-1, length)


def letter_counts(codes: np.ndarray) -> np.ndarray:
    """How often each letter occurs; counts beyond 100 stay 100, which brings no words apart."""
    own = (codes >= ord("a")) & (codes <= ord("z"))
    axis = np.where(own, codes - ord("a"), 26 + codes % (AXES - 26))
    cell = axis + np.arange(len(codes))[:, None] * AXES
    return np.minimum(np.bincount(cell.ravel(), minlength=len(codes) * AXES), 100).astype(np.int8).reshape(-1, AXES)


def _by_length(words: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(length, positions, codes) of the words of each length."""
    lengths = pc.utf8_length(words).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        at = np.flatnonzero(lengths == length)
        yield length, at, _codes(words.take(pa.array(at)), length)


class KdTree:
    """Splits at the median of the widest axis until at most ``leaf_size`` points share a leaf."""

    def __init__(self, points: np.ndarray, leaf_size: int):
        self.nodes: list[tuple[int, int, int, int]] = []
        self.leaves: list[np.ndarray] = []
        self._points = points
        self._leaf_size = leaf_size
        self.root = self._grow(np.arange(len(points)))
        del self._points

    def _grow(self, rows: np.ndarray) -> int:
        """The number of the new node; leaves count down from -1."""
        points = self._points[rows]
        axis = int(np.argmax(points.std(0))) if len(rows) > self._leaf_size else 0
        values = points[:, axis]
        if len(rows) <= self._leaf_size or values.min() == values.max():
            self.leaves.append(rows)
            return -len(self.leaves)
        cut = int(min(np.median(values), values.max() - 1))
        low = values <= cut
        left, right = self._grow(rows[low]), self._grow(rows[~low])
        self.nodes.append((axis, cut, left, right))
        return len(self.nodes) - 1

    def search(self, queries: np.ndarray, radius: int) -> Iterator[tuple[int, np.ndarray]]:
        """(leaf, queries) for each leaf whose box is within ``radius`` of some queries."""
        start = np.arange(len(queries))
        open_nodes = [(self.root, start, np.zeros(queries.shape, np.int8), np.zeros(len(queries), np.int16))]
        while open_nodes:
            node, rows, gaps, distance = open_nodes.pop()
            if node < 0:
                yield -node - 1, rows
                continue
            axis, cut, left, right = self.nodes[node]
            value = queries[rows, axis]
            for child, gap in ((left, value - cut), (right, cut + 1 - value)):
                gap = np.maximum(gap, gaps[:, axis])
                reach = distance + gap - gaps[:, axis]
                near = np.flatnonzero(reach <= radius)
                if len(near):
                    ahead = gaps[near]
                    ahead[:, axis] = gap[near]
                    open_nodes.append((child, rows[near], ahead, reach[near]))


def _leading(equal: np.ndarray) -> np.ndarray:
    """How many values from the left are true?"""
    return np.where(equal.all(1), equal.shape[1], np.argmin(equal, 1))


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Do words (rows of code points) differ by exactly one letter more, less or replaced?"""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(1) == 1
    short, long = (a, b) if a.shape[1] < b.shape[1] else (b, a)
    return _leading(short == long[:, :-1]) + _leading((short == long[:, 1:])[:, ::-1]) >= short.shape[1]


def _close(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows whose squared distance is at most ``radius``.

    One edit changes up to ``radius`` counts by one, so the square is as good a bound as the sum.
    """
    a, b = a.astype(np.float32), b.astype(np.float32)
    close = a @ b.T >= ((a * a).sum(1)[:, None] + ((b * b).sum(1) - radius)) / 2
    return np.divmod(np.flatnonzero(close), len(b))


def _near_in_cell(own: pa.Table, visitors: pa.Table) -> pa.RecordBatch:
    """For each visitor, how many words of the cell are near, and the most frequent of these."""
    own = own.combine_chunks().sort_by([("n", "descending"), ("word", "ascending")])
    queries = {length: (at, codes, letter_counts(codes)) for length, at, codes in
               _by_length(visitors.column("word").combine_chunks())}
    n_near = np.zeros(visitors.num_rows, np.int64)
    best = np.full(visitors.num_rows, own.num_rows)
    for length, at, codes in _by_length(own.column("word").combine_chunks()):
        counts = letter_counts(codes)
        tree = KdTree(counts, LEAF_WORDS)
        for other in (length - 1, length, length + 1):
            if other not in queries:
                continue
            rows, query_codes, query_counts = queries[other]
            radius = 2 if other == length else 1
            for begin in range(0, len(rows), SLICE_QUERIES):
                part = query_counts[begin:begin + SLICE_QUERIES]
                for leaf, found in tree.search(part, radius):
                    points = tree.leaves[leaf]
                    query, point = _close(part[found], counts[points], radius)
                    query, point = found[query] + begin, points[point]
                    near = one_edit_apart(query_codes[query], codes[point])
                    np.add.at(n_near, rows[query[near]], 1)
                    np.minimum.at(best, rows[query[near]], at[point[near]])
    found = np.flatnonzero(n_near)
    chosen = own.take(pa.array(best[found]))
    return pa.RecordBatch.from_arrays(
        [visitors.column("word").combine_chunks().take(pa.array(found)), pa.array(n_near[found]),
         chosen.column("word").combine_chunks(), chosen.column("n").combine_chunks()],
        ["word", "n_near", "near_word", "near_n"])


def _near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, form, form_n) of each word with a near one; ``form`` is the most frequent."""
    total = words.count()
    sample = hash_sample(words, SAMPLE_WORDS, "word").select("word").toArrow().column("word").combine_chunks()
    points = [letter_counts(codes) for _, _, codes in _by_length(sample)]
    cells = KdTree(np.concatenate([np.zeros((0, AXES), np.int8), *points]),
                   max(CELL_WORDS * len(sample) // max(total, 1), 1))
    cells.leaves = []

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, at, codes in _by_length(batch.column("word")):
                counts = letter_counts(codes)
                for radius, visits in ((0, False), (2, True)):
                    for cell, rows in cells.search(counts, radius):
                        part = batch.take(pa.array(at[rows]))
                        yield pa.RecordBatch.from_arrays(
                            [pa.array(np.full(len(rows), cell)), pa.array(np.full(len(rows), visits)), *part.columns],
                            ["cell", "visits", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table, bounds in whole_groups(batches, "cell"):
            for begin, end in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                cell = table.slice(begin, end - begin)
                yield _near_in_cell(cell.filter(pc.invert(cell.column("visits"))), cell.filter(cell.column("visits")))

    found = (words.select("word", "n").mapInArrow(deal, "cell long, visits boolean, word string, n long")
             .repartition("cell").sortWithinPartitions("cell")
             .mapInArrow(search, "word string, n_near long, near_word string, near_n long"))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near_word").alias("form")))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), best.alias("best"))
            .select("word", "n_near", "best.form", (-F.col("best.order")).alias("form_n")))


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root): follow forms to the last one, twice as far with each pass."""
    roots = stored(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("ahead"))
        further = stored(roots.join(ahead, "root", "left").select(
            "word", F.coalesce("ahead", "root").alias("root"), F.col("ahead").isNotNull().alias("moved")), "roots")
        roots = further.drop("moved")
        if further.filter("moved").isEmpty():
            return roots


def group_spellings(words: DataFrame, min_length: int = 5, min_count: int = 3, factor: int = 2) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each word of at least the given length and count.

    ``words`` has ``word`` and ``n``; counts of repeated words add up, and null words or counts do not
    count.  Words are near if one inserted, deleted or replaced code point tells them apart.  A
    word's ``form`` is its most frequent near word (the first in code-point order, if several
    are), if that is at least ``factor`` times as frequent.  ``root`` is the last form that can
    be reached, or the word itself.
    """
    known = stored(words.filter(F.length("word") >= min_length).groupBy("word").agg(F.sum("n").cast("long").alias("n"))
                   .filter(F.col("n") >= min_count), "words")
    near = stored(_near_words(known), "near-words")
    judged = known.join(near, "word", "left").withColumn("is_variant", F.col("form_n") >= factor * F.col("n"))
    judged = stored(judged.select("word", F.when(F.col("is_variant"), F.col("form")).alias("form"), "n",
                                  F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                  F.when(F.col("is_variant"), F.col("form_n")).alias("form_n")), "forms")
    roots = _roots(judged.filter("form IS NOT NULL"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
