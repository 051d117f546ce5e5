"""Near-duplicate texts: an n-gram Jaccard join over chosen paths, with exact decisions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.chosen_path import runs_for, similarity_join
from tallyspark.llm.words import mix, text_slices, window_hashes, window_starts, words_of

LEVELS = 4
COLUMN_STEP = 1 << 14


def shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-word shingles of each text, sorted, and each text's bounds in them.

    A text of fewer than ``n`` words has one shingle, made of all its words.
    """
    words = words_of(texts)
    hashes = words.hashes()
    starts = window_starts(words, n)
    text = words.text_of[starts]
    short = np.flatnonzero((words.counts > 0) & (words.counts < n))
    whole = [mix(hashes[a:b] * np.arange(3, 3 + 2 * (b - a), 2, dtype=np.uint64)).sum()
             for a, b in zip(words.first[short], words.first[short + 1], strict=True)]
    grams = np.concatenate([window_hashes(hashes, n)[starts], np.array(whole, np.uint64)])
    text = np.concatenate([text, short])
    order = np.lexsort((grams, text))
    grams, text = grams[order], text[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (text[1:] != text[:-1])
    return grams[new], np.searchsorted(text[new], np.arange(len(texts) + 1))


def _sketches(batches: Iterator[pa.RecordBatch], n: int, samples: int) -> Iterator[pa.RecordBatch]:
    factors = np.random.default_rng(5).integers(1, 1 << 31, samples, np.uint32) * np.uint32(2) + np.uint32(1)
    for part in text_slices(batches):
        grams, bounds = shingle_sets(part.column("text"), n)
        filled = np.flatnonzero(np.diff(bounds))
        if not len(filled):
            continue
        short = (grams >> np.uint64(32)).astype(np.uint32)
        tokens = np.stack([np.minimum.reduceat(short * f, bounds[filled]) for f in factors], 1)
        sums = np.add.reduceat(mix(grams), bounds[filled])
        yield pa.RecordBatch.from_arrays([
            part.column("id").take(pa.array(filled)), pa.array(sums.view(np.int64)),
            pa.ListArray.from_arrays(pa.array(np.arange(0, tokens.size + 1, samples, dtype=np.int32)),
                                     pa.array(tokens.view(np.int32).ravel())),
        ], ["id", "content", "tokens"])


def _alike_tokens(threshold: float):
    def compare(table: pa.Table):
        tokens = table.column("tokens").combine_chunks()
        low = tokens.flatten().to_numpy().reshape(len(tokens), -1).astype(np.uint8)
        # Four standard deviations below the threshold; a byte agrees by chance once in 256.
        least = threshold - 4 * np.sqrt(threshold * (1 - threshold) / low.shape[1])

        def decide(begin: int, end: int) -> np.ndarray:
            part = low[begin:end]
            same = np.zeros((end - begin, end - begin), np.int16)
            for column in part.T:
                same += column[:, None] == column
            return same >= least * low.shape[1]
        return decide
    return compare


def _alike_texts(n: int, threshold: float):
    def compare(table: pa.Table):
        def decide(begin: int, end: int) -> np.ndarray:
            texts = table.column("text").slice(begin, end - begin).combine_chunks()
            grams, bounds = shingle_sets(texts, n)
            sizes = np.diff(bounds)
            row = np.repeat(np.arange(end - begin), sizes)
            _, column, count = np.unique(grams, return_inverse=True, return_counts=True)
            shared = count > 1
            number = np.cumsum(shared) - 1
            row, column = row[shared[column]], number[column[shared[column]]]
            common = np.zeros((end - begin, end - begin), np.float32)
            order = np.argsort(column, kind="stable")
            row, column = row[order], column[order]
            for first in range(0, int(shared.sum()), COLUMN_STEP):
                a, b = np.searchsorted(column, (first, first + COLUMN_STEP))
                has = np.zeros((end - begin, min(COLUMN_STEP, int(shared.sum()) - first)), np.float32)
                has[row[a:b], column[a:b] - first] = 1
                common += has @ has.T
            union = sizes[:, None] + sizes - common
            return (common > 0) & (common >= threshold * union - 1e-6)
        return decide
    return compare


def near_duplicate_texts(docs: DataFrame, n: int = 5, threshold: float = 0.8,
                         recall: float = 0.999) -> DataFrame:
    """Links between texts whose sets of ``n``-word shingles have Jaccard >= ``threshold``.

    Takes ``doc_id`` and ``text``; rows that repeat are one document, and an id names one text.
    Documents without an id link with nothing and share one row.  Returns one row per document: ``doc_id``,
    ``class_id`` (smallest doc_id with the same shingles), ``n_links`` (other documents
    linked to it, copies included), ``component_id`` (smallest doc_id reachable by links)
    and ``kept`` (it is that one).  Null and empty texts link with nothing; a text of fewer
    than ``n`` words equals only texts of the same words.

    Documents of equal shingles form a class and take part once.  Chosen paths bring
    similar classes together with probability ``recall`` or more each; sampled tokens
    reject most other pairs; the rest is decided on the whole texts.
    """
    runs = runs_for(recall, threshold, LEVELS)
    texts = docs.select(F.col("doc_id").alias("id"), "text")
    sketches = texts.mapInArrow(lambda batches: _sketches(batches, n, runs * LEVELS),
                                "id long, content long, tokens array<int>")
    found = similarity_join(sketches, texts, runs, LEVELS,
                            _alike_tokens(threshold), _alike_texts(n, threshold))
    return found.withColumnRenamed("id", "doc_id")
