"""Removal of word passages that a corpus holds more than once.

A passage is repeated if each of its windows of ``window`` consecutive words occurs twice.
Comparing every window would multiply the corpus, so the smallest hashed k-mer of a window
is its node, and the windows that follow each other on one node travel as one path.  Equal
text has equal nodes and paths wherever it stands.

1. Each task cuts its texts into paths and notes their source coordinates.
2. Paths that share their node with others may be repeated.  Where all paths of a node are
   equal, they are compared as a whole; where they differ, window by window.
3. The words at these coordinates are compared by a cryptographic digest, so hashes that
   are equal by chance remove nothing.
4. Coordinates of repeated windows return to their documents by a join; overlapping windows
   form one long repeated span, which is removed.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored
from tallyspark.llm.words import range_hashes, text_slices, window_hashes, window_starts, words_of

PATHS = "node long, path long, row_key long, start int, n_windows int"
PASSAGES = "digest binary, row_key long, start int, n_windows int"


def smallest_in_reach(values: np.ndarray, reach: int) -> np.ndarray:
    """The index of the first smallest value among each ``reach`` consecutive ones."""
    best, span = np.arange(len(values)), 1
    while span < reach:
        step = min(span, reach - span)
        left, right = best[:-step], best[step:]
        best = np.where(values[right] < values[left], right, left)
        span += step
    return best


def text_paths(batches: Iterator[pa.RecordBatch], window: int, k: int) -> Iterator[pa.RecordBatch]:
    """The paths of each text, with the word they start at and their number of windows."""
    for part in text_slices(batches):
        words = words_of(part.column("text"))
        starts = window_starts(words, window)
        if not len(starts):
            continue
        hashes = words.hashes()
        grams = window_hashes(hashes, k)
        anchors = smallest_in_reach(grams, window - k + 1)[starts]
        head = np.flatnonzero(np.diff(anchors, prepend=-1))
        tail = np.append(head[1:], len(starts))
        paths = range_hashes(hashes, starts[head], starts[tail - 1] + window)
        text_of = words.text_of[starts[head]]
        yield pa.RecordBatch.from_arrays([
            pa.array(grams[anchors[head]].view(np.int64)),
            pa.array(paths.view(np.int64)),
            part.column("row_key").take(pa.array(text_of)),
            pa.array((starts[head] - words.first[text_of]).astype(np.int32)),
            pa.array((tail - head).astype(np.int32)),
        ], ["node", "path", "row_key", "start", "n_windows"])


def _passages(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Digests of the words at the coordinates in ``spans``; a span that differs gives each window."""
    for part in text_slices(batches):
        digests, keys, starts, sizes = [], [], [], []
        for text, key, spans in zip(part.column("text").cast(pa.binary()), part.column("row_key").to_pylist(),
                                    part.column("spans"), strict=True):
            words = text.as_py().split()  # bytes split at the separators of words.py
            bounds = np.cumsum([0, *(len(x) + 1 for x in words)]).tolist()
            line = b" ".join(words)
            start, size, differs = (spans.values.field(i).to_numpy(zero_copy_only=False) for i in range(3))
            times = np.where(differs, size, 1)
            first = np.repeat(start - np.cumsum(times) + times, times) + np.arange(times.sum())
            size = np.repeat(np.where(differs, 1, size), times)
            digests += [blake2b(line[bounds[a]:bounds[b] - 1], digest_size=16).digest()
                        for a, b in zip(first.tolist(), (first + size + window - 1).tolist(), strict=True)]
            keys.append(np.full(len(first), key, np.int64))
            starts.append(first)
            sizes.append(size)
        if digests:
            yield pa.RecordBatch.from_arrays(
                [pa.array(digests, pa.binary()), pa.array(np.concatenate(keys)),
                 pa.array(np.concatenate(starts).astype(np.int32)), pa.array(np.concatenate(sizes).astype(np.int32))],
                ["digest", "row_key", "start", "n_windows"])


def repeated_windows(texts: DataFrame, window: int, k: int) -> DataFrame:
    """(row_key, start, n_windows): runs of windows whose words also stand anywhere else."""
    paths = stored(texts.select("row_key", "text").mapInArrow(lambda batches: text_paths(batches, window, k), PATHS),
                   "paths")
    # Stored, so that the join reads both sides from a shuffle and can split a frequent node.
    shared = stored(paths.groupBy("node").agg(F.count("*").alias("n"),
                                              (F.min("path") != F.max("path")).alias("differs"))
                    .filter("n > 1").select("node", "differs"), "nodes")
    spans = (paths.join(shared, "node").groupBy("row_key")
             .agg(F.collect_set(F.struct("start", "n_windows", "differs")).alias("spans")))
    passages = stored(texts.join(spans, "row_key").mapInArrow(lambda batches: _passages(batches, window), PASSAGES),
                      "passages")
    repeated = stored(passages.groupBy("digest").agg(F.count("*").alias("n")).filter("n > 1").select("digest"),
                      "repeated")
    return passages.join(repeated, "digest").select("row_key", "start", "n_windows")


def _without_spans(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        texts, n_words, n_removed = [], [], []
        spans = part.column("spans")
        for text, found in zip(part.column("text").cast(pa.binary()), spans, strict=True):
            words = (text.as_py() or b"").split()  # bytes split at the separators of words.py
            removed = 0
            if found.is_valid and len(found):
                start = found.values.field("start").to_numpy()
                end = start + found.values.field("n_windows").to_numpy() + window - 1
                depth = np.bincount(start, minlength=len(words) + 1)
                depth -= np.bincount(end, minlength=len(words) + 1)
                keep = np.cumsum(depth[:-1]) == 0
                removed = len(words) - int(keep.sum())
                texts.append(b" ".join(compress(words, keep.tolist())))
            else:
                texts.append(b" ".join(words))
            n_words.append(len(words))
            n_removed.append(removed)
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()),
             pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
            ["doc_id", "text", "n_words", "n_removed"])


def remove_repeated_passages(docs: DataFrame, window: int = 35, k: int = 16) -> DataFrame:
    """Every document without the words that lie in a repeated window of ``window`` words.

    Takes ``doc_id`` and ``text``; other columns are left out.  Returns one row per input
    row: ``doc_id``, ``text`` (kept words joined by one space), ``n_words``,
    ``n_removed``.  Windows are judged on the input, so no copy of a repeated passage
    stays.  A null or empty text, or one with fewer than ``window`` words, loses nothing.
    Rows that repeat as a whole are copies of each other.

    ``k`` trades fewer nodes (small k) against nodes shared by chance (very small k); it
    does not change the result.
    """
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("row_key"))
    spans = (repeated_windows(texts, window, k).groupBy("row_key")
             .agg(F.collect_set(F.struct("start", "n_windows")).alias("spans")))
    return (texts.join(spans, "row_key", "left").select("doc_id", "text", "spans")
            .mapInArrow(lambda batches: _without_spans(batches, window),
                        "doc_id long, text string, n_words long, n_removed long"))
