"""Document quality by labelling lines: a conditional random field marks boilerplate."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.chain_crf import ChainCRF, train_crf
from tallyspark.llm.words import lines_of, mix, text_slices, window_hashes, window_starts, words_of
from tallyspark.llm.words import SEPARATORS

SYMBOLS = b"#*$%&|<>"
CONTENT, BOILERPLATE = 0, 1
N_FEATURES = 9

_CLASSES = np.zeros((6, 256), np.uint8)
_CHARACTER, _INSIDE, _SYMBOL, _OTHER_MARK, _UPPER, _DIGIT = range(6)
_CLASSES[_CHARACTER] = (np.arange(256) & 0xC0) != 0x80  # the first byte of each character
_CLASSES[_INSIDE] = _CLASSES[_CHARACTER] & ~SEPARATORS
_CLASSES[_SYMBOL, list(SYMBOLS)] = 1
_CLASSES[_OTHER_MARK, [x for x in b"!\"'()+,-./:;=?@[\\]^_`{}~"]] = 1
_CLASSES[_UPPER, 65:91] = 1
_CLASSES[_DIGIT, 48:58] = 1


@dataclass
class Measures:
    """Counts of each text, and the features and words of its lines that have a word."""

    counts: dict[str, np.ndarray]
    features: np.ndarray
    line_words: np.ndarray
    first_line: np.ndarray


def _twice(keys: np.ndarray) -> np.ndarray:
    _, where, count = np.unique(keys, return_inverse=True, return_counts=True)
    return count[where] > 1


def measure(texts: pa.Array) -> Measures:
    words, lines = words_of(texts), lines_of(texts)
    totals = np.zeros((len(_CLASSES), len(words.data) + 1), np.int32)
    for table, total in zip(_CLASSES, totals, strict=True):
        np.cumsum(table[words.data], out=total[1:])
    per_text = totals[:, words.text_bounds[1:]] - totals[:, words.text_bounds[:-1]]

    starts = window_starts(words, 3)
    hashes = words.hashes()
    grams = window_hashes(hashes, 3)[starts] + mix(words.text_of[starts].astype(np.uint64) + np.uint64(1))
    found = starts[_twice(grams)]
    repeated = np.zeros(len(hashes) + 1, np.int32)
    for i in range(3):
        repeated[found + i + 1] = 1
    np.cumsum(repeated, out=repeated)

    word_at = np.searchsorted(words.start, np.stack([lines.start, lines.end]))
    full = np.flatnonzero(word_at[1] > word_at[0])
    begin, end, text = lines.start[full], lines.end[full], lines.text_of[full]
    n_words = (word_at[1] - word_at[0])[full]
    same = lines.hashes()[full] + mix(text.astype(np.uint64) + np.uint64(1))
    different = np.bincount(text[np.unique(same, return_index=True)[1]], minlength=len(texts))
    of_line = (totals[:, end] - totals[:, begin]).astype(np.float32)
    size = of_line[_INSIDE]
    first, last = word_at[:, full]
    features = np.stack([
        np.ones(len(full)), np.log1p(n_words) / 4, of_line[_SYMBOL] / size, of_line[_OTHER_MARK] / size,
        of_line[_UPPER] / size, of_line[_DIGIT] / size, np.minimum(size / n_words, 30) / 10, _twice(same),
        (repeated[last] - repeated[first]) / n_words], 1).astype(np.float32)
    counts = {
        "n_words": words.counts, "word_chars": per_text[_INSIDE], "n_symbols": per_text[_SYMBOL],
        "n_dup_lines": np.bincount(text, minlength=len(texts)) - different,
        "n_repeat_words": repeated[words.first[1:]] - repeated[words.first[:-1]],
    }
    return Measures(counts, features, n_words, np.searchsorted(text, np.arange(len(texts) + 1)))


def _line_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        m = measure(part.column("text"))
        yield pa.RecordBatch.from_arrays(
            [part.column("quality"), pa.ListArray.from_arrays(
                pa.array((m.first_line * N_FEATURES).astype(np.int32)), pa.array(m.features.ravel()))],
            ["quality", "features"])


def train_line_model(docs: DataFrame, labels: DataFrame, train_documents: int = 2000) -> ChainCRF | None:
    """Learn line labels from document labels, on at most ``train_documents`` of them.

    All lines of a good document are content.  In a poor one, lines are boilerplate if a
    first model, fitted as if all of them were, finds them more like the lines of poor
    documents; the most suspicious line always is.  None without documents of both kinds.
    """
    chosen = (labels.select("doc_id", F.col("quality").cast("int").alias("quality"))
              .filter("doc_id is not null and quality in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(train_documents))
    sample = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("quality", "text")
              .mapInArrow(_line_features, "quality int, features array<float>").toArrow())
    chains = [np.asarray(x, np.float64).reshape(-1, N_FEATURES) for x in sample.column("features").to_pylist()]
    poor = [q == 0 for q, c in zip(sample.column("quality").to_pylist(), chains, strict=True) if len(c)]
    chains = [c for c in chains if len(c)]
    if len({*poor}) < 2:
        return None
    lines = np.concatenate(chains)
    alone = train_crf(list(lines[:, None]), list(np.repeat(poor, [len(c) for c in chains]).astype(int)[:, None]))
    labels_of = []
    for chain, bad in zip(chains, poor, strict=True):
        margin = chain @ (alone.emission[:, BOILERPLATE] - alone.emission[:, CONTENT])
        labels_of.append((bad & ((margin > 0) | (margin == margin.max()))).astype(int))
    return train_crf(chains, labels_of)


def _judge(batches: Iterator[pa.RecordBatch], model: ChainCRF | None) -> Iterator[pa.RecordBatch]:
    for part in text_slices(batches):
        m = measure(part.column("text"))
        share = np.ones(part.num_rows)
        for i, (a, b) in enumerate(zip(m.first_line[:-1].tolist(), m.first_line[1:].tolist(), strict=True)):
            if model and b > a:
                content = model.decode(m.features[a:b]) == CONTENT
                share[i] = m.line_words[a:b] @ content / m.line_words[a:b].sum()
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), *(pa.array(x.astype(np.int64)) for x in m.counts.values()), pa.array(share)],
            ["doc_id", *m.counts, "content_share"])


def judge_documents(docs: DataFrame, labels: DataFrame, train_documents: int = 2000,
                    min_words: int = 50, max_repeated_percent: int = 50,
                    min_content: float = 0.5) -> DataFrame:
    """Counts of every document, the share of its words in content lines, and a verdict.

    Takes ``doc_id`` and ``text`` of ``docs``, and ``doc_id`` and ``quality`` (1 good,
    0 poor) of ``labels``.  Returns one row per document: ``doc_id``, ``n_words``,
    ``word_chars``, ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word that
    equal an earlier line), ``n_repeat_words`` (words in three-word windows that the text
    holds twice), ``content_share``, ``base_failed`` (fewer than ``min_words`` words, or more
    than ``max_repeated_percent`` of them repeated) and ``kept``.

    A null or empty text has no words and fails.  Without labels of both kinds there is
    no line model, and only the base rules decide.
    """
    model = train_line_model(docs, labels, train_documents)
    judged = docs.select("doc_id", "text").mapInArrow(
        lambda batches: _judge(batches, model),
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
        "n_repeat_words long, content_share double")
    return (judged.withColumn("base_failed", (F.col("n_words") < min_words)
                              | (100 * F.col("n_repeat_words") > max_repeated_percent * F.col("n_words")))
            .withColumn("kept", ~F.col("base_failed") & (F.col("content_share") >= min_content)))
