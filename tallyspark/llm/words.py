"""Word, line and window tables of a batch of texts, computed on its UTF-8 bytes.

A word is a maximal run of characters other than space and U+0009 to U+000D.  These
separators are single bytes in UTF-8 and never part of another character, so words can
be found and hashed on the Arrow buffer without decoding it.  Hashes are 64-bit
polynomials over seeded random byte values and are equal in every process.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
SLICE_BYTES = 512 << 10
SEPARATORS = np.zeros(256, bool)
SEPARATORS[[0x20, *range(0x09, 0x0E)]] = True


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that a slice holds about ``max_bytes`` of text.

    Every row stays whole; one longer text makes a slice of its own.
    """
    for batch in batches:
        sizes = _offsets(batch.column(column))[1]
        begin = 0
        while begin < batch.num_rows:
            end = int(np.searchsorted(sizes, sizes[begin] + max_bytes, "right")) - 1
            end = min(max(end, begin + 1), batch.num_rows)
            yield batch.slice(begin, end - begin)
            begin = end


def _offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a batch and each text's bounds in them; a null is empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, bounds, data = texts.buffers()
    bounds = np.frombuffer(bounds, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    if data is None or not len(texts):
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]]
    return data, bounds - bounds[0]


@lru_cache(1)
def _byte_values() -> np.ndarray:
    return np.random.default_rng(35).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)


_POWERS: dict[int, np.ndarray] = {}


def _powers(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1) modulo 2 ** 64, kept for the next batch."""
    known = _POWERS.get(base)
    if known is None or len(known) < n:
        steps = np.full(max(n, SLICE_BYTES + 1), base, np.uint64)
        steps[0] = 1
        known = _POWERS[base] = np.multiply.accumulate(steps)
    return known[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes, so that any part of them is random."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def range_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Hashes of values[start:end] for many ranges at once."""
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=total[1:])
    return mix((total[end] - total[start]) * _powers(INVERSE, len(values) + 1)[start])


@dataclass
class Spans:
    """Words or lines of a batch: byte bounds, hashes, and the first one of each text."""

    data: np.ndarray
    text_bounds: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def text_of(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def hashes(self) -> np.ndarray:
        return range_hashes(_byte_values()[self.data], self.start, self.end)


def words_of(texts: pa.Array) -> Spans:
    data, bounds = _offsets(texts)
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = ~SEPARATORS[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[bounds] = True
    start = np.flatnonzero(inside[1:] & (~inside[:-1] | cut))
    end = np.flatnonzero(inside[:-1] & (~inside[1:] | cut))
    return Spans(data, bounds, start, end, np.searchsorted(start, bounds))


def lines_of(texts: pa.Array) -> Spans:
    """Lines between newline characters; a text has one line more than newlines."""
    data, bounds = _offsets(texts)
    breaks = np.flatnonzero(data == 0x0A)
    per_text = np.diff(np.searchsorted(breaks, bounds)) + 1
    first = np.concatenate([[0], np.cumsum(per_text)])
    start, end = np.empty(first[-1], np.int64), np.empty(first[-1], np.int64)
    is_first, is_last = np.zeros(first[-1], bool), np.zeros(first[-1], bool)
    is_first[first[:-1]] = True
    is_last[first[1:] - 1] = True
    start[is_first], end[is_last] = bounds[:-1], bounds[1:]
    start[~is_first], end[~is_last] = breaks + 1, breaks
    return Spans(data, bounds, start, end, first)


def window_hashes(word_hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes of ``size`` consecutive words, by their first word; texts run together."""
    n = len(word_hashes) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64)
    start = np.arange(n)
    return range_hashes(word_hashes, start, start + size)


def window_starts(words: Spans, size: int) -> np.ndarray:
    """Which words begin a window of ``size`` words that ends in the same text."""
    last = np.repeat(words.first[1:], words.counts)
    return np.flatnonzero(np.arange(len(words.start)) + size <= last)
