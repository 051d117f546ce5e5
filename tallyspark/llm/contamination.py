"""Benchmark passages in training texts, found by winnowing.

A window is ten consecutive words of a benchmark item, or a whole item of fewer.  Each window
is known by its smallest hash of five words (its fingerprint), so texts that share a window
share its fingerprint.  Neighbouring windows mostly have the same one, which leaves about a
third as many fingerprints as words.  Those of the texts are joined with those of the
benchmark, and each match is extended to the windows around it, which are compared whole.

Everything is a DataFrame expression.  Fingerprints and windows are 64-bit hashes with
different seeds, and a word counts as hit only if both agree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyspark.llm.storage import stored

WINDOW = 10
SEED_WORDS = 5
#: A word: ASCII digits and letters, and all characters beyond ASCII.
WORD = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once per row, however often lambdas read it."""
    return F.transform(F.array(value), body)[0]


def _lower_ascii(text: Column) -> Column:
    return (F.when(F.octet_length(text) == F.length(text), F.lower(text))
            .otherwise(F.translate(text, UPPER, LOWER)))


def _word_hashes(text: Column) -> Column:
    words = F.regexp_extract_all(_lower_ascii(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))
    return F.transform(words, lambda word: F.xxhash64(word))


def _positions(count: Column) -> Column:
    """1 .. count, or nothing."""
    return F.when(count > 0, F.sequence(F.lit(1), count)).otherwise(F.array().cast("array<int>"))


def _fingerprints(hashes: Column, length: int) -> Column:
    """(seed, first, windows) for each run of windows of ``length`` words with one fingerprint.

    ``first`` is the position of the run's first window, ``windows`` holds the hashes of all.
    A window's hash combines those of its first and last ``SEED_WORDS`` words.
    """
    size = min(length, SEED_WORDS)

    def runs(seeds: Column, smallest: Column) -> Column:
        def window(at: Column) -> Column:
            return F.xxhash64(F.lit(length), F.get(seeds, at - 1), F.get(seeds, at + (length - size - 1)))

        starts = F.filter(_positions(F.size(smallest)), lambda i: (i == 1) | (
            F.get(smallest, i - 1) != F.get(smallest, i - 2)))
        return _let(starts, lambda first: F.transform(first, lambda start, i: F.struct(
            F.get(smallest, start - 1).alias("seed"), start.alias("first"),
            F.transform(F.sequence(start, F.coalesce(F.get(first, i + 1) - 1, F.size(smallest))), window)
            .alias("windows"))))

    def smallest(seeds: Column) -> Column:
        return F.transform(_positions(F.size(hashes) - (length - 1)), lambda i: _least(
            [F.get(seeds, i + (ahead - 1)) for ahead in range(length - size + 1)]))

    grams = F.transform(_positions(F.size(hashes) - (size - 1)), lambda i: F.xxhash64(
        *[F.get(hashes, i + (ahead - 1)) for ahead in range(size)]))
    return _let(grams, lambda seeds: _let(smallest(seeds), lambda least: runs(seeds, least)))


def _least(values: Sequence[Column]) -> Column:
    return F.least(*values) if len(values) > 1 else values[0]


def _benchmark_windows(benchmark: DataFrame) -> DataFrame:
    """(item_id, length, seed, window) of all windows of all items."""
    def runs_of(hashes: Column) -> Column:
        return F.coalesce(*[
            F.when(F.size(hashes) >= WINDOW if length == WINDOW else F.size(hashes) == length,
                   F.transform(_fingerprints(hashes, length), lambda run: F.struct(
                       F.lit(length).alias("length"), run["seed"].alias("seed"), run["windows"].alias("windows"))))
            for length in range(1, WINDOW + 1)])

    runs = benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                            F.inline(_let(_word_hashes(F.col("text")), runs_of)))
    return runs.select("item_id", "length", "seed", F.explode("windows").alias("window")).distinct()


def _covered(spans: Column) -> Column:
    """How many words do sorted spans of (first, length) cover together?"""
    def add(done: Column, span: Column) -> Column:
        end = span["first"] + span["length"]
        new = F.greatest(end - F.greatest(span["first"], done["end"]), F.lit(0))
        return F.struct((done["words"] + new).alias("words"), F.greatest(end, done["end"]).alias("end"))

    start = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(spans, start, add, lambda done: done["words"].cast("long"))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, text, n_words, n_hit, item_ids) for each row of ``docs``.

    ``n_hit`` counts the words inside any occurrence of a benchmark window, ``item_ids`` lists
    the items, as text and in that order, that have a window in the text.  Only ASCII letters
    are compared without regard to case.  A null or empty text has no words; an item without
    words has no windows; items without an id hit words but are not listed.  Repeated rows
    get equal results.  Further columns of either table are left out.
    """
    windows = stored(_benchmark_windows(benchmark), "benchmark-windows")
    lengths: Sequence[int] = [row[0] for row in windows.select("length").distinct().collect()]
    docs = docs.select("doc_id", "text")
    keyed = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), _word_hashes(F.col("text")).alias("h"))
    none = F.array().cast("array<struct<seed:bigint,first:int,windows:array<bigint>>>")
    runs = keyed.select("doc_id", "text_hash", F.inline(_let(F.col("h"), lambda h: F.concat(
        none, *[_fingerprints(h, length) for length in sorted(lengths)]))))
    near = (runs.join(windows.select("seed").distinct(), "seed", "left_semi")
            .select("doc_id", "text_hash", "first", F.posexplode("windows").alias("ahead", "window")))
    hits = stored(near.join(windows.select("window", "length").distinct(), "window")
                  .select("doc_id", "text_hash", (F.col("first") + F.col("ahead") - 1).alias("first"),
                          "length", "window"), "benchmark-hits")
    key = ["doc_id", "text_hash"]
    words = hits.groupBy(*key).agg(_covered(F.sort_array(F.collect_set(F.struct("first", "length")))).alias("n_hit"))
    items = (hits.select(*key, "window").distinct().join(windows.select("window", "item_id"), "window")
             .groupBy(*key).agg(F.sort_array(F.collect_set("item_id")).alias("item_ids")))
    found = words.join(items.toDF("item_doc", "item_text", "item_ids"), F.col("doc_id").eqNullSafe(F.col("item_doc"))
                       & (F.col("text_hash") == F.col("item_text"))).select(
        F.col("doc_id").alias("hit_doc"), F.col("text_hash").alias("hit_text"), "n_hit", "item_ids")
    counted = docs.select("*", F.xxhash64("text").alias("text_hash"), F.coalesce(
        F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("hit_doc")) & (F.col("text_hash") == F.col("hit_text"))
    return counted.join(found, same, "left").select(
        "doc_id", "text", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"))
