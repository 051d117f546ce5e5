"""Spelling variants, hard negatives and benchmark passages against brute force, on made-up rows."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyspark.llm import spelling
from tallyspark.llm.contamination import find_benchmark_passages
from tallyspark.llm.hard_negatives import inner_products, mine_hard_negatives
from tallyspark.llm.spelling import KdTree, count_words, group_spellings


def edits(word: str, letters: str) -> set[str]:
    """All words one edit away, by trying every edit."""
    cuts = [(word[:i], word[i:]) for i in range(len(word) + 1)]
    return ({a + b[1:] for a, b in cuts if b} | {a + c + b for a, b in cuts for c in letters}
            | {a + c + b[1:] for a, b in cuts if b for c in letters}) - {word}


def expected_forms(counts: dict[str, int]) -> set[tuple]:
    letters = "".join(set("".join(counts)))
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(near[w], key=lambda v: (-counts[v], v), default=None) for w in counts}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(word):
        return root(form[word]) if form[word] else word

    return {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}


@pytest.mark.parametrize("cell_words", [20_000, 20])
def test_variants_match_brute_force(spark, monkeypatch, cell_words):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    draw = random.Random(4)
    counts = {"".join(draw.choices("abéß", k=draw.randint(5, 8))): draw.choice([3, 4, 6, 9, 20, 50]) for _ in range(600)}
    counts |= {"z" * 3000: 9, "z" * 3001: 3, "z" * 2999 + "a": 4, "×÷×÷×": 3}
    rows = [*counts.items(), ("rarely", 2), ("tiny", 50), (None, 8), ("empty", None)]
    words = spark.createDataFrame([(w, n, "own") for w, n in rows], "word string, n long, cell string")
    assert {tuple(r) for r in group_spellings(words).collect()} == expected_forms(counts)
    assert group_spellings(words.limit(0)).count() == 0


def test_counts_of_repeated_words_add_up(spark):
    words = spark.createDataFrame([("colour", 2), ("colour", 2), ("color", 9)], "word string, n long")
    assert {(r.word, r.n, r.root) for r in group_spellings(words).collect()} == {("colour", 4, "color"), ("color", 9, "color")}


def test_words_are_runs_of_latin_letters(spark):
    texts = [("Été, ÉTÉ! d'été",), (None,), ("",), ("été " * 30_000,), ("日本 ab1c",)]
    got = {r.word: r.n for r in count_words(spark.createDataFrame(texts, "text string")).collect()}
    assert got == {"Été": 1, "ÉtÉ": 1, "d": 1, "été": 30_001, "ab": 1, "c": 1}


def test_tree_search_reaches_every_point_in_range():
    points = np.random.default_rng(1).integers(0, 4, (500, 6)).astype(np.int8)
    tree = KdTree(points, 8)
    found = {(q, int(p)) for leaf, rows in tree.search(points, 2) for q in rows.tolist() for p in tree.leaves[leaf]}
    near = np.argwhere(np.abs(points[:, None] - points[None]).sum(2) <= 2)
    assert {tuple(x) for x in near.tolist()} <= found and len(found) < 500 * 500
    assert sorted(q for _, rows in tree.search(points, 0) for q in rows.tolist()) == list(range(500))


def expected_negatives(rows) -> set[tuple]:
    usable = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label in rows
              if None not in (i, v, label) and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for anchor, (label, vector) in usable.items():
        score = {i: sum(a * b for a, b in zip(v, vector, strict=False)) for i, (_, v) in usable.items()}
        order = sorted(usable, key=lambda i: (-score[i], i))
        for positive in [i for i in order if usable[i][0] == label and i != anchor][:5]:
            negatives = [i for i in order if usable[i][0] != label
                         and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]][:5]
            out |= {(anchor, positive, k, i, score[positive], score[i]) for k, i in enumerate(negatives, 1)}
    return {row for row in out if row[0] % 10 == 0}


@pytest.mark.parametrize("block", [4096, 50])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr("tallyspark.llm.hard_negatives.BLOCK_ROWS", block)
    draw = random.Random(2)
    rows = [(i, [draw.choice([0.0, 0.1, 0.25, -0.3]) for _ in range(4)], draw.randint(0, 2)) for i in range(300)]
    # Rows that take no part, a short vector, an empty one, and a label of its own.
    rows += [(300, None, 1), (301, [0.1, None, 0.0, 0.0], 1), (302, [math.nan] * 4, 1), (303, [math.inf] * 4, 1),
             (304, [0.25] * 4, None), (None, [0.25] * 4, 1), (310, [0.25], 1), (320, [], 1), (330, [0.25] * 4, 9)]
    table = spark.createDataFrame([(*r, "own") for r in [*rows, rows[0], rows[7]]],
                                  "vec_id long, embedding array<float>, label int, anchor_id string")
    rows = [(i, v and [None if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    got = mine_hard_negatives(table, F.col("vec_id") % 10 == 0).collect()
    assert {tuple(r) for r in got} == expected_negatives(rows) and len(got) == len({tuple(r) for r in got})
    assert mine_hard_negatives(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_large_products_stay_exact():
    a = np.array([[2 ** 40, 3]])
    assert inner_products(a, np.array([[2 ** 20, 1], [2 ** 40, 0]])).tolist() == [[2 ** 60 + 3, 2 ** 63 - 1]]


WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected_hits(text: str | None, items: list[tuple]) -> tuple[int, int, list[str]]:
    words = WORD.findall((text or "").encode().lower().decode())
    hit, found = set(), set()
    for item_id, item in items:
        own = WORD.findall((item or "").encode().lower().decode())
        size = min(len(own), 10)
        windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if size else set()
        at = [i for i in range(len(words) - size + 1) if tuple(words[i:i + size]) in windows]
        hit.update(j for i in at for j in range(i, i + size))
        found |= {str(item_id)} if at and item_id is not None else set()
    return len(words), len(hit), sorted(found)


def test_passages_match_brute_force(spark):
    draw = random.Random(3)

    def prose(n, letters="abcdeé"):
        return ["".join(draw.choices(letters, k=draw.randint(2, 5))) for _ in range(n)]

    bodies = [prose(n) for n in (40, 10, 9, 25)]
    items = [(i, " ".join(b)) for i, b in enumerate(bodies)]
    items += [(10, " ".join(bodies[0])), (11, "Tea, 42"), (12, "yes"), (13, ""), (14, None), (None, " ".join(bodies[3])),
              (15, " ".join(["loop"] * 12))]
    texts = [None, "", "!?", "yes", "No tea 42 today: YES", " ".join(bodies[0][5:15]), " ".join(bodies[0][5:14]),
             " - ".join(prose(7) + bodies[0][:13] + bodies[3][8:] + prose(3)).upper().replace("É", "é"),
             " ".join(bodies[2]), " ".join(bodies[2][:8]), " ".join(["loop"] * 31), "x".join(bodies[1]),
             " ".join(prose(30_000) + bodies[1] + prose(30_000))]
    docs = spark.createDataFrame([(i // 2 or None, t, "own") for i, t in enumerate([*texts, *texts])],
                                 "doc_id long, text string, n_hit string")
    benchmark = spark.createDataFrame([(*item, "own") for item in items], "item_id long, text string, window string")
    got = [(r.doc_id, r.text, r.n_words, r.n_hit, r.item_ids) for r in find_benchmark_passages(docs, benchmark).collect()]
    want = [(r.doc_id, r.text, *expected_hits(r.text, items)) for r in docs.collect()]
    assert Counter(map(str, got)) == Counter(map(str, want))
    assert find_benchmark_passages(docs.limit(0), benchmark).count() == 0
    assert {r.n_hit for r in find_benchmark_passages(docs, benchmark.limit(0)).collect()} == {0}
