"""Operators on documents against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tallyspark.llm import languages, line_quality, links, mixing, near_texts, personal_data, repeats
from tallyspark.llm.chain_crf import ChainCRF
from tallyspark.llm.storage import stored
from tallyspark.llm.words import window_hashes, words_of

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, lang string, source string, spans string"


def prose(seed: int, words: int) -> list[str]:
    draw = random.Random(seed)
    return ["".join(draw.choices("abcdeéü", k=draw.randint(2, 7))) for _ in range(words)]


def texts() -> list[str | None]:
    shared = prose(1, 40)
    body = prose(2, 120)
    near = [*body[:60], "changed", *body[61:]]
    rare = ["loop"] * 80
    return [None, "", "   \n\t", "one", "one", "one two three", " ".join(body), "\n".join(body), " ".join(near),
            " ".join(prose(3, 50) + shared + prose(4, 9)), " ".join(prose(5, 7) + shared), " ".join(rare),
            " ".join(prose(6, 20_000)), "a line\nb\na line\n\na line", " no separator here", "#$ | <x> 🙂 & *"]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en" if i % 2 else None, None if i % 5 == 0 else f"s{i % 3}", "own") for i, t in enumerate(texts())]
    return spark.createDataFrame(rows, SCHEMA)


def test_repeated_passages_match_brute_force(spark, docs):
    words = [WORD.findall(t or "") for t in texts()]
    seen = Counter(tuple(w[i:i + 35]) for w in words for i in range(len(w) - 34))
    found = {r.doc_id: r for r in repeats.remove_repeated_passages(docs).collect()}
    assert len(found) == len(words)
    for doc_id, w in enumerate(words):
        gone = {j for i in range(len(w) - 34) if seen[tuple(w[i:i + 35])] > 1 for j in range(i, i + 35)}
        assert found[doc_id].n_removed == len(gone)
        assert found[doc_id].text == " ".join(x for i, x in enumerate(w) if i not in gone)
    assert repeats.remove_repeated_passages(docs.limit(0)).count() == 0


def test_different_words_around_a_common_phrase_stay(spark):
    # 400,000 different windows of made-up words share the k-mer with the smallest hash.
    draw = np.random.default_rng(4)
    names = np.array(["".join(x) for x in product("abcdefgh", repeat=4)])
    phrases = names[draw.integers(0, len(names), (20_000, 16))]
    hashes = window_hashes(words_of(pa.array([" ".join(phrases.ravel())])).hashes(), 16)[::16]
    phrase = phrases[hashes.argmin()].tolist()
    around = names[draw.integers(0, len(names), (20_000, 38))].tolist()
    rows = [(i, " ".join(x[:19] + phrase + x[19:])) for i, x in enumerate(around)]
    found = repeats.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string"))
    assert found.filter("n_removed > 0").count() == 0


def test_near_duplicates_match_brute_force(docs):
    sets = [{*zip(*(w[i:] for i in range(5)), strict=False)} or {*[tuple(w)][:len(w)]}
            for w in (WORD.findall(t or "") for t in texts())]
    linked = {i: [j for j, b in enumerate(sets) if i != j and a and b and len(a & b) >= 0.8 * len(a | b)]
              for i, a in enumerate(sets)}
    found = {r.doc_id: r for r in near_texts.near_duplicate_texts(docs).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in linked.items()}
    assert all(found[i].component_id == min([i, *x]) for i, x in linked.items())
    assert near_texts.near_duplicate_texts(docs.limit(0)).count() == 0


def test_document_counts_match_brute_force(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for r in line_quality.judge_documents(docs, labels).collect():
        text = texts()[r.doc_id] or ""
        words = WORD.findall(text)
        grams = Counter(zip(words, words[1:], words[2:], strict=False))
        twice = {j for i in range(len(words) - 2) if grams[tuple(words[i:i + 3])] > 1 for j in range(i, i + 3)}
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(twice))
        assert (r.n_symbols, r.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len({*lines}))
        assert r.kept == (not r.base_failed) == (len(words) >= 50 and 2 * len(twice) <= len(words))


def test_line_model_rejects_boilerplate_and_keeps_prose(spark):
    good = [(i, "\n".join(" ".join(prose(9 * i + k, 12)) for k in range(6)), 1) for i in range(60)]
    poor = [(i, "\n".join(" | ".join(prose(9 * i + k, 12)) for k in range(6)), 0) for i in range(60, 90)]
    rows = spark.createDataFrame(good + poor, "doc_id long, text string, quality int")
    judged = line_quality.judge_documents(rows, rows.filter("doc_id % 2 = 0").select("doc_id", "quality"))
    assert {r.doc_id for r in judged.filter("kept").collect()} == set(range(60))


def test_viterbi_finds_the_best_of_all_sequences():
    draw = np.random.default_rng(1)
    crf, x = ChainCRF(draw.normal(size=(3, 2)), draw.normal(size=(2, 2))), draw.normal(size=(7, 3))

    def score(labels):
        return (x @ crf.emission)[range(7), labels].sum() + crf.transition[labels[:-1], labels[1:]].sum()
    best = max((np.array(list(f"{i:07b}"), int) for i in range(128)), key=score)
    assert crf.decode(x).tolist() == best.tolist()


def test_mix_meets_its_targets(spark):
    rows = [(i, " ".join(["w"] * (i % 7 * 30)), None if i % 4 == 3 else f"s{i % 4}") for i in range(3000)]
    mixed = mixing.mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string"), (5, 2, 1),
                               shard_documents=100).toPandas()
    assert len(mixed) == 3000 and (mixed.taken <= 3 * mixed["size"]).all()
    for _, group in mixed.groupby("source", dropna=False):
        assert abs(group.taken.sum() - group.target.iloc[0]) < 0.01 * group.target.iloc[0]


def test_targets_stop_at_the_cap_and_seats_follow_quotients():
    assert mixing.capped_targets([100, 10, 0, 90], [1, 5, 9, 1], 3) == [85, 30, 0, 85]
    votes = [53, 24, 23]
    quotients = sorted(((v / (2 * k + 1), -i) for i, v in enumerate(votes) for k in range(9)), reverse=True)[:9]
    assert mixing.apportion(votes, 9) == [sum(-i == j for _, i in quotients) for j in range(3)]


def test_languages_are_told_apart(spark, docs):
    # Made-up words with the letters of four languages.
    letters = {"en": "the and wh", "de": "der und sch", "fr": "les que eau", "es": "los que ción"}
    rows = [(i, lang, " ".join(random.Random(i).choices(v.split(), k=30)))
            for i, (lang, v) in enumerate([*letters.items()] * 20)]
    model = languages.train_language_model(spark.createDataFrame(rows[:40], "doc_id long, lang string, text string"))
    held = languages.identify_languages(spark.createDataFrame(rows[40:], "doc_id long, lang string, text string"), model)
    assert held.filter("lang_pred != lang").count() == 0
    odd = {r.doc_id: r for r in languages.identify_languages(docs, model).collect()}
    assert [odd[i].lang_pred for i in range(3)] == ["und"] * 3 and all(0 <= r.score <= 1 for r in odd.values())
    none = languages.train_language_model(docs.filter("lang = 'xx'"))
    assert {r.lang_pred for r in languages.identify_languages(docs, none).collect()} == {"und"}


def test_labels_of_one_language_or_without_letters(docs):
    one = languages.identify_languages(docs, languages.train_language_model(docs.filter("lang = 'en'")))
    assert {r.lang_pred for r in one.filter("text rlike '[a-z]'").collect()} == {"en"}
    assert languages.train_language_model(docs.filter("doc_id = 1")).families == {}


# Addresses and numbers below are made up.
PHRASES = ["mail a.b@mail1.example.com now", "ip 10.2.3.4 and 300.1.1.1", "card 4111 1111 1111 1111 x",
           "call +1 (825) 555-4756", "version 1.2.3 of 2024-01-05", None, "", "no data"]


def test_personal_data_is_found_and_redacted(spark):
    rows = spark.createDataFrame(enumerate(PHRASES * 20), "doc_id long, text string")
    model = personal_data.train_span_model(rows)
    found = [r.text for r in personal_data.find_personal_data(rows, model, redact=True).orderBy("doc_id").collect()]
    assert found[:8] == ["mail [email] now", "ip [ip] and 300.1.1.1", "card [card] x", "call [phone]",
                         PHRASES[4], None, "", "no data"]
    other = personal_data.find_spans("call (825) 555-4756", model)
    assert other == [("phone", 5, 19, False)]


def test_patterns_match_plain_expressions():
    plain = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
             "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)"}
    draw = random.Random(3)
    for _ in range(3000):
        text = "".join(draw.choices(["@", "a", "1", "23", ".", ".", "-", " ", "_", "com", "255", "256"], k=20))
        wanted = [(k, *m.span()) for k, p in plain.items() for m in re.finditer(p, text)
                  if k == "email" or all(int(x) < 256 for x in m[0].split("."))]
        assert [x for x in personal_data.pattern_spans(text) if x[0] in plain] == wanted


def test_small_sources_and_rows_without_an_id_meet_their_targets(spark):
    # Made-up sizes: two sources far smaller than the share they are to have.
    rows = [(1, "w " * 40, "a"), (2, "w " * 33, "b")] + [(None, f"{i} " + "w " * (i % 50), "c") for i in range(3000)]
    schema = "doc_id long, text string, source string"
    first, again = ([tuple(r) for r in mixing.mix_sources(spark.createDataFrame(x, schema).repartition(n), (5, 2, 1))
                     .collect()] for x, n in ((rows, 1), (rows[::-1], 7)))
    assert Counter(first) == Counter(again)
    for name in "abc":
        own = [r for r in first if r[1] == name]
        assert abs(sum(r[5] for r in own) - own[0][4]) <= 32
        assert all(r[5] <= 3 * r[2] for r in own)


def test_components_of_a_large_group_take_few_edges(spark, monkeypatch):
    sizes = {}

    def counted(df, name):
        out = stored(df, name)
        sizes[name] = out.count()
        return out

    monkeypatch.setattr(links, "stored", counted)
    # Ids 0 to 299 have 30 parents each; 1000 to 1020 are a chain.
    edges = [(i, 10 * j) for i in range(300) for j in range(30)] + [(i + 1, i) for i in range(1000, 1020)]
    found = links.components(spark.createDataFrame(edges, "id long, parent long")).collect()
    assert {(r.id, r.component) for r in found} == {(i, 0) for i in range(300)} | {(i, 1000) for i in range(1000, 1021)}
    assert sizes["edges"] < 1200
