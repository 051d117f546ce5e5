"""Nulls in every column, repeated rows, empty tables and columns of clashing names."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tallyspark.llm import languages, line_quality, mixing, near_texts, near_vectors, packing, personal_data
from tallyspark.llm import queries, repeats, warc

PROSE = " ".join(f"word{i}" for i in range(60))
# Made-up documents: one twice, a copy of it, some without an id, text or source.
ROWS = [(1, PROSE, "en", "a", None), (1, PROSE, "en", "a", None), (2, PROSE, "en", None, 5),
        (None, PROSE + " x", "de", "b", 3), (None, None, None, None, None), (3, "", "en", "a", 0),
        (4, None, "fr", "b", 1), (5, "mail a@b.org now", "fr", "b", 1)]
NAMES = ("id", "content", "path", "size", "node", "shard", "spans", "block", "copies", "times", "taken_id", "col",
         "kept", "n_words", "row_key", "rank", "taken", "number", "part")


@pytest.fixture(scope="module", params=["plain", "clashing names"])
def docs(spark, request):
    rows = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    return rows if request.param == "plain" else rows.withColumns({c: F.lit("own") for c in NAMES})


def per_row(docs):
    labels = docs.select("doc_id", F.lit(None).cast("int").alias("quality"))
    yield line_quality.judge_documents(docs, labels)
    yield packing.pack_documents(docs, queries.vocabulary())
    yield mixing.mix_sources(docs, (5, 2, 1))
    yield repeats.remove_repeated_passages(docs)
    yield languages.identify_languages(docs, languages.train_language_model(docs))
    yield personal_data.find_personal_data(docs, personal_data.train_span_model(docs))


def test_operators_return_a_row_for_each_row(docs):
    assert [x.count() for x in per_row(docs)] == [len(ROWS)] * 6
    assert [x.count() for x in per_row(docs.limit(0))] == [0] * 6


def test_repeated_documents_count_once(docs):
    found = {r.doc_id: r for r in near_texts.near_duplicate_texts(docs).collect()}
    assert {i: (r.n_links, r.component_id, r.kept) for i, r in found.items()} == {
        1: (1, 1, True), 2: (1, 1, False), None: (0, None, True), 3: (0, 3, True), 4: (0, 4, True), 5: (0, 5, True)}


def test_repeated_vectors_count_once(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (2, [1.0, 0.01]), (None, [1.0, 0.0]), (3, None)]
    found = near_vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    assert {tuple(r) for r in found.collect()} == {(1, 1, 1, True), (2, 1, 1, False), (None, 0, None, True),
                                                   (3, 0, 3, True)}
    assert found.count() == 4


def test_pages_without_an_id_are_stored(spark):
    rows = spark.createDataFrame([(1, "u", PROSE), (1, "u", PROSE), (2, None, PROSE), (None, None, None)],
                                 "page_id long, url string, html string")
    kinds = sorted((r.headers["WARC-Record-ID"], r.record_type) for r in warc.archive_and_read(rows).collect())
    assert kinds == [("<urn:page:1>", "response"), ("<urn:page:1>", "response"), ("<urn:page:2>", "revisit"),
                     ("<urn:page:None>", "response")]
    assert warc.archive_and_read(rows.limit(0)).count() == 0


@pytest.mark.parametrize("lang", [None, "und"])
def test_documents_without_known_languages_stay(spark, docs, lang):
    unlabelled = docs.withColumn("lang", F.lit(lang).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, unlabelled, "")
    assert sorted((r.doc_id for r in kept.collect()), key=str) == [1, 1, 2, 5, None]
    assert kept.columns == docs.columns


def test_rows_of_one_id_are_told_apart(spark):
    # Made-up documents: id 7 names a copy of document 6 and a text of its own.
    rows = [(7, PROSE), (7, "a text of its own"), (6, PROSE + " x"), (None, PROSE + " y")]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert {tuple(r) for r in kept.collect()} == {rows[1], rows[2]}


def test_documents_without_an_id_are_mixed(spark):
    rows = [(None, f"{i} {PROSE}", "abc"[i % 3]) for i in range(1200)]
    mixed = corpus_pipeline.mix_by_source(spark, spark.createDataFrame(rows, "doc_id long, text string, source string"), "")
    n = {r.source: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert all(abs(n[s] - target) < 15 for s, target in {"a": 750, "b": 300, "c": 150}.items())


def test_stages_take_any_rows(spark, docs):
    ids = {name: sorted((r.doc_id for r in stage(spark, docs, "").collect()), key=str)
           for name, stage in corpus_pipeline.STAGES}
    assert ids["language identification"] == [1, 1, 2, 5, None]
    assert ids["near-duplicate removal"] == [1, 3, 4, 5, None]
    assert len(ids["personal data"]) == len(ids["packing"]) == len(ROWS)
    assert {*ids["source mixing"]} <= {1, 2, 5, None}
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs.limit(0), "").count() == 0
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, "").columns == docs.columns
