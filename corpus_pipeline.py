"""A training corpus from raw documents: identify, deduplicate, redact, mix and pack.

Each stage takes (spark, docs, folder) and works on all that the stage before it kept.  All
but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.languages import UNDETERMINED, identify_languages, train_language_model
from tallyspark.llm.mixing import mix_sources
from tallyspark.llm.near_texts import near_duplicate_texts
from tallyspark.llm.packing import pack_documents
from tallyspark.llm.personal_data import find_personal_data, train_span_model
from tallyspark.llm.queries import SOURCE_WEIGHTS, read, vocabulary
from tallyspark.llm.storage import stored


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents without any text in a language; fill in a missing ``lang``.

    Where no document tells its language, all texts with a letter stay as they are.
    """
    model = train_language_model(docs.filter(F.col("lang") != UNDETERMINED))
    if not model.families:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = identify_languages(docs, model).filter(F.col("lang_pred") != UNDETERMINED)
    return found.withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near-duplicates, the one with the smallest doc_id.

    Of rows that repeat, one stays.  A document without an id stays if no other of its group has one.
    """
    key = F.xxhash64("doc_id", "text")
    linked = stored(near_duplicate_texts(docs.select(key.alias("doc_id"), "text")).filter("n_links > 0")
                    .select(F.col("doc_id").alias("linked_key"), "component_id"), "linked")
    named = docs.select(key.alias("linked_key"), "doc_id").join(linked, "linked_key")
    first = named.groupBy("component_id").agg(
        F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "linked_key"))["linked_key"].alias("linked_key"))
    others = linked.join(first, "linked_key", "left_anti").select("linked_key")
    kept = docs.join(others, key == others["linked_key"], "left_anti")
    return kept.withColumn("_text_key", F.xxhash64("text")).dropDuplicates(["doc_id", "_text_key"]).select(docs.columns)


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind; ``n_chars`` follows the text."""
    return (find_personal_data(docs, train_span_model(docs), redact=True)
            .withColumn("n_chars", F.when(F.size("spans") > 0, F.length("text").cast("long"))
                        .otherwise(F.col("n_chars"))).select(docs.columns))


def mix_by_source(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Repeat or drop whole documents so that sources have their target weights.

    Rows of equal doc_id, text and source share alike.  Documents without words go.
    """
    key = F.xxhash64("doc_id", "text", "source")
    times = F.round(F.sum("taken") / F.sum("size")).cast("int")
    copies = (mix_sources(docs.select(key.alias("doc_id"), "text", "source"), SOURCE_WEIGHTS).filter("size > 0").groupBy("doc_id").agg(times.alias("times"))
              .select(F.col("doc_id").alias("taken_id"), F.explode(F.array_repeat(F.lit(0), F.col("times")))))
    return docs.join(copies, key == copies["taken_id"]).select(docs["*"])


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut documents into token pieces and place them in sequences of 2048 tokens."""
    return pack_documents(docs, vocabulary())


STAGES = [
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("personal data", redact_personal_data),
    ("source mixing", mix_by_source),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the table ``documents`` in ``folder``; each one's result is stored."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
