"""The operators applied to whole tables, with results short enough to compare.

Each job takes a session and the folder of Parquet tables.  Where an operator returns texts,
ids or files, the job returns their counts and digests.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm import chat_format, contamination, languages, line_quality, mixing, near_texts
from tallyspark.llm import near_vectors, packing, personal_data, repeats, warc

SOURCE_WEIGHTS = (5, 2, 1)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def vocabulary() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping, by their counts and their share of content lines?"""
    return line_quality.judge_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of each document lie in sequences of 2048 tokens?"""
    return packing.pack_documents(read(spark, folder, "documents"), vocabulary(), with_ids=False)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document does a mix of 5 : 2 : 1 between sources take?"""
    return mixing.mix_sources(read(spark, folder, "documents"), SOURCE_WEIGHTS)


def unrepeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 35 words that occur elsewhere?"""
    return repeats.remove_repeated_passages(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents share 80 % of their five-word shingles, and which one of them stays?"""
    return near_texts.near_duplicate_texts(read(spark, folder, "documents"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Which embeddings have a cosine of 0.95 or more, and which one of them stays?"""
    return near_vectors.near_duplicate_vectors(read(spark, folder, "embeddings"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """In which language is each document?  A third of them is held out from training."""
    docs = read(spark, folder, "documents").withColumn(
        "held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    model = languages.train_language_model(docs.filter(~F.col("held_out")))
    return languages.identify_languages(docs.select("doc_id", "held_out", "text"), model).drop("text")


def documents_with_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Which personal data does each document hold, and where?"""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    found = personal_data.find_personal_data(docs, personal_data.train_span_model(docs)).drop("text")

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["by_pattern"])
    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"),
                        joined(F.col("spans")).alias("spans"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """What do formatted conversations say, and what under the loss mask, when read back?"""
    read_back = chat_format.read_conversations(
        chat_format.format_conversations(turns, vocabulary()), vocabulary())
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    trained = F.array_join("trained", "")
    return read_back.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length(trained).cast("long").alias("loss_chars"), F.sha2(trained, 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """What do the archives of all pages hold when they are read back?"""
    records = warc.archive_and_read(read(spark, folder, "pages")).filter(F.col("record_type") != warc.GAP)

    def page(header: str) -> Column:
        return F.regexp_extract(F.col("headers")[header], r"^<urn:page:(-?\d+)>$", 1).try_cast("long")

    revisit = F.col("record_type") == "revisit"
    return records.select(
        page("WARC-Record-ID").alias("page_id"),
        F.when(revisit, F.col("headers")["X-Payload-Length"].cast("long"))
        .otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, F.substring_index(F.col("headers")["WARC-Payload-Digest"], ":", -1))
        .otherwise(F.sha2("payload", 256)).alias("payload_digest"),
        "record_type", F.when(revisit, page("WARC-Refers-To")).alias("refers_to"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items?"""
    found = contamination.find_benchmark_passages(
        read(spark, folder, "documents"), read(spark, folder, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("item_ids").cast("long").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))
