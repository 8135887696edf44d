"""The corpus operators applied to whole tables of a folder, as functions of (spark, folder).

Results are one row per document or page (or piece of one) with counts and checksums, so that
they can be compared and stored without the texts. The operators themselves also give the texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    alignment, byte_level, decontamination, packing, passages, pii, quality, sharding, similarity, substrings, warc)


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet")


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each document hold email and IP addresses, card, phone and account numbers?"""
    return pii.span_digest(read(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents are worth keeping once navigation, notices and noise are cut?"""
    return quality.quality_report(read(spark, folder, "documents"))


def balanced_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Eight shards of near equal bytes, copies of a text together."""
    placed = sharding.assign_shards(read(spark, folder, "documents"), 8)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where does each piece of a document lie in training sequences of 2048 tokens?"""
    return packing.pack(read(spark, folder, "documents"), packing.default_vocabulary())


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Pages written to web archives and read back, copies as revisits."""
    records = warc.read_archives(warc.write_archives(read(spark, folder, "pages")))
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 85 % of their four-word shingles, directly or by a chain."""
    found = similarity.similar_components(read(spark, folder, "documents"), words=4, percent=85)
    return found.select("doc_id", "n_shingles", "component_id")


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without byte strings of 200 that occur more than once?"""
    found = substrings.cut_repeated_strings(read(spark, folder, "documents"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents hold which benchmark items, whole, in part or reordered?"""
    return decontamination.benchmark_matches(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one holds?"""
    found = passages.cut_repeated_passages(read(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_texts(spark: SparkSession, folder: str) -> DataFrame:
    """How many tokens has each document, and do its ids decode to the same bytes?"""
    vocabulary = byte_level.default_vocabulary()
    found = byte_level.decode(byte_level.encode(read(spark, folder, "documents"), vocabulary), vocabulary)
    ids = F.concat_ws(",", F.col("ids").cast("array<string>"))
    return found.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def tokenizer_links(spark: SparkSession, folder: str) -> DataFrame:
    """How do the tokens of two vocabularies lie over each other, and which do so most often?"""
    aligned = alignment.align(read(spark, folder, "documents"), *alignment.default_vocabularies())
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    narrow = aligned.withColumn("groups_sha256", digest).drop("groups")
    return alignment.weigh_links(narrow).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256", "n_shared")
