"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder of input tables) and works on all rows that the stage
before it kept. Its result is written as Parquet and read back for the next one. All but the
last return the columns of the documents they got, whatever else these hold.

A null text counts as empty: too short, it goes in the first stage. Repeated rows are near
duplicates of each other. An empty table stays empty through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import decontamination, packing, pii, quality, similarity
from tributary.llm.names import written
from tributary.llm.queries import read


def _recounted(docs: DataFrame) -> DataFrame:
    """``n_chars``, where the documents have it, after a stage that changed texts."""
    if "n_chars" not in docs.columns:
        return docs
    return docs.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop noisy lines, then the documents that are short, repetitive or lose half their words."""
    return _recounted(quality.keep_good(docs))


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return similarity.one_of_each(docs, words=5, percent=80)


def benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold half of a benchmark item or more, in any order."""
    return decontamination.without_benchmark(docs, read(spark, sf_dir, "benchmark"))


def personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace addresses and numbers of people by marks such as [EMAIL]."""
    return _recounted(pii.mask_spans(pii.find_spans(docs, output="pii_spans"), spans="pii_spans").drop("pii_spans"))


def packed_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Lay the documents into sequences of 2048 tokens."""
    return packing.pack(docs, packing.default_vocabulary())


STAGES = [
    ("quality_rules", quality_rules),
    ("near_duplicates", near_duplicates),
    ("benchmark_passages", benchmark_passages),
    ("personal_data", personal_data),
    ("packed_sequences", packed_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Where does each piece of the cleaned corpus lie in its training sequences?"""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
