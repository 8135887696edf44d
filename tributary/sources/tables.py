"""Batch and streaming scans of the input tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tributary.session import job_folder, path_join

# What a micro-batch of a job over a whole table reads at most. A batch has a fixed cost, above all for
# the state of joins, so a batch for each file would take ever longer with the number of files.
BATCH_BYTES = 256 << 20


def table_path(data_dir: str, name: str) -> str:
    return path_join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str,
               columns: Sequence[str] | None = None) -> DataFrame:
    """Batch scan of ``<data_dir>/<name>.parquet``; selecting columns prunes the scan."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin a narrow scan over more tasks before CPU-heavy per-row work.

    Large inputs already scan as many partitions and are left untouched; only a scan with
    fewer partitions than the cluster's cores (one big row group, say) is spread out.
    """
    try:
        target = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        if df.rdd.getNumPartitions() >= target:
            return df
    except Exception:
        return df
    return df.repartition(target)


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared folder, for a result that reads it several times."""
    path = job_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
