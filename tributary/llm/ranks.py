"""Numbering rows within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.names import fresh_names

CHUNK_ROWS = 100_000


def numbered(df: DataFrame, group: list[str], order: list[str], n_rows: int, output: str) -> DataFrame:
    """Add ``output``: 0, 1, ... without gaps within each ``group``.

    A group is cut by a hash of the ``order`` columns into chunks of about CHUNK_ROWS rows
    (``n_rows`` is the size of ``df``); rows are numbered within a chunk, after the rows of
    the chunks before it. So a group that holds a third of all rows is many small windows.
    """
    _, chunk, rank, ahead, count = fresh_names(df, output, "chunk", "rank", "ahead", "count")
    cut = df.withColumn(chunk, F.pmod(F.xxhash64(*order), F.lit(max(1, -(-n_rows // CHUNK_ROWS)))))
    before = Window.partitionBy(*group).orderBy(chunk).rowsBetween(Window.unboundedPreceding, -1)
    sizes = cut.groupBy(*group, chunk).agg(F.count("*").alias(count)).select(
        *group, chunk, F.coalesce(F.sum(count).over(before), F.lit(0)).alias(ahead))
    within = Window.partitionBy(*group, chunk).orderBy(*order)
    return cut.withColumn(rank, F.row_number().over(within) - 1).join(sizes, [*group, chunk]).withColumn(
        output, F.col(ahead) + F.col(rank)).drop(chunk, rank, ahead)
