"""Column names and written tables that never clash with what is already there."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from tributary.session import job_folder


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def fresh_names(df: DataFrame, *wanted: str) -> list[str]:
    """``wanted`` with underscores in front until no column of ``df`` has the name."""
    taken = {name.lower() for name in df.columns}
    found = []
    for name in wanted:
        while name.lower() in taken:
            name = "_" + name
        taken.add(name.lower())
        found.append(name)
    return found


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as a table in the shared folder and read back.

    Later steps read the table instead of computing ``df`` again, also after an executor is
    lost. The folder is new for each call. The shuffle files behind the table are no longer
    needed and are removed at once, so a job of several steps holds those of one step only.
    """
    spark: SparkSession = df.sparkSession
    path = f"{job_folder(spark, name)}/{uuid.uuid4().hex[:8]}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)
