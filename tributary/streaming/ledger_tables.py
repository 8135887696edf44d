"""The ledger's layers as named tables, each written by a stream that reads the one before by name.

Landed lines -> ``landed`` (every line with its kind; the fields of objects as text) -> ``base`` -> ``staging``.
Other queries can use any layer by its name, as a whole or as a stream, such as
``start_summary(spark.readStream.table("ledger.staging"), ...)``.

The rules count what they check while the layers are written. Their counts come out of the
streams' own progress records, so no table is read again for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import ledger as L
from tributary.operators.quality import apply_rules, reported_counts
from tributary.session import ensure_job_settings, job_folder, path_join
from tributary.sources.landing import LEDGER_FIELDS, classify_and_parse
from tributary.streaming.ledger_job import LANDING_SCHEMA
from tributary.streaming.listener import RecordingListener

RULES = {
    "base_rules": [L.NON_NULL_TRANSACTION_ID, L.NON_NEGATIVE_AMOUNT],
    "staging_rules": [L.NON_NULL_CUSTOMER_ID],
    "final_rules": [L.EVENT_DATE_PRESENT],
}


def landed_rows(lines: DataFrame) -> DataFrame:
    """Every line with its kind and fields; the text itself is kept where it is no object."""
    return classify_and_parse(lines).select(
        "source_file", "line_no", "line_kind", *LEDGER_FIELDS, F.col("arrived_at").alias("ingested_at"),
        F.when(F.col("line_kind") != "object", F.col("line")).alias("line"))


def base_rows(landed: DataFrame) -> DataFrame:
    return L.base_transactions(landed.filter("line_kind = 'object'").select(*L.RAW_COLUMNS), "base_rules")


def staging_rows(base: DataFrame) -> DataFrame:
    return apply_rules(L.staged_transactions(base, observation="staging_rules"), [L.EVENT_DATE_PRESENT], "final_rules")


def start_layers(lines: DataFrame, database: str, work: str, every: str | None = None) -> list[StreamingQuery]:
    """Write the three layers as tables of ``database`` from a stream of landed lines.

    With ``every`` (such as "5 seconds") the queries run side by side until they are stopped; without it
    each layer takes what is there and ends before the next one starts. Checkpoints and progress
    records are kept in the folder ``work``; a later call with the same arguments goes on from there.
    """
    spark, queries = lines.sparkSession, []
    trigger = {"processingTime": every} if every else {"availableNow": True}

    def write(rows: DataFrame, layer: str) -> DataFrame:
        # a folder for each writer: appends to one folder at the same time would disturb each other
        listener = RecordingListener(path_join(work, "records", f"writer={layer}"))
        spark.streams.addListener(listener)
        try:
            query = (rows.writeStream.queryName(f"{database}.{layer}").trigger(**trigger)
                     .option("checkpointLocation", path_join(work, "_checkpoints", layer))
                     .toTable(f"{database}.{layer}"))
        except Exception:
            spark.streams.removeListener(listener)
            raise
        queries.append(query)
        records = listener.follow(spark, query, 5.0)
        if not every:
            try:
                query.awaitTermination()
            finally:
                records.join()
        return spark.readStream.table(f"{database}.{layer}")

    try:
        write(staging_rows(write(base_rows(write(landed_rows(lines), "landed")), "base")), "staging")
    except Exception:
        for query in queries:
            query.stop()
        raise
    return queries


def rule_counts(spark: SparkSession, work: str) -> DataFrame:
    """Rows checked, failed and unknown per rule, as far as the streams have come."""
    return reported_counts(spark.read.parquet(path_join(work, "records")), RULES)


def ledger_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What became of every landed line, and how much do re-sent transactions inflate the totals?"""
    ensure_job_settings(spark)
    work = job_folder(spark, "ledger_audit")
    database = "ledger_" + work.rsplit("-", 1)[1]
    spark.sql(f"CREATE DATABASE {database} LOCATION '{path_join(work, 'tables')}'")
    lines = spark.readStream.schema(LANDING_SCHEMA).option("basePath", data_dir).parquet(
        path_join(data_dir, "erp_landing.parquet*"))
    start_layers(lines, database, work)
    return L.audit(spark.read.table(f"{database}.landed"), spark.read.table(f"{database}.staging"))
