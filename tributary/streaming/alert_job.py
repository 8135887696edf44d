"""Live monitoring of streaming queries: alerts in a row become incidents that open and close while
progress records arrive."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import health as H
from tributary.session import ensure_job_settings, job_folder, path_join
from tributary.sources.sinks import KeyedTable

RECORD_SCHEMA = "event_type string, recorded_at timestamp, body string"


def incident_table(target: str) -> KeyedTable:
    return KeyedTable(path_join(target, "incidents"), ["query_name", "incident"])


def start_alert_job(records: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that keeps the incidents at ``target`` from a stream of listener records.

    An incident is there from its first alert on, with ``closed_at`` null while it lasts. Streaks and open
    incidents are kept per query, so they go on after the monitoring was stopped. Records are
    expected in the order of ``recorded_at``.
    """
    incidents, states = incident_table(target), KeyedTable(path_join(target, "queries"), ["query_name"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        metrics = H.progress_metrics(batch, keep_raw_rates=True).persist()
        try:
            found, state = H.alert_incidents(metrics, states.read(batch.sparkSession, before=batch_id))
            incidents.upsert(found, batch_id)
            states.upsert(state, batch_id)
        finally:
            metrics.unpersist()

    return (records.writeStream.queryName("alert_incidents").option("checkpointLocation", path_join(target, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(handle).start())


def alert_incident_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When was which streaming query in trouble, and is it still?"""
    ensure_job_settings(spark)
    target = job_folder(spark, "alert_incidents")

    def stream(name: str) -> DataFrame:
        return spark.readStream.schema(RECORD_SCHEMA).option("basePath", data_dir).parquet(path_join(data_dir, f"{name}.parquet*"))

    joins = stream("join_progress").withColumn("event_type", F.lit("progress"))
    start_alert_job(reduce(DataFrame.unionByName, [stream("query_events"), joins]), target).awaitTermination()
    return incident_table(target).read(spark)
