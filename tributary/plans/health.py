"""Stream-health jobs over listener records (table ``query_events``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import health as H
from tributary.session import ensure_job_settings, job_folder, path_join
from tributary.sources.tables import read_table, spread

RECORD_COLUMNS = ("event_type", "recorded_at", "body")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return spread(read_table(spark, data_dir, "query_events", RECORD_COLUMNS))


def progress_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.progress_metrics(records(spark, data_dir))


def backlog_streak(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.backlog_streak(H.progress_metrics(records(spark, data_dir), keep_raw_rates=True))


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.stream_alerts(backlog_streak(spark, data_dir))


def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.run_status(records(spark, data_dir))


def trigger_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.trigger_time_quantiles(progress_metrics(spark, data_dir))


def rerun_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.rerun_batches(progress_metrics(spark, data_dir))


def stream_state_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which stream joins pile up state because an input fell silent?"""
    ensure_job_settings(spark)
    progress = spread(read_table(spark, data_dir, "join_progress", RECORD_COLUMNS[1:]))
    return H.state_growth(progress.withColumn("event_type", F.lit("progress")))


def run_health_job(spark: SparkSession, records_df: DataFrame, target: str) -> DataFrame:
    """Write the metrics, alert and run-status tables under ``target``; return the alerts.

    Metrics are written once (with the unrounded rates the streaks need) and the streaks
    and alerts are computed from the written table, so the records are parsed once.
    """
    metrics_path = path_join(target, "stream_metrics")
    alerts_path = path_join(target, "stream_alerts")
    runs_path = path_join(target, "stream_runs")
    H.progress_metrics(records_df, keep_raw_rates=True).write.parquet(metrics_path)
    metrics = spark.read.parquet(metrics_path)
    H.stream_alerts(H.backlog_streak(metrics)).write.parquet(alerts_path)
    H.run_status(records_df).write.parquet(runs_path)
    return spark.read.parquet(alerts_path)


def stream_health_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_health_job(spark, records(spark, data_dir), job_folder(spark, "stream_health"))


# Reference SQL (DuckDB dialect) for the per-run status.
RUN_STATUS_SQL = """
WITH r AS (
  SELECT event_type, recorded_at,
         json_extract_string(body, '$.id') AS query_id,
         json_extract_string(body, '$.runId') AS run_id,
         json_extract_string(body, '$.name') AS name,
         json_extract_string(body, '$.exception') AS exception
  FROM query_events WHERE event_type IN ('started', 'terminated') AND json_valid(body)
), g AS (
  SELECT query_id, run_id,
         arg_max(name, recorded_at) FILTER (WHERE event_type = 'started' AND name IS NOT NULL)
           AS query_name,
         min(recorded_at) FILTER (WHERE event_type = 'started') AS started_at,
         max(recorded_at) FILTER (WHERE event_type = 'terminated') AS terminated_at,
         arg_max(exception, recorded_at) FILTER (WHERE event_type = 'terminated') AS exception
  FROM r GROUP BY query_id, run_id
)
SELECT query_id, run_id, query_name, started_at, terminated_at,
       CASE WHEN terminated_at IS NULL THEN 'running'
            WHEN exception IS NOT NULL THEN 'failed' ELSE 'stopped' END AS status,
       exception
FROM g
"""
