"""Reader side of change capture as a streaming job.

Captured frames -> quarantined rejects, keepalive positions, and numbered, routed change
events ready to send, plus a report of positions that went backwards.

Numbering continues across micro-batches: a small keyed table holds, per (slot, cycle), the
last ``ack_id`` and highest position seen. Each batch reads the state committed before it,
so a replayed batch numbers its rows exactly as the first time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.operators import changelog as C
from tributary.operators import delivery as D
from tributary.session import ensure_job_settings, job_folder, path_join
from tributary.sources.sinks import KeyedTable, append_batch
from tributary.sources.tables import spread

FRAME_SCHEMA = T.StructType([
    T.StructField("slot", T.StringType()),
    T.StructField("cycle", T.IntegerType()),
    T.StructField("seq", T.LongType()),
    T.StructField("captured_at", T.TimestampType()),
    T.StructField("frame", T.BinaryType()),
])
EVENT_COLUMNS = ("slot", "cycle", "seq", "ack_id", "lsn", "payload", "partition_key")


def number_batch(routed: DataFrame, state: DataFrame | None) -> DataFrame:
    """Sequence one batch of decoded changes, continuing each log from ``state``."""
    seq = D.sequence_changes(routed)
    if state is None:
        return seq
    joined = seq.join(state, ["slot", "cycle"], "left")
    prev = F.greatest(F.col("previous_max_lsn"), F.col("max_lsn"))
    return (joined.withColumn("ack_id", F.col("ack_id") + F.coalesce("last_ack_id", F.lit(0)))
            .withColumn("previous_max_lsn", prev)
            .withColumn("lsn_regressed",
                        F.coalesce(F.col("lsn") < F.col("previous_max_lsn"), F.lit(False)))
            .drop("last_ack_id", "max_lsn"))


def run_capture_job(spark: SparkSession, frames_source: str, target: str,
                    base_path: str | None = None, max_files_per_trigger: int | None = None,
                    fallback: str = "lsn", static_value: str | None = None,
                    trigger: dict | None = None) -> str:
    """Run the capture job over frame files under ``frames_source``; returns ``target``."""
    ensure_job_settings(spark)
    C.check_fallback(fallback, static_value)
    reader = spark.readStream.schema(FRAME_SCHEMA)
    if base_path:
        reader = reader.option("basePath", base_path)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    frames = reader.parquet(frames_source)
    state_table = KeyedTable(path_join(target, "_log_state"), ["slot", "cycle"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch).persist()
        try:
            append_batch(C.frame_rejects(batch), path_join(target, "frame_rejects"), batch_id)
            append_batch(C.keepalive_positions(batch), path_join(target, "keepalives"), batch_id)
            routed = C.route_changes(C.parse_changes(C.decode_frames(batch)), fallback,
                                     static_value)
            state = state_table.read(spark, before=batch_id)
            numbered = number_batch(routed, state).persist()
            try:
                append_batch(numbered.select(*EVENT_COLUMNS), path_join(target, "change_events"),
                             batch_id)
                append_batch(numbered.filter("lsn_regressed").select(
                    "slot", "cycle", "seq", "ack_id", "lsn", "previous_max_lsn"),
                    path_join(target, "position_regressions"), batch_id)
                progress = numbered.groupBy("slot", "cycle").agg(
                    F.max("ack_id").alias("last_ack_id"), F.max("lsn").alias("max_lsn"))
                if state is not None:
                    progress = (progress.join(state.withColumnRenamed("max_lsn", "_old")
                                              .drop("last_ack_id"), ["slot", "cycle"], "left")
                                .withColumn("max_lsn", F.greatest("max_lsn", "_old"))
                                .drop("_old"))
                state_table.upsert(progress, batch_id)
            finally:
                numbered.unpersist()
        finally:
            batch.unpersist()

    query = (frames.writeStream.queryName("cdc_capture")
             .option("checkpointLocation", path_join(target, "_checkpoint"))
             .trigger(**(trigger or {"availableNow": True}))
             .foreachBatch(handle).start())
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return target


def read_events(spark: SparkSession, target: str) -> DataFrame:
    return spark.read.parquet(path_join(target, "change_events")).select(*EVENT_COLUMNS)


def cdc_capture_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captured frames of ``data_dir`` to the change-event table."""
    target = run_capture_job(spark, path_join(data_dir, "change_frames.parquet*"),
                             job_folder(spark, "cdc_capture"), base_path=data_dir)
    return read_events(spark, target)
