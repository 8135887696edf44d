"""Delivery accounting that goes on as frames and answers arrive.

Captured frames and the answers of the downstream stream are read together. Each micro-batch takes
over the records that were not settled before, matches them with new answers and stores every moment
at which a log's safe resume position rose. What is settled is kept as one row per log, so a batch
works on new and waiting records only. Frames should land no later than the answers to them that
are to be counted with them; answers that come first wait for their frame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import delivery as D
from tributary.operators.changelog import decode_frames
from tributary.plans import changelog as plans
from tributary.session import job_folder, path_join
from tributary.sources.sinks import KeyedTable, append_batch, current_writer, hadoop_fs
from tributary.streaming.cdc_capture import FRAME_SCHEMA

LOG_SCHEMA = "slot string, cycle int, last_ack_id long, position long, settled_us long, risen_from long, done long"
WAITING_SCHEMA = "slot string, cycle int, ack_id long, lsn long, captured_at timestamp, resolved_at timestamp"
POSITION_SCHEMA = ("slot string, cycle int, advanced_at timestamp, resume_lsn long, resume_text string, "
                   "done_records long, pending_count long")
RECORD = [*D.LOG_KEY, "ack_id"]


def position_table(target: str) -> KeyedTable:
    return KeyedTable(path_join(target, "resume_positions"), [*D.LOG_KEY, "advanced_at"])


def _waiting(spark: SparkSession, path: str, batch_id: int) -> DataFrame:
    """Records and answers that the batch before this one left waiting."""
    folder = path_join(path, f"batch={current_writer(spark)}-{batch_id - 1}")
    fs, place = hadoop_fs(spark, folder)
    return spark.read.schema(WAITING_SCHEMA).parquet(folder) if fs.exists(place) else spark.createDataFrame([], WAITING_SCHEMA)


def take_in(waiting: DataFrame, positions: DataFrame, attempts: DataFrame, logs: DataFrame) -> DataFrame:
    """New and waiting records with the time of their deciding answer; an answer without a record
    yet is a row without position."""
    known = logs.select(*D.LOG_KEY, "last_ack_id", "done")
    numbered = D.sequence_changes(positions)
    new = numbered.join(known, list(D.LOG_KEY), "left").select(
        *D.LOG_KEY, (F.col("ack_id") + F.coalesce("last_ack_id", F.lit(0))).alias("ack_id"), "lsn", "captured_at")
    records = waiting.filter("lsn IS NOT NULL").unionByName(new, allowMissingColumns=True)
    decided = D.decided_attempts(attempts).select(*RECORD, F.col("_decided.attempted_at").alias("answered_at"))
    answers = decided.filter("answered_at IS NOT NULL").unionByName(
        waiting.filter("lsn IS NULL").select(*RECORD, F.col("resolved_at").alias("answered_at")))
    answers = answers.groupBy(*RECORD).agg(F.min("answered_at").alias("answered_at")).join(known, list(D.LOG_KEY), "left").filter(
        F.col("ack_id") > F.coalesce("done", F.lit(0)))  # others answer what is settled already
    return records.join(answers, RECORD, "full").select(
        *RECORD, "lsn", "captured_at", F.coalesce("resolved_at", "answered_at").alias("resolved_at"))


def next_logs(settled: DataFrame, logs: DataFrame) -> DataFrame:
    """The state of each log after a batch: its last record, and position and time of its settled part."""
    done = F.col("settled_us").isNotNull()
    ends = settled.groupBy(*D.LOG_KEY).agg(
        F.max("ack_id").alias("_last"), F.max("settled_us").alias("_at"), F.max(F.when(done, F.col("position"))).alias("_position"),
        F.max(F.when(done, F.col("ack_id"))).alias("_done"))
    earlier = settled.join(ends.select(*D.LOG_KEY, "_at"), list(D.LOG_KEY)).filter(F.col("settled_us") < F.col("_at")).groupBy(
        *D.LOG_KEY).agg(F.max("position").alias("_earlier"))
    both = ends.join(earlier, list(D.LOG_KEY), "left").join(logs, list(D.LOG_KEY), "left")
    start = F.coalesce("_earlier", F.when(F.col("_at") > F.col("settled_us"), F.col("position")), "risen_from", F.lit(0))
    return both.select(
        *D.LOG_KEY, F.greatest("_last", "last_ack_id").alias("last_ack_id"), F.coalesce("_position", "position").alias("position"),
        F.coalesce("_at", "settled_us").alias("settled_us"),
        F.when(F.col("_at").isNull(), F.col("risen_from")).otherwise(start).cast("long").alias("risen_from"),
        F.coalesce("_done", "done").alias("done"))


def start_delivery_accounting(frames: DataFrame, attempts: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that follows the resume positions of a stream of frames and one of answers."""
    positions, states = position_table(target), KeyedTable(path_join(target, "logs"), D.LOG_KEY)
    carried = path_join(target, "waiting")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark, batch = batch.sparkSession, batch.persist()
        logs = states.read(spark, before=batch_id)
        logs = spark.createDataFrame([], LOG_SCHEMA) if logs is None else logs
        records = take_in(_waiting(spark, carried, batch_id), batch.filter("frame_row IS NOT NULL").select("frame_row.*"),
                          batch.filter("attempt_row IS NOT NULL").select("attempt_row.*"), logs).persist()
        settled = D.settled_times(records.filter("lsn IS NOT NULL"), logs).persist()
        try:
            positions.upsert(D.resume_positions(settled, logs), batch_id)
            append_batch(settled.filter("settled_us IS NULL").select(*records.columns).unionByName(
                records.filter("lsn IS NULL")), carried, batch_id)
            states.upsert(next_logs(settled, logs), batch_id)
        finally:
            for held in (settled, records, batch):
                held.unpersist()

    # Payloads are left behind here, so a batch that is held in memory has positions and times only.
    captured = decode_frames(frames, keep=["captured_at"]).select(*D.LOG_KEY, "seq", "lsn", "captured_at")
    both = captured.select(F.struct(*captured.columns).alias("frame_row")).unionByName(
        attempts.select(F.struct(*attempts.columns).alias("attempt_row")), allowMissingColumns=True)
    return (both.writeStream.queryName("delivery_accounting").option("checkpointLocation", path_join(target, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(handle).start())


def read_positions(spark: SparkSession, target: str) -> DataFrame:
    found = position_table(target).read(spark)
    return spark.createDataFrame([], POSITION_SCHEMA) if found is None else found


def continuous_delivery_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did each log's safe resume position advance, and what was still on its way then?"""
    target = job_folder(spark, "delivery_accounting")

    def stream(name: str, schema) -> DataFrame:
        return spark.readStream.schema(schema).option("basePath", data_dir).parquet(path_join(data_dir, f"{name}.parquet*"))

    start_delivery_accounting(stream("change_frames", FRAME_SCHEMA),
                              stream("publish_attempts", plans.attempts(spark, data_dir).schema), target).awaitTermination()
    return read_positions(spark, target)
