"""A replica of the captured source tables, kept current as frames arrive.

Each micro-batch adds its changes to two keyed tables: the last event of every row key, and the last
truncation of every table. What wins is decided by log position, not by batch, so late frames do no
harm. A narrow log of applied changes recognises frames that are sent again after a restart.

The history keeps all events instead of the last ones, and tells from when to when a row had its values.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import replica as R
from tributary.operators.changelog import decode_frames
from tributary.session import ensure_job_settings, job_folder, path_join
from tributary.sources.sinks import KeyedTable, append_batch, hadoop_fs, read_before
from tributary.sources.tables import spread
from tributary.streaming.cdc_capture import FRAME_SCHEMA

APPLIED_SCHEMA = T.StructType([T.StructField("slot", T.StringType()), T.StructField("lsn", T.LongType()),
                               T.StructField("payload_sha256", T.StringType())])

REPLICA_SCHEMA = "slot string, partition_key string, qualified_table string, lsn long, row_values map<string, string>"
HISTORY_SCHEMA = ("slot string, partition_key string, qualified_table string, from_lsn long, from_seq long, "
                  "valid_from timestamp, to_lsn long, to_seq long, valid_to timestamp, row_values map<string, string>")


def row_table(target: str) -> KeyedTable:
    return KeyedTable(path_join(target, "rows"), R.ROW_KEY, R.ORDER, newest_by_order=True)


def truncation_table(target: str) -> KeyedTable:
    return KeyedTable(path_join(target, "truncations"), R.TABLE_KEY, R.ORDER, newest_by_order=True)


def _start(frames: DataFrame, target: str, name: str, write: Callable[[DataFrame, int], None],
           trigger: dict | None) -> StreamingQuery:
    """Give the changes of each batch that were not applied before to ``write``, with the batch id."""
    applied = path_join(target, "applied")

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        changes = R.row_changes(decode_frames(spread(batch), keep=["captured_at"])).persist()
        fresh = None
        try:
            first = changes.agg(F.min("lsn")).first()[0]
            if first is None:
                return
            before = read_before(spark, applied, batch_id, APPLIED_SCHEMA).filter(F.col("lsn") >= first)
            fresh = changes.join(before, list(R.CHANGE_KEY), "left_anti").persist()
            write(fresh, batch_id)
            append_batch(fresh.select(*R.CHANGE_KEY), applied, batch_id)
        finally:
            for held in (changes, fresh):
                if held is not None:
                    held.unpersist()

    return (frames.writeStream.queryName(name).option("checkpointLocation", path_join(target, "_checkpoint"))
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(handle).start())


def start_replica_job(frames: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that applies a stream of captured frames to the replica at ``target``.

    It goes on from its checkpoint after a stop; a repeated batch changes nothing. Frames of a slot
    are expected in the order of their sequence numbers.
    """
    rows, emptied = row_table(target), truncation_table(target)

    def write(fresh: DataFrame, batch_id: int) -> None:
        rows.upsert(R.last_of_each(R.row_events(fresh), R.ROW_KEY), batch_id)
        emptied.upsert(R.last_of_each(R.truncations(fresh), R.TABLE_KEY), batch_id)

    return _start(frames, target, "source_replica", write, trigger)


def start_history_job(frames: DataFrame, target: str, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that adds a stream of captured frames to the history at ``target``.

    A batch appends its own events and never touches older ones, so a long history costs it nothing.
    :func:`read_history` finds when each version ended, also where changes came in late. Stops and
    repeated batches are as for :func:`start_replica_job`.
    """
    def write(fresh: DataFrame, batch_id: int) -> None:
        append_batch(R.row_events(fresh), path_join(target, "events"), batch_id)
        append_batch(R.truncations(fresh), path_join(target, "truncations"), batch_id)

    return _start(frames, target, "source_history", write, trigger)


def read_history(spark: SparkSession, target: str) -> DataFrame:
    """All versions of all rows, the current ones without an end."""
    fs, folder = hadoop_fs(spark, path_join(target, "events"))
    if not fs.exists(folder):
        return spark.createDataFrame([], HISTORY_SCHEMA)
    return R.row_versions(*[spark.read.parquet(path_join(target, name)).drop("batch") for name in ("events", "truncations")])


def read_replica(spark: SparkSession, target: str) -> DataFrame:
    """The rows that the source tables hold now."""
    events, emptied = row_table(target).read(spark), truncation_table(target).read(spark)
    return spark.createDataFrame([], REPLICA_SCHEMA) if events is None else R.current_rows(events, emptied)


def _frames(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return spark.readStream.schema(FRAME_SCHEMA).option("basePath", data_dir).parquet(
        path_join(data_dir, "change_frames.parquet*"))


def source_replica_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What do the source tables hold after all captured changes?"""
    target = job_folder(spark, "source_replica")
    start_replica_job(_frames(spark, data_dir), target).awaitTermination()
    return read_replica(spark, target)


def source_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did each row of the source tables hold, and from when to when?"""
    target = job_folder(spark, "source_history")
    start_history_job(_frames(spark, data_dir), target).awaitTermination()
    return read_history(spark, target)
