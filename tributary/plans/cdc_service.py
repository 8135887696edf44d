"""The change-capture service as Spark jobs: captured frames to delivered records and a
safe resume position per slot and capture cycle."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import changelog as C
from tributary.operators import delivery as D
from tributary.session import ensure_job_settings, path_join
from tributary.sources.publish import RecordClient, publish_records


def capture(frames: DataFrame, fallback: str = "lsn", static_value: str | None = None
            ) -> DataFrame:
    """Decode, parse, route, number and size the data frames of a frame table."""
    routed = C.route_changes(C.parse_changes(C.decode_frames(frames, keep=["captured_at"])),
                             fallback, static_value)
    return D.size_records(D.sequence_changes(routed))


def run_delivery_job(spark: SparkSession, frames: DataFrame,
                     client_factory: Callable[[], RecordClient], target: str,
                     max_attempts: int = D.MAX_ATTEMPTS, sleep=None) -> dict[str, str]:
    """Send every change record of ``frames`` and account for the outcome.

    Writes under ``target``: ``change_events`` (numbered, routed and sized records),
    ``send_batches``, ``attempts`` (the attempt log, written once, since sending is not
    repeatable), ``outcomes``, ``dead_letters`` and ``frontier`` (resume position per slot
    and cycle). Each step reads the table the previous one wrote, so nothing upstream is
    recomputed and a lost executor only repeats the current step. Returns the table paths.
    """
    ensure_job_settings(spark)
    paths = {name: path_join(target, name) for name in
             ("change_events", "send_batches", "attempts", "outcomes", "dead_letters",
              "frontier")}
    capture(frames).select("slot", "cycle", "seq", "ack_id", "lsn", "previous_max_lsn", "captured_at",
                           "payload", "partition_key", "record_bytes", "too_large") \
        .write.parquet(paths["change_events"])
    stored = spark.read.parquet(paths["change_events"])
    D.send_batches(stored).write.parquet(paths["send_batches"])
    batched = stored.join(spark.read.parquet(paths["send_batches"]), ["slot", "cycle", "ack_id"])
    kwargs = {} if sleep is None else {"sleep": sleep}
    publish_records(batched.filter(~batched.too_large), client_factory, by=(*D.LOG_KEY, "lane"),
                    max_attempts=max_attempts, **kwargs) \
        .write.parquet(paths["attempts"])
    outcomes = D.delivery_outcomes(stored, spark.read.parquet(paths["attempts"]),
                                   max_attempts=max_attempts,
                                   keep=["payload", "partition_key", "record_bytes",
                                         "previous_max_lsn"])
    outcomes.write.parquet(paths["outcomes"])
    written = spark.read.parquet(paths["outcomes"])
    D.dead_letter_records(written).write.parquet(paths["dead_letters"])
    D.ack_frontier(written).write.parquet(paths["frontier"])
    return paths
