"""Change-capture jobs over captured frames (``change_frames``), the attempt log
(``publish_attempts``) and slot snapshots (``slot_snapshots``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import changelog as C
from tributary.operators import delivery as D
from tributary.session import ensure_job_settings
from tributary.sources.tables import read_table, spread, stored

FRAME_COLUMNS = ("slot", "cycle", "seq", "captured_at", "frame")
ATTEMPT_COLUMNS = ("slot", "cycle", "ack_id", "attempt", "scope", "error_code",
                   "error_message", "attempted_at")
SNAPSHOT_COLUMNS = ("slot_name", "captured_at", "current_lsn", "restart_lsn",
                    "confirmed_flush_lsn", "active")
# Tables whose row changes are selected downstream, as schema.table.
SELECTED_TABLES = ("public.orders", "public.order_items", "billing.invoices")
# Routing key used in static fallback mode.
STATIC_ROUTING_KEY = "cdc-orders"


def frames(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return spread(read_table(spark, data_dir, "change_frames", FRAME_COLUMNS))


def attempts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "publish_attempts", ATTEMPT_COLUMNS)


def snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "slot_snapshots", SNAPSHOT_COLUMNS)


def decoded(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.decode_frames(frames(spark, data_dir), keep=["captured_at"])


def parsed(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return C.parse_changes(decoded(spark, data_dir))


def routed(spark: SparkSession, data_dir: str, fallback: str = "lsn",
           static_value: str | None = None) -> DataFrame:
    return C.route_changes(parsed(spark, data_dir), fallback, static_value)


def sequenced(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered, routed and sized change records with payload and routing key."""
    return D.size_records(D.sequence_changes(routed(spark, data_dir)))


def sized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered records with sizes only: positions, arrival time and byte counts."""
    narrow = D.size_records(routed(spark, data_dir)).select(
        "slot", "cycle", "seq", "lsn", "captured_at", "payload_bytes", "key_bytes",
        "record_bytes", "too_large")
    return D.sequence_changes(narrow)


def positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numbered records with positions only; outcomes and frontiers need nothing else."""
    return D.sequence_changes(decoded(spark, data_dir).select("slot", "cycle", "seq", "lsn"))


def outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.delivery_outcomes(positions(spark, data_dir), attempts(spark, data_dir), keep=["previous_max_lsn"])


ROUTE_COLUMNS = ("slot", "cycle", "seq", "lsn", "partition_key")


def decode_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    return decoded(spark, data_dir).drop("captured_at")


def frame_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.frame_rejects(frames(spark, data_dir))


def keepalive_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.keepalive_positions(frames(spark, data_dir))


def normalize_snapshot_lsns(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.normalize_snapshot_lsns(snapshots(spark, data_dir))


def replication_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.replication_lag(snapshots(spark, data_dir))


def parse_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).select(
        "slot", "cycle", "seq", "lsn", "is_object", "action", "envelope_lsn", "envelope_ts",
        "schema_name", "table_name", "qualified_table")


def change_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.change_values(parsed(spark, data_dir))


def route_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed(spark, data_dir, "lsn").select(*ROUTE_COLUMNS)


def route_changes_table_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed(spark, data_dir, "table").select(*ROUTE_COLUMNS)


def route_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return parsed(spark, data_dir).withColumn(
        "partition_key", C.bound_routing_key(C.table_routing_key())).select(*ROUTE_COLUMNS)


def route_static(spark: SparkSession, data_dir: str) -> DataFrame:
    return routed(spark, data_dir, "static", STATIC_ROUTING_KEY).select(*ROUTE_COLUMNS)


def long_routing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.long_routing_keys(parsed(spark, data_dir))


def select_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.select_changes(parsed(spark, data_dir), SELECTED_TABLES)


def validate_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.validate_envelopes(parsed(spark, data_dir))


def dedup_redelivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.dedup_redelivery(decoded(spark, data_dir))


def match_change_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    unique = C.dedup_redelivery(routed(spark, data_dir),
                                carry=["action", "partition_key", "key_from_pk"])
    entities = unique.filter(F.col("key_from_pk") & F.col("action").isin("I", "U", "D"))
    return C.match_change_sequence(stored(entities.select("slot", "partition_key", "lsn", "seq", "action"), "change_sequences"))


def change_counts_by_table(spark: SparkSession, data_dir: str) -> DataFrame:
    sized_changes = parsed(spark, data_dir).withColumn("payload_bytes", F.octet_length("payload"))
    unique = C.dedup_redelivery(sized_changes, carry=["qualified_table", "action", "payload_bytes"])
    return C.change_counts_by_table(unique)


def routing_key_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return C.routing_key_load(routed(spark, data_dir))


def sequence_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return positions(spark, data_dir).select(
        "slot", "cycle", "seq", "ack_id", "lsn", "previous_max_lsn", "lsn_regressed")


def position_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_changes(spark, data_dir).filter("lsn_regressed").drop("lsn_regressed")


def size_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return sized(spark, data_dir).select(
        "slot", "cycle", "ack_id", "payload_bytes", "key_bytes", "record_bytes", "too_large")


def assign_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.assign_batches(sized(spark, data_dir))


def classify_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.classify_errors(attempts(spark, data_dir))


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    return outcomes(spark, data_dir).select(
        "slot", "cycle", "ack_id", "lsn", "status", "drop_reason", "attempts")


def dead_letter_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dropped records with their payload. Only the payloads of dropped records are parsed."""
    ensure_job_settings(spark)
    dropped = D.delivery_outcomes(positions(spark, data_dir), attempts(spark, data_dir), keep=["seq"]) \
        .filter("status = 'dropped'").drop("lsn")
    return D.dead_letter_records(C.route_changes(C.parse_changes(
        decoded(spark, data_dir).join(dropped, ["slot", "cycle", "seq"]))))


def ack_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    return D.ack_frontier(outcomes(spark, data_dir))


def inflight_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    with_sizes = D.delivery_outcomes(sized(spark, data_dir), attempts(spark, data_dir),
                                     keep=["record_bytes"])
    return D.inflight_backlog(with_sizes)


def slot_delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    o = outcomes(spark, data_dir)
    return D.slot_delivery_report(o, D.ack_frontier(o))


def _outcomes_of(spark: SparkSession, data_dir: str, records: DataFrame, keep: list[str]) -> DataFrame:
    """Outcomes of the captured ``records``, with further columns of theirs."""
    return D.delivery_outcomes(D.sequence_changes(records), attempts(spark, data_dir), keep=keep)


def delivery_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long did captured changes take to reach the downstream stream?"""
    records = decoded(spark, data_dir).select("slot", "cycle", "seq", "lsn", "captured_at")
    return D.delivery_delay(_outcomes_of(spark, data_dir, records, ["captured_at"]))


def reordered_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which changes would a downstream reader apply in the wrong order?"""
    records = routed(spark, data_dir).select("slot", "cycle", "seq", "lsn", "partition_key")
    found = _outcomes_of(spark, data_dir, records, ["partition_key"])
    return D.reordered_changes(stored(found.filter("status = 'delivered'"), "reordered_changes")).select(
        "slot", "cycle", "ack_id", "partition_key", "delivered_at", "overtaken_at")


def delivery_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which captured changes reached the downstream stream once, repeatedly or never?"""
    records = decoded(spark, data_dir).select("slot", "cycle", "seq", "lsn",
                                              F.sha2("payload", 256).alias("payload_sha256"))
    found = _outcomes_of(spark, data_dir, records, ["seq", "payload_sha256"])
    return D.receipts(stored(D.copies_by_change(found), "delivery_audit"))


def routing_shard_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """How evenly would the downstream stream's shards be loaded?"""
    return C.routing_shard_skew(D.size_records(routed(spark, data_dir)))


def slot_stalls(spark: SparkSession, data_dir: str) -> DataFrame:
    """When did a slot's confirmed position stand still, and how much log piled up meanwhile?"""
    return D.slot_stalls(snapshots(spark, data_dir))


def _position_sql(column: str) -> str:
    return (f"CASE WHEN regexp_full_match({column}, '[0-9A-Fa-f]{{1,8}}/[0-9A-Fa-f]{{1,8}}') "
            f"THEN ('0x' || split_part({column}, '/', 1))::BIGINT * 4294967296 "
            f"+ ('0x' || split_part({column}, '/', 2))::BIGINT END")


# Reference SQL (DuckDB dialect): bytes retained and not yet confirmed per slot snapshot.
REPLICATION_LAG_SQL = f"""
SELECT slot_name, captured_at, active,
       {_position_sql('current_lsn')} - {_position_sql('restart_lsn')} AS retained_bytes,
       {_position_sql('current_lsn')} - {_position_sql('confirmed_flush_lsn')} AS unflushed_bytes
FROM slot_snapshots
"""

# Reference SQL (DuckDB dialect): each distinct failed attempt with its error class.
CLASSIFY_ERRORS_SQL = r"""
SELECT DISTINCT slot, cycle, ack_id, attempt, scope, error_code, error_message,
       CASE WHEN starts_with(code, 'AccessDenied') OR starts_with(code, 'ResourceNotFound')
                 OR code IN ('ValidationException', 'InvalidArgumentException')
                 OR message LIKE '%validation%' OR message LIKE '%access denied%'
                 OR message LIKE '%resource not found%' OR message LIKE '%too large%'
                 OR message LIKE '%exceeds the maximum%' OR message LIKE '%must be less than%'
                 OR message LIKE '%1 mb%' OR message LIKE '%1mib%'
            THEN 'permanent' ELSE 'retriable' END AS error_class
FROM (SELECT *, regexp_replace(error_code, '^\s+|\s+$', '', 'g') AS code,
             lower(error_message) AS message
      FROM publish_attempts)
WHERE scope = 'call' OR (scope = 'record' AND error_code IS NOT NULL AND error_code <> '')
"""
