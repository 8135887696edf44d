"""Change-log delivery accounting: numbering, sizing, batching, outcomes, resume position.

A slot's capture cycle is an ordered log. Numbering, running maxima and batch packing work
in ranges of the log, so one very large slot is spread over many tasks. Outcomes and frontiers are group-by aggregations and need no sort.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.lsn import lsn_from_text, lsn_to_text
from tributary.functions.text import python_strip
from tributary.operators.ordered import DEFAULT_RANGE_ROWS, running

# Send-buffer limits: records and bytes accepted but not yet resolved.
MAX_INFLIGHT_RECORDS = 10_000
MAX_INFLIGHT_BYTES = 134_217_728
# Batch limits and their allowed ranges.
MAX_BATCH_RECORDS = 200
MAX_BATCH_BYTES = 900_000
MAX_BATCH_DELAY_MS = 10
MAX_ATTEMPTS = 3
# Connections that send one log at the same time.
SEND_LANES = 16

# Error codes that are permanent (prefixes, then exact names) and message fragments that
# mark a permanent error, matched on the lower-cased message.
PERMANENT_CODE_PREFIXES = ("AccessDenied", "ResourceNotFound")
PERMANENT_CODES = ("ValidationException", "InvalidArgumentException")
PERMANENT_MESSAGE_FRAGMENTS = ("validation", "access denied", "resource not found",
                               "too large", "exceeds the maximum", "must be less than",
                               "1 mb", "1mib")

DROP_REASONS = ("non_retriable_exception", "non_retriable_record_error",
                "retry_exhausted_exception", "retry_exhausted_record_error")

LOG_KEY = ("slot", "cycle")


def sequence_changes(decoded: DataFrame, by: Sequence[str] = LOG_KEY, order: str = "seq",
                     range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Adds ``ack_id`` (1, 2, ... per log in ``order``), ``previous_max_lsn`` (greatest
    position of earlier rows) and ``lsn_regressed``.

    Computed by :func:`tributary.operators.ordered.running`, so one very large log is
    numbered in ranges of ``range_rows`` rows across many tasks.
    """
    out = running(decoded, by, order, sums={"_before": F.lit(1)},
                  maxes={"previous_max_lsn": F.col("lsn")}, inclusive=False,
                  range_rows=range_rows)
    return (out.withColumn("ack_id", (F.col("_before") + 1).cast("long")).drop("_before")
            .withColumn("lsn_regressed",
                        F.coalesce(F.col("lsn") < F.col("previous_max_lsn"), F.lit(False))))


def size_records(records: DataFrame, buffer_bytes: int = MAX_INFLIGHT_BYTES) -> DataFrame:
    """Adds payload, key (UTF-8) and record bytes, and whether the record can never fit."""
    return records.withColumns({
        "payload_bytes": F.octet_length("payload").cast("long"),
        "key_bytes": F.octet_length("partition_key").cast("long"),
    }).withColumns({
        "record_bytes": F.col("payload_bytes") + F.col("key_bytes"),
    }).withColumn("too_large", F.col("record_bytes") > F.lit(buffer_bytes))


def check_batch_limits(max_records: int, max_bytes: int, max_delay_ms: float) -> None:
    if not 1 <= max_records <= 500:
        raise ValueError("max_records must be between 1 and 500")
    if not 1 <= max_bytes <= 1_000_000:
        raise ValueError("max_bytes must be between 1 and 1,000,000")
    if max_delay_ms < 1:
        raise ValueError("max_delay_ms must be at least 1")


def assign_batches(records: DataFrame, by: Sequence[str] = LOG_KEY, order: str = "ack_id",
                   time_col: str = "captured_at", size_col: str = "record_bytes",
                   max_records: int = MAX_BATCH_RECORDS, max_bytes: int = MAX_BATCH_BYTES,
                   max_delay_ms: float = MAX_BATCH_DELAY_MS,
                   range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Packs each log's records in order into send batches bounded by count, bytes and
    delay since the batch's first record; a record always opens a batch even when it alone
    exceeds the byte limit, and a record that would overflow starts the next one.

    ``order`` numbers the records of a log 1, 2, 3 and so on, as :func:`sequence_changes`
    does. A log is packed in ranges of ``range_rows`` records, however busy it is. Where a
    range's first batch opens depends on the ranges before, but it can only be one of the
    first ``max_records`` records. So each range first tells, for each of these, where the
    batches leave the range and how many there are; a walk over these short lists, one per
    range, finds the true opening record, and then every range numbers its batches.
    A record without a time is sent alone.

    Output: ``by``, ``order``, ``batch_no``, ``batch_records``, ``batch_bytes``.
    """
    check_batch_limits(max_records, max_bytes, max_delay_ms)
    keys = list(by)
    limits = (max_records, max_bytes, int(max_delay_ms * 1000))
    place = F.col(order) - 1
    # A batch may reach past its range, so a range also gets the max_records records after it.
    first_range = F.greatest(F.floor((place - max_records) / range_rows), F.lit(0))
    ranged = records.select(
        *keys, F.col(order).cast("long").alias("_n"), F.unix_micros(F.col(time_col)).alias("_t"),
        F.coalesce(F.col(size_col).cast("long"), F.lit(0)).alias("_s"),
        F.explode(F.sequence(first_range, F.floor(place / range_rows))).alias("_range"))
    key_types = "".join(f"`{k}` {ranged.schema[k].dataType.simpleString()}, " for k in keys)

    def leave(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        first = key[-1] * range_rows + 1
        ends, _ = _batches_from_each(rows.sort_values("_n"), *limits)
        own = min(range_rows, len(ends))
        exits, counts = ends.tolist(), [1] * own
        for i in range(own - 1, -1, -1):
            if exits[i] < own:
                counts[i] += counts[exits[i]]
                exits[i] = exits[exits[i]]
        return pd.DataFrame({**dict(zip([*keys, "_range"], ([k] for k in key))),
                             "_exits": [[first + e for e in exits[:min(own, max_records)]]],
                             "_counts": [counts[:max_records]]})

    def walk(key: tuple, ranges: pd.DataFrame) -> pd.DataFrame:
        opening, batches, rows = 1, 0, []
        for r, exits, counts in ranges.sort_values("_range")[["_range", "_exits", "_counts"]].itertuples(index=False):
            rows.append((*key, r, opening, batches))
            at = opening - (r * range_rows + 1)
            if at < range_rows and at < len(exits):
                opening, batches = int(exits[at]), batches + int(counts[at])
        return pd.DataFrame(rows, columns=[*keys, "_range", "_opening", "_before"])

    def number(key: tuple, rows: pd.DataFrame, opening: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("_n")
        ends, sizes = _batches_from_each(rows, *limits)
        at, starts = int(opening["_opening"].iloc[0]) - (key[-1] * range_rows + 1), []
        while at < min(range_rows, len(ends)):
            starts.append(at)
            at = ends[at]
        if not starts:
            return pd.DataFrame(columns=[*keys, order, "batch_no", "batch_records", "batch_bytes"])
        lengths = ends[starts] - starts
        numbers = int(opening["_before"].iloc[0]) + 1 + np.arange(len(starts))
        out = pd.DataFrame({order: rows["_n"].to_numpy()[starts[0]:at], "batch_no": np.repeat(numbers, lengths),
                            "batch_records": np.repeat(lengths, lengths),
                            "batch_bytes": np.repeat(sizes[starts], lengths)})
        return out.assign(**dict(zip(keys, key)))[[*keys, order, "batch_no", "batch_records", "batch_bytes"]]

    in_ranges = ranged.groupBy(*keys, "_range")
    openings = (in_ranges.applyInPandas(leave, key_types + "_range long, _exits array<long>, _counts array<long>")
                .groupBy(*keys).applyInPandas(walk, key_types + "_range long, _opening long, _before long"))
    return in_ranges.cogroup(openings.groupBy(*keys, "_range")).applyInPandas(
        number, key_types + f"`{order}` long, batch_no long, batch_records long, batch_bytes long")


def send_batches(records: DataFrame, lanes: int = SEND_LANES) -> DataFrame:
    """Batches for sending each log over ``lanes`` connections at once.

    All records of a routing key travel in one lane, so they stay in order, and every lane has
    batches of its own. Output: ``slot``, ``cycle``, ``lane``, ``ack_id`` and the columns of
    :func:`assign_batches`.
    """
    by = [*LOG_KEY, "lane"]
    placed = running(records.select(*LOG_KEY, F.pmod(F.xxhash64("partition_key"), F.lit(lanes)).alias("lane"),
                                    "ack_id", "captured_at", "record_bytes"),
                     by, "ack_id", sums={"_place": F.lit(1)})
    return (placed.select(*by, "ack_id", "_place")
            .join(assign_batches(placed, by, "_place"), [*by, "_place"]).drop("_place"))


def _batches_from_each(rows: pd.DataFrame, max_records: int, max_bytes: int, delay: int
                       ) -> tuple[np.ndarray, np.ndarray]:
    """For every record, as if it opened a batch: the place after the batch's last record,
    and the batch's bytes."""
    times, sizes = rows["_t"].to_numpy(dtype="float64"), rows["_s"].to_numpy(dtype="int64")
    n, totals = len(rows), sizes.copy()
    ends = np.minimum(np.arange(n) + max_records, n)
    growing = np.arange(n)
    for step in range(1, max_records):
        growing = growing[growing + step < n]
        following = growing + step
        joins = ((totals[growing] < max_bytes) & (totals[growing] + sizes[following] <= max_bytes)
                 & (times[following] - times[growing] < delay))
        ends[growing[~joins]] = following[~joins]
        growing = growing[joins]
        if not len(growing):
            break
        totals[growing] += sizes[growing + step]
    return ends, totals


# --- attempts and outcomes ---------------------------------------------------------------

def is_failure() -> Column:
    """A call-level error, or a per-record result with a non-empty error code."""
    code = F.col("error_code")
    return (F.col("scope") == "call") | ((F.col("scope") == "record") & code.isNotNull()
                                         & (code != ""))


def is_permanent() -> Column:
    """Permanent by code (trimmed, case-sensitive) or by message (lower-cased)."""
    code = python_strip(F.col("error_code"))
    by_code = F.lit(False)
    for prefix in PERMANENT_CODE_PREFIXES:
        by_code = by_code | code.startswith(prefix)
    by_code = by_code | code.isin(*PERMANENT_CODES)
    message = F.lower(F.col("error_message"))
    by_message = F.lit(False)
    for fragment in PERMANENT_MESSAGE_FRAGMENTS:
        by_message = by_message | message.contains(fragment)
    return F.coalesce(by_code, F.lit(False)) | F.coalesce(by_message, F.lit(False))


ATTEMPT_COLUMNS = ("slot", "cycle", "ack_id", "attempt", "scope", "error_code",
                   "error_message")


def classify_errors(attempts: DataFrame) -> DataFrame:
    """Each distinct failed attempt row labelled ``permanent`` or ``retriable``."""
    return (attempts.select(*ATTEMPT_COLUMNS).distinct().filter(is_failure())
            .withColumn("error_class",
                        F.when(is_permanent(), "permanent").otherwise("retriable")))


def decided_attempts(attempts: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Per record with attempts: the first one that decides, if any, and the number of the last.

    There are few attempts per record, so combining them before the shuffle would only sort each
    part of the log once more, with all of it in memory. They are brought together first.
    """
    failure = is_failure()
    permanent = is_permanent()
    call = F.col("scope") == "call"
    rank = (F.when(~failure, 0)
            .when(permanent & call, 1).when(permanent, 2)
            .when(F.col("attempt") >= max_attempts, F.when(call, 3).otherwise(4)))
    return (attempts.select("slot", "cycle", "ack_id", "attempt", "attempted_at", rank.alias("_rank"))
            .repartition("slot", "cycle", "ack_id").groupBy("slot", "cycle", "ack_id")
            .agg(F.min(F.when(F.col("_rank").isNotNull(),
                              F.struct("attempt", "_rank", "attempted_at"))).alias("_decided"),
                 F.max("attempt").alias("_last_attempt")))


def delivery_outcomes(records: DataFrame, attempts: DataFrame,
                      max_attempts: int = MAX_ATTEMPTS, keep: Sequence[str] = ()) -> DataFrame:
    """Per record: ``delivered`` (with its time), ``dropped`` (with reason) or ``pending``, the
    deciding (or last seen) attempt, and when it was ``resolved_at``, delivered or dropped.

    The first attempt that decides wins: a success; else a permanent failure; else a
    retriable failure at the last allowed attempt. One group-by over the attempt log finds
    it as the minimum of ``(attempt, rank)`` over deciding rows, which repeated rows do not change.

    An attempt log compresses to a few bytes a row, so Spark takes a file of millions of attempts for
    a small table and would hold all of them in every task. The merge hint keeps both sides sorted.
    """
    per_record = decided_attempts(attempts, max_attempts).hint("merge")
    reasons = F.create_map(*[F.lit(x) for i, r in enumerate(DROP_REASONS, start=1)
                             for x in (i, r)])
    decided_rank = F.col("_decided._rank")
    status = (F.when(decided_rank == 0, "delivered")
              .when(decided_rank.isNotNull(), "dropped").otherwise("pending"))
    attempts_col = F.coalesce(F.col("_decided.attempt"), F.col("_last_attempt"), F.lit(0))
    return (records.select("slot", "cycle", "ack_id", "lsn", *keep)
            .join(per_record, ["slot", "cycle", "ack_id"], "left")
            .select("slot", "cycle", "ack_id", "lsn", status.alias("status"),
                    F.when(decided_rank > 0, reasons[decided_rank]).alias("drop_reason"),
                    attempts_col.cast("int").alias("attempts"),
                    F.when(decided_rank == 0, F.col("_decided.attempted_at")).alias("delivered_at"),
                    F.col("_decided.attempted_at").alias("resolved_at"), *keep))


def dead_letter_records(outcomes_with_payload: DataFrame) -> DataFrame:
    return (outcomes_with_payload.filter(F.col("status") == "dropped")
            .select("slot", "cycle", "ack_id", "lsn", "drop_reason", "attempts",
                    "payload", "partition_key"))


def ack_frontier(outcomes: DataFrame, by: Sequence[str] = LOG_KEY,
                 initial_lsn: int = 0) -> DataFrame:
    """Per log: the safe resume position and the records from the first unresolved one on.

    ``g`` is the smallest unresolved ``ack_id``. The frontier is the greatest of
    ``initial_lsn`` and the positions of records before ``g`` (all records without ``g``);
    ``pending_count`` counts records from ``g`` on, resolved or not. Both follow from the
    row of ``g``, whose ``previous_max_lsn`` (see :func:`sequence_changes`) is the greatest
    position before it, so one group-by is enough.
    """
    pending = F.when(F.col("status") == "pending", F.struct("ack_id", "lsn", "previous_max_lsn"))
    g = F.col("_g.ack_id")
    reached = F.when(g.isNull(), F.col("_max_lsn")).otherwise(F.col("_g.previous_max_lsn"))
    return (outcomes.groupBy(*by)
            .agg(F.min(pending).alias("_g"), F.max("lsn").alias("_max_lsn"), F.max("ack_id").alias("_last"))
            .withColumn("frontier_lsn", F.greatest(F.lit(initial_lsn).cast("long"), reached))
            .select(*by, "frontier_lsn", lsn_to_text("frontier_lsn").alias("frontier_text"),
                    F.coalesce(F.col("_last") - g + 1, F.lit(0)).cast("long").alias("pending_count"),
                    g.alias("first_unresolved_ack_id"), F.col("_g.lsn").alias("first_unresolved_lsn")))


def inflight_backlog(outcomes_with_size: DataFrame, by: Sequence[str] = LOG_KEY,
                     max_records: int = MAX_INFLIGHT_RECORDS,
                     max_bytes: int = MAX_INFLIGHT_BYTES) -> DataFrame:
    """Per log: pending records and bytes against the buffer limits (every log appears)."""
    pending = F.col("status") == "pending"
    return (outcomes_with_size.groupBy(*by)
            .agg(F.count_if(pending).cast("long").alias("inflight_records"),
                 F.coalesce(F.sum(F.when(pending, F.col("record_bytes"))), F.lit(0))
                 .cast("long").alias("inflight_bytes"))
            .withColumns({
                "at_record_limit": F.col("inflight_records") >= F.lit(max_records),
                "at_byte_limit": F.col("inflight_bytes") >= F.lit(max_bytes),
            }))


def slot_delivery_report(outcomes: DataFrame, frontiers: DataFrame) -> DataFrame:
    """Per slot over all cycles: outcome counts and the last cycle's resume position."""
    status = F.col("status")
    reason = F.col("drop_reason")
    per_slot = (outcomes.groupBy("slot")
                .agg(F.count(F.lit(1)).alias("records"),
                     F.count_if(status == "delivered").cast("long").alias("delivered"),
                     F.count_if(status == "dropped").cast("long").alias("dropped"),
                     F.count_if(status == "pending").cast("long").alias("pending"),
                     F.count_if(reason.startswith("non_retriable")).cast("long")
                     .alias("dropped_permanent"),
                     F.count_if(reason.startswith("retry_exhausted")).cast("long")
                     .alias("dropped_exhausted"),
                     F.max("cycle").alias("last_cycle")))
    last = frontiers.select("slot", F.col("cycle").alias("last_cycle"), "frontier_lsn")
    return per_slot.join(last, ["slot", "last_cycle"], "left").select(
        "slot", "records", "delivered", "dropped", "pending", "dropped_permanent",
        "dropped_exhausted", "last_cycle", "frontier_lsn")


def delivery_delay(outcomes: DataFrame) -> DataFrame:
    """Per slot and hour of capture: changes, delivered ones, and the median, 99th percentile
    and greatest time from capture to delivery in microseconds. Needs ``captured_at``.

    The percentiles come from sketches that combine before the shuffle; their ranks are right
    within 0.01 % of the delivered records. Delays below zero (clocks differ) are kept.
    """
    delay = F.unix_micros("delivered_at") - F.unix_micros("captured_at")
    return (outcomes.groupBy("slot", F.date_trunc("hour", "captured_at").alias("captured_hour"))
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.count_if(F.col("status") == "delivered").alias("delivered"),
                 F.percentile_approx(delay, 0.5, 10_000).alias("p50_delay_us"),
                 F.percentile_approx(delay, 0.99, 10_000).alias("p99_delay_us"),
                 F.max(delay).alias("max_delay_us")))


def reordered_changes(outcomes: DataFrame, range_rows: int = DEFAULT_RANGE_ROWS) -> DataFrame:
    """Delivered changes that a later change of the same log and routing key overtook.

    Needs ``partition_key``. ``overtaken_at`` is the earliest delivery of a later change; equal
    times are no reordering. The running minimum goes backwards through the log in ranges, so
    a busy key is not one task.
    """
    delivered = outcomes.filter(F.col("delivered_at").isNotNull()).select(
        *LOG_KEY, "ack_id", "partition_key", "delivered_at", (-F.col("ack_id")).alias("_back"))
    later = running(delivered, [*LOG_KEY, "partition_key"], "_back", inclusive=False, range_rows=range_rows,
                    maxes={"_earliest": -F.unix_micros("delivered_at")})
    return (later.withColumn("overtaken_at", F.timestamp_micros(-F.col("_earliest")))
            .filter(F.col("overtaken_at") < F.col("delivered_at")).drop("_back", "_earliest"))


def copies_by_change(outcomes: DataFrame) -> DataFrame:
    """Copies of each change (equal slot, position and ``payload_sha256``) by outcome."""
    status = F.col("status")
    return (outcomes.groupBy("slot", "lsn", "payload_sha256")
            .agg(F.min("seq").alias("seq"), F.count(F.lit(1)).alias("copies"),
                 *[F.count_if(status == s).alias(f"{s}_copies") for s in ("delivered", "dropped", "pending")],
                 F.max("cycle").alias("_last_cycle"),
                 F.max(F.when(status == "pending", F.col("cycle"))).alias("_pending_cycle")))


def receipts(changes: DataFrame) -> DataFrame:
    """Whether each change of :func:`copies_by_change` arrived ``once`` or ``repeated``, is
    ``waiting`` or ``lost``. A restart ends the sending of earlier cycles, so only a copy that
    is pending in the slot's last cycle still waits."""
    last = changes.groupBy("slot").agg(F.max("_last_cycle").alias("_slot_cycle"))
    receipt = (F.when(F.col("delivered_copies") == 1, "once").when(F.col("delivered_copies") > 1, "repeated")
               .when(F.col("_pending_cycle") == F.col("_slot_cycle"), "waiting").otherwise("lost"))
    return changes.join(last, "slot").select(
        "slot", "seq", "lsn", "copies", "delivered_copies", "dropped_copies", "pending_copies",
        receipt.alias("receipt"))


def normalize_snapshot_lsns(snapshots: DataFrame) -> DataFrame:
    """Slot positions as sortable integers and canonical 'HI/LO' text."""
    cols = ("current_lsn", "restart_lsn", "confirmed_flush_lsn")
    ints = {c: lsn_from_text(c) for c in cols}
    return snapshots.select(
        "slot_name", "captured_at",
        *[ints[c].alias(c) for c in cols],
        *[lsn_to_text(ints[c]).alias(c.replace("_lsn", "_text")) for c in cols])


def replication_lag(snapshots: DataFrame) -> DataFrame:
    """Per snapshot: log bytes retained (current - restart) and not yet confirmed
    (current - confirmed flush); null when a position is missing."""
    current = lsn_from_text("current_lsn")
    return snapshots.select(
        "slot_name", "captured_at", "active",
        (current - lsn_from_text("restart_lsn")).alias("retained_bytes"),
        (current - lsn_from_text("confirmed_flush_lsn")).alias("unflushed_bytes"))


def slot_stalls(snapshots: DataFrame, range_seconds: int = 86_400) -> DataFrame:
    """Per slot, runs of snapshots in which the confirmed position did not advance.

    A snapshot advances when its confirmed position is above all earlier ones of the slot. A stall
    runs from the one that advanced last until the next that does, which is ``resumed_at``.
    """
    p = snapshots.select("slot_name", "captured_at", "active", F.unix_micros("captured_at").alias("_t"), *[
        lsn_from_text(f"{c}_lsn").alias(f"_{c}") for c in ("current", "restart", "confirmed_flush")])
    width = range_seconds * 1_000_000
    seen = running(p, ["slot_name"], "_t", maxes={"_before": F.col("_confirmed_flush")}, inclusive=False, range_rows=width)
    advances = F.col("_confirmed_flush").isNotNull() & (
        F.col("_before").isNull() | (F.col("_confirmed_flush") > F.col("_before")))
    runs = running(seen.withColumn("_up", advances), ["slot_name"], "_t", range_rows=width,
                   sums={"_run": F.col("_up").cast("int")}).filter("_run > 0")
    stall, start = ~F.col("_up"), F.col("_up")
    per_run = runs.groupBy("slot_name", "_run").agg(
        F.max(F.when(start, F.struct("captured_at", "_confirmed_flush", "_current"))).alias("_s"),
        F.count_if(stall).alias("snapshots"), F.count_if(stall & ~F.col("active")).alias("inactive_snapshots"),
        F.max(F.when(stall, F.col("_current"))).alias("_most"),
        F.max(F.when(stall, F.col("_current") - F.col("_restart"))).alias("max_retained_bytes"))
    following = per_run.select("slot_name", (F.col("_run") - 1).alias("_run"), F.col("_s.captured_at").alias("resumed_at"))
    return per_run.filter("snapshots > 0").join(following, ["slot_name", "_run"], "left").select(
        "slot_name", F.col("_s.captured_at").alias("stalled_from"), "resumed_at",
        F.col("_s._confirmed_flush").alias("confirmed_lsn"), "snapshots", "inactive_snapshots",
        (F.col("_most") - F.col("_s._current")).alias("written_bytes"), "max_retained_bytes")


def settled_times(outcomes: DataFrame, logs: DataFrame | None = None) -> DataFrame:
    """Adds ``settled_us``: when a record and all before it in its log were resolved (null: not yet),
    and ``position``, the greatest position up to it. ``outcomes`` holds the records after those that
    ``logs`` (slot, cycle, position, settled_us) already counts as done."""
    never = F.lit(2**62)
    out = running(outcomes, LOG_KEY, "ack_id", maxes={
        "settled_us": F.coalesce(F.unix_micros("resolved_at"), never), "position": F.col("lsn")})
    if logs is not None:
        before = logs.select(*LOG_KEY, F.col("position").alias("_p"), F.col("settled_us").alias("_s"))
        out = out.join(before, list(LOG_KEY), "left").withColumns({
            "position": F.greatest("position", "_p"), "settled_us": F.greatest("settled_us", "_s")}).drop("_p", "_s")
    return out.withColumn("settled_us", F.when(F.col("settled_us") < never, F.col("settled_us")))


def resume_positions(settled: DataFrame, logs: DataFrame | None = None, range_seconds: int = 3_600) -> DataFrame:
    """Every moment at which a log's safe resume position rose: slot, cycle, advanced_at, resume_lsn,
    resume_text, done_records (before the first unresolved record) and pending_count (captured until then, after it).

    A record is behind the resume position from its capture until it settles, so the counts are
    running sums over the times at which records come and settle; no record is compared with others.
    ``settled`` and ``logs`` are as in :func:`settled_times`.
    """
    captured, done = F.unix_micros("captured_at"), F.col("settled_us")
    waits = done.isNull() | (captured < done)
    none = F.lit(None).cast("long")
    events = settled.select(*LOG_KEY, F.explode(F.array_compact(F.array(
        F.when(waits, F.struct(captured.alias("at"), F.lit(1).alias("change"), none.alias("done"), none.alias("position"))),
        F.when(done.isNotNull(), F.struct(done.alias("at"), F.when(waits, -1).otherwise(0).alias("change"),
                                          F.col("ack_id").alias("done"), F.col("position").alias("position")))))).alias("e"))
    moments = events.groupBy(*LOG_KEY, "e.at").agg(
        F.sum("e.change").alias("change"), F.max("e.done").alias("done"), F.max("e.position").alias("reached"))
    width = range_seconds * 1_000_000
    counted = running(moments, LOG_KEY, "at", sums={"pending_count": F.col("change")}, range_rows=width)
    rises = running(counted, LOG_KEY, "at", maxes={"_before": F.col("reached")}, inclusive=False, range_rows=width)
    start = F.lit(0).cast("long")
    if logs is not None:  # a row at the last known time is made anew, from where that time began
        before = logs.select(*LOG_KEY, F.struct("settled_us", "position", "risen_from").alias("_l"))
        rises = rises.join(before, list(LOG_KEY), "left")
        start = F.coalesce(F.when(F.col("at") > F.col("_l.settled_us"), F.col("_l.position")).otherwise(F.col("_l.risen_from")), start)
    return rises.filter(F.col("reached") > F.greatest(F.col("_before"), start)).select(
        *LOG_KEY, F.timestamp_micros("at").alias("advanced_at"), F.col("reached").alias("resume_lsn"),
        lsn_to_text("reached").alias("resume_text"), F.col("done").alias("done_records"), "pending_count")
