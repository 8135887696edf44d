"""Reports on delivery, shard load and stream state against plain Python models."""

from __future__ import annotations

import hashlib
import json
import math
from collections import defaultdict
from datetime import datetime, timezone

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests import cdc_model as M
from tributary.operators import delivery as D
from tributary.operators import health as H
from tributary.plans import changelog as P
from tributary.plans import health as HP
from tributary.session import SMALL_TASK_BYTES, TASK_BYTES, ensure_job_settings
from tributary.streaming import delivery_job


@pytest.fixture(scope="module", params=["sf0001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def delivered(spark, folder):
    """Every decoded change with its outcome and, if it was delivered, the time."""
    times = defaultdict(list)
    for a in pq.read_table(f"{folder}/publish_attempts.parquet").to_pylist():
        if a["scope"] == "record" and not a["error_code"]:
            times[a["slot"], a["cycle"], a["ack_id"], a["attempt"]].append(a["attempted_at"])
    status = {(r.slot, r.cycle, r.ack_id): r for r in P.delivery_outcomes(spark, folder).collect()}
    rows = M.sequence(M.decode(pq.read_table(f"{folder}/change_frames.parquet").to_pylist()))
    for r in rows:
        o = status[r["slot"], r["cycle"], r["ack_id"]]
        r["status"] = o.status
        r["at"] = min(times[r["slot"], r["cycle"], r["ack_id"], o.attempts]) if o.status == "delivered" else None
    return rows


def _micros(t: datetime) -> int:
    return round(t.replace(tzinfo=t.tzinfo or timezone.utc).timestamp() * 1_000_000)


def test_delay_per_slot_and_hour(spark, folder, delivered):
    groups = defaultdict(list)
    for r in delivered:
        delay = _micros(r["at"]) - _micros(r["captured_at"]) if r["at"] else None
        groups[r["slot"], _micros(r["captured_at"]) // 3_600_000_000].append(delay)
    got = P.delivery_delay(spark, folder).withColumn("hour", F.expr("unix_micros(captured_hour) div 3600000000")).collect()
    assert len(got) == len(groups)
    for r in got:
        delays = sorted(d for d in groups[r.slot, r.hour] if d is not None)
        assert (r.changes, r.delivered) == (len(groups[r.slot, r.hour]), len(delays))
        exact = [delays[math.ceil(q * len(delays)) - 1] if delays else None for q in (0.5, 0.99, 1)]
        assert [r.p50_delay_us, r.p99_delay_us, r.max_delay_us] == exact


def test_audit_of_every_change(spark, folder, delivered):
    copies, last = defaultdict(list), defaultdict(int)
    for r in delivered:
        copies[r["slot"], r["lsn"], r["payload"]].append(r)
        last[r["slot"]] = max(last[r["slot"]], r["cycle"])
    expected = set()
    for (slot, lsn, _), rows in copies.items():
        n = [sum(r["status"] == s for r in rows) for s in ("delivered", "dropped", "pending")]
        waits = any(r["status"] == "pending" and r["cycle"] == last[slot] for r in rows)
        receipt = ("once" if n[0] == 1 else "repeated") if n[0] else "waiting" if waits else "lost"
        expected.add((slot, min(r["seq"] for r in rows), lsn, len(rows), *n, receipt))
    assert {tuple(r) for r in P.delivery_audit_job(spark, folder).collect()} == expected


def test_reordered_changes(spark, folder, delivered):
    keys = M.routed(spark, folder)
    groups = defaultdict(list)
    for r in delivered:
        if r["at"]:
            groups[r["slot"], r["cycle"], keys[r["slot"], r["seq"]]].append((r["ack_id"], _micros(r["at"])))
    expected = set()
    for key, rows in groups.items():
        for ack_id, at in rows:
            earlier = [t for a, t in rows if a > ack_id and t < at]
            if earlier:
                expected.add((key[0], key[1], ack_id, min(earlier)))
    got = P.reordered_changes(spark, folder).selectExpr("slot", "cycle", "ack_id", "unix_micros(overtaken_at)").collect()
    assert {tuple(r) for r in got} == expected


def test_a_change_overtaken_across_ranges(spark):
    minutes = [5, 1, 9, 9, 2, 30]
    rows = [("s", 1, i + 1, "k", datetime(2024, 1, 1, 0, m)) for i, m in enumerate(minutes)]
    df = spark.createDataFrame(rows, "slot string, cycle int, ack_id long, partition_key string, delivered_at timestamp")
    got = {r.ack_id: r.overtaken_at.minute for r in D.reordered_changes(df, range_rows=2).collect()}
    assert got == {1: 1, 3: 2, 4: 2}


def test_shard_load(spark, folder, delivered):
    keys, sizes = M.routed(spark, folder), defaultdict(list)
    for r in delivered:
        key = keys[r["slot"], r["seq"]]
        sizes[key].append(len(r["payload"]) + len(key.encode()))
    got = {(r.shard_count, r.shard): r for r in P.routing_shard_skew(spark, folder).collect()}
    assert len(got) == 127
    for n in (1, 8, 64):
        for shard in range(n):
            here = [v for k, v in sizes.items() if int(hashlib.md5(k.encode()).hexdigest(), 16) * n >> 128 == shard]
            r, total = got[n, shard], sum(map(sum, here))
            assert (r.records, r.bytes, r.routing_keys) == (sum(map(len, here)), total, len(here))
            assert r.largest_key_bytes == max(map(sum, here), default=0)
            assert r.skew == pytest.approx(total * n / sum(map(sum, sizes.values())))


def test_state_growth_of_a_stalled_join(spark):
    """Progress records made up for the test: a stall, a repeated batch and records without a text id."""
    def body(batch, rows, minute, **more):
        return json.dumps({"id": "q", "batchId": batch, "stateOperators": [{"numRowsTotal": rows}],
                           "eventTime": {"watermark": f"2024-01-01T00:{minute:02}:00.000Z"} if minute else {}, **more})

    bodies = [body(0, 10, None), body(1, 15, 1), body(2, 30, 1), body(2, 31, None), body(4, 50, 1), body(5, 20, 3),
              body(6, 1, 4, id=7), body(7, 1, 4, id=None), "no json", None]
    records = spark.createDataFrame([("progress", None, b) for b in bodies],
                                    "event_type string, recorded_at timestamp, body string")
    got = H.state_growth(records).orderBy("batch_id").drop("watermark").collect()
    assert [tuple(r) for r in got] == [("q", 0, 10, None, 1, 0), ("q", 1, 15, 5, 0, 0), ("q", 2, 31, 16, 1, 16),
                                       ("q", 4, 50, 19, 2, 35), ("q", 5, 20, -30, 0, 0)]


def test_state_growth_has_a_row_per_batch(spark, folder):
    rows = HP.stream_state_growth(spark, folder).collect()
    assert rows and len({(r.query_id, r.batch_id) for r in rows}) == len(rows)


def test_attempts_are_sorted_only_after_the_shuffle(spark, sf0001):
    plan = D.decided_attempts(P.attempts(spark, sf0001))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 1 and "Aggregate" not in plan.split("Exchange")[1]


@pytest.mark.parametrize("query", [P.delivery_delay, P.ack_frontier, P.slot_delivery_report, P.inflight_backlog])
def test_no_task_holds_all_attempts(spark, sf0001, query):
    plan = query(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "ack_id" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_chosen_size_of_tasks_stays(spark):
    before = spark.conf.get(TASK_BYTES)
    try:
        for chosen, kept in (("16k", "16k"), (None, SMALL_TASK_BYTES)):
            spark.conf.set(TASK_BYTES, chosen) if chosen else spark.conf.unset(TASK_BYTES)
            ensure_job_settings(spark)
            assert spark.conf.get(TASK_BYTES) == kept
    finally:
        spark.conf.set(TASK_BYTES, before)


def test_held_batches_have_no_payloads(spark, sf0001, monkeypatch):
    seen, take_in = [], delivery_job.take_in
    monkeypatch.setattr(delivery_job, "take_in", lambda waiting, captured, *rest: seen.append(captured.columns) or take_in(
        waiting, captured, *rest))
    assert delivery_job.continuous_delivery_job(spark, sf0001).count() > 0
    assert seen and all(c == ["slot", "cycle", "seq", "lsn", "captured_at"] for c in seen)


def test_a_long_log_is_numbered_in_several_tasks(spark):
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        log = spark.range(400_000).selectExpr("'s' AS slot", "1 AS cycle", "id AS seq", "id AS lsn")
        found = D.sequence_changes(log).groupBy(F.spark_partition_id()).agg(F.count("*"), F.count_if(F.expr("ack_id = seq + 1"))).collect()
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)
    assert len(found) > 1 and sum(r[1] for r in found) == sum(r[2] for r in found) == 400_000
