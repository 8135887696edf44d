"""Small hand-built cases for frames, positions, routing, numbering, batching and sending.

All frames, payloads and client answers here are made up for the tests.
"""

from __future__ import annotations

import json
import struct
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from tributary.functions.lsn import lsn_from_text, lsn_to_text
from tributary.operators import changelog as C
from tributary.operators import delivery as D
from tributary.sources.publish import CallError, publish_records

T0 = datetime(2024, 3, 4, tzinfo=timezone.utc)


def w_frame(start: int, end: int, time: int, payload: bytes) -> bytes:
    return b"w" + struct.pack(">qqq", start, end, time) + payload


def k_frame(end: int, time: int, reply: int) -> bytes:
    return b"k" + struct.pack(">qq", end, time) + bytes([reply])


def frames_df(spark, frames, slot="s1", cycle=1):
    rows = [(slot, cycle, i + 1, T0 + timedelta(milliseconds=i), f) for i, f in enumerate(frames)]
    return spark.createDataFrame(rows, "slot string, cycle int, seq long, captured_at timestamp, "
                                       "frame binary")


def envelope(**fields) -> bytes:
    return json.dumps(fields).encode()


def test_frames_decode_and_reject(spark):
    df = frames_df(spark, [w_frame(1, 2, 3, b"payload"), k_frame(7, 8, 1), b"w123", b"k" + b"0" * 20,
                           b"x", b"W" + b"0" * 30, None, b""])
    (d,) = C.decode_frames(df).collect()
    assert (d.wal_start, d.wal_end, d.lsn, bytes(d.payload)) == (1, 2, 2, b"payload")
    assert d.server_time == datetime(2000, 1, 1) + timedelta(microseconds=3)
    (k,) = C.keepalive_positions(df).collect()
    assert (k.wal_end, k.reply_requested) == (7, True)
    rejects = {r.seq: (r.reason, r.tag, r.frame_length) for r in C.frame_rejects(df).collect()}
    assert rejects == {3: ("short_data", "w", 4), 4: ("bad_keepalive", "k", 21),
                       5: ("unknown_tag", "x", 1), 6: ("unknown_tag", "W", 31)}


def test_negative_and_large_positions(spark):
    df = frames_df(spark, [w_frame(-1, 2**40 + 5, 0, b"{}")])
    (d,) = C.decode_frames(df).collect()
    assert d.wal_start == -1 and d.lsn == 2**40 + 5


def test_position_text_round_trip(spark):
    df = spark.createDataFrame([("16/B374D848",), ("16/b374d848",), ("0/0",), (None,), ("x",)],
                               "t string")
    rows = df.select(lsn_from_text("t").alias("n")).select(
        "n", lsn_to_text("n").alias("text")).collect()
    assert rows[0].text == "16/B374D848" and rows[1].n == rows[0].n
    assert rows[0].n == 0x16 * 2**32 + 0xB374D848
    assert rows[2].text == "0/0" and rows[3].n is None and rows[4].n is None


def test_numbering_restarts_per_cycle_and_flags_lower_positions(spark):
    first = frames_df(spark, [w_frame(0, lsn, 0, b"{}") for lsn in (7000, 6400, 6400, 7100)], cycle=4)
    second = frames_df(spark, [w_frame(0, 6900, 0, b"{}")], cycle=5)
    rows = D.sequence_changes(C.decode_frames(first.union(second))).orderBy("cycle", "seq").collect()
    assert [(r.cycle, r.ack_id, r.lsn_regressed) for r in rows] == [
        (4, 1, False), (4, 2, True), (4, 3, True), (4, 4, False), (5, 1, False)]


def test_batches_close_at_either_limit(spark):
    sizes = [5, 5, 5, 40, 3, 3, 3, 3, 3]
    records = spark.createDataFrame([("s", 1, i + 1, T0, n) for i, n in enumerate(sizes)],
                                    "slot string, cycle int, ack_id long, captured_at timestamp, record_bytes long")
    rows = D.assign_batches(records, max_records=4, max_bytes=45).orderBy("ack_id").collect()
    assert [r.batch_no for r in rows] == [1, 1, 1, 2, 2, 3, 3, 3, 3]


def test_lanes_keep_each_routing_key_in_order(spark):
    keys = ["a", "b", "c", "a", "d", "a", "b", "c"] * 5
    records = spark.createDataFrame(
        [("s", 1, i + 1, T0, 10, key) for i, key in enumerate(keys)],
        "slot string, cycle int, ack_id long, captured_at timestamp, record_bytes long, partition_key string")
    rows = D.send_batches(records, lanes=3).orderBy("ack_id").collect()
    assert [r.ack_id for r in rows] == list(range(1, len(keys) + 1)) and len({r.lane for r in rows}) > 1
    assert len({(key, r.lane) for key, r in zip(keys, rows)}) == 4
    assert len({(r.lane, r.batch_no) for r in rows}) == len({r.lane for r in rows})


class Script:
    """Made-up answers keyed by position: a list of per-attempt outcomes per record."""

    def __init__(self, plan):
        self.plan = plan
        self.calls = 0
        self.tries: dict = {}

    def put_records(self, records):
        self.calls += 1
        answers = []
        for r in records:
            n = self.tries.get(r["lsn"], 0)
            self.tries[r["lsn"]] = n + 1
            step = self.plan[r["lsn"]][min(n, len(self.plan[r["lsn"]]) - 1)]
            if step == "deny":
                raise CallError("AccessDeniedException", "denied")
            answers.append(None if step == "ok" else
                           {"ErrorCode": step, "ErrorMessage": "made-up failure"})
        return answers


def _send(spark, lsns, plan, ack_ids=None):
    ack_ids = ack_ids or list(range(1, len(lsns) + 1))
    records = spark.createDataFrame(
        [("s", 1, a, lsn, max(lsns[:i], default=None), b"{}", "k", 1)
         for i, (a, lsn) in enumerate(zip(ack_ids, lsns))],
        "slot string, cycle int, ack_id long, lsn long, previous_max_lsn long, payload binary, "
        "partition_key string, batch_no long")
    script = Script(plan)
    attempts = publish_records(records.coalesce(1), lambda: script, sleep=lambda s: None)
    attempts = spark.createDataFrame(attempts.collect(), attempts.schema)
    outcomes = D.delivery_outcomes(records, attempts, keep=["previous_max_lsn"])
    return attempts, outcomes, D.ack_frontier(outcomes).first()


def test_one_record_waits_for_its_retry_and_one_is_refused(spark):
    plan = {31: ["ok"], 47: ["InternalFailure", "ok"], 58: ["ValidationException"], 59: ["ok"]}
    attempts, outcomes, frontier = _send(spark, [31, 47, 58, 59], plan)
    assert {r.lsn: r.status for r in outcomes.select("lsn", "status").collect()} == {
        31: "delivered", 47: "delivered", 58: "dropped", 59: "delivered"}
    assert attempts.count() == 5 and (frontier.frontier_lsn, frontier.pending_count) == (59, 0)


def test_a_refused_call_drops_all_its_records(spark):
    attempts, outcomes, frontier = _send(spark, [610, 611, 612], {610: ["deny"], 611: ["ok"], 612: ["ok"]})
    assert [r.status for r in outcomes.collect()] == ["dropped"] * 3
    assert frontier.frontier_lsn == 612


@pytest.mark.parametrize("resolved, position", [((), 0), ((1, 3), 40), ((1, 2, 4), 90), ((1, 2, 3, 4, 5), 90)])
def test_resume_position_stops_at_the_first_open_record(spark, resolved, position):
    lsns = (40, 90, 65, 65, 80)  # positions may go back; the highest one of the prefix counts
    rows = [("s", 1, i + 1, lsn, max(lsns[:i], default=None), "delivered" if i + 1 in resolved else "pending")
            for i, lsn in enumerate(lsns)]
    df = spark.createDataFrame(rows, "slot string, cycle int, ack_id long, lsn long, previous_max_lsn long, "
                                     "status string")
    assert D.ack_frontier(df).first().frontier_lsn == position
