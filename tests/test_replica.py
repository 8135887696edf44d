"""The replica of captured tables against a walk over the changes one by one."""

from __future__ import annotations

import hashlib
import json
import os
from datetime import datetime, timezone

import pytest

from tests import cdc_model as M
from tributary.operators import replica as R
from tributary.plans import changelog as CP
from tributary.streaming import replica_job
from tributary.streaming.cdc_capture import FRAME_SCHEMA


def old_key(change: dict) -> str | None:
    """Routing key from the primary key's values in ``identity`` alone."""
    values = {e["name"]: e["value"] for e in change.get("identity") or [] if isinstance(e, dict) and "value" in e}
    parts = []
    for p in change.get("pk") or []:
        value = p.get("value") if p.get("value") is not None else values.get(p.get("name"))
        if value is not None:
            parts.append(f"{p['name']}={value}")
    return M.bound(f"{M.qualified(change)}:{'|'.join(parts)}") if parts else None


def walk(frames: list[dict], keys: dict) -> tuple[dict, list]:
    """(slot, key) -> (table, lsn, seq) after applying each change once, and what ended on the way:
    (slot, key, table, lsn, seq, lsn of the end, seq of the end)."""
    unique = {}
    for r in sorted(M.decode(frames), key=lambda r: r["seq"]):
        unique.setdefault((r["slot"], r["lsn"], hashlib.sha256(r["payload"]).hexdigest()), r)
    rows, ended = {}, []
    for r in sorted(unique.values(), key=lambda r: (r["slot"], r["lsn"], r["seq"])):
        change = M.parse_payload(r["payload"])
        key, table = keys.get((r["slot"], r["seq"])), M.qualified(change)
        action = change and change.get("action")
        gone = []
        if action == "T":
            gone = [k for k, v in rows.items() if k[0] == r["slot"] and v[0] == table]
        elif key and action in ("I", "U", "D"):
            gone = [(r["slot"], key)]
            if action == "U" and (old := old_key(change)) and old != key:
                gone.append((r["slot"], old))
        ended += [(*k, *rows.pop(k), r["lsn"], r["seq"]) for k in gone if k in rows]
        if key and action in ("I", "U"):
            rows[r["slot"], key] = (table, r["lsn"], r["seq"])
    return rows, ended


def primary_keys(spark, decoded) -> dict:
    from tributary.operators import changelog as C

    routed = C.route_changes(C.parse_changes(decoded))
    return {(r.slot, r.seq): r.partition_key for r in routed.filter("key_from_pk").select("slot", "seq", "partition_key").collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_replica_holds_the_rows_of_a_walk(spark, request, folder):
    data = request.getfixturevalue(folder)
    frames = [r.asDict() for r in CP.frames(spark, data).collect()]
    want, _ = walk(frames, primary_keys(spark, CP.decoded(spark, data)))
    found = replica_job.source_replica_job(spark, data).collect()
    assert {(r.slot, r.partition_key): (r.qualified_table, r.lsn) for r in found} == {k: v[:2] for k, v in want.items()}
    assert len(found) == len(want) > 20
    values = {}
    for r in CP.change_values(spark, data).collect():
        values.setdefault((r.slot, r.seq), {})[r.name] = r.value_text
    assert {(r.slot, r.partition_key): r.row_values for r in found} == {k: values[k[0], v[2]] for k, v in want.items()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_holds_every_version_of_a_walk(spark, request, folder):
    data = request.getfixturevalue(folder)
    frames = {(r.slot, r.seq): r.asDict() for r in CP.frames(spark, data).collect()}
    held, ended = walk(list(frames.values()), primary_keys(spark, CP.decoded(spark, data)))
    found = replica_job.source_history_job(spark, data).collect()
    versions = [(r.slot, r.partition_key, r.qualified_table, r.from_lsn, r.from_seq, r.to_lsn, r.to_seq) for r in found]
    assert sorted(versions, key=str) == sorted([*ended, *[(*k, *v, None, None) for k, v in held.items()]], key=str)
    assert len(ended) > 20
    for r in found:
        assert r.valid_from == frames[r.slot, r.from_seq]["captured_at"]
        assert r.valid_to == (r.to_seq and frames[r.slot, r.to_seq]["captured_at"])
    current = {(r.slot, r.partition_key): r.row_values for r in replica_job.source_replica_job(spark, data).collect()}
    assert {(r.slot, r.partition_key): r.row_values for r in found if r.to_seq is None} == current


def change(action, before=None, after=None, table="t", **more):
    """A made-up envelope of a table with the primary key ``id``."""
    listed = lambda row: [{"name": k, "type": "text", "value": v} for k, v in row.items()]
    return {"action": action, "schema": "public", "table": table, "pk": [{"name": "id", "type": "int"}],
            **({"identity": listed(before)} if before else {}), **({"columns": listed(after)} if after else {}), **more}


def frame(seq, lsn, envelope, cycle=1):
    number = lambda n: n.to_bytes(8, "big", signed=True)
    return ("s", cycle, seq, datetime(2024, 3, 4, tzinfo=timezone.utc),
            bytearray(b"w" + number(lsn) + number(lsn) + number(0) + json.dumps(envelope).encode()))


FRAMES = [
    frame(1, 10, change("I", after={"id": 1, "v": "a"})),
    frame(2, 10, change("I", after={"id": 2, "v": "b"})),
    frame(3, 11, change("I", after={"id": 9, "v": "other"}, table="u")),
    frame(4, 12, change("U", {"id": 1}, {"id": 5, "v": None})),  # moves to another key
    frame(5, 13, change("T", table="u")),
    frame(6, 14, change("I", after={"id": 8, "v": "new"}, table="u")),
    frame(7, 15, change("D", {"id": 2})),
    frame(8, 15, change("I", after={"id": 2, "v": "back"})),
    frame(9, 15, change("D", {"id": 2}), cycle=2),  # sent again after a restart, without what followed
    frame(10, 10, change("I", after={"id": 1, "v": "a"}), cycle=2),
    frame(11, 16, change("U", {"id": 5}, {"id": 5, "v": "last"}), cycle=2),
]
LEFT = {"public.t:id=2": {"id": "2", "v": "back"}, "public.t:id=5": {"id": "5", "v": "last"}, "public.u:id=8": {"id": "8", "v": "new"}}


VERSIONS = {(1, 4), (2, 7), (3, 5), (4, 11), (6, None), (8, None), (11, None)}


@pytest.mark.parametrize("size", [2, 11])
def test_history_in_any_batches_and_ranges(spark, scratch_dir, size):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "history")
    for i in range(0, len(FRAMES), size):
        spark.createDataFrame(FRAMES[i:i + size], FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        replica_job.start_history_job(spark.readStream.schema(FRAME_SCHEMA).parquet(source), target).awaitTermination()
    history = replica_job.read_history(spark, target)
    assert sorted((r.from_seq, r.to_seq) for r in history.collect() if r.to_seq) == sorted(v for v in VERSIONS if v[1])
    assert {(r.from_seq, r.to_seq) for r in history.collect()} == VERSIONS
    events, emptied = (spark.read.parquet(os.path.join(target, name)) for name in ("events", "truncations"))
    assert {(r.from_seq, r.to_seq) for r in R.row_versions(events, emptied, range_bytes=2).collect()} == VERSIONS


@pytest.mark.parametrize("size", [1, 3, 11])
def test_frames_in_any_batches_stops_and_replays(spark, scratch_dir, size):
    source, target = os.path.join(scratch_dir, "in"), os.path.join(scratch_dir, "replica")
    for i in range(0, len(FRAMES), size * 2):  # a stop after every second file
        for rows in (FRAMES[i:i + size], FRAMES[i + size:i + 2 * size]):
            if rows:
                spark.createDataFrame(rows, FRAME_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        frames = spark.readStream.schema(FRAME_SCHEMA).option("maxFilesPerTrigger", "1").parquet(source)
        replica_job.start_replica_job(frames, target).awaitTermination()
    assert {r.partition_key: r.row_values for r in replica_job.read_replica(spark, target).collect()} == LEFT
    assert {r.partition_key: r.row_values for r in R.source_replica(
        CP.C.decode_frames(spark.createDataFrame(FRAMES, FRAME_SCHEMA), keep=["captured_at"])).collect()} == LEFT


def test_no_changes(spark, scratch_dir):
    spark.createDataFrame([], FRAME_SCHEMA).write.parquet(os.path.join(scratch_dir, "change_frames.parquet"))
    assert replica_job.source_replica_job(spark, scratch_dir).collect() == []
    assert replica_job.source_history_job(spark, scratch_dir).collect() == []


def test_each_change_is_read_once_for_its_keys(spark, sf0001):
    plan = R.row_changes(CP.decoded(spark, sf0001))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("$.pk,") == 2  # the key after the change, and the one before it
