"""Change-capture queries against brute-force Python models of the same rules."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from tributary.plans import changelog as P
from tests import cdc_model as M


def _frames(folder):
    return pq.read_table(f"{folder}/change_frames.parquet").to_pylist()


def _attempts(folder):
    return pq.read_table(f"{folder}/publish_attempts.parquet").to_pylist()


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_decode_matches_model(spark, folder):
    expected = {(r["slot"], r["seq"]): (r["wal_start"], r["wal_end"], r["payload"])
                for r in M.decode(_frames(folder))}
    got = {(r.slot, r.seq): (r.wal_start, r.wal_end, bytes(r.payload))
           for r in P.decode_frames(spark, folder).collect()}
    assert got == expected


def test_sequence_matches_model(spark, folder):
    expected = {(r["slot"], r["seq"]): (r["ack_id"], r["previous_max_lsn"], r["lsn_regressed"])
                for r in M.sequence(M.decode(_frames(folder)))}
    got = {(r.slot, r.seq): (r.ack_id, r.previous_max_lsn, r.lsn_regressed)
           for r in P.sequence_changes(spark, folder).collect()}
    assert got == expected


def test_sequence_in_small_ranges_equals_one_range(spark, folder):
    from tributary.operators import delivery as D
    decoded = P.decoded(spark, folder)
    cols = ["slot", "seq", "ack_id", "previous_max_lsn", "lsn_regressed"]
    small = D.sequence_changes(decoded, range_rows=7).select(*cols)
    whole = D.sequence_changes(decoded, range_rows=10**12).select(*cols)
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0


def test_batches_in_small_ranges_equal_one_range(spark, folder):
    from tributary.operators import delivery as D
    records = P.sequenced(spark, folder)
    small = D.assign_batches(records, range_rows=5)
    whole = D.assign_batches(records, range_rows=10**12)
    assert small.exceptAll(whole).count() == 0 and whole.exceptAll(small).count() == 0


def test_batches_match_model(spark, folder):
    seq, keys = M.sequence(M.decode(_frames(folder))), M.routed(spark, folder)
    for r in seq:
        r["size"] = len(r["payload"]) + len(keys[r["slot"], r["seq"]].encode("utf-8"))
        r["t"] = int(r["captured_at"].timestamp() * 1_000_000)
    expected = M.batches(seq)
    got = {(r.slot, r.cycle, r.ack_id): (r.batch_no, r.batch_records, r.batch_bytes)
           for r in P.assign_batches(spark, folder).collect()}
    assert got == expected


def test_outcomes_and_frontier_match_model(spark, folder):
    seq = M.sequence(M.decode(_frames(folder)))
    outs = M.outcomes(seq, _attempts(folder))
    got = {(r.slot, r.cycle, r.ack_id): (r.status, r.drop_reason, r.attempts)
           for r in P.delivery_outcomes(spark, folder).collect()}
    assert got == outs
    front = M.frontier(seq, outs)
    got_front = {(r.slot, r.cycle): (r.frontier_lsn, r.pending_count,
                                     r.first_unresolved_ack_id, r.first_unresolved_lsn)
                 for r in P.ack_frontier(spark, folder).collect()}
    assert got_front == front


def _objects(folder):
    for r in M.decode(_frames(folder)):
        yield r, M.parse_payload(r["payload"])


def test_parse_and_validate_match_model(spark, folder):
    expected, rules = {}, {}
    for r, obj in _objects(folder):
        def text(name):
            v = obj.get(name) if obj else None
            return v if isinstance(v, str) else None
        expected[(r["slot"], r["seq"])] = (obj is not None, text("action"), text("schema"),
                                           text("table"), M.qualified(obj))
        if obj is None:
            rules[(r["slot"], r["seq"])] = ["object"]
            continue
        action = obj.get("action")

        def non_empty(name):
            return isinstance(obj.get(name), list) and len(obj[name]) > 0
        checks = {
            "columns_present": non_empty("columns") if action in ("I", "U") else True,
            "identity_present": non_empty("identity") if action in ("U", "D") else True,
            "known_action": action in ("I", "U", "D"),
            "lsn_text": isinstance(obj.get("lsn"), str),
            "pk_present": non_empty("pk"),
            "schema_text": isinstance(obj.get("schema"), str),
            "table_text": isinstance(obj.get("table"), str),
            "timestamp_text": isinstance(obj.get("timestamp"), str),
        }
        rules[(r["slot"], r["seq"])] = sorted(k for k, ok in checks.items() if not ok)
    got = {(r.slot, r.seq): (r.is_object, r.action, r.schema_name, r.table_name,
                             r.qualified_table)
           for r in P.parse_changes(spark, folder).collect()}
    assert got == expected
    got_rules = {(r.slot, r.seq): list(r.failed_rules)
                 for r in P.validate_envelopes(spark, folder).collect()}
    assert got_rules == rules


def test_table_routing_matches_model(spark, folder):
    rows = M.decode(_frames(folder))
    by_table = {}
    for r in rows:
        obj = M.parse_payload(r["payload"])
        table = M.qualified(obj)
        key = table if table != "unknown.unknown" else M.lsn_text(r["lsn"])
        by_table[(r["slot"], r["seq"])] = M.bound(key)
    got = {(r.slot, r.seq): r.partition_key for r in P.route_by_table(spark, folder).collect()}
    assert got == by_table


def test_long_keys_are_those_routed_by_digest(spark, folder):
    keys = M.routed(spark, folder)
    long_keys = {(r.slot, r.seq): r.partition_key for r in P.long_routing_keys(spark, folder).collect()}
    digests = {k: v for k, v in keys.items() if len(v) == 64 and set(v) <= set("0123456789abcdef")}
    assert long_keys == digests
