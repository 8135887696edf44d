"""Change-capture reports against brute-force Python models."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests import cdc_model as M
from tributary.plans import changelog as P


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _decoded(folder):
    return M.decode(pq.read_table(f"{folder}/change_frames.parquet").to_pylist())


def _attempts(folder):
    return pq.read_table(f"{folder}/publish_attempts.parquet").to_pylist()


def _dedup(rows):
    groups = defaultdict(list)
    for r in rows:
        groups[(r["slot"], r["lsn"], hashlib.sha256(r["payload"]).hexdigest())].append(r)
    return {k: (min(v, key=lambda r: r["seq"]), len(v)) for k, v in groups.items()}


def test_dedup_and_counts_by_table(spark, folder):
    groups = _dedup(_decoded(folder))
    expected = {(k[0], first["seq"]): (first["cycle"], k[1], k[2], n)
                for k, (first, n) in groups.items()}
    got = {(r.slot, r.seq): (r.cycle, r.lsn, r.payload_sha256, r.copies)
           for r in P.dedup_redelivery(spark, folder).collect()}
    assert got == expected
    counts = Counter()
    sizes = Counter()
    for first, _ in groups.values():
        obj = M.parse_payload(first["payload"])
        action = obj.get("action") if obj else None
        key = (first["slot"], M.qualified(obj), action if isinstance(action, str) else None)
        counts[key] += 1
        sizes[key] += len(first["payload"])
    got_counts = {(r.slot, r.qualified_table, r.action): (r.changes, r.payload_bytes)
                  for r in P.change_counts_by_table(spark, folder).collect()}
    assert got_counts == {k: (counts[k], sizes[k]) for k in counts}


def test_sequence_matching(spark, folder):
    entities = defaultdict(list)
    keys = {(r.slot, r.seq): r.partition_key for r in P.route_changes(spark, folder).where("key_from_pk").collect()}
    for first, _ in _dedup(_decoded(folder)).values():
        obj = M.parse_payload(first["payload"])
        key = keys.get((first["slot"], first["seq"]))
        action = obj.get("action") if obj else None
        if key is None or action not in ("I", "U", "D"):
            continue
        entities[(first["slot"], key)].append((first["lsn"], first["seq"], action))
    expected = {}
    for k, changes in entities.items():
        kinds = [a for _, _, a in sorted(changes)]
        state = 0
        for a in kinds:
            if state < 3 and a == "IUD"[state]:
                state += 1
        expected[k] = (len(changes), min(c[0] for c in changes), max(c[0] for c in changes),
                       state == 3)
    got = {(r.slot, r.partition_key): (r.changes, r.first_lsn, r.last_lsn,
                                       r.has_insert_update_delete)
           for r in P.match_change_sequence(spark, folder).collect()}
    assert got == expected


def test_routing_key_load_and_sizes(spark, folder):
    load, keys = defaultdict(lambda: [0, 0, set()]), M.routed(spark, folder)
    for r in _decoded(folder):
        key = keys[r["slot"], r["seq"]]
        entry = load[key]
        entry[0] += 1
        entry[1] += len(r["payload"]) + len(key.encode("utf-8"))
        entry[2].add(r["slot"])
    got = {r.partition_key: (r.records, r.bytes, r.slots)
           for r in P.routing_key_load(spark, folder).collect()}
    assert got == {k: (v[0], v[1], len(v[2])) for k, v in load.items()}


def test_selected_changes(spark, folder):
    chosen = {("public", "orders"), ("public", "order_items"), ("billing", "invoices")}
    expected = {}
    for r in _decoded(folder):
        obj = M.parse_payload(r["payload"])
        if not obj or obj.get("action") not in ("I", "U", "D"):
            continue
        if (obj.get("schema"), obj.get("table")) in chosen:
            expected[(r["slot"], r["seq"])] = {"I": "insert", "U": "update",
                                               "D": "delete"}[obj["action"]]
    got = {(r.slot, r.seq): r.kind for r in P.select_changes(spark, folder).collect()}
    assert got == expected


def test_error_classes_backlog_and_slot_report(spark, folder):
    distinct = {(a["slot"], a["cycle"], a["ack_id"], a["attempt"], a["scope"],
                 a["error_code"], a["error_message"]) for a in _attempts(folder)}
    failed = {d for d in distinct if d[4] == "call" or (d[4] == "record" and d[5])}
    expected = {d: "permanent" if M.permanent(d[5], d[6]) else "retriable" for d in failed}
    got = {(r.slot, r.cycle, r.ack_id, r.attempt, r.scope, r.error_code, r.error_message):
           r.error_class for r in P.classify_errors(spark, folder).collect()}
    assert got == expected

    seq, keys = M.sequence(_decoded(folder)), M.routed(spark, folder)
    outs = M.outcomes(seq, _attempts(folder))
    sizes = {(r["slot"], r["cycle"], r["ack_id"]):
             len(r["payload"]) + len(keys[r["slot"], r["seq"]].encode("utf-8")) for r in seq}
    backlog = defaultdict(lambda: [0, 0])
    for k, (status, _, _) in outs.items():
        entry = backlog[k[:2]]
        if status == "pending":
            entry[0] += 1
            entry[1] += sizes[k]
    got_backlog = {(r.slot, r.cycle): (r.inflight_records, r.inflight_bytes)
                   for r in P.inflight_backlog(spark, folder).collect()}
    assert got_backlog == {k: tuple(v) for k, v in backlog.items()}

    front = M.frontier(seq, outs)
    report = defaultdict(lambda: Counter())
    last_cycle = {}
    for (slot, cycle, _), (status, reason, _) in outs.items():
        report[slot]["records"] += 1
        report[slot][status] += 1
        if reason:
            report[slot]["permanent" if reason.startswith("non_retriable") else "exhausted"] += 1
        last_cycle[slot] = max(last_cycle.get(slot, cycle), cycle)
    expected_report = {s: (c["records"], c["delivered"], c["dropped"], c["pending"],
                           c["permanent"], c["exhausted"], last_cycle[s],
                           front[(s, last_cycle[s])][0]) for s, c in report.items()}
    got_report = {r.slot: (r.records, r.delivered, r.dropped, r.pending, r.dropped_permanent,
                           r.dropped_exhausted, r.last_cycle, r.frontier_lsn)
                  for r in P.slot_delivery_report(spark, folder).collect()}
    assert got_report == expected_report


@pytest.mark.parametrize("query,sql", [
    ("replication_lag", P.REPLICATION_LAG_SQL),
    ("classify_errors", P.CLASSIFY_ERRORS_SQL),
])
def test_matches_reference_sql(spark, folder, query, sql):
    from tests.oracle import assert_same
    assert_same(getattr(P, query)(spark, folder), folder, sql)


def test_snapshot_positions_and_lag(spark, folder):
    def pos(text):
        if text is None:
            return None
        hi, _, lo = text.partition("/")
        return int(hi, 16) * 2**32 + int(lo, 16)

    expected = {}
    for r in pq.read_table(f"{folder}/slot_snapshots.parquet").to_pylist():
        cur, rst, conf = (pos(r[c]) for c in ("current_lsn", "restart_lsn",
                                               "confirmed_flush_lsn"))
        expected[(r["slot_name"], r["captured_at"].replace(tzinfo=None))] = (
            None if cur is None or rst is None else cur - rst,
            None if cur is None or conf is None else cur - conf)
    got = {(r.slot_name, r.captured_at): (r.retained_bytes, r.unflushed_bytes)
           for r in P.replication_lag(spark, folder).collect()}
    assert got == expected
    for r in P.normalize_snapshot_lsns(spark, folder).collect():
        if r.current_lsn is not None:
            assert r.current_text == M.lsn_text(r.current_lsn)
