"""Reports on how things came about, against row-by-row models."""

from __future__ import annotations

import json
import os
from bisect import bisect_left
from collections import defaultdict
from datetime import datetime, timedelta, timezone

import pytest

from tributary.operators.enrichment import as_of_arrival
from tributary.operators.health import input_rows_by_source
from tributary.plans import changelog as CP
from tributary.plans import enrichment as EP
from tributary.plans import ledger as LP
from tributary.streaming import enrichment_job, ledger_job

FOLDERS = pytest.mark.parametrize("folder", ["sf0001", "odd"])
SECOND = timedelta(seconds=1)


def rows(df):
    return [r.asDict() for r in df.collect()]


@FOLDERS
def test_every_state_of_the_summary(spark, request, folder):
    data = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in rows(LP.staged_transactions(spark, data)):
        groups[r["customer_id"], r["event_date"]].append(r)
    want = {}
    for key, group in groups.items():
        for n, at in enumerate(sorted({r["ingested_at"] for r in group}), 1):
            known = [r for r in group if r["ingested_at"] <= at]
            amounts = [r["amount"] for r in known if r["amount"] is not None]
            want[*key, at] = (n, len(known), pytest.approx(sum(amounts)) if amounts else None,
                              max(r["event_time"] for r in known), any(a >= 1000 for a in amounts) if amounts else None)
    found = rows(ledger_job.daily_summary_history(spark, data))
    assert {tuple(r.values())[:3]: tuple(r.values())[3:] for r in found} == want
    assert len(found) == len(want)


def test_history_goes_on_in_later_batches(spark, sf0001, scratch_dir):
    staged, source = LP.staged_transactions(spark, sf0001).persist(), os.path.join(scratch_dir, "staged")
    times = sorted({r[0] for r in staged.select("ingested_at").distinct().collect()})
    middle = times[len(times) // 2]
    for part in (staged.filter(staged.ingested_at < middle), staged.filter(staged.ingested_at >= middle)):
        part.coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema(staged.schema).parquet(source)
        ledger_job.start_history(stream, os.path.join(scratch_dir, "h"), os.path.join(scratch_dir, "ck")).awaitTermination()
    found = rows(spark.read.parquet(os.path.join(scratch_dir, "h", "revisions")).drop("batch"))
    whole = rows(ledger_job.daily_summary_history(spark, sf0001))
    order = lambda r: (r["customer_id"], r["event_date"], r["revision"])
    for a, b in zip(sorted(found, key=order), sorted(whole, key=order), strict=True):
        assert {**a, "total_amount": None} == {**b, "total_amount": None}
        assert a["total_amount"] == pytest.approx(b["total_amount"])


@FOLDERS
def test_fields_as_they_first_came(spark, request, folder):
    data = request.getfixturevalue(folder)
    seen, first = defaultdict(list), None
    for r in rows(LP.landing(spark, data)):
        try:
            pairs = json.loads(r["line"], object_pairs_hook=lambda p: ("object", p), parse_float=lambda t: ("decimal",))
        except ValueError:
            continue
        if not isinstance(pairs, tuple) or pairs[0] != "object":
            continue
        at = (r["arrived_at"], r["source_file"])
        first = min(first or at[0], at[0])
        kinds = {str: "string", bool: "boolean", type(None): "null", list: "array", int: "integer"}
        for pair in {(k, v[0] if isinstance(v, tuple) else kinds[type(v)]) for k, v in pairs[1]}:
            seen[pair].append(at)
    found = rows(LP.landing_schema_history(spark, data))
    assert {tuple(r.values()) for r in found} == {(*k, *min(v), len(v), min(v)[0] == first) for k, v in seen.items()}
    assert len(found) == len(seen)


@FOLDERS
def test_release_of_unmatched_facts(spark, request, folder):
    data = request.getfixturevalue(folder)
    facts, sessions, attributions = (rows(f(spark, data)) for f in (EP.facts, EP.sessions, EP.attributions))
    arrivals = sorted([(r["arrived_at"], i, r[ts]) for i, (table, ts) in enumerate(
        ((facts, "event_ts"), (sessions, "session_ts"), (attributions, "attribution_ts"))) for r in table], key=lambda a: a[:2])
    greatest, steps, delays = [None] * 3, [], (30, 30, 45)
    for at, i, ts in arrivals:
        if ts is not None:
            greatest[i] = max(greatest[i] or ts, ts)
        if None not in greatest:
            steps.append((min(g - d * SECOND for g, d in zip(greatest, delays)), at))
    marks, times = [s[0] for s in steps], [a[0] for a in arrivals]
    by_user, by_event = defaultdict(list), defaultdict(list)
    for r in sessions:
        by_user[r["user_id"]].append(r["session_ts"])
    for r in attributions:
        by_event[r["event_id"]].append(r["attribution_ts"])
    want = []
    for f in facts:
        ts = f["event_ts"]
        if ts is None:
            continue
        session = f["user_id"] is not None and any(abs(s - ts) <= 30 * SECOND for s in by_user[f["user_id"]])
        attribution = f["event_id"] is not None and any(ts <= a <= ts + 45 * SECOND for a in by_event[f["event_id"]])
        if session and attribution:
            continue
        end = ts + (30 if attribution else 45) * SECOND
        at = bisect_left(marks, end + timedelta(microseconds=1))
        idle = max(steps[at][1], f["arrived_at"]) if at < len(steps) else None
        after = bisect_left(times, idle + timedelta(microseconds=1)) if idle else len(times)
        want.append((f["event_id"], ts, f["user_id"], f["arrived_at"], end, idle, times[after] if after < len(times) else None))
    found = [tuple(r.values()) for r in rows(EP.unmatched_release_times(spark, data))]
    assert sorted(found, key=str) == sorted(want, key=str) and len(want) > 5


@FOLDERS
def test_customers_as_known_at_arrival(spark, request, folder):
    data = request.getfixturevalue(folder)
    known = defaultdict(list)
    for r in rows(EP.customers(spark, data)):
        order = (r["updated_at"], *[(r[c] is not None, (r[c] or "").encode()) for c in ("customer_segment", "customer_status")])
        known[r["customer_id"]].append((order, (r["customer_segment"], r["customer_status"], r["updated_at"])))
    want = []
    for f in rows(EP.facts(spark, data)):
        current = [k for k in known[f["customer_id"]] if k[0][0] <= f["arrived_at"]] if f["customer_id"] is not None else []
        want.append((*f.values(), *(max(current)[1] if current else (None,) * 3)))
    found = [tuple(r.values()) for r in rows(enrichment_job.current_customer_job(spark, data))]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_facts_are_read_once_to_find_their_customers(spark, sf0001):
    found = as_of_arrival(EP.facts(spark, sf0001), EP.customers(spark, sf0001))
    plan = found._jdf.queryExecution().optimizedPlan().toString().splitlines()
    assert sum("Relation" in line and "metric_value" in line for line in plan) == 1


def test_customers_that_change_often(spark):
    """Versions made up for the test: many days apart, and several at one time."""
    at = lambda hours: datetime(2024, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)
    versions = [(1, f"s{h:04}", None, at(h)) for h in range(0, 6000, 7)] + [(1, None, "late", at(7)), (2, None, "a", at(3)), (2, None, "b", at(3))]
    facts = [(1, at(h), at(h - h % 7), f"s{h - h % 7:04}", None) for h in range(0, 5990, 11)] + [
        (2, at(3), at(3), None, "b"), (2, at(2), None, None, None), (3, at(9), None, None, None), (None, at(9), None, None, None)]
    found = as_of_arrival(spark.createDataFrame([f[:2] for f in facts], "customer_id long, arrived_at timestamp"), spark.createDataFrame(
        versions, "customer_id long, customer_segment string, customer_status string, updated_at timestamp"))
    want = spark.createDataFrame(facts, "customer_id long, arrived_at timestamp, u timestamp, s string, t string").select("customer_id", "arrived_at", "s", "t", "u")
    assert sorted(map(tuple, found.collect()), key=str) == sorted(map(tuple, want.collect()), key=str)


def test_new_customer_rows_count_while_the_job_runs(spark, scratch_dir):
    source, customers, target = (os.path.join(scratch_dir, n) for n in ("facts", "customers", "out"))
    day = lambda n: datetime(2024, 3, n, tzinfo=timezone.utc)

    def arrive(number, segment):
        spark.createDataFrame([(1, segment, None, day(number))], "customer_id long, customer_segment string, "
                              "customer_status string, updated_at timestamp").write.mode("append").parquet(customers)
        spark.createDataFrame([(number, 1, day(number + 1))], schema).coalesce(1).write.mode("append").parquet(source)

    schema = "event_id long, customer_id long, arrived_at timestamp"
    arrive(1, "first")
    query = enrichment_job.start_current_customers(
        spark.readStream.schema(schema).parquet(source), lambda: spark.read.parquet(customers), target,
        os.path.join(scratch_dir, "ck"), {"processingTime": "1 second"})
    try:
        query.processAllAvailable()
        arrive(5, "second")
        query.processAllAvailable()
    finally:
        query.stop()
    assert {r.event_id: r.customer_segment for r in spark.read.parquet(target).collect()} == {1: "first", 5: "second"}


@FOLDERS
def test_monitoring_accounts_for_every_row(spark, request, folder):
    data = request.getfixturevalue(folder)
    found = {r.source_table: r for r in enrichment_job.monitored_enrichment_job(spark, data).collect()}
    assert {k: r.input_rows for k, r in found.items()} == {
        name: spark.read.parquet(f"{data}/{name}.parquet").count() for name in ("fact_events", "session_events", "attribution_events")}
    assert all(r.batches > 0 for r in found.values())


def test_files_share_a_batch(spark, sf0001, scratch_dir):
    facts, sizes = EP.facts(spark, sf0001), []
    facts.repartition(3).write.parquet(os.path.join(scratch_dir, "fact_events.parquet"))
    stream = enrichment_job.table_stream(spark, scratch_dir, facts, "fact_events")
    stream.writeStream.trigger(availableNow=True).option("checkpointLocation", os.path.join(scratch_dir, "ck")).foreachBatch(
        lambda batch, _: sizes.append(batch.count())).start().awaitTermination()
    assert sizes == [facts.count()]


@FOLDERS
def test_stalled_slots(spark, request, folder):
    data = request.getfixturevalue(folder)
    position = lambda t: None if t is None else int(t.split("/")[0], 16) << 32 | int(t.split("/")[1], 16)
    slots = defaultdict(list)
    for r in rows(CP.snapshots(spark, data)):
        slots[r["slot_name"]].append(r)
    want = []
    for name, snapshots in slots.items():
        best = stall = None
        for r in sorted(snapshots, key=lambda r: r["captured_at"]) + [None]:
            confirmed = r and position(r["confirmed_flush_lsn"])
            if r is None or (confirmed is not None and (best is None or confirmed > best)):
                if stall and stall[1]:
                    start, run = stall
                    kept = [position(s["current_lsn"]) - position(s["restart_lsn"]) for s in run if s["restart_lsn"]]
                    want.append((name, start["captured_at"], r and r["captured_at"], best, len(run), sum(s["active"] is False for s in run),
                                 max(position(s["current_lsn"]) for s in run) - position(start["current_lsn"]), max(kept, default=None)))
                best, stall = confirmed, (r, [])
            elif stall:
                stall[1].append(r)
    found = [tuple(r.values()) for r in rows(CP.slot_stalls(spark, data))]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_monitoring_goes_on_after_a_stop(spark, sf0001, scratch_dir):
    tables = {"facts": EP.facts(spark, sf0001), "sessions": EP.sessions(spark, sf0001), "links": EP.attributions(spark, sf0001)}
    path = lambda name: os.path.join(scratch_dir, name)
    for _ in range(2):
        for name, df in tables.items():
            df.coalesce(1).write.mode("append").parquet(path(name))
        enrichment_job.run_append_job(
            spark, *[spark.readStream.schema(df.schema).parquet(path(name)) for name, df in tables.items()],
            EP.customers(spark, sf0001), EP.products(spark, sf0001), path("out"), path("ck"), path("records"))
    found = input_rows_by_source(spark.read.parquet(path("records")), {name: path(name) for name in [*tables, "none"]}).collect()
    assert {r.source_table: r.input_rows for r in found} == {"none": 0, **{name: 2 * df.count() for name, df in tables.items()}}
