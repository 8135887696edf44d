"""Stream-health metrics against a plain-Python reading of the listener records."""

from __future__ import annotations

import json
import re
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from tributary.plans import health as P

NUMBER = re.compile(r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?")


def _num(v):
    if isinstance(v, bool):
        return 0.0
    if isinstance(v, (int, float)):
        return float(v)
    return float(v) if isinstance(v, str) and NUMBER.fullmatch(v) else 0.0


def _trunc(v):
    if isinstance(v, bool):
        return 0
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    return int(Decimal(v)) if isinstance(v, str) and NUMBER.fullmatch(v) else 0


def model(folder):
    out = []
    for r in pq.read_table(f"{folder}/query_events.parquet").to_pylist():
        if r["event_type"] != "progress":
            continue
        try:
            b = json.loads(r["body"])
        except ValueError:
            continue
        if not isinstance(b, dict):
            continue
        sources = b.get("sources") if isinstance(b.get("sources"), list) else []
        raw_in = 0.0
        for s in sources:
            raw_in += _num(s.get("inputRowsPerSecond")) if isinstance(s, dict) else 0.0
        raw_proc = _num(b.get("processedRowsPerSecond"))
        dm = b.get("durationMs")
        ops = b.get("stateOperators") if isinstance(b.get("stateOperators"), list) else []
        out.append(dict(
            query_name=b.get("name"), query_id=b.get("id"), run_id=b.get("runId"),
            batch_id=_trunc(b.get("batchId")), recorded_at=r["recorded_at"],
            input_rows_per_second=round(raw_in, 3), processed_rows_per_second=round(raw_proc, 3),
            trigger_execution_ms=_trunc(dm.get("triggerExecution")) if isinstance(dm, dict) else 0,
            state_rows_total=sum(_trunc(o.get("numRowsTotal")) if isinstance(o, dict) else 0
                                 for o in ops),
            backlog=raw_in > raw_proc))
    streak = {}
    for m in sorted((m for m in out if m["query_name"] is not None),
                    key=lambda m: (m["query_name"], m["recorded_at"], m["batch_id"])):
        streak[m["query_name"]] = streak.get(m["query_name"], 0) + 1 if m["backlog"] else 0
        m["backlog_streak"] = streak[m["query_name"]]
    return out


KEYS = ("query_name", "query_id", "run_id", "batch_id", "input_rows_per_second",
        "processed_rows_per_second", "trigger_execution_ms", "state_rows_total")


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def _bag(rows, keys):
    from collections import Counter
    return Counter(tuple(r[k] for k in keys) for r in rows)


def test_metrics_streaks_and_alerts(spark, folder):
    expected = model(folder)
    got = [r.asDict() for r in P.progress_metrics(spark, folder).collect()]
    assert _bag(got, KEYS) == _bag(expected, KEYS)
    named = [m for m in expected if m["query_name"] is not None]
    got_streaks = [r.asDict() for r in P.backlog_streak(spark, folder).collect()]
    assert _bag(got_streaks, KEYS + ("backlog_streak",)) == \
        _bag(named, KEYS + ("backlog_streak",))
    alerts = [m for m in named if m["trigger_execution_ms"] > 45000 or m["backlog_streak"] >= 6]
    got_alerts = P.stream_alerts(spark, folder).collect()
    assert len(got_alerts) == len(alerts)
    assert all(a.latency_breach == (a.trigger_execution_ms > 45000) for a in got_alerts)
    assert P.stream_health_job(spark, folder).count() == len(alerts)


def test_quantiles_are_group_values_near_the_exact_rank(spark, folder):
    import math
    by_query = {}
    for m in model(folder):
        by_query.setdefault(m["query_name"], []).append(m["trigger_execution_ms"])
    for r in P.trigger_time_quantiles(spark, folder).collect():
        values = sorted(by_query[r.query_name])
        n = len(values)
        assert r.records == n and r.max_ms == values[-1]
        for q, got in ((0.5, r.p50_ms), (0.95, r.p95_ms), (0.99, r.p99_ms)):
            exact = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - exact) for k in ranks) <= max(1, 0.01 * n)


def test_run_status_and_reruns(spark, folder):
    runs = P.run_status(spark, folder).collect()
    assert all(r.status in ("running", "failed", "stopped") for r in runs)
    assert all((r.status == "running") == (r.terminated_at is None) for r in runs)
    for r in P.rerun_batches(spark, folder).collect():
        assert r.runs >= 2 and r.records >= r.runs


def test_streaks_do_not_depend_on_range_width(spark, sf001):
    from tributary.operators import health as H
    metrics = H.progress_metrics(P.records(spark, sf001), keep_raw_rates=True)
    narrow = H.backlog_streak(metrics, range_seconds=30)
    wide = H.backlog_streak(metrics, range_seconds=10**7)
    assert narrow.exceptAll(wide).count() == 0 and wide.exceptAll(narrow).count() == 0
