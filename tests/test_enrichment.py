"""Enrichment joins against DuckDB SQL, boundaries and the late-row replay."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.oracle import assert_same
from tributary.operators import enrichment as E
from tributary.plans import enrichment as P


def _utc(ts):
    return ts.replace(tzinfo=None) if ts.tzinfo else ts


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.mark.parametrize("query,sql", [
    ("fact_session_join", P.FACT_SESSION_JOIN_SQL),
    ("attribution_join", P.ATTRIBUTION_JOIN_SQL),
    ("dimension_enrichment", P.DIMENSION_ENRICHMENT_SQL),
    ("enrichment_coverage", P.ENRICHMENT_COVERAGE_SQL),
    ("campaign_daily_value", P.CAMPAIGN_DAILY_VALUE_SQL),
])
def test_matches_reference_sql(spark, folder, query, sql):
    assert_same(getattr(P, query)(spark, folder), folder, sql)


def test_window_bounds_are_inclusive_and_every_match_is_kept(spark):
    # A made-up fact and sessions exactly on, and one second past, the window bounds.
    facts = spark.createDataFrame(
        [(1, "2024-03-04 10:00:00", 7, 1, 1, 1.0)],
        "event_id long, event_ts string, user_id long, customer_id long, product_id long, "
        "metric_value double").withColumn("event_ts", F.to_timestamp("event_ts"))
    sessions = spark.createDataFrame(
        [(7, 1, "2024-03-04 09:59:30", "web"), (7, 2, "2024-03-04 10:00:30", "app"),
         (7, 3, "2024-03-04 10:00:31", "web"), (8, 4, "2024-03-04 10:00:00", "web")],
        "user_id long, session_id long, session_ts string, session_channel string",
    ).withColumn("session_ts", F.to_timestamp("session_ts"))
    got = sorted(r.session_id for r in E.fact_session_join(facts, sessions).collect())
    assert got == [1, 2]


def test_bucket_width_does_not_change_the_result(spark, sf001):
    facts, sessions = P.facts(spark, sf001), P.sessions(spark, sf001)
    narrow = E.fact_session_join(facts, sessions, E.EnrichmentConfig(session_bucket_seconds=1))
    wide = E.fact_session_join(facts, sessions, E.EnrichmentConfig(session_bucket_seconds=3600))
    assert narrow.exceptAll(wide).count() == 0 and wide.exceptAll(narrow).count() == 0


def test_upsert_facts_keeps_latest_arrival(spark, folder):
    rows = pq.read_table(f"{folder}/fact_events.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["event_id"] is not None:
            best = latest.get(r["event_id"])
            if best is None or r["arrived_at"] > best:
                latest[r["event_id"]] = r["arrived_at"]
    got = P.upsert_facts(spark, folder).collect()
    keyed = [r for r in got if r.event_id is not None]
    assert len(keyed) == len(latest)
    assert all(_utc(r.arrived_at) == _utc(latest[r.event_id]) for r in keyed)
    assert len(got) - len(keyed) == sum(1 for r in rows if r["event_id"] is None)


def test_late_rows_match_a_row_by_row_replay(spark, sf001):
    cfg = E.DEFAULT_CONFIG
    streams = {
        "facts": ("fact_events", "event_ts", cfg.fact_watermark),
        "sessions": ("session_events", "session_ts", cfg.session_watermark),
        "attributions": ("attribution_events", "attribution_ts", cfg.attribution_watermark),
    }
    events = []
    for name, (table, col, delay) in streams.items():
        for r in pq.read_table(f"{sf001}/{table}.parquet").to_pylist():
            events.append((r["arrived_at"], name, r[col], delay))
    events.sort(key=lambda e: e[0])
    maxima: dict = {}
    expected = 0
    i = 0
    while i < len(events):
        j = i
        while j < len(events) and events[j][0] == events[i][0]:
            j += 1
        marks = [maxima[n] - d for n, (_, _, d) in streams.items() if n in maxima
                 for d in [d * 1e6]] if len(maxima) == 3 else None
        wm = min(marks) if marks else None
        for _, name, t, _ in events[i:j]:
            if wm is not None and t is not None and t.timestamp() * 1e6 < wm:
                expected += 1
        for _, name, t, _ in events[i:j]:
            if t is not None:
                maxima[name] = max(maxima.get(name, -1e30), t.timestamp() * 1e6)
        i = j
    assert P.late_rows_by_watermark(spark, sf001).count() == expected


def test_shuffle_joins_equal_broadcast_joins(spark, odd):
    from tributary.operators import joins as J
    broadcast = P.enrich_events(spark, odd).drop("processed_at")
    previous = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    limit = J.DEFAULT_BROADCAST_LIMIT_BYTES
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "-1")
    J.DEFAULT_BROADCAST_LIMIT_BYTES = 0
    try:
        facts = P.facts(spark, odd)
        shuffled = E.enrich_events(facts, P.sessions(spark, odd), P.attributions(spark, odd),
                                   P.customers(spark, odd), P.products(spark, odd)) \
            .drop("processed_at")
        plan = shuffled._jdf.queryExecution().executedPlan().toString()
        assert plan.count("SortMergeJoin") >= 4 and "BroadcastHashJoin" not in plan
        assert shuffled.exceptAll(broadcast).count() == 0
        assert broadcast.exceptAll(shuffled).count() == 0
    finally:
        J.DEFAULT_BROADCAST_LIMIT_BYTES = limit
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", previous)
        spark.conf.unset("spark.sql.adaptive.autoBroadcastJoinThreshold")
