"""The ledger's layers as named tables: their audit, rule counts and restarts."""

from __future__ import annotations

import os
import threading
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.plans import ledger as P
from tributary.session import job_folder
from tributary.streaming import ledger_job, ledger_tables


def counted(df) -> set:
    return {tuple(r) for r in df.select("rule", "layer", "action", "rows_checked", "rows_failed", "rows_unknown").collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_audit_against_the_layers_row_by_row(spark, request, folder):
    data = request.getfixturevalue(folder)
    want = defaultdict(lambda: defaultdict(float))
    for r in P.landing(spark, data).collect():
        want[r.source_file]["lines"] += 1
    for r in P.rejected_landing_lines(spark, data).collect():
        want[r.source_file]["rejected"] += 1
    for r in P.ingest_transactions(spark, data).collect():
        want[r.source_file]["no_transaction"] += r.transaction_id is None
        want[r.source_file]["no_customer"] += r.transaction_id is not None and r.customer_id is None
    seen = {}
    staged = P.staged_transactions(spark, data).collect()
    for r in sorted(staged, key=lambda r: (r.ingested_at, r.source_file.encode(), r.line_no)):
        of_file, place = want[r.source_file], (r.ingested_at, r.source_file, r.line_no)
        of_file["staged"] += 1
        of_file["staged_amount"] += r.amount or 0
        if seen.setdefault(r.transaction_id, place) != place:
            of_file["resent"] += 1
            of_file["resent_amount"] += r.amount or 0
    found = {r.source_file: r.asDict() for r in ledger_tables.ledger_audit_job(spark, data).collect()}
    assert found.keys() == want.keys()
    for name, row in found.items():
        for column in ("lines", "rejected", "no_transaction", "no_customer", "staged", "resent", "staged_amount", "resent_amount"):
            assert row[column] == pytest.approx(want[name][column]), (name, column)
        assert row["lines"] == row["rejected"] + row["no_transaction"] + row["no_customer"] + row["staged"]
    failed = {r.rule: r.rows_failed for r in P.expectation_report(spark, data).collect()}
    assert sum(r["negative_amounts"] for r in found.values()) == failed["non_negative_amount"]


LINES = [  # made up for the test
    '{"transaction_id": "a", "customer_id": "c", "amount": 5, "event_time": "2024-01-01T00:00:00Z"}',
    '{"transaction_id": "a", "customer_id": "c", "amount": 7}',
    '{"transaction_id": "b", "customer_id": "c", "amount": "much"}',
    '{"transaction_id": "b", "amount": -1}', '{"amount": null}', "[]", "", "{",
]


def land(spark, folder, name, lines):
    rows = spark.createDataFrame([(name, i, line) for i, line in enumerate(lines)], "source_file string, line_no int, line string")
    rows.withColumn("arrived_at", F.lit(f"2024-01-0{len(name)} 00:00:00").cast("timestamp")).select(
        *ledger_job.LANDING_SCHEMA.names).coalesce(1).write.mode("append").parquet(folder)


def test_tables_and_rule_counts_go_on_after_a_stop(spark, scratch_dir):
    work, database = job_folder(spark, "tables"), "ledger_restart"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{os.path.join(scratch_dir, 'tables')}'")
    for name in ("x", "yy"):
        land(spark, scratch_dir + "/erp_landing.parquet", name, LINES)
        lines = spark.readStream.schema(ledger_job.LANDING_SCHEMA).parquet(scratch_dir + "/erp_landing.parquet")
        ledger_tables.start_layers(lines, database, work)
    assert counted(ledger_tables.rule_counts(spark, work)) == counted(P.expectation_report(spark, scratch_dir))
    audit = ledger_tables.L.audit(spark.read.table(f"{database}.landed"), spark.read.table(f"{database}.staging"))
    assert sorted(map(tuple, audit.collect())) == [
        ("x", 8, 3, 1, 1, 3, 1, 1, 4, 1, 12.0, 7.0), ("yy", 8, 3, 1, 1, 3, 1, 1, 4, 3, 12.0, 12.0)]
    final = os.path.join(scratch_dir, "final")
    ledger_job.start_summary(spark.readStream.table(f"{database}.staging"), final, final + "_checkpoint").awaitTermination()
    assert set(ledger_job.read_summary(spark, final).collect()) == set(P.customer_daily_summary(spark, scratch_dir).collect())


def test_layers_side_by_side(spark, scratch_dir):
    work, database = job_folder(spark, "tables"), "ledger_running"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{os.path.join(scratch_dir, 'tables')}'")
    source = scratch_dir + "/erp_landing.parquet"
    land(spark, source, "x", LINES)
    queries = ledger_tables.start_layers(
        spark.readStream.schema(ledger_job.LANDING_SCHEMA).parquet(source), database, work, every="0 seconds")
    try:
        land(spark, source, "yy", LINES)
        for query in queries:
            query.processAllAvailable()
        assert spark.read.table(f"{database}.staging").count() == 6
    finally:
        for query in queries:
            query.stop()
        for thread in threading.enumerate():
            if thread.name == "query-records":
                thread.join()
    assert counted(ledger_tables.rule_counts(spark, work)) == counted(P.expectation_report(spark, scratch_dir))
