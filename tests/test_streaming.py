"""Streams equal batches: the ledger layers, the capture job, the upsert sink and the
enrichment jobs, fed several files one micro-batch at a time."""

from __future__ import annotations

import json
import os
import shutil
import time
from dataclasses import replace
from datetime import datetime, timezone

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tributary.operators import health as H
from tributary.plans import changelog as CP
from tributary.plans import enrichment as EP
from tributary.plans import ledger as LP
from tributary.sources.sinks import KeyedTable, append_batch
from tributary.streaming import cdc_capture, enrichment_job, ledger_job


def _bag(df):
    """Rows as a sorted list; doubles rounded, as sums depend on the order of addition."""
    def norm(v):
        return round(v, 6) if isinstance(v, float) else v
    return sorted((tuple(norm(v) for v in r) for r in df.collect()), key=str)


def _write_files(df, folder, parts, column):
    """Write ``df`` as ``parts`` files of consecutive ``column`` values, oldest first."""
    keys = sorted(r[0] for r in df.select(column).distinct().collect())
    size = -(-len(keys) // parts)
    groups = [keys[i * size:(i + 1) * size] for i in range(parts)]
    for i, group in enumerate(groups):
        df.filter(F.col(column).isin(group)).coalesce(1).write.mode("append").parquet(folder)
        for name in os.listdir(folder):
            path = os.path.join(folder, name)
            if name.endswith(".parquet") and os.stat(path).st_mtime > 1_700_000_000 + i:
                os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_ledger_job_equals_batch_and_resumes(spark, sf001, scratch_dir):
    landing = os.path.join(scratch_dir, "landing")
    _write_files(LP.landing(spark, sf001), landing, 3, "source_file")
    target = os.path.join(scratch_dir, "ledger")
    paths = ledger_job.run_ledger_job(spark, landing, target)
    batch = LP.customer_daily_summary(spark, sf001)
    assert _bag(ledger_job.read_summary(spark, paths.final)) == _bag(batch)
    ledger_job.run_ledger_job(spark, landing, target)
    assert _bag(ledger_job.read_summary(spark, paths.final)) == _bag(batch)
    report = {r.rule: r for r in ledger_job.read_expectations(spark, paths).collect()}
    expected = {r.rule: r for r in LP.expectation_report(spark, sf001).collect()}
    assert {k: tuple(v)[3:] for k, v in report.items()} == \
        {k: tuple(v)[3:] for k, v in expected.items()}
    quarantined = spark.read.parquet(paths.quarantine).drop("batch")
    assert _bag(quarantined) == _bag(LP.rejected_landing_lines(spark, sf001))


def _eventually(check, seconds=90):
    """Whether ``check`` holds before the time is up; tables may not exist at first."""
    end = time.monotonic() + seconds
    while time.monotonic() < end:
        try:
            if check():
                return True
        except AnalysisException:
            pass
        time.sleep(1)
    return False


def test_running_ledger_job_keeps_the_summary_current(spark, scratch_dir):
    landing, target = os.path.join(scratch_dir, "landing"), os.path.join(scratch_dir, "ledger")

    def land(number):
        line = json.dumps({"transaction_id": f"t{number}", "customer_id": "c", "amount": 5,
                           "event_time": "2024-03-04T10:00:00Z"})  # made up for the test
        spark.createDataFrame([(f"f{number}", 1, datetime(2024, 3, 5), line)], ledger_job.LANDING_SCHEMA) \
            .coalesce(1).write.mode("append").parquet(landing)

    def counted():
        return [r.transaction_count for r in ledger_job.read_summary(spark, paths.final).collect()]

    land(1)
    paths, queries = ledger_job.start_ledger_job(spark, landing, target, every="1 second")
    try:
        assert _eventually(lambda: counted() == [1])
        land(2)
        assert _eventually(lambda: counted() == [2])
        assert all(q.isActive for q in queries)
    finally:
        for q in queries:
            q.stop()
    land(3)
    ledger_job.run_ledger_job(spark, landing, target)
    assert counted() == [3]


def test_capture_job_numbers_across_batches(spark, sf001, scratch_dir):
    frames = CP.frames(spark, sf001).withColumn("_part", F.floor(F.col("seq") / 400))
    folder = os.path.join(scratch_dir, "frames")
    _write_files(frames.drop("_part").withColumn("_part", F.floor(F.col("seq") / 400)),
                 folder, 4, "_part")
    target = cdc_capture.run_capture_job(
        spark, folder, os.path.join(scratch_dir, "capture"), max_files_per_trigger=1)
    streamed = cdc_capture.read_events(spark, target).select("slot", "seq", "ack_id",
                                                             "partition_key")
    batch = CP.sequence_changes(spark, sf001).join(
        CP.route_changes(spark, sf001).select("slot", "seq", "partition_key"), ["slot", "seq"]) \
        .select("slot", "seq", "ack_id", "partition_key")
    assert _bag(streamed) == _bag(batch)


def test_upsert_sink_replay_is_a_no_op(spark, scratch_dir):
    table = KeyedTable(os.path.join(scratch_dir, "t"), ["k"])
    first = spark.createDataFrame([(1, "a"), (2, "b"), (None, "n")], "k long, v string")
    second = spark.createDataFrame([(2, "B"), (3, "c"), (None, "m")], "k long, v string")
    assert table.upsert(first, 0)
    assert table.upsert(second, 1)
    once = _bag(table.read(spark))
    assert not table.upsert(second, 1)
    assert _bag(table.read(spark)) == once
    assert sorted(once, key=str) == sorted([(1, "a"), (2, "B"), (3, "c"), (None, "n"),
                                            (None, "m")], key=str)


def test_merged_folders_hold_the_same_rows_and_free_space(spark, scratch_dir):
    plain, merged = (KeyedTable(os.path.join(scratch_dir, name), ["k"], ["o"], newest_by_order=True) for name in "pm")
    for i in range(24):
        batch = spark.createDataFrame([(i % 5, 100 - i, f"v{i}"), (None, i, "n")], "k long, o long, v string").coalesce(1)
        plain.upsert(batch, i)
        merged.upsert(batch, i)
        if i % 4 == 3:
            merged.merge(spark, fan=3)
    assert _bag(merged.read(spark)) == _bag(plain.read(spark))
    assert [r.v for r in plain.read(spark).filter("k = 0").collect()] == ["v0"]
    assert not merged.upsert(batch, 23)
    for folder in merged.replaced(spark):
        shutil.rmtree(folder)  # made by this test
    assert _bag(merged.read(spark)) == _bag(plain.read(spark))
    assert len([f for f in os.listdir(merged.path) if f.startswith("_")]) < 9 and merged.replaced(spark) == []


def test_a_new_checkpoint_keeps_what_earlier_runs_wrote(spark, scratch_dir):
    target, source = os.path.join(scratch_dir, "t"), os.path.join(scratch_dir, "in")
    table = KeyedTable(target, ["k"])

    def run(checkpoint: str) -> None:
        def handle(batch, batch_id):
            append_batch(batch, target + "-log", batch_id)
            table.upsert(batch, batch_id)

        (spark.readStream.schema("k long, v string").parquet(source).writeStream.foreachBatch(handle)
         .option("checkpointLocation", os.path.join(scratch_dir, checkpoint)).trigger(availableNow=True)
         .start().awaitTermination())

    spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string").write.parquet(source)
    run("first")
    spark.createDataFrame([(2, "B"), (3, "c")], "k long, v string").coalesce(1).write.mode("overwrite").parquet(source)
    run("second")
    assert _bag(table.read(spark)) == _bag(spark.createDataFrame([(1, "a"), (2, "B"), (3, "c")], "k long, v string"))
    assert spark.read.parquet(target + "-log").count() == 4


def _stream_inputs(spark, folder, scratch_dir):
    """Each input folder gets its table, then two far-future rows (made up for the test,
    with keys matching nothing) that push the watermarks past every real row."""
    streams = {}
    tables = {"facts": (EP.facts(spark, folder), lambda t: (-1, t, -1, None, None, None, t)),
              "sessions": (EP.sessions(spark, folder), lambda t: (-2, -2, t, None, t)),
              "attributions": (EP.attributions(spark, folder), lambda t: (-3, None, t, t))}
    for name, (df, row) in tables.items():
        path = os.path.join(scratch_dir, "in", name)
        parts = [df] + [spark.createDataFrame([row(datetime(2100, 1, d, tzinfo=timezone.utc))],
                                              df.schema) for d in (1, 2)]
        for i, part in enumerate(parts):
            part.coalesce(1).write.mode("append").parquet(path)
            for f in os.listdir(path):
                full = os.path.join(path, f)
                if f.endswith(".parquet") and os.stat(full).st_mtime > 1_700_000_000 + i:
                    os.utime(full, (1_700_000_000 + i, 1_700_000_000 + i))
        streams[name] = spark.readStream.schema(df.schema) \
            .option("maxFilesPerTrigger", "1").parquet(path)
    return (streams["facts"], streams["sessions"], streams["attributions"],
            EP.customers(spark, folder), EP.products(spark, folder))


def test_enrichment_append_job_equals_batch(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "appended")
    records = os.path.join(scratch_dir, "records")
    enrichment_job.run_append_job(spark, *_stream_inputs(spark, sf0001, scratch_dir),
                                  target=target, checkpoint=os.path.join(scratch_dir, "ck"),
                                  records_path=records)
    columns = [c for c in enrichment_job.SIMPLE_COLUMNS if c != "processed_at"]
    batch = EP.enrich_events(spark, sf0001).select(*columns)
    assert _bag(spark.read.parquet(target).select(*columns)) == _bag(batch)
    events = spark.read.parquet(records)
    kinds = {r.event_type for r in events.collect()}
    assert {"started", "progress", "terminated"} <= kinds
    assert H.progress_metrics(events).count() == events.filter("event_type = 'progress'").count()


@pytest.mark.parametrize("release", [True, False])
def test_running_append_job_records_events_and_releases_rows_when_idle(spark, scratch_dir, release):
    """Two facts without a session: the later one moves the watermark past the earlier one's
    window, but only a batch without input can release it, as nothing else arrives."""
    day = [datetime(2024, 3, d, tzinfo=timezone.utc) for d in (4, 6)]
    rows = {"facts": ("event_id long, event_ts timestamp, user_id long, customer_id long, product_id long, "
                      "metric_value double, arrived_at timestamp", [(i, t, 1, None, None, 1.0, t) for i, t in enumerate(day)]),
            "sessions": ("user_id long, session_id long, session_ts timestamp, session_channel string, "
                         "arrived_at timestamp", [(2, 1, day[1], "web", day[1])]),
            "attributions": ("event_id long, campaign_id long, attribution_ts timestamp, arrived_at timestamp",
                             [(9, 1, day[1], day[1])])}
    streams = []
    for name, (schema, values) in rows.items():
        folder = os.path.join(scratch_dir, name)
        spark.createDataFrame(values, schema).coalesce(1).write.parquet(folder)
        streams.append(spark.readStream.schema(schema).parquet(folder))
    customers = spark.createDataFrame([], "customer_id long, customer_segment string, customer_status string")
    products = spark.createDataFrame([], "product_id long, product_category string, product_family string, list_price double")
    target, records = os.path.join(scratch_dir, "out"), os.path.join(scratch_dir, "records")
    config = replace(enrichment_job.DEFAULT_CONFIG, trigger_seconds=1, shuffle_partitions=2, emit_idle_outer_rows=release)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    query = enrichment_job.run_append_job(spark, *streams, customers, products, target, os.path.join(scratch_dir, "ck"),
                                          records, config, available_now=False)
    try:
        assert spark.conf.get("spark.sql.shuffle.partitions") == before
        assert _eventually(lambda: spark.read.parquet(records).where("event_type = 'progress'").count() > 0)
        released = _eventually(lambda: spark.read.parquet(target).count() == 1, 60 if release else 8)
        assert released == release
        assert query.isActive
    finally:
        query.stop()
    assert _eventually(lambda: spark.read.parquet(records).where("event_type = 'terminated'").count() == 1)


def test_enrichment_upsert_job_keeps_one_row_per_event(spark, sf0001, scratch_dir):
    target = os.path.join(scratch_dir, "upserted")
    enrichment_job.run_upsert_job(spark, *_stream_inputs(spark, sf0001, scratch_dir),
                                  target=target, checkpoint=os.path.join(scratch_dir, "ck"))
    got = enrichment_job.read_upsert_target(spark, target).drop("processed_at")
    batch = EP.enrich_events(spark, sf0001).drop("processed_at")
    keyed = got.filter("event_id IS NOT NULL")
    assert keyed.count() == keyed.select("event_id").distinct().count() == \
        batch.filter("event_id IS NOT NULL").select("event_id").distinct().count()
    assert got.exceptAll(batch).count() == 0
    assert got.filter("event_id IS NULL").count() == batch.filter("event_id IS NULL").count()


def test_redelivered_frames_are_dropped_on_a_stream(spark, sf001, scratch_dir):
    from tributary.operators import changelog as C
    folder = os.path.join(scratch_dir, "frames")
    frames = CP.frames(spark, sf001)
    _write_files(frames.withColumn("_part", F.floor(F.col("seq") / 500)), folder, 3, "_part")
    stream = spark.readStream.schema(frames.schema).option("maxFilesPerTrigger", "1") \
        .parquet(folder)
    deduped = C.dedup_redelivery_stream(C.decode_frames(stream, keep=["captured_at"]),
                                        delay="365 days")
    out = os.path.join(scratch_dir, "dedup")
    query = (deduped.select("slot", "lsn", "payload_sha256").writeStream
             .option("checkpointLocation", os.path.join(scratch_dir, "ck"))
             .trigger(availableNow=True).format("parquet").start(out))
    query.awaitTermination()
    batch = CP.dedup_redelivery(spark, sf001).select("slot", "lsn", "payload_sha256")
    assert _bag(spark.read.parquet(out)) == _bag(batch)


def test_lines_are_read_once_with_remembered_fields(spark, scratch_dir):
    from tributary.sources.landing import ingest_lines
    landing, out = os.path.join(scratch_dir, "json"), os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    # Made-up landed transactions, one file per arrival.
    files = ['broken\n', '{"transaction_id": "T1", "amount": 10.50, "a.b": 1, "Amount": 2, "line": 3}\n{"transaction_id": "T2"}\n',
             '{"transaction_id": 3, "amount": "1,2", "extra": true}\nnot json\n']
    for i, text in enumerate(files):
        with open(os.path.join(landing, f"{i}.json"), "w") as fh:
            fh.write(text)
        lines = spark.readStream.text(landing).withColumnRenamed("value", "line")
        ingest_lines(lines, out, os.path.join(scratch_dir, "ck")).awaitTermination()
    rows = spark.read.option("mergeSchema", "true").parquet(out).drop("batch")
    assert {f.name: f.dataType.simpleString() for f in rows.schema} == {
        "Amount": "double", "a.b": "bigint", "line": "string", "line_kind": "string", "transaction_id": "string"}
    assert sorted((r.transaction_id or "", r.line_kind) for r in rows.collect()) == [
        ("", "malformed"), ("", "malformed"), ("3", "object"), ("T1", "object"), ("T2", "object")]
    assert rows.filter("line LIKE '%extra%'").count() == 1


def test_first_of_many_files_names_the_columns(spark, scratch_dir):
    """Made-up landed transactions; all files come in one batch."""
    from tributary.sources.landing import ingest_lines
    landing, out = os.path.join(scratch_dir, "json"), os.path.join(scratch_dir, "out")
    os.makedirs(landing)
    for name, text in {"a": "broken", "b": '{"transaction_id": "T1"}', "c": '{"transaction_id": 2, "extra": 1}'}.items():
        with open(os.path.join(landing, f"{name}.json"), "w") as fh:
            fh.write(text + "\n")
    lines = spark.readStream.text(landing).select(F.col("value").alias("line"), F.col("_metadata.file_name").alias("place"))
    ingest_lines(lines, out, os.path.join(scratch_dir, "ck"), file="place").awaitTermination()
    rows = spark.read.parquet(out).drop("batch")
    assert set(rows.columns) == {"line", "line_kind", "transaction_id"}
    assert sorted(r.transaction_id or "" for r in rows.collect()) == ["", "2", "T1"]


@pytest.mark.parametrize("job, table", [("landed_records_job", "records"), ("ledger_layered_job", "raw")])
def test_landed_files_share_a_batch(spark, sf0001, scratch_dir, monkeypatch, job, table):
    lines = spark.read.parquet(os.path.join(sf0001, "erp_landing.parquet")).limit(60)
    lines.repartition(3).write.parquet(os.path.join(scratch_dir, "erp_landing.parquet"))
    work = os.path.join(scratch_dir, "work")
    monkeypatch.setattr(ledger_job, "job_folder", lambda *_: work)
    assert getattr(ledger_job, job)(spark, scratch_dir).count() > 0
    assert len([n for n in os.listdir(os.path.join(work, table)) if n.startswith("batch=")]) == 1
