"""The click-stream enrichment jobs on Structured Streaming.

Facts are joined with sessions of the same user within the session window, then with
attributions of the same event from the event time to the attribution window after it
(two stream-stream left outer joins bounded by watermarks), then with the customer and
product dimensions (stream-static joins). The full job upserts the sixteen columns by
``event_id``; the simple job appends eleven columns and records listener events.

Between the two stream-stream joins ``session_ts`` is carried as microseconds, so only
the fact's event time drives the second join's watermark (Spark allows one event-time
column per join input), and it is restored as a timestamp at the end.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators.enrichment import (
    ATTRIBUTION_COLUMNS, DEFAULT_CONFIG, ENRICHED_COLUMNS, FACT_COLUMNS, SESSION_COLUMNS,
    SIMPLE_COLUMNS, EnrichmentConfig, add_dimensions, as_of_arrival)
from tributary.operators.health import input_rows_by_source
from tributary.plans import enrichment as plans
from tributary.session import job_folder, path_join
from tributary.sources.sinks import KeyedTable, append_batch, merge_while_running
from tributary.sources.tables import BATCH_BYTES
from tributary.streaming.listener import RecordingListener

# Width of the time buckets over which the sessions and facts of one user spread.
SESSION_BUCKET_SECONDS = 300


def _interval(seconds: float) -> str:
    return f"INTERVAL {int(seconds * 1000)} MILLISECONDS"


_RUNTIME_KEYS = ("spark.sql.shuffle.partitions",
                 "spark.sql.streaming.noDataMicroBatches.enabled")


def apply_runtime_settings(spark: SparkSession, config: EnrichmentConfig) -> dict:
    """Shuffle width of the stateful joins (fixed by the first run's checkpoint) and whether
    idle input releases outer rows. Returns the previous values for :func:`restore`."""
    previous = {k: spark.conf.get(k, None) for k in _RUNTIME_KEYS}
    if config.shuffle_partitions:
        spark.conf.set("spark.sql.shuffle.partitions", str(config.shuffle_partitions))
    spark.conf.set("spark.sql.streaming.noDataMicroBatches.enabled",
                   "true" if config.emit_idle_outer_rows else "false")
    return previous


def restore(spark: SparkSession, previous: dict) -> None:
    for key, value in previous.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


# A dimension as it is, or a function that reads it anew. A running job only sees rows added to a
# dimension when it gets such a function.
Dimension = DataFrame | Callable[[], DataFrame]


def _now(dimension: Dimension) -> DataFrame:
    return dimension() if callable(dimension) else dimension


def enriched_batch(joined: DataFrame, customers: Dimension, products: Dimension) -> DataFrame:
    """The sixteen columns of a micro-batch of joined rows, with the dimensions as they are now."""
    return add_dimensions(joined, _now(customers), _now(products)).withColumn(
        "processed_at", F.current_timestamp()).select(*ENRICHED_COLUMNS)


def joined_stream(facts: DataFrame, sessions: DataFrame, attributions: DataFrame,
                  config: EnrichmentConfig = DEFAULT_CONFIG) -> DataFrame:
    """Streaming facts with their sessions and attributions."""
    facts = facts.select(*FACT_COLUMNS)
    # A fact without event time can match nothing and would never pass a watermark. The joins ask for
    # an event time on the fact's side alone, so they let go of such a fact at once, unmatched.
    f = facts.withWatermark("event_ts", f"{config.fact_watermark} seconds")
    s = sessions.select("user_id", *SESSION_COLUMNS) \
        .withWatermark("session_ts", f"{config.session_watermark} seconds")
    a = attributions.select("event_id", *ATTRIBUTION_COLUMNS) \
        .withWatermark("attribution_ts", f"{config.attribution_watermark} seconds")

    # Both sides also match on a time bucket, so the state of a busy user spreads over many
    # partitions. A session is copied into each bucket its window touches (at most two). Facts
    # without a user match nothing and spread by event.
    w = config.session_window
    width = int(max(SESSION_BUCKET_SECONDS, 2 * w) * 1_000_000)
    reach = int(w * 1_000_000)
    session_us = F.unix_micros("session_ts")
    buckets = F.sequence(F.floor((session_us - reach) / width), F.floor((session_us + reach) / width))
    f = f.withColumn("bucket", F.floor(F.unix_micros("event_ts") / width)).withColumn(
        "spread", F.when(F.col("user_id").isNull(), F.xxhash64(*FACT_COLUMNS)).otherwise(F.lit(0)))
    s = s.where("user_id IS NOT NULL AND session_ts IS NOT NULL").select(
        F.col("user_id").alias("s_user_id"), *SESSION_COLUMNS, F.explode(buckets).alias("s_bucket"),
        F.lit(0).cast("long").alias("s_spread"))
    fs = f.alias("f").join(
        s.alias("s"),
        F.expr(f"f.event_ts IS NOT NULL AND f.user_id = s.s_user_id AND f.bucket = s.s_bucket AND f.spread = s.s_spread "
               f"AND s.session_ts BETWEEN "
               f"f.event_ts - {_interval(w)} AND f.event_ts + {_interval(w)}"),
        "leftOuter")
    fs = fs.select(*[F.col(f"f.{c}") for c in FACT_COLUMNS], "session_id",
                   F.unix_micros("session_ts").alias("_session_us"), "session_channel")

    aw = config.attribution_window
    fsa = fs.alias("l").join(
        a.select(F.col("event_id").alias("a_event_id"), *ATTRIBUTION_COLUMNS).alias("a"),
        F.expr(f"l.event_ts IS NOT NULL AND l.event_id = a.a_event_id AND a.attribution_ts BETWEEN "
               f"l.event_ts AND l.event_ts + {_interval(aw)}"),
        "leftOuter")
    return fsa.select(*[F.col(f"l.{c}") for c in FACT_COLUMNS], "session_id",
                        F.timestamp_micros("_session_us").alias("session_ts"),
                        "session_channel", "campaign_id", "attribution_ts")


def _start(spark: SparkSession, writer, config: EnrichmentConfig):
    """Start a query under the job's settings. It keeps them; the session gets its own back."""
    previous = apply_runtime_settings(spark, config)
    try:
        return writer.start()
    finally:
        restore(spark, previous)


def _writer(df: DataFrame, name: str, checkpoint: str, config: EnrichmentConfig,
            available_now: bool):
    writer = (df.writeStream.queryName(name).option("checkpointLocation", checkpoint)
              .outputMode("append"))
    if available_now:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{config.trigger_seconds} seconds")


def run_upsert_job(spark: SparkSession, facts: DataFrame, sessions: DataFrame,
                   attributions: DataFrame, customers: Dimension, products: Dimension,
                   target: str, checkpoint: str, config: EnrichmentConfig = DEFAULT_CONFIG,
                   available_now: bool = True):
    """Upsert enriched rows by ``event_id`` into the keyed table at ``target``.

    Empty batches are skipped; the first batch creates the table; later ones replace every
    column of matching keys and insert the rest; nothing is deleted. A key enriched into
    several rows keeps one of them. Replayed batches are recognised by id and skipped.
    Returns the started query (already finished when ``available_now``).
    """
    table = upsert_target(target)
    stream = joined_stream(facts, sessions, attributions, config)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            if not batch.isEmpty():
                table.upsert(enriched_batch(batch, customers, products), batch_id)
        finally:
            batch.unpersist()

    query = _start(spark, _writer(stream, "enrichment_upsert", checkpoint, config, available_now)
                   .foreachBatch(upsert), config)
    if available_now:
        query.awaitTermination()
        table.merge(spark)
    else:
        merge_while_running(table, query)
    return query


def upsert_target(target: str) -> KeyedTable:
    return KeyedTable(target, ["event_id"], order_by=[c for c in ENRICHED_COLUMNS if c != "processed_at"])


def read_upsert_target(spark: SparkSession, target: str) -> DataFrame | None:
    return upsert_target(target).read(spark)


def run_append_job(spark: SparkSession, facts: DataFrame, sessions: DataFrame,
                   attributions: DataFrame, customers: Dimension, products: Dimension,
                   target: str, checkpoint: str, records_path: str,
                   config: EnrichmentConfig = DEFAULT_CONFIG, available_now: bool = True):
    """Append the eleven-column enrichment to the Parquet table at ``target``.

    Each batch lands in a folder of its own, so one that is repeated after a restart adds no
    duplicates. Start, progress and termination events of the query are recorded
    at ``records_path``, once per trigger interval while it runs.
    """
    listener = RecordingListener(records_path)
    spark.streams.addListener(listener)
    stream = joined_stream(facts, sessions, attributions, config)

    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(enriched_batch(batch, customers, products).select(*SIMPLE_COLUMNS), target, batch_id)

    try:
        query = _start(spark, _writer(stream, "enrichment_append", checkpoint, config, available_now)
                       .foreachBatch(append), config)
    except Exception:
        spark.streams.removeListener(listener)
        raise
    records = listener.follow(spark, query, config.trigger_seconds)
    if available_now:
        try:
            query.awaitTermination()
        finally:
            records.join()
    return query


def table_stream(spark: SparkSession, data_dir: str, table: DataFrame, name: str) -> DataFrame:
    """``<data_dir>/<name>.parquet`` as a stream, with the columns of ``table``, in batches of many files."""
    reader = spark.readStream.schema(table.schema).option("basePath", data_dir).option("maxBytesPerTrigger", str(BATCH_BYTES))
    return reader.parquet(path_join(data_dir, f"{name}.parquet*"))


def monitored_enrichment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Did the enrichment read every row of its inputs, by its own monitoring records?"""
    work = job_folder(spark, "monitored_enrichment")
    tables = {"fact_events": plans.facts(spark, data_dir), "session_events": plans.sessions(spark, data_dir),
              "attribution_events": plans.attributions(spark, data_dir)}
    records = path_join(work, "query_events")
    run_append_job(spark, *[table_stream(spark, data_dir, df, name) for name, df in tables.items()],
                   customers=lambda: plans.customers(spark, data_dir), products=lambda: plans.products(spark, data_dir),
                   target=path_join(work, "target"), checkpoint=path_join(work, "_checkpoint"), records_path=records)
    return input_rows_by_source(spark.read.parquet(records), {name: f"/{name}.parquet" for name in tables})


def start_current_customers(facts: DataFrame, customers: Callable[[], DataFrame], target: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Append facts with the customer attributes current at their arrival. ``customers`` reads the
    dimension anew for each micro-batch, so rows added while the query runs count from then on."""
    def append(batch: DataFrame, batch_id: int) -> None:
        append_batch(as_of_arrival(batch, customers()), target, batch_id)

    return (facts.writeStream.queryName("current_customers").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(append).start())


def current_customer_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What was known of each fact's customer when the fact arrived?"""
    work = job_folder(spark, "current_customers")
    facts = table_stream(spark, data_dir, plans.facts(spark, data_dir), "fact_events")
    start_current_customers(facts, lambda: plans.customers(spark, data_dir), path_join(work, "target"),
                            path_join(work, "_checkpoint")).awaitTermination()
    return spark.read.parquet(path_join(work, "target")).drop("batch")
