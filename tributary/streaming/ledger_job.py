"""The layered ledger job as Structured Streaming queries.

Landed files -> raw (object lines, text fields) and quarantine (other lines) -> base (typed,
rows without transaction id dropped) -> staging (date and high-value flag, rows without
customer dropped) -> final customer/day summary kept by a stateful aggregation.

One checkpointed query parses each landed file once and writes the raw, quarantine, base
and staging tables and the rule counts of that micro-batch; writes go into per-batch
folders, so a replayed batch adds no rows twice. A
second query streams the staging table into a stateful aggregation whose state never
expires, so late rows revise their day; its results are upserted into the final table
keyed by (customer_id, event_date).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import ledger as L
from tributary.operators.quality import rule_report
from tributary.session import ensure_job_settings, job_folder, path_join
from tributary.sources.landing import classify_and_parse, ingest_lines
from tributary.sources.sinks import KeyedTable, append_batch, hadoop_fs
from tributary.sources.tables import BATCH_BYTES, spread

LANDING_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
    T.StructField("arrived_at", T.TimestampType()),
    T.StructField("line", T.StringType()),
])
SUMMARY_KEYS = ("customer_id", "event_date")


@dataclass(frozen=True)
class LedgerPaths:
    root: str

    def __getattr__(self, name: str) -> str:
        if name.startswith("_"):
            raise AttributeError(name)
        return path_join(self.root, name)

    @property
    def layers_checkpoint(self) -> str:
        return path_join(self.root, "_checkpoints", "layers")

    @property
    def final_checkpoint(self) -> str:
        return path_join(self.root, "_checkpoints", "final")


def _stream(spark: SparkSession, source: str, schema: T.StructType,
            max_files: int | None, base_path: str | None = None, max_bytes: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    elif max_bytes:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes))
    if base_path:
        reader = reader.option("basePath", base_path)
    return reader.parquet(source)


def _start(df: DataFrame, name: str, checkpoint: str, handler, output_mode: str,
           trigger: dict | None) -> StreamingQuery:
    return (df.writeStream.queryName(name).outputMode(output_mode)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(handler).start())


def _object_rows(parsed: DataFrame) -> DataFrame:
    return (parsed.filter(F.col("line_kind") == "object")
            .withColumn("ingested_at", F.col("arrived_at")).select(*L.RAW_COLUMNS))


def _counts(batch: DataFrame, rules, batch_id: int) -> DataFrame:
    return rule_report(batch, rules).withColumn("batch_id", F.lit(batch_id).cast("long"))


def run_ledger_job(spark: SparkSession, landing_source: str, target: str,
                   landing_base_path: str | None = None,
                   max_files_per_trigger: int | None = 1, max_bytes_per_trigger: int | None = None) -> LedgerPaths:
    """Run every layer over the landed files under ``landing_source`` (a folder or glob).

    Each layer processes what is available and stops. A second call with the same ``target``
    resumes from the checkpoints and reads each landed file only once. A micro-batch holds at most
    so many files or, without that limit, so many bytes.
    """
    paths = LedgerPaths(target)
    landing = _landing_stream(spark, landing_source, landing_base_path, max_files_per_trigger, max_bytes_per_trigger)
    start_layers(landing, paths).awaitTermination()
    start_summary(_staged_stream(landing, paths), paths.final, paths.final_checkpoint).awaitTermination()
    return paths


def start_ledger_job(spark: SparkSession, landing_source: str, target: str,
                     landing_base_path: str | None = None, max_files_per_trigger: int | None = None,
                     every: str = "5 seconds") -> tuple[LedgerPaths, list[StreamingQuery]]:
    """Keep every layer current: both queries run side by side, with a batch ``every`` so often.

    Returns the paths of the tables and the two running queries, which the caller watches and
    stops. A later call with the same ``target`` (of this function or of :func:`run_ledger_job`)
    goes on from there.
    """
    paths = LedgerPaths(target)
    trigger = {"processingTime": every}
    landing = _landing_stream(spark, landing_source, landing_base_path, max_files_per_trigger)
    layers = start_layers(landing, paths, trigger)
    try:
        final = start_summary(_staged_stream(landing, paths), paths.final, paths.final_checkpoint, trigger)
    except Exception:
        layers.stop()
        raise
    return paths, [layers, final]


def _landing_stream(spark: SparkSession, source: str, base_path: str | None, max_files: int | None,
                    max_bytes: int | None = None) -> DataFrame:
    ensure_job_settings(spark)
    return _stream(spark, source, LANDING_SCHEMA, max_files, base_path, max_bytes)


def _staged_stream(landing: DataFrame, paths: LedgerPaths) -> DataFrame:
    """The staging table as a stream, also before its first row. It takes all new files at
    once, so its micro-batches follow the landing batches."""
    spark = landing.sparkSession
    fs, folder = hadoop_fs(spark, paths.staging)
    fs.mkdirs(folder)
    rows = L.stage_columns(L.type_transactions(_object_rows(classify_and_parse(landing))))
    # The batch folders give a column, which a stream must know before the first one exists.
    return _stream(spark, paths.staging, rows.withColumn("batch", F.lit("")).schema, None)


def start_layers(landing: DataFrame, paths: LedgerPaths, trigger: dict | None = None) -> StreamingQuery:
    """Start the query that writes every table from raw lines to staged rows."""

    def layers_batch(batch: DataFrame, batch_id: int) -> None:
        parsed = classify_and_parse(spread(batch)).persist()
        staged = None
        try:
            raw = _object_rows(parsed)
            append_batch(raw, paths.raw, batch_id)
            rejects = (parsed.filter(F.col("line_kind") != "object")
                       .select("source_file", "line_no", F.col("line_kind").alias("reason"),
                               "line"))
            append_batch(rejects, paths.quarantine, batch_id)
            staged = L.stage_columns(L.type_transactions(raw)).persist()
            in_base = F.col("transaction_id").isNotNull()
            in_staging = in_base & F.col("customer_id").isNotNull()
            append_batch(_counts(staged, [(L.NON_NULL_TRANSACTION_ID, None),
                                          (L.NON_NEGATIVE_AMOUNT, None),
                                          (L.NON_NULL_CUSTOMER_ID, in_base),
                                          (L.EVENT_DATE_PRESENT, in_staging)], batch_id),
                         paths.expectations, batch_id)
            base_columns = [c for c in staged.columns if c not in ("event_date", "is_high_value")]
            append_batch(staged.filter(in_base).select(*base_columns), paths.base, batch_id)
            append_batch(staged.filter(in_staging), paths.staging, batch_id)
        finally:
            if staged is not None:
                staged.unpersist()
            parsed.unpersist()

    return _start(landing, "ledger_layers", paths.layers_checkpoint, layers_batch, "append", trigger)


def start_summary(staged: DataFrame, final_path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Keep the customer/day summary current from a stream of staged rows.

    A stateful aggregation in update mode emits the new totals of the groups each batch
    changed; they replace those groups in the keyed final table. Without a watermark the
    state never expires, so a row arriving days late still revises its day.
    """
    table = summary_table(final_path)
    summary = staged.groupBy(*SUMMARY_KEYS).agg(*L.summary_aggs())

    def upsert(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch, batch_id)

    return _start(summary, "ledger_final", checkpoint, upsert, "update", trigger)


SUMMARY_SCHEMA = T.StructType([
    T.StructField("customer_id", T.StringType()),
    T.StructField("event_date", T.DateType()),
    T.StructField("transaction_count", T.LongType(), False),
    T.StructField("total_amount", T.DoubleType()),
    T.StructField("last_transaction_at", T.TimestampType()),
    T.StructField("has_high_value_txn", T.BooleanType()),
])


def summary_table(final_path: str) -> KeyedTable:
    """The final table: a batch writes only the groups it changed."""
    return KeyedTable(final_path, SUMMARY_KEYS)


def read_summary(spark: SparkSession, final_path: str) -> DataFrame:
    table = summary_table(final_path)
    df = table.read(spark)
    if df is None:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return df.select(*[f.name for f in SUMMARY_SCHEMA.fields])


def read_expectations(spark: SparkSession, paths: LedgerPaths) -> DataFrame:
    """Rule counts summed over all batches of all layers."""
    counts = spark.read.parquet(paths.expectations)
    return (counts.groupBy("rule", "layer", "action")
            .agg(F.sum("rows_checked").alias("rows_checked"),
                 F.sum("rows_failed").alias("rows_failed"),
                 F.sum("rows_unknown").alias("rows_unknown")))


def ledger_layered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole ledger job over ``erp_landing`` in ``data_dir``; returns the final table."""
    paths = run_ledger_job(spark, path_join(data_dir, "erp_landing.parquet*"),
                           job_folder(spark, "ledger"), landing_base_path=data_dir,
                           max_files_per_trigger=None, max_bytes_per_trigger=BATCH_BYTES)
    return read_summary(spark, paths.final)


def landed_records_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed lines with a column for every field that the first file had, whatever they were."""
    work = job_folder(spark, "landed_records")
    landing = _landing_stream(spark, path_join(data_dir, "erp_landing.parquet*"), data_dir, None, BATCH_BYTES)
    arrival = F.format_string("%020d %s", F.unix_micros("_metadata.file_modification_time"), F.col("_metadata.file_path"))
    ingest_lines(landing.withColumn("_file", arrival), path_join(work, "records"), path_join(work, "_checkpoint"),
                 file="_file").awaitTermination()
    # Batches before the first object have no field columns yet.
    return spark.read.option("mergeSchema", "true").parquet(path_join(work, "records")).drop("batch")


def start_history(staged: DataFrame, path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Keep every state of the customer/day summary, from a stream of staged rows in arrival order.

    A batch continues from the last revision of the groups it touches, so figures can be traced
    while rows keep arriving. Revisions land in ``<path>/revisions``, the last ones in ``<path>/last``.
    """
    last = KeyedTable(path_join(path, "last"), SUMMARY_KEYS, ["revision"])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        revisions = L.summary_revisions(batch, last.read(batch.sparkSession, before=batch_id)).persist()
        try:
            append_batch(revisions, path_join(path, "revisions"), batch_id)
            final = revisions.groupBy(*SUMMARY_KEYS).agg(F.max(F.struct(
                "revision", *[c for c in revisions.columns if c not in (*SUMMARY_KEYS, "revision")])).alias("r"))
            last.upsert(final.select(*SUMMARY_KEYS, "r.*"), batch_id)
        finally:
            revisions.unpersist()
            batch.unpersist()

    return _start(staged, "ledger_history", checkpoint, handle, "append", trigger)


def daily_summary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """How did late and re-sent transactions revise each customer's reported day?"""
    work = job_folder(spark, "summary_history")
    landing = _landing_stream(spark, path_join(data_dir, "erp_landing.parquet*"), data_dir, None)
    staged = L.staged_transactions(L.base_transactions(L.ingest_transactions(landing)))
    start_history(staged, work, path_join(work, "_checkpoint")).awaitTermination()
    return spark.read.parquet(path_join(work, "revisions")).drop("batch")


def running_daily_summary(spark: SparkSession, data_dir: str, files_per_batch: int = 1000) -> DataFrame:
    """The summary kept current from staged rows, streamed ``files_per_batch`` files at a time."""
    from tributary.plans import ledger as plans

    work = job_folder(spark, "running_summary")
    staged_path = path_join(work, "staged")
    staged = plans.staged_transactions(spark, data_dir)
    staged.write.parquet(staged_path)
    stream = _stream(spark, staged_path, staged.schema, files_per_batch)
    start_summary(stream, path_join(work, "final"), path_join(work, "_checkpoint")).awaitTermination()
    return read_summary(spark, path_join(work, "final"))
