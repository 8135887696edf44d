"""Stream health from listener records: per-batch metrics, backlog streaks, alerts, runs.

Records are rows ``(event_type, recorded_at, body)`` where ``body`` is the listener event as
JSON, so the metrics of any number of queries are computed in one distributed job.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.functions.json_text import is_json_object
from tributary.functions.text import decimal_text_to_double, iso_timestamp, numeric_text
from tributary.operators.ordered import running
from tributary.operators.rows import keep_rows

# Alert thresholds: trigger execution above this many milliseconds, or this many
# consecutive batches whose input rate exceeds the processed rate.
MAX_TRIGGER_MS = 45_000
MAX_BACKLOG_STREAK = 6

_CORRUPT = "_corrupt_body"
BODY_SCHEMA = T.StructType([
    T.StructField("id", T.StringType()),
    T.StructField("runId", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("batchId", T.StringType()),
    T.StructField("inputRowsPerSecond", T.StringType()),
    T.StructField("processedRowsPerSecond", T.StringType()),
    T.StructField("durationMs", T.StringType()),
    T.StructField("stateOperators", T.StringType()),
    T.StructField("sources", T.StringType()),
    T.StructField("exception", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])

METRIC_COLUMNS = ("query_name", "query_id", "run_id", "batch_id", "recorded_at",
                  "input_rows_per_second", "processed_rows_per_second",
                  "trigger_execution_ms", "state_rows_total")


def parse_body(records: DataFrame) -> DataFrame:
    """Adds ``b`` (the parsed body) and ``is_object``."""
    parsed = F.from_json(F.col("body"), BODY_SCHEMA,
                         {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return records.withColumn("b", parsed).withColumn("is_object", is_json_object(F.col("body")))


def _rate(text: Column) -> Column:
    return F.coalesce(decimal_text_to_double(text), F.lit(0.0))


def _truncated(text: Column) -> Column:
    return F.coalesce(numeric_text(text).try_cast("long"), F.lit(0).cast("long"))


def _items(text: Column) -> Column:
    """Elements of a JSON list as texts; null when the text is no list."""
    return F.from_json(text, "array<string>")


def _json_field(text: Column, field: str) -> Column:
    return F.get_json_object(text, f"$.{field}")


def progress_metrics(records: DataFrame, keep_raw_rates: bool = False,
                     also: Mapping[str, Column] | None = None) -> DataFrame:
    """One row per progress record with a JSON object body.

    Input rate is summed over sources and trigger time and state rows are read from the
    nested objects; values that are missing or not numeric count as 0. Rates are rounded to
    three decimals, ties to even. ``keep_raw_rates`` keeps the unrounded sums as
    ``_raw_input`` and ``_raw_processed``; ``also`` adds further columns computed from the record.
    """
    p = parse_body(records.filter(F.col("event_type") == "progress"))
    b = F.col("b")
    source_rates = F.transform(_items(b["sources"]),
                               lambda s: _rate(_json_field(s, "inputRowsPerSecond")))
    raw_input = F.aggregate(F.coalesce(source_rates, F.array().cast("array<double>")),
                            F.lit(0.0), lambda acc, x: acc + x)
    raw_processed = _rate(b["processedRowsPerSecond"])
    state_rows = F.transform(_items(b["stateOperators"]),
                             lambda s: _truncated(_json_field(s, "numRowsTotal")))
    out = p.select(
        b["name"].alias("query_name"),
        b["id"].alias("query_id"),
        b["runId"].alias("run_id"),
        _truncated(b["batchId"]).alias("batch_id"),
        F.col("recorded_at"),
        F.bround(raw_input, 3).alias("input_rows_per_second"),
        F.bround(raw_processed, 3).alias("processed_rows_per_second"),
        _truncated(_json_field(b["durationMs"], "triggerExecution")).alias("trigger_execution_ms"),
        F.aggregate(F.coalesce(state_rows, F.array().cast("array<bigint>")),
                    F.lit(0).cast("long"), lambda acc, x: acc + x).alias("state_rows_total"),
        raw_input.alias("_raw_input"),
        raw_processed.alias("_raw_processed"),
        F.col("is_object"),
        *[column.alias(name) for name, column in (also or {}).items()],
    )
    out = keep_rows(out, F.col("is_object")).drop("is_object")
    return out if keep_raw_rates else out.drop("_raw_input", "_raw_processed")


def backlog_streak(metrics_with_raw: DataFrame, range_seconds: int = 86_400) -> DataFrame:
    """Adds ``backlog_streak``: consecutive backlog records of the query ending at this one.

    A backlog record has an unrounded input rate strictly above its processed rate. Per
    query (records without a name are left out) in ``recorded_at`` then ``batch_id`` order,
    each record gets its position, and the streak is the distance to the last non-backlog
    record at or before it. Both are running values over ranges of ``range_seconds`` of
    recording time, so a query with very many records is not one window task.
    """
    m = metrics_with_raw.filter(F.col("query_name").isNotNull()) \
        .withColumn("_backlog", F.col("_raw_input") > F.col("_raw_processed"))
    numbered = running(
        m, ["query_name"],
        ["recorded_at", "batch_id", "query_id", "run_id", "_raw_input", "_raw_processed",
         "trigger_execution_ms", "state_rows_total"],
        sums={"_idx": F.lit(1)}, range_on=F.unix_micros("recorded_at"),
        range_rows=range_seconds * 1_000_000)
    resets = running(numbered, ["query_name"], "_idx",
                     maxes={"_reset": F.when(~F.col("_backlog"), F.col("_idx"))})
    streak = F.when(F.col("_backlog"), F.col("_idx") - F.coalesce("_reset", F.lit(0))) \
        .otherwise(0)
    return resets.withColumn("backlog_streak", streak.cast("long")) \
        .select(*METRIC_COLUMNS, "backlog_streak")


def stream_alerts(streaks: DataFrame, max_trigger_ms: int = MAX_TRIGGER_MS,
                  max_streak: int = MAX_BACKLOG_STREAK) -> DataFrame:
    """One alert per record with trigger time above the limit or a streak at the limit."""
    return streaks.withColumns(_breaches(max_trigger_ms, max_streak)).filter(F.col("latency_breach") | F.col("backlog_breach"))


def _breaches(max_trigger_ms: int = MAX_TRIGGER_MS, max_streak: int = MAX_BACKLOG_STREAK) -> dict[str, Column]:
    return {"latency_breach": F.col("trigger_execution_ms") > F.lit(max_trigger_ms),
            "backlog_breach": F.col("backlog_streak") >= F.lit(max_streak)}


def run_status(records: DataFrame) -> DataFrame:
    """One row per (query id, run id) from start and termination records."""
    p = parse_body(records.filter(F.col("event_type").isin("started", "terminated")))
    started = F.col("event_type") == "started"
    terminated = F.col("event_type") == "terminated"
    b = F.col("b")
    runs = (p.groupBy(b["id"].alias("query_id"), b["runId"].alias("run_id"))
            .agg(F.max_by(F.when(started, b["name"]),
                          F.when(started & b["name"].isNotNull(), F.col("recorded_at")))
                 .alias("query_name"),
                 F.min(F.when(started, F.col("recorded_at"))).alias("started_at"),
                 F.max(F.when(terminated, F.col("recorded_at"))).alias("terminated_at"),
                 F.max_by(F.when(terminated, b["exception"]),
                          F.when(terminated, F.col("recorded_at"))).alias("exception")))
    status = (F.when(F.col("terminated_at").isNull(), "running")
              .when(F.col("exception").isNotNull(), "failed").otherwise("stopped"))
    return runs.select("query_id", "run_id", "query_name", "started_at", "terminated_at",
                       status.alias("status"), "exception")


def trigger_time_quantiles(metrics: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Per query name: records, approximate p50/p95/p99 of trigger time, exact maximum.

    ``percentile_approx`` keeps a bounded sketch per group and returns values of the group;
    its rank error is at most ``records / accuracy``.
    """
    q = F.percentile_approx("trigger_execution_ms", [0.5, 0.95, 0.99], accuracy)
    return (metrics.groupBy("query_name")
            .agg(F.count(F.lit(1)).alias("records"), q.alias("_q"),
                 F.max("trigger_execution_ms").alias("max_ms"))
            .select("query_name", "records", F.col("_q")[0].alias("p50_ms"),
                    F.col("_q")[1].alias("p95_ms"), F.col("_q")[2].alias("p99_ms"), "max_ms"))


def rerun_batches(metrics: DataFrame) -> DataFrame:
    """Batches of one query seen in two or more runs, as after a restart."""
    return (metrics.filter(F.col("query_name").isNotNull() & F.col("run_id").isNotNull())
            .groupBy("query_name", "batch_id")
            .agg(F.count_distinct("run_id").alias("runs"),
                 F.count(F.lit(1)).alias("records"),
                 F.min("recorded_at").alias("first_recorded_at"),
                 F.max("recorded_at").alias("last_recorded_at"))
            .filter(F.col("runs") >= 2))


def state_growth(records: DataFrame) -> DataFrame:
    """Per query and batch of progress records: growth of state rows, and how many batches ago
    the watermark last advanced and what was added since. Records without a text id are left out.

    Repeated records of a batch count once, with the most state rows and the latest watermark.
    A query's batches are sorted in one task: there is one row per trigger, whatever the load.
    """
    query = F.try_variant_get(F.try_parse_json("body"), "$.id", "variant")
    metrics = progress_metrics(records, also={
        "_text_id": F.schema_of_variant(query) == "STRING",
        "watermark": iso_timestamp(F.get_json_object("body", "$.eventTime.watermark"))})
    batches = (keep_rows(metrics, F.col("_text_id")).groupBy("query_id", "batch_id")
               .agg(F.max("state_rows_total").alias("state_rows"), F.max("watermark").alias("watermark")))
    upto = Window.partitionBy("query_id").orderBy("batch_id").rowsBetween(Window.unboundedPreceding, 0)
    earlier = F.max("watermark").over(upto.rowsBetween(Window.unboundedPreceding, -1))
    advances = F.col("watermark").isNotNull() & (earlier.isNull() | (F.col("watermark") > earlier))
    numbered = batches.withColumns({"_n": F.count(F.lit(1)).over(upto), "_advances": advances})
    since = F.max(F.when(F.col("_advances"), F.struct("_n", "state_rows"))).over(upto)
    previous = F.max("state_rows").over(upto.rowsBetween(-1, -1))
    return numbered.withColumn("_since", since).select(
        "query_id", "batch_id", "state_rows", "watermark",
        (F.col("state_rows") - previous).alias("state_growth"),
        (F.col("_n") - F.coalesce("_since._n", F.lit(0))).alias("stalled_batches"),
        (F.col("state_rows") - F.coalesce(F.col("_since.state_rows"), F.first("state_rows").over(upto)))
        .alias("growth_while_stalled"))


def input_rows_by_source(records: DataFrame, sources: Mapping[str, str]) -> DataFrame:
    """Rows that a query read from each source, and in how many batches, from its progress records.

    ``sources`` names each source by a part of its description, such as its path. A batch counts once,
    also when it was recorded twice or repeated after a stop. A source without records has 0 rows.
    """
    body = F.from_json("body", "id string, batchId long, sources array<struct<description: string, numInputRows: long>>")
    read = records.filter("event_type = 'progress'").select(body.alias("b")).select("b.id", "b.batchId", F.inline("b.sources"))
    name = F.coalesce(*[F.when(F.contains("description", F.lit(part)), name) for name, part in sources.items()])
    once = read.groupBy("id", "batchId", name.alias("source_table")).agg(F.max("numInputRows").alias("n"))
    known = F.explode(F.array(*map(F.lit, sources))).alias("source_table")
    return (records.sparkSession.range(1).select(known).join(once, "source_table", "left").groupBy("source_table")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("input_rows"), F.count_if(F.col("n") > 0).alias("batches")))


INCIDENT_COLUMNS = ("query_name", "incident", "opened_at", "closed_at", "alerts", "max_trigger_ms", "max_streak",
                    "latency_breach", "backlog_breach")

INCIDENT_STATE = ("query_name string, streak long, last struct<incident: long, opened_at: timestamp, closed_at: timestamp, "
                  "alerts: long, max_trigger_ms: long, max_streak: long, latency_breach: boolean, backlog_breach: boolean>")


def alert_incidents(metrics_with_raw: DataFrame, earlier: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Unbroken runs of alerts of each query, and the state to go on from with later records.

    A record is an alert as in :func:`stream_alerts`. An incident opens with the first alert of a run and
    closes with the next record that is none; ``closed_at`` is null until then. ``earlier`` is the state
    after all records before these. The records of a query are ordered in one task: there is one per
    trigger, whatever the load.

    Returns the incidents that these records open, prolong or close, and one state row per query.
    """
    backlog = F.col("_raw_input") > F.col("_raw_processed")
    m = metrics_with_raw.filter(F.col("query_name").isNotNull()).withColumn("_backlog", backlog)
    if earlier is None:
        earlier = m.sparkSession.createDataFrame([], INCIDENT_STATE)
    m = m.join(earlier.select("query_name", F.col("streak").alias("_streak"), F.col("last").alias("_last")), "query_name", "left")
    order = Window.partitionBy("query_name").orderBy("recorded_at", "batch_id", "_backlog", "trigger_execution_ms")
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    m = m.withColumn("_n", F.row_number().over(order))
    reset = F.max(F.when(~F.col("_backlog"), F.col("_n"))).over(upto)
    m = m.withColumn("backlog_streak", F.when(
        F.col("_backlog"), F.col("_n") - F.coalesce(reset, -F.col("_streak"), F.lit(0))).otherwise(0).cast("long"))
    m = m.withColumns(_breaches()).withColumn("_alert", F.col("latency_breach") | F.col("backlog_breach"))
    still_open = F.coalesce(F.col("_last.incident").isNotNull() & F.col("_last.closed_at").isNull(), F.lit(False))
    m = m.withColumn("_before", F.coalesce(F.lag("_alert").over(order), still_open))
    opened = F.sum((F.col("_alert") & ~F.col("_before")).cast("long")).over(upto)
    m = m.withColumn("incident", opened + F.coalesce("_last.incident", F.lit(0)))

    def of_alerts(aggregate, column: str) -> Column:
        return aggregate(F.when(F.col("_alert"), F.col(column)))

    found = m.groupBy("query_name", "incident").agg(
        of_alerts(F.min, "recorded_at").alias("opened_at"),
        F.min(F.when(~F.col("_alert") & F.col("_before"), F.col("recorded_at"))).alias("closed_at"),
        F.count_if("_alert").alias("alerts"), of_alerts(F.max, "trigger_execution_ms").alias("max_trigger_ms"),
        of_alerts(F.max, "backlog_streak").alias("max_streak"), of_alerts(F.bool_or, "latency_breach").alias("latency_breach"),
        of_alerts(F.bool_or, "backlog_breach").alias("backlog_breach"),
        F.first("_last").alias("_last"), F.max_by("backlog_streak", "_n").alias("streak"))
    same = F.col("_last.incident") == F.col("incident")
    before = {c: F.when(same, F.col("_last")[c]) for c in INCIDENT_COLUMNS[1:]}
    joined = {"opened_at": F.coalesce(before["opened_at"], "opened_at"), "closed_at": F.coalesce(before["closed_at"], "closed_at"),
              "alerts": F.col("alerts") + F.coalesce(before["alerts"], F.lit(0)),
              **{c: F.greatest(F.col(c), before[c]) for c in INCIDENT_COLUMNS[5:]}}
    found = found.withColumns(joined)
    last = F.when(F.col("incident") > 0, F.struct(*INCIDENT_COLUMNS[1:]))
    state = found.groupBy("query_name").agg(F.max(F.struct("incident", "streak", last.alias("last"))).alias("_s")).select(
        "query_name", "_s.streak", "_s.last")
    return found.filter("incident > 0").select(*INCIDENT_COLUMNS), state
