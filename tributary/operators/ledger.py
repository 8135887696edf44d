"""Ledger layers: raw landed lines -> typed base -> staged -> customer/day summary.

Each layer is a ``DataFrame -> DataFrame`` function that works on batch and streaming
input alike. Rules follow :mod:`tributary.operators.quality`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import decimal_text_to_double, iso_timestamp, utc_date
from tributary.operators.ordered import running
from tributary.operators.quality import Rule, apply_rules, rule_report
from tributary.operators.rows import keep_rows
from tributary.sources.landing import LEDGER_FIELDS, classify_and_parse

RAW_COLUMNS = ("source_file", "line_no", *LEDGER_FIELDS, "ingested_at")
HIGH_VALUE_THRESHOLD = 1000.0

# The ledger's data-quality rules, in layer order.
NON_NULL_TRANSACTION_ID = Rule("non_null_transaction_id", "base", "drop",
                               lambda: F.col("transaction_id").isNotNull())
NON_NEGATIVE_AMOUNT = Rule("non_negative_amount", "base", "warn",
                           lambda: F.col("amount") >= 0)
NON_NULL_CUSTOMER_ID = Rule("non_null_customer_id", "staging", "drop",
                            lambda: F.col("customer_id").isNotNull())
EVENT_DATE_PRESENT = Rule("event_date_present", "final", "warn",
                          lambda: F.col("event_date").isNotNull())


def ingest_transactions(lines: DataFrame, ingested_at: Column | None = None) -> DataFrame:
    """Raw layer: one row per landed line holding a JSON object, fields kept as text.

    ``ingested_at`` defaults to the line's arrival time.
    """
    parsed = classify_and_parse(lines)
    stamp = F.col("arrived_at") if ingested_at is None else ingested_at
    raw = parsed.withColumn("ingested_at", stamp).select(*RAW_COLUMNS, "line_kind")
    return keep_rows(raw, F.col("line_kind") == "object").drop("line_kind")


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: landed lines that are empty, malformed or valid JSON but not an object."""
    parsed = classify_and_parse(lines).select(
        "source_file", "line_no", F.col("line_kind").alias("reason"), "line")
    return keep_rows(parsed, F.col("reason") != "object")


def type_transactions(raw: DataFrame) -> DataFrame:
    """Typed columns: ids as text, amount as double, event time parsed or ingestion time."""
    return raw.withColumns({
        "transaction_id": F.col("transaction_id").cast("string"),
        "customer_id": F.col("customer_id").cast("string"),
        "amount": decimal_text_to_double("amount"),
        "event_time": F.coalesce(iso_timestamp("event_time"), F.col("ingested_at")),
    })


def base_transactions(raw: DataFrame, observation=None) -> DataFrame:
    """Base layer: typed rows; drops rows without transaction id, counts negative amounts."""
    return apply_rules(type_transactions(raw), [NON_NULL_TRANSACTION_ID, NON_NEGATIVE_AMOUNT],
                       observation or "base_rules")


def stage_columns(base: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD) -> DataFrame:
    return base.withColumns({
        "event_date": utc_date("event_time"),
        "is_high_value": F.col("amount") >= F.lit(threshold),
    })


def staged_transactions(base: DataFrame, threshold: float = HIGH_VALUE_THRESHOLD,
                        observation=None) -> DataFrame:
    """Staging layer: adds event date and high-value flag, drops rows without customer."""
    return apply_rules(stage_columns(base, threshold), [NON_NULL_CUSTOMER_ID],
                       observation or "staging_rules")


def summary_aggs() -> list[Column]:
    """Count of rows, amount total, last event time and whether any row is high-value."""
    return [
        F.count(F.lit(1)).alias("transaction_count"),
        F.sum("amount").alias("total_amount"),
        F.max("event_time").alias("last_transaction_at"),
        F.bool_or("is_high_value").alias("has_high_value_txn"),
    ]


def customer_daily_summary(staged: DataFrame, observation=None,
                           check_rules: bool = True) -> DataFrame:
    """Per (customer, day): row count, amount total, last event time, any high value.

    A single hash aggregation; Spark combines partial results before the shuffle, so a
    customer holding a large share of rows costs one row per map task in the exchange.
    """
    checked = (apply_rules(staged, [EVENT_DATE_PRESENT], observation or "final_rules")
               if check_rules else staged)
    return checked.groupBy("customer_id", "event_date").agg(*summary_aggs())


def latest_per_transaction(base: DataFrame) -> DataFrame:
    """One base row per transaction id: latest ingestion, then greatest file and line.

    Expressed as ``max(struct(order..., row...))`` so the choice is made by a partially
    aggregated group-by instead of a sort of each id's rows.
    """
    columns = [c for c in base.columns if c not in ("ingested_at", "source_file", "line_no")]
    best = F.max(F.struct(F.col("ingested_at"), F.col("source_file"), F.col("line_no"),
                          *[F.col(c) for c in columns])).alias("_best")
    out = base.groupBy("transaction_id").agg(best)
    ordered = [c for c in base.columns]
    return out.select(*[F.col(f"_best.{c}").alias(c) if c != "transaction_id"
                        else F.col("transaction_id") for c in ordered])


def expectation_report(raw: DataFrame) -> DataFrame:
    """Rows checked, failing and unknown for each ledger rule, in one pass over raw rows."""
    typed = stage_columns(type_transactions(raw))
    in_base = F.col("transaction_id").isNotNull()
    in_staging = in_base & F.col("customer_id").isNotNull()
    return rule_report(typed, [
        (NON_NULL_TRANSACTION_ID, None),
        (NON_NEGATIVE_AMOUNT, None),
        (NON_NULL_CUSTOMER_ID, in_base),
        (EVENT_DATE_PRESENT, in_staging),
    ])


def summary_revisions(staged: DataFrame, earlier: DataFrame | None = None, range_seconds: int = 86_400) -> DataFrame:
    """Every state of the customer/day summary: one row per group and arrival time of its rows.

    ``revision`` counts a group's arrivals from 1; rows that arrived at the same time count together.
    ``earlier`` holds the last revision of each group before these rows, which all arrived later. Rows
    combine per arrival before anything is shuffled, and a group's arrivals are summed in ranges.
    """
    keys = ["customer_id", "event_date"]
    arrivals = staged.groupBy(*keys, "ingested_at").agg(*summary_aggs(), F.count("amount").alias("_amounts")).withColumn(
        "_at", F.unix_micros("ingested_at"))
    history = running(arrivals, keys, "_at", range_rows=range_seconds * 1_000_000, sums={
        "revision": F.lit(1), "_count": F.col("transaction_count"), "_known": F.col("_amounts"),
        "_total": F.coalesce("total_amount", F.lit(0.0))}, maxes={
        "_last": F.col("last_transaction_at"), "_high": F.col("has_high_value_txn")}).select(
        *keys, "ingested_at", "revision", F.col("_count").alias("transaction_count"),
        F.when(F.col("_known") > 0, F.col("_total")).alias("total_amount"),
        F.col("_last").alias("last_transaction_at"), F.col("_high").alias("has_high_value_txn"))
    if earlier is None:
        return history
    before = earlier.select(*keys, F.struct(
        "revision", "transaction_count", "total_amount", "last_transaction_at", "has_high_value_txn").alias("_b"))
    added = {c: F.col(c) + F.coalesce(F.col("_b")[c], F.lit(0)) for c in ("revision", "transaction_count")}
    total = F.coalesce(F.col("total_amount") + F.col("_b.total_amount"), "total_amount", "_b.total_amount")
    most = {c: F.greatest(F.col(c), F.col("_b")[c]) for c in ("last_transaction_at", "has_high_value_txn")}
    return history.join(before, keys, "left").withColumns({**added, "total_amount": total, **most}).select(*history.columns)


def audit(landed: DataFrame, staged: DataFrame) -> DataFrame:
    """What became of each file's lines, and how much of its staged amount was sent before.

    ``landed`` are all lines with their ``line_kind``, fields as text and ``ingested_at``; ``staged`` are the
    rows of the staging layer. A staged row is re-sent when its transaction has a row that came earlier, in
    any file. The earliest row of each transaction is found by a group-by and joined back, so that a
    transaction sent very often is never held by one task.
    """
    is_object = F.col("line_kind") == "object"
    has_id = F.col("transaction_id").isNotNull()
    typed = type_transactions(landed.withColumns({
        "_unreadable": F.col("amount").isNotNull() & decimal_text_to_double("amount").isNull(),
        "_untimed": iso_timestamp("event_time").isNull()}))
    lines = typed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~is_object).alias("rejected"),
        F.count_if(is_object & ~has_id).alias("no_transaction"),
        F.count_if(is_object & has_id & F.col("customer_id").isNull()).alias("no_customer"),
        F.count_if(is_object & (F.col("amount") < 0)).alias("negative_amounts"),
        F.count_if(is_object & F.col("_unreadable")).alias("unreadable_amounts"),
        F.count_if(is_object & F.col("_untimed")).alias("replaced_times"))
    place = F.struct("ingested_at", "source_file", "line_no")
    first = staged.groupBy("transaction_id").agg(F.min(place).alias("_first"))
    resent = place > F.col("_first")
    amounts = staged.join(first, "transaction_id").groupBy("source_file").agg(
        F.count(F.lit(1)).alias("staged"), F.count_if(resent).alias("resent"),
        F.sum("amount").alias("staged_amount"), F.sum(F.when(resent, F.col("amount"))).alias("resent_amount"))
    return lines.join(amounts, "source_file", "left").fillna(0).select(
        "source_file", "lines", "rejected", "no_transaction", "no_customer", "staged", "negative_amounts",
        "unreadable_amounts", "replaced_times", "resent", "staged_amount", "resent_amount")
