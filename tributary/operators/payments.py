"""Payments layers: text rows -> typed, one row per payment -> success flag -> per currency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import decimal_text_to_money, iso_timestamp

TYPED_COLUMNS = ("payment_id", "amount", "currency", "status", "created_at")


def type_payments(df: DataFrame) -> DataFrame:
    """Typed columns: amount decimal(18,2) rounded half away from zero, creation time parsed.

    Currency and status are kept exactly as stored; unparseable values become null.
    """
    return df.withColumns({
        "payment_id": F.col("payment_id").cast("string"),
        "amount": decimal_text_to_money("amount"),
        "currency": F.col("currency").cast("string"),
        "status": F.col("status").cast("string"),
        "created_at": iso_timestamp("created_at"),
    })


def latest_by_key(df: DataFrame, key: str, order_by: str) -> DataFrame:
    """One row per ``key`` (nulls form one group): the row with the greatest ``order_by``.

    A group-by over ``max(struct(order_by, ...))`` picks the row with partial aggregation
    on the map side, so a key with many copies never lands in one sort.
    """
    others = [c for c in df.columns if c not in (key, order_by)]
    best = F.max(F.struct(F.col(order_by), *[F.col(c) for c in others])).alias("_best")
    return (df.groupBy(key).agg(best)
            .select(*[F.col(key) if c == key else F.col(f"_best.{c}").alias(c)
                      for c in df.columns]))


def payments_latest(records: DataFrame) -> DataFrame:
    """One typed row per payment id, from its most recently loaded version."""
    latest = latest_by_key(records.select(*TYPED_COLUMNS, "loaded_at"), "payment_id", "loaded_at")
    return type_payments(latest).select(*TYPED_COLUMNS, "loaded_at")


def typed_payments(records: DataFrame) -> DataFrame:
    """Base payments: one typed row per payment id (the latest loaded version is kept)."""
    return payments_latest(records).select(*TYPED_COLUMNS)


def flag_successful(df: DataFrame) -> DataFrame:
    """``is_successful`` is true only for status exactly 'succeeded'; never null."""
    return df.withColumn("is_successful", F.col("status").eqNullSafe(F.lit("succeeded")))


def currency_summary(staged: DataFrame) -> DataFrame:
    """Per currency as stored: total amount and count of successful payments with an id."""
    return (staged.filter(F.col("is_successful"))
            .groupBy("currency")
            .agg(F.sum("amount").cast("decimal(28,2)").alias("total_amount"),
                 F.count("payment_id").alias("transaction_count")))
