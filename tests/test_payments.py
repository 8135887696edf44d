"""Payments layers: typing rules, one row per id, and the success law."""

from __future__ import annotations

from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tributary.operators import payments as O
from tributary.plans import payments as P


@pytest.fixture(scope="module", params=["sf001", "odd"])
def folder(request):
    return request.getfixturevalue(request.param)


def test_typing_rules(spark):
    # Made-up payment rows covering the typing rules.
    rows = [("p1", "12.345", "usd", "succeeded", "2024-03-04T10:00:00.5Z"),
            ("p2", "-12.345", " usd", "Succeeded", "2024-03-04 10:00:00"),
            ("p3", "12,50", "USD", None, "not-a-time"),
            ("p4", "", None, "succeeded", "2024-03-04T12:00:00+02:00")]
    df = spark.createDataFrame(rows, "payment_id string, amount string, currency string, "
                                     "status string, created_at string")
    typed = {r.payment_id: r for r in O.flag_successful(O.type_payments(df)).collect()}
    assert typed["p1"].amount == Decimal("12.35") and typed["p2"].amount == Decimal("-12.35")
    assert typed["p3"].amount is None and typed["p4"].amount is None
    assert typed["p3"].created_at is None
    assert typed["p4"].created_at.isoformat().startswith("2024-03-04T10:00:00")
    assert [typed[k].is_successful for k in ("p1", "p2", "p3", "p4")] == [True, False, False, True]
    assert typed["p2"].currency == " usd"


def test_one_row_per_id_and_latest_load(spark, folder):
    rows = pq.read_table(f"{folder}/payment_records.parquet").to_pylist()
    latest = {}
    for r in rows:
        if r["payment_id"] not in latest or r["loaded_at"] > latest[r["payment_id"]]:
            latest[r["payment_id"]] = r["loaded_at"]
    got = P.payments_latest(spark, folder).collect()
    assert len(got) == len(latest)
    assert all(r.loaded_at.replace(tzinfo=None) == latest[r.payment_id].replace(tzinfo=None)
               for r in got)


def test_success_flag_law_and_summary(spark, folder):
    staged = P.successful_payments(spark, folder)
    assert staged.filter(F.col("is_successful").isNull()).count() == 0
    assert staged.filter(F.col("is_successful") != F.col("status").eqNullSafe("succeeded")) \
        .count() == 0
    summary = {r.currency: r for r in P.currency_summary(spark, folder).collect()}
    expected = (staged.filter("is_successful").groupBy("currency")
                .agg(F.count("payment_id").alias("n")).collect())
    assert {r.currency: r.n for r in expected} == \
        {c: r.transaction_count for c, r in summary.items()}


def test_layered_job_writes_each_layer(spark, sf001, scratch_dir):
    final = P.run_payments_job(spark, P.records(spark, sf001), scratch_dir)
    assert sorted(final.columns) == ["currency", "total_amount", "transaction_count"]
    assert final.count() == P.currency_summary(spark, sf001).count()
    for layer in ("base_payments", "staging_payments", "final_payment_summary"):
        assert spark.read.parquet(f"{scratch_dir}/{layer}").count() > 0
