"""Payments jobs over the text table ``payment_records``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import payments as P
from tributary.session import job_folder, path_join
from tributary.sources.tables import read_table

RECORD_COLUMNS = ("payment_id", "amount", "currency", "status", "created_at", "loaded_at")


def records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "payment_records", RECORD_COLUMNS)


def typed_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.typed_payments(records(spark, data_dir))


def payments_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.payments_latest(records(spark, data_dir))


def successful_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.flag_successful(typed_payments(spark, data_dir))


def currency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.currency_summary(successful_payments(spark, data_dir))


def run_payments_job(spark: SparkSession, records_df: DataFrame, target: str) -> DataFrame:
    """Write base, staging and final payment tables under ``target``; return the final one.

    Each layer is read back from its written table, which also cuts the lineage.
    """
    base_path = path_join(target, "base_payments")
    staging_path = path_join(target, "staging_payments")
    final_path = path_join(target, "final_payment_summary")
    P.typed_payments(records_df).write.parquet(base_path)
    P.flag_successful(spark.read.parquet(base_path)).write.parquet(staging_path)
    P.currency_summary(spark.read.parquet(staging_path)).write.parquet(final_path)
    return spark.read.parquet(final_path)


def payments_layered_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_payments_job(spark, records(spark, data_dir), job_folder(spark, "payments"))


# Reference SQL (DuckDB dialect): summary over the latest loaded version of each payment.
CURRENCY_SUMMARY_SQL = r"""
WITH latest AS (
  SELECT * FROM payment_records
  QUALIFY row_number() OVER (PARTITION BY payment_id ORDER BY loaded_at DESC,
      amount DESC NULLS LAST, currency DESC NULLS LAST, status DESC NULLS LAST,
      created_at DESC NULLS LAST) = 1
), typed AS (
  SELECT payment_id,
         CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(amount AS DECIMAL(18,2)) END AS amount,
         currency, status
  FROM latest
)
SELECT currency, CAST(sum(amount) AS DECIMAL(28,2)) AS total_amount,
       count(payment_id) AS transaction_count
FROM typed WHERE status IS NOT DISTINCT FROM 'succeeded'
GROUP BY currency
"""
