"""Ledger jobs over the landed-lines table ``erp_landing``.

Each function takes a session and the folder holding the input tables and returns the
DataFrame the job produces; nothing is collected to the Spark driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.operators import ledger as L
from tributary.session import ensure_job_settings
from tributary.sources.landing import field_types
from tributary.sources.tables import read_table, spread, stored

LANDING_COLUMNS = ("source_file", "line_no", "arrived_at", "line")


def landing(spark: SparkSession, data_dir: str) -> DataFrame:
    ensure_job_settings(spark)
    return spread(read_table(spark, data_dir, "erp_landing", LANDING_COLUMNS))


def ingest_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.ingest_transactions(landing(spark, data_dir))


def base_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.base_transactions(ingest_transactions(spark, data_dir))


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.staged_transactions(base_transactions(spark, data_dir))


def customer_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.customer_daily_summary(staged_transactions(spark, data_dir))


def expectation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.expectation_report(ingest_transactions(spark, data_dir))


def rejected_landing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.rejected_lines(landing(spark, data_dir))


def dedup_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_per_transaction(base_transactions(spark, data_dir))


def deduped_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    deduped = dedup_transactions(spark, data_dir)
    return L.customer_daily_summary(L.staged_transactions(deduped, observation="dedup_staging"),
                                    observation="dedup_final")


def landing_schema_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which fields and value types came up in landed files, and were they there from the start?"""
    types = stored(field_types(landing(spark, data_dir)), "landing_schema")
    start = types.filter("field_name IS NULL").select("first_seen_at").scalar()
    return types.filter("field_name IS NOT NULL").withColumn("in_first_schema", F.col("first_seen_at") == start)


# Reference SQL (DuckDB dialect) for the layers, over the table erp_landing.
LEDGER_LAYERS_SQL = r"""
WITH objects AS (
  SELECT * FROM erp_landing
  WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
), raw AS (
  SELECT source_file, line_no,
         json_extract_string(line, '$.transaction_id') AS transaction_id,
         json_extract_string(line, '$.customer_id') AS customer_id,
         json_extract_string(line, '$.amount') AS amount,
         json_extract_string(line, '$.event_time') AS event_time,
         json_extract_string(line, '$.currency') AS currency,
         json_extract_string(line, '$.channel') AS channel,
         json_extract_string(line, '$.memo') AS memo,
         arrived_at AS ingested_at
  FROM objects
), base AS (
  SELECT source_file, line_no, transaction_id, customer_id,
         CASE WHEN regexp_full_match(amount, '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(amount AS DOUBLE) END AS amount,
         coalesce(CASE WHEN regexp_full_match(event_time,
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(event_time AS TIMESTAMPTZ) END, ingested_at) AS event_time,
         currency, channel, memo, ingested_at
  FROM raw WHERE transaction_id IS NOT NULL
), staged AS (
  SELECT *, CAST(timezone('UTC', event_time) AS DATE) AS event_date,
         amount >= 1000.0 AS is_high_value
  FROM base WHERE customer_id IS NOT NULL
)
"""

CUSTOMER_DAILY_SUMMARY_SQL = LEDGER_LAYERS_SQL + """
SELECT customer_id, event_date, count(*) AS transaction_count, sum(amount) AS total_amount,
       max(event_time) AS last_transaction_at, bool_or(is_high_value) AS has_high_value_txn
FROM staged GROUP BY customer_id, event_date
"""

DEDUPED_DAILY_SUMMARY_SQL = LEDGER_LAYERS_SQL.replace(
    "), staged AS (\n  SELECT *,", """), latest AS (
  SELECT * FROM base QUALIFY row_number() OVER (PARTITION BY transaction_id
      ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
), staged AS (
  SELECT *,""").replace("FROM base WHERE customer_id IS NOT NULL",
                        "FROM latest WHERE customer_id IS NOT NULL") + """
SELECT customer_id, event_date, count(*) AS transaction_count, sum(amount) AS total_amount,
       max(event_time) AS last_transaction_at, bool_or(is_high_value) AS has_high_value_txn
FROM staged GROUP BY customer_id, event_date
"""

REJECTED_LANDING_LINES_SQL = """
SELECT source_file, line_no,
       CASE WHEN trim(line) = '' THEN 'empty'
            WHEN NOT json_valid(line) THEN 'malformed'
            ELSE 'not_object' END AS reason,
       line
FROM erp_landing
WHERE trim(line) = '' OR NOT json_valid(line) OR json_type(line::JSON) <> 'OBJECT'
"""

# Reference SQL (DuckDB dialect): rows checked, failed and unknown per ledger rule.
EXPECTATION_REPORT_SQL = r"""
WITH typed AS (
  SELECT json_extract_string(line, '$.transaction_id') AS transaction_id,
         json_extract_string(line, '$.customer_id') AS customer_id,
         CASE WHEN regexp_full_match(json_extract_string(line, '$.amount'),
                                     '[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
              THEN CAST(json_extract_string(line, '$.amount') AS DOUBLE) END AS amount,
         coalesce(CASE WHEN regexp_full_match(json_extract_string(line, '$.event_time'),
              '[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:[0-9]{2})?')
              THEN TRY_CAST(json_extract_string(line, '$.event_time') AS TIMESTAMPTZ) END,
              arrived_at) AS event_time
  FROM erp_landing
  WHERE json_valid(line) AND json_type(line::JSON) = 'OBJECT'
)
SELECT 'non_null_transaction_id' AS rule, 'base' AS layer, 'drop' AS action,
       count(*) AS rows_checked,
       count(*) FILTER (WHERE transaction_id IS NULL) AS rows_failed,
       CAST(0 AS BIGINT) AS rows_unknown
FROM typed
UNION ALL
SELECT 'non_negative_amount', 'base', 'warn', count(*),
       count(*) FILTER (WHERE amount < 0), count(*) FILTER (WHERE amount IS NULL)
FROM typed
UNION ALL
SELECT 'non_null_customer_id', 'staging', 'drop',
       count(*) FILTER (WHERE transaction_id IS NOT NULL),
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NULL), 0
FROM typed
UNION ALL
SELECT 'event_date_present', 'final', 'warn',
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL),
       count(*) FILTER (WHERE transaction_id IS NOT NULL AND customer_id IS NOT NULL
                        AND CAST(timezone('UTC', event_time) AS DATE) IS NULL), 0
FROM typed
"""

# Reference SQL (DuckDB dialect): the most recently landed copy of each transaction.
DEDUP_TRANSACTIONS_SQL = LEDGER_LAYERS_SQL.replace("), staged AS (", """), latest AS (
  SELECT * FROM base QUALIFY row_number() OVER (PARTITION BY transaction_id
      ORDER BY ingested_at DESC, source_file DESC, line_no DESC) = 1
), staged AS (""") + """
SELECT source_file, line_no, transaction_id, customer_id, amount, event_time, currency,
       channel, memo, ingested_at
FROM latest
"""

# Reference SQL (DuckDB dialect): the base and staging layers.
BASE_TRANSACTIONS_SQL = LEDGER_LAYERS_SQL + """
SELECT source_file, line_no, transaction_id, customer_id, amount, event_time, currency,
       channel, memo, ingested_at
FROM base
"""

STAGED_TRANSACTIONS_SQL = LEDGER_LAYERS_SQL + """
SELECT source_file, line_no, transaction_id, customer_id, amount, event_time, currency,
       channel, memo, ingested_at, event_date, is_high_value
FROM staged
"""
