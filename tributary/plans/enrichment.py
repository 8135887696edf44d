"""Enrichment jobs over fact_events, session_events, attribution_events and the dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tributary.operators import enrichment as E
from tributary.session import job_folder, path_join
from tributary.sources.sinks import KeyedTable
from tributary.sources.tables import read_table

FACTS = ("event_id", "event_ts", "user_id", "customer_id", "product_id", "metric_value",
         "arrived_at")
SESSIONS = ("user_id", "session_id", "session_ts", "session_channel", "arrived_at")
ATTRIBUTIONS = ("event_id", "campaign_id", "attribution_ts", "arrived_at")
CUSTOMERS = ("customer_id", "customer_segment", "customer_status", "updated_at")
PRODUCTS = ("product_id", "product_category", "product_family")


def facts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_events", FACTS)


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "session_events", SESSIONS)


def attributions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "attribution_events", ATTRIBUTIONS)


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "customer_dim", CUSTOMERS)


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "product_dim", PRODUCTS)


def fact_session_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.fact_session_join(facts(spark, data_dir), sessions(spark, data_dir))


def attribution_join(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.attribution_join(fact_session_join(spark, data_dir), attributions(spark, data_dir))


def dimension_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.dimension_enrichment(facts(spark, data_dir), customers(spark, data_dir),
                                  products(spark, data_dir))


def enrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrich_events(facts(spark, data_dir), sessions(spark, data_dir),
                           attributions(spark, data_dir), customers(spark, data_dir),
                           products(spark, data_dir))


def upsert_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facts applied as upserts keyed by event_id in arrival order, through the keyed sink:
    the table is created from the first batch and a later arrival replaces all columns."""
    target = KeyedTable(path_join(job_folder(spark, "upsert_facts"), "facts"), ["event_id"],
                        order_by=["arrived_at"])
    target.upsert(facts(spark, data_dir), 0)
    return target.read(spark).select(*FACTS)


def enrichment_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.enrichment_coverage(facts(spark, data_dir), sessions(spark, data_dir),
                                 attributions(spark, data_dir), customers(spark, data_dir),
                                 products(spark, data_dir))


def late_rows_by_watermark(spark: SparkSession, data_dir: str) -> DataFrame:
    return E.late_rows_by_watermark(facts(spark, data_dir), sessions(spark, data_dir),
                                    attributions(spark, data_dir))


def campaign_daily_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """What did each campaign bring per day, not inflated by repeated matches?"""
    return E.campaign_daily_value(facts(spark, data_dir), attributions(spark, data_dir))


def unmatched_release_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long do facts without a match wait in the stream, with and without release while idle?"""
    return E.unmatched_release_times(facts(spark, data_dir), sessions(spark, data_dir), attributions(spark, data_dir))


# Reference SQL (DuckDB dialect) for the batch enrichment.
FACT_SESSION_JOIN_SQL = """
SELECT f.event_id, f.event_ts, f.user_id, f.customer_id, f.product_id, f.metric_value,
       s.session_id, s.session_ts, s.session_channel
FROM fact_events f LEFT JOIN session_events s
  ON f.user_id = s.user_id
 AND s.session_ts BETWEEN f.event_ts - INTERVAL 30 SECOND AND f.event_ts + INTERVAL 30 SECOND
"""

ATTRIBUTION_JOIN_SQL = f"""
SELECT fs.*, a.campaign_id, a.attribution_ts
FROM ({FACT_SESSION_JOIN_SQL}) fs LEFT JOIN attribution_events a
  ON fs.event_id = a.event_id
 AND a.attribution_ts BETWEEN fs.event_ts AND fs.event_ts + INTERVAL 45 SECOND
"""

DIMENSION_ENRICHMENT_SQL = """
SELECT f.event_id, f.event_ts, f.user_id, f.customer_id, f.product_id, f.metric_value,
       c.customer_segment, c.customer_status, p.product_category, p.product_family
FROM fact_events f
LEFT JOIN customer_dim c ON f.customer_id = c.customer_id
LEFT JOIN product_dim p ON f.product_id = p.product_id
"""

ENRICHMENT_COVERAGE_SQL = """
WITH f AS (SELECT *, row_number() OVER () AS rid FROM fact_events),
m AS (SELECT f.rid, count(s.session_id) AS m FROM f LEFT JOIN session_events s
      ON f.user_id = s.user_id
     AND s.session_ts BETWEEN f.event_ts - INTERVAL 30 SECOND AND f.event_ts + INTERVAL 30 SECOND
      GROUP BY f.rid),
n AS (SELECT f.rid, count(a.attribution_ts) AS n FROM f LEFT JOIN attribution_events a
      ON f.event_id = a.event_id
     AND a.attribution_ts BETWEEN f.event_ts AND f.event_ts + INTERVAL 45 SECOND
      GROUP BY f.rid),
c AS (SELECT customer_id, count(*) AS c FROM customer_dim GROUP BY 1),
p AS (SELECT product_id, count(*) AS p FROM product_dim GROUP BY 1)
SELECT CAST(timezone('UTC', f.event_ts) AS DATE) AS event_date, count(*) AS facts,
       count(*) FILTER (WHERE m.m > 0) AS with_session,
       count(*) FILTER (WHERE n.n > 0) AS with_attribution,
       count(*) FILTER (WHERE c.c > 0) AS with_customer,
       count(*) FILTER (WHERE p.p > 0) AS with_product,
       sum(greatest(m.m, 1) * greatest(n.n, 1) * greatest(coalesce(c.c, 0), 1)
           * greatest(coalesce(p.p, 0), 1))::BIGINT AS enriched_rows
FROM f JOIN m USING (rid) JOIN n USING (rid)
LEFT JOIN c ON f.customer_id = c.customer_id
LEFT JOIN p ON f.product_id = p.product_id
GROUP BY 1
"""

CAMPAIGN_DAILY_VALUE_SQL = """
WITH f AS (
  SELECT event_id, event_ts, metric_value FROM fact_events WHERE event_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY arrived_at DESC NULLS LAST,
      event_ts DESC NULLS LAST, metric_value DESC NULLS LAST) = 1
)
SELECT campaign_id, CAST(timezone('UTC', event_ts) AS DATE) AS event_date,
       count(*) AS events, sum(metric_value) AS metric_value
FROM (SELECT DISTINCT f.*, a.campaign_id FROM f JOIN attribution_events a
      ON f.event_id = a.event_id
     AND a.attribution_ts BETWEEN f.event_ts AND f.event_ts + INTERVAL 45 SECOND)
GROUP BY 1, 2
"""
