"""Click-stream enrichment: facts with sessions, attributions, customers and products."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import utc_date
from tributary.operators.joins import dimension_left_join, interval_left_join, salt
from tributary.operators.ordered import first_above, running

FACT_COLUMNS = ("event_id", "event_ts", "user_id", "customer_id", "product_id", "metric_value")
SESSION_COLUMNS = ("session_id", "session_ts", "session_channel")
ATTRIBUTION_COLUMNS = ("campaign_id", "attribution_ts")
CUSTOMER_COLUMNS = ("customer_segment", "customer_status")
PRODUCT_COLUMNS = ("product_category", "product_family")
ENRICHED_COLUMNS = (*FACT_COLUMNS, *SESSION_COLUMNS, *ATTRIBUTION_COLUMNS,
                    *CUSTOMER_COLUMNS, *PRODUCT_COLUMNS, "processed_at")
SIMPLE_COLUMNS = ("event_id", "event_ts", "user_id", "customer_id", "product_id",
                  "metric_value", "session_id", "campaign_id", "customer_segment",
                  "product_category", "processed_at")


@dataclass(frozen=True)
class EnrichmentConfig:
    """Windows, watermarks and trigger of the enrichment jobs (seconds)."""
    session_window: float = 30.0
    attribution_window: float = 45.0
    fact_watermark: float = 30.0
    session_watermark: float = 30.0
    attribution_watermark: float = 45.0
    trigger_seconds: float = 5.0
    # Partitions of the join state; fixed by the first run's checkpoint. None keeps the
    # session's spark.sql.shuffle.partitions, which should follow the cluster's cores.
    shuffle_partitions: int | None = None
    # Width of the time buckets that spread one user's facts over many join partitions.
    session_bucket_seconds: float = 300.0
    emit_idle_outer_rows: bool = False


DEFAULT_CONFIG = EnrichmentConfig()


def fact_session_join(facts: DataFrame, sessions: DataFrame,
                      config: EnrichmentConfig = DEFAULT_CONFIG) -> DataFrame:
    """Each fact with every session of the same user within the window on either side."""
    w = config.session_window
    return interval_left_join(facts.select(*FACT_COLUMNS), sessions, "user_id", "event_ts",
                              "session_ts", -w, w, SESSION_COLUMNS,
                              bucket_seconds=config.session_bucket_seconds)


def attribution_join(fact_sessions: DataFrame, attributions: DataFrame,
                     config: EnrichmentConfig = DEFAULT_CONFIG) -> DataFrame:
    """Fact-session rows with every attribution of the same event from the event time to
    ``attribution_window`` seconds after it."""
    return interval_left_join(fact_sessions, attributions, "event_id", "event_ts",
                              "attribution_ts", 0.0, config.attribution_window,
                              ATTRIBUTION_COLUMNS)


def add_dimensions(df: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer attributes by customer_id, then product attributes by product_id."""
    with_customer = dimension_left_join(df, customers, "customer_id", CUSTOMER_COLUMNS)
    return dimension_left_join(with_customer, products, "product_id", PRODUCT_COLUMNS)


def enrich_events(facts: DataFrame, sessions: DataFrame, attributions: DataFrame,
                  customers: DataFrame, products: DataFrame,
                  config: EnrichmentConfig = DEFAULT_CONFIG,
                  processed_at: Column | None = None) -> DataFrame:
    """The full enrichment: sixteen columns, fact columns always from the fact row."""
    fact_sessions = fact_session_join(facts, sessions, config)
    joined = attribution_join(fact_sessions, attributions, config)
    enriched = add_dimensions(joined, customers, products)
    stamp = F.current_timestamp() if processed_at is None else processed_at
    return enriched.withColumn("processed_at", stamp).select(*ENRICHED_COLUMNS)


def dimension_enrichment(facts: DataFrame, customers: DataFrame,
                         products: DataFrame) -> DataFrame:
    return add_dimensions(facts.select(*FACT_COLUMNS), customers, products)


def _match_counts(keys: DataFrame, right: DataFrame, key: str, right_ts: str,
                  lower: float, upper: float, bucket: float | None, name: str) -> DataFrame:
    joined = interval_left_join(keys, right.withColumn("_hit", F.lit(1)), key, "event_ts",
                                right_ts, lower, upper, ["_hit"], bucket_seconds=bucket)
    return joined.groupBy(key, "event_ts").agg(F.count("_hit").alias(name))


def enrichment_coverage(facts: DataFrame, sessions: DataFrame, attributions: DataFrame,
                        customers: DataFrame, products: DataFrame,
                        config: EnrichmentConfig = DEFAULT_CONFIG) -> DataFrame:
    """Per UTC day: facts, facts with a session / attribution / customer / product, and
    the number of enriched rows they produce.

    Match counts depend only on (user_id, event_ts), (event_id, event_ts), customer_id and
    product_id, so they are computed once per distinct value and joined back; the enriched
    row count of a fact is the product of its match counts (at least 1 each).
    """
    f = facts.select(*FACT_COLUMNS)
    w = config.session_window
    user_times = f.select("user_id", "event_ts").where(
        F.col("user_id").isNotNull() & F.col("event_ts").isNotNull()).distinct()
    event_times = f.select("event_id", "event_ts").where(
        F.col("event_id").isNotNull() & F.col("event_ts").isNotNull()).distinct()
    m = _match_counts(user_times, sessions, "user_id", "session_ts", -w, w,
                      config.session_bucket_seconds, "m")
    n = _match_counts(event_times, attributions, "event_id", "attribution_ts", 0.0,
                      config.attribution_window, None, "n")
    c = customers.where(F.col("customer_id").isNotNull()).groupBy("customer_id") \
        .agg(F.count(F.lit(1)).alias("c"))
    p = products.where(F.col("product_id").isNotNull()).groupBy("product_id") \
        .agg(F.count(F.lit(1)).alias("p"))
    counted = (dimension_left_join(f, m, ["user_id", "event_ts"], ["m"], 0)
               .transform(lambda df: dimension_left_join(df, n, ["event_id", "event_ts"],
                                                         ["n"], 0))
               .transform(lambda df: dimension_left_join(df, c, "customer_id", ["c"]))
               .transform(lambda df: dimension_left_join(df, p, "product_id", ["p"])))
    one = F.lit(1)
    mm, nn, cc, pp = (F.coalesce(F.col(x), F.lit(0)) for x in ("m", "n", "c", "p"))
    rows = (F.greatest(mm, one) * F.greatest(nn, one) * F.greatest(cc, one)
            * F.greatest(pp, one)).cast("long")
    return (counted.groupBy(utc_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("facts"),
                 F.count_if(mm > 0).alias("with_session"),
                 F.count_if(nn > 0).alias("with_attribution"),
                 F.count_if(cc > 0).alias("with_customer"),
                 F.count_if(pp > 0).alias("with_product"),
                 F.sum(rows).alias("enriched_rows")))


def late_rows_by_watermark(facts: DataFrame, sessions: DataFrame, attributions: DataFrame,
                           config: EnrichmentConfig = DEFAULT_CONFIG,
                           chunk_seconds: int = 3_600) -> DataFrame:
    """Rows of the three enrichment inputs that a stream would drop as behind the watermark.

    Inputs are replayed in ``arrived_at`` order, one arrival instant at a time (the finest
    trigger). When a row arrives, each input's watermark is the greatest event time among
    its rows that arrived strictly earlier minus its delay; the applied watermark is the
    least of the three (Spark's default policy) and is absent until every input has data.
    A row is late when its event time is below it.

    Rows are first reduced to one row per arrival instant with each input's greatest event
    time; running maxima over those instants (in ranges of ``chunk_seconds``) give the
    watermark, which is joined back to the rows by arrival time.
    """
    names = ("facts", "sessions", "attributions")
    delays = (config.fact_watermark, config.session_watermark, config.attribution_watermark)
    rows = [
        facts.select(F.lit("facts").alias("stream"), F.col("event_ts").alias("event_time"),
                     "arrived_at", F.concat_ws(":", "event_id").alias("row_key")),
        sessions.select(F.lit("sessions").alias("stream"),
                        F.col("session_ts").alias("event_time"), "arrived_at",
                        F.concat_ws(":", "user_id", "session_id").alias("row_key")),
        attributions.select(F.lit("attributions").alias("stream"),
                            F.col("attribution_ts").alias("event_time"), "arrived_at",
                            F.concat_ws(":", "event_id", "campaign_id").alias("row_key")),
    ]
    union = rows[0].unionByName(rows[1]).unionByName(rows[2])
    instants = union.groupBy("arrived_at").agg(*[
        F.max(F.when(F.col("stream") == n, F.unix_micros("event_time"))).alias(f"_i_{n}")
        for n in names]).withColumn("_t", F.unix_micros("arrived_at"))
    seen = running(instants, [], "_t", maxes={f"_m_{n}": F.col(f"_i_{n}") for n in names},
                   inclusive=False, range_rows=chunk_seconds * 1_000_000)
    marks = [F.col(f"_m_{n}") - F.lit(int(d * 1_000_000)) for n, d in zip(names, delays)]
    complete = F.greatest(*[F.col(f"_m_{n}").isNull() for n in names])
    watermarks = seen.select("arrived_at", F.when(~complete, F.least(*marks)).alias("_wm"))
    out = union.join(watermarks, "arrived_at")
    return (out.filter(F.unix_micros("event_time") < F.col("_wm"))
            .select("stream", "row_key", "event_time", "arrived_at",
                    F.timestamp_micros("_wm").alias("watermark"),
                    ((F.col("_wm") - F.unix_micros("event_time")) / 1000).cast("long")
                    .alias("behind_ms")))


def unmatched_release_times(facts: DataFrame, sessions: DataFrame, attributions: DataFrame,
                            config: EnrichmentConfig = DEFAULT_CONFIG, range_seconds: int = 3_600) -> DataFrame:
    """When the enrichment stream lets go of facts without a session or without an attribution.

    Such a fact waits until the watermark has passed the end of its window. ``released_idle_at`` is
    when that happens if idle input may release rows; otherwise it takes the next row of any
    input, ``released_next_at``. Both are null if the moment has not come. Facts without event time are left
    out: they do not wait. Every row has its own result, repeated ones too.
    """
    f = facts.select("event_id", "event_ts", "user_id", "arrived_at").filter(F.col("event_ts").isNotNull())
    w = config.session_window
    user_times = f.filter(F.col("user_id").isNotNull()).select("user_id", "event_ts").distinct()
    event_times = f.filter(F.col("event_id").isNotNull()).select("event_id", "event_ts").distinct()
    m = _match_counts(user_times, sessions, "user_id", "session_ts", -w, w, config.session_bucket_seconds, "_m")
    n = _match_counts(event_times, attributions, "event_id", "attribution_ts", 0.0, config.attribution_window, None, "_n")
    counted = dimension_left_join(dimension_left_join(f, m, ["user_id", "event_ts"], ["_m"], 0),
                                  n, ["event_id", "event_ts"], ["_n"], 0)
    no_attribution = F.coalesce("_n", F.lit(0)) == 0
    end = F.unix_micros("event_ts") + F.when(no_attribution, int(config.attribution_window * 1e6)).otherwise(int(w * 1e6))
    waiting = counted.filter(no_attribution | (F.coalesce("_m", F.lit(0)) == 0)).withColumn("_end", end).drop("_m", "_n")

    inputs = ((facts, "event_ts", config.fact_watermark), (sessions, "session_ts", config.session_watermark),
              (attributions, "attribution_ts", config.attribution_watermark))
    instants = reduce(DataFrame.unionByName, [
        df.select("arrived_at", *[(F.unix_micros(ts) if i == j else F.lit(None).cast("long")).alias(f"_i{j}") for j in range(3)])
        for i, (df, ts, _) in enumerate(inputs)]).groupBy(F.unix_micros("arrived_at").alias("at")).agg(
        *[F.max(f"_i{j}").alias(f"_i{j}") for j in range(3)])
    width = range_seconds * 1_000_000
    seen = running(instants, [], "at", maxes={f"_m{j}": F.col(f"_i{j}") for j in range(3)}, range_rows=width)
    complete = reduce(lambda a, b: a & b, [F.col(f"_m{j}").isNotNull() for j in range(3)])
    steps = seen.filter(complete).groupBy(F.least(*[
        F.col(f"_m{j}") - int(delay * 1e6) for j, (_, _, delay) in enumerate(inputs)]).alias("value")).agg(F.min("at").alias("at"))

    released = first_above(waiting, "_end", steps, "_idle", width).withColumn(
        "_idle", F.when(F.col("_idle").isNotNull(), F.greatest("_idle", F.unix_micros("arrived_at"))))
    later = first_above(released, "_idle", instants.select(F.col("at").alias("value"), "at"), "_next", width)
    return later.select("event_id", "event_ts", "user_id", "arrived_at", F.timestamp_micros("_end").alias("window_end"),
                        F.timestamp_micros("_idle").alias("released_idle_at"), F.timestamp_micros("_next").alias("released_next_at"))


def as_of_arrival(facts: DataFrame, customers: DataFrame, range_seconds: int = 86_400) -> DataFrame:
    """Each fact with the customer attributes that were current when it arrived.

    The row with the latest ``updated_at`` up to the fact's arrival counts as a whole; of rows with
    the same time the one with the greatest segment, then status. A customer's rows of each
    ``range_seconds`` become one list, which counts until the next list begins. So only the dimension
    is put in order, and a fact meets one list, however often its customer changed.
    """
    width = range_seconds * 1_000_000
    known = customers.filter(F.col("customer_id").isNotNull()).select(
        F.col("customer_id").alias("_key"), F.unix_micros("updated_at").alias("_t"),
        F.struct("updated_at", *CUSTOMER_COLUMNS).alias("_row"))
    lists = known.groupBy("_key", F.floor(F.col("_t") / width).alias("_days")).agg(
        F.min("_t").alias("_from"), F.collect_set("_row").alias("_rows"))
    # On the way back through time, the greatest of the starts passed, each negated, is the next one.
    until = running(lists.withColumn("_back", -F.col("_from")), ["_key"], "_back", inclusive=False,
                    maxes={"_next": F.col("_back")}, range_rows=100 * width)
    until = until.select("_key", "_from", (-F.col("_next")).alias("_until"), "_rows", F.lit(0).cast("long").alias("_zero"))
    arrived = F.unix_micros("arrived_at")
    found = facts.withColumn("_salt", salt(facts, F.col("customer_id").isNotNull())).join(
        until, (F.col("customer_id") == F.col("_key")) & (F.col("_salt") == F.col("_zero")) & (arrived >= F.col("_from"))
        & (F.col("_until").isNull() | (arrived < F.col("_until"))), "left")
    current = F.array_max(F.filter("_rows", lambda r: r["updated_at"] <= F.col("arrived_at")))
    return found.select(*facts.columns, current.alias("_current")).select(
        *facts.columns, *[F.col(f"_current.{c}").alias(c) for c in CUSTOMER_COLUMNS],
        F.col("_current.updated_at").alias("customer_updated_at"))


def campaign_daily_value(facts: DataFrame, attributions: DataFrame,
                         config: EnrichmentConfig = DEFAULT_CONFIG) -> DataFrame:
    """Events and metric value per campaign and day.

    A fact counts once, by its latest arrival, for every campaign with an attribution of the event
    up to ``attribution_window`` seconds after it, however many such attributions there are. A null
    campaign is one of its own; facts without a match are left out.
    """
    latest = (facts.filter(F.col("event_id").isNotNull()).groupBy("event_id")
              .agg(F.max(F.struct("arrived_at", "event_ts", "metric_value")).alias("_f"))
              .select("event_id", "_f.event_ts", "_f.metric_value"))
    late = F.unix_micros("attribution_ts") - F.unix_micros("event_ts")
    matched = (latest.join(attributions.select("event_id", "campaign_id", "attribution_ts").distinct(), "event_id")
               .filter(late.between(0, int(config.attribution_window * 1_000_000)))
               .select("event_id", "campaign_id", "event_ts", "metric_value").distinct())
    return (matched.groupBy("campaign_id", utc_date("event_ts").alias("event_date"))
            .agg(F.count(F.lit(1)).alias("events"), F.sum("metric_value").alias("metric_value")))
