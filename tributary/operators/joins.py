"""Left outer joins on a key plus an event-time range, and dimension lookups.

Interval joins are equi-joins on ``(key, time bucket)`` followed by the exact range test.
Each right row is copied into every bucket its match window touches (at most two when the
bucket is at least as wide as the window), so every left row meets each matching right row
exactly once. Bucketing spreads a hot key over many shuffle partitions instead of one
task comparing all of that key's rows pairwise.

Left rows whose key or time is null can never match. In a shuffle join all of them would
hash to one partition, so they carry a salt that spreads them over many partitions while
every matchable row and every right row carries salt 0. The left input is scanned once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Dimensions whose estimated scan size is at most this are broadcast to every task.
DEFAULT_BROADCAST_LIMIT_BYTES = 16 * 1024 * 1024
# Number of partitions over which rows that cannot match are spread.
UNMATCHABLE_SPREAD = 1024

_MICROS = 1_000_000


def _seconds(n: float) -> Column:
    return F.expr(f"make_dt_interval(0, 0, 0, {float(n)})")


def estimated_size_bytes(df: DataFrame) -> int | None:
    """Catalyst's size estimate of a DataFrame's optimized plan, or None if unavailable."""
    try:
        stats = df._jdf.queryExecution().optimizedPlan().stats()
        return int(str(stats.sizeInBytes()))
    except Exception:
        return None


def salt(df: DataFrame, matchable: Column) -> Column:
    """0 for rows that can match; otherwise a value from 1 to ``UNMATCHABLE_SPREAD``.

    It is a hash of the row's own columns, so it works on streams and a retried task gives
    every row the same value again."""
    spread = F.pmod(F.xxhash64(*df.columns), F.lit(UNMATCHABLE_SPREAD)) + 1
    return F.when(matchable, F.lit(0).cast("long")).otherwise(spread)


def interval_left_join(left: DataFrame, right: DataFrame, key: str, left_ts: str,
                       right_ts: str, lower_seconds: float, upper_seconds: float,
                       right_columns: Sequence[str], bucket_seconds: float | None = None,
                       right_key: str | None = None) -> DataFrame:
    """Every left row with every right row of equal non-null key whose time lies in
    ``[left_ts + lower, left_ts + upper]`` (both ends included); unmatched left rows once.

    Output: all left columns, then ``right_columns``. With ``bucket_seconds`` the join also
    matches on a time bucket of that width (widened to the window if smaller).
    """
    right_key = right_key or key
    matchable = F.col(key).isNotNull() & F.col(left_ts).isNotNull()
    r = right.filter(F.col(right_key).isNotNull() & F.col(right_ts).isNotNull()) \
        .select(F.col(right_key).alias("_rkey"), F.col(right_ts).alias("_rts"),
                F.lit(0).cast("long").alias("_rsalt"), *right_columns)
    lm = left.withColumn("_lsalt", salt(left, matchable))
    cond = (F.col(key) == F.col("_rkey")) & (F.col("_lsalt") == F.col("_rsalt"))
    if bucket_seconds:
        width = int(max(bucket_seconds, upper_seconds - lower_seconds, 1) * _MICROS)
        rt = F.unix_micros(F.col("_rts"))
        first = F.floor((rt - F.lit(int(upper_seconds * _MICROS))) / F.lit(width))
        last = F.floor((rt - F.lit(int(lower_seconds * _MICROS))) / F.lit(width))
        r = r.withColumn("_rbucket", F.explode(F.sequence(first, last)))
        lm = lm.withColumn("_lbucket", F.floor(F.unix_micros(F.col(left_ts)) / F.lit(width)))
        cond = cond & (F.col("_lbucket") == F.col("_rbucket"))
    lt = F.col(left_ts)
    cond = cond & F.col("_rts").between(lt + _seconds(lower_seconds),
                                        lt + _seconds(upper_seconds))
    return lm.join(r, cond, "left").select(*left.columns, *right_columns)


def dimension_left_join(df: DataFrame, dim: DataFrame, key: str | Sequence[str],
                        columns: Sequence[str],
                        broadcast_limit_bytes: int | None = None) -> DataFrame:
    """Add dimension ``columns`` by equal non-null ``key`` (one column or several); a
    missing key gives nulls and a key stored twice gives two rows.

    The dimension is broadcast when its estimated size is within ``broadcast_limit_bytes``
    (default ``DEFAULT_BROADCAST_LIMIT_BYTES``; 0 never hints). Larger dimensions use a
    shuffle join, where adaptive execution can still switch to broadcast at run time and
    split skewed partitions; rows with a null key are salted so they do not all meet in one
    partition.
    """
    if broadcast_limit_bytes is None:
        broadcast_limit_bytes = DEFAULT_BROADCAST_LIMIT_BYTES
    keys = [key] if isinstance(key, str) else list(key)
    dim_keys = [f"_dkey{i}" for i in range(len(keys))]
    has_keys = [F.col(k).isNotNull() for k in keys]
    d = dim
    for k in keys:
        d = d.filter(F.col(k).isNotNull())
    d = d.select(*[F.col(k).alias(dk) for k, dk in zip(keys, dim_keys)], *columns)
    cond = None
    for k, dk in zip(keys, dim_keys):
        part = F.col(k) == F.col(dk)
        cond = part if cond is None else cond & part
    size = estimated_size_bytes(d) if broadcast_limit_bytes else None
    if size is not None and size <= broadcast_limit_bytes:
        return df.join(F.broadcast(d), cond, "left").select(*df.columns, *columns)
    matchable = has_keys[0]
    for h in has_keys[1:]:
        matchable = matchable & h
    salted = df.withColumn("_lsalt", salt(df, matchable))
    d = d.withColumn("_dsalt", F.lit(0).cast("long"))
    return (salted.join(d, cond & (F.col("_lsalt") == F.col("_dsalt")), "left")
            .select(*df.columns, *columns))
