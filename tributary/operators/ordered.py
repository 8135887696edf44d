"""Running sums and maxima along an ordered log without one task per log.

A log (rows sharing ``by``) is cut into ranges of ``range_rows`` consecutive ``order``
values. Each range is windowed on its own, and a small table with one row per range
carries the totals of all earlier ranges, joined back by (log, range). No window ever
holds more than one range, so a log with a third of all rows still spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A task sorts whole ranges and holds one range at a time, so this bounds its memory for logs of any length.
DEFAULT_RANGE_ROWS = 1 << 16


def running(df: DataFrame, by: Sequence[str], order: str | Sequence[str],
            sums: Mapping[str, Column] | None = None,
            maxes: Mapping[str, Column] | None = None,
            inclusive: bool = True, range_rows: int = DEFAULT_RANGE_ROWS,
            range_on: Column | None = None) -> DataFrame:
    """Add, per log in ``order``, running sums and running maxima of the given columns.

    ``inclusive`` counts the current row; otherwise only strictly earlier rows (a row with
    no earlier rows gets 0 for sums and null for maxima). Rows tied in ``order`` are taken
    in an arbitrary but single order. Ranges are cut on ``range_on`` (default: the first
    order column), in steps of ``range_rows``; it must not decrease along ``order``.

    Rows are shuffled and sorted once, by range. The range totals come from a group-by of its
    own, which reads ``df`` again but combines before it shuffles, so only a row per range and
    task moves.
    """
    sums, maxes = dict(sums or {}), dict(maxes or {})
    keys = list(by)
    values = {f"_v_{n}": c for n, c in {**sums, **maxes}.items()}
    order_cols = [order] if isinstance(order, str) else list(order)
    cut = F.col(order_cols[0]) if range_on is None else range_on
    ranged = df.withColumns(values).withColumn("_range", F.floor(cut / F.lit(range_rows)))
    in_range = Window.partitionBy(*keys, "_range").orderBy(*order_cols)
    upto = in_range.rowsBetween(Window.unboundedPreceding,
                                Window.currentRow if inclusive else -1)
    windowed = ranged.withColumns({
        **{f"_in_{n}": F.sum(f"_v_{n}").over(upto) for n in sums},
        **{f"_in_{n}": F.max(f"_v_{n}").over(upto) for n in maxes},
    })
    totals = ranged.groupBy(*keys, "_range").agg(
        *[F.sum(f"_v_{n}").alias(f"_all_{n}") for n in sums],
        *[F.max(f"_v_{n}").alias(f"_all_{n}") for n in maxes])
    before = Window.partitionBy(*keys).orderBy("_range") \
        .rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *keys, "_range",
        *[F.coalesce(F.sum(f"_all_{n}").over(before), F.lit(0)).alias(f"_ps_{n}")
          for n in sums],
        *[F.max(f"_all_{n}").over(before).alias(f"_pm_{n}") for n in maxes])
    out = windowed.join(offsets, [*keys, "_range"]).withColumns({
        **{n: F.coalesce(F.col(f"_in_{n}"), F.lit(0)) + F.col(f"_ps_{n}") for n in sums},
        **{n: F.greatest(F.col(f"_in_{n}"), F.col(f"_pm_{n}")) for n in maxes},
    })
    helpers = ["_range", *values, *[f"_in_{n}" for n in (*sums, *maxes)],
               *[f"_ps_{n}" for n in sums], *[f"_pm_{n}" for n in maxes]]
    return out.drop(*helpers)


def first_above(df: DataFrame, bound: str, steps: DataFrame, output: str, range_width: int) -> DataFrame:
    """Adds ``output``: the first ``at`` where a rising step function is above the column ``bound``.

    ``steps`` has a row (value, at) for each step, both whole numbers; later steps are never lower.
    Bounds and steps are put in one order, from high to low, so each bound finds its step by a
    running value in ranges of ``range_width``. Null where the function stays at or below the
    bound, and for a null bound.
    """
    empty = T.StructType([T.StructField(f.name, f.dataType) for f in df.schema])
    marks = steps.select((-F.col("value")).alias("_back"), F.lit(1).alias("_step"), F.col("at").alias("_at"),
                         *[F.lit(None).cast(f.dataType).alias(f.name) for f in empty])
    asked = df.filter(F.col(bound).isNotNull()).select(
        (-F.col(bound)).alias("_back"), F.lit(0).alias("_step"), F.lit(None).cast("long").alias("_at"), "*")
    found = running(asked.unionByName(marks), [], ["_back", "_step"], maxes={"_first": -F.col("_at")}, range_rows=range_width)
    return found.filter("_step = 0").select(*df.columns, (-F.col("_first")).alias(output)).unionByName(
        df.filter(F.col(bound).isNull()).withColumn(output, F.lit(None).cast("long")))
