"""Row selection on computed columns without recomputing them.

``DataFrame.filter`` on a column computed by an expensive expression (JSON parsing, say)
is pushed below the projection that computes it, with the expression copied into the
filter, so each row is parsed twice and, when the filter passes an exchange, parsed in the
scan tasks. :func:`keep_rows` selects rows inside a generator instead, which the optimizer
keeps above the projection: every column is computed once, after any repartitioning.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (null counts as false).

    The generator yields one marker per kept row and passes the row's own columns
    through, so columns a later step does not use are still pruned from the scan.
    """
    marker = F.filter(F.array(F.lit(True)), lambda _: F.coalesce(condition, F.lit(False)))
    return df.select("*", F.explode(marker).alias("_kept")).drop("_kept")
