"""Compare a Spark DataFrame with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if hasattr(v, "tzinfo") and hasattr(v, "timestamp"):
        return round(v.timestamp(), 6)
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if hasattr(v, "as_tuple"):
        return float(v)
    return v


def multiset(rows, cols) -> Counter:
    return Counter(tuple(_norm(r[c]) for c in cols) for r in rows)


def assert_same(spark_df, folder: str, sql: str) -> None:
    cols, rows = duckdb_rows(folder, sql)
    got = [r.asDict() for r in spark_df.collect()]
    expected = [dict(zip(cols, r)) for r in rows]
    a, b = multiset(got, cols), multiset(expected, cols)
    extra, missing = a - b, b - a
    assert not extra and not missing, (list(extra.items())[:3], list(missing.items())[:3])
