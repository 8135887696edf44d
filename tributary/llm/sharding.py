"""Balanced shards by vector bin packing over bytes, words and rows.

Documents with equal texts form a group and stay together. Groups are placed, largest first,
into the shard where the dot product of their size with the shard's free capacity is highest.
To keep planning small at any data size, small groups are first joined into ``BUCKETS`` hash
buckets, and only groups above ``1 / HEAVY`` of the data in some measure are placed singly, so
a plan never has more than ``BUCKETS + 3 * HEAVY`` groups plus pieces. A group larger than
half a shard's capacity is cut into pieces of at most a ``HEAVY``-th of the data each: kept
whole it would make balance impossible.

Bytes decide: measures are weighted, and the last small buckets go where bytes are missing.
Null texts count as empty. Repeated rows each get a slot; an empty table gives no rows.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.names import written
from tributary.llm.ranks import numbered

BUCKETS = 4096
HEAVY = 256
WEIGHTS = np.array([1.0, 0.3, 0.3])
MEASURES = ("size", "words", "rows")


def place(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Shard of each item. ``sizes``: one row per item, measures as shares of the whole.

    The largest items go by dot product with free capacity; for the last tenth of the bytes
    only the shard that lacks most bytes is considered, which evens out what is left.
    """
    free = np.full((shards, sizes.shape[1]), 1.0 / shards)
    order = np.argsort(-sizes.max(axis=1), kind="stable")
    late = np.cumsum(sizes[order, 0]) > 0.9 * sizes[:, 0].sum()
    chosen = np.zeros(len(sizes), np.int64)
    for item, is_late in zip(order, late):
        if is_late:
            shard = int(np.argmax(free[:, 0]))
        else:
            fits = (free >= sizes[item]).all(axis=1)
            score = (free * WEIGHTS) @ sizes[item]
            shard = int(np.argmax(np.where(fits, score, score - 10.0)))
        chosen[item] = shard
        free[shard] -= sizes[item]
    return chosen


def assign_shards(df: DataFrame, shards: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Key, size (UTF-8 bytes plus 1), text_crc32, shard and slot (0, 1, ... within a shard)."""
    spark = df.sparkSession
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = written(df.select(
        F.col(key).alias("key"), (F.octet_length(whole) + 1).cast("long").alias("size"),
        (F.length(whole) - F.length(F.translate(whole, " \n\t", "")) + 1).cast("long").alias("words"),
        F.crc32(whole).alias("text_crc32"), F.xxhash64(whole, F.length(whole)).alias("group")), "shards")
    total = rows.agg(*(F.coalesce(F.sum(m), F.lit(0)).alias(m) for m in MEASURES[:2]), F.count("*").alias("rows")).first()
    share = [F.col(m) / max(total[m], 1) for m in MEASURES]
    groups = rows.groupBy("group").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                       F.count("*").alias("rows"))
    heavy = groups.where(F.greatest(*share) > 1 / HEAVY).withColumn(
        "pieces", F.when(F.greatest(*share) > 0.5 / shards, F.ceil(F.greatest(*share) * HEAVY)).otherwise(1))
    # at most 3 * HEAVY rows, as each holds over 1 / HEAVY of one of three totals
    heavy = spark.createDataFrame(heavy.select("group", "pieces").collect(), "group long, pieces long")

    piece = F.pmod(F.xxhash64("key", "text_crc32"), F.col("pieces"))
    items = rows.join(F.broadcast(heavy), "group", "left").withColumn(
        "item", F.when(F.col("pieces").isNull(), F.struct(F.pmod(F.hash("group"), F.lit(BUCKETS)).cast("long").alias("a"),
                                                          F.lit(-1).cast("long").alias("b")))
        .otherwise(F.struct(F.col("group").alias("a"), piece.alias("b"))))
    sums = items.groupBy("item").agg(F.sum("size").alias("size"), F.sum("words").alias("words"),
                                     F.count("*").alias("rows")).orderBy("item").collect()
    sizes = np.array([[r[m] / total[m] for m in MEASURES] for r in sums]).reshape(-1, 3)
    plan = spark.createDataFrame(
        [(tuple(r["item"]), int(s)) for r, s in zip(sums, place(sizes, shards))],
        "item struct<a:long,b:long>, shard int")

    placed = items.join(F.broadcast(plan), "item")
    return numbered(placed, ["shard"], ["key", "text_crc32", "size"], total["rows"], "slot").select(
        F.col("key").alias(key), "size", "text_crc32", "shard", "slot")
