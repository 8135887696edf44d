"""Shards: balance, copies together, gapless slots, on rows made up here."""

import random
import zlib
from collections import defaultdict

from tributary.llm import sharding


def shards_of(spark, texts, n=8):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, shard string")
    rows = sharding.assign_shards(df, n).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots = defaultdict(list)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
    for found in slots.values():
        assert sorted(found) == list(range(len(found)))
    return rows


def bytes_by_shard(rows, n=8):
    total = [0] * n
    for r in rows:
        total[r.shard] += r.size
    return total


def test_bytes_are_even_and_copies_stay_together(spark):
    rng = random.Random(1)
    texts = ["é" * rng.randint(0, 900) + str(i) for i in range(3000)]
    texts += [texts[i % 40] for i in range(300)] + [None, "", "long " * 3000]
    rows = shards_of(spark, texts)
    total = bytes_by_shard(rows)
    assert max(total) <= 1.02 * min(total)
    where = defaultdict(set)
    for r in rows:
        where[texts[r.doc_id] or ""].add(r.shard)
    assert all(len(s) == 1 for s in where.values())


def test_a_third_of_all_rows_being_copies_is_split(spark):
    rng = random.Random(2)
    texts = ["same text " * 30] * 1500 + ["".join(rng.choices("abc ", k=300)) for _ in range(3000)]
    total = bytes_by_shard(shards_of(spark, texts))
    assert max(total) <= 1.03 * min(total)


def test_few_rows_and_none(spark):
    shards_of(spark, ["a"])
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert sharding.assign_shards(empty, 8).count() == 0
