"""Near-duplicate documents: a join on the Jaccard similarity of their word shingles.

1. Each text becomes its set of distinct word shingles (A-Z in lower case, words are runs
   without ASCII white space). Texts with equal sets form one class from here on.
2. Min-wise hashes deal the classes out: classes that may be similar come into one family. A
   link at the threshold is missed with a chance of less than ``MISS`` (1e-10), closer ones less.
3. Within a family a T-occurrence search finds the links exactly. To link with a set of n
   shingles another one must share at least T of them. The inverted lists of the rarest
   shingles are merged, and sets that occur often enough there are looked up in the longest
   lists by binary search (DivideSkip). Families above ``BLOCK_SHINGLES`` are searched in
   pairs of blocks, so memory stays bounded.
4. Linked classes are joined into components. A pair that is already connected is not
   searched again, so a large group of copies costs about as much as its size.

Texts with fewer words than a shingle count as one shingle of all their words; texts without
words link with nothing. Null texts have no words. Repeated rows each get a row in the result.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.arrow import ROOT, Powers, mix, pieces, span_hashes, text_bytes, words_of
from tributary.llm.components import connected_components
from tributary.llm.names import fresh_names, written

MISS = 1e-10
BAND_ROWS = 5
BLOCK_SHINGLES = 4_000_000
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def band_count(percent: int) -> int:
    """Bands of BAND_ROWS min-wise hashes that miss a link at the threshold with chance MISS."""
    return math.ceil(math.log(MISS) / math.log(1 - min(0.999, percent / 100) ** BAND_ROWS))


def shingle_sets(column: pa.Array, words: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Sorted distinct shingle hashes of all rows, and where each row's begin."""
    data, offsets = text_bytes(column)
    found = words_of(_LOWER[data], offsets, powers)
    n_words = np.diff(found.first)
    counts = np.where(n_words == 0, 0, np.maximum(1, n_words - words + 1))
    rows = np.repeat(np.arange(len(counts)), counts)
    starts = np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts) + found.first[:-1][rows]
    hashes = span_hashes(found.hashes, starts, np.minimum(starts + words, found.first[1:][rows]), powers)
    order = np.lexsort((hashes, rows))
    hashes, rows = hashes[order], rows[order]
    fresh = np.ones(len(rows), bool)
    fresh[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    hashes, rows = hashes[fresh], rows[fresh]
    return hashes, np.searchsorted(rows, np.arange(len(counts) + 1))


def family_sets(family: pa.Table, words: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """:func:`shingle_sets` of a whole family, made from a few megabytes of text at a time."""
    found = [shingle_sets(piece.column("text"), words, powers) for piece in pieces(family.to_batches())]
    sizes = np.concatenate([np.diff(first) for _, first in found])
    return np.concatenate([hashes for hashes, _ in found]), np.concatenate([[0], np.cumsum(sizes)])


def set_ids(hashes: np.ndarray, first: np.ndarray) -> list[bytes | None]:
    """128 bits that are equal for equal sets; null for empty ones."""
    full = first[:-1] < first[1:]
    starts = first[:-1][full]
    if not len(starts):
        return [None] * len(full)
    sums = mix(np.add.reduceat(hashes, starts))
    mixed = mix(np.add.reduceat(mix(hashes ^ ROOT), starts))
    ids = iter(np.stack([sums, mixed], 1).astype(">u8"))
    return [next(ids).tobytes() if x else None for x in full]


def band_keys(hashes: np.ndarray, first: np.ndarray, bands: int) -> np.ndarray:
    """One row of ``bands`` keys per non-empty set."""
    starts = first[:-1][first[:-1] < first[1:]]
    keys = np.empty((len(starts), bands), np.uint64)
    factors = mix(np.arange(1, bands * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
    for band in range(bands):
        key = np.full(len(starts), band, np.uint64)
        for factor in factors[band * BAND_ROWS:(band + 1) * BAND_ROWS]:
            key = mix(key ^ np.minimum.reduceat(hashes * factor, starts)) if len(starts) else key
        keys[:, band] = key
    return keys


def linked(hashes: np.ndarray, first: np.ndarray, percent: int, queries: np.ndarray | None = None) -> list[tuple[int, int]]:
    """Links that connect all sets with a Jaccard similarity of ``percent`` or more.

    Only links between parts that are not yet connected are given: they are as many as it
    takes to connect the sets, not all pairs. With ``queries`` (a mask), only links between a
    query and another set are searched.
    """
    n_sets = len(first) - 1
    sizes = np.diff(first)
    owner = np.repeat(np.arange(n_sets), sizes)
    indexed = np.ones(n_sets, bool) if queries is None else ~queries
    shingles, token = np.unique(hashes, return_inverse=True)
    keep = indexed[owner]
    order = np.argsort(token[keep], kind="stable")
    postings = owner[keep][order]  # sets in rising order within the list of a shingle
    begin = np.searchsorted(token[keep][order], np.arange(len(shingles) + 1))
    lengths = np.diff(begin)
    part = np.arange(n_sets)
    links = []
    for query in range(n_sets) if queries is None else np.flatnonzero(queries):
        own = token[first[query]:first[query + 1]]
        own = own[np.argsort(lengths[own], kind="stable")]
        needed = -(-percent * len(own) // 100)
        longest = int(lengths[own[-1]])
        if longest == 0 or needed == 0:
            continue
        set_aside = min(needed - 1, int(needed / (0.05 * math.log2(longest + 1) + 1)))
        short, long = own[:len(own) - set_aside], own[len(own) - set_aside:]
        short = short[lengths[short] > 0]
        if not len(short):
            continue
        merged = np.sort(np.concatenate([postings[begin[t]:begin[t + 1]] for t in short]), kind="stable")
        edges = np.flatnonzero(np.concatenate([[True], merged[1:] != merged[:-1], [True]]))
        found, shared = merged[edges[:-1]], np.diff(edges)
        likely = (shared >= needed - set_aside) & (part[found] != part[query]) & (
            100 * sizes[found] >= percent * len(own)) & (100 * len(own) >= percent * sizes[found])
        found, shared = found[likely], shared[likely]
        for place, t in enumerate(long):
            if not len(found):
                break
            entries = postings[begin[t]:begin[t + 1]]
            at = np.searchsorted(entries, found)
            shared = shared + (entries[np.minimum(at, len(entries) - 1)] == found)
            if place % 16 == 15:  # drop sets that can no longer reach the overlap
                possible = shared + len(long) - place - 1 >= needed
                found, shared = found[possible], shared[possible]
        similar = found[100 * shared >= percent * (len(own) + sizes[found] - shared)]
        for other in similar:
            if part[other] != part[query]:
                links.append((int(query), int(other)))
                part[part == part[other]] = part[query]
    return links


def _deal(df: DataFrame, words: int, bands: int) -> DataFrame:
    """Key, text hash, number of shingles, set id and band keys of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for piece in pieces(batches):
            hashes, first = shingle_sets(piece.column("text"), words, powers)
            counts = np.diff(first)
            keys = band_keys(hashes, first, bands).view(np.int64)
            ends = np.concatenate([[0], np.cumsum(np.where(counts > 0, bands, 0))]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), piece.column("text_hash"), pa.array(counts, pa.int64()),
                 pa.array(set_ids(hashes, first), pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends), pa.array(keys.ravel()))],
                ["key", "text_hash", "n_shingles", "set_id", "bands"])

    kind = df.schema["key"].dataType.simpleString()
    return df.mapInArrow(run, f"key {kind}, text_hash long, n_shingles long, set_id binary, bands array<long>")


def _search(families: DataFrame, words: int, percent: int) -> DataFrame:
    """Links within each group of (root, left, right); ``side`` is the block of a row."""
    def run(group: pa.Table) -> pa.Table:
        hashes, first = family_sets(group, words, Powers())
        ids = group.column("set_id").to_pylist()
        left, right = group.column("left")[0].as_py(), group.column("right")[0].as_py()
        queries = None if left == right else np.asarray(group.column("side")) == right
        found = linked(hashes, first, percent, queries)
        return pa.table({"a": pa.array([ids[a] for a, _ in found], pa.binary()),
                         "b": pa.array([ids[b] for _, b in found], pa.binary())})

    return families.groupBy("root", "left", "right").applyInArrow(run, "a binary, b binary")


def similar_components(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id",
                       text: str = "text") -> DataFrame:
    """Per row: key, text_hash (xxhash64), n_shingles and component_id, the smallest key that
    links of at least ``percent`` Jaccard similarity lead to, the row's own included."""
    narrow = df.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("text_hash"))
    dealt = written(_deal(narrow, words, band_count(percent)), "similarity")
    classes = dealt.where("set_id is not null").groupBy("set_id").agg(
        F.min(F.struct("key", "text_hash", "n_shingles", "bands")).alias("one"), F.min("key").alias("least"))
    classes = written(classes.select("set_id", "least", "one.*"), "similarity")

    banded = classes.select("set_id", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("set_id").alias("a"), F.max("set_id").alias("z")).where("a < z")
    may_link = banded.join(shared, "band").where("set_id <> a").select("a", F.col("set_id").alias("b"))
    family = connected_components(may_link)

    members = classes.join(family.withColumnRenamed("node", "set_id"), "set_id").select(
        "root", "set_id", "key", "text_hash", "n_shingles")
    blocks = members.groupBy("root").agg(F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int").alias("blocks"))
    sides = members.join(blocks, "root").withColumn("side", F.pmod(F.hash("set_id"), "blocks"))
    paired = sides.select("set_id", "root", "side", "key", "text_hash", F.explode(
        F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")).select(
        "set_id", "root", "side", "key", "text_hash", F.least("side", "other").alias("left"),
        F.greatest("side", "other").alias("right"))
    texts = narrow.withColumnsRenamed({"key": "k", "text_hash": "h"})
    same = F.col("k").eqNullSafe(F.col("key")) & (F.col("h") == F.col("text_hash"))
    with_text = texts.join(paired, same).select("root", "left", "right", "side", "set_id", "text")
    links = _search(with_text, words, percent)

    roots = connected_components(links).withColumnRenamed("node", "set_id")
    labelled = classes.select("set_id", "least").join(roots, "set_id", "left").withColumn(
        "root", F.coalesce("root", "set_id"))
    smallest = labelled.groupBy("root").agg(F.min("least").alias("component_id"))
    component = labelled.join(smallest, "root").select("set_id", "component_id")
    return dealt.select("key", "text_hash", "n_shingles", "set_id").join(component, "set_id", "left").select(
        F.col("key").alias(key), "text_hash", "n_shingles",
        F.when(F.col("set_id").isNull(), F.col("key")).otherwise(F.col("component_id")).alias("component_id"))


def one_of_each(df: DataFrame, words: int = 5, percent: int = 80, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each group of near copies: the one with the smallest key. Columns stay.

    Repeated rows (equal key and text) count as copies; rows without words are all different.
    """
    own_key, own_hash = fresh_names(df, "own_key", "own_hash")
    found = similar_components(df, words, percent, key, text)
    kept = found.where(F.col(key).eqNullSafe(F.col("component_id"))).select(
        F.col(key).alias(own_key), F.col("text_hash").alias(own_hash)).distinct()
    same = F.col(key).eqNullSafe(F.col(own_key)) & (F.xxhash64(text) == F.col(own_hash))
    hashed, = fresh_names(df, "text_hash")
    return df.join(kept, same, "left_semi").withColumn(hashed, F.xxhash64(text)).dropDuplicates(
        [key, hashed]).drop(hashed)
