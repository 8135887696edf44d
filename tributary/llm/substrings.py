"""Removing byte strings that occur more than once, by longest-previous-factor arrays.

Sorting all suffixes of a corpus is out of reach, and almost none of them matter. So each string of
``length`` bytes is dealt by its anchor, the run of ``GRAM`` bytes in it with the smallest
hash. Equal strings have equal anchors; strings whose anchor occurs once are unique and drop
out. What is left is a small share of the text, in stretches around repeated anchors. Equal
stretches are counted once, before any of them is moved.

Tasks then sort the suffixes of these stretches, clipped at ``length`` bytes. For each place
in this suffix order the previous and next smaller positions are the only candidates for the
longest earlier match (its longest previous factor). A string is a later copy when that
match reaches the full length. By default all copies are removed, the first one too;
``keep_first`` keeps the one in the document with the smallest key.

An anchor inside a common footer can have a different stretch in every document. Where the
stretches of an anchor exceed ``STRETCH_BYTES``, their strings are dealt by 128-bit hashes of
all their bytes instead, so that no task has to hold the stretches of such an anchor.

Matches never cross documents, and strings are judged on the input. Null texts count as empty.
Repeated rows are copies of each other. With ``keep_first``, equal (key, text) rows count as
one document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.arrow import Powers, byte_values, pieces, span_hashes, text_bytes
from tributary.llm.names import written

LENGTH = 200
GRAM = 64
# Stretches judged together; sorting their strings takes about 100 times as much memory.
STRETCH_BYTES = 2 << 20
# Bytes of text whose strings are looked at together; hashing takes about 90 times as much memory.
SLICE_BYTES = 1 << 19
SORTED_AT_ONCE = 1 << 15


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, gram: int, powers: Powers):
    """Runs of string starts that share an anchor: anchor hash, row, first and last start."""
    n = len(data) - length + 1
    if n <= 0:
        return (np.zeros(0, np.uint64), *(np.zeros(0, np.int64),) * 3)
    at = np.arange(len(data) - gram + 1)
    grams = span_hashes(byte_values(data), at, at + gram, powers)
    # hash above, place below: the minimum of a range is its smallest hash, leftmost on ties
    least = (grams & np.uint64(0xFFFFFFFF00000000)) | at.astype(np.uint64)
    span, reach = length - gram + 1, 1
    while 2 * reach <= span:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    anchors = (np.minimum(least[:n], least[span - reach:span - reach + n]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    starts = np.arange(n)
    rows = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:n]
    inside = starts + length <= offsets[rows + 1]
    starts, rows, anchors = starts[inside], rows[inside], anchors[inside]
    fresh = np.ones(len(starts) + 1, bool)
    fresh[1:-1] = (anchors[1:] != anchors[:-1]) | (rows[1:] != rows[:-1])
    edges = np.flatnonzero(fresh)
    return grams[anchors[edges[:-1]]], rows[edges[:-1]], starts[edges[:-1]], starts[edges[1:] - 1]


def smaller_neighbours(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each entry the nearest smaller one before and after it, or -1; entries differ.

    All entries follow their links at once: a neighbour that is not smaller passes on its own.
    """
    def before(x: np.ndarray) -> np.ndarray:
        guarded = np.concatenate([[-1], x])  # place 0 is smaller than all
        link = np.maximum(np.arange(len(guarded)) - 1, 0)
        open_ = np.flatnonzero(guarded[link] > guarded)
        while len(open_):
            link[open_] = link[link[open_]]
            open_ = open_[guarded[link[open_]] > guarded[open_]]
        return link[1:] - 1

    after = before(values[::-1])[::-1]
    return before(values), np.where(after < 0, -1, len(values) - 1 - after)


def copies(texts: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For all strings of ``length`` bytes in ``texts``, in order: whether an equal one starts
    earlier, whether one starts anywhere else, and the number of strings of each text."""
    data = np.frombuffer(b"".join(texts), np.uint8)
    sizes = np.array([len(t) for t in texts])
    counts = np.maximum(0, sizes - length + 1)
    starts = np.arange(counts.sum()) + np.repeat(np.cumsum(sizes) - sizes - np.cumsum(counts) + counts, counts)
    if not len(starts):
        return np.zeros(0, bool), np.zeros(0, bool), counts
    clipped = np.lib.stride_tricks.sliding_window_view(data, length)[starts]
    order = np.argsort(clipped.view(f"S{length}").ravel(), kind="stable")
    # bytes of the sorted neighbours tell where suffixes stop being equal in full length
    differs = [(clipped[order[i + 1:i + 1 + SORTED_AT_ONCE]] != clipped[order[i:i + SORTED_AT_ONCE][:len(order) - 1 - i]]).any(axis=1)
               for i in range(0, len(order) - 1, SORTED_AT_ONCE)]
    run = np.cumsum(np.concatenate([[0], *differs]).astype(np.int64))
    before, after = smaller_neighbours(order)
    full = ((before >= 0) & (run[before] == run)) | ((after >= 0) & (run[after] == run))
    earlier, elsewhere = np.zeros(len(order), bool), np.zeros(len(order), bool)
    earlier[order] = full
    elsewhere[order] = np.bincount(run)[run] > 1
    return earlier, elsewhere, counts


def joined_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Spans that overlap or touch as one, in order."""
    order = np.argsort(starts)
    starts, reached = starts[order], np.maximum.accumulate(ends[order])
    opens = np.ones(len(starts), bool)
    opens[1:] = starts[1:] > reached[:-1]
    return starts[opens].tolist(), reached[np.append(opens[1:], True)[:len(starts)]].tolist()


def _anchored(docs: DataFrame, length: int, gram: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for piece in pieces(batches):
            data, offsets = text_bytes(piece.column("text"))
            for begin in range(0, len(data), SLICE_BYTES):  # strings that start in this slice
                end = begin + SLICE_BYTES + length - 1
                anchors, rows, first, last = stretches(
                    data[begin:end], np.clip(offsets, begin, min(end, len(data))) - begin, length, gram, powers)
                base = offsets[rows] - begin
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchors.view(np.int64)), piece.column("doc").take(pa.array(rows)),
                     pa.array(first - base, pa.int64()), pa.array(last - base, pa.int64())],
                    ["anchor", "doc", "first", "last"])

    return docs.mapInArrow(run, "anchor long, doc long, first long, last long")


def _judged(distinct: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """Cuts within each distinct stretch: pairs of start and end, counted from its begin."""
    def judge(rows: list[dict]) -> pa.RecordBatch:
        if keep_first:
            rows.sort(key=lambda r: (r["place"]["key"] is None, r["place"]["key"] or 0, r["place"]["first"]))
        earlier, elsewhere, counts = copies([r["stretch"] for r in rows], length)
        found, at = [], 0
        for row, n in zip(rows, counts):
            flags = earlier[at:at + n] if keep_first else elsewhere[at:at + n] | (row["n"] > 1)
            edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
            found.append(edges.tolist())
            at += n
        return pa.RecordBatch.from_arrays(
            [pa.array([r["stretch_id"] for r in rows], pa.binary()), pa.array(found, pa.list_(pa.int32()))],
            ["stretch_id", "cuts"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for row in batch.to_pylist():
                if size > STRETCH_BYTES and row["anchor"] != held[-1]["anchor"]:
                    yield judge(held)
                    held, size = [], 0
                held.append(row)
                size += len(row["stretch"])
        if held:
            yield judge(held)

    return distinct.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        run, "stretch_id binary, cuts array<int>")


def _judged_by_string(distinct: DataFrame, length: int, keep_first: bool) -> DataFrame:
    """The same cuts as ``_judged``, from strings that meet one by one."""
    place = ["place"] if keep_first else []
    string = F.substr("stretch", F.col("at") + 1, F.lit(length))
    strings = distinct.select("stretch_id", "n", "stretch", *place, F.explode(F.sequence(
        F.lit(0), F.length("stretch") - length)).alias("at")).select(
        "stretch_id", "n", "at", *place, F.xxhash64(string).alias("high"), F.xxhash64(F.lit(1), string).alias("low"))
    equal = Window.partitionBy("high", "low")
    if keep_first:
        order = equal.orderBy(F.col("place.key").asc_nulls_last(), F.col("place.first") + F.col("at"), "stretch_id")
        repeated = F.row_number().over(order) > 1
    else:
        repeated = F.sum("n").over(equal) > 1
    # a stretch without repeated strings keeps its row, with no cuts
    return strings.select("stretch_id", F.when(repeated, F.col("at")).alias("at")).groupBy("stretch_id").agg(
        F.flatten(F.transform(F.collect_list("at"), lambda at: F.array(at, at + 1))).alias("cuts"))


def cut_repeated_strings(df: DataFrame, length: int = LENGTH, keep_first: bool = False, key: str = "doc_id",
                         text: str = "text") -> DataFrame:
    """Per row: key, n_bytes, n_removed, n_spans (removed runs) and kept, the bytes left."""
    gram = min(GRAM, length)
    docs = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("key", "text"))
    anchored = _anchored(docs, length, gram)
    repeated = anchored.groupBy("anchor").count().where("count > 1").select("anchor")
    marks = written(anchored.join(repeated, "anchor").groupBy("doc").agg(
        F.collect_set(F.struct("first", "last", "anchor")).alias("marks")), "substrings")
    cut = F.transform("marks", lambda m: m.withField("stretch", F.substr(
        F.col("data"), m["first"].cast("int") + 1, (m["last"] - m["first"]).cast("int") + length)))
    coded = docs.select("doc", "key", F.encode("text", "UTF-8").alias("data"))
    around = coded.join(marks, "doc").select("doc", "key", F.explode(cut).alias("m")).select(
        "doc", "key", "m.*", F.unhex(F.md5("m.stretch")).alias("stretch_id"))
    place = [F.min(F.struct("key", "first")).alias("place")] if keep_first else []
    # Each step is written, so that the shuffled texts of one are gone before the next begins.
    distinct = written(around.groupBy("anchor", "stretch", "stretch_id").agg(F.count("*").alias("n"), *place), "substrings")
    places = written(around.select("stretch_id", "doc", "key", "first", "last"), "substrings")
    large = written(distinct.groupBy("anchor").agg(F.sum(F.length("stretch")).alias("size")).where(
        F.col("size") > STRETCH_BYTES), "substrings")
    if large.isEmpty():
        judged = _judged(distinct, length, keep_first)
    else:
        sized = distinct.join(large, "anchor", "left")
        judged = _judged(sized.where("size is null").drop("size"), length, keep_first).unionByName(
            _judged_by_string(sized.where("size is not null"), length, keep_first))
    found = places.join(judged, "stretch_id")
    if keep_first:  # equal stretches after the first one go as a whole
        again = ~(F.col("key").eqNullSafe(F.col("place.key")) & (F.col("first") == F.col("place.first")))
        found = found.join(distinct.select("stretch_id", "place"), "stretch_id").withColumn("cuts", F.when(
            again, F.array(F.lit(0), (F.col("last") - F.col("first") + 1).cast("int"))).otherwise(F.col("cuts")))
    cuts = written(found.where("size(cuts) > 0").groupBy("doc").agg(
        F.collect_list(F.struct("first", "cuts")).alias("found")), "substrings")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = []
            for whole, found in zip(piece.column("text").to_pylist(), piece.column("found").to_pylist()):
                data = whole.encode()
                edges = np.concatenate([np.zeros(0, np.int64), *(np.array(f["cuts"]) + f["first"] for f in found or ())])
                starts, ends = joined_spans(edges[::2], edges[1::2] + length - 1)
                kept = b"".join(data[i:j] for i, j in zip([0, *ends], [*starts, len(data)]))
                rows.append((len(data), len(data) - len(kept), len(starts), kept))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.int64(), pa.int64(), pa.int64(), pa.binary()))]
            yield pa.RecordBatch.from_arrays([piece.column("key"), *columns],
                                             ["key", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.join(cuts, "doc", "left").select("key", "text", "found").mapInArrow(
        run, f"key {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("key", key)
