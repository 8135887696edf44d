"""Removing passages that an earlier document already holds, by difference-cover anchors.

A window is ``window`` consecutive words. Hashing every window of a corpus would be too much, so
hashes of shorter runs are taken only where the word's number modulo ``PERIOD`` lies in
``COVER``. The differences of COVER give every remainder, so two equal windows always share
an anchor, wherever they start. Anchors seen in two documents are then extended: only windows
around them are hashed in full and compared.

A word goes when a window over it also starts in a document with a smaller key. Windows are
judged on the input, not on what is left of it.

Words are runs without ASCII white space. Null texts have none. Documents with a null key are
never cut and cut no others. Repeated rows get equal results; equal keys with different texts are
separate documents, neither earlier than the other.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.arrow import Powers, pieces, span_hashes, text_bytes, words_of
from tributary.llm.names import written

PERIOD = 31
COVER = (0, 1, 3, 8, 12, 18)  # each remainder modulo 31 is a difference of two of these
WINDOW = 50


def _positions(first: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Row and word number of each place where ``length`` words of a row follow."""
    counts = np.maximum(0, np.diff(first) - length + 1)
    rows = np.repeat(np.arange(len(counts)), counts)
    return rows, np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts)


def _anchors(df: DataFrame, window: int) -> DataFrame:
    length, covered = window - PERIOD + 1, np.isin(np.arange(PERIOD), COVER)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for piece in pieces(batches):
            words = words_of(*text_bytes(piece.column("text")), powers)
            rows, at = _positions(words.first, length)
            used = covered[at % PERIOD] & (np.diff(words.first)[rows] >= window)
            rows, at = rows[used], at[used]
            starts = words.first[rows] + at
            hashes = span_hashes(words.hashes, starts, starts + length, powers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), piece.column("key").take(pa.array(rows)),
                 piece.column("doc").take(pa.array(rows)), pa.array(at, pa.int32())], ["anchor", "key", "doc", "at"])

    kind = df.schema["key"].dataType.simpleString()
    return df.where("key is not null").mapInArrow(run, f"anchor long, key {kind}, doc long, at int")


def _windows(marked: DataFrame, window: int) -> DataFrame:
    """Hashes of the windows that hold one of the anchors at ``marks``."""
    length = window - PERIOD + 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = Powers()
        for piece in pieces(batches):
            words = words_of(*text_bytes(piece.column("text")), powers)
            marks = piece.column("marks")
            rows = np.repeat(np.arange(piece.num_rows), np.diff(np.asarray(marks.offsets)))
            at = words.first[rows] + np.asarray(marks.flatten())
            change = np.zeros(len(words.hashes) + 2, np.int32)
            np.add.at(change, np.maximum(at + length - window, words.first[rows]), 1)
            np.add.at(change, np.minimum(at, words.first[rows + 1] - window) + 1, -1)
            starts = np.flatnonzero(np.cumsum(change) > 0)
            rows = np.searchsorted(words.first, starts, side="right") - 1
            hashes = span_hashes(words.hashes, starts, starts + window, powers)
            yield pa.RecordBatch.from_arrays(
                [pa.array(hashes.view(np.int64)), piece.column("key").take(pa.array(rows)),
                 piece.column("doc").take(pa.array(rows)), pa.array(starts - words.first[rows], pa.int32())],
                ["hash", "key", "doc", "at"])

    kind = marked.schema["key"].dataType.simpleString()
    return marked.mapInArrow(run, f"hash long, key {kind}, doc long, at int")


def cut_repeated_passages(df: DataFrame, window: int = WINDOW, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: key, n_words, n_removed and kept_text (the kept words joined by one blank)."""
    docs = df.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn(
        "doc", F.xxhash64("key", "text"))
    anchors = _anchors(docs, window)
    shared = anchors.groupBy("anchor").agg(F.min("key").alias("a"), F.max("key").alias("z")).where("a < z")
    marks = written(anchors.select("anchor", "doc", "at").join(shared.select("anchor"), "anchor").groupBy("doc").agg(
        F.collect_list("at").alias("marks")), "passages")
    windows = _windows(docs.join(marks, "doc"), window)
    earliest = windows.groupBy("hash").agg(F.min("key").alias("a"), F.max("key").alias("z")).where("a < z")
    later = written(windows.join(earliest.select("hash", "a"), "hash").where("key > a").groupBy("doc").agg(
        F.collect_set("at").alias("cuts")), "passages")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            rows = []
            for whole, cuts in zip(piece.column("text").to_pylist(), piece.column("cuts")):
                words = whole.encode().split()
                gone = np.zeros(len(words) + 1, np.int32)
                if cuts.is_valid:
                    starts = np.asarray(cuts.values)
                    np.add.at(gone, starts, 1)
                    np.add.at(gone, starts + window, -1)
                kept = [w for w, g in zip(words, np.cumsum(gone)) if not g] if gone.any() else words
                rows.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            n_words, n_removed, left = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(left)],
                ["key", "n_words", "n_removed", "kept_text"])

    kind = docs.schema["key"].dataType.simpleString()
    return docs.join(later, "doc", "left").select("key", "text", "cuts").mapInArrow(
        run, f"key {kind}, n_words long, n_removed long, kept_text string").withColumnRenamed("key", key)
