"""Packing documents into token sequences of fixed length, planned on a length histogram.

A document is its token ids and one closing id 0. Longer ones than a sequence are cut; the first
piece takes the remainder, so all others fill a sequence each. Best-fit runs over the counts
of each length, longest first: its work depends on the number of lengths, not of documents.
Documents then take the planned slots by joining on their rank within their length.

Null texts count as empty (one closing id). Repeated rows are packed each; an empty table gives
no rows.
"""

from __future__ import annotations

import os
import re
import zlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.arrow import pieces
from tributary.llm.byte_level import WHITE, WordEncoder, batch_encoder
from tributary.llm.names import written
from tributary.llm.ranks import numbered

SEQUENCE = 2048
CLOSING_ID = 0
VOCABULARY = "byte_bpe_50k.json"
# Words end before a sign that follows a letter, as no token holds both: "end", "end." and "end," share one.
_LETTERS = "A-Za-zÀ-ÖØ-öø-ÿ"
WORDS = re.compile(f"[{WHITE}]*+(?:[{_LETTERS}]++(?=[!-@\\[-`{{-~])|[^{WHITE}]++)|[{WHITE}]+")


@lru_cache(maxsize=1)
def load_encoder(path: str) -> WordEncoder:
    """Texts to ids for a file of the tokenizers library with a byte-level BPE.

    A Python worker keeps it, so a task need not encode the words of the tasks before it again.
    """
    from tokenizers import Tokenizer

    return WordEncoder(batch_encoder(Tokenizer.from_file(path)), WORDS)


def cut_points(length: int, size: int) -> list[int]:
    """Where the pieces of a document of ``length`` ids start; only the first may be shorter."""
    return [0, *range((length - 1) % size + 1, length, size)]


def token_pieces(df: DataFrame, vocabulary: str, size: int = SEQUENCE, key: str = "doc_id",
                 text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = None
        for batch in pieces(batches):
            encode = encode or load_encoder(vocabulary)
            rows = []
            for place, ids in enumerate(encode([text or "" for text in batch.column("text").to_pylist()])):
                ids = np.append(ids, CLOSING_ID).astype("<u4")
                starts = cut_points(len(ids), size)
                for piece, (start, stop) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((place, piece, start, stop - start, zlib.crc32(ids[start:stop].tobytes())))
            place, *columns = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key").take(pa.array(place)), *(pa.array(c, kind) for c, kind in zip(
                    columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64())))],
                ["key", "piece", "start", "length", "ids_crc32"])

    kind = df.schema[key].dataType.simpleString()
    narrow = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"key {kind}, piece int, start long, length long, ids_crc32 long")


def plan_slots(counts: dict[int, int], size: int = SEQUENCE) -> list[tuple[int, int, int, int, int]]:
    """Best-fit, longest first, for ``counts`` of pieces by length.

    Gives rows (length, rank, n, sequence, offset): the ``n`` pieces of this length from
    ``rank`` on go to ``n`` sequences from ``sequence`` on, at ``offset``. Sequences with
    equal room are handled as ranges of numbers.
    """
    room: dict[int, list[tuple[int, int]]] = defaultdict(list)
    plan, opened = [], 0
    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            fit = min((r for r, ranges in room.items() if r >= length and ranges), default=None)
            if fit is None:
                fit = size
                new = max(1, left // (size // length))  # each takes as many of this length as fit
                room[size].append((opened, new))
                opened += new
            first, n = room[fit].pop()
            n_used = min(n, left)
            if n > n_used:
                room[fit].append((first + n_used, n - n_used))
            plan.append((length, rank, n_used, first, size - fit))
            if fit > length:
                room[fit - length].append((first, n_used))
            rank, left = rank + n_used, left - n_used
    return plan


def pack(df: DataFrame, vocabulary: str, size: int = SEQUENCE, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece: key, piece, start, length, ids_crc32, sequence_id and offset."""
    cut = written(token_pieces(df, vocabulary, size, key, text), "packing")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # one per length
    plan = df.sparkSession.createDataFrame(
        plan_slots(counts, size), "length long, from_rank long, n long, sequence long, offset long")
    ranked = numbered(cut, ["length"], ["key", "piece", "ids_crc32"], sum(counts.values()), "rank")
    inside = (F.col("rank") >= F.col("from_rank")) & (F.col("rank") < F.col("from_rank") + F.col("n"))
    slots = ranked.join(F.broadcast(plan.withColumnRenamed("length", "planned")),
                        (F.col("length") == F.col("planned")) & inside)
    return slots.select(F.col("key").alias(key), "piece", "start", "length", "ids_crc32",
                        (F.col("sequence") + F.col("rank") - F.col("from_rank")).alias("sequence_id"), "offset")


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
