"""Removing documents that hold passages of a benchmark, also when their parts are reordered.

Greedy string tiling: word sequences shared by a document and a benchmark item (seeds) are found
first, then the longest match not yet covered is marked, again and again, until no match of
``MIN_TILE`` words is left. Running Karp-Rabin hashes find the matches. A document is
contaminated by an item when the marked tiles cover at least ``COVERAGE`` of the item's words.
Because tiles may lie anywhere, moving sentences around does not hide a passage.

Words are runs without ASCII white space, with A-Z in lower case. In scripts written without
blanks (Chinese, Japanese, Thai, Lao, Khmer, Burmese) each character counts as a word, and
matches must be longer by the characters that a word of the script has on average.

An item of at most two shortest tiles (ten words) would count as found by one common phrase, so
it must stand in the document as a whole and in order; quotes and punctuation around words do
not matter there. That holds down to items of one word, which every document with that word
contains: leave bare answers such as "yes" out of the benchmark.

The benchmark is the fixed side: its items are sent to the tasks in blocks of at most
``BLOCK_BYTES`` of text, one pass over the documents for each block, whatever its size. An item
longer than a block makes a block of its own.

Null texts hold no words and match nothing. Repeated items and repeated documents are judged each
on their own. An empty benchmark finds nothing; an empty table gives no rows.
"""

from __future__ import annotations

import heapq
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from tributary.llm.arrow import Powers, pieces, span_hashes, text_bytes, text_hashes, words_of

MIN_TILE = 5
COVERAGE = 0.5
BLOCK_BYTES = 8 << 20
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


# scripts without blanks: first and last code point, average characters of a word
UNSPACED = [(0x0E00, 0x0EFF, 4), (0x1000, 0x109F, 4), (0x1780, 0x17FF, 4), (0x3040, 0x30FF, 2), (0x3400, 0x4DBF, 2),
            (0x4E00, 0x9FFF, 2), (0xF900, 0xFAFF, 2), (0x20000, 0x3FFFF, 2)]
_UNSPACED_TEXT = [(re.compile(f"[{chr(low)}-{chr(high)}]"), size) for low, high, size in UNSPACED]
_AROUND = np.isin(np.arange(256), list(b"\"'`()[]{}.,;:!?*_"))


def _wide_characters(data: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and code point of the characters of three or four bytes in UTF-8."""
    start = np.flatnonzero(data >= 0xE0)
    size = np.where(data[start] >= 0xF0, 4, 3)
    start, size = start[start + size <= len(data)], size[start + size <= len(data)]
    point = (data[start] & np.where(size == 4, 7, 15)).astype(np.int64)
    for k in (1, 2):
        point = point << 6 | data[start + k] & 63
    four = size == 4
    point[four] = point[four] << 6 | data[start[four] + 3] & 63
    return start, start + size, point


def word_hashes(column: pa.Array, powers: Powers, bare: bool = False) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of all rows, and the first word of each row.

    ``bare`` leaves out quotes and punctuation around words.
    """
    data, offsets = text_bytes(column)
    data = _LOWER[data]
    words = words_of(data, offsets, powers)
    begin, end, point = _wide_characters(data)
    single = np.zeros(len(point), bool)
    for low, high, _ in UNSPACED:
        single |= (point >= low) & (point <= high)
    if not bare and not single.any():
        return words.hashes, words.first
    cuts = np.setdiff1d(np.concatenate([begin[single], end[single]]), np.concatenate([words.start, words.end]))
    start, stop = np.sort(np.concatenate([words.start, cuts])), np.sort(np.concatenate([words.end, cuts]))
    if bare and len(data):
        around = _AROUND[data]
        marks = ((point >= 0x2010) & (point <= 0x205E)) | ((point >= 0x3001) & (point <= 0x301F)) | np.isin(
            point, [ord(c) for c in "！（），．：；？［］｛｝｡｢｣､"])
        for k in range(3):
            around[begin[marks] + k] = True
        latin = np.flatnonzero((data[:-1] == 0xC2) & np.isin(data[1:], [0xA1, 0xAB, 0xBB, 0xBF]))  # ¡ « » ¿
        around[latin] = around[latin + 1] = True
        edges = np.flatnonzero(np.diff(around, prepend=False, append=False))
        opens, closes = edges[::2], edges[1::2]  # runs of punctuation
        if len(opens):
            run = np.searchsorted(opens, start, side="right") - 1
            start = np.where((run >= 0) & (start < closes[run]), closes[run], start)
            run = np.searchsorted(opens, stop - 1, side="right") - 1
            stop = np.where((run >= 0) & (stop <= closes[run]), opens[run], stop)
        # nothing but punctuation: its run ends behind the place where it starts
        start, stop = start[start < stop], stop[start < stop]
    return text_hashes(data, start, stop, powers), np.searchsorted(start, offsets)


def shortest_match(text: str | None, n_words: int, min_tile: int) -> int:
    """``min_tile`` words, in characters as far as the text is written without blanks."""
    spare = sum(len(kind.findall(text or "")) * (1 - 1 / size) for kind, size in _UNSPACED_TEXT)
    return round(min_tile * n_words / (n_words - spare)) if spare else min_tile


def tile(document: np.ndarray, item: np.ndarray, min_tile: int = MIN_TILE) -> list[tuple[int, int, int]]:
    """Greedy tiles (place in document, place in item, length), longest first.

    Ties go to the match that starts first in the document, then in the item. A match found
    earlier may since have been covered in part; what is left of it is queued again.
    """
    places = defaultdict(list)
    for i, window in enumerate(zip(*(item[k:].tolist() for k in range(min_tile)))):
        places[window].append(i)
    queue = []
    for d, window in enumerate(zip(*(document[k:].tolist() for k in range(min_tile)))):
        for i in places.get(window, ()):
            if d and i and document[d - 1] == item[i - 1]:
                continue  # a longer match starts earlier
            n = min(len(document) - d, len(item) - i)
            differs = np.flatnonzero(document[d:d + n] != item[i:i + n])
            heapq.heappush(queue, (-int(differs[0] if len(differs) else n), d, i))
    in_document, in_item = np.zeros(len(document), bool), np.zeros(len(item), bool)
    tiles = []
    while queue:
        length, d, i = heapq.heappop(queue)
        length = -length
        free = ~(in_document[d:d + length] | in_item[i:i + length])
        if free.all():
            tiles.append((d, i, length))
            in_document[d:d + length] = in_item[i:i + length] = True
            continue
        edges = np.flatnonzero(np.diff(np.concatenate([[False], free, [False]]).astype(np.int8)))
        for start, stop in zip(edges[::2].tolist(), edges[1::2].tolist()):
            if stop - start >= min_tile:
                heapq.heappush(queue, (start - stop, d + start, i + start))
    return tiles


def windows(words: np.ndarray, first: np.ndarray, length: int, powers: Powers) -> tuple[np.ndarray, np.ndarray]:
    """Hash of each run of ``length`` words within a row, and the row."""
    starts = np.arange(max(0, len(words) - length + 1))
    rows = np.searchsorted(first, starts, side="right") - 1
    inside = starts + length <= first[rows + 1] if len(starts) else np.zeros(0, bool)
    starts, rows = starts[inside], rows[inside]
    return span_hashes(words, starts, starts + length, powers), rows


class Lookup:
    """Finds the items that own a run of words; ``lengths`` has the run length for each item, or 0."""

    def __init__(self, words: np.ndarray, first: np.ndarray, lengths: np.ndarray, powers: Powers) -> None:
        self.powers, self.lengths = powers, np.unique(lengths[lengths > 0]).tolist()
        found = [np.zeros((0, 2), np.uint64)]
        for length in self.lengths:
            hashes, owners = windows(words, first, length, powers)
            own = lengths[owners] == length
            found.append(np.stack([hashes[own], owners[own].astype(np.uint64)], 1))
        pairs = np.unique(np.concatenate(found), axis=0)
        self.hashes, self.owners = np.ascontiguousarray(pairs[:, 0]), pairs[:, 1].astype(np.int64)
        # one bit for each value of a hash's low bits rules out most words of a document at once
        self.sieve = np.zeros(1 << 20, bool)
        self.sieve[(self.hashes & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def pairs(self, words: np.ndarray, first: np.ndarray) -> set[tuple[int, int]]:
        """Rows and the items that they share a run with."""
        found = set()
        for length in self.lengths:
            hashes, rows = windows(words, first, length, self.powers)
            likely = self.sieve[(hashes & np.uint64((1 << 20) - 1)).astype(np.int64)]
            hashes, rows = hashes[likely], rows[likely]
            left = np.searchsorted(self.hashes, hashes, side="left")
            right = np.searchsorted(self.hashes, hashes, side="right")
            found |= {(int(row), int(item)) for row, a, b in zip(rows, left, right) for item in self.owners[a:b]}
        return found


class Seeds:
    """Items of one block: long ones by their shortest allowed matches, short ones as a whole."""

    def __init__(self, ids: list, texts: list[str | None], min_tile: int) -> None:
        self.powers, self.ids = Powers(), ids
        column = pa.array(texts, pa.string())
        self.words, self.first = word_hashes(column, self.powers)
        sizes = np.diff(self.first)
        self.least = np.array([shortest_match(text, n, min_tile) for text, n in zip(texts, sizes.tolist())], np.int64)
        short = sizes <= 2 * self.least
        self.long = Lookup(self.words, self.first, np.where(short, 0, self.least), self.powers)
        bare, first = word_hashes(column, self.powers, bare=True)
        self.short = Lookup(bare, first, np.where(short, np.diff(first), 0), self.powers)

    def matches(self, column: pa.Array) -> Iterator[tuple[int, int, int, int]]:
        """(row, item, covered words of the item, words of the item) for pairs that share a seed."""
        words, first = word_hashes(column, self.powers)
        for row, item in sorted(self.long.pairs(words, first)):
            own = self.words[self.first[item]:self.first[item + 1]]
            tiles = tile(words[first[row]:first[row + 1]], own, int(self.least[item]))
            yield row, item, sum(length for _, _, length in tiles), len(own)
        if self.short.lengths:
            for row, item in sorted(self.short.pairs(*word_hashes(column, self.powers, bare=True))):
                n_words = int(self.first[item + 1] - self.first[item])
                yield row, item, n_words, n_words


def _blocks(benchmark: DataFrame, item: str, text: str) -> Iterator[tuple[list, list]]:
    """Items in blocks of bounded size, read one partition at a time."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(item, text).toLocalIterator():
        size = 4 * len(row[1] or "")
        if ids and held + size > BLOCK_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row[0])
        texts.append(row[1])
        held += size
    if ids:
        yield ids, texts


def benchmark_matches(df: DataFrame, benchmark: DataFrame, coverage: float = COVERAGE, min_tile: int = MIN_TILE,
                      key: str = "doc_id", text: str = "text", item: str = "item_id",
                      item_text: str = "text") -> DataFrame:
    """Rows (key, item, covered_words, item_words) of documents and the items they contain."""
    spark = df.sparkSession
    kinds = f"key {df.schema[key].dataType.simpleString()}, item {benchmark.schema[item].dataType.simpleString()}"
    schema = f"{kinds}, covered_words long, item_words long"
    narrow = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    item_type = to_arrow_type(benchmark.schema[item].dataType)
    found = spark.createDataFrame([], schema)
    for ids, texts in _blocks(benchmark, item, item_text):
        block = spark.sparkContext.broadcast((ids, texts))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            seeds = None
            for piece in pieces(batches):
                seeds = seeds or Seeds(*block.value, min_tile)
                rows = [m for m in seeds.matches(piece.column("text")) if m[2] >= coverage * m[3]]
                if rows:
                    place, items, covered, n_words = zip(*rows)
                    yield pa.RecordBatch.from_arrays(
                        [piece.column("key").take(pa.array(place)), pa.array([seeds.ids[i] for i in items], item_type),
                         pa.array(covered, pa.int64()), pa.array(n_words, pa.int64())],
                        ["key", "item", "covered_words", "item_words"])

        found = found.unionByName(narrow.mapInArrow(run, schema))
    return found.withColumnsRenamed({"key": key, "item": item})


def without_benchmark(df: DataFrame, benchmark: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents that contain no benchmark item; all columns stay.

    Each pass over a block of items keeps the rows that none of its items contaminates.
    """
    coverage, min_tile = options.get("coverage", COVERAGE), options.get("min_tile", MIN_TILE)
    for ids, texts in _blocks(benchmark, options.get("item", "item_id"), options.get("item_text", "text")):
        block = df.sparkSession.sparkContext.broadcast((ids, texts))

        def run(batches: Iterator[pa.RecordBatch], block=block) -> Iterator[pa.RecordBatch]:
            seeds = None
            for piece in pieces(batches, text):
                seeds = seeds or Seeds(*block.value, min_tile)
                clean = np.ones(piece.num_rows, bool)
                for row, _, covered, n_words in seeds.matches(piece.column(text)):
                    clean[row] &= covered < coverage * n_words
                yield piece.filter(pa.array(clean))

        df = df.mapInArrow(run, df.schema)
    return df
