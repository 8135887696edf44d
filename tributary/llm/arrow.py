"""Arrow batches in tasks: small pieces, and texts as arrays of word hashes."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

PIECE_BYTES = 4 << 20
STRETCH_BYTES = 1 << 18
ROOT = np.uint64(0x9E3779B97F4A7C15)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def pieces(batches: Iterator[pa.RecordBatch], column: str = "text", size: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a piece holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        if batch.num_rows == 0:
            continue
        lengths = np.asarray(pa.compute.fill_null(pa.compute.binary_length(batch.column(column)), 0), np.int64)
        groups = np.cumsum(lengths) // size
        cuts = [0, *(np.flatnonzero(np.diff(groups)) + 1), batch.num_rows]
        for start, stop in zip(cuts, cuts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All UTF-8 bytes of a text column, and where each row starts (one more than rows)."""
    filled = pa.compute.fill_null(column, "").cast(pa.large_string())
    offsets = np.frombuffer(filled.buffers()[1], np.int64)[filled.offset:filled.offset + len(filled) + 1]
    buffer = filled.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    return data[offsets[0]:offsets[-1]], offsets - offsets[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * ROOT)


class Powers:
    """Powers of an odd number and of its inverse modulo 2^64, as many as asked for."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            inverse = np.uint64(pow(int(ROOT), -1, 1 << 64))
            self.up, self.down = (np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, x)]),
                                             dtype=np.uint64) for x in (ROOT, inverse))
        return self.up[:n], self.down[:n]


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """64-bit hashes of ``values[start:end]``: equal sequences give equal hashes."""
    up, down = powers.get(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[:len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts] ^ mix((ends - starts).astype(np.uint64)))


def text_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, powers: Powers) -> np.ndarray:
    """:func:`span_hashes` of bytes, for spans in order that do not overlap.

    Hashing takes about 40 bytes of memory for each byte, so the text is taken in stretches of
    about ``STRETCH_BYTES``, or one longer span.
    """
    hashes = np.empty(len(starts), np.uint64)
    cuts = np.flatnonzero(np.diff(starts // STRETCH_BYTES)) + 1
    for low, high in zip([0, *cuts], [*cuts, len(starts)]):
        if low < high:
            begin, end = starts[low], ends[high - 1]
            hashes[low:high] = span_hashes(_BYTE_VALUES[data[begin:end]], starts[low:high] - begin, ends[low:high] - begin, powers)
    return hashes


@dataclass
class Words:
    """Words (runs without ASCII white space) of many texts, one after another."""

    hashes: np.ndarray
    first: np.ndarray  # index of each row's first word; one entry more than rows
    start: np.ndarray  # byte where a word starts, counted over all rows
    end: np.ndarray


def words_of(data: np.ndarray, offsets: np.ndarray, powers: Powers) -> Words:
    inside = ~_SPACE[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    if len(data):
        begins = offsets[:-1][offsets[:-1] < offsets[1:]]
        opens[begins] = inside[begins]
        ends = offsets[1:][offsets[:-1] < offsets[1:]] - 1
        closes[ends] = inside[ends]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(text_hashes(data, start, end, powers), np.searchsorted(start, offsets), start, end)


def byte_values(data: np.ndarray) -> np.ndarray:
    return _BYTE_VALUES[data]
