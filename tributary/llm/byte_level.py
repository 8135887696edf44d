"""Byte-level BPE: texts to token ids with offsets, and ids back to text.

The tokenizers library works on characters, so each of the 256 bytes is written as a visible
character first. The file of ranks names tokens by their bytes; here they become such words, and
every pair of tokens that together form a token becomes a merge. A piece of text that is a token
itself is taken as it is.

No token reaches from a word into the white space behind it, so texts are cut into words with
the white space before them, and a task encodes each distinct word once.

Null texts count as empty and have no ids. Repeated rows are encoded each; an empty table gives
no rows. Special tokens do not exist here: their names in a text are plain text.
"""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tributary.llm.arrow import pieces

VOCABULARY = "byte_bpe_multi_50k.tiktoken"
# How a text is split before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# White space goes with the word after it: no token ends in white space and goes on behind it.
WHITE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
WORDS = re.compile(f"[{WHITE}]*+[^{WHITE}]++|[{WHITE}]+")
WORDS_AT_ONCE = 20_000
REMEMBERED_WORDS = 500_000
SLICE_CHARS = 1 << 16
_BLANK_AFTER_TEXT = re.compile(r"(?<=\S) ")


def byte_characters() -> list[str]:
    """The visible character for each byte: printable Latin-1 characters stand for themselves,
    the other bytes get the characters from U+0100 on."""
    printable = {*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)}
    others = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(others)) for b in range(256)]


def read_ranks(path: str) -> dict[bytes, int]:
    with open(path, "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def load_tokenizer(path: str):
    """A tokenizer of the tokenizers library for a file of ranks."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, characters = read_ranks(path), byte_characters()
    words = {token: "".join(characters[b] for b in token) for token in ranks}
    merges = [(words[token[:i]], words[token[i:]]) for token in sorted(ranks, key=ranks.get)
              for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks]
    tokenizer = Tokenizer(models.BPE(vocab={words[t]: rank for t, rank in ranks.items()}, merges=merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([
        pre_tokenizers.Split(Regex(SPLIT), "isolated"), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer


def slices(text: str, size: int = SLICE_CHARS) -> Iterator[str]:
    """``text`` in slices of about ``size`` characters; all but the first start with a blank that
    follows another character. Text without such a blank stays whole."""
    start = 0
    while len(text) - start > size and (cut := _BLANK_AFTER_TEXT.search(text, start + size)):
        yield text[start:cut.start()]
        start = cut.start()
    yield text[start:]


class Runs:
    """Many short arrays, stored as one to copy from."""

    def __init__(self, lengths: np.ndarray, data: np.ndarray):
        self.lengths, self.data = np.append(lengths, 0).astype(np.int64), data  # the last one is empty
        self.starts = np.cumsum(self.lengths) - self.lengths

    def join(self, which: np.ndarray) -> np.ndarray:
        """The arrays with these numbers, one after another; unknown numbers give nothing."""
        last = len(self.lengths) - 1
        which = np.where((which >= 0) & (which < last), which, last)
        lengths = self.lengths[which]
        shift = self.starts[which] - (np.cumsum(lengths) - lengths)
        return self.data[np.repeat(shift, lengths) + np.arange(lengths.sum())]


def token_bytes(tokens: dict[int, bytes]) -> Runs:
    """The bytes of every token by its id."""
    known = [tokens.get(i, b"") for i in range(max(tokens, default=-1) + 1)]
    return Runs(np.array([*map(len, known)], np.int64), np.frombuffer(b"".join(known), np.uint8))


class WordEncoder:
    """The ids of texts, with every distinct word encoded once for as long as it is remembered.

    ``encode_batch`` takes a list of words and gives a list of ids for each. ``words`` cuts texts
    where no token reaches over.
    """

    def __init__(self, encode_batch, words: re.Pattern = WORDS):
        self.encode_batch, self.words = encode_batch, words
        self.forget()

    def forget(self) -> None:
        self.number, self.ids = defaultdict(), Runs(np.zeros(0), np.zeros(0, np.int32))
        self.number.default_factory = self.number.__len__

    def __call__(self, texts: list[str]) -> list[np.ndarray]:
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.number)
        places = [np.concatenate([
            np.fromiter(map(self.number.__getitem__, self.words.findall(part)), np.int64) for part in slices(text)])
            for text in texts]
        new = islice(self.number, known, None)
        while words := list(islice(new, WORDS_AT_ONCE)):
            found = self.encode_batch(words)
            self.ids = Runs(np.concatenate([self.ids.lengths[:-1], [*map(len, found)]]),
                            np.concatenate([self.ids.data, np.fromiter(chain.from_iterable(found), np.int32)]))
        return [self.ids.join(place) for place in places]


def batch_encoder(tokenizer):
    """Lists of texts to lists of ids, on the task's own core."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def list_array(parts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.cumsum([0, *map(len, parts)])
    values = np.concatenate(parts) if parts else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values, kind))


def character_offsets(data: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First character and the one after the last for tokens that end at the bytes ``ends``.

    A token that holds only some bytes of a character counts as covering it."""
    begun = np.cumsum((data & 0xC0) != 0x80)  # characters begun up to and including each byte
    starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
    return begun[starts] - 1, begun[ends - 1]


def encode(df: DataFrame, vocabulary: str, key: str = "doc_id", text: str = "text", offsets: bool = False) -> DataFrame:
    """(key, ids) for each row, and with ``offsets`` the characters that each token covers
    (``starts``, and ``ends`` after the last)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_words = table = None
        for batch in pieces(batches):
            if encode_words is None:
                encode_words = WordEncoder(batch_encoder(load_tokenizer(vocabulary)))
                table = token_bytes({rank: token for token, rank in read_ranks(vocabulary).items()}) if offsets else None
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids = encode_words(texts)
            columns = [batch.column("key"), list_array(ids, pa.int32())]
            if offsets:
                spans = [character_offsets(np.frombuffer(t.encode(), np.uint8), np.cumsum(table.lengths[i])) if t
                         else (i, i) for t, i in zip(texts, ids)]
                columns += [list_array([s for s, _ in spans], pa.int32()), list_array([e for _, e in spans], pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["key", "ids", "starts", "ends"][:len(columns)])

    kind = df.schema[key].dataType.simpleString()
    more = ", starts array<int>, ends array<int>" if offsets else ""
    found = df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(run, f"key {kind}, ids array<int>{more}")
    return found.withColumnRenamed("key", key)


def decode(df: DataFrame, vocabulary: str, ids: str = "ids", output: str = "decoded") -> DataFrame:
    """Add ``output``: the bytes that the column ``ids`` stands for (replaces a column of that name).

    Bytes are joined before anything reads them as characters, so a character split over several
    tokens comes out whole; see :func:`as_text` for ids that end within one. Unknown and null ids
    give no bytes, a null list gives null.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = None
        for batch in batches:
            table = table or token_bytes({rank: token for token, rank in read_ranks(vocabulary).items()})
            lists = batch.column(batch.schema.get_field_index(ids))
            decoded = [None if row.values is None else table.join(
                np.asarray(pa.compute.fill_null(row.values, -1), np.int64)).tobytes() for row in lists]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, output])

    kept = df.select(*[c for c in df.columns if c.lower() != output.lower()])
    return kept.mapInArrow(run, T.StructType([*kept.schema, T.StructField(output, T.BinaryType())]))


def as_text(column: str) -> F.Column:
    """Decoded bytes as text; bytes that form no character become U+FFFD."""
    return F.make_valid_utf8(F.col(column).cast("string"))


def default_vocabulary() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
