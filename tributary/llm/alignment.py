"""Aligning two tokenizers: which tokens of one vocabulary lie over which of the other.

Both vocabularies cut the same bytes, so a token is a row of a sparse matrix with a one for each
of its bytes. The product of one matrix with the other's transpose links the tokens that share
bytes. Where tokens of both end at the same byte, a group ends; the product of the matrices
of tokens and groups links the tokens that share a group.

``a`` is a byte-level BPE and ``b`` a sentencepiece model that puts a blank before the text, so
the text is taken with one blank in front. Null and empty texts, and texts whose bytes one of the
vocabularies changes, have no tokens. Repeated rows are aligned each; an empty table gives no
rows. Texts are cut into words before blanks, where no token of either reaches over.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.arrow import pieces
from tributary.llm.byte_level import WHITE, Runs, batch_encoder, byte_characters, slices, token_bytes
from tributary.llm.names import written

BYTE_VOCABULARY = "byte_bpe_50k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"
# A word ends before a blank that follows a character other than white space.
WORDS = re.compile(f"[{WHITE}]*+[^{WHITE}]++(?:(?! )[{WHITE}]++[^{WHITE}]*+)*+|[{WHITE}]++")
WORDS_AT_ONCE = 10_000
REMEMBERED_WORDS = 300_000
PIECE_BYTES = 1 << 20
# Documents that look up the counts of their links together.
CHUNK_BYTES = 16 << 20
# Entries that a matrix product holds at once.
PRODUCT_ENTRIES = 1 << 20


@dataclass
class SparseRows:
    """A matrix of ones by rows: row i has the columns ``columns[starts[i]:starts[i + 1]]``."""

    starts: np.ndarray
    columns: np.ndarray

    def slice(self, first: int, last: int) -> SparseRows:
        starts = self.starts[first:last + 1]
        return SparseRows(starts - starts[0], self.columns[starts[0]:starts[-1]])


def tiles(lengths: np.ndarray) -> tuple[SparseRows, SparseRows]:
    """Rows that each take the next ``lengths`` columns, and the transpose of this matrix."""
    starts = np.concatenate([[0], np.cumsum(lengths)])
    return (SparseRows(starts, np.arange(starts[-1])),
            SparseRows(np.arange(starts[-1] + 1), np.repeat(np.arange(len(lengths)), lengths)))


def multiply(left: SparseRows, right: SparseRows) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The product as (row, column, value) of its entries, row by row.

    Each entry of a left row brings in the right row of that number; what falls on the same
    column adds up. Only as many left rows are taken at once as bring in PRODUCT_ENTRIES
    entries, or one row.
    """
    sizes = (right.starts[1:] - right.starts[:-1])[left.columns]
    brought = np.concatenate([[0], np.cumsum(sizes)])[left.starts]
    first, n_rows = 0, len(left.starts) - 1
    while first < n_rows:
        last = max(first + 1, int(np.searchsorted(brought, brought[first] + PRODUCT_ENTRIES, "right")) - 1)
        part = left.slice(first, last)
        own = sizes[left.starts[first]:left.starts[last]]
        shift = right.starts[part.columns] - (np.cumsum(own) - own)
        column = right.columns[np.repeat(shift, own) + np.arange(own.sum())]
        row = np.repeat(np.arange(first, last), brought[first + 1:last + 1] - brought[first:last])
        if np.any((np.diff(row) == 0) & (np.diff(column) < 0)):
            order = np.lexsort((column, row))
            row, column = row[order], column[order]
        new = np.ones(len(row), bool)
        new[1:] = (np.diff(row) != 0) | (np.diff(column) != 0)
        at = np.flatnonzero(new)
        yield row[at], column[at], np.diff(np.append(at, len(row)))
        first = last


@dataclass
class Alignment:
    """Tokens per group of both sides, the linked tokens (places in ``a`` and ``b``), and for each
    token of ``a`` how many tokens of ``b`` share its group."""

    group_a: np.ndarray
    group_b: np.ndarray
    link_a: np.ndarray
    link_b: np.ndarray
    shared: np.ndarray


def align_tokens(lengths_a: np.ndarray, lengths_b: np.ndarray) -> Alignment:
    """Align tokens that cut the same bytes, given how many bytes each has."""
    ends_a, ends_b = np.cumsum(lengths_a), np.cumsum(lengths_b)
    borders = np.intersect1d(ends_a, ends_b, assume_unique=True)
    group_a = np.diff(np.searchsorted(ends_a, borders, "right"), prepend=0)
    group_b = np.diff(np.searchsorted(ends_b, borders, "right"), prepend=0)
    links = [(i, j) for i, j, _ in multiply(tiles(lengths_a)[0], tiles(lengths_b)[1])]
    link_a, link_b = (np.concatenate([np.zeros(0, np.int64), *side]) for side in (zip(*links) if links else ((), ())))
    shared = np.zeros(len(lengths_a), np.int64)
    for i, _, _ in multiply(tiles(group_a)[1], tiles(group_b)[0]):
        shared += np.bincount(i, minlength=len(shared))
    return Alignment(group_a, group_b, link_a, link_b, shared)


# What is known of a word, besides its pairs of ids and its groups.
NUMBERS = ("changed", "n_a", "n_b", "n_groups", "n_links", "n_shared")


class Aligner:
    """Aligns texts word by word. A distinct word is aligned once for as long as it is remembered."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(byte_vocabulary)
        tokenizer.encode_special_tokens = True  # their names in a text are plain text
        byte_of = {character: byte for byte, character in enumerate(byte_characters())}
        self.encode_a = batch_encoder(tokenizer)
        self.bytes_a = token_bytes({i: bytes(byte_of.get(c, 0) for c in word) for word, i in tokenizer.get_vocab().items()})
        model = SentencePieceProcessor(model_file=piece_vocabulary)
        pieces = [model.id_to_piece(i) for i in range(model.get_piece_size())]
        if any(re.search("[^▁]▁", piece) for piece in pieces):
            raise ValueError("pieces must not reach from a word over the blank behind it")
        self.bytes_b = token_bytes({i: bytes([int(piece[1:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
                                    for i, piece in enumerate(pieces)})
        blank = [model.piece_to_id("▁")]
        # The model puts a blank in front itself, but not before an empty text.
        self.encode_b = lambda words: [ids or blank for ids in model.encode([w[1:] for w in words], num_threads=1)]
        self.forget()

    def forget(self) -> None:
        self.number, self.groups, self.pairs = defaultdict(), [], Runs(np.zeros(0), np.zeros(0, np.int64))
        self.numbers = np.zeros((0, len(NUMBERS)), np.int64)
        self.number.default_factory = self.number.__len__

    def learn(self, words: list[str]) -> None:
        """Align new words, all at once as if they were one text."""
        data = [w.encode() for w in words]
        sizes = np.array([*map(len, data)])
        byte_word, data = np.repeat(np.arange(len(words)), sizes), np.frombuffer(b"".join(data), np.uint8)
        same, sides = np.ones(len(words), bool), []
        for encode, table in ((self.encode_a, self.bytes_a), (self.encode_b, self.bytes_b)):
            found = encode(words)
            ids = np.fromiter(chain.from_iterable(found), np.int64)
            word = np.repeat(np.arange(len(words)), [*map(len, found)])
            same &= np.bincount(word, table.lengths[ids], len(words)) == sizes
            sides.append((ids, word, table))
        for ids, word, table in sides:
            own = np.flatnonzero(same[byte_word])
            same[byte_word[own[table.join(ids[same[word]]) != data[own]]]] = False
        (a, word_a, _), (b, word_b, _) = ((ids[same[word]], word[same[word]], None) for ids, word, _ in sides)
        found = align_tokens(self.bytes_a.lengths[a], self.bytes_b.lengths[b])

        text_a, text_b = list(map(str, a)), list(map(str, b))
        ends_a, ends_b = np.cumsum(found.group_a).tolist(), np.cumsum(found.group_b).tolist()
        group_word = word_a[np.cumsum(found.group_a) - 1]
        groups = [[] for _ in words]
        for word, i, j, k, m in zip(group_word.tolist(), [0, *ends_a], ends_a, [0, *ends_b], ends_b):
            groups[word].append(f"{','.join(text_a[i:j])}|{','.join(text_b[k:m])}")
        self.groups += [";".join(g) for g in groups]

        link_word, n = word_a[found.link_a], len(words)
        counts = [np.bincount(w, minlength=n) for w in (word_a, word_b, group_word, link_word)]
        self.numbers = np.concatenate([self.numbers, np.stack(
            [~same, *counts, np.bincount(word_a, found.shared, n)], axis=1).astype(np.int64)])
        self.pairs = Runs(np.concatenate([self.pairs.lengths[:-1], counts[-1]]),
                          np.concatenate([self.pairs.data, a[found.link_a] << 32 | b[found.link_b]]))

    def align(self, texts: list[str | None]) -> Iterator[tuple[np.ndarray, str, np.ndarray, np.ndarray]]:
        """For each text: NUMBERS, groups, the distinct pairs of linked ids (a * 2^32 + b) and how many
        links each has."""
        if len(self.number) > REMEMBERED_WORDS:
            self.forget()
        known = len(self.number)
        places = [np.concatenate([np.zeros(0, np.int64), *(
            np.fromiter(map(self.number.__getitem__, WORDS.findall(part)), np.int64) for part in slices(" " + text))])
            if text else np.zeros(0, np.int64) for text in texts]
        new = islice(self.number, known, None)
        while words := list(islice(new, WORDS_AT_ONCE)):
            self.learn(words)
        for place in places:
            numbers = self.numbers[place].sum(0)
            if numbers[0]:
                numbers, place = np.zeros_like(numbers), place[:0]
            yield (numbers, ";".join(map(self.groups.__getitem__, place.tolist())),
                   *np.unique(self.pairs.join(place), return_counts=True))


def align(df: DataFrame, byte_vocabulary: str, piece_vocabulary: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row: key, chunk, n_a and n_b (tokens), n_groups, n_links (pairs of tokens that share
    bytes), n_shared (pairs that share a group), groups and links.

    ``groups`` is text such as ``17,4|9;5|8,3``: for each group the ids of ``a``, then those of ``b``.
    ``links`` holds each pair of linked ids and how many links it has. ``chunk`` numbers runs of
    rows read together, for :func:`weigh_links`.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner, seen, task = None, 0, TaskContext.get().partitionId()
        for batch in pieces(batches, size=PIECE_BYTES):
            aligner = aligner or Aligner(byte_vocabulary, piece_vocabulary)
            numbers, groups, pairs, uses = zip(*aligner.align(batch.column("text").to_pylist()))
            flat = np.concatenate(pairs)
            links = pa.StructArray.from_arrays(
                [pa.array((flat >> 32).astype(np.int32)), pa.array((flat & 0xFFFFFFFF).astype(np.int32)),
                 pa.array(np.concatenate(uses).astype(np.int32))], ["a", "b", "n"])
            ends = pa.array(np.cumsum([0, *map(len, pairs)]), pa.int32())
            chunk = (task << 32) + seen // CHUNK_BYTES
            seen += batch.column("text").nbytes
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), pa.array(np.full(len(pairs), chunk)), *map(pa.array, np.stack(numbers, axis=1)[1:]),
                 pa.array(groups), pa.ListArray.from_arrays(ends, links)],
                ["key", "chunk", *NUMBERS[1:], "groups", "links"])

    kind = df.schema[key].dataType.simpleString()
    found = df.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInArrow(
        run, f"key {kind}, chunk long, {', '.join(f'{n} long' for n in NUMBERS[1:])}, groups string, "
             "links array<struct<a: int, b: int, n: int>>")
    return found.withColumnRenamed("key", key)


def weigh_links(aligned: DataFrame, key: str = "doc_id") -> DataFrame:
    """Replace ``links`` by what they weigh in the whole corpus. A pair of ids counts once for every
    row that has it linked.

    ``count_sum`` adds up the counts over all links of a row; ``n_best`` is how many of its links
    have the highest count of their ``a`` id, ties included. Each chunk of rows gets the counts of
    the pairs that occur in it, so no task or broadcast holds those of the corpus.
    """
    rows = written(aligned.withColumnRenamed(key, "key"), "alignment")
    pairs = written(rows.select("chunk", F.explode("links").alias("l")).groupBy("chunk", "l.a", "l.b")
                    .agg(F.count(F.lit(1)).alias("n")), "alignment_pairs")
    counts = pairs.groupBy("a", "b").agg(F.sum("n").alias("count"))
    highest = counts.groupBy("a").agg(F.max("count").alias("highest"))
    known = pairs.select("chunk", "a", "b").join(
        counts.join(highest, "a").select("a", "b", "count", (F.col("count") == F.col("highest")).alias("best")), ["a", "b"])

    def look_up(documents: pa.Table, known: pa.Table) -> pa.Table:
        code = np.asarray(known["a"], np.int64) << 32 | np.asarray(known["b"], np.int64)
        order = np.argsort(code)
        links = documents["links"].combine_chunks()
        a, b, n = (np.asarray(field, np.int64) for field in links.flatten().flatten())
        at = order[np.searchsorted(code[order], a << 32 | b)]
        ends = np.cumsum(np.asarray(pa.compute.list_value_length(links), np.int64))

        def per_row(values: np.ndarray) -> pa.Array:
            return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[ends], prepend=0), pa.int64())

        return (documents.drop_columns(["links"]).append_column("n_best", per_row(n * np.asarray(known["best"])[at]))
                .append_column("count_sum", per_row(n * np.asarray(known["count"])[at])))

    result = rows.drop("links").schema.add("n_best", "long").add("count_sum", "long")
    return (rows.groupBy("chunk").cogroup(known.groupBy("chunk")).applyInArrow(look_up, result)
            .drop("chunk").withColumnRenamed("key", key))


def default_vocabularies() -> tuple[str, str]:
    folder = os.environ["TOKENIZER_DIR"]
    return os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY)
