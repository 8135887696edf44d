"""Links and groups of two tokenizers against a comparison of every pair of tokens."""

import hashlib
import os
import re
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tributary.llm import alignment, queries
from tributary.llm.byte_level import byte_characters

TEXTS = ["Hello, unbelievable world's end", "tokenization of antidisestablishmentarianism", "日本語 und Straße 🙂", "  two  blanks ",
         "", None, "a ▁ mark that one vocabulary changes", "<|endoftext|> <s> x", "Hello, unbelievable world's end", "x" * 300 + " end"]


def spans(pieces):
    ends = np.cumsum([len(p) for p in pieces]).tolist()
    return list(zip([0, *ends], ends))


@pytest.fixture(scope="module")
def expected():
    """Per text: ids, groups as written text, linked id pairs; by comparing all tokens."""
    a_file, b_file = alignment.default_vocabularies()
    a, b = Tokenizer.from_file(a_file), SentencePieceProcessor(model_file=b_file)
    a.encode_special_tokens = True
    byte_of = {c: i for i, c in enumerate(byte_characters())}
    out = []
    for text in TEXTS:
        ids_a = a.encode(" " + text, add_special_tokens=False).ids if text else []
        ids_b = b.encode(text) if text else []
        bytes_a = [bytes(byte_of[c] for c in a.id_to_token(i)) for i in ids_a]
        bytes_b = [bytes([int(p[3:5], 16)]) if b.is_byte(i) else p.replace("▁", " ").encode()
                   for i, p in ((i, b.id_to_piece(i)) for i in ids_b)]
        if not text or {b"".join(bytes_a), b"".join(bytes_b)} != {(" " + text).encode()}:
            out.append(([], [], "", Counter(), 0))
            continue
        spans_a, spans_b = spans(bytes_a), spans(bytes_b)
        links = Counter((x, y) for x, (s, e) in zip(ids_a, spans_a) for y, (t, f) in zip(ids_b, spans_b) if s < f and t < e)
        borders = sorted({e for _, e in spans_a} & {e for _, e in spans_b})
        groups, shared = [], 0
        for low, high in zip([0, *borders], borders):
            group_a = [i for i, (s, e) in zip(ids_a, spans_a) if low <= s and e <= high]
            group_b = [i for i, (s, e) in zip(ids_b, spans_b) if low <= s and e <= high]
            groups.append(",".join(map(str, group_a)) + "|" + ",".join(map(str, group_b)))
            shared += len(group_a) * len(group_b)
        out.append((ids_a, ids_b, ";".join(groups), links, shared))
    return out


def test_whole_table_against_every_pair(spark, tmp_path, expected):
    spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3).write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    rows = {r.doc_id: r for r in queries.tokenizer_links(spark, str(tmp_path)).collect()}
    counts = Counter(pair for *_, links, _ in expected for pair in links)
    highest = {}
    for (a, _), n in counts.items():
        highest[a] = max(n, highest.get(a, 0))
    assert len(rows) == len(TEXTS)
    for i, (a, b, groups, links, shared) in enumerate(expected):
        r = rows[i]
        assert (r.n_a, r.n_b, r.n_groups) == (len(a), len(b), groups.count("|"))
        assert (r.n_links, r.n_shared) == (sum(links.values()), shared)
        assert r.count_sum == sum(n * counts[pair] for pair, n in links.items())
        assert r.n_best == sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if groups else "")


def test_words_do_not_change_the_alignment(monkeypatch):
    aligner = alignment.Aligner(*alignment.default_vocabularies())
    text = " \n  ".join(t for t in TEXTS if t and "▁" not in t) + " \n x\n y"
    cut = next(iter(aligner.align([text])))
    monkeypatch.setattr(alignment, "WORDS", re.compile(".+", re.DOTALL))
    aligner.forget()
    whole = next(iter(aligner.align([text])))
    assert len(aligner.groups) == 1 and all(np.array_equal(x, y) for x, y in zip(whole, cut))


def test_products_equal_dense_ones(monkeypatch):
    rng = np.random.default_rng(0)
    monkeypatch.setattr(alignment, "PRODUCT_ENTRIES", 7)
    for _ in range(50):
        left, right = rng.integers(0, 2, (6, 5)), rng.integers(0, 2, (5, 8))
        sparse = [alignment.SparseRows(np.concatenate([[0], np.cumsum(m.sum(1))]), np.nonzero(m)[1]) for m in (left, right)]
        dense = np.zeros((6, 8), int)
        for row, column, value in alignment.multiply(*sparse):
            dense[row, column] += value
        assert (dense == left @ right).all()


def test_no_rows(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.weigh_links(alignment.align(empty, *alignment.default_vocabularies())).collect() == []
