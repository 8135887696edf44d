"""Packing: ids as the tokenizer gives them, full coverage, few sequences."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from tributary.llm import packing


def best_fit_count(counts: dict[int, int], size: int) -> int:
    """Sequences that best-fit opens when it takes the pieces one by one, longest first."""
    room: list[int] = []
    for length in sorted(counts, reverse=True):
        for _ in range(counts[length]):
            fits = [r for r in room if r >= length]
            if fits:
                room.remove(min(fits))
            room.append((min(fits) if fits else size) - length)
    return len(room)


def test_plan_places_every_piece_once():
    rng = random.Random(4)
    for _ in range(200):
        size = rng.randint(1, 40)
        counts = {rng.randint(1, size): rng.randint(1, 30) for _ in range(rng.randint(1, 12))}
        used, ranks = defaultdict(list), defaultdict(set)
        for length, rank, n, sequence, offset in packing.plan_slots(counts, size):
            for i in range(n):
                used[sequence + i].append((offset, length))
                ranks[length].add(rank + i)
        assert {k: len(v) for k, v in ranks.items()} == counts
        for spans in used.values():
            spans.sort()
            assert all(a + b == c for (a, b), (c, _) in zip(spans, spans[1:])) and spans[0][0] == 0
            assert sum(spans[-1]) <= size
        assert len(used) == best_fit_count(counts, size)


@pytest.fixture(scope="module")
def tokenizer():
    tokenizers = pytest.importorskip("tokenizers")
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return tokenizers.Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def test_words_are_encoded_once_for_all_tasks_of_a_worker(tokenizer):
    encode = packing.load_encoder(packing.default_vocabulary())
    encode([" end"])
    known = len(encode.number)
    again = packing.load_encoder(packing.default_vocabulary())
    again([" end, end. end) end", " end"])
    assert again is encode and set(encode.number) >= {" end", ",", ".", ")"} and len(encode.number) <= known + 3


def test_words_give_the_ids_of_the_whole_text(tokenizer):
    encode, rng = packing.load_encoder(packing.default_vocabulary()), random.Random(3)
    signs = [*"abZé×÷ªµß's.,1_@[`{~²日\u0301\u200b\x1c\x00\U0001f600", "'s", "'ll", "<|endoftext|>", *" \n\t\xa0\u3000\x85", " ", " ", "  "]
    for text in ("".join(rng.choices(signs, k=60)) for _ in range(5000)):
        assert encode([text])[0].tolist() == tokenizer.encode(text, add_special_tokens=False).ids


def test_round_trip_of_all_ids(spark, tokenizer):
    rng = random.Random(6)
    texts = [" ".join(f"w{rng.randint(0, 999)}" for _ in range(rng.randint(0, 400))) for _ in range(200)]
    texts += [None, "", "é \U0001f600 <|endoftext|> don't  \n\t x", "long word " * 3000, " " * 1_000_000 + "x", "\n" * 300_000] + ["same"] * 50
    df = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, length int")
    rows = packing.pack(df, packing.default_vocabulary(), 256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        documents[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
    assert len(documents) == len(texts)
    for i, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        found = sorted(documents[i], key=lambda r: r.piece)
        assert [r.piece for r in found] == list(range(len(found)))
        assert sum(r.length for r in found) == len(ids) and all(r.length == 256 for r in found[1:])
        for r in found:
            assert r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes())
    for spans in sequences.values():
        spans.sort()
        assert spans[0][0] == 0 and all(a + b == c for (a, b), (c, _) in zip(spans, spans[1:]))
        assert sum(spans[-1]) <= 256
    assert len(sequences) <= 1.02 * sum(r.length for r in rows) / 256 + 1


def test_empty_table(spark, tokenizer):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert packing.pack(empty, packing.default_vocabulary()).count() == 0
