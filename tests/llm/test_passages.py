"""Removal of passages and byte strings against direct searches in small made-up texts."""

import random
from collections import Counter

import numpy as np
import pytest

from tributary.llm import passages, substrings


def made_up_texts(seed: int, n: int = 60) -> list[str | None]:
    rng = random.Random(seed)
    shared = [[f"s{i}x{j}" for j in range(rng.randint(45, 120))] for i in range(6)]
    texts = []
    for i in range(n):
        words = []
        for _ in range(rng.randint(0, 4)):
            part = rng.choice(shared)
            cut = rng.randint(0, 20)
            words += part[cut:len(part) - rng.randint(0, 20)] if rng.random() < 0.6 else [
                f"é{rng.randint(0, 10 ** 6)}" for _ in range(rng.randint(0, 60))]
        texts.append(rng.choice([" ", "\n", " \t"]).join(words))
    return [*texts, texts[0], texts[1], None, "", "a " * 150, "a " * 120]


def test_words_of_earlier_passages_go(spark):
    texts = made_up_texts(1)
    ids = list(range(len(texts)))
    random.Random(2).shuffle(ids)
    rows = [(k, t, "x") for k, t in zip(ids, texts)] + [(ids[3], texts[3], "x"), (None, texts[4], "x")]
    found = passages.cut_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string, doc string")).collect()
    first: dict = {}
    for key, text, _ in sorted((r for r in rows if r[0] is not None)):
        words = (text or "").encode().split()
        for i in range(len(words) - 49):
            first.setdefault(tuple(words[i:i + 50]), key)
    want = Counter()
    for key, text, _ in rows:
        words = (text or "").encode().split()
        gone = {i + j for i in range(len(words) - 49) for j in range(50)
                if key is not None and first[tuple(words[i:i + 50])] < key}
        want[key, len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode()] += 1
    assert Counter((r.doc_id, r.n_words, r.n_removed, r.kept_text) for r in found) == want
    assert sum(r.n_removed for r in found) > 1000


@pytest.mark.parametrize("keep_first", [False, True])
def test_bytes_of_repeated_strings_go(spark, monkeypatch, keep_first):
    monkeypatch.setattr(substrings, "STRETCH_BYTES", 2000)
    monkeypatch.setattr(substrings, "SLICE_BYTES", 700)
    monkeypatch.setattr(substrings, "SORTED_AT_ONCE", 50)
    length = 90
    texts = made_up_texts(3, 40) + ["é" * 100, "b" * 89, "b" * 90, "\0" * 95]
    rows = [(i, t, "x") for i, t in enumerate(texts)]
    found = substrings.cut_repeated_strings(
        spark.createDataFrame(rows, "doc_id long, text string, anchor string"), length, keep_first).collect()
    datas = [(t or "").encode() for t in texts]
    counts, seen = Counter(d[i:i + length] for d in datas for i in range(len(d) - length + 1)), set()
    want = {}
    for key, data in enumerate(datas):
        gone = np.zeros(len(data), bool)
        for i in range(len(data) - length + 1):
            string = data[i:i + length]
            if string in seen if keep_first else counts[string] > 1:
                gone[i:i + length] = True
            seen.add(string)
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        want[key] = (len(data), int(gone.sum()), runs, bytes(np.frombuffer(data, np.uint8)[~gone]))
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want


@pytest.mark.parametrize("keep_first", [False, True])
def test_common_footer_is_not_held_in_one_task(spark, monkeypatch, keep_first):
    """A footer shorter than a string, between different texts; two documents share more than that."""
    def bounded(texts, length, plain=substrings.copies):
        assert sum(map(len, texts)) <= 2 * 5000 + 400
        return plain(texts, length)

    monkeypatch.setattr(substrings, "STRETCH_BYTES", 5000)
    monkeypatch.setattr(substrings, "copies", bounded)
    rng = random.Random(5)
    footer = "".join(rng.choices("abcdefgh ", k=150))
    texts = ["".join(rng.choices("ijklmnop ", k=250)) + footer + "".join(rng.choices("qrstuvw ", k=250)) for _ in range(200)]
    texts[150] = "X" * 99 + texts[20][200:450] + "Y" * 99
    found = substrings.cut_repeated_strings(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), keep_first=keep_first).collect()
    assert {r.doc_id: r.n_removed for r in found if r.n_removed} == ({150: 250} if keep_first else {20: 250, 150: 250})


def test_cover_has_all_differences():
    assert {(a - b) % passages.PERIOD for a in passages.COVER for b in passages.COVER} == set(range(passages.PERIOD))


def test_smaller_neighbours():
    rng = np.random.default_rng(1)
    for _ in range(100):
        x = rng.permutation(rng.integers(1, 40))
        before, after = substrings.smaller_neighbours(x)
        for i, v in enumerate(x):
            assert before[i] == max((j for j in range(i) if x[j] < v), default=-1)
            assert after[i] == min((j for j in range(i + 1, len(x)) if x[j] < v), default=-1)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert passages.cut_repeated_passages(empty).count() == 0
    assert substrings.cut_repeated_strings(empty).count() == 0
