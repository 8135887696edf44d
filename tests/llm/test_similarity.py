"""Near duplicates against all pairs of small made-up texts."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from tributary.llm import similarity
from tributary.llm.arrow import Powers
from tributary.llm.components import connected_components


def shingles(text: str | None, n: int) -> set:
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = lowered.encode().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(items: list[tuple[int, str | None]], n: int, percent: int) -> dict:
    sets = [shingles(t, n) for _, t in items]
    root = list(range(len(items)))
    for i in range(len(items)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 100 * both >= percent * len(sets[i] | sets[j]):
                a, b = root[i], root[j]
                root = [b if r == a else r for r in root]
    least = {}
    for r, (key, _) in zip(root, items):
        least[r] = min(least.get(r, key), key)
    return {i: (len(s), least[r]) for i, (s, r) in enumerate(zip(sets, root))}


def made_up_texts(seed: int, n: int = 220) -> list[str | None]:
    rng = random.Random(seed)
    texts: list[str | None] = []
    for _ in range(n):
        if texts and rng.random() < 0.6:
            words = (rng.choice(texts[-30:]) or "x").split(" ")
            for _ in range(rng.randint(0, 4)):
                words[rng.randrange(len(words))] = f"n{rng.randint(0, 99)}"
            texts.append(" ".join(words))
        else:
            texts.append(" ".join(f"W{rng.randint(0, 300)}" for _ in range(rng.randint(1, 160))))
    return [*texts, None, "", " \n", "one", "ONE", "one two", "é b c d", "É b c d"]


@pytest.mark.parametrize("words, percent", [(4, 85), (5, 80)])
def test_components_equal_those_of_all_pairs(spark, monkeypatch, words, percent):
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", 1500)
    items = list(enumerate(made_up_texts(words)))
    random.Random(1).shuffle(items)
    df = spark.createDataFrame([(*i, "x") for i in items], "doc_id long, text string, root string")
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similarity.similar_components(df, words, percent).collect()}
    want = components(items, words, percent)
    assert got == {key: want[i] for i, (key, _) in enumerate(items)}


def test_search_connects_what_all_pairs_connect():
    rng = np.random.default_rng(2)
    for _ in range(60):
        base = rng.integers(0, 1 << 60, 60, dtype=np.uint64)
        sets = [np.unique(np.concatenate([rng.choice(base, rng.integers(40, 60), replace=False),
                                          rng.integers(0, 1 << 60, rng.integers(0, 6), dtype=np.uint64)]))
                for _ in range(rng.integers(1, 25))]
        first = np.concatenate([[0], np.cumsum([len(s) for s in sets])])
        root = list(range(len(sets)))
        pairs = {(i, j) for i in range(len(sets)) for j in range(i)
                 if 100 * len(b := np.intersect1d(sets[i], sets[j])) >= 85 * (len(sets[i]) + len(sets[j]) - len(b))}
        links = similarity.linked(np.concatenate(sets), first, 85)
        assert all((max(a, b), min(a, b)) in pairs for a, b in links)
        for a, b in links:
            root = [root[b] if r == root[a] else r for r in root]
        assert all(root[i] == root[j] for i, j in pairs)


def test_one_of_each_keeps_columns_and_repeated_rows_once(spark):
    text = " ".join(f"w{i}" for i in range(80))
    rows = [(3, text, "a"), (1, text + " more", "b"), (1, text + " more", "b"), (2, "other words", "c"), (4, None, "d")]
    df = spark.createDataFrame(rows, "doc_id long, text string, text_hash string")
    assert sorted(tuple(r) for r in similarity.one_of_each(df).collect()) == [(1, text + " more", "b"),
                                                                              (2, "other words", "c")] + [(4, None, "d")]


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(50)] + [(100, i) for i in range(101, 140)] + [(7, 7), (200, 201), (201, 200)]
    random.Random(3).shuffle(links)
    got = {r.node: r.root for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(51)}, **{i: 100 for i in range(100, 140)}, 200: 200, 201: 200}


def test_empty_table(spark):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert similarity.similar_components(empty).count() == 0


def test_sets_of_a_large_family_are_made_piece_by_piece():
    rng = random.Random(5)
    texts = [" ".join(f"n{rng.randint(0, 9999)}" for _ in range(20_000)) for _ in range(120)]
    family = pa.table({"text": texts})
    tracemalloc.start()
    hashes, first = similarity.family_sets(family, 5, Powers())
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    alone = [similarity.shingle_sets(pa.array([text]), 5, Powers())[0] for text in texts]
    assert hashes.tolist() == np.concatenate(alone).tolist()
    assert np.diff(first).tolist() == [len(own) for own in alone]
    assert most < 10 * family.nbytes
