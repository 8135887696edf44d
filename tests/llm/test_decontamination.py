"""Benchmark passages: greedy tiles against a direct search, reordered and edited copies."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from tributary.llm import arrow
from tributary.llm import decontamination as d


def tiles_one_by_one(document: list, item: list, least: int) -> int:
    """Words covered when the longest free match is searched anew each time."""
    free_d, free_i, covered = [True] * len(document), [True] * len(item), 0
    while True:
        best = (0, 0, 0)
        for a in range(len(document)):
            for b in range(len(item)):
                n = 0
                while (a + n < len(document) and b + n < len(item) and free_d[a + n] and free_i[b + n]
                       and document[a + n] == item[b + n]):
                    n += 1
                best = max(best, (n, -a, -b))
        n, a, b = best[0], -best[1], -best[2]
        if n < least:
            return covered
        covered += n
        free_d[a:a + n] = free_i[b:b + n] = [False] * n


def test_tiles_cover_what_a_direct_search_covers():
    rng = random.Random(1)
    for _ in range(150):
        document, item = ([rng.randint(0, 3) for _ in range(rng.randint(0, 25))] for _ in range(2))
        found = d.tile(np.array(document, np.uint64), np.array(item, np.uint64), 3)
        for a, b, n in found:
            assert document[a:a + n] == item[b:b + n] and n >= 3
        assert sum(n for *_, n in found) == tiles_one_by_one(document, item, 3)


def test_reordered_passages_are_found(spark, monkeypatch):
    monkeypatch.setattr(d, "BLOCK_BYTES", 1000)  # several blocks of items
    rng = random.Random(2)
    items = [[f"i{i}w{j}" for j in range(40)] for i in range(12)]
    noise = [" ".join(f"n{rng.randint(0, 9999)}" for _ in range(80)) for _ in range(30)]
    parts = items[5][30:] + ["and"] + items[5][10:20] + ["then"] + items[5][20:30]
    docs = [(i, t, "x") for i, t in enumerate(noise)] + [
        (100, noise[0] + " " + " ".join(items[3]).upper() + " tail", "x"), (101, " ".join(parts), "x"),
        (102, " ".join(items[7][:12]) + " " + noise[1], "x"), (103, None, "x"), (104, "", "x")]
    df = spark.createDataFrame(docs, "doc_id long, text string, item string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)] + [(90, None), (91, "two words")],
                                      "item_id long, text string")
    found = {(r.doc_id, r.item_id): (r.covered_words, r.item_words) for r in d.benchmark_matches(df, benchmark).collect()}
    assert found == {(100, 3): (40, 40), (101, 5): (30, 40)}
    assert {r.doc_id for r in d.without_benchmark(df, benchmark).collect()} == {i for i, *_ in docs} - {100, 101}
    assert d.without_benchmark(df, benchmark.limit(0)).count() == len(docs)
    assert d.benchmark_matches(df.limit(0), benchmark).count() == 0


def test_short_items_are_found_as_a_whole(spark):
    items = ["What is the capital of France?", "Who wrote Faust?", "日本の首都はどこですか？", "เมืองหลวงของไทยคืออะไร", "1 + 1",
             "长江是亚洲最长的河流，发源于青藏高原，流经十一个省区，最后在上海注入东海。", None, "?!"]
    docs = ["What is the capital of Peru? Nobody wrote Faust here.", "He asked: “what is the capital of France”, twice.",
            "(Who wrote Faust)", "次の質問です。日本の首都はどこですか？東京です。", "日本の首都は東京です。", "ตอบว่าเมืองหลวงของไทยคืออะไรครับ",
            "เมืองหลวงของไทย", "1 - 1", "我们知道长江是亚洲最长的河流，发源于青藏高原，流经很多地方。", "长江是亚洲的河流。", "", None]
    df = spark.createDataFrame(list(enumerate(docs)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = d.benchmark_matches(df, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (3, 2), (5, 3), (8, 5)}
    assert {r.doc_id for r in d.without_benchmark(df, benchmark).collect()} == {0, 4, 6, 7, 9, 10, 11}


def test_bare_words_are_those_without_punctuation_around(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choice("ab'.(* \n") for _ in range(rng.randint(0, 30))) for _ in range(300)]
    stripped = [[w.strip("'.(*") for w in text.split()] for text in texts]
    whole, first = d.word_hashes(pa.array([" ".join(words) for words in stripped]), arrow.Powers())
    monkeypatch.setattr(arrow, "STRETCH_BYTES", 7)  # most words begin a stretch of their own
    bare, bare_first = d.word_hashes(pa.array(texts), arrow.Powers(), bare=True)
    assert bare.tolist() == whole.tolist() and bare_first.tolist() == first.tolist()


def test_hashing_words_takes_little_more_memory_than_the_text():
    column = pa.array(["(several) words, and some more. " * 1000] * 125)
    powers = arrow.Powers()
    tracemalloc.start()
    for bare in (False, True):
        d.word_hashes(column, powers, bare)
    most = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert most < 20 * column.nbytes
