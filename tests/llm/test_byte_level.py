"""Ids as another library gives them, and exact round trips."""

import hashlib
import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from tributary.llm import byte_level

TEXTS = ["", None, "Hello, world's  end\n\n", "été 日本語 🙂🙂", "  \t\n x", " " * 5000 + "a", "<|endoftext|>", "é‍\u0000z",
         "word " * 40_000 + "日" * 3000, "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    return byte_level.default_vocabulary()


@pytest.fixture(scope="module")
def reference(vocabulary):
    return tiktoken.Encoding("test", pat_str=byte_level.SPLIT, mergeable_ranks=byte_level.read_ranks(vocabulary), special_tokens={})


def test_ids_are_those_of_the_ranks(vocabulary, reference):
    encode = byte_level.batch_encoder(byte_level.load_tokenizer(vocabulary))
    rng = random.Random(2)
    alphabets = ["ab ", "aab\n ", "=- ", "éèaé", "  \n\tx", "日本語のa", "'sdlrevm ", "0123 9", "и ост"]
    texts = ["".join(rng.choice(rng.choice(alphabets)) for _ in range(rng.randint(1, 60))) for _ in range(3000)]
    texts += ["".join(chr(c) for c in range(start, start + 4000) if not 0xD800 <= c < 0xE000) for start in range(0, 0x30000, 4000)]
    assert encode(texts) == [reference.encode_ordinary(t) for t in texts]


def test_words_and_slices_give_the_ids_of_the_whole_text(vocabulary, reference):
    encode = byte_level.batch_encoder(byte_level.load_tokenizer(vocabulary))
    rng = random.Random(7)
    for _ in range(200):
        text = "".join(rng.choice("ab1'  \n é,") for _ in range(300))
        parts = list(byte_level.slices(text, 20))
        assert "".join(parts) == text and len(parts) > 1
        assert [i for ids in encode(parts) for i in ids] == reference.encode_ordinary(text)
        assert byte_level.WordEncoder(encode)([text])[0].tolist() == reference.encode_ordinary(text)


def test_round_trip_of_whole_tables(spark, vocabulary, reference):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").withColumn("ids", F.lit("clash"))
    decoded = byte_level.decode(byte_level.encode(df, vocabulary), vocabulary).orderBy("doc_id").collect()
    assert [r.ids for r in decoded] == [reference.encode_ordinary(t or "") for t in TEXTS]
    assert [bytes(r.decoded).decode() for r in decoded] == [t or "" for t in TEXTS]
    assert byte_level.encode(df.limit(0), vocabulary).collect() == []


def test_forgotten_words_are_encoded_again(monkeypatch):
    monkeypatch.setattr(byte_level, "REMEMBERED_WORDS", 3)
    monkeypatch.setattr(byte_level, "WORDS_AT_ONCE", 2)
    encode = byte_level.WordEncoder(lambda words: [[len(w)] * (len(w) % 3) for w in words])
    for _ in range(3):
        assert [ids.tolist() for ids in encode(["a bcde f", "", "bcde  gg"])] == [[1, 5, 5, 2, 2], [], [4, 4]]


def test_offsets_cover_the_characters_of_each_token(spark, vocabulary):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string")
    table = {i: t for t, i in byte_level.read_ranks(vocabulary).items()}
    for r in byte_level.encode(df, vocabulary, offsets=True).collect():
        text = TEXTS[r.doc_id] or ""
        assert len(r.ids) == len(r.starts) == len(r.ends)
        for i, start, end in zip(r.ids, r.starts, r.ends):
            assert table[i] in text[start:end].encode()
        assert not r.ids or (r.starts[0] == 0 and r.ends[-1] == len(text))


def test_cut_characters_and_unknown_ids(spark, vocabulary):
    ranks = byte_level.read_ranks(vocabulary)
    first, rest = ranks["é".encode()[:1]], ranks["é".encode()[1:]]
    rows = spark.createDataFrame([(1, [first, rest]), (2, [first]), (3, [-5, None, 10**6]), (4, None)], "n int, ids array<int>")
    found = {r.n: r for r in byte_level.decode(rows, vocabulary).withColumn("text", byte_level.as_text("decoded")).collect()}
    assert [found[n].text for n in (1, 2, 3, 4)] == ["é", "�", "", None]


def test_query_digests(spark, tmp_path, vocabulary, reference):
    from tributary.llm import queries

    spark.createDataFrame([(1, "so it goes 🙂"), (2, None)], "doc_id long, text string").write.parquet(
        os.path.join(tmp_path, "documents.parquet"))
    rows = {r.doc_id: r for r in queries.encoded_texts(spark, str(tmp_path)).collect()}
    ids = ",".join(map(str, reference.encode_ordinary("so it goes 🙂")))
    assert rows[1].ids_sha256 == hashlib.sha256(ids.encode()).hexdigest()
    assert rows[1].decoded_sha256 == hashlib.sha256("so it goes 🙂".encode()).hexdigest()
    assert rows[2].n_tokens == 0 and rows[2].ids_sha256 == rows[2].decoded_sha256 == hashlib.sha256(b"").hexdigest()
