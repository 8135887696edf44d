"""Each stage of the pipeline on a few documents: who stays, with which text."""

import random

import pytest

import corpus_pipeline as pipeline
from tributary.llm.names import written


def prose(seed, n=120):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abcdefghijklmnoprstu", k=rng.randint(2, 9))) for _ in range(n)]
    return "\n".join(" ".join(words[i:i + 20]).capitalize() + "." for i in range(0, n, 20))


GOOD = {1: prose(1), 2: prose(2), 3: prose(3)}
ITEM = " ".join(prose(9, 40).split())
# The address is made up for the test.
CONTACT = prose(4) + "\nWrite to jo.doe@example.org about it, whoever may want to know more of it."


@pytest.fixture()
def folder(spark, tmp_path):
    spark.createDataFrame([(7, ITEM)], "item_id int, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    return str(tmp_path)


def texts(df):
    return {r.doc_id: r.text for r in df.collect()}


def docs(spark, rows):
    return spark.createDataFrame(list(rows.items()), "doc_id long, text string")


def test_short_repetitive_and_null_documents_go(spark, folder):
    kept = texts(pipeline.quality_rules(spark, docs(spark, GOOD | {4: None, 5: "", 6: "too short", 8: "so it goes on " * 60}), folder))
    assert kept == GOOD


def test_one_of_each_group_stays(spark, folder):
    near = GOOD[1].replace(".", ";", 1)
    kept = texts(pipeline.near_duplicates(spark, docs(spark, GOOD | {11: GOOD[1], 12: near}), folder))
    assert len(kept) == 3 and {2, 3} < set(kept)


def test_documents_with_benchmark_items_go(spark, folder):
    assert texts(pipeline.benchmark_passages(spark, docs(spark, GOOD | {4: GOOD[2] + " " + ITEM}), folder)) == GOOD


def test_personal_data_is_masked(spark, folder):
    kept = texts(pipeline.personal_data(spark, docs(spark, {1: GOOD[1], 4: CONTACT}), folder))
    assert kept == {1: GOOD[1], 4: CONTACT.replace("jo.doe@example.org", "[EMAIL]")}


def test_all_stages_in_a_row(spark, folder):
    rows = GOOD | {4: CONTACT, 5: GOOD[1], 6: "short", 8: GOOD[2] + " " + ITEM}
    df = docs(spark, rows).selectExpr("*", "length(text) AS n_chars", "'x' AS component_id")
    df.write.parquet(f"{folder}/documents.parquet")
    packed = pipeline.run(spark, folder).collect()
    assert {r.doc_id for r in packed} in ({1, 2, 3, 4}, {2, 3, 4, 5})
    for name, stage in pipeline.STAGES[:-1]:
        df = written(stage(spark, df, folder), name)
        assert df.columns == ["doc_id", "text", "n_chars", "component_id"]
        assert df.where("n_chars <> length(text)").isEmpty()
    assert stage(spark, df.limit(0), folder).collect() == []
