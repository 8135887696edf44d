"""JSON text read strictly and as written, against Python's parser; inputs are made up for the test."""

import json

import pytest
from pyspark.sql import functions as F

from tributary.functions.json_text import json_parts, one_json_value
from tributary.operators import changelog as C
from tributary.sources.landing import classify_and_parse

ONE = ['{}', '[1]', ' "a" ', '1', '{"a":{"b":[1,{}]}}', 'null', '{"a":"#end#"}', '"x\\"#end#"', '{"a":1,"a":2}', '\t[]\n']
OTHER = ['', ' ', '{}{}', '{}],[{}', '[1] x', '1,2', '1],[2', '1,"#end#"],[3', '{"a":1', '{"v":1},{', "x", '}', '1 2']


def test_one_value_and_nothing_else(spark):
    df = spark.createDataFrame([(t,) for t in ONE + OTHER], "t string")
    found = {r.t: r.v for r in df.select("t", F.to_json(one_json_value(F.col("t"))).alias("v")).collect()}
    assert {t for t, v in found.items() if v is not None} == set(ONE)
    assert json.loads(found['{"a":{"b":[1,{}]}}']) == {"a": {"b": [1, {}]}}


@pytest.mark.parametrize("text", [
    '{"a": 1.50, "b": {"a": [1E+20, {"x": "}"}]}, "a": -0.0, "\\u0061 b": "q\\"{", "": null, "n": []}',
    '[1.0, "a", [2, [3]], {"k": [0.10]}, true]', '{}', '[]', '{"' + '":1,"'.join(f"k{i}" for i in range(500)) + '":1}'])
def test_parts_are_those_of_the_parser(spark, text):
    [[found]] = spark.createDataFrame([(text,)], "t string").select(F.expr(json_parts("t"))).collect()
    whole = json.loads(text, object_pairs_hook=lambda pairs: pairs)
    named = text.startswith("{")
    assert [p.name for p in found] == [p[0] if named else None for p in whole]
    assert [json.loads(p.value, object_pairs_hook=lambda pairs: pairs) for p in found] == [p[1] if named else p for p in whole]
    assert not named or "1.50" not in text or [p.value for p in found][:2] == ["1.50", '{"a":[1E+20,{"x":"}"}]}']


def test_numbers_keep_their_text_behind_many_and_deep_members(spark):
    deep = "[" * 30 + "1" + "]" * 30
    many = ",".join(f'"k{i}":{{"amount":{i}}}' for i in range(300))
    line = f'{{{many},"deep":{deep},"amount":101.50,"transaction_id":1E+2}}'
    [row] = classify_and_parse(spark.createDataFrame([(line,)], "line string")).collect()
    assert (row.line_kind, row.amount, row.transaction_id) == ("object", "101.50", "1E+2")


def test_change_values_as_written(spark):
    payload = json.dumps({"action": "I", "identity": [{"name": "gone", "value": 0}], "columns": [0, 1]}).replace(
        "[0, 1]", '[7, {"name":"a","value":1E+20},{"name":"b","value":{"x": 1.50}},{"name":"c","value":39.0},'
                  '{"name":"d","value":12345678901234567890},{"name":"e","value":"t"},{"name":"f","value":null},{"name":"g","value":-5}]')
    frame = spark.createDataFrame([("s", 1, 1, 1, payload.encode())], "slot string, cycle int, seq long, lsn long, payload binary")
    found = {r.name: r.value_text for r in C.change_values(C.parse_changes(frame)).collect()}
    assert found == {"gone": "0", "a": "1E+20", "b": '{"x":1.50}', "c": "39.0", "d": "12345678901234567890",
                     "e": "t", "f": None, "g": "-5"}


def test_repeated_keys_are_no_error_in_a_plain_session(spark, tmp_path):
    from tributary.plans import ledger

    before = spark.conf.get("spark.sql.variant.allowDuplicateKeys")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "false")
    try:
        spark.createDataFrame([("f", 1, None, '{"transaction_id":"x","amount":1,"amount":2}')],
                              "source_file string, line_no int, arrived_at timestamp, line string") \
            .write.parquet(str(tmp_path / "erp_landing.parquet"))
        assert [r.amount for r in ledger.ingest_transactions(spark, str(tmp_path)).collect()] == ["2"]
    finally:
        spark.conf.set("spark.sql.variant.allowDuplicateKeys", before)
