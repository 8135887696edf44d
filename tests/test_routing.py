"""Routing keys and column values of single changes, with results worked out by hand.

Every table, key and value here is made up for the tests.
"""

from __future__ import annotations

import hashlib
import struct
from datetime import datetime, timezone

import pytest

from tributary.operators import changelog as C

POSITION = (3 << 32) + 0xAB  # as text: 3/AB

# name: (payload, key in lsn mode, key in table mode)
CASES = {
    "two key columns keep the order of the key list": (
        '{"action":"I","schema":"depot","table":"bins","pk":[{"name":"row"},{"name":"aisle"}],'
        '"columns":[{"name":"aisle","value":"K"},{"name":"row","value":12},{"name":"note","value":"x"}]}',
        "depot.bins:row=12|aisle=K", "depot.bins:row=12|aisle=K"),
    "an update routes by the new value": (
        '{"action":"U","schema":"depot","table":"bins","pk":[{"name":"row"}],'
        '"identity":[{"name":"row","value":"old"}],"columns":[{"name":"row","value":"new"}]}',
        "depot.bins:row=new", "depot.bins:row=new"),
    "a delete has only its identity": (
        '{"action":"D","schema":"depot","table":"bins","pk":[{"name":"row"}],"identity":[{"name":"row","value":-5}]}',
        "depot.bins:row=-5", "depot.bins:row=-5"),
    "key columns without a value are left out": (
        '{"action":"I","schema":"depot","table":"bins","pk":[{"name":"row"},{"name":"aisle"}],'
        '"columns":[{"name":"aisle","value":null},{"name":"row","value":false}]}',
        "depot.bins:row=False", "depot.bins:row=False"),
    "no key list": ('{"action":"I","schema":"depot","table":"log","columns":[]}', "3/AB", "depot.log"),
    "half a table name": (
        '{"action":"I","table":"log","pk":[{"name":"n"}],"columns":[{"name":"n","value":1}]}',
        "unknown.log:n=1", "unknown.log:n=1"),
    "no table name": ('{"action":"I","pk":[{"name":"n"}],"columns":[{"name":"n","value":1}]}', "3/AB", "3/AB"),
    "not an object": ("[1, 2]", "3/AB", "3/AB"),
    "two objects": ('{"schema":"depot","table":"log"}{"schema":"depot","table":"log"}', "3/AB", "3/AB"),
    "cut off": ('{"schema":"depot","table":', "3/AB", "3/AB"),
    "a trailing line break is ignored": ('{"schema":"depot","table":"log"}\n\n', "3/AB", "depot.log"),
    "long keys become digests": (
        '{"action":"I","schema":"depot","table":"bins","pk":[{"name":"row"}],'
        '"columns":[{"name":"row","value":"' + "z" * 250 + '"}]}',
        hashlib.sha256(("depot.bins:row=" + "z" * 250).encode()).hexdigest(),
        hashlib.sha256(("depot.bins:row=" + "z" * 250).encode()).hexdigest()),
}


def parsed(spark, payloads: list[str]):
    frames = [("slot", 1, i, datetime(2024, 5, 1, tzinfo=timezone.utc),
               b"w" + struct.pack(">qqq", 0, POSITION, 0) + p.encode()) for i, p in enumerate(payloads)]
    return C.parse_changes(C.decode_frames(spark.createDataFrame(
        frames, "slot string, cycle int, seq long, captured_at timestamp, frame binary")))


@pytest.mark.parametrize("mode, column", [("lsn", 1), ("table", 2)])
def test_routing_keys(spark, mode, column):
    changes = parsed(spark, [case[0] for case in CASES.values()])
    got = {r.seq: r.partition_key for r in C.route_changes(changes, mode).collect()}
    assert {name: got[i] for i, name in enumerate(CASES)} == {name: case[column] for name, case in CASES.items()}


def test_one_constant_for_all(spark):
    changes = parsed(spark, [case[0] for case in CASES.values()])
    assert {r.partition_key for r in C.route_changes(changes, "static", "all").collect()} == {"all"}
    for mode, value in (("static", None), ("nearest", "x")):
        with pytest.raises(ValueError):
            C.route_changes(changes, mode, value)


def test_column_values(spark):
    payload = ('{"identity":[{"name":"a","value":1},{"name":"only before","value":"kept"}],"columns":['
               '{"name":"a","value":2.5},{"name":"b","value":true},{"name":"c","value":null},{"name":"d","value":"t"},'
               '{"name":"e","value":39.0},{"name":"f","value":{"z":[1,20.0],"b":"x"}},{"name":"no value"},{"value":3},7]}')
    rows = C.change_values(parsed(spark, [payload, "none"])).collect()
    assert {r.name: (r.value_text, r.value_is_null) for r in rows} == {
        "a": ("2.5", False), "only before": ("kept", False), "b": ("true", False), "c": (None, True), "d": ("t", False),
        "e": ("39.0", False), "f": ('{"z":[1,20.0],"b":"x"}', False)}
