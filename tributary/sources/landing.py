"""Landed JSON lines: classify each line and read the ledger fields as text.

A line is one of ``object``, ``empty`` (blank), ``malformed`` (not JSON) or ``not_object``
(valid JSON such as an array, number or string). Fields of object lines are kept as text:
strings keep their exact value and numbers keep the text written in the line.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.json_text import is_json_object, json_parts, may_be_reprinted, one_json_value
from tributary.functions.text import python_strip
from tributary.operators.rows import keep_rows
from tributary.session import path_join
from tributary.sources.sinks import append_batch, hadoop_fs, read_text, write_text

# Fields of a landed ledger transaction, read by name.
LEDGER_FIELDS = ("transaction_id", "customer_id", "amount", "event_time",
                 "currency", "channel", "memo")

# Columns that landed objects can have at most.
MAX_FIELDS = 2_000

_CORRUPT = "_corrupt_line"


def text_schema(fields: Sequence[str]) -> T.StructType:
    return T.StructType([T.StructField(f, T.StringType()) for f in fields])


def _as_written(field: str, parsed: Column) -> Column:
    """Text of a top-level JSON number exactly as written; otherwise the parsed text. Spark
    renders numbers read into a string field in its own form (``101.50`` becomes ``101.5``)."""
    token = F.try_element_at(F.filter("_members", lambda m: m["name"] == field), F.lit(-1))["value"]
    return F.when(token.rlike("^[-0-9]"), token).otherwise(parsed)


def classify_and_parse(lines: DataFrame, fields: Sequence[str] = LEDGER_FIELDS,
                       line_col: str = "line") -> DataFrame:
    """Add ``line_kind`` and one text column per field (null unless the line is an object)."""
    schema = text_schema(fields).add(T.StructField(_CORRUPT, T.StringType()))
    line = F.col(line_col)
    parsed = F.from_json(line, schema, {"mode": "PERMISSIVE",
                                        "columnNameOfCorruptRecord": _CORRUPT})
    opens = line.rlike(r"^[ \t\r\n]*\{")
    is_json = one_json_value(line).isNotNull()
    kind = (
        F.when(line.isNull() | (python_strip(line) == ""), F.lit("empty"))
        .when(opens & is_json, F.lit("object"))
        .when(is_json, F.lit("not_object"))
        .otherwise(F.lit("malformed"))
    )
    out = lines.withColumn("_parsed", parsed).withColumn("line_kind", kind)
    is_object = F.col("line_kind") == "object"
    members = F.when(is_object & F.expr(may_be_reprinted(f"`{line_col}`")), F.expr(json_parts(f"`{line_col}`")))
    return out.withColumn("_members", members).withColumns({
        f: F.when(is_object, _as_written(f, F.col("_parsed")[f])) for f in fields
    }).drop("_parsed", "_members")


def field_types(lines: DataFrame) -> DataFrame:
    """Each (field_name, json_type) of the landed objects: when and in which file it first came, and in
    how many lines. Names count as written, whatever their case; a name repeated in a line counts with
    each of its types. A row without a name stands for all objects.
    """
    def typed(member: Column) -> Column:
        value = member["value"]
        kinds = {'"': "string", "{": "object", "[": "array", "t": "boolean", "f": "boolean", "n": "null"}
        number = F.when(value.rlike("[.eE]"), "decimal").otherwise("integer")
        kind = F.create_map(*[F.lit(x) for pair in kinds.items() for x in pair])[F.substring(value, 1, 1)]
        return F.struct(member["name"].alias("field_name"), F.coalesce(kind, number).alias("json_type"))

    whole = F.struct(F.lit(None).cast("string").alias("field_name"), F.lit("object").alias("json_type"))
    members = F.array_append(F.array_distinct(F.transform(F.expr(json_parts("line")), typed)), whole)
    found = keep_rows(lines.select("arrived_at", "source_file", "line"), is_json_object(F.col("line")))
    return (found.select(F.struct("arrived_at", "source_file").alias("_f"), F.inline(members))
            .groupBy("field_name", "json_type").agg(F.min("_f").alias("_f"), F.count(F.lit(1)).alias("lines"))
            .select("field_name", "json_type", F.col("_f.arrived_at").alias("first_seen_at"),
                    F.col("_f.source_file").alias("first_source_file"), "lines"))


def column_type(json_types: set[str]) -> str:
    """The column type for a field whose values have these types: numbers and booleans as such, text
    for everything else."""
    held = json_types - {"null"}
    numbers = {"integer", "decimal"}
    if held == {"boolean"}:
        return "boolean"
    return "string" if not held or held - numbers else "bigint" if held == {"integer"} else "double"


def ingest_lines(lines: DataFrame, target: str, checkpoint: str, trigger: dict | None = None,
                 file: str | None = None) -> StreamingQuery:
    """Start a query that appends landed lines (a stream with a column ``line``) to ``target``
    with a typed column for each field of the first batch's objects.

    Names and types are found in the first batch that has an object and remembered in
    ``<target>/_fields.json``; later batches and restarts get the same columns, and every file is
    read once. Each row keeps its ``line`` and ``line_kind``, so fields that come up later, and values
    that do not fit their column's type, are not lost. Of names that differ only in case one gets a
    column, and so do no fields named like a column of ``lines``. More than MAX_FIELDS names are an
    error: then data stands in the names.

    ``file`` names a column that puts the landed files in order. Then the first file with an object
    decides, however many files a batch holds. The column itself is not stored.
    """
    spark, taken = lines.sparkSession, {c.lower() for c in [*lines.columns, "line_kind"] if c != file}
    remembered = path_join(target, "_fields.json")

    def fields_of(batch: DataFrame) -> dict[str, str]:
        fs, path = hadoop_fs(spark, remembered)
        if fs.exists(path):
            return json.loads(read_text(spark, remembered))
        if file:
            first = keep_rows(batch.select(file, "line"), is_json_object(F.col("line"))).agg(F.min(file)).first()[0]
            batch = batch.filter(F.col(file) == first)
        lines = batch.select("line", *[F.lit(None).alias(c) for c in ("arrived_at", "source_file")])
        found = (field_types(lines).filter(F.col("field_name").isNotNull()).groupBy(F.lower("field_name").alias("key"))
                 .agg(F.min("field_name").alias("name"), F.collect_set("json_type").alias("types"))
                 .orderBy("name").limit(MAX_FIELDS + 1).collect())
        if len(found) > MAX_FIELDS:
            raise ValueError(f"more than {MAX_FIELDS} field names in the first landed lines")
        fields = {r.name: column_type(set(r.types)) for r in found if r.key not in taken}
        if fields:
            write_text(spark, remembered, json.dumps(fields))
        return fields

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            fields = fields_of(batch)
            parsed = classify_and_parse(batch.drop(file) if file else batch, list(fields))
            append_batch(parsed.withColumns({f: F.col(f"`{f}`").try_cast(t) for f, t in fields.items()}), target, batch_id)
        finally:
            batch.unpersist()

    return (lines.writeStream.queryName("ingest_lines").option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).foreachBatch(handle).start())
