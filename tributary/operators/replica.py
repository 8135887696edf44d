"""Applying captured row changes: the current rows of every source table with a primary key.

A change is known by its slot, log position and payload; later copies of it change nothing. Per
slot, changes apply by position, then sequence number. An insert or update puts its row under its
primary-key routing key, an update that moves a row to another key takes it away from the old one,
a delete removes it, and a truncation removes all earlier rows of its table.

The state is one event per key (the last one, also when it removed the row) and one per truncated
table. Both are maxima, so batches can be added in any order and hot keys combine early.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.operators import changelog as C
from tributary.operators.ordered import running
from tributary.operators.rows import keep_rows

CHANGE_KEY = ("slot", "lsn", "payload_sha256")
ROW_KEY = ("slot", "partition_key")
TABLE_KEY = ("slot", "qualified_table")
ORDER = ("lsn", "seq")

# Log bytes in one range when a change looks for what came after it.
RANGE_BYTES = 1 << 28


def row_changes(decoded: DataFrame) -> DataFrame:
    """Unique changes that touch rows, each with the smallest sequence number of its copies.

    ``effects`` lists what a change does: structs (partition_key, stored). ``row_values`` are the names
    and values of the stored row; ``truncates`` marks the truncation of ``qualified_table``.
    """
    # Entries and keys are columns of their own: each use of an expression would read the JSON again.
    parsed = C.parse_changes(decoded).withColumn("_entries", C.entries()).withColumns({
        "_key": C.primary_key_route(entries="_entries"),
        "_old": F.when(F.col("action") == "U", C.primary_key_route(old=True, entries="_entries"))}).withColumns({
            c: C.bound_routing_key(F.col(c)) for c in ("_key", "_old")})
    stores, has_key = F.col("action").isin("I", "U"), F.col("_key").isNotNull()
    moved = (F.col("action") == "U") & has_key & (F.col("_old") != F.col("_key"))

    def effect(key: str, stored: bool) -> Column:
        return F.struct(F.col(key).alias("partition_key"), F.lit(stored).alias("stored"))

    effects = F.array_compact(F.array(
        F.when(moved, effect("_old", False)), F.when(stores & has_key, effect("_key", True)),
        F.when((F.col("action") == "D") & has_key, effect("_key", False))))
    found = parsed.withColumns({
        "effects": effects, "truncates": F.coalesce(F.col("action") == "T", F.lit(False)),
        "row_values": F.when(stores & has_key, F.transform(C.column_values("_entries"), lambda v: F.struct(v["name"], v["value_text"])))})
    touching = keep_rows(found, (F.size("effects") > 0) | F.col("truncates"))
    return C.dedup_redelivery(touching, carry=["captured_at", "qualified_table", "effects", "truncates", "row_values"])


def row_events(changes: DataFrame) -> DataFrame:
    """One row per change and key it touches; removed rows have no values."""
    return changes.select("slot", *ORDER, "captured_at", "qualified_table", "row_values", F.inline("effects")).withColumn(
        "row_values", F.when(F.col("stored"), F.col("row_values")))


def truncations(changes: DataFrame) -> DataFrame:
    return changes.filter("truncates").select(*TABLE_KEY, *ORDER, "captured_at")


def last_of_each(events: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """The last event of each key by position, then sequence number."""
    rest = [c for c in events.columns if c not in (*keys, *ORDER)]
    return (events.groupBy(*keys).agg(F.max(F.struct(*ORDER, *rest)).alias("_e"))
            .select(*keys, *[F.col("_e")[c].alias(c) for c in (*ORDER, *rest)]))


def current_rows(last_events: DataFrame, last_truncations: DataFrame) -> DataFrame:
    """The rows that are left: slot, partition_key, qualified_table, lsn, row_values (name to text)."""
    emptied = last_truncations.select(*TABLE_KEY, F.struct(*ORDER).alias("_emptied"))
    rows = last_events.filter("stored").join(emptied, list(TABLE_KEY), "left")
    return rows.filter(F.col("_emptied").isNull() | (F.struct(*ORDER) > F.col("_emptied"))).select(
        *ROW_KEY, "qualified_table", "lsn", F.map_from_entries("row_values").alias("row_values"))


def source_replica(decoded: DataFrame) -> DataFrame:
    """The replica after all changes of a table of decoded frames."""
    changes = row_changes(decoded)
    return current_rows(last_of_each(row_events(changes), ROW_KEY), last_of_each(truncations(changes), TABLE_KEY))


def row_versions(events: DataFrame, emptied: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Every version of every row, from the change that stored it to the one that replaced or removed it.

    ``events`` and ``emptied`` are all :func:`row_events` and :func:`truncations`. What ends a version is
    the next event of its key or the next truncation of its table, whichever comes first; null while the
    row is still held. The log is searched from its end in ranges of ``range_bytes``, so neither a busy row
    nor a busy table is held by one task. Row values stay out of the search and join its result.
    """
    this = F.struct(*[(-F.col(c)).alias(c) for c in ORDER], "captured_at")  # a later change is smaller

    def following(rows: DataFrame, by: tuple[str, ...], name: str, found: Column) -> DataFrame:
        back = rows.withColumns({f"_{c}": -F.col(c) for c in ORDER})
        return running(back, by, [f"_{c}" for c in ORDER], maxes={name: found}, inclusive=False,
                       range_rows=range_bytes).drop(*[f"_{c}" for c in ORDER])

    narrow = events.select(*ROW_KEY, "qualified_table", *ORDER, "captured_at", "stored")
    replaced = following(narrow, ROW_KEY, "_replaced", this).filter("stored").drop("partition_key")
    marks = emptied.select(*TABLE_KEY, *ORDER, "captured_at", F.lit(False).alias("stored"))
    ended = following(replaced.unionByName(marks, allowMissingColumns=True), TABLE_KEY, "_emptied",
                      F.when(~F.col("stored"), this)).filter("stored")
    ends = ended.select("slot", *ORDER, F.greatest("_replaced", "_emptied").alias("_end"))
    return events.filter("stored").join(ends, ["slot", *ORDER]).select(
        *ROW_KEY, "qualified_table", F.col("lsn").alias("from_lsn"), F.col("seq").alias("from_seq"),
        F.col("captured_at").alias("valid_from"), (-F.col("_end.lsn")).alias("to_lsn"), (-F.col("_end.seq")).alias("to_seq"),
        F.col("_end.captured_at").alias("valid_to"), F.map_from_entries("row_values").alias("row_values"))
