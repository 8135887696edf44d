"""Change-log decoding and routing over tables of captured replication frames.

A frame is tagged bytes: ``w`` carries a change (start and end position, server time, JSON
payload), ``k`` is a keepalive. Positions are signed big-endian 64-bit integers. Payloads
are change envelopes (one row change per message) with ``action``, ``lsn``, ``timestamp``,
``schema``, ``table`` and the lists ``pk``, ``columns`` and ``identity`` of
``{name, type, value}`` entries. Everything is expressed with built-in binary, variant and
higher-order functions, so decoding runs inside Spark's generated code, one row at a time,
without any shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.binary import be_int64, first_byte, frame_tag, pg_micros_to_timestamp
from tributary.functions.json_text import json_parts, may_be_reprinted, one_json_value
from tributary.functions.lsn import lsn_to_text
from tributary.functions.sql import let
from tributary.operators.rows import keep_rows

DATA_TAG = ord("w")
KEEPALIVE_TAG = ord("k")
MIN_DATA_FRAME_BYTES = 25
KEEPALIVE_FRAME_BYTES = 18
# Routing keys longer than this many characters are replaced by their SHA-256 digest.
MAX_ROUTING_KEY_CHARS = 256
UNKNOWN_TABLE = "unknown.unknown"
FALLBACK_MODES = ("lsn", "table", "static")
ACTION_KINDS = {"I": "insert", "U": "update", "D": "delete"}

FRAME_KEY = ("slot", "cycle", "seq")


def _length() -> Column:
    return F.octet_length(F.col("frame"))


def is_data_frame() -> Column:
    return (first_byte("frame") == DATA_TAG) & (_length() >= MIN_DATA_FRAME_BYTES)


def is_keepalive_frame() -> Column:
    return (first_byte("frame") == KEEPALIVE_TAG) & (_length() == KEEPALIVE_FRAME_BYTES)


def decode_frames(frames: DataFrame, keep: Iterable[str] = ()) -> DataFrame:
    """Data frames decoded into start and end position, server time and payload.

    ``lsn`` is the end position. Columns named in ``keep`` (such as ``captured_at``) are
    carried along.
    """
    return frames.filter(is_data_frame()).select(
        *FRAME_KEY,
        be_int64("frame", 2).alias("wal_start"),
        be_int64("frame", 10).alias("wal_end"),
        be_int64("frame", 10).alias("lsn"),
        pg_micros_to_timestamp(be_int64("frame", 18)).alias("server_time"),
        F.expr("substr(frame, 26)").alias("payload"),
        *keep,
    )


def keepalive_positions(frames: DataFrame) -> DataFrame:
    """Keepalive frames: server end position, server time and whether a reply is asked."""
    return frames.filter(is_keepalive_frame()).select(
        *FRAME_KEY,
        be_int64("frame", 2).alias("wal_end"),
        pg_micros_to_timestamp(be_int64("frame", 10)).alias("server_time"),
        (F.conv(F.hex(F.substring("frame", 18, 1)), 16, 10).cast("int") != 0)
        .alias("reply_requested"),
    )


def frame_rejects(frames: DataFrame) -> DataFrame:
    """Frames that are neither valid data nor valid keepalives, with the reason.

    Null and empty frames carry nothing and are skipped rather than rejected.
    """
    tag = first_byte("frame")
    reason = (F.when((tag == DATA_TAG) & (_length() < MIN_DATA_FRAME_BYTES), "short_data")
              .when((tag == KEEPALIVE_TAG) & (_length() != KEEPALIVE_FRAME_BYTES),
                    "bad_keepalive")
              .when(~tag.isin(DATA_TAG, KEEPALIVE_TAG), "unknown_tag"))
    return (frames.filter(F.col("frame").isNotNull() & (_length() > 0))
            .select(*FRAME_KEY, reason.alias("reason"), frame_tag("frame").alias("tag"),
                    _length().alias("frame_length"))
            .filter(F.col("reason").isNotNull()))


# --- envelopes -------------------------------------------------------------------------
#
# Expressions below bind intermediate values once per row with ``let``; otherwise the
# optimizer would copy a nested variant lookup into every place it is used.

def _typed_string(node: str) -> str:
    """SQL: the variant ``node`` as text when it is a JSON string, else null."""
    return let(node, "n", "CASE WHEN schema_of_variant(n) = 'STRING' "
                         "THEN variant_get(n, '$', 'string') END")


def _string_field(path: str) -> Column:
    """A top-level envelope field when it is a JSON string, else null."""
    return F.expr(_typed_string(f"try_variant_get(env, '{path}')"))


def parse_changes(decoded: DataFrame) -> DataFrame:
    """Adds the parsed envelope ``env`` (variant, null when the payload is no object),
    ``is_object``, ``action``, ``envelope_lsn``, ``envelope_ts``, ``schema_name``,
    ``table_name`` and ``qualified_table``.

    Trailing newline bytes are ignored. Empty payloads, invalid UTF-8, invalid JSON and
    JSON values other than objects count as no object. A missing or non-string half of the
    table name becomes ``unknown``.
    """
    text = F.col("payload").cast("string")
    stripped = F.regexp_replace(text, r"\n+$", "")
    env = F.when(F.is_valid_utf8(text) & stripped.rlike(r"^[ \t\r\n]*\{"), one_json_value(stripped))
    out = decoded.withColumn("env", env).withColumn("is_object", F.col("env").isNotNull())
    out = out.withColumns({
        "action": _string_field("$.action"),
        "envelope_lsn": _string_field("$.lsn"),
        "envelope_ts": _string_field("$.timestamp"),
        "schema_name": _string_field("$.schema"),
        "table_name": _string_field("$.table"),
    })
    return out.withColumn("qualified_table", F.concat(
        F.coalesce(F.col("schema_name"), F.lit("unknown")), F.lit("."),
        F.coalesce(F.col("table_name"), F.lit("unknown"))))


_LIST = "try_variant_get(env, '{path}', 'array<variant>')"
_ENTRY_NAME = let("try_variant_get({e}, '$.name')", "nm",
                  "CASE WHEN schema_of_variant({e}) LIKE 'OBJECT%' "
                  "AND schema_of_variant(nm) = 'STRING' THEN variant_get(nm, '$', 'string') END")
# Entries of identity then columns that are objects with a string name and a value field,
# as struct(pos, name, value).
_ENTRIES_OF = f"""
filter(
  transform(
    {{lists}},
    (e, i) -> named_struct(
      'pos', i,
      'name', {_ENTRY_NAME.format(e='e')},
      'value', try_variant_get(e, '$.value'))),
  x -> x.name IS NOT NULL AND x.value IS NOT NULL)
"""
_IDENTITY, _COLUMNS = (f"coalesce({_LIST.format(path=path)}, array())" for path in ("$.identity", "$.columns"))
_ENTRIES = _ENTRIES_OF.format(lists=f"concat({_IDENTITY}, {_COLUMNS})")
_IDENTITY_ENTRIES = let(f"size({_IDENTITY})", "k", "filter({entries}, e -> e.pos < k)")


def _value_text(v: str, booleans: str = "json") -> str:
    """SQL text rendering a JSON value: strings as-is, other scalars and nested values as
    JSON. ``booleans='python'`` renders True/False as Python prints them."""
    boolean = (f"CASE WHEN variant_get({v}, '$', 'boolean') THEN 'True' ELSE 'False' END"
               if booleans == "python" else f"to_json({v})")
    # A number written with a zero fraction (39.0) parses to a decimal of scale 0 and
    # would print as 39; integers of up to 18 digits parse as BIGINT instead, so such a
    # decimal can only come from a fractional literal and keeps its ".0".
    body = (f"CASE WHEN t = 'STRING' THEN variant_get({v}, '$', 'string') "
            f"WHEN t = 'BOOLEAN' THEN {boolean} "
            f"WHEN t RLIKE '^DECIMAL\\\\(([1-9]|1[0-8]),0\\\\)$' THEN concat(to_json({v}), '.0') "
            f"ELSE to_json({v}) END")
    return (f"CASE WHEN {v} IS NULL OR is_variant_null({v}) THEN NULL "
            f"ELSE {let(f'schema_of_variant({v})', 't', body)} END")


def _last_member(parts: str, name: str) -> str:
    return f"try_element_at(filter({parts}, m -> m.name = '{name}'), -1).value"


# Text of each entry of identity then columns, as written in the payload.
_ENTRY_TEXTS = let(json_parts("cast(payload AS string)"), "top", "concat(" + ", ".join(
    let(_last_member("top", name), "l", f"CASE WHEN startswith(l, '[') THEN {json_parts('l')}.value ELSE array() END")
    for name in ("identity", "columns")) + ")")
_AS_WRITTEN = "schema_of_variant({v}) RLIKE '^(OBJECT|ARRAY|DECIMAL|DOUBLE|FLOAT)'"


def entries() -> Column:
    """Identity and column entries of a parsed change. Several of :func:`column_values` and
    :func:`primary_key_route` can share them as a column, which is then read only once per row."""
    return F.when(F.col("is_object"), F.expr(_ENTRIES))


def column_values(entries: str = _ENTRIES) -> Column:
    """The column values of a parsed change: structs (name, value_text, value_is_null) from identity
    then columns. A later entry with the same name wins, so columns override identity.

    Text is given as it is; numbers, objects and lists keep their JSON text as written, without
    white space between its parts. Null for changes without an envelope. ``entries`` can name a
    column with :func:`entries`.
    """
    last_only = "filter(es, e -> NOT exists(es, o -> o.name = e.name AND o.pos > e.pos))"
    # A variant sorts the fields of objects; the payload still has them as they were.
    place = let(f"size({_IDENTITY})", "k", "CASE WHEN e.pos < k THEN concat('$.identity[', e.pos, '].value') "
                                           "ELSE concat('$.columns[', e.pos - k, '].value') END")
    text = (f"CASE WHEN ws IS NOT NULL AND {_AS_WRITTEN.format(v='e.value')} "
            f"THEN {_last_member(json_parts('ws[e.pos]'), 'value')} "
            f"WHEN schema_of_variant(e.value) RLIKE '^(OBJECT|ARRAY)' THEN get_json_object(cast(payload AS string), {place}) "
            f"ELSE {_value_text('e.value')} END")
    values = let(entries, "es", let(f"CASE WHEN {may_be_reprinted('cast(payload AS string)')} THEN {_ENTRY_TEXTS} END", "ws",
                                     f"transform({last_only}, e -> named_struct("
                                     f"'name', e.name, 'value_text', {text}, 'value_is_null', is_variant_null(e.value)))"))
    return F.when(F.col("is_object"), F.expr(values))


def change_values(parsed: DataFrame) -> DataFrame:
    """One row per (change, column name), see :func:`column_values`."""
    return parsed.select("slot", "seq", F.inline(column_values()))


def primary_key_route(old: bool = False, entries: str = _ENTRIES) -> Column:
    """``schema.table:name=value|...`` from the envelope's primary key, or null.

    Walks ``pk`` in order; each part takes the entry's own non-null value, else the last
    identity/columns entry of that name. Parts still null are skipped; no parts, no key. ``old``
    leaves columns out, which gives the key that the row had before the change. ``entries`` can
    name a column with :func:`entries`.
    """
    value = ("CASE WHEN q.own IS NOT NULL AND NOT is_variant_null(q.own) THEN q.own "
             "ELSE try_element_at(filter(r.es, x -> x.name = q.n), -1).value END")
    part = let(f"named_struct('n', {_ENTRY_NAME.format(e='p')}, "
               "'own', try_variant_get(p, '$.value'))", "q",
               "CASE WHEN q.n IS NOT NULL THEN "
               + let(value, "v", f"concat(q.n, '=', {_value_text('v', booleans='python')})")
               + " END")
    keyed = let("array_compact(transform(r.pk, p -> " + part + "))", "parts",
                "CASE WHEN size(parts) > 0 "
                "THEN concat(r.qt, ':', array_join(parts, '|')) END")
    if old:
        entries = _IDENTITY_ENTRIES.format(entries=entries)
    bound = (f"named_struct('es', {entries}, 'pk', {_LIST.format(path='$.pk')}, "
             "'qt', qualified_table)")
    body = (f"CASE WHEN r.qt <> '{UNKNOWN_TABLE}' AND size(r.pk) > 0 THEN {keyed} END")
    return F.when(F.col("is_object"), F.expr(let(bound, "r", body)))


def bound_routing_key(key: Column, max_chars: int = MAX_ROUTING_KEY_CHARS) -> Column:
    """Keys over ``max_chars`` characters become their SHA-256 hex digest; empty becomes '0'."""
    return (F.when(F.char_length(key) > max_chars, F.sha2(key, 256))
            .when(key == "", F.lit("0")).otherwise(key))


def check_fallback(fallback: str, static_value: str | None) -> None:
    if fallback not in FALLBACK_MODES:
        raise ValueError(f"unknown routing fallback mode {fallback!r}; use one of {FALLBACK_MODES}")
    if fallback == "static" and not static_value:
        raise ValueError("static routing needs a non-empty static_value")


def unbounded_routing_key(fallback: str = "lsn", static_value: str | None = None) -> Column:
    """Routing key before the length bound, for the fallback mode:

    - ``lsn``: primary-key key, else the position text;
    - ``table``: primary-key key, else the table name unless unknown, else position text;
    - ``static``: the configured constant for every change.
    """
    check_fallback(fallback, static_value)
    position = lsn_to_text("lsn")
    if fallback == "static":
        return F.lit(static_value)
    if fallback == "lsn":
        return F.coalesce(F.col("_pk_key"), position)
    table = F.when(F.col("qualified_table") != UNKNOWN_TABLE, F.col("qualified_table"))
    return F.coalesce(F.col("_pk_key"), table, position)


def table_routing_key() -> Column:
    """Table-only routing: the table name, or position text when both halves are unknown."""
    return F.when(F.col("qualified_table") != UNKNOWN_TABLE,
                  F.col("qualified_table")).otherwise(lsn_to_text("lsn"))


def route_changes(parsed: DataFrame, fallback: str = "lsn",
                  static_value: str | None = None) -> DataFrame:
    """Adds ``partition_key`` (bounded) and ``key_from_pk`` to parsed changes."""
    check_fallback(fallback, static_value)
    with_pk = parsed.withColumn("_pk_key", primary_key_route())
    return with_pk.withColumns({
        "partition_key": bound_routing_key(unbounded_routing_key(fallback, static_value)),
        "key_from_pk": (F.col("_pk_key").isNotNull() if fallback != "static"
                        else F.lit(False)),
    }).drop("_pk_key")


def long_routing_keys(parsed: DataFrame) -> DataFrame:
    """Changes whose primary-key/position key exceeds the bound, with the digest used.

    The key is built once per row; a generator emits the row only when it is too long, so
    no filter repeats the key expression.
    """
    raw = unbounded_routing_key("lsn")
    long_only = F.when(F.char_length(F.col("_raw")) > MAX_ROUTING_KEY_CHARS, F.array(F.struct(
        F.char_length(F.col("_raw")).alias("raw_length"),
        F.sha2(F.col("_raw"), 256).alias("partition_key")))).otherwise(F.array())
    return (parsed.withColumn("_pk_key", primary_key_route()).withColumn("_raw", raw)
            .select("slot", "seq", F.inline(long_only)))


def select_changes(parsed: DataFrame, tables: Iterable[str]) -> DataFrame:
    """Insert, update and delete changes of the chosen ``schema.table`` names, by kind."""
    pairs = [t.split(".", 1) for t in tables]
    chosen = F.lit(False)
    for schema, table in pairs:
        chosen = chosen | ((F.col("schema_name") == schema) & (F.col("table_name") == table))
    kind = F.create_map(*[F.lit(x) for kv in ACTION_KINDS.items() for x in kv])[F.col("action")]
    selected = parsed.select("slot", "cycle", "seq", "lsn", "qualified_table",
                             kind.alias("kind"), (F.col("action").isin(*ACTION_KINDS)
                                                  & chosen).alias("_chosen"))
    return keep_rows(selected, F.col("_chosen")).drop("_chosen")


def validate_envelopes(parsed: DataFrame) -> DataFrame:
    """Names of the envelope rules each change fails, alphabetically; ``object`` alone when
    the payload is no object."""
    def non_empty_list(path: str) -> Column:
        return F.coalesce(F.expr(f"size({_LIST.format(path=path)}) > 0"), F.lit(False))

    action = F.col("action")
    rules = {
        "columns_present": F.when(action.isin("I", "U"), non_empty_list("$.columns"))
                            .otherwise(True),
        "identity_present": F.when(action.isin("U", "D"), non_empty_list("$.identity"))
                             .otherwise(True),
        "known_action": F.coalesce(action.isin("I", "U", "D"), F.lit(False)),
        "lsn_text": F.col("envelope_lsn").isNotNull(),
        "pk_present": non_empty_list("$.pk"),
        "schema_text": F.col("schema_name").isNotNull(),
        "table_text": F.col("table_name").isNotNull(),
        "timestamp_text": F.col("envelope_ts").isNotNull(),
    }
    failed = F.array_compact(F.array(*[F.when(~ok, F.lit(name)) for name, ok in
                                       sorted(rules.items())]))
    failed = F.when(F.col("is_object"), failed).otherwise(F.array(F.lit("object")))
    return parsed.select("slot", "seq", failed.alias("failed_rules"),
                         (F.size(failed) == 0).alias("is_valid"))


def dedup_redelivery(decoded: DataFrame, carry: Iterable[str] = ()) -> DataFrame:
    """One row per (slot, position, payload digest): the copy with the smallest seq.

    A partially aggregated group-by; replays of one change collapse on the map side.
    Columns in ``carry`` come from the kept copy (they are equal for all copies when they
    derive from the payload and position).
    """
    extra = list(carry)
    keyed = decoded.withColumn("payload_sha256", F.sha2(F.col("payload"), 256))
    return (keyed.groupBy("slot", "lsn", "payload_sha256")
            .agg(F.min(F.struct("seq", "cycle", *extra)).alias("_first"),
                 F.count(F.lit(1)).alias("copies"))
            .select("slot", F.col("_first.cycle").alias("cycle"),
                    F.col("_first.seq").alias("seq"), "lsn", "payload_sha256", "copies",
                    *[F.col(f"_first.{c}").alias(c) for c in extra]))


def dedup_redelivery_stream(decoded: DataFrame, time_col: str = "captured_at",
                            delay: str = "10 minutes") -> DataFrame:
    """Streaming form: drops a frame when a copy with the same slot, position and payload
    digest was seen within ``delay`` of event time (``time_col``), keeping the first.

    State holds one digest per change for the watermark delay, then expires; a replay that
    arrives later than that is kept.
    """
    keyed = decoded.withColumn("payload_sha256", F.sha2(F.col("payload"), 256))
    return (keyed.withWatermark(time_col, delay)
            .dropDuplicatesWithinWatermark(["slot", "lsn", "payload_sha256"]))


def change_counts_by_table(parsed_unique: DataFrame) -> DataFrame:
    """Changes and payload bytes per slot, table and action; needs ``payload_bytes`` per change."""
    return (parsed_unique.groupBy("slot", "qualified_table", "action")
            .agg(F.count(F.lit(1)).alias("changes"),
                 F.sum("payload_bytes").cast("long").alias("payload_bytes")))


def routing_key_load(routed: DataFrame) -> DataFrame:
    """Records, bytes and slots per routing key, to find hot keys before sending."""
    size = F.octet_length("payload") + F.octet_length("partition_key")
    return (routed.groupBy("partition_key")
            .agg(F.count(F.lit(1)).alias("records"),
                 F.sum(size).cast("long").alias("bytes"),
                 F.count_distinct("slot").alias("slots")))


def match_change_sequence(changes: DataFrame, entity: Iterable[str] = ("slot", "partition_key")
                          ) -> DataFrame:
    """Per entity, whether its changes ordered by (lsn, seq) contain insert, then update,
    then delete, other changes allowed between.

    Such a subsequence exists exactly when some update lies strictly between the earliest
    insert and the latest delete. That needs two aggregations and a join of one row per
    entity, never a per-entity list, so an entity with a huge share of the changes is
    still combined partially on every map task.
    """
    keys = list(entity)
    order = F.struct("lsn", "seq")
    stats = (changes.groupBy(*keys)
             .agg(F.count(F.lit(1)).alias("changes"),
                  F.min("lsn").alias("first_lsn"), F.max("lsn").alias("last_lsn"),
                  F.min(F.when(F.col("action") == "I", order)).alias("_first_insert"),
                  F.max(F.when(F.col("action") == "D", order)).alias("_last_delete")))
    bracketed = stats.filter(F.col("_first_insert").isNotNull()
                             & F.col("_last_delete").isNotNull()) \
        .select(*keys, "_first_insert", "_last_delete")
    hits = (changes.filter(F.col("action") == "U").join(bracketed, keys)
            .filter((order > F.col("_first_insert")) & (order < F.col("_last_delete")))
            .groupBy(*keys).agg(F.lit(True).alias("_hit")))
    return (stats.join(hits, keys, "left")
            .select(*keys, "changes", "first_lsn", "last_lsn",
                    F.coalesce(F.col("_hit"), F.lit(False)).alias("has_insert_update_delete")))


def routing_shard_skew(sized: DataFrame, shard_counts: Sequence[int] = (1, 2, 4, 8, 16, 32, 64)) -> DataFrame:
    """Records and bytes that each shard of the downstream stream would get, per shard count.

    The stream divides the 128-bit numbers into equal ranges, one per shard, and places a record
    by the MD5 digest of its routing key. Shard counts are powers of two, so the first 32 bits
    decide. ``sized`` has ``partition_key`` and ``record_bytes``. Empty shards are listed too.
    ``largest_key_bytes`` is what no further shard can split; ``skew`` compares with the mean.
    """
    if any(n < 1 or n & (n - 1) or n > 2**32 for n in shard_counts):
        raise ValueError("shard counts must be powers of two, at most 2**32")
    counts = F.array(*[F.lit(n) for n in shard_counts])
    by_key = sized.groupBy("partition_key").agg(F.count(F.lit(1)).alias("n"), F.sum("record_bytes").alias("size"))
    head = F.conv(F.substring(F.md5(F.col("partition_key").cast("binary")), 1, 8), 16, 10).cast("long")
    placed = (by_key.select("n", "size", head.alias("head"), F.explode(counts).alias("shard_count"))
              .groupBy("shard_count", F.floor(F.col("head") * F.col("shard_count") / 2**32).cast("int").alias("shard"))
              .agg(F.sum("n").alias("records"), F.sum("size").alias("bytes"),
                   F.count(F.lit(1)).alias("routing_keys"), F.max("size").alias("largest_key_bytes")))
    shards = (sized.sparkSession.range(1).select(F.explode(counts).alias("shard_count"))
              .select("shard_count", F.explode(F.sequence(F.lit(0), F.col("shard_count") - 1)).alias("shard")))
    mean = F.sum("bytes").over(Window.partitionBy("shard_count")) / F.col("shard_count")
    return (shards.join(placed, ["shard_count", "shard"], "left").fillna(0)
            .withColumn("skew", F.when(mean > 0, F.col("bytes") / mean)))
