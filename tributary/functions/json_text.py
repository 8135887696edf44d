"""Strict reading of text that should hold exactly one JSON value, and of values as written."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tributary.functions.sql import let

# A string, a mark of structure, or a number or word.
_TOKEN = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"|[{}\[\],:]|[^\s{}\[\],:"]++'
_END = "#end#"
# A number that Spark may print in another way than it is written: with an exponent, a zero at the
# end of its fraction, a sign before zero, very small, or too long for a double.
_REPRINTED = (r"[:,\[]\s*+-?(?:(?<=-)0|[0-9]++(?:\.[0-9]++)?[eE]|[0-9]++\.[0-9]+0(?![0-9])|0\.00"
              r"|[0-9]{8,}+\.|[0-9]++\.[0-9]{9}|[0-9]{30})")


def one_json_value(text: Column) -> Column:
    """The value as a variant when ``text`` is one JSON value and nothing else, else null.

    Spark's parser stops after the first value, so ``{}{}`` or ``1 x`` would pass. As the first of
    two elements of a list the rest is no longer ignored: both must parse, and the second must
    be the end mark. Text that holds the mark itself is parsed in two other frames instead.
    """
    def first_of_two(listed: Column) -> Column:
        alone = (F.size(F.try_variant_get(listed, "$", "array<variant>")) == 2) \
            & (F.try_variant_get(listed, "$[1]", "string") == _END)
        return F.when(alone, F.try_variant_get(listed, "$[0]", "variant"))

    framed = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    once = F.element_at(F.transform(F.array(framed), first_of_two), 1)
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    twice = F.when((F.size(F.try_variant_get(listed, "$", "array<variant>")) == 1) & held.isNotNull(),
                   F.try_parse_json(text))
    return F.when(text.contains(_END), twice).otherwise(once)


def is_json_object(text: Column) -> Column:
    """Whether ``text`` is one JSON object and nothing else; false for null."""
    return F.coalesce(text.rlike(r"^[ \t\r\n]*\{") & one_json_value(text).isNotNull(), F.lit(False))


def json_parts(text: str) -> str:
    """SQL: the members of a JSON object, or the elements of a list, as written.

    ``text`` is SQL for valid JSON text. Gives structs (name, value): the name of a member (null for
    elements) and the text of its value without white space between its parts. Members of the same
    name are all there, in order, however many there are and however deep the values go.
    """
    opens, closes = "t IN ('{', '[')", "t IN ('}', ']')"
    part = "named_struct('name', s.name, 'first', {0}, 'last', s.i)"
    step = f"""named_struct(
      'i', s.i + 1,
      'depth', s.depth + CASE WHEN {opens} THEN 1 WHEN {closes} THEN -1 ELSE 0 END,
      'name', CASE WHEN s.depth = 1 AND t = ':' THEN s.name
                   WHEN s.depth = 1 AND ts[0] = '{{' AND s.name IS NULL AND startswith(t, '"') THEN t
                   WHEN s.depth = 1 AND NOT {opens} OR s.depth = 2 AND {closes} THEN NULL
                   ELSE s.name END,
      'first', CASE WHEN s.depth = 1 THEN s.i ELSE s.first END,
      'found', CASE WHEN s.depth = 1 AND NOT {opens} AND NOT {closes} AND t NOT IN (',', ':')
                         AND (s.name IS NOT NULL OR ts[0] = '[') THEN array_append(s.found, {part.format('s.i')})
                    WHEN s.depth = 2 AND {closes} THEN array_append(s.found, {part.format('s.first')})
                    ELSE s.found END)"""
    start = ("named_struct('i', 1, 'depth', 0, 'name', cast(NULL AS string), 'first', 0, "
             "'found', cast(array() AS array<struct<name: string, first: int, last: int>>))")
    found = f"aggregate(ts, {start}, (s, t) -> {step}, s -> s.found)"
    return let(f"regexp_extract_all({text}, '{_quoted(_TOKEN)}', 0)", "ts",
               f"transform({found}, f -> named_struct('name', {json_string('f.name')}, "
               "'value', array_join(slice(ts, f.first, f.last - f.first + 1), '')))")


def may_be_reprinted(text: str) -> str:
    """SQL: whether JSON ``text`` holds numbers that must be taken as written (see :func:`json_parts`)
    to keep their text. Quick, and true too often rather than too seldom."""
    return f"{text} RLIKE '{_quoted(_REPRINTED)}'"


def _quoted(pattern: str) -> str:
    return pattern.replace("\\", "\\\\").replace("'", "\\'")


def json_string(literal: str) -> str:
    """SQL: the text that a JSON string with its quotes stands for."""
    return (f"CASE WHEN contains({literal}, '\\\\') THEN get_json_object(concat('[', {literal}, ']'), '$[0]') "
            f"ELSE substr({literal}, 2, length({literal}) - 2) END")
