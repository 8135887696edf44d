"""Line-first cleaning: judge every line, drop those that fail, then judge the document.

A line fails as

- symbols: a tenth or more of its characters are among ``#*$%&|<>`` (markup, broken encodings),
  not counting the marks of markdown headings, lists, quotes and emphasis or operators in code;
- shouting: most of its words end in ``!!`` or it is long and all capitals;
- navigation: three or more short entries between ``|``, bullets or arrows;
- boilerplate: licence, cookie or copyright notices make up most of it, where a notice is its
  typical wording with up to ``NOTICE_REACH`` characters on both sides. A longer line that
  only mentions a privacy policy stays;
- repeat: an equal line of at least three words stands earlier in the document.

A document is rejected when less than half of its words are left, when it has fewer than 50
words, or when more than half of its words stand in three-word sequences that occur twice or
more in it. Words are runs without ASCII white space.

Null texts count as empty and are rejected. Every row gives one row, also repeated ones.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.arrow import pieces

SYMBOLS = "#*$%&|<>"
SPACES = " \t\n\v\f\r"
SYMBOL_SHARE = 0.1
MIN_WORDS = 50
REPEATED_SHARE = 0.5
KEPT_SHARE = 0.5
NOTICE_REACH = 40
BOILERPLATE = re.compile(
    r"licen[sc]ed under|all rights reserved|copyright \(?c\)?|©|(?:accept|use[sd]?) (?:all )?cookies|cookie policy"
    r"|privacy policy|terms of (?:use|service)|permission is hereby granted|without warrant(?:y|ies)"
    r"|spdx-license|enable javascript|subscribe to our newsletter", re.IGNORECASE)
# long notices go on with wording that makes no notice by itself
NOTICE_PARTS = re.compile(
    BOILERPLATE.pattern + r"|use of (?:all )?(?:the )?cookies|associated documentation files|to deal in the software"
    r"|copies of the software|software is furnished|compliance with the licen[sc]e|required by applicable law|governed by an? [\w-]+ licen[sc]e",
    re.IGNORECASE)
MARKDOWN = re.compile(r"^\s*(?:>\s*)*(?:#{1,6}\s|\*\s)?|\s#{1,6}\s*$")
EMPHASIS = re.compile(r"(?<![\w*])(\*{1,3})(?=[^\s*])([^*]*[^\s*])\1(?![\w*])")
DIRECTIVE = re.compile(r"\s*#\s*(?:include|define|undef|if|ifn?def|elif|else|endif|pragma)\b")
CODE = re.compile(r"[;:{})]\s*$|\s[-+*/%&<>!]*=[=>]?\s|\w\s(?:[*%&<>]|&&|\*\*|<<|>>|->)\s\S")
MARKUP = re.compile(r"[#*$%&|<>]{3}|</|(?<!\w)<\w[^<>]*>|&(?:#\w+|amp|lt|gt|quot|apos|nbsp|copy);")
ENTRY_MARKS = re.compile(r"[|•·»›→]")


def stray_symbols(line: str) -> int:
    """Symbols of a line that are neither markdown marks nor part of code."""
    if not any(map(str.isalnum, line)):
        return sum(map(line.count, SYMBOLS))
    if DIRECTIVE.match(line):
        return 0
    line = EMPHASIS.sub(r"\2", MARKDOWN.sub("", line))
    if CODE.search(line) and not MARKUP.search(line):
        return line.replace("||", "").count("|")
    return sum(map(line.count, SYMBOLS))


def mostly_notice(line: str) -> bool:
    if not BOILERPLATE.search(line):
        return False
    covered, until = 0, 0
    for found in NOTICE_PARTS.finditer(line):
        end = min(len(line), found.end() + NOTICE_REACH)
        covered += end - max(until, found.start() - NOTICE_REACH)
        until = end
    return 2 * covered > len(line)


def failed_rule(line: str) -> str | None:
    """The rule a single line fails, if any; a line without words fails none."""
    words = line.encode().split()
    if not words:
        return None
    if sum(map(line.count, SYMBOLS)) >= SYMBOL_SHARE * len(line) <= stray_symbols(line):
        return "symbols"
    if 2 * sum(word.endswith((b"!!", b"!!.", b"!!,")) for word in words) > len(words) or (
            len(words) >= 8 and line.isupper()):
        return "shouting"
    entries = ENTRY_MARKS.split(line)
    if len(entries) >= 4 and len(words) <= 4 * len(entries):
        return "navigation"
    if mostly_notice(line):
        return "boilerplate"
    return None


def clean_lines(text: str) -> tuple[str, Counter]:
    """The text without failing lines, and how many lines failed each rule."""
    seen, kept, failed = set(), [], Counter()
    for line in text.split("\n"):
        rule = failed_rule(line)
        if rule is None and len(line.encode().split()) >= 3:
            if line in seen:
                rule = "repeat"
            seen.add(line)
        if rule is None:
            kept.append(line)
        else:
            failed[rule] += 1
    return "\n".join(kept), failed


def repeated_words(words: list[bytes]) -> int:
    """Words in three-word windows that the text holds twice or more, first ones included."""
    windows = list(zip(words, words[1:], words[2:]))
    if len(set(windows)) == len(windows):
        return 0
    counts = Counter(windows)
    covered, until = 0, 0
    for i, window in enumerate(windows):
        if counts[window] > 1:
            covered += i + 3 - max(until, i)
            until = i + 3
    return covered


def judge(text: str | None) -> dict:
    """Measures of one text, the verdict, and the text without failing lines."""
    text = text or ""
    words = text.encode().split()
    repeats = Counter(line for line in text.split("\n") if line.strip(SPACES))
    cleaned, failed = clean_lines(text)
    n_repeat = repeated_words(words)
    n_left = len(cleaned.encode().split())
    base_failed = len(words) < MIN_WORDS or n_repeat > REPEATED_SHARE * len(words)
    return {
        "n_words": len(words), "word_chars": len(text) - sum(map(text.count, SPACES)),
        "n_symbols": sum(map(text.count, SYMBOLS)), "n_dup_lines": sum(repeats.values()) - len(repeats),
        "n_repeat_words": n_repeat, "base_failed": base_failed,
        "kept": not base_failed and n_left >= KEPT_SHARE * len(words),
        "n_words_left": n_left, "failed_lines": sum(failed.values()), "clean_text": cleaned,
    }


MEASURES = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
            "base_failed boolean, kept boolean, n_words_left long, failed_lines long")


def quality_report(df: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``df``: its key, the measures and whether the document is kept."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            judged = [judge(x) for x in piece.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [piece.column("key"), *(pa.array([j[name] for j in judged], kind) for name, kind in columns)],
                ["key", *(name for name, _ in columns)])

    columns = [(part.split()[0], pa.int64() if part.endswith("long") else pa.bool_())
               for part in MEASURES.split(", ")]
    kind = df.schema[key].dataType.simpleString()
    narrow = df.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return narrow.mapInArrow(run, f"key {kind}, {MEASURES}").withColumnRenamed("key", key)


def keep_good(df: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, with their failing lines removed; all columns stay."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text):
            judged = [judge(x) for x in piece.column(text).to_pylist()]
            place = piece.schema.get_field_index(text)
            cleaned = pa.array([j["clean_text"] for j in judged], piece.schema.field(place).type)
            yield piece.set_column(place, piece.schema.field(place), cleaned).filter(
                pa.array([j["kept"] for j in judged]))

    return df.mapInArrow(run, df.schema)
