"""Personal data: spans against plain regular expressions, checksums, masking."""

import hashlib
import random
import re

import pytest

from tributary.llm import pii

# Every address, number and account below is made up for the tests.
KINDS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+",
    "card": r"[0-9](?:[\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += sum(divmod(2 * d, 10)) if i % 2 else d
    return total % 10 == 0


def expected(text: str) -> list[str]:
    out = []
    for kind, pattern in KINDS.items():
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m[0])
            good = {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in m[0].split(".")),
                    "card": 13 <= len(digits) <= 19 and luhn(digits), "phone": 9 <= len(digits) <= 15}[kind]
            if good:
                out.append(f"{kind}:{m.start()}:{m.end()}")
    return out


def random_texts() -> list[str]:
    rng = random.Random(5)
    pieces = ["a.b", "@", "x-1.org", ".com", "_", "+1", "(555) ", "010-", "4111111111111111", "4111 1111-1111 1111",
              "0", "7", " ", "  ", "-", ".", "255", "256", "1.2.3.4", "é", "\U0001f600", "\n", "+", "5500005555555559"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 25))) for _ in range(1500)]


def test_base_spans_match_plain_patterns(spark):
    texts = [*random_texts(), "", None, "a@b.c_d@e.f", "9" * 30_000, "a." * 20_000 + "@x", "x@" + "y.z" * 8_000,
             "1.2.3.4.5.6.7.8", "é +1 (523) 555-1055 \U0001f600 me@mail.example"]
    rows = pii.span_digest(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert len(rows) == len(texts)
    for row in rows:
        want = expected(texts[row.doc_id] or "")
        got = [s for s in row.spans.split(",") if s.split(":")[0] in KINDS]
        assert got == want, texts[row.doc_id][:200]
        assert row.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [
            sum(s.startswith(kind + ":") for s in want) for kind in KINDS]


@pytest.mark.parametrize("text, kinds", [
    ("account GB82 WEST 1234 5698 7654 32 AND more", ["iban"]),
    ("account GB83 WEST 1234 5698 7654 32", []),
    ("her ssn is 123-45-6789", ["ssn"]),
    ("part number 123-45-6789", []),
    ("ssn 666-45-6789", []),
])
def test_added_kinds_need_checksum_or_context(spark, text, kinds):
    spans = pii.find_spans(spark.createDataFrame([(text,)], "text string")).first().pii
    assert [s.kind for s in spans] == kinds


def test_masking_keeps_the_rest_and_clashing_columns(spark):
    text = "é me@x.org, +1 (523) 555-1055 end"
    df = spark.createDataFrame([(text, "kept"), ("plain", "b"), (None, "c")], "text string, whole string")
    out = pii.mask_spans(pii.find_spans(df)).drop("pii").collect()
    assert [tuple(r) for r in out] == [("é [EMAIL], [PHONE] end", "kept"), ("plain", "b"), (None, "c")]


def test_overlapping_spans_become_one_mark(spark):
    df = spark.createDataFrame([("call +1 1.2.3.4 5551 now",)], "text string")
    assert pii.mask_spans(pii.find_spans(df)).first().text == "call [PHONE] now"


def test_empty_table(spark):
    assert pii.span_digest(spark.createDataFrame([], "doc_id long, text string")).count() == 0
