"""Archives: round trip of made-up pages, revisits, damaged files."""

import io

import pytest

from tributary.llm import warc

PAGES = [(5, "http://a.example/x", "same"), (3, "http://b.example/\r\nX: y", "same"), (9, None, "same"), (1, "u", None),
         (2, "u", ""), (7, "u", "é\r\n\r\nWARC/1.1 \U0001f600" * 50_000), (7, "u", "other"), (None, "u", "solo"),
         (4, "u", "twin"), (4, "u", "twin"), (None, "u", "same")]


def test_round_trip(spark):
    pages = spark.createDataFrame([(*p, "x") for p in PAGES], "page_id long, url string, html string, digest string")
    rows = warc.read_archives(warc.write_archives(pages.repartition(3))).collect()
    assert len(rows) == len(PAGES)
    want = []
    for page_id, _, html in PAGES:
        first = min((p for p, _, h in PAGES if (h or "") == (html or "") and p is not None), default=None)
        refers = first if None not in (first, page_id) and first < page_id else None
        data = (html or "").encode()
        want.append((page_id, len(data), warc.warc_digest(data), refers, None if refers is not None else data))
    got = [(r.page_id, r.payload_bytes, r.payload_digest, r.refers_to, None if r.payload is None else bytes(r.payload))
           for r in rows]
    assert sorted(got, key=repr) == sorted(want, key=repr)
    assert all((r.record_type == "revisit") == (r.refers_to is not None) for r in rows)


def test_small_payloads_are_stored_in_full(spark):
    pages = spark.createDataFrame([(1, "u", "abc"), (2, "u", "abc")], "page_id long, url string, html string")
    assert {r.record_type for r in warc.read_archives(warc.write_archives(pages, min_bytes=4)).collect()} == {"response"}


def test_reader_survives_tiny_reads_and_reports_cut_files():
    # two records of made-up content
    data = warc.record_bytes(1, "u", b"first" * 99, None) + warc.record_bytes(2, "u", b"second", 1)

    class Slow(io.BytesIO):
        def read(self, n: int = -1) -> bytes:
            return super().read(min(n, 7))

    assert [h["WARC-Type"] for h, _ in warc.read_records(Slow(data))] == ["response", "revisit"]
    with pytest.raises(ValueError):
        list(warc.read_records(Slow(data[:-9])))


def test_no_pages(spark):
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(empty)).count() == 0
