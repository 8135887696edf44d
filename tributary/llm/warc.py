"""Web archives: writing WARC records and reading them back one at a time.

Each record is a gzip member of its own. The reader decompresses step by step, frames records by
their content length, never holds more than one record, and checks every payload digest.
Archive files are written by the tasks into a folder that all machines share, through the
file system its address names. A retried task writes new files; only those of the attempt that
succeeded are listed.

Of pages with equal payloads of at least ``min_bytes`` bytes, the one with the smallest id is
stored in full, and the others become revisit records that refer to it. When several rows share
that smallest id, or the ids are null, each of these rows is stored in full. Null payloads count
as empty. An empty table gives no records.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.arrow import pieces
from tributary.llm.names import written
from tributary.session import job_folder

ARCHIVE_BYTES = 256 << 20
READ_BYTES = 1 << 18
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "2024-01-01T00:00:00Z"


def warc_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _one_line(value: object) -> str:
    return "".join(c if c.isprintable() else "%{:02X}".format(ord(c)) for c in str(value))


def record_bytes(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One record as a gzip member; with ``refers_to`` a revisit without the payload."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http if refers_to is not None else http + payload
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"),
              ("WARC-Record-ID", f"<urn:page:{'' if page_id is None else page_id}>"),
              ("WARC-Target-URI", _one_line(url or "")), ("WARC-Date", DATE),
              ("WARC-Payload-Digest", f"sha1:{warc_digest(payload)}"),
              ("Content-Type", "application/http; msgtype=response"), ("Content-Length", len(block))]
    if refers_to is not None:
        fields[4:4] = [("WARC-Profile", REVISIT_PROFILE), ("WARC-Refers-To", f"<urn:page:{refers_to}>")]
    head = "WARC/1.1\r\n" + "".join(f"{name}: {value}\r\n" for name, value in fields) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def read_records(stream) -> Iterator[tuple[dict[str, str], bytes]]:
    """Header fields and block of each record of an archive, in order.

    ``stream`` needs only ``read(n)``. Raises ValueError when the archive ends within a record
    or a record does not have the length it states.
    """
    unpacker, held, record = zlib.decompressobj(31), b"", bytearray()
    head, length = None, 0
    while chunk := held or stream.read(READ_BYTES):
        record += unpacker.decompress(chunk)
        held = unpacker.unused_data
        if head is None and (end := record.find(b"\r\n\r\n")) >= 0:
            lines = record[:end].decode().split("\r\n")
            if not lines[0].startswith("WARC/"):
                raise ValueError("not a WARC record")
            head = dict(line.split(": ", 1) for line in lines[1:])
            length = int(head["Content-Length"])
            del record[:end + 4]
        if unpacker.eof:
            if head is None or len(record) != length + 4 or record[length:] != b"\r\n\r\n":
                raise ValueError("a record does not have the stated length")
            yield head, bytes(record[:length])
            unpacker, record, head = zlib.decompressobj(31), bytearray(), None
    if record or head is not None:
        raise ValueError("the archive ends within a record")


def write_archives(pages: DataFrame, min_bytes: int = 0, key: str = "page_id", url: str = "url",
                   payload: str = "html") -> DataFrame:
    """Write one record per row; gives the archive files as rows (path, records)."""
    rows = pages.select(F.col(key).cast("long").alias("key"), F.col(url).alias("url"),
                        F.encode(F.coalesce(F.col(payload), F.lit("")), "UTF-8").alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    first = rows.where(F.length("payload") >= min_bytes).groupBy("digest").agg(
        F.min("key").alias("first"), F.count("*").alias("copies")).where("copies > 1").drop("copies")
    marked = rows.join(first, "digest", "left").select(
        "key", "url", "payload", F.when(F.col("first") < F.col("key"), F.col("first")).alias("refers_to"))
    folder = f"{job_folder(pages.sparkSession, 'warc')}/archives"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        files, base = fs.FileSystem.from_uri(folder)
        files.create_dir(base, recursive=True)
        out, n, path = None, 0, ""
        done = []
        for batch in pieces(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    path = f"{uuid.uuid4().hex}.warc.gz"
                    out, n = files.open_output_stream(f"{base}/{path}", compression=None), 0
                out.write(record_bytes(row["key"], row["url"], row["payload"], row["refers_to"]))
                n += 1
                if out.tell() >= ARCHIVE_BYTES:
                    out.close()
                    done.append((path, n))
                    out = None
        if out is not None:
            out.close()
            done.append((path, n))
        if done:
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{p}" for p, _ in done], "records": [c for _, c in done]})

    return written(marked.mapInArrow(run, "path string, records long"), "warc")


RECORD = ("record_type string, page_id long, url string, refers_to long, payload_bytes long, "
          "payload_digest string, payload binary")


def read_archives(archives: DataFrame) -> DataFrame:
    """The records of all files in ``archives.path``: type, ids, and the payload with its
    length and digest. Revisits have no payload, but the length and digest of the full one.
    A payload that does not match its digest stops the job."""
    def number(address: str) -> int | None:
        digits = address.removeprefix("<urn:page:").removesuffix(">")
        return int(digits) if digits else None

    def parsed(head: dict[str, str], block: bytes) -> tuple:
        http, _, payload = block.partition(b"\r\n\r\n")
        stated = head["WARC-Payload-Digest"].removeprefix("sha1:")
        revisit = head["WARC-Type"] == "revisit"
        n_bytes = int(http.rpartition(b"Content-Length: ")[2])
        if not revisit and (warc_digest(payload) != stated or len(payload) != n_bytes):
            raise ValueError(f"damaged payload in {head['WARC-Record-ID']}")
        return (head["WARC-Type"], number(head["WARC-Record-ID"]), head["WARC-Target-URI"],
                number(head["WARC-Refers-To"]) if revisit else None, n_bytes, stated, None if revisit else payload)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        def batch_of(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

        for batch in batches:
            for path in batch.column("path").to_pylist():
                files, place = fs.FileSystem.from_uri(path)
                rows, held = [], 0
                with files.open_input_stream(place, compression=None) as stream:
                    for head, block in read_records(stream):
                        rows.append(parsed(head, block))
                        held += len(block)
                        if held > 4 << 20 or len(rows) == 5000:
                            yield batch_of(rows)
                            rows, held = [], 0
                if rows:
                    yield batch_of(rows)

    names = [part.split()[0] for part in RECORD.split(", ")]
    kinds = [{"string": pa.string(), "long": pa.int64(), "binary": pa.binary()}[p.split()[1]] for p in RECORD.split(", ")]
    n_files = max(1, archives.count())
    return archives.select("path").repartition(n_files, "path").mapInArrow(run, RECORD)
