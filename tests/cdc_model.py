"""Plain-Python models of the change-capture semantics, used as brute-force references.

They run on a handful of thousand rows in tests; the library itself never uses them.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections import defaultdict

PG_EPOCH_MICROS = 946_684_800_000_000


def s64(b: bytes) -> int:
    return int.from_bytes(b, "big", signed=True)


def decode(frames: list[dict]) -> list[dict]:
    out = []
    for r in frames:
        f = r["frame"]
        if f is None or len(f) < 25 or f[:1] != b"w":
            continue
        out.append(dict(slot=r["slot"], cycle=r["cycle"], seq=r["seq"],
                        captured_at=r["captured_at"], wal_start=s64(f[1:9]),
                        wal_end=s64(f[9:17]), lsn=s64(f[9:17]),
                        server_micros=s64(f[17:25]) + PG_EPOCH_MICROS, payload=bytes(f[25:])))
    return out


def lsn_text(v: int) -> str:
    v &= (1 << 64) - 1
    return f"{v >> 32:X}/{v & 0xFFFFFFFF:X}"


def parse_payload(payload: bytes):
    body = payload.rstrip(b"\n")
    if not body:
        return None
    try:
        text = body.decode("utf-8")
        obj = json.loads(text)
    except (UnicodeDecodeError, ValueError):
        return None
    return obj if isinstance(obj, dict) else None


def qualified(obj) -> str:
    if obj is None:
        return "unknown.unknown"
    s, t = obj.get("schema"), obj.get("table")
    return f"{s if isinstance(s, str) else 'unknown'}.{t if isinstance(t, str) else 'unknown'}"


def bound(key: str) -> str:
    if len(key) > 256:
        return hashlib.sha256(key.encode("utf-8")).hexdigest()
    return key or "0"


def routed(spark, folder: str) -> dict[tuple, str]:
    """The library's own routing keys, for tests of what is computed from them."""
    from tributary.plans import changelog

    return {(r.slot, r.seq): r.partition_key for r in changelog.route_changes(spark, folder).collect()}


def sequence(decoded: list[dict]) -> list[dict]:
    logs = defaultdict(list)
    for r in decoded:
        logs[(r["slot"], r["cycle"])].append(r)
    out = []
    for rows in logs.values():
        rows.sort(key=lambda r: r["seq"])
        prev = None
        for i, r in enumerate(rows, start=1):
            out.append(dict(r, ack_id=i, previous_max_lsn=prev,
                            lsn_regressed=prev is not None and r["lsn"] < prev))
            prev = r["lsn"] if prev is None else max(prev, r["lsn"])
    return out


def batches(records: list[dict], max_records=200, max_bytes=900_000, max_delay_us=10_000):
    logs = defaultdict(list)
    for r in records:
        logs[(r["slot"], r["cycle"])].append(r)
    out = {}
    for key, rows in logs.items():
        rows.sort(key=lambda r: r["ack_id"])
        i, no = 0, 0
        while i < len(rows):
            no += 1
            batch = [rows[i]]
            first = rows[i]["t"]
            total = rows[i]["size"]
            i += 1
            while (i < len(rows) and len(batch) < max_records and total < max_bytes
                   and rows[i]["t"] - first < max_delay_us
                   and total + rows[i]["size"] <= max_bytes):
                batch.append(rows[i])
                total += rows[i]["size"]
                i += 1
            for r in batch:
                out[(key[0], key[1], r["ack_id"])] = (no, len(batch), total)
    return out


PERMANENT_PREFIXES = ("AccessDenied", "ResourceNotFound")
PERMANENT_CODES = ("ValidationException", "InvalidArgumentException")
PERMANENT_FRAGMENTS = ("validation", "access denied", "resource not found", "too large",
                       "exceeds the maximum", "must be less than", "1 mb", "1mib")


def permanent(code, message) -> bool:
    if code is not None:
        c = code.strip()
        if c.startswith(PERMANENT_PREFIXES) or c in PERMANENT_CODES:
            return True
    if message is not None and any(f in message.lower() for f in PERMANENT_FRAGMENTS):
        return True
    return False


def outcomes(seq_rows: list[dict], attempts: list[dict], max_attempts: int = 3) -> dict:
    by_rec = defaultdict(set)
    for a in attempts:
        by_rec[(a["slot"], a["cycle"], a["ack_id"])].add(
            (a["attempt"], a["scope"], a["error_code"], a["error_message"]))
    out = {}
    for r in seq_rows:
        k = (r["slot"], r["cycle"], r["ack_id"])
        rows = by_rec.get(k, set())
        result = ("pending", None, max((x[0] for x in rows), default=0))
        for att in sorted({x[0] for x in rows}):
            here = [x for x in rows if x[0] == att]
            succ = [x for x in here if x[1] == "record" and (x[2] is None or x[2] == "")]
            fails = [x for x in here if x not in succ]
            if succ:
                result = ("delivered", None, att)
                break
            perm = [x for x in fails if permanent(x[2], x[3])]
            if perm:
                call = any(x[1] == "call" for x in perm)
                result = ("dropped", "non_retriable_exception" if call
                          else "non_retriable_record_error", att)
                break
            if fails and att >= max_attempts:
                call = any(x[1] == "call" for x in fails)
                result = ("dropped", "retry_exhausted_exception" if call
                          else "retry_exhausted_record_error", att)
                break
        out[k] = result
    return out


def frontier(seq_rows: list[dict], outs: dict) -> dict:
    logs = defaultdict(list)
    for r in seq_rows:
        logs[(r["slot"], r["cycle"])].append(r)
    res = {}
    for key, rows in logs.items():
        rows.sort(key=lambda r: r["ack_id"])
        g = next((r for r in rows if outs[(key[0], key[1], r["ack_id"])][0] == "pending"), None)
        if g is None:
            f = max([0] + [r["lsn"] for r in rows])
            res[key] = (f, 0, None, None)
        else:
            f = max([0] + [r["lsn"] for r in rows if r["ack_id"] < g["ack_id"]])
            res[key] = (f, sum(1 for r in rows if r["ack_id"] >= g["ack_id"]),
                        g["ack_id"], g["lsn"])
    return res


def nan_free(x):
    return None if isinstance(x, float) and math.isnan(x) else x
