"""Sending routed change records to a keyed external stream, with retries.

Records are partitioned by log, or by lanes of a log (see :func:`tributary.operators.delivery.
send_batches`), sorted by ``ack_id`` within partitions and sent batch by batch from an Arrow-batched Python function; memory holds one batch at a time. Each send
is an *attempt*: a call that raises applies to every record in it, otherwise the client
returns one result per record. Records with retriable errors are resent, up to
``max_attempts`` attempts per batch, waiting ``min(cap, base * 2^(n-1))`` times a random
factor between 0.8 and 1.2 after attempt ``n``. One row per record and attempt is
returned, in the layout of an attempt log, so :func:`tributary.operators.delivery.
delivery_outcomes` reads it directly.

Delivery is at least once: a retried task sends its batches again. Write the returned log
once (one action) and compute outcomes from the written table.
"""

from __future__ import annotations

import random
import time
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime, timezone
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame

from tributary.operators.delivery import (
    MAX_ATTEMPTS, PERMANENT_CODE_PREFIXES, PERMANENT_CODES, PERMANENT_MESSAGE_FRAGMENTS)

class RecordClient(Protocol):
    """A keyed stream client. ``put_records`` gets dicts with ``payload`` (bytes),
    ``partition_key``, ``ack_id`` and ``lsn`` and returns, per record in order, ``None``
    for success or a dict with ``ErrorCode`` and ``ErrorMessage``. Raising fails the call."""

    def put_records(self, records: list[dict]) -> list[dict | None]: ...


class CallError(Exception):
    """A failed call, with the service's error code when one is known."""

    def __init__(self, code: str | None, message: str):
        super().__init__(message)
        self.code = code
        self.message = message


def is_permanent_error(code: str | None, message: str | None) -> bool:
    """The same classification as the delivery accounting, for the send-time decision."""
    if code is not None:
        trimmed = code.strip()
        if trimmed.startswith(PERMANENT_CODE_PREFIXES) or trimmed in PERMANENT_CODES:
            return True
    if message is not None:
        lowered = message.lower()
        return any(fragment in lowered for fragment in PERMANENT_MESSAGE_FRAGMENTS)
    return False


def backoff_seconds(attempt: int, base: float = 0.1, cap: float = 5.0) -> float:
    return min(cap, base * 2 ** (attempt - 1)) * random.uniform(0.8, 1.2)


def _send_batch(client: RecordClient, key: tuple, records: list[dict], max_attempts: int,
                base: float, cap: float, sleep: Callable[[float], None]) -> list[tuple]:
    rows: list[tuple] = []
    pending = records
    for attempt in range(1, max_attempts + 1):
        now = datetime.now(timezone.utc)
        try:
            results = client.put_records(pending)
            if len(results) != len(pending):
                raise CallError(None, f"expected {len(pending)} results, got {len(results)}")
        except Exception as exc:
            code = getattr(exc, "code", None) or type(exc).__name__
            message = getattr(exc, "message", None) or str(exc)
            rows.extend((*key, r["ack_id"], attempt, "call", code, message, now)
                        for r in pending)
            if is_permanent_error(code, message):
                return rows
            retry = pending
        else:
            retry = []
            for record, result in zip(pending, results):
                code = None if result is None else result.get("ErrorCode")
                message = None if result is None else result.get("ErrorMessage")
                rows.append((*key, record["ack_id"], attempt, "record", code, message, now))
                if code and not is_permanent_error(code, message):
                    retry.append(record)
        if not retry:
            return rows
        pending = retry
        if attempt < max_attempts:
            sleep(backoff_seconds(attempt, base, cap))
    return rows


def publish_records(records: DataFrame, client_factory: Callable[[], RecordClient],
                    by: Sequence[str] = ("slot", "cycle"), batch_col: str = "batch_no",
                    max_attempts: int = MAX_ATTEMPTS, base_delay: float = 0.1,
                    max_delay: float = 5.0, sleep: Callable[[float], None] = time.sleep
                    ) -> DataFrame:
    """Send ``records`` (``by`` columns, ``ack_id``, ``lsn``, ``payload``, ``partition_key``
    and ``batch_col``) and return the attempt log."""
    keys = list(by)
    prepared = (records.select(*keys, batch_col, "ack_id", "lsn", "payload", "partition_key")
                .repartition(*keys).sortWithinPartitions(*keys, batch_col, "ack_id"))
    names = [*keys, "ack_id", "attempt", "scope", "error_code", "error_message",
             "attempted_at"]

    def send(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        client = client_factory()
        current, batch, out = None, [], []

        def flush() -> None:
            out.extend(_send_batch(client, current[:-1], batch, max_attempts, base_delay,
                                   max_delay, sleep))

        for chunk in chunks:
            group_cols = [chunk[k].tolist() for k in (*keys, batch_col)]
            columns = zip(chunk["ack_id"].tolist(), chunk["lsn"].tolist(),
                          chunk["payload"].tolist(), chunk["partition_key"].tolist())
            for i, (ack_id, lsn, payload, key) in enumerate(columns):
                group = tuple(c[i] for c in group_cols)
                if batch and group != current:
                    flush()
                    batch = []
                current = group
                batch.append({"ack_id": ack_id, "lsn": lsn, "payload": payload,
                              "partition_key": key})
            if out:
                yield pd.DataFrame(out, columns=names)
                out = []
        if batch:
            flush()
        if out:
            yield pd.DataFrame(out, columns=names)

    key_types = [f"{f.name} {f.dataType.simpleString()}" for f in prepared.schema.fields
                 if f.name in keys]
    schema = ", ".join(key_types + ["ack_id long", "attempt int", "scope string",
                                    "error_code string", "error_message string",
                                    "attempted_at timestamp"])
    return prepared.mapInPandas(send, schema)
