"""A streaming-query listener that keeps every start, progress and termination event as a
record ``(event_type, recorded_at, body)``, the input of :mod:`tributary.operators.health`.

Callbacks only buffer; :meth:`RecordingListener.flush` appends the buffered records to a
table, so no Spark job runs on the listener thread. :meth:`RecordingListener.follow` does so
regularly while a query runs, which also keeps the buffer small.
"""

from __future__ import annotations

import json
import threading
from datetime import datetime, timezone

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery, StreamingQueryListener

RECORD_SCHEMA = "event_type string, recorded_at timestamp, body string"


class RecordingListener(StreamingQueryListener):
    def __init__(self, path: str):
        super().__init__()
        self.path = path
        self._lock = threading.Lock()
        self._buffer: list[tuple[str, datetime, str]] = []
        self._terminated: set[str] = set()
        self._changed = threading.Condition(self._lock)

    def _add(self, event_type: str, body: dict | str) -> None:
        text = body if isinstance(body, str) else json.dumps(body)
        with self._lock:
            self._buffer.append((event_type, datetime.now(timezone.utc), text))

    def onQueryStarted(self, event) -> None:
        self._add("started", {"id": str(event.id), "runId": str(event.runId),
                              "name": event.name, "timestamp": event.timestamp})

    def onQueryProgress(self, event) -> None:
        self._add("progress", event.progress.json)

    def onQueryIdle(self, event) -> None:
        pass

    def onQueryTerminated(self, event) -> None:
        self._add("terminated", {"id": str(event.id), "runId": str(event.runId),
                                 "exception": event.exception})
        with self._changed:
            self._terminated.add(str(event.runId))
            self._changed.notify_all()

    def wait_for_termination(self, run_id: str, timeout: float = 30.0) -> bool:
        """Wait until the termination event of ``run_id`` has been recorded."""
        with self._changed:
            return self._changed.wait_for(lambda: str(run_id) in self._terminated, timeout)

    def flush(self, spark: SparkSession) -> int:
        """Append buffered records to the table at ``path``; returns how many."""
        with self._lock:
            rows, self._buffer = self._buffer, []
        if rows:
            spark.createDataFrame(rows, RECORD_SCHEMA).coalesce(1) \
                .write.mode("append").parquet(self.path)
        return len(rows)

    def follow(self, spark: SparkSession, query: StreamingQuery, every: float) -> threading.Thread:
        """Write the records ``every`` so many seconds until ``query`` ends, then stop listening.

        The returned thread ends once the last records are written."""
        def run() -> None:
            try:
                while not self.wait_for_termination(query.runId, every) and query.isActive:
                    self.flush(spark)
                self.wait_for_termination(query.runId)
            finally:
                spark.streams.removeListener(self)
                self.flush(spark)

        thread = threading.Thread(target=run, name="query-records", daemon=True)
        thread.start()
        return thread
