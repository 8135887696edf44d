"""Sinks: appends and a keyed upsert table for micro-batches.

:class:`KeyedTable` appends every batch and finds the latest row of each key when it is read,
so a batch writes only its own rows.

Batches are recognised by the streaming query that writes them and its batch id. A replayed
micro-batch leaves a table unchanged, while a query with a new checkpoint, whose ids start
again at 0, adds to what is there.
"""

from __future__ import annotations

import json
import threading
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tributary.session import path_join

def current_writer(spark: SparkSession) -> str:
    """Id of the streaming query whose batch is being handled; it lives as long as the
    query's checkpoint. Empty outside of streams."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId") or ""


def hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: write a hidden temporary file, then rename."""
    fs, final = hadoop_fs(spark, path)
    fs.mkdirs(final.getParent())
    tmp = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        final.getParent(), f".{final.getName()}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(tmp, final):
        raise OSError(f"could not commit {path}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = hadoop_fs(spark, path)
    stream = fs.open(p)
    try:
        jvm = spark.sparkContext._jvm
        return jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


class KeyedTable:
    """An upsert target keyed by ``keys``: new keys are inserted, all columns of existing ones
    replaced, nothing is deleted. Rows with a null key never match and are always inserted.

    A batch is appended as it is, in a folder ``_written=<version>-<streaming query>-<batch id>``;
    :meth:`read` keeps the latest row of each key. Of several rows in one batch it keeps the
    greatest by ``order_by``, then by the other columns. With ``newest_by_order`` the greatest by
    ``order_by`` wins whatever batch it came in, so late batches cannot bring back old rows.

    :meth:`merge` puts small folders together, beside the batches and never within one: ten
    folders become one, ten of these a larger one, so a row is copied once per level. Folders
    behind a merged one are no longer read. They are never removed here; :meth:`replaced` tells
    the table's owner which can go.
    """

    def __init__(self, path: str, keys: Sequence[str], order_by: Sequence[str] = (), newest_by_order: bool = False):
        self.path, self.keys, self.order_by, self.newest_by_order = path, list(keys), list(order_by), newest_by_order

    def _written(self, spark: SparkSession) -> list[tuple[int, str, int]]:
        """(version, writer, batch id) of every finished batch folder, oldest first."""
        fs, done = hadoop_fs(spark, path_join(self.path, "_written=*", "_SUCCESS"))
        names = [st.getPath().getParent().getName().split("=", 1)[1] for st in fs.globStatus(done) or []]
        parts = [(name.split("-", 1)[0], *name.split("-", 1)[1].rsplit("-", 1)) for name in names]
        return sorted((int(version), writer, int(batch_id)) for version, writer, batch_id in parts)

    def _merged(self, spark: SparkSession) -> dict[str, dict]:
        """Level and replaced folders of every finished merged folder by its name."""
        fs, done = hadoop_fs(spark, path_join(self.path, "_merged=*", "_replaces.json"))
        found = [st.getPath() for st in fs.globStatus(done) or []]
        return {p.getParent().getName(): json.loads(read_text(spark, p.toString())) for p in found}

    @staticmethod
    def _name(version: int, writer: str, batch_id: int) -> str:
        return f"_written={version}-{writer}-{batch_id}"

    def _rows(self, spark: SparkSession, names: Sequence[str]) -> DataFrame:
        """All rows of these folders with the version ``_v`` that they were written in."""
        parts = []
        for kind in ("_written", "_merged"):
            if paths := [path_join(self.path, n) for n in names if n.startswith(kind)]:
                rows = spark.read.option("basePath", self.path).parquet(*paths)
                if kind == "_written":
                    rows = rows.withColumn("_v", F.split_part("_written", F.lit("-"), F.lit(1)).cast("long"))
                parts.append(rows.drop(kind))
        return reduce(DataFrame.unionByName, parts)

    def _latest(self, rows: DataFrame) -> DataFrame:
        rest = [c for c in rows.columns if c not in (*self.keys, "_v")]
        has_key = reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in self.keys])
        order = [F.col(c).alias(f"_o_{c}") for c in self.order_by]
        order = [*order, F.col("_v")] if self.newest_by_order else [F.col("_v"), *order]
        latest = (rows.filter(has_key).groupBy(*self.keys).agg(F.max(F.struct(*order, *rest)).alias("_w"))
                  .select(*self.keys, *[F.col("_w")[c].alias(c) for c in (*rest, "_v")]))
        return latest.select(*rows.columns).unionByName(rows.filter(~has_key))

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame | None:
        """Current content, or the content before batch ``before`` of the running query."""
        folders, writer, merged = self._written(spark), current_writer(spark), self._merged(spark)
        if before is not None:
            later = [v for v, w, b in folders if w == writer and b >= before]
            folders = [f for f in folders if not later or f[0] < later[0]]
        gone = {name for m in merged.values() for name in m["replaces"]}
        names = [n for n in [*merged, *(self._name(*f) for f in folders)] if n not in gone]
        return self._latest(self._rows(spark, names)).drop("_v") if names else None

    def upsert(self, batch: DataFrame, batch_id: int) -> bool:
        """Apply one batch; returns False when the running query already wrote this batch id."""
        spark = batch.sparkSession
        folders, writer = self._written(spark), current_writer(spark)
        if any(w == writer and b >= batch_id for _, w, b in folders):
            return False
        version = folders[-1][0] + 1 if folders else 0
        batch.write.mode("overwrite").parquet(path_join(self.path, self._name(version, writer, batch_id)))
        return True

    def merge(self, spark: SparkSession, fan: int = 10) -> int:
        """Write ``fan`` or more folders of a level as one of the next; returns how many were made.

        The last folder of each streaming query stays, since its batch may be repeated.
        """
        folders, merged = self._written(spark), self._merged(spark)
        gone = {name for m in merged.values() for name in m["replaces"]}
        last = {writer: (version, writer, batch_id) for version, writer, batch_id in folders}
        levels = {0: [self._name(*f) for f in folders if f != last[f[1]] and self._name(*f) not in gone]}
        for name, m in merged.items():
            if name not in gone:
                levels.setdefault(m["level"], []).append(name)
        level = made = 0
        while level <= max(levels):
            names = levels.get(level, [])
            if len(names) >= fan:
                name = f"_merged={uuid.uuid4().hex}"
                self._latest(self._rows(spark, names)).write.parquet(path_join(self.path, name))
                write_text(spark, path_join(self.path, name, "_replaces.json"),
                           json.dumps({"level": level + 1, "replaces": names}))
                levels.setdefault(level + 1, []).append(name)
                made += 1
            level += 1
        return made

    def replaced(self, spark: SparkSession) -> list[str]:
        """Folders that merged ones stand for. Once no reader of older content is left, the owner
        can remove them."""
        there = [self._name(*f) for f in self._written(spark)]
        merged = self._merged(spark)
        gone = {name for m in merged.values() for name in m["replaces"]}
        return [path_join(self.path, name) for name in [*there, *merged] if name in gone]


def merge_while_running(table: KeyedTable, query: StreamingQuery, every: float = 600.0) -> threading.Thread:
    """Merge the table's folders ``every`` so many seconds until ``query``, which writes it, ends."""
    spark = SparkSession.getActiveSession() or SparkSession.builder.getOrCreate()

    def run() -> None:
        while not query.awaitTermination(every):
            table.merge(spark)

    thread = threading.Thread(target=run, name="merge-table", daemon=True)
    thread.start()
    return thread


def append_batch(batch: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch exactly once: it lands in a folder named for its streaming query
    and batch id. A replay leaves a finished folder as it is, so a stream that reads the table
    meets no new files with old rows, and writes an unfinished one again."""
    writer = current_writer(batch.sparkSession)
    folder = path_join(path, f"batch={writer or 'batch'}-{batch_id}")
    fs, finished = hadoop_fs(batch.sparkSession, path_join(folder, "_SUCCESS"))
    if not (writer and fs.exists(finished)):
        batch.write.mode("overwrite").parquet(folder)


def read_before(spark: SparkSession, path: str, batch_id: int, schema: T.StructType) -> DataFrame:
    """What :func:`append_batch` wrote at ``path`` before batch ``batch_id`` of the running query."""
    fs, folder = hadoop_fs(spark, path)
    if not fs.exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.schema(T.StructType([*schema, T.StructField("batch", T.StringType())])).parquet(path)
    own = F.startswith("batch", F.lit(f"{current_writer(spark)}-"))
    return rows.filter(~own | (F.split_part("batch", F.lit("-"), F.lit(-1)).cast("long") < batch_id)).drop("batch")
