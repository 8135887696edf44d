"""Hard negatives for training embeddings: rows of another label that score nearly as high as
an anchor's best rows of its own label.

Components are multiplied by ``scale`` and rounded down, so scores are whole inner products and
ties are real. Every row keeps its angles to a few reference directions. The angle between two rows
lies between the difference and the sum of their angles to any one direction; over a block of
similar rows this gives an interval for the cosine and, multiplied by the lengths, for the score,
with a margin above the rounding error. Only blocks whose interval meets what an anchor still needs are scored.
The interval never excludes a row that counts, so results are exact for any references; rows
without clusters merely get scored more often.

Anchors are taken in parts of bounded size. Each part is sent to all tasks and meets all rows in
blocks, first for its positives, then for its negatives; a task passes on a few rows per anchor.

Rows with a null label, a null vector, or a null or non-finite component take no part. Shorter
vectors count as filled up with zeros. Equal scores go by smaller key; rows that repeat a key
are never their own positives, and an anchor that repeats is mined once. Without rows or anchors the result is empty. Scores must fit in 63 bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.llm.names import written

N_REFERENCES = 16
BLOCK_ROWS = 1024
ANCHOR_ROWS = 512
# Vectors of anchors sent to the tasks at once.
PART_BYTES = 16 << 20
# Angles are trusted up to this many radians.
MARGIN = 1e-5
NONE = np.iinfo(np.int64).min + 1
NO_KEY = np.iinfo(np.int64).max


def whole_vectors(df: DataFrame, anchors: Column, key: str, vector: str, label: str, scale: int) -> DataFrame:
    """(key, label, v, is_anchor) of the rows that take part; ``v`` holds whole numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return df.where(F.col(label).isNotNull() & F.col(vector).isNotNull() & finite).select(
        F.col(key).cast("long").alias("key"), F.col(label).cast("long").alias("label"),
        F.transform(vector, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("v"),
        F.coalesce(anchors, F.lit(False)).alias("is_anchor"))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Lists as rows of equal width, filled up with zeros."""
    lengths = np.asarray(pa.compute.list_value_length(column), np.int64)
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < lengths[:, None]] = np.asarray(column.flatten(), np.int64)
    return out


def lengths_of(v: np.ndarray) -> np.ndarray:
    return np.sqrt((v.astype(np.float64) ** 2).sum(1))


def angles_to(v: np.ndarray, references: np.ndarray) -> np.ndarray:
    """Angle of each row to each reference direction; a zero vector gets a right angle."""
    v = v.astype(np.float64)
    size = lengths_of(v)[:, None] * lengths_of(references)
    return np.arccos(np.clip(np.divide(v @ references.T, size, out=np.zeros_like(size), where=size > 0), -1, 1))


def with_angles(rows: DataFrame, references: np.ndarray) -> DataFrame:
    """Rows with their ``angles`` and the nearest reference (``cell``), similar rows side by side."""
    width = references.shape[1]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            angles = angles_to(matrix(batch.column("v"), width), references)
            nearest = angles.argmin(1)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(nearest, pa.int32()), pa.array(angles.min(1)),
                 pa.FixedSizeListArray.from_arrays(pa.array(angles.ravel()), len(references)).cast(pa.list_(pa.float64()))],
                [*batch.schema.names, "cell", "angle", "angles"])

    found = rows.mapInArrow(run, "key long, label long, v array<long>, is_anchor boolean, "
                                 "cell int, angle double, angles array<double>")
    order = ["label", "cell", "angle", "key"]
    return found.repartitionByRange(*order).sortWithinPartitions(*order)


class Best:
    """The ``k`` best rows of every anchor in each of its score windows (ends included)."""

    def __init__(self, lows: np.ndarray, highs: np.ndarray, k: int):
        self.lows, self.highs, self.k = lows, highs, k
        self.scores = np.full((*lows.shape, k), NONE)
        self.keys = np.full((*lows.shape, k), NO_KEY)

    def wanted(self, least: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Anchors that a block with scores between ``least`` and ``most`` can still serve."""
        floor = np.maximum(self.lows, self.scores[:, :, -1])
        return ((most[:, None] >= floor) & (least[:, None] <= self.highs)).any(1)

    def add(self, at: np.ndarray, scores: np.ndarray, keys: np.ndarray, allowed: np.ndarray) -> None:
        """Offer a block's rows to the anchors ``at``; ``allowed`` tells which may count."""
        n, k = len(at), min(self.k, len(keys))
        for w in range(self.lows.shape[1]):
            inside = allowed & (scores >= np.maximum(self.lows[at, w], self.scores[at, w, -1])[:, None]) \
                & (scores <= self.highs[at, w][:, None])
            if not inside.any():
                continue
            offered = np.where(inside, scores, NONE)
            row, column = np.nonzero(inside & (offered >= np.partition(offered, -k, axis=1)[:, -k][:, None]))
            rows = np.concatenate([row, np.repeat(np.arange(n), self.k)])
            found = np.concatenate([scores[row, column], self.scores[at, w].ravel()])
            names = np.concatenate([keys[column], self.keys[at, w].ravel()])
            order = np.lexsort((names, -found, rows))
            first = np.searchsorted(rows[order], np.arange(n))
            take = order[first[:, None] + np.arange(self.k)]
            self.scores[at, w], self.keys[at, w] = found[take], names[take]


def score_bounds(angles: np.ndarray, lengths: np.ndarray, block_angles: np.ndarray, block_lengths: np.ndarray
                 ) -> tuple[np.ndarray, np.ndarray]:
    """Least and greatest score that each anchor can have with any row of a block."""
    low, high = block_angles.min(0), block_angles.max(0)
    nearest = np.maximum(np.maximum(low - angles, angles - high), 0).max(1) - MARGIN
    farthest = np.minimum(angles + high, 2 * np.pi - angles - low).min(1) + MARGIN
    short, long = block_lengths.min(), block_lengths.max()
    top, bottom = np.cos(np.maximum(nearest, 0)), np.cos(np.minimum(farthest, np.pi))
    slack = 1 + 1e-9 * lengths * long
    return (lengths * np.minimum(bottom * short, bottom * long) - slack,
            lengths * np.maximum(top * short, top * long) + slack)


def products(left: np.ndarray, right: np.ndarray, largest: float) -> np.ndarray:
    """Whole inner products, by the fastest number type that holds scores up to ``largest`` exactly."""
    kind = np.float32 if largest < 2**24 else np.float64 if largest < 2**53 else np.int64
    return (left.astype(kind) @ right.astype(kind).T).astype(np.int64)


def search(rows: DataFrame, part: dict[str, np.ndarray], same_label: bool, k: int) -> DataFrame:
    """(anchor, window, key, score) of the best ``k`` rows in each window, found task by task.

    ``part`` holds the anchors: key, label, v, angles, and the windows' lows and highs.
    """
    sent = rows.sparkSession.sparkContext.broadcast(part)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        a = sent.value
        sizes, best = lengths_of(a["v"]), Best(a["lows"], a["highs"], k)
        for batch in batches:
            for start in range(0, batch.num_rows, BLOCK_ROWS):
                block = batch.slice(start, BLOCK_ROWS)
                keys, labels = (np.asarray(block.column(c)) for c in ("key", "label"))
                v = matrix(block.column("v"), a["v"].shape[1])
                lengths = lengths_of(v)
                angles = np.asarray(block.column("angles").flatten()).reshape(len(keys), -1)
                wanted = best.wanted(*score_bounds(a["angles"], sizes, angles, lengths))
                if labels.min() == labels.max():
                    wanted &= (a["label"] == labels[0]) == same_label
                anchors = np.flatnonzero(wanted)
                for at in (anchors[i:i + ANCHOR_ROWS] for i in range(0, len(anchors), ANCHOR_ROWS)):
                    allowed = ((a["label"][at][:, None] == labels) == same_label) & (a["key"][at][:, None] != keys)
                    best.add(at, products(a["v"][at], v, sizes[at].max() * lengths.max() * (1 + 1e-9)), keys, allowed)
        anchor, window, place = np.nonzero(best.scores != NONE)
        yield pa.RecordBatch.from_arrays(
            [pa.array(a["key"][anchor]), pa.array(window.astype(np.int32)), pa.array(best.keys[anchor, window, place]),
             pa.array(best.scores[anchor, window, place])], ["anchor", "window", "key", "score"])

    found = rows.mapInArrow(run, "anchor long, window int, key long, score long")
    first = Window.partitionBy("anchor", "window").orderBy(F.desc("score"), "key")
    best = written(found.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= k), "negatives")
    sent.destroy()
    return best


def mine_hard_negatives(df: DataFrame, anchors: Column, key: str = "vec_id", vector: str = "embedding",
                        label: str = "label", scale: int = 256, n_positives: int = 5, n_negatives: int = 3,
                        low_percent: int = 50, high_percent: int = 95) -> DataFrame:
    """For each anchor and each of its best rows of the same label (positives), the best rows of
    other labels that score ``low_percent`` to ``high_percent`` of what the positive does.

    ``anchors`` says which rows are anchors. Output: anchor_id, positive_id, rank, negative_id,
    positive_score, negative_score.
    """
    whole = whole_vectors(df, anchors, key, vector, label, scale)
    shape = whole.agg(F.max(F.size("v")).alias("width"), F.count_if("is_anchor").alias("n")).first()
    width = max(shape["width"] or 0, 1)
    some = whole.select("key", "v").orderBy(F.xxhash64("key"), "key").limit(N_REFERENCES).toArrow()
    references = matrix(some.column("v").combine_chunks(), width) if some.num_rows else np.ones((1, width), np.int64)
    rows = written(with_angles(whole, references), "vectors")
    n_parts = max(1, -(-shape["n"] * width * 8 // PART_BYTES))
    results = []
    for part in range(n_parts):
        own = rows.where(F.col("is_anchor") & (F.pmod(F.xxhash64("key"), F.lit(n_parts)) == part)) \
            .select("key", "label", "v", "angles").dropDuplicates(["key"]).toArrow()
        count = own.num_rows
        column = {name: own.column(name).combine_chunks() for name in own.column_names}
        sent = {"key": np.asarray(column["key"], np.int64), "label": np.asarray(column["label"], np.int64),
                "v": matrix(column["v"], width), "angles": np.asarray(column["angles"].flatten()).reshape(count, len(references))}
        everything = {"lows": np.full((count, 1), NONE), "highs": np.full((count, 1), NO_KEY)}
        positives = search(rows, sent | everything, True, n_positives)
        # At most n_positives rows for each anchor of the part.
        known = positives.select("anchor", "rank", "score").toPandas()
        lows, highs = np.full((count, n_positives), NO_KEY), np.full((count, n_positives), NONE)
        order = np.argsort(sent["key"], kind="stable")
        at = order[np.searchsorted(sent["key"][order], known["anchor"].to_numpy(np.int64))] if count else []
        rank, score = known["rank"].to_numpy(np.int64) - 1, known["score"].to_numpy(np.int64)
        lows[at, rank], highs[at, rank] = -(-score * low_percent // 100), score * high_percent // 100
        negatives = search(rows, sent | {"lows": lows, "highs": highs}, False, n_negatives)
        results.append(negatives.select("anchor", (F.col("window") + 1).alias("place"), "rank", "key", "score").join(
            positives.select("anchor", F.col("rank").alias("place"), F.col("key").alias("positive"),
                             F.col("score").alias("positive_score")), ["anchor", "place"]))
    return reduce(DataFrame.unionByName, results).select(
        F.col("anchor").alias("anchor_id"), F.col("positive").alias("positive_id"), "rank",
        F.col("key").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
