"""Hard negatives against a comparison of every pair."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int"


def every_pair(rows, is_anchor, n_positives=5, n_negatives=3):
    """Mined rows by comparing each anchor with all rows."""
    whole = {}
    for key, vector, label in rows:
        if label is not None and vector is not None and all(x is not None and math.isfinite(x) for x in vector):
            whole[key] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    out = set()
    for anchor, (label, v) in whole.items():
        if not is_anchor(anchor):
            continue
        scored = sorted((-sum(a * b for a, b in zip(v, w)), k, other) for k, (other, w) in whole.items() if k != anchor)
        for p, positive, _ in [s for s in scored if s[2] == label][:n_positives]:
            fits = [s for s in scored if s[2] != label and 50 * -p <= 100 * -s[0] <= 95 * -p]
            out |= {(anchor, positive, i + 1, k, -p, -s) for i, (s, k, _) in enumerate(fits[:n_negatives])}
    return out


def mined(spark, rows, **kwargs):
    df = spark.createDataFrame(rows, SCHEMA).withColumn("key", F.lit("x")).withColumn("angles", F.lit(0))
    return [tuple(r) for r in negatives.mine_hard_negatives(df.repartition(3), F.col("vec_id") % 5 == 0, **kwargs).collect()]


def clustered(rng, n, width=8):
    centres = rng.normal(size=(6, width))
    return [(i, (centres[rng.integers(6)] + rng.normal(size=width) * 0.2).tolist(), int(rng.integers(4))) for i in range(n)]


def test_same_rows_as_comparing_every_pair(spark):
    rng = np.random.default_rng(3)
    rows = clustered(rng, 300)
    rows += [(1000 + i, rows[5][1], i % 3) for i in range(60)]  # one vector many times
    rows += [(2000, None, 1), (2005, [1.0, None], 1), (2010, [float("nan")] * 8, 2), (2015, [float("inf")] * 8, 2),
             (2020, [1.0] * 8, None), (2025, [0.0] * 8, 1), (2030, [], 2), (2035, [0.5, 0.5], 3), (2040, [90000.0] * 8, 9)]
    found = mined(spark, rows)
    assert len(found) == len(set(found))
    assert set(found) == every_pair(rows, lambda k: k % 5 == 0)


def test_parts_and_blocks_do_not_change_the_result(spark, monkeypatch):
    rows = clustered(np.random.default_rng(5), 120)
    monkeypatch.setattr(negatives, "PART_BYTES", 400)
    assert set(mined(spark, rows)) == every_pair(rows, lambda k: k % 5 == 0)


@pytest.mark.parametrize("rows", [[], [(1, [1.0], 1)], [(0, [1.0], 1), (2, [2.0], 2)]])
def test_nothing_to_mine(spark, rows):
    assert mined(spark, rows) == []


def test_bounds_hold_every_score_and_spare_far_blocks():
    rng = np.random.default_rng(1)
    references = rng.integers(-99, 99, (4, 6))
    block = rng.integers(-9, 9, (50, 6)) + np.array([200, 0, 0, 0, 0, 0])
    anchors = rng.integers(-300, 300, (80, 6))
    least, most = negatives.score_bounds(
        negatives.angles_to(anchors, references), negatives.lengths_of(anchors),
        negatives.angles_to(block, references), negatives.lengths_of(block))
    scores = anchors @ block.T
    assert (least <= scores.min(1)).all() and (scores.max(1) <= most).all()
    assert np.median((most - least) / (2 * negatives.lengths_of(anchors) * 200)) < 0.9
