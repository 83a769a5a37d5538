"""Hard negatives against brute force over all pairs."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelkit.llm import negatives

SCHEMA = "vec_id long, label int, embedding array<double>, score string, window int"  # two names that the operator uses inside


def frame(spark, rows):
    return spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)


def brute_force(rows, percent=80):
    """Expected rows, with every score computed by itself; anchors have even ids."""
    vectors = {i: (label, np.floor(np.array(v) * 256).astype(int)) for i, label, v in rows}
    found = []
    for anchor, (label, vector) in vectors.items():
        if anchor % 2:
            continue
        scores = {i: int((v * vector).sum()) for i, (_, v) in vectors.items() if i != anchor}
        order = sorted(scores, key=lambda i: (-scores[i], i))
        for positive in [i for i in order if vectors[i][0] == label][:5]:
            top = scores[positive]
            band = [i for i in order if vectors[i][0] != label and percent * top <= 100 * scores[i] <= 100 * top]
            found += [(anchor, positive, k, i, top, scores[i]) for k, i in enumerate(band[:5], 1)]
    return sorted(found)


@pytest.mark.parametrize("block", [16_384, 16])
def test_negatives_match_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK", block)  # 16: rows and windows meet in many tasks
    rng = np.random.default_rng(21)
    centres = rng.normal(size=(3, 20))
    rows = [(i, int(i % 3), (centres[i % 3] * 0.4 + rng.normal(size=20)).tolist()) for i in range(60)]
    rows += [(60, 1, rows[4][2]), (61, 2, rows[4][2]), (62, 0, [0.0] * 20), (63, 7, rows[8][2]), (64, 8, rows[8][2])]  # ties, a zero vector, labels of one row
    odd = [(None, 1, rows[0][2]), (70, None, rows[0][2]), (72, 1, None), (74, 1, [1.0, None]), (76, 1, [float("nan")] * 20), (78, 1, [float("inf")]), (80, 1, [1e30])]
    found = negatives.mine_hard_negatives(frame(spark, rows + odd + rows[:3]), F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_large_scores_stay_exact(spark):
    rng = np.random.default_rng(22)
    rows = [(i, i % 2, [float(x) for x in rng.integers(1, 2**20, 6)]) for i in range(40)]
    found = negatives.mine_hard_negatives(frame(spark, rows), F.col("vec_id") % 2 == 0)
    assert sorted(map(tuple, found.collect())) == brute_force(rows)


def test_index_leaves_out_what_cannot_matter():
    rng = np.random.default_rng(23)
    rows, windows = rng.integers(-99, 99, (300, 64)).astype(float), rng.integers(-99, 99, (5, 64)).astype(float)
    scores = windows @ rows.T
    for share in (0.999, 0.9, 0.5):
        thresholds = np.quantile(scores, share, axis=1)
        index = negatives.BlockIndex(rows, windows, thresholds.min())
        at, row, found = index.pairs(thresholds)
        assert set(zip(at, row)) == set(zip(*np.nonzero(scores >= thresholds[:, None]))) and (found == scores[at, row]).all()
    high = negatives.BlockIndex(rows, windows, scores.max())
    assert high.indexed.max() < 64


def test_nothing_to_search(spark):
    rows = frame(spark, [(1, 1, [1.0]), (2, 2, [1.0])])
    assert negatives.mine_hard_negatives(rows.limit(0), F.col("vec_id") > 0).count() == 0
    assert negatives.mine_hard_negatives(rows, F.lit(None).cast("boolean")).count() == 0
    assert negatives.mine_hard_negatives(rows, F.lit(True)).count() == 0
