"""Hard negatives: rows of other labels that score nearly as high as an anchor's positives.

Both the positives and the negatives of an anchor are the best rows of a window of scores:
any score for the positives, a band below the positive's own score for its negatives.  A
threshold join finds them (after L2AP).  The threshold starts near the top of each window
and is lowered, round by round, for the windows that haven't filled.

A block of rows is indexed by dimension, heaviest first.  Once the norm of what is left of
a row can't reach the lowest threshold any more, its remaining dimensions stay out of the
index.  Scores are added up over the index; a pair whose sum and remaining norms stay below
the threshold is dropped, and only the others are finished with the rest of their vectors.
Each block meets each block of windows in a task of its own and returns the best rows of
every window, never all pairs.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import written

BLOCK = 16_384
WINDOWS_AT_ONCE = 256
PAIRS_AT_ONCE = 100_000
SLAB = 8  # dimensions that are indexed together
#: How far down its window the threshold lies in each round; the last covers all of it.
STEPS = (0.25, 0.5, 1.0)
EXACT = 2.0**52
BEST = "anchor_id long, window long, vec_id long, score long"


def _matrix(vectors: pd.Series, width: int, scale: int) -> np.ndarray:
    """Components times ``scale``, rounded down; shorter vectors are filled up with zeros."""
    rows = np.zeros((len(vectors), width))
    for at, vector in enumerate(vectors):
        rows[at, : len(vector)] = vector
    return np.floor(rows * scale)


def _norms_left(rows: np.ndarray) -> np.ndarray:
    """Norm of each row's components from every dimension on, with room for rounding."""
    squares = np.cumsum(rows[:, ::-1] ** 2, axis=1)[:, ::-1]
    return np.sqrt(np.pad(squares, ((0, 0), (0, 1)))) * (1 + 1e-9)


class BlockIndex:
    """Inverted lists of a block of rows, by slabs of dimensions, for scores from ``lowest`` on."""

    def __init__(self, rows: np.ndarray, windows: np.ndarray, lowest: float) -> None:
        order = np.argsort(-(rows**2).sum(axis=0) * (windows**2).sum(axis=0), kind="stable")
        self.rows, self.windows = rows[:, order], windows[:, order]
        self.rows_left, self.windows_left = _norms_left(self.rows), _norms_left(self.windows)
        within = self.rows_left * self.windows_left.max(axis=0, initial=0) >= lowest
        # Dimensions before the first one from which the rest can't reach the lowest threshold.
        needed = np.where(within.all(axis=1), rows.shape[1], within.argmin(axis=1))
        self.indexed = np.minimum(-(-needed // SLAB) * SLAB, rows.shape[1])
        self.exact = self.rows_left[:, 0].max(initial=0) * self.windows_left[:, 0].max(initial=0) < EXACT
        if not self.exact:  # whole numbers too large for doubles
            self.rows, self.windows = self.rows.astype(np.int64), self.windows.astype(np.int64)

    def pairs(self, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Windows, rows and exact scores of all pairs that reach the windows' thresholds."""
        windows = self.windows
        scores = np.zeros((len(windows), len(self.rows)), self.rows.dtype)
        for start in range(0, self.rows.shape[1], SLAB):
            listed = np.flatnonzero(self.indexed > start)
            if not len(listed):
                break
            dims = slice(start, start + SLAB)
            scores[:, listed] += windows[:, dims] @ self.rows[listed, dims].T
        bound = self.windows_left[:, self.indexed] * self.rows_left[np.arange(len(self.rows)), self.indexed]
        at, row = np.nonzero((self.indexed > 0) & (scores + bound + 1e-6 >= thresholds[:, None]))
        found = scores[at, row]
        for start in range(0, len(at), PAIRS_AT_ONCE):
            some = slice(start, start + PAIRS_AT_ONCE)
            rest = np.arange(self.rows.shape[1]) >= self.indexed[row[some], None]
            if rest.any():
                found[some] += (windows[at[some]] * self.rows[row[some]] * rest).sum(axis=1)
        reached = found >= thresholds[at]
        return at[reached], row[reached], found[reached].astype(np.int64)


def _best(rows: pd.DataFrame, windows: pd.DataFrame, k: int, scale: int) -> pd.DataFrame:
    """The ``k`` best rows of this block in each window, from the window's threshold on."""
    found = []
    if len(rows) and len(windows):
        rows, windows = rows.sort_values("vec_id"), windows.sort_values("threshold", ascending=False)
        width = max(rows["vector"].map(len).max(), windows["vector"].map(len).max())
        vectors, anchors = _matrix(rows["vector"], width, scale), _matrix(windows["vector"], width, scale)
        ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
        for start in range(0, len(windows), WINDOWS_AT_ONCE):
            some = windows.iloc[start : start + WINDOWS_AT_ONCE]
            thresholds = some["threshold"].to_numpy()
            index = BlockIndex(vectors, anchors[start : start + WINDOWS_AT_ONCE], thresholds.min())
            at, row, scores = index.pairs(thresholds)
            same = some["label"].to_numpy()[at] == labels[row]
            fits = (same == some["same_label"].to_numpy()[at]) & (scores <= some["high"].to_numpy()[at]) & (ids[row] != some["anchor_id"].to_numpy()[at])
            at, row, scores = at[fits], row[fits], scores[fits]
            order = np.lexsort((row, -scores, at))
            at, row, scores = at[order], row[order], scores[order]
            first = np.arange(len(at)) - np.searchsorted(at, at) < k
            at, row, scores = at[first], row[first], scores[first]
            found.append(pd.DataFrame({"anchor_id": some["anchor_id"].to_numpy()[at], "window": some["window"].to_numpy()[at], "vec_id": ids[row], "score": scores}))
    return pd.concat(found) if found else pd.DataFrame({"anchor_id": [], "window": [], "vec_id": [], "score": []}, dtype="int64")


def best_in_windows(rows: DataFrame, windows: DataFrame, k: int, scale: int) -> DataFrame:
    """``anchor_id, window, vec_id, score, rank``: the ``k`` best ``rows`` of each window.

    ``rows`` holds ``vec_id, label, vector``.  ``windows`` holds ``anchor_id, window``, the
    anchor's ``label`` and ``vector``, whether rows have the ``same_label``, the lowest and
    highest score allowed (``low, high``) and the score from which to search down (``start``).
    """
    n_blocks = max(1, math.ceil(rows.count() / BLOCK))
    blocked = rows.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)))
    found = None
    for step in STEPS:
        windows = written(windows, "windows")
        n_windows = windows.count()
        if found is not None and not n_windows:
            break
        n_parts = max(1, math.ceil(n_windows / BLOCK))
        threshold = F.expr(f"cast(start as double) - {step} * least(cast(start as double) - low, 2D * start)") if step < 1 else F.col("low").cast("double")
        parts = windows.withColumns({"threshold": threshold, "part": F.pmod(F.xxhash64("anchor_id", "window"), F.lit(n_parts))})
        parts = parts.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))))
        spread = blocked.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_parts - 1).cast("long"))))
        best = spread.groupBy("block", "part").cogroup(parts.groupBy("block", "part")).applyInPandas(lambda a, b: _best(a, b, k, scale), BEST)
        best = best.withColumn("rank", F.expr("row_number() over (partition by anchor_id, window order by score desc, vec_id)"))
        best = written(best.filter(F.col("rank") <= k), "best-in-windows")
        if step < 1:
            full = best.filter(F.col("rank") == k).select("anchor_id", "window")
            windows = windows.join(full, ["anchor_id", "window"], "left_anti")
            best = best.join(full, ["anchor_id", "window"], "left_semi")
        found = best if found is None else found.unionByName(best)
    return found


def mine_hard_negatives(
    vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256
) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` holds ``vec_id``, ``label`` and ``embedding``; rows for which ``anchors``
    holds are searched for.  Components are multiplied by ``scale`` and rounded down, so
    scores (inner products) are whole numbers.  An anchor's positives are the best other
    rows of its label; the negatives of each are the best rows of other labels that score at
    least ``percent`` % of what the positive does, and no more than it.  Ties go to the
    smaller vec_id.

    Rows take no part if the id, the label, the vector or one of its components is null, or
    a component isn't finite, or the vector is longer than ``2**31 / scale``, whose scores may
    not fit in 64 bits.  A shorter vector counts as filled up with zeros.  Of several rows
    with one vec_id the first in order of label and vector counts.  Anchors without positives
    or positives without negatives have no rows in the result.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x))
    length = F.aggregate("embedding", F.lit(0.0), lambda total, x: total + x.cast("double") * x.cast("double"))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (length < (2.0**31 / scale) ** 2)
    first = F.min(F.struct("label", F.col("embedding").alias("vector"), F.coalesce(anchors, F.lit(False)).alias("is_anchor"))).alias("first")
    rows = written(vectors.filter(usable).groupBy("vec_id").agg(first).select("vec_id", "first.*"), "labelled-vectors")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, x: total + F.pow(F.floor(x.cast("double") * scale), F.lit(2.0)))
    anchor = rows.filter("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", squares.cast("long").alias("start"))
    rows = rows.drop("is_anchor")
    anywhere = {"window": F.col("anchor_id"), "same_label": F.lit(True), "low": F.lit(-(2**62)), "high": F.lit(2**62)}
    found = best_in_windows(rows, anchor.withColumns(anywhere), positives, scale)
    positive = found.select("anchor_id", F.col("vec_id").alias("window"), F.col("score").alias("high"))
    low = F.expr(f"cast((cast(high as decimal(20)) * {percent} + 99) div 100 as long)")
    band = positive.filter("high >= 0").withColumns({"same_label": F.lit(False), "low": low, "start": F.col("high")})
    found = best_in_windows(rows, anchor.drop("start").join(band, "anchor_id"), negatives, scale)
    scores = positive.select("anchor_id", "window", F.col("high").alias("positive_score"))
    return found.join(scores, ["anchor_id", "window"]).select(
        "anchor_id", F.col("window").alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
