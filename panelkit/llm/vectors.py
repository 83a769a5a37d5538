"""Near-duplicate vectors by a pivot-permutation index.

Every vector is described by its nearest reference points (pivots) in order of
closeness: similar vectors see the pivots in a similar order.  Each pivot has an
inverted list of the vectors that count it among their nearest.  Two vectors are
candidates if they share at least ``shared`` of these pivots, and candidates are
verified by their exact cosine.

The number of pivots grows with the square root of the number of vectors, so the lists
stay short.  A long list, as a large group of near copies makes, is cut into blocks and
every pair of blocks is a task of its own.  A task returns one row per vector, its
number of links and a tie to its component within the task, never the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import component_roots, ties
from panelkit.llm.storage import read_table, written

NEAREST = 16
BLOCK = 2000
MAX_PIVOTS = 16_384


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _unit(vectors: pd.Series | list) -> np.ndarray:
    rows = np.stack([np.asarray(v, np.float64) for v in vectors])
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # squares of very large or small numbers stay finite
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def choose_pivots(vectors: DataFrame, per_root: float = 4.0) -> np.ndarray:
    """Unit vectors chosen by hash: ``per_root`` times the root of the number of vectors.

    At most ``MAX_PIVOTS``, which bounds what is sent to every task.
    """
    n = vectors.count()
    wanted = min(MAX_PIVOTS, max(16, math.ceil(per_root * math.sqrt(n))))
    share = min(1.0, 1.5 * wanted / max(n, 1))
    order = F.xxhash64("node")
    drawn = vectors.filter(F.pmod(order, F.lit(1_000_000)) <= math.ceil(share * 1_000_000))
    rows = drawn.orderBy(order, "node").limit(wanted).select("vector").collect()
    return _unit([r["vector"] for r in rows]) if rows else np.empty((0, 0))


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of each vector's nearest pivots, closest first."""
    k = min(NEAREST, len(pivots))
    closeness = vectors @ pivots.T
    top = np.argpartition(-closeness, k - 1, axis=1)[:, :k]
    return np.take_along_axis(top, np.argsort(-np.take_along_axis(closeness, top, axis=1), axis=1, kind="stable"), axis=1)


def _shared(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per pair of rows: how many pivots they share, and the smallest of them."""
    same = (left[:, :, None] == right[:, None, :]).any(axis=2)
    return same.sum(axis=1), np.where(same, left, np.iinfo(np.int32).max).min(axis=1)


def _linked_in(block: pd.DataFrame, threshold: float, shared: int) -> pd.DataFrame:
    """Links between the two sides of one task, or within it if both are one block."""
    pivot = int(block["pivot"].iat[0])
    left = block[block["side"] == block["low"]]
    right = block[block["side"] == block["high"]]
    a, b = _unit(left["vector"]), _unit(right["vector"])
    i, j = np.nonzero(a @ b.T >= threshold)
    nodes_a, nodes_b = left["node"].to_numpy(), right["node"].to_numpy()
    if block["low"].iat[0] == block["high"].iat[0]:
        i, j = i[(once := nodes_a[i] < nodes_b[j])], j[once]
    orders_a, orders_b = np.stack(left["pivots"]), np.stack(right["pivots"])
    keep = np.zeros(len(i), bool)
    for at in range(0, len(i), 50_000):
        part = slice(at, at + 50_000)
        count, first = _shared(orders_a[i[part]], orders_b[j[part]])
        keep[part] = (count >= shared) & (first == pivot)  # a pair counts in one of its lists only
    ends = np.stack([nodes_a[i[keep]], nodes_b[j[keep]]])
    copies = np.stack([right["copies"].to_numpy()[j[keep]], left["copies"].to_numpy()[i[keep]]])
    nodes, roots = ties(ends)
    n_links = np.bincount(np.searchsorted(nodes, ends).ravel(), copies.ravel(), len(nodes)).astype(np.int64)
    return pd.DataFrame({"node": nodes, "n_links": n_links, "tie": roots})


def find_similar(vectors: DataFrame, threshold: float = 0.9, shared: int = 2) -> DataFrame:
    """``vec_id, n_links, component_id, kept`` for every row of ``vectors``.

    ``vectors`` holds ``vec_id`` and ``embedding``; other columns are ignored.  Vectors
    are linked if their cosine in double precision is at least ``threshold`` and they
    share ``shared`` of their nearest pivots.  Equal vectors are indexed once and count
    as linked.  A null or zero vector, or one with a null or non-finite component, links
    with nothing.  Vectors of different lengths are never compared.  Rows with one
    vec_id are one vector with several values; a null vec_id is never linked to.
    """
    keyed = vectors.select("vec_id", "embedding", F.when(_usable(F.col("embedding")), F.xxhash64("embedding")).alias("k1"))
    keyed = keyed.withColumn("k2", F.when(F.col("k1").isNotNull(), F.xxhash64(F.lit(1), "embedding")))
    distinct = written(
        keyed.filter(F.col("k1").isNotNull() & F.col("vec_id").isNotNull())
        .groupBy("k1", "k2")
        .agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"), F.first("embedding").alias("vector")),
        "distinct-vectors",
    )
    counts, tied = [], []
    for (length,) in distinct.select(F.size("vector")).distinct().collect():
        found = _links(distinct.filter(F.size("vector") == length), threshold, shared)
        counts.append(found.groupBy("node").agg(F.sum("n_links").alias("others")))
        tied.append(found.filter("node != tie").select(F.col("node").alias("a"), F.col("tie").alias("b")))
    groups = distinct.select("k1", "k2", "node", "copies")
    if not counts:
        placed = groups.select("k1", "k2", "node", "copies", F.lit(0).alias("others"), F.col("node").alias("root"))
    else:
        for k in range(1, len(counts)):
            counts[0], tied[0] = counts[0].union(counts[k]), tied[0].union(tied[k])
        placed = groups.join(counts[0].groupBy("node").agg(F.sum("others").alias("others")), "node", "left").join(component_roots(tied[0]), "node", "left")
    component = F.coalesce("root", "node", "vec_id")
    return keyed.select("vec_id", "k1", "k2").join(placed, ["k1", "k2"], "left").select(
        "vec_id",
        (F.coalesce("others", F.lit(0)) + F.coalesce(F.col("copies") - 1, F.lit(0))).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.col("vec_id").eqNullSafe(component).alias("kept"),
    )


def _links(vectors: DataFrame, threshold: float, shared: int) -> DataFrame:
    """``node, n_links, tie`` from every task of the index over vectors of one length."""
    pivots = choose_pivots(vectors)

    @F.pandas_udf("array<int>")
    def described(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            parts = [nearest_pivots(_unit(batch.iloc[k : k + 1000]), pivots) for k in range(0, len(batch), 1000)]
            yield pd.Series([row for part in parts for row in part.astype(np.int32)])

    indexed = written(vectors.select("node", "copies", "vector", described("vector").alias("pivots")), "pivot-orders")
    entries = indexed.select("*", F.explode("pivots").alias("pivot"))
    blocks = entries.groupBy("pivot").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("n_blocks"))
    side = F.pmod(F.xxhash64("node"), F.col("n_blocks").cast("long")).cast("int")
    entries = entries.join(F.broadcast(blocks), "pivot").withColumn("side", side)  # one row per pivot at most
    pairs = entries.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))).select(
        "pivot", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side", "node", "copies", "vector", "pivots"
    )
    return written(
        pairs.groupBy("pivot", "low", "high").applyInPandas(
            lambda block: _linked_in(block, threshold, shared), "node long, n_links long, tie long"
        ),
        "vector-links",
    )


def similar_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.9."""
    return find_similar(read_table(spark, base_dir, "embeddings"))
