"""Connected components of a large graph given by its links.

Alternates two star steps: every node's larger neighbours, then its smaller ones, are
tied to the smallest node it knows, until each node is tied to its component's smallest
node alone.  Both steps are grouped minimums and plain joins, so a node with very many
links is combined before the shuffle or split by adaptive execution, and links never
leave the cluster.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import written


def component_roots(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (``a, b``, longs) but the roots themselves.

    ``root`` is the smallest node of the component.  Loops and repeated links are
    harmless; links with a null end are ignored.
    """
    edges = links.filter(F.col("a") != F.col("b")).select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    edges = written(edges.distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(lowest, "u").filter(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        tied = large.join(lowest, "u").select(F.explode(F.array(F.struct("u", "m"), F.struct(F.col("v").alias("u"), "m"))).alias("e"))
        edges = written(tied.select("e.u", F.col("e.m").alias("v")).filter(F.col("u") != F.col("v")).distinct(), "links")
        before, state = state, edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))


def ties(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and the smallest node that each reaches, from links ``ends`` (two rows).

    One task's many links become one tie per node, which joins the same nodes.
    """
    nodes, at = np.unique(ends, return_inverse=True)
    at = at.reshape(ends.shape)
    root = np.arange(len(nodes))
    while len(nodes):
        lowest = root.copy()
        np.minimum.at(lowest, at[0], root[at[1]])
        np.minimum.at(lowest, at[1], root[at[0]])
        lowest = lowest[lowest]
        if (lowest == root).all():
            break
        root = lowest
    return nodes, nodes[root]
