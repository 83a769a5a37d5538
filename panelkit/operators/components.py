"""Connected components of a bipartite graph by contraction.

Nodes are items (e.g. parcels) linked through shared members (e.g. owners).  Rather
than emitting every pair of items that share a member - quadratic in a popular
member's size - each item is linked to the smallest item of each of its members.

Each round moves every node to the first of itself and its neighbours in an order that
is shuffled anew each time, and drops links whose ends have met.  On average that
takes away a fixed share of the nodes, whatever the graph's shape, so all rounds
together cost a small multiple of the first, also where long chains or one very large
component arise.  Where each node moved is kept, and followed at the end.  Each round
is written below the session's shared checkpoint folder and read back: that cuts the
lineage, and computes each round once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.groups import join_groups
from panelkit.session import written


def _place(node: str, turn: int) -> Column:
    """A node's place in the order of round ``turn``; equal hashes are ordered by node."""
    return F.struct(F.xxhash64(node, F.lit(turn)).alias("hash"), F.col(node).alias("node"))


def _roots(links: DataFrame) -> DataFrame | None:
    """``a, root`` for every node of ``links`` (``a, b``): one node per component."""
    moves = []
    while not links.isEmpty():
        turn = len(moves)
        both = links.union(links.select("b", "a"))
        nearest = both.groupBy("a").agg(F.min(_place("b", turn)).alias("_near"))
        move = written(nearest.select("a", F.least("_near", _place("a", turn))["node"].alias("root")), "components", "moves")
        moves.append(move)
        ends = links.join(move, "a").select("b", F.col("root").alias("_a"))
        ends = ends.join(move.withColumnRenamed("a", "b"), "b").filter(F.col("_a") != F.col("root"))
        met = ends.select(F.greatest("_a", "root").alias("a"), F.least("_a", "root").alias("b"))
        links = written(met.distinct(), "components", "links")
    roots = None
    for move in reversed(moves):
        if roots is not None:
            later = roots.select(F.col("a").alias("root"), F.col("root").alias("_later"))
            move = move.join(later, "root", "left").select("a", F.coalesce("_later", "root").alias("root"))
        roots = move
    return roots


def connected_components(memberships: DataFrame, item: str, member: str) -> DataFrame:
    """``(item, component, component_size)`` where ``component`` is the smallest item
    of the component.

    ``memberships`` holds ``(item, member)`` rows; every non-null item is a node, and
    a null member just declares an item without links, which forms its own component.
    """
    pairs = written(
        memberships.filter(F.col(item).isNotNull()).select(item, member).distinct(), "components", "memberships"
    )
    shared = (
        pairs.filter(F.col(member).isNotNull())
        .groupBy(member)
        .agg(F.min(item).alias("b"), F.count(F.lit(1)).alias("_items"))
        .filter("_items > 1")
    )
    links = pairs.join(shared, member).filter(F.col(item) != F.col("b")).select(F.col(item).alias("a"), "b")
    roots = _roots(written(links.distinct(), "components", "links"))
    nodes = pairs.select(item).distinct()
    if roots is None:
        return nodes.select(item, F.col(item).alias("component"), F.lit(1).cast("bigint").alias("component_size"))
    roots = written(roots, "components", "roots")
    sizes = roots.groupBy("root").agg(F.min("a").alias("_smallest"), F.count(F.lit(1)).alias("_size"))
    linked = join_groups(roots, written(sizes, "components", "sizes"), "root", "_size")
    return nodes.join(linked.withColumnRenamed("a", item), item, "left").select(
        item,
        F.coalesce("_smallest", item).alias("component"),
        F.coalesce("_size", F.lit(1)).alias("component_size"),
    )
