"""Finding and removing repeated records deterministically.

Within a group of rows equal on the key columns, rows are numbered 1, 2, ... by an
ordering column; exact copies (equal in every column) take consecutive numbers.

Numbering repeats first leaves out groups that have none, so whole records are shuffled
once and only those of repeated groups again.  It then collapses exact copies with a
group-by on every column and splits a large group into blocks of the ordering column, so
no window partition holds a whole hot group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def keep_first(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """One row per group of equal ``keys`` (nulls equal): the row with the lowest
    ``order``.  Each task keeps one row per key before the shuffle, and columns that the
    caller doesn't use are not read."""
    first = Window.partitionBy(*keys).orderBy(order)
    return df.withColumn("_place", F.row_number().over(first)).filter("_place = 1").drop("_place")


def in_groups_of(df: DataFrame, keys: Sequence[str], rows: int) -> DataFrame:
    """The rows whose group of equal ``keys`` (nulls equal) has ``rows`` rows or more.

    Groups are counted by a hash of their keys, so only hashes and counts move before the
    join.  A smaller group that shares its hash with another may stay.  The join looks
    rows up among the hashes of its partition, one per large group, instead of sorting
    the rows, and the rebalance deals a group with very many rows out to many tasks.
    """
    hashed = df.withColumn("_group", F.xxhash64(*keys))
    large = hashed.groupBy("_group").count().filter(F.col("count") >= rows).hint("shuffle_hash")
    return hashed.join(large, "_group", "left_semi").drop("_group").hint("rebalance")


def number_repeats(
    df: DataFrame,
    keys: Sequence[str],
    order: str,
    out: str = "row_num",
    block_bits: int = 20,
    first: int = 2,
) -> DataFrame:
    """All rows numbered ``first`` or above within their group, with the number in
    ``out`` (by default the repeats: every row but a group's first).

    Groups too small to have such a row are left out before anything else, as most
    records have no repeat.  Exact copies are counted next, so numbering runs over one row
    per distinct record.  When ``order`` is an integer column, each group is cut into blocks of
    ``2 ** block_bits`` consecutive order values: records are numbered within their
    block, and a block's offset is the number of rows of the group in earlier blocks,
    taken from per-block counts.  A group holding a large share of the table is thus
    numbered by many tasks, none holding more than one block.  Copies are re-expanded
    with their numbers.
    """
    cols = df.columns
    if first > 1:
        df = in_groups_of(df, keys, first)
    distinct = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    if isinstance(df.schema[order].dataType, T.IntegralType):
        # Null order values sort first, so they take a block below every other.
        block = F.coalesce(F.shiftright(F.col(order).cast("bigint"), block_bits), F.lit(-(2**63)))
    else:
        block = F.lit(0).cast("bigint")
    part = [*keys, "_block"]
    blocked = distinct.withColumn("_block", block)
    within = Window.partitionBy(*part).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = blocked.withColumn("_local", F.coalesce(F.sum("_copies").over(within), F.lit(0)))
    earlier = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        local.groupBy(*part)
        .agg(F.sum("_copies").alias("_in_block"))
        .select(
            *[F.col(k).alias(f"_o{n}") for n, k in enumerate(part)],
            F.coalesce(F.sum("_in_block").over(earlier), F.lit(0)).alias("_offset"),
        )
    )
    # Null keys group together, so the offsets are matched null-safely.
    same = [local[k].eqNullSafe(offsets[f"_o{n}"]) for n, k in enumerate(part)]
    numbered = local.join(offsets, same).withColumn("_before", F.col("_offset") + F.col("_local"))
    first_num = F.greatest(F.col("_before") + 1, F.lit(first))
    last_num = F.col("_before") + F.col("_copies")
    expanded = numbered.filter(last_num >= first).withColumn(
        "_num", F.explode(F.sequence(first_num, last_num))
    )
    return expanded.select(*cols, F.col("_num").cast("int").alias(out))
