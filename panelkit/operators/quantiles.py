"""Exact medians that aggregate map-side.

``median()``/``percentile()`` keep every value of a group in one buffer, so a group
holding a large share of the rows lands in one task's memory.  Here an
approximate-percentile sketch (mergeable, partially aggregated) first brackets the
middle ranks.  One grouped count then gives, per group, the number of values below
the bracket and the multiplicity of each distinct value inside it; a running count
over those distinct values reads off the exact middle values.  Ties collapse into one
counted row, so a value repeated throughout a group costs one row, not one per copy.
A group whose bracket misses (the sketch's rank guarantee makes that unexpected) is
counted again without a bracket, so no step ever buffers a group's values.  Brackets
come to the values of a large group, which are never shuffled by group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelkit.operators.groups import join_groups
from panelkit.session import written

#: Half the bracket's width in ranks, as a multiple of the sketch's relative error.
MARGIN = 3.0


def _middle_values(counted: DataFrame, group: str) -> DataFrame:
    """``_n, _m1, _m2`` per group: its number of values and the two in the middle.

    ``counted`` has the number ``_c`` of values by ``_side`` of the bracket, inside it (0) by
    value ``_v``.  A middle value outside the bracket is null.
    """
    # Ranks run over the values below the bracket, then each distinct value inside.
    order = Window.partitionBy(group).orderBy("_side", "_v")
    ranked = counted.select(
        group,
        "_side",
        "_v",
        "_c",
        F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_upto"),
        F.sum("_c").over(Window.partitionBy(group)).alias("_n"),
    )
    first = F.col("_upto") - F.col("_c") + 1
    k1 = F.floor((F.col("_n") + 1) / 2)
    k2 = F.floor(F.col("_n") / 2) + 1
    inside = F.col("_side") == 0
    return ranked.groupBy(group).agg(
        F.first("_n").alias("_n"),
        F.max(F.when(inside & (first <= k1) & (k1 <= F.col("_upto")), F.col("_v"))).alias("_m1"),
        F.max(F.when(inside & (first <= k2) & (k2 <= F.col("_upto")), F.col("_v"))).alias("_m2"),
    )


def exact_median(
    df: DataFrame,
    group: str,
    value: str,
    count_name: str = "count",
    out: str = "median",
    accuracy: int = 100000,
) -> DataFrame:
    """Per ``group``: the number of non-null ``value``s and their exact median (mean
    of the two middle values for an even count)."""
    margin = MARGIN / accuracy
    rows = written(df.filter(F.col(value).isNotNull()).select(group, value), "medians", "values")
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("_n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("_b"),
    ).select(group, "_n", F.col("_b")[0].alias("_lo"), F.col("_b")[1].alias("_hi"))
    v = F.col(value)
    side = F.when(v < F.col("_lo"), -1).when(v > F.col("_hi"), 1).otherwise(0)
    counted = (
        join_groups(rows, written(stats, "medians", "brackets"), group, "_n")
        .withColumn("_side", side)
        .groupBy(group, "_side", F.when(F.col("_side") == 0, v).alias("_v"))
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    picked = written(_middle_values(counted, group), "medians", "middles")
    found = F.col("_m1").isNotNull() & F.col("_m2").isNotNull()
    missed = join_groups(rows, picked.filter(~found).select(group, "_n"), group, "_n")
    recounted = missed.groupBy(group, F.lit(0).alias("_side"), v.alias("_v")).agg(F.count(F.lit(1)).alias("_c"))
    medians = picked.filter(found).unionByName(_middle_values(recounted, group))
    return medians.select(group, F.col("_n").alias(count_name), ((F.col("_m1") + F.col("_m2")) / 2.0).alias(out))
