"""Filling missing values from other rows of the same group."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def fill_from_group(df: DataFrame, target: str, by: str) -> DataFrame:
    """Fill null ``target`` values with the smallest non-null ``target`` of another row
    with the same, non-null ``by`` value; rows with a null ``by`` stay as they are.

    Rows that already have a value never move: only the (usually few) rows with a
    missing value are joined to a per-group donor table, which is itself built by a
    map-side partial aggregation.  A group holding a large share of the rows therefore
    costs one partial-aggregate row per input partition, not a skewed shuffle.
    """
    cols = df.columns
    donors = (
        df.filter(F.col(target).isNotNull() & F.col(by).isNotNull())
        .groupBy(by)
        .agg(F.min(target).alias("_donor"))
    )
    present = df.filter(F.col(target).isNotNull())
    missing = df.filter(F.col(target).isNull()).join(donors, by, "left")
    filled = missing.select(
        *[F.coalesce(F.col(target), F.col("_donor")).alias(c) if c == target else F.col(c) for c in cols]
    )
    return present.unionByName(filled)
