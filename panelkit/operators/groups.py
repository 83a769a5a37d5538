"""Joining rows to one row per group without bringing a large group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Groups with more rows than this are broadcast instead of shuffled.
LARGE = 1_000_000


def join_groups(rows: DataFrame, groups: DataFrame, by: str, size: str) -> DataFrame:
    """``rows`` joined to ``groups``, which has one row per ``by`` with its number of rows in ``size``.

    Rows of large groups stay where they are and the groups' rows come to them: a table
    can't have many groups of over ``LARGE`` rows, so those are few at any scale.
    """
    large = groups.filter(F.col(size) > LARGE)
    others = rows.join(F.broadcast(large.select(by)), by, "left_anti")
    return rows.join(F.broadcast(large), by).unionByName(others.join(groups.filter(F.col(size) <= LARGE), by))
