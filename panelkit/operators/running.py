"""Cumulative and trailing-window sums that stay balanced under skew.

A window partitioned by a series key puts every row of that key into one task.  For a
location-by-day panel the number of *days* per location is bounded by the calendar,
but the number of *rows* is not (repeated reports, join fan-out).  These operators
therefore aggregate to one row per (key, step) first - with map-side partial
aggregation - run the window over those per-step rows, and join the results back on
(key, step).  The only window input is one row per key and step.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def cumulative_over_steps(
    steps: DataFrame,
    step_value: str,
    partition_by: Sequence[str],
    order_by: str,
    out: str,
) -> DataFrame:
    """Running sum of ``step_value`` over rows already unique on (partition, order).

    Nulls are skipped, so the total is null until the first non-null step and carries
    over later nulls.
    """
    w = (
        Window.partitionBy(*partition_by)
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return steps.select(*partition_by, order_by, F.sum(step_value).over(w).alias(out))


def join_on_keys(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` treating nulls as equal; keeps ``left``'s key columns."""
    r = right.select(*[F.col(k).alias(f"_rk_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_rk_{k}"])
        cond = c if cond is None else cond & c
    joined = left.join(r, cond, how)
    return joined.drop(*[f"_rk_{k}" for k in keys])


def running_total(
    df: DataFrame,
    value: str | Column,
    partition_by: Sequence[str],
    order_by: str,
    out: str,
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over rows of the same partition ordered on or
    before this row.  Rows tied on ``order_by`` share one total (a RANGE frame)."""
    v = F.col(value) if isinstance(value, str) else value
    keys = [*partition_by, order_by]
    steps = df.groupBy(*keys).agg(F.sum(v).alias("_step"))
    running = cumulative_over_steps(steps, "_step", partition_by, order_by, out)
    return join_on_keys(df, running, keys)


def trailing_average(
    df: DataFrame,
    value: str | Column,
    partition_by: Sequence[str],
    day: Column,
    days: int,
    out: str,
) -> DataFrame:
    """Add ``out``: the average of non-null ``value`` over rows of the same partition
    whose calendar ``day`` lies in the ``days`` days ending on this row's day."""
    v = F.col(value) if isinstance(value, str) else value
    with_day = df.withColumn("_day", F.unix_date(day))
    keys = [*partition_by, "_day"]
    steps = with_day.groupBy(*keys).agg(F.sum(v).alias("_s"), F.count(v).alias("_n"))
    w = Window.partitionBy(*partition_by).orderBy("_day").rangeBetween(-(days - 1), 0)
    windowed = steps.select(
        *keys,
        F.try_divide(F.sum("_s").over(w), F.sum("_n").over(w).cast("double")).alias(out),
    )
    return join_on_keys(with_day, windowed, keys).drop("_day")
