"""Table mutations as DataFrame -> DataFrame transforms.

Parquet tables are not updated in place: each mutation returns a new DataFrame, and
a chain of them is written once as a new snapshot.  Consecutive column updates
collapse into one projection in the optimised plan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelkit.operators.fill import fill_from_group


def add_column(df: DataFrame, name: str, data_type: str) -> DataFrame:
    """Append an all-null column of ``data_type``; the name must be new."""
    if name.lower() in (c.lower() for c in df.columns):
        raise ValueError(f"column {name!r} already exists")
    return df.withColumn(name, F.lit(None).cast(data_type))


def update_set(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Overwrite column ``name`` from each row's old values, keeping its type."""
    if name not in df.columns:
        raise ValueError(f"no column {name!r}")
    return df.withColumn(name, value.cast(df.schema[name].dataType))


def update_from_group(df: DataFrame, target: str, by: str) -> DataFrame:
    """Update null ``target`` values from another row with the same ``by`` value
    (the smallest non-null donor); the row count is unchanged."""
    return fill_from_group(df, target, by)


def delete_where(df: DataFrame, condition: Column) -> DataFrame:
    """Remove rows where ``condition`` is true; rows where it is null stay."""
    return df.filter(~F.coalesce(condition, F.lit(False)))


def drop_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Remove ``names``, all of which must exist."""
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"no such columns: {missing}")
    return df.drop(*names)
