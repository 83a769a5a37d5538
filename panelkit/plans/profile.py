"""Column profile of a table: missing values, distinct values and blank text.

One pass computes row, null and blank counts for every column.  Distinct counts
unpivot the table into (position, value) pairs - each value rendered as exact text,
doubles normalised so that -0.0 and 0.0 agree - and count distinct pairs with two
grouped aggregations, both combined map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.sources import load_table

PROFILED_TABLES = ["covid_deaths", "covid_vaccinations", "housing", "deaths_upload_lines"]


def _as_text(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        c = c + F.lit(0.0)
    return c.cast("string")


def profile(df: DataFrame) -> DataFrame:
    """One row per column, in table order: column_name, position, row_count,
    null_count, distinct_count and (text columns only) blank_count."""
    fields = df.schema.fields
    stats = [F.count(F.lit(1)).alias("_rows")]
    for i, f in enumerate(fields):
        c = F.col(f"`{f.name}`")
        stats.append(F.count_if(c.isNull()).alias(f"_null{i}"))
        if isinstance(f.dataType, T.StringType):
            stats.append(F.count_if(c.isNotNull() & (F.trim(c) == "")).alias(f"_blank{i}"))
    totals = df.agg(*stats)
    per_column = totals.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(f.name).alias("column_name"),
                        F.lit(i + 1).alias("position"),
                        F.col("_rows").alias("row_count"),
                        F.col(f"_null{i}").alias("null_count"),
                        (F.col(f"_blank{i}") if isinstance(f.dataType, T.StringType) else F.lit(None).cast("bigint")).alias("blank_count"),
                    )
                    for i, f in enumerate(fields)
                ]
            )
        ).alias("_c")
    ).select("_c.*")
    pairs = df.select(
        F.explode(
            F.array(*[F.struct(F.lit(i + 1).alias("position"), _as_text(f).alias("value")) for i, f in enumerate(fields)])
        ).alias("_p")
    ).select("_p.*").filter(F.col("value").isNotNull())
    distinct = pairs.distinct().groupBy("position").agg(
        F.count(F.lit(1)).alias("distinct_count")
    )
    return (
        per_column.join(distinct, "position", "left")
        .select(
            "column_name",
            F.col("position").cast("int").alias("position"),
            "row_count",
            "null_count",
            F.coalesce("distinct_count", F.lit(0)).cast("bigint").alias("distinct_count"),
            "blank_count",
        )
        .orderBy("position")
    )


def profile_table(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    """Profile ``table`` (one of PROFILED_TABLES) from ``base_dir``."""
    if table not in PROFILED_TABLES:
        raise ValueError(f"unknown table {table!r}")
    return profile(load_table(spark, base_dir, table))


def table_profile(spark: SparkSession, base_dir: str, table: str = "housing") -> DataFrame:
    """Column profile of ``table`` (the sales register by default)."""
    return profile_table(spark, base_dir, table)


def profile_sql(table: str, columns: list[tuple[str, bool]]) -> str:
    """Reference SQL profiling ``table``; ``columns`` is [(name, is_text), ...]."""
    parts = []
    for i, (name, is_text) in enumerate(columns):
        blank = f"count(*) FILTER (WHERE \"{name}\" IS NOT NULL AND trim(\"{name}\") = '')" if is_text else "CAST(NULL AS BIGINT)"
        parts.append(
            f"SELECT '{name}' AS column_name, {i + 1} AS position, count(*) AS row_count, "
            f"count(*) FILTER (WHERE \"{name}\" IS NULL) AS null_count, "
            f"count(DISTINCT \"{name}\") AS distinct_count, {blank} AS blank_count FROM {table}"
        )
    return " UNION ALL ".join(parts)


def _housing_columns() -> list[tuple[str, bool]]:
    from panelkit.sources.tables import HOUSING

    return [(f.name, isinstance(f.dataType, T.StringType)) for f in HOUSING.fields]


HOUSING_PROFILE_SQL = profile_sql("housing", _housing_columns())
