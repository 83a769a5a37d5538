"""Named tables and views in the session catalog.

Tables created here are external Parquet tables whose files live in a fresh folder
below the session's shared folder (``spark.checkpoint.dir``).  Dropping such a table
removes only the catalog entry; a re-created table always gets a new folder, so a
rerun never appends to an earlier run's files, and nothing is ever deleted.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.session import fresh_location

_NAME = re.compile(r"^[A-Za-z_][A-Za-z0-9_]*(\.[A-Za-z_][A-Za-z0-9_]*)?$")


def _check_name(name: str) -> str:
    if not _NAME.match(name):
        raise ValueError(f"not a plain table name: {name!r}")
    return name


def drop_table_if_exists(spark: SparkSession, name: str) -> None:
    """Drop the catalog entry of table ``name`` if present (files stay)."""
    spark.sql(f"DROP TABLE IF EXISTS {_check_name(name)}")


def create_staging_table(spark: SparkSession, name: str, columns_ddl: str) -> str:
    """Create an empty Parquet table with declared column types in a fresh folder."""
    location = fresh_location(spark, "staging", name)
    spark.sql(
        f"CREATE TABLE {_check_name(name)} ({columns_ddl}) USING parquet LOCATION '{location}'"
    )
    return location


def insert_select(spark: SparkSession, name: str, rows: DataFrame) -> None:
    """Append ``rows`` to table ``name`` by position, converting to the table's types."""
    target = spark.table(_check_name(name)).schema
    if len(target.fields) != len(rows.columns):
        raise ValueError(
            f"{name} has {len(target.fields)} columns, the rows have {len(rows.columns)}"
        )
    converted = rows.select(
        *[
            F.col(f"`{src}`").cast(field.dataType).alias(field.name)
            for src, field in zip(rows.columns, target.fields)
        ]
    )
    converted.write.insertInto(name)


def publish_view(spark: SparkSession, name: str, sql: str, lasting: bool = False) -> None:
    """Create or replace a view named ``name`` defined by ``sql``.

    The view stores the query text, not rows; every read re-plans it over the current
    files of the tables it names.  A ``lasting`` view is kept in the catalog, where other
    sessions find it; it can only name what the catalog or a path holds.  Otherwise the view
    ends with its session.
    """
    kind = "VIEW" if lasting else "TEMPORARY VIEW"
    spark.sql(f"CREATE OR REPLACE {kind} {_check_name(name)} AS {sql}")


def register_table(spark: SparkSession, name: str, location: str) -> None:
    """Let catalog table ``name`` stand for the Parquet files at ``location``.

    An existing table with the same columns is repointed in one step, so readers never find
    it missing.
    """
    if spark.catalog.tableExists(_check_name(name)):
        if spark.table(name).schema == spark.read.parquet(location).schema:
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{location}'")
            spark.catalog.refreshTable(name)
            return
        drop_table_if_exists(spark, name)
    spark.catalog.createTable(name, path=location, source="parquet")


def write_snapshot(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and point catalog table ``name`` at it.

    A rerun writes a new snapshot and repoints the table, so readers of ``name`` see
    exactly one run's rows.  Returns the written rows, read back from storage (which
    also cuts the lineage of ``df``).
    """
    location = fresh_location(spark, "tables", name)
    df.write.parquet(location)
    register_table(spark, name, location)
    return spark.read.parquet(location)
