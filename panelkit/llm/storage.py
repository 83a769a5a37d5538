"""Reading corpus tables and writing intermediate results to shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelkit.session import fresh_location


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir}/{name}.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once below the session's shared checkpoint folder and read back.

    Cuts the lineage and fixes the rows, so later steps see the same values even if an
    executor is lost and its tasks run again.
    """
    path = fresh_location(df.sparkSession, "llm", name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, with underscores added until no column of ``df`` has it in any case."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
