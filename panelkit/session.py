"""Where jobs keep the tables they write.

Jobs that materialise a result (staging tables, snapshots, stream checkpoints) write
under the shared folder named by the session's ``spark.checkpoint.dir`` setting, so a
lost executor or a restarted driver finds the files on shared storage.  The setting
is read, never changed, here.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; raises if the cluster names none."""
    value = spark.conf.get("spark.checkpoint.dir", None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder on shared storage"
        )
    return value.rstrip("/")


def fresh_location(spark: SparkSession, *parts: str) -> str:
    """A new, unused folder below the shared folder, one per call."""
    return "/".join([shared_dir(spark), *parts, f"run-{uuid.uuid4().hex}"])


def written(df: DataFrame, *parts: str) -> DataFrame:
    """``df`` written once below the shared folder and read back, so that several later
    steps read its rows instead of computing them again."""
    path = fresh_location(df.sparkSession, *parts)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
