"""World daily totals kept current as panel rows stream in.

A streaming aggregation keeps per-date sums of new cases and deaths over country
rows in the state store (no watermark: a row for an old date updates that date,
however late).  In update mode each micro-batch emits the dates it changed, with
their full totals, into ``log/batch_id=n``; the current table takes, per date, the
totals of the latest batch.  State holds one row per date.  The log is compacted
every ``compact_every`` batches (see ``panelkit.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import percentage
from panelkit.session import fresh_location
from panelkit.sources.tables import COVID_DEATHS, table_path
from panelkit.streaming.common import (
    DEFAULT_COMPACT_EVERY,
    compact_log,
    latest_per_key,
    read_current,
    read_stream,
    run,
    write_batch,
)

TOTALS = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType(), True),
        T.StructField("total_cases", T.DoubleType(), True),
        T.StructField("total_deaths", T.DoubleType(), True),
    ]
)


def start_daily_global_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = False,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Fold the panel files available under ``source`` into the per-date totals."""
    rows = read_stream(spark, source, COVID_DEATHS, max_files_per_trigger)
    totals = (
        rows.filter(F.col("continent").isNotNull())
        .groupBy("date")
        .agg(F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths"))
    )

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select("date", "total_cases", "total_deaths"), f"{output}/log", batch_id)
        compact_log(spark, output, TOTALS, batch_id, compact_every, _latest_totals)

    run(totals.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def _latest_totals(log: DataFrame) -> DataFrame:
    return latest_per_key(log, ["date"], ["total_cases", "total_deaths"])


def current_totals(spark: SparkSession, output: str) -> DataFrame:
    """The current per-date totals with the cases-to-deaths percentage."""
    latest = read_current(spark, output, TOTALS, _latest_totals)
    return latest.withColumn("death_percentage", percentage("total_cases", "total_deaths"))


def covid_daily_global_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the panel under ``base_dir`` into world daily totals and read them."""
    run_dir = fresh_location(spark, "streams", "daily_global")
    start_daily_global_stream(
        spark, table_path(base_dir, "covid_deaths"), f"{run_dir}/out", f"{run_dir}/checkpoint"
    )
    return current_totals(spark, f"{run_dir}/out")
