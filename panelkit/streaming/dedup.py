"""Deduplicating sale records as they arrive.

A streaming aggregation keeps, per duplicate key (ParcelID, PropertyAddress,
SalePrice, SaleDate, LegalReference; nulls equal), the record with the lowest
UniqueID.  In update mode a micro-batch emits only the keys whose survivor changed -
a late record with a lower UniqueID replaces the earlier survivor - into
``log/batch_id=n``.  The current table keeps, per key, the lowest UniqueID written,
which is the survivor of the latest batch.  Re-running a batch rewrites the same
survivors.  The log is compacted every ``compact_every`` batches (see
``panelkit.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.operators.dedup import keep_first
from panelkit.plans.housing import DUPLICATE_KEY
from panelkit.session import fresh_location
from panelkit.sources.tables import HOUSING, table_path
from panelkit.streaming.common import (
    DEFAULT_COMPACT_EVERY,
    compact_log,
    read_current,
    read_stream,
    run,
    write_batch,
)


def start_dedup_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = False,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Fold the sale files available under ``source`` into per-key survivors."""
    rows = read_stream(spark, source, HOUSING, max_files_per_trigger)
    cols = [f.name for f in HOUSING.fields]
    packed = F.struct(F.col("UniqueID"), *[F.col(c) for c in cols if c != "UniqueID"])
    survivors = rows.groupBy(*DUPLICATE_KEY).agg(F.min(packed).alias("_s"))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch.select(*[F.col(f"_s.{c}").alias(c) for c in cols]), f"{output}/log", batch_id)
        compact_log(spark, output, HOUSING, batch_id, compact_every, _survivors)

    run(survivors.writeStream.outputMode("update").foreachBatch(sink), checkpoint, once)


def _survivors(log: DataFrame) -> DataFrame:
    return keep_first(log.drop("batch_id"), DUPLICATE_KEY, "UniqueID")


def current_survivors(spark: SparkSession, output: str) -> DataFrame:
    """One record per duplicate key: the lowest UniqueID seen so far."""
    return read_current(spark, output, HOUSING, _survivors)


def housing_dedup_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the sales under ``base_dir`` through the deduplicator and read the
    surviving records."""
    run_dir = fresh_location(spark, "streams", "housing_dedup")
    start_dedup_stream(spark, table_path(base_dir, "housing"), f"{run_dir}/out", f"{run_dir}/checkpoint")
    return current_survivors(spark, f"{run_dir}/out")
