"""Shared pieces of the streaming jobs: sources, batch-folder sinks and readers, and
the compaction of change logs.

A stream that emits changed keys writes each micro-batch to ``log/batch_id=n``; the
current table resolves the log (e.g. the latest row per key).  Every ``every``
batches the log up to that batch is resolved once and written as
``snapshots/batch_id=n``, then a marker row goes to ``compactions/batch_id=n``.
Readers and later batches start from the newest marked snapshot and read only the
log folders after it, so reading the current table does not grow with the number of
batches.  The schedule is fixed by batch id, so a replayed batch rewrites the same
snapshot.

An append-only store (``store/batch_id=n``, e.g. parsed rows) is folded the same way,
but without resolving: the batch folders since the previous compaction are
rewritten once as ``store_segments/batch_id=n`` and older segments stay as they are,
so every row is rewritten once and the number of folders to list shrinks by the
compaction interval.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter


def read_stream(
    spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of the Parquet files at ``path`` - a folder or a single file -
    picked up in modification-time order.

    The last path component is given as a one-name glob, which the file source
    accepts for a folder and for a single file alike.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    head, _, name = path.rstrip("/").rpartition("/")
    if not any(ch in name for ch in "{}[]*?"):
        path = f"{head}/{{{name}}}"
    return reader.parquet(path)


def batch_folder(root: str, batch_id: int) -> str:
    return f"{root}/batch_id={batch_id}"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to its own folder; a re-run batch replaces it."""
    df.write.mode("overwrite").parquet(batch_folder(root, batch_id))


def run(writer: DataStreamWriter, checkpoint: str, once: bool = False) -> None:
    """Run the stream until the available input is processed.

    With ``once`` the stream stops after its first completed micro-batch (honouring
    ``maxFilesPerTrigger``), as an operator stopping a stream would.
    """
    writer = writer.option("checkpointLocation", checkpoint)
    if not once:
        writer.trigger(availableNow=True).start().awaitTermination()
        return
    query = writer.trigger(processingTime="0 seconds").start()
    try:
        while query.isActive and not any(p.get("numInputRows", 0) > 0 for p in query.recentProgress):
            query.awaitTermination(0.2)
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()


def read_batches(spark: SparkSession, root: str, schema: T.StructType) -> DataFrame:
    """All batch folders under ``root`` with a ``batch_id`` column; empty if none."""
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType(), True)])
    try:
        return spark.read.schema(full).parquet(root)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], full)


ForeachBatch = Callable[[DataFrame, int], None]


def latest_per_key(log: DataFrame, keys: list[str], values: list[str]) -> DataFrame:
    """For each key, the values written by the latest batch (grouped maximum)."""
    latest = log.groupBy(*keys).agg(F.max(F.struct("batch_id", *values)).alias("_l"))
    return latest.select(*keys, *[F.col(f"_l.{v}").alias(v) for v in values])


MARKER = T.StructType([T.StructField("compacted", T.BooleanType(), True)])
DEFAULT_COMPACT_EVERY = 32


def latest_compaction(spark: SparkSession, output: str, before: int | None = None) -> int | None:
    """The newest marked compaction under ``output`` with a batch id below ``before``
    (any if None)."""
    marks = read_batches(spark, f"{output}/compactions", MARKER)
    if before is not None:
        marks = marks.filter(F.col("batch_id") < before)
    return marks.agg(F.max("batch_id")).first()[0]


def mark_compaction(spark: SparkSession, output: str, batch_id: int) -> None:
    """Record that the compaction at ``batch_id`` is complete (written last)."""
    write_batch(spark.createDataFrame([(True,)], MARKER), f"{output}/compactions", batch_id)


def log_since(
    spark: SparkSession, output: str, schema: T.StructType, base: int | None, upto: int | None = None
) -> DataFrame:
    """The change log from the snapshot at ``base`` on: the snapshot's rows, tagged
    with batch id ``base``, and the log folders after it (up to ``upto``)."""
    log = read_batches(spark, f"{output}/log", schema)
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    if base is None:
        return log
    snapshot = spark.read.schema(schema).parquet(f"{output}/snapshots/batch_id={base}")
    return snapshot.withColumn("batch_id", F.lit(base).cast("long")).unionByName(
        log.filter(F.col("batch_id") > base)
    )


def compact_log(
    spark: SparkSession,
    output: str,
    schema: T.StructType,
    batch_id: int,
    every: int,
    resolve: Callable[[DataFrame], DataFrame],
) -> None:
    """At every ``every``-th batch, write the resolved log as a snapshot and mark it."""
    if (batch_id + 1) % every != 0:
        return
    base = latest_compaction(spark, output, before=batch_id)
    current = resolve(log_since(spark, output, schema, base, batch_id))
    write_batch(current.select(*[f.name for f in schema.fields]), f"{output}/snapshots", batch_id)
    mark_compaction(spark, output, batch_id)


def read_current(
    spark: SparkSession, output: str, schema: T.StructType, resolve: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """The current table: the resolved log from the newest snapshot on."""
    return resolve(log_since(spark, output, schema, latest_compaction(spark, output)))


def append_log(
    spark: SparkSession, output: str, store: str, schema: T.StructType, base: int | None, upto: int | None = None
) -> DataFrame:
    """The rows of append-only ``store``: its segments folded up to ``base`` and its
    batch folders after ``base`` (up to ``upto``)."""
    recent = read_batches(spark, f"{output}/{store}", schema)
    if upto is not None:
        recent = recent.filter(F.col("batch_id") <= upto)
    if base is not None:
        recent = recent.filter(F.col("batch_id") > base)
    recent = recent.drop("batch_id")
    if base is None:
        return recent
    segments = read_batches(spark, f"{output}/{store}_segments", schema)
    return segments.filter(F.col("batch_id") <= base).drop("batch_id").unionByName(recent)


def fold_segment(
    spark: SparkSession,
    output: str,
    store: str,
    schema: T.StructType,
    base: int | None,
    batch_id: int,
    partition_by: tuple[str, ...] = (),
) -> None:
    """Rewrite ``store``'s batch folders after ``base`` up to ``batch_id`` as one
    segment.  A rebalance lets adaptive execution size the files and split a value of
    ``partition_by`` that holds many rows over several writers."""
    recent = read_batches(spark, f"{output}/{store}", schema).filter(F.col("batch_id") <= batch_id)
    if base is not None:
        recent = recent.filter(F.col("batch_id") > base)
    writer = recent.drop("batch_id").hint("rebalance", *partition_by).write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{output}/{store}_segments/batch_id={batch_id}")
