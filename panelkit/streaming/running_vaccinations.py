"""Running vaccination totals kept current as deaths and vaccination rows stream in.

Both tables arrive as streams, in any order.  They are unioned into one stream of
keyed rows.  A running total only depends on per-(location, day) figures - the number
of country rows and the summed doses - and both add up across batches.  Each
micro-batch

1. appends its rows to a history store and its per-(location, day) partial figures
   to a daily store.  Files of both are sorted by a hash bucket of the location, so
   later reads of a few locations skip row groups; a folder per bucket would leave
   thousands of tiny files per batch.  The history is partitioned by calendar month, so
   the re-join in step 4 reads only months from the earliest touched day on - for rows
   arriving roughly in date order, only recent months;
2. finds from these figures, for each location it touched, the earliest day it
   touched: a late row changes only its own location, and only from its date on;
3. sums the daily figures of those locations into per-day steps; the steps before
   the earliest touched day give a carried total, and a running sum over the later
   steps continues from it;
4. re-joins only the history rows on or after the earliest touched day and writes
   them, with their totals, to ``progress/batch_id=n``.

The current table holds, for each location and day, the rows of the latest batch
that wrote that day.  Rows arriving in date order therefore rewrite only new days.
A re-run batch rewrites the same history, daily and progress folders.

Every ``compact_every`` batches the daily figures and the progress log are folded
into one snapshot each (``daily_base/batch_id=n``: the summed figures of batches up
to n; ``progress_base/batch_id=n``: the current rows as of n), the history rows of
the batches since the previous compaction are rewritten as one segment
(``history_segments/batch_id=n``, one file per bucket and month; older segments are
left as they are, so each row is rewritten once), and a marker row is written to
``compactions`` last.  Later batches and readers start from the newest
snapshot and read only the batch folders after it, so the work per batch stays
bounded by the compaction interval rather than growing with the stream's age.  The
schedule is fixed by batch id, so a replayed batch rewrites the same snapshot.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from panelkit.functions import percentage
from panelkit.operators.running import join_on_keys
from panelkit.plans.vaccination import KEYS, PROGRESS_COLUMNS, dose_count, vaccination_pairs
from panelkit.session import fresh_location
from panelkit.sources.tables import COVID_DEATHS, COVID_VACCINATIONS, table_path
from panelkit.streaming.common import (
    DEFAULT_COMPACT_EVERY,
    append_log,
    batch_folder,
    fold_segment,
    latest_compaction,
    mark_compaction,
    read_batches,
    read_stream,
    run,
    write_batch,
)

BUCKETS = 64

EVENT = T.StructType(
    [
        T.StructField("side", T.StringType(), True),
        T.StructField("continent", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
        T.StructField("population", T.DoubleType(), True),
        T.StructField("new_vaccinations", T.StringType(), True),
        T.StructField("bucket", T.IntegerType(), True),
    ]
)
HISTORY = T.StructType([*EVENT.fields, T.StructField("month", T.DateType(), True)])
DAILY = T.StructType(
    [
        T.StructField("location", T.StringType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
        T.StructField("_n", T.LongType(), True),
        T.StructField("_nv", T.LongType(), True),
        T.StructField("_doses", T.DoubleType(), True),
        T.StructField("bucket", T.IntegerType(), True),
    ]
)
PROGRESS = T.StructType(
    [
        T.StructField("continent", T.StringType(), True),
        T.StructField("location", T.StringType(), True),
        T.StructField("date", T.TimestampNTZType(), True),
        T.StructField("population", T.DoubleType(), True),
        T.StructField("new_vaccinations", T.StringType(), True),
        T.StructField("rolling_total_vaccinations", T.DoubleType(), True),
        T.StructField("population_vaccination_percentage", T.DoubleType(), True),
    ]
)


def _bucket():
    return F.pmod(F.xxhash64("location"), F.lit(BUCKETS)).cast("int")


def _events(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    d = deaths.select(
        F.lit("d").alias("side"), "continent", "location", "date", "population",
        F.lit(None).cast("string").alias("new_vaccinations"),
    )
    v = vaccinations.select(
        F.lit("v").alias("side"), F.lit(None).cast("string").alias("continent"), "location", "date",
        F.lit(None).cast("double").alias("population"), "new_vaccinations",
    )
    return d.unionByName(v).withColumn("bucket", _bucket())


def _since(spark: SparkSession, root: str, schema: T.StructType, base: int | None, upto: int) -> DataFrame:
    """Batch folders under ``root`` after ``base`` and up to ``upto``; the batch id is
    a partition column, so other folders are pruned, not read."""
    rows = read_batches(spark, root, schema).filter(F.col("batch_id") <= upto)
    return rows if base is None else rows.filter(F.col("batch_id") > base)


def _daily_figures(spark: SparkSession, output: str, base: int | None, upto: int) -> DataFrame:
    """Per-(location, day, bucket) figure rows: the snapshot at ``base`` and the
    batches after it up to ``upto`` (not yet summed)."""
    recent = _since(spark, f"{output}/daily", DAILY, base, upto).drop("batch_id")
    if base is None:
        return recent
    return spark.read.schema(DAILY).parquet(f"{output}/daily_base/batch_id={base}").unionByName(recent)


def _progress_log(spark: SparkSession, output: str, base: int | None, upto: int | None) -> DataFrame:
    """Progress rows with the batch that wrote them: the snapshot at ``base`` (its
    rows all count as written by ``base``) and the batches after it."""
    log = read_batches(spark, f"{output}/progress", PROGRESS)
    if upto is not None:
        log = log.filter(F.col("batch_id") <= upto)
    if base is None:
        return log
    snapshot = spark.read.schema(PROGRESS).parquet(f"{output}/progress_base/batch_id={base}")
    return snapshot.withColumn("batch_id", F.lit(base).cast("long")).unionByName(
        log.filter(F.col("batch_id") > base)
    )


def _latest_rows(log: DataFrame) -> DataFrame:
    """For each location and day, the rows of the latest batch that wrote that day."""
    latest = log.groupBy("location", "date").agg(F.max("batch_id").alias("batch_id"))
    rows = log.join(latest, ["location", "date", "batch_id"], "left_semi")
    return rows.select(*[f.name for f in PROGRESS.fields])


def _compact(spark: SparkSession, output: str, base: int | None, batch_id: int) -> None:
    """Fold the daily figures and the progress log up to ``batch_id`` into snapshots,
    then mark the compaction done."""
    daily = _daily_figures(spark, output, base, batch_id).groupBy("location", "date", "bucket").agg(
        F.sum("_n").alias("_n"), F.sum("_nv").alias("_nv"), F.sum("_doses").alias("_doses")
    )
    write_batch(daily.sortWithinPartitions("bucket"), f"{output}/daily_base", batch_id)
    write_batch(_latest_rows(_progress_log(spark, output, base, batch_id)), f"{output}/progress_base", batch_id)
    fold_segment(spark, output, "history", HISTORY, base, batch_id, ("bucket", "month"))
    mark_compaction(spark, output, batch_id)


def start_running_vaccination_stream(
    spark: SparkSession,
    deaths_source: str,
    vaccinations_source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = False,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Fold the files available under both sources into the running totals."""
    events = _events(
        read_stream(spark, deaths_source, COVID_DEATHS, max_files_per_trigger),
        read_stream(spark, vaccinations_source, COVID_VACCINATIONS, max_files_per_trigger),
    )
    history_root = f"{output}/history"
    daily_root = f"{output}/daily"
    if compact_every < 1:
        raise ValueError("compact_every must be at least 1")

    def sink(batch: DataFrame, batch_id: int) -> None:
        by_month = batch.withColumn("month", F.trunc(F.to_date("date"), "month")).sortWithinPartitions("month", "bucket")
        by_month.write.mode("overwrite").partitionBy("month").parquet(f"{history_root}/batch_id={batch_id}")
        daily = batch.groupBy("location", "date", "bucket").agg(
            F.count_if((F.col("side") == "d") & F.col("continent").isNotNull()).alias("_n"),
            F.count_if(F.col("side") == "v").alias("_nv"),
            F.sum(F.when(F.col("side") == "v", dose_count())).alias("_doses"),
        )
        write_batch(daily.sortWithinPartitions("bucket"), daily_root, batch_id)
        base = latest_compaction(spark, output, before=batch_id)
        figures = spark.read.schema(DAILY).parquet(batch_folder(daily_root, batch_id))
        touched = figures.groupBy("location", "bucket").agg(F.min("date").alias("_from"))
        # The touched buckets and the earliest touched day become filters on the stores.
        buckets, since = touched.agg(F.collect_set("bucket"), F.min("_from")).first()
        if buckets:
            _fold(batch_id, base, touched, buckets, since)
        if (batch_id + 1) % compact_every == 0:
            _compact(spark, output, base, batch_id)

    def _fold(batch_id: int, base: int | None, touched: DataFrame, buckets: list[int], since: dt.datetime | None) -> None:
        starts = touched.select("location", "_from")
        figures = (
            _daily_figures(spark, output, base, batch_id)
            .filter(F.col("bucket").isin(buckets))
            .join(starts, "location")
            .groupBy("location", "date", "_from")
            .agg(F.sum("_n").alias("_n"), F.sum("_nv").alias("_nv"), F.sum("_doses").alias("_doses"))
        )
        steps = figures.filter((F.col("_n") > 0) & (F.col("_nv") > 0)).select(
            "location", "date", "_from", (F.col("_n").cast("double") * F.col("_doses")).alias("_step")
        )
        carried = steps.filter(F.col("date") < F.col("_from")).groupBy("location").agg(
            F.sum("_step").alias("_carried")
        )
        upto = Window.partitionBy("location").orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        later = steps.filter(F.col("date") >= F.col("_from")).withColumn("_part", F.sum("_step").over(upto))
        totals = later.join(carried, "location", "left").select(
            "location",
            "date",
            F.when(
                F.col("_carried").isNotNull() | F.col("_part").isNotNull(),
                F.coalesce("_carried", F.lit(0.0)) + F.coalesce("_part", F.lit(0.0)),
            ).alias("rolling_total_vaccinations"),
        )
        stored = append_log(spark, output, "history", HISTORY, base, batch_id).filter(
            F.col("bucket").isin(buckets)
        )
        if since is not None:
            stored = stored.filter(F.col("month") >= F.lit(since.replace(day=1).date()))
        history = (
            stored.drop("month")
            .join(starts, "location")
            .filter(F.col("date") >= F.col("_from"))
        )
        pairs = vaccination_pairs(history.filter(F.col("side") == "d"), history.filter(F.col("side") == "v"))
        rows = join_on_keys(pairs, totals, KEYS).select(*PROGRESS_COLUMNS).withColumn(
            "population_vaccination_percentage", percentage("rolling_total_vaccinations", "population")
        )
        write_batch(rows, f"{output}/progress", batch_id)

    run(events.writeStream.foreachBatch(sink), checkpoint, once)


def current_progress(spark: SparkSession, output: str) -> DataFrame:
    """For each location and day, the rows of the latest batch that wrote that day,
    read from the newest compaction and the batches after it."""
    return _latest_rows(_progress_log(spark, output, latest_compaction(spark, output), None))


def covid_vaccination_running_total_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream both tables under ``base_dir`` into running totals and read them."""
    run_dir = fresh_location(spark, "streams", "running_vaccinations")
    start_running_vaccination_stream(
        spark,
        table_path(base_dir, "covid_deaths"),
        table_path(base_dir, "covid_vaccinations"),
        f"{run_dir}/out",
        f"{run_dir}/checkpoint",
    )
    return current_progress(spark, f"{run_dir}/out")
