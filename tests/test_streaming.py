"""Streams end equal to the batch jobs, and survive a stop, a restart and a failed
micro-batch without losing or repeating rows."""

import datetime as dt
import glob
import os
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from panelkit.operators.dedup import keep_first
from panelkit.plans import epidemic as E
from panelkit.plans import housing as H
from panelkit.plans import vaccination as V
from panelkit.sources.tables import load_table
from panelkit.streaming import daily_global, dedup, running_vaccinations
from tests.compare import assert_same_rows


def _split_into_files(df, folder, key, parts):
    """Write ``df`` as ``parts`` files under ``folder``, ordered by ``key`` ranges,
    each file written after the previous one (so modification times increase)."""
    ranked = df.withColumn("_part", F.ntile(parts).over(__import__("pyspark.sql").sql.Window.orderBy(key)))
    for p in range(1, parts + 1):
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("compact_every", [32, 2])
def test_daily_global_stream_with_late_rows(spark, odd, scratch, compact_every):
    deaths = load_table(spark, odd, "covid_deaths")
    src = os.path.join(scratch, "src")
    # Newest dates first, so older dates arrive late.
    _split_into_files(deaths.withColumn("_k", -F.unix_timestamp("date")), src, "_k", 4)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    start = daily_global.start_daily_global_stream
    start(spark, src, out, cp, max_files_per_trigger=1, once=True, compact_every=compact_every)
    start(spark, src, out, cp, max_files_per_trigger=1, compact_every=compact_every)
    assert os.path.isdir(os.path.join(out, "snapshots")) == (compact_every < 4)
    got = daily_global.current_totals(spark, out)
    assert_same_rows(got, odd, E.GLOBAL_DAILY_SQL)


@pytest.mark.parametrize("compact_every", [32, 2])
def test_dedup_stream_keeps_lowest_id(spark, odd, scratch, compact_every):
    h = load_table(spark, odd, "housing")
    src = os.path.join(scratch, "src")
    # Highest UniqueIDs first: lower ids arrive later and replace survivors.
    _split_into_files(h.withColumn("_k", -F.col("UniqueID")), src, "_k", 3)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    dedup.start_dedup_stream(spark, src, out, cp, max_files_per_trigger=1, once=True, compact_every=compact_every)
    dedup.start_dedup_stream(spark, src, out, cp, max_files_per_trigger=1, compact_every=compact_every)
    assert os.path.isdir(os.path.join(out, "snapshots")) == (compact_every < 3)
    got = dedup.current_survivors(spark, out)
    assert_same_rows(got, odd, H.REMOVE_DUPLICATES_NO_FILL_SQL)
    assert got.count() == keep_first(h, H.DUPLICATE_KEY, "UniqueID").count()


@pytest.mark.parametrize(
    "folder,parts,compact_every", [("sf0.01", 2, 32), ("odd", 3, 1), ("odd", 4, 2)]
)
def test_running_vaccination_stream_matches_batch(spark, scratch, folder, parts, compact_every):
    base = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    deaths = load_table(spark, base, "covid_deaths")
    vacc = load_table(spark, base, "covid_vaccinations")
    dsrc, vsrc = os.path.join(scratch, "d"), os.path.join(scratch, "v")
    # Deaths arrive newest day first, so most of them are late for their location.
    _split_into_files(deaths.withColumn("_k", -F.unix_timestamp("date")), dsrc, "_k", parts)
    _split_into_files(vacc.withColumn("_k", F.xxhash64("location", "date")), vsrc, "_k", parts)
    out, cp = os.path.join(scratch, "out"), os.path.join(scratch, "cp")
    run = running_vaccinations.start_running_vaccination_stream
    run(spark, dsrc, vsrc, out, cp, max_files_per_trigger=1, once=True, compact_every=compact_every)
    run(spark, dsrc, vsrc, out, cp, max_files_per_trigger=1, compact_every=compact_every)
    assert_same_rows(running_vaccinations.current_progress(spark, out), base, V.VACCINATION_PROGRESS_SQL)
    if compact_every < parts:
        for folder in ("compactions", "daily_base", "progress_base", "history_segments"):
            assert os.path.isdir(os.path.join(out, folder))


def test_running_vaccination_stream_writes_few_files_for_many_locations(spark, scratch):
    # Made-up rows: 40 locations over two months, with missing keys, a repeated and a late row.
    start = dt.datetime(2021, 1, 1)
    keys = [(f"Land {n}", start + dt.timedelta(days=d)) for n in range(40) for d in (0, 1, 40)]
    odd_keys = [(None, start), ("Land 1", None), (None, None), ("Land 2", start)]
    deaths = spark.createDataFrame(
        [("Europe", *k, 100.0) for k in keys + odd_keys] + [(None, "World", start, 1e9)],
        "continent string, location string, date timestamp_ntz, population double",
    )
    vaccinations = spark.createDataFrame(
        [(*k, "5") for k in keys + odd_keys] + [("Land 3", start, None), ("Land 4", start, "")],
        "location string, date timestamp_ntz, new_vaccinations string",
    )
    late = F.coalesce(F.col("date") == F.lit(start), F.lit(False))
    dsrc, vsrc, out, cp = (os.path.join(scratch, name) for name in ("d", "v", "out", "cp"))
    deaths.coalesce(1).write.parquet(dsrc)
    for rows in (vaccinations.filter(~late), vaccinations.filter(late)):
        rows.coalesce(1).write.mode("append").parquet(vsrc)
        running_vaccinations.start_running_vaccination_stream(spark, dsrc, vsrc, out, cp)
    expected = V.vaccination_progress(deaths, vaccinations)
    got = running_vaccinations.current_progress(spark, out)
    assert Counter(map(tuple, got.collect())) == Counter(map(tuple, expected.collect()))

    def files(store):
        return len(glob.glob(f"{out}/{store}/batch_id=0/**/*.parquet", recursive=True))

    # One per source file and month (two and none), however many locations there are.
    assert files("history") <= 2 * 3
    assert files("daily") <= int(spark.conf.get("spark.sql.shuffle.partitions"))
