import csv
import io

import pandas as pd
from pyspark.sql import functions as F

from panelkit.functions.numbers import text_to_whole
from panelkit.sources import ingest as I
from panelkit.sources.tables import load_table
from tests.compare import assert_same_rows


def test_deaths_ingest_matches_sql_and_quarantines(spark, odd):
    out = I.ingest_table(spark, odd, "covid_deaths", I.DEATHS_COUNTS, "deaths_panel")
    assert_same_rows(out.rows, odd, I.DEATHS_INGEST_SQL)
    total = load_table(spark, odd, "covid_deaths").count()
    assert out.rows.count() + out.quarantine.count() == total
    assert out.quarantine.filter(F.col("reason").isNull()).count() == 0


def test_vaccinations_ingest_quarantines_non_numeric(spark, odd):
    out = I.ingest_table(spark, odd, "covid_vaccinations", I.VACCINATION_COUNTS, "vacc_typed")
    assert_same_rows(out.rows, odd, I.VACCINATIONS_INGEST_SQL)
    bad = out.quarantine.filter(F.trim("new_vaccinations") == "n/a").count()
    assert bad >= 1


def test_ingest_rerun_replaces(spark, sf001):
    first = I.deaths_ingest(spark, sf001).count()
    second = I.deaths_ingest(spark, sf001).count()
    assert first == second == spark.table("deaths_panel").count()


def _python_parse(line: str):
    """Brute-force reading of one report line with the csv module."""
    text = line[1:] if line.startswith("﻿") else line
    if text.endswith("\r"):
        text = text[:-1]
    if text == "" or text.startswith("iso_code,"):
        return "skipped", None
    try:
        fields = next(csv.reader(io.StringIO(text), strict=True))
    except csv.Error:
        return "invalid", None
    if len(fields) != 9 or fields[2] == "":
        return "invalid", None
    try:
        day = pd.Timestamp(fields[3]) if len(fields[3]) == 10 and fields[3][4] == "-" else None
    except ValueError:
        day = None
    if day is None:
        return "invalid", None
    nums = []
    for f in fields[4:]:
        if f == "":
            nums.append(None)
        elif f.lstrip("+-").isdigit() and f.lstrip("+-") == f[1:] if f[0] in "+-" else f.isdigit():
            nums.append(int(f))
        else:
            return "invalid", None
    return "valid", (fields[0], fields[1], fields[2], day.to_pydatetime(), *nums)


def test_whole_numbers_are_read_by_value(spark):
    texts = ["1.5E+06", "12.5", " 12.0", "1e3", "", "n/a", None, "99999999999999999999", "-3"]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    found = [r.n for r in df.select("i", text_to_whole("t").alias("n")).orderBy("i").collect()]
    assert found == [1500000, None, 12, 1000, 0, None, None, None, -3]


def test_tiny_fractions_are_not_whole(spark):
    texts = ["1e-30", "-1E-25", "0", "0.000", "0e5", "-0", "7.0"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    assert [r[0] for r in rows.orderBy("i").select(text_to_whole("t")).collect()] == [None, None, 0, 0, 0, 0, 7]


def test_doubling_time_tells_times_of_one_day_apart(spark):
    import datetime as dt

    from panelkit.plans.epidemic import doubling_time

    hours = [(0, "5"), (12, "10"), (36, "25")]
    rows = [("Asia", "Oz", dt.datetime(2021, 3, 1) + dt.timedelta(hours=h), n) for h, n in hours]
    found = doubling_time(spark.createDataFrame(rows, "continent string, location string, date timestamp_ntz, total_cases string"))
    assert [r["doubling_days"] for r in found.orderBy("date").collect()] == [None, 0, 1]
