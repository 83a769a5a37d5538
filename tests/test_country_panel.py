"""The clean country panel, death rates by coverage and report versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from panelkit.plans import country_panel as C
from panelkit.plans import revisions as R
from panelkit.plans.uploads import merged_panel
from panelkit.sources.tables import COVID_DEATHS, COVID_VACCINATIONS
from tests.compare import assert_same_rows


@pytest.mark.parametrize(
    "job,sql",
    [(C.covid_clean_panel, C.CLEAN_PANEL_SQL), (C.covid_deaths_by_coverage, C.DEATHS_BY_COVERAGE_SQL), (C.covid_full_course_milestones, C.FULL_COURSE_MILESTONES_SQL)],
    ids=["panel", "coverage", "milestones"],
)
def test_matches_reference_sql(spark, sf0001, odd, job, sql):
    assert_same_rows(job(spark, sf0001), sf0001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


def test_panel_of_hand_made_reports(spark):
    def day(n, hour=0):
        return dt.datetime(2021, 3, n, hour)

    deaths = [
        ("X1", "Asia", "Oz ", day(1), 50.0, "", None, None, None, None),
        ("X1", "Asia", "Oz", day(2), None, "10", 3.0, "n/a", None, None),
        ("X1", "Asia", "Oz", day(2, 12), 60.0, " 12.0", 3.0, "2", None, None),
        ("X1", "Asia", "Oz", day(5), 50.0, "11", 3.0, "5", None, None),
        ("X2", "Asia", "oz", day(9), 0.0, None, None, None, None, None),
        ("W", None, "World", day(1), 1.0, "9", None, None, None, None),
    ]
    doses = [("X1", "Asia", " Oz", day(n, hour), None, None, None, text) for n, hour, text in [(1, 0, "4"), (1, 9, "6"), (3, 0, "60"), (5, 0, "n/a"), (7, 0, "99")]]
    exports = spark.createDataFrame(deaths * 2, COVID_DEATHS), spark.createDataFrame(doses * 2, COVID_VACCINATIONS)
    panel = C.clean_panel(*exports)
    assert [tuple(r)[2:] for r in panel.orderBy("location", "day").collect()] == [
        (dt.date(2021, 3, 1), 60.0, 0.0, 0.0, None, None, 6.0, 6.0, True),
        (dt.date(2021, 3, 2), 60.0, 12.0, 12.0, 2.0, 2.0, 0.0, 6.0, True),
        (dt.date(2021, 3, 3), 60.0, 12.0, 0.0, 2.0, 0.0, 60.0, 66.0, False),
        (dt.date(2021, 3, 4), 60.0, 12.0, 0.0, 2.0, 0.0, 0.0, 66.0, False),
        (dt.date(2021, 3, 5), 60.0, 12.0, 0.0, 5.0, 3.0, 0.0, 66.0, True),
        (dt.date(2021, 3, 9), 0.0, None, None, None, None, 0.0, 0.0, True),
    ]
    rates = {r["coverage_from"]: tuple(r)[2:5] for r in C.deaths_by_coverage(panel).collect()}
    assert rates == {10: (2, 2.0, 120.0), 100: (3, 3.0, 180.0)}


def test_a_rerun_replaces_the_panel(spark, sf0001):
    first = C.covid_clean_panel(spark, sf0001, "panel_for_test").count()
    C.covid_clean_panel(spark, sf0001, "panel_for_test")
    assert spark.table("panel_for_test").count() == first == spark.table("panel_for_test").select("location", "day").distinct().count()


def test_waves_match_brute_force(spark, sf001):
    panel = C.covid_clean_panel(spark, sf001)
    series = {}
    for r in panel.orderBy("location", "day").collect():
        series.setdefault(r["location"], []).append(r)
    expected = []
    for place, rows in series.items():
        cases, deaths = [r["new_cases"] or 0 for r in rows], [r["new_deaths"] or 0 for r in rows]
        week = [sum(cases[max(0, i - 6) : i + 1]) for i in range(len(rows))]
        waves = []
        for i in (i for i, w in enumerate(week) if w * len(rows) > 7 * sum(cases)):
            if waves and i - waves[-1][1] <= 14:
                waves[-1][1] = i
            else:
                waves.append([i, i])
        for n, (a, b) in enumerate(waves, 1):
            peak = max(range(a, b + 1), key=lambda i: (week[i], -i))
            total, dead, start = sum(cases[a : b + 1]), sum(deaths[a : b + 1]), rows[a]
            share = start["rolling_total_vaccinations"] / start["population"] * 100 if start["population"] else None
            expected.append((place, n, start["day"], rows[b]["day"], rows[peak]["day"], total, dead, dead / total * 100 if total else None, share))
    found = sorted(map(tuple, C.epidemic_waves(panel).collect()))
    assert len({r[0] for r in found}) > 2 and found == sorted(expected)


REPORTS = "location string, date timestamp_ntz, received_at timestamp_ntz, line_no int, file_name string, total_cases long, new_cases double, total_deaths long, new_deaths double"


def test_versions_match_brute_force(spark):
    rng = random.Random(3)
    start = dt.datetime(2022, 1, 1)
    rows = []
    for _ in range(900):  # one location has most reports
        place, hour, line, file = rng.choice("aaaaaab"), rng.randrange(200), rng.randrange(3), rng.choice(["f1", "f2"])
        figures = random.Random(f"{place}{hour}{line}{file}").choice([(1, 1.0, None, None), (2, 1.0, None, None), (2, None, 0, 0.0), (None,) * 4])
        rows.append((place, start, start + dt.timedelta(hours=hour), line, file, *figures))
    expected = []
    for place in "ab":
        latest = {}
        for r in sorted({r for r in rows if r[0] == place}, key=lambda r: r[2:5]):
            latest[r[2]] = r[5:]
        changes = [(at, f) for i, (at, f) in enumerate(latest.items()) if i == 0 or f != list(latest.values())[i - 1]]
        ends = [at for at, _ in changes[1:]] + [None]
        expected += [(place, start, n, at, end, *f) for n, ((at, f), end) in enumerate(zip(changes, ends), 1)]
    versions = R.report_versions(spark.createDataFrame(rows, REPORTS))
    assert sorted(map(tuple, versions.collect()), key=lambda r: (r[0], r[2])) == expected
    for hour in (-1, 0, 57, 300):
        moment = start + dt.timedelta(hours=hour)
        current = [r for r in expected if r[3] <= moment and (r[4] is None or r[4] > moment)]
        assert sorted(map(tuple, R.known_at(versions, moment).collect()), key=str) == sorted(current, key=str)


def test_last_version_is_what_the_merged_panel_holds(spark, sf001):
    versions = R.covid_report_revisions(spark, sf001)
    keys = ["location", "date", *R.FIGURES]
    current = versions.filter("valid_to is null").select(*keys)
    assert current.count() == versions.select("location", "date").distinct().count() > 0
    assert current.exceptAll(merged_panel(spark, sf001).select(*keys)).count() == 0
