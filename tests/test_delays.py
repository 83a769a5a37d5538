"""Delays between cases and deaths, nowcasts, and the tables for charts."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import numpy as np
import pytest

from panelkit.plans import dashboard as B
from panelkit.plans import delays as D
from panelkit.plans.country_panel import clean_country_panel
from panelkit.plans.uploads import merged_panel
from tests.compare import assert_same_rows

PANEL = "location string, day date, total_cases double, new_cases double, total_deaths double, new_deaths double"
VERSIONS = "location string, date timestamp_ntz, valid_from timestamp_ntz, valid_to timestamp_ntz, new_cases double"
SUMMED = "continent string, location string, day date, population double, new_cases double, new_deaths double, new_vaccinations double"


def test_delay_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    rows, expected = [], {}
    for place, n, delay in [("late", 300, 17), ("short", 83, 5), ("just", 84, 0), ("calm", 120, None), ("tiny", 9, None)]:
        cases = np.floor(200 + 150 * np.sin(np.arange(n + 50) / 11) + rng.integers(0, 60, n + 50))
        deaths = np.zeros(n) if delay is None else np.floor(cases[50 - delay : 50 - delay + n] / 10)
        cases = cases[50:]
        total_cases, total_deaths = cases.cumsum(), deaths.cumsum()
        for i in range(n):
            first = i == 0  # totals are unknown on the first day
            figures = (None, None, None, None) if first else (total_cases[i], cases[i], total_deaths[i], deaths[i])
            rows.append((place, dt.date(2021, 1, 1) + dt.timedelta(i), *(None if v is None else float(v) for v in figures)))
        cases[0] = deaths[0] = 0
        week = [[s[max(0, i - 6) : i + 1].sum() for i in range(n)] for s in (cases, deaths)]
        best = None, None
        if n >= 84 and delay is not None:
            fits = [np.corrcoef(week[0][42 - d : n - d], week[1][42:])[0, 1] for d in range(43)]
            best = next(d for d in range(43) if fits[d] >= max(fits) - 1e-9), pytest.approx(max(fits))
        delayed = None if best[0] is None else pytest.approx(total_deaths[-1] / total_cases[-1 - best[0]] * 100)
        expected[place] = (*best, pytest.approx(total_deaths[-1] / total_cases[-1] * 100), delayed)
    found = {r[0]: tuple(r)[1:] for r in D.death_delay(spark.createDataFrame(rows, PANEL)).collect()}
    assert found == expected
    assert found["late"][0] == 17 and found["short"][0] is None


def test_nowcast_matches_brute_force(spark):
    rng = random.Random(4)
    start = dt.datetime(2022, 1, 1)
    rows, histories = [], {}
    for place in ("a", "b", "c"):
        for n in range(-2, 30):  # the last dates lie after today
            arrivals = sorted(rng.sample(range(n * 24 - 10, max(n * 24 + 400, 0)), 4))
            arrivals = [start + dt.timedelta(hours=h) for h in arrivals if h <= 28 * 24 + 5]
            counts = [rng.choice([None, 0.0, 5.0, 9.0, 20.0]) for _ in arrivals]
            date = start + dt.timedelta(n)
            histories[place, date] = list(zip(arrivals, counts))
            rows += [(place, date, at, end, c) for at, end, c in zip(arrivals, [*arrivals[1:], None], counts)]
    today = max(r[2] for r in rows).date()

    def figure(key, age):
        seen = [c for at, c in histories[key] if at.date() <= key[1].date() + dt.timedelta(age)]
        return seen[-1] if seen else None

    growth = []
    for age in range(14):
        pairs = [(figure(k, age), figure(k, age + 1)) for k in histories if k[1].date() + dt.timedelta(age + 1) <= today]
        before, after = (sum(p[i] for p in pairs if None not in p) for i in (0, 1))
        growth.append(after / before if before > 0 and after > 0 else 1.0)
    expected = {}
    for key, history in histories.items():
        age = (today - key[1].date()).days
        if history and age >= 0:
            count = figure(key, age)
            expected[key] = (age, count, None if count is None else pytest.approx(count * math.prod(growth[age:])))
    found = {tuple(r)[:2]: tuple(r)[2:] for r in D.case_nowcast(spark.createDataFrame(rows, VERSIONS)).collect()}
    assert found == expected and any(g != 1 for g in growth)
    assert D.case_nowcast(spark.createDataFrame([], VERSIONS)).count() == 0


def test_delays_of_exported_tables(spark, sf0001, odd):
    for folder in (sf0001, odd):
        countries = clean_country_panel(spark, folder).select("location").distinct().count()
        assert D.covid_death_delay(spark, folder).count() == countries
        found = D.covid_case_nowcast(spark, folder)
        assert found.count() == found.select("location", "date").distinct().count() > 0


def test_summary_levels_match_brute_force(spark):
    rng = random.Random(6)
    rows = []
    for place, continent, people in [("x", "Asia", 100.0), ("y", "Asia", None), ("z", "Europe", 50.0), ("w", "Africa", None), ("v", "Africa", 0.0)]:
        for n in range(rng.randrange(20, 90)):
            figures = [rng.choice([None, 0.0, 1.0, 7.0]) for _ in range(2)] + [2.0]
            rows.append((continent, place, dt.date(2020, 12, 1) + dt.timedelta(n), people, *figures))
    sums, people = defaultdict(lambda: [0.0, 0.0, 0.0]), defaultdict(dict)
    for continent, place, day, population, *figures in rows:
        for where in [(continent, place), (continent, None), (None, None)]:
            people[where][place] = population
            for when in [(day.year, day.month), (day.year, None), (None, None)]:
                for i, value in enumerate(figures):
                    sums[where + when][i] += value or 0

    def share(a, b):
        return pytest.approx(a / b * 100) if b else None

    expected = {}
    for key, (cases, deaths, doses) in sums.items():
        known = [p for p in people[key[:2]].values() if p is not None]
        total = sum(known) if known else None
        expected[key] = (cases, deaths, doses, total, share(deaths, cases), share(cases, total), share(doses, total))
    found = B.dashboard_summary(spark.createDataFrame(rows, SUMMED)).collect()
    assert {tuple(r)[:4]: tuple(r)[4:] for r in found} == expected and len(found) == len(expected)


def test_summary_includes_received_reports_and_replaces_its_table(spark, sf0001):
    first = B.covid_dashboard_summary(spark, sf0001)
    again = B.covid_dashboard_summary(spark, sf0001)
    assert spark.table("covid_dashboard_summary").count() == first.count() == again.count()
    last = merged_panel(spark, sf0001).filter("continent is not null").selectExpr("max(date) as d").first()["d"]
    assert first.filter(f"location is not null and year = {last.year} and month = {last.month}").count() > 0


def test_filtered_reports_match_reference_sql(spark, sf001, odd):
    assert_same_rows(B.covid_filtered_reports(spark, sf001), sf001, B.FILTERED_REPORTS_SQL)
    assert_same_rows(B.covid_filtered_reports(spark, odd), odd, B.FILTERED_REPORTS_SQL)
    assert [r["report"] for r in B.covid_filtered_reports(spark, odd, "no such place").collect()] == ["covid_global_total"]
