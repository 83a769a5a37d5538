import datetime as dt

from pyspark.sql import functions as F

from panelkit.plans import vaccination as V
from tests.compare import assert_same_rows


def test_progress_matches_reference_sql(spark, sf001):
    assert_same_rows(V.covid_vaccination_progress(spark, sf001), sf001, V.VACCINATION_PROGRESS_SQL)


def test_progress_on_odd_rows(spark, odd):
    assert_same_rows(V.covid_vaccination_progress(spark, odd), odd, V.VACCINATION_PROGRESS_SQL)


def test_staged_matches_reference_sql_and_reruns(spark, sf001):
    first = V.covid_vaccination_staged(spark, sf001)
    assert_same_rows(first, sf001, V.VACCINATION_STAGED_SQL)
    n = first.count()
    again = V.covid_vaccination_staged(spark, sf001)
    assert again.count() == n


def test_view_matches_and_replaces(spark, sf001):
    assert_same_rows(V.covid_vaccination_view(spark, sf001), sf001, V.VACCINATION_VIEW_SQL)
    assert_same_rows(V.covid_vaccination_view(spark, sf001), sf001, V.VACCINATION_VIEW_SQL)


def _d(s):
    return dt.datetime.fromisoformat(s)


def test_hand_made_rows(spark):
    deaths = spark.createDataFrame(
        [
            ("North", "United States", _d("2021-01-01"), 1000.0),
            ("North", "United States", _d("2021-01-02"), 1000.0),
            ("North", "United States", _d("2021-01-03"), 1000.0),
            ("North", "Canada", _d("2021-01-01"), 500.0),
            ("North", "Canada", _d("2021-01-02"), 500.0),
            ("South", "Atoll", _d("2021-01-01"), None),
            (None, "North", _d("2021-01-03"), 1500.0),
        ],
        "continent string, location string, date timestamp_ntz, population double",
    )
    vacc = spark.createDataFrame(
        [
            ("United States", _d("2021-01-01"), None),
            ("United States", _d("2021-01-02"), "100"),
            ("United States", _d("2021-01-03"), None),
            ("Canada", _d("2020-12-31"), "99"),
            ("Canada", _d("2021-01-02"), "10"),
            ("Canada", _d("2021-01-02"), " 15 "),
            ("North", _d("2021-01-03"), "125"),
        ],
        "location string, date timestamp_ntz, new_vaccinations string",
    )
    out = V.vaccination_progress(deaths, vacc).orderBy("location", "date", "new_vaccinations").collect()
    got = [(r.location, r.rolling_total_vaccinations, r.population_vaccination_percentage) for r in out]
    assert got == [
        ("Canada", 25.0, 5.0),
        ("Canada", 25.0, 5.0),
        ("United States", None, None),
        ("United States", 100.0, 10.0),
        ("United States", 100.0, 10.0),
    ]
    # The running total's last value equals the location's sum over the joined rows.
    last = V.vaccination_progress(deaths, vacc).groupBy("location").agg(
        F.max("rolling_total_vaccinations").alias("m")
    )
    assert {r.location: r.m for r in last.collect()} == {"Canada": 25.0, "United States": 100.0}


def test_plan_has_no_python_and_windows_over_steps(spark, sf001):
    df = V.covid_vaccination_progress(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "CartesianProduct" not in plan


def test_timeline_queries_match_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_rows(V.covid_joined(spark, base), base, V.COVID_JOINED_SQL)
        assert_same_rows(V.covid_unmatched_vaccinations(spark, base), base, V.UNMATCHED_VACCINATIONS_SQL)
        assert_same_rows(V.covid_first_vaccination_date(spark, base), base, V.FIRST_VACCINATION_DATE_SQL)
        assert_same_rows(V.covid_vaccination_milestones(spark, base), base, V.VACCINATION_MILESTONES_SQL)
        assert_same_rows(V.covid_vaccination_latest(spark, base), base, V.VACCINATION_LATEST_SQL)


def test_vaccination_by_continent_matches_reference_sql(spark, sf001, odd):
    for base in (sf001, odd):
        assert_same_rows(V.covid_vaccination_by_continent(spark, base), base, V.VACCINATION_BY_CONTINENT_SQL)


def test_continent_total_is_the_sum_of_carried_country_totals(spark, sf001):
    progress = V.covid_vaccination_progress(spark, sf001).toPandas()
    by_continent = V.covid_vaccination_by_continent(spark, sf001).toPandas()
    last = progress.sort_values("date").groupby(["continent", "location"]).rolling_total_vaccinations.last()
    want = last.groupby(level="continent").sum(min_count=1)
    got = by_continent.sort_values("date").groupby("continent").rolling_total_vaccinations.last()
    for continent, total in want.items():
        assert abs(got[continent] - total) <= 1e-6 * max(1.0, abs(total))


def test_three_forms_agree_on_whole_number_rows(spark, sf001):
    # Progress computed directly, through the typed staging table and through the view
    # agree on the shared columns wherever the measures are whole numbers (the staged
    # form stores decimal(18,0)).
    cols = ["location", "date", "rolling_total_vaccinations"]
    direct = V.covid_vaccination_progress(spark, sf001)
    whole = direct.filter(
        (F.col("rolling_total_vaccinations") == F.round("rolling_total_vaccinations"))
        & (F.col("population") == F.round("population"))
    ).select(*cols)
    staged = V.covid_vaccination_staged(spark, sf001).select(
        "location", "date", F.col("rolling_total_vaccinations").cast("double").alias("rolling_total_vaccinations")
    )
    view = V.covid_vaccination_view(spark, sf001).select(*cols)
    assert whole.count() > 0
    assert whole.exceptAll(staged).count() == 0
    assert whole.exceptAll(view).count() == 0
    assert view.count() == direct.count() == staged.count()
