import pytest
from pyspark.sql import functions as F

from panelkit.plans import epidemic as E
from tests.compare import assert_same_rows

CASES = [
    (E.covid_country_series, E.COUNTRY_SERIES_SQL),
    (E.covid_death_percentage, E.DEATH_PERCENTAGE_SQL),
    (E.covid_infection_percentage, E.INFECTION_PERCENTAGE_SQL),
    (E.covid_location_search, E.LOCATION_SEARCH_SQL),
    (E.covid_peak_infection, E.PEAK_INFECTION_SQL),
    (E.covid_peak_infection_numeric, E.PEAK_INFECTION_NUMERIC_SQL),
    (E.covid_deaths_by_country, E.DEATHS_BY_COUNTRY_SQL),
    (E.covid_deaths_by_continent, E.DEATHS_BY_CONTINENT_SQL),
    (E.covid_deaths_by_aggregate, E.DEATHS_BY_AGGREGATE_SQL),
    (E.covid_continent_death_totals, E.CONTINENT_DEATH_TOTALS_SQL),
    (E.covid_deaths_per_million, E.DEATHS_PER_MILLION_SQL),
    (E.covid_top_locations_by_continent, E.TOP_LOCATIONS_BY_CONTINENT_SQL),
    (E.covid_global_daily, E.GLOBAL_DAILY_SQL),
    (E.covid_global_total, E.GLOBAL_TOTAL_SQL),
    (E.covid_global_case_fatality, E.GLOBAL_CASE_FATALITY_SQL),
    (E.covid_case_fatality_by_continent, E.CASE_FATALITY_BY_CONTINENT_SQL),
    (E.covid_aggregate_reconciliation, E.AGGREGATE_RECONCILIATION_SQL),
    (E.covid_series_consistency, E.SERIES_CONSISTENCY_SQL),
    (E.covid_panel_gaps, E.PANEL_GAPS_SQL),
    (E.covid_duplicate_panel_keys, E.DUPLICATE_PANEL_KEYS_SQL),
    (E.covid_rolling_7day_cases, E.ROLLING_7DAY_CASES_SQL),
    (E.covid_weekly_summary, E.WEEKLY_SUMMARY_SQL),
    (E.covid_peak_day, E.PEAK_DAY_SQL),
    (E.covid_doubling_time, E.DOUBLING_TIME_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, sf001, odd, job, sql):
    assert_same_rows(job(spark, sf001), sf001, sql)
    assert_same_rows(job(spark, odd), odd, sql)


FILTERED = [
    (E.covid_infection_percentage, E.INFECTION_PERCENTAGE_SQL),
    (E.covid_peak_infection, E.PEAK_INFECTION_SQL),
    (E.covid_deaths_by_country, E.DEATHS_BY_COUNTRY_SQL),
    (E.covid_global_daily, E.GLOBAL_DAILY_SQL),
    (E.covid_global_total, E.GLOBAL_TOTAL_SQL),
]


@pytest.mark.parametrize("job,sql", FILTERED, ids=[c[0].__name__ for c in FILTERED])
def test_location_pattern_keeps_matching_countries_only(spark, sf001, job, sql):
    matching = sql.replace("continent IS NOT NULL", "continent IS NOT NULL AND location ILIKE '%KA%'")
    found = job(spark, sf001, pattern="%KA%")
    assert_same_rows(found, sf001, matching)
    assert found.exceptAll(job(spark, sf001)).count() or 0 < found.count() < job(spark, sf001).count()


@pytest.mark.parametrize(
    "report,keys",
    [
        (E.country_series, ["location", "date"]),
        (E.infection_percentage, ["location", "date"]),
        (E.peak_infection, ["-max_population_infection_percentage"]),
        (E.deaths_by_country, ["-total_death_count"]),
        (E.deaths_per_million, ["-deaths_per_million"]),
        (E.global_daily, ["date"]),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_rows_come_in_order_across_partitions(spark, report, keys):
    panel = spark.range(900).selectExpr(
        "'Asia' as continent", "concat('c', id * 7 % 45) as location", "timestamp_ntz'2021-01-01' + make_dt_interval(int(id * 11 % 20)) as date",
        "if(id % 45 = 3, null, 1000.0D) as population", "string(id * 37 % 997) as total_cases", "if(id % 45 = 4, null, string(id * 17 % 499)) as total_deaths",
        "double(id % 5) as new_cases", "double(id % 3) as new_deaths",
    )
    # Small partitions aren't merged here, so the order has to hold from one to the next.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = report(panel).withColumn("partition", F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r["partition"] for r in rows}) > 1
    if keys[0].startswith("-"):
        values = [r[keys[0][1:]] for r in rows]
        known = [v for v in values if v is not None]
        assert 43 <= len(known) < len(values) and known == sorted(known, reverse=True) and values[: len(known)] == known
    else:
        values = [tuple(r[k] for k in keys) for r in rows]
        assert len(values) >= 20 and values == sorted(values)
