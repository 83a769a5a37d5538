"""Exploration of the location-by-day epidemic panel.

Inputs: ``covid_deaths`` (one row per location and day; a null continent marks the
pre-aggregated world/continent/income-group rows) and ``covid_vaccinations``.
Cumulative counts are stored as text and read with ``panelkit.functions`` rules.

Every grouped result here is a hash aggregate with map-side partial aggregation, so a
location or date holding a large share of rows is combined before the shuffle.
Windows run only over per-(location, day) pre-aggregates, whose size per location is
bounded by the calendar rather than by the number of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import (
    like_ignore_case,
    percentage,
    ratio,
    text_to_number,
    text_to_whole,
)
from panelkit.operators.running import join_on_keys, trailing_average
from panelkit.plans.sqltext import sql_number, sql_pct, sql_whole
from panelkit.plans.vaccination import country_rows
from panelkit.sources import load_table


def _deaths(spark: SparkSession, base_dir: str) -> DataFrame:
    return load_table(spark, base_dir, "covid_deaths")


def matching_countries(deaths: DataFrame, pattern: str | None = None) -> DataFrame:
    """Country rows, or only those whose location matches a LIKE pattern, ignoring case."""
    rows = country_rows(deaths)
    return rows if pattern is None else rows.filter(like_ignore_case("location", pattern))


# -- daily series ---------------------------------------------------------------------

def country_series(deaths: DataFrame) -> DataFrame:
    """Each country's daily series, by location and date."""
    return (
        country_rows(deaths)
        .select("location", "date", "total_cases", "new_cases", "total_deaths", "population")
        .orderBy("location", "date")
    )


COUNTRY_SERIES_SQL = """
SELECT location, date, total_cases, new_cases, total_deaths, population
FROM covid_deaths WHERE continent IS NOT NULL
"""


def death_percentage(deaths: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases per country and day (likelihood of dying)."""
    pct = percentage(text_to_number("total_deaths"), text_to_number("total_cases"))
    return (
        country_rows(deaths)
        .select("location", "date", "total_cases", "total_deaths", pct.alias("death_percentage"))
        .orderBy("location", "date")
    )


DEATH_PERCENTAGE_SQL = f"""
SELECT location, date, total_cases, total_deaths,
       {sql_pct(sql_number('total_deaths'), sql_number('total_cases'))} AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL
"""


def location_search(deaths: DataFrame, pattern: str) -> DataFrame:
    """Death percentage for countries whose name matches a LIKE pattern, ignoring case."""
    return death_percentage(deaths).filter(like_ignore_case("location", pattern))


DEFAULT_SEARCH_PATTERN = "%ka%"

LOCATION_SEARCH_SQL = f"""
SELECT * FROM ({DEATH_PERCENTAGE_SQL}) WHERE location ILIKE '{DEFAULT_SEARCH_PATTERN}'
"""


def infection_shares(deaths: DataFrame, pattern: str | None = None) -> DataFrame:
    """Cumulative cases as a percentage of population per country and day, in any order."""
    pct = percentage(text_to_number("total_cases"), "population")
    return matching_countries(deaths, pattern).select(
        "location", "date", "population", "total_cases",
        pct.alias("population_infection_percentage"),
    )


def infection_percentage(deaths: DataFrame, pattern: str | None = None) -> DataFrame:
    """Cumulative cases as a percentage of population, by country and day."""
    return infection_shares(deaths, pattern).orderBy("location", "date")


INFECTION_PERCENTAGE_SQL = f"""
SELECT location, date, population, total_cases,
       {sql_pct(sql_number('total_cases'), 'population')} AS population_infection_percentage
FROM covid_deaths WHERE continent IS NOT NULL
"""


# -- peaks and rankings ----------------------------------------------------------------

def peak_infection(deaths: DataFrame, numeric_count: bool = False, pattern: str | None = None) -> DataFrame:
    """Countries ranked by their highest share of population infected.

    ``highest_infection_count`` compares the stored text (so '9' beats '100') unless
    ``numeric_count`` is set, in which case counts compare as whole numbers.
    """
    share = ratio(text_to_number("total_cases"), "population")
    if numeric_count:
        count = F.max(text_to_number("total_cases")).cast("bigint")
    else:
        count = F.max("total_cases")
    return (
        matching_countries(deaths, pattern)
        .groupBy("location", "population")
        .agg(
            count.alias("highest_infection_count"),
            (F.max(share) * F.lit(100.0)).alias("max_population_infection_percentage"),
        )
        .orderBy(F.desc_nulls_last("max_population_infection_percentage"))
    )


PEAK_INFECTION_SQL = f"""
SELECT location, population, max(total_cases) AS highest_infection_count,
       max(CAST({sql_number('total_cases')} AS DOUBLE) / NULLIF(population, 0)) * 100
         AS max_population_infection_percentage
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY location, population
"""

PEAK_INFECTION_NUMERIC_SQL = f"""
SELECT location, population,
       CAST(max({sql_number('total_cases')}) AS BIGINT) AS highest_infection_count,
       max(CAST({sql_number('total_cases')} AS DOUBLE) / NULLIF(population, 0)) * 100
         AS max_population_infection_percentage
FROM covid_deaths WHERE continent IS NOT NULL
GROUP BY location, population
"""


def _max_deaths():
    return F.max(text_to_whole("total_deaths"))


def deaths_by_country(deaths: DataFrame, pattern: str | None = None) -> DataFrame:
    """Countries ranked by their highest cumulative death count."""
    return (
        matching_countries(deaths, pattern)
        .groupBy("location")
        .agg(_max_deaths().try_cast("int").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"))
    )


DEATHS_BY_COUNTRY_SQL = f"""
SELECT location, CAST(max({sql_whole('total_deaths')}) AS INTEGER) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
"""


def deaths_by_continent(deaths: DataFrame) -> DataFrame:
    """Per continent, the largest single-country cumulative death count (not a sum)."""
    return (
        country_rows(deaths)
        .groupBy("continent")
        .agg(_max_deaths().try_cast("int").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"))
    )


DEATHS_BY_CONTINENT_SQL = f"""
SELECT continent, CAST(max({sql_whole('total_deaths')}) AS INTEGER) AS total_death_count
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent
"""


def deaths_by_aggregate(deaths: DataFrame) -> DataFrame:
    """Pre-aggregated locations ranked by their highest cumulative death count."""
    return (
        deaths.filter(F.col("continent").isNull())
        .groupBy("location")
        .agg(_max_deaths().try_cast("int").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"))
    )


DEATHS_BY_AGGREGATE_SQL = f"""
SELECT location, CAST(max({sql_whole('total_deaths')}) AS INTEGER) AS total_death_count
FROM covid_deaths WHERE continent IS NULL GROUP BY location
"""


def continent_death_totals(deaths: DataFrame) -> DataFrame:
    """Per continent, the sum of its countries' peak cumulative death counts."""
    peaks = (
        country_rows(deaths)
        .groupBy("continent", "location")
        .agg(_max_deaths().alias("peak"))
    )
    return (
        peaks.groupBy("continent")
        .agg(F.sum("peak").cast("bigint").alias("total_death_count"))
        .orderBy(F.desc_nulls_last("total_death_count"))
    )


CONTINENT_DEATH_TOTALS_SQL = f"""
SELECT continent, CAST(sum(peak) AS BIGINT) AS total_death_count FROM (
  SELECT continent, location, max({sql_whole('total_deaths')}) AS peak
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent, location
) GROUP BY continent
"""


def deaths_per_million(deaths: DataFrame) -> DataFrame:
    """Countries ranked by highest cumulative deaths per million inhabitants."""
    per_location = country_rows(deaths).groupBy("location").agg(
        F.max("population").alias("population"),
        _max_deaths().alias("total_death_count"),
    )
    return (
        per_location.withColumn(
            "deaths_per_million",
            ratio("total_death_count", "population") * F.lit(1000000.0),
        )
        .select("location", "population", "total_death_count", "deaths_per_million")
        .orderBy(F.desc_nulls_last("deaths_per_million"))
    )


DEATHS_PER_MILLION_SQL = f"""
SELECT location, population, total_death_count,
       CAST(total_death_count AS DOUBLE) / NULLIF(population, 0) * 1000000
         AS deaths_per_million
FROM (
  SELECT location, max(population) AS population,
         max({sql_whole('total_deaths')}) AS total_death_count
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location
)
"""


def top_locations_by_continent(deaths: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` countries of each continent with most deaths per million; ties share a
    rank and ties at the boundary are all kept.  The ranking window runs over one row
    per (continent, location)."""
    pairs = country_rows(deaths).groupBy("continent", "location").agg(
        F.max("population").alias("_pop"), _max_deaths().alias("_deaths")
    )
    scored = pairs.select(
        "continent",
        "location",
        (ratio("_deaths", "_pop") * F.lit(1000000.0)).alias("deaths_per_million"),
    ).filter(F.col("deaths_per_million").isNotNull())
    w = Window.partitionBy("continent").orderBy(F.desc("deaths_per_million"))
    return scored.withColumn("rank", F.rank().over(w)).filter(F.col("rank") <= k)


TOP_LOCATIONS_BY_CONTINENT_SQL = f"""
SELECT continent, location, deaths_per_million,
       CAST(rank() OVER (PARTITION BY continent ORDER BY deaths_per_million DESC) AS INTEGER) AS rank
FROM (
  SELECT continent, location,
         CAST(max({sql_whole('total_deaths')}) AS DOUBLE) / NULLIF(max(population), 0) * 1000000
           AS deaths_per_million
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent, location
) WHERE deaths_per_million IS NOT NULL
QUALIFY rank <= 5
"""


# -- world totals ----------------------------------------------------------------------

def _sums(df: DataFrame, *keys: str) -> DataFrame:
    grouped = df.groupBy(*keys) if keys else df
    return grouped.agg(
        F.sum("new_cases").alias("total_cases"), F.sum("new_deaths").alias("total_deaths")
    )


def global_daily(deaths: DataFrame, pattern: str | None = None) -> DataFrame:
    """World new cases and deaths per day from country rows, with the cases-to-deaths
    percentage as the source computes it (cases / deaths * 100)."""
    return (
        _sums(matching_countries(deaths, pattern), "date")
        .withColumn("death_percentage", percentage("total_cases", "total_deaths"))
        .orderBy("date")
    )


GLOBAL_DAILY_SQL = f"""
SELECT date, sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       {sql_pct('sum(new_cases)', 'sum(new_deaths)')} AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date
"""


def global_total(deaths: DataFrame, pattern: str | None = None) -> DataFrame:
    """World totals over all days from country rows, as exactly one row."""
    return _sums(matching_countries(deaths, pattern)).withColumn(
        "death_percentage", percentage("total_cases", "total_deaths")
    )


GLOBAL_TOTAL_SQL = f"""
SELECT sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       {sql_pct('sum(new_cases)', 'sum(new_deaths)')} AS death_percentage
FROM covid_deaths WHERE continent IS NOT NULL
"""


def global_case_fatality(deaths: DataFrame) -> DataFrame:
    """World new cases and deaths per day with deaths as a percentage of cases."""
    return (
        _sums(country_rows(deaths), "date")
        .withColumn("case_fatality_percentage", percentage("total_deaths", "total_cases"))
        .orderBy("date")
    )


GLOBAL_CASE_FATALITY_SQL = f"""
SELECT date, sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       {sql_pct('sum(new_deaths)', 'sum(new_cases)')} AS case_fatality_percentage
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY date
"""


def case_fatality_by_continent(deaths: DataFrame) -> DataFrame:
    """Deaths as a percentage of cases per continent over the whole period."""
    return _sums(country_rows(deaths), "continent").withColumn(
        "case_fatality_percentage", percentage("total_deaths", "total_cases")
    )


CASE_FATALITY_BY_CONTINENT_SQL = f"""
SELECT continent, sum(new_cases) AS total_cases, sum(new_deaths) AS total_deaths,
       {sql_pct('sum(new_deaths)', 'sum(new_cases)')} AS case_fatality_percentage
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY continent
"""


def aggregate_reconciliation(deaths: DataFrame) -> DataFrame:
    """Pre-aggregated daily new cases of each continent and the world against the sum
    of their country rows.  Aggregate rows are null-continent rows named 'World' or
    after a continent that occurs on country rows."""
    countries = country_rows(deaths)
    by_continent = countries.groupBy("continent", "date").agg(F.sum("new_cases").alias("_s"))
    world = by_continent.groupBy("date").agg(F.sum("_s").alias("_s"))
    expected = by_continent.select(F.col("continent").alias("location"), "date", "_s").unionByName(
        world.select(F.lit("World").alias("location"), "date", "_s")
    )
    names = countries.select(F.col("continent").alias("location")).distinct().unionByName(
        countries.sparkSession.range(1).select(F.lit("World").alias("location"))
    )
    reported = (
        deaths.filter(F.col("continent").isNull())
        .join(names, "location", "left_semi")
        .groupBy("location", "date")
        .agg(F.sum("new_cases").alias("reported_new_cases"))
    )
    summed = F.coalesce(F.col("_s"), F.lit(0.0))
    return reported.join(expected, ["location", "date"], "left").select(
        "location",
        "date",
        "reported_new_cases",
        summed.alias("summed_new_cases"),
        (F.col("reported_new_cases") - summed).alias("difference"),
    )


AGGREGATE_RECONCILIATION_SQL = """
WITH countries AS (SELECT * FROM covid_deaths WHERE continent IS NOT NULL),
names AS (SELECT DISTINCT continent AS location FROM countries UNION SELECT 'World'),
reported AS (
  SELECT location, date, sum(new_cases) AS reported_new_cases
  FROM covid_deaths WHERE continent IS NULL AND location IN (SELECT location FROM names)
  GROUP BY location, date
),
expected AS (
  SELECT continent AS location, date, sum(new_cases) AS s FROM countries GROUP BY continent, date
  UNION ALL
  SELECT 'World', date, sum(new_cases) FROM countries GROUP BY date
)
SELECT r.location, r.date, r.reported_new_cases, coalesce(e.s, 0) AS summed_new_cases,
       r.reported_new_cases - coalesce(e.s, 0) AS difference
FROM reported r LEFT JOIN expected e ON r.location = e.location AND r.date = e.date
"""


# -- series checks ----------------------------------------------------------------------

def series_consistency(deaths: DataFrame) -> DataFrame:
    """Days where a location's cumulative cases fall, or disagree with new cases."""
    daily = (
        deaths.groupBy("location", "date")
        .agg(
            F.max(text_to_number("total_cases")).alias("total_cases"),
            F.max("new_cases").alias("new_cases"),
        )
        .filter(F.col("total_cases").isNotNull())
    )
    w = Window.partitionBy("location").orderBy("date")
    with_prev = daily.select(
        "location",
        "date",
        F.lag("date").over(w).alias("previous_date"),
        F.lag("total_cases").over(w).alias("previous_total_cases"),
        "total_cases",
        "new_cases",
    ).filter(F.col("previous_date").isNotNull())
    issue = F.when(F.col("total_cases") < F.col("previous_total_cases"), F.lit("decrease")).when(
        F.col("new_cases").isNotNull()
        & (F.col("new_cases") != F.col("total_cases") - F.col("previous_total_cases")),
        F.lit("mismatch"),
    )
    return with_prev.withColumn("issue", issue).filter(F.col("issue").isNotNull())


SERIES_CONSISTENCY_SQL = f"""
WITH daily AS (
  SELECT location, date, max({sql_number('total_cases')}) AS total_cases,
         max(new_cases) AS new_cases
  FROM covid_deaths GROUP BY location, date
  HAVING max({sql_number('total_cases')}) IS NOT NULL
), prev AS (
  SELECT location, date,
         lag(date) OVER (PARTITION BY location ORDER BY date) AS previous_date,
         lag(total_cases) OVER (PARTITION BY location ORDER BY date) AS previous_total_cases,
         total_cases, new_cases
  FROM daily
)
SELECT *, CASE WHEN total_cases < previous_total_cases THEN 'decrease'
               WHEN new_cases IS NOT NULL AND new_cases <> total_cases - previous_total_cases
               THEN 'mismatch' END AS issue
FROM prev
WHERE previous_date IS NOT NULL
  AND (total_cases < previous_total_cases
       OR (new_cases IS NOT NULL AND new_cases <> total_cases - previous_total_cases))
"""


def panel_gaps(deaths: DataFrame) -> DataFrame:
    """Runs of missing calendar days inside each location's reported series."""
    days = deaths.select("location", F.to_date("date").alias("day")).distinct()
    w = Window.partitionBy("location").orderBy("day")
    nxt = days.withColumn("_next", F.lead("day").over(w))
    gap = F.datediff("_next", "day") - 1
    return nxt.filter(gap > 0).select(
        "location",
        F.date_add("day", 1).alias("gap_start"),
        F.date_sub("_next", 1).alias("gap_end"),
        gap.cast("int").alias("missing_days"),
    )


PANEL_GAPS_SQL = """
WITH days AS (SELECT DISTINCT location, CAST(date AS DATE) AS day FROM covid_deaths),
nxt AS (SELECT location, day, lead(day) OVER (PARTITION BY location ORDER BY day) AS nd FROM days)
SELECT location, CAST(day + 1 AS DATE) AS gap_start, CAST(nd - 1 AS DATE) AS gap_end,
       CAST(nd - day - 1 AS INTEGER) AS missing_days
FROM nxt WHERE nd - day > 1
"""


def duplicate_panel_keys(deaths: DataFrame) -> DataFrame:
    """(location, date) keys occurring more than once, with how many distinct rows.

    Exact copies are first combined by a group-by on every column (map-side), so a
    key repeated very many times never travels as individual rows.
    """
    cols = deaths.columns
    distinct_rows = deaths.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    return (
        distinct_rows.groupBy("location", "date")
        .agg(
            F.sum("_copies").alias("row_count"),
            F.count(F.lit(1)).alias("distinct_rows"),
        )
        .filter(F.col("row_count") > 1)
    )


DUPLICATE_PANEL_KEYS_SQL = """
SELECT location, date, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows
FROM (SELECT *, count(*) AS n FROM covid_deaths GROUP BY ALL)
GROUP BY location, date HAVING sum(n) > 1
"""


def rolling_7day_cases(deaths: DataFrame) -> DataFrame:
    """Seven-day trailing average of new cases per country row."""
    rows = country_rows(deaths).select("location", "date", "new_cases")
    return trailing_average(
        rows, "new_cases", ["location"], F.to_date("date"), 7, "new_cases_7day_avg"
    ).select("location", "date", "new_cases", "new_cases_7day_avg")


ROLLING_7DAY_CASES_SQL = """
WITH c AS (SELECT location, date, new_cases, CAST(date AS DATE) AS day
           FROM covid_deaths WHERE continent IS NOT NULL),
s AS (SELECT location, day, sum(new_cases) AS s, count(new_cases) AS n FROM c GROUP BY location, day),
w AS (SELECT a.location, a.day, sum(b.s) / NULLIF(sum(b.n), 0) AS avg7
      FROM s a JOIN s b ON a.location = b.location AND b.day BETWEEN a.day - 6 AND a.day
      GROUP BY a.location, a.day)
SELECT c.location, c.date, c.new_cases, w.avg7 AS new_cases_7day_avg
FROM c JOIN w ON c.location = w.location AND c.day = w.day
"""


def weekly_summary(deaths: DataFrame) -> DataFrame:
    """New cases and deaths per country and calendar week starting Monday."""
    week = F.to_date(F.date_trunc("week", F.col("date")))
    return (
        country_rows(deaths)
        .groupBy("location", week.alias("week_start"))
        .agg(
            F.sum("new_cases").alias("new_cases"),
            F.sum("new_deaths").alias("new_deaths"),
            F.count_distinct(F.to_date("date")).cast("int").alias("days_reported"),
        )
    )


WEEKLY_SUMMARY_SQL = """
SELECT location, CAST(date_trunc('week', date) AS DATE) AS week_start,
       sum(new_cases) AS new_cases, sum(new_deaths) AS new_deaths,
       CAST(count(DISTINCT CAST(date AS DATE)) AS INTEGER) AS days_reported
FROM covid_deaths WHERE continent IS NOT NULL GROUP BY 1, 2
"""


def peak_day(deaths: DataFrame) -> DataFrame:
    """For each country, the earliest day with its most new cases, and that count."""
    best = F.min(
        F.when(
            F.col("new_cases").isNotNull(),
            F.struct((-F.col("new_cases")).alias("neg"), F.col("date").alias("d")),
        )
    )
    return (
        country_rows(deaths)
        .groupBy("location")
        .agg(best.alias("_b"))
        .select(
            "location",
            F.col("_b.d").alias("peak_date"),
            (-F.col("_b.neg")).alias("peak_new_cases"),
        )
    )


PEAK_DAY_SQL = """
WITH c AS (SELECT * FROM covid_deaths WHERE continent IS NOT NULL),
m AS (SELECT location, max(new_cases) AS peak FROM c GROUP BY location)
SELECT m.location,
       (SELECT min(date) FROM c WHERE c.location = m.location AND c.new_cases = m.peak) AS peak_date,
       m.peak AS peak_new_cases
FROM m
"""


def daily_cases_quantiles(deaths: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of each country's daily new cases.

    ``percentile_approx`` keeps a mergeable sketch per group, so it aggregates map-side
    and its rank error is at most 1/``accuracy`` of the group size.
    """
    q = F.percentile_approx("new_cases", [0.5, 0.9, 0.99], accuracy)
    return (
        country_rows(deaths)
        .groupBy("location")
        .agg(F.count("new_cases").alias("value_count"), q.alias("_q"))
        .filter(F.col("value_count") > 0)
        .select(
            "location",
            "value_count",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )


def doubling_time(deaths: DataFrame) -> DataFrame:
    """For each country row with positive cumulative cases, days since the latest
    earlier row whose count was at most half of it.

    The answer depends only on the distinct (location, day, count) points, so repeated
    rows are collapsed first by a distributed distinct (combined map-side).  The search
    then runs per location over those points: one small pandas frame per location,
    bounded by the number of days times the distinct counts reported per day, never
    by the row count.  Answers are joined back to every positive row.
    """
    rows = country_rows(deaths).select(
        "location", "date", text_to_number("total_cases").alias("total_cases")
    )
    points = rows.filter(F.col("total_cases").isNotNull()).select("location", "date", "total_cases").distinct()

    def search(pdf):
        import numpy as np
        import pandas as pd

        day_min = pdf.groupby("date", sort=True)["total_cases"].min()
        times = day_min.index.to_numpy(dtype="datetime64[us]")
        days = times.astype("datetime64[D]")
        mins = day_min.to_numpy(dtype="float64")
        asked = pdf[pdf["total_cases"] > 0]
        pos = np.searchsorted(times, asked["date"].to_numpy(dtype="datetime64[us]"), side="left")
        gaps = []
        for i, tc in zip(pos, asked["total_cases"].to_numpy(dtype="float64")):
            hits = np.nonzero(mins[:i] * 2.0 <= tc)[0]
            gaps.append(int((days[i] - days[hits[-1]]).astype(int)) if hits.size else None)
        return pd.DataFrame(
            {
                "location": asked["location"].astype("object"),
                "date": asked["date"].astype("datetime64[us]"),
                "total_cases": asked["total_cases"].astype("float64"),
                "doubling_days": pd.Series(gaps, index=asked.index, dtype="Int32"),
            }
        )

    answers = points.groupBy("location").applyInPandas(
        search,
        "location string, date timestamp_ntz, total_cases double, doubling_days int",
    )
    positive = rows.filter(F.col("total_cases") > 0)
    return join_on_keys(positive, answers, ["location", "date", "total_cases"]).select(
        "location", "date", "total_cases", "doubling_days"
    )


DOUBLING_TIME_SQL = f"""
WITH c AS (SELECT location, date, {sql_number('total_cases')} AS tc
           FROM covid_deaths WHERE continent IS NOT NULL)
SELECT a.location, a.date, a.tc AS total_cases,
       CAST((SELECT date_diff('day', CAST(max(b.date) AS DATE), CAST(a.date AS DATE))
             FROM c b WHERE b.location = a.location AND b.date < a.date
               AND b.tc IS NOT NULL AND b.tc * 2 <= a.tc) AS INTEGER) AS doubling_days
FROM c a WHERE a.tc > 0
"""


# -- entry points ------------------------------------------------------------------------

def covid_country_series(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's daily series by location and date."""
    return country_series(_deaths(spark, base_dir))


def covid_death_percentage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Deaths as a percentage of cases per country and day."""
    return death_percentage(_deaths(spark, base_dir))


def covid_infection_percentage(spark: SparkSession, base_dir: str, pattern: str | None = None) -> DataFrame:
    """Cases as a percentage of population per country and day."""
    return infection_percentage(_deaths(spark, base_dir), pattern=pattern)


def covid_location_search(spark: SparkSession, base_dir: str, pattern: str = DEFAULT_SEARCH_PATTERN) -> DataFrame:
    """Death percentage for countries matching ``pattern`` (LIKE, ignoring case)."""
    return location_search(_deaths(spark, base_dir), pattern)


def covid_peak_infection(spark: SparkSession, base_dir: str, pattern: str | None = None) -> DataFrame:
    """Countries by highest infected share; the count compared as stored text."""
    return peak_infection(_deaths(spark, base_dir), pattern=pattern)


def covid_peak_infection_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries by highest infected share; the count compared as a number."""
    return peak_infection(_deaths(spark, base_dir), numeric_count=True)


def covid_deaths_by_country(spark: SparkSession, base_dir: str, pattern: str | None = None) -> DataFrame:
    """Countries by highest cumulative death count."""
    return deaths_by_country(_deaths(spark, base_dir), pattern=pattern)


def covid_deaths_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continents by their worst-hit country's cumulative death count."""
    return deaths_by_continent(_deaths(spark, base_dir))


def covid_deaths_by_aggregate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-aggregated locations by highest cumulative death count."""
    return deaths_by_aggregate(_deaths(spark, base_dir))


def covid_continent_death_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Continents by the sum of their countries' peak death counts."""
    return continent_death_totals(_deaths(spark, base_dir))


def covid_deaths_per_million(spark: SparkSession, base_dir: str) -> DataFrame:
    """Countries by highest cumulative deaths per million inhabitants."""
    return deaths_per_million(_deaths(spark, base_dir))


def covid_top_locations_by_continent(spark: SparkSession, base_dir: str, k: int = 5) -> DataFrame:
    """Top ``k`` countries per continent by deaths per million."""
    return top_locations_by_continent(_deaths(spark, base_dir), k)


def covid_global_daily(spark: SparkSession, base_dir: str, pattern: str | None = None) -> DataFrame:
    """World daily totals with the cases-to-deaths percentage."""
    return global_daily(_deaths(spark, base_dir), pattern=pattern)


def covid_global_total(spark: SparkSession, base_dir: str, pattern: str | None = None) -> DataFrame:
    """World totals over all days as one row."""
    return global_total(_deaths(spark, base_dir), pattern=pattern)


def covid_global_case_fatality(spark: SparkSession, base_dir: str) -> DataFrame:
    """World daily totals with deaths as a percentage of cases."""
    return global_case_fatality(_deaths(spark, base_dir))


def covid_case_fatality_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Case fatality percentage per continent over the whole period."""
    return case_fatality_by_continent(_deaths(spark, base_dir))


def covid_aggregate_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pre-aggregated daily new cases against sums of country rows."""
    return aggregate_reconciliation(_deaths(spark, base_dir))


def covid_series_consistency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days where cumulative cases fall or disagree with reported new cases."""
    return series_consistency(_deaths(spark, base_dir))


def covid_panel_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs of missing days inside each location's series."""
    return panel_gaps(_deaths(spark, base_dir))


def covid_duplicate_panel_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeated (location, date) keys: exact repeats versus conflicting reports."""
    return duplicate_panel_keys(_deaths(spark, base_dir))


def covid_rolling_7day_cases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seven-day average of new cases per country row."""
    return rolling_7day_cases(_deaths(spark, base_dir))


def covid_weekly_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Weekly new cases and deaths per country."""
    return weekly_summary(_deaths(spark, base_dir))


def covid_peak_day(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each country's peak day of new cases."""
    return peak_day(_deaths(spark, base_dir))


def covid_daily_cases_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Approximate percentiles of each country's daily new cases."""
    return daily_cases_quantiles(_deaths(spark, base_dir))


def covid_doubling_time(spark: SparkSession, base_dir: str) -> DataFrame:
    """Days each country's cumulative cases took to double."""
    return doubling_time(_deaths(spark, base_dir))
