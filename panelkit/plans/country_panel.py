"""One clean daily table per country from the deaths and the vaccinations export.

The exports repeat rows, skip days and let cumulative counts fall.  Here every country has
exactly one row for each day from its first to its last report, and totals never fall.
Rows are combined to one per country and day before anything else, so windows see at most
as many rows of a country as its span has days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import percentage, text_to_number
from panelkit.plans.sqltext import sql_number
from panelkit.plans.vaccination import country_rows, dose_count
from panelkit.sources.catalog import write_snapshot
from panelkit.sources.tables import load_table

KEYS = ["location", "day"]
#: Doses per hundred people from which a coverage group begins.
COVERAGE_FROM = (0, 1, 10, 50, 100)


def clean_panel(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """One row per country and day, without gaps, repeats or falling totals.

    Reports meet on the calendar day and on the location without surrounding spaces.  Of
    several values for a day the greatest counts; totals are carried over days without one,
    and daily figures are the totals' rise.  ``reported`` tells which days the deaths export
    holds.
    """
    place, day = F.trim("location").alias("location"), F.to_date("date").alias("day")
    daily = country_rows(deaths).groupBy(place, day).agg(
        F.max(text_to_number("total_cases")).alias("cases"),
        F.max(text_to_number("total_deaths")).alias("deaths"),
        F.max("continent").alias("continent"),
        F.max("population").alias("population"),
    )
    doses = vaccinations.groupBy(place, day).agg(F.max(dose_count()).alias("doses"))
    countries = daily.groupBy("location").agg(
        F.max("continent").alias("continent"), F.max("population").alias("population"), F.sequence(F.min("day"), F.max("day")).alias("days")
    )
    calendar = countries.select("location", "continent", "population", F.explode("days").alias("day"))
    figures = daily.select(*KEYS, "cases", "deaths", F.lit(True).alias("reported"))
    joined = calendar.join(figures, KEYS, "left").join(doses, KEYS, "left")
    in_order = Window.partitionBy("location").orderBy("day")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = joined.select(
        "continent",
        *KEYS,
        "population",
        F.max("cases").over(so_far).alias("total_cases"),
        F.max("deaths").over(so_far).alias("total_deaths"),
        F.coalesce("doses", F.lit(0.0)).alias("new_vaccinations"),
        F.coalesce("reported", F.lit(False)).alias("reported"),
    )

    def rise(total: str):
        return F.col(total) - F.coalesce(F.lag(total).over(in_order), F.lit(0.0))

    return totals.select(
        "continent",
        *KEYS,
        "population",
        "total_cases",
        rise("total_cases").alias("new_cases"),
        "total_deaths",
        rise("total_deaths").alias("new_deaths"),
        "new_vaccinations",
        F.sum("new_vaccinations").over(so_far).alias("rolling_total_vaccinations"),
        "reported",
    )


def deaths_by_coverage(panel: DataFrame) -> DataFrame:
    """Daily deaths per million people by continent and vaccination coverage.

    ``panel`` is a clean panel; rows without a population above 0 take no part.  Coverage is
    doses per hundred people so far.  Rates divide by person-days, so that large countries
    and long periods weigh by the people exposed.
    """
    coverage = F.col("rolling_total_vaccinations") / F.col("population") * 100
    group = F.lit(COVERAGE_FROM[0])
    for start in COVERAGE_FROM[1:]:
        group = F.when(coverage >= start, start).otherwise(group)
    summed = panel.filter("population > 0").groupBy("continent", group.alias("coverage_from")).agg(
        F.count(F.lit(1)).alias("country_days"),
        F.coalesce(F.sum("new_deaths"), F.lit(0.0)).alias("new_deaths"),
        F.sum("population").alias("person_days"),
    )
    return summed.withColumn("daily_deaths_per_million", F.col("new_deaths") / F.col("person_days") * 1_000_000)


def epidemic_waves(panel: DataFrame, gap: int = 14) -> DataFrame:
    """The waves of each country's epidemic, by date.

    ``panel`` is a clean panel.  A day is high if its week has more cases a day than the
    country had on average; high days at most ``gap`` days apart are one wave.  The wave's
    deaths, cases and peak are those of all its days, its coverage that of its first day.
    """
    in_order = Window.partitionBy("location").orderBy("day")
    country = Window.partitionBy("location")
    cases, deaths = (F.coalesce(c, F.lit(0.0)) for c in ("new_cases", "new_deaths"))
    days = panel.select("location", "day", "population", "rolling_total_vaccinations", cases.alias("cases"), deaths.alias("deaths"))
    days = days.withColumns(
        {
            "week_cases": F.sum("cases").over(in_order.rowsBetween(-6, 0)),
            "all_cases": F.sum("cases").over(country),
            "n_days": F.count(F.lit(1)).over(country),
        }
    )
    # week_cases / 7 > all_cases / n_days, in whole numbers
    high = F.when(F.col("week_cases") * F.col("n_days") > F.col("all_cases") * 7, F.col("day"))
    last = F.max("high").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    following = F.min("high").over(in_order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    days = days.withColumn("high", high).withColumns({"last_high": last, "next_high": following})
    begins = F.col("high").isNotNull() & (F.col("last_high").isNull() | (F.datediff("high", "last_high") > gap))
    inside = F.col("high").isNotNull() | (F.datediff("next_high", "last_high") <= gap)
    waves = days.withColumn("wave", F.count_if(begins).over(in_order)).filter(inside)
    coverage = percentage("rolling_total_vaccinations", "population")
    summed = waves.groupBy("location", F.col("wave").cast("int").alias("wave")).agg(
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.min(F.struct((-F.col("week_cases")).alias("minus_cases"), "day")).getField("day").alias("peak_day"),
        F.sum("cases").alias("new_cases"),
        F.sum("deaths").alias("new_deaths"),
        F.min(F.struct("day", coverage.alias("share"))).getField("share").alias("population_vaccination_percentage"),
    )
    return summed.select(
        "location", "wave", "first_day", "last_day", "peak_day", "new_cases", "new_deaths",
        percentage("new_deaths", "new_cases").alias("death_percentage"), "population_vaccination_percentage",
    )


def course_milestones(deaths: DataFrame, vaccinations: DataFrame, full_courses: DataFrame) -> DataFrame:
    """When each share of a country's people had a first dose and a full course.

    One row per country and threshold that either of the two reaches; a date is null if its
    threshold was never reached, and a later, lower count doesn't undo it.
    """
    people = country_rows(deaths).groupBy("location").agg(F.max("population").alias("population")).filter("population > 0")

    def reached(reports: DataFrame, count: str, out: str) -> DataFrame:
        share = F.max(text_to_number(count)).alias("n")
        days = reports.groupBy("location", F.to_date("date").alias("day")).agg(share).join(people, "location")
        passed = F.array(*[F.when(F.col("n") >= F.col("population") * percent / 100, percent) for percent in COVERAGE_FROM[1:]])
        passed = days.select("location", "day", F.explode(F.array_compact(passed)).alias("threshold_percent"))
        return passed.groupBy("location", "threshold_percent").agg(F.min("day").alias(out))

    first = reached(vaccinations, "people_vaccinated", "first_dose_date")
    full = reached(full_courses, "people_fully_vaccinated", "full_course_date")
    return first.join(full, ["location", "threshold_percent"], "full").withColumn("days_between", F.datediff("full_course_date", "first_dose_date"))


def clean_country_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The clean panel of the exported tables as a lazy plan."""
    return clean_panel(load_table(spark, base_dir, "covid_deaths"), load_table(spark, base_dir, "covid_vaccinations"))


def covid_clean_panel(spark: SparkSession, base_dir: str, table: str = "covid_clean_panel") -> DataFrame:
    """The clean panel, written as ``table``; a rerun replaces its rows."""
    return write_snapshot(spark, clean_country_panel(spark, base_dir), table)


def covid_deaths_by_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Death rates at low and high vaccination coverage within each continent."""
    return deaths_by_coverage(clean_country_panel(spark, base_dir))


def covid_waves(spark: SparkSession, base_dir: str) -> DataFrame:
    """The waves of every country's epidemic."""
    return epidemic_waves(clean_country_panel(spark, base_dir))


def covid_full_course_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """When 1, 10, 50 and 100 percent of each country's people were vaccinated."""
    return course_milestones(*(load_table(spark, base_dir, name) for name in ("covid_deaths", "covid_vaccinations", "covid_full_courses")))


# -- reference SQL -------------------------------------------------------------------------

CLEAN_PANEL_SQL = f"""
WITH d AS (
  SELECT trim(location) AS location, CAST(date AS DATE) AS day, max({sql_number('total_cases')}) AS cases,
         max({sql_number('total_deaths')}) AS deaths, max(continent) AS continent, max(population) AS population
  FROM covid_deaths WHERE continent IS NOT NULL GROUP BY ALL
), v AS (
  SELECT trim(location) AS location, CAST(date AS DATE) AS day, max({sql_number('new_vaccinations')}) AS doses
  FROM covid_vaccinations GROUP BY ALL
), c AS (
  SELECT location, max(continent) AS continent, max(population) AS population,
         CAST(unnest(generate_series(min(day), max(day), INTERVAL 1 DAY)) AS DATE) AS day
  FROM d GROUP BY location
), t AS (
  SELECT c.continent, c.location, c.day, c.population,
         (SELECT max(cases) FROM d WHERE d.location = c.location AND d.day <= c.day) AS total_cases,
         (SELECT max(deaths) FROM d WHERE d.location = c.location AND d.day <= c.day) AS total_deaths,
         coalesce((SELECT doses FROM v WHERE v.location = c.location AND v.day = c.day), 0) AS new_vaccinations,
         EXISTS (SELECT 1 FROM d WHERE d.location = c.location AND d.day = c.day) AS reported
  FROM c
)
SELECT a.continent, a.location, a.day, a.population, a.total_cases, a.total_cases - coalesce(b.total_cases, 0) AS new_cases,
       a.total_deaths, a.total_deaths - coalesce(b.total_deaths, 0) AS new_deaths, a.new_vaccinations,
       sum(a.new_vaccinations) OVER (PARTITION BY a.location ORDER BY a.day) AS rolling_total_vaccinations, a.reported
FROM t a LEFT JOIN t b ON a.location = b.location AND b.day = a.day - 1
"""

DEATHS_BY_COVERAGE_SQL = f"""
SELECT continent,
       CAST((SELECT max(start) FROM (VALUES (0), (1), (10), (50), (100)) AS g(start)
             WHERE start = 0 OR rolling_total_vaccinations / population * 100 >= start) AS INTEGER) AS coverage_from,
       count(*) AS country_days, coalesce(sum(new_deaths), 0) AS new_deaths, sum(population) AS person_days,
       coalesce(sum(new_deaths), 0) / sum(population) * 1000000 AS daily_deaths_per_million
FROM ({CLEAN_PANEL_SQL}) WHERE population > 0 GROUP BY ALL
"""

FULL_COURSE_MILESTONES_SQL = f"""
WITH p AS (
  SELECT location, max(population) AS population FROM covid_deaths WHERE continent IS NOT NULL GROUP BY location HAVING max(population) > 0
), r AS (
  SELECT location, CAST(date AS DATE) AS day, {sql_number('people_vaccinated')} AS once, NULL AS fully FROM covid_vaccinations
  UNION ALL
  SELECT location, CAST(date AS DATE), NULL, {sql_number('people_fully_vaccinated')} FROM covid_full_courses
), m AS (
  SELECT location, CAST(threshold AS INTEGER) AS threshold_percent,
         min(day) FILTER (once >= population * threshold / 100) AS first_dose_date,
         min(day) FILTER (fully >= population * threshold / 100) AS full_course_date
  FROM r JOIN p USING (location), (VALUES (1), (10), (50), (100)) AS t(threshold) GROUP BY ALL
)
SELECT *, CAST(full_course_date - first_dose_date AS INTEGER) AS days_between
FROM m WHERE first_dose_date IS NOT NULL OR full_course_date IS NOT NULL
"""
