"""Tables for charts: one summary at every level of place and period, and filtered reports.

The summary sums the clean panel once per country and month.  All coarser levels are grouped
from those few rows, so years and continents cost no second pass over the panel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import percentage, text_to_number
from panelkit.plans import epidemic
from panelkit.plans.country_panel import clean_panel
from panelkit.plans.sqltext import sql_number
from panelkit.plans.uploads import panel_upsert
from panelkit.sources.catalog import write_snapshot
from panelkit.sources.tables import load_table

PLACES = [["continent", "location"], ["continent"], []]
PERIODS = [["year", "month"], ["year"], []]
COUNTS = ["new_cases", "new_deaths", "new_vaccinations"]
REPORT_PATTERN = "%vo%"


def dashboard_summary(panel: DataFrame) -> DataFrame:
    """Cases, deaths and doses of each country, continent and the world by month, year and in all.

    ``panel`` is a clean panel.  A column that a level sums over is null.  The population is
    that of all the place's countries, whatever the period, so shares of different periods
    can be compared.  Shares are null if their divisor is null or 0.
    """
    months = panel.groupBy("continent", "location", F.year("day").alias("year"), F.month("day").alias("month")).agg(
        *[F.sum(c).alias(c) for c in COUNTS], F.max("population").alias("population")
    )
    # Only a country's first month carries its people, so that each counts once in all.
    first = F.row_number().over(Window.partitionBy("continent", "location").orderBy("year", "month")) == 1
    months = months.withColumn("people", F.when(first, F.col("population")))
    levels = [[F.col(c) for c in place + period] for place in PLACES for period in PERIODS]
    summed = months.groupingSets(levels, "continent", "location", "year", "month").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in COUNTS], F.sum("people").alias("people")
    )
    # The whole-time row of a place holds all its people; a place has one row per period.
    everyone = F.max(F.when(F.col("year").isNull(), F.col("people"))).over(Window.partitionBy("continent", "location"))
    return summed.withColumn("population", everyone).select(
        "continent",
        "location",
        "year",
        "month",
        *COUNTS,
        "population",
        percentage("new_deaths", "new_cases").alias("death_percentage"),
        percentage("new_cases", "population").alias("population_infection_percentage"),
        percentage("new_vaccinations", "population").alias("population_vaccination_percentage"),
    )


def filtered_reports(deaths: DataFrame, pattern: str) -> DataFrame:
    """The case and death reports of the countries whose name matches ``pattern``, in one table.

    ``pattern`` is a LIKE pattern and ignores case.  ``report`` names the report that a row
    comes from; columns that it lacks are null.
    """
    # report: its rows, then its columns for cases, deaths and the percentage
    reports = {
        "covid_infection_percentage": (epidemic.infection_shares, text_to_number("total_cases"), None, "population_infection_percentage"),
        "covid_peak_infection": (epidemic.peak_infection, text_to_number("highest_infection_count"), None, "max_population_infection_percentage"),
        "covid_deaths_by_country": (epidemic.deaths_by_country, None, "total_death_count", None),
        "covid_global_daily": (epidemic.global_daily, "total_cases", "total_deaths", "death_percentage"),
        "covid_global_total": (epidemic.global_total, "total_cases", "total_deaths", "death_percentage"),
    }
    parts = []
    for name, (report, cases, dead, share) in reports.items():
        rows = report(deaths, pattern=pattern)
        types = {"location": "string", "date": "timestamp_ntz", "population": "double"}
        own = [(F.col(c) if c in rows.columns else F.lit(None)).cast(kind).alias(c) for c, kind in types.items()]
        figures = {"cases": cases, "deaths": dead, "percentage": share}
        own += [(F.col(c) if isinstance(c, str) else F.lit(None) if c is None else c).cast("double").alias(to) for to, c in figures.items()]
        parts.append(rows.select(F.lit(name).alias("report"), *own))
    result = parts[0]
    for part in parts[1:]:
        result = result.unionByName(part)
    return result


# -- entry points --------------------------------------------------------------------------

def covid_dashboard_summary(spark: SparkSession, base_dir: str, table: str = "covid_dashboard_summary") -> DataFrame:
    """The summary after merging the received reports, written as ``table``; a rerun replaces its rows."""
    panel = clean_panel(panel_upsert(spark, base_dir), load_table(spark, base_dir, "covid_vaccinations"))
    return write_snapshot(spark, dashboard_summary(panel), table)


def covid_filtered_reports(spark: SparkSession, base_dir: str, pattern: str = REPORT_PATTERN) -> DataFrame:
    """Five reports on the countries whose name matches ``pattern``."""
    return filtered_reports(load_table(spark, base_dir, "covid_deaths"), pattern)


# -- reference SQL -------------------------------------------------------------------------

def _matching(sql: str) -> str:
    return sql.replace("FROM covid_deaths", "FROM matching")


FILTERED_REPORTS_SQL = f"""
WITH matching AS (SELECT * FROM covid_deaths WHERE location ILIKE '{REPORT_PATTERN}')
SELECT 'covid_infection_percentage' AS report, location, date, population,
       {sql_number('total_cases')} AS cases, CAST(NULL AS DOUBLE) AS deaths, population_infection_percentage AS percentage
FROM ({_matching(epidemic.INFECTION_PERCENTAGE_SQL)})
UNION ALL
SELECT 'covid_peak_infection', location, NULL, population, {sql_number('highest_infection_count')}, NULL, max_population_infection_percentage
FROM ({_matching(epidemic.PEAK_INFECTION_SQL)})
UNION ALL
SELECT 'covid_deaths_by_country', location, NULL, NULL, NULL, total_death_count, NULL FROM ({_matching(epidemic.DEATHS_BY_COUNTRY_SQL)})
UNION ALL
SELECT 'covid_global_daily', NULL, date, NULL, total_cases, total_deaths, death_percentage FROM ({_matching(epidemic.GLOBAL_DAILY_SQL)})
UNION ALL
SELECT 'covid_global_total', NULL, NULL, NULL, total_cases, total_deaths, death_percentage FROM ({_matching(epidemic.GLOBAL_TOTAL_SQL)})
"""
