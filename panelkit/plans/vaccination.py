"""Vaccination progress: deaths panel joined to vaccination reports, doses accumulated
per location over time and expressed as a share of population.

The join is an inner join on (location, date) of country rows (continent not null)
with vaccination reports; repeated keys multiply rows.  The running total for a row
is the sum of dose counts over all joined rows of its location dated on or before it.

Scale: every (location, date) key contributes ``n_deaths_rows * sum(doses)`` to the
total, so the per-day steps are computed from pre-aggregated sides (map-side partial
aggregation) and the window runs over one row per location and day, never over the
joined rows.  The big inputs are shuffled once, for the join itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import percentage, text_to_decimal, text_to_number
from panelkit.functions.numbers import NUMERIC_TEXT
from panelkit.operators.running import cumulative_over_steps
from panelkit.plans.uploads import deaths_rows, merged_panel
from panelkit.sources import catalog, load_table
from panelkit.sources.tables import table_path

KEYS = ["location", "date"]
PROGRESS_COLUMNS = [
    "continent",
    "location",
    "date",
    "population",
    "new_vaccinations",
    "rolling_total_vaccinations",
]


def country_rows(deaths: DataFrame) -> DataFrame:
    """Country rows of the panel; a null continent marks pre-aggregated rows."""
    return deaths.filter(F.col("continent").isNotNull())


def dose_count(c: str = "new_vaccinations"):
    """Doses as a number: spaces ignored, empty text 0, non-numeric text null."""
    return text_to_number(c)


def vaccination_running_totals(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """(location, date, rolling_total_vaccinations), one row per joined key."""
    d_steps = country_rows(deaths).groupBy(*KEYS).agg(F.count(F.lit(1)).alias("_n"))
    v_steps = vaccinations.groupBy(*KEYS).agg(F.sum(dose_count()).alias("_doses"))
    steps = d_steps.join(v_steps, KEYS, "inner").select(
        *KEYS, (F.col("_n").cast("double") * F.col("_doses")).alias("_step")
    )
    return cumulative_over_steps(steps, "_step", ["location"], "date", "rolling_total_vaccinations")


def vaccination_pairs(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined rows: continent, location, date, population, new_vaccinations."""
    d = country_rows(deaths).select("continent", "location", "date", "population")
    v = vaccinations.select("location", "date", "new_vaccinations")
    return d.join(v, KEYS, "inner").select(
        "continent", "location", "date", "population", "new_vaccinations"
    )


def vaccination_running(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """The joined rows with their running dose total (no percentage)."""
    pairs = vaccination_pairs(deaths, vaccinations)
    totals = vaccination_running_totals(deaths, vaccinations)
    # The first join leaves no null keys, so its partitioning serves this one too.
    return pairs.join(totals, KEYS).select(*PROGRESS_COLUMNS)


def vaccination_progress(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Joined rows, running dose total, and the total as a percentage of population."""
    return vaccination_running(deaths, vaccinations).withColumn(
        "population_vaccination_percentage",
        percentage("rolling_total_vaccinations", "population"),
    )


def covid_vaccination_progress(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination progress over the panel and vaccination tables in ``base_dir``."""
    return vaccination_progress(
        load_table(spark, base_dir, "covid_deaths"),
        load_table(spark, base_dir, "covid_vaccinations"),
    )


# -- staged through a typed table --------------------------------------------------

STAGING_DDL = """
    continent STRING,
    location STRING,
    date TIMESTAMP_NTZ,
    population DECIMAL(18,0),
    new_vaccinations DECIMAL(18,0),
    rolling_total_vaccinations DECIMAL(18,0)
"""


def staged_progress(
    spark: SparkSession,
    deaths: DataFrame,
    vaccinations: DataFrame,
    table: str = "percent_population_vaccinated",
) -> DataFrame:
    """Store the running totals in a typed staging table, then read them back with the
    percentage.  Storing rounds measures to whole numbers (halves away from zero);
    empty or non-numeric dose text is stored as null.  Re-running replaces the table."""
    rows = vaccination_running(deaths, vaccinations)
    catalog.drop_table_if_exists(spark, table)
    catalog.create_staging_table(spark, table, STAGING_DDL)
    catalog.insert_select(spark, table, rows.select(
        "continent",
        "location",
        "date",
        "population",
        text_to_decimal("new_vaccinations").alias("new_vaccinations"),
        "rolling_total_vaccinations",
    ))
    stored = spark.table(table)
    pct = percentage(
        F.col("rolling_total_vaccinations").cast("double"),
        F.col("population").cast("double"),
    )
    return stored.select("*", pct.alias("population_vaccination_percentage"))


def covid_vaccination_staged(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination progress through a typed staging table."""
    return staged_progress(
        spark,
        load_table(spark, base_dir, "covid_deaths"),
        load_table(spark, base_dir, "covid_vaccinations"),
    )


# -- published as a view -------------------------------------------------------------

# The running total in SQL, for a view that is re-evaluated on every read.  Doses are
# summed per (location, date) on each side first; the window runs over those steps.
PROGRESS_VIEW_SQL = """
WITH d AS (
  SELECT continent, location, date, population FROM {deaths} WHERE continent IS NOT NULL
), v AS (
  SELECT location, date, new_vaccinations,
         CASE WHEN trim(new_vaccinations) = '' THEN CAST(0 AS DOUBLE)
              WHEN trim(new_vaccinations) RLIKE '{numeric}'
              THEN CAST(trim(new_vaccinations) AS DOUBLE) END AS doses
  FROM {vaccinations}
), steps AS (
  SELECT dn.location, dn.date, CAST(dn.n AS DOUBLE) * vs.doses AS step
  FROM (SELECT location, date, count(1) AS n FROM d GROUP BY location, date) dn
  JOIN (SELECT location, date, sum(doses) AS doses FROM v GROUP BY location, date) vs
    ON dn.location = vs.location AND dn.date = vs.date
), running AS (
  SELECT location, date,
         sum(step) OVER (PARTITION BY location ORDER BY date
                         ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS rolling_total_vaccinations
  FROM steps
)
SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
       r.rolling_total_vaccinations
FROM d
JOIN v ON d.location = v.location AND d.date = v.date
JOIN running r ON r.location = d.location AND r.date = d.date
"""


def publish_progress_view(
    spark: SparkSession,
    deaths_path: str,
    vaccinations_path: str,
    view: str = "percent_population_vaccinated_view",
) -> DataFrame:
    """Publish the running totals as a view over the Parquet tables at the two paths
    and read it back.  The view holds no rows: each read sees the current files.
    Publishing again replaces the definition."""
    sql = PROGRESS_VIEW_SQL.format(
        deaths=f"parquet.`{deaths_path}`",
        vaccinations=f"parquet.`{vaccinations_path}`",
        numeric=NUMERIC_TEXT.replace("\\", "\\\\"),
    )
    catalog.publish_view(spark, view, sql)
    return spark.table(view)


def covid_vaccination_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running vaccination totals published as a view and read through it."""
    return publish_progress_view(
        spark,
        table_path(base_dir, "covid_deaths"),
        table_path(base_dir, "covid_vaccinations"),
    )


# -- published for other sessions ------------------------------------------------------

# Whole-number decimals divide exactly enough to be rounded to 6 places.
REPORT_VIEW_SQL = """
SELECT continent, location, date, population, new_vaccinations, rolling_total_vaccinations,
       CAST(round(try_divide(rolling_total_vaccinations, population) * 100, 6) AS DECIMAL(38,6))
         AS population_vaccination_percentage
FROM (
  SELECT continent, location, date, CAST(population AS DECIMAL(18,0)) AS population, new_vaccinations,
         CAST(rolling_total_vaccinations AS DECIMAL(18,0)) AS rolling_total_vaccinations
  FROM ({progress})
)
"""


def publish_report_view(spark: SparkSession, panel: str, vaccinations: str, view: str = "vaccination_report") -> None:
    """Publish vaccination progress over two catalog tables as a view for later charts.

    The view is kept in the catalog and stores no rows.  Any session that shares the catalog
    can read it, and sees whatever rows the tables hold by then.  Publishing again replaces
    the definition.
    """
    progress = PROGRESS_VIEW_SQL.format(deaths=panel, vaccinations=vaccinations, numeric=NUMERIC_TEXT.replace("\\", "\\\\"))
    catalog.publish_view(spark, view, REPORT_VIEW_SQL.format(progress=progress), lasting=True)


def vaccination_report_view(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination progress read through the published view after reports were merged.

    The view is published over the panel as exported; then the received reports are merged
    into the stored panel, and another session reads the view.
    """
    catalog.write_snapshot(spark, deaths_rows(spark, base_dir), "report_panel")
    catalog.register_table(spark, "report_vaccinations", table_path(base_dir, "covid_vaccinations"))
    publish_report_view(spark, "report_panel", "report_vaccinations")
    catalog.write_snapshot(spark, merged_panel(spark, base_dir), "report_panel")
    return spark.newSession().table("vaccination_report")


# -- reference SQL --------------------------------------------------------------------

# Vaccination progress stated directly: the window runs over the joined rows with the
# default RANGE frame, so rows tied on date share one total.
VACCINATION_PROGRESS_SQL = """
WITH j AS (
  SELECT d.continent, d.location, d.date, d.population, v.new_vaccinations,
         CASE WHEN trim(v.new_vaccinations) = '' THEN CAST(0 AS DOUBLE)
              WHEN regexp_full_match(trim(v.new_vaccinations),
                                     '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(trim(v.new_vaccinations) AS DOUBLE) END AS doses
  FROM covid_deaths d JOIN covid_vaccinations v
    ON d.location = v.location AND d.date = v.date
  WHERE d.continent IS NOT NULL
), r AS (
  SELECT continent, location, date, population, new_vaccinations,
         sum(doses) OVER (PARTITION BY location ORDER BY date) AS rolling_total_vaccinations
  FROM j
)
SELECT *, rolling_total_vaccinations / NULLIF(population, 0) * 100
            AS population_vaccination_percentage
FROM r
"""

VACCINATION_VIEW_SQL = """
SELECT continent, location, date, population, new_vaccinations, rolling_total_vaccinations
FROM (""" + VACCINATION_PROGRESS_SQL + """)
"""

# The staged variant: measures stored as decimal(18,0), rounding halves away from zero.
VACCINATION_STAGED_SQL = """
WITH s AS (
  SELECT continent, location, date,
         CAST(population AS DECIMAL(18,0)) AS population,
         CASE WHEN regexp_full_match(trim(new_vaccinations),
                                     '^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN CAST(CAST(trim(new_vaccinations) AS DECIMAL(38,10)) AS DECIMAL(18,0))
         END AS new_vaccinations,
         CAST(rolling_total_vaccinations AS DECIMAL(18,0)) AS rolling_total_vaccinations
  FROM (""" + VACCINATION_PROGRESS_SQL + """)
)
SELECT *, CAST(rolling_total_vaccinations AS DOUBLE)
            / NULLIF(CAST(population AS DOUBLE), 0) * 100 AS population_vaccination_percentage
FROM s
"""


# -- joined tables and vaccination timelines ---------------------------------------------

def joined_tables(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Every deaths column, then every vaccinations column (clashing names get the
    prefix ``vac_``), for each pair equal on location and date.  Unfiltered."""
    clash = set(deaths.columns)
    v = vaccinations.select(
        *[F.col(c).alias(f"vac_{c}" if c in clash else c) for c in vaccinations.columns]
    )
    cond = (deaths["location"] == v["vac_location"]) & (deaths["date"] == v["vac_date"])
    return deaths.join(v, cond, "inner")


def covid_joined(spark: SparkSession, base_dir: str) -> DataFrame:
    """The deaths and vaccinations tables joined on location and date."""
    return joined_tables(
        load_table(spark, base_dir, "covid_deaths"),
        load_table(spark, base_dir, "covid_vaccinations"),
    )


COVID_JOINED_SQL = """
SELECT d.*, v.iso_code AS vac_iso_code, v.continent AS vac_continent,
       v.location AS vac_location, v.date AS vac_date, v.new_tests, v.total_vaccinations,
       v.people_vaccinated, v.new_vaccinations
FROM covid_deaths d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date
"""


def unmatched_vaccinations(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Vaccination rows that no country row matches on location and date."""
    keys = country_rows(deaths).select(*KEYS)
    return vaccinations.join(keys, KEYS, "left_anti").select(*vaccinations.columns)


def covid_unmatched_vaccinations(spark: SparkSession, base_dir: str) -> DataFrame:
    """Vaccination reports the progress join loses."""
    return unmatched_vaccinations(
        load_table(spark, base_dir, "covid_deaths"),
        load_table(spark, base_dir, "covid_vaccinations"),
    )


UNMATCHED_VACCINATIONS_SQL = """
SELECT v.* FROM covid_vaccinations v
WHERE NOT EXISTS (SELECT 1 FROM covid_deaths d WHERE d.continent IS NOT NULL
                  AND d.location = v.location AND d.date = v.date)
"""


def first_vaccination_date(vaccinations: DataFrame) -> DataFrame:
    """Per location, the first date with a positive dose count, and that date's doses."""
    daily = vaccinations.groupBy(*KEYS).agg(
        F.sum(dose_count()).alias("_doses"), F.max(dose_count()).alias("_most")
    )
    first = (
        daily.filter(F.col("_most") > 0)
        .groupBy("location")
        .agg(F.min(F.struct(F.col("date"), F.col("_doses"))).alias("_f"))
    )
    return first.select(
        "location",
        F.col("_f.date").alias("first_vaccination_date"),
        F.col("_f._doses").alias("first_day_doses"),
    )


def covid_first_vaccination_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """First day of reported doses per location."""
    return first_vaccination_date(load_table(spark, base_dir, "covid_vaccinations"))


_DOSES_SQL = (
    "CASE WHEN trim(new_vaccinations) = '' THEN CAST(0 AS DOUBLE) "
    "WHEN regexp_full_match(trim(new_vaccinations), "
    "'^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$') "
    "THEN CAST(trim(new_vaccinations) AS DOUBLE) END"
)

FIRST_VACCINATION_DATE_SQL = f"""
WITH v AS (SELECT location, date, {_DOSES_SQL} AS doses FROM covid_vaccinations),
f AS (SELECT location, min(date) AS first_vaccination_date FROM v WHERE doses > 0 GROUP BY location)
SELECT f.location, f.first_vaccination_date,
       (SELECT sum(doses) FROM v WHERE v.location = f.location
          AND v.date = f.first_vaccination_date) AS first_day_doses
FROM f
"""

def vaccination_by_continent(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Per continent and day: the doses its joined country rows report that day
    (``new_vaccinations``), their running total, the continent's population (the sum
    of its countries' largest reported population) and the total as a percentage of
    it.

    The continent's running total on a day is the sum over its countries of their
    running totals carried forward to that day, which equals a running sum of the
    continent's daily doses.  Both join sides are pre-aggregated per (location, day),
    the daily doses are summed per (continent, day), and the window holds one row per
    continent and day - bounded by the calendar, however many rows a country has.
    """
    d = country_rows(deaths)
    d_steps = d.groupBy("continent", *KEYS).agg(F.count(F.lit(1)).alias("_n"))
    v_steps = vaccinations.groupBy(*KEYS).agg(F.sum(dose_count()).alias("_doses"))
    daily = (
        d_steps.join(v_steps, KEYS, "inner")
        .groupBy("continent", "date")
        .agg(F.sum(F.col("_n").cast("double") * F.col("_doses")).alias("new_vaccinations"))
    )
    running = cumulative_over_steps(daily, "new_vaccinations", ["continent"], "date", "rolling_total_vaccinations")
    population = (
        d.groupBy("continent", "location")
        .agg(F.max("population").alias("_p"))
        .groupBy("continent")
        .agg(F.sum("_p").alias("population"))
    )
    return (
        daily.join(running, ["continent", "date"])
        .join(population, "continent", "left")
        .select(
            "continent",
            "date",
            "new_vaccinations",
            "rolling_total_vaccinations",
            "population",
            percentage("rolling_total_vaccinations", "population").alias("population_vaccination_percentage"),
        )
    )


def covid_vaccination_by_continent(spark: SparkSession, base_dir: str) -> DataFrame:
    """Running vaccination totals per continent and day."""
    return vaccination_by_continent(
        load_table(spark, base_dir, "covid_deaths"),
        load_table(spark, base_dir, "covid_vaccinations"),
    )


VACCINATION_BY_CONTINENT_SQL = f"""
WITH d AS (SELECT continent, location, date, population FROM covid_deaths WHERE continent IS NOT NULL),
j AS (SELECT d.continent, d.date, {_DOSES_SQL} AS doses
      FROM d JOIN covid_vaccinations v ON d.location = v.location AND d.date = v.date),
daily AS (SELECT continent, date, sum(doses) AS new_vaccinations FROM j GROUP BY continent, date),
pop AS (SELECT continent, sum(p) AS population
        FROM (SELECT continent, location, max(population) AS p FROM d GROUP BY continent, location)
        GROUP BY continent),
r AS (SELECT continent, date, new_vaccinations,
             sum(new_vaccinations) OVER (PARTITION BY continent ORDER BY date) AS rolling_total_vaccinations
      FROM daily)
SELECT r.continent, r.date, r.new_vaccinations, r.rolling_total_vaccinations, pop.population,
       r.rolling_total_vaccinations / NULLIF(pop.population, 0) * 100 AS population_vaccination_percentage
FROM r LEFT JOIN pop ON r.continent = pop.continent
"""


def vaccination_progress_by_day(deaths: DataFrame, vaccinations: DataFrame) -> DataFrame:
    """Progress with one row per location, day and population instead of every joined row."""
    days = country_rows(deaths).groupBy(*KEYS, "population").agg(F.max("continent").alias("continent"))
    share = percentage("rolling_total_vaccinations", "population")
    return days.join(vaccination_running_totals(deaths, vaccinations), KEYS).withColumn(
        "population_vaccination_percentage", share
    )


def _progress_by_day(spark: SparkSession, base_dir: str) -> DataFrame:
    return vaccination_progress_by_day(
        load_table(spark, base_dir, "covid_deaths"),
        load_table(spark, base_dir, "covid_vaccinations"),
    )


MILESTONE_PERCENTS = [1, 10, 50, 100]


def vaccination_milestones(progress: DataFrame, thresholds=MILESTONE_PERCENTS) -> DataFrame:
    """Per location, the first date the vaccination percentage reached each threshold."""
    pct = F.col("population_vaccination_percentage")
    firsts = progress.groupBy("location").agg(
        *[F.min(F.when(pct >= t, F.col("date"))).alias(f"_t{t}") for t in thresholds]
    )
    stacked = firsts.select(
        "location",
        F.explode(
            F.array(*[F.struct(F.lit(t).alias("threshold_percent"), F.col(f"_t{t}").alias("reached_date")) for t in thresholds])
        ).alias("_m"),
    )
    return stacked.select("location", "_m.threshold_percent", "_m.reached_date").filter(
        F.col("reached_date").isNotNull()
    )


def covid_vaccination_milestones(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dates each country reached 1, 10, 50 and 100 percent vaccination."""
    return vaccination_milestones(_progress_by_day(spark, base_dir))


VACCINATION_MILESTONES_SQL = f"""
WITH p AS ({VACCINATION_PROGRESS_SQL}),
t AS (SELECT unnest([1, 10, 50, 100]) AS threshold_percent)
SELECT p.location, CAST(t.threshold_percent AS INTEGER) AS threshold_percent, min(p.date) AS reached_date
FROM p JOIN t ON p.population_vaccination_percentage >= t.threshold_percent
GROUP BY p.location, t.threshold_percent
"""


def vaccination_latest(progress: DataFrame) -> DataFrame:
    """Each location's latest running total and share of population."""
    per_day = progress.groupBy("location", "date").agg(
        F.max("continent").alias("continent"),
        F.max("population").alias("population"),
        F.max("rolling_total_vaccinations").alias("rolling_total_vaccinations"),
        F.max("population_vaccination_percentage").alias("population_vaccination_percentage"),
    )
    last = per_day.groupBy("location").agg(
        F.max(
            F.struct(
                "date", "continent", "population", "rolling_total_vaccinations",
                "population_vaccination_percentage",
            )
        ).alias("_l")
    )
    return last.select(
        F.col("_l.continent").alias("continent"),
        "location",
        F.col("_l.date").alias("last_date"),
        F.col("_l.population").alias("population"),
        F.col("_l.rolling_total_vaccinations").alias("rolling_total_vaccinations"),
        F.col("_l.population_vaccination_percentage").alias("population_vaccination_percentage"),
    )


def covid_vaccination_latest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest vaccination snapshot per country."""
    return vaccination_latest(_progress_by_day(spark, base_dir))


VACCINATION_LATEST_SQL = f"""
WITH p AS ({VACCINATION_PROGRESS_SQL}),
l AS (SELECT location, max(date) AS last_date FROM p GROUP BY location)
SELECT max(p.continent) AS continent, l.location, l.last_date, max(p.population) AS population,
       max(p.rolling_total_vaccinations) AS rolling_total_vaccinations,
       max(p.population_vaccination_percentage) AS population_vaccination_percentage
FROM l JOIN p ON p.location = l.location AND p.date = l.last_date
GROUP BY l.location, l.last_date
"""
