"""Delays in the panel: deaths that follow cases, and counts that grow after their first report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.functions import percentage
from panelkit.plans.country_panel import clean_country_panel
from panelkit.plans.revisions import covid_report_revisions

LONGEST_DELAY = 42
#: Age in days from which a reported count is taken as final.
FINAL_AGE = 14


def death_delay(panel: DataFrame) -> DataFrame:
    """How many days each country's deaths follow its cases, and how deadly infections were.

    ``panel`` is a clean panel.  The delay is the one at which weekly deaths correlate best
    with the weekly cases of that many days earlier, the shortest of equally good ones.
    Countries with less than twice the longest delay's days, or whose cases or deaths never
    change, have none.  ``delayed_death_percentage`` divides the deaths so far by the cases
    that were known ``delay_days`` earlier, so cases too recent to have ended don't count.
    """
    n = LONGEST_DELAY + 1
    in_order = Window.partitionBy("location").orderBy("day")
    week = in_order.rowsBetween(-6, 0)
    days = panel.select(
        "location",
        "day",
        "total_cases",
        "total_deaths",
        F.coalesce(F.sum("new_cases").over(week), F.lit(0.0)).alias("week_cases"),
        F.coalesce(F.sum("new_deaths").over(week), F.lit(0.0)).alias("week_deaths"),
        F.row_number().over(in_order).alias("place"),
    )
    # Structs keep their place in the list even where a total is null.
    earlier = F.collect_list(F.struct("week_cases", "total_cases")).over(in_order.rowsBetween(-LONGEST_DELAY, 0))
    days = days.withColumn("earlier", F.reverse(earlier))
    pairs = days.filter(F.col("place") >= n).select("location", "week_deaths", F.posexplode("earlier.week_cases").alias("delay", "cases_then"))
    varies = (F.min("week_deaths") < F.max("week_deaths")) & (F.min("cases_then") < F.max("cases_then"))
    spread = F.stddev_pop("week_deaths") * F.stddev_pop("cases_then")
    fits = pairs.groupBy("location", "delay").agg(F.when(varies, F.try_divide(F.covar_pop("week_deaths", "cases_then"), spread)).alias("fit"))
    # At most one row per delay, so the list is short.
    fits = fits.filter("fit is not null").groupBy("location").agg(
        F.max("fit").alias("correlation"), F.array_sort(F.collect_list(F.struct("delay", "fit"))).alias("fits")
    )
    good = F.filter("fits", lambda f: f["fit"] >= F.col("correlation") - 1e-9)
    fits = fits.select("location", "correlation", good[0]["delay"].alias("delay_days"))
    last = days.groupBy("location").agg(
        F.count(F.lit(1)).alias("n_days"), F.max_by(F.struct("total_deaths", F.col("earlier.total_cases").alias("cases")), "day").alias("last")
    )
    found = last.join(fits, "location", "left")
    long_enough = F.col("n_days") >= 2 * LONGEST_DELAY
    found = found.withColumns({c: F.when(long_enough, F.col(c)) for c in ("delay_days", "correlation")})
    return found.select(
        "location",
        "delay_days",
        "correlation",
        percentage("last.total_deaths", F.col("last.cases")[0]).alias("death_percentage"),
        percentage("last.total_deaths", F.get("last.cases", "delay_days")).alias("delayed_death_percentage"),
    )


def case_nowcast(versions: DataFrame) -> DataFrame:
    """The latest reported new cases of each location and date, and what they will grow to.

    ``versions`` is a version history of reports.  Counts are compared a day apart in age,
    over all locations and dates that had one at both ages; the growth still to come
    multiplies young counts.  Counts of ``FINAL_AGE`` days and more are final.
    """
    today = versions.agg(F.to_date(F.max("valid_from"))).scalar()
    known = versions.select("location", "date", "valid_to", "new_cases", F.datediff(today, "date").alias("age_days"), *[
        # A version counts from the end of the day on which it arrived.
        F.greatest(F.datediff(moment, "date"), F.lit(0)).alias(name) for moment, name in (("valid_from", "from_age"), ("valid_to", "to_age"))
    ]).filter("age_days >= 0")
    last_age = F.least(F.when(F.col("valid_to").isNotNull(), F.col("to_age") - 1), "age_days", F.lit(FINAL_AGE))
    ages = known.filter(F.col("from_age") <= last_age).select("location", "date", "new_cases", F.explode(F.sequence("from_age", last_age)).alias("age"))
    following = F.lead("new_cases").over(Window.partitionBy("location", "date").orderBy("age"))
    both = ages.withColumn("later", following).filter("new_cases is not null and later is not null")
    growth = both.groupBy("age").agg(F.sum("new_cases").alias("before"), F.sum("later").alias("after"))
    growth = growth.select("age", F.when((F.col("before") > 0) & (F.col("after") > 0), F.col("after") / F.col("before")).alias("growth"))
    # One row per age: the growth from there on.
    steps = versions.sparkSession.range(FINAL_AGE).select(F.col("id").cast("int").alias("age")).join(growth, "age", "left")
    onwards = Window.partitionBy(F.lit(0)).orderBy("age").rowsBetween(Window.currentRow, Window.unboundedFollowing)
    to_come = steps.select(F.col("age").alias("age_days"), F.product(F.coalesce("growth", F.lit(1.0))).over(onwards).alias("to_come"))
    return known.filter("valid_to is null").join(to_come, "age_days", "left").select(
        "location",
        "date",
        "age_days",
        F.col("new_cases").alias("reported_cases"),
        (F.col("new_cases") * F.coalesce("to_come", F.lit(1.0))).alias("expected_cases"),
    )


# -- entry points --------------------------------------------------------------------------

def covid_death_delay(spark: SparkSession, base_dir: str) -> DataFrame:
    """The delay between cases and deaths in every country."""
    return death_delay(clean_country_panel(spark, base_dir))


def covid_case_nowcast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected final case counts of all dates in the received report files."""
    return case_nowcast(covid_report_revisions(spark, base_dir))
