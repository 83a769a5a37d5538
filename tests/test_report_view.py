"""The lasting view of vaccination progress, exact percentages and repointed tables."""

from __future__ import annotations

import datetime as dt
import random
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

from pyspark.sql import functions as F

from panelkit.functions import exact_percentage
from panelkit.plans import vaccination as V
from panelkit.plans.uploads import merged_panel
from panelkit.sources import catalog, load_table


def half_up(value: Fraction, places: int) -> Decimal:
    scaled = abs(value) * 10**places
    whole = int(scaled + Fraction(1, 2))
    return Decimal(whole if value >= 0 else -whole).scaleb(-places)


def test_view_shows_the_merged_panel_to_another_session(spark, sf0001):
    found = V.vaccination_report_view(spark, sf0001)
    assert found.sparkSession is not spark
    assert found.schema["population_vaccination_percentage"].dataType.simpleString() == "decimal(38,6)"
    expected = V.vaccination_progress(merged_panel(spark, sf0001), load_table(spark, sf0001, "covid_vaccinations")).collect()

    def whole(number):
        return None if number is None else Decimal(repr(number)).quantize(Decimal(1), ROUND_HALF_UP)

    def row(r):
        people, doses = whole(r["population"]), whole(r["rolling_total_vaccinations"])
        share = half_up(Fraction(doses) / Fraction(people) * 100, 6) if people and doses is not None else None
        return (r["continent"], r["location"], r["date"], people, r["new_vaccinations"], doses, share)

    assert sorted(map(str, map(row, expected))) == sorted(str(tuple(r)) for r in found.collect())


def test_view_follows_the_panel_beneath_it(spark):
    def panel(people):
        return spark.createDataFrame([("Asia", "Oz", dt.datetime(2021, 3, 1), people)], "continent string, location string, date timestamp_ntz, population double")

    doses = spark.createDataFrame([("Oz", dt.datetime(2021, 3, 1), "1")], "location string, date timestamp_ntz, new_vaccinations string")
    catalog.write_snapshot(spark, panel(8.0), "panel_under_view")
    catalog.write_snapshot(spark, doses, "doses_under_view")
    V.publish_report_view(spark, "panel_under_view", "doses_under_view", "report_for_test")
    for people, share in [(8.0, "12.500000"), (2.6, "33.333333"), (0.0, None)]:
        catalog.write_snapshot(spark, panel(people), "panel_under_view")
        assert spark.newSession().table("report_for_test").first()[-1] == (share and Decimal(share))


def test_publishing_again_replaces_the_definition(spark, sf0001):
    catalog.publish_view(spark, "view_for_test", f"SELECT 1 AS a FROM parquet.`{sf0001}/covid_deaths.parquet`", lasting=True)
    catalog.publish_view(spark, "view_for_test", "SELECT 2 AS b", lasting=True)
    assert [tuple(r) for r in spark.newSession().table("view_for_test").collect()] == [(2,)]


def test_percentages_that_doubles_cannot_hold(spark):
    rng = random.Random(4)
    pairs = [(999_999_999_999_999_999, 999_999_999_999_999_998), (1, 3), (-2, 3), (1, 0), (None, 5), (123_456_789_012_345_678, 7)]
    pairs += [(rng.randrange(10**12), rng.randrange(1, 8 * 10**9)) for _ in range(200)]
    pairs += [(5 * k, 10**9) for k in (1, 3, -7)]  # halves at the seventh place
    rows = spark.createDataFrame([(n, d, i) for i, (n, d) in enumerate(pairs)], "n long, d long, i int")
    found = rows.select("i", exact_percentage("n", "d").alias("exact"), F.round(exact_percentage("n", "d"), 6).alias("rounded"))
    for r in found.collect():
        n, d = pairs[r["i"]]
        if n is None or not d:
            assert r["exact"] is None
            continue
        assert abs(Fraction(r["exact"]) - Fraction(100 * n, d)) < Fraction(1, 10**16)
        if d < 5 * 10**10:
            assert r["rounded"] == half_up(Fraction(100 * n, d), 6)


def test_a_table_is_repointed_without_being_dropped(spark):
    catalog.write_snapshot(spark, spark.range(3), "numbers_for_test")
    catalog.publish_view(spark, "total_for_test", "SELECT sum(id) AS total FROM numbers_for_test", lasting=True)
    catalog.write_snapshot(spark, spark.range(10), "numbers_for_test")
    assert spark.newSession().table("total_for_test").first()["total"] == 45
    catalog.write_snapshot(spark, spark.range(2).selectExpr("id", "'x' as name"), "numbers_for_test")
    assert spark.table("numbers_for_test").columns == ["id", "name"]
