"""Every version of the daily figures that report files have delivered.

A location's figures for one date are reported again and again, mostly unchanged.  Only a
change starts a new version, which is valid from the delivery that brought it until the next
one, so the figures known at any past moment can be looked up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.sources.reports import parse_lines, report_rows
from panelkit.sources.tables import load_table

KEYS = ["location", "date"]
FIGURES = ["total_cases", "new_cases", "total_deaths", "new_deaths"]


def report_versions(reports: DataFrame) -> DataFrame:
    """One row per version of each (location, date), with the span of time it was current.

    ``reports`` holds parsed report rows.  Of several reports received at one moment the one
    with the greatest line number counts, then the greatest file name.  Figures that are null
    in both of two reports are equal.  ``valid_to`` is null for the current version.
    """
    # One row per key and delivery, combined before the shuffle; repeated deliveries add nothing.
    last = F.max(F.struct("line_no", "file_name", *FIGURES)).alias("last")
    received = reports.groupBy(*KEYS, "received_at").agg(last).select(*KEYS, "received_at", F.struct(*[f"last.{c}" for c in FIGURES]).alias("figures"))
    in_order = Window.partitionBy(*KEYS).orderBy("received_at")
    before = received.withColumn("before", F.lag("figures").over(in_order))
    # A report always has figures, so only the first has none before it.
    changes = before.filter(F.col("before").isNull() | ~F.col("figures").eqNullSafe(F.col("before")))
    return changes.select(
        *KEYS,
        F.row_number().over(in_order).alias("version"),
        F.col("received_at").alias("valid_from"),
        F.lead("received_at").over(in_order).alias("valid_to"),
        "figures.*",
    )


def known_at(versions: DataFrame, moment: dt.datetime | Column) -> DataFrame:
    """The versions that were current at ``moment``, at most one per location and date."""
    at = moment if isinstance(moment, Column) else F.lit(moment).cast("timestamp_ntz")
    return versions.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))


def covid_report_revisions(spark: SparkSession, base_dir: str) -> DataFrame:
    """The version history of all figures in the received report files."""
    return report_versions(report_rows(parse_lines(load_table(spark, base_dir, "deaths_upload_lines"))))
