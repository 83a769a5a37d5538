"""Merging delivered daily reports into the typed deaths panel.

For every (location, date) that appears among the valid report rows, the report with
the latest ``received_at`` (then the larger ``line_no``) wins and replaces all panel
rows of that key; ``icu_patients``, which reports do not carry, is kept as the
greatest value among the replaced panel rows.  Keys without a report keep their
panel rows unchanged.  The winner is chosen by a grouped maximum over a struct led by
(received_at, line_no), which aggregates map-side, and the panel rows are only
anti-joined against the (small) set of reported keys.  The merged panel is written
as a new snapshot, so merging the same reports again gives the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.sources.catalog import write_snapshot
from panelkit.sources.ingest import DEATHS_COUNTS, split_valid
from panelkit.sources.reports import REPORT_FIELDS, parse_lines, report_rows
from panelkit.sources.tables import load_table

KEYS = ["location", "date"]
PANEL_COLUMNS = [*REPORT_FIELDS, "icu_patients"]


def upsert_panel(panel: DataFrame, reports: DataFrame) -> DataFrame:
    """The panel with each reported key replaced by its latest report."""
    carried = [c for c in REPORT_FIELDS if c not in KEYS]
    latest = F.max(F.struct("received_at", "line_no", *carried)).alias("_w")
    winners = reports.groupBy(*KEYS).agg(latest)
    icu = panel.groupBy(*KEYS).agg(F.max("icu_patients").alias("icu_patients"))
    replaced = winners.join(icu, KEYS, "left").select(
        *[F.col(f"_w.{c}").alias(c) if c in carried else F.col(c) for c in REPORT_FIELDS],
        F.col("icu_patients"),
    )
    kept = panel.join(winners.select(*KEYS), KEYS, "left_anti").select(*PANEL_COLUMNS)
    return kept.unionByName(replaced.select(*PANEL_COLUMNS))


def deaths_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """The valid rows of the exported deaths panel, with typed counts."""
    return split_valid(load_table(spark, base_dir, "covid_deaths"), KEYS, DEATHS_COUNTS).rows


def merged_panel(spark: SparkSession, base_dir: str) -> DataFrame:
    """The upserted panel as a lazy plan: typed panel rows plus parsed reports."""
    reports = report_rows(parse_lines(load_table(spark, base_dir, "deaths_upload_lines")))
    return upsert_panel(deaths_rows(spark, base_dir), reports)


def panel_upsert(spark: SparkSession, base_dir: str, table: str = "deaths_panel_merged") -> DataFrame:
    """Merge the delivered reports into the typed panel and write it as ``table``."""
    return write_snapshot(spark, merged_panel(spark, base_dir), table)
