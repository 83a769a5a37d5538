"""Typed ingestion of exported panel tables, with a quarantine for rows that fail.

An export stores counts as text.  Ingestion reads the export with its declared
schema, validates each row, converts the text counts of valid rows to integers and
writes two tables: the typed table and a quarantine holding each invalid row exactly
as received plus the reason it was set aside.  Both are written as new snapshots, so
a rerun replaces the previous output instead of appending to it.

Validation and conversion are column expressions evaluated in one pass; the valid
and invalid outputs are two filters over the same scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.functions import is_count_text, text_to_whole
from panelkit.sources.catalog import write_snapshot
from panelkit.sources.tables import load_table

DEATHS_COUNTS = ["total_cases", "total_deaths", "icu_patients"]
VACCINATION_COUNTS = ["new_tests", "total_vaccinations", "people_vaccinated", "new_vaccinations"]


@dataclass
class Ingested:
    """The typed rows and the quarantined rows of one ingestion run."""

    rows: DataFrame
    quarantine: DataFrame


def rejection_reason(required: Sequence[str], counts: Sequence[str]) -> Column:
    """Semicolon-joined reasons a row is invalid; null for a valid row."""
    checks = [
        F.when(F.col(c).isNull(), F.lit(f"missing {c}")) for c in required
    ] + [
        F.when(~is_count_text(c), F.concat(F.lit(f"{c} is not a whole number: '"), F.col(c), F.lit("'")))
        for c in counts
    ]
    reasons = F.concat_ws("; ", *checks)
    return F.nullif(reasons, F.lit(""))


def typed_counts(df: DataFrame, counts: Sequence[str]) -> DataFrame:
    """Valid rows with the text counts converted to bigint, other columns unchanged."""
    return df.withColumns({c: text_to_whole(c) for c in counts})


def split_valid(df: DataFrame, required: Sequence[str], counts: Sequence[str]) -> Ingested:
    """Validate ``df``: typed valid rows, and invalid rows with a ``reason`` column."""
    checked = df.withColumn("_reason", rejection_reason(required, counts))
    rows = typed_counts(checked.filter(F.col("_reason").isNull()).drop("_reason"), counts)
    quarantine = checked.filter(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return Ingested(rows, quarantine)


def ingest_table(
    spark: SparkSession,
    base_dir: str,
    table: str,
    counts: Sequence[str],
    out_table: str,
) -> Ingested:
    """Ingest export ``table`` from ``base_dir`` into ``out_table`` and
    ``out_table + '_quarantine'``; returns both as written."""
    raw = load_table(spark, base_dir, table)
    parts = split_valid(raw, ["location", "date"], counts)
    rows = write_snapshot(spark, parts.rows, out_table)
    quarantine = write_snapshot(spark, parts.quarantine, f"{out_table}_quarantine")
    return Ingested(rows, quarantine)


def deaths_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed deaths panel (total_cases, total_deaths, icu_patients as bigint)."""
    return ingest_table(spark, base_dir, "covid_deaths", DEATHS_COUNTS, "deaths_panel").rows


def vaccinations_ingest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed vaccinations table (the four text counts as bigint)."""
    return ingest_table(
        spark, base_dir, "covid_vaccinations", VACCINATION_COUNTS, "vaccinations_typed"
    ).rows


# -- reference SQL ------------------------------------------------------------------------

def _valid_sql(counts: Sequence[str]) -> str:
    from panelkit.functions.numbers import WHOLE_TEXT

    checks = ["location IS NOT NULL", "date IS NOT NULL"] + [
        f"({c} IS NULL OR trim({c}) = '' OR (regexp_full_match(trim({c}), '{WHOLE_TEXT}') "
        f"AND TRY_CAST(regexp_extract(trim({c}), '^([+-]?[0-9]+)', 1) AS BIGINT) IS NOT NULL))"
        for c in counts
    ]
    return " AND ".join(checks)


def _typed_sql(c: str) -> str:
    from panelkit.plans.sqltext import sql_whole

    return f"{sql_whole(c)} AS {c}"


DEATHS_INGEST_SQL = f"""
SELECT * REPLACE ({', '.join(_typed_sql(c) for c in DEATHS_COUNTS)})
FROM covid_deaths WHERE {_valid_sql(DEATHS_COUNTS)}
"""

VACCINATIONS_INGEST_SQL = f"""
SELECT * REPLACE ({', '.join(_typed_sql(c) for c in VACCINATION_COUNTS)})
FROM covid_vaccinations WHERE {_valid_sql(VACCINATION_COUNTS)}
"""
