"""Continuous ingestion of delivered report lines.

Lines are parsed per micro-batch with the same expressions as the batch ingest, and
the typed rows and quarantined lines of batch ``n`` go to ``rows/batch_id=n`` and
``quarantine/batch_id=n``.  Nothing is dropped for lateness: parsing is stateless,
so a delivery arriving days late is parsed like any other.  Every ``compact_every``
batches both stores are folded into segments (see ``panelkit.streaming.common``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from panelkit.session import fresh_location
from panelkit.sources.reports import (
    QUARANTINE_COLUMNS,
    REPORT_COLUMNS,
    parse_lines,
    quarantined_lines,
    report_rows,
)
from panelkit.sources.tables import DEATHS_UPLOAD_LINES, table_path
from panelkit.streaming.common import (
    DEFAULT_COMPACT_EVERY,
    append_log,
    fold_segment,
    latest_compaction,
    mark_compaction,
    read_stream,
    run,
    write_batch,
)


def start_report_stream(
    spark: SparkSession,
    source: str,
    output: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    once: bool = False,
    compact_every: int = DEFAULT_COMPACT_EVERY,
) -> None:
    """Process the report-line files available under ``source``."""
    lines = read_stream(spark, source, DEATHS_UPLOAD_LINES, max_files_per_trigger)
    rows_schema, quarantine_schema = _schemas(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch)
        write_batch(report_rows(parsed), f"{output}/rows", batch_id)
        write_batch(quarantined_lines(parsed), f"{output}/quarantine", batch_id)
        if (batch_id + 1) % compact_every == 0:
            base = latest_compaction(spark, output, before=batch_id)
            fold_segment(spark, output, "rows", rows_schema, base, batch_id)
            fold_segment(spark, output, "quarantine", quarantine_schema, base, batch_id)
            mark_compaction(spark, output, batch_id)

    run(lines.writeStream.foreachBatch(sink), checkpoint, once)


def _schemas(spark: SparkSession) -> tuple[T.StructType, T.StructType]:
    """Schemas of the typed rows and of the quarantined lines."""
    parsed = parse_lines(spark.createDataFrame([], DEATHS_UPLOAD_LINES))
    return report_rows(parsed).schema, quarantined_lines(parsed).schema


def stream_rows(spark: SparkSession, output: str) -> DataFrame:
    """The typed rows written so far."""
    schema = _schemas(spark)[0]
    return append_log(spark, output, "rows", schema, latest_compaction(spark, output)).select(*REPORT_COLUMNS)


def stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """The quarantined lines written so far."""
    schema = _schemas(spark)[1]
    return append_log(spark, output, "quarantine", schema, latest_compaction(spark, output)).select(
        *QUARANTINE_COLUMNS
    )


def upload_lines_stream(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stream the delivered lines under ``base_dir`` through the parser; returns the
    typed rows once all available lines are processed."""
    run_dir = fresh_location(spark, "streams", "upload_lines")
    start_report_stream(
        spark, table_path(base_dir, "deaths_upload_lines"), f"{run_dir}/out", f"{run_dir}/checkpoint"
    )
    return stream_rows(spark, f"{run_dir}/out")
