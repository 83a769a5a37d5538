"""Boilerplate lines by their frequency within a site.

A menu entry or licence notice stands on many pages of one site and may be rare
elsewhere.  Per site, the pages that hold a line are divided by all pages of the site;
lines above a ratio are dropped from the site's pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import free_name, read_table, written


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def drop_boilerplate(pages: DataFrame, site: str = "source", max_ratio: float = 0.005, min_pages: int = 4) -> DataFrame:
    """``pages`` with boilerplate lines taken out of ``text``; all rows and columns stay.

    A line is boilerplate if at least ``min_pages`` pages and more than ``max_ratio`` of
    all pages of the ``site`` hold it, apart from spaces around it.  Pages with the same
    lines count as one, so copies of a page don't make its own lines boilerplate.
    Every page loses all boilerplate lines of its site, even if little is left of it.
    Blank lines are never boilerplate, a null text stays null, and pages without a site
    form one site.

    The lines kept per site number at most its mean lines per page divided by
    ``max_ratio``, whatever the size of the site.
    """
    name = F.coalesce(F.col(site).cast("string"), F.lit(""))
    on_page = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda line: F.trim(line) != ""), _key))
    different = pages.select(name.alias("_site"), F.coalesce(on_page, F.array().cast("array<bigint>")).alias("_lines")).distinct()
    # A null beside the lines of each page counts the pages.
    counted = different.select("_site", F.explode(F.array_append("_lines", F.lit(None).cast("long"))).alias("_line"))
    counted = counted.groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_holding"))
    counted = written(counted.filter((F.col("_holding") >= min_pages) | F.col("_line").isNull()), "page-lines")
    totals = counted.filter(F.col("_line").isNull()).select("_site", F.col("_holding").alias("_pages"))
    frequent = (
        counted.filter(F.col("_line").isNotNull())
        .join(totals, "_site")
        .filter(F.col("_holding") > max_ratio * F.col("_pages"))
        .groupBy("_site")
        .agg(F.collect_list("_line").alias("_boilerplate"))
    )
    frequent = written(frequent, "boilerplate")
    key, lines = free_name(pages, "_site"), free_name(pages, "_boilerplate")
    joined = pages.withColumn(key, name).join(frequent.withColumnsRenamed({"_site": key, "_boilerplate": lines}), key, "left")
    left_over = F.array_join(
        F.filter(F.split("text", "\n"), lambda line: (F.trim(line) == "") | ~F.array_contains(lines, _key(line))), "\n"
    )
    return joined.withColumn("text", F.when(F.col(lines).isNull(), F.col("text")).otherwise(left_over)).select(*pages.columns)


def documents_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document without the lines that its source repeats, and its new length."""
    cleaned = drop_boilerplate(read_table(spark, base_dir, "documents"))
    return cleaned.withColumn("n_chars", F.length("text").cast("long"))
