"""A training corpus from raw documents, stage by stage.

Toxic documents are removed, then boilerplate lines, then near-duplicates; what is left
is mixed from its sources and packed into sequences of tokens.  Each stage takes the
documents that the one before kept and returns a DataFrame that is written as Parquet
before the next stage reads it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.boilerplate import drop_boilerplate
from panelkit.llm.duplicates import find_duplicates
from panelkit.llm.mixing import mix_sources, tempered_weights
from panelkit.llm.packing import pack_documents
from panelkit.llm.storage import read_table, written
from panelkit.llm.toxicity import score_toxicity


def with_row_keys(docs: DataFrame) -> DataFrame:
    """``docs``, read from files, with ``_row``: a number of its own for each row.

    It comes from the row's place in its file, so it is the same at every reading.
    """
    placed = docs.withColumns({"_file": F.col("_metadata.file_path"), "_at": F.col("_metadata.row_index")})
    files = sorted(r["_file"] for r in placed.select("_file").distinct().collect())
    numbers = docs.sparkSession.createDataFrame(list(zip(files, range(len(files)))), "_file string, _number long")
    keyed = placed.join(F.broadcast(numbers), "_file")
    return keyed.select(*docs.columns, (F.shiftleft("_number", 40) + F.col("_at")).alias("_row"))


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that aren't predicted to be toxic, judged by the labels in ``sf_dir``."""
    keyed = with_row_keys(docs)
    labels = keyed.select("_row", "doc_id").join(read_table(spark, sf_dir, "labels"), "doc_id").drop("doc_id")
    labels = written(labels.withColumnRenamed("_row", "doc_id"), "row-labels")
    toxic = score_toxicity(keyed.select(F.col("_row").alias("doc_id"), "text"), labels).filter("predicted = 1")
    return keyed.join(toxic.select(F.col("doc_id").alias("_row")), "_row", "left_anti").select(*docs.columns)


def remove_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that their source repeats, and their new lengths."""
    return drop_boilerplate(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def remove_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, which share 80 % of their shingles or more."""
    keyed = with_row_keys(docs)
    found = find_duplicates(keyed.select(F.col("_row").alias("doc_id"), "text"), threshold=80)
    groups = found.select(F.col("doc_id").alias("_row"), "component_id").join(keyed.select("_row", "doc_id"), "_row")
    # The smallest id stays; a row without an id only if no other has one.
    first = F.min(F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row")).alias("first")
    kept = groups.groupBy("component_id").agg(first).select("first._row")
    return keyed.join(kept, "_row", "left_semi").select(*docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents with their place in the mix, ``mix_slot`` and ``mix_place``."""
    return mix_sources(docs, tempered_weights(docs))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences that follow the mix."""
    return pack_documents(docs, keep_ids=True, order=["mix_slot", "mix_place"])


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_boilerplate),
    ("near-duplicates", remove_duplicates),
    ("mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
