"""Language identification by hyperdimensional profiles.

Every letter has a random vector of ones and minus ones.  Three letters in a row are bound
into one vector: each letter's is shifted by its place in the trigram and the three are
multiplied.  A text's profile is the sum (bundle) of the vectors of its trigrams, and so is
a language's, over all of its labelled texts; profiles of trigrams that differ are nearly
orthogonal, so the cosine of two profiles tells how alike their trigrams are.

Trigrams that all languages share say nothing, so the mean of the languages' profiles is
taken off each.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import free_name, read_table, written

DIMENSIONS = 1024
CODE_BITS = 21  # Unicode code points
CHARS_AT_ONCE = 2_000_000
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point whether it is a letter."""
    return np.array([chr(code).isalpha() for code in range(0x110000)])


@cache
def _letter_vector(code: int) -> np.ndarray:
    """A random vector that is the same in every process; 0 stands for the end of a word."""
    return np.random.default_rng(code).integers(0, 2, DIMENSIONS, np.int8) * 2 - 1


def trigrams(text: str) -> np.ndarray:
    """One number for each run of three letters, with one word end before and after each word."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.concatenate([[0], np.where(_letters()[codes], codes, 0), [0]]).astype(np.int64)
    codes = codes[np.concatenate([[True], (codes[1:] > 0) | (codes[:-1] > 0)])]
    found = codes[:-2] << 2 * CODE_BITS | codes[1:-1] << CODE_BITS | codes[2:]
    return found[codes[1:-1] > 0]


def bound(numbers: np.ndarray) -> np.ndarray:
    """The vectors of trigrams: products of their letters' vectors, shifted by place."""
    vectors = np.ones((len(numbers), DIMENSIONS), np.int8)
    for place in range(3):
        codes, at = np.unique(numbers >> place * CODE_BITS & (1 << CODE_BITS) - 1, return_inverse=True)
        if len(codes):
            vectors *= np.stack([np.roll(_letter_vector(int(code)), place) for code in codes])[at]
    return vectors


def _parts(texts: list[str]) -> Iterator[list[str]]:
    """Texts in runs of limited length; a longer text is a run of its own."""
    start, size = 0, 0
    for at, text in enumerate(texts):
        if size and size + len(text) > CHARS_AT_ONCE:
            yield texts[start:at]
            start, size = at, 0
        size += len(text)
    yield texts[start:]


def bundles(texts: list[str]) -> Iterator[np.ndarray]:
    """The profile of each text, a sum of trigram vectors; zero without letters."""
    for part in _parts(texts):
        found = [np.unique(trigrams(text), return_counts=True) for text in part]
        numbers, at = np.unique(np.concatenate([np.empty(0, np.int64), *(n for n, _ in found)]), return_inverse=True)
        vectors, start = bound(numbers), 0
        for _, counts in found:
            yield counts.astype(np.float32) @ vectors[at[start : start + len(counts)]].astype(np.float32)
            start += len(counts)


def learn_profiles(labelled: DataFrame) -> dict[str, np.ndarray]:
    """Unit profiles by language, learned from all rows of ``labelled`` (``text, lang``).

    Trigrams are counted by language in Spark, then bound and summed in tasks, so the driver
    gets one vector per language.  Rows with a null language or text teach nothing.
    """

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                for part in _parts(texts.tolist()):
                    numbers, counts = np.unique(np.concatenate([trigrams(text) for text in part]), return_counts=True)
                    yield pd.DataFrame({"lang": lang, "trigram": numbers, "n": counts})

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                total = np.zeros(DIMENSIONS)
                for at in range(0, len(rows), 10_000):
                    part = rows.iloc[at : at + 10_000]
                    total += part["share"].to_numpy() @ bound(part["trigram"].to_numpy()).astype(float)
                yield pd.DataFrame({"lang": lang, "at": np.arange(DIMENSIONS), "part": total})

    rows = labelled.filter("lang is not null and text is not null").select(F.col("lang").cast("string").alias("lang"), "text")
    counts = written(rows.mapInPandas(counted, "lang string, trigram long, n long").groupBy("lang", "trigram").agg(F.sum("n").alias("n")), "trigrams")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    shares = counts.join(totals, "lang").select("lang", "trigram", (F.col("n") / F.col("total")).alias("share"))
    parts = shares.mapInPandas(summed, "lang string, at int, part double").groupBy("lang", "at").agg(F.sum("part").alias("part"))
    profiles = parts.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("at", "part"))).alias("parts")).select("lang", "parts.part").collect()
    found = {row["lang"]: np.array(row["part"]) for row in sorted(profiles, key=lambda row: row["lang"])}
    if len(found) > 1:
        mean = np.mean(list(found.values()), axis=0)
        found = {lang: profile - mean for lang, profile in found.items()}
    return {lang: (profile / (np.linalg.norm(profile) or 1.0)).astype(np.float32) for lang, profile in found.items()}


def identify_languages(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """All columns of ``docs`` and ``lang_pred`` and ``score``, from ``text`` alone.

    ``score`` is the cosine between the text's profile and that of ``lang_pred``, the
    language that is closest; below 0 counts as 0, and of equal ones the first in order of
    names is taken.  A text that is null or has no letter is ``und`` with score 0, as is
    every text if nothing was learned.
    """
    names = list(profiles)
    matrix = np.stack([*profiles.values()]) if profiles else np.empty((0, DIMENSIONS), np.float32)

    @F.pandas_udf("lang_pred string, score double")
    def identified(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for profile in bundles(batch.fillna("").tolist()):
                length = float(np.linalg.norm(profile))
                if not names or not length:
                    found.append((UNKNOWN, 0.0))
                    continue
                closeness = matrix @ profile
                best = int(closeness.argmax())
                found.append((names[best], min(1.0, max(0.0, float(closeness[best]) / length))))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    kept = [column for column in docs.columns if column not in ("lang_pred", "score")]
    found = free_name(docs, "found")
    return docs.select(*kept, identified("text").alias(found)).select(*kept, f"{found}.lang_pred", f"{found}.score")


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them.

    ``held_out`` marks the third whose labels weren't used.
    """
    docs = read_table(spark, base_dir, "documents")
    docs = docs.withColumn("held_out", F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1)
    profiles = learn_profiles(docs.filter("not held_out"))
    return identify_languages(docs.select("doc_id", "held_out", "text"), profiles).drop("text")
