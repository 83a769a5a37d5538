"""Toxic passages by maximum-scoring segments.

Words are scored by how much more often toxic than clean documents use them: log-odds
with a Dirichlet prior taken from the whole vocabulary, so rare words stay near zero.
Only words that stand out significantly get a score; every other word costs a little.
One linear scan per text finds all maximal segments of positive total, the toxic
passages.  The best segment's total follows an extreme-value distribution in clean text
whose position grows with the log of the text's length; the excess over that position
is calibrated to a probability on the labelled documents.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table, written

WORD = re.compile(r"[^\W\d_]+")
NO_PASSAGE = -10.0
SCORED = "_evidence double, _passages array<struct<start: int, end: int, score: double>>"


@dataclass(frozen=True)
class ToxicWords:
    """Log-odds of the words that stand out in toxic text, and what other words cost."""

    scores: dict[str, float]
    cost: float


def toxic_passages(text: str, words: ToxicWords) -> tuple[list[tuple[int, int, float]], int]:
    """All maximal-scoring segments as (start, end, score) in characters, and the word count."""
    kept: list[tuple[int, int, float, float, int]] = []  # start, end, total before, total after, nearest lower segment
    total, last, count = 0.0, -1, 0
    for count, match in enumerate(WORD.finditer(text), start=1):
        score = words.scores.get(match[0].lower())
        if score is None:
            continue
        total -= words.cost * (count - last - 2) if last >= 0 else 0.0
        last = count - 1
        start, end, before, after = match.start(), match.end(), total, total + score
        total = after
        while True:
            below = len(kept) - 1
            while below >= 0 and kept[below][2] >= before:
                below = kept[below][4]
            if below < 0 or kept[below][3] >= after:
                kept.append((start, end, before, after, below))
                break
            start, before = kept[below][0], kept[below][2]
            del kept[below:]
    return [(start, end, after - before) for start, end, before, after, _ in kept], count


def _sampled(labels: DataFrame, most: int) -> DataFrame:
    """About ``most`` labelled documents at most, chosen by a hash of their ids."""
    usable = labels.filter(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull())
    usable = usable.groupBy("doc_id").agg((F.max("toxic") == 1).alias("toxic"))
    share = most / max(usable.count(), most)
    return usable.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < round(share * 1_000_000))


def learn_toxic_words(labelled: DataFrame, prior_share: float = 0.05, min_z: float = 3.5, min_score: float = 1.0, max_words: int = 20_000) -> ToxicWords:
    """Score words from ``text`` and a boolean ``toxic``.

    A word counts once per document, so one that a single text repeats doesn't stand out.
    ``prior_share`` is the weight of the Dirichlet prior as a share of all counts.  Words
    need log-odds of ``min_score`` and a signed root of the likelihood ratio of ``min_z``,
    which also judges the few uses in a rarer language rightly; the ``max_words`` most
    significant ones are kept, which bounds the model.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = {flag: Counter() for flag in (True, False)}
            for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
                counts[bool(toxic)].update({w.lower() for w in WORD.findall(text or "")})
            vocabulary = list(counts[True].keys() | counts[False].keys())
            yield pd.DataFrame(
                {"word": vocabulary, "y": [counts[True][w] for w in vocabulary], "n": [counts[False][w] for w in vocabulary]}
            )

    counts = written(
        labelled.select("text", "toxic").mapInPandas(count, "word string, y long, n long").groupBy("word").agg(F.sum("y").alias("y"), F.sum("n").alias("n")),
        "toxic-word-counts",
    )
    totals = counts.agg(F.sum("y").alias("y"), F.sum("n").alias("n")).first()
    all_y, all_n = totals["y"] or 0, totals["n"] or 0
    if not all_y or not all_n:
        return ToxicWords({}, 0.0)
    prior = prior_share * (all_y + all_n)
    expected = (F.col("y") + F.col("n")) * prior_share
    y, n = F.col("y") + expected, F.col("n") + expected
    log_odds = F.log(y / (all_y + prior - y)) - F.log(n / (all_n + prior - n))
    share = all_y / (all_y + all_n)
    uses = F.col("y") + F.col("n")
    surprise = F.col("y") * F.log(F.greatest("y", F.lit(1)) / (uses * share)) + F.col("n") * F.log(
        F.greatest("n", F.lit(1)) / (uses * (1 - share))
    )
    z = F.signum(log_odds) * F.sqrt(2 * F.greatest(surprise, F.lit(0.0)))
    scored = counts.select("word", "y", "n", log_odds.alias("score"), z.alias("z"))
    chosen = scored.filter((F.col("z") >= min_z) & (F.col("score") >= min_score)).orderBy(F.desc("z"), "word").limit(max_words).collect()
    toxic_share = min(0.5, sum(r["y"] for r in chosen) / all_y)
    clean_share = min(0.5, sum(r["n"] for r in chosen) / all_n)
    cost = max(1e-4, math.log1p(-clean_share) - math.log1p(-toxic_share))
    return ToxicWords({r["word"]: r["score"] for r in chosen}, cost)


def find_passages(documents: DataFrame, words: ToxicWords) -> DataFrame:
    """``documents`` with ``_evidence`` and ``_passages`` of each text."""

    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            rows = []
            for text in texts:
                passages, count = toxic_passages(text, words)
                best = max((score for _, _, score in passages), default=0.0)
                evidence = max(NO_PASSAGE, best - math.log(count)) if passages else NO_PASSAGE
                rows.append((evidence, [dict(zip(("start", "end", "score"), p, strict=True)) for p in passages]))
            yield pd.DataFrame(rows, columns=["_evidence", "_passages"])

    found = F.pandas_udf(scan, SCORED)(F.coalesce("text", F.lit("")))
    return documents.withColumn("_found", found)


def calibrate(evidence: DataFrame, steps: int = 50) -> tuple[float, float]:
    """Logistic intercept and slope of ``toxic`` on ``evidence``, from counts per half unit."""
    level = F.round(F.least("evidence", F.lit(40.0)) * 2) / 2
    counts = evidence.groupBy(level.alias("x")).agg(F.count_if("toxic").alias("y"), F.count(F.lit(1)).alias("n")).collect()
    if not counts:
        return -1.0, 0.1
    a, b = 0.0, 0.0
    for _ in range(steps):  # Newton's method with a weak pull to zero
        ga, gb, aa, ab, bb = -1e-3 * a, -1e-3 * b, 1e-3, 0.0, 1e-3
        for r in counts:
            p = 1 / (1 + math.exp(-max(-30.0, min(30.0, a + b * r["x"]))))
            error, weight = r["y"] - r["n"] * p, r["n"] * p * (1 - p)
            ga, gb = ga + error, gb + error * r["x"]
            aa, ab, bb = aa + weight, ab + weight * r["x"], bb + weight * r["x"] ** 2
        det = aa * bb - ab * ab
        da, db = (bb * ga - ab * gb) / det, (aa * gb - ab * ga) / det
        scale = min(1.0, 2.0 / max(abs(da), abs(db), 1e-9))
        a, b = a + scale * da, b + scale * db
    return a, b


def score_toxicity(documents: DataFrame, labels: DataFrame, max_labelled: int = 200_000) -> DataFrame:
    """``doc_id, score, predicted, passages`` for every document.

    ``documents`` holds ``doc_id, text`` and ``labels`` holds ``doc_id, toxic`` (1 or 0);
    other columns are ignored.  The model is fitted on about ``max_labelled`` labelled
    documents at most, so the labels can be broadcast; every document is scored over its
    whole text.  Null and empty texts get the score of a text without toxic passages.
    Without labels of both kinds no word is toxic.
    """
    texts = documents.select("doc_id", "text")
    sample = F.broadcast(_sampled(labels, max_labelled))
    words = learn_toxic_words(texts.join(sample, "doc_id"))
    found = written(
        find_passages(texts, words).select("doc_id", F.col("_found._evidence").alias("evidence"), F.col("_found._passages").alias("passages")),
        "toxic-passages",
    )
    a, b = calibrate(found.join(sample, "doc_id"))
    score = 1 / (1 + F.exp(-(a + b * F.col("evidence"))))
    return found.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"), "passages")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labelled ones.

    A document is held out of learning if the CRC-32 of its id is divisible by five, so
    the held-out rows measure how well the scores carry over.
    """
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = read_table(spark, base_dir, "labels").filter(~held_out)
    scored = score_toxicity(read_table(spark, base_dir, "documents"), labels)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted", F.size("passages").alias("n_passages"))
