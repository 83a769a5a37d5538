"""Quality rules learned as a decision list over text statistics.

Text statistics are Spark expressions.  From labelled documents, sequential covering
learns a short list of readable rules, each a conjunction of thresholds such as
``symbol_share > 0.04 AND n_words <= 300``: a rule grows by the condition with the best
information gain, is pruned on documents held back from growing, and the documents it
covers are set aside before the next rule is learned.  The list becomes one ordered
conditional expression.  All counting happens in Spark; the driver only sees counts per
statistic and bin, so its work does not grow with the data.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table, written

SPACE = r"[\x20\x09-\x0D]+"
WINDOW = 5
FEATURES = {
    "mean_word_chars": "word_chars / greatest(n_words, 1)",
    "symbol_share": "n_symbols / greatest(word_chars, 1)",
    "upper_share": "n_upper / greatest(word_chars, 1)",
    "exclamation_share": "n_exclamations / greatest(n_words, 1)",
    "duplicate_line_share": "n_dup_lines / greatest(n_lines, 1)",
    "repeat_share": "n_repeat_words / greatest(n_words, 1)",
    "n_words": "cast(n_words as double)",
}


def _repeated_words(words: Column) -> Column:
    """Words lying in a five-word window whose words occur in another window too."""
    last_start = F.size(words) - WINDOW
    windows = F.transform(
        F.sequence(F.lit(0), last_start),
        lambda i: F.xxhash64(*[F.get(words, i + k) for k in range(WINDOW)]),
    )

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def repeated(entries: Column) -> Column:
            same = F.filter(
                F.transform(
                    entries,
                    lambda e, k: F.when(
                        ((k > 0) & (F.get(entries, k - 1)["h"] == e["h"]))
                        | F.coalesce(F.get(entries, k + 1)["h"] == e["h"], F.lit(False)),
                        e["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            )
            return F.sort_array(same)

        starts = F.transform(F.array(ordered), repeated)[0]
        # Each repeated window adds the words up to the next repeated window's start.
        return F.transform(
            F.array(starts),
            lambda s: F.aggregate(
                F.transform(s, lambda at, k: F.least(F.coalesce(F.get(s, k + 1) - at, F.lit(WINDOW)), F.lit(WINDOW))),
                F.lit(0),
                lambda total, n: total + n,
            ),
        )[0]

    counted = F.transform(
        F.array(windows),
        lambda hs: F.when(F.size(F.array_distinct(hs)) == F.size(hs), F.lit(0)).otherwise(covered(hs)),
    )[0]
    return F.when(last_start >= 1, counted).otherwise(F.lit(0))


def text_statistics(documents: DataFrame) -> DataFrame:
    """Counts per document, as longs, from whole texts; a null text counts as empty."""
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id",
        text.alias("_text"),
        F.array_remove(F.split(text, SPACE), "").alias("_words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
    )
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.array_join("_words", "")),
        "n_symbols": F.regexp_count("_text", F.lit(r"[#*$%&|<>]")),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": _repeated_words(F.col("_words")),
        "n_lines": F.size("_lines"),
        "n_upper": F.regexp_count("_text", F.lit(r"[A-ZÀ-ÖØ-Þ]")),
        "n_exclamations": F.regexp_count("_text", F.lit("!")),
    }
    return split.select("doc_id", *[c.cast("long").alias(name) for name, c in counts.items()])


def base_failed() -> Column:
    """Fewer than ten words, or more than a fifth of the words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.expr(FEATURES[self.feature])
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.6g}"


Rule = tuple[Condition, ...]


def _matches(rule: Rule) -> Column:
    matched = F.lit(True)
    for condition in rule:
        matched = matched & condition.column()
    return matched


def rejected_by(rules: list[Rule]) -> Column:
    """Number of the first rule that a document matches, from 1; 0 if none does."""
    verdict = F.lit(0)
    for i, rule in reversed(list(enumerate(rules, start=1))):
        verdict = F.when(_matches(rule), F.lit(i)).otherwise(verdict)
    return verdict


def _gain(p: float, n: float, p0: float, n0: float) -> float:
    """Information gained per bad document when a rule covering (p0, n0) narrows to (p, n)."""
    if p == 0:
        return 0.0
    return p * (math.log2(p / (p + n)) - math.log2(p0 / (p0 + n0)))


def learn_rules(
    labelled: DataFrame,
    bins: int = 32,
    max_rules: int = 8,
    max_conditions: int = 3,
    min_precision: float = 0.8,
    min_covered: int = 5,
) -> list[Rule]:
    """Rules that recognise documents labelled bad.

    ``labelled`` holds the text statistics and a boolean ``bad``.  Thresholds are the
    ``bins`` quantiles of each statistic.  A rule is kept if at least ``min_precision``
    of what it covers among the pruning documents is bad; with too few labelled
    documents of either kind the list is empty and nothing is rejected.
    """
    names = list(FEATURES)
    values = labelled.select("doc_id", "bad", *[F.expr(e).alias(f) for f, e in FEATURES.items()])
    steps = [i / bins for i in range(1, bins)]
    # A rare fault fills no quantile of all documents, so bad ones give thresholds too.
    cuts = values.agg(
        *[F.percentile_approx(f, steps).alias(f) for f in names],
        *[F.percentile_approx(F.when(F.col("bad"), F.col(f)), steps).alias(f"bad_{f}") for f in names],
    ).first()
    thresholds = {f: sorted({*(cuts[f] or []), *(cuts[f"bad_{f}"] or [])}) for f in names}
    if not any(thresholds.values()):
        return []

    def thresholds_below(value: Column, of_feature: list[float]) -> Column:
        return F.size(F.filter(F.array(*map(F.lit, of_feature)), lambda t: t < value))

    binned = values.select(
        (F.pmod(F.xxhash64("doc_id"), F.lit(3)) == 0).alias("prunes"),
        "bad",
        *[thresholds_below(F.col(f), thresholds[f]).alias(f) for f in names],
    )
    cells = written(binned.groupBy("prunes", *names).agg(
        F.count_if(F.col("bad")).alias("p"), F.count_if(~F.col("bad")).alias("n")
    ), "rule-cells")

    def within(rule: Rule) -> Column:
        matched = F.lit(True)
        for c in rule:
            at = thresholds[c.feature].index(c.threshold)
            matched = matched & (F.col(c.feature) > at if c.above else F.col(c.feature) <= at)
        return matched

    def totals(rows: DataFrame, rule_prefixes: list[Rule]) -> list[tuple[int, int]]:
        sums = []
        for k, prefix in enumerate(rule_prefixes):
            sums += [F.sum(F.when(within(prefix), F.col(c))).alias(f"{c}{k}") for c in "pn"]
        found = rows.agg(*sums).first()
        return [(found[f"p{k}"] or 0, found[f"n{k}"] or 0) for k in range(len(rule_prefixes))]

    def best_condition(rows: DataFrame, rule: Rule) -> Condition | None:
        per_bin = (
            rows.filter(within(rule))
            .select("p", "n", F.explode(F.array(*[F.struct(F.lit(f).alias("f"), F.col(f).alias("bin")) for f in names])).alias("at"))
            .groupBy("at.f", "at.bin")
            .agg(F.sum("p").alias("p"), F.sum("n").alias("n"))
            .collect()
        )
        best, best_gain = None, 1e-9
        for f in names:
            counts = {r["bin"]: (r["p"], r["n"]) for r in per_bin if r["f"] == f}
            p0, n0 = (sum(c[i] for c in counts.values()) for i in (0, 1))
            below_p = below_n = 0
            for at, threshold in enumerate(thresholds[f]):
                p, n = counts.get(at, (0, 0))
                below_p, below_n = below_p + p, below_n + n
                for above, (p, n) in ((False, (below_p, below_n)), (True, (p0 - below_p, n0 - below_n))):
                    if p + n >= min_covered and p and (gain := _gain(p, n, p0, n0)) > best_gain:
                        best, best_gain = Condition(f, above, threshold), gain
        return best

    rules: list[Rule] = []
    left = cells
    while len(rules) < max_rules:
        growing, rule = left.filter(~F.col("prunes")), ()
        while len(rule) < max_conditions and (condition := best_condition(growing, rule)):
            rule = (*rule, condition)
        if not rule:
            break
        prefixes = [rule[: k + 1] for k in range(len(rule))]
        held_back = totals(left.filter("prunes"), prefixes)
        worth = [(p - n) / (p + n) if p + n >= min_covered else -1.0 for p, n in held_back]
        best = max(range(len(rule)), key=lambda k: (worth[k], -k))
        if worth[best] < 2 * min_precision - 1:
            break
        rules.append(prefixes[best])
        left = left.filter(~within(prefixes[best]))
    return rules


def judge_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Text statistics and verdict of every document.

    ``documents`` holds ``doc_id, text`` and ``labels`` holds ``doc_id, quality`` (1
    good, 0 bad); other columns are ignored and null labels are not learned from.  A
    document fails if it breaks a base limit (``base_failed``) or matches a learned rule
    (``rule``, its number, else 0).  Repeated documents are judged one by one.
    """
    statistics = written(text_statistics(documents), "text-statistics").withColumn("base_failed", base_failed())
    quality = labels.filter(F.col("quality").isNotNull()).select("doc_id", (F.col("quality") == 0).alias("bad"))
    rules = learn_rules(statistics.filter(~F.col("base_failed")).join(quality, "doc_id"))
    judged = statistics.withColumn("rule", rejected_by(rules))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.col("rule") == 0))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document by the base limits and the rules learned from the labels."""
    judged = judge_quality(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule"
    )
