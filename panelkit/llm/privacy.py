"""Personal data: direct identifiers and the words that give them away.

Direct identifiers (e-mail and IP addresses, card and phone numbers) are found by
pattern.  A word can disclose an identifier too, such as a rare name that stands near
one address again and again.  Over the whole corpus, the pointwise mutual information
between a word and an identifier is compared with the identifier's own information
content: at a ratio of one the word alone tells the identifier.  Words above a threshold
are removed from the documents that hold the identifier.  All work is done by Spark's
own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import free_name, read_table, written

KINDS = ("email", "ip", "card", "phone")
# Possessive quantifiers keep matching linear on long runs; \G lets a search go on where
# the match before ended.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# What a text must hold for the pattern to be worth a search.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]++\.[0-9]", "card": r"[0-9][\x200-9-]{11,}[0-9]", "phone": r"\+[0-9]"}
SPANS = "array<struct<kind: string, start: int, end: int, value: string>>"
LETTERS = r"\p{L}{3,}"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _passes_luhn(digits: Column) -> Column:
    def part(i: Column) -> Column:
        # From the right, every second digit counts double, less 9 if above 9.
        digit = F.substring(digits, F.length(digits) - i, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return F.when(i % 2 == 1, doubled).otherwise(digit)

    places = F.sequence(F.lit(0), F.length(digits) - 1)
    return F.aggregate(places, F.lit(0), lambda total, i: total + part(i)) % 10 == 0


def _accepted(kind: str, value: Column) -> Column:
    if kind == "ip":
        # Leading zeros aside, a part of over three digits is above 255.
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (p.try_cast("int") <= 255))
    if kind == "card":
        digits = _digits(value)
        return F.when(F.length(digits).between(13, 19), _passes_luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return F.length(_digits(value)).between(9, 15)
    return F.lit(True)


def located(text: Column, pattern: Column, kind: str) -> Column:
    """All matches of ``pattern`` as spans: code points, end exclusive."""
    pairs = F.arrays_zip(F.split(text, pattern, -1).alias("gap"), F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"))

    def add(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(F.lit(kind).alias("kind"), start.alias("start"), end.alias("end"), pair["match"].alias("value"))
        return F.struct(end.alias("at"), F.concat(state["spans"], F.array(span)).alias("spans"))

    matches = F.filter(pairs, lambda pair: pair["match"].isNotNull())
    nothing = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
    return F.aggregate(matches, nothing, add, lambda state: state["spans"])


def identifier_spans(text: Column) -> Column:
    """Direct identifiers of a text, by kind and then position."""

    def of_kind(kind: str) -> Column:
        spans = F.filter(located(text, F.lit(PATTERNS[kind]), kind), lambda s: _accepted(kind, s["value"]))
        return F.when(text.rlike(HINTS[kind]), spans).otherwise(F.array().cast(SPANS))

    return F.concat(*map(of_kind, KINDS))


def _contexts(text: Column, spans: Column, reach: int) -> Column:
    """Per identifier: its value, the words within ``reach`` characters, the outermost two."""

    def around(span: Column) -> Column:
        start = F.greatest(span["start"] - reach, F.lit(0))
        before = F.substring(text, start + 1, span["start"] - start)
        after = F.substring(text, span["end"] + 1, F.lit(reach))
        words = F.regexp_extract_all(F.lower(F.concat(before, F.lit(" "), after)), F.lit(LETTERS), F.lit(0))
        return F.struct(
            span["value"].alias("value"),
            F.array_distinct(words).alias("words"),
            F.get(words, F.lit(1)).alias("first"),
            F.get(words, F.size(words) - 2).alias("last"),
        )

    return F.transform(spans, around)


def find_personal_data(
    documents: DataFrame, disclosure: float = 0.9, min_documents: int = 3, reach: int = 80
) -> DataFrame:
    """``doc_id, spans, text_hash`` for every document of ``documents`` (``doc_id, text``).

    ``spans`` holds direct identifiers and, as kind ``term``, the words that disclose
    them.  A word discloses an identifier if their mutual information is at least
    ``disclosure`` times the identifier's information content and they meet within
    ``reach`` characters in ``min_documents`` or more different surroundings, which differ
    both at their beginning and at their end.  Copies of a text count once, and edited
    copies of one passage hardly differ at both ends, so neither adds evidence nor takes
    any away.  A null text has no spans, other columns are ignored, and repeated rows are
    searched one by one.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("_text"))
    keyed = texts.withColumn("text_hash", F.xxhash64("_text"))
    spans = keyed.withColumn("_spans", identifier_spans(F.col("_text")))
    found = written(
        spans.select("doc_id", "text_hash", "_spans", _contexts(F.col("_text"), F.col("_spans"), reach).alias("_contexts")),
        "identifiers",
    )
    holding = found.filter(F.size("_contexts") > 0)
    different = holding.select("text_hash", "_contexts").dropDuplicates(["text_hash"])
    contexts = written(different.select("text_hash", F.explode("_contexts").alias("c")).select("text_hash", "c.*"), "contexts")
    # One end for each beginning: as many different ends are as many surroundings that share neither.
    together = (
        contexts.select("value", "first", "last", F.explode("words").alias("term"))
        .groupBy("value", "term", "first")
        .agg(F.count(F.lit(1)).alias("n"), F.max_by("last", F.xxhash64("first", "last")).alias("last"))
        .groupBy("value", "term")
        .agg(F.sum("n").alias("together"), F.count_distinct("last").alias("surroundings"))
    )
    identifiers = contexts.groupBy("value").agg(F.count(F.lit(1)).alias("value_documents"))
    n_documents = F.lit(float(max(found.select("text_hash").distinct().count(), 2)))
    information = F.log2(n_documents / F.col("value_documents"))

    def discloses(term_documents: str) -> Column:
        mutual = F.log2(F.col("together") * n_documents / (F.col("value_documents") * F.col(term_documents)))
        return (information > 0) & (mutual >= disclosure * information)

    # Words in too many texts beside identifiers alone needn't be counted in all texts.
    beside = contexts.select("text_hash", F.explode("words").alias("term")).groupBy("term").agg(F.count_distinct("text_hash").alias("beside"))
    likely = together.filter(F.col("surroundings") >= min_documents).join(identifiers, "value").join(beside, "term")
    pairs = written(likely.filter(discloses("beside")), "identifier-terms")
    words = keyed.select("text_hash", F.explode(F.array_distinct(F.regexp_extract_all(F.lower("_text"), F.lit(LETTERS), F.lit(0)))).alias("term"))
    in_texts = words.join(pairs.select("term").distinct(), "term").distinct()
    frequency = in_texts.groupBy("term").agg(F.count(F.lit(1)).alias("term_documents"))
    disclosing = pairs.join(frequency, "term").filter(discloses("term_documents")).select("value", "term")
    # Every document that holds the identifier is searched, however far away the words stand.
    told_by = disclosing.groupBy("value").agg(F.collect_set("term").alias("terms"))
    per_document = written(
        holding.select("doc_id", "text_hash", F.explode(F.array_distinct("_spans.value")).alias("value"))
        .join(told_by, "value")
        .groupBy("doc_id", "text_hash")
        .agg(F.array_sort(F.array_distinct(F.flatten(F.collect_set("terms")))).alias("_terms")),
        "disclosing-terms",
    )
    pattern = F.concat(F.lit(r"(?iu)(?<!\p{L})(?:"), F.array_join("_terms", "|"), F.lit(r")(?!\p{L})"))
    term_spans = keyed.join(per_document, ["doc_id", "text_hash"]).groupBy("doc_id", "text_hash").agg(
        F.first(located(F.col("_text"), pattern, "term")).alias("_term_spans")
    )
    return found.join(term_spans, ["doc_id", "text_hash"], "left").select(
        "doc_id", "text_hash", F.concat("_spans", F.coalesce("_term_spans", F.array().cast(SPANS))).alias("spans")
    )


def sanitise(documents: DataFrame, **limits: float) -> DataFrame:
    """``documents`` with each identifier generalised to its kind and disclosing words removed.

    Takes the limits of :func:`find_personal_data`.  An identifier becomes ``[EMAIL]`` or
    the like; where spans overlap, the first replaces all that it touches.
    """
    spans = find_personal_data(documents, **limits).dropDuplicates(["doc_id", "text_hash"])
    by_place = F.sort_array(F.transform("spans", lambda s: F.struct(s["start"], s["end"], s["kind"])))
    key, text_hash, places = (free_name(documents, name) for name in ("_id", "_hash", "_places"))
    spans = spans.filter(F.size("spans") > 0).select(F.col("doc_id").alias(key), F.col("text_hash").alias(text_hash), by_place.alias(places))

    def replace(state: Column, span: Column) -> Column:
        gap = F.substring(F.col("text"), state["at"] + 1, span["start"] - state["at"])
        label = F.when(span["kind"] == "term", F.lit("")).otherwise(F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]")))
        replaced = F.struct(span["end"].alias("at"), F.concat(state["out"], gap, label).alias("out"))
        return F.when(span["start"] >= state["at"], replaced).otherwise(
            F.struct(F.greatest(state["at"], span["end"]).alias("at"), state["out"].alias("out"))
        )

    def finish(state: Column) -> Column:
        return F.concat(state["out"], F.substring(F.col("text"), state["at"] + 1, F.length("text")))

    clean = F.aggregate(places, F.struct(F.lit(0).alias("at"), F.lit("").alias("out")), replace, finish)
    same = documents["doc_id"].eqNullSafe(F.col(key)) & (F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == F.col(text_hash))
    joined = documents.join(spans, same, "left")
    return joined.withColumn("text", F.when(F.col(places).isNull(), F.col("text")).otherwise(clean)).select(*documents.columns)


def personal_data(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts, positions and a digest of the personal data in every document."""
    found = find_personal_data(read_table(spark, base_dir, "documents"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"] != "term")
    return found.select("doc_id", *map(counted, KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
