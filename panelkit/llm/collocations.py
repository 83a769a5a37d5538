"""Collocations: phrases whose words stand together far more often than chance.

Frequent phrases are mined from a sample first (Toivonen's method), which proposes phrases.
One pass over all documents then counts these exactly, and with them their negative border:
every phrase that was not proposed itself, but whose beginning and end, each one word
shorter, were.  Most of the border is rare, so it is counted by hashed slots instead of
words.  If a slot turns out to be frequent, a phrase of the border may be, and longer ones
around it too; a last pass counts all of those exactly.  The result is exact, whatever the
sample held; a good sample saves work.

Tasks learn which phrases are known from a table of one bit a slot, so what is sent to them
doesn't grow with the corpus.  Phrases that share a slot cost some needless counting and
change no result, as in the end phrases are counted by their words.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table, written

SLOT_BITS = 26  # 2**26 bits take 8 MB
AT_ONCE = 2_000_000  # words that a task counts before it puts out their phrases
SLICE = 1 << 20
BREAKS = bytes.maketrans(b",;:!?\n\x0b\x0c\r", b"." * 9)
COUNTS = "phrase string, slot int, count long"  # the phrase after its language and a tab
NO_SLOTS = np.zeros(1 << SLOT_BITS - 6, np.uint64)
#: Given a length, which phrases are known and which hold a fresh one: which to count by words, which by slot.
Choice = Callable[[int, np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray]]


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text, with ``.`` between its pieces, in slices that end with a piece."""
    text = text.lower().translate(BREAKS)
    start = 0
    while start < len(text):
        end = text.find(b".", start + SLICE) + 1 or len(text)
        yield text[start:end].replace(b".", b" . ").split()
        start = end


def _slots(keys: np.ndarray) -> np.ndarray:
    return ((keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SLOT_BITS)).astype(np.int32)


def _has(table: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (table[slots >> 6] >> (slots & 63).astype(np.uint64) & np.uint64(1)).astype(bool)


class _Seen:
    """Words of one language in the order read, as numbers; 0 stands between pieces."""

    def __init__(self) -> None:
        self.numbers: defaultdict[bytes, int] = defaultdict(count().__next__)
        self.parts = [np.array([self.numbers[b"."]])]

    def add(self, text: bytes) -> int:
        read = 0
        for words in _words(text):
            self.parts.append(np.fromiter(map(self.numbers.__getitem__, words), np.int64, len(words)))
            read += len(words)
        self.parts.append(self.parts[0])
        return read

    def phrases(self, known: np.ndarray, fresh: np.ndarray, longest: int, choose: Choice) -> Iterator[tuple[list[bytes] | None, np.ndarray, np.ndarray]]:
        """Words, slots and counts of the phrases chosen, if both of their ends are known or hold a fresh phrase."""
        words, text = list(self.numbers), np.concatenate(self.parts)
        hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        keys, totals, first = hashes, np.bincount(text), np.unique(text, return_index=True)[1]
        at = text  # number of the phrase that starts at each place
        is_known, around = np.arange(len(words)) > 0, np.zeros(len(words), bool)
        for n in range(1, longest + 1):
            slots = _slots(keys)
            is_known, around = is_known & _has(known, slots), around | _has(fresh, slots)
            if n == 1:
                is_known[0] = around[0] = False
            by_words, by_slot = choose(n, is_known, around)
            if n == 1:
                by_slot = by_slot & (np.arange(len(words)) > 0)
            spelled = text[first[by_words][:, None] + np.arange(n)].tolist()
            yield [b" ".join([words[w] for w in phrase]) for phrase in spelled], slots[by_words], totals[by_words]
            yield None, slots[by_slot], totals[by_slot]
            is_open = np.append(is_known | around, False)  # the last one for places without a phrase
            starts = np.flatnonzero(is_open[at[:-1]] & is_open[at[1:]])
            if n == longest or not len(starts):
                return
            pairs = at[starts] * len(words) + text[starts + n]
            _, first, numbers, totals = np.unique(pairs, return_index=True, return_inverse=True, return_counts=True)
            first = starts[first]
            head, tail = at[first], at[first + 1]
            keys = keys[head] * np.uint64(0xD6E8FEB86659FD93) + hashes[text[first + n]]
            is_known, around = is_known[head] & is_known[tail], around[head] | around[tail]
            at = np.full(len(text), -1)
            at[starts] = numbers


def _count(docs: DataFrame, min_count: float, known: np.ndarray, fresh: np.ndarray, longest: int, choose: Choice) -> DataFrame:
    """Phrases and slots (with a null phrase) that occur ``min_count`` times, and all words' number as that of no words."""

    def put_out(seen: dict[str, _Seen]) -> Iterator[pa.RecordBatch]:
        for lang, words in seen.items():
            start = lang.encode() + b"\t"
            total = sum(np.count_nonzero(part) for part in words.parts)
            yield pa.RecordBatch.from_arrays([pa.array([start.decode()]), pa.array([0], pa.int32()), pa.array([total])], ["phrase", "slot", "count"])
            for phrases, slots, totals in words.phrases(known, fresh, longest, choose):
                for k in range(0, len(slots), 100_000):
                    part = slice(k, k + 100_000)
                    spelled = pa.nulls(len(slots[part]), pa.string()) if phrases is None else pa.array([start + p for p in phrases[part]], pa.binary()).cast(pa.string())
                    yield pa.RecordBatch.from_arrays([spelled, pa.array(slots[part]), pa.array(totals[part])], ["phrase", "slot", "count"])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: defaultdict[str, _Seen] = defaultdict(_Seen)
        read = 0
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"]):
                read += seen[lang].add(text.as_py())
                if read > AT_ONCE:
                    yield from put_out(seen)
                    seen.clear()
                    read = 0
        yield from put_out(seen)

    counts = docs.mapInArrow(counted, COUNTS).groupBy("phrase", "slot").agg(F.sum("count").alias("count"))
    return written(counts.filter((F.col("count") >= min_count) | F.col("phrase").endswith("\t")), "phrases")


def _table(slots: DataFrame) -> np.ndarray:
    """One bit for each of the ``slots``; at most 2**20 rows reach the driver."""
    bit = F.expr("shiftleft(1L, slot % 64)")
    found = slots.groupBy(F.expr("cast(slot div 64 as int)").alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = NO_SLOTS.copy()
    table[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return table


def _proposed(sample: DataFrame, min_count: float, longest: int) -> np.ndarray:
    """Slots of the phrases that are frequent in a sample, found one length after the other."""
    known = NO_SLOTS
    for length in range(1, longest + 1):
        slots = _count(sample, min_count, known, NO_SLOTS, length, lambda n, is_known, around: (around, np.full(len(around), n == length)))
        known = known | _table(slots.filter("phrase is null"))
    return known


def frequent_phrases(docs: DataFrame, min_count: int = 100, longest: int = 5, share: float = 0.2) -> DataFrame:
    """``lang, phrase, n_words, count`` of every phrase that occurs ``min_count`` times in a language.

    ``share`` of the documents are mined for proposals, with a threshold two standard
    deviations below the count that a phrase at the limit has there on average.  The row
    with ``n_words`` 0 holds the number of all words of a language.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("binary").alias("text")).filter("text is not null")
    expected = share * min_count
    known = _proposed(docs.sample(share, seed=1), max(2.0, expected - 2 * expected**0.5), longest)
    counted = _count(docs, min_count, known, NO_SLOTS, longest, lambda n, is_known, around: (is_known, ~is_known))
    fresh = _table(counted.filter("phrase is null"))
    added = _count(docs, min_count, known, fresh, longest, lambda n, is_known, around: (around & ~is_known, np.zeros(len(around), bool)))
    found = counted.filter("phrase is not null").union(added.filter(~F.col("phrase").endswith("\t")))
    phrase = F.substring_index("phrase", "\t", -1)
    lang = F.expr("substring(phrase, 1, length(phrase) - length(substring_index(phrase, '\t', -1)) - 1)")
    n_words = F.when(phrase == "", 0).otherwise(F.size(F.split(phrase, " ")))
    return found.select(lang.alias("lang"), phrase.alias("phrase"), n_words.alias("n_words"), "count")


def _words_of(first: int | Column, n: int | Column) -> Column:
    return F.array_join(F.slice(F.split("phrase", " "), first, n), " ")


def mine_collocations(docs: DataFrame, min_count: int = 100, longest: int = 5, top: int = 2000) -> DataFrame:
    """The ``top`` collocations of each language: ``lang, rank, phrase, a, l, r, n, score``.

    ``docs`` holds ``lang`` and ``text``; other columns are ignored.  A null language counts
    as ``und``; a null or empty text has no phrases.  Letters A to Z are lower-cased, and no
    phrase reaches across a mark of punctuation or a line's end.  Repeated rows count as
    often as they stand there.

    A phrase of 2 to ``longest`` words that occurs ``a >= min_count`` times is cut in two
    where its parts, found ``l`` and ``r`` times among ``n`` words, explain it best; its
    score is ``1000 * a * n / (l * r)`` there, rounded down.  A phrase that only occurs
    inside one longer phrase is left out for that.  Ties go to the more frequent phrase,
    then to the first in byte order.
    """
    found = written(frequent_phrases(docs, min_count, longest), "frequent-phrases")
    phrases = found.filter("n_words >= 2").withColumnRenamed("count", "a")
    # A count never grows with length, so phrases one word longer tell for all longer ones.
    longer = phrases.filter("n_words >= 3").withColumn("part", F.explode(F.array(F.lit(1), F.lit(2))))
    longer = longer.select("lang", _words_of(F.col("part"), F.col("n_words") - 1).alias("phrase"), "a")
    cut = phrases.join(longer, ["lang", "phrase", "a"], "left_anti").withColumn("k", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
    cut = cut.withColumns({"left": _words_of(1, F.col("k")), "right": _words_of(F.col("k") + 1, F.col("n_words") - F.col("k"))})
    parts = found.filter("n_words >= 1")
    cut = cut.join(parts.select("lang", F.col("phrase").alias("left"), F.col("count").alias("l")), ["lang", "left"])
    cut = cut.join(parts.select("lang", F.col("phrase").alias("right"), F.col("count").alias("r")), ["lang", "right"])
    cut = cut.join(found.filter("n_words = 0").select("lang", F.col("count").alias("n")), "lang")
    exact = "(cast(a as decimal(17)) * cast(n as decimal(17)) * 1000BD) div (cast(l as decimal(17)) * cast(r as decimal(17)))"
    best = cut.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct(F.expr(exact).alias("score"), "k", "l", "r")).alias("best"))
    ranked = best.select("lang", "phrase", "a", "best.l", "best.r", "n", "best.score")
    for group in ("lang, pmod(xxhash64(phrase), 64)", "lang"):  # a language's phrases are thinned out before one task ranks them
        rank = F.expr(f"row_number() over (partition by {group} order by score desc, a desc, phrase)").cast("long")
        ranked = ranked.withColumn("rank", rank).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 2000 strongest collocations of every language of the documents."""
    return mine_collocations(read_table(spark, base_dir, "documents"))
