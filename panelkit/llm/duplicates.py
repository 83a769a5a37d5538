"""Near-duplicate documents by b-bit MinHash.

A document is the set of its five-word shingles.  Each set gets ``BANDS * ROWS``
minimum hashes.  Bands of full minima find candidates; of every minimum only the low
``BITS`` bits are kept, packed as bit planes, and a candidate pair's similarity is
estimated by counting equal positions and correcting for chance agreement.  Pairs that
may be similar enough are confirmed on their full shingle sets.

Equal sets are one node from the start, so a text copied a million times costs one
row.  Candidates come in two steps.  First every set is paired with the smallest
document of each of its buckets, which joins most of a group through few pairs.  Then
only buckets that still hold several components are searched for links between them.
In a small bucket the sets outside the smallest component are paired with those of other
components.  A large bucket is cut into blocks, and each pair of blocks is compared in
one task that returns one tie per linked set, never the pairs.  Both ways compare all
sets of different components, so no link between components is missed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.components import component_roots, ties
from panelkit.llm.storage import read_table, written

SHINGLE = 5
BANDS, ROWS, BITS = 25, 5, 4
MINIMA = BANDS * ROWS
# Four standard errors of the estimate at a similarity of 0.85, 3.8 at 0.8.
MARGIN = 0.14
_random = np.random.default_rng(20240229)
MULTIPLIERS = _random.integers(1, 2**63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
OFFSETS = _random.integers(0, 2**63, MINIMA, dtype=np.uint64)
MIXERS = _random.integers(1, 2**63, ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
# Buckets of more members are compared in blocks.
SMALL_BUCKET, BLOCK = 32, 500
BLOCK_BYTES = 32 << 20  # of full sets; very long documents get smaller blocks
SIGNATURE = "digest binary, n_shingles long, bands array<long>, planes array<long>"


def _mixed(h: np.ndarray) -> np.ndarray:
    """Scrambles 64-bit values so that every bit depends on every other."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def shingle_set(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's five-word shingles.

    Words are separated by ASCII white space and compared with A-Z in lower case.  A
    shorter text is one shingle; a text without words has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = pd.util.hash_array(np.array(words, dtype=object), categorize=False)
    n = max(len(words) - SHINGLE + 1, 1)
    shingles = np.zeros(n, np.uint64)
    for k in range(min(SHINGLE, len(words))):
        shingles = _mixed(shingles + hashes[k : k + n] + np.uint64(k + 1))
    return np.unique(shingles)


def minima(shingles: np.ndarray, block: int = 2048) -> np.ndarray:
    """The minimum of each hash function over a set of shingles."""
    lowest = np.full(MINIMA, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), block):
        hashed = shingles[at : at + block, None] * MULTIPLIERS + OFFSETS
        np.minimum(lowest, (hashed >> np.uint64(20)).min(axis=0), out=lowest)
    return lowest


def _signature(text: str | None) -> tuple[bytes | None, int, list[int], list[int]]:
    shingles = shingle_set(text)
    if not len(shingles):
        return None, 0, [], []
    lowest = minima(shingles)
    bands = np.arange(BANDS, dtype=np.uint64)
    for row, mixer in zip(lowest.reshape(BANDS, ROWS).T, MIXERS, strict=True):
        bands = _mixed(bands * mixer + row)
    low = _mixed(lowest)
    bits = np.zeros((BITS, -(-MINIMA // 64) * 64), np.uint8)
    for b in range(BITS):
        bits[b, :MINIMA] = (low >> np.uint64(b)) & np.uint64(1)
    planes = np.packbits(bits, axis=1).view(np.int64).ravel()
    return blake2b(shingles.tobytes(), digest_size=16).digest(), len(shingles), bands.view(np.int64).tolist(), planes.tolist()


def _signatures(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        yield pd.DataFrame([_signature(t) for t in texts], columns=["digest", "n_shingles", "bands", "planes"])


def _estimated_similarity(left: Column, right: Column) -> Column:
    """Share of equal minima, corrected for low bits that agree by chance."""
    words = -(-MINIMA // 64)
    different = F.lit(0)
    for w in range(words):
        unequal = F.lit(0).cast("long")
        for b in range(BITS):
            unequal = unequal.bitwiseOR(left[b * words + w].bitwiseXOR(right[b * words + w]))
        different = different + F.bit_count(unequal)
    chance = 2.0**-BITS
    return (1 - different / MINIMA - chance) / (1 - chance)


def _full_sets(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """``node, _set``: the shingle hashes of the given documents only."""

    @F.pandas_udf("binary")
    def full_set(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in batches:
            yield batch.map(lambda text: shingle_set(text).tobytes())

    return written(texts.join(nodes.distinct(), "node").select("node", full_set("text").alias("_set")), "shingle-sets")


def _intersections(left: list[np.ndarray], right: list[np.ndarray], width: int = 4096) -> np.ndarray:
    """Exact intersection sizes of all pairs of sets, by products of membership columns."""
    shared = np.intersect1d(np.concatenate(left), np.concatenate(right))
    sizes = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(shared), width):
        columns = shared[at : at + width]
        sides = []
        for sets in (left, right):
            member = np.zeros((len(sets), len(columns)), np.float32)
            for row, one in enumerate(sets):
                part = one[np.searchsorted(one, columns[0]) : np.searchsorted(one, columns[-1], "right")]
                place = np.searchsorted(columns, part)
                member[row, place[columns[place] == part]] = 1
            sides.append(member)
        sizes += sides[0] @ sides[1].T
    return sizes


def _apart(block: pd.DataFrame) -> tuple[pd.DataFrame, pd.DataFrame, np.ndarray]:
    """Both sides of a pair of blocks and which of their rows are in different components."""
    left, right = (block[block["side"] == block[end]] for end in ("low", "high"))
    return left, right, left["root"].to_numpy()[:, None] != right["root"].to_numpy()[None, :]


def _tied(left: pd.DataFrame, right: pd.DataFrame, linked: np.ndarray) -> pd.DataFrame:
    i, j = np.nonzero(linked)
    nodes, roots = ties(np.stack([left["node"].to_numpy()[i], right["node"].to_numpy()[j]]))
    return pd.DataFrame({"a": nodes, "b": roots})


def _maybe_similar(block: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """Ties between documents of different components whose signatures are close."""
    left, right, apart = _apart(block)
    words = -(-MINIMA // 64)
    a, b = (np.stack(rows["planes"]).reshape(-1, 1, BITS, words) for rows in (left, right))
    unequal = np.zeros((len(left), len(right), words), np.int64)
    for bit in range(BITS):
        unequal |= a[:, :, bit] ^ b[:, :, bit].swapaxes(0, 1)
    agreement = 1 - np.bitwise_count(unequal).sum(axis=2, dtype=np.int64) / MINIMA
    estimate = (agreement - 2.0**-BITS) / (1 - 2.0**-BITS)
    return _tied(left, right, apart & (estimate >= threshold / 100 - MARGIN))


def _similar(block: pd.DataFrame, threshold: int) -> pd.DataFrame:
    """Ties between documents of different components whose full sets are similar."""
    left, right, apart = _apart(block)
    a, b = ([np.frombuffer(s, np.uint64) for s in rows["_set"]] for rows in (left, right))
    shared = _intersections(a, b).astype(np.int64)
    union = np.array([len(s) for s in a])[:, None] + np.array([len(s) for s in b])[None, :] - shared
    return _tied(left, right, apart & (100 * shared >= threshold * union))


def _compared(rows: DataFrame, group: str, compare: Callable[[pd.DataFrame, int], pd.DataFrame], threshold: int) -> DataFrame:
    """Ties ``a, b`` found by ``compare`` within each ``group``, one task per pair of blocks."""
    n_blocks = F.ceil(F.count(F.lit(1)) / BLOCK)
    if "_set" in rows.columns:
        n_blocks = F.greatest(n_blocks, F.ceil(F.sum(F.length("_set")) / BLOCK_BYTES))
    sizes = rows.groupBy(group).agg(n_blocks.cast("int").alias("_blocks"))
    sides = rows.join(sizes, group).withColumn("side", F.pmod(F.xxhash64("node"), F.col("_blocks").cast("long")).cast("int"))
    sides = sides.withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    pairs = sides.withColumns({"low": F.least("side", "_other"), "high": F.greatest("side", "_other")}).drop("_other", "_blocks")
    # Rows may lie together by group already, which would leave all of a large one to one task.
    dealt = pairs.repartition(group, "low", "high")
    found = dealt.groupBy(group, "low", "high").applyInPandas(lambda block: compare(block, threshold), "a long, b long")
    return written(found.filter("a != b").distinct(), "duplicate-ties")


def _links_in_large_buckets(placed: DataFrame, groups: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """Ties between components that share a large bucket.

    Documents with close signatures form clusters first, so each full set is sent to
    its one cluster and not to every bucket.
    """
    signed = placed.select("bucket", "node", "root").join(groups.select("node", "planes"), "node")
    clusters = component_roots(_compared(signed, "bucket", _maybe_similar, threshold)).withColumnRenamed("root", "cluster")
    clusters = clusters.union(clusters.select(F.col("cluster").alias("node"), "cluster").distinct())
    members = written(clusters.join(placed.select("node", "root").distinct(), "node"), "clusters")
    return _compared(members.join(_full_sets(members.select("node"), texts), "node"), "cluster", _similar, threshold)


def _confirmed(pairs: DataFrame, sets: DataFrame, texts: DataFrame, threshold: int) -> DataFrame:
    """The pairs ``a, b`` whose full shingle sets are similar enough.

    Most candidates fall away by set size and estimated similarity; only texts of the
    rest are read.
    """
    left = sets.select(F.col("node").alias("a"), F.col("n_shingles").alias("_na"), F.col("planes").alias("_pa"))
    right = sets.select(F.col("node").alias("b"), F.col("n_shingles").alias("_nb"), F.col("planes").alias("_pb"))
    likely = pairs.distinct().join(left, "a").join(right, "b").filter(
        (100 * F.least("_na", "_nb") >= threshold * F.greatest("_na", "_nb"))
        & (_estimated_similarity(F.col("_pa"), F.col("_pb")) >= threshold / 100 - MARGIN)
    )
    likely = written(likely.select("a", "b"), "likely-duplicates")

    @F.pandas_udf("boolean")
    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        def compare(a: bytes, b: bytes) -> bool:
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            shared = len(np.intersect1d(x, y, assume_unique=True))
            return 100 * shared >= threshold * (len(x) + len(y) - shared)

        return pd.Series([compare(a, b) for a, b in zip(left, right, strict=True)], dtype=bool)

    full = _full_sets(likely.select("a").union(likely.select("b")).toDF("node"), texts)
    both = likely.join(full.withColumnsRenamed({"node": "a", "_set": "_sa"}), "a").join(
        full.withColumnsRenamed({"node": "b", "_set": "_sb"}), "b"
    )
    return written(both.filter(similar("_sa", "_sb")).select("a", "b"), "duplicate-links")


def find_duplicates(documents: DataFrame, threshold: int = 85) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    Documents are linked if their shingle sets' intersection is at least ``threshold``
    percent of their union.  ``component_id`` is the smallest doc_id reachable through
    links and ``kept`` marks the one document of each component that has it.  Null texts
    and texts without words link with nothing.  Rows with one doc_id are one document
    with several texts; a null doc_id is never linked to, and is kept unless it copies
    a document with an id.  Columns other than ``doc_id`` and ``text`` are ignored.
    """
    signature = F.pandas_udf(_signatures, SIGNATURE)
    signed = written(documents.select("doc_id", signature("text").alias("s")).select("doc_id", "s.*"), "signatures")
    groups = written(
        signed.filter(F.col("digest").isNotNull())
        .groupBy("digest")
        .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("planes").alias("planes"))
        .filter(F.col("node").isNotNull()),
        "distinct-sets",
    )
    texts = documents.select(F.col("doc_id").alias("node"), "text")
    members = groups.select("node", F.explode("bands").alias("bucket"))
    hubs = members.groupBy("bucket").agg(F.min("node").alias("hub"), F.max("node").alias("last")).filter("hub < last")
    crowded = written(members.join(hubs.select("bucket", "hub"), "bucket"), "buckets")
    links = _confirmed(crowded.filter("hub < node").select(F.col("hub").alias("a"), F.col("node").alias("b")), groups, texts, threshold)
    roots = component_roots(links)

    placed = crowded.join(roots, "node", "left").select("bucket", "node", F.coalesce("root", "node").alias("root"))
    mixed = placed.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"))
    mixed = mixed.filter("low < high").select("bucket", "low", "members")
    placed = written(placed.join(mixed, "bucket"), "mixed-buckets")
    in_blocks = _links_in_large_buckets(placed.filter(F.col("members") > SMALL_BUCKET), groups, texts, threshold)
    placed = placed.filter(F.col("members") <= SMALL_BUCKET)
    outside = placed.filter("root > low").select("bucket", F.col("node").alias("a"), F.col("root").alias("_ra"))
    others = placed.select("bucket", F.col("node").alias("b"), F.col("root").alias("_rb"))
    across = outside.join(others, "bucket").filter("_rb < _ra").select("a", "b")
    tried = crowded.select(F.col("hub").alias("b"), F.col("node").alias("a")).distinct()
    more = _confirmed(across.distinct().join(tried, ["a", "b"], "left_anti"), groups, texts, threshold)
    roots = component_roots(links.union(more).union(in_blocks))

    copies = signed.select("doc_id", "digest", "n_shingles").join(groups.select("digest", "node"), "digest", "left")
    component = F.coalesce("root", "node", "doc_id")
    return copies.join(roots, "node", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept")
    )


def duplicate_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate component of every document at a similarity of 0.85."""
    return find_duplicates(read_table(spark, base_dir, "documents"))
