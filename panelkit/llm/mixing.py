"""Mixing sources to target weights by proportionate-fair scheduling.

The documents of each source are cut into blocks, and every source flows at a rate in
proportion to its weight until it runs out; then the others go on faster.  A block may
start when the flow reaches its beginning and is due when the flow reaches its end.
Whenever the next block is due to be chosen, the released one with the earliest deadline
goes first.  So at every point of the sequence each source is less than one block away
from its exact share, however long the sequence is.

The schedule takes one short step per block in the program that starts the job.  It is
written in parts, so its length doesn't count for memory.
"""

from __future__ import annotations

import bisect
import heapq
import itertools
import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table, written
from panelkit.session import fresh_location

SLOTS_AT_ONCE = 250_000
SCHEDULE = "_source string, _block long, _slot long"


def tempered_weights(documents: DataFrame, source: str = "source", exponent: float = 0.5) -> dict[str, float]:
    """Target weights by source: its number of documents to the power of ``exponent``.

    Below one this favours small sources, the usual compromise between using the data
    as it comes and treating all sources alike.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    return {r["name"]: r["n"] ** exponent for r in documents.groupBy(name.alias("name")).agg(F.count(F.lit(1)).alias("n")).collect()}


def schedule(blocks: dict[str, int], weights: dict[str, float]) -> Iterator[tuple[str, int]]:
    """The source and number of the block in each slot, until all ``blocks`` are placed.

    Sources without a positive weight are left out.
    """
    ends = sorted((n / weights[s], s) for s, n in blocks.items() if n > 0 and weights.get(s, 0) > 0)
    # While a source flows, the slot grows linearly with the amount that flowed per weight.
    levels, slots, rates = [0.0], [0.0], [math.fsum(weights[s] for _, s in ends)]
    for i, (level, _) in enumerate(ends):
        slots.append(slots[-1] + rates[-1] * (level - levels[-1]))
        levels.append(level)
        rates.append(math.fsum(weights[s] for _, s in ends[i + 1 :]))

    def reached(s: str, block: int) -> float:
        level = block / weights[s]
        i = bisect.bisect_right(levels, level) - 1
        slot = slots[i] + rates[i] * (level - levels[i])
        whole = round(slot)
        return whole if abs(slot - whole) < 1e-12 * (whole + 1000) else slot  # but for rounding errors

    waiting = [(0, s, 0) for _, s in ends]  # release, source, block
    heapq.heapify(waiting)
    ready: list[tuple[int, str, int, int]] = []  # deadline, source, block, release of the next
    for now in range(sum(blocks[s] for _, s in ends)):
        while waiting and (waiting[0][0] <= now or not ready):
            _, s, k = heapq.heappop(waiting)
            end = reached(s, k + 1)
            heapq.heappush(ready, (math.ceil(end), s, k, math.floor(end)))
        _, s, k, release = heapq.heappop(ready)
        yield s, k
        if k + 1 < blocks[s]:
            heapq.heappush(waiting, (release, s, k + 1))


def _written_schedule(spark: SparkSession, blocks: dict[str, int], weights: dict[str, float]) -> DataFrame:
    path, placed, at = fresh_location(spark, "llm", "mix-schedule"), schedule(blocks, weights), 0
    spark.createDataFrame([], SCHEDULE).write.parquet(path)
    while part := list(itertools.islice(placed, SLOTS_AT_ONCE)):
        names, numbers = zip(*part, strict=True)
        rows = {"_source": pa.array(names, pa.string()), "_block": pa.array(numbers, pa.int64())}
        rows["_slot"] = pa.array(range(at, at + len(part)), pa.int64())
        spark.createDataFrame(pa.table(rows)).write.mode("append").parquet(path)
        at += len(part)
    return spark.read.schema(SCHEDULE).parquet(path)


def mix_sources(documents: DataFrame, weights: dict[str, float], source: str = "source", block: int = 16) -> DataFrame:
    """``documents`` with ``mix_slot`` and ``mix_place``; sorted by both they are mixed.

    ``weights`` gives each source its target weight, in any unit.  All documents stay,
    each once.  When a source has no documents left, the others keep their proportions;
    sources with no or zero weight come after all others.
    Documents of a source are taken in the order of a hash of their ids.  A null source
    counts as ``""``, and null or repeated ids are fine.
    """
    name = F.coalesce(F.col(source).cast("string"), F.lit(""))
    # Documents are numbered within chunks of about the root of their number, so that
    # neither a large source nor the list of its chunks gets large in one task.
    chunks = max(1, math.isqrt(documents.count()))
    order = F.xxhash64(F.col("doc_id"))
    kept = [documents[column] for column in documents.columns if column.lower() not in ("mix_slot", "mix_place")]
    keyed = documents.select(F.struct(*kept).alias("_row"), name.alias("_source"), order.alias("_order"), (F.shiftrightunsigned(order, 32) % chunks).alias("_chunk"))
    sizes = keyed.groupBy("_source", "_chunk").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.partitionBy("_source").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = written(sizes.withColumn("_start", F.coalesce(F.sum("_size").over(before), F.lit(0))), "mix-chunks")
    totals = starts.groupBy("_source").agg(F.sum("_size").alias("n")).collect()
    slots = _written_schedule(documents.sparkSession, {r["_source"]: -(-r["n"] // block) for r in totals}, weights)
    # Blocks of a source are in the order of their slots, so each chunk gets a sorted list.
    first, last = F.floor(F.col("_start") / block), F.floor((F.col("_start") + F.col("_size") - 1) / block)
    of_chunk = (
        starts.withColumn("_block", F.explode(F.sequence(first, last)))
        .join(slots, ["_source", "_block"], "left")
        .groupBy("_source", "_chunk", "_start")
        .agg(F.sort_array(F.collect_list("_slot")).alias("_slots"))
    )
    within = Window.partitionBy("_source", "_chunk").orderBy("_order", "_row.doc_id")
    numbered = keyed.withColumn("_number", F.row_number().over(within) - 1).join(written(of_chunk, "mix-slots"), ["_source", "_chunk"])
    number = F.col("_start") + F.col("_number")
    in_block = F.floor(number / block)
    slot = F.get("_slots", (in_block - first).cast("int"))
    placed = numbered.withColumns(
        {"mix_slot": F.coalesce(slot, F.lit(2**62) + in_block).cast("long"), "mix_place": (number % block).cast("int")}
    )
    return placed.select("_row.*", "mix_slot", "mix_place")


def mixed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's place in a mix that gives sources the root of their size as weight."""
    documents = read_table(spark, base_dir, "documents").select("doc_id", "source")
    return mix_sources(documents, tempered_weights(documents))
