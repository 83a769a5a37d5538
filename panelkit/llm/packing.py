"""Packing tokenised documents into training sequences by hierarchical best fit.

Documents longer than a sequence are cut; everything else stays in one piece.  Tasks
pack their own pieces best-fit first, largest piece into the fullest sequence that still
takes it, and put out the sequences that are nearly full.  The others go on as items of
their own to fewer tasks, round by round, until one task has seen all that is left or a
round saves nothing.  What moves between rounds is lengths and row numbers, not tokens.

Documents in a given order are packed within consecutive ranges of it instead, so the
sequences follow that order but for the places within a range.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator, Sequence
from pathlib import Path

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelkit.llm.storage import read_table, written
from panelkit.llm.tokens import encoder

VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 0
TEXTS_AT_ONCE = 500
PIECE = "piece int, start long, length int, ids_crc32 long"
BIN = "sequence_id long, fill int, rows array<long>, offsets array<int>"


def tokenise(
    documents: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = False, also: Sequence[str] = ()
) -> DataFrame:
    """The pieces of every document: ``row, doc_id, piece, start, length, ids_crc32``.

    ``tokenizer`` is the vocabulary's text (a ``tokenizers`` JSON).  A document is its
    token ids and one end mark; null and empty texts are the end mark alone.  With
    ``keep_ids`` the token ids follow as ``ids``.  ``row`` numbers the pieces, and columns
    named in ``also`` are carried along.
    """
    kind = f"array<struct<{PIECE}{', ids array<int>' if keep_ids else ''}>>"

    end = np.array([END_OF_DOCUMENT], "<u4")

    def cut(ids: np.ndarray) -> list[dict]:
        tokens = np.concatenate([ids, end])
        pieces = []
        for k, start in enumerate(range(0, len(tokens), capacity)):
            part = tokens[start : start + capacity]
            piece = {"piece": k, "start": start, "length": len(part), "ids_crc32": zlib.crc32(part.tobytes())}
            pieces.append(piece | ({"ids": part.astype(np.int32)} if keep_ids else {}))
        return pieces

    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            for at in range(0, len(texts), TEXTS_AT_ONCE):  # a whole batch of pieces would take much memory
                part = texts.iloc[at : at + TEXTS_AT_ONCE]
                yield pd.Series([cut(ids) for ids in encoder(tokenizer).encode(part)])

    pieces = F.pandas_udf(encode, kind)(F.coalesce("text", F.lit("")))
    return documents.select("doc_id", *also, F.explode(pieces).alias("p")).select(
        F.monotonically_increasing_id().alias("row"), "doc_id", *also, "p.*"
    )


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The sequence number of each item, largest items placed first."""
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if some sequence has room for exactly r more tokens
    places = np.empty(len(lengths), np.int64)
    opened = 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            place = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, place = capacity, opened
            opened += 1
        places[item] = place
        if room > length:
            by_room[room - length].append(place)
            rooms |= 1 << (room - length)
    return places


def _merge(bins: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Best-fit packs whole bins into fewer; a new bin takes the id of its first member."""
    bins = bins.sort_values(["fill", "sequence_id"], ascending=[False, True], ignore_index=True)
    places = best_fit(bins["fill"].to_numpy(), capacity)
    order = np.argsort(places, kind="stable")
    cuts = np.flatnonzero(np.diff(places[order])) + 1
    ids, fills, rows, offsets = (bins[c].to_numpy() for c in ("sequence_id", "fill", "rows", "offsets"))
    merged = []
    for members in np.split(order, cuts):
        ends = np.cumsum(fills[members])
        shifted = [offsets[m] + end - fills[m] for m, end in zip(members, ends, strict=True)]
        merged.append((ids[members[0]], ends[-1], np.concatenate(rows[members]), np.concatenate(shifted)))
    return pd.DataFrame(merged, columns=["sequence_id", "fill", "rows", "offsets"])


def pack(pieces: DataFrame, capacity: int = 2048, slack: int = 4, items_per_task: int = 50_000) -> DataFrame:
    """``row, sequence_id, offset`` for every row of ``pieces`` (``row, length``).

    A sequence with at most ``slack`` tokens of room is put out at once.  A task holds
    ``items_per_task`` items, which bounds its memory.
    """

    def merge_all(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, n = [], 0
        for batch in batches:
            held.append(batch)
            n += len(batch)
            if n >= items_per_task:
                yield _merge(pd.concat(held), capacity)
                held, n = [], 0
        if n:
            yield _merge(pd.concat(held), capacity)

    bins = pieces.select(
        F.col("row").alias("sequence_id"), F.col("length").alias("fill"), F.array("row").alias("rows"), F.array(F.lit(0)).alias("offsets")
    )
    whole = F.col("fill") >= capacity - slack
    done = [bins.filter(whole)]
    left = bins.filter(~whole)
    n_left = left.count()
    while n_left:
        tasks = -(-n_left // items_per_task)
        merged = written(left.repartition(tasks, F.xxhash64("sequence_id")).mapInPandas(merge_all, BIN), "sequences")
        done.append(merged.filter(whole))
        left = merged.filter(~whole)
        n_before, n_left = n_left, left.count()
        if tasks == 1 or n_left > 0.98 * n_before:
            break
    packed = left
    for part in done:
        packed = packed.union(part)
    placed = packed.select("sequence_id", F.explode(F.arrays_zip("rows", "offsets")).alias("p"))
    return placed.select(F.col("p.rows").alias("row"), "sequence_id", F.col("p.offsets").cast("long").alias("offset"))


def pack_in_order(
    pieces: DataFrame, order: Sequence[str], capacity: int = 2048, range_items: int = 5_000, items_per_task: int = 50_000
) -> DataFrame:
    """``row, sequence_id, offset`` for every row of ``pieces`` (``row, length`` and ``order``).

    About ``range_items`` pieces that follow each other are packed best-fit.  Sequences
    are numbered by range and then by the place of their largest piece, with gaps.
    """

    def pack_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        opened = 0
        held: list[pd.DataFrame] = []

        def packed() -> pd.DataFrame:
            nonlocal opened
            items = pd.concat(held, ignore_index=True)
            lengths = items["length"].to_numpy()
            places = best_fit(lengths, capacity)
            by_size = np.argsort(-lengths, kind="stable")
            _, largest = np.unique(places[by_size], return_index=True)
            number = np.empty(len(largest), np.int64)
            number[np.argsort(by_size[largest])] = np.arange(len(largest))
            ends = items["length"].groupby(places).cumsum()
            found = pd.DataFrame({"row": items["row"], "number": opened + number[places], "offset": ends - lengths})
            opened += len(largest)
            held.clear()
            return found

        for batch in batches:
            for at in range(0, len(batch), range_items):
                held.append(batch.iloc[at : at + range_items])
                if sum(map(len, held)) >= range_items:
                    yield packed()
        if held:
            yield packed()

    tasks = max(1, -(-pieces.count() // items_per_task))
    ordered = pieces.repartitionByRange(tasks, *order, "row").sortWithinPartitions(*order, "row").select("row", "length")
    placed = ordered.mapInPandas(pack_ranges, "row long, number long, offset long")
    task = F.shiftleft(F.spark_partition_id().cast("long"), 40)
    return written(placed.select("row", (task + F.col("number")).alias("sequence_id"), "offset"), "sequences")


def pack_documents(
    documents: DataFrame,
    tokenizer_dir: str | None = None,
    capacity: int = 2048,
    keep_ids: bool = False,
    order: Sequence[str] = (),
) -> DataFrame:
    """Every piece of every document with its place in a sequence.

    Columns ``doc_id, piece, start, length, ids_crc32[, ids], sequence_id, offset``.
    ``tokenizer_dir`` holds the vocabulary file and defaults to the environment variable
    TOKENIZER_DIR; it is read once, by the program that starts the job.  Repeated rows
    and ids are packed one by one, and other columns are ignored.  With columns to ``order``
    by, sequences sorted by ``sequence_id`` follow the documents' order.
    """
    vocabulary = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY).read_text(encoding="utf-8")
    pieces = written(tokenise(documents, vocabulary, capacity, keep_ids, order), "pieces")
    if order:
        placed = pack_in_order(pieces.select("row", "length", *order), order, capacity)
    else:
        placed = pack(pieces.select("row", "length"), capacity)
    return pieces.join(placed, "row").drop("row", *order).withColumn("length", F.col("length").cast("long"))


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of at most 2048 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
