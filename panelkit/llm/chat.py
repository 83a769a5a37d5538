"""Chat formatting: conversations as one training text with a loss mask.

A conversation's turns are collected as structs, sorted by turn number, neighbouring
turns of one role are merged, and everything is concatenated with array functions, all
inside Spark's expressions.  The template is::

    <|turn|>user<|text|>first text<|part|>second text of the same role<|end|>

A control string inside a role or text is escaped by one backslash after its ``<``
(``<|`` becomes ``<\\|``, ``<\\|`` becomes ``<\\\\|``), so a control string in the
output is always a mark of the template and the original turns can be read back.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TURN, TEXT, PART, END = "<|turn|>", "<|text|>", "<|part|>", "<|end|>"


def escape(text: Column) -> Column:
    """``text`` without any control string of the template; undone by :func:`unescape`."""
    return F.regexp_replace(text, r"<(\\*+)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*+)\|", r"<$1|")


def format_conversations(turns: DataFrame, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, pieces, formatted``.

    ``turns`` holds ``conv_id, turn, role, text``; other columns are ignored.
    ``pieces`` is the text in order, each piece with a flag ``trained``: the loss mask
    covers the texts of ``trained_role``, without marks.  ``formatted`` is all pieces
    joined.  A null text or role counts as empty, a null turn number comes first, a
    null conv_id is a conversation of its own, and equal turn numbers are ordered by
    role and text.  Repeated rows are repeated turns.
    """
    rows = turns.select(
        "conv_id",
        F.struct(
            F.col("turn").alias("turn"),
            F.coalesce("role", F.lit("")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).alias("_row"),
    )
    sorted_turns = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("_row")).alias("_turns"))

    def marked(row: Column, i: Column) -> Column:
        same_before = (i > 0) & (F.get("_turns", i - 1)["role"] == row["role"])
        same_after = F.coalesce(F.get("_turns", i + 1)["role"] == row["role"], F.lit(False))
        opening = F.when(same_before, F.lit(PART)).otherwise(
            F.concat(F.lit(TURN), escape(row["role"]), F.lit(TEXT))
        )
        closing = F.when(same_after, F.lit("")).otherwise(F.lit(END + "\n"))
        return F.array(
            F.struct(opening.alias("text"), F.lit(False).alias("trained")),
            F.struct(escape(row["text"]).alias("text"), (row["role"] == trained_role).alias("trained")),
            F.struct(closing.alias("text"), F.lit(False).alias("trained")),
        )

    pieces = sorted_turns.select("conv_id", F.flatten(F.transform("_turns", marked)).alias("pieces"))
    return pieces.withColumn("formatted", F.array_join(F.transform("pieces", lambda p: p["text"]), ""))


def read_turns(formatted: Column) -> Column:
    """The turns ``array<struct<role, text>>`` of a formatted conversation."""

    def parts(merged: Column) -> Column:
        fields = F.split(merged, r"<\|(?:text|part|end)\|>", -1)
        role = unescape(F.get(fields, F.lit(0)))
        return F.transform(
            F.slice(fields, 2, F.greatest(F.size(fields) - 2, F.lit(0))),
            lambda text: F.struct(role.alias("role"), unescape(text).alias("text")),
        )

    merged_turns = F.split(formatted, r"<\|turn\|>", -1)
    return F.flatten(F.transform(F.slice(merged_turns, 2, F.size(merged_turns)), parts))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format every conversation and read it back: counts and digests per conversation.

    ``turns_sha256`` covers role and text of each turn, each followed by a line break;
    ``loss_sha256`` and ``loss_chars`` cover the unescaped text under the loss mask.
    Comparing them with the same figures of the source turns proves that formatting
    lost nothing.
    """
    read_back = format_conversations(turns).select(
        "conv_id",
        "formatted",
        read_turns(F.col("formatted")).alias("_turns"),
        F.array_join(
            F.transform(F.filter("pieces", lambda p: p["trained"]), lambda p: unescape(p["text"])), ""
        ).alias("_loss"),
    )
    line = F.transform("_turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read_back.select(
        "conv_id",
        F.size("_turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(line, ""), 256).alias("turns_sha256"),
        F.length("_loss").cast("long").alias("loss_chars"),
        F.sha2("_loss", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
