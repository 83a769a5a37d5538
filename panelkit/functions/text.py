"""Text expressions for addresses, flags, names and search patterns."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def before_first(c: str | Column, sep: str = ",") -> Column:
    """Text before the first ``sep``; the whole text when ``sep`` does not occur."""
    return F.substring_index(_col(c), sep, 1)


def after_first(c: str | Column, sep: str = ",") -> Column:
    """Text after the first ``sep`` (later separators kept); null when it does not occur."""
    col = _col(c)
    pos = F.instr(col, sep)
    return F.when(pos > 0, col.substr(pos + len(sep), F.length(col) + 1))


def part_from_right(c: str | Column, n: int, sep: str = ".", max_parts: int = 4) -> Column:
    """The ``n``-th ``sep``-separated part counted from the right, 1-based.

    Mirrors identifier-part extraction: a missing or empty part is null, and text
    with more than ``max_parts`` parts gives null for every part.
    """
    parts = F.split(_col(c), re.escape(sep), -1)
    part = F.try_element_at(parts, F.lit(-n))
    return F.when(F.size(parts) <= max_parts, F.nullif(part, F.lit("")))


def trimmed_length(c: str | Column) -> Column:
    """Length ignoring trailing spaces."""
    return F.length(F.rtrim(_col(c)))


def normalize_name(c: str | Column) -> Column:
    """Trim, collapse inner runs of spaces to one, upper-case; empty becomes null."""
    norm = F.upper(F.regexp_replace(F.trim(_col(c)), " +", " "))
    return F.nullif(norm, F.lit(""))


def city_key(c: str | Column) -> Column:
    """Trimmed, upper-cased city name; empty becomes null."""
    return F.nullif(F.upper(F.trim(_col(c))), F.lit(""))


def recode_flag(c: str | Column, mapping: dict[str, str]) -> Column:
    """Map values equal to a key when case and trailing spaces are ignored; keep the rest.

    ``mapping`` keys are compared upper-cased, e.g. ``{"Y": "Yes", "N": "No"}``.
    """
    col = _col(c)
    key = F.upper(F.rtrim(col))
    out = None
    for k, v in mapping.items():
        cond = key == F.lit(k.upper())
        out = F.when(cond, F.lit(v)) if out is None else out.when(cond, F.lit(v))
    return col if out is None else out.otherwise(col)


def like_ignore_case(c: str | Column, pattern: str) -> Column:
    """SQL LIKE ignoring case: '%' any run, '_' one character, all else literal."""
    escaped = pattern.replace("\\", "\\\\")
    return _col(c).ilike(escaped)
