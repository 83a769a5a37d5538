"""Reading counts stored as text, and guarded arithmetic on them.

Exported panels store cumulative counts as text ('123', '123.0', ' 45', '' or 'n/a').
These helpers turn such text into numbers with one rule everywhere: surrounding
spaces are ignored, empty text means 0, anything that is not a plain decimal number
becomes null.  They are ordinary Column expressions, so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number, optionally signed, with an optional exponent.
NUMERIC_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A whole number without exponent, for stating the rule in SQL.
WHOLE_TEXT = r"^[+-]?[0-9]+(\.0*)?$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_number(c: str | Column, empty_as: float | None = 0.0) -> Column:
    """Text to double: spaces ignored, '' -> ``empty_as``, non-numeric -> null."""
    t = F.trim(_col(c))
    empty = F.lit(empty_as).cast("double")
    return F.when(t == "", empty).when(t.rlike(NUMERIC_TEXT), t.try_cast("double"))


def text_to_whole(c: str | Column, empty_as: int | None = 0) -> Column:
    """Text to bigint for whole values ('12', '12.0', ' 12', '1.5E+06'); '' -> ``empty_as``.

    A fractional value such as '12.5', non-numeric text and null give null.
    """
    t = F.trim(_col(c))
    empty = F.lit(empty_as).cast("bigint")
    exact = F.when(t.rlike(NUMERIC_TEXT), t.try_cast("decimal(38,18)"))
    # A decimal keeps 18 places; '1e-30' becomes 0 there but isn't whole.
    is_whole = (exact % 1 == 0) & ((exact != 0) | (t.try_cast("double") == 0))
    return F.when(t == "", empty).when(is_whole, exact.try_cast("bigint"))


def text_to_decimal(c: str | Column, precision: int = 18, scale: int = 0) -> Column:
    """Numeric text to ``decimal(precision, scale)``, rounding halves away from zero.

    Empty or non-numeric text gives null, as a typed store of the raw text would.
    """
    t = F.trim(_col(c))
    exact = t.try_cast("decimal(38,10)")
    return F.when(t.rlike(NUMERIC_TEXT), exact.cast(f"decimal({precision},{scale})"))


def is_count_text(c: str | Column) -> Column:
    """True when the text is null, empty (after trimming) or a whole number."""
    col = _col(c)
    return col.isNull() | text_to_whole(col).isNotNull()


def ratio(num: str | Column, den: str | Column) -> Column:
    """``num / den`` as double; null when either side is null or ``den`` is 0."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def exact_percentage(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` on whole numbers kept as ``decimal(18,0)``; null on a 0 divisor.

    The result is a ``decimal(38,16)`` with 17 exact places before the last is rounded, so
    up to divisors of 50 billion it can be rounded to 6 places as if it were exact.
    """
    return F.try_divide(_col(num).cast("decimal(18,0)"), _col(den).cast("decimal(18,0)")) * 100


def percentage(num: str | Column, den: str | Column) -> Column:
    """``num / den * 100`` in that order of operations, unrounded; null on a 0 divisor."""
    return ratio(num, den) * F.lit(100.0)
