"""Column expressions shared by the jobs; all are built-in Spark expressions."""

from panelkit.functions.numbers import (
    exact_percentage,
    is_count_text,
    percentage,
    ratio,
    text_to_decimal,
    text_to_number,
    text_to_whole,
)
from panelkit.functions.text import (
    after_first,
    before_first,
    city_key,
    like_ignore_case,
    normalize_name,
    part_from_right,
    recode_flag,
    trimmed_length,
)

__all__ = [
    "after_first",
    "before_first",
    "city_key",
    "exact_percentage",
    "is_count_text",
    "like_ignore_case",
    "normalize_name",
    "part_from_right",
    "percentage",
    "ratio",
    "recode_flag",
    "text_to_decimal",
    "text_to_number",
    "text_to_whole",
    "trimmed_length",
]
