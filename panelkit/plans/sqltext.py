"""SQL text fragments shared by the reference SQL of the jobs.

The jobs' reference SQL restates what each job returns in plain SQL over the input
tables (registered as views under their table names), so tests can check a job
against an independent formulation.  These fragments keep the text-to-number rule
identical across those statements.
"""

from panelkit.functions.numbers import NUMERIC_TEXT, WHOLE_TEXT


def sql_number(col: str) -> str:
    """SQL for text read as a double: spaces ignored, '' is 0, non-numeric null."""
    return (
        f"(CASE WHEN trim({col}) = '' THEN CAST(0 AS DOUBLE) "
        f"WHEN regexp_full_match(trim({col}), '{NUMERIC_TEXT}') "
        f"THEN CAST(trim({col}) AS DOUBLE) END)"
    )


def sql_whole(col: str) -> str:
    """SQL for text read as a whole number (bigint); fractional values give null."""
    return (
        f"(CASE WHEN trim({col}) = '' THEN CAST(0 AS BIGINT) "
        f"WHEN regexp_full_match(trim({col}), '{WHOLE_TEXT}') "
        f"THEN CAST(regexp_extract(trim({col}), '^([+-]?[0-9]+)', 1) AS BIGINT) END)"
    )


def sql_pct(num: str, den: str) -> str:
    """SQL for num / den * 100 with null on a zero divisor."""
    return f"(CAST({num} AS DOUBLE) / NULLIF(CAST({den} AS DOUBLE), 0) * 100)"
