"""Fragments for writing the DuckDB statements that tests compare the jobs with.

The statements are plain text; these helpers spell out the exact rounding
(half away from zero, by integer arithmetic) once, so every statement rounds
the way the Spark jobs do.
"""

from __future__ import annotations

STAGE_LIST_SQL = "['Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated']"
STAGE_IN_SQL = "('Idea', 'Approved', 'In Development', 'Delivered', 'Evaluated')"
STAGE_ORDER_SQL = (
    "CASE {c} WHEN 'Idea' THEN 1 WHEN 'Approved' THEN 2 WHEN 'In Development' THEN 3 "
    "WHEN 'Delivered' THEN 4 WHEN 'Evaluated' THEN 5 END"
)


def rq(num: str, den: str, scale: int, precision: int) -> str:
    """Whole ``num`` / whole ``den`` rounded half away from zero, as DECIMAL(p, s)."""
    unit = 10**scale
    return (
        f"CAST(CASE WHEN ({den}) > 0 THEN CAST(SIGN({num}) * ((2 * ABS(CAST({num} AS HUGEINT)) * {unit}"
        f" + CAST({den} AS HUGEINT)) // (2 * CAST({den} AS HUGEINT))) AS DOUBLE) / {unit} END"
        f" AS DECIMAL({precision},{scale}))"
    )


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS BIGINT)"


def days(micros: str, scale: int = 2, precision: int = 10) -> str:
    return rq(micros, "86400000000", scale, precision)


def mean_days(sum_micros: str, count: str, scale: int = 2, precision: int = 10) -> str:
    return rq(sum_micros, f"(CAST({count} AS HUGEINT) * 86400000000)", scale, precision)


def norm(x: str) -> str:
    """Trimmed, lower-cased identity key of free text."""
    return f"lower(regexp_replace({x}, '^\\s+|\\s+$', '', 'g'))"
