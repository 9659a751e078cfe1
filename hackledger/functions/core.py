"""Column expressions shared by the jobs: time arithmetic, exact rounding, labels.

All of them are built from ``pyspark.sql.functions`` so they stay inside
whole-stage code generation; none is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from hackledger.schema import STAGES

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_micros(ts) -> Column:
    """Microseconds since the epoch of a timestamp (UTC instant), as a long."""
    return F.unix_micros(col(ts).cast("timestamp"))


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    days = F.floor(epoch_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_month(ts) -> Column:
    """First day of the UTC month of a timestamp."""
    return F.trunc(utc_date(ts), "month")


def round_ratio(num, den, scale: int, precision: int = 38) -> Column:
    """Integer ``num`` / positive integer ``den``, rounded half away from zero.

    Both operands must be whole numbers (longs or decimals of scale 0). The
    result is formed by exact integral division, so no intermediate rounding
    can push a value across a rounding boundary, as rounding an ``avg`` of
    decimals or a double quotient can. A zero or null denominator gives NULL.
    The result is ``decimal(precision, scale)``.
    """
    n = col(num).cast("decimal(38,0)")
    d = col(den).cast("decimal(38,0)")
    unit = F.lit(10**scale).cast("decimal(38,0)")
    q = F.call_function("div", F.abs(n) * unit * F.lit(2) + d, d * F.lit(2))
    signed = F.when(n < 0, -q).otherwise(q).cast("decimal(38,0)")
    return F.when(d > 0, (signed / unit).cast(f"decimal({precision},{scale})"))


def cents(x) -> Column:
    """A decimal with at most two places as a whole number of hundredths."""
    return (col(x) * F.lit(100)).cast("decimal(38,0)")


def mean_2dp(sum_cents, count, precision: int = 5) -> Column:
    """Mean from a sum of hundredths and a count, half away from zero to 2 places."""
    return round_ratio(F.col(sum_cents) if isinstance(sum_cents, str) else sum_cents,
                       F.lit(100) * col(count), 2, precision)


def micros_to_days(micros, scale: int = 2, precision: int = 10) -> Column:
    """Whole microseconds as days, rounded half away from zero to ``scale`` places."""
    return round_ratio(micros, F.lit(MICROS_PER_DAY), scale, precision)


def mean_days(sum_micros, count, scale: int = 2, precision: int = 10) -> Column:
    """Mean days from a sum of microseconds over ``count`` items, exactly rounded."""
    return round_ratio(sum_micros, col(count).cast("decimal(38,0)") * F.lit(MICROS_PER_DAY),
                       scale, precision)


def stage_order(status) -> Column:
    """1-based position of an exact stage label in STAGES, NULL for any other text."""
    pos = F.array_position(F.array(*[F.lit(s) for s in STAGES]), col(status))
    return F.nullif(pos, F.lit(0)).cast("int")


def is_stage(status) -> Column:
    return col(status).isin(*STAGES)


def normalise_key(text) -> Column:
    """Identity key of free text: surrounding white space trimmed, lower-cased."""
    return F.lower(F.regexp_replace(col(text), r"^\s+|\s+$", ""))


def share(part, total, scale: int = 4) -> Column:
    """``part / total`` rounded half away from zero, as a double (NULL when total is 0)."""
    return round_ratio(part, total, scale).cast("double")


def utc_timestamp(text: str) -> Column:
    """A timestamp literal read as UTC when the text names no zone, whatever the session zone."""
    t = text.strip()
    has_zone = t.endswith("Z") or (len(t) > 6 and t[-6] in "+-" and t[-3] == ":")
    return F.lit(t if has_zone else t + "Z").cast("timestamp")
