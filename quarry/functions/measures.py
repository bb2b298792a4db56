"""Exact arithmetic for report measures.

Means are carried as exact sums and counts and rounded half away from zero
in integer arithmetic, so no floating-point mean is ever rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

MICROS_PER_HOUR = 3_600_000_000
BIG = "decimal(38,0)"


def micros_between(start: Column, end: Column) -> Column:
    """Signed microseconds from ``start`` to ``end`` (NULL if either is NULL).

    Wall-clock times are subtracted as they are, so the session's time zone and
    its clock changes play no part.
    """
    seconds = (end - start).cast("interval second").cast("decimal(20,6)")
    return (seconds * 1_000_000).cast("long")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp."""
    return micros_between(F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts)


def hours_between(start: Column, end: Column) -> Column:
    """Signed fractional hours from ``start`` to ``end``."""
    return micros_between(start, end).cast("double") / F.lit(float(MICROS_PER_HOUR))


def round_ratio(num: Column, den: Column, places: int, unit: int = 1) -> Column:
    """``round(num / (den * unit), places)``, halves away from zero, exactly.

    ``num`` is an integral sum, ``den`` a count.  Returns NULL when ``den`` is
    0 or NULL.  The quotient is formed as
    ``sign(S) * ((2|S|·10^p + D) div 2D) / 10^p`` with ``D = den·unit``.
    """
    scale = 10 ** places
    s = num.cast(BIG)
    d = den.cast(BIG) * F.lit(unit).cast(BIG)
    n = F.abs(s) * F.lit(2 * scale).cast(BIG) + d
    two_d = d * F.lit(2).cast(BIG)
    # Integer division of non-negative decimals: n - (n mod 2D) is an exact
    # multiple of 2D, so the decimal quotient below carries no rounding.
    q = ((n - F.pmod(n, two_d)) / two_d).cast("long")
    out = F.signum(s) * q.cast("double") / F.lit(float(scale))
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(out)


def round_mean_hours(micros_sum: Column, n: Column, places: int = 2) -> Column:
    """Mean hours from a sum of microseconds over ``n`` values."""
    return round_ratio(micros_sum, n, places, MICROS_PER_HOUR)


def round_mean_int(total: Column, n: Column) -> Column:
    """Mean rounded half away from zero to an integer, as a long."""
    return round_ratio(total, n, 0).cast("long")
