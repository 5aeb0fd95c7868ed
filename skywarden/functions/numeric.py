"""Exact rounding rules used by the loader and the insights.

Two different rules apply:

* Measurements arrive as JSON numbers (binary doubles) and are stored with two
  decimals by rounding the *exact binary value* of the double, true ties to
  even. 2.675 is stored as 2.67 because the double nearest to 2.675 lies below
  it. Spark's ``round``/``bround`` and the decimal cast round the shortest
  decimal text instead, so the rule is built from exact double arithmetic.
* Averages of stored two-decimal values are rounded half away from zero. They
  are computed from integer sums of hundredths, never from an already rounded
  mean.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Veltkamp splitter for IEEE doubles: 2**27 + 1.
_SPLITTER = 134217729.0
# Beyond this magnitude a double has no fractional hundredths left to round.
_EXACT_LIMIT = 1e15


def round2_binary_cents(x: Column) -> Column:
    """Hundredths (as a whole double) of ``x`` rounded to 2 places by exact value.

    ``p = x * 100`` is rounded; its rounding error is recovered exactly with a
    Dekker split. When ``p`` lands exactly on a half, the sign of the error
    tells on which side of the half the exact product lies; only an error of
    zero is a true tie, which goes to even (``rint``).
    """
    p = x * F.lit(100.0)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    fl = F.floor(p).cast("double")
    at_half = (p - fl) == F.lit(0.5)
    rounded = (F.when(at_half & (err > 0), fl + F.lit(1.0))
               .when(at_half & (err < 0), fl)
               .otherwise(F.rint(p)))
    return F.when(F.abs(x) < F.lit(_EXACT_LIMIT), rounded).otherwise(F.rint(p))


def cents_to_decimal(cents: Column, precision: int = 20) -> Column:
    """Whole hundredths as ``DECIMAL(precision, 2)``; NULL when out of range."""
    limit = 10.0 ** precision
    whole = F.when(F.abs(cents) < F.lit(9e18), cents.try_cast("long").cast(f"decimal({precision},0)")).when(
        F.abs(cents) < F.lit(limit), cents.try_cast(f"decimal({precision},0)"))
    return (whole / F.lit(100)).cast(f"decimal({precision},2)")


def round2_binary(x: Column, precision: int = 20) -> Column:
    """``x`` rounded to 2 places by exact binary value, as ``DECIMAL(precision, 2)``."""
    return cents_to_decimal(round2_binary_cents(x), precision)


def fits_measure(x: Column) -> Column:
    """True when ``x`` rounds to a value within the stored ``DECIMAL(5,2)`` range."""
    return F.abs(round2_binary_cents(x)) <= F.lit(99999.0)


def to_measure(x: Column) -> Column:
    """``x`` rounded for storage as ``DECIMAL(5,2)``; NULL when it overflows."""
    cents = round2_binary_cents(x)
    return F.when(F.abs(cents) <= F.lit(99999.0), cents_to_decimal(cents, 5))


def to_cents(d: Column) -> Column:
    """A two-decimal value as whole hundredths (``BIGINT``)."""
    return (d * F.lit(100)).cast("long")


def mean_half_away_cents(sum_cents: Column, n: Column) -> Column:
    """Mean of ``n`` values totalling ``sum_cents``, in hundredths, half away from zero."""
    s = sum_cents
    # floor((2|s| + n) / (2n)) with exact integer arithmetic.
    q = ((F.abs(s) * 2 + n) - F.pmod(F.abs(s) * 2 + n, n * 2)) / (n * 2)
    return F.when(n > 0, F.signum(s).cast("long") * q.cast("long"))


def mean_half_away(sum_cents: Column, n: Column, precision: int = 7) -> Column:
    """Rounded mean as ``DECIMAL(precision, 2)``, NULL when ``n`` is 0."""
    return cents_to_decimal(mean_half_away_cents(sum_cents, n), precision)


def exact_mean(sum_cents: Column, n: Column) -> Column:
    """The mean as the double nearest to the exact quotient; NULL when ``n`` is 0."""
    return F.when(n > 0, sum_cents.cast("double") / (n.cast("double") * F.lit(100.0)))
