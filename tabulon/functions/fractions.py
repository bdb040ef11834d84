"""Exact integer arithmetic for 'first fraction of n rows' style counts.

The fraction is turned into a ratio of integers; the final division of two
integers is exact in double precision for any count below 2**52.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column
from pyspark.sql import functions as F


def _ratio(fraction: float) -> tuple[int, int]:
    f = Fraction(str(fraction)).limit_denominator(10 ** 9)
    return f.numerator, f.denominator


def floor_share(n: Column, fraction: float) -> Column:
    """floor(fraction * n) computed on integers, so 0.3 * 10 is 3, never 2.9999."""
    num, den = _ratio(fraction)
    return F.floor((n.cast("long") * F.lit(num)) / F.lit(den)).cast("long")


def ceil_share(n: Column, fraction: float) -> Column:
    """ceil(fraction * n) computed on integers, so 0.2 * 15 is 3, never 3.0000000000000004."""
    num, den = _ratio(fraction)
    return F.floor((n.cast("long") * F.lit(num) + F.lit(den - 1)) / F.lit(den)).cast("long")
