"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def nan_to_null(c: Column | str) -> Column:
    """NaN becomes SQL NULL, so it is skipped by aggregates and compares false."""
    return F.nanvl(_col(c), F.lit(None).cast("double"))


def scaled_int(c: Column | str, decimals: int) -> Column:
    """``c * 10**decimals`` rounded half to even, as a long.

    Grouping on this integer is exact, unlike grouping on a rounded double.
    """
    return F.rint(_col(c) * (10 ** decimals)).cast("long")


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round to ``decimals`` places with ties to even, on the scaled value.

    ``round`` rounds half up and ``bround`` works on the decimal expansion; this
    follows the binary value, so 0.25 -> 0.2 and 0.75 -> 0.8 at one decimal.
    """
    scale = float(10 ** decimals)
    return F.rint(_col(c) * scale) / scale
