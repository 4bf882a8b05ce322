"""Numeric helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(c: Column, places: int) -> Column:
    """Round as NumPy does: scale, round half to even, unscale.

    ``F.round`` rounds the exact decimal value half up and ``F.bround`` works
    on the decimal expansion; scaling the double and using ``rint`` matches
    NumPy's result bit for bit.
    """
    scale = float(10 ** places)
    return F.rint(c * scale) / scale


def safe_ratio(num: Column, den: Column) -> Column:
    """num / den, or null when den is 0 or null (no ANSI divide-by-zero error)."""
    return F.when(den != 0, num / den)
