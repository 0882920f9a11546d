"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clean_double(col: Column, nodata: float | None = None) -> Column:
    """NaN and the nodata sentinel become NULL; Spark sorts NaN above all numbers."""
    c = col.cast("double")
    cond = F.isnan(c)
    if nodata is not None:
        cond = cond | (c == F.lit(float(nodata)))
    return F.when(c.isNull() | cond, F.lit(None).cast("double")).otherwise(c)


def round_half_even(col: Column, places: int) -> Column:
    """Round to ``places`` decimals, ties to even, as NumPy rounds doubles."""
    scale = float(10 ** places)
    return F.rint(col * F.lit(scale)) / F.lit(scale)


def clip(col: Column, lo: float | None = None, hi: float | None = None) -> Column:
    """Clip keeping NULL as NULL (``least``/``greatest`` would skip NULL)."""
    out = col
    if lo is not None:
        out = F.when(out < F.lit(lo), F.lit(lo)).otherwise(out)
    if hi is not None:
        out = F.when(out > F.lit(hi), F.lit(hi)).otherwise(out)
    return out
