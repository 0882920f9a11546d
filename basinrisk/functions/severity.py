"""Burn severity classes on dNBR × 1000."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Severity classes: name, lower bound (inclusive), upper bound (exclusive), code.
SEVERITY_CLASSES = (
    ("enhanced_regrowth_high", -500.0, -251.0, -2),
    ("enhanced_regrowth_low", -250.0, -101.0, -1),
    ("unburned", -100.0, 99.0, 0),
    ("low", 100.0, 269.0, 1),
    ("moderate_low", 270.0, 439.0, 2),
    ("moderate_high", 440.0, 659.0, 3),
    ("high", 660.0, 1300.0, 4),
)


def _classes(thresholds):
    if thresholds is None:
        return SEVERITY_CLASSES
    known = {name: code for name, _, _, code in SEVERITY_CLASSES}
    out = []
    for name, (lo, hi) in thresholds.items():
        if name not in known:
            raise ValueError(f"unknown severity class {name!r}")
        out.append((name, float(lo), float(hi), known[name]))
    return tuple(out)


def severity_code(dnbr: Column, thresholds: dict | None = None) -> Column:
    """Code of the ``[lo, hi)`` range holding ``dnbr``; 0 for gaps and NULL.

    With overlapping custom ranges the last one listed wins.
    """
    expr = F.lit(0)
    for _, lo, hi, code in _classes(thresholds):
        expr = F.when((dnbr >= F.lit(lo)) & (dnbr < F.lit(hi)), F.lit(code)).otherwise(expr)
    return expr.cast("byte")


def severity_name(dnbr: Column, thresholds: dict | None = None) -> Column:
    """Name of the range holding ``dnbr``, NULL when none does."""
    expr = F.lit(None).cast("string")
    for name, lo, hi, _ in _classes(thresholds):
        expr = F.when((dnbr >= F.lit(lo)) & (dnbr < F.lit(hi)), F.lit(name)).otherwise(expr)
    return expr
