"""Hourly rainfall feed placed on the rain grid."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.functions.numeric import clean_double
from basinrisk.grid import Grid

FINAL_EXPVER = 1


def place_rain(feed: DataFrame, grid: Grid, variable: str = "tp") -> DataFrame:
    """Add rain-grid cell indices and ``precip_mm_h`` (metres × 1000, NaN as NULL)."""
    return feed.select(
        "time",
        grid.row_of(F.col("latitude")).alias("r"),
        grid.col_of(F.col("longitude")).alias("c"),
        "latitude", "longitude",
        (clean_double(F.col(variable)) * F.lit(1000.0)).alias("precip_mm_h"),
        "expver", "ingested_at",
    )


def curate_rain(feed: DataFrame, grid: Grid, variable: str = "tp") -> DataFrame:
    """One value per (time, r, c): final data replaces preliminary data.

    Final rows (expver 1) win over any other, then the latest ``ingested_at``,
    then the larger non-NULL value. The winner is picked by a partial
    aggregate, so the result depends neither on arrival order nor on
    partitioning, and re-running over the same feed gives the same table.
    Negative values are kept as delivered.
    """
    placed = place_rain(feed, grid, variable)
    return (
        placed.groupBy("time", "r", "c")
        .agg(F.max(F.struct((F.col("expver") == F.lit(FINAL_EXPVER)).alias("final"),
                            "ingested_at", "precip_mm_h", "expver", "latitude",
                            "longitude")).alias("w"))
        .select("time", "r", "c", F.col("w.latitude").alias("latitude"),
                F.col("w.longitude").alias("longitude"),
                F.col("w.precip_mm_h").alias("precip_mm_h"),
                F.col("w.expver").alias("expver"),
                F.col("w.ingested_at").alias("ingested_at"))
    )


def slice_time(df: DataFrame, start=None, end=None, col: str = "time") -> DataFrame:
    """Keep ``start ≤ time ≤ end``; either end may be None. An end without a time keeps its whole day."""
    if start is not None:
        df = df.where(F.col(col) >= F.lit(start))
    if end is not None:
        whole_day = len(end) <= 10 if isinstance(end, str) else isinstance(end, date) and not isinstance(end, datetime)
        last = F.col(col) < F.date_add(F.lit(end).cast("date"), 1) if whole_day else F.col(col) <= F.lit(end)
        df = df.where(last)
    return df


def slice_bbox(df: DataFrame, min_lon, min_lat, max_lon, max_lat) -> DataFrame:
    """Keep cells whose centre lies in the box, ends included; no wrap-around."""
    return df.where(F.col("longitude").between(min_lon, max_lon)
                    & F.col("latitude").between(min_lat, max_lat))
