"""Elevation raster cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.functions.numeric import clean_double
from basinrisk.grid import Grid


def clean_dem(dem_cells: DataFrame, grid: Grid) -> tuple[DataFrame, DataFrame]:
    """Clean DEM cells; returns ``(clean, quarantine)``.

    One row per (row, col) inside the grid; NaN and nodata become NULL, and
    the larger non-NULL elevation wins when a cell repeats. Cells with NULL
    elevation stay, so every cell's neighbourhood can be read.
    """
    inside = grid.inside(F.col("row"), F.col("col"))
    quarantine = dem_cells.where(~inside).withColumn("reason", F.lit("outside_grid"))
    clean = (
        dem_cells.where(inside)
        .select("row", "col", clean_double(F.col("elevation"), grid.nodata).alias("elevation"))
        .groupBy("row", "col")
        .agg(F.max("elevation").alias("elevation"))
    )
    return clean, quarantine
