"""Terrain jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrisk.operators import terrain as T
from basinrisk.operators.terrain_stats import terrain_basin_stats
from basinrisk.plans.workspace import Workspace


def slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slope in degrees of every DEM cell."""
    ws = Workspace(spark, data_dir)
    return T.slope(ws.dem, ws.grids["dem"])


def aspect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compass aspect (uphill) of every DEM cell; −1 on flat ground."""
    ws = Workspace(spark, data_dir)
    return T.aspect(ws.dem, ws.grids["dem"])


def ruggedness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terrain ruggedness index over the 3 × 3 window."""
    ws = Workspace(spark, data_dir)
    return T.ruggedness(ws.dem, ws.grids["dem"])


def pits_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """DEM with single-cell pits raised to their lowest neighbour."""
    ws = Workspace(spark, data_dir)
    return T.fill_pits(ws.dem, ws.grids["dem"])


def basin_terrain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-basin terrain statistics with exact slope percentiles."""
    return Workspace(spark, data_dir).terrain_stats


def basin_terrain_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-basin terrain statistics with sketch-based slope percentiles."""
    ws = Workspace(spark, data_dir)
    return terrain_basin_stats(ws.terrain, ws.members("dem"), exact=False)


def basin_terrain_over(spark: SparkSession, data_dir: str, window: int = 5) -> DataFrame:
    """Per-basin slope and ruggedness, both over a wider window, for coarse or noisy DEMs."""
    ws = Workspace(spark, data_dir)
    grid = ws.grids["dem"]
    cells = T.ruggedness(T.slope_over(ws.dem, grid, window), grid, window, keep=("elevation", "slope"))
    return terrain_basin_stats(cells, ws.members("dem")).drop("elevation_mean", "elevation_range")
