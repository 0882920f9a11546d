"""Regridding jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrisk.operators import regrid as G
from basinrisk.plans.workspace import Workspace

DEFAULT_TARGET_CRS = "EPSG:5070"


def dem_overviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block-mean overviews of the DEM at factors 2 to 32."""
    return G.overviews(Workspace(spark, data_dir).dem)


def dem_90m(spark: SparkSession, data_dir: str, resolution_m: float = 90.0) -> DataFrame:
    """The DEM resampled to 90 m cells with bilinear weights."""
    ws = Workspace(spark, data_dir)
    return G.resample_bilinear(ws.dem, ws.grids["dem"], resolution_m)


def dem_projected(spark: SparkSession, data_dir: str, crs: str = DEFAULT_TARGET_CRS,
                  resolution: float = 30.0) -> DataFrame:
    """The DEM warped by nearest neighbour onto a 30 m grid in EPSG:5070."""
    ws = Workspace(spark, data_dir)
    grid = ws.grids["dem"]
    return G.reproject_raster(ws.dem, grid, G.projected_grid(grid, crs, resolution))


def basins_projected(spark: SparkSession, data_dir: str, crs: str = DEFAULT_TARGET_CRS) -> DataFrame:
    """Basin polygons with every vertex in EPSG:5070."""
    ws = Workspace(spark, data_dir)
    return G.reproject_polygons(ws.basins, "EPSG:4326", crs)
