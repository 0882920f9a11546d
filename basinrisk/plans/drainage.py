"""Drainage jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.functions.severity import severity_code
from basinrisk.operators import drainage as D
from basinrisk.operators.terrain import fill_pits
from basinrisk.plans.workspace import Workspace
from basinrisk.session import cut_lineage


def filled_surface(ws: Workspace, tile: int = 256) -> DataFrame:
    grid = ws.grids["dem"]
    return D.fill_depressions(fill_pits(ws.dem, grid).select("row", "col", "elevation"), grid, tile)


def depressions_filled(spark: SparkSession, data_dir: str, tile: int = 256) -> DataFrame:
    """Spill level and depth of every DEM cell after pit filling."""
    return filled_surface(Workspace(spark, data_dir), tile)


def flats_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled surface with a small gradient across flats."""
    ws = Workspace(spark, data_dir)
    return D.resolve_flats(filled_surface(ws), ws.grids["dem"])


def directions(spark: SparkSession, data_dir: str) -> DataFrame:
    """D8 flow direction of every DEM cell on the filled surface."""
    ws = Workspace(spark, data_dir)
    return D.flow_direction(filled_surface(ws), ws.grids["dem"])


def accumulation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of cells draining through every DEM cell."""
    return D.flow_accumulation(directions(spark, data_dir))


def upstream_burn_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much severely burned land of each fire drains through each basin's outlet."""
    ws = Workspace(spark, data_dir)
    burn, dem = ws.grids["burn"], ws.grids["dem"]
    filled = cut_lineage(filled_surface(ws))
    directions = cut_lineage(D.drain_flats(filled, D.flow_direction(filled, dem), dem))
    burned = ws.burn.where(severity_code(F.col("dnbr")).isin(3, 4)).select(
        "fire_id", dem.row_of(burn.centre_y(F.col("row"))).alias("row"), dem.col_of(burn.centre_x(F.col("col"))).alias("col"))
    return D.upstream_burn(burned, directions, ws.members("dem"), burn.cell_area_km2())
