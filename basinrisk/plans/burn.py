"""Burn-severity jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.operators.burn import classify, severity_area_by_fire
from basinrisk.operators.profile import profiles
from basinrisk.plans.workspace import Workspace
from basinrisk.sources.burn import dnbr_from_bands, nbr_cells
from basinrisk.functions.numeric import clean_double


def severity_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Severity code and class name of every clean burn cell."""
    ws = Workspace(spark, data_dir)
    return classify(ws.burn).select("fire_id", "row", "col", "dnbr", "severity", "class_name")


def burn_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire and basin severity statistics."""
    return Workspace(spark, data_dir).burn_stats


def severity_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire and severity code: cells, share and area."""
    ws = Workspace(spark, data_dir)
    return severity_area_by_fire(ws.burn, ws.grids["burn"])


def nbr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised burn ratio of every reflectance cell."""
    return nbr_cells(Workspace(spark, data_dir).raw("band_cells"))


def dnbr(spark: SparkSession, data_dir: str) -> DataFrame:
    """dNBR × 1000 and severity of cells with both scenes."""
    return dnbr_from_bands(Workspace(spark, data_dir).raw("band_cells"))


def band_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, valid count and value range of each raster band."""
    ws = Workspace(spark, data_dir)
    bands = ws.raw("band_cells")
    return profiles([
        (ws.burn, "dnbr", "burn.dnbr"),
        (ws.dem, "elevation", "dem.elevation"),
        (bands.select(clean_double(F.col("nir")).alias("v")), "v", "band.nir"),
        (bands.select(clean_double(F.col("swir")).alias("v")), "v", "band.swir"),
        (ws.rain, "precip_mm_h", "rain.precip_mm_h"),
    ])


def basin_cell_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells each basin touches, on the burn, DEM and rain grids."""
    ws = Workspace(spark, data_dir)
    out = None
    for name in ("burn", "dem", "rain"):
        m = ws.members(name)
        out = m if out is None else out.unionByName(m)
    return out
