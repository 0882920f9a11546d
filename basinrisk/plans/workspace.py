"""Lazy access to the clean inputs and shared intermediate tables of one data folder.

Every property builds its DataFrame on first use and returns the same object
afterwards. Intermediates read by several later stages (clean burn cells,
basin membership per grid, the terrain raster, the feature table) are written
once to the shared checkpoint folder, which keeps later plans short and lets
a lost executor's work be re-read instead of recomputed.
"""

from __future__ import annotations

from copy import copy
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.grid import load_grids
from basinrisk.operators.burn import burn_basin_stats
from basinrisk.operators.rain import precip_basin_stats
from basinrisk.operators.rasterize import basin_cells
from basinrisk.operators.terrain import terrain
from basinrisk.operators.terrain_stats import terrain_basin_stats
from basinrisk.session import broadcast_measured_tables, cut_lineage
from basinrisk.sources import read_table
from basinrisk.sources.basins import clean_basins
from basinrisk.sources.burn import clean_burn_cells
from basinrisk.sources.dem import clean_dem
from basinrisk.sources.labels import clean_labels
from basinrisk.sources.rain import curate_rain

FEATURE_COLUMNS = (
    "mean_dnbr", "std_dnbr", "max_dnbr", "pct_high_severity", "pct_unburned", "burn_area_km2",
    "slope_p50", "slope_p75", "slope_p90", "slope_mean", "elevation_mean", "elevation_range",
    "tri_mean", "mean_accum_6h_mm", "max_accum_6h_mm", "mean_accum_24h_mm", "max_accum_24h_mm",
    "mean_accum_72h_mm", "max_accum_72h_mm", "precip_exceedance_flag")


class Workspace:
    """Clean tables and intermediates over ``<data_dir>/<table>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        broadcast_measured_tables(spark)
        self.spark = spark
        self.data_dir = data_dir

    def for_fires(self, fire_ids: list[int]) -> Workspace:
        """The same tables with the burn cells of some fires only; what doesn't depend on fires is shared."""
        part = copy(self)
        for name in ("precip_stats", "features", "feature_table"):
            part.__dict__.pop(name, None)
        for name in {"burn", "burn_pairs", "burn_stats"} & {"burn", *part.__dict__}:
            part.__dict__[name] = getattr(self, name).where(F.col("fire_id").isin(fire_ids))
        return part

    def raw(self, name: str) -> DataFrame:
        return read_table(self.spark, self.data_dir, name)

    @cached_property
    def grids(self):
        return load_grids(self.spark, self.data_dir)

    @cached_property
    def burn(self) -> DataFrame:
        """Clean burn cells, written once: pairs, statistics and rain boxes all read them."""
        return cut_lineage(clean_burn_cells(self.raw("burn_cells"), self.grids["burn"])[0])

    @cached_property
    def dem(self) -> DataFrame:
        return clean_dem(self.raw("dem_cells"), self.grids["dem"])[0]

    @cached_property
    def rain(self) -> DataFrame:
        return curate_rain(self.raw("rain_hourly"), self.grids["rain"])

    @cached_property
    def basins(self) -> DataFrame:
        """Clean basins, decoded once and kept (memory, spilling to disk).

        Polygon decoding runs in Python; every grid's cell join and every
        export reads the same decoded table instead of decoding again.
        """
        return clean_basins(self.raw("basins"))[0].persist(StorageLevel.MEMORY_AND_DISK)

    @cached_property
    def labels(self) -> DataFrame:
        return clean_labels(self.raw("flow_labels"))

    @cached_property
    def fires(self) -> DataFrame:
        return self.raw("fire_events")

    def members(self, grid_name: str) -> DataFrame:
        cache = self.__dict__.setdefault("_members", {})
        if grid_name not in cache:
            # Written once per grid: several statistics join to the same membership.
            cache[grid_name] = cut_lineage(basin_cells(self.basins.select("huc12", "geometry"),
                                                       self.grids[grid_name]))
        return cache[grid_name]

    @cached_property
    def terrain(self) -> DataFrame:
        """Slope, aspect and ruggedness of every DEM cell, written once."""
        return cut_lineage(terrain(self.dem, self.grids["dem"]))

    @cached_property
    def burn_pairs(self) -> DataFrame:
        """(fire_id, huc12) where the basin touches a clean burn cell of the fire."""
        cells = self.burn.select("fire_id", F.col("row").alias("r"), F.col("col").alias("c"))
        return cells.join(self.members("burn").select("huc12", "r", "c"), ["r", "c"]) \
            .select("fire_id", "huc12").distinct()

    @cached_property
    def burn_stats(self) -> DataFrame:
        return burn_basin_stats(self.burn, self.members("burn"), self.grids["burn"])

    @cached_property
    def terrain_stats(self) -> DataFrame:
        return terrain_basin_stats(self.terrain, self.members("dem"))

    @cached_property
    def precip_stats(self) -> DataFrame:
        return precip_basin_stats(self.burn_pairs, self.members("rain"), self.rain, self.fires)

    @cached_property
    def feature_table(self) -> DataFrame:
        """The feature table written once to the shared checkpoint folder.

        Scoring, normalisation and model jobs read it several times (self
        joins, per-fire bounds, repeated fits); reading the written table
        keeps their plans small instead of re-planning the whole build. The
        groups of features are written first, each by a plan of its own.
        """
        for name in ("burn_pairs", "burn_stats", "terrain_stats", "precip_stats"):
            setattr(self, name, cut_lineage(getattr(self, name)))
        return cut_lineage(self.features)

    @cached_property
    def features(self) -> DataFrame:
        """One row per burn pair: burn, terrain and rain features (NULL if absent)."""
        out = self.burn_pairs \
            .join(self.burn_stats.drop("n_cells"), ["fire_id", "huc12"], "left") \
            .join(self.terrain_stats.drop("n_cells"), "huc12", "left") \
            .join(self.precip_stats, ["fire_id", "huc12"], "left")
        return out.select("fire_id", "huc12", *[c for c in FEATURE_COLUMNS if c != "precip_exceedance_flag"],
                          F.coalesce("precip_exceedance_flag", F.lit(0)).cast("int")
                          .alias("precip_exceedance_flag"))
