"""Burn-scene cells: dNBR rasters and surface reflectance bands."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.functions.numeric import clean_double
from basinrisk.grid import Grid


def clean_burn_cells(burn_cells: DataFrame, grid: Grid) -> tuple[DataFrame, DataFrame]:
    """Clean dNBR scene cells; returns ``(clean, quarantine)``.

    Cells outside the grid are quarantined. NaN and the nodata sentinel become
    NULL; one row remains per (fire_id, row, col): the latest ``acquired_at``
    wins, then the larger dNBR (NULL lowest). Values are not rescaled.
    The de-duplication is a partial (map-side) aggregate, so a hot fire or a
    cell repeated many times never lands in a single task.
    """
    inside = grid.inside(F.col("row"), F.col("col"))
    quarantine = burn_cells.where(~inside).withColumn("reason", F.lit("outside_grid"))
    clean = (
        burn_cells.where(inside)
        .select("fire_id", "row", "col", "acquired_at",
                clean_double(F.col("dnbr"), grid.nodata).alias("dnbr"))
        .groupBy("fire_id", "row", "col")
        # struct ordering compares fields left to right with NULL lowest
        .agg(F.max(F.struct("acquired_at", "dnbr")).alias("w"))
        .select("fire_id", "row", "col", F.col("w.dnbr").alias("dnbr"),
                F.col("w.acquired_at").alias("acquired_at"),
                F.col("w.dnbr").isNotNull().alias("valid"))
    )
    return clean, quarantine


def nbr_cells(band_cells: DataFrame) -> DataFrame:
    """Normalised burn ratio ``(nir − swir) / (nir + swir + 1e-10)`` clipped to [−1, 1].

    NULL when either band is NULL or NaN.
    """
    nir = clean_double(F.col("nir"))
    swir = clean_double(F.col("swir"))
    raw = (nir - swir) / (nir + swir + F.lit(1e-10))
    nbr = F.when(raw < -1.0, F.lit(-1.0)).when(raw > 1.0, F.lit(1.0)).otherwise(raw)
    return band_cells.select("fire_id", "phase", "row", "col", nbr.alias("nbr"))


def dnbr_from_bands(band_cells: DataFrame, scale: float = 1000.0) -> DataFrame:
    """dNBR × ``scale`` for cells holding both a pre- and a post-fire scene.

    The two phases meet in one conditional aggregate per cell (one shuffle,
    no join); a cell lacking either phase gives no row.
    """
    from basinrisk.functions.severity import severity_code

    nbr = nbr_cells(band_cells)
    pairs = (
        nbr.groupBy("fire_id", "row", "col")
        .agg(F.max(F.when(F.col("phase") == "pre", F.lit(1))).alias("has_pre"),
             F.max(F.when(F.col("phase") == "post", F.lit(1))).alias("has_post"),
             F.max(F.when(F.col("phase") == "pre", F.col("nbr"))).alias("nbr_pre"),
             F.max(F.when(F.col("phase") == "post", F.col("nbr"))).alias("nbr_post"))
        .where(F.col("has_pre").isNotNull() & F.col("has_post").isNotNull())
    )
    dnbr = (F.col("nbr_pre") - F.col("nbr_post")) * F.lit(scale)
    return pairs.select("fire_id", "row", "col", "nbr_pre", "nbr_post", dnbr.alias("dnbr"),
                        severity_code(dnbr).alias("severity"))
