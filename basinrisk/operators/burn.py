"""Burn-severity operators: classes and per-basin severity statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.functions.severity import severity_code, severity_name
from basinrisk.grid import Grid


def classify(cells: DataFrame, thresholds: dict | None = None) -> DataFrame:
    """Add ``severity`` (TINYINT code) and ``class_name`` to cells with ``dnbr``."""
    return cells.withColumn("severity", severity_code(F.col("dnbr"), thresholds)) \
        .withColumn("class_name", severity_name(F.col("dnbr"), thresholds))


def burn_basin_stats(cells: DataFrame, members: DataFrame, grid: Grid,
                     thresholds: dict | None = None) -> DataFrame:
    """Per (fire_id, huc12) severity statistics over the n cells with dNBR.

    ``cells``: clean burn cells (fire_id, row, col, dnbr). ``members``: basin
    cells on the burn grid (huc12, r, c). A cell touching two basins counts in
    both. The join is on cell keys; every statistic is a partial aggregate, so
    a basin or fire holding a large share of the cells is combined map-side.
    Pairs with no valid cell give no row.
    """
    valid = cells.where(F.col("dnbr").isNotNull()).select(
        "fire_id", F.col("row").alias("r"), F.col("col").alias("c"), "dnbr",
        severity_code(F.col("dnbr"), thresholds).alias("sev"))
    joined = valid.join(members.select("huc12", "r", "c"), ["r", "c"])
    area = F.lit(grid.cell_area_km2())
    return (
        joined.groupBy("fire_id", "huc12")
        .agg(F.avg("dnbr").alias("mean_dnbr"), F.stddev_pop("dnbr").alias("std_dnbr"),
             F.max("dnbr").alias("max_dnbr"),
             F.count_if(F.col("sev") >= 3).alias("n_high"),
             F.count_if(F.col("sev") <= 0).alias("n_unburned"),
             F.count_if(F.col("sev") >= 1).alias("n_burned"),
             F.count(F.lit(1)).alias("n_cells"))
        .select("fire_id", "huc12", "mean_dnbr", "std_dnbr", "max_dnbr",
                (F.lit(100.0) * F.col("n_high") / F.col("n_cells")).alias("pct_high_severity"),
                (F.lit(100.0) * F.col("n_unburned") / F.col("n_cells")).alias("pct_unburned"),
                (F.col("n_burned") * area).alias("burn_area_km2"),
                "n_cells")
    )


def severity_area_by_fire(cells: DataFrame, grid: Grid, thresholds: dict | None = None) -> DataFrame:
    """Per fire and severity code: cells, share of the fire's valid cells, area."""
    valid = cells.where(F.col("dnbr").isNotNull()).select(
        "fire_id", severity_code(F.col("dnbr"), thresholds).alias("severity"))
    counts = valid.groupBy("fire_id", "severity").agg(F.count(F.lit(1)).alias("n_cells"))
    # The per-fire total is a second aggregate over the (few) code rows, not over cells.
    totals = counts.groupBy("fire_id").agg(F.sum("n_cells").alias("n_fire"))
    return (counts.join(totals, "fire_id")
            .select("fire_id", "severity", "n_cells",
                    (F.lit(100.0) * F.col("n_cells") / F.col("n_fire")).alias("pct"),
                    (F.col("n_cells") * F.lit(grid.cell_area_km2())).alias("area_km2")))
