"""Ingest jobs: raw input tables to clean, written tables.

Each job reads ``<data_dir>/<table>.parquet``, cleans it, writes the clean
table (and a quarantine table where rows can be rejected) and returns the
written table read back, which also cuts the lineage for later stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.grid import Grid, load_grids
from basinrisk.session import cut_lineage, output_dir
from basinrisk.sources import read_table
from basinrisk.sources.basins import clean_basins
from basinrisk.sources.burn import clean_burn_cells
from basinrisk.sources.dem import clean_dem
from basinrisk.sources.geojson import read_basin_features
from basinrisk.sources.labels import clean_labels, label_file_lines, latest_file_labels
from basinrisk.sources.rain import curate_rain
from basinrisk.sources.tiles import read_tiles


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _out(spark, table, data_dir, out_dir):
    return f"{out_dir.rstrip('/')}/{table}" if out_dir else output_dir(spark, table, data_dir)


def burn_cells_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean burn cells, computed lazily without writing."""
    grid = load_grids(spark, data_dir)["burn"]
    return clean_burn_cells(read_table(spark, data_dir, "burn_cells"), grid)[0]


def dem_table(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = load_grids(spark, data_dir)["dem"]
    return clean_dem(read_table(spark, data_dir, "dem_cells"), grid)[0]


def rain_table(spark: SparkSession, data_dir: str) -> DataFrame:
    grid = load_grids(spark, data_dir)["rain"]
    return curate_rain(read_table(spark, data_dir, "rain_hourly"), grid)


def basins_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_basins(read_table(spark, data_dir, "basins"))[0]


def labels_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_labels(read_table(spark, data_dir, "flow_labels"))


def ingest_burn_cells(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean burn cell table and quarantine cells outside the grid."""
    grid = load_grids(spark, data_dir)["burn"]
    clean, quarantine = clean_burn_cells(read_table(spark, data_dir, "burn_cells"), grid)
    quarantine.write.mode("overwrite").parquet(_out(spark, "burn_cells_quarantine", data_dir, out_dir))
    return _write(clean, _out(spark, "burn_cells_clean", data_dir, out_dir))


def ingest_dem(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean DEM table and quarantine rows outside the grid."""
    grid = load_grids(spark, data_dir)["dem"]
    clean, quarantine = clean_dem(read_table(spark, data_dir, "dem_cells"), grid)
    quarantine.write.mode("overwrite").parquet(_out(spark, "dem_quarantine", data_dir, out_dir))
    return _write(clean, _out(spark, "dem_clean", data_dir, out_dir))


def ingest_basins(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean basin table; quarantine missing or invalid geometry."""
    return _ingest_basins(read_table(spark, data_dir, "basins"), data_dir, out_dir)


def ingest_basin_files(spark: SparkSession, path: str, out_dir: str | None = None) -> DataFrame:
    """``ingest_basins`` for the GeoJSON feature collections under ``path``."""
    return _ingest_basins(read_basin_features(spark, path), path, out_dir)


def _ingest_basins(basins: DataFrame, data_dir: str, out_dir: str | None) -> DataFrame:
    spark = basins.sparkSession
    clean, quarantine = clean_basins(basins)
    quarantine.write.mode("overwrite").parquet(_out(spark, "basins_quarantine", data_dir, out_dir))
    out = _write(clean, _out(spark, "basins_clean", data_dir, out_dir))
    return out.select("huc12", "name", "states", "area_sqkm", "geometry", "n_parts", "n_vertices")


def ingest_labels(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean label table, one label per fire and basin."""
    return _write(labels_table(spark, data_dir), _out(spark, "labels_clean", data_dir, out_dir))


def ingest_rain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the curated rain table: one value per rain cell and hour.

    The table is rebuilt from the whole feed with a deterministic winner per
    hour, so a re-run or a restart after a stop writes the same table, and
    final rows that arrive later replace preliminary ones.
    """
    return _write(rain_table(spark, data_dir), _out(spark, "rain_curated", data_dir, out_dir))


def ingest_label_files(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the labels of delivered CSV files, one per fire and basin; quarantine invalid lines."""
    lines = cut_lineage(label_file_lines(read_table(spark, data_dir, "label_files")))
    lines.where("NOT valid").drop("valid").write.mode("overwrite").parquet(
        _out(spark, "label_files_quarantine", data_dir, out_dir))
    return _write(latest_file_labels(lines), _out(spark, "label_files_clean", data_dir, out_dir))


def ingest_raster_tiles(spark: SparkSession, burn_path: str, dem_path: str, grids: dict[str, Grid],
                        out_dir: str | None = None) -> DataFrame:
    """Write the cells of burn severity and elevation tiles as one table, and a table of rejected files.

    Burn tiles lie in a folder ``fire_id=<id>`` each. Every file is read once.
    """
    fire = F.regexp_extract("path", r"fire_id=(\d+)", 1).cast("bigint")
    burn = read_tiles(spark, burn_path, grids["burn"]).withColumn("fire_id", fire).withColumn("band", F.lit("burn"))
    dem = read_tiles(spark, dem_path, grids["dem"]).withColumn("fire_id", F.lit(0).cast("bigint")).withColumn("band", F.lit("dem"))
    cells = _write(burn.union(dem), _out(spark, "raster_tiles_read", burn_path, out_dir))
    cells.where("reason IS NOT NULL").select("band", "path", "reason").write.mode("overwrite").parquet(
        _out(spark, "raster_tiles_rejected", burn_path, out_dir))
    return cells.where("reason IS NULL").select("band", "fire_id", "row", "col", "value")
