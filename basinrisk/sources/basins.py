"""Watershed polygons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.functions.geometry import n_parts, n_vertices, with_decoded_geometry

WHITESPACE_TRIM = r"^\s+|\s+$"


def trim_id(col):
    """Basin ids are text; white space around them is dropped."""
    return F.regexp_replace(col, WHITESPACE_TRIM, "")


def clean_basins(basins: DataFrame, id_col: str = "huc12") -> tuple[DataFrame, DataFrame]:
    """Decode polygons and resolve repeated basins; returns ``(clean, quarantine)``.

    Rows whose geometry is missing or not a valid closed little-endian
    Polygon / MultiPolygon go to quarantine. Among valid rows, one row per
    trimmed id remains: exact repeats collapse and the latest ``loaded_at``
    wins. The clean table keeps the input WKB in ``wkb`` for writers.
    """
    decoded = with_decoded_geometry(basins.select(
        trim_id(F.col(id_col)).alias("huc12"), "name", "states", "area_sqkm", "loaded_at",
        F.col("geometry").alias("wkb")))
    quarantine = (decoded.where(F.col("geometry").isNull())
                  .select("huc12", "name", "states", "area_sqkm", "loaded_at", "wkb",
                          F.when(F.col("wkb").isNull(), F.lit("missing_geometry"))
                          .otherwise(F.lit("invalid_geometry")).alias("reason")))
    clean = (
        decoded.where(F.col("geometry").isNotNull())
        .groupBy("huc12")
        .agg(F.max(F.struct("loaded_at", "wkb", "name", "states", "area_sqkm",
                            "geometry")).alias("w"))
        .select("huc12", F.col("w.name").alias("name"), F.col("w.states").alias("states"),
                F.col("w.area_sqkm").alias("area_sqkm"), F.col("w.loaded_at").alias("loaded_at"),
                F.col("w.wkb").alias("wkb"), F.col("w.geometry").alias("geometry"))
        .select("huc12", "name", "states", "area_sqkm", "geometry",
                n_parts("geometry").alias("n_parts"), n_vertices("geometry").alias("n_vertices"),
                "loaded_at", "wkb")
    )
    return clean, quarantine
