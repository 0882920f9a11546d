"""Watershed polygons from GeoJSON feature collections."""

from __future__ import annotations

import json
import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.session import cut_lineage, ship_package

_FEATURES = ("features ARRAY<STRUCT<properties: MAP<STRING, STRING>, "
             "geometry: STRUCT<type: STRING, coordinates: STRING>>>")


def polygon_wkb(kind: str | None, coordinates: str | None) -> bytes | None:
    """Little-endian WKB of a GeoJSON Polygon or MultiPolygon; None for anything else."""
    if kind not in ("Polygon", "MultiPolygon") or coordinates is None:
        return None

    def polygon(rings: list) -> bytes:
        body = [struct.pack("<BII", 1, 3, len(rings))]
        for ring in rings:
            points = [value for x, y, *_ in ring for value in (x, y)]
            body.append(struct.pack(f"<I{len(points)}d", len(ring), *points))
        return b"".join(body)

    try:
        found = json.loads(coordinates)
        if kind == "Polygon":
            return polygon(found)
        return struct.pack("<BII", 1, 6, len(found)) + b"".join(map(polygon, found))
    except (TypeError, ValueError, struct.error):
        return None


def read_basin_features(spark: SparkSession, path: str, id_property: str = "huc12") -> DataFrame:
    """One row per feature with the columns of a basin table, its geometry as WKB.

    An absent or null property is NULL. A file in which no feature has ``id_property``
    raises an error that names the property.
    """
    ship_package(spark)
    files = spark.read.schema(_FEATURES).option("multiLine", "true").json(path)
    features = files.select(F.col("_metadata.file_path").alias("file"), F.explode("features").alias("f"))

    def to_wkb(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            *kept, kind, coordinates = batch.columns
            shapes = [polygon_wkb(k.as_py(), c.as_py()) for k, c in zip(kind, coordinates)]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(shapes, pa.binary())], [*batch.schema.names[:-2], "geometry"])

    def prop(name: str):
        return F.col("f.properties")[name]

    # Spark would open the file again for the text of each geometry.
    exact = "spark.sql.json.enableExactStringParsing"
    before = spark.conf.get(exact, None)
    spark.conf.set(exact, "false")
    try:
        rows = cut_lineage(features.select(
            "file", F.coalesce(F.map_contains_key("f.properties", id_property), F.lit(False)).alias("has_id"),
            prop(id_property).alias(id_property), prop("name").alias("name"), prop("states").alias("states"),
            prop("area_sqkm").cast("double").alias("area_sqkm"), prop("loaded_at").cast("timestamp").alias("loaded_at"),
            "f.geometry.type", "f.geometry.coordinates").mapInArrow(
                to_wkb, f"file string, has_id boolean, {id_property} string, name string, states string, "
                        "area_sqkm double, loaded_at timestamp, geometry binary"))
    finally:
        spark.conf.unset(exact) if before is None else spark.conf.set(exact, before)
    without = rows.groupBy("file").agg(F.bool_or("has_id").alias("any")).where("NOT any").first()
    if without is not None:
        raise ValueError(f"no feature of {without['file']} has the property {id_property!r}")
    return rows.drop("file", "has_id")
