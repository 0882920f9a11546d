"""GeoParquet and CSV writers for hazard tables.

Executors write their own GeoParquet parts with Arrow, adding the ``geo``
file metadata (WKB encoding, EPSG:4326) and a fixed row-group size; the
Spark job returns one manifest row per written file.
"""

from __future__ import annotations

import json
import uuid

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.session import output_dir, ship_package

ROW_GROUP_SIZE = 50_000


def geo_metadata(column: str = "geometry", crs: str = "EPSG:4326") -> bytes:
    """The ``geo`` key of a GeoParquet file: one WKB column in ``crs``."""
    authority, code = crs.split(":")
    meta = {"version": "1.0.0", "primary_column": column,
            "columns": {column: {"encoding": "WKB", "geometry_types": ["Polygon", "MultiPolygon"],
                                 "crs": {"id": {"authority": authority, "code": int(code)}}}}}
    return json.dumps(meta).encode()


def _part_writer(path: str, column: str, crs: str, row_group_size: int):
    from pyarrow import fs as pafs

    def write(batches):
        filesystem, root = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
        # A repeated task replaces the part of its first run, and readers skip names with an underscore.
        target = f"{root.rstrip('/')}/part-{TaskContext.get().partitionId():05d}.parquet"
        unfinished = f"{root.rstrip('/')}/_{uuid.uuid4().hex}"
        writer, held, n = None, [], 0

        def put(last: bool = False) -> None:
            while held and (last or sum(b.num_rows for b in held) >= row_group_size):
                table = pa.Table.from_batches(held)
                writer.write_table(table.slice(0, row_group_size).cast(writer.schema), row_group_size=row_group_size)
                held[:] = table.slice(row_group_size).to_batches()

        for batch in batches:
            if batch.num_rows == 0:
                continue
            if writer is None:
                schema = batch.schema.with_metadata({b"geo": geo_metadata(column, crs)})
                writer = pq.ParquetWriter(unfinished, schema, filesystem=filesystem)
            held.append(batch)
            n += batch.num_rows
            put()
        if writer is not None:
            put(last=True)
            writer.close()
            filesystem.move(unfinished, target)
            yield pa.RecordBatch.from_pydict({"file": [target], "rows": [n]})
    return write


def write_geoparquet(df: DataFrame, path: str, column: str = "geometry", crs: str = "EPSG:4326",
                     row_group_size: int = ROW_GROUP_SIZE) -> DataFrame:
    """Write ``df`` (``column`` holding WKB) as GeoParquet parts under ``path``.

    Returns the manifest (file, rows). Missing text stays NULL.
    """
    from pyarrow import fs as pafs

    ship_package(df.sparkSession)
    filesystem, root = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
    filesystem.create_dir(root, recursive=True)
    manifest = df.mapInArrow(_part_writer(path, column, crs, row_group_size), "file STRING, rows BIGINT")
    return manifest


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header, leaving NULL fields empty."""
    df.write.mode("overwrite").option("header", True).csv(path)


def export_hazard(hazard: DataFrame, basins: DataFrame, spark: SparkSession, source: str,
                  out_dir: str | None = None) -> DataFrame:
    """Hazard rows with basin outlines (WKB) as GeoParquet, and without geometry as CSV.

    Geometry comes from the clean basin table only (names are not carried);
    basins without valid geometry give NULL. Returns the GeoParquet rows read
    back from the written files.
    """
    rows = hazard.join(basins.select("huc12", F.col("wkb").alias("geometry")), "huc12", "left") \
        .select(*hazard.columns, "geometry")
    base = out_dir.rstrip("/") if out_dir else output_dir(spark, "hazard_export", source)
    run = uuid.uuid4().hex[:8]
    geo_path, csv_path = f"{base}/geoparquet-{run}", f"{base}/csv-{run}"
    files = write_geoparquet(rows, geo_path).collect()
    write_csv(rows.drop("geometry"), csv_path)
    if not files:
        return spark.createDataFrame([], rows.schema)
    return spark.read.parquet(*[f["file"] for f in files])
