"""Tiled GeoTIFF export of a raster band with block-mean overviews.

Each (level, tile row, tile col) group is encoded on an executor as a
single-band float32 GeoTIFF (one deflate-compressed strip, north-up,
EPSG:4326 georeference, nodata tag) and written straight to the output
folder; the job returns the manifest of written tiles. Level 0 is the full
resolution; level k holds block means at factor 2^k.
"""

from __future__ import annotations

import struct
import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.grid import Grid
from basinrisk.operators.regrid import OVERVIEW_FACTORS, overviews
from basinrisk.session import ship_package

TILE_SIZE = 512
NODATA = -9999.0
MANIFEST_SCHEMA = ("level INT, factor INT, tile_row INT, tile_col INT, width INT, height INT, "
                   "n_valid BIGINT, path STRING, bytes BIGINT")

# TIFF tag ids and field types used by the encoder.
_SHORT, _LONG, _DOUBLE, _ASCII = 3, 4, 12, 2


def encode_geotiff(data: np.ndarray, x0: float, y0: float, res_x: float, res_y: float,
                   epsg: int = 4326, nodata: float = NODATA, compress: bool = True) -> bytes:
    """Single-band float32 GeoTIFF bytes; NaN is written as ``nodata``."""
    height, width = data.shape
    raw = np.where(np.isnan(data), nodata, data).astype("<f4").tobytes()
    body = zlib.compress(raw, 6) if compress else raw
    geokeys = [1, 1, 0, 3, 1024, 0, 1, 2, 1025, 0, 1, 1, 2048, 0, 1, epsg]
    nodata_text = (repr(float(nodata)) + "\0").encode()
    entries = [
        (256, _LONG, 1, [width]), (257, _LONG, 1, [height]), (258, _SHORT, 1, [32]),
        (259, _SHORT, 1, [8 if compress else 1]), (262, _SHORT, 1, [1]), (273, _LONG, 1, [0]),
        (277, _SHORT, 1, [1]), (278, _LONG, 1, [height]), (279, _LONG, 1, [len(body)]),
        (339, _SHORT, 1, [3]), (33550, _DOUBLE, 3, [res_x, res_y, 0.0]),
        (33922, _DOUBLE, 6, [0.0, 0.0, 0.0, x0, y0, 0.0]),
        (34735, _SHORT, len(geokeys), geokeys), (42113, _ASCII, len(nodata_text), nodata_text),
    ]
    fmt = {_SHORT: "H", _LONG: "I", _DOUBLE: "d"}
    size = {_SHORT: 2, _LONG: 4, _DOUBLE: 8, _ASCII: 1}
    ifd_offset = 8
    ifd_size = 2 + 12 * len(entries) + 4
    extra_offset = ifd_offset + ifd_size
    extra = b""
    packed = []
    strip_entry = None
    for tag, typ, count, values in entries:
        payload = values if typ == _ASCII else struct.pack("<" + fmt[typ] * count, *values)
        if len(payload) <= 4:
            field = payload.ljust(4, b"\0")
        else:
            if len(extra) % 2:
                extra += b"\0"
            field = struct.pack("<I", extra_offset + len(extra))
            extra += payload
        packed.append([tag, typ, count, field])
        if tag == 273:
            strip_entry = packed[-1]
    data_offset = extra_offset + len(extra)
    strip_entry[3] = struct.pack("<I", data_offset)
    out = [b"II*\0", struct.pack("<I", ifd_offset), struct.pack("<H", len(entries))]
    out += [struct.pack("<HHI", t, ty, c) + f for t, ty, c, f in packed]
    out += [struct.pack("<I", 0), extra, body]
    return b"".join(out)


def _tile_writer(path: str, grid: Grid, tile: int, epsg: int, nodata: float, group: str | None):
    from pyarrow import fs as pafs

    def write(key, pdf: pd.DataFrame) -> pd.DataFrame:
        *own, level, tr, tc = (int(k) for k in key)
        factor = 1 << level
        n_rows = -(-grid.n_rows // factor)
        n_cols = -(-grid.n_cols // factor)
        r0, c0 = tr * tile, tc * tile
        h, w = min(tile, n_rows - r0), min(tile, n_cols - c0)
        data = np.full((h, w), np.nan)
        data[pdf["r"].to_numpy() - r0, pdf["c"].to_numpy() - c0] = pdf["value"].to_numpy(dtype=float)
        res_x, res_y = grid.res_x * factor, grid.res_y * factor
        blob = encode_geotiff(data, grid.x0 + c0 * res_x, grid.y0 - r0 * res_y, res_x, res_y, epsg, nodata)
        filesystem, root = pafs.FileSystem.from_uri(path if "://" in path else f"file://{path}")
        folder = "/".join([root.rstrip("/"), *(f"{group}={k}" for k in own), f"level={level}"])
        filesystem.create_dir(folder, recursive=True)
        target = f"{folder}/tile_{tr}_{tc}.tif"
        with filesystem.open_output_stream(target) as f:
            f.write(blob)
        return pd.DataFrame({**{group: [k] for k in own}, "level": [level], "factor": [factor], "tile_row": [tr], "tile_col": [tc],
                             "width": [w], "height": [h], "n_valid": [int(np.isfinite(data).sum())],
                             "path": [target], "bytes": [len(blob)]})
    return write


def export_tiles(cells: DataFrame, grid: Grid, path: str, value: str = "elevation", tile: int = TILE_SIZE,
                 factors=OVERVIEW_FACTORS, group: str | None = None, nodata: float = NODATA) -> DataFrame:
    """Write the band and its overviews as GeoTIFF tiles under ``path``; return the manifest.

    With ``group``, a column of integers, each of its values is a raster of its own in the
    folder ``<group>=<value>``.
    """
    ship_package(cells.sparkSession)
    epsg = int(grid.crs.split(":")[1]) if grid.crs.upper().startswith("EPSG:") else 4326
    keys = [group] if group else []
    levels = cells.select(*keys, F.lit(0).alias("level"), F.col("row").alias("r"), F.col("col").alias("c"),
                          F.col(value).cast("double").alias("value"))
    if factors:
        levels = levels.unionByName(overviews(cells, factors, value, keys).select(
            *keys, F.log2("factor").cast("int").alias("level"), F.col("block_row").alias("r"),
            F.col("block_col").alias("c"), "value"))
    keyed = levels.withColumn("tr", F.floor(F.col("r") / tile).cast("int")) \
        .withColumn("tc", F.floor(F.col("c") / tile).cast("int"))
    schema = f"{group} BIGINT, {MANIFEST_SCHEMA}" if group else MANIFEST_SCHEMA
    return keyed.groupBy(*keys, "level", "tr", "tc").applyInPandas(
        _tile_writer(path, grid, tile, epsg, nodata, group), schema)
