"""Raster cells from GeoTIFF tiles.

Read are single-band tiles of 32-bit floats in strips, north up, deflated or plain, on the
cells of a known grid. A file of any other kind is rejected with its reason.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from basinrisk.grid import Grid
from basinrisk.session import ship_package

# TIFF tags: size and sample layout, strips, then georeference and nodata text.
WIDTH, HEIGHT, BITS, COMPRESSION, STRIPS, SAMPLES, STRIP_BYTES = 256, 257, 258, 259, 273, 277, 279
PREDICTOR, TILE_WIDTH, SAMPLE_FORMAT = 317, 322, 339
PIXEL_SIZE, TIE_POINT, TRANSFORM, NODATA_TEXT = 33550, 33922, 34264, 42113
# Bytes and struct code of the TIFF field types.
FIELDS = {1: "B", 2: "s", 3: "H", 4: "I", 11: "f", 12: "d", 16: "Q"}
CELLS = "path string, row int, col int, value double, reason string"


def _tags(blob: bytes) -> tuple[str, dict[int, tuple]]:
    order = {b"II*\0": "<", b"MM\0*": ">"}.get(blob[:4])
    if order is None:
        raise ValueError("not a classic TIFF file")
    (at,) = struct.unpack_from(order + "I", blob, 4)
    (count,) = struct.unpack_from(order + "H", blob, at)
    tags = {}
    for entry in range(at + 2, at + 2 + 12 * count, 12):
        tag, kind, number = struct.unpack_from(order + "HHI", blob, entry)
        if kind in FIELDS:
            code = f"{order}{number}{FIELDS[kind]}"
            place = entry + 8
            if struct.calcsize(code) > 4:
                (place,) = struct.unpack_from(order + "I", blob, place)
            tags[tag] = struct.unpack_from(code, blob, place)
    if struct.unpack_from(order + "I", blob, at + 2 + 12 * count)[0]:
        raise ValueError("several images in one file")
    return order, tags


def decode_geotiff(blob: bytes) -> tuple[np.ndarray, tuple[float, float, float, float], float | None]:
    """Values, (left, top, cell width, cell height) and nodata value of a tile; ValueError says what is unsupported."""
    try:
        order, tags = _tags(blob)
        if tags.get(SAMPLES, (1,)) != (1,):
            raise ValueError(f"{tags[SAMPLES][0]} bands instead of one")
        if tags.get(BITS) != (32,) or tags.get(SAMPLE_FORMAT) != (3,):
            raise ValueError("values are not 32-bit floats")
        if TILE_WIDTH in tags or STRIPS not in tags:
            raise ValueError("not laid out in strips")
        packing = tags.get(COMPRESSION, (1,))[0]
        if packing not in (1, 8, 32946) or tags.get(PREDICTOR, (1,)) != (1,):
            raise ValueError(f"unsupported compression {packing}")
        if TRANSFORM in tags or PIXEL_SIZE not in tags or TIE_POINT not in tags:
            raise ValueError("no plain north-up georeference")
        strips = [blob[a:a + n] for a, n in zip(tags[STRIPS], tags[STRIP_BYTES])]
        data = b"".join(strips if packing == 1 else map(zlib.decompress, strips))
        values = np.frombuffer(data, order + "f4").reshape(tags[HEIGHT][0], tags[WIDTH][0])
        width, height = tags[PIXEL_SIZE][:2]
        i, j, _, x, y, _ = tags[TIE_POINT][:6]
        text = tags.get(NODATA_TEXT, (b"",))[0].rstrip(b"\0 ")
        return values, (x - i * width, y + j * height, width, height), float(text) if text else None
    except (struct.error, zlib.error, KeyError, IndexError) as err:
        raise ValueError(f"damaged file: {err}") from err


def _place(corner: float, size: float) -> int:
    """Number of cells to a corner, which must fall between cells."""
    cells = corner / size
    if abs(cells - round(cells)) > 0.01:
        raise ValueError("cells don't match the grid's")
    return round(cells)


def tile_cells(blob: bytes, grid: Grid) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, column and value of a tile's cells that have one."""
    values, (left, top, width, height), nodata = decode_geotiff(blob)
    if abs(width / grid.res_x - 1) > 1e-6 or abs(height / grid.res_y - 1) > 1e-6:
        raise ValueError("cell size differs from the grid's")
    row, col = _place(grid.y0 - top, grid.res_y), _place(left - grid.x0, grid.res_x)
    if row < 0 or col < 0 or row + values.shape[0] > grid.n_rows or col + values.shape[1] > grid.n_cols:
        raise ValueError("reaches past the grid")
    valid = ~np.isnan(values)
    if nodata is not None:
        valid &= values != np.float32(nodata)
    r, c = np.nonzero(valid)
    return r + row, c + col, values[r, c].astype(float)


def read_tiles(spark: SparkSession, path: str, grid: Grid, pattern: str = "*.tif") -> DataFrame:
    """Cells of all tiles under ``path``: ``path``, ``row``, ``col``, ``value``; ``reason`` is null.

    A rejected file gives one row that holds its path and the reason only.
    """
    ship_package(spark)
    schema = pa.schema([("path", pa.string()), ("row", pa.int32()), ("col", pa.int32()), ("value", pa.float64()),
                        ("reason", pa.string())])

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, blob in zip(batch.column(0), batch.column(1)):
                try:
                    row, col, value = tile_cells(blob.as_py(), grid)
                except ValueError as err:
                    yield pa.RecordBatch.from_pylist([{"path": name.as_py(), "reason": str(err)}], schema)
                    continue
                names = pa.DictionaryArray.from_arrays(np.zeros(len(row), np.int32), [name.as_py()]).cast(pa.string())
                yield pa.RecordBatch.from_arrays([names, pa.array(row, pa.int32()), pa.array(col, pa.int32()),
                                                  pa.array(value), pa.nulls(len(row), pa.string())], schema=schema)

    files = (spark.read.format("binaryFile").option("recursiveFileLookup", "true")
             .option("pathGlobFilter", pattern).load(path))
    return files.select("path", "content").mapInArrow(decode, CELLS)
