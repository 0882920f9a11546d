"""Polygon geometry: WKB decoding into nested (part, ring, vertex) arrays.

Geometry columns hold ``ARRAY<ARRAY<ARRAY<STRUCT<x, y>>>>``: parts, each a
list of rings (outer ring first), each the vertices in file order with the
closing vertex included.
"""

from __future__ import annotations

import struct

from pyspark.sql import functions as F
from pyspark.sql import types as T

POINT_TYPE = T.StructType([T.StructField("x", T.DoubleType()), T.StructField("y", T.DoubleType())])
GEOMETRY_TYPE = T.ArrayType(T.ArrayType(T.ArrayType(POINT_TYPE)))

_WKB_POLYGON = 3
_WKB_MULTIPOLYGON = 6


def _read_polygon(buf: bytes, pos: int):
    """Parse a little-endian polygon body at ``pos``; return (rings, new pos)."""
    (n_rings,) = struct.unpack_from("<I", buf, pos)
    pos += 4
    rings = []
    for _ in range(n_rings):
        (n_pts,) = struct.unpack_from("<I", buf, pos)
        pos += 4
        if n_pts < 4 or pos + 16 * n_pts > len(buf):
            raise ValueError("ring too short")
        coords = struct.unpack_from(f"<{2 * n_pts}d", buf, pos)
        pos += 16 * n_pts
        if coords[0] != coords[-2] or coords[1] != coords[-1]:
            raise ValueError("ring not closed")
        rings.append([{"x": coords[i], "y": coords[i + 1]} for i in range(0, 2 * n_pts, 2)])
    if not rings:
        raise ValueError("polygon without rings")
    return rings, pos


def decode_polygon_wkb(buf):
    """Parts of a little-endian WKB Polygon or MultiPolygon, or None if invalid.

    Valid means: little-endian, 2-D Polygon or MultiPolygon, every ring with at
    least four vertices and ending on its first vertex, no trailing bytes.
    """
    if buf is None:
        return None
    buf = bytes(buf)
    try:
        if len(buf) < 9 or buf[0] != 1:
            return None
        (gtype,) = struct.unpack_from("<I", buf, 1)
        if gtype == _WKB_POLYGON:
            rings, pos = _read_polygon(buf, 5)
            parts = [rings]
        elif gtype == _WKB_MULTIPOLYGON:
            (n_parts,) = struct.unpack_from("<I", buf, 5)
            pos = 9
            parts = []
            for _ in range(n_parts):
                if buf[pos] != 1 or struct.unpack_from("<I", buf, pos + 1)[0] != _WKB_POLYGON:
                    return None
                rings, pos = _read_polygon(buf, pos + 5)
                parts.append(rings)
            if not parts:
                return None
        else:
            return None
        if pos != len(buf):
            return None
        return parts
    except (struct.error, ValueError, IndexError):
        return None


def encode_polygon_wkb(parts) -> bytes:
    """Little-endian WKB of a (multi)polygon given as nested vertex lists."""
    def body(rings):
        out = [struct.pack("<I", len(rings))]
        for ring in rings:
            out.append(struct.pack("<I", len(ring)))
            for p in ring:
                x, y = (p["x"], p["y"]) if isinstance(p, dict) else (p[0], p[1])
                out.append(struct.pack("<2d", x, y))
        return b"".join(out)
    if len(parts) == 1:
        return struct.pack("<BI", 1, _WKB_POLYGON) + body(parts[0])
    chunks = [struct.pack("<BII", 1, _WKB_MULTIPOLYGON, len(parts))]
    for rings in parts:
        chunks.append(struct.pack("<BI", 1, _WKB_POLYGON) + body(rings))
    return b"".join(chunks)


def n_parts(geometry):
    return F.size(geometry).cast("int")


def n_vertices(geometry):
    """Total vertices over all rings of all parts."""
    return F.expr(
        f"aggregate(transform({geometry}, p -> aggregate(transform(p, r -> size(r)), 0, (a, b) -> a + b)),"
        " 0, (a, b) -> a + b)").cast("int")


def _parse_rings(buf: bytes, pos: int):
    """Rings of a little-endian polygon body as (n, 2) arrays; raises if invalid."""
    import numpy as np

    (n_rings,) = struct.unpack_from("<I", buf, pos)
    pos += 4
    rings = []
    for _ in range(n_rings):
        (n_pts,) = struct.unpack_from("<I", buf, pos)
        pos += 4
        if n_pts < 4 or pos + 16 * n_pts > len(buf):
            raise ValueError("ring too short")
        coords = np.frombuffer(buf, dtype="<f8", count=2 * n_pts, offset=pos).reshape(n_pts, 2)
        pos += 16 * n_pts
        if coords[0, 0] != coords[-1, 0] or coords[0, 1] != coords[-1, 1]:
            raise ValueError("ring not closed")
        rings.append(coords)
    if not rings:
        raise ValueError("polygon without rings")
    return rings, pos


def parse_polygon_wkb(buf):
    """Parts as lists of (n, 2) coordinate arrays, or None when invalid (see decode_polygon_wkb)."""
    if buf is None:
        return None
    buf = bytes(buf)
    try:
        if len(buf) < 9 or buf[0] != 1:
            return None
        (gtype,) = struct.unpack_from("<I", buf, 1)
        if gtype == _WKB_POLYGON:
            rings, pos = _parse_rings(buf, 5)
            parts = [rings]
        elif gtype == _WKB_MULTIPOLYGON:
            (count,) = struct.unpack_from("<I", buf, 5)
            pos, parts = 9, []
            for _ in range(count):
                if buf[pos] != 1 or struct.unpack_from("<I", buf, pos + 1)[0] != _WKB_POLYGON:
                    return None
                rings, pos = _parse_rings(buf, pos + 5)
                parts.append(rings)
            if not parts:
                return None
        else:
            return None
        return parts if pos == len(buf) else None
    except (struct.error, ValueError, IndexError):
        return None


def geometry_arrow(values):
    """Arrow ``list<list<list<struct<x, y>>>>`` array for a list of WKB values (NULL if invalid)."""
    import numpy as np
    import pyarrow as pa

    xs, ys = [], []
    vert_off, ring_off, part_off = [0], [0], [0]
    valid = []
    for value in values:
        parts = parse_polygon_wkb(value)
        if parts is None:
            valid.append(False)
            part_off.append(part_off[-1])
            continue
        valid.append(True)
        for rings in parts:
            for coords in rings:
                xs.append(coords[:, 0])
                ys.append(coords[:, 1])
                vert_off.append(vert_off[-1] + len(coords))
            ring_off.append(ring_off[-1] + len(rings))
        part_off.append(part_off[-1] + len(parts))
    x = pa.array(np.concatenate(xs) if xs else np.zeros(0), pa.float64())
    y = pa.array(np.concatenate(ys) if ys else np.zeros(0), pa.float64())
    points = pa.StructArray.from_arrays([x, y], names=["x", "y"])
    rings_arr = pa.ListArray.from_arrays(pa.array(vert_off, pa.int32()), points)
    parts_arr = pa.ListArray.from_arrays(pa.array(ring_off, pa.int32()), rings_arr)
    return pa.ListArray.from_arrays(pa.array(part_off, pa.int32()), parts_arr,
                                    mask=pa.array([not v for v in valid], pa.bool_()))


def with_decoded_geometry(df, wkb_col: str = "wkb", out_col: str = "geometry"):
    """Add ``out_col`` decoded from WKB, one Arrow batch at a time on the executors.

    Coordinates are read with NumPy and the nested lists are assembled from
    offsets, so no Python object is built per vertex.
    """
    from pyspark.sql.types import StructField, StructType

    from basinrisk.session import ship_package

    ship_package(df.sparkSession)
    schema = StructType(list(df.schema.fields) + [StructField(out_col, GEOMETRY_TYPE)])
    names = df.columns

    def decode(batches):
        import pyarrow as pa

        for batch in batches:
            geom = geometry_arrow(batch.column(names.index(wkb_col)).to_pylist())
            yield pa.RecordBatch.from_arrays(list(batch.columns) + [geom], names=names + [out_col])

    return df.mapInArrow(decode, schema)
