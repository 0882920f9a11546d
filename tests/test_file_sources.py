"""Cells from GeoTIFF tiles and basins from GeoJSON; the files are made up for the test."""

import json
import struct

import numpy as np
import pytest

from basinrisk.functions.geometry import encode_polygon_wkb
from basinrisk.grid import Grid
from basinrisk.plans.ingest import ingest_basin_files, ingest_raster_tiles
from basinrisk.sinks.tiles import encode_geotiff, export_tiles
from basinrisk.sources.geojson import polygon_wkb, read_basin_features
from basinrisk.sources.tiles import decode_geotiff, read_tiles

GRID = Grid("burn", "EPSG:4326", -120.0, 40.0, 0.25, 0.25, 9, 7, -9999.0)


@pytest.fixture(scope="module")
def cells(spark):
    rows = [(fire, r, c, None if (r + c) % 5 == 0 else r * 10.1 + c + fire) for fire in (3, 12)
            for r in range(fire % 4, 9) for c in range(7) if (r, c) != (4, 4)]
    return spark.createDataFrame(rows, "fire_id bigint, row int, col int, dnbr double")


@pytest.mark.parametrize("tile", [4, 512])
def test_tiles_read_back_are_the_cells(spark, cells, tmp_path, tile):
    export_tiles(cells, GRID, f"{tmp_path}/burn", "dnbr", tile, (2, 4), "fire_id").count()
    found = read_tiles(spark, f"{tmp_path}/burn", GRID, "tile_*.tif").where("path LIKE '%level=0%'")
    got = {(int(r.path.split("fire_id=")[1].split("/")[0]), r.row, r.col): r.value for r in found.collect()}
    assert got == {(r.fire_id, r.row, r.col): float(np.float32(r.dnbr)) for r in cells.collect() if r.dnbr is not None}


def test_overviews_of_each_raster_hold_block_means(spark, cells, tmp_path):
    manifest = export_tiles(cells, GRID, str(tmp_path), "dnbr", 512, (2,), "fire_id").collect()
    path = next(m.path for m in manifest if (m.fire_id, m.level) == (3, 1))
    values, place, nodata = decode_geotiff(open(path, "rb").read())
    block = [r.dnbr for r in cells.collect() if r.fire_id == 3 and r.row // 2 == 3 and r.col // 2 == 1 and r.dnbr is not None]
    assert values[3, 1] == pytest.approx(np.mean(block), rel=1e-6)
    assert place == (-120.0, 40.0, 0.5, 0.5) and values[0, 0] == nodata


def test_other_files_are_rejected_with_a_reason(spark, tmp_path):
    good = encode_geotiff(np.array([[1.0, np.nan]]), -120.0, 40.0, 0.25, 0.25, compress=False)
    two_bands = good.replace(struct.pack("<HHIHH", 277, 3, 1, 1, 0), struct.pack("<HHIHH", 277, 3, 1, 2, 0))
    rotated = good.replace(struct.pack("<HH", 33550, 12), struct.pack("<HH", 34264, 12))
    shifted = encode_geotiff(np.zeros((1, 1)), -119.9, 40.0, 0.25, 0.25)
    outside = encode_geotiff(np.zeros((1, 1)), -110.0, 40.0, 0.25, 0.25)
    coarse = encode_geotiff(np.zeros((1, 1)), -120.0, 40.0, 0.5, 0.5)
    files = {"good": good, "bands": two_bands, "rotated": rotated, "shifted": shifted, "outside": outside,
             "coarse": coarse, "text": b"no image", "cut": good[:60]}
    for folder in ("burn/fire_id=7", "dem"):
        (tmp_path / folder).mkdir(parents=True)
    for name, blob in files.items():
        (tmp_path / "burn/fire_id=7" / f"{name}.tif").write_bytes(blob)
    (tmp_path / "dem/d.tif").write_bytes(good)
    out = ingest_raster_tiles(spark, f"{tmp_path}/burn", f"{tmp_path}/dem", {"burn": GRID, "dem": GRID}, f"{tmp_path}/out")
    assert sorted(map(tuple, out.collect())) == [("burn", 7, 0, 0, 1.0), ("dem", 0, 0, 0, 1.0)]
    rejected = {r.path.rsplit("/", 1)[1][:-4]: r.reason for r in spark.read.parquet(f"{tmp_path}/out/raster_tiles_rejected").collect()}
    assert set(rejected) == set(files) - {"good"}
    assert "2 bands" in rejected["bands"] and "georeference" in rejected["rotated"] and "past" in rejected["outside"]


RING = [[-120.1, 39.123456789012345], [-119.0, 39.0], [-119.5, 39.7], [-120.1, 39.123456789012345]]


def feature(properties, kind="Polygon", coordinates=(RING,)):
    return {"type": "Feature", "properties": properties, "geometry": kind and {"type": kind, "coordinates": coordinates}}


def write(path, features):
    path.write_text(json.dumps({"type": "FeatureCollection", "features": features}, indent=1, ensure_ascii=False), "utf-8")


def test_features_become_clean_basins(spark, tmp_path):
    (tmp_path / "in").mkdir()
    early, late = "2026-01-01 00:00:00", "2026-02-01 00:00:00.000001"
    write(tmp_path / "in/a.json", [
        feature({"huc12": " 0180 ", "name": " Río\n", "states": None, "area_sqkm": 1.1, "loaded_at": early}),
        feature({"huc12": "0180", "name": "null", "area_sqkm": None, "loaded_at": late}, "MultiPolygon", [[RING], [RING, RING]]),
        feature({"huc12": "2", "loaded_at": early}, None)])
    write(tmp_path / "in/b.json", [feature({"huc12": "3", "loaded_at": early}, "Polygon", [RING[:-1] + [[0, 0]]]),
                                   feature({"huc12": "4", "loaded_at": early}, "Point", [1, 2])])
    (row,) = ingest_basin_files(spark, f"{tmp_path}/in", f"{tmp_path}/out").collect()
    assert (row.huc12, row.name, row.states, row.area_sqkm, row.n_parts, row.n_vertices) == ("0180", "null", None, None, 2, 12)
    assert [[p.x, p.y] for p in row.geometry[1][1]] == RING
    bad = spark.read.parquet(f"{tmp_path}/out/basins_quarantine").collect()
    assert {(r.huc12, r.reason) for r in bad} == {("2", "missing_geometry"), ("3", "invalid_geometry"), ("4", "missing_geometry")}


def test_wkb_keeps_the_type():
    points = [tuple(p) for p in RING]
    assert polygon_wkb("Polygon", json.dumps([RING])) == encode_polygon_wkb([[points]])
    assert polygon_wkb("MultiPolygon", json.dumps([[RING], [RING]])) == encode_polygon_wkb([[points], [points]])


def test_a_file_without_ids_fails_by_name(spark, tmp_path):
    write(tmp_path / "a.json", [feature({"huc12": "1"})])
    write(tmp_path / "b.json", [feature({"HUC": "1"})])
    with pytest.raises(ValueError, match="huc12"):
        ingest_basin_files(spark, str(tmp_path), f"{tmp_path}/out")


def test_a_file_is_not_read_again_for_each_geometry(spark, tmp_path):
    def bytes_read():
        return sum(s.getBytesRead() for s in spark._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    path = tmp_path / "many.geojson"
    write(path, [feature({"huc12": f"{i:012d}"}) for i in range(1000)])
    before = bytes_read()
    assert read_basin_features(spark, str(path)).count() == 1000
    assert bytes_read() - before < 4 * path.stat().st_size
