"""Cleaning of raw rows built here: basins, labels, burn cells and the rain feed."""

import datetime as dt
import struct

from basinrisk.functions.geometry import decode_polygon_wkb, encode_polygon_wkb
from basinrisk.grid import Grid
from basinrisk.sources.basins import clean_basins
from basinrisk.sources.burn import clean_burn_cells
from basinrisk.sources.labels import clean_labels
from basinrisk.sources.rain import curate_rain

SQUARE = [[(0.0, 0.0), (1.0, 0.0), (1.0, 1.0), (0.0, 1.0), (0.0, 0.0)]]
T0 = dt.datetime(2026, 10, 1)


def test_wkb_round_trip_and_rejects():
    # the broken geometries below are deliberately corrupted, made up for the test
    wkb = encode_polygon_wkb([SQUARE])
    assert decode_polygon_wkb(wkb)[0][0][2] == {"x": 1.0, "y": 1.0}
    multi = encode_polygon_wkb([SQUARE, SQUARE])
    assert len(decode_polygon_wkb(multi)) == 2
    unclosed = encode_polygon_wkb([[SQUARE[0][:-1] + [(0.5, 0.5)]]])
    assert decode_polygon_wkb(unclosed) is None
    big_endian = b"\x00" + struct.pack(">I", 3) + wkb[5:]
    assert decode_polygon_wkb(big_endian) is None
    assert decode_polygon_wkb(wkb[:-3]) is None
    assert decode_polygon_wkb(None) is None


def test_basins_dedupe_and_quarantine(spark):
    # made-up basins; the unclosed ring is a deliberately corrupted geometry
    good = encode_polygon_wkb([SQUARE])
    newer = encode_polygon_wkb([[[(0.0, 0.0), (2.0, 0.0), (2.0, 2.0), (0.0, 0.0)]]])
    bad = encode_polygon_wkb([[SQUARE[0][:-1] + [(0.5, 0.5)]]])
    rows = [(" 180000000001 ", "A", "CA", 1.0, T0, good), ("180000000001", "A", "CA", 1.0, T0, good),
            ("180000000001", "A2", "CA", 1.0, T0 + dt.timedelta(days=1), newer),
            ("180000000002", None, "CA", None, T0, None), ("180000000003", "C", "CA", 2.0, T0, bad)]
    df = spark.createDataFrame(rows, "huc12 string, name string, states string, area_sqkm double, "
                                     "loaded_at timestamp, geometry binary")
    clean, quarantine = clean_basins(df)
    out = clean.collect()
    assert [(r["huc12"], r["name"], r["n_parts"], r["n_vertices"]) for r in out] == [("180000000001", "A2", 1, 4)]
    assert sorted(r["reason"] for r in quarantine.collect()) == ["invalid_geometry", "missing_geometry"]


def test_labels_resolve_conflicts(spark):
    rows = [(" 18000001 ", 1, 0, "field", T0), ("18000001", 1, 1, "aerial", T0),
            ("18000001", 1, None, "report", T0 + dt.timedelta(days=2)),
            ("18000002", 1, 1, "field", T0), ("18000002", 1, 0, "field", T0 + dt.timedelta(days=1)),
            ("000123", 2, 1, "field", T0)]
    df = spark.createDataFrame(rows, "huc12 string, fire_id long, debris_flow int, source string, "
                                     "labeled_at timestamp")
    out = {(r["fire_id"], r["huc12"]): r for r in clean_labels(df).collect()}
    assert out[(1, "18000001")]["debris_flow"] == 1 and out[(1, "18000001")]["n_rows"] == 2
    assert out[(1, "18000001")]["conflicted"]
    assert out[(1, "18000002")]["debris_flow"] == 0
    assert (2, "000123") in out  # ids stay text


def test_burn_cells_clean(spark):
    g = Grid("burn", "EPSG:4326", 0.0, 1.0, 0.1, 0.1, 10, 10, nodata=-9999.0)
    rows = [(1, 0, 0, float("nan"), T0), (1, 0, 1, -9999.0, T0), (1, 0, 2, 5.0, T0),
            (1, 0, 2, 7.0, T0), (1, 0, 3, 3.0, T0 + dt.timedelta(days=1)), (1, 0, 3, 9.0, T0),
            (1, 10, 0, 1.0, T0)]
    df = spark.createDataFrame(rows, "fire_id long, row int, col int, dnbr double, acquired_at timestamp")
    clean, quarantine = clean_burn_cells(df, g)
    out = {(r["row"], r["col"]): r for r in clean.collect()}
    assert out[(0, 0)]["dnbr"] is None and not out[(0, 0)]["valid"]
    assert out[(0, 1)]["dnbr"] is None
    assert out[(0, 2)]["dnbr"] == 7.0 and out[(0, 3)]["dnbr"] == 3.0
    assert quarantine.count() == 1


def test_final_rain_replaces_preliminary(spark):
    g = Grid("rain", "EPSG:4326", 0.0, 1.0, 0.5, 0.5, 2, 2)
    rows = [(T0, 0.75, 0.25, 0.002, 5, T0 + dt.timedelta(days=5)),
            (T0, 0.75, 0.25, 0.001, 1, T0 + dt.timedelta(days=90)),
            (T0, 0.75, 0.25, 0.003, 5, T0 + dt.timedelta(days=6)),
            (T0, 0.25, 0.75, float("nan"), 1, T0)]
    df = spark.createDataFrame(rows, "time timestamp, latitude double, longitude double, tp double, "
                                     "expver int, ingested_at timestamp")
    out = {(r["r"], r["c"]): r for r in curate_rain(df, g).collect()}
    assert out[(0, 0)]["precip_mm_h"] == 1.0 and out[(0, 0)]["expver"] == 1
    assert out[(1, 1)]["precip_mm_h"] is None


def test_labels_of_delivered_files(spark, tmp_path):
    from datetime import datetime

    from basinrisk.plans.ingest import ingest_label_files
    # Made-up deliveries: quotes, padding, either column order, empty and invalid lines.
    early, late = datetime(2026, 1, 1), datetime(2026, 2, 1)
    files = [(1, 7, early, 'huc_id,debris_flow\r\n"0180",0\r\n 0181 ,1\r\n\r\n0182,NA\r\n"a,""b""",1\r\n'),
             (2, 7, late, "debris_flow,crew,huc_id\n1,x,0180\n0,x,0180\n2,x,0181\n1,x,\n1\n"),
             (3, 7, late, "id,debris_flow\n0183,1\n"), (4, 7, late, None), (5, 7, late, "")]
    spark.createDataFrame(files, "file_id long, fire_id long, received_at timestamp, content string") \
        .write.parquet(str(tmp_path / "label_files.parquet"))
    found = ingest_label_files(spark, str(tmp_path), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect())) == [
        (7, "0180", 1, late, 3), (7, "0181", 1, early, 1), (7, 'a,"b"', 1, early, 1)]
    bad = [r.file_id for r in spark.read.parquet(str(tmp_path / "out" / "label_files_quarantine")).collect()]
    assert sorted(bad) == [1, 2, 2, 2, 3]
