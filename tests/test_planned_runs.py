"""Planned runs under their own settings, wider terrain windows and resumed feature builds."""

import os

import pytest
from pyspark.sql import functions as F

from basinrisk.grid import Grid
from basinrisk.operators.terrain import slope, slope_over
from basinrisk.plans import features, terrain
from basinrisk.plans.workspace import FEATURE_COLUMNS, Workspace

RUNS = ("run_id long, fire_id long, status string, ruggedness_window int, slope_percentiles array<int>, "
        "rain_windows_h array<int>, rain_threshold_mm double, event_start timestamp, event_end timestamp, "
        "weights struct<debris_flow_prob: double, pct_high_severity: double, slope_p90: double, max_accum_24h_mm: double>")


@pytest.fixture(scope="module")
def ws(spark, data_root):
    return Workspace(spark, f"{data_root}/sf0.001")


@pytest.fixture(scope="module")
def full(ws):
    return ws.feature_table.toPandas().set_index(["fire_id", "huc12"]).sort_index()


def close(a, b):
    return (a is None or a != a) and (b is None or b != b) or abs(a - b) <= 1e-7 * max(1, abs(b))


def test_groups_of_features_are_written_before_they_are_joined(ws, full):
    plan = ws.features._jdf.queryExecution().analyzed().toString()
    assert len(full) and "Window" not in plan and "Generate" not in plan


def test_slope_over_a_wider_window(spark, ws, data_root):
    grid = Grid("dem", "EPSG:5070", 0.0, 210.0, 30.0, 30.0, 7, 8)
    plane = spark.createDataFrame([(r, c, 30.0 * c) for r in range(7) for c in range(8) if (r, c) != (3, 3)],
                                  "row int, col int, elevation double")
    found = {(r["row"], r["col"]): r["slope"] for r in slope_over(plane, grid, 5).collect()}
    unknown = {k for k, v in found.items() if v is None}
    assert unknown == {(3, 1), (3, 5), (1, 3), (5, 3)}
    assert all(abs(v - 45) < 1e-9 for v in found.values() if v is not None)
    same = {(r["row"], r["col"]): r["slope"] for r in slope(plane, grid).collect()}
    assert {(r["row"], r["col"]): r["slope"] for r in slope_over(plane, grid, 3).collect()} == same
    with pytest.raises(ValueError):
        slope_over(plane, grid, 4)
    narrow = terrain.basin_terrain_over(spark, ws.data_dir, 3).toPandas().set_index("huc12")
    usual = ws.terrain_stats.toPandas().set_index("huc12")
    assert len(narrow) == len(usual)
    assert all(close(narrow.loc[i, c], usual.loc[i, c]) for i in narrow.index for c in narrow)


def test_a_stopped_build_goes_on_where_it_stopped(spark, ws, full, tmp_path):
    fires = sorted({int(f) for f, _ in full.index})
    features.backfill_features(spark, ws.data_dir, str(tmp_path), fires[:1])
    first = {p: os.stat(p).st_mtime_ns for p in tmp_path.glob("table/fire_id=*/*.parquet")}
    # A partly written fire, as a stop between write and marker leaves it.
    full_row = ws.feature_table.where(F.col("fire_id") == fires[-1]).limit(1)
    full_row.write.mode("append").partitionBy("fire_id").parquet(f"{tmp_path}/table")
    built = features.backfill_features(spark, ws.data_dir, str(tmp_path), fires_per_commit=2).toPandas()
    assert first and all(os.stat(p).st_mtime_ns == t for p, t in first.items())
    built = built.set_index(["fire_id", "huc12"]).sort_index()
    assert list(built.index) == list(full.index)
    assert all(close(float(a), float(b)) for c in FEATURE_COLUMNS for a, b in zip(built[c].astype(float), full[c].astype(float)))
