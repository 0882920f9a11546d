"""Hand-worked cases for the operators, on small rows built here."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from basinrisk.functions.severity import severity_code, severity_name
from basinrisk.grid import Grid
from basinrisk.operators.rain import peak_precip, rolling_precip
from basinrisk.operators.terrain import aspect, fill_pits, ruggedness, slope, terrain
from basinrisk.operators.terrain_stats import exact_percentiles
from basinrisk.sources.burn import dnbr_from_bands


def test_severity_codes_and_gaps(spark):
    vals = [-501.0, -500.0, -250.0, 99.5, 100.0, 269.0, 270.0, 440.0, 659.5, 660.0, 1300.0, None]
    df = spark.createDataFrame([(v,) for v in vals], "dnbr double")
    got = [(r[0], r[1]) for r in df.select(severity_code(F.col("dnbr")), severity_name(F.col("dnbr"))).collect()]
    assert [g[0] for g in got] == [0, -2, -1, 0, 1, 0, 2, 3, 0, 4, 0, 0]
    assert got[1][1] == "enhanced_regrowth_high" and got[3][1] is None and got[-1][1] is None


def test_dnbr_from_bands_about_1000(spark):
    rows = [(1, "pre", 0, 0, 0.6, 0.2, None), (1, "post", 0, 0, 0.2, 0.6, None),
            (1, "pre", 0, 1, 0.5, 0.5, None)]  # a cell with only one phase gives no row
    df = spark.createDataFrame(rows, "fire_id long, phase string, row int, col int, nir double, "
                                     "swir double, acquired_at timestamp")
    out = dnbr_from_bands(df).collect()
    assert len(out) == 1 and abs(out[0]["dnbr"] - 1000.0) < 1e-6 and out[0]["severity"] == 4


def _grid(n_rows, n_cols, res=30.0):
    return Grid("dem", "EPSG:5070", 0.0, n_rows * res, res, res, n_rows, n_cols)


def test_slope_aspect_on_plane(spark):
    g = _grid(4, 5)
    df = spark.createDataFrame([(r, c, 30.0 * c) for r in range(4) for c in range(5)],
                               "row int, col int, elevation double")
    s = {(r["row"], r["col"]): r["slope"] for r in slope(df, g).collect()}
    a = {(r["row"], r["col"]): r["aspect"] for r in aspect(df, g).collect()}
    assert all(abs(v - 45.0) < 1e-9 for v in s.values())
    assert all(abs(v - 90.0) < 1e-9 for v in a.values())
    down = {(r["row"], r["col"]): r["aspect"] for r in aspect(df, g, downhill=True).collect()}
    assert all(abs(v - 270.0) < 1e-9 for v in down.values())


def test_constant_dem_is_flat(spark):
    g = _grid(3, 3)
    df = spark.createDataFrame([(r, c, 7.0) for r in range(3) for c in range(3)],
                               "row int, col int, elevation double")
    out = terrain(df, g).collect()
    assert all(r["slope"] == 0.0 and r["aspect"] == -1.0 and r["tri"] == 0.0 for r in out)


def test_ruggedness_reflects_borders(spark):
    g = _grid(3, 3)
    df = spark.createDataFrame([(r, c, float(3 * r + c + 1)) for r in range(3) for c in range(3)],
                               "row int, col int, elevation double")
    tri = {(r["row"], r["col"]): r["tri"] for r in ruggedness(df, g).collect()}
    assert abs(tri[(1, 1)] - math.sqrt(60)) < 1e-12
    assert abs(tri[(0, 0)] - 6.0) < 1e-12


def test_null_cell_gets_slope_but_no_ruggedness(spark):
    g = _grid(3, 3)
    rows = [(r, c, None if (r, c) == (1, 1) else float(c)) for r in range(3) for c in range(3)]
    df = spark.createDataFrame(rows, "row int, col int, elevation double")
    t = {(r["row"], r["col"]): r for r in terrain(df, g).collect()}
    assert t[(1, 1)]["slope"] is not None and t[(1, 1)]["tri"] is None
    assert t[(0, 1)]["slope"] is None  # the column below is NULL


def test_fill_pits_single_pass(spark):
    g = _grid(3, 3)
    rows = [(r, c, 1.0 if (r, c) == (1, 1) else 5.0 + r + c) for r in range(3) for c in range(3)]
    df = spark.createDataFrame(rows, "row int, col int, elevation double")
    out = {(r["row"], r["col"]): r for r in fill_pits(df, g).collect()}
    assert out[(1, 1)]["filled"] and out[(1, 1)]["elevation"] == 5.0
    assert sum(r["filled"] for r in out.values()) == 1


def test_exact_percentiles_interpolate(spark):
    df = spark.createDataFrame([("a", v) for v in (10.0, 20.0, 30.0, 40.0)] + [("b", 5.0)],
                               "k string, v double")
    out = {r["k"]: r for r in exact_percentiles(df, "k", "v").collect()}
    assert (out["a"]["p50"], out["a"]["p75"], out["a"]["p90"]) == pytest.approx((25.0, 32.5, 37.0))
    assert out["b"]["p90"] == 5.0


def test_exact_percentiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    vals = np.round(rng.random(500) * 90, 2)  # many ties
    df = spark.createDataFrame([("a", float(v)) for v in vals], "k string, v double")
    out = exact_percentiles(df, "k", "v", buckets=50).first()
    for p in (50, 75, 90):
        assert out[f"p{p}"] == pytest.approx(float(np.percentile(vals, p)), abs=1e-9)


def _rain(spark, values):
    rows = [(f"2026-10-01 {h:02d}:00:00", 0, 0, v) for h, v in enumerate(values)]
    return spark.createDataFrame(rows, "t string, r int, c int, precip_mm_h double") \
        .select(F.to_timestamp("t").alias("time"), "r", "c", "precip_mm_h")


def test_rolling_skips_nulls(spark):
    out = rolling_precip(_rain(spark, [1.0, 2.0, None, 4.0]), windows=(2,)).orderBy("time").collect()
    assert [r["accum_2h_mm"] for r in out] == [1.0, 3.0, 2.0, 4.0]


def test_missing_hour_does_not_widen_window(spark):
    df = _rain(spark, [1.0, 2.0, 3.0]).where(F.hour("time") != 1)
    out = rolling_precip(df, windows=(2,)).orderBy("time").collect()
    assert [r["accum_2h_mm"] for r in out] == [1.0, 3.0]


def test_peak_by_value_and_time(spark):
    df = _rain(spark, [1.0, 9.0, 2.0, 1.0])
    by_value = peak_precip(df, hours=2, order_by="value").first()
    by_time = peak_precip(df, hours=2, order_by="time").first()
    assert by_value["peak_2h_mm"] == 11.0 and by_time["peak_2h_mm"] == 3.0
    second = peak_precip(df, hours=2, top_n=2, order_by="value").first()
    assert second["peak_2h_mm"] == 10.0


def _features(spark):
    rows = [(1, f"B{i:03d}", float(i * 10), float(20 + i), float(i * 5)) for i in range(6)]
    return spark.createDataFrame(rows, "fire_id long, huc12 string, pct_high_severity double, "
                                       "slope_p90 double, max_accum_24h_mm double")


def _pairs(spark, ys, ps):
    return spark.createDataFrame(list(zip(ys, ps)), "y int, p double")


def test_projections_round_trip(spark):
    from basinrisk.functions.projection import projection
    lon = np.array([-121.0, -120.2, -119.5])
    lat = np.array([39.1, 40.0, 41.3])
    for code in ("EPSG:5070", "EPSG:32610", "EPSG:26911"):
        p = projection(code)
        xy = [p.forward_py(a, b) for a, b in zip(lon, lat)]
        back_lon, back_lat = p.inverse_np(np.array([v[0] for v in xy]), np.array([v[1] for v in xy]))
        assert np.allclose(back_lon, lon, atol=1e-7) and np.allclose(back_lat, lat, atol=1e-7)
        df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(lon, lat)], "lon double, lat double")
        cols = p.forward(F.col("lon"), F.col("lat"))
        got = df.select(cols[0].alias("x"), cols[1].alias("y")).collect()
        assert np.allclose([(r["x"], r["y"]) for r in got], xy, atol=1e-6)
    utm = projection("EPSG:32610")
    x, y = utm.forward_py(-123.0, 0.0)  # on the zone's central meridian at the equator
    assert abs(x - 500000.0) < 1e-6 and abs(y) < 1e-6


def test_slope_percentiles_of_basins_match_numpy(spark):
    from basinrisk.operators.terrain_stats import terrain_basin_stats
    import random
    rnd = random.Random(2)
    terr = spark.createDataFrame([(r, c, rnd.uniform(100, 200), round(rnd.uniform(0, 45), 1),
                                   rnd.uniform(0, 5)) for r in range(20) for c in range(20)],
                                 "row int, col int, elevation double, slope double, tri double")
    members = spark.createDataFrame([("A" if c < 12 else "B", r, c) for r in range(20) for c in range(20)]
                                    + [("B", r, 11) for r in range(20)], "huc12 string, r int, c int")
    slope = {(r["row"], r["col"]): r["slope"] for r in terr.collect()}
    cells = {}
    for m in members.collect():
        cells.setdefault(m["huc12"], []).append(slope[m["r"], m["c"]])
    found = {r["huc12"]: r for r in terrain_basin_stats(terr, members).collect()}
    assert found.keys() == cells.keys()
    for basin, values in cells.items():
        for p in (50, 75, 90):
            assert found[basin][f"slope_p{p}"] == pytest.approx(np.percentile(values, p), abs=1e-9)
        assert found[basin]["n_cells"] == len(values)


def test_ruggedness_wider_window_matches_brute_force(spark):
    import random
    from basinrisk.operators.terrain import ruggedness_window
    rnd = random.Random(9)
    n_rows, n_cols = 6, 7
    z = [[rnd.uniform(0, 50) for _ in range(n_cols)] for _ in range(n_rows)]
    z[2][3] = None
    g = _grid(n_rows, n_cols)
    df = spark.createDataFrame([(r, c, z[r][c]) for r in range(n_rows) for c in range(n_cols)],
                               "row int, col int, elevation double")

    def refl(i, n):
        return -i - 1 if i < 0 else (2 * n - i - 1 if i >= n else i)

    for window in (3, 5):
        got = {(r["row"], r["col"]): r["tri"] for r in ruggedness_window(df, g, window).collect()}
        h = window // 2
        for r in range(n_rows):
            for c in range(n_cols):
                vals = [z[refl(r + dr, n_rows)][refl(c + dc, n_cols)]
                        for dr in range(-h, h + 1) for dc in range(-h, h + 1)]
                if z[r][c] is None or any(v is None for v in vals):
                    assert got[(r, c)] is None
                else:
                    assert got[(r, c)] == pytest.approx(math.sqrt(sum((v - z[r][c]) ** 2 for v in vals)))
    three = {(r["row"], r["col"]): r["tri"] for r in ruggedness(df, g).collect()}
    wide = {(r["row"], r["col"]): r["tri"] for r in ruggedness_window(df, g, 3).collect()}
    assert all((three[k] is None and wide[k] is None) or three[k] == pytest.approx(wide[k]) for k in three)


def test_event_peaks_report_earliest_peak_hour(spark):
    from basinrisk.operators.rain import event_peaks
    cut = _rain(spark, [1.0, 9.0, 2.0, 9.0, None]).withColumn("fire_id", F.lit(7))
    out = event_peaks(cut, windows=(1, 2)).first()
    assert out["peak_1h_mm"] == 9.0 and out["peak_1h_end"].hour == 1
    assert out["peak_2h_mm"] == 11.0 and out["peak_2h_end"].hour == 2
