"""Rain thresholds from reports, and how complete inputs are, on small rows made up here."""

from datetime import datetime, timedelta

import numpy as np
import pandas as pd

from basinrisk.operators.coverage import data_gaps
from basinrisk.operators.rain_threshold import best_thresholds, report_totals

NOON = datetime(2026, 11, 3, 12)
RAIN = "time timestamp, r int, c int, precip_mm_h double"


def test_totals_of_the_day_before_a_report(spark):
    # 1 mm in each of 30 hours up to noon, then 50 mm in the next hour.
    rain = [(NOON - timedelta(hours=h), 0, 0, 1.0) for h in range(30)] + [(NOON + timedelta(hours=1), 0, 0, 50.0)]
    reports = [(1, " b1", NOON, 1), (2, "b1", NOON - timedelta(hours=27), 0), (3, "b1", NOON + timedelta(days=9), 1),
               (4, "b1", NOON, None), (5, "absent", NOON, 1), (6, "b1", NOON + timedelta(hours=24, minutes=30), 0)]
    found = report_totals(spark.createDataFrame(reports, "report_id long, huc12 string, observed_at timestamp, debris_flow_observed int"),
                          spark.createDataFrame([("b1", 0, 0)], "huc12 string, r int, c int"), spark.createDataFrame(rain, RAIN))
    assert {(r["report_id"], r["window_h"]): r["total"] for r in found.collect()} == {
        (1, 6): 6, (1, 24): 24, (1, 72): 30, (2, 6): 3, (2, 24): 3, (2, 72): 3, (6, 6): 55, (6, 24): 73, (6, 72): 80}


def test_best_threshold_equals_trying_each_total(spark):
    rng = np.random.default_rng(3)
    rows = pd.DataFrame({"report_id": range(600), "window_h": rng.choice([6, 24], 600), "total": rng.integers(0, 60, 600) * 1.0})
    rows["flow"] = (rng.random(600) < rows["total"] / 80).astype(int)
    rows = pd.concat([rows, pd.DataFrame({"report_id": [1], "window_h": [48], "total": [30.0], "flow": [0]})])

    def threat(part, t):
        hits, predicted = part.loc[part["total"] >= t, "flow"].sum(), (part["total"] >= t).sum()
        return hits / (predicted + part["flow"].sum() - hits)

    found = best_thresholds(spark.createDataFrame(rows).repartition(5), (6, 24, 48, 72)).toPandas().set_index("window_h")
    for n in (6, 24):
        part = rows[rows["window_h"] == n]
        best = max(sorted(part["total"].unique()), key=lambda t: threat(part, t))
        assert found.loc[n, "threshold_mm"] == best and abs(found.loc[n, "threat_score"] - threat(part, best)) < 1e-12
        assert abs(found.loc[n, "threat_score_25mm"] - threat(part, 25)) < 1e-12
        assert (found.loc[n, "n_events"], found.loc[n, "n_flows"]) == (len(part), part["flow"].sum())
    assert found.loc[[48, 72], ["threshold_mm", "threat_score", "threat_score_25mm"]].isna().all(axis=None)
    assert found["n_events"].loc[[48, 72]].tolist() == [1, 0]


def test_shares_of_known_cells(spark):
    cells = "huc12 string, r int, c int"
    hazard = spark.createDataFrame([(1, "a", 5.0), (1, "b", None), (2, "a", 1.0)], "fire_id long, huc12 string, hazard_score double")
    stats = spark.createDataFrame([(1, "a", 3)], "fire_id long, huc12 string, n_cells long")
    squares = spark.createDataFrame([("a", r, c) for r in (0, 1) for c in (0, 1)] + [("b", 0, 0)], cells)
    dem = spark.createDataFrame([(0, 0, 1.0), (0, 1, None), (1, 0, 2.0)], "row int, col int, elevation double")
    rain = spark.createDataFrame([(NOON, 0, 0, 0.0), (NOON + timedelta(hours=1), 0, 0, None), (NOON + timedelta(hours=2), 0, 0, 1.0),
                                  (NOON + timedelta(hours=2, minutes=30), 0, 0, 1.0), (NOON + timedelta(hours=3), 0, 1, 1.0)], RAIN)
    fires = spark.createDataFrame([(1, NOON - timedelta(minutes=30), None), (2, NOON, NOON + timedelta(minutes=59))],
                                  "fire_id long, rain_start timestamp, rain_end timestamp")
    found = data_gaps(hazard, stats, squares, dem, squares, rain,
                      spark.createDataFrame([("a", 0, 0), ("a", 0, 1)], cells), fires)
    assert {(r["fire_id"], r["huc12"]): tuple(r)[2:] for r in found.collect()} == {
        (1, "a"): (75.0, 50.0, 37.5, False), (1, "b"): (0.0, 100.0, 0.0, True), (2, "a"): (0.0, 50.0, 50.0, False)}
