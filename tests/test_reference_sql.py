"""Jobs with a SQL statement of their result match it on the small and odd tables."""

import pytest

from basinrisk.plans import burn, ingest, rain, reference_sql as R, regrid, scoring, terrain
from compare import compare, duck

CASES = {
    "clean_burn_cells": (ingest.burn_cells_table, R.CLEAN_BURN_CELLS_SQL),
    "clean_dem": (ingest.dem_table, R.CLEAN_DEM_SQL),
    "curated_rain": (ingest.rain_table, R.CURATED_RAIN_SQL),
    "clean_labels": (ingest.labels_table, R.CLEAN_LABELS_SQL),
    "severity_classes": (burn.severity_classes, R.SEVERITY_CLASSES_SQL),
    "severity_area": (burn.severity_area, R.SEVERITY_AREA_SQL),
    "nbr": (burn.nbr, R.NBR_SQL),
    "dnbr": (burn.dnbr, R.DNBR_SQL),
    "band_profiles": (burn.band_profiles, R.BAND_PROFILES_SQL),
    "dem_overviews": (regrid.dem_overviews, R.DEM_OVERVIEWS_SQL),
    "slope": (terrain.slope, R.SLOPE_SQL),
    "aspect": (terrain.aspect, R.ASPECT_SQL),
    "ruggedness": (terrain.ruggedness, R.RUGGEDNESS_SQL),
    "pits_filled": (terrain.pits_filled, R.PITS_FILLED_SQL),
    "trailing_totals": (rain.trailing_totals, R.TRAILING_TOTALS_SQL),
    "peak_by_value": (rain.peak_by_value, R.PEAK_BY_VALUE_SQL),
    "peak_by_time": (rain.peak_by_time, R.PEAK_BY_TIME_SQL),
    "fire_rain": (rain.fire_rain, R.FIRE_RAIN_SQL),
    "hazard_change": (scoring.basin_hazard_change, R.HAZARD_CHANGE_SQL),
    "dem_90m": (regrid.dem_90m, R.DEM_90M_SQL),
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_sql(spark, data_root, scale, name):
    job, sql = CASES[name]
    d = f"{data_root}/{scale}"
    assert compare(job(spark, d), duck(d), sql, rel=1e-7, abs_=1e-7) == []


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_basin_statistics_over_the_same_cells(spark, data_root, scale):
    from basinrisk.plans.workspace import Workspace
    d = f"{data_root}/{scale}"
    ws = Workspace(spark, d)
    con = duck(d)
    con.register("basin_cells", ws.members("burn").unionByName(ws.members("rain")).toPandas())
    assert compare(ws.burn_stats, con, R.BURN_STATS_OVER_CELLS_SQL, rel=1e-7, abs_=1e-7) == []
    assert compare(ws.precip_stats, con, R.PRECIP_STATS_OVER_CELLS_SQL, rel=1e-7, abs_=1e-7) == []
