"""Rain jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrisk.operators import rain as R
from basinrisk.operators.rain_threshold import best_thresholds, report_totals
from basinrisk.plans.workspace import Workspace
from basinrisk.session import cut_lineage


def trailing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 6, 24 and 72 hour totals for every rain cell and hour."""
    ws = Workspace(spark, data_dir)
    return R.rolling_precip(ws.rain).select("time", "r", "c", "accum_6h_mm", "accum_24h_mm",
                                            "accum_72h_mm")


def peak_by_value(spark: SparkSession, data_dir: str, hours: int = 24, top_n: int = 1) -> DataFrame:
    """Each rain cell's largest complete 24-hour total and when it ended."""
    ws = Workspace(spark, data_dir)
    return R.peak_precip(ws.rain, hours, top_n, "value") \
        .withColumnRenamed(f"peak_{hours}h_mm", "peak_24h_mm" if hours == 24 else f"peak_{hours}h_mm")


def peak_by_time(spark: SparkSession, data_dir: str, hours: int = 24, top_n: int = 1) -> DataFrame:
    """Each rain cell's complete 24-hour total at the latest complete hour."""
    ws = Workspace(spark, data_dir)
    return R.peak_precip(ws.rain, hours, top_n, "time")


def fire_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Curated rain cut to each fire's rain window and scene box."""
    ws = Workspace(spark, data_dir)
    return R.event_window(ws.rain, ws.fires, ws.burn, ws.grids["burn"], ws.grids["rain"])


def basin_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire and basin peak trailing totals and the 25 mm flag."""
    return Workspace(spark, data_dir).precip_stats


def fire_rain_peaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fire and rain cell in its scene box: peak 6, 24 and 72 hour totals in the rain window and when each ended."""
    ws = Workspace(spark, data_dir)
    cut = R.event_window(ws.rain, ws.fires, ws.burn, ws.grids["burn"], ws.grids["rain"])
    return R.event_peaks(cut)


def threshold_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per trailing window, the rain total that best separates reported debris flows from reports of none."""
    ws = Workspace(spark, data_dir)
    totals = cut_lineage(report_totals(ws.raw("field_reports"), ws.members("rain"), ws.rain))
    return best_thresholds(totals)
