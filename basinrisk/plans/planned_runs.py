"""Features and scores of planned scoring runs, each under its own settings.

A run may set its ruggedness window, slope percentiles, rain windows, rain
threshold, event dates and index weights. All runs are computed together: what
only depends on a setting (a percentile, a window) is computed once for every run
that uses it. The driver sees only the distinct values of settings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.functions.numeric import round_half_even
from basinrisk.functions.tiers import risk_tier
from basinrisk.operators.rain import DEFAULT_THRESHOLD_MM, DEFAULT_WINDOWS, precip_basin_stats
from basinrisk.operators.scoring import CAPS, DEFAULT_WEIGHTS, OPTIONAL_COMPONENTS, normalize
from basinrisk.operators.terrain import ruggedness
from basinrisk.operators.terrain_stats import DEFAULT_PERCENTILES, terrain_basin_stats
from basinrisk.plans.workspace import Workspace
from basinrisk.session import cut_lineage, output_dir

BURN_FEATURES = ("mean_dnbr", "std_dnbr", "max_dnbr", "pct_high_severity", "pct_unburned", "burn_area_km2")
TERRAIN_FEATURES = ("slope_mean", "elevation_mean", "elevation_range")


def run_settings(runs: DataFrame, fires: DataFrame) -> DataFrame:
    """Planned runs with every setting filled in, and ``reason`` where the settings are invalid.

    NULL settings take the defaults, NULL dates those of the fire's rain window, and
    NULL weights the default weights if all of them are NULL. In lists, NULLs and
    repeats are ignored. ``weights_reason`` tells why a run can't be scored.
    """
    def values(name: str, default) -> Column:
        return F.array_distinct(F.array_compact(F.coalesce(F.col(name), F.array(*[F.lit(v) for v in default]))))

    given = F.coalesce(*[F.col(f"weights.{name}") for name in DEFAULT_WEIGHTS]).isNotNull()
    weights = {n: F.when(given, F.col(f"weights.{n}")).otherwise(F.lit(w)) for n, w in DEFAULT_WEIGHTS.items()}
    settings = runs.where(F.col("status") == "planned").join(
        fires.select("fire_id", "rain_start", "rain_end"), "fire_id", "left").select(
        "run_id", "fire_id", F.coalesce("ruggedness_window", F.lit(3)).alias("ruggedness_window"),
        values("slope_percentiles", DEFAULT_PERCENTILES).alias("slope_percentiles"),
        values("rain_windows_h", DEFAULT_WINDOWS).alias("rain_windows_h"),
        F.coalesce("rain_threshold_mm", F.lit(DEFAULT_THRESHOLD_MM)).alias("rain_threshold_mm"),
        F.coalesce("event_start", "rain_start").alias("rain_start"),
        F.coalesce("event_end", "rain_end").alias("rain_end"), *[w.alias(f"weight_{n}") for n, w in weights.items()])
    total = sum((F.coalesce(F.col(f"weight_{n}"), F.lit(0.0)) for n in DEFAULT_WEIGHTS), F.lit(0.0))
    window = F.col("ruggedness_window")
    return settings.withColumns({
        "reason": F.when((window < 1) | (window % 2 == 0), "the ruggedness window must be odd and positive")
        .when(F.exists("slope_percentiles", lambda p: (p < 0) | (p > 100)), "slope percentiles must lie in 0 to 100")
        .when(F.exists("rain_windows_h", lambda n: n < 1), "rain windows must last at least one hour"),
        "weights_reason": F.when(F.abs(total - 1.0) > 1.001e-5, "weights must sum to 1")})


def _used(settings: DataFrame, column: Column) -> list[int]:
    return sorted(r[0] for r in settings.select(column.alias("v")).distinct().collect())


def run_rows(ws: Workspace, settings: DataFrame) -> DataFrame:
    """One row per valid run and basin of its fire: the settings, and the features under any run's settings.

    Each group of features is written on its own, so no plan grows with the number of settings in use.
    """
    percentiles = _used(settings, F.explode("slope_percentiles"))
    hours = sorted({24, *_used(settings, F.explode("rain_windows_h"))})
    members = ws.members("dem")
    terrain = cut_lineage(terrain_basin_stats(ws.terrain, members, percentiles or DEFAULT_PERCENTILES).drop("n_cells"))
    tri = F.when(F.col("ruggedness_window") == 3, F.col("tri_mean"))
    for n in _used(settings, F.col("ruggedness_window")):
        if n != 3:
            cells = ruggedness(ws.dem, ws.grids["dem"], n).withColumnsRenamed({"row": "r", "col": "c"})
            means = cut_lineage(cells.join(members, ["r", "c"]).groupBy("huc12").agg(F.avg("tri").alias(f"tri_{n}")))
            terrain = terrain.join(means, "huc12", "left")
            tri = tri.when(F.col("ruggedness_window") == n, F.col(f"tri_{n}"))
    pairs = cut_lineage(ws.burn_pairs.join(settings, "fire_id"))
    burn = cut_lineage(ws.burn_stats.drop("n_cells"))
    # Rain is cut to each run's dates, so runs take the place of fires.
    rain = cut_lineage(precip_basin_stats(
        pairs.select(F.col("run_id").alias("fire_id"), "huc12"), ws.members("rain"), ws.rain,
        settings.select(F.col("run_id").alias("fire_id"), "rain_start", "rain_end"), hours))
    rows = (pairs.join(burn, ["fire_id", "huc12"], "left").join(terrain, "huc12", "left")
            .join(rain.drop("precip_exceedance_flag").withColumnRenamed("fire_id", "run_id"), ["run_id", "huc12"], "left"))
    exceeds = F.array_contains("rain_windows_h", 24) & (F.col("max_accum_24h_mm") >= F.col("rain_threshold_mm"))
    return rows.withColumns({"tri_mean": tri, "precip_exceedance_flag": F.coalesce(exceeds.cast("int"), F.lit(0))})


def feature_values(rows: DataFrame) -> DataFrame:
    """``(run_id, fire_id, huc12, feature, value)``: only the features that the run's settings ask for."""
    def asked(name: str) -> Column:
        if name.startswith("slope_p"):
            return F.array_contains("slope_percentiles", int(name.removeprefix("slope_p")))
        if "_accum_" in name:
            return F.array_contains("rain_windows_h", int(name.split("_")[2].removesuffix("h")))
        return F.lit(True)

    wanted = [c for c in rows.columns if c in (*BURN_FEATURES, *TERRAIN_FEATURES, "tri_mean", "precip_exceedance_flag")
              or c.startswith(("slope_p", "mean_accum_", "max_accum_")) and c != "slope_percentiles"]
    entries = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("value"),
                                 asked(c).alias("asked")) for c in wanted])
    return rows.select("run_id", "fire_id", "huc12", F.explode(F.filter(entries, lambda e: e["asked"])).alias("e")) \
        .select("run_id", "fire_id", "huc12", "e.feature", "e.value")


def run_scores(rows: DataFrame, probability: DataFrame) -> DataFrame:
    """Hazard score and tier of each run's basins under the run's weights.

    ``probability`` holds ``debris_flow_prob`` per fire and basin. Components are scaled
    within the run. One with a NULL weight is left out; one that the settings don't produce
    counts as 0.
    """
    made = {"slope_p90": F.array_contains("slope_percentiles", 90),
            "max_accum_24h_mm": F.array_contains("rain_windows_h", 24)}
    rows = rows.withColumns({n: F.when(made[n], F.col(n) if n in rows.columns else F.lit(None)).otherwise(F.lit(0.0))
                             for n in OPTIONAL_COMPONENTS})
    scaled = normalize(rows.join(probability, ["fire_id", "huc12"], "left"), CAPS, group="run_id")
    terms = [F.when(F.col(f"weight_{n}").isNull(), F.lit(0.0)).otherwise(F.col(f"weight_{n}") * F.col(f"norm_{n}"))
             for n in DEFAULT_WEIGHTS]
    score = F.lit(100.0) * sum(terms[1:], terms[0])
    return scaled.select("run_id", "fire_id", "huc12", "debris_flow_prob", "precip_exceedance_flag",
                         round_half_even(score, 2).alias("hazard_score"), risk_tier(score, "Critical").alias("risk_tier"))


def _accepted(ws: Workspace, base: str, reason: Column) -> DataFrame:
    """Settings of the runs without a ``reason``; the others are written to ``<base>/rejected``."""
    settings = cut_lineage(run_settings(ws.raw("scoring_runs"), ws.fires).withColumn("reason", reason))
    settings.where("reason IS NOT NULL").select("run_id", "fire_id", "reason").write.mode("overwrite").parquet(
        f"{base}/rejected")
    return settings.where("reason IS NULL")


def planned_run_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Features of every planned run's basins; runs with invalid settings are written with the reason."""
    ws = Workspace(spark, data_dir)
    base = out_dir.rstrip("/") if out_dir else output_dir(spark, "planned_run_features", data_dir)
    return feature_values(run_rows(ws, _accepted(ws, base, F.col("reason"))))


def planned_run_scores(spark: SparkSession, data_dir: str, probability: DataFrame, out_dir: str | None = None,
                       ws: Workspace | None = None) -> DataFrame:
    """Score every planned run and write one partition per run; rejected runs are written with the reason."""
    ws = ws or Workspace(spark, data_dir)
    base = out_dir.rstrip("/") if out_dir else output_dir(spark, "planned_run_scores", data_dir)
    settings = _accepted(ws, base, F.coalesce("reason", "weights_reason"))
    scores = run_scores(cut_lineage(run_rows(ws, settings)), probability)
    scores.write.mode("overwrite").partitionBy("run_id").parquet(f"{base}/scores")
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in scores.schema)
    return spark.read.schema(schema).parquet(f"{base}/scores").select(*scores.columns)
