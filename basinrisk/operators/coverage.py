"""How complete the inputs behind each basin's hazard score are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _share(part: Column, whole: Column) -> Column:
    """Percentage, 0 where there is nothing to divide by."""
    return F.coalesce(F.lit(100.0) * part / F.nullif(whole, F.lit(0)), F.lit(0.0))


def rain_coverage(pairs: DataFrame, members: DataFrame, rain: DataFrame, fires: DataFrame) -> DataFrame:
    """Per fire and basin, the share of full hours in the fire's rain window with a value, over all touched cells.

    An open window ends with the latest rain.
    """
    latest = rain.agg(F.max("time").alias("latest"))
    start, end = F.unix_timestamp("rain_start"), F.unix_timestamp(F.coalesce("rain_end", "latest"))
    spans = fires.crossJoin(F.broadcast(latest)).select(  # one row
        "fire_id", start.alias("start"), end.alias("end"),
        F.greatest(F.floor(end / 3600) - F.ceil(start / 3600) + 1, F.lit(0)).alias("hours"))
    cells = pairs.join(members.select("huc12", "r", "c"), "huc12").join(spans, "fire_id")
    known = rain.where(F.col("precip_mm_h").isNotNull()).select("r", "c", F.unix_timestamp("time").alias("t")) \
        .where(F.col("t") % 3600 == 0)
    filled = (known.join(cells.select("fire_id", "r", "c", "start", "end").distinct(), ["r", "c"])
              .where(F.col("t").between(F.col("start"), F.col("end")))
              .groupBy("fire_id", "r", "c").agg(F.count(F.lit(1)).alias("n")))
    return cells.join(filled, ["fire_id", "r", "c"], "left").groupBy("fire_id", "huc12") \
        .agg(_share(F.coalesce(F.sum("n"), F.lit(0)), F.sum("hours")).alias("rain_pct"))


def data_gaps(hazard: DataFrame, burn_stats: DataFrame, burn_members: DataFrame, dem: DataFrame,
              dem_members: DataFrame, rain: DataFrame, rain_members: DataFrame, fires: DataFrame) -> DataFrame:
    """Shares of touched cells with burn, elevation and rain values, per row of ``hazard``.

    ``score_missing`` tells where the hazard score is NULL, which makes a basin Critical.
    """
    touched = burn_members.groupBy("huc12").agg(F.count(F.lit(1)).alias("n_burn"))
    heights = dem.select(F.col("row").alias("r"), F.col("col").alias("c"), "elevation")
    ground = dem_members.select("huc12", "r", "c").join(heights, ["r", "c"], "left").groupBy("huc12") \
        .agg(_share(F.count("elevation"), F.count(F.lit(1))).alias("dem_pct"))
    shares = rain_coverage(hazard.select("fire_id", "huc12"), rain_members, rain, fires)
    return (hazard.select("fire_id", "huc12", F.col("hazard_score").isNull().alias("score_missing"))
            .join(burn_stats.select("fire_id", "huc12", "n_cells"), ["fire_id", "huc12"], "left")
            .join(touched, "huc12", "left").join(ground, "huc12", "left").join(shares, ["fire_id", "huc12"], "left")
            .select("fire_id", "huc12", _share(F.col("n_cells"), F.col("n_burn")).alias("burn_pct"),
                    F.coalesce("dem_pct", F.lit(0.0)).alias("dem_pct"),
                    F.coalesce("rain_pct", F.lit(0.0)).alias("rain_pct"), "score_missing"))
