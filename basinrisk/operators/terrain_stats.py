"""Per-basin terrain statistics with exact or approximate slope percentiles.

Exact percentiles never gather a basin's values in one task: pass 1 counts
values per (basin, fine value bucket) with a partial aggregate and finds the
bucket holding each wanted rank; pass 2 revisits only the cells of those
buckets, counting distinct values there. Memory per task is bounded by the
number of buckets and by the values of one bucket, not by the basin's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.session import cut_lineage

DEFAULT_PERCENTILES = (50, 75, 90)


def exact_percentiles(values: DataFrame, key: str, value: str, percentiles=DEFAULT_PERCENTILES,
                      lo: float = 0.0, hi: float = 90.0, buckets: int = 90_000) -> DataFrame:
    """Linearly interpolated percentiles of ``value`` per ``key``.

    With the n non-NULL values sorted, percentile p is read at position
    (n − 1)·p/100 between its two neighbouring order statistics. ``lo`` and
    ``hi`` bound the values for bucketing only; values outside are still
    ranked correctly (they fall into the end buckets).
    """
    v = values.where(F.col(value).isNotNull()).select(key, F.col(value).alias("_ev"))
    width = (hi - lo) / buckets
    bucket = F.least(F.greatest(F.floor((F.col("_ev") - F.lit(lo)) / F.lit(width)), F.lit(-1)),
                     F.lit(buckets)).cast("int")
    v = v.withColumn("_eb", bucket)
    hist = v.groupBy(key, "_eb").agg(F.count(F.lit(1)).alias("_ecnt"))
    per_key = Window.partitionBy(key)
    cum = (hist.withColumn("_eend", F.sum("_ecnt").over(per_key.orderBy("_eb")
                                                     .rowsBetween(Window.unboundedPreceding, 0)))
           .withColumn("_en", F.sum("_ecnt").over(per_key))
           .withColumn("_estart", F.col("_eend") - F.col("_ecnt")))
    # Wanted ranks: for each percentile the lower and upper order statistic.
    wanted = []
    for p in percentiles:
        pos = (F.col("_en") - 1) * F.lit(p / 100.0)
        k_lo = F.floor(pos).cast("long")
        wanted.append(F.struct(F.lit(int(p)).alias("_ep"), F.lit(0).alias("_eside"), k_lo.alias("_ek"),
                               (pos - k_lo).alias("_et")))
        wanted.append(F.struct(F.lit(int(p)).alias("_ep"), F.lit(1).alias("_eside"),
                               F.least(k_lo + 1, F.col("_en") - 1).alias("_ek"), (pos - k_lo).alias("_et")))
    ranks = (cum.where(F.col("_estart") == 0).select(key, "_en", F.explode(F.array(*wanted)).alias("_ew"))
             .select(key, "_en", "_ew.*"))
    located = ranks.join(cum.select(key, "_eb", "_estart", "_eend"), key) \
        .where((F.col("_ek") >= F.col("_estart")) & (F.col("_ek") < F.col("_eend"))) \
        .select(key, "_ep", "_eside", "_ek", "_et", "_eb", (F.col("_ek") - F.col("_estart")).alias("_elocal"))
    targets = located.select(key, "_eb").distinct()
    in_targets = v.join(targets, [key, "_eb"], "left_semi")
    distinct_vals = in_targets.groupBy(key, "_eb", "_ev").agg(F.count(F.lit(1)).alias("_ecnt"))
    per_bucket = Window.partitionBy(key, "_eb").orderBy("_ev").rowsBetween(Window.unboundedPreceding, 0)
    dv = distinct_vals.withColumn("_eend", F.sum("_ecnt").over(per_bucket)) \
        .withColumn("_estart", F.col("_eend") - F.col("_ecnt"))
    picked = located.join(dv.select(key, "_eb", F.col("_ev"), F.col("_estart").alias("_els"),
                                    F.col("_eend").alias("_ele")), [key, "_eb"]) \
        .where((F.col("_elocal") >= F.col("_els")) & (F.col("_elocal") < F.col("_ele")))
    out = picked.groupBy(key, "_ep").agg(
        F.max(F.when(F.col("_eside") == 0, F.col("_ev"))).alias("_ea"),
        F.max(F.when(F.col("_eside") == 1, F.col("_ev"))).alias("_eb2"),
        F.max("_et").alias("_et"))
    # Linear interpolation in the form NumPy uses (from the nearer end).
    diff = F.col("_eb2") - F.col("_ea")
    interp = F.when(F.col("_et") >= 0.5, F.col("_eb2") - diff * (F.lit(1.0) - F.col("_et"))) \
        .otherwise(F.col("_ea") + diff * F.col("_et"))
    out = out.select(key, "_ep", interp.alias("_eq"))
    return out.groupBy(key).pivot("_ep", [int(p) for p in percentiles]).agg(F.first("_eq")) \
        .select(key, *[F.col(str(int(p))).alias(f"p{int(p)}") for p in percentiles])


def terrain_basin_stats(terrain: DataFrame, members: DataFrame, percentiles=DEFAULT_PERCENTILES,
                        exact: bool = True, accuracy: int = 10_000) -> DataFrame:
    """Per-basin slope percentiles, slope / elevation / ruggedness summaries.

    ``terrain``: (row, col, elevation, slope, tri) on the DEM grid;
    ``members``: (huc12, r, c) on the same grid. Each statistic skips its own
    NULLs; basins with no valid slope give no row. Exact percentiles are
    linearly interpolated order statistics, for which the joined cells are written
    once to the shared checkpoint folder; ``exact=False`` uses Spark's
    bounded-memory ``percentile_approx`` sketch (rank error about 1/accuracy
    of n).
    """
    joined = terrain.select(F.col("row").alias("r"), F.col("col").alias("c"), "elevation", "slope",
                            "tri").join(members.select("huc12", "r", "c"), ["r", "c"])
    if exact:
        joined = cut_lineage(joined)
    fracs = [p / 100.0 for p in percentiles]
    simple = joined.groupBy("huc12").agg(
        F.avg("slope").alias("slope_mean"), F.avg("elevation").alias("elevation_mean"),
        (F.max("elevation") - F.min("elevation")).alias("elevation_range"),
        F.avg("tri").alias("tri_mean"), F.count("slope").alias("n_cells"),
        *([] if exact else [F.percentile_approx("slope", fracs, accuracy).alias("pq")]))
    simple = simple.where(F.col("n_cells") > 0)
    names = [f"slope_p{int(p)}" for p in percentiles]
    if not exact:
        return simple.select("huc12", *[F.col("pq")[i].alias(n) for i, n in enumerate(names)],
                             "slope_mean", "elevation_mean", "elevation_range", "tri_mean", "n_cells")
    pct = exact_percentiles(joined, "huc12", "slope", percentiles)
    return simple.join(pct, "huc12", "left").select(
        "huc12", *[F.col(f"p{int(p)}").alias(n) for p, n in zip(percentiles, names)],
        "slope_mean", "elevation_mean", "elevation_range", "tri_mean", "n_cells")
