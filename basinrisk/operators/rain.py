"""Rain operators: trailing totals, peaks, event windows and basin statistics.

All trailing windows of one computation share a single partitioning by rain
cell and sort by time, so the three window lengths cost one shuffle. A
cell's partition holds its hourly series, bounded by the period covered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.grid import Grid

DEFAULT_WINDOWS = (6, 24, 72)
DEFAULT_THRESHOLD_MM = 25.0


def _frame(keys, hours: int):
    # (t − N hours, t] on epoch seconds: fixed by time, so a missing hour adds nothing.
    return Window.partitionBy(*keys).orderBy(F.col("time").cast("long")) \
        .rangeBetween(-(hours * 3600 - 1), 0)


def rolling_precip(rain: DataFrame, windows=DEFAULT_WINDOWS, keys=("r", "c"),
                   value: str = "precip_mm_h") -> DataFrame:
    """Add ``accum_{N}h_mm``: the sum over the trailing N hours, current included.

    Partial windows at the start count; NULLs are skipped and an all-NULL
    window gives NULL.
    """
    if "time" not in rain.columns:
        raise ValueError("rain data has no time column")
    out = rain
    for n in windows:
        out = out.withColumn(f"accum_{n}h_mm", F.sum(value).over(_frame(keys, n)))
    return out


def complete_totals(rain: DataFrame, hours: int = 24, keys=("r", "c"),
                    value: str = "precip_mm_h") -> DataFrame:
    """Trailing totals only where all ``hours`` hours exist with a value."""
    w = _frame(keys, hours)
    return rain.select(*keys, "time", F.sum(value).over(w).alias("total"),
                       F.count(value).over(w).alias("n")) \
        .where(F.col("n") == hours).drop("n")


def peak_precip(rain: DataFrame, hours: int = 24, top_n: int = 1, order_by: str = "value",
                keys=("r", "c"), value: str = "precip_mm_h") -> DataFrame:
    """Each cell's ``top_n``-th complete ``hours``-hour total and its end hour.

    ``order_by="value"``: the n-th largest total (equal totals at different
    hours are separate entries, the earliest first). ``order_by="time"``: the
    total at the n-th latest hour with a complete window. Cells with fewer
    complete totals give no row.
    """
    totals = complete_totals(rain, hours, keys, value)
    col_name = f"peak_{hours}h_mm"
    if order_by == "value":
        order = [F.col("total").desc(), F.col("time").asc()]
        best = F.max(F.struct(F.col("total"), (-F.col("time").cast("long")).alias("neg_t"),
                              F.col("time")))
    elif order_by == "time":
        order = [F.col("time").desc()]
        best = F.max(F.struct(F.col("time"), F.col("total")))
    else:
        raise ValueError("order_by must be 'value' or 'time'")
    if top_n == 1:
        # A partial aggregate: no per-cell sort needed for the first entry.
        return totals.groupBy(*keys).agg(best.alias("w")) \
            .select(*keys, F.col("w.time").alias("peak_time"), F.col("w.total").alias(col_name))
    ranked = totals.withColumn("k", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)))
    return ranked.where(F.col("k") == top_n) \
        .select(*keys, F.col("time").alias("peak_time"), F.col("total").alias(col_name))


def fire_boxes(burn_cells: DataFrame, burn_grid: Grid, rain_grid: Grid) -> DataFrame:
    """Per fire, the lon/lat box of its burn-cell centres widened by half a rain cell."""
    ext = burn_cells.groupBy("fire_id").agg(F.min("row").alias("r0"), F.max("row").alias("r1"),
                                            F.min("col").alias("c0"), F.max("col").alias("c1"))
    half_x, half_y = rain_grid.res_x / 2.0, rain_grid.res_y / 2.0
    return ext.select(
        "fire_id",
        (burn_grid.centre_x(F.col("c0")) - F.lit(half_x)).alias("min_lon"),
        (burn_grid.centre_x(F.col("c1")) + F.lit(half_x)).alias("max_lon"),
        (burn_grid.centre_y(F.col("r1")) - F.lit(half_y)).alias("min_lat"),
        (burn_grid.centre_y(F.col("r0")) + F.lit(half_y)).alias("max_lat"))


def event_window(rain: DataFrame, fires: DataFrame, burn_cells: DataFrame, burn_grid: Grid,
                 rain_grid: Grid) -> DataFrame:
    """Curated rain cut to each fire's rain window and the box around its scene.

    The box becomes a small set of candidate rain cells per fire, so the cut is
    an equi-join on cell keys plus exact box and time filters, not a range
    join of every rain row against every fire.
    """
    boxes = fire_boxes(burn_cells, burn_grid, rain_grid)
    r_lo = rain_grid.row_of(F.col("max_lat")) - 1
    r_hi = rain_grid.row_of(F.col("min_lat")) + 1
    c_lo = rain_grid.col_of(F.col("min_lon")) - 1
    c_hi = rain_grid.col_of(F.col("max_lon")) + 1
    cand = boxes.select("*", F.explode(F.sequence(r_lo, r_hi)).alias("r")) \
        .select("*", F.explode(F.sequence(c_lo, c_hi)).alias("c"))
    cand = cand.join(fires.select("fire_id", "rain_start", "rain_end"), "fire_id")
    joined = rain.join(cand, ["r", "c"])
    keep = (F.col("longitude").between(F.col("min_lon"), F.col("max_lon"))
            & F.col("latitude").between(F.col("min_lat"), F.col("max_lat"))
            & (F.col("time") >= F.col("rain_start"))
            & (F.col("rain_end").isNull() | (F.col("time") <= F.col("rain_end"))))
    return joined.where(keep).select("fire_id", "time", "r", "c", "precip_mm_h")


def cell_peaks_by_fire(rain: DataFrame, fires: DataFrame, needed_cells: DataFrame,
                       windows=DEFAULT_WINDOWS) -> DataFrame:
    """Per (fire_id, r, c): the maximum over time of each trailing total.

    Rain is first cut to the fire's window, then totals run on the cut data
    only. Only the rain cells a fire's basins touch (``needed_cells``:
    fire_id, r, c) are computed.
    """
    cut = (rain.select("time", "r", "c", "precip_mm_h")
           .join(needed_cells.join(fires.select("fire_id", "rain_start", "rain_end"), "fire_id"),
                 ["r", "c"])
           .where((F.col("time") >= F.col("rain_start"))
                  & (F.col("rain_end").isNull() | (F.col("time") <= F.col("rain_end")))))
    rolled = rolling_precip(cut, windows, keys=("fire_id", "r", "c"))
    return rolled.groupBy("fire_id", "r", "c").agg(
        *[F.max(f"accum_{n}h_mm").alias(f"peak_{n}h") for n in windows])


def precip_basin_stats(pairs: DataFrame, rain_members: DataFrame, rain: DataFrame,
                       fires: DataFrame, windows=DEFAULT_WINDOWS,
                       threshold_mm: float = DEFAULT_THRESHOLD_MM) -> DataFrame:
    """Per (fire_id, huc12) pair: mean and max of the touched rain cells' peaks.

    Every pair appears once; NULL statistics when the basin touches no rain
    cell or has no rain. ``precip_exceedance_flag`` is 1 when the 24-hour
    maximum reaches the threshold (NULL gives 0).
    """
    pair_cells = pairs.select("fire_id", "huc12").join(
        rain_members.select("huc12", "r", "c"), "huc12")
    needed = pair_cells.select("fire_id", "r", "c").distinct()
    peaks = cell_peaks_by_fire(rain, fires, needed, windows)
    stats = pair_cells.join(peaks, ["fire_id", "r", "c"]).groupBy("fire_id", "huc12").agg(
        *[agg(f"peak_{n}h").alias(f"{name}_accum_{n}h_mm")
          for n in windows for name, agg in (("mean", F.avg), ("max", F.max))])
    out = pairs.select("fire_id", "huc12").join(stats, ["fire_id", "huc12"], "left")
    flag_src = F.col("max_accum_24h_mm") if 24 in windows else F.lit(0.0)
    return out.withColumn("precip_exceedance_flag",
                          F.coalesce((flag_src >= F.lit(threshold_mm)).cast("int"), F.lit(0)))


def event_peaks(cut: DataFrame, windows=DEFAULT_WINDOWS) -> DataFrame:
    """Per (fire_id, r, c): each trailing total's peak in the cut rain and the hour it ended.

    ``cut`` is rain already cut to each fire (fire_id, time, r, c,
    precip_mm_h), e.g. by :func:`event_window`. Among equal peaks the earliest
    hour is reported. The peaks are one partial aggregate per cell.
    """
    rolled = rolling_precip(cut, windows, keys=("fire_id", "r", "c"))
    aggs = [F.max(F.struct(F.col(f"accum_{n}h_mm").alias("v"), (-F.col("time").cast("long")).alias("o"),
                           F.col("time").alias("t"))).alias(f"_p{n}") for n in windows]
    out = rolled.groupBy("fire_id", "r", "c").agg(*aggs)
    cols = []
    for n in windows:
        cols += [F.col(f"_p{n}.v").alias(f"peak_{n}h_mm"),
                 F.when(F.col(f"_p{n}.v").isNotNull(), F.col(f"_p{n}.t")).alias(f"peak_{n}h_end")]
    return out.select("fire_id", "r", "c", *cols)
