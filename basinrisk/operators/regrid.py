"""Regridding: overviews, bilinear resampling and reprojection of rasters and polygons."""

from __future__ import annotations

import math
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basinrisk.functions.projection import GEOGRAPHIC, forward, projection, transform_df
from basinrisk.grid import Grid

OVERVIEW_FACTORS = (2, 4, 8, 16, 32)


def overviews(cells: DataFrame, factors=OVERVIEW_FACTORS, value: str = "elevation", keys=()) -> DataFrame:
    """Block means at each factor, skipping NULLs: (factor, block_row, block_col, value, n_valid).

    Rows that differ in ``keys`` belong to different rasters; the keys come first in the result.
    When each factor divides the next, a level is aggregated from the one
    before it (sums and counts), so the full-resolution cells are read once.
    """
    factors = sorted(factors)
    levels = []
    prev, prev_f = None, None
    for f in factors:
        if prev is not None and f % prev_f == 0:
            step = f // prev_f
            cur = prev.groupBy(*keys, F.floor(F.col("block_row") / step).cast("int").alias("block_row"),
                               F.floor(F.col("block_col") / step).cast("int").alias("block_col")) \
                .agg(F.sum("s").alias("s"), F.sum("n_valid").alias("n_valid"))
        else:
            cur = cells.groupBy(*keys, F.floor(F.col("row") / f).cast("int").alias("block_row"),
                                F.floor(F.col("col") / f).cast("int").alias("block_col")) \
                .agg(F.sum(value).alias("s"), F.count(value).alias("n_valid"))
        levels.append(cur.select(*keys, F.lit(f).alias("factor"), "block_row", "block_col", "s", "n_valid"))
        prev, prev_f = cur, f
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.select(*keys, "factor", "block_row", "block_col",
                      F.when(F.col("n_valid") > 0, F.col("s") / F.col("n_valid")).alias("value"),
                      F.col("n_valid").cast("long").alias("n_valid"))


def bilinear_target(grid: Grid, resolution_m: float) -> Grid:
    """Target grid with the same corner and ``resolution_m`` cells.

    Metres become degrees (÷ 111 000) only on geographic grids.
    """
    t = resolution_m / 111000.0 if grid.is_geographic else resolution_m
    return replace(grid, name=f"{grid.name}_{int(resolution_m)}m", res_x=t, res_y=t,
                   n_rows=math.ceil(grid.n_rows * grid.res_y / t),
                   n_cols=math.ceil(grid.n_cols * grid.res_x / t))


def resample_bilinear(cells: DataFrame, grid: Grid, resolution_m: float = 90.0,
                      value: str = "elevation") -> DataFrame:
    """Resample to ``resolution_m`` with triangle weights that skip NULL cells.

    The kernel widens by the resolution ratio when downsampling. Each source
    cell emits its weight to the target cells it reaches (a bounded handful),
    so the resample is one aggregation, and every target cell appears.
    """
    target = bilinear_target(grid, resolution_m)
    s, t = grid.res_x, target.res_x
    k = max(1.0, t / s)
    ratio = s / t

    def span(idx):
        lo = F.floor((idx - F.lit(k) + F.lit(0.5)) * F.lit(ratio) - F.lit(0.5)).cast("int")
        hi = F.ceil((idx + F.lit(k) + F.lit(0.5)) * F.lit(ratio) - F.lit(0.5)).cast("int")
        return lo, hi

    src = cells.where(F.col(value).isNotNull()).select("row", "col", F.col(value).alias("z"))
    rlo, rhi = span(F.col("row"))
    clo, chi = span(F.col("col"))
    ex = src.select("*", F.explode(F.sequence(F.greatest(rlo, F.lit(0)),
                                              F.least(rhi, F.lit(target.n_rows - 1)))).alias("tr")) \
        .select("*", F.explode(F.sequence(F.greatest(clo, F.lit(0)),
                                          F.least(chi, F.lit(target.n_cols - 1)))).alias("tc"))
    u = (F.col("tc") + F.lit(0.5)) * F.lit(t / s) - F.lit(0.5)
    v = (F.col("tr") + F.lit(0.5)) * F.lit(t / s) - F.lit(0.5)
    wu = F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(u - F.col("col")) / F.lit(k))
    wv = F.greatest(F.lit(0.0), F.lit(1.0) - F.abs(v - F.col("row")) / F.lit(k))
    weighted = ex.select("tr", "tc", "z", (wu * wv).alias("w")).where(F.col("w") > 0)
    sums = weighted.groupBy(F.col("tr").alias("row"), F.col("tc").alias("col")) \
        .agg(F.sum(F.col("w") * F.col("z")).alias("wz"), F.sum("w").alias("ws"))
    spark = cells.sparkSession
    allcells = spark.range(target.n_rows * target.n_cols).select(
        (F.col("id") / target.n_cols).cast("int").alias("row"),
        (F.col("id") % target.n_cols).cast("int").alias("col"))
    return allcells.join(sums, ["row", "col"], "left").select(
        "row", "col", (F.col("wz") / F.col("ws")).alias(value))


def projected_grid(grid: Grid, crs: str, resolution: float) -> Grid:
    """A target grid in ``crs`` covering ``grid``'s extent at ``resolution``."""
    proj = projection(crs)
    xs, ys = [], []
    steps = 16
    for i in range(steps + 1):
        for j in range(steps + 1):
            lon = grid.x0 + grid.n_cols * grid.res_x * j / steps
            lat = grid.y0 - grid.n_rows * grid.res_y * i / steps
            x, y = proj.forward_py(lon, lat)
            xs.append(x)
            ys.append(y)
    x0 = math.floor(min(xs) / resolution) * resolution
    y0 = math.ceil(max(ys) / resolution) * resolution
    return Grid(f"{grid.name}_{crs}", crs, x0, y0, resolution, resolution,
                int(math.ceil((y0 - min(ys)) / resolution)), int(math.ceil((max(xs) - x0) / resolution)),
                grid.nodata, grid.units)


def reproject_raster(cells: DataFrame, grid: Grid, target: Grid, value: str = "elevation") -> DataFrame:
    """Nearest-neighbour warp onto ``target``: each target centre reads the source cell holding it.

    Target cells are generated on the executors, their centres transformed
    with column arithmetic, and the values fetched with an equi-join on the
    source cell index.
    """
    spark = cells.sparkSession
    tgt = spark.range(target.n_rows * target.n_cols).select(
        (F.col("id") / target.n_cols).cast("int").alias("row"),
        (F.col("id") % target.n_cols).cast("int").alias("col"))
    cx = F.lit(target.x0) + (F.col("col") + F.lit(0.5)) * F.lit(target.res_x)
    cy = F.lit(target.y0) - (F.col("row") + F.lit(0.5)) * F.lit(target.res_y)
    centres = transform_df(tgt.select("row", "col", cx.alias("x"), cy.alias("y")), "x", "y",
                           target.crs, grid.crs, "sx", "sy")
    with_src = centres.select("row", "col", "x", "y", grid.row_of(F.col("sy")).alias("sr"),
                              grid.col_of(F.col("sx")).alias("sc"))
    src = cells.select(F.col("row").alias("sr"), F.col("col").alias("sc"), F.col(value))
    return with_src.join(src, ["sr", "sc"], "left").select("row", "col", "x", "y", value)


def reproject_polygons(basins: DataFrame, src_crs: str, dst_crs: str, id_col: str = "huc12") -> DataFrame:
    """Transform every vertex of every ring; geometry keeps its nesting.

    From geographic coordinates the transform is closed form, so it runs
    inside nested ``transform`` expressions without leaving the JVM.
    """
    if src_crs.upper() in GEOGRAPHIC and dst_crs.upper() in GEOGRAPHIC:
        return basins.select(id_col, "geometry", F.lit(dst_crs).alias("crs"))

    def vertex(p):
        x, y = forward(p["x"], p["y"], src_crs, dst_crs)
        return F.struct(x.alias("x"), y.alias("y"))

    geom = F.transform("geometry", lambda part: F.transform(part, lambda ring: F.transform(ring, vertex)))
    return basins.select(id_col, geom.alias("geometry"), F.lit(dst_crs).alias("crs"))
