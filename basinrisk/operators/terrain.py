"""Terrain operators over the DEM: neighbourhoods, slope, aspect, ruggedness, pits.

A cell's 3 × 3 neighbourhood is read with two window passes: along each grid
row (partitioned by row, ordered by column) and then along each column. Each
window partition is one grid row or column, so its size is bounded by the
grid's width, never by the data volume. Neighbours are taken only when their
index is adjacent, so a missing cell reads as NULL, never as a far cell.
Ruggedness over wider windows is computed tile by tile.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.grid import Grid
from basinrisk.session import ship_package

#: Rows and columns of a tile for windows wider than 3 × 3.
TILE = 256

# Positions of the 3 × 3 neighbourhood: column suffix, row offset, column offset.
NEIGHBOURS = (("nw", -1, -1), ("n", -1, 0), ("ne", -1, 1), ("w", 0, -1), ("c", 0, 0),
              ("e", 0, 1), ("sw", 1, -1), ("s", 1, 0), ("se", 1, 1))


def neighbourhood(dem: DataFrame, grid: Grid, value: str = "elevation", reflect: bool = False,
                  prefix: str = "z_") -> DataFrame:
    """Add ``z_nw … z_se``: the 3 × 3 values around each cell.

    Outside the grid a position is NULL, or with ``reflect`` the mirrored cell
    (index −1 reads 0 and n reads n − 1).
    """
    z = F.col(value)
    along_row = Window.partitionBy("row").orderBy("col")
    west = F.when(F.lag("col").over(along_row) == F.col("col") - 1, F.lag(value).over(along_row))
    east = F.when(F.lead("col").over(along_row) == F.col("col") + 1, F.lead(value).over(along_row))
    if reflect:
        west = F.when(F.col("col") == 0, z).otherwise(west)
        east = F.when(F.col("col") == grid.n_cols - 1, z).otherwise(east)
    step1 = dem.select("row", "col", z.alias(f"{prefix}c"), west.alias(f"{prefix}w"),
                       east.alias(f"{prefix}e"))
    along_col = Window.partitionBy("col").orderBy("row")
    cols = []
    for name in ("w", "c", "e"):
        cur = F.col(f"{prefix}{name}")
        north = F.when(F.lag("row").over(along_col) == F.col("row") - 1, F.lag(cur).over(along_col))
        south = F.when(F.lead("row").over(along_col) == F.col("row") + 1, F.lead(cur).over(along_col))
        if reflect:
            north = F.when(F.col("row") == 0, cur).otherwise(north)
            south = F.when(F.col("row") == grid.n_rows - 1, cur).otherwise(south)
        suffix = "" if name == "c" else name
        cols += [north.alias(f"{prefix}n{suffix}"), south.alias(f"{prefix}s{suffix}")]
    return step1.select("row", "col", f"{prefix}c", f"{prefix}w", f"{prefix}e", *cols)


def gradients(nb: DataFrame, grid: Grid, prefix: str = "z_") -> DataFrame:
    """Add ``gx`` (along columns) and ``gy`` (along increasing row).

    Centred differences inside the grid, one-sided at its first and last
    column / row. Expects a reflected neighbourhood, where the mirrored
    neighbour at the border is the centre itself.
    """
    dx, dy = grid.cell_size_m()
    col_edge = (F.col("col") == 0) | (F.col("col") == grid.n_cols - 1)
    row_edge = (F.col("row") == 0) | (F.col("row") == grid.n_rows - 1)
    gx = (F.col(f"{prefix}e") - F.col(f"{prefix}w")) / F.when(col_edge, F.lit(dx)).otherwise(F.lit(2 * dx))
    gy = (F.col(f"{prefix}s") - F.col(f"{prefix}n")) / F.when(row_edge, F.lit(dy)).otherwise(F.lit(2 * dy))
    return nb.withColumn("gx", gx).withColumn("gy", gy)


def slope_expr() -> Column:
    return F.degrees(F.atan(F.sqrt(F.col("gx") ** 2 + F.col("gy") ** 2)))


def aspect_expr(downhill: bool = False) -> Column:
    """Compass aspect in [0, 360); −1 where both gradients are below 1e-6.

    The angle points uphill (ground rising eastward gives 90); ``downhill``
    turns it by 180 degrees.
    """
    angle = F.pmod(F.lit(90.0) - F.degrees(F.atan2(-F.col("gy"), F.col("gx"))), F.lit(360.0))
    if downhill:
        angle = F.pmod(angle + F.lit(180.0), F.lit(360.0))
    flat = (F.abs("gx") < 1e-6) & (F.abs("gy") < 1e-6)
    return F.when(F.col("gx").isNull() | F.col("gy").isNull(), F.lit(None).cast("double")) \
        .when(flat, F.lit(-1.0)).otherwise(angle)


def tri_expr(prefix: str = "z_") -> Column:
    """sqrt(Σ (z_n − z_centre)²) over the 3 × 3 window; NULL if any value is NULL."""
    centre = F.col(f"{prefix}c")
    total = None
    for name, _, _ in NEIGHBOURS:
        term = (F.col(f"{prefix}{name}") - centre) ** 2
        total = term if total is None else total + term
    return F.sqrt(total)


def _mirrored(i: np.ndarray, n: int) -> np.ndarray:
    """Mirror indices into 0 … n − 1 once (−1 reads 0 and n reads n − 1); −1 where they still lie outside."""
    i = np.where(i < 0, -i - 1, np.where(i >= n, 2 * n - i - 1, i))
    return np.where((i >= 0) & (i < n), i, -1)


def _tile_ruggedness(grid: Grid, window: int, tile: int):
    """Ruggedness of a tile's own cells, given all cells within half a window of it."""
    h = window // 2

    def solve(key, cells: pd.DataFrame) -> pd.DataFrame:
        r0, c0 = (int(k) * tile for k in key)
        # The last row and column stay empty: index −1 reads a missing cell there.
        z = np.full((tile + 2 * h + 1, tile + 2 * h + 1), np.nan)
        z[cells["row"].to_numpy() - r0 + h, cells["col"].to_numpy() - c0 + h] = cells["z"].to_numpy(dtype=float)
        own = cells[cells["own"]]
        if own.empty:  # only cells around the tile are there
            return own.drop(columns=["z", "own", "tr", "tc"]).assign(tri=0.0)
        height, width = int(own["row"].max()) + 1 - r0, int(own["col"].max()) + 1 - c0

        def places(first: int, size: int, n: int) -> np.ndarray:
            at = _mirrored(np.arange(first - h, first + size + h), n)
            return np.where(at < 0, -1, at - first + h)

        near = z[np.ix_(places(r0, height, grid.n_rows), places(c0, width, grid.n_cols))]
        centre = near[h:h + height, h:h + width]
        total = np.zeros((height, width))
        for dr in range(window):
            for dc in range(window):
                total += (near[dr:dr + height, dc:dc + width] - centre) ** 2
        tri = np.sqrt(total)[own["row"].to_numpy() - r0, own["col"].to_numpy() - c0]
        return own.drop(columns=["z", "own", "tr", "tc"]).assign(tri=tri)

    return solve


def cells_by_tile(cells: DataFrame, grid: Grid, halo: int, tile: int = TILE) -> DataFrame:
    """Add ``tr``, ``tc``: each tile that needs the cell, and ``own``: whether the cell lies in it.

    A tile needs its own cells and those up to ``halo`` rows and columns around it.
    """
    def tiles(at: str, n: int) -> Column:
        return F.explode(F.sequence(F.floor(F.greatest(F.col(at) - halo, F.lit(0)) / tile).cast("int"),
                                    F.floor(F.least(F.col(at) + halo, F.lit(n - 1)) / tile).cast("int")))

    return cells.withColumn("tr", tiles("row", grid.n_rows)).withColumn("tc", tiles("col", grid.n_cols)) \
        .withColumn("own", (F.floor(F.col("row") / tile) == F.col("tr")) & (F.floor(F.col("col") / tile) == F.col("tc")))


def ruggedness_window(dem: DataFrame, grid: Grid, window: int, value: str = "elevation",
                      keep: tuple[str, ...] = ()) -> DataFrame:
    """Ruggedness over an odd N × N window with mirrored borders; ``keep`` names columns to carry along.

    The grid is cut into tiles that also get the cells within half a window around them,
    so nearly every cell is sent once, however wide the window.
    """
    if window % 2 == 0 or window < 1:
        raise ValueError("window must be odd")
    ship_package(dem.sparkSession)
    tile = max(TILE, window)
    cells = cells_by_tile(dem.select("row", "col", *keep, F.col(value).cast("double").alias("z")), grid, window // 2, tile)
    schema = ", ".join(f"{c} {dem.schema[c].dataType.simpleString()}" for c in ("row", "col", *keep))
    return cells.groupBy("tr", "tc").applyInPandas(_tile_ruggedness(grid, window, tile), f"{schema}, tri double")


def terrain(dem: DataFrame, grid: Grid, window: int = 3) -> DataFrame:
    """Slope, aspect and ruggedness of every DEM cell in one neighbourhood pass."""
    if window % 2 == 0:
        raise ValueError("window must be odd")
    nb = gradients(neighbourhood(dem, grid, reflect=True), grid)
    if window == 3:
        return nb.select("row", "col", F.col("z_c").alias("elevation"), slope_expr().alias("slope"),
                         aspect_expr().alias("aspect"), tri_expr().alias("tri"))
    base = nb.select("row", "col", F.col("z_c").alias("elevation"), slope_expr().alias("slope"),
                     aspect_expr().alias("aspect"))
    return base.join(ruggedness_window(dem, grid, window), ["row", "col"])


def slope(dem: DataFrame, grid: Grid) -> DataFrame:
    nb = gradients(neighbourhood(dem, grid, reflect=True), grid)
    return nb.select("row", "col", slope_expr().alias("slope"))


def aspect(dem: DataFrame, grid: Grid, downhill: bool = False) -> DataFrame:
    nb = gradients(neighbourhood(dem, grid, reflect=True), grid)
    return nb.select("row", "col", aspect_expr(downhill).alias("aspect"))


def ruggedness(dem: DataFrame, grid: Grid, window: int = 3, keep: tuple[str, ...] = ()) -> DataFrame:
    """sqrt(Σ (z_n − z_centre)²) over the window; NULL if any value in it is NULL or missing.

    ``keep`` names further columns of ``dem`` to return.
    """
    if window % 2 == 0:
        raise ValueError("window must be odd")
    if window != 3 or keep:
        return ruggedness_window(dem, grid, window, keep=keep)
    nb = neighbourhood(dem, grid, reflect=True)
    return nb.select("row", "col", tri_expr().alias("tri"))


def slope_over(dem: DataFrame, grid: Grid, window: int) -> DataFrame:
    """Slope between the outer cells of an odd window, cut off at the grid's border.

    Only the four cells at the ends of the centre row and column count; one that is
    NULL or missing gives NULL.
    """
    if window % 2 == 0 or window < 3:
        raise ValueError("window must be odd and at least 3")
    k = window // 2

    def gradient(along: str, across: str, last: int, metres: float) -> Column:
        line, at, z = Window.partitionBy(across).orderBy(along), F.col(along), F.col("elevation")
        before = F.when(at >= k, F.max(z).over(line.rangeBetween(-k, -k))) \
            .otherwise(F.max(F.when(at == 0, z)).over(line.rangeBetween(-k, 0)))
        after = F.when(at <= last - k, F.max(z).over(line.rangeBetween(k, k))) \
            .otherwise(F.max(F.when(at == last, z)).over(line.rangeBetween(0, k)))
        steps = F.least(at + k, F.lit(last)) - F.greatest(at - k, F.lit(0))
        return (after - before) / (steps * F.lit(metres))

    dx, dy = grid.cell_size_m()
    return dem.select("row", "col", "elevation", gradient("col", "row", grid.n_cols - 1, dx).alias("gx")) \
        .withColumn("gy", gradient("row", "col", grid.n_rows - 1, dy)) \
        .select("row", "col", "elevation", slope_expr().alias("slope"))


def fill_pits(dem: DataFrame, grid: Grid, value: str = "elevation") -> DataFrame:
    """Raise single-cell pits to their lowest neighbour, in one pass.

    A pit is an interior cell whose value and eight neighbours are all present
    and whose value is below every neighbour.
    """
    nb = neighbourhood(dem, grid, value=value, reflect=False)
    others = [F.col(f"z_{n}") for n, _, _ in NEIGHBOURS if n != "c"]
    lowest = F.least(*others)
    complete = None
    for o in others + [F.col("z_c")]:
        complete = o.isNotNull() if complete is None else complete & o.isNotNull()
    interior = (F.col("row") > 0) & (F.col("row") < grid.n_rows - 1) & \
        (F.col("col") > 0) & (F.col("col") < grid.n_cols - 1)
    pit = F.coalesce(complete & interior & (F.col("z_c") < lowest), F.lit(False))
    return nb.select("row", "col", F.when(pit, lowest).otherwise(F.col("z_c")).alias(value),
                     pit.alias("filled"))
