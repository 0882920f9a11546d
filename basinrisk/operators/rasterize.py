"""All-touched polygon-to-cell join.

A cell belongs to a basin when the closed polygon meets the open interior of
the cell's square; a cell touched by several basins belongs to each of them.
Polygons are rasterised with column arithmetic only: no nested-loop join and
no Python in the hot path.

* Boundary cells: every edge is cut into the grid rows it crosses and emits
  the columns its piece passes through. An edge lying on a cell side, or a
  vertex on a corner, adds nothing.
* Interior cells: per polygon part and grid row, the edges' crossings of the
  row's centre line (half-open in y) are sorted and paired into spans, which
  handles holes by the even-odd rule. Cells whose centre lies in a span are
  inside.

Any cell whose interior meets the polygon is either crossed by an edge or has
its centre inside, so the union of the two sets is exact. Work is spread over
(basin, part, row) groups, so one very large basin never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basinrisk.grid import Grid


def polygon_edges(basins: DataFrame, grid: Grid, id_col: str = "huc12") -> DataFrame:
    """Edges of every ring in cell coordinates ``u`` (columns) and ``v`` (rows)."""
    parts = basins.where(F.col("geometry").isNotNull()).select(
        id_col, F.posexplode("geometry").alias("part", "rings"))
    rings = parts.select(id_col, "part", F.explode("rings").alias("ring"))
    edges = rings.select(
        id_col, "part",
        F.explode(F.expr("transform(sequence(0, size(ring) - 2), i -> struct(ring[i] AS a, ring[i + 1] AS b))"))
        .alias("e"))
    return edges.select(
        id_col, "part",
        _cell_units(F.col("e.a.x"), grid.x0, grid.res_x).alias("u1"),
        _cell_units(F.col("e.a.y"), grid.y0, -grid.res_y).alias("v1"),
        _cell_units(F.col("e.b.x"), grid.x0, grid.res_x).alias("u2"),
        _cell_units(F.col("e.b.y"), grid.y0, -grid.res_y).alias("v2"),
    )


def _cell_units(position: Column, origin: float, step: float) -> Column:
    """Cells from ``origin`` to ``position``: exactly whole where the position is that of a cell side.

    The division alone may miss a side by a rounding error and so touch a cell beyond it.
    """
    units = (position - F.lit(origin)) / F.lit(step)
    side = F.rint(units)
    return F.when(position == F.lit(origin) + side * F.lit(step), side).otherwise(units)


def _clamped_sequence(lo, hi, n):
    lo_c = F.greatest(lo, F.lit(0))
    hi_c = F.least(hi, F.lit(n - 1))
    return F.when(lo_c <= hi_c, F.sequence(lo_c, hi_c)).otherwise(F.array().cast("array<int>"))


def boundary_cells(edges: DataFrame, grid: Grid, id_col: str = "huc12") -> DataFrame:
    """Cells whose open interior an edge passes through."""
    vmin = F.least("v1", "v2")
    vmax = F.greatest("v1", "v2")
    rows = edges.select(
        id_col, "u1", "v1", "u2", "v2",
        F.explode(_clamped_sequence(F.floor(vmin).cast("int"), (F.ceil(vmax) - 1).cast("int"),
                                    grid.n_rows)).alias("r"))
    horizontal = F.col("v1") == F.col("v2")
    lo_v = F.greatest(F.col("r").cast("double"), F.least("v1", "v2"))
    hi_v = F.least((F.col("r") + 1).cast("double"), F.greatest("v1", "v2"))
    slope = (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1"))
    ua = F.when(horizontal, F.col("u1")).otherwise(F.col("u1") + (lo_v - F.col("v1")) * slope)
    ub = F.when(horizontal, F.col("u2")).otherwise(F.col("u1") + (hi_v - F.col("v1")) * slope)
    pieces = rows.select(id_col, "r", F.least(ua, ub).alias("umin"), F.greatest(ua, ub).alias("umax"))
    return pieces.select(
        id_col, "r",
        F.explode(_clamped_sequence(F.floor("umin").cast("int"), (F.ceil("umax") - 1).cast("int"),
                                    grid.n_cols)).alias("c"))


def interior_cells(edges: DataFrame, grid: Grid, id_col: str = "huc12") -> DataFrame:
    """Cells whose centre lies inside a polygon part (even-odd rule per part)."""
    vmin = F.least("v1", "v2")
    vmax = F.greatest("v1", "v2")
    crossing_rows = edges.where(F.col("v1") != F.col("v2")).select(
        id_col, "part", "u1", "v1", "u2", "v2",
        F.explode(_clamped_sequence(F.ceil(vmin - F.lit(0.5)).cast("int"),
                                    (F.ceil(vmax - F.lit(0.5)) - 1).cast("int"),
                                    grid.n_rows)).alias("r"))
    vc = F.col("r") + F.lit(0.5)
    u = F.col("u1") + (vc - F.col("v1")) * (F.col("u2") - F.col("u1")) / (F.col("v2") - F.col("v1"))
    crossings = (crossing_rows.select(id_col, "part", "r", u.alias("u"))
                 .groupBy(id_col, "part", "r")
                 .agg(F.array_sort(F.collect_list("u")).alias("xs")))
    spans = crossings.select(
        id_col, "r",
        F.explode(F.expr("transform(sequence(0, cast(size(xs) / 2 AS INT) - 1), k -> "
                         "struct(xs[2 * k] AS a, xs[2 * k + 1] AS b))")).alias("s"))
    return spans.select(
        id_col, "r",
        F.explode(_clamped_sequence(F.ceil(F.col("s.a") - F.lit(0.5)).cast("int"),
                                    F.floor(F.col("s.b") - F.lit(0.5)).cast("int"),
                                    grid.n_cols)).alias("c"))


def basin_cells(basins: DataFrame, grid: Grid, id_col: str = "huc12") -> DataFrame:
    """``(grid_name, huc12, r, c)`` for every grid cell each basin touches.

    Only cells inside the grid appear; basins off the grid give no rows.
    """
    edges = polygon_edges(basins, grid, id_col)
    cells = boundary_cells(edges, grid, id_col).unionByName(interior_cells(edges, grid, id_col))
    return (cells.distinct()
            .select(F.lit(grid.name).alias("grid_name"), id_col,
                    F.col("r").cast("int").alias("r"), F.col("c").cast("int").alias("c")))
