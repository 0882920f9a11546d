"""The all-touched join against a per-cell brute force on small polygons built here."""

import math
import random

import pytest

from basinrisk.functions.geometry import GEOMETRY_TYPE
from basinrisk.grid import Grid
from basinrisk.operators.rasterize import basin_cells

GRID = Grid("g", "EPSG:4326", 0.0, 12.0, 1.0, 1.0, 12, 12)


def _meets_open_box(p0, p1, box):
    (x0, y0), (x1, y1) = p0, p1
    lo, hi = -math.inf, math.inf
    for a, d, bmin, bmax in ((x0, x1 - x0, box[0], box[1]), (y0, y1 - y0, box[2], box[3])):
        if d == 0:
            if not (bmin < a < bmax):
                return False
            continue
        t1, t2 = (bmin - a) / d, (bmax - a) / d
        lo, hi = max(lo, min(t1, t2)), min(hi, max(t1, t2))
    return lo < hi and lo < 1 and hi > 0


def _inside(pt, rings):
    x, y = pt
    inside = False
    for ring in rings:
        for (ax, ay), (bx, by) in zip(ring, ring[1:]):
            if (ay <= y < by) or (by <= y < ay):
                if ax + (y - ay) * (bx - ax) / (by - ay) > x:
                    inside = not inside
    return inside


def brute_cells(parts, grid):
    out = set()
    for r in range(grid.n_rows):
        for c in range(grid.n_cols):
            box = (grid.x0 + c * grid.res_x, grid.x0 + (c + 1) * grid.res_x,
                   grid.y0 - (r + 1) * grid.res_y, grid.y0 - r * grid.res_y)
            centre = ((box[0] + box[1]) / 2, (box[2] + box[3]) / 2)
            hit = any(_meets_open_box(a, b, box) for rings in parts for ring in rings
                      for a, b in zip(ring, ring[1:]))
            hit = hit or any(_inside(centre, rings) for rings in parts)
            if hit:
                out.add((r, c))
    return out


def _star(rnd, cx, cy, n, r0, r1):
    pts = []
    for i in range(n):
        ang = 2 * math.pi * i / n
        rad = rnd.uniform(r0, r1)
        pts.append((cx + rad * math.cos(ang), cy + rad * math.sin(ang)))
    return pts + [pts[0]]


def _polygons():
    rnd = random.Random(11)
    polys = {
        "triangle": [[[(1.3, 1.2), (7.7, 2.4), (3.1, 9.6), (1.3, 1.2)]]],
        "aligned_square": [[[(2.0, 2.0), (5.0, 2.0), (5.0, 5.0), (2.0, 5.0), (2.0, 2.0)]]],
        "square_with_hole": [[[(0.5, 0.5), (9.5, 0.5), (9.5, 9.5), (0.5, 9.5), (0.5, 0.5)],
                              [(3.2, 3.2), (6.8, 3.2), (6.8, 6.8), (3.2, 6.8), (3.2, 3.2)]]],
        "two_parts": [[[(0.2, 0.2), (2.6, 0.3), (1.5, 2.7), (0.2, 0.2)]],
                      [[(8.1, 8.2), (11.7, 8.9), (10.2, 11.5), (8.1, 8.2)]]],
        "tiny": [[[(4.2, 4.2), (4.4, 4.25), (4.3, 4.4), (4.2, 4.2)]]],
        "past_the_edge": [[[(-3.0, 5.0), (6.0, -2.0), (15.0, 14.0), (-3.0, 5.0)]]],
        "off_grid": [[[(20.0, 20.0), (21.0, 20.0), (21.0, 21.0), (20.0, 20.0)]]],
    }
    for i in range(4):
        polys[f"star{i}"] = [[_star(rnd, rnd.uniform(3, 9), rnd.uniform(3, 9), 40, 1.0, 4.0)]]
    return polys


@pytest.mark.parametrize("name", sorted(_polygons()))
def test_matches_brute_force(spark, name):
    parts = _polygons()[name]
    geom = [[[{"x": x, "y": y} for x, y in ring] for ring in rings] for rings in parts]
    df = spark.createDataFrame([("B1", geom)], f"huc12 string, geometry {GEOMETRY_TYPE.simpleString()}")
    got = {(r["r"], r["c"]) for r in basin_cells(df, GRID).collect()}
    assert got == brute_cells(parts, GRID)


def test_cell_counts_for_every_touching_basin(spark):
    a = [[[{"x": x, "y": y} for x, y in [(1.5, 1.5), (4.5, 1.5), (4.5, 4.5), (1.5, 4.5), (1.5, 1.5)]]]]
    b = [[[{"x": x, "y": y} for x, y in [(4.2, 1.5), (7.5, 1.5), (7.5, 4.5), (4.2, 4.5), (4.2, 1.5)]]]]
    df = spark.createDataFrame([("A", a), ("B", b)], f"huc12 string, geometry {GEOMETRY_TYPE.simpleString()}")
    rows = basin_cells(df, GRID).collect()
    shared = {(r["r"], r["c"]) for r in rows if r["huc12"] == "A"} & \
        {(r["r"], r["c"]) for r in rows if r["huc12"] == "B"}
    assert shared == {(7, 4), (8, 4), (9, 4), (10, 4)}
