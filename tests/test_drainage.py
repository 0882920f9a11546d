"""Depression filling, directions and accumulation on small DEMs built here."""

import heapq
import random

import numpy as np
import pytest

from basinrisk.grid import Grid
from basinrisk.operators.drainage import (D8, drain_flats, fill_depressions, flow_accumulation, flow_direction,
                                          resolve_flats, upstream_burn)

N_ROWS, N_COLS = 13, 11
GRID = Grid("dem", "EPSG:5070", 0.0, N_ROWS * 30.0, 30.0, 30.0, N_ROWS, N_COLS)


def _dem(seed=5):
    rnd = random.Random(seed)
    z = [[100 + 3 * abs(r - 6) + 2 * abs(c - 5) + rnd.uniform(-4, 4) for c in range(N_COLS)]
         for r in range(N_ROWS)]
    z[6][5] = 80.0  # a deep basin in the middle
    z[2][8] = None  # a void
    return z


def _frame(spark, z):
    rows = [(r, c, z[r][c]) for r in range(N_ROWS) for c in range(N_COLS)]
    return spark.createDataFrame(rows, "row int, col int, elevation double")


def _brute(z):
    present = np.array([[v is not None for v in row] for row in z])
    arr = np.array([[np.nan if v is None else v for v in row] for row in z])
    best = np.full(arr.shape, np.inf)
    heap = []
    for r in range(N_ROWS):
        for c in range(N_COLS):
            if not present[r, c]:
                continue
            edge = r in (0, N_ROWS - 1) or c in (0, N_COLS - 1)
            nb_missing = any(not present[r + dr, c + dc] for dr in (-1, 0, 1) for dc in (-1, 0, 1)
                             if 0 <= r + dr < N_ROWS and 0 <= c + dc < N_COLS)
            if edge or nb_missing:
                best[r, c] = arr[r, c]
                heap.append((arr[r, c], r, c))
    heapq.heapify(heap)
    done = np.zeros(arr.shape, bool)
    while heap:
        lvl, r, c = heapq.heappop(heap)
        if done[r, c]:
            continue
        done[r, c] = True
        for dr in (-1, 0, 1):
            for dc in (-1, 0, 1):
                rr, cc = r + dr, c + dc
                if (dr or dc) and 0 <= rr < N_ROWS and 0 <= cc < N_COLS and present[rr, cc] and not done[rr, cc]:
                    cand = max(arr[rr, cc], lvl)
                    if cand < best[rr, cc]:
                        best[rr, cc] = cand
                        heapq.heappush(heap, (cand, rr, cc))
    return best


@pytest.mark.parametrize("tile", [3, 5, 64])
def test_fill_matches_brute_force_for_any_tile(spark, tile):
    z = _dem()
    out = {(r["row"], r["col"]): r for r in fill_depressions(_frame(spark, z), GRID, tile=tile).collect()}
    best = _brute(z)
    for (r, c), row in out.items():
        if z[r][c] is None:
            assert row["filled_elevation"] is None
        else:
            assert row["filled_elevation"] == pytest.approx(best[r, c], abs=0)
            assert row["depth"] >= 0


@pytest.mark.parametrize("tile", [1, 4, 64])
def test_accumulation_laws(spark, tile):
    z = _dem()
    filled = fill_depressions(_frame(spark, z), GRID, tile=4)
    dirs = flow_direction(filled, GRID)
    acc = {(r["row"], r["col"]): r["accumulation"] for r in flow_accumulation(dirs, tile).collect()}
    d = {(r["row"], r["col"]): r for r in dirs.collect()}
    n = len(d)
    assert sum(acc[k] for k, r in d.items() if r["direction"] == 0) == n
    upstream = {}
    for k, r in d.items():
        if r["direction"]:
            upstream.setdefault((r["to_row"], r["to_col"]), []).append(k)
    for k in d:
        assert acc[k] == 1 + sum(acc[u] for u in upstream.get(k, []))


def test_direction_codes(spark):
    z = [[float(10 * r + c) for c in range(3)] for r in range(3)]
    rows = [(r, c, z[r][c]) for r in range(3) for c in range(3)]
    df = spark.createDataFrame(rows, "row int, col int, filled_elevation double")
    g = Grid("dem", "EPSG:5070", 0.0, 90.0, 30.0, 30.0, 3, 3)
    d = {(r["row"], r["col"]): r for r in flow_direction(df, g).collect()}
    # lowest ground is to the north-west; the steepest drop from the centre is north
    assert d[(1, 1)]["direction"] == 64 and (d[(1, 1)]["to_row"], d[(1, 1)]["to_col"]) == (0, 1)
    assert d[(0, 0)]["direction"] == 0 and d[(0, 0)]["to_row"] is None


@pytest.mark.parametrize("tile", [2, 5, 64])
def test_steps_across_a_winding_flat(spark, tile):
    # a level channel that winds between walls; its only way out is the lower cell at its end
    channel = [(1, c) for c in range(1, 10)] + [(2, 9), (3, 9)] + [(3, c) for c in range(8, 0, -1)] + [(4, 1), (5, 1), (5, 2)]
    z = [[50.0] * N_COLS for _ in range(N_ROWS)]
    for r, c in channel:
        z[r][c] = 10.0
    z[5][3] = 9.0
    steps, front = {channel[-1]: 0}, [channel[-1]]
    for r, c in front:
        for _, i, j, _ in D8:
            if (r + i, c + j) in channel and (r + i, c + j) not in steps:
                steps[r + i, c + j] = steps[r, c] + 1
                front.append((r + i, c + j))
    drained = [k for k in channel if max(abs(k[0] - 5), abs(k[1] - 3)) <= 1]
    found = resolve_flats(_frame(spark, z), GRID, value="elevation", tile=tile).collect()
    got = {(r.row, r.col): r.flat_distance for r in found if r.elevation == 10.0}
    assert drained == [channel[-1]] and got == steps


def _brute_paths(filled, directions):
    """Each cell's way to its outlet, flats crossed by the fewest steps; plain search over all cells."""
    to = {}
    for (r, c), d in directions.items():
        edge = r in (0, N_ROWS - 1) or c in (0, N_COLS - 1) or any((r + i, c + j) not in directions for _, i, j, _ in D8)
        if d:
            to[r, c] = next((r + i, c + j) for _, i, j, code in D8 if code == d)
        elif edge:
            to[r, c] = None
    steps = dict.fromkeys(to, 0)
    flats = set(directions) - set(to)
    while flats:
        found = {}
        for r, c in flats:
            near = [(steps[r + i, c + j], k) for k, (_, i, j, _) in enumerate(D8)
                    if (r + i, c + j) in steps and filled[r + i, c + j] == filled[r, c]]
            if near:
                found[r, c] = min(near)
        for (r, c), (n, k) in found.items():
            steps[r, c], to[r, c] = n + 1, (r + D8[k][1], c + D8[k][2])
        flats -= set(found)
    return to


@pytest.mark.parametrize("seed", [1, 2])
def test_upstream_burn_equals_following_every_path(spark, seed):
    # whole metres and a lake in the middle give many flats
    z = [[None if v is None else float(round(v / 6)) for v in row] for row in _dem(seed)]
    for r in range(4, 10):
        for c in range(3, 8):
            z[r][c] = 5.0
    filled = fill_depressions(_frame(spark, z), GRID, tile=5).checkpoint()
    directions = flow_direction(filled, GRID).checkpoint()
    level = {(r.row, r.col): r.filled_elevation for r in filled.collect() if r.filled_elevation is not None}
    to = _brute_paths(level, {(r.row, r.col): r.direction for r in directions.collect()})
    rnd = random.Random(seed)
    burned = [(rnd.choice((7, 8)), rnd.randrange(N_ROWS), rnd.randrange(N_COLS)) for _ in range(80)]
    members = [(str(k), rnd.randrange(N_ROWS), rnd.randrange(N_COLS)) for k in range(9) for _ in range(4)]
    cells, fires = dict.fromkeys(to, 0), {}
    for start in [(None, *at) for at in to] + [b for b in burned if b[1:] in to]:
        at = start[1:]
        while at is not None:
            cells[at] += start[0] is None
            if start[0] is not None:
                fires[start[0], at] = fires.get((start[0], at), 0) + 1
            at = to[at]
    want = set()
    for k in {m[0] for m in members}:
        outlet = min((-cells[r, c], r, c) for h, r, c in members if h == k and (r, c) in cells)
        want |= {(f, k, *outlet[1:], -outlet[0], n, 2.0 * n) for (f, at), n in fires.items() if at == outlet[1:]}
    found = upstream_burn(spark.createDataFrame(burned, "fire_id bigint, row int, col int"),
                          drain_flats(filled, directions, GRID).checkpoint(),
                          spark.createDataFrame(members, "huc12 string, r int, c int"), 2.0, tile=3)
    assert want and {tuple(r) for r in found.collect()} == want
