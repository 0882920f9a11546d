"""Drainage operators on the DEM: depression filling, flats, D8 directions, accumulation.

* Depression filling solves each tile (plus a one-cell halo from its
  neighbours) with a priority flood on the executors, then exchanges halo
  values and repeats until no value changes. Values only ever decrease
  towards the exact spill level, so the result does not depend on the tile
  size, and the number of rounds grows with the tiles a depression spans,
  not with the number of cells.
* Accumulation contracts tiles: each tile reduces its ways to links between
  border cells, only these are summed across tiles (by pointer doubling, in
  log2(tiles on the longest way) rounds), and then each tile sums its own cells
  once, with what flows in. Rounds are written to the shared checkpoint folder,
  which keeps the lineage short and survives lost executors.
* Distances across flats are searched inside each tile and exchanged at its
  border, in as many rounds as a flat spans tiles.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinrisk.grid import Grid
from basinrisk.operators.terrain import NEIGHBOURS, neighbourhood
from basinrisk.session import cut_lineage, ship_package

# D8 codes in tie-break order: name, row offset, column offset, code.
D8 = (("n", -1, 0, 64), ("ne", -1, 1, 128), ("e", 0, 1, 1), ("se", 1, 1, 2),
      ("s", 1, 0, 4), ("sw", 1, -1, 8), ("w", 0, -1, 16), ("nw", -1, -1, 32))

_STATE_SCHEMA = T.StructType([
    T.StructField("row", T.IntegerType()), T.StructField("col", T.IntegerType()),
    T.StructField("z", T.DoubleType()), T.StructField("wf", T.DoubleType()),
    T.StructField("changed", T.BooleanType())])


def _flood_tile(n_rows: int, n_cols: int, tile: int):
    """Priority flood of one tile given its halo; returns new spill levels."""
    inf = float("inf")

    def solve(key, pdf: pd.DataFrame) -> pd.DataFrame:
        tr, tc = int(key[0]), int(key[1])
        r0, c0 = tr * tile - 1, tc * tile - 1
        h = w = tile + 2
        z = np.full((h, w), np.nan)
        wf = np.full((h, w), np.nan)
        is_own = np.zeros((h, w), dtype=bool)
        rr = pdf["row"].to_numpy() - r0
        cc = pdf["col"].to_numpy() - c0
        z[rr, cc] = pdf["z"].to_numpy(dtype=float)
        wf[rr, cc] = pdf["wf"].to_numpy(dtype=float)
        is_own[rr, cc] = pdf["own"].to_numpy(dtype=bool)
        present = ~np.isnan(z)
        # Own cells are the interior of the (tile + 2)² window, so all their
        # neighbours fall inside it; an absent neighbour is NULL, missing or off-grid.
        missing_nb = np.zeros((h, w), dtype=bool)
        padded = np.pad(present, 1, constant_values=False)
        for di in (-1, 0, 1):
            for dj in (-1, 0, 1):
                if di or dj:
                    missing_nb |= ~padded[1 + di:1 + di + h, 1 + dj:1 + dj + w]
        gr = np.arange(h)[:, None] + r0
        gc = np.arange(w)[None, :] + c0
        border = (gr == 0) | (gc == 0) | (gr == n_rows - 1) | (gc == n_cols - 1)
        own_cells = is_own & present
        outlet = own_cells & (border | missing_nb)
        best = np.where(own_cells, np.where(np.isnan(wf), inf, wf), inf)
        best = np.where(outlet, np.minimum(best, z), best)
        heap = [(best[i, j], i, j) for i, j in zip(*np.nonzero(own_cells & (best < inf)))]
        halo_src = ~is_own & present & ~np.isnan(wf)
        heap += [(wf[i, j], i, j) for i, j in zip(*np.nonzero(halo_src))]
        heapq.heapify(heap)
        done = np.zeros((h, w), dtype=bool)
        while heap:
            level, i, j = heapq.heappop(heap)
            if done[i, j] or (is_own[i, j] and level > best[i, j]):
                continue
            done[i, j] = True
            for di in (-1, 0, 1):
                for dj in (-1, 0, 1):
                    ni, nj = i + di, j + dj
                    if (di or dj) and 0 <= ni < h and 0 <= nj < w and own_cells[ni, nj] \
                            and not done[ni, nj]:
                        cand = max(z[ni, nj], level)
                        if cand < best[ni, nj]:
                            best[ni, nj] = cand
                            heapq.heappush(heap, (cand, ni, nj))
        oi, oj = np.nonzero(is_own)
        old = wf[oi, oj]
        new = np.where(present[oi, oj] & (best[oi, oj] < inf), best[oi, oj], np.nan)
        changed = ~((np.isnan(old) & np.isnan(new)) | (old == new))
        return pd.DataFrame({"row": (oi + r0).astype("int32"), "col": (oj + c0).astype("int32"),
                             "z": z[oi, oj], "wf": new, "changed": changed})
    return solve


def _halo(state: DataFrame, tile: int) -> DataFrame:
    """Each cell for its own tile, plus a copy for every other tile that it borders."""
    def tile_at(dr: int, dc: int):
        return F.struct(F.floor((F.col("row") + dr) / tile).cast("int").alias("ttr"),
                        F.floor((F.col("col") + dc) / tile).cast("int").alias("ttc"))

    near = F.array_distinct(F.array(*[tile_at(dr, dc) for dr in (-1, 0, 1) for dc in (-1, 0, 1)]))
    return (state.select("row", "col", "z", "wf", tile_at(0, 0).alias("_own"), F.explode(near).alias("_to"))
            .where((F.col("_to.ttr") >= 0) & (F.col("_to.ttc") >= 0))
            .select("row", "col", "z", "wf", "_to.ttr", "_to.ttc", (F.col("_to") == F.col("_own")).alias("own")))


def fill_depressions(dem: DataFrame, grid: Grid, tile: int = 256, value: str = "elevation") -> DataFrame:
    """Spill level of every cell: ``filled_elevation`` and ``depth``.

    ``filled_elevation`` is the smallest, over all 8-connected paths of
    non-NULL cells to an outlet (grid border or a NULL / missing neighbour),
    of the largest elevation on the path. NULL cells stay NULL.
    """
    ship_package(dem.sparkSession)
    state = dem.select("row", "col", F.col(value).cast("double").alias("z"),
                       F.lit(None).cast("double").alias("wf"))
    solve = _flood_tile(grid.n_rows, grid.n_cols, tile)
    while True:
        parts = _halo(state, tile)
        new = parts.groupBy("ttr", "ttc").applyInPandas(solve, _STATE_SCHEMA)
        new = cut_lineage(new)
        n_changed = new.where("changed").count()
        state = new.select("row", "col", "z", "wf")
        if n_changed == 0:
            break
    return state.select("row", "col", F.col("z").alias(value),
                        F.when(F.col("z").isNotNull(), F.col("wf")).alias("filled_elevation"),
                        (F.col("wf") - F.col("z")).alias("depth"))


def with_sides(cells: DataFrame, grid: Grid, value: str) -> DataFrame:
    """Add absent cells beside present ones as NULL, since diagonals are read through them."""
    sides = cells.select("row", F.explode(F.array(F.col("col") - 1, F.col("col") + 1)).alias("col"),
                         F.lit(None).cast(cells.schema[value].dataType).alias(value))
    return (cells.union(sides.where(F.col("col").between(0, grid.n_cols - 1)))
            .groupBy("row", "col").agg(F.max(value).alias(value)))


def flow_direction(surface: DataFrame, grid: Grid, value: str = "filled_elevation") -> DataFrame:
    """D8 direction of every non-NULL cell: the neighbour with the steepest drop.

    Only neighbours inside the grid with a value count; ties go to the first
    of N, NE, E, SE, S, SW, W, NW; no positive drop gives 0.
    """
    dx, dy = grid.cell_size_m()
    diag = math.hypot(dx, dy)
    nb = neighbourhood(with_sides(surface.select("row", "col", value), grid, value), grid, value=value, reflect=False)
    cands = []
    for order, (name, dr, dc, code) in enumerate(D8):
        dist = diag if dr and dc else (dx if dc else dy)
        drop = (F.col("z_c") - F.col(f"z_{name}")) / F.lit(dist)
        cands.append(F.when(drop > 0, F.struct(drop.alias("drop"), F.lit(-order).alias("o"),
                                                F.lit(code).alias("code"), F.lit(dr).alias("dr"),
                                                F.lit(dc).alias("dc"))))
    best = F.greatest(*cands)
    out = nb.where(F.col("z_c").isNotNull()).select("row", "col", best.alias("b"))
    return out.select("row", "col", F.coalesce(F.col("b.code"), F.lit(0)).cast("int").alias("direction"),
                      (F.col("row") + F.col("b.dr")).cast("int").alias("to_row"),
                      (F.col("col") + F.col("b.dc")).cast("int").alias("to_col"))


def flow_accumulation(directions: DataFrame, tile: int = 256) -> DataFrame:
    """Cells draining through each cell, itself included."""
    ones = directions.select("row", "col", F.lit("cells").alias("of"), F.lit(1).cast("bigint").alias("amount"))
    return accumulate(directions, ones, "of", tile).select("row", "col", F.col("amount").alias("accumulation"))


def _spread_tile(tile: int):
    """Steps to the way out of each flat cell of a tile, given those of its halo."""

    def solve(key, pdf: pd.DataFrame) -> pd.DataFrame:
        r0, c0 = int(key[0]) * tile - 1, int(key[1]) * tile - 1
        # one more ring of absent cells, so that shifted views stay inside
        level = np.full((tile + 4, tile + 4), np.nan)
        steps = np.full(level.shape, np.inf)
        own = pdf["own"].to_numpy(dtype=bool)
        rr, cc = pdf["row"].to_numpy() - r0 + 1, pdf["col"].to_numpy() - c0 + 1
        level[rr, cc] = pdf["z"]
        old = pdf["wf"].to_numpy(dtype=float)
        steps[rr, cc] = np.where(np.isnan(old), np.inf, old)
        rr, cc, old = rr[own], cc[own], old[own]
        near = [(i, j) for i in (-1, 0, 1) for j in (-1, 0, 1) if i or j]
        same = [level[rr + i, cc + j] == level[rr, cc] for i, j in near]
        while True:
            now = steps[rr, cc]
            new = now
            for (i, j), equal in zip(near, same, strict=True):
                new = np.minimum(new, np.where(equal, steps[rr + i, cc + j] + 1, np.inf))
            if (new == now).all():
                break
            steps[rr, cc] = new
        return pd.DataFrame({"row": (rr + r0 - 1).astype("int32"), "col": (cc + c0 - 1).astype("int32"), "z": level[rr, cc],
                             "wf": np.where(np.isinf(new), np.nan, new), "changed": new < np.where(np.isnan(old), np.inf, old)})
    return solve


def resolve_flats(filled: DataFrame, grid: Grid, epsilon: float = 1e-5,
                  value: str = "filled_elevation", tile: int = 256) -> DataFrame:
    """Add a small gradient across flats so that flat cells drain.

    A flat cell has no lower neighbour and is not an outlet. Its distance is
    the number of steps, through cells of the same level, to a cell that
    already drains (or is an outlet); the resolved surface adds
    ``epsilon × distance``. Only tiles that hold flats are searched.
    """
    ship_package(filled.sparkSession)
    nb = neighbourhood(filled.select("row", "col", value), grid, value=value, reflect=False)
    others = [n for n, _, _ in NEIGHBOURS if n != "c"]
    lower = None
    full = None
    equal = None
    for n in others:
        lo = F.coalesce(F.col(f"z_{n}") < F.col("z_c"), F.lit(False))
        eq = F.coalesce(F.col(f"z_{n}") == F.col("z_c"), F.lit(False))
        pres = F.col(f"z_{n}").isNotNull()
        lower = lo if lower is None else lower | lo
        equal = eq if equal is None else equal | eq
        full = pres if full is None else full & pres
    border = (F.col("row") == 0) | (F.col("col") == 0) | (F.col("row") == grid.n_rows - 1) | \
        (F.col("col") == grid.n_cols - 1)
    cells = nb.where(F.col("z_c").isNotNull()).select(
        "row", "col", F.col("z_c").alias("w"), (~lower & equal & full & ~border).alias("flat"))
    dist = cells.select("row", "col", "w", "flat",
                        F.when(F.col("flat"), F.lit(None).cast("long")).otherwise(F.lit(0).cast("long"))
                        .alias("d"))
    flats = dist.where("flat").select("row", "col", "w")
    offsets = F.array(*[F.struct(F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                        for _, dr, dc in NEIGHBOURS if dr or dc])
    # Cells of a flat and the same-level cells around them take part; nothing else does.
    ring = flats.select("w", F.explode(offsets).alias("o"), "row", "col") \
        .select((F.col("row") + F.col("o.dr")).alias("row"), (F.col("col") + F.col("o.dc")).alias("col"), "w")
    part = dist.join(ring.union(flats).distinct(), ["row", "col", "w"], "left_semi")
    part = part.select("row", "col", F.col("w").alias("z"), F.col("d").cast("double").alias("wf"))
    while True:
        found = cut_lineage(_halo(part, tile).groupBy("ttr", "ttc").applyInPandas(_spread_tile(tile), _STATE_SCHEMA))
        part = found.drop("changed")
        if found.where("changed").isEmpty():
            break
    out = dist.join(part.select("row", "col", F.col("wf").alias("fd")), ["row", "col"], "left") \
        .select("row", "col", F.col("w").alias(value),
                F.when(F.col("flat"), F.col("fd")).otherwise(F.lit(0)).cast("long").alias("flat_distance"))
    return out.withColumn("resolved_elevation",
                          F.col(value) + F.lit(epsilon) * F.coalesce(F.col("flat_distance"), F.lit(0)))


def drain_flats(filled: DataFrame, directions: DataFrame, grid: Grid, value: str = "filled_elevation") -> DataFrame:
    """``directions`` with flat cells led out of their flat: to the neighbour with the fewest steps left.

    A flat cell has direction 0 but is no outlet. Ties go to the first neighbour in the order of ``D8``.
    """
    steps = cut_lineage(resolve_flats(filled.where(F.col(value).isNotNull()), grid, value=value)
                        .select("row", "col", F.col(value).alias("w"), F.col("flat_distance").alias("d")))
    ways = F.array(*[F.struct(F.lit(i).alias("order"), F.lit(code).alias("code"), F.lit(dr).alias("dr"), F.lit(dc).alias("dc"))
                     for i, (_, dr, dc, code) in enumerate(D8)])
    near = (steps.where("d > 0").select(F.col("row").alias("r"), F.col("col").alias("c"), "w", F.explode(ways).alias("way"))
            .select("r", "c", "w", "way", (F.col("r") + F.col("way.dr")).alias("row"), (F.col("c") + F.col("way.dc")).alias("col")))
    out = (near.join(steps, ["row", "col", "w"]).groupBy("r", "c")
           .agg(F.min(F.struct("d", "way.order", "way.code", "row", "col")).alias("to"))
           .select(F.col("r").alias("row"), F.col("c").alias("col"), "to"))
    return directions.join(out, ["row", "col"], "left").select(
        "row", "col", *(F.when(F.col("direction") != 0, F.col(old)).otherwise(F.coalesce(F.col(f"to.{new}"), F.col(old)))
                        .cast("int").alias(old) for old, new in (("direction", "code"), ("to_row", "row"), ("to_col", "col"))))


def _ways(cells: pd.DataFrame, key: tuple, tile: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions of a tile's places in ``cells`` (-1: absent), and of each cell's next one (their number: none in the tile)."""
    n = len(cells)
    at = np.full(tile * tile, -1)
    at[(cells["row"] % tile * tile + cells["col"] % tile).to_numpy()] = np.arange(n)
    row, col = cells["to_row"].to_numpy(), cells["to_col"].to_numpy()
    stays = (row >= 0) & (row // tile == key[0]) & (col // tile == key[1])
    onward = np.where(stays, at[row % tile * tile + col % tile], -1)
    return at, np.where(onward < 0, n, onward)


def _border_links(tile: int):
    """For each border cell of a tile whose way leaves it: the last cell in the tile and the first one outside."""

    def solve(key, cells: pd.DataFrame) -> pd.DataFrame:
        _, onward = _ways(cells, key, tile)
        last = np.where(onward == len(cells), np.arange(len(cells)), onward)
        while (last != last[last]).any():
            last = last[last]
        row, col = cells["row"].to_numpy() % tile, cells["col"].to_numpy() % tile
        ends = cells.iloc[last].reset_index(drop=True)
        links = pd.DataFrame({"row": cells["row"], "col": cells["col"], "last_row": ends["row"], "last_col": ends["col"],
                              "to_row": ends["to_row"], "to_col": ends["to_col"]})
        return links[np.isin(row, (0, tile - 1)) | np.isin(col, (0, tile - 1))].query("to_row >= 0")
    return solve


def _tile_sums(tile: int, leaving: bool):
    """Sum amounts down the ways inside a tile; with ``leaving`` only for cells whose next one lies outside."""

    def solve(key, cells: pd.DataFrame, amounts: pd.DataFrame) -> pd.DataFrame:
        at, onward = _ways(cells, key, tile)
        n = len(cells)
        shown = (onward == n) & (cells["to_row"].to_numpy() >= 0) if leaving else np.ones(n, bool)
        place = at[(amounts["row"] % tile * tile + amounts["col"] % tile).to_numpy()]
        found = [pd.DataFrame({"row": cells["row"][:0], "col": cells["col"][:0], "of": amounts["of"][:0], "amount": amounts["amount"][:0]})]
        for of, part in amounts.assign(place=place)[place >= 0].groupby("of", dropna=False):
            sums = np.zeros(n + 1, part["amount"].dtype)
            np.add.at(sums, part["place"].to_numpy(), part["amount"].to_numpy())
            jump = np.append(onward, n)
            while (jump < n).any():  # each round doubles the steps that amounts have travelled
                add = np.zeros_like(sums)
                np.add.at(add, jump, sums)
                sums[:n] += add[:n]
                jump = jump[jump]
            rows = np.flatnonzero(shown & (sums[:n] != 0))
            found.append(pd.DataFrame({"row": cells["row"].to_numpy()[rows], "col": cells["col"].to_numpy()[rows],
                                       "of": of if isinstance(of, str) else None, "amount": sums[rows]}))
        return pd.concat([f for f in found if len(f)] or found[:1])
    return solve


def _sum_along(links: DataFrame, amounts: DataFrame) -> DataFrame:
    """Sum ``amount`` along links between cells; each round doubles the links that amounts have travelled."""
    at = ["row", "col"]
    sums, jumps = amounts, links
    while not jumps.isEmpty():
        moved = sums.join(jumps, at).select(F.col("to_row").alias("row"), F.col("to_col").alias("col"), "of", "amount")
        sums = cut_lineage(sums.union(moved).groupBy(*at, "of").agg(F.sum("amount").alias("amount")))
        onward = jumps.select(F.col("row").alias("to_row"), F.col("col").alias("to_col"),
                              F.col("to_row").alias("next_row"), F.col("to_col").alias("next_col"))
        jumps = cut_lineage(jumps.join(onward, ["to_row", "to_col"])
                            .select(*at, F.col("next_row").alias("to_row"), F.col("next_col").alias("to_col")))
    return sums


def accumulate(directions: DataFrame, amounts: DataFrame, key: str, tile: int = 256) -> DataFrame:
    """Sum ``amount`` down the flow, per value of ``key``: ``row``, ``col``, ``key``, ``amount`` of all cells above, own included.

    Cells above which a key's amounts come to 0 have no row for it. Amounts outside ``directions`` are left out.
    """
    ship_package(directions.sparkSession)
    at = ["row", "col"]
    tiles = [F.floor(F.col(c) / tile).cast("int").alias(t) for c, t in (("row", "ttr"), ("col", "ttc"))]
    # keys pass through tasks as text, since whole numbers with nulls would turn into floating-point ones
    sums = cut_lineage(amounts.groupBy(*at, F.col(key).cast("string").alias("of")).agg(F.sum("amount").alias("amount")))
    cells = cut_lineage(directions.select(*at, *[F.coalesce(c, F.lit(-1)).cast("int").alias(c) for c in ("to_row", "to_col")]))
    schema = f"row int, col int, of string, amount {sums.schema['amount'].dataType.simpleString()}"

    def within(part: DataFrame, leaving: bool) -> DataFrame:
        own = part.select(*[F.col(c).alias(c) for c in part.columns])  # columns that ``cells`` doesn't share
        return cells.groupBy(*tiles).cogroup(own.groupBy(*tiles)).applyInPandas(_tile_sums(tile, leaving), schema)

    links = cut_lineage(cells.groupBy(*tiles).applyInPandas(
        _border_links(tile), "row int, col int, last_row int, last_col int, to_row int, to_col int"))
    exits = links.where("row = last_row AND col = last_col").select(*at, "to_row", "to_col")
    if not exits.isEmpty():
        after = links.select(F.col("row").alias("to_row"), F.col("col").alias("to_col"), "last_row", "last_col")
        onward = cut_lineage(exits.join(after, ["to_row", "to_col"])
                             .select(*at, F.col("last_row").alias("to_row"), F.col("last_col").alias("to_col")))
        left = _sum_along(onward, cut_lineage(within(sums, True)))
        sums = sums.union(left.join(exits, at).select(F.col("to_row").alias("row"), F.col("to_col").alias("col"), "of", "amount"))
    return within(sums, False).select(*at, F.col("of").cast(amounts.schema[key].dataType).alias(key), "amount")


def upstream_burn(burned: DataFrame, directions: DataFrame, members: DataFrame, cell_km2: float,
                  tile: int = 256) -> DataFrame:
    """Burned land above each basin's outlet, per fire.

    ``burned`` has a row (``fire_id``, ``row``, ``col`` of the elevation grid) per burned cell,
    ``members`` the cells (``huc12``, ``r``, ``c``) that each basin touches. A basin's outlet is
    its cell with the most cells above, ties by least row, then column.
    """
    every = directions.select(F.lit(None).cast("bigint").alias("fire_id"), "row", "col", F.lit(1).cast("bigint").alias("amount"))
    cells = every.union(burned.groupBy("fire_id", "row", "col").agg(F.count("*").alias("amount")))
    above = cut_lineage(accumulate(directions, cells, "fire_id", tile))
    counts = above.where("fire_id IS NULL").select(F.col("row").alias("r"), F.col("col").alias("c"), "amount")
    best = F.max(F.struct("amount", (-F.col("r")).alias("r"), (-F.col("c")).alias("c"))).alias("o")
    outlets = (members.join(counts, ["r", "c"]).groupBy("huc12").agg(best)
               .select("huc12", (-F.col("o.r")).alias("row"), (-F.col("o.c")).alias("col"), F.col("o.amount").alias("upstream_cells")))
    return (outlets.join(above.where("fire_id IS NOT NULL"), ["row", "col"])
            .select("fire_id", "huc12", F.col("row").alias("outlet_row"), F.col("col").alias("outlet_col"), "upstream_cells",
                    F.col("amount").alias("burned_cells"), (F.col("amount") * F.lit(cell_km2)).alias("burned_km2")))
