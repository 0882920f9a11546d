"""Results that must not change with the number of rows or their layout."""

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from basinrisk.grid import Grid
from basinrisk.operators.drainage import flow_direction
from basinrisk.operators.model import stratified_folds
from basinrisk.operators.ordering import row_index
from basinrisk.operators.rasterize import polygon_edges
from basinrisk.operators.terrain import cells_by_tile, ruggedness
from basinrisk.session import broadcast_measured_tables
from basinrisk.sinks.geoparquet import write_geoparquet
from basinrisk.sources.rain import slice_time


def test_row_numbers_have_no_gaps_over_many_partitions(spark):
    rows = spark.range(200_000).select(F.xxhash64("id").alias("k"), F.lit("x" * 20).alias("other"))
    found = row_index(rows, [F.col("k")], n_partitions=16).toPandas().sort_values("k")
    assert (found["i"].to_numpy() == np.arange(200_000)).all()


def test_cell_sides_are_whole_numbers_everywhere(spark):
    grid = Grid("burn", "EPSG:4326", -120.3, 39.7, 1 / 3600, 1 / 3600, 4000, 4000)
    places = [(r, c) for r in range(0, 4000, 157) for c in range(0, 4000, 173)]
    rings = [(str(i), [[[{"x": grid.x0 + c * grid.res_x, "y": grid.y0 - r * grid.res_y}] * 2]])
             for i, (r, c) in enumerate(places)]
    basins = spark.createDataFrame(rings, "huc12 string, geometry array<array<array<struct<x: double, y: double>>>>")
    found = polygon_edges(basins, grid).toPandas().set_index("huc12")
    for i, (r, c) in enumerate(places):
        assert (found.loc[str(i), "u1"], found.loc[str(i), "v1"]) == (c, r)


def test_row_groups_are_full_whatever_the_batches(spark, tmp_path):
    rows = spark.range(0, 120_000, 1, 1).select("id", F.lit(b"x").alias("geometry"))
    for _ in range(2):  # written again, a part replaces itself
        manifest = write_geoparquet(rows, str(tmp_path)).collect()
    parts = pq.ParquetFile(manifest[0]["file"])
    assert [parts.metadata.row_group(i).num_rows for i in range(3)] == [50_000, 50_000, 20_000]
    assert spark.read.parquet(str(tmp_path)).count() == 120_000


def test_last_day_is_whole(spark):
    hours = spark.createDataFrame(pd.DataFrame({"time": pd.date_range("2019-04-29", periods=72, freq="h")}))
    assert slice_time(hours, end="2019-04-30").count() == 48
    assert slice_time(hours, end="2019-04-30 12:00:00").count() == 37


def test_folds_are_even_for_many_rows(spark):
    rows = spark.range(20_000).select(
        (F.col("id") % 7).alias("fire_id"), F.format_string("%012d", "id").alias("huc12"),
        (F.xxhash64("id") % 5 == 0).cast("int").alias("debris_flow"), F.array(F.rand(1)).alias("features"))
    folds = stratified_folds(rows).groupBy("debris_flow", "fold").count().toPandas()
    assert sorted(folds["fold"].unique()) == [0, 1, 2]
    assert (folds.groupby("debris_flow")["count"].agg(np.ptp) <= 1).all()


def test_wide_ruggedness_sends_cells_once_and_crosses_tiles(spark):
    grid = Grid("dem", "EPSG:5070", 0.0, 0.0, 30.0, 30.0, 300, 270)
    z = np.random.default_rng(3).uniform(0, 50, (300, 270))
    r, c = (i.ravel() for i in np.indices(z.shape))
    cells = spark.createDataFrame(pd.DataFrame({"row": r, "col": c, "elevation": z.ravel(), "slope": r * 1.5}))
    assert cells_by_tile(cells, grid, 2).count() < 1.05 * z.size
    found = ruggedness(cells, grid, 5, keep=("slope",)).toPandas().sort_values(["row", "col"])
    around = np.lib.stride_tricks.sliding_window_view(np.pad(z, 2, mode="symmetric"), (5, 5))
    wanted = np.sqrt(((around - z[..., None, None]) ** 2).sum((2, 3)))
    assert len(found) == z.size and (found["slope"] == found["row"] * 1.5).all()
    assert np.allclose(found["tri"].to_numpy().reshape(z.shape), wanted)


def test_water_runs_diagonally_past_an_absent_cell(spark):
    grid = Grid("dem", "EPSG:4326", -120.0, 39.0, 1 / 1800, 1 / 1800, 2, 2)
    cells = spark.createDataFrame([(0, 0, 1.0), (1, 0, 9.0), (1, 1, 9.5)], "row int, col int, filled_elevation double")
    found = {(r["row"], r["col"]): (r["to_row"], r["to_col"]) for r in flow_direction(cells, grid).collect()}
    assert found[(1, 1)] == (0, 0) and len(found) == 3


def test_only_tables_measured_as_small_are_broadcast(spark):
    limit, measured = "spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.autoBroadcastJoinThreshold"
    before = {key: spark.conf.get(key, None) for key in (limit, measured)}
    try:
        spark.conf.set(limit, "200kb")
        spark.conf.unset(measured)
        broadcast_measured_tables(spark)
        broadcast_measured_tables(spark)  # a second call keeps the limit
        assert spark.conf.get(measured) == "200kb"
        rows = spark.range(50_000).withColumn("other", F.rand(1))
        for last, broadcast in ((1, True), (50_000, False)):
            cells = spark.range(2).select(F.explode(F.expr(f"sequence(0L, {last}L)")).alias("id")).distinct()
            joined = rows.join(cells, "id")
            joined.collect()
            plan = joined._jdf.queryExecution().executedPlan().toString()
            assert ("BroadcastHashJoin" in plan.split("Initial Plan")[0]) == broadcast
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
