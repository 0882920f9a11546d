"""The rain stream, fed file by file, ends equal to the batch computation."""

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from basinrisk.grid import Grid
from basinrisk.operators.rain import rolling_precip
from basinrisk.sources.rain import curate_rain
from basinrisk.streaming.rain_stream import FEED_SCHEMA, RainStreamJob, run_to_end

GRID = Grid("rain", "EPSG:4326", 0.0, 1.0, 0.5, 0.5, 2, 2)
T0 = dt.datetime(2026, 10, 1)


def _feed_rows():
    """Made-up hourly feed for two cells over four days: preliminary rows, late finals, repeats."""
    rnd = random.Random(4)
    rows = []
    for h in range(96):
        t = T0 + dt.timedelta(hours=h)
        for lat, lon in ((0.75, 0.25), (0.25, 0.75)):
            if rnd.random() < 0.05:
                continue  # a missing hour
            tp = rnd.choice([0.0, 0.0, 0.004, 0.012, None])
            if h >= 48:
                rows.append((t, lat, lon, tp, 5, t + dt.timedelta(days=5)))
                final = None if tp is None else tp * 1.5
                rows.append((t, lat, lon, final, 1, t + dt.timedelta(days=60)))
            else:
                rows.append((t, lat, lon, tp, 1, t + dt.timedelta(hours=2)))
    rows += rows[:10]  # exact repeats
    return rows


def test_stream_equals_batch(spark, tmp_path):
    feed = spark.createDataFrame(_feed_rows(), FEED_SCHEMA)
    arrivals = sorted({r[5] for r in _feed_rows()})
    cuts = [arrivals[len(arrivals) * k // 4] for k in range(1, 4)]
    bounds = [None] + cuts + [None]
    incoming = tmp_path / "incoming"
    for k in range(4):
        part = feed
        if bounds[k] is not None:
            part = part.where(F.col("ingested_at") >= F.lit(bounds[k]))
        if bounds[k + 1] is not None:
            part = part.where(F.col("ingested_at") < F.lit(bounds[k + 1]))
        part.coalesce(1).write.parquet(str(incoming / f"chunk={k}"))
    members = spark.createDataFrame([("B1", 0, 0), ("B1", 1, 1), ("B2", 1, 1)], "huc12 string, r int, c int")
    job = RainStreamJob(spark, GRID, str(tmp_path / "out"), members=members, threshold_mm=20.0)
    run_to_end(job, str(incoming))
    streamed = job.totals().drop("day")
    batch = rolling_precip(curate_rain(feed, GRID)).select(
        "time", "r", "c", "accum_6h_mm", "accum_24h_mm", "accum_72h_mm")
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0

    per_basin = batch.join(members, ["r", "c"]).groupBy("huc12", "time").agg(F.max("accum_24h_mm").alias("v"))
    rows = {(r["huc12"], r["time"]): r["v"] for r in per_basin.collect()}
    expected = set()
    for (huc, t), v in rows.items():
        prev = rows.get((huc, t - dt.timedelta(hours=1)))
        if v is not None and v >= 20.0 and (prev is None or prev < 20.0):
            expected.add((huc, t))
    got = {(r["huc12"], r["alert_time"]) for r in job.alerts().collect()}
    assert got == expected and expected


def test_replayed_batch_is_not_double_counted(spark, tmp_path):
    feed = spark.createDataFrame(_feed_rows()[:40], FEED_SCHEMA)
    job = RainStreamJob(spark, GRID, str(tmp_path / "out"))
    job.process_batch(feed, 0)
    first = sorted(job.totals().collect())
    job.process_batch(feed, 0)  # the same batch again after a failure
    assert sorted(job.totals().collect()) == first
    with pytest.raises(Exception):
        job.alerts().collect()  # no basins given: no alert table
