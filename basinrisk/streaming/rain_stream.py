"""Keep trailing rain totals and threshold alerts current as the rain feed streams in.

The feed is read with Structured Streaming. Each micro-batch is handled by
``foreachBatch``:

1. The batch's rows, placed on the rain grid, are written to the feed table
   under ``batch_id=<id>``. Writing that folder again on a replay replaces
   it, so a batch that is re-run after a failure is never counted twice.
2. The days whose totals the batch can change (its hours, plus 71 hours
   after the last one) are recomputed from the whole feed table: final
   rows replace preliminary ones, the trailing 6, 24 and 72 hour totals are
   rebuilt, and those day partitions of the totals table are overwritten.
   Late or revised rows, however late, therefore update every total whose
   window covers them.
3. With basin membership on the rain grid, the same days of the alert table
   are rebuilt: an alert is an hour at which a basin's largest 24-hour total
   reaches the threshold while the hour before was below it (or absent).

Progress is kept in the stream checkpoint; restarting the query resumes at
the first unfinished batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basinrisk.grid import Grid
from basinrisk.operators.rain import DEFAULT_THRESHOLD_MM, DEFAULT_WINDOWS, rolling_precip
from basinrisk.sources.rain import FINAL_EXPVER, place_rain

FEED_SCHEMA = T.StructType([
    T.StructField("time", T.TimestampType()), T.StructField("latitude", T.DoubleType()),
    T.StructField("longitude", T.DoubleType()), T.StructField("tp", T.DoubleType()),
    T.StructField("expver", T.IntegerType()), T.StructField("ingested_at", T.TimestampType())])

TOTALS_SCHEMA = ("time TIMESTAMP, r INT, c INT, accum_6h_mm DOUBLE, accum_24h_mm DOUBLE, "
                 "accum_72h_mm DOUBLE, day DATE")
ALERTS_SCHEMA = "huc12 STRING, alert_time TIMESTAMP, accum_24h_mm DOUBLE, day DATE"


def _curate(rows: DataFrame) -> DataFrame:
    """One value per (time, r, c): final data first, then latest arrival, then larger value."""
    return rows.groupBy("time", "r", "c").agg(
        F.max(F.struct((F.col("expver") == F.lit(FINAL_EXPVER)).alias("final"), "ingested_at",
                       "precip_mm_h")).alias("w")) \
        .select("time", "r", "c", F.col("w.precip_mm_h").alias("precip_mm_h"))


class RainStreamJob:
    """State and output locations of one rain stream."""

    def __init__(self, spark: SparkSession, grid: Grid, out_dir: str, members: DataFrame | None = None,
                 windows=DEFAULT_WINDOWS, threshold_mm: float = DEFAULT_THRESHOLD_MM):
        self.spark = spark
        self.grid = grid
        self.out = out_dir.rstrip("/")
        self.members = members
        self.windows = tuple(windows)
        self.threshold = threshold_mm
        self.longest = max(self.windows)

    @property
    def feed_path(self):
        return f"{self.out}/feed"

    @property
    def totals_path(self):
        return f"{self.out}/totals"

    @property
    def alerts_path(self):
        return f"{self.out}/alerts"

    def _feed(self) -> DataFrame:
        return self.spark.read.schema(
            "time TIMESTAMP, r INT, c INT, latitude DOUBLE, longitude DOUBLE, precip_mm_h DOUBLE, "
            "expver INT, ingested_at TIMESTAMP, batch_id BIGINT").parquet(self.feed_path)

    def process_batch(self, batch: DataFrame, batch_id: int) -> None:
        placed = place_rain(batch, self.grid)
        placed.write.mode("overwrite").parquet(f"{self.feed_path}/batch_id={batch_id}")
        # Days whose totals can change: the batch's days and those within the longest window after.
        span = placed.agg(F.min("time").alias("lo"), F.max("time").alias("hi")).first()
        if span["lo"] is None:
            return
        days = self.spark.range(1).select(F.explode(F.sequence(
            F.to_date(F.lit(span["lo"])),
            F.to_date(F.lit(span["hi"]) + F.expr(f"INTERVAL {self.longest - 1} HOURS")))).alias("day"))
        day_list = [r["day"] for r in days.collect()]  # a handful of dates per batch
        lo_day, hi_day = min(day_list), max(day_list)
        feed = self._feed().where(
            (F.col("time") >= F.lit(lo_day).cast("timestamp") - F.expr(f"INTERVAL {self.longest} HOURS"))
            & (F.col("time") < F.date_add(F.lit(hi_day), 1).cast("timestamp")))
        curated = _curate(feed)
        totals = rolling_precip(curated, self.windows).withColumn("day", F.to_date("time")) \
            .where(F.col("day").isin(day_list)) \
            .select("time", "r", "c", *[f"accum_{n}h_mm" for n in self.windows], "day")
        totals.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(self.totals_path)
        if self.members is not None:
            self._alerts(day_list)

    def _alerts(self, day_list) -> None:
        lo_day, hi_day = min(day_list), max(day_list)
        totals = self.totals().where(
            (F.col("time") >= F.lit(lo_day).cast("timestamp") - F.expr("INTERVAL 1 HOURS"))
            & (F.col("time") < F.date_add(F.lit(hi_day), 1).cast("timestamp")))
        per_basin = totals.join(self.members.select("huc12", "r", "c"), ["r", "c"]) \
            .groupBy("huc12", "time").agg(F.max("accum_24h_mm").alias("v"))
        prev = per_basin.select("huc12", (F.col("time") + F.expr("INTERVAL 1 HOURS")).alias("time"),
                                F.col("v").alias("v_prev"))
        alerts = per_basin.join(prev, ["huc12", "time"], "left") \
            .where((F.col("v") >= self.threshold)
                   & (F.col("v_prev").isNull() | (F.col("v_prev") < self.threshold))) \
            .select("huc12", F.col("time").alias("alert_time"), F.col("v").alias("accum_24h_mm"),
                    F.to_date("time").alias("day")) \
            .where(F.col("day").isin(day_list))
        # Days without any alert must still replace what an earlier batch wrote.
        empty_days = self.spark.createDataFrame([(d,) for d in day_list], "day DATE")
        marker = empty_days.select(F.lit(None).cast("string").alias("huc12"),
                                   F.lit(None).cast("timestamp").alias("alert_time"),
                                   F.lit(None).cast("double").alias("accum_24h_mm"), "day")
        alerts.unionByName(marker).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("day").parquet(self.alerts_path)

    def totals(self) -> DataFrame:
        return self.spark.read.schema(TOTALS_SCHEMA).parquet(self.totals_path)

    def alerts(self) -> DataFrame:
        return self.spark.read.schema(ALERTS_SCHEMA).parquet(self.alerts_path) \
            .where(F.col("huc12").isNotNull()).drop("day")

    def run(self, feed_dir: str, checkpoint: str | None = None, files_per_batch: int = 1,
            available_now: bool = True):
        """Start the stream over parquet files arriving in ``feed_dir``."""
        stream = self.spark.readStream.schema(FEED_SCHEMA) \
            .option("maxFilesPerTrigger", files_per_batch).option("recursiveFileLookup", "true") \
            .parquet(feed_dir)
        writer = stream.writeStream.foreachBatch(self.process_batch) \
            .option("checkpointLocation", checkpoint or f"{self.out}/_checkpoint")
        writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
        return writer.start()


def run_to_end(job: RainStreamJob, feed_dir: str, checkpoint: str | None = None) -> None:
    """Process every file available in ``feed_dir`` and stop."""
    q = job.run(feed_dir, checkpoint)
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))

