"""The rain total that best separates reported debris flows from reports of none."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basinrisk.operators.ordering import running_sums
from basinrisk.operators.rain import DEFAULT_THRESHOLD_MM, DEFAULT_WINDOWS, rolling_precip
from basinrisk.sources.basins import trim_id


def report_totals(reports: DataFrame, members: DataFrame, rain: DataFrame, windows=DEFAULT_WINDOWS,
                  hours_before: int = 24) -> DataFrame:
    """``(report_id, flow, window_h, total)``: the largest trailing total shortly before each report.

    A report's rain cells are those its basin touches. Only hours in the last
    ``hours_before`` hours up to the observation count; reports without any total
    in a window have no row there.
    """
    since = F.col("observed_at") - F.make_dt_interval(hours=F.lit(hours_before))
    cells = (reports.where(F.col("debris_flow_observed").isin(0, 1))
             .select("report_id", trim_id(F.col("huc12")).alias("huc12"), "observed_at", since.alias("since"),
                     F.col("debris_flow_observed").alias("flow"))
             .join(members.select("huc12", "r", "c"), "huc12"))
    needed = rain.join(cells.select("r", "c").distinct(), ["r", "c"], "left_semi")
    totals = rolling_precip(needed, windows).withColumn("day", F.to_date("time"))
    days = F.explode(F.sequence(F.to_date("since"), F.to_date("observed_at")))
    near = (cells.withColumn("day", days).join(totals, ["r", "c", "day"])
            .where((F.col("time") > F.col("since")) & (F.col("time") <= F.col("observed_at"))))
    largest = near.groupBy("report_id", "flow").agg(*[F.max(f"accum_{n}h_mm").alias(f"t{n}") for n in windows])
    entries = F.array(*[F.struct(F.lit(n).alias("window_h"), F.round(f"t{n}", 7).alias("total")) for n in windows])
    return largest.select("report_id", "flow", F.explode(entries).alias("e")) \
        .select("report_id", "flow", "e.window_h", "e.total").where("total IS NOT NULL")


def best_thresholds(totals: DataFrame, windows=DEFAULT_WINDOWS, current_mm: float = DEFAULT_THRESHOLD_MM) -> DataFrame:
    """Per window, the total with the highest threat score when rain from it on predicts a flow.

    The threat score is hits / (hits + false alarms + misses). Among equal scores the
    smallest total wins. Windows without flows have neither threshold nor scores.
    """
    distinct = totals.groupBy("window_h", "total").agg(F.count(F.lit(1)).alias("n"), F.sum("flow").alias("flows"))
    reaches = F.col("total") >= F.lit(current_mm)
    sizes = distinct.groupBy("window_h").agg(
        F.sum("n").alias("n_events"), F.sum("flows").alias("n_flows"),
        F.coalesce(F.sum(F.when(reaches, F.col("n"))), F.lit(0)).alias("predicted"),
        F.coalesce(F.sum(F.when(reaches, F.col("flows"))), F.lit(0)).alias("hits"))
    # One row per window: what the running sums hold of the windows before it.
    before = Window.orderBy("window_h").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.withColumns({f"{c}_before": F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("n_events", "n_flows")})
    ranked = running_sums(distinct, [F.col("window_h"), F.col("total").desc()], {"n_sum": "n", "flow_sum": "flows"}) \
        .join(F.broadcast(sizes), "window_h")
    hits, predicted = F.col("flow_sum") - F.col("n_flows_before"), F.col("n_sum") - F.col("n_events_before")
    best = ranked.where("n_flows > 0").groupBy("window_h").agg(
        F.max(F.struct((hits / (predicted + F.col("n_flows") - hits)).alias("score"), (-F.col("total")).alias("low"))).alias("b"))
    current = F.when(F.col("n_flows") > 0, F.col("hits") / (F.col("predicted") + F.col("n_flows") - F.col("hits")))
    return (totals.sparkSession.createDataFrame([(n,) for n in windows], "window_h int")
            .join(sizes, "window_h", "left").join(best, "window_h", "left")
            .select("window_h", (-F.col("b.low")).alias("threshold_mm"), F.col("b.score").alias("threat_score"),
                    current.alias(f"threat_score_{current_mm:g}mm"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_events", "n_flows")]))
