"""Feature-table jobs: build the per fire and basin feature table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basinrisk.plans.workspace import FEATURE_COLUMNS, Workspace
from basinrisk.session import cut_lineage, output_dir
from basinrisk.sources import read_if_there


def build_features(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the feature table keyed by (fire_id, huc12) and return it read back."""
    path = f"{out_dir.rstrip('/')}/features" if out_dir else output_dir(spark, "features", data_dir)
    Workspace(spark, data_dir).features.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def backfill_features(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                      fire_ids: list[int] | None = None, fires_per_commit: int = 16) -> DataFrame:
    """Build the feature table fire by fire, so that a stopped run goes on where it stopped.

    Fires are computed and written in groups of ``fires_per_commit``. A dynamic
    partition overwrite replaces each fire's partition, so one that was partly
    written before a stop is never appended to. After the write, marker rows record
    the group as done; a restart skips marked fires, and running again after
    completion changes nothing. A fire with no pairs leaves only its marker.
    What all basins or all their cells are read for (terrain and burn statistics, membership,
    curated rain) is written once for all groups, so more groups don't repeat that work.
    """
    base = out_dir.rstrip("/") if out_dir else output_dir(spark, "features_by_fire", data_dir)
    table, done_path = f"{base}/table", f"{base}/_done"
    ws = Workspace(spark, data_dir)
    done = {r[0] for r in read_if_there(spark, done_path, "fire_id BIGINT").collect()}
    if fire_ids is None:
        fire_ids = [r[0] for r in ws.raw("burn_cells").select("fire_id").distinct().orderBy("fire_id").collect()]
    pending = [f for f in fire_ids if f not in done]
    if pending:
        ws = ws.for_fires(pending)
        for name in ("terrain_stats", "rain", "burn_pairs", "burn_stats"):
            setattr(ws, name, cut_lineage(getattr(ws, name)))
        ws.members("rain")
    for start in range(0, len(pending), fires_per_commit):
        group = pending[start:start + fires_per_commit]
        ws.for_fires(group).features.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("fire_id").parquet(table)
        spark.createDataFrame([(fire,) for fire in group], "fire_id BIGINT").write.mode("append").parquet(done_path)
    cols = ", ".join(f"{c} DOUBLE" if c != "precip_exceedance_flag" else f"{c} INT"
                     for c in FEATURE_COLUMNS)
    out = read_if_there(spark, table, f"huc12 STRING, {cols}, fire_id BIGINT")
    return out.select("fire_id", "huc12", *FEATURE_COLUMNS)
