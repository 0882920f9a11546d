"""Scoring jobs: hazard index, tiers and report tables per fire."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.operators.scoring import CAPS, hazard_change, normalize
from basinrisk.plans.workspace import Workspace
from basinrisk.sources import read_table


def normalized_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capped, min-max scaled hazard components within each fire."""
    feats = Workspace(spark, data_dir).feature_table
    comps = {k: v for k, v in CAPS.items() if k != "debris_flow_prob"}
    return normalize(feats.select("fire_id", "huc12", *comps), comps).select(
        "fire_id", "huc12", *[F.col(f"norm_{k}") for k in comps])


def basin_hazard_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of every basin's hazard from one completed scoring run of its fire to the next."""
    return hazard_change(read_table(spark, data_dir, "scoring_runs"), read_table(spark, data_dir, "basin_scores"))
