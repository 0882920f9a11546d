"""Model jobs: training rows, forest, calibrated model, validation and scoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basinrisk.functions.fingerprint import fingerprint
from basinrisk.functions.numeric import round_half_even
from basinrisk.operators import metrics as M
from basinrisk.operators.model import (MODEL_FEATURES, DebrisFlowModel, ForestParams, fit_forest,
                                       forest_scores, spatial_cv, stratified_folds, training_set,
                                       _vectors)
from basinrisk.operators.scoring import hazard_index
from basinrisk.plans.workspace import Workspace
from basinrisk.session import cut_lineage, output_dir


def parent_unit(huc12_col):
    """Parent watershed unit: the first 8 characters of the basin id."""
    return F.substring(huc12_col, 1, 8)


def spread(rows: DataFrame) -> DataFrame:
    """Deal feature rows over all cores: they are small, and each passes through hundreds of trees."""
    return rows.repartition("fire_id", "huc12")


def training_rows(spark: SparkSession, data_dir: str, ws: Workspace | None = None) -> DataFrame:
    """Model rows: the eleven features (NULL as 0) and the label per fire and basin.

    The rows are written to the shared checkpoint folder: model fitting
    passes over them many times and must not re-run the feature build.
    """
    ws = ws or Workspace(spark, data_dir)
    return cut_lineage(training_set(ws.feature_table, ws.labels))


def folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three label-stratified folds of the model rows, in key order."""
    return stratified_folds(training_rows(spark, data_dir)).select(
        "fire_id", "huc12", "debris_flow", "fold")


def forest_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uncalibrated forest probability of every model row."""
    rows = training_rows(spark, data_dir)
    model = fit_forest(rows)
    return forest_scores(model, _vectors(rows), "raw_prob").select("fire_id", "huc12", "raw_prob")


def _model_path(spark, data_dir, out_dir):
    return f"{out_dir.rstrip('/')}/model" if out_dir else output_dir(spark, "model", data_dir)


def train_model(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                params: ForestParams | None = None, ws: Workspace | None = None) -> DataFrame:
    """Fit the calibrated model on the model rows, save it, return feature importances."""
    rows = training_rows(spark, data_dir, ws)
    model = DebrisFlowModel(params).fit(rows)
    model.save(_model_path(spark, data_dir, out_dir))
    return model.importance_table(spark)


def probabilities(spark: SparkSession, data_dir: str, model: DebrisFlowModel | None = None) -> DataFrame:
    """Calibrated probability and prediction of every feature row.

    Without a model, one is fitted on the labelled model rows first.
    """
    ws = Workspace(spark, data_dir)
    model = model or DebrisFlowModel().fit(training_rows(spark, data_dir, ws), importances=False)
    return model.predict_proba(spread(ws.feature_table)).select("fire_id", "huc12", "debris_flow_prob", "debris_flow_pred")


def cross_validate(spark: SparkSession, data_dir: str, params: ForestParams | None = None) -> DataFrame:
    """Leave-one-parent-unit-out metrics pooled over all held-out rows."""
    metrics, _ = spatial_cv(training_rows(spark, data_dir), parent_unit(F.col("huc12")), params)
    return metrics


def data_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order-independent fingerprint of the model rows."""
    return fingerprint(training_rows(spark, data_dir), len(MODEL_FEATURES))


def validate(spark: SparkSession, data_dir: str, out_dir: str | None = None,
             params: ForestParams | None = None) -> DataFrame:
    """One metrics row: pooled CV metrics, in-sample counts and AP, fingerprint.

    Writes the metrics document as JSON and the in-sample ROC, PR and
    reliability tables (labelled ``in_sample``) next to it.
    """
    rows = training_rows(spark, data_dir)
    cv, _ = spatial_cv(rows, parent_unit(F.col("huc12")), params)
    model = DebrisFlowModel(params).fit(rows, importances=False)
    # Written once: the counts and every curve read it.
    pairs = cut_lineage(model.predict_proba(spread(rows)).select(F.col("debris_flow").alias("y"),
                                                                 F.col("debris_flow_prob").alias("p")))
    counts = M.confusion_counts(pairs).select(*[F.col(c).cast("int").alias(c) for c in
                                                ("true_positive", "false_positive", "false_negative",
                                                 "true_negative")])
    ap = M.average_precision(pairs).select(round_half_even(F.col("average_precision"), 4)
                                           .alias("average_precision"))
    fp = fingerprint(rows, len(MODEL_FEATURES)).select("data_hash")
    sizes = rows.agg(F.count(F.lit(1)).cast("int").alias("n_samples"),
                     F.count_if(F.col("debris_flow") == 1).cast("int").alias("n_positive"))
    doc = cv.crossJoin(counts).crossJoin(ap).crossJoin(fp).crossJoin(sizes) \
        .withColumn("feature_columns", F.array(*[F.lit(f) for f in MODEL_FEATURES]))
    base = out_dir.rstrip("/") if out_dir else output_dir(spark, "validation", data_dir)
    doc = doc.select("auc_roc", "brier_score", "f1", "ece", "n_folds", "true_positive", "false_positive",
                     "false_negative", "true_negative", "average_precision", "data_hash", "n_samples",
                     "n_positive", "feature_columns")
    doc.coalesce(1).write.mode("overwrite").json(f"{base}/metrics")
    for name, curve in (("roc_curve", M.roc_curve(pairs)), ("pr_curve", M.pr_curve(pairs)),
                        ("reliability_curve", M.reliability_curve(pairs))):
        curve.withColumn("sample", F.lit("in_sample")).write.mode("overwrite").parquet(f"{base}/{name}")
    return spark.read.json(f"{base}/metrics", schema=doc.schema)


def score_features(feats: DataFrame, model: DebrisFlowModel, weights: dict | None = None) -> DataFrame:
    """Feature rows with model probability, hazard score, tier and prediction.

    Probabilities are written once to the shared checkpoint folder, so every
    forest sees a row once however often the scaling reads it.
    """
    scored = cut_lineage(model.predict_proba(spread(feats)).select(*feats.columns, "debris_flow_prob", "debris_flow_pred"))
    hazard = hazard_index(scored, weights=weights)
    return hazard.select(*[c for c in hazard.columns if c != "debris_flow_pred"], "debris_flow_pred")


def batch_scoring(spark: SparkSession, data_dir: str, out_dir: str | None = None,
                  model_path: str | None = None, params: ForestParams | None = None) -> DataFrame:
    """Score every feature row with a saved model and write the table per fire.

    Without ``model_path``, a model is trained with ``params`` and saved first.
    """
    ws = Workspace(spark, data_dir)
    if model_path is None:
        train_model(spark, data_dir, out_dir, params, ws)
        model_path = _model_path(spark, data_dir, out_dir)
    model = DebrisFlowModel.load(spark, model_path)
    scored = score_features(ws.feature_table, model).select(
        "fire_id", "huc12", "debris_flow_prob", "debris_flow_pred", "hazard_score", "risk_tier")
    path = f"{out_dir.rstrip('/')}/scores" if out_dir else output_dir(spark, "scores", data_dir)
    scored.write.mode("overwrite").partitionBy("fire_id").parquet(path)
    return spark.read.schema("huc12 STRING, debris_flow_prob DOUBLE, debris_flow_pred INT, "
                             "hazard_score DOUBLE, risk_tier STRING, fire_id BIGINT").parquet(path) \
        .select("fire_id", "huc12", "debris_flow_prob", "debris_flow_pred", "hazard_score", "risk_tier")
