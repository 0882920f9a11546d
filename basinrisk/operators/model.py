"""Debris-flow model: training rows, calibrated random forest, cross-validation.

The model is three (forest, calibrator) pairs: the rows are split into three
label-stratified folds; for each fold a forest is fitted on the other two and
a calibrator on the fold's forest scores. Probabilities are the mean of the
three calibrated scores.

Trees are independent, so tasks grow them side by side: each takes the rows of one
forest and some of its trees. Where a forest has more rows than a task should hold
(``ForestParams.task_rows``), MLlib fits it over distributed rows instead.
"""

from __future__ import annotations

import json
import uuid
import warnings
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from basinrisk.functions import platt
from basinrisk.functions.forest import Forest, grow
from basinrisk.operators import metrics as M
from basinrisk.operators.ordering import row_index
from basinrisk.session import checkpoint_dir, ship_package
from basinrisk.sources import read_if_there

# Model features, in model order.
MODEL_FEATURES = ("pct_high_severity", "mean_dnbr", "slope_p90", "slope_p75", "slope_mean",
                  "tri_mean", "elevation_range", "max_accum_24h_mm", "max_accum_72h_mm",
                  "precip_exceedance_flag", "burn_area_km2")
KEYS = ("fire_id", "huc12")
MIN_PER_CLASS = 3
#: Tasks that share the trees of one forest.
TREE_PARTS = 8
NODE_ARRAYS = {"roots": np.int64, "feature": np.int64, "threshold": np.float64, "left": np.int64, "chance": np.float64,
               "importances": np.float64}
FOREST_SCHEMA = "forest INT, part INT, depth INT, " + ", ".join(f"{name} BINARY" for name in NODE_ARRAYS)


def feature_array(df: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Add ``features``: the model features as doubles, NULL and absent ones as 0."""
    missing = [f for f in features if f not in df.columns]
    if missing:
        warnings.warn(f"features {missing} are absent and count as 0", stacklevel=2)
    cols = [F.coalesce(F.col(f).cast("double"), F.lit(0.0)) if f in df.columns else F.lit(0.0)
            for f in features]
    return df.withColumn("features", F.array(*cols))


def training_set(features: DataFrame, labels: DataFrame) -> DataFrame:
    """Feature rows with their label; unlabelled pairs count as negatives."""
    lab = labels.select(*KEYS, F.col("debris_flow").alias("_label"))
    joined = feature_array(features).join(lab, list(KEYS), "left")
    return joined.select(*KEYS, "features",
                         F.coalesce(F.col("_label"), F.lit(0)).cast("int").alias("debris_flow"),
                         F.col("_label").isNotNull().alias("labeled"))


def stratified_folds(rows: DataFrame, n_folds: int = 3, label: str = "debris_flow") -> DataFrame:
    """Add ``fold``: within each label, rows ordered by key get fold ⌊n_folds · i / n⌋.

    Positions come from a distributed running count, not a per-label window.
    """
    indexed = row_index(rows, [F.col(label), F.col("fire_id"), F.col("huc12")], "_pos")
    sizes = rows.groupBy(label).agg(F.count(F.lit(1)).alias("_n"))
    # one row per label value: a tiny window and a broadcast join
    starts = sizes.withColumn("_start", F.coalesce(F.sum("_n").over(
        Window.orderBy(label).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    out = indexed.join(F.broadcast(starts), label)
    return out.withColumn("fold", F.floor(F.lit(n_folds) * (F.col("_pos") - F.col("_start"))
                                          / F.col("_n")).cast("int")) \
        .drop("_pos", "_n", "_start")


@dataclass
class ForestParams:
    n_estimators: int = 500
    max_depth: int = 8
    min_samples_leaf: int = 5
    seed: int = 42
    calibration: str = "sigmoid"
    n_folds: int = 3
    max_bins: int = 32
    task_rows: int = 2_000_000


def _forest(params: ForestParams) -> RandomForestClassifier:
    return RandomForestClassifier(
        featuresCol="_vec", labelCol="_y", numTrees=params.n_estimators, maxDepth=params.max_depth,
        minInstancesPerNode=params.min_samples_leaf, seed=params.seed, impurity="gini",
        featureSubsetStrategy="sqrt", bootstrap=True, subsamplingRate=1.0, maxBins=params.max_bins,
        maxMemoryInMB=1024)


def _vectors(rows: DataFrame, label: str | None = "debris_flow") -> DataFrame:
    out = rows.withColumn("_vec", array_to_vector(F.col("features")))
    if label:
        out = out.withColumn("_y", F.col(label).cast("double"))
    return out


def forest_scores(model: Forest | RandomForestClassificationModel, df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the forest's mean probability of class 1."""
    if isinstance(model, Forest):
        ship_package(df.sparkSession)

        @F.pandas_udf("double")
        def score(features: pd.Series) -> pd.Series:
            return pd.Series(model.score(np.stack(features)) if len(features) else [], dtype="float64")

        return df.withColumn(name, score("features"))
    m = model.copy()
    m.setProbabilityCol(f"_pr_{name}").setRawPredictionCol(f"_raw_{name}") \
        .setPredictionCol(f"_pd_{name}")
    out = m.transform(df)
    return out.withColumn(name, vector_to_array(F.col(f"_pr_{name}"))[1]) \
        .drop(f"_pr_{name}", f"_raw_{name}", f"_pd_{name}")


def _grow(rows: pd.DataFrame, trees: range, params: ForestParams) -> Forest:
    """Trees over rows in key order, so that partitions don't matter."""
    rows = rows.sort_values(list(KEYS))
    return grow(np.stack(rows["features"]), rows["debris_flow"].to_numpy() == 1, trees, params.seed, params.max_depth,
                params.min_samples_leaf, params.max_bins)


def _forest_row(forest: Forest) -> dict:
    return {"depth": forest.depth} | {name: getattr(forest, name).astype(kind).tobytes() for name, kind in NODE_ARRAYS.items()}


def _read_forest(rows: list) -> Forest:
    """The forest whose parts are in ``rows``."""
    return Forest.join(Forest(depth=r["depth"], **{name: np.frombuffer(r[name], kind) for name, kind in NODE_ARRAYS.items()})
                       for r in sorted(rows, key=lambda r: r["part"]))


def grow_forests(rows: DataFrame, params: ForestParams, numbers: list[int]) -> list[Forest]:
    """Forest ``k`` for each of ``numbers``, learned from the rows whose ``fold`` isn't ``k``."""
    ship_package(rows.sparkSession)
    tasks = F.explode(F.array(*[F.struct(F.lit(k).alias("forest"), F.lit(part).alias("part"))
                                for k in numbers for part in range(TREE_PARTS)]))

    def some_trees(key: tuple, learned: pd.DataFrame) -> pd.DataFrame:
        forest = _grow(learned, range(key[1], params.n_estimators, TREE_PARTS), params)
        return pd.DataFrame([{"forest": key[0], "part": key[1]} | _forest_row(forest)])

    parts = (rows.select(*KEYS, "features", "debris_flow", "fold", tasks.alias("_task"))
             .select("*", "_task.*").where("fold != forest")
             .repartition(len(numbers) * TREE_PARTS, "forest", "part").groupBy("forest", "part")
             .applyInPandas(some_trees, FOREST_SCHEMA).collect())
    return [_read_forest([r for r in parts if r["forest"] == k]) for k in numbers]


def fit_forest(rows: DataFrame, params: ForestParams | None = None) -> Forest | RandomForestClassificationModel:
    params = params or ForestParams()
    if rows.count() <= params.task_rows:
        return grow_forests(rows.withColumn("fold", F.lit(-1)), params, [0])[0]
    return _forest(params).fit(_vectors(rows))


def fit_sigmoid(df: DataFrame, score: str = "score", label: str = "debris_flow",
                max_steps: int = 100, tol: float = 1e-12) -> tuple[float, float]:
    """Platt scaling with smoothed targets; returns (a, b) of q = 1 / (1 + exp(a·s + b)).

    Targets are (P + 1) / (P + 2) for positives and 1 / (N + 2) for negatives.
    The unregularised cross-entropy is minimised by Newton's method with step
    halving; every iteration is one distributed aggregate of the gradient,
    Hessian and loss over the rows. Raises if ``max_steps`` don't reach the minimum.
    """
    counts = df.agg(F.count_if(F.col(label) == 1).alias("P"), F.count_if(F.col(label) == 0).alias("N")).first()
    n_pos, n_neg = counts["P"], counts["N"]
    t_pos, t_neg = platt.smoothed_targets(n_pos, n_neg)
    # Rows with equal (score, label) share one term: aggregate them once.
    data = df.select(F.col(score).cast("double").alias("s"),
                     F.when(F.col(label) == 1, F.lit(t_pos)).otherwise(F.lit(t_neg)).alias("t")) \
        .groupBy("s", "t").agg(F.count(F.lit(1)).cast("double").alias("w")).persist()

    def stats(a, b):
        f = F.lit(a) * F.col("s") + F.lit(b)
        q = F.lit(1.0) / (F.lit(1.0) + F.exp(f))
        # log(1 + e^f) computed stably
        softplus = F.when(f > 0, f + F.log1p(F.exp(-f))).otherwise(F.log1p(F.exp(f)))
        r = data.agg(
            F.sum(F.col("w") * (F.col("t") - q) * F.col("s")).alias("ga"),
            F.sum(F.col("w") * (F.col("t") - q)).alias("gb"),
            F.sum(F.col("w") * q * (1 - q) * F.col("s") * F.col("s")).alias("haa"),
            F.sum(F.col("w") * q * (1 - q) * F.col("s")).alias("hab"),
            F.sum(F.col("w") * q * (1 - q)).alias("hbb"),
            F.sum(F.col("w") * (softplus - (F.lit(1.0) - F.col("t")) * f)).alias("loss")).first()
        return r

    try:
        return platt.minimise(stats, n_pos, n_neg, max_steps, tol)
    finally:
        data.unpersist()


def sigmoid(score_col, a: float, b: float):
    return F.lit(1.0) / (F.lit(1.0) + F.exp(F.lit(a) * score_col + F.lit(b)))


def calibrate_sigmoid(rows: DataFrame, score: str = "score", label: str = "debris_flow") -> DataFrame:
    """Rows with ``calibrated`` = sigmoid fit of their score, plus a and b."""
    a, b = fit_sigmoid(rows, score, label)
    return rows.select(*KEYS, F.col(score).alias("score"),
                       sigmoid(F.col(score), a, b).alias("calibrated"),
                       F.lit(a).alias("a"), F.lit(b).alias("b"))


def fit_isotonic(df: DataFrame, score: str = "score", label: str = "debris_flow") -> IsotonicRegressionModel:
    """Monotone fit of labels on scores (pool adjacent violators, MLlib)."""
    return IsotonicRegression(featuresCol="_s", labelCol="_l", predictionCol="_iso", isotonic=True) \
        .fit(df.select(F.col(score).cast("double").alias("_s"), F.col(label).cast("double").alias("_l")))


def calibrate_isotonic(rows: DataFrame, score: str = "score", label: str = "debris_flow") -> DataFrame:
    model = fit_isotonic(rows, score, label)
    out = model.transform(rows.withColumn("_s", F.col(score).cast("double")))
    return out.select(*KEYS, F.col(score).alias("score"), F.col("_iso").alias("calibrated"))


class DebrisFlowModel:
    """Calibrated random forest over the eleven model features."""

    def __init__(self, params: ForestParams | None = None, **kwargs):
        self.params = params or ForestParams(**kwargs)
        self.forests: list[Forest | RandomForestClassificationModel] = []
        self.calibrators: list = []
        self.importances: list[tuple[str, float]] | None = None
        self.feature_columns = MODEL_FEATURES

    @property
    def fitted(self) -> bool:
        return bool(self.forests)

    def _require_fitted(self):
        if not self.fitted:
            raise RuntimeError("model is not fitted; call fit() or load() first")

    def fit(self, rows: DataFrame, importances: bool = True) -> "DebrisFlowModel":
        """Fit on training rows (keys, ``features`` array, ``debris_flow``)."""
        p = self.params
        counts = rows.agg(F.count_if(F.col("debris_flow") == 1).alias("P"),
                          F.count_if(F.col("debris_flow") == 0).alias("N")).first()
        if counts["P"] < MIN_PER_CLASS or counts["N"] < MIN_PER_CLASS:
            raise ValueError(f"need at least {MIN_PER_CLASS} rows of each class, got "
                             f"{counts['P']} positive and {counts['N']} negative")
        if p.calibration not in ("sigmoid", "isotonic"):
            raise ValueError("calibration must be 'sigmoid' or 'isotonic'")
        data = _vectors(stratified_folds(rows, p.n_folds)).persist()

        small = counts["P"] + counts["N"] <= p.task_rows

        def fold(k):
            forest = grown[k] if small else _forest(p).fit(data.where(F.col("fold") != k))
            held = forest_scores(forest, data.where(F.col("fold") == k), "score")
            cal = fit_sigmoid(held) if p.calibration == "sigmoid" else fit_isotonic(held)
            return forest, cal

        def full_importances():
            if small:
                return grown[p.n_folds].importances / max(grown[p.n_folds].importances.sum(), 1e-300)
            return _forest(p).fit(data).featureImportances.toArray()

        try:
            data.count()
            grown = grow_forests(data, p, list(range(p.n_folds + importances))) if small else []
            # Folds are independent: their MLlib jobs are submitted concurrently.
            with ThreadPoolExecutor(max_workers=p.n_folds + 1) as pool:
                futures = [pool.submit(fold, k) for k in range(p.n_folds)]
                full = pool.submit(full_importances) if importances else None
                fitted = [f.result() for f in futures]
                if full is not None:
                    self.importances = [(f, float(v)) for f, v in zip(self.feature_columns, full.result())]
            forests = [f for f, _ in fitted]
            calibrators = [c for _, c in fitted]
        finally:
            data.unpersist()
        self.forests, self.calibrators = forests, calibrators
        return self

    def _calibrated(self, df: DataFrame, k: int, name: str) -> DataFrame:
        scored = forest_scores(self.forests[k], df, "_raw")
        cal = self.calibrators[k]
        if isinstance(cal, tuple):
            return scored.withColumn(name, sigmoid(F.col("_raw"), *cal)).drop("_raw")
        iso = cal.copy()
        iso.setFeaturesCol("_raw").setPredictionCol(name)
        return iso.transform(scored).drop("_raw")

    def predict_proba(self, df: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Add ``debris_flow_prob`` (mean calibrated probability) and ``debris_flow_pred``."""
        self._require_fitted()
        base = df if "features" in df.columns else feature_array(df, self.feature_columns)
        out = _vectors(base, label=None)
        names = []
        for k in range(len(self.forests)):
            out = self._calibrated(out, k, f"_cal{k}")
            names.append(f"_cal{k}")
        prob = sum((F.col(n) for n in names[1:]), F.col(names[0])) / F.lit(float(len(names)))
        return out.withColumn("debris_flow_prob", prob) \
            .withColumn("debris_flow_pred", (F.col("debris_flow_prob") >= F.lit(threshold)).cast("int")) \
            .drop("_vec", *names)

    def importance_table(self, spark: SparkSession) -> DataFrame:
        """(feature, importance, rank): rank 1 is the largest, ties by name."""
        self._require_fitted()
        if self.importances is None:
            raise RuntimeError("importances were not computed")
        df = spark.createDataFrame(self.importances, "feature STRING, importance DOUBLE")
        return df.withColumn("rank", F.row_number().over(
            Window.orderBy(F.col("importance").desc(), F.col("feature"))).cast("int"))

    def save(self, path: str) -> None:
        """Write forests, calibrators and every parameter under ``path``."""
        self._require_fitted()
        spark = SparkSession.getActiveSession()
        meta = {"params": asdict(self.params), "feature_columns": list(self.feature_columns),
                "importances": self.importances, "grown": isinstance(self.forests[0], Forest),
                "calibrators": [list(c) if isinstance(c, tuple) else None for c in self.calibrators]}
        spark.createDataFrame([(json.dumps(meta),)], "meta STRING").coalesce(1) \
            .write.mode("overwrite").text(f"{path}/meta")
        for k, forest in enumerate(self.forests):
            if isinstance(forest, Forest):
                spark.createDataFrame([{"forest": k, "part": 0} | _forest_row(forest)], FOREST_SCHEMA) \
                    .write.mode("overwrite").parquet(f"{path}/forest_{k}")
            else:
                forest.write().overwrite().save(f"{path}/forest_{k}")
            if not isinstance(self.calibrators[k], tuple):
                self.calibrators[k].write().overwrite().save(f"{path}/calibrator_{k}")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "DebrisFlowModel":
        meta = json.loads(spark.read.text(f"{path}/meta").first()[0])
        model = cls(ForestParams(**meta["params"]))
        model.feature_columns = tuple(meta["feature_columns"])
        model.importances = [tuple(x) for x in meta["importances"]] if meta["importances"] else None
        model.forests = [_read_forest(spark.read.parquet(f"{path}/forest_{k}").collect()) if meta.get("grown")
                         else RandomForestClassificationModel.load(f"{path}/forest_{k}")
                         for k in range(len(meta["calibrators"]))]
        model.calibrators = [tuple(c) if c is not None else
                             IsotonicRegressionModel.load(f"{path}/calibrator_{k}")
                             for k, c in enumerate(meta["calibrators"])]
        return model


def _round4(col):
    from basinrisk.functions.numeric import round_half_even
    return round_half_even(col, 4)


def held_out_schema(rows: DataFrame) -> str:
    """Columns of held-out predictions: the keys as in ``rows``, label ``y``, probability ``p``."""
    keys = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in KEYS)
    return f"{keys}, y INT, p DOUBLE, fold INT"


def held_out_probabilities(rows: DataFrame, groups: DataFrame, params: ForestParams) -> DataFrame:
    """Probabilities of the rows of each group by a calibrated model of all other rows.

    ``rows`` have their ``_group``; ``groups`` holds (``model``, ``_out``), a number for each
    group to leave out. A task fits the whole model of one group, so a model costs no Spark job.
    """
    ship_package(rows.sparkSession)
    n_models = groups.count()
    pairs = rows.join(F.broadcast(groups)).select("model", *KEYS, "features", "debris_flow",
                                                  F.col("_group").eqNullSafe(F.col("_out")).alias("out"))
    # Folds are stratified by label within each model.
    learned = stratified_folds(pairs.where(~F.col("out")).withColumn("_label", 2 * F.col("model") + F.col("debris_flow")),
                               params.n_folds, "_label")

    def fit_and_score(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        own, others = group[group["fold"] < 0], group[group["fold"] >= 0]
        total = np.zeros(len(own))
        for k in range(params.n_folds):
            forest = _grow(others[others["fold"] != k], range(params.n_estimators), params)
            held = others[others["fold"] == k]
            a, b = platt.fit_arrays(forest.score(np.stack(held["features"])), held["debris_flow"].to_numpy() == 1)
            total += 1 / (1 + np.exp(a * forest.score(np.stack(own["features"])) + b))
        return own[list(KEYS)].assign(y=own["debris_flow"], p=total / params.n_folds, fold=key[0])

    return (learned.drop("_label").unionByName(pairs.where("out").withColumn("fold", F.lit(-1)))
            .repartition(n_models, "model").groupBy("model").applyInPandas(fit_and_score, held_out_schema(rows)))


def spatial_cv(rows: DataFrame, group=None, params: ForestParams | None = None,
               path: str | None = None, at_once: int | None = None) -> tuple[DataFrame, DataFrame]:
    """Leave one group out; pool the held-out probabilities; score them once.

    ``group`` is a column expression (default: each row its own group).
    Returns (metrics row, pooled predictions). Each fold refits and
    recalibrates a full model; the list of groups is small metadata.

    Predictions are written after every ``at_once`` groups, to ``path`` or a new folder
    under the shared checkpoint folder. A run with the ``path`` of a stopped one over
    the same rows skips the groups that are done. Models are fitted in tasks, 128 at once,
    where a task can hold the rows, and by many short jobs, 4 at once, where it can't.
    """
    params = params or ForestParams()
    g = group if group is not None else F.concat_ws("|", F.col("fire_id").cast("string"), F.col("huc12"))
    data = rows.withColumn("_group", g).persist()
    spark = rows.sparkSession
    path = (path or f"{checkpoint_dir(spark).rstrip('/')}/held-out-{uuid.uuid4().hex}").rstrip("/")
    done = {r[0] for r in read_if_there(spark, f"{path}/_done", "fold INT").collect()}
    try:
        sizes = data.groupBy("_group").agg(F.count_if(F.col("debris_flow") == 1).alias("P"), F.count_if(F.col("debris_flow") == 0).alias("N")) \
            .orderBy("_group").collect()
        groups = [r["_group"] for r in sizes]
        n_pos, n_neg = sum(r["P"] for r in sizes), sum(r["N"] for r in sizes)
        in_tasks = n_pos + n_neg <= params.task_rows and params.calibration == "sigmoid"
        at_once = at_once or (128 if in_tasks else 4)

        def held_out(fold: int) -> DataFrame:
            model = DebrisFlowModel(params).fit(data.where(F.col("_group") != groups[fold]).drop("_group"), importances=False)
            return model.predict_proba(data.where(F.col("_group") == groups[fold])) \
                .select(*KEYS, F.col("debris_flow").alias("y"), F.col("debris_flow_prob").alias("p"), F.lit(fold).alias("fold"))

        todo = [fold for fold in range(len(groups)) if fold not in done]
        for fold in todo:
            left = n_pos - sizes[fold]["P"], n_neg - sizes[fold]["N"]
            if min(left) < MIN_PER_CLASS:
                raise ValueError(f"cannot fit the model without group {groups[fold]!r}: need at least {MIN_PER_CLASS} rows "
                                 f"of each class, got {left[0]} positive and {left[1]} negative")
        for first in range(0, len(todo), at_once):
            part = todo[first:first + at_once]
            if in_tasks:
                out = spark.createDataFrame([(fold, groups[fold]) for fold in part],
                                            f"model INT, _out {data.schema['_group'].dataType.simpleString()}")
                held = held_out_probabilities(data, out, params)
            else:
                with ThreadPoolExecutor(max_workers=at_once) as pool:
                    held = reduce(DataFrame.unionByName, pool.map(held_out, part))
            held.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("fold").parquet(path)
            spark.createDataFrame([(fold,) for fold in part], "fold INT").write.mode("append").parquet(f"{path}/_done")
        pairs = read_if_there(spark, path, held_out_schema(rows)).drop("fold")
    finally:
        data.unpersist()
    metrics = M.auc_roc(pairs).select(_round4(F.col("auc_roc")).alias("auc_roc")) \
        .crossJoin(M.brier_score(pairs).select(_round4(F.col("brier_score")).alias("brier_score"))) \
        .crossJoin(M.f1_score(pairs).select(_round4(F.col("f1")).alias("f1"))) \
        .crossJoin(M.expected_calibration_error(pairs).select(_round4(F.col("ece")).alias("ece"))) \
        .withColumn("n_folds", F.lit(len(groups)).cast("int"))
    return metrics, pairs
