"""Churn model jobs over a data folder.

The panel is written once per application to the shared checkpoint folder,
so the many model fits read materialised rows instead of re-running cleaning
and feature building.
"""

from __future__ import annotations

import hashlib
import os
from concurrent.futures import ThreadPoolExecutor

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.operators import churn as ch
from basketry.operators import metrics as ev
from basketry.operators import panel as pn
from basketry.plans import inputs
from basketry.plans.customers import current_customer_features, panel_table
from basketry.plans.segments import customer_segments
from basketry.session import checkpoint_root
from basketry.sources.files import path_exists, read_json_document, write_json_document


ROWS_PER_PARTITION = 100_000
_GRID_MEMO: dict[tuple, list[dict]] = {}


class PanelSplits:
    """The churn panel of a data folder with its temporal split, materialised once.

    The checkpointed panel is repartitioned by its size (about 100,000 rows per
    partition): iterative model fits run many small jobs, and a task per
    hundred thousand rows keeps both the per-task overhead and the task size
    in check as the panel grows.
    """

    def __init__(self, spark: SparkSession, data_dir: str):
        self.key = (spark.sparkContext.applicationId, os.path.abspath(data_dir),
                    inputs.source_version(spark, data_dir))
        checkpoint_root(spark)
        self.plan = pn.plan_snapshots(inputs.clean_lines(spark, data_dir))
        panel = panel_table(spark, data_dir)
        n = panel.count()
        panel = panel.repartition(max(1, -(-n // ROWS_PER_PARTITION)), "customer_id")
        self.splits = pn.temporal_split(panel).cache()
        self.rows = pn.with_split(panel, self.splits).cache()
        self.train = self.rows.filter(F.col("split") == "train")
        self.val = self.rows.filter(F.col("split") == "validation")
        self.test = self.rows.filter(F.col("split") == "test")


_PANELS: dict[tuple, PanelSplits] = {}


def panel_splits(spark: SparkSession, data_dir: str) -> PanelSplits:
    """The materialised panel of a data folder, built once per application and source version."""
    key = (spark.sparkContext.applicationId, os.path.abspath(data_dir), inputs.source_version(spark, data_dir))
    if key not in _PANELS:
        _PANELS[key] = PanelSplits(spark, data_dir)
    return _PANELS[key]


def run_dir(spark: SparkSession, data_dir: str) -> str:
    """Folder for the saved champion and metrics document of a data folder's training run."""
    source = repr((os.path.abspath(data_dir), inputs.source_version(spark, data_dir)))
    tag = hashlib.sha1(source.encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "churn-runs", tag)


def churn_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = panel_splits(spark, data_dir)
    prep = ch.fit_preprocessor(ps.train)
    return ch.preprocess(ps.rows, prep).select("customer_id", "T0", "split", "features")


def balanced_class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    return ch.class_weights(panel_splits(spark, data_dir).train)


def majority_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = panel_splits(spark, data_dir)
    return ch.majority_baseline(ps.train, ps.test)


def _fit_and_score(spark: SparkSession, data_dir: str, family: str, params: dict) -> DataFrame:
    ps = panel_splits(spark, data_dir)
    prep = ch.fit_preprocessor(ps.train)
    model = ch.fit_candidate(ps.train, prep, family, params)
    return ch.scored_rows(model, ps.test)


def churn_logistic_regression(spark: SparkSession, data_dir: str, C: float = 1.0) -> DataFrame:
    return _fit_and_score(spark, data_dir, "logistic_regression", {"C": C})


def churn_random_forest(spark: SparkSession, data_dir: str, trees: int = 200, depth: int | None = 6,
                        ) -> DataFrame:
    return _fit_and_score(spark, data_dir, "random_forest", {"n_estimators": trees, "max_depth": depth})


def churn_gradient_boosting(spark: SparkSession, data_dir: str, rounds: int = 150, rate: float = 0.1,
                            depth: int = 3) -> DataFrame:
    return _fit_and_score(spark, data_dir, "gradient_boosting",
                          {"n_estimators": rounds, "learning_rate": rate, "max_depth": depth})


def _grid_frame(spark: SparkSession, results: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        [(r["family"], r["candidate"], ch.params_text(r["params"]), r["val_roc_auc"], r["selected"])
         for r in results],
        "family string, candidate int, params string, val_roc_auc double, selected boolean")


def _grid(spark: SparkSession, ps: PanelSplits) -> list[dict]:
    """Grid-search results for a panel, computed once per application and data folder."""
    if ps.key not in _GRID_MEMO:
        _GRID_MEMO[ps.key] = ch.grid_search(ps.train, ps.val, ch.fit_preprocessor(ps.train),
                                            parallelism=len(ch.FAMILIES))
    return [dict(r) for r in _GRID_MEMO[ps.key]]


def validation_grid_search(spark: SparkSession, data_dir: str) -> DataFrame:
    ps = panel_splits(spark, data_dir)
    return _grid_frame(spark, _grid(spark, ps))


def _refit(ps: PanelSplits, results: list[dict], select_on: str = "test"):
    """Refit each family's selected candidate on train + validation; score test once."""
    train_val = ps.rows.filter(F.col("split") != "test")
    prep = ch.fit_preprocessor(train_val)
    selected = [r for r in results if r.get("selected")]

    def refit(r):
        model = ch.fit_candidate(train_val, prep, r["family"], r["params"])
        return r, model, ch.score(model, ps.test).cache()

    with ThreadPoolExecutor(max_workers=len(ch.FAMILIES)) as pool:
        fitted = list(pool.map(refit, selected))
    scores = ch.eval_frames({r["family"]: scored for r, _, scored in fitted})
    measured = {m["model"]: m for m in ev.metrics_by_model(scores).collect()}
    rows, models = [], {}
    for r, model, scored in fitted:
        m = measured[r["family"]]
        rows.append({"family": r["family"], "params": ch.params_text(r["params"]),
                     "val_roc_auc": ch.round4(r["val_roc_auc"]),
                     **{k: m[k] for k in ("roc_auc", "pr_auc", "precision", "recall", "f1")}})
        models[r["family"]] = (model, scored, prep)
    champion = ch.pick_champion(rows, select_on)
    for row in rows:
        row["is_champion"] = row["family"] == champion
    return rows, models, champion


REFIT_SCHEMA = ("family string, params string, val_roc_auc double, roc_auc double, pr_auc double, "
                "precision double, recall double, f1 double, is_champion boolean")


def refit_and_champion(spark: SparkSession, data_dir: str, select_on: str = "test") -> DataFrame:
    ps = panel_splits(spark, data_dir)
    rows, _, _ = _refit(ps, _grid(spark, ps), select_on)
    cols = [c.split()[0] for c in REFIT_SCHEMA.split(", ")]
    return spark.createDataFrame([tuple(r[c] for c in cols) for r in rows], REFIT_SCHEMA)


RESULT_SCHEMA = ("model string, roc_auc double, pr_auc double, precision double, recall double, f1 double, "
                 "val_roc_auc double, best_params string, is_champion boolean")


def train_churn_models(spark: SparkSession, data_dir: str, out_dir: str, select_on: str = "test") -> DataFrame:
    """Full training run: grid search, refit, champion; saves the model and metrics document."""
    ps = panel_splits(spark, data_dir)
    rows, models, champion = _refit(ps, _grid(spark, ps), select_on)
    base = ch.majority_baseline(ps.train, ps.test).first().asDict()
    out = [(ch.BASELINE, base["roc_auc"], base["pr_auc"], base["precision"], base["recall"], base["f1"],
            None, None, False)]
    for r in rows:
        out.append((r["family"], r["roc_auc"], r["pr_auc"], r["precision"], r["recall"], r["f1"],
                    r["val_roc_auc"], r["params"], r["is_champion"]))
    model, scored, prep = models[champion]
    model.write().overwrite().save(os.path.join(out_dir, "champion"))
    spark.createDataFrame([(champion, prep.feature_names())], "family string, features array<string>") \
        .coalesce(1).write.mode("overwrite").json(os.path.join(out_dir, "champion_info"))
    sizes = {r["split"]: r["n"] for r in ps.rows.groupBy("split").agg(F.count(F.lit(1)).alias("n")).collect()}
    test_t0 = ps.splits.filter(F.col("split") == "test").agg(F.min("T0"), F.max("T0")).first()
    curves = ev.roc_curves(ch.eval_frames({family: s for family, (_, s, _) in models.items()}))
    curves.write.mode("overwrite").parquet(os.path.join(out_dir, "roc_curves"))
    cm = ev.confusion_matrix(ch.eval_frame(scored)).collect()
    report = ev.classification_report(ch.eval_frame(scored)).collect()
    document = {
        "history_days": pn.HISTORY_DAYS, "horizon_days": ps.plan.horizon, "stride_days": ps.plan.stride,
        "n_snapshots": ps.plan.count if ps.splits is None else ps.splits.count(),
        "champion": champion,
        "split_rows": {"train": sizes.get("train", 0), "validation": sizes.get("validation", 0),
                       "test": sizes.get("test", 0)},
        "test_period": {"start": str(test_t0[0]), "end": str(test_t0[1])},
        "overall_churn_rate": ps.rows.agg(F.avg(ch.LABEL)).first()[0],
        "results": [dict(zip(["model", "roc_auc", "pr_auc", "precision", "recall", "f1", "val_roc_auc",
                              "best_params", "is_champion"], r)) for r in out],
        "confusion_matrix": [r.asDict() for r in cm],
        "classification_report": [r.asDict() for r in report],
    }
    write_json_document(spark, document, os.path.join(out_dir, "churn_model_metrics.json"))
    for _, table, _ in models.values():
        table.unpersist()
    return spark.createDataFrame(out, RESULT_SCHEMA)


def churn_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    return train_churn_models(spark, data_dir, run_dir(spark, data_dir))


def ensure_trained(spark: SparkSession, data_dir: str) -> str:
    out_dir = run_dir(spark, data_dir)
    if not path_exists(spark, os.path.join(out_dir, "churn_model_metrics.json")):
        train_churn_models(spark, data_dir, out_dir).collect()
    return out_dir


def score_churn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Churn probability of every current customer from the saved champion."""
    model = PipelineModel.load(os.path.join(ensure_trained(spark, data_dir), "champion"))
    current = current_customer_features(spark, data_dir)
    scored = ch.score(model, current.withColumn(ch.LABEL, F.lit(0)))
    return scored.select("customer_id", F.col("score").alias("churn_probability"),
                         F.col("prediction").alias("predicted_churn"))


def churn_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    out_dir = ensure_trained(spark, data_dir)
    model = PipelineModel.load(os.path.join(out_dir, "champion"))
    info = spark.read.json(os.path.join(out_dir, "champion_info")).first()
    pairs = ch.feature_importance(model, info["features"], 12)
    return spark.createDataFrame([(i + 1, n, v) for i, (n, v) in enumerate(pairs)],
                                 "rank int, feature string, importance double")


def churn_model_roc_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points of every trained model on the test rows, kept with the training run."""
    return spark.read.parquet(os.path.join(ensure_trained(spark, data_dir), "roc_curves"))


def churn_risk_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean predicted churn risk and predicted churners of every named customer segment."""
    segments = customer_segments(spark, data_dir).select("customer_id", "segment")
    return score_churn(spark, data_dir).join(segments, "customer_id").groupBy("segment").agg(
        F.count("*").alias("customers"), F.avg("churn_probability").alias("mean_churn_probability"),
        F.sum("predicted_churn").cast("bigint").alias("predicted_churners"))


CHURN_DOCUMENT_SCHEMA = T.StructType([
    T.StructField("champion", T.StringType()),
    T.StructField("test_period", T.StructType([T.StructField("start", T.StringType()),
                                               T.StructField("end", T.StringType())])),
    T.StructField("results", T.ArrayType(T.StructType([
        T.StructField("model", T.StringType()), T.StructField("roc_auc", T.DoubleType()),
        T.StructField("pr_auc", T.DoubleType()), T.StructField("precision", T.DoubleType()),
        T.StructField("recall", T.DoubleType()), T.StructField("f1", T.DoubleType()),
        T.StructField("val_roc_auc", T.DoubleType()), T.StructField("best_params", T.StringType()),
        T.StructField("is_champion", T.BooleanType())]))),
])


def read_churn_document(spark: SparkSession, path: str) -> DataFrame:
    return read_json_document(spark, path, CHURN_DOCUMENT_SCHEMA)
