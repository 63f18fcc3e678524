"""Churn classifiers on the point-in-time panel, evaluated out of time.

Preprocessing statistics come from training rows only; the saved
``PipelineModel`` carries them with the model. Logistic regression is Spark's;
forests and boosted trees come from ``operators/trees``, where one fit serves many
candidates. Only model parameters and one-row metrics reach the driver.
"""

from __future__ import annotations

import json
import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import reduce

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, SQLTransformer, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import round_half_away
from basketry.operators import metrics as ev
from basketry.operators.trees import Boosting, fit_boosted, fit_forest
from basketry.schemas import CHURN_CATEGORICAL_FEATURES, CHURN_NUMERIC_FEATURES

FAMILIES = ("logistic_regression", "random_forest", "gradient_boosting")
BASELINE = "baseline_majority_class"
LABEL = "future_churn"
MAX_TREE_DEPTH = 30  # stands for "unlimited" depth
FIT_TASKS_PER_CORE = 2  # of a pass over the rows in logistic regression


def candidate_grid() -> list[tuple[str, int, dict]]:
    """The 18 candidates in their fixed order: (family, index within family, params)."""
    grid = []
    for i, c in enumerate((0.01, 0.1, 1.0, 10.0)):
        grid.append(("logistic_regression", i, {"C": c}))
    i = 0
    for trees in (200, 400):
        for depth in (6, 10, None):
            grid.append(("random_forest", i, {"n_estimators": trees, "max_depth": depth}))
            i += 1
    i = 0
    for rounds in (150, 300):
        for rate in (0.05, 0.1):
            for depth in (2, 3):
                grid.append(("gradient_boosting", i, {"n_estimators": rounds, "learning_rate": rate,
                                                      "max_depth": depth}))
                i += 1
    return grid


def params_text(params: dict) -> str:
    return json.dumps(params)


@dataclass
class Preprocessor:
    """Training-fitted z-scores of the numerics and one-hot levels of the categoricals, as pipeline ``stages``."""
    stages: list

    def feature_names(self) -> list[str]:
        levels = self.stages[1].labelsArray
        return CHURN_NUMERIC_FEATURES + [f"{c}_{v[1:] if v[0] == '0' else None}" for c, found in zip(CHURN_CATEGORICAL_FEATURES, levels) for v in found]


def fit_preprocessor(train: DataFrame) -> Preprocessor:
    """Means and population deviations of the numerics and sorted levels (null last) of the categoricals.

    Levels are kept as an index table and encoded as sparse vectors, so thousands of
    them cost no more per row than one. One that training lacks gives zeros.
    """
    stats = train.agg(*[F.avg(c).alias(f"m_{c}") for c in CHURN_NUMERIC_FEATURES],
                      *[F.stddev_pop(c).alias(f"s_{c}") for c in CHURN_NUMERIC_FEATURES]).first()
    numerics = [f"(CAST({c} AS DOUBLE) - ({float(stats[f'm_{c}'] or 0.0)!r}D)) / ({float(stats[f's_{c}'] or 0.0) or 1.0!r}D) AS _z_{c}"
                for c in CHURN_NUMERIC_FEATURES]
    # '1' sorts after every level, which begin with '0'.
    levels = [f"coalesce(concat('0', {c}), '1') AS _level_{c}" for c in CHURN_CATEGORICAL_FEATURES]
    named = lambda kind: [f"_{kind}_{c}" for c in CHURN_CATEGORICAL_FEATURES]
    stages = [SQLTransformer(statement=f"SELECT *, {', '.join(numerics + levels)} FROM __THIS__")]
    keyed = stages[0].transform(train)
    stages.append(StringIndexer(inputCols=named("level"), outputCols=named("index"), stringOrderType="alphabetAsc", handleInvalid="keep").fit(keyed))
    stages.append(OneHotEncoder(inputCols=named("index"), outputCols=named("hot")).fit(stages[1].transform(keyed)))
    stages.append(VectorAssembler(inputCols=[*(f"_z_{c}" for c in CHURN_NUMERIC_FEATURES), *named("hot")], outputCol="features"))
    return Preprocessor(stages)


def with_features(rows: DataFrame, prep: Preprocessor) -> DataFrame:
    """Rows with their feature vector (``features``)."""
    return PipelineModel(stages=prep.stages).transform(rows.drop("features")).select(*(c for c in rows.columns if c != "features"), "features")


def preprocess(rows: DataFrame, prep: Preprocessor) -> DataFrame:
    """Rows with their feature array (``features``)."""
    return with_features(rows, prep).withColumn("features", vector_to_array("features"))


def class_weights(train: DataFrame) -> DataFrame:
    """Per class present: row count and the balancing weight ``n / (2·n_c)``."""
    counts = train.groupBy(F.col(LABEL).cast("int").alias(LABEL)).agg(F.count(F.lit(1)).alias("rows"))
    total = counts.agg(F.sum("rows").alias("_n"))
    return counts.crossJoin(total).select(LABEL, F.col("rows").cast("bigint"),
                                          (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("weight"))


def with_weights(train: DataFrame) -> DataFrame:
    """Training rows that have a class, with its weight in ``weight``.

    The weights (two classes at most) are part of the expression: a join would
    broadcast them again in every query on the result.
    """
    weights = [(r[LABEL], r["weight"]) for r in class_weights(train).collect() if r[LABEL] is not None]
    own = F.lit(None).cast("double")
    for label, weight in weights:
        own = F.when(F.col(LABEL).cast("int") == label, F.lit(weight)).otherwise(own)
    return train.withColumn("weight", own).where(F.col("weight").isNotNull())


def fit_logistic(rows: DataFrame, C: float):
    """Class-balanced logistic regression that minimises ``C·Σ w·loss + |b|²/2``.

    Spark minimises ``Σ w·loss / Σw + regParam·|b|²/2``, so ``regParam = 1 / (C·Σw)``.
    The fit passes over the rows hundreds of times, and each task reports to the driver
    every time. There are therefore as many tasks as keep all cores busy, whatever the size of the table.
    """
    weighted = with_weights(rows.withColumn("label", F.col(LABEL).cast("double")))
    weighted = weighted.coalesce(FIT_TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism)
    weight_sum = float(weighted.agg(F.sum("weight")).first()[0])
    return LogisticRegression(featuresCol="features", labelCol="label", weightCol="weight",
                              regParam=1.0 / (C * weight_sum), elasticNetParam=0.0,
                              standardization=False, fitIntercept=True, maxIter=1000, tol=1e-10).fit(weighted)


def _forest(rows: DataFrame, trees: int, depth: int | None):
    return fit_forest(rows, LABEL, F.xxhash64("customer_id", "T0"), trees, depth or MAX_TREE_DEPTH)


def fit_candidate(train: DataFrame, prep: Preprocessor, family: str, params: dict) -> PipelineModel:
    """Preprocessing and one candidate fitted on ``train`` (classes are balanced for all but boosting)."""
    rows = with_features(train, prep)
    if family == "logistic_regression":
        model = fit_logistic(rows, params["C"])
    elif family == "random_forest":
        model = _forest(rows, params["n_estimators"], params["max_depth"])
    elif family == "gradient_boosting":
        settings = Boosting(params["n_estimators"], params["learning_rate"], params["max_depth"])
        model = fit_boosted(rows, LABEL, [settings], logistic=True)[0]
    else:
        raise ValueError(f"unknown model family {family!r}")
    return PipelineModel(stages=[*prep.stages, model])


def score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Rows with ``score`` (probability of class 1) and ``prediction`` (score above 0.5)."""
    out = model.transform(rows.drop("features", "label", "weight", "prediction", "probability",
                                    "rawPrediction"))
    p1 = vector_to_array(F.col("probability"))[1]
    return out.withColumn("score", p1).withColumn("prediction", (F.col("score") > 0.5).cast("int"))


def scored_rows(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Test-row output: customer_id, T0, future_churn, score, prediction."""
    return score(model, rows).select("customer_id", "T0", F.col(LABEL).cast("int").alias(LABEL),
                                     "score", "prediction")


def eval_frame(scored: DataFrame) -> DataFrame:
    return scored.select(F.col(LABEL).cast("int").alias("label"), "score", "prediction")


def majority_baseline(train: DataFrame, test: DataFrame) -> DataFrame:
    """Most frequent training class (0 on a tie) predicted for every test row."""
    counts = train.agg(F.count_if(F.col(LABEL) == 1).alias("_p"), F.count_if(F.col(LABEL) == 0).alias("_n"))
    majority = counts.select(F.when(F.col("_p") > F.col("_n"), 1).otherwise(0).alias("majority_class"))
    preds = test.crossJoin(majority).select(F.col(LABEL).cast("int").alias("label"),
                                            F.col("majority_class").alias("prediction"))
    c = preds.agg(F.count_if((F.col("label") == 1) & (F.col("prediction") == 1)).alias("tp"),
                  F.count_if((F.col("label") == 0) & (F.col("prediction") == 1)).alias("fp"),
                  F.count_if(F.col("label") == 1).alias("pos"), F.count(F.lit(1)).alias("n"))
    precision = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(0.0)
    recall = F.when(F.col("pos") > 0, F.col("tp") / F.col("pos")).otherwise(0.0)
    f1 = F.when(precision + recall > 0, 2 * precision * recall / (precision + recall)).otherwise(0.0)
    return majority.crossJoin(c).select(
        F.lit(BASELINE).alias("model"), F.col("majority_class").cast("int"),
        F.lit(0.5).alias("roc_auc"),
        round_half_away(F.when(F.col("n") > 0, F.col("pos") / F.col("n")), 4).alias("pr_auc"),
        round_half_away(precision, 4).alias("precision"), round_half_away(recall, 4).alias("recall"),
        round_half_away(f1, 4).alias("f1"))


def exact_auc(scored: DataFrame) -> float | None:
    return ev.roc_auc(eval_frame(scored)).first()["roc_auc"]


def candidate_scores(train: DataFrame, val: DataFrame, family: str, candidates: list[dict]) -> DataFrame:
    """``candidate`` (its place in ``candidates``), ``label`` and ``score`` of the validation rows; both tables have ``features``.

    The largest forest contains all others: fewer trees are its first ones, and a
    shallower tree is a deeper one cut off. Boosted models of fewer rounds are the
    first trees of longer ones, and all of them grow together.
    """
    label = F.col(LABEL).cast("int").alias("label")
    if family == "logistic_regression":
        models = [fit_logistic(train, p["C"]) for p in candidates]
        return reduce(DataFrame.union, [m.transform(val).select(F.lit(k).alias("candidate"), label, vector_to_array("probability")[1].alias("score"))
                                        for k, m in enumerate(models)])
    if family == "random_forest":
        cuts = [(p["n_estimators"], p["max_depth"] or MAX_TREE_DEPTH) for p in candidates]
        model = _forest(train, max(n for n, _ in cuts), max(d for _, d in cuts))
        parts = {model: dict(enumerate(cuts))}
    else:
        kinds = sorted({(p["learning_rate"], p["max_depth"]) for p in candidates})
        own = [{k: p["n_estimators"] for k, p in enumerate(candidates) if (p["learning_rate"], p["max_depth"]) == kind} for kind in kinds]
        models = fit_boosted(train, LABEL, [Boosting(max(o.values()), *kind) for o, kind in zip(own, kinds)], logistic=True)
        parts = {m: {k: (rounds, kind[1]) for k, rounds in o.items()} for m, o, kind in zip(models, own, kinds)}
    found = []
    for model, cuts in parts.items():
        scored = val.select(label, model.scores(val, list(cuts.values())).alias("scores"))
        each = F.array(*(F.struct(F.lit(k).alias("candidate"), F.col("scores")[i].alias("score")) for i, k in enumerate(cuts)))
        found.append(scored.select("label", F.inline(each)).select("candidate", "label", "score"))
    return reduce(DataFrame.union, found)


def grid_search(train: DataFrame, val: DataFrame, prep: Preprocessor,
                grid: list[tuple[str, int, dict]] | None = None, parallelism: int = 4) -> list[dict]:
    """Fit every candidate on ``train`` and score its exact ROC-AUC on ``val``.

    Families are fitted side by side, each in as few fits as it needs, and one query
    ranks the scores of all candidates. Returns one dict per candidate with
    ``selected`` set on each family's best (the earliest candidate on a tie).
    """
    grid = grid or candidate_grid()
    train, val = with_features(train, prep).cache(), with_features(val, prep).cache()
    families = {f: [g for g in grid if g[0] == f] for f in dict.fromkeys(g[0] for g in grid)}
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        scored = list(pool.map(lambda f: candidate_scores(train, val, f, [p for _, _, p in families[f]]), families))
    scores = reduce(DataFrame.union, [s.withColumn("family", F.lit(f)) for f, s in zip(families, scored)]).cache()
    found = {(r["family"], families[r["family"]][r["candidate"]][1]): r["roc_auc"]
             for r in ev.roc_auc(scores, ["family", "candidate"]).collect()}
    for table in (scores, train, val):
        table.unpersist()
    results = [{"family": f, "candidate": i, "params": p, "val_roc_auc": found.get((f, i))} for f, i, p in grid]
    for fam in families:
        rows = [r for r in results if r["family"] == fam]
        best = max(rows, key=lambda r: (-math.inf if r["val_roc_auc"] is None else r["val_roc_auc"],
                                        -r["candidate"]))
        for r in rows:
            r["selected"] = r is best
    return results


def round4(x: float | None) -> float | None:
    if x is None:
        return None
    return math.copysign(math.floor(abs(x) * 10000 + 0.5) / 10000, x)


def eval_frames(scored: dict[str, DataFrame]) -> DataFrame:
    """The evaluation rows of several models, told apart by ``model``."""
    return reduce(DataFrame.union, [eval_frame(s).withColumn("model", F.lit(name)) for name, s in scored.items()])


def pick_champion(rows: list[dict], select_on: str = "test") -> str:
    """Family with the highest rounded test ROC-AUC (or validation), the earliest family on a tie."""
    key = "roc_auc" if select_on == "test" else "val_roc_auc"
    order = {f: i for i, f in enumerate(FAMILIES)}
    cands = [r for r in rows if r.get(key) is not None]
    best = max(cands, key=lambda r: (r[key], -order[r["family"]]))
    return best["family"]


def feature_importance(model: PipelineModel, names: list[str], top: int = 12) -> list[tuple[str, float]]:
    """Normalised tree importances, or absolute coefficients for a linear model; largest first."""
    est = model.stages[-1]
    if hasattr(est, "featureImportances"):
        vals = [float(v) for v in est.featureImportances.toArray()]
    else:
        vals = [abs(float(v)) for v in est.coefficients.toArray()]
    pairs = sorted(zip(names, vals), key=lambda p: (-p[1], p[0]))
    return pairs[:top]
