"""Models on small tables with a planted signal."""

import datetime as dt

import numpy as np
import pandas as pd
from pyspark.sql import functions as F

from basketry.operators import churn as ch
from basketry.schemas import CHURN_NUMERIC_FEATURES


def _panel(spark, n=1500, seed=0):
    rng = np.random.default_rng(seed)
    t0s = [dt.date(2024, 1, 1) + dt.timedelta(days=45 * i) for i in range(5)]
    rows = []
    for i in range(n):
        rate = rng.gamma(2.0, 0.5)
        churn = int(rng.random() < 1 / (1 + np.exp(3 * (rate - 0.8))))
        feats = {c: float(rng.normal()) for c in CHURN_NUMERIC_FEATURES}
        feats["purchase_rate"] = rate
        rows.append({"customer_id": f"C{i:05d}", "T0": t0s[i % 5], "future_churn": churn,
                     "value_tier": ["premium", "regular", None][i % 3], "region": ["N", "S"][i % 2],
                     "recency_days": 10, **feats})
    df = spark.createDataFrame(pd.DataFrame(rows))
    split = F.when(F.col("T0") <= F.lit(t0s[2]), "train").when(F.col("T0") == F.lit(t0s[3]), "validation") \
        .otherwise("test")
    return df.withColumn("split", split)


def test_every_family_beats_the_baseline(spark):
    rows = _panel(spark).cache()
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    prep = ch.fit_preprocessor(train)
    assert "recency_days" not in prep.feature_names()
    assert prep.feature_names()[-5:] == ["value_tier_premium", "value_tier_regular", "value_tier_None",
                                         "region_N", "region_S"]
    for family, params in (("logistic_regression", {"C": 1.0}),
                           ("random_forest", {"n_estimators": 30, "max_depth": 6}),
                           ("gradient_boosting", {"n_estimators": 20, "learning_rate": 0.1, "max_depth": 2})):
        model = ch.fit_candidate(train, prep, family, params)
        auc = ch.exact_auc(ch.score(model, test))
        assert auc > 0.6, (family, auc)
    base = ch.majority_baseline(train, test).first()
    assert base.roc_auc == 0.5 and base.majority_class == 0


def test_saved_model_scores_the_same(spark, tmp_path):
    from pyspark.ml import PipelineModel
    rows = _panel(spark, n=600, seed=1).cache()
    train, test = rows.filter("split = 'train'"), rows.filter("split = 'test'")
    model = ch.fit_candidate(train, ch.fit_preprocessor(train), "logistic_regression", {"C": 0.1})
    model.write().overwrite().save(str(tmp_path / "m"))
    again = PipelineModel.load(str(tmp_path / "m"))
    a = ch.score(model, test).select("customer_id", "score").orderBy("customer_id").collect()
    b = ch.score(again, test).select("customer_id", "score").orderBy("customer_id").collect()
    assert a == b


def test_class_weights_balance(spark):
    rows = _panel(spark, n=300, seed=2)
    w = {r.future_churn: r for r in ch.class_weights(rows).collect()}
    n = sum(r.rows for r in w.values())
    assert all(abs(r.rows * r.weight - n / 2) < 1e-9 for r in w.values())


def test_grid_order_and_champion_tie_break():
    grid = ch.candidate_grid()
    assert len(grid) == 18 and [g[0] for g in grid].count("gradient_boosting") == 8
    assert grid[4][2] == {"n_estimators": 200, "max_depth": 6} and grid[6][2]["max_depth"] is None
    rows = [{"family": "logistic_regression", "roc_auc": 0.7}, {"family": "random_forest", "roc_auc": 0.7},
            {"family": "gradient_boosting", "roc_auc": 0.69}]
    assert ch.pick_champion(rows) == "logistic_regression"


def test_grid_equals_separate_fits(spark):
    rows = _panel(spark, n=900, seed=3).cache()
    train, val = rows.filter("split = 'train'"), rows.filter("split = 'validation'")
    prep = ch.fit_preprocessor(train)
    boosted = lambda n, r, d: {"n_estimators": n, "learning_rate": r, "max_depth": d}
    grid = [("logistic_regression", 0, {"C": 0.01}), ("logistic_regression", 1, {"C": 1.0}),
            ("random_forest", 0, {"n_estimators": 5, "max_depth": 3}), ("random_forest", 1, {"n_estimators": 9, "max_depth": None}),
            ("gradient_boosting", 0, boosted(5, 0.1, 2)), ("gradient_boosting", 1, boosted(12, 0.1, 2)), ("gradient_boosting", 2, boosted(7, 0.3, 3))]
    found = ch.grid_search(train, val, prep, grid)
    assert [(r["family"], r["candidate"], r["params"]) for r in found] == grid
    for r in found:
        alone = ch.exact_auc(ch.score(ch.fit_candidate(train, prep, r["family"], r["params"]), val))
        assert abs(alone - r["val_roc_auc"]) < 1e-12, r
        rivals = [x for x in found if x["family"] == r["family"]]
        assert r["selected"] == (r is max(rivals, key=lambda x: (x["val_roc_auc"], -x["candidate"])))


def test_one_query_ranks_all_candidates(spark, monkeypatch):
    rows, ranked, steps = _panel(spark, n=300, seed=6), [], ch.ev.score_steps
    monkeypatch.setattr(ch.ev, "score_steps", lambda *args: ranked.append(args) or steps(*args))
    train, val = rows.filter("split = 'train'"), rows.filter("split != 'train'")
    found = ch.grid_search(train, val, ch.fit_preprocessor(train), [("logistic_regression", k, {"C": c}) for k, c in enumerate((0.01, 0.1, 1.0))])
    assert len(found) == 3 and len(ranked) == 1


def test_class_weights_need_no_join(spark):
    rows = spark.createDataFrame([("a", 0), ("b", 0), ("c", 0), ("d", 1), ("e", None)], "customer_id string, future_churn int")
    weighted = ch.with_weights(rows)
    assert {r.customer_id: r.weight for r in weighted.collect()} == {"a": 5 / 6, "b": 5 / 6, "c": 5 / 6, "d": 2.5}
    assert "Join" not in weighted._jdf.queryExecution().optimizedPlan().toString()


def test_thousands_of_levels(spark):
    rows = _panel(spark, n=300, seed=5).drop("region")
    levels = spark.range(20_000).select(F.format_string("r%05d", "id").alias("region"))
    train = rows.crossJoin(levels.limit(1)).unionByName(rows.limit(1).drop("region").crossJoin(levels))
    prep = ch.fit_preprocessor(train)
    names = prep.feature_names()
    assert len(names) == len(CHURN_NUMERIC_FEATURES) + 3 + 20_000 and names[-1] == "region_r19999"
    some = rows.limit(1).drop("region").crossJoin(spark.createDataFrame([("r00007",), ("unseen",), (None,)], "region string"))
    found = [[names[i] for i in r.features.indices if names[i].startswith("region")] for r in ch.with_features(some, prep).collect()]
    assert sorted(found) == [[], [], ["region_r00007"]]


def test_logistic_regression_reaches_the_stated_optimum(spark):
    rows = _panel(spark, n=900, seed=9).cache()
    train = rows.filter("split = 'train'")
    prep = ch.fit_preprocessor(train)
    C = 0.5
    model = ch.fit_candidate(train, prep, "logistic_regression", {"C": C})
    lr = model.stages[-1]
    b, c = lr.coefficients.toArray(), lr.intercept
    data = ch.with_weights(ch.preprocess(train, prep)).select("features", "weight", "future_churn").toPandas()
    X = np.vstack(data["features"].to_numpy())
    w = data["weight"].to_numpy()
    y = data["future_churn"].to_numpy()
    p = 1 / (1 + np.exp(-(X @ b + c)))
    grad_b = C * (w * (p - y)) @ X + b
    grad_c = C * np.sum(w * (p - y))
    assert np.abs(grad_b).max() < 1e-3 * max(1.0, np.abs(b).max())
    assert abs(grad_c) < 1e-3


def test_logistic_regression_takes_as_many_tasks_as_cores(spark):
    rows = _panel(spark, n=300, seed=5)
    rows = ch.with_features(rows, ch.fit_preprocessor(rows)).repartition(100).cache()
    context = spark.sparkContext
    context.setJobGroup("logistic-fit", "fit")
    ch.fit_logistic(rows, 0.001)
    context.setJobGroup("other", "other")
    tracker = context.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("logistic-fit") for s in tracker.getJobInfo(job).stageIds]
    passes = [s.numTasks for s in stages if s and s.name.startswith("treeAggregate")]
    assert passes and max(passes) <= ch.FIT_TASKS_PER_CORE * context.defaultParallelism < 100
