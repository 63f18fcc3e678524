import math

import numpy as np
import pandas as pd
from basketry.operators import ranking as rk
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def scored(spark, scores, labels):
    rows = [(int(y), float(s), int(s > 0.5)) for s, y in zip(scores, labels)]
    return spark.createDataFrame(rows, "label int, score double, prediction int")


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_global_row_number_matches_sort(spark):
    rng = np.random.default_rng(0)
    vals = rng.integers(0, 5, 3000)  # heavy ties: the tie-break column decides
    df = spark.createDataFrame(pd.DataFrame({"id": [f"k{i:05d}" for i in range(3000)], "v": vals}))
    out = rk.global_row_number(df, [F.col("v"), F.col("id")], "rn", num_partitions=7).collect()
    expected = {k: i + 1 for i, (v, k) in enumerate(sorted(zip(vals, [f"k{i:05d}" for i in range(3000)])))}
    assert all(r.rn == expected[r.id] for r in out)


def test_quantile_bin_formula(spark):
    df = spark.createDataFrame([(r, 7) for r in range(1, 8)] + [(1, 1)], "r long, n long")
    bins = [x[0] for x in df.select(rk.quantile_bin(F.col("r"), F.col("n"))).collect()]
    assert bins == [1, 1, 2, 3, 4, 5, 5, 1]


def test_exact_median(spark):
    df = spark.createDataFrame([(None if x is None else float(x),) for x in [5, 1, 3, 2, 100, None]], "x double")
    assert rk.exact_median(df, "x") == 3.0
    df2 = spark.createDataFrame([(float(x),) for x in [1, 2, 3, 4]], "x double")
    assert rk.exact_median(df2, "x") == 2.5


def test_median_where_most_values_are_equal(spark):
    rows = spark.createDataFrame([(0.0,)] * 50 + [(float(v),) for v in range(1, 51)] + [(None,)], "v double")
    assert rk.exact_median(rows, "v") == 0.5
    assert rk.exact_median(rows.where("v > 0"), "v") == 25.5
    assert rk.exact_median(rows.where("v is null"), "v") is None
