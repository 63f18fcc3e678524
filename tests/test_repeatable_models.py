import numpy as np
from pyspark.sql import functions as F

from basketry import schemas
from basketry.operators import churn as ch


def test_forest_ignores_how_rows_are_stored(spark):
    spread = lambda k: (F.xxhash64("id", F.lit(k)) % 1000 / 100).cast("double")
    rows = spark.range(400).select(
        F.concat(F.lit("K"), "id").alias("customer_id"), F.lit("2023-01-01").cast("date").alias("T0"),
        *(spread(k).alias(c) for k, c in enumerate(schemas.CHURN_NUMERIC_FEATURES)),
        *(F.concat(F.lit("a, "), F.col("id") % 3).alias(c) for c in schemas.CHURN_CATEGORICAL_FEATURES),
        (F.xxhash64("id") % 2 == 0).cast("int").alias(ch.LABEL))
    scores = []
    for stored in (rows.repartition(3).orderBy("customer_id"), rows.repartition(5, "T0").orderBy(F.desc("customer_id"))):
        stored = stored.cache()
        model = ch.fit_candidate(stored, ch.fit_preprocessor(stored), "random_forest", {"n_estimators": 5, "max_depth": 4})
        scores.append({r.customer_id: r.score for r in ch.score(model, rows).collect()})
    assert scores[0] == scores[1]
