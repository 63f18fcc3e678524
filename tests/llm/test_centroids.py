import hashlib
import math

import numpy as np
import pytest

from basketry.llm import centroids as cn


def _expected(rows):
    """The same clustering, one vector and centroid at a time."""
    kept = [(i, [math.floor(256 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    by_hash = sorted((hashlib.sha256(f"2:{i}".encode()).hexdigest(), v) for i, v in kept if i is not None)
    at = [v for _, v in by_hash[:40]]
    gap = lambda v, c: sum((a - b) ** 2 for a, b in zip(v, c))
    nearest = lambda v: min((gap(v, c), k) for k, c in enumerate(at))
    for _ in range(5):
        own = [nearest(v)[1] for _, v in kept]
        for k in range(len(at)):
            mine = [v for (_, v), o in zip(kept, own) if o == k]
            if mine:
                at[k] = [sum(x) // len(mine) for x in zip(*mine)]
    found = [(i, *reversed(nearest(v))) for i, v in kept]
    sums = {k: sum(d for _, c, d in found if c == k) for _, k, _ in found}
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in at]
    return [(i, k, d, sums[k], sum(sums.values()), digest[k]) for i, k, d in found]


@pytest.mark.parametrize("count", [150, 12])
def test_equals_plain_loops(spark, tmp_path, count):
    rng = np.random.default_rng(count)
    vectors = rng.normal(size=(count, 64)).round(1).tolist()
    rows = list(enumerate(vectors)) + [(0, vectors[0]), (0, vectors[1]), (None, vectors[2]), (900, None), (901, [1.0] * 63),
                                       (902, [float("nan")] + [0.0] * 63), (903, [None] + [0.0] * 63), (904, [float("inf")] + [0.0] * 63)]
    table = spark.createDataFrame([(i, v, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster string")
    table.repartition(5).write.parquet(str(tmp_path / "embeddings.parquet"))
    found = cn.embedding_clusters(spark, str(tmp_path)).collect()
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, found), key=key) == sorted(_expected(rows), key=key)


def test_no_usable_vector(spark, tmp_path):
    spark.createDataFrame([(1, [1.0])], "vec_id long, embedding array<float>").write.parquet(str(tmp_path / "embeddings.parquet"))
    assert cn.embedding_clusters(spark, str(tmp_path)).collect() == []
