import math

from pyspark.sql import functions as F

from basketry.operators import cleaning as cl
from basketry.operators import defects as dq
from basketry.plans import inputs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_selection_ignores_partitioning(spark, tiny_dir):
    raw = inputs.raw_lines(spark, tiny_dir)
    a = dq.inject_nulls(raw.repartition(3), frac=0.05, seed=9)
    b = dq.inject_nulls(raw.repartition(11), frac=0.05, seed=9)
    assert _rows(a) == _rows(b)


def test_inject_duplicates_laws(spark, tiny_dir):
    raw = inputs.raw_lines(spark, tiny_dir)
    n = raw.count()
    frac = 0.05
    out = dq.inject_duplicates(raw, frac=frac, seed=1)
    extra = out.count() - n
    assert abs(extra - frac * n) <= 4 * math.sqrt(frac * n) + 5
    assert out.exceptAll(raw).distinct().subtract(raw).count() == 0          # every row is an input row
    per_row = out.groupBy(*raw.columns).count().join(
        raw.groupBy(*raw.columns).count().withColumnRenamed("count", "orig"), raw.columns)
    assert per_row.filter(F.col("count") > 2 * F.col("orig")).count() == 0  # at most one extra per copy
    assert _rows(dq.inject_duplicates(raw, frac=0.0)) == _rows(raw)


def test_hot_group_of_copies_is_split(spark):
    # One line repeated 3,000 times stands for a group of copies holding a third of the rows.
    rows = [(1, "C1", None, "P1", "Books", 1, 1.0, "N")] * 3000 + \
           [(i, "C2", None, "P2", "Toys", 1, 2.0, "S") for i in range(6000)]
    df = spark.createDataFrame(rows, "order_id long, customer_id string, order_date date, product_id string, "
                                     "category string, quantity int, unit_price double, region string")
    numbered = dq.number_copies(df, chunk=256)
    hot = numbered.filter(F.col("customer_id") == "C1")
    assert hot.count() == 3000 and hot.select(dq.COPY).distinct().count() == 3000
    flips = dq.inject_sign_flips(df, frac=0.1, seed=4)
    flipped = flips.filter((F.col("customer_id") == "C1") & (F.col("quantity") < 0))
    assert abs(flipped.count() - 300) <= 4 * math.sqrt(300) + 5


def test_rewrite_laws(spark, tiny_dir):
    raw = inputs.raw_lines(spark, tiny_dir)
    out = dq.inject_outliers(raw, frac=0.05, factor=75.0, seed=2)
    assert out.count() == raw.count()
    changed = out.exceptAll(raw)
    assert changed.filter(F.col("unit_price").isNull()).count() == 0
    flips = dq.inject_sign_flips(raw, frac=0.05, seed=2)
    assert _rows(flips.select(F.abs("quantity"))) == _rows(raw.select(F.abs("quantity")))
    noisy = dq.inject_text_noise(raw, frac=0.2, seed=2)
    a = _rows(cl.standardize_category(noisy).select("category"))
    b = _rows(cl.standardize_category(raw).select("category"))
    assert a == b
    nulls = dq.inject_nulls(raw, frac=0.05, seed=2)
    assert _rows(nulls.drop("region")) == _rows(raw.drop("region"))


def test_shuffle_rows(spark, tiny_dir):
    raw = inputs.raw_lines(spark, tiny_dir)
    out = dq.shuffle_rows(raw, seed=5)
    keys = [r.shuffle_key for r in out.collect()]
    assert keys == sorted(keys)
    assert _rows(out.drop("shuffle_key")) == _rows(raw)
    again = dq.shuffle_rows(raw.repartition(5), seed=5)
    assert _rows(again) == _rows(out)
