from pyspark.sql import functions as F

from basketry.operators import cleaning as cl
from builders import raw_lines


def test_cleaning_and_its_report(spark):
    repeated = (21, "K4", "2023-05-02", "G9", "Garden", 4, 2.5, "West")
    raw = raw_lines(spark, [
        repeated, repeated, repeated,
        (22, "K5", "2023-05-03", "M1", "  musIC", -3, 12.0, None),
        (23, "K5", "2023-05-04", "G9", "garden  ", 2, 3.0, "East"),
    ])
    clean = [(r.category, r.region, r.is_return, r.quantity, r.line_revenue)
             for r in cl.clean_transactions(raw).orderBy("order_id").collect()]
    assert clean == [("Garden", "West", False, 4, 10.0), ("Music", "Unknown", True, 3, -36.0), ("Garden", "East", False, 2, 6.0)]
    report = cl.cleaning_report(raw)
    assert report.schema.simpleString() == cl.REPORT_SCHEMA.simpleString()
    found = report.first()
    assert (found.rows_in, found.rows_out, found.duplicates_removed, found.pct_removed) == (5, 3, 2, 40.0)
    assert (found.negative_quantity_rows_fixed, found.nulls_filled, found.outliers_capped) == (1, {"region": 1}, 0)


def test_capping_case(spark):
    prices = [10.0, 11.0, 12.0, 13.0, 1000.0, None]
    raw = raw_lines(spark, [(i, "C1", "2024-01-01", "P1", "Books", 1, p, "N") for i, p in enumerate(prices)])
    fences = cl.cap_outliers_report(raw).first()
    assert (fences.q1, fences.q3, fences.lower_fence, fences.upper_fence) == (11.0, 13.0, 5.0, 19.0)
    assert fences.outliers_capped == 1
    clean = {r.order_id: r.unit_price for r in cl.clean_transactions(raw).collect()}
    assert clean[4] == 19.0 and clean[5] is None and clean[0] == 10.0


def test_title_case_runs(spark):
    texts = ["e-books", "3d art", "HOME & KITCHEN", "\ttoys", "Board Games ", "E-READERS  ",
             "   kitchenware        ", None, ""]
    raw = raw_lines(spark, [(i, "C1", "2024-01-01", "P1", t, 1, 1.0, "N") for i, t in enumerate(texts)])
    out = {r.order_id: r.category for r in cl.standardize_category(raw).collect()}
    assert [out[i] for i in range(len(texts))] == [
        "E-Books", "3D Art", "Home & Kitchen", "Toys", "Board Games", "E-Readers", "Kitchenware", None, ""]
    # standardising twice changes nothing
    again = {r.order_id: r.category for r in cl.standardize_category(cl.standardize_category(raw)).collect()}
    assert again == out


def test_dedup_keeps_case_and_null_differences(spark):
    raw = raw_lines(spark, [
        (1, "C1", "2024-01-01", "P1", "Books", 1, 10.0, None),
        (1, "C1", "2024-01-01", "P1", "Books", 1, 10.0, None),
        (1, "C1", "2024-01-01", "P1", "books", 1, 10.0, None),
        (1, "C1", "2024-01-01", "P1", "Books", -1, 10.0, None),
    ])
    assert cl.dedup_exact(raw).count() == 3


def test_lines_are_grouped_only_after_their_shuffle(spark):
    raw = raw_lines(spark, [(1, "C1", "2024-01-01", "P1", "Books", 1, 10.0, None)])
    plan = cl.count_copies(raw)._jdf.queryExecution().executedPlan().toString()
    grouping, shuffled = plan.split("Exchange")
    assert "Aggregate" in grouping and "Aggregate" not in shuffled


def test_orphans_partition_the_lines(spark, tiny_dir):
    from basketry.plans import inputs
    raw = inputs.raw_lines(spark, tiny_dir)
    orphans = cl.orphan_order_lines(raw, inputs.customers(spark, tiny_dir), inputs.products(spark, tiny_dir))
    known_c = inputs.customers(spark, tiny_dir).select("customer_id")
    known_p = inputs.products(spark, tiny_dir).select("product_id")
    matched = raw.join(known_c, "customer_id", "left_semi").join(known_p, "product_id", "left_semi")
    assert orphans.count() + matched.count() == raw.count()
    assert set(r[0] for r in orphans.select("reason").distinct().collect()) <= {
        "unknown_customer", "unknown_product", "unknown_customer_and_product"}


def test_approx_fences_rank_error(spark, tiny_dir):
    from basketry.plans import inputs
    raw = inputs.raw_lines(spark, tiny_dir)
    approx = cl.approx_price_fences(raw).first()
    prices = sorted(r[0] for r in cl.dedup_exact(raw).select("unit_price").collect() if r[0] is not None)
    n = len(prices)
    for q, p in ((approx.q1, 0.25), (approx.q3, 0.75)):
        ranks = [i for i, v in enumerate(prices) if v == q]
        assert ranks and min(abs(i - p * (n - 1)) for i in ranks) <= 0.01 * n
    outside = sum(1 for v in prices if v < approx.lower_fence or v > approx.upper_fence)
    assert approx.outliers_capped == outside
    assert approx.iqr == approx.q3 - approx.q1


def test_split_orphans_writes_quarantine_and_keeps_matches(spark, tiny_dir, tmp_path):
    from basketry.plans import inputs
    raw = inputs.raw_lines(spark, tiny_dir)
    custs, prods = inputs.customers(spark, tiny_dir), inputs.products(spark, tiny_dir)
    kept = cl.split_orphans(raw, custs, prods, str(tmp_path / "quarantine"))
    quarantined = spark.read.parquet(str(tmp_path / "quarantine"))
    assert kept.count() + quarantined.count() == raw.count()
    assert kept.join(custs.select("customer_id"), "customer_id", "left_anti").count() == 0


def test_interpolated_quartiles_and_an_export_without_prices(spark):
    lines = lambda prices: raw_lines(spark, [(i, "C1", "2024-01-01", "P1", "Books", 1, p, "N") for i, p in enumerate(prices)])
    found = cl.cap_outliers_report(lines([4.0, 1.0, 1.0, 1.0, 9.0, 2.0])).first()
    assert (found.q1, found.q3) == (1.0, 3.5) and found.outliers_capped == 0
    for prices in ([], [None, None]):
        found = cl.cap_outliers_report(lines(prices)).first()
        assert found.q1 is None and found.upper_fence is None and found.outliers_capped == 0
        assert cl.cleaning_report(lines(prices)).first().rows_in == len(prices)
