import datetime as dt

from pyspark.sql import functions as F

from basketry.operators import features as fe
from basketry.operators import panel as pn
from builders import clean_lines, customers, d

def test_current_features_by_hand(spark):
    lines = [
        (11, "K1", "2023-03-02", "G9", "Garden", 3, 4.0, "West", False),
        (12, "K1", "2023-06-10", "M1", "Music", 1, 30.0, "West", False),
        (12, "K1", "2023-06-10", "G9", "Garden", 2, 1.5, "West", False),
        (13, "K2", "2023-04-11", "M1", "Music", 2, 7.0, "East", False),
        (14, "K3", "2023-02-10", "B2", "Books", 1, 99.0, "East", False),
    ]
    accounts = [(k, "regular", "2022-10-05", "West") for k in ("K1", "K2", "K3")]
    found = fe.current_customer_features(clean_lines(spark, lines), customers(spark, accounts))
    first, second, third = found.orderBy("customer_id").collect()
    assert (first.frequency, first.monetary, first.avg_basket_value, first.n_categories, first.n_line_items) == (2, 45.0, 22.5, 2, 3)
    assert [r.recency_days for r in (first, second, third)] == [0, 60, 120]
    assert [(r.tenure_days, r.purchase_span_days) for r in (first, second, third)] == [(100, 100), (0, 60), (0, 120)]
    assert [round(r.purchase_rate, 9) for r in (first, second, third)] == [0.6, 0.5, 0.25]
    assert (first.spend_last_30d, second.spend_last_30d) == (33.0, 0.0)
    assert abs(first.spend_trend_ratio - 33 / 13.5) < 1e-9
    assert [r.is_churned for r in (first, second, third)] == [0, 0, 1]
    assert [(r.R_score, r.F_score, r.M_score, r.RFM_score) for r in (first, second, third)] == [(5, 5, 3, 13), (3, 1, 1, 5), (1, 3, 5, 9)]


def test_quintile_bins_of_seven(spark):
    lines = [(i, f"C{i}", "2024-01-01", "P1", "Books", 1, float(i + 1), "N", False) for i in range(7)]
    custs = [(f"C{i}", "t", "2023-01-01", "N") for i in range(7)]
    cur = fe.current_customer_features(clean_lines(spark, lines), customers(spark, custs))
    bins = [r.M_score for r in cur.orderBy("monetary").collect()]
    assert bins == [1, 1, 2, 3, 4, 5, 5]


def test_non_buyers_and_edges(spark):
    lines = [
        (1, "A", "2024-03-31", "P1", "Books", 1, 10.0, "N", False),    # 30 days before obs: not recent
        (2, "A", "2024-04-01", "P1", "Books", 1, 5.0, "N", False),     # 29 days before obs: recent
        (3, "R", "2024-04-10", "P1", "Books", 1, 7.0, "N", True),      # returns only
        (4, "L", "2024-05-01", "P1", "Books", 1, 9.0, "N", False),     # after obs
    ]
    custs = [("A", "t", "2024-01-01", "N"), ("R", "t", "2024-01-01", None), ("N", "t", "2024-02-01", "S"),
             ("L", "t", "2024-01-01", "N"), ("X", "t", "2024-06-01", "N")]
    rows = {r.customer_id: r for r in fe.customer_features_as_of(
        clean_lines(spark, lines), customers(spark, custs), "2024-04-30").collect()}
    assert set(rows) == {"A", "R", "N", "L"}  # X signs up later
    assert rows["A"].spend_last_30d == 5.0
    for c in ("R", "N", "L"):
        r = rows[c]
        assert (r.frequency, r.monetary, r.n_returns, r.return_rate, r.tenure_days) == (0, 0.0, 0, 0.0, 0)
        assert r.last_purchase is None and r.purchase_span_days is None
    assert rows["N"].recency_days == (d("2024-04-30") - d("2024-02-01")).days
    assert rows["R"].region is None


GAPS = [(n, "K7", day, "M1", "Music", 2, 6.5, "West", False)
        for n, day in enumerate(["2022-03-05", "2022-04-10", "2022-06-20", "2022-11-02", "2023-03-20"])]


def test_snapshots_see_only_the_past(spark):
    lines, accounts = clean_lines(spark, GAPS), customers(spark, [("K7", "regular", "2021-12-24", "West")])
    seen = fe.customer_features_as_of(lines, accounts, "2022-05-01").first()
    assert (seen.frequency, seen.recency_days, seen.monetary) == (2, 21, 26.0)
    panel = pn.churn_panel(lines, accounts, pn.plan_snapshots(lines)).orderBy("T0").collect()
    # On 2022-10-16 the last purchase is 118 days old, so the account isn't active.
    assert [(p.T0, p.frequency, p.recency_days, p.future_churn) for p in panel] == [
        (d("2022-09-01"), 3, 73, 0), (d("2022-11-30"), 4, 28, 1)]


def test_label_edges(spark):
    base = [(1, "C1", "2024-01-01", "P1", "Books", 1, 10.0, "N", False),
            (2, "C1", "2024-06-01", "P1", "Books", 1, 10.0, "N", False)]
    end = [(9, "C1", "2025-06-01", "P1", "Books", 1, 10.0, "N", True)]
    custs = customers(spark, [("C1", "t", "2023-01-01", "N")])
    for later, expected in (("2024-10-13", 0), ("2024-10-14", 1)):
        lines = clean_lines(spark, base + end + [(3, "C1", later, "P1", "Books", 1, 10.0, "N", False)])
        plan = pn.SnapshotPlan(first=d("2024-07-15"), count=1)
        row = pn.churn_panel(lines, custs, plan).first()
        assert row.future_churn == expected, later
    lines = clean_lines(spark, base + end + [(3, "C1", "2024-08-01", "P1", "Books", 1, 10.0, "N", True)])
    plan = pn.SnapshotPlan(first=d("2024-07-15"), count=1)
    assert pn.churn_panel(lines, custs, plan).first().future_churn == 1


def test_panel_labels_need_no_join(spark):
    lines = clean_lines(spark, GAPS)
    panel = pn.panel_rows(lines, customers(spark, [("K7", "regular", "2021-12-24", "West")]), pn.plan_snapshots(lines))
    assert "Join" not in panel._jdf.queryExecution().executedPlan().toString()


def test_snapshot_range_error(spark):
    lines = clean_lines(spark, GAPS[:2])
    try:
        pn.plan_snapshots(lines)
    except ValueError as exc:
        assert "snapshot" in str(exc)
    else:
        raise AssertionError("expected a ValueError")


def test_panel_equals_per_snapshot_features(spark, tiny_dir):
    from basketry.plans import inputs
    clean = inputs.clean_lines(spark, tiny_dir).cache()
    custs = inputs.customers(spark, tiny_dir)
    plan = pn.plan_snapshots(clean)
    rolling = pn.rolling_snapshot_features(clean, custs, plan).cache()
    for j in (0, plan.count // 2, plan.count - 1):
        t0 = plan.first + dt.timedelta(days=plan.stride * j)
        direct = fe.customer_features_as_of(clean, custs, t0)
        snap = rolling.filter(F.col("T0") == F.lit(t0)).drop("T0")
        assert snap.count() == direct.count()
        assert snap.exceptAll(direct).count() == 0 or _close(snap, direct)


def _close(a, b):
    ra = sorted(a.collect(), key=lambda r: r.customer_id)
    rb = sorted(b.collect(), key=lambda r: r.customer_id)
    for x, y in zip(ra, rb):
        for k in x.asDict():
            vx, vy = x[k], y[k]
            if isinstance(vx, float):
                assert abs(vx - vy) <= 1e-9 * max(1.0, abs(vx)), (k, vx, vy)
            else:
                assert vx == vy, (k, vx, vy)
    return True


def test_later_lines_do_not_change_a_snapshot(spark):
    lines = clean_lines(spark, GAPS)
    custs = customers(spark, [("K7", "regular", "2021-12-24", "West")])
    before = fe.customer_features_as_of(lines, custs, "2022-07-01").collect()
    extra = clean_lines(spark, GAPS + [(7, "K7", "2022-07-02", "B2", "Books", 5, 99.0, "East", False)])
    after = fe.customer_features_as_of(extra, custs, "2022-07-01").collect()
    assert before == after


def test_temporal_split_counts(spark):
    rows = [(d("2024-01-01") + dt.timedelta(days=30 * i), i % 2) for i in range(10) for _ in range(5)]
    panel = spark.createDataFrame(rows, "T0 date, future_churn int")
    split = pn.temporal_split(panel).collect()
    parts = [r.split for r in split]
    assert parts == ["train"] * 6 + ["validation"] * 2 + ["test"] * 2
    assert sum(r.rows for r in split) == 50


def test_temporal_split_embargo(spark):
    rows = [(d("2024-01-01") + dt.timedelta(days=45 * i), i % 2) for i in range(10)]
    panel = spark.createDataFrame(rows, "T0 date, future_churn int")
    parts = [r.split for r in pn.temporal_split(panel, embargo_days=90).collect()]
    assert parts == ["train"] * 5 + ["embargo", "validation", "embargo", "test", "test"]


def test_spend_beyond_64_bit_units(spark):
    lines = clean_lines(spark, [(n, "K1", "2023-01-01", "P", "Books", 1000, 5e9, "West", False) for n in range(4)])
    assert fe.current_customer_features(lines, customers(spark, [("K1", "t", "2022-01-01", "West")])).first().monetary == 2e13
