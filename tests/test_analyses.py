import os

from pyspark.sql import functions as F

from basketry.operators import analyses as an
from basketry.plans import inputs
from builders import clean_lines


def test_approx_actives_within_bounds(spark, data_root):
    for folder in ("sf0.001", "sf0.01"):
        clean = inputs.clean_lines(spark, os.path.join(data_root, folder))
        approx = {r.month: r for r in an.approx_monthly_active_customers(clean).collect()}
        exact = {r.month: r for r in an.monthly_revenue_trend(clean).collect()}
        assert set(approx) == set(exact)
        for m, e in exact.items():
            for a_val, e_val in ((approx[m].approx_active_customers, e.active_customers),
                                 (approx[m].approx_orders, e.orders)):
                if e_val <= 100:
                    assert a_val == e_val
                else:
                    assert abs(a_val - e_val) <= 0.05 * e_val


def test_growth_skips_missing_months_and_zero(spark):
    rows = [
        (1, "A", "2024-01-10", "P1", "Books", 1, 10.0, "N", False),
        (2, "A", "2024-03-10", "P1", "Books", 2, 10.0, "N", False),   # February has no purchases
        (3, "B", "2024-03-11", "P1", "Books", 1, 0.0, "N", False),
        (4, "B", "2024-04-11", "P1", "Books", 1, 0.0, "N", False),    # revenue 0
        (5, "B", "2024-05-11", "P1", "Books", 1, 5.0, "N", False),
        (6, "B", "2024-05-12", "P1", "Books", 1, 5.0, "N", True),     # returns never count
    ]
    out = {r.month: r for r in an.monthly_revenue_trend(clean_lines(spark, rows)).collect()}
    assert out["2024-01"].mom_growth_pct is None
    assert out["2024-03"].mom_growth_pct == 100.0
    assert out["2024-04"].mom_growth_pct == -100.0
    assert out["2024-05"].mom_growth_pct is None
    assert out["2024-05"].revenue == 5.0 and out["2024-03"].orders == 2


def test_top_customers_decile_and_rank(spark):
    rows = [(i, f"C{i:02d}", "2024-01-01", "P1", "Books", 1, float(100 - (i // 2)), "N", False)
            for i in range(23)]
    top = an.top_customers_by_revenue_rank(clean_lines(spark, rows)).collect()
    assert len(top) == 20
    assert [r.revenue_rank for r in top[:4]] == [1, 1, 3, 3]
    # 23 customers: the first 3 deciles hold 3 rows, the rest 2.
    assert [r.revenue_decile for r in top] == [1, 1, 1, 2, 2, 2, 3, 3, 3, 4, 4, 5, 5, 6, 6, 7, 7, 8, 8, 9]
