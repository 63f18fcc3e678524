"""Rolling point-in-time churn panel.

Snapshots T0 are spaced ``stride`` days apart. Instead of rescanning the log
once per snapshot, each line is assigned to the first snapshot that can see it;
lines are aggregated per (customer, snapshot) and turned into as-of values by
running sums, minima and maxima over each customer's snapshots. The label asks
for the first purchase after a snapshot, which the next snapshots know. Only the
30-day spend looks at another window; for that each line is
copied to the few snapshots whose window holds it. The work grows with the
lines plus customers × snapshots, never with lines × snapshots.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numeric import money_units
from basketry.operators.features import RECENT_SPEND_DAYS, finish_features
from basketry.schemas import FEATURE_COLUMNS

HISTORY_DAYS = 180
HORIZON_DAYS = 90
STRIDE_DAYS = 45
ELIGIBLE_RECENCY_DAYS = 90


@dataclass(frozen=True)
class SnapshotPlan:
    """The snapshot grid: T0_j = first + stride·j for j in [0, count)."""
    first: dt.date
    count: int
    stride: int = STRIDE_DAYS
    horizon: int = HORIZON_DAYS

    def t0(self, j: Column) -> Column:
        return F.date_add(F.lit(self.first), (j * self.stride).cast("int"))

    def days_from_first(self, d: Column) -> Column:
        return F.datediff(d, F.lit(self.first))


def plan_snapshots(clean: DataFrame, history: int = HISTORY_DAYS, horizon: int = HORIZON_DAYS,
                   stride: int = STRIDE_DAYS) -> SnapshotPlan:
    """Snapshot grid from the earliest and latest order date of all clean lines.

    The first T0 is ``min + history``; the last is at most ``max - horizon``.
    Raises ``ValueError`` when that range is empty.
    """
    lo_hi = clean.agg(F.min("order_date"), F.max("order_date")).first()
    if lo_hi is None or lo_hi[0] is None:
        raise ValueError("no clean lines: the snapshot date range is empty")
    lo = lo_hi[0] + dt.timedelta(days=history)
    hi = lo_hi[1] - dt.timedelta(days=horizon)
    if lo > hi:
        raise ValueError(
            f"no valid snapshot range: earliest T0 {lo} is after latest T0 {hi} "
            f"(history {history} and horizon {horizon} days need a longer log)")
    return SnapshotPlan(first=lo, count=(hi - lo).days // stride + 1, stride=stride, horizon=horizon)


def snapshot_dates(spark_or_df: DataFrame, plan: SnapshotPlan) -> DataFrame:
    """One row per snapshot: ``snapshot_index`` and ``T0``."""
    spark = spark_or_df.sparkSession
    idx = spark.range(plan.count).select(F.col("id").cast("int").alias("snapshot_index"))
    return idx.select("snapshot_index", plan.t0(F.col("snapshot_index")).alias("T0"))


def _ceil_div(num: Column, den: int) -> Column:
    return F.ceil(num / F.lit(float(den))).cast("int")


def _floor_div(num: Column, den: int) -> Column:
    return F.floor(num / F.lit(float(den))).cast("int")


def _snapshot_span(lo_days: Column, hi_days: Column, plan: SnapshotPlan) -> Column:
    """Snapshot indexes j with lo_days <= stride·j <= hi_days, clipped to the grid."""
    j_lo = F.greatest(_ceil_div(lo_days, plan.stride), F.lit(0))
    j_hi = F.least(_floor_div(hi_days, plan.stride), F.lit(plan.count - 1))
    return F.when(j_lo <= j_hi, F.sequence(j_lo, j_hi)).otherwise(F.array().cast("array<int>"))


def _labelled_features(clean: DataFrame, customers: DataFrame, plan: SnapshotPlan) -> DataFrame:
    """Features at every snapshot, for customers signed up by its T0, with ``future_churn``: no purchase in (T0, T0 + horizon]."""
    ret = F.col("is_return")
    days = plan.days_from_first(F.col("order_date"))
    # First snapshot that sees the line. Lines after the last snapshot only count for labels,
    # which need those of the next ``ahead`` snapshots, on the grid or beyond it.
    k = F.greatest(_ceil_div(days, plan.stride), F.lit(0))
    ahead = math.ceil(plan.horizon / plan.stride)
    known = clean.select("customer_id", "order_id", "category", "order_date", "is_return", "line_revenue", k.alias("_k"))
    lines = known.filter(F.col("_k") < plan.count)

    per_bucket = known.filter(F.col("_k") < plan.count + ahead).groupBy("customer_id", "_k").agg(
        F.sum(F.when(~ret, money_units("line_revenue"))).alias("_monetary"),
        F.count(F.when(~ret, F.col("line_revenue"))).alias("_items"),
        F.min(F.when(~ret, F.col("order_date"))).alias("_first"),
        F.max(F.when(~ret, F.col("order_date"))).alias("_last"),
        F.count_if(ret).alias("_returns"),
    )
    # Distinct counts: count each order and each category at the first snapshot that sees it.
    new_orders = (lines.filter(~ret).groupBy("customer_id", "order_id").agg(F.min("_k").alias("_k"))
                  .groupBy("customer_id", "_k").agg(F.count(F.lit(1)).alias("_new_orders")))
    new_cats = (lines.filter(~ret & F.col("category").isNotNull())
                .groupBy("customer_id", "category").agg(F.min("_k").alias("_k"))
                .groupBy("customer_id", "_k").agg(F.count(F.lit(1)).alias("_new_cats")))
    # Spend in (T0 - 30, T0]: a purchase dated d counts at T0_j when d <= T0_j < d + 30.
    recent = (clean.filter(~ret).select(
        "customer_id", "line_revenue",
        F.explode(_snapshot_span(days, days + (RECENT_SPEND_DAYS - 1), plan)).alias("_k"))
        .groupBy("customer_id", "_k").agg(F.sum(money_units("line_revenue")).alias("_spend30")))

    spine = customers.select("customer_id", "value_tier", "signup_date", "region",
                             F.explode(F.sequence(F.lit(0), F.lit(plan.count - 1))).alias("_k"),
                             F.lit(True).alias("_spine"))
    # All inputs stacked, then one window per customer: a single shuffle on
    # customer_id, and at most a few rows per customer and snapshot.
    parts = [spine, per_bucket, new_orders, new_cats, recent]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    upto = Window.partitionBy("customer_id").orderBy("_k").rangeBetween(Window.unboundedPreceding, 0)
    same = Window.partitionBy("customer_id").orderBy("_k").rangeBetween(0, 0)
    later = Window.partitionBy("customer_id").orderBy("_k").rangeBetween(1, ahead)
    running = stacked.select(
        "customer_id", "value_tier", "signup_date", "region", "_k", "_spine",
        F.sum("_spend30").over(same).alias("_spend30"),
        F.sum("_new_orders").over(upto).alias("_freq"), F.sum("_monetary").over(upto).alias("_monetary"),
        F.sum("_items").over(upto).alias("_items"), F.min("_first").over(upto).alias("_first"),
        F.max("_last").over(upto).alias("_last"), F.sum("_returns").over(upto).alias("_returns"),
        F.sum("_new_cats").over(upto).alias("_ncat"), F.min("_first").over(later).alias("_next"),
        plan.t0(F.col("_k")).alias("T0"),
    ).filter(F.col("_spine") & (F.col("signup_date") <= F.col("T0")))
    label = F.when(F.col("_next") <= F.date_add("T0", plan.horizon), 0).otherwise(1)
    return finish_features(running.withColumn("future_churn", label), F.col("T0")).select(*FEATURE_COLUMNS, "future_churn", "T0")


def rolling_snapshot_features(clean: DataFrame, customers: DataFrame, plan: SnapshotPlan) -> DataFrame:
    """Point-in-time features at every snapshot, for customers signed up by its T0."""
    return _labelled_features(clean, customers, plan).drop("future_churn")


def panel_rows(clean: DataFrame, customers: DataFrame, plan: SnapshotPlan,
               eligible_recency: int = ELIGIBLE_RECENCY_DAYS) -> DataFrame:
    """Active customers at each snapshot, their features then and the forward churn label, in no order."""
    return _labelled_features(clean, customers, plan).filter(
        (F.col("frequency") >= 1) & (F.col("recency_days") <= eligible_recency))


def churn_panel(clean: DataFrame, customers: DataFrame, plan: SnapshotPlan,
                eligible_recency: int = ELIGIBLE_RECENCY_DAYS) -> DataFrame:
    """``panel_rows`` in the order of T0, then customer_id."""
    return panel_rows(clean, customers, plan, eligible_recency).orderBy("T0", "customer_id")


def panel_summary(panel: DataFrame) -> DataFrame:
    """Rows, distinct snapshots, distinct customers and mean future churn of a panel."""
    return panel.agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("T0").alias("snapshots"),
        F.countDistinct("customer_id").alias("customers"), F.avg("future_churn").alias("churn_rate"))


def temporal_split(panel: DataFrame, train_frac: float = 0.6, val_frac: float = 0.2,
                   embargo_days: int = 0) -> DataFrame:
    """Assign each distinct T0 to train, validation or test in time order.

    Of n snapshots the first ``max(1, floor(0.6n))`` train, the next
    ``max(1, floor(0.2n))`` validate and the rest test. Fewer than three
    snapshots is an error. With ``embargo_days`` > 0, a train (validation)
    snapshot less than that many days before the first validation (test)
    snapshot is marked 'embargo' instead, so no label window crosses a split.
    """
    per_t0 = panel.groupBy("T0").agg(F.count(F.lit(1)).alias("rows"),
                                     F.sum("future_churn").cast("bigint").alias("positives"))
    n = per_t0.count()
    if n < 3:
        raise ValueError(f"temporal split needs at least 3 snapshots, the panel has {n}")
    n_train = max(1, math.floor(n * train_frac + 1e-9))
    n_val = max(1, math.floor(n * val_frac + 1e-9))
    # One row per snapshot: a single ordered window over it is small.
    rn = F.row_number().over(Window.orderBy("T0"))
    split = F.when(rn <= n_train, "train").when(rn <= n_train + n_val, "validation").otherwise("test")
    out = per_t0.select("T0", split.alias("split"), F.col("rows").cast("bigint"), "positives")
    if embargo_days > 0:
        firsts = out.groupBy().pivot("split", ["validation", "test"]).agg(F.min("T0"))
        nxt = F.when(F.col("split") == "train", F.col("validation")) \
            .when(F.col("split") == "validation", F.col("test"))
        out = out.crossJoin(firsts).withColumn(
            "split", F.when(F.datediff(nxt, F.col("T0")) < embargo_days, "embargo").otherwise(F.col("split"))
        ).select("T0", "split", "rows", "positives")
    return out.orderBy("T0")


def with_split(panel: DataFrame, splits: DataFrame) -> DataFrame:
    """Panel rows tagged with their snapshot's split (the split table has one row per T0)."""
    return panel.join(F.broadcast(splits.select("T0", "split")), "T0")
