"""Point-in-time customer features, churn flag and RFM scores.

A feature row uses only clean lines dated on or before its observation date.
Aggregation runs in two levels: first per (customer, order), a key that spreads
even the largest account over many tasks, then per customer, where Spark
combines map-side so a hot account arrives as a few partial rows. Money is
summed as whole millionths (``money_units``), so features, and every model trained on
them, come out identical on every run and partitioning.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from basketry.functions.numeric import from_money_units, money_units
from basketry.operators.ranking import global_row_number, quantile_bin
from basketry.schemas import FEATURE_COLUMNS
from basketry.session import checkpoint_root

CHURN_WINDOW_DAYS = 90
RECENT_SPEND_DAYS = 30


def _date_lit(value: dt.date | str) -> Column:
    return F.to_date(F.lit(str(value)))


def finish_features(df: DataFrame, obs: Column) -> DataFrame:
    """Turn per-customer sums into the feature columns.

    Expects ``_freq, _monetary, _items, _first, _last, _returns, _spend30,
    _ncat`` (nulls allowed) beside the customer columns; ``_monetary`` and
    ``_spend30`` are whole millionths (``money_units``). A customer without
    purchases gets zeros, recency from signup and null purchase dates; returns
    of such a customer are not counted.
    """
    frequency = F.coalesce(F.col("_freq"), F.lit(0)).cast("bigint")
    buyer = frequency > 0
    monetary = F.when(buyer, F.coalesce(from_money_units("_monetary"), F.lit(0.0))).otherwise(F.lit(0.0))
    last = F.when(buyer, F.col("_last"))
    first = F.when(buyer, F.col("_first"))
    span = F.datediff(obs, first)
    n_returns = F.when(buyer, F.coalesce(F.col("_returns"), F.lit(0))).otherwise(F.lit(0)).cast("bigint")
    spend30 = F.when(buyer, F.coalesce(from_money_units("_spend30"), F.lit(0.0))).otherwise(F.lit(0.0))
    out = df.select(
        "customer_id", "value_tier", "signup_date", "region",
        last.alias("last_purchase"), first.alias("first_purchase"),
        frequency.alias("frequency"), monetary.alias("monetary"),
        F.when(buyer, monetary / frequency).otherwise(F.lit(0.0)).alias("avg_basket_value"),
        F.when(buyer, F.coalesce(F.col("_ncat"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_categories"),
        F.when(buyer, F.coalesce(F.col("_items"), F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("n_line_items"),
        F.when(buyer, F.datediff(obs, last)).otherwise(F.datediff(obs, F.col("signup_date"))).cast("int")
        .alias("recency_days"),
        F.when(buyer, F.datediff(last, first)).otherwise(F.lit(0)).cast("int").alias("tenure_days"),
        span.cast("int").alias("purchase_span_days"),
        F.when(buyer, F.lit(30.0) * frequency / F.greatest(span, F.lit(1))).otherwise(F.lit(0.0))
        .alias("purchase_rate"),
        n_returns.alias("n_returns"),
        (n_returns / F.greatest(frequency, F.lit(1))).cast("double").alias("return_rate"),
        spend30.alias("spend_last_30d"),
        *[c for c in df.columns if c in ("T0", "future_churn")],
    )
    divisor = F.col("monetary") * F.lit(30.0) / F.greatest(F.col("purchase_span_days"), F.lit(30))
    trend = F.when(F.col("frequency") > 0, F.coalesce(F.try_divide(F.col("spend_last_30d"), divisor), F.lit(0.0)))
    return out.withColumn("spend_trend_ratio", F.coalesce(trend, F.lit(0.0)))


def customer_features_as_of(clean: DataFrame, customers: DataFrame, obs_date: dt.date | str) -> DataFrame:
    """Features of every customer signed up by ``obs_date``, from lines dated up to it."""
    obs = _date_lit(obs_date)
    lines = clean.filter(F.col("order_date") <= obs)
    return _features_from_lines(lines, customers.filter(F.col("signup_date") <= obs), obs)


def _features_from_lines(lines: DataFrame, spine: DataFrame, obs: Column) -> DataFrame:
    ret = F.col("is_return")
    recent = (~ret) & (F.col("order_date") > F.date_sub(obs, RECENT_SPEND_DAYS))
    per_order = lines.groupBy("customer_id", "order_id").agg(
        F.max((~ret).cast("int")).alias("_has_purchase"),
        F.sum(F.when(~ret, money_units("line_revenue"))).alias("_rev"),
        F.count(F.when(~ret, F.col("line_revenue"))).alias("_items"),
        F.min(F.when(~ret, F.col("order_date"))).alias("_first"),
        F.max(F.when(~ret, F.col("order_date"))).alias("_last"),
        F.count_if(ret).alias("_returns"),
        F.sum(F.when(recent, money_units("line_revenue"))).alias("_spend30"),
    )
    per_customer = per_order.groupBy("customer_id").agg(
        F.sum("_has_purchase").alias("_freq"), F.sum("_rev").alias("_monetary"),
        F.sum("_items").alias("_items"), F.min("_first").alias("_first"), F.max("_last").alias("_last"),
        F.sum("_returns").alias("_returns"), F.sum("_spend30").alias("_spend30"),
    )
    cats = (lines.filter(~ret & F.col("category").isNotNull())
            .select("customer_id", "category").distinct()
            .groupBy("customer_id").agg(F.count(F.lit(1)).alias("_ncat")))
    joined = spine.join(per_customer, "customer_id", "left").join(cats, "customer_id", "left")
    return finish_features(joined, obs).select(*FEATURE_COLUMNS)


def latest_order_date(clean: DataFrame) -> dt.date | None:
    """The latest order date of any clean line (returns included); collected as one value."""
    return clean.agg(F.max("order_date")).first()[0]


def current_customer_features(clean: DataFrame, customers: DataFrame,
                              obs_date: dt.date | None = None) -> DataFrame:
    """Features at the log's latest date, the churned flag and RFM scores.

    The observation date comes from the data, never from the wall clock.
    """
    obs_date = obs_date or latest_order_date(clean)
    if obs_date is None:
        raise ValueError("the clean line table is empty: no observation date")
    feats = customer_features_as_of(clean, customers, obs_date)
    feats = feats.withColumn("is_churned", (F.col("recency_days") > CHURN_WINDOW_DAYS).cast("int"))
    # The three rankings each read the features; materialise them once.
    checkpoint_root(feats.sparkSession)
    return add_rfm_scores(feats.checkpoint(eager=True))


def add_rfm_scores(features: DataFrame) -> DataFrame:
    """Add R, F and M quintile scores and their sum.

    Each value is ranked ascending over all rows with ties broken by
    ``customer_id``; ranks are cut into five equal-width bins. R is reversed
    (a recent buyer scores 5).
    """
    n = features.agg(F.count(F.lit(1)).alias("_n"))
    scored = features
    for value, out in (("recency_days", "_r_bin"), ("frequency", "F_score"), ("monetary", "M_score")):
        numbered = global_row_number(scored.select("customer_id", value),
                                     [F.col(value).asc_nulls_first(), F.col("customer_id").asc()], "_rn")
        bins = numbered.crossJoin(n).select("customer_id", quantile_bin(F.col("_rn"), F.col("_n")).alias(out))
        scored = scored.join(bins, "customer_id")
    scored = scored.withColumn("R_score", (F.lit(6) - F.col("_r_bin")).cast("int")).drop("_r_bin")
    return scored.withColumn("RFM_score", (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int")) \
        .select(*FEATURE_COLUMNS, "is_churned", "R_score", "F_score", "M_score", "RFM_score")


def rfm_cell_counts(current: DataFrame) -> DataFrame:
    """Customers, churned share and mean spend per (R, F, M) score cell."""
    return current.groupBy("R_score", "F_score", "M_score").agg(
        F.count(F.lit(1)).alias("customers"),
        F.avg("is_churned").alias("churned_share"),
        F.avg("monetary").alias("avg_monetary"),
    ).select("R_score", "F_score", "M_score",
             (F.col("R_score") + F.col("F_score") + F.col("M_score")).cast("int").alias("rfm_score"),
             "customers", "churned_share", "avg_monetary")


def customer_kpis(current: DataFrame) -> DataFrame:
    """Total customer revenue, active (not churned) customers and churned share."""
    return current.agg(
        F.sum("monetary").alias("total_revenue"),
        F.count_if(F.col("is_churned") == 0).alias("active_customers"),
        F.avg("is_churned").alias("churn_rate"),
    )
