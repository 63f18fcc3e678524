"""Revenue, product and cohort analyses over the clean line table.

All revenue figures are gross of returns: they aggregate purchase lines
(``is_return`` false) only. Calendar windows (one row per month) are small by
construction; the heavy work is the aggregation before them, which Spark
pre-aggregates map-side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from basketry.functions.numeric import round_half_away, safe_div
from basketry.schemas import LINE_COLUMNS


def purchases(clean: DataFrame) -> DataFrame:
    """Purchase lines of the clean table."""
    return clean.filter(~F.col("is_return"))


def distinct_count_per(df: DataFrame, keys: list[str], value: str, alias: str) -> DataFrame:
    """Exact distinct count of ``value`` per ``keys``, safe for hot keys.

    The first aggregation is keyed on ``keys + [value]`` so its shuffle spreads
    a hot key's values over many tasks; the second is a plain count, which
    Spark combines map-side, so a hot key reaches its final task as a handful
    of partial counts. Nulls are not counted.
    """
    pairs = df.filter(F.col(value).isNotNull()).select(*keys, value).distinct()
    return pairs.groupBy(*keys).agg(F.count(F.lit(1)).alias(alias))


def monthly_revenue_trend(clean: DataFrame) -> DataFrame:
    """Revenue, orders, active customers, order value and growth per month.

    Growth compares with the latest earlier month that has purchases; it is
    null for the first month and when that month's revenue is 0.
    """
    p = purchases(clean).withColumnRenamed("order_year_month", "month")
    sums = p.groupBy("month").agg(F.sum("line_revenue").alias("revenue"))
    orders = distinct_count_per(p, ["month"], "order_id", "orders")
    active = distinct_count_per(p, ["month"], "customer_id", "active_customers")
    monthly = sums.join(orders, "month", "left").join(active, "month", "left").fillna(
        0, ["orders", "active_customers"])
    # One row per calendar month: a single ordered window over it is small.
    prev = F.lag("revenue").over(Window.orderBy("month"))
    return monthly.select(
        "month", "revenue",
        F.col("orders").cast("bigint"), F.col("active_customers").cast("bigint"),
        round_half_away(safe_div(F.col("revenue"), F.col("orders")), 2).alias("avg_order_value"),
        round_half_away(F.lit(100.0) * safe_div(F.col("revenue") - prev, prev), 2).alias("mom_growth_pct"),
    ).orderBy("month")


def ntile_of(row_number: F.Column, total: F.Column, buckets: int) -> F.Column:
    """NTILE bucket of a 1-based row number among ``total`` rows.

    The first ``total mod buckets`` groups hold one more row than the rest.
    """
    q = F.floor(total / buckets)
    rem = total - q * buckets
    big = rem * (q + 1)
    return F.when(row_number <= big, F.floor((row_number - 1) / (q + 1)) + 1) \
        .otherwise(rem + F.floor((row_number - big - 1) / q) + 1).cast("int")


def _top_n_ranked(per_key: DataFrame, key: str, value: str, n: int) -> DataFrame:
    """The first ``n`` rows by ``value`` descending (nulls last, ties by key), with rank.

    ``orderBy().limit()`` plans as a top-k that keeps ``n`` rows per task, so no
    full sort happens. Any row with a strictly larger value also sorts into the
    top ``n``, so ranking within them equals ranking over all rows.
    """
    order = [F.col(value).desc_nulls_last(), F.col(key).asc()]
    top = per_key.orderBy(*order).limit(n)
    w = Window.orderBy(F.col(value).desc_nulls_last())
    return top.withColumns({
        "revenue_rank": F.rank().over(w).cast("int"),
        "_rn": F.row_number().over(Window.orderBy(*order)),
    })


def top_customers_by_revenue_rank(clean: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` customers with most purchase revenue, with rank and decile among all."""
    p = purchases(clean)
    revenue = p.groupBy("customer_id").agg(F.sum("line_revenue").alias("total_revenue"))
    orders = distinct_count_per(p, ["customer_id"], "order_id", "total_orders")
    per_customer = revenue.join(orders, "customer_id", "left").fillna(0, ["total_orders"])
    m = per_customer.agg(F.count(F.lit(1)).alias("_m"))
    top = _top_n_ranked(per_customer, "customer_id", "total_revenue", n).crossJoin(m)
    return top.select(
        "customer_id", "total_revenue", F.col("total_orders").cast("bigint"), "revenue_rank",
        ntile_of(F.col("_rn"), F.col("_m"), 10).alias("revenue_decile"),
    ).orderBy(F.col("total_revenue").desc_nulls_last(), "customer_id")


def category_share_of_revenue(clean: DataFrame) -> DataFrame:
    """Purchase revenue per category and its percentage of the total, largest first."""
    per_cat = purchases(clean).groupBy("category").agg(F.sum("line_revenue").alias("category_revenue"))
    total = per_cat.agg(F.sum("category_revenue").alias("_total"))
    return per_cat.crossJoin(total).select(
        "category", "category_revenue",
        round_half_away(F.lit(100.0) * safe_div(F.col("category_revenue"), F.col("_total")), 2)
        .alias("pct_of_total_revenue"),
    ).orderBy(F.col("category_revenue").desc_nulls_last(), "category")


def months_between_calendar(later: F.Column, earlier: F.Column) -> F.Column:
    """Whole calendar months from ``earlier`` to ``later`` (day of month ignored)."""
    return (F.year(later) - F.year(earlier)) * 12 + (F.month(later) - F.month(earlier))


def monthly_signup_cohort_retention(clean: DataFrame, customers: DataFrame,
                                    offsets: tuple[int, ...] = (1, 3, 6),
                                    n_cohorts: int = 18) -> DataFrame:
    """Share of each signup-month cohort that bought exactly k calendar months later.

    Purchases are first reduced to distinct (customer, purchase month) pairs,
    which collapses a heavy account's lines before the join with the customer
    master.
    """
    cust = customers.select("customer_id", "signup_date",
                            F.date_format("signup_date", "yyyy-MM").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = purchases(clean).select(
        "customer_id", F.trunc("order_date", "month").alias("_m")).distinct()
    k = months_between_calendar(F.col("_m"), F.col("signup_date"))
    per_customer = months.join(cust, "customer_id").groupBy("customer_id", "cohort_month").agg(
        *[F.max(F.when(k == off, 1).otherwise(0)).alias(f"_k{off}") for off in offsets])
    per_cohort = per_customer.groupBy("cohort_month").agg(
        *[F.sum(f"_k{off}").alias(f"_n{off}") for off in offsets])
    out = per_cohort.join(sizes, "cohort_month").select(
        "cohort_month", F.col("cohort_size").cast("bigint"),
        *[(F.col(f"_n{off}") / F.col("cohort_size")).alias(f"retention_m{off}") for off in offsets])
    return out.orderBy("cohort_month").limit(n_cohorts)


def max_order_date(clean: DataFrame) -> DataFrame:
    """One row: the latest order date of any clean line, returns included."""
    return clean.agg(F.max("order_date").alias("max_date"))


def rfm_raw_components(clean: DataFrame) -> DataFrame:
    """Recency, frequency and monetary value per purchasing customer."""
    p = purchases(clean)
    base = p.groupBy("customer_id").agg(
        F.max("order_date").alias("_last"), F.sum("line_revenue").alias("_monetary"))
    freq = distinct_count_per(p, ["customer_id"], "order_id", "frequency")
    return base.join(freq, "customer_id", "left").crossJoin(max_order_date(clean)).select(
        "customer_id",
        F.datediff("max_date", "_last").cast("int").alias("recency_days"),
        F.coalesce(F.col("frequency"), F.lit(0)).cast("bigint").alias("frequency"),
        round_half_away(F.col("_monetary"), 2).alias("monetary"),
    )


def monthly_category_revenue(clean: DataFrame) -> DataFrame:
    """Revenue, orders and units per month and category, with the category's share of its month."""
    p = purchases(clean).withColumnRenamed("order_year_month", "month")
    sums = p.groupBy("month", "category").agg(
        F.sum("line_revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    orders = distinct_count_per(p, ["month", "category"], "order_id", "orders")
    # A null category is its own group, so the join compares categories null-safely.
    cond = (sums["month"] == orders["month"]) & sums["category"].eqNullSafe(orders["category"])
    cells = sums.join(orders, cond, "left").select(
        sums["month"], sums["category"], "revenue", "units", "orders")
    month_total = F.sum("revenue").over(Window.partitionBy("month"))
    return cells.select(
        "month", "category", "revenue",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        "units",
        round_half_away(F.lit(100.0) * safe_div(F.col("revenue"), month_total), 2).alias("pct_of_month"),
    ).orderBy("month", "category")


def return_rate_by_category(clean: DataFrame) -> DataFrame:
    """Purchase and return lines and units per category and the return-line rate."""
    ret = F.col("is_return")
    out = clean.groupBy("category").agg(
        F.count_if(~ret).alias("purchase_lines"),
        F.count_if(ret).alias("return_lines"),
        F.coalesce(F.sum(F.when(~ret, F.col("quantity"))), F.lit(0)).cast("bigint").alias("purchase_units"),
        F.coalesce(F.sum(F.when(ret, F.col("quantity"))), F.lit(0)).cast("bigint").alias("returned_units"),
    )
    return out.withColumn("return_line_rate", safe_div(F.col("return_lines"), F.col("purchase_lines")))


def top_products_by_revenue(clean: DataFrame, products: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` products with most purchase revenue, with catalogue name and category.

    The catalogue is joined after the top-k, so the join touches ``n`` rows.
    """
    p = purchases(clean)
    sums = p.groupBy("product_id").agg(
        F.sum("line_revenue").alias("revenue"), F.sum("quantity").cast("bigint").alias("units"))
    orders = distinct_count_per(p, ["product_id"], "order_id", "orders")
    buyers = distinct_count_per(p, ["product_id"], "customer_id", "buyers")
    per_product = sums.join(orders, "product_id", "left").join(buyers, "product_id", "left")
    top = _top_n_ranked(per_product, "product_id", "revenue", n)
    catalogue = products.select("product_id", "product_name",
                                F.col("category").alias("catalog_category")).dropDuplicates(["product_id"])
    return top.join(catalogue, "product_id", "left").select(
        "product_id", "product_name", "catalog_category", "revenue", "units",
        F.coalesce(F.col("orders"), F.lit(0)).cast("bigint").alias("orders"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        "revenue_rank",
    ).orderBy(F.col("revenue").desc_nulls_last(), "product_id")


def approx_monthly_active_customers(clean: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Approximate distinct purchasing customers and orders per month.

    Uses mergeable HyperLogLog sketches (about 0.8% standard error at the
    default size). For small counts the sketch keeps the hashed values
    themselves, so the estimate is exact there.
    """
    p = purchases(clean).withColumnRenamed("order_year_month", "month")
    return p.groupBy("month").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", lg_config_k)).alias("approx_active_customers"),
        F.hll_sketch_estimate(F.hll_sketch_agg("order_id", lg_config_k)).alias("approx_orders"),
    ).orderBy("month")


def cohort_retention_curve(clean: DataFrame, customers: DataFrame, max_offset: int = 12) -> DataFrame:
    """Retention of every signup cohort at each calendar-month offset 0..``max_offset``.

    Long format: one row per (cohort_month, month_offset) for cohorts with at
    least one customer; ``buyers`` counts distinct cohort customers with a
    purchase exactly that many calendar months after signing up.
    """
    cust = customers.select("customer_id", "signup_date",
                            F.date_format("signup_date", "yyyy-MM").alias("cohort_month"))
    sizes = cust.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    months = purchases(clean).select("customer_id", F.trunc("order_date", "month").alias("_m")).distinct()
    k = months_between_calendar(F.col("_m"), F.col("signup_date"))
    active = (months.join(cust, "customer_id").select("customer_id", "cohort_month", k.alias("month_offset"))
              .filter((F.col("month_offset") >= 0) & (F.col("month_offset") <= max_offset)).distinct()
              .groupBy("cohort_month", "month_offset").agg(F.count(F.lit(1)).alias("buyers")))
    offsets = sizes.select("cohort_month", "cohort_size",
                           F.explode(F.sequence(F.lit(0), F.lit(max_offset))).alias("month_offset"))
    return offsets.join(active, ["cohort_month", "month_offset"], "left").select(
        "cohort_month", F.col("month_offset").cast("int"), F.col("cohort_size").cast("bigint"),
        F.coalesce(F.col("buyers"), F.lit(0)).cast("bigint").alias("buyers"),
        (F.coalesce(F.col("buyers"), F.lit(0)) / F.col("cohort_size")).alias("retention"),
    ).orderBy("cohort_month", "month_offset")


def rfm_cross_check(sql_rfm: DataFrame, features: DataFrame) -> DataFrame:
    """Compare SQL RFM components with the feature table for every purchasing customer.

    ``status`` is 'match' when recency, frequency and monetary value (to 2
    places) agree, 'mismatch' when one differs, and 'not_in_features' for a
    purchaser that the feature table does not hold (no master record).
    """
    feats = features.select("customer_id", F.col("recency_days").alias("feature_recency_days"),
                            F.col("frequency").alias("feature_frequency"),
                            round_half_away(F.col("monetary"), 2).alias("feature_monetary"))
    joined = sql_rfm.join(feats, "customer_id", "left")
    same = ((F.col("recency_days") == F.col("feature_recency_days"))
            & (F.col("frequency") == F.col("feature_frequency"))
            & F.col("monetary").eqNullSafe(F.col("feature_monetary")))
    status = (F.when(F.col("feature_frequency").isNull(), "not_in_features")
              .when(same, "match").otherwise("mismatch"))
    return joined.select("customer_id", "recency_days", "feature_recency_days", "frequency", "feature_frequency",
                         "monetary", "feature_monetary", status.alias("status"))


def return_reconciliation(clean: DataFrame) -> DataFrame:
    """Purchases and returns of every order and product that has a return.

    ``unmatched`` returns have no purchase in their order and are likely sign
    errors; an ``excess`` takes back more units than were sold.
    """
    bought, returned = ~F.col("is_return"), F.col("is_return")
    total = lambda column, rows: F.coalesce(F.sum(F.when(rows, F.col(column))), F.lit(0))
    pairs = clean.groupBy("order_id", "product_id").agg(
        total("quantity", bought).alias("purchased_units"), total("quantity", returned).alias("returned_units"),
        total("line_revenue", bought).cast("double").alias("gross_revenue"), (-total("line_revenue", returned)).cast("double").alias("refunded_revenue"),
        F.count_if(bought).alias("purchases"), F.count_if(returned).alias("returns"))
    status = F.when(F.col("purchases") == 0, "unmatched").when(F.col("returned_units") > F.col("purchased_units"), "excess").otherwise("matched")
    return pairs.where("returns > 0").select(
        "order_id", "product_id", "purchased_units", "returned_units", "gross_revenue", "refunded_revenue",
        (F.col("gross_revenue") - F.col("refunded_revenue")).alias("net_revenue"), status.alias("status"))


def products_bought_together(clean: DataFrame) -> DataFrame:
    """Every pair of products that share an order, with support, confidence both ways and lift.

    Pairs are counted per task before they are shuffled, and adaptive execution
    splits the join where one order is very large.
    """
    held = clean.where(~F.col("is_return")).select("order_id", "product_id").distinct()
    orders = held.agg(F.count_distinct("order_id").alias("N"))
    single = held.groupBy("product_id").agg(F.count("*").alias("orders"))
    a, b = (held.withColumnRenamed("product_id", f"product_{side}") for side in "ab")
    pairs = a.join(b, "order_id").where("product_a < product_b").groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together"))
    for side in "ab":
        pairs = pairs.join(single.toDF(f"product_{side}", f"orders_{side}"), f"product_{side}")
    together, alone = F.col("orders_together"), F.col("orders_a") * F.col("orders_b")
    return pairs.crossJoin(orders).select(
        "product_a", "product_b", "orders_together", "orders_a", "orders_b", (together / F.col("N")).alias("support"),
        (together / F.col("orders_a")).alias("confidence_ab"), (together / F.col("orders_b")).alias("confidence_ba"),
        (together * F.col("N") / alone).alias("lift"))


def revenue_restatements(raw: DataFrame) -> DataFrame:
    """How each order month's gross revenue grew with every nightly export; a line counts on the first day it was exported."""
    first = raw.groupBy(*LINE_COLUMNS).agg(F.min("exported_at").alias("first"))
    days = first.where("quantity >= 0").groupBy(
        F.date_format("order_date", "yyyy-MM").alias("order_month"), F.to_date("first").alias("export_date")).agg(
        F.count("*").alias("lines_added"), F.coalesce(F.sum(F.col("quantity") * F.col("unit_price")), F.lit(0.0)).alias("revenue_added"))
    month = Window.partitionBy("order_month")  # at most one row per export day
    known = F.sum("revenue_added").over(month.orderBy("export_date"))
    return days.withColumns({"known_revenue": known, "known_share": F.try_divide(known, F.sum("revenue_added").over(month))})


def keyed_price_repair(raw: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines with prices that were keyed 10 or 100 times too high brought back near the catalogue price."""
    listed = products.select("product_id", F.col("list_price").alias("_list"))
    ratio = F.when((F.col("unit_price") > 0) & (F.col("_list") > 0), F.col("unit_price") / F.col("_list"))
    factor = F.when(ratio * ratio > 1000, 100).when(ratio * ratio > 10, 10).otherwise(1)
    joined = raw.join(listed, "product_id", "left").withColumns({"keyed_price": F.col("unit_price"), "factor": factor})
    repaired = F.when(F.col("factor") > 1, round_half_away(F.col("keyed_price") / F.col("factor"), 2)).otherwise(F.col("keyed_price"))
    return joined.withColumn("unit_price", repaired).select(*raw.columns, "keyed_price", "factor")
