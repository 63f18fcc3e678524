"""Cleaning of the raw order-line export.

The order of the rules is part of their meaning: repeats are judged on the raw
values, and the price quartiles are taken over the de-duplicated rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from basketry.functions.text import standardize_text
from basketry.operators.ranking import order_statistics
from basketry.schemas import LINE_COLUMNS
from basketry.session import written

UNKNOWN_REGION = "Unknown"
IQR_MULTIPLIER = 3.0
LOWER_FLOOR = 0.0


def dedup_exact(raw: DataFrame) -> DataFrame:
    """One row per distinct combination of the eight line columns.

    Values are compared as given (no trimming or case folding) and two nulls
    are equal. ``exported_at`` is ignored, so a line re-sent in a later export
    is a repeat. The shuffle is keyed on all eight columns, so even a very
    large account spreads over many tasks, and map-side partial aggregation
    removes most copies before they travel.
    """
    return raw.select(*LINE_COLUMNS).dropDuplicates(LINE_COLUMNS)


def flag_returns(lines: DataFrame) -> DataFrame:
    """``is_return = quantity < 0``; quantity becomes its absolute value."""
    return lines.withColumns({
        "is_return": F.coalesce(F.col("quantity") < 0, F.lit(False)),
        "quantity": F.abs(F.col("quantity")),
    })


def standardize_category(lines: DataFrame, column: str = "category") -> DataFrame:
    """Strip outer Unicode white space from the category, then title-case it."""
    return lines.withColumn(column, standardize_text(F.col(column)))


def fill_region(lines: DataFrame, value: str = UNKNOWN_REGION) -> DataFrame:
    """Replace a null region by ``value``."""
    return lines.withColumn("region", F.coalesce(F.col("region"), F.lit(value)))


@dataclass(frozen=True)
class FenceSpec:
    multiplier: float = IQR_MULTIPLIER
    floor: float = LOWER_FLOOR


def _fences_from_quartiles(q1: F.Column, q3: F.Column, spec: FenceSpec) -> dict[str, F.Column]:
    iqr = q3 - q1
    return {
        "iqr": iqr,
        "lower_fence": F.greatest(q1 - F.lit(spec.multiplier) * iqr, F.lit(spec.floor)),
        "upper_fence": q3 + F.lit(spec.multiplier) * iqr,
    }


def price_fences(lines: DataFrame, column: str = "unit_price",
                 spec: FenceSpec = FenceSpec()) -> DataFrame:
    """One row: exact interpolated quartiles of the non-null prices and the fences; nulls without any price.

    The quartiles are order statistics taken from range partitions, so no task
    holds more than its share of the distinct prices. ``lines`` is read twice:
    pass a written table.
    """
    n = lines.agg(F.count(column)).first()[0]
    places = [p * max(n - 1, 0) for p in (0.25, 0.75)]
    around = sorted({int(p) for p in places} | {-int(-p // 1) for p in places})
    found = {r["position"]: float(r["value"]) for r in order_statistics(lines, column, around).collect()} if n else {}

    def quartile(place: float) -> F.Column:
        if not n:
            return F.lit(None).cast("double")
        low, high = found[int(place)], found[-int(-place // 1)]
        return F.lit(low + (high - low) * (place - int(place)))

    q = lines.sparkSession.range(1).select(quartile(places[0]).alias("q1"), quartile(places[1]).alias("q3"))
    return q.withColumns(_fences_from_quartiles(F.col("q1"), F.col("q3"), spec)) \
        .select("q1", "q3", "iqr", "lower_fence", "upper_fence")


def approx_fences(lines: DataFrame, column: str = "unit_price", accuracy: int = 10000,
                  spec: FenceSpec = FenceSpec()) -> DataFrame:
    """Like ``price_fences`` but from ``percentile_approx`` quartiles.

    Each quartile is a value present in the data whose rank is within
    ``n / accuracy`` of the exact position, and the sketch has a fixed size.
    """
    q = lines.agg(F.percentile_approx(F.col(column), [0.25, 0.75], accuracy).alias("_q"))
    q = q.select(F.col("_q")[0].cast("double").alias("q1"), F.col("_q")[1].cast("double").alias("q3"))
    return q.withColumns(_fences_from_quartiles(F.col("q1"), F.col("q3"), spec)) \
        .select("q1", "q3", "iqr", "lower_fence", "upper_fence")


def count_outside(lines: DataFrame, fences: DataFrame, column: str = "unit_price") -> DataFrame:
    """Counts of non-null values strictly below and above the one-row ``fences``."""
    joined = lines.select(column).crossJoin(F.broadcast(fences.select("lower_fence", "upper_fence")))
    return joined.agg(
        F.count_if(F.col(column) < F.col("lower_fence")).alias("n_capped_low"),
        F.count_if(F.col(column) > F.col("upper_fence")).alias("n_capped_high"),
    )


def cap_outliers(lines: DataFrame, fences: DataFrame, column: str = "unit_price") -> DataFrame:
    """Clamp ``column`` into the one-row ``fences``, which become part of the expression; null stays null."""
    low, high = (F.lit(v).cast("double") for v in fences.select("lower_fence", "upper_fence").first())
    c = F.col(column)
    return lines.withColumn(column, F.when(c < low, low).when(c > high, high).otherwise(c))


def add_line_revenue(lines: DataFrame) -> DataFrame:
    """``quantity * unit_price``, negated for returns; null when the price is null."""
    sign = F.when(F.col("is_return"), F.lit(-1.0)).otherwise(F.lit(1.0))
    return lines.withColumn("line_revenue", sign * F.col("quantity") * F.col("unit_price"))


def add_order_month(lines: DataFrame) -> DataFrame:
    """``order_year_month`` as ``YYYY-MM``."""
    return lines.withColumn("order_year_month", F.date_format(F.col("order_date"), "yyyy-MM"))


def count_copies(raw: DataFrame) -> DataFrame:
    """The lines of ``dedup_exact`` with their number of ``copies``.

    Lines are dealt out by order before they are grouped. Few are repeats, so
    grouping them before the shuffle as well would fill the memory of tasks for
    nothing; and later jobs that group by order find its lines together.
    """
    dealt = raw.select(*LINE_COLUMNS).repartition("customer_id", "order_id")
    return dealt.groupBy(*LINE_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def distinct_lines(raw: DataFrame) -> DataFrame:
    """``count_copies`` written, so that all rules read one grouping."""
    return written(count_copies(raw), "distinct-lines")


def clean_with_report(raw: DataFrame, spec: FenceSpec = FenceSpec()) -> tuple[DataFrame, DataFrame]:
    """The clean line table and its one-row audit record, from one scan and shuffle of the raw export.

    (1) drop repeats, (2) flag returns, (3) standardise category, (4) fill
    region, (5) cap prices at the IQR fences of the de-duplicated rows,
    (6) add line revenue, (7) add the month key. The distinct lines are written
    with their standard category, the costly rule; the others run whenever the table is read.
    """
    lines = written(count_copies(raw).transform(standardize_category), "distinct-lines")
    fences = price_fences(lines, spec=spec)
    out = lines.drop("copies").transform(flag_returns).transform(fill_region)
    out = cap_outliers(out, fences).transform(add_line_revenue).transform(add_order_month)
    return out.select(*LINE_COLUMNS, "is_return", "line_revenue", "order_year_month"), _audit(lines, fences)


def clean_transactions(raw: DataFrame, spec: FenceSpec = FenceSpec()) -> DataFrame:
    """The audited clean line table, rules applied in their fixed order (see ``clean_with_report``)."""
    return clean_with_report(raw, spec)[0]


def cleaning_report(raw: DataFrame, spec: FenceSpec = FenceSpec()) -> DataFrame:
    """One-row audit record of a cleaning run."""
    lines = distinct_lines(raw)
    return _audit(lines, price_fences(lines, spec=spec))


def _audit(lines: DataFrame, fences: DataFrame) -> DataFrame:
    """Rows in and out and the rows each rule touched, in one pass over the distinct lines."""
    price, outside = F.col("unit_price"), fences.select("lower_fence", "upper_fence")
    counts = lines.crossJoin(F.broadcast(outside)).agg(
        F.coalesce(F.sum("copies"), F.lit(0)).alias("rows_in"),
        F.count(F.lit(1)).alias("rows_out"),
        F.count_if(F.col("quantity") < 0).alias("negative_quantity_rows_fixed"),
        F.count_if(F.col("region").isNull()).alias("null_regions"),
        F.count_if((price < F.col("lower_fence")) | (price > F.col("upper_fence"))).alias("outliers_capped"),
    )
    rows_in, rows_out = F.col("rows_in"), F.col("rows_out")
    return counts.select(
        rows_in, rows_out, (rows_in - rows_out).alias("duplicates_removed"), "negative_quantity_rows_fixed",
        F.create_map(F.lit("region"), F.col("null_regions")).alias("nulls_filled"), "outliers_capped",
        F.when(rows_in == 0, F.lit(0.0)).otherwise(F.lit(100.0) * (F.lit(1.0) - rows_out / rows_in)).alias("pct_removed"))


def cap_outliers_report(raw: DataFrame, spec: FenceSpec = FenceSpec()) -> DataFrame:
    """One row: the exact price quartiles and fences and how many lines they cap."""
    lines = distinct_lines(raw)
    fences = price_fences(lines, spec=spec)
    counts = count_outside(lines, fences)
    return fences.crossJoin(counts).withColumn(
        "outliers_capped", F.col("n_capped_low") + F.col("n_capped_high"))


def approx_price_fences(raw: DataFrame, accuracy: int = 10000,
                        spec: FenceSpec = FenceSpec()) -> DataFrame:
    """One row: fences from approximate quartiles and the exact count they cap."""
    deduped = dedup_exact(raw)
    fences = approx_fences(deduped, accuracy=accuracy, spec=spec)
    counts = count_outside(deduped, fences)
    return fences.crossJoin(counts).select(
        "q1", "q3", "iqr", "lower_fence", "upper_fence",
        (F.col("n_capped_low") + F.col("n_capped_high")).alias("outliers_capped"))


def category_spellings(raw: DataFrame) -> DataFrame:
    """Every distinct raw category text with its standardised form and line count.

    Standardisation runs once per distinct spelling, after the partial
    aggregation has collapsed the lines.
    """
    return (raw.filter(F.col("category").isNotNull())
            .groupBy(F.col("category").alias("raw_category"))
            .agg(F.count(F.lit(1)).alias("n_lines"))
            .select("raw_category", standardize_text(F.col("raw_category")).alias("category"),
                    "n_lines"))


def _known_ids(master: DataFrame, column: str, flag: str) -> DataFrame:
    """The distinct ids of a master table with a ``flag`` column.

    They are written first: Spark splits a hot key's partition only where both
    sides are shuffled and sorted for the join itself.
    """
    return written(master.select(column).distinct(), "known-ids").withColumn(flag, F.lit(True))


def orphan_order_lines(raw: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Raw lines whose account or product is missing from the master tables.

    Matching is exact. Left joins keep every line once (repeats stay repeats);
    adaptive execution splits a hot account's partition if one holds a large
    share of lines, and broadcasts a master table when its measured size is
    small.
    """
    known_c = _known_ids(customers, "customer_id", "_has_c")
    known_p = _known_ids(products, "product_id", "_has_p")
    tagged = raw.join(known_c, "customer_id", "left").join(known_p, "product_id", "left")
    no_c = F.col("_has_c").isNull()
    no_p = F.col("_has_p").isNull()
    reason = (F.when(no_c & no_p, "unknown_customer_and_product")
              .when(no_c, "unknown_customer").otherwise("unknown_product"))
    return tagged.filter(no_c | no_p).select(*raw.columns, reason.alias("reason"))


def split_orphans(raw: DataFrame, customers: DataFrame, products: DataFrame,
                  quarantine_path: str) -> DataFrame:
    """Write the orphan lines to their own table and return the lines that match both masters."""
    orphan_order_lines(raw, customers, products).write.mode("overwrite").parquet(quarantine_path)
    return raw.join(customers, "customer_id", "left_semi").join(products, "product_id", "left_semi")


REPORT_SCHEMA = T.StructType([
    T.StructField("rows_in", T.LongType()),
    T.StructField("rows_out", T.LongType()),
    T.StructField("duplicates_removed", T.LongType()),
    T.StructField("negative_quantity_rows_fixed", T.LongType()),
    T.StructField("nulls_filled", T.MapType(T.StringType(), T.LongType())),
    T.StructField("outliers_capped", T.LongType()),
    T.StructField("pct_removed", T.DoubleType()),
])
