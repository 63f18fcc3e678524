"""Global row numbers and running sums without a single-task window.

An unpartitioned window moves every row to one task. Here rows are range
partitioned on the sort key (Spark samples the key to balance the ranges, so a
value shared by many rows is split by the tie-break columns), numbered or
summed inside each range, and shifted by prefix offsets computed from one row
per range. The tagged ranges are checkpointed to the shared checkpoint folder
so the numbering and the offsets come from the same materialised rows even if
an executor is lost and work is recomputed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketry.session import checkpoint_root

_PART, _LOCAL = "_rk_part", "_rk_local"


def _num_partitions(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions", "200")))


def _range_tagged(df: DataFrame, order: list[Column], num_partitions: int | None) -> DataFrame:
    """Rows range partitioned and sorted on ``order``, tagged with range id and local index."""
    checkpoint_root(df.sparkSession)
    n = _num_partitions(df, num_partitions)
    ordered = df.repartitionByRange(n, *order).sortWithinPartitions(*order)
    # monotonically_increasing_id is (partition id << 33) + position in the
    # partition; after the sort the position is the rank within the range.
    tagged = ordered.withColumn(_PART, F.spark_partition_id()).withColumn(
        _LOCAL, F.monotonically_increasing_id() - F.shiftleft(F.col(_PART).cast("long"), 33))
    return tagged.checkpoint(eager=True)


def _prefix(per_range: DataFrame, cols: list[str]) -> DataFrame:
    """Exclusive prefix sums over ranges; one row per range, so one small window."""
    w = Window.orderBy(_PART)
    return per_range.select(_PART, *[(F.sum(c).over(w) - F.col(c)).alias(f"_off_{c}") for c in cols])


def global_row_number(df: DataFrame, order: list[Column], out: str = "row_number",
                      num_partitions: int | None = None) -> DataFrame:
    """Add ``out``: 1-based position of each row in ``order``.

    ``order`` must be a total order (end it with a unique key) for the result
    to be deterministic.
    """
    tagged = _range_tagged(df, order, num_partitions)
    sizes = tagged.groupBy(_PART).agg(F.count(F.lit(1)).alias("_size"))
    offsets = _prefix(sizes, ["_size"])
    # One row per range partition: bounded by the partition count, so broadcast.
    out_df = tagged.join(F.broadcast(offsets), _PART)
    return out_df.withColumn(out, F.col("_off__size") + F.col(_LOCAL) + 1).drop(_PART, _LOCAL, "_off__size")


def global_running_sums(df: DataFrame, order: list[Column], sums: list[str],
                        num_partitions: int | None = None, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>``: the sum of ``c`` over all rows up to and including this one in ``order``."""
    tagged = _range_tagged(df, order, num_partitions)
    totals = tagged.groupBy(_PART).agg(*[F.sum(c).alias(c) for c in sums])
    offsets = _prefix(totals, sums)
    w = Window.partitionBy(_PART).orderBy(_LOCAL).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = tagged.withColumns({f"_loc_{c}": F.sum(c).over(w) for c in sums})
    joined = local.join(F.broadcast(offsets), _PART)
    return joined.withColumns({f"{prefix}{c}": F.col(f"_off_{c}") + F.col(f"_loc_{c}") for c in sums}) \
        .drop(_PART, _LOCAL, *[f"_off_{c}" for c in sums], *[f"_loc_{c}" for c in sums])


def quantile_bin(row_number: Column, n: Column, bins: int = 5) -> Column:
    """Bin of a 1-based row number among ``n`` rows: ``max(1, ceil(bins·(r-1)/(n-1)))``, 1 when n = 1.

    This equals cutting the ranks at their quantiles into ``bins`` equal-width
    groups (it differs from ``ntile`` whenever ``n mod bins`` is 2 to 4).
    """
    raw = F.ceil(F.lit(float(bins)) * (row_number - 1) / (n - 1))
    return F.when(n <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), raw)).cast("int")


def order_statistics(df: DataFrame, column: str, positions: list[int],
                     num_partitions: int | None = None) -> DataFrame:
    """Values at 0-based ``positions`` of ``column`` sorted ascending (nulls excluded).

    Returns one row per requested position (``position``, ``value``). Rows are
    counted per distinct value first, so a value that most rows share costs one row.
    """
    counts = (df.select(F.col(column).alias("value")).filter(F.col("value").isNotNull())
              .groupBy("value").agg(F.count(F.lit(1)).alias("n")))
    summed = global_running_sums(counts, [F.col("value").asc()], ["n"], num_partitions)
    wanted = F.array(*[F.lit(int(p)).cast("long") for p in positions])
    here = F.filter(wanted, lambda p: (p >= F.col("cum_n") - F.col("n")) & (p < F.col("cum_n")))
    return summed.select(F.explode(here).alias("position"), "value")


def exact_median(df: DataFrame, column: str) -> float | None:
    """Median of the non-null values: the middle value, or the mean of the two middle values."""
    n = df.filter(F.col(column).isNotNull()).count()
    if n == 0:
        return None
    lo, hi = (n - 1) // 2, n // 2
    rows = order_statistics(df, column, sorted({lo, hi})).collect()
    vals = {r["position"]: float(r["value"]) for r in rows}
    return (vals[lo] + vals[hi]) / 2.0
