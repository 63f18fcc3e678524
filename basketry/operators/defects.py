"""Repeatable defect injection, to test a cleaning pipeline on any table.

A row is selected by a 64-bit hash of a salt, the seed, the row's values and
its copy number among equal rows, so the choice never depends on partitioning
or row order. Copy numbers come from grouping equal rows; a group with many
copies is expanded in chunks spread over tasks, so even a group holding a third
of all rows is numbered in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

COPY = "_copy"
CHUNK = 1 << 16

# Per-operation salts, so one seed selects independent rows for each defect.
SALTS = {"duplicates": 11, "nulls": 23, "sign_flips": 37, "outliers": 41, "text_noise": 53, "shuffle": 67}


def number_copies(df: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """Every row once, with ``_copy`` = 1..n among the n rows equal to it."""
    cols = df.columns
    n = F.col("_n")
    grouped = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n"))
    small = grouped.filter(n <= chunk).select(*cols, F.explode(F.sequence(F.lit(1), n.cast("int"))).alias(COPY))
    # Large groups: one row per chunk of copies, spread by hash before expanding.
    chunks = grouped.filter(n > chunk).select(
        *cols, "_n", F.explode(F.sequence(F.lit(0), F.floor((n - 1) / chunk).cast("int"))).alias("_c"))
    spread = chunks.repartition(F.xxhash64(*cols, "_c"))
    lo = F.col("_c") * chunk + 1
    hi = F.least(n, (F.col("_c") + 1) * chunk).cast("int")
    big = spread.select(*cols, F.explode(F.sequence(lo.cast("int"), hi)).alias(COPY))
    return small.unionByName(big)


def row_hash(df: DataFrame, seed: int, salt: int) -> Column:
    """64-bit hash of salt, seed, every value (with its null flag) and the copy number."""
    parts = []
    for c in df.columns:
        if c == COPY:
            continue
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(F.lit(salt), F.lit(seed), *parts, F.col(COPY))


def uniform(h: Column) -> Column:
    """Map a 64-bit hash to [0, 1) using its top 53 bits."""
    return F.shiftrightunsigned(h, 11) / F.lit(float(1 << 53))


def _selected(numbered: DataFrame, frac: float, seed: int, salt: int) -> Column:
    return uniform(row_hash(numbered, seed, salt)) < F.lit(float(frac))


def inject_duplicates(df: DataFrame, frac: float = 0.008, seed: int = 42) -> DataFrame:
    """Every input row plus one extra copy of each selected row."""
    if frac <= 0:
        return df
    numbered = number_copies(df)
    extra = numbered.filter(_selected(numbered, frac, seed, SALTS["duplicates"]))
    return numbered.unionByName(extra).drop(COPY)


def _rewrite(df: DataFrame, column: str, frac: float, seed: int, salt: int, new: Column) -> DataFrame:
    numbered = number_copies(df)
    hit = _selected(numbered, frac, seed, salt)
    return numbered.withColumn(column, F.when(hit, new).otherwise(F.col(column))).drop(COPY).select(*df.columns)


def inject_nulls(df: DataFrame, column: str = "region", frac: float = 0.015, seed: int = 42) -> DataFrame:
    """Null ``column`` on selected rows."""
    dtype = dict(df.dtypes)[column]
    return _rewrite(df, column, frac, seed, SALTS["nulls"], F.lit(None).cast(dtype))


def inject_sign_flips(df: DataFrame, column: str = "quantity", frac: float = 0.005, seed: int = 42) -> DataFrame:
    """Negate ``column`` on selected rows (null stays null)."""
    return _rewrite(df, column, frac, seed, SALTS["sign_flips"], -F.col(column))


def inject_outliers(df: DataFrame, column: str = "unit_price", frac: float = 0.002, factor: float = 75.0,
                    seed: int = 42) -> DataFrame:
    """Multiply ``column`` by ``factor`` (50 to 100) on selected rows."""
    if not 50 <= factor <= 100:
        raise ValueError("factor must lie between 50 and 100")
    dtype = dict(df.dtypes)[column]
    return _rewrite(df, column, frac, seed, SALTS["outliers"], (F.col(column) * F.lit(factor)).cast(dtype))


def inject_text_noise(df: DataFrame, column: str = "category", frac: float = 0.01, seed: int = 42) -> DataFrame:
    """Upper-case ``column`` and append two spaces on selected rows."""
    return _rewrite(df, column, frac, seed, SALTS["text_noise"], F.concat(F.upper(F.col(column)), F.lit("  ")))


def shuffle_rows(df: DataFrame, seed: int = 42) -> DataFrame:
    """Rows in ascending ``shuffle_key``, a seeded hash of values and copy number.

    Copy numbers keep identical rows on distinct keys, so the range-partitioned
    sort stays balanced even when one row repeats very often.
    """
    numbered = number_copies(df)
    keyed = numbered.withColumn("shuffle_key", row_hash(numbered, seed, SALTS["shuffle"]))
    return keyed.drop(COPY).select(*df.columns, "shuffle_key").orderBy("shuffle_key")
