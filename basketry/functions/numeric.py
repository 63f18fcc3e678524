"""Column helpers for rounding and safe arithmetic."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(col: Column | str, places: int) -> Column:
    """Round to ``places`` decimals, halves away from zero.

    Works on the binary value (``floor(|x|·10^p + 0.5)``), so the result does
    not depend on how a double prints; null stays null.
    """
    c = F.col(col) if isinstance(col, str) else col
    scale = float(10 ** places)
    return F.signum(c) * F.floor(F.abs(c) * F.lit(scale) + F.lit(0.5)) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """``num / den`` as double, null when ``den`` is 0 or null."""
    return F.try_divide(num.cast("double"), den.cast("double"))


MONEY_SCALE = 1_000_000


def money_units(col: Column | str) -> Column:
    """A money amount as a whole number of millionths, for exact sums. Decimals leave room for sums of any table."""
    c = F.col(col) if isinstance(col, str) else col
    return F.round(c * F.lit(float(MONEY_SCALE))).cast("decimal(20,0)")


def from_money_units(col: Column | str) -> Column:
    """Millionths back to a money amount (double)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("double") / F.lit(float(MONEY_SCALE))


def money_sum(col: Column | str) -> Column:
    """Sum of money amounts that does not depend on the order of addition.

    Each amount is rounded to millionths and summed as a decimal, so
    the result is the same under any partitioning (a double sum can differ
    in its last bits between runs). Nulls are ignored; all-null gives null.
    """
    return from_money_units(F.sum(money_units(col)))
