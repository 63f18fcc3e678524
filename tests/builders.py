"""Small input tables built inside tests."""

from __future__ import annotations

import datetime as dt

from basketry import schemas


def d(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def raw_lines(spark, rows):
    """Raw lines from tuples of the eight line columns (dates as text)."""
    fixed = [(r[0], r[1], d(r[2]), r[3], r[4], r[5], r[6], r[7]) for r in rows]
    return spark.createDataFrame(fixed, schemas.RAW_LINES)


def clean_lines(spark, rows):
    """Clean lines from tuples: order_id, customer_id, date, product_id, category, quantity,
    unit_price, region, is_return; revenue and month are derived."""
    fixed = []
    for r in rows:
        rev = (-1 if r[8] else 1) * r[5] * r[6] if r[6] is not None else None
        fixed.append((r[0], r[1], d(r[2]), r[3], r[4], r[5], r[6], r[7], r[8], rev, r[2][:7]))
    return spark.createDataFrame(fixed, schemas.CLEAN_LINES)


def customers(spark, rows):
    fixed = [(r[0], r[1], d(r[2]), r[3]) for r in rows]
    return spark.createDataFrame(fixed, schemas.CUSTOMERS)
