"""Defect-injection jobs over a data folder's raw order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import defects as dq
from basketry.plans import inputs


def inject_duplicates(spark: SparkSession, data_dir: str, frac: float = 0.008, seed: int = 42) -> DataFrame:
    return dq.inject_duplicates(inputs.raw_lines(spark, data_dir), frac, seed)


def inject_nulls(spark: SparkSession, data_dir: str, column: str = "region", frac: float = 0.015,
                 seed: int = 42) -> DataFrame:
    return dq.inject_nulls(inputs.raw_lines(spark, data_dir), column, frac, seed)


def inject_sign_flips(spark: SparkSession, data_dir: str, column: str = "quantity", frac: float = 0.005,
                      seed: int = 42) -> DataFrame:
    return dq.inject_sign_flips(inputs.raw_lines(spark, data_dir), column, frac, seed)


def inject_outliers(spark: SparkSession, data_dir: str, column: str = "unit_price", frac: float = 0.002,
                    factor: float = 75.0, seed: int = 42) -> DataFrame:
    return dq.inject_outliers(inputs.raw_lines(spark, data_dir), column, frac, factor, seed)


def inject_text_noise(spark: SparkSession, data_dir: str, column: str = "category", frac: float = 0.01,
                      seed: int = 42) -> DataFrame:
    return dq.inject_text_noise(inputs.raw_lines(spark, data_dir), column, frac, seed)


def shuffle_rows(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    return dq.shuffle_rows(inputs.raw_lines(spark, data_dir), seed)
