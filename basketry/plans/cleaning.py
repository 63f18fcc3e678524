"""Cleaning jobs over a data folder holding ``order_lines``, ``customers`` and ``products``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import cleaning as ops
from basketry.plans import inputs


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the clean line table and its audit record, and return the table."""
    clean, report = ops.clean_with_report(inputs.raw_lines(spark, data_dir))
    inputs.report(spark, data_dir, "cleaning_report", report)
    return inputs.replaced(spark, data_dir, "clean_lines", clean)


def write_clean_transactions(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Clean the raw export, replace the clean table at ``out_path`` and return the audit record."""
    clean, report = ops.clean_with_report(inputs.raw_lines(spark, data_dir))
    clean.write.mode("overwrite").parquet(out_path)
    return report


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cleaning_report(inputs.raw_lines(spark, data_dir))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.dedup_exact(inputs.raw_lines(spark, data_dir))


def standardize_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit of the category text repair: every raw spelling, its standard form and line count."""
    return ops.category_spellings(inputs.raw_lines(spark, data_dir))


def cap_outliers_iqr(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cap_outliers_report(inputs.raw_lines(spark, data_dir))


def approx_price_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_price_fences(inputs.raw_lines(spark, data_dir))


def orphan_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw lines without a known account or product to a table of their own, and return it."""
    orphans = ops.orphan_order_lines(inputs.raw_lines(spark, data_dir),
                                     inputs.customers(spark, data_dir), inputs.products(spark, data_dir))
    return inputs.replaced(spark, data_dir, "quarantine", orphans)
