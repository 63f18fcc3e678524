"""Analysis jobs over a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.operators import analyses as ops
from basketry.plans import inputs
from basketry.sources import sql_tables


def monthly_revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_revenue_trend(inputs.clean_lines(spark, data_dir))


def top_customers_by_revenue_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_customers_by_revenue_rank(inputs.clean_lines(spark, data_dir))


def category_share_of_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.category_share_of_revenue(inputs.clean_lines(spark, data_dir))


def monthly_signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_signup_cohort_retention(inputs.clean_lines(spark, data_dir),
                                               inputs.customers(spark, data_dir))


def rfm_raw_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.rfm_raw_components(inputs.clean_lines(spark, data_dir))


def monthly_category_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.monthly_category_revenue(inputs.clean_lines(spark, data_dir))


def return_rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_rate_by_category(inputs.clean_lines(spark, data_dir))


def top_products_by_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.top_products_by_revenue(inputs.clean_lines(spark, data_dir), inputs.products(spark, data_dir))


def approx_monthly_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.approx_monthly_active_customers(inputs.clean_lines(spark, data_dir))


def named_analyses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the clean and customer tables for SQL and run the five named analyses.

    Returns one row per result row: the analysis name, the row's position in
    that result and the row as JSON.
    """
    clean = inputs.clean_lines(spark, data_dir)
    sql_tables.register_tables({"transactions": clean, "customers": inputs.customers(spark, data_dir)})
    results = sql_tables.named_queries(spark, sql_tables.NAMED_ANALYSES)
    return sql_tables.stack_results(results)


def cohort_retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.cohort_retention_curve(inputs.clean_lines(spark, data_dir), inputs.customers(spark, data_dir))


def rfm_sql_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purchasers' SQL RFM components beside the feature table's values, with a match status."""
    from basketry.plans.customers import current_customer_features
    clean = inputs.clean_lines(spark, data_dir)
    return ops.rfm_cross_check(ops.rfm_raw_components(clean), current_customer_features(spark, data_dir))


def return_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.return_reconciliation(inputs.clean_lines(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.products_bought_together(inputs.clean_lines(spark, data_dir))


def revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops.revenue_restatements(inputs.raw_lines(spark, data_dir))


def keyed_price_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the repaired lines, which cleaning can read like the export, and how many lines each factor changed."""
    repaired = ops.keyed_price_repair(inputs.raw_lines(spark, data_dir), inputs.products(spark, data_dir))
    repaired = inputs.replaced(spark, data_dir, "repaired_lines", repaired)
    inputs.report(spark, data_dir, "price_repairs", repaired.groupBy("factor").count())
    return repaired
