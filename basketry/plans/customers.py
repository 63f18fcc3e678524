"""Customer feature, RFM and panel jobs over a data folder."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas
from basketry.operators import cleaning as cl
from basketry.operators import features as fe
from basketry.operators import panel as pn
from basketry.plans import inputs
from basketry.session import written
from basketry.sources.files import csv_scan, csv_sink


def customer_features_as_of(spark: SparkSession, data_dir: str, obs_date: dt.date | str | None = None,
                            ) -> DataFrame:
    """Features as of ``obs_date``; by default 180 days before the latest order date."""
    clean = inputs.clean_lines(spark, data_dir)
    if obs_date is None:
        obs_date = fe.latest_order_date(clean) - dt.timedelta(days=180)
    return fe.customer_features_as_of(clean, inputs.customers(spark, data_dir), obs_date)


def current_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current feature table, written once per application and source version."""
    return inputs.materialised(
        spark, "current-features", data_dir,
        lambda: fe.current_customer_features(inputs.clean_lines(spark, data_dir), inputs.customers(spark, data_dir)))


def publish_customer_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current feature table and a report with the churned share, and return the table."""
    current = inputs.replaced(spark, data_dir, "customer_features", current_customer_features(spark, data_dir))
    inputs.report(spark, data_dir, "customer_kpis", fe.customer_kpis(current))
    return current


def customer_features_from_csv(spark: SparkSession, lines_path: str, customers_path: str, out_dir: str) -> DataFrame:
    """From CSV files of order lines and customers to ``clean_lines`` and ``customer_features`` as CSV under ``out_dir``."""
    clean = written(cl.clean_transactions(csv_scan(spark, lines_path, schemas.RAW_LINES)), "clean-lines")
    csv_sink(clean, os.path.join(out_dir, "clean_lines"))
    features = fe.current_customer_features(clean, csv_scan(spark, customers_path, schemas.CUSTOMERS))
    csv_sink(features, os.path.join(out_dir, "customer_features"))
    return csv_scan(spark, os.path.join(out_dir, "customer_features"), features.schema)


def rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return current_customer_features(spark, data_dir).select(
        "customer_id", "recency_days", "frequency", "monetary", "R_score", "F_score", "M_score", "RFM_score")


def rfm_cell_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.rfm_cell_counts(current_customer_features(spark, data_dir))


def customer_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    return fe.customer_kpis(current_customer_features(spark, data_dir))


def snapshot_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = inputs.clean_lines(spark, data_dir)
    return pn.snapshot_dates(clean, pn.plan_snapshots(clean))


def rolling_snapshot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = inputs.clean_lines(spark, data_dir)
    return pn.rolling_snapshot_features(clean, inputs.customers(spark, data_dir), pn.plan_snapshots(clean))


def panel_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The churn panel, written once per application and source version (rows unordered)."""
    def build() -> DataFrame:
        clean = inputs.clean_lines(spark, data_dir)
        return pn.panel_rows(clean, inputs.customers(spark, data_dir), pn.plan_snapshots(clean))
    return inputs.materialised(spark, "churn-panel", data_dir, build)


def churn_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the churn panel by T0, with a summary, and return it sorted by T0, then customer_id."""
    panel = inputs.replaced(spark, data_dir, "churn_panel", panel_table(spark, data_dir), "T0")
    inputs.report(spark, data_dir, "panel_summary", pn.panel_summary(panel))
    return panel.orderBy("T0", "customer_id")


def panel_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.panel_summary(panel_table(spark, data_dir))


def temporal_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return pn.temporal_split(panel_table(spark, data_dir))
