"""Metric jobs over the churn panel with a deterministic stand-in score.

The stand-in ``score = recency_days / 90`` (class 1 above 0.5) has many ties,
which exercises the tie handling of every ranking metric without a model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.operators import metrics as ev
from basketry.plans.customers import panel_table

STAND_IN_MODEL = "stand_in_recency"


def recency_stand_in(panel: DataFrame) -> DataFrame:
    """Scored rows from a panel: label = future_churn, score = recency_days / 90."""
    score = F.col("recency_days") / F.lit(90.0)
    return panel.select(F.col("future_churn").cast("int").alias("label"), score.alias("score"),
                        (score > 0.5).cast("int").alias("prediction"))


def stand_in_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return recency_stand_in(panel_table(spark, data_dir))


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_auc(stand_in_scores(spark, data_dir))


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.average_precision(stand_in_scores(spark, data_dir))


def binary_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.binary_metrics(stand_in_scores(spark, data_dir), STAND_IN_MODEL)


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.confusion_matrix(stand_in_scores(spark, data_dir))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.classification_report(stand_in_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return ev.roc_curve(stand_in_scores(spark, data_dir), STAND_IN_MODEL)
