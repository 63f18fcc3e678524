"""Streaming and incremental jobs over a data folder's order-line export.

The export table of the folder is the stream source. Outputs go to a fresh
folder under the session's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from basketry.session import scratch_path
from basketry.sources.tables import table_path
from basketry.streaming import customer_state as cs
from basketry.streaming import exports as ex


def streaming_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ex.job_paths(scratch_path(spark, "line-dedup"))
    ex.run_line_dedup(spark, table_path(data_dir, "order_lines"), paths["lines"], paths["checkpoint"])
    return ex.read_line_table(spark, paths["lines"])


def streaming_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    paths = ex.job_paths(scratch_path(spark, "daily-revenue"))
    ex.run_daily_revenue(spark, table_path(data_dir, "order_lines"), paths["lines"], paths["daily"],
                         paths["checkpoint"])
    return ex.read_daily_table(spark, paths["daily"])


def incremental_customer_state_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge every nightly export into the customer state."""
    raw = spark.read.schema(ex.ORDER_LINES).parquet(table_path(data_dir, "order_lines"))
    return cs.merge_exports(spark, raw, scratch_path(spark, "customer-state"))
