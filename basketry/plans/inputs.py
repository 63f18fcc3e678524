"""Shared inputs of the jobs: raw tables and the clean line table.

The clean line table feeds most jobs, and a job usually reads it in several
branches. Rebuilding it per branch would repeat the de-duplication shuffle of
the whole export each time (Catalyst pushes different filters into each
branch, so the shuffles cannot be shared). Its distinct lines are therefore written
once per application and source version to the shared checkpoint folder: later
scans get column pruning, and an executor loss re-reads files instead of repeating
the shuffle. Only the cheap rules run again on every read.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from basketry.operators.cleaning import clean_transactions
from basketry.session import checkpoint_root, scratch_path
from basketry.sources.tables import read_customers, read_order_lines, read_products, table_path

_MATERIALISED: dict[tuple, str] = {}
_CLEAN: dict[tuple, DataFrame] = {}
TASK_BYTES = {"spark.sql.files.maxPartitionBytes": "32m", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m"}
SOURCES = ("order_lines", "customers", "products")


def bound_tasks(spark: SparkSession) -> None:
    """Limit what a task reads: lines take ten times as much memory while they are grouped or sorted as in files."""
    for name, size in TASK_BYTES.items():
        spark.conf.set(name, size)


def raw_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    bound_tasks(spark)
    return read_order_lines(spark, table_path(data_dir, "order_lines"))


def customers(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_customers(spark, table_path(data_dir, "customers"))


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_products(spark, table_path(data_dir, "products"))


def source_version(spark: SparkSession, data_dir: str) -> tuple:
    """Sizes and modification times of the source tables, to tell versions apart."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    stamp = []
    for name in SOURCES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(data_dir, name))
        fs = path.getFileSystem(conf)
        if not fs.exists(path):
            stamp.append((name, None))
            continue
        summary = fs.getContentSummary(path)
        stamp.append((name, summary.getLength(), summary.getFileCount(),
                      fs.getFileStatus(path).getModificationTime()))
    return tuple(stamp)


def _key(spark: SparkSession, name: str, data_dir: str) -> tuple:
    return spark.sparkContext.applicationId, name, os.path.abspath(data_dir), source_version(spark, data_dir)


def materialised(spark: SparkSession, name: str, data_dir: str, build: Callable[[], DataFrame]) -> DataFrame:
    """``build()`` written once per application, data folder and source version, then read back."""
    key = _key(spark, name, data_dir)
    path = _MATERIALISED.get(key)
    if path is None:
        path = scratch_path(spark, name)
        build().write.parquet(path)
        _MATERIALISED[key] = path
    return spark.read.parquet(path)


def provide(spark: SparkSession, name: str, data_dir: str, path: str) -> DataFrame:
    """Let later jobs of this application read the table at ``path`` where they would build ``name`` anew."""
    _MATERIALISED[_key(spark, name, data_dir)] = path
    return spark.read.parquet(path)


def output_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """Where jobs keep the output ``name`` of a data folder; every run replaces it."""
    tag = hashlib.sha1(os.path.abspath(data_dir).encode()).hexdigest()[:12]
    return os.path.join(checkpoint_root(spark), "outputs", tag, name)


def replaced(spark: SparkSession, data_dir: str, name: str, table: DataFrame, *partition_by: str) -> DataFrame:
    """Write ``table`` as the output ``name`` of a data folder, instead of any earlier one, and read it back."""
    path = output_path(spark, data_dir, name)
    table.write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    return spark.read.schema(table.schema).parquet(path)


def report(spark: SparkSession, data_dir: str, name: str, row: DataFrame) -> None:
    """Write a one-row report of a job as a JSON document beside its output."""
    row.coalesce(1).write.mode("overwrite").json(output_path(spark, data_dir, name))


def clean_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """The clean line table derived from the raw export of ``data_dir``."""
    bound_tasks(spark)
    key = _key(spark, "clean-lines", data_dir)
    if key in _MATERIALISED:
        return spark.read.parquet(_MATERIALISED[key])
    if key not in _CLEAN:
        _CLEAN[key] = clean_transactions(raw_lines(spark, data_dir))
    return _CLEAN[key]
