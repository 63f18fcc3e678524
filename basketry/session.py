"""Spark session and shared-folder helpers.

Jobs that need to cut lineage or keep intermediate tables write them under the
folder named by ``spark.checkpoint.dir``. On a cluster that folder must be a
shared file system; only a local-mode session may fall back to a private
temporary folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_NAMED: set[str] = set()  # scratch folders of this process


def get_spark(app_name: str = "basketry", master: str | None = None,
              conf: dict[str, str] | None = None) -> SparkSession:
    """Build or fetch a session with the settings the jobs assume (UTC, AQE on)."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    Read from ``spark.checkpoint.dir`` (or the context's checkpoint folder).
    When neither is set, a local-mode session gets a fresh private folder; a
    cluster session fails instead, because a machine-local folder is not
    visible to other executors.
    """
    sc = spark.sparkContext
    root = sc.getCheckpointDir()
    if root:
        return root
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(HDFS, S3, ...) so checkpoints survive executor loss")
        root = tempfile.mkdtemp(prefix="basketry-ckpt-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder."""
    root = checkpoint_root(spark)
    path = os.path.join(root, f"{name}-{uuid.uuid4().hex[:12]}")
    _NAMED.add(path)
    return path


def written(table: DataFrame, name: str) -> DataFrame:
    """``table`` written to a new folder under the shared checkpoint folder and read back, so that it is computed once."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    return table.sparkSession.read.parquet(path)


def delete_scratch(spark: SparkSession, path: str) -> None:
    """Delete a folder that ``scratch_path`` named in this process."""
    if path not in _NAMED:
        raise ValueError(f"{path} is not a scratch folder of this process")
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(jpath, True)
    _NAMED.discard(path)
