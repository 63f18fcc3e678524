"""Streaming ingestion of the nightly order-line export.

The export folder is read as a file stream with a declared schema. Each
micro-batch is handled in ``foreachBatch``:

* its lines are reduced to distinct eight-column lines with their earliest
  ``exported_at``;
* lines already in the line table are removed with a null-safe anti join that
  reads only the order months present in the batch (the table is partitioned
  by ``order_month``, so the months prune the scan);
* the new lines are written under ``batch_id=<id>`` with dynamic partition
  overwrite, so a replayed batch after a restart replaces its own output
  instead of adding it twice.

No watermark is used: a line is counted however late it arrives. The
stream's checkpoint records which files each batch read, so a restart neither
skips nor repeats input. Batches may come in any order: a copy that was exported
earlier than the one known is added too, and readers take the earliest.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.schemas import LINE_COLUMNS, ORDER_LINES

MONTH = "order_month"
BATCH = "batch_id"


def stream_source(spark: SparkSession, path: str) -> str:
    """A file-stream source for ``path``: the folder itself, or a glob naming a single file."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        folder, name = os.path.split(path.rstrip("/"))
        return os.path.join(folder, f"{{{name}}}")
    return path


def read_export_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    source = stream_source(spark, source)
    reader = spark.readStream.schema(ORDER_LINES)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _null_safe_keys(left: DataFrame, right: DataFrame):
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in LINE_COLUMNS])


def _read_table(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "UNABLE_TO_INFER_SCHEMA" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def new_distinct_lines(batch: DataFrame, lines_path: str, batch_id: int, or_earlier: bool = False) -> DataFrame:
    """Distinct lines of the batch that the line table does not hold yet (``or_earlier``: or only with a later export time)."""
    spark = batch.sparkSession
    distinct = batch.groupBy(*LINE_COLUMNS).agg(F.min("exported_at").alias("first_exported_at")) \
        .withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))
    existing = _read_table(spark, lines_path)
    if existing is None:
        return distinct
    months = [r[0] for r in distinct.select(MONTH).distinct().collect()]
    seen = existing.filter(F.col(MONTH).isin(months) & (F.col(BATCH) != batch_id)).select(*LINE_COLUMNS, "first_exported_at")
    same = _null_safe_keys(distinct, seen)
    if or_earlier:
        same &= seen["first_exported_at"] <= distinct["first_exported_at"]
    return distinct.join(seen, same, "left_anti")


def _write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


def line_table_writer(lines_path: str):
    """``foreachBatch`` handler that appends each new distinct line once."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = new_distinct_lines(batch, lines_path, batch_id, or_earlier=True).withColumn(BATCH, F.lit(batch_id))
        _write_partitions(new, lines_path, [MONTH, BATCH])

    return handle


def daily_table_writer(lines_path: str, daily_path: str):
    """``foreachBatch`` handler that adds new lines and recomputes the days they touch."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = new_distinct_lines(batch, lines_path, batch_id).withColumn(BATCH, F.lit(batch_id)).cache()
        _write_partitions(new, lines_path, [MONTH, BATCH])
        touched = [r[0] for r in new.select(MONTH).distinct().collect()]
        days = new.filter(F.col("quantity") >= 0).select("order_date").distinct()
        lines = spark.read.parquet(lines_path).filter(F.col(MONTH).isin(touched) & (F.col("quantity") >= 0))
        daily = lines.join(F.broadcast(days), "order_date", "left_semi").groupBy("order_date").agg(
            F.sum(F.col("quantity") * F.col("unit_price")).alias("gross_revenue"),
            F.count(F.lit(1)).alias("lines"), F.countDistinct("order_id").alias("orders"))
        _write_partitions(daily.withColumn(BATCH, F.lit(batch_id)), daily_path, [BATCH])
        new.unpersist()

    return handle


def run_line_dedup(spark: SparkSession, source: str, lines_path: str, checkpoint: str,
                   files_per_batch: int | None = None) -> None:
    """Process every export file available now into the repeat-free line table."""
    query = (read_export_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(line_table_writer(lines_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def run_daily_revenue(spark: SparkSession, source: str, lines_path: str, daily_path: str, checkpoint: str,
                      files_per_batch: int | None = None) -> None:
    """Process every export file available now into the daily gross-sales table."""
    query = (read_export_stream(spark, source, files_per_batch).writeStream
             .foreachBatch(daily_table_writer(lines_path, daily_path))
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_line_table(spark: SparkSession, lines_path: str) -> DataFrame:
    """The repeat-free line table: one row per distinct line with its first export time."""
    return spark.read.parquet(lines_path).groupBy(*LINE_COLUMNS).agg(F.min("first_exported_at").alias("first_exported_at"))


def read_daily_table(spark: SparkSession, daily_path: str) -> DataFrame:
    """Current daily gross sales: for each day, the row written by the latest batch."""
    daily = spark.read.parquet(daily_path)
    latest = daily.groupBy("order_date").agg(F.max(BATCH).alias(BATCH))
    return daily.join(latest, ["order_date", BATCH]).select(
        "order_date", "gross_revenue", F.col("lines").cast("bigint"), F.col("orders").cast("bigint"))


def job_paths(root: str) -> dict[str, str]:
    return {name: os.path.join(root, name) for name in ("lines", "daily", "checkpoint")}
