"""Reading tables of texts, and joining them with smaller tables."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.session import delete_scratch, scratch_path
from basketry.sources.tables import table_path

BROADCAST_ROWS = 1_000_000
BATCH_BYTES = "4m"
_FOLDERS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def bound_batches(spark: SparkSession) -> None:
    """Limit the batches that Python workers get by size, as texts may be long; Spark by default only counts rows."""
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def read_texts(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A table of texts in a data folder, with batches for Python workers bounded by size."""
    bound_batches(spark)
    return spark.read.parquet(table_path(data_dir, name))


def broadcast_if_small(table: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a table of short rows for broadcasting if it has at most ``rows``, so that long texts needn't be shuffled to join it.

    Larger tables stay as they are and are joined by shuffling. The rows are counted, so pass a stored table.
    """
    return F.broadcast(table) if table.limit(rows + 1).count() <= rows else table


def stored(table: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared checkpoint folder and read it back, so that nothing before it runs again."""
    path = scratch_path(table.sparkSession, name)
    table.write.parquet(path)
    back = table.sparkSession.read.parquet(path)
    _FOLDERS[back] = path
    return back


def discard(*tables: DataFrame) -> None:
    """Delete stored tables that nothing will read any more; pass what ``stored`` returned."""
    for table in tables:
        delete_scratch(table.sparkSession, _FOLDERS.pop(table))


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished queries now.

    It deletes them when the JVM collects their plans, which a driver with free
    memory may put off until the disks are full.
    """
    spark.sparkContext._jvm.System.gc()


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once per row, however often ``use`` mentions it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))
