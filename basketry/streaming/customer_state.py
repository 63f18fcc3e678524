"""Incremental per-customer activity state, merged one export batch at a time.

State layout under one root folder:

* ``lines/order_month=.../batch=...``: the distinct order lines (eight line
  columns), appended once. A batch's lines are checked against the stored
  lines of the order months it touches only (partition pruning), so a nightly
  batch never scans the whole history.
* ``orders/order_month=...``: per (customer, month, order) aggregates,
  rewritten only for the months a batch touches.
* ``customers-<v>``: one row per customer; a merge recomputes only the
  customers in the batch from their order rows and keeps the rest.
* ``_progress/v-<v>``: the merged batch keys, written after the state.

Every step is a set union, a recomputation from the union, or a maximum, so
merging a batch twice, or batches in any order, gives the same state. A batch
replayed after a stop overwrites its own partitions instead of adding to them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from basketry.functions.numeric import from_money_units, money_units
from basketry.schemas import LINE_COLUMNS
from basketry.sources.files import path_exists

STATE_COLUMNS = ["customer_id", "first_purchase", "last_purchase", "orders", "gross_revenue",
                 "return_lines", "last_exported_at"]
MONTH, BATCH = "order_month", "batch"
EMPTY_STATE = ("customer_id string, first_purchase date, last_purchase date, orders bigint, "
               "gross_revenue double, return_lines bigint, last_exported_at timestamp")


def batch_lines(batch: DataFrame) -> DataFrame:
    """Distinct lines of a batch with their order month."""
    return batch.select(*LINE_COLUMNS).distinct().withColumn(MONTH, F.date_format("order_date", "yyyy-MM"))


def order_aggregates(lines: DataFrame) -> DataFrame:
    """Per (customer, order month, order) aggregates of distinct lines; purchases have quantity >= 0.

    Revenue is kept in whole millionths so sums are exact in any order.
    """
    buy = F.col("quantity") >= 0
    return lines.groupBy("customer_id", MONTH, "order_id").agg(
        F.max(buy.cast("int")).alias("purchase"),
        F.min(F.when(buy, F.col("order_date"))).alias("first_purchase"),
        F.max(F.when(buy, F.col("order_date"))).alias("last_purchase"),
        F.sum(F.when(buy, money_units(F.col("quantity") * F.col("unit_price")))).alias("revenue_units"),
        F.count_if(~buy).cast("bigint").alias("return_lines"))


def customer_rollup(orders: DataFrame) -> DataFrame:
    """Customer rows from their order aggregates (without the export time).

    An order counts once even if its lines fall in several months.
    """
    per_order = orders.groupBy("customer_id", "order_id").agg(
        F.max("purchase").alias("purchase"), F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"), F.sum("revenue_units").alias("revenue_units"),
        F.sum("return_lines").alias("return_lines"))
    return per_order.groupBy("customer_id").agg(
        F.min("first_purchase").alias("first_purchase"), F.max("last_purchase").alias("last_purchase"),
        F.sum("purchase").cast("bigint").alias("orders"),
        F.coalesce(from_money_units(F.sum("revenue_units")), F.lit(0.0)).alias("gross_revenue"),
        F.sum("return_lines").cast("bigint").alias("return_lines"))


def _write_partitions(df: DataFrame, path: str, partitions: list[str]) -> None:
    df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partitions).parquet(path)


class CustomerStateStore:
    """The state folders of one incremental customer table."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root
        self.lines = os.path.join(root, "lines")
        self.orders = os.path.join(root, "orders")

    def committed_version(self) -> int:
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(os.path.join(self.root, "_progress"))
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(marker):
            return -1
        names = [st.getPath().getName() for st in fs.listStatus(marker)]
        return max((int(n.split("-")[1]) for n in names if n.startswith("v-")), default=-1)

    def merged_batches(self) -> set[str]:
        v = self.committed_version()
        if v < 0:
            return set()
        return {r[0] for r in self.spark.read.text(os.path.join(self.root, "_progress", f"v-{v}")).collect()}

    def customers(self) -> DataFrame:
        v = self.committed_version()
        if v < 0:
            return self.spark.createDataFrame([], EMPTY_STATE)
        return self.spark.read.parquet(os.path.join(self.root, f"customers-{v}"))

    def merge(self, batch: DataFrame, keys: list[str]) -> None:
        """Merge the raw lines of some exports, record each of their ``keys`` and commit a new version."""
        key = keys[0]
        spark = self.spark
        incoming = batch_lines(batch).cache()
        months = [r[0] for r in incoming.select(MONTH).distinct().collect()]
        if path_exists(spark, self.lines):
            stored = spark.read.parquet(self.lines).filter(
                F.col(MONTH).isin(months) & (F.col(BATCH) != key)).select(*LINE_COLUMNS)
            cond = [incoming[c].eqNullSafe(stored[c]) for c in LINE_COLUMNS]
            cond_all = cond[0]
            for c in cond[1:]:
                cond_all = cond_all & c
            new = incoming.join(stored, cond_all, "left_anti")
        else:
            new = incoming
        _write_partitions(new.withColumn(BATCH, F.lit(key)), self.lines, [MONTH, BATCH])
        touched_lines = spark.read.parquet(self.lines).filter(F.col(MONTH).isin(months))
        _write_partitions(order_aggregates(touched_lines), self.orders, [MONTH])
        touched = incoming.select("customer_id").distinct()
        rolled = customer_rollup(spark.read.parquet(self.orders).join(touched, "customer_id", "left_semi"))
        exported = batch.groupBy("customer_id").agg(F.max("exported_at").alias("_batch_exp"))
        previous = self.customers()
        prev_exp = previous.select("customer_id", F.col("last_exported_at").alias("_prev_exp"))
        updated = (touched.join(rolled, "customer_id", "left").join(exported, "customer_id", "left")
                   .join(prev_exp, "customer_id", "left")
                   .withColumn("last_exported_at", F.greatest("_batch_exp", "_prev_exp"))
                   .withColumn("orders", F.coalesce("orders", F.lit(0)).cast("bigint"))
                   .withColumn("gross_revenue", F.coalesce("gross_revenue", F.lit(0.0)))
                   .withColumn("return_lines", F.coalesce("return_lines", F.lit(0)).cast("bigint"))
                   .select(*STATE_COLUMNS))
        state = previous.join(touched, "customer_id", "left_anti").unionByName(updated)
        v = self.committed_version() + 1
        state.write.mode("overwrite").parquet(os.path.join(self.root, f"customers-{v}"))
        done = self.merged_batches() | set(keys)
        spark.createDataFrame([(b,) for b in sorted(done)], "value string").coalesce(1) \
            .write.mode("overwrite").text(os.path.join(self.root, "_progress", f"v-{v}"))
        incoming.unpersist()


def merge_exports(spark: SparkSession, raw: DataFrame, root: str) -> DataFrame:
    """Merge the exports in ``raw`` that aren't in the state yet; return the customer state.

    An export is told by its ``exported_at``. All pending exports are merged in
    one pass and recorded one by one, so a later call finds exactly those that
    came since. A stop before the commit loses nothing: the next call repeats it.
    """
    store = CustomerStateStore(spark, root)
    keyed = raw.withColumn("_export", F.date_format("exported_at", "yyyy-MM-dd'T'HHmmss.SSSSSS"))
    done = spark.createDataFrame([(key,) for key in store.merged_batches()], "_export string")
    pending = keyed.join(done, "_export", "left_anti")
    keys = sorted(r[0] for r in pending.select("_export").distinct().collect())
    if keys:
        store.merge(pending.drop("_export"), keys)
    return store.customers().select(*STATE_COLUMNS)
