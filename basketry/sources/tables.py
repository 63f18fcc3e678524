"""Readers for the raw retail tables, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from basketry import schemas


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_order_lines(spark: SparkSession, path: str) -> DataFrame:
    """The raw order-line export (nine columns, exported_at included)."""
    return spark.read.schema(schemas.ORDER_LINES).parquet(path)


def read_customers(spark: SparkSession, path: str) -> DataFrame:
    """The customer master."""
    return spark.read.schema(schemas.CUSTOMERS).parquet(path)


def read_products(spark: SparkSession, path: str) -> DataFrame:
    """The product catalogue."""
    return spark.read.schema(schemas.PRODUCTS).parquet(path)


def load_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The three raw tables of a data folder, by name."""
    return {
        "order_lines": read_order_lines(spark, table_path(data_dir, "order_lines")),
        "customers": read_customers(spark, table_path(data_dir, "customers")),
        "products": read_products(spark, table_path(data_dir, "products")),
    }
