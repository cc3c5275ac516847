"""Readers for the order tables, always with a declared schema (no inference pass)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from orderwright.schemas import ORDER_LINE_SCHEMA, ORDER_UPDATE_SCHEMA

EXPORT_LINES_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType(), True),
    T.StructField("line_no", T.LongType(), True),
    T.StructField("line", T.StringType(), True),
])

ORDER_LINES = "order_lines"
ORDER_UPDATES = "order_updates"
EXPORT_CSV_LINES = "export_csv_lines"
DELIVERY_PROMISES = "delivery_promises"


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One export of order lines (24 columns)."""
    return spark.read.schema(ORDER_LINE_SCHEMA).parquet(table_path(data_dir, ORDER_LINES))


def read_order_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The change feed: later exports, each row stamped with ``exportedAt``."""
    return spark.read.schema(ORDER_UPDATE_SCHEMA).parquet(table_path(data_dir, ORDER_UPDATES))


def read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw text of export files, one row per physical line."""
    return spark.read.schema(EXPORT_LINES_SCHEMA).parquet(table_path(data_dir, EXPORT_CSV_LINES))


def read_delivery_promises(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery days promised at checkout, at most one row per order."""
    schema = "orderNumber bigint, promisedDays bigint"
    return spark.read.schema(schema).parquet(table_path(data_dir, DELIVERY_PROMISES))
