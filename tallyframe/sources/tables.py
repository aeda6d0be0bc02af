"""Parquet tables stored as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Columns of the typed invoice line table, in stored order.
INVOICE_LINE_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_date",
    "unit_price",
    "customer_id",
    "country",
    "file_name",
)
# Columns of the yearly flight route summaries, in stored order.
FLIGHT_SUMMARY_COLUMNS = ("dest_country_name", "origin_country_name", "count", "file_name")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` under ``folder``. Selecting columns later prunes the Parquet scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def invoice_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "invoice_lines")


def flight_summary(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "flight_summary")
