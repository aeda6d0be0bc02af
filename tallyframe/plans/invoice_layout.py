"""Layout queries over invoice lines: partition spread and row ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallyframe.operators import layout
from tallyframe.sources.tables import invoice_lines


def invoice_partition_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per non-empty partition after spreading the lines evenly over five partitions."""
    return layout.partition_profile(invoice_lines(spark, folder), 5)


def invoice_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Every line with a unique 64-bit id that increases within a partition."""
    return layout.with_row_ids(invoice_lines(spark, folder), "row_id")
