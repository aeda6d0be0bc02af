"""Queries that drop, fill, replace and de-duplicate invoice lines, and the cleaning job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import dates
from tallyframe.operators import cleaning
from tallyframe.operators.relational import sorted_rows
from tallyframe.plans._duck import INVOICE_TS
from tallyframe.session import fresh_subdir
from tallyframe.sources.tables import invoice_lines

_NINE = "invoice_no, stock_code, description, quantity, invoice_date, unit_price, customer_id, country, file_name"


def lines_drop_any_null(spark: SparkSession, folder: str) -> DataFrame:
    """Lines with a value in every column (a NaN price counts as missing)."""
    return cleaning.drop_incomplete(invoice_lines(spark, folder))


LINES_DROP_ANY_NULL_SQL = """
SELECT * FROM invoice_lines
WHERE invoice_no IS NOT NULL AND stock_code IS NOT NULL AND description IS NOT NULL
  AND quantity IS NOT NULL AND invoice_date IS NOT NULL AND unit_price IS NOT NULL
  AND NOT isnan(unit_price) AND customer_id IS NOT NULL AND country IS NOT NULL
  AND file_name IS NOT NULL
"""


def lines_drop_all_null_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Lines minus those whose stock code and invoice number are both missing."""
    return cleaning.drop_all_missing(invoice_lines(spark, folder), ["stock_code", "invoice_no"])


LINES_DROP_ALL_NULL_SUBSET_SQL = """
SELECT * FROM invoice_lines WHERE stock_code IS NOT NULL OR invoice_no IS NOT NULL
"""


def lines_fill_value(spark: SparkSession, folder: str) -> DataFrame:
    """Missing stock codes and invoice numbers filled with the text 'all'."""
    return cleaning.fill_missing(invoice_lines(spark, folder), "all", ["stock_code", "invoice_no"])


LINES_FILL_VALUE_SQL = """
SELECT coalesce(invoice_no, 'all') AS invoice_no, coalesce(stock_code, 'all') AS stock_code,
       description, quantity, invoice_date, unit_price, customer_id, country, file_name
FROM invoice_lines
"""


def lines_fill_map(spark: SparkSession, folder: str) -> DataFrame:
    """Missing stock codes filled with 5 (stored as the text '5'), descriptions with 'No Value'."""
    return cleaning.fill_per_column(invoice_lines(spark, folder), {"stock_code": 5, "description": "No Value"})


LINES_FILL_MAP_SQL = """
SELECT invoice_no, coalesce(stock_code, '5') AS stock_code, coalesce(description, 'No Value') AS description,
       quantity, invoice_date, unit_price, customer_id, country, file_name
FROM invoice_lines
"""


def description_empty_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Empty descriptions replaced by 'UNKNOWN'."""
    return cleaning.replace_values(invoice_lines(spark, folder), [""], ["UNKNOWN"], ["description"])


DESCRIPTION_EMPTY_REPLACE_SQL = """
SELECT invoice_no, stock_code, CASE WHEN description = '' THEN 'UNKNOWN' ELSE description END AS description,
       quantity, invoice_date, unit_price, customer_id, country, file_name
FROM invoice_lines
"""


def invoice_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """One copy of each distinct invoice line."""
    return cleaning.distinct_rows(invoice_lines(spark, folder), together=["file_name", "invoice_no"])


INVOICE_LINE_DEDUP_SQL = "SELECT DISTINCT * FROM invoice_lines"


def lines_sorted_nulls(spark: SparkSession, folder: str) -> DataFrame:
    """All lines by customer descending with guests last, then description with missing ones first."""
    return sorted_rows(
        invoice_lines(spark, folder),
        F.col("customer_id").desc_nulls_last(),
        F.col("description").asc_nulls_first(),
    )


LINES_SORTED_NULLS_SQL = """
SELECT * FROM invoice_lines ORDER BY customer_id DESC NULLS LAST, description ASC NULLS FIRST
"""


def clean_invoice_lines(lines: DataFrame) -> DataFrame:
    """Drop exact repeats, fill missing ('No Value') and empty ('UNKNOWN') descriptions and parse
    the invoice time into ``invoice_ts``; rows whose time does not parse are kept."""
    unique = cleaning.distinct_rows(lines, together=["file_name", "invoice_no"])
    return unique.select(
        "invoice_no",
        "stock_code",
        cleaning.fill_descriptions("description").alias("description"),
        "quantity",
        "invoice_date",
        dates.parse_invoice_time("invoice_date").alias("invoice_ts"),
        "unit_price",
        "customer_id",
        "country",
        "file_name",
    )


def write_clean_invoice_lines(spark: SparkSession, source_folder: str, target: str) -> DataFrame:
    """Clean the invoice lines of ``source_folder``, write them as Parquet to ``target`` (which must
    not exist yet) and return the written table."""
    clean_invoice_lines(invoice_lines(spark, source_folder)).write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def invoice_cleaning(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned invoice table, written to a new folder under the session's shared folder."""
    return write_clean_invoice_lines(spark, folder, fresh_subdir(spark, "invoice_cleaning"))


INVOICE_CLEANING_SQL = f"""
SELECT invoice_no, stock_code,
       CASE WHEN description IS NULL THEN 'No Value' WHEN description = '' THEN 'UNKNOWN'
            ELSE description END AS description,
       quantity, invoice_date, {INVOICE_TS} AS invoice_ts, unit_price, customer_id, country, file_name
FROM (SELECT DISTINCT {_NINE} FROM invoice_lines)
"""
