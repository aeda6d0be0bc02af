"""Queries that pack descriptions into structs, arrays, maps and JSON text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tallyframe.functions import json as jsonf
from tallyframe.functions import nested
from tallyframe.sources.tables import invoice_lines

# Declared schema for reading the invoice JSON objects back.
INVOICE_JSON_SCHEMA = StructType(
    [StructField("InvoiceNo", StringType(), True), StructField("Description", StringType(), True)]
)


def description_invoice_struct(spark: SparkSession, folder: str) -> DataFrame:
    """Description and invoice number packed into a struct, one field read back, and expanded."""
    packed = invoice_lines(spark, folder).select(nested.pack("description", "invoice_no").alias("complex"))
    return packed.select(
        "complex", F.col("complex.description").alias("complex_description"), "complex.*"
    )


DESCRIPTION_INVOICE_STRUCT_SQL = """
SELECT {'description': description, 'invoice_no': invoice_no} AS complex,
       description AS complex_description, description, invoice_no
FROM invoice_lines
"""


def description_word_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions split on single blanks, with the first piece, the piece count and a WHITE test."""
    words = invoice_lines(spark, folder).select(
        "description", nested.split_words("description").alias("array_col")
    )
    return words.select(
        "description",
        "array_col",
        nested.element("array_col", 0).alias("first_word"),
        nested.element_count("array_col").alias("size"),
        nested.has_element("array_col", "WHITE").alias("has_white"),
    )


DESCRIPTION_WORD_ARRAYS_SQL = """
SELECT description, arr AS array_col, arr[1] AS first_word, CAST(len(arr) AS INTEGER) AS size,
       list_contains(arr, 'WHITE') AS has_white
FROM (SELECT description, string_split(description, ' ') AS arr FROM invoice_lines)
"""


def description_word_rows(spark: SparkSession, folder: str) -> DataFrame:
    """One row per blank-separated piece of each description, with the invoice number."""
    lines = invoice_lines(spark, folder).select("description", "invoice_no")
    return lines.select(
        "description", "invoice_no", F.explode(nested.split_words("description")).alias("exploded")
    )


DESCRIPTION_WORD_ROWS_SQL = """
SELECT description, invoice_no, unnest(string_split(description, ' ')) AS exploded
FROM invoice_lines WHERE description IS NOT NULL
"""


def _description_maps(spark: SparkSession, folder: str) -> DataFrame:
    lines = invoice_lines(spark, folder).select("description", "invoice_no")
    return lines.withColumn("complex_map", nested.one_entry_map("description", "invoice_no"))


def description_invoice_map(spark: SparkSession, folder: str) -> DataFrame:
    """A one-entry description-to-invoice map per line, and its value under the key POSTAGE."""
    maps = _description_maps(spark, folder)
    return maps.withColumn("postage_invoice", nested.lookup("complex_map", "POSTAGE"))


DESCRIPTION_INVOICE_MAP_SQL = """
SELECT description, invoice_no,
       CASE WHEN description IS NOT NULL THEN MAP([description], [invoice_no]) END AS complex_map,
       CASE WHEN description = 'POSTAGE' THEN invoice_no END AS postage_invoice
FROM invoice_lines
"""


def description_map_entries(spark: SparkSession, folder: str) -> DataFrame:
    """One key and value row per entry of the description-to-invoice maps."""
    return _description_maps(spark, folder).select(F.explode("complex_map"))


DESCRIPTION_MAP_ENTRIES_SQL = """
SELECT description AS key, invoice_no AS value FROM invoice_lines WHERE description IS NOT NULL
"""


def invoice_json_roundtrip(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice number and description written as a JSON object, then parsed back with a schema."""
    packed = invoice_lines(spark, folder).select(
        F.struct(F.col("invoice_no").alias("InvoiceNo"), F.col("description").alias("Description")).alias("s")
    )
    text = packed.select(jsonf.to_json_text(F.col("s")).alias("new_json"))
    return text.select("new_json", jsonf.from_json_text("new_json", INVOICE_JSON_SCHEMA).alias("parsed"))


INVOICE_JSON_ROUNDTRIP_SQL = """
SELECT '{"InvoiceNo":' || to_json(invoice_no)
         || coalesce(',"Description":' || to_json(description), '') || '}' AS new_json,
       {'InvoiceNo': invoice_no, 'Description': description} AS parsed
FROM invoice_lines
"""
