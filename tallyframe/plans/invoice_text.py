"""Queries over description text and the predicates the invoice lines are filtered by."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import numeric, text, udfs
from tallyframe.sources.tables import invoice_lines

# Colour keywords of the flag query, in the lower case the flag names use.
FLAG_WORDS = ("black", "white", "red", "green", "blue")
# Invoice number selected by ``invoice_number_filter``, compared as text.
SELECTED_INVOICE = "100000043"


def expensive_dot_lines(spark: SparkSession, folder: str) -> DataFrame:
    """DOT-coded lines priced above 600 or mentioning POSTAGE, flagged and kept."""
    is_dot = F.col("stock_code").isin("DOT")
    dear = F.col("unit_price") > 600
    postage = F.instr(F.col("description"), "POSTAGE") >= 1
    flagged = invoice_lines(spark, folder).withColumn("is_expensive", is_dot & (dear | postage))
    return flagged.where("is_expensive")


EXPENSIVE_DOT_LINES_SQL = """
SELECT *, TRUE AS is_expensive FROM invoice_lines
WHERE stock_code = 'DOT' AND (unit_price > 600 OR instr(description, 'POSTAGE') >= 1)
"""


def price_above_250(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose unit price is not at most 250, flagged by the SQL expression ``NOT unit_price <= 250``."""
    flagged = invoice_lines(spark, folder).withColumn("is_expensive", F.expr("NOT unit_price <= 250"))
    return flagged.where("is_expensive").select("description", "unit_price", "is_expensive")


PRICE_ABOVE_250_SQL = """
SELECT description, unit_price, NOT (unit_price <= 250) AS is_expensive
FROM invoice_lines WHERE NOT (unit_price <= 250)
"""


def invoice_number_filter(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of invoice 100000043, compared as exact text so Parquet can skip row groups."""
    return invoice_lines(spark, folder).where(F.col("invoice_no") == F.lit(SELECTED_INVOICE))


INVOICE_NUMBER_FILTER_SQL = "SELECT * FROM invoice_lines WHERE invoice_no = '100000043'"


def description_case_forms(spark: SparkSession, folder: str) -> DataFrame:
    """Each description word-capitalised, in lower case and in upper case."""
    d = invoice_lines(spark, folder).select("description")
    initcap, lower, upper = text.word_case_forms("description")
    return d.select(
        "description",
        initcap.alias("initcap_description"),
        lower.alias("lower_description"),
        upper.alias("upper_description"),
    )


DESCRIPTION_CASE_FORMS_SQL = """
SELECT description,
       array_to_string(list_transform(string_split(lower(description), ' '),
                                      lambda w: upper(w[1]) || w[2:]), ' ') AS initcap_description,
       lower(description) AS lower_description,
       upper(lower(description)) AS upper_description
FROM invoice_lines
"""


def description_trim_pad(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions trimmed of spaces on each side, left-padded to 3 and right-padded to 10."""
    d = invoice_lines(spark, folder).select("description")
    ltrim, rtrim, trim = text.trimmed_forms("description")
    return d.select(
        "description",
        ltrim.alias("ltrim"),
        rtrim.alias("rtrim"),
        trim.alias("trim"),
        text.pad_left("description", 3).alias("lp"),
        text.pad_right("description", 10).alias("rp"),
    )


DESCRIPTION_TRIM_PAD_SQL = """
SELECT description, ltrim(description, ' ') AS ltrim, rtrim(description, ' ') AS rtrim,
       trim(description, ' ') AS trim, lpad(description, 3, ' ') AS lp, rpad(description, 10, ' ') AS rp
FROM invoice_lines
"""


def description_color_replace(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions with every colour word replaced by COLOR."""
    d = invoice_lines(spark, folder).select("description")
    return d.select("description", text.replace_words("description", text.COLOUR_WORDS, "COLOR").alias("color_clean"))


DESCRIPTION_COLOR_REPLACE_SQL = """
SELECT description, regexp_replace(description, 'BLACK|WHITE|RED|GREEN|BLUE', 'COLOR', 'g') AS color_clean
FROM invoice_lines
"""


def description_leet_translate(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions with L, E and T replaced by 1, 3 and 7."""
    d = invoice_lines(spark, folder).select("description")
    return d.select(
        "description", text.translate_chars("description", text.LEET_FROM, text.LEET_TO).alias("translated")
    )


DESCRIPTION_LEET_TRANSLATE_SQL = """
SELECT description, translate(description, 'LET', '137') AS translated FROM invoice_lines
"""


def description_color_extract(spark: SparkSession, folder: str) -> DataFrame:
    """The first colour word in each description, or the empty string."""
    d = invoice_lines(spark, folder).select("description")
    return d.select("description", text.first_word_found("description", text.COLOUR_WORDS).alias("color_clean"))


DESCRIPTION_COLOR_EXTRACT_SQL = """
SELECT description, regexp_extract(description, '(BLACK|WHITE|RED|GREEN|BLUE)', 1) AS color_clean
FROM invoice_lines
"""


def description_black_white(spark: SparkSession, folder: str) -> DataFrame:
    """Descriptions that contain BLACK or WHITE."""
    d = invoice_lines(spark, folder).select("description")
    return d.where(text.contains_any("description", ("BLACK", "WHITE")))


DESCRIPTION_BLACK_WHITE_SQL = """
SELECT description FROM invoice_lines
WHERE instr(description, 'BLACK') >= 1 OR instr(description, 'WHITE') >= 1
"""


def color_keyword_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Five colour flags per description, keeping descriptions that mention white or red."""
    d = invoice_lines(spark, folder).select("description")
    flagged = d.select("description", *text.keyword_flags("description", FLAG_WORDS))
    return flagged.where(F.expr("is_white OR is_red"))


COLOR_KEYWORD_FLAGS_SQL = """
SELECT description, instr(description, 'BLACK') > 0 AS is_black, instr(description, 'WHITE') > 0 AS is_white,
       instr(description, 'RED') > 0 AS is_red, instr(description, 'GREEN') > 0 AS is_green,
       instr(description, 'BLUE') > 0 AS is_blue
FROM invoice_lines WHERE instr(description, 'WHITE') > 0 OR instr(description, 'RED') > 0
"""


def description_customer_coalesce(spark: SparkSession, folder: str) -> DataFrame:
    """The description, or the customer id as text when the description is missing."""
    lines = invoice_lines(spark, folder).select("invoice_no", "stock_code", "description", "customer_id")
    return lines.withColumn(
        "description_or_customer", F.coalesce(F.col("description"), F.col("customer_id").cast("string"))
    )


DESCRIPTION_CUSTOMER_COALESCE_SQL = """
SELECT invoice_no, stock_code, description, customer_id,
       coalesce(description, CAST(customer_id AS VARCHAR)) AS description_or_customer
FROM invoice_lines
"""


def line_value_power(spark: SparkSession, folder: str) -> DataFrame:
    """The line figure (quantity * unit_price) ^ 2 + 5."""
    lines = invoice_lines(spark, folder).select("customer_id", "quantity", "unit_price")
    return lines.withColumn("real_quantity", numeric.squared_value_plus("quantity", "unit_price", 5))


LINE_VALUE_POWER_SQL = """
SELECT customer_id, quantity, unit_price, pow(quantity * unit_price, 2) + 5 AS real_quantity
FROM invoice_lines
"""


def price_rounding(spark: SparkSession, folder: str) -> DataFrame:
    """Half quantities rounded with halves away from zero and with halves to even."""
    q = invoice_lines(spark, folder).select("quantity").withColumn("half_quantity", numeric.half("quantity"))
    return q.select(
        "quantity",
        "half_quantity",
        numeric.round_half_up("half_quantity").alias("round_half_up"),
        numeric.round_half_even("half_quantity").alias("round_half_even"),
    )


PRICE_ROUNDING_SQL = """
SELECT quantity, CAST(quantity AS DOUBLE) / 2 AS half_quantity,
       round(CAST(quantity AS DOUBLE) / 2, 0) AS round_half_up,
       round_even(CAST(quantity AS DOUBLE) / 2, 0) AS round_half_even
FROM invoice_lines
"""


def quantity_cube_udf(spark: SparkSession, folder: str) -> DataFrame:
    """Quantities cubed by a Python function, called as a column function and from SQL text."""
    udfs.register_power3(spark, "power3py")
    q = invoice_lines(spark, folder).select("quantity")
    return q.select("quantity", udfs.cube("quantity").alias("quantity_cubed")).selectExpr(
        "quantity", "quantity_cubed", "power3py(quantity) AS power3py"
    )


QUANTITY_CUBE_UDF_SQL = """
SELECT quantity, pow(CAST(quantity AS DOUBLE), 3) AS quantity_cubed,
       pow(CAST(quantity AS DOUBLE), 3) AS power3py
FROM invoice_lines
"""

