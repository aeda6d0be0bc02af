"""Daily retail CSV files: validation, typing, quarantine and ingestion.

A line is parsed on its own, as eight comma-separated fields. A field is either
double-quoted, holding commas and doubled quotes, or unquoted, holding neither. Lines that do not
fit, or whose fields do not type, go to a quarantine table with their file, line number, text and
the reason; nothing is dropped silently. Blank lines and repeated header lines are skipped.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions.dates import parse_invoice_time
from tallyframe.sources.lines import read_numbered_lines
from tallyframe.sources.outcomes import INVALID, VALID, write_outcomes

# Header line of every day file, in column order.
HEADER = "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
FIELD_NAMES = HEADER.split(",")
# One CSV field: quoted (commas and doubled quotes allowed inside) or unquoted (neither). The
# quantifiers are possessive: the grammar never needs to backtrack, and without them Java's
# regex engine recurses once per character and overflows its stack on very long fields.
FIELD = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
# A whole line of exactly eight fields (\z is the very end of the text).
LINE_SHAPE = "^" + ",".join([FIELD] * len(FIELD_NAMES)) + r"\z"
# One field with the comma before it; a comma put before the line makes every field match this.
FIELD_AFTER_COMMA = f",({FIELD})"
QUANTITY_SHAPE = r"^[+-]?[0-9]+\z"
PRICE_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
CUSTOMER_SHAPE = r"^[+-]?[0-9]+(\.0*)?\z"
# A number with an exponent, such as 1.2e4; it may be whole or not.
EXPONENT_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)[eE][+-]?[0-9]{1,2}\z"

# Typed columns of an ingested line, in output order.
OUTPUT_COLUMNS = (
    "invoice_no",
    "stock_code",
    "description",
    "quantity",
    "invoice_ts",
    "unit_price",
    "customer_id",
    "country",
    "file_name",
    "line_no",
)
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")
# Columns of an ingested table, apart from the day it is partitioned by.
STORED_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_ts timestamp, unit_price double, "
    "customer_id bigint, country string, file_name string, line_no bigint, line string, reason string, outcome string"
)


def _unquote(raw: Column) -> Column:
    """Field text: quotes removed and doubled quotes undone for a quoted field; unquoted as is."""
    inner = F.regexp_replace(F.substring(raw, F.lit(2), F.length(raw) - 2), '""', '"')
    return F.when(raw.startswith('"'), inner).otherwise(raw)


def _whole_number(text: Column) -> Column:
    """The 64-bit value of a number's text, however written; null if it isn't whole or is too large."""
    digits = F.regexp_extract(text, r"^([+-]?[0-9]+)", 1).try_cast("bigint")
    scaled = text.try_cast("decimal(38,15)")
    return F.when(text.rlike(CUSTOMER_SHAPE), digits).when(
        text.rlike(EXPONENT_SHAPE) & (scaled == F.floor(scaled)), scaled.try_cast("bigint")
    )


def parse_lines(lines: DataFrame) -> DataFrame:
    """Type every data line of ``(file_name, line_no, line)`` rows and name what is wrong with it.

    Returns the output columns plus ``line`` (the text as read) and ``reason``, which is null for a
    valid line. Blank lines and header lines are left out. Most lines hold no quote and are split at
    their commas; regular expressions check and split only the others.
    """
    line = F.col("line")
    # Exactly one trailing carriage return and one leading byte-order mark.
    mark, end = line.startswith("\ufeff").cast("int"), line.endswith("\r").cast("int")
    text = F.substring(line, mark + 1, F.length(line) - mark - end)
    data = lines.select("file_name", "line_no", "line", text.alias("_text")).where(
        ~F.col("_text").rlike(r"^\s*\z") & (F.col("_text") != HEADER)
    )
    quoted = F.col("_text").contains('"')
    in_quotes = F.regexp_extract_all(F.concat(F.lit(","), F.col("_text")), F.lit(FIELD_AFTER_COMMA), 1)
    split = data.select("*", F.when(quoted, in_quotes).otherwise(F.split("_text", ",")).alias("_raw"))
    # Values that several rules or columns need are columns of their own, so each is worked out once.
    fields = split.select(
        "file_name",
        "line_no",
        "line",
        F.when(quoted, F.col("_text").rlike(LINE_SHAPE)).otherwise(F.size("_raw") == len(FIELD_NAMES)).alias("_shaped"),
        (F.get("_raw", F.lit(FIELD_NAMES.index("Description"))) == "").alias("_undescribed"),
        F.transform("_raw", _unquote).alias("_fields"),
    )
    val = {name: F.get("_fields", F.lit(i)) for i, name in enumerate(FIELD_NAMES)}
    values = fields.select(
        "*", parse_invoice_time(val["InvoiceDate"]).alias("_ts"), _whole_number(val["CustomerID"]).alias("_customer")
    )
    quantity_ok = val["Quantity"].rlike(QUANTITY_SHAPE) & val["Quantity"].try_cast("int").isNotNull()
    ts, customer = F.col("_ts"), F.col("_customer")
    price_ok = val["UnitPrice"].rlike(PRICE_SHAPE)
    customer_ok = (val["CustomerID"] == "") | customer.isNotNull()
    required_ok = (val["InvoiceNo"] != "") & (val["StockCode"] != "") & (val["Country"] != "")
    reason = (
        F.when(~F.col("_shaped"), F.lit("not eight well-quoted fields"))
        .when(~required_ok, F.lit("empty invoice number, stock code or country"))
        .when(~quantity_ok, F.lit("quantity is not a whole number"))
        .when(ts.isNull(), F.lit("invoice time is not M/d/yyyy H:mm"))
        .when(~price_ok, F.lit("unit price is not a decimal number"))
        .when(~customer_ok, F.lit("customer id is not a whole number"))
    )
    # An empty unquoted description is missing; a quoted empty one ("") is the empty string.
    description = F.when(~F.col("_undescribed"), val["Description"])
    typed = F.struct(
        val["InvoiceNo"].alias("invoice_no"),
        val["StockCode"].alias("stock_code"),
        description.alias("description"),
        val["Quantity"].try_cast("int").alias("quantity"),
        ts.alias("invoice_ts"),
        val["UnitPrice"].try_cast("double").alias("unit_price"),
        customer.alias("customer_id"),
        val["Country"].alias("country"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        reason.alias("reason"),
    )
    return once_per_row(values, typed)


def once_per_row(df: DataFrame, row: Column) -> DataFrame:
    """Expand a struct expression into columns, evaluating it exactly once per input row.

    Spark would otherwise push a later filter on one of the fields (such as ``reason``) below the
    projection and re-evaluate the whole parse inside the filter. A generator is not crossed by
    such filters, so the parse runs once and both the valid and the quarantined rows reuse it.
    """
    return df.select(F.inline(F.array(row)))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_invoice_csv(spark: SparkSession, pattern: str, name_depth: int = 2) -> tuple[DataFrame, DataFrame]:
    """Valid typed lines and quarantined lines of the CSV files matching ``pattern``."""
    parsed = parse_lines(read_numbered_lines(spark, pattern, name_depth))
    return valid_rows(parsed), quarantined_rows(parsed)


def day_pattern(root: str, day: str) -> str:
    """Glob of the files named for one day (``yyyy-MM-dd``) in every folder under ``root``."""
    return f"{root.rstrip('/')}/*/{day}.csv"


def write_ingested(parsed: DataFrame, path: str) -> None:
    """Write parsed lines to a new table: valid ones partitioned by invoice day, invalid ones apart."""
    write_outcomes(parsed.withColumn("invoice_day", F.to_date("invoice_ts")), path, ["invoice_day"])


def ingest_invoice_csv(spark: SparkSession, pattern: str, path: str, name_depth: int = 2) -> DataFrame:
    """Read all CSV files matching ``pattern`` into a new table at ``path`` that holds valid lines, by invoice
    day, and invalid lines apart, and return the valid lines."""
    write_ingested(parse_lines(read_numbered_lines(spark, pattern, name_depth)), path)
    return ingested_lines(spark.read.schema(STORED_SCHEMA).parquet(path))


def ingested_lines(table: DataFrame) -> DataFrame:
    """The valid lines of an ingested table."""
    return table.where(F.col("outcome") == VALID).select(*OUTPUT_COLUMNS)


def ingested_quarantine(table: DataFrame) -> DataFrame:
    """The invalid lines of an ingested table, each with the first rule it breaks."""
    return table.where(F.col("outcome") == INVALID).select(*QUARANTINE_COLUMNS)


def infer_schema_table(spark: SparkSession, pattern: str) -> DataFrame:
    """Column types that Spark's CSV reader infers from the header and values, one row per column.

    Inference reads the files once, in parallel; only the resulting schema, one entry per column,
    comes back to the driver.
    """
    inferred = spark.read.options(header=True, inferSchema=True).csv(pattern).schema
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(inferred.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
