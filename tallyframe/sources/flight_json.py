"""Yearly flight summary JSON files: a declared schema, validation, quarantine and ingestion.

Each line is parsed once, into its top-level members. A line is valid when it is one complete JSON
object whose ``count`` is a JSON integer and whose country names, when present, are JSON strings
or null. Key names match exactly; other keys are ignored, also when they repeat. Blank lines are
skipped; every other line is either a route row or a quarantined line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from tallyframe.functions.json import member, object_members
from tallyframe.sources.invoice_csv import once_per_row
from tallyframe.sources.lines import read_numbered_lines
from tallyframe.sources.outcomes import INVALID, VALID, write_outcomes

# Field metadata carried by the declared count column.
COUNT_METADATA = {"hello": "world"}
# Declared schema of one route object: names nullable, count required.
ROUTE_SCHEMA = StructType(
    [
        StructField("DEST_COUNTRY_NAME", StringType(), True),
        StructField("ORIGIN_COUNTRY_NAME", StringType(), True),
        StructField("count", LongType(), False, metadata=COUNT_METADATA),
    ]
)
# A JSON integer: no fraction and no exponent.
INTEGER_SHAPE = r"^-?[0-9]+\z"

OUTPUT_COLUMNS = ("dest_country_name", "origin_country_name", "count", "year", "file_name", "line_no")
QUARANTINE_COLUMNS = ("file_name", "line_no", "line", "reason")
# Columns of an ingested table.
STORED_SCHEMA = StructType(
    [
        StructField("dest_country_name", StringType()),
        StructField("origin_country_name", StringType()),
        StructField("count", LongType(), metadata=COUNT_METADATA),
        StructField("year", IntegerType()),
        StructField("file_name", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("reason", StringType()),
        StructField("outcome", StringType()),
    ]
)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Route columns, ``line`` and ``reason`` (null when valid) for every non-blank line."""
    data = lines.where(~F.col("line").rlike(r"^\s*$"))
    members = data.select("file_name", "line_no", "line", object_members("line").alias("_members"))
    destination, origin, count = (member("_members", field.name) for field in ROUTE_SCHEMA)
    read = members.select(
        "file_name", "line_no", "line", F.col("_members").isNotNull().alias("_object"),
        destination.alias("_destination"), origin.alias("_origin"), count.alias("_count"),
    )
    number = F.when(F.col("_count.text").rlike(INTEGER_SHAPE), F.col("_count.text").try_cast("bigint"))
    missing = F.coalesce(F.col("_count.kind"), F.lit("null")) == "null"
    names_ok = F.lit(True)
    for name in ("_destination", "_origin"):
        names_ok = names_ok & F.coalesce(F.col(f"{name}.kind"), F.lit("null")).isin("string", "null")
    reason = (
        F.when(~F.col("_object") | (~missing & ((F.col("_count.kind") != "number") | number.isNull())),
               F.lit("not one complete JSON object with an integer count"))
        .when(missing, F.lit("count is missing or null"))
        .when(~names_ok, F.lit("country name is not a string"))
    )
    year = F.regexp_extract("file_name", r"([0-9]{4})-summary\.json$", 1).try_cast("int")
    typed = F.struct(
        F.col("_destination.text").alias("dest_country_name"),
        F.col("_origin.text").alias("origin_country_name"),
        number.alias("count"),
        year.alias("year"),
        F.col("file_name"),
        F.col("line_no"),
        F.col("line"),
        reason.alias("reason"),
    )
    rows = once_per_row(read, typed)
    return rows.withColumn("count", F.col("count").alias("count", metadata=COUNT_METADATA))


def valid_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNull()).select(*OUTPUT_COLUMNS)


def quarantined_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def read_flight_json(spark: SparkSession, pattern: str, name_depth: int = 2) -> tuple[DataFrame, DataFrame]:
    """Valid routes and quarantined lines of the JSON files matching ``pattern``."""
    parsed = parse_lines(read_numbered_lines(spark, pattern, name_depth))
    return valid_rows(parsed), quarantined_rows(parsed)


def ingest_flight_json(spark: SparkSession, pattern: str, path: str, name_depth: int = 2) -> DataFrame:
    """Read every file matching ``pattern`` (e.g. ``<root>/*/*-summary.json``) into a new table at ``path``
    that holds valid routes and invalid lines apart, and return the routes."""
    write_outcomes(parse_lines(read_numbered_lines(spark, pattern, name_depth)), path)
    return ingested_routes(spark.read.schema(STORED_SCHEMA).parquet(path))


def ingested_routes(table: DataFrame) -> DataFrame:
    """The valid routes of an ingested table."""
    return table.where(F.col("outcome") == VALID).select(*OUTPUT_COLUMNS)


def ingested_quarantine(table: DataFrame) -> DataFrame:
    """The invalid lines of an ingested table, each with the first rule it breaks."""
    return table.where(F.col("outcome") == INVALID).select(*QUARANTINE_COLUMNS)


def infer_schema_table(spark: SparkSession, pattern: str) -> DataFrame:
    """The schema Spark's JSON reader infers from the files, fields in name order, one row each.

    Lines that are not JSON objects show up as a ``_corrupt_record`` text column.
    """
    inferred = spark.read.json(pattern).schema
    rows = [(i, f.name, f.dataType.simpleString(), f.nullable) for i, f in enumerate(inferred.fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string, nullable boolean")
