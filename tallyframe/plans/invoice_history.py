"""The invoice lines of all feeds as one history, and what it says about the weeks to come."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import dates
from tallyframe.operators.cleaning import distinct_rows
from tallyframe.operators.forecasts import period_forecast
from tallyframe.session import fresh_subdir
from tallyframe.sources import invoice_csv
from tallyframe.sources.outcomes import write_outcomes
from tallyframe.sources.tables import invoice_lines, read_table

HISTORY_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_ts", "unit_price", "customer_id", "country")
# First day of the four weeks that the demand forecast is for.
FORECAST_START = dt.date(2023, 2, 1)


def write_history(lines: DataFrame, csv_lines: DataFrame, path: str) -> DataFrame:
    """Write every distinct invoice line of both feeds to ``path``/history and return that table.

    ``lines`` are typed invoice lines, ``csv_lines`` the raw text of day files (file_name, line_no, line). The
    latter are parsed once into ``path``/csv, which keeps the invalid ones apart: read these with
    ``history_quarantine``. File names and line numbers are no part of the history, so a file that arrives
    again, under whatever name, adds nothing to it. Both folders must be new.
    """
    write_outcomes(invoice_csv.parse_lines(csv_lines), f"{path}/csv", gather=False)
    typed = lines.withColumn("invoice_ts", dates.parse_invoice_time("invoice_date")).select(*HISTORY_COLUMNS)
    valid = invoice_csv.ingested_lines(_parsed(lines.sparkSession, path)).select(*HISTORY_COLUMNS)
    history = distinct_rows(typed.union(valid), together=["invoice_no"])
    history.write.mode("errorifexists").parquet(f"{path}/history")
    return lines.sparkSession.read.schema(history.schema).parquet(f"{path}/history")


def _parsed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(invoice_csv.STORED_SCHEMA).parquet(f"{path}/csv")


def history_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """The CSV lines that ``write_history`` set aside, each with the first rule it breaks."""
    return invoice_csv.ingested_quarantine(_parsed(spark, path))


def retail_history(spark: SparkSession, folder: str) -> DataFrame:
    """One history of the typed invoice lines and the raw day files."""
    return write_history(
        invoice_lines(spark, folder), read_table(spark, folder, "invoice_csv_lines"), fresh_subdir(spark, "retail-history")
    )


def forecast_demand(lines: DataFrame, start: dt.date) -> DataFrame:
    """Expected and true number of sold lines of each product in the 28 days from ``start`` on; the case of
    stock codes doesn't matter."""
    sold = lines.where("quantity > 0").select(F.upper("stock_code").alias("stock_code"), dates.invoice_day("invoice_date").alias("day"))
    return period_forecast(sold, "stock_code", "day", start).withColumnsRenamed(
        {"forecast": "forecast_lines", "actual": "actual_lines"}
    )


def stock_demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """How often each product will be ordered in the next four weeks, beside what happened."""
    return forecast_demand(invoice_lines(spark, folder), FORECAST_START)
