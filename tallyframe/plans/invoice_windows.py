"""Per-customer rankings, running maxima and first/last lines under a stated order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import dates
from tallyframe.operators import windows
from tallyframe.plans._duck import INVOICE_DAY, INVOICE_TS
from tallyframe.sources.tables import invoice_lines


def rank_purchases(lines: DataFrame) -> DataFrame:
    """For each known customer and invoice day, rank every line by quantity (largest first), with
    dense rank and the day's largest quantity. Lines whose time does not parse share a null day."""
    known = lines.where(F.col("customer_id").isNotNull()).select(
        "customer_id", dates.invoice_day("invoice_date").alias("date"), "quantity"
    )
    return windows.descending_ranks(
        known,
        ["customer_id", "date"],
        "quantity",
        rank="quantity_rank",
        dense_rank="quantity_dense_rank",
        maximum="max_purchase_quantity",
    )


def purchase_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """The purchase ranking of all invoice lines under ``folder``."""
    return rank_purchases(invoice_lines(spark, folder))


PURCHASE_RANKING_SQL = f"""
WITH k AS (SELECT customer_id, {INVOICE_DAY} AS date, quantity FROM invoice_lines
           WHERE customer_id IS NOT NULL)
SELECT customer_id, date, quantity,
       CAST(rank() OVER w AS INTEGER) AS quantity_rank,
       CAST(dense_rank() OVER w AS INTEGER) AS quantity_dense_rank,
       max(quantity) OVER (PARTITION BY customer_id, date) AS max_purchase_quantity
FROM k WINDOW w AS (PARTITION BY customer_id, date ORDER BY quantity DESC)
"""


def customer_running_max_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """For each known customer's lines in time order, the largest quantity so far."""
    lines = invoice_lines(spark, folder).where(F.col("customer_id").isNotNull())
    timed = lines.select(
        "customer_id", dates.parse_invoice_time("invoice_date").alias("invoice_ts"), "invoice_no", "stock_code", "quantity"
    ).where(F.col("invoice_ts").isNotNull())
    return windows.running_max(
        timed,
        ["customer_id"],
        ["invoice_ts", "invoice_no", "stock_code", "quantity"],
        "quantity",
        "running_max_quantity",
    )


CUSTOMER_RUNNING_MAX_QUANTITY_SQL = f"""
WITH k AS (SELECT customer_id, {INVOICE_TS} AS invoice_ts, invoice_no, stock_code, quantity
           FROM invoice_lines WHERE customer_id IS NOT NULL)
SELECT customer_id, invoice_ts, invoice_no, stock_code, quantity,
       max(quantity) OVER (PARTITION BY customer_id ORDER BY invoice_ts, invoice_no, stock_code, quantity
                           RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_max_quantity
FROM k WHERE invoice_ts IS NOT NULL
"""


def first_last_stock_code(spark: SparkSession, folder: str) -> DataFrame:
    """Stock code of the earliest and the latest line by (time, invoice number, stock code).

    ``min_by``/``max_by`` are ordinary partial aggregates, so no sort of the table is needed.
    """
    lines = invoice_lines(spark, folder).select(
        dates.parse_invoice_time("invoice_date").alias("ts"), "invoice_no", "stock_code"
    ).where(F.col("ts").isNotNull())
    order = F.struct("ts", "invoice_no", "stock_code")
    return lines.agg(
        F.min_by("stock_code", order).alias("first_stock_code"),
        F.max_by("stock_code", order).alias("last_stock_code"),
    )


FIRST_LAST_STOCK_CODE_SQL = f"""
SELECT first(stock_code ORDER BY ts, invoice_no, stock_code) AS first_stock_code,
       first(stock_code ORDER BY ts DESC, invoice_no DESC, stock_code DESC) AS last_stock_code
FROM (SELECT {INVOICE_TS} AS ts, invoice_no, stock_code FROM invoice_lines) WHERE ts IS NOT NULL
"""
