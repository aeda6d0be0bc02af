"""Patterns in the invoice lines: products bought together, dominant values, price spans, fair samples."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import dates
from tallyframe.operators import baskets, sampling, sketches, stats
from tallyframe.session import written_once
from tallyframe.sources.tables import invoice_lines

TEXT_COLUMNS = ("invoice_no", "stock_code", "description", "invoice_date", "country", "file_name")
# Columns that joins and groupings use as keys.
KEY_COLUMNS = ("invoice_no", "stock_code", "description", "quantity", "invoice_date", "customer_id", "country", "file_name")


def stock_pair_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Pairs of products that lie together in at least one of a hundred invoices, with support,
    confidence and lift; the case of stock codes doesn't matter."""
    bought = invoice_lines(spark, folder).where("quantity > 0").select("invoice_no", F.upper("stock_code").alias("stock_code"))
    return baskets.pair_rules(bought, "invoice_no", "stock_code", Decimal("0.01")).withColumnsRenamed(
        {"item": "stock_code", "other_item": "other_stock_code"}
    )


STOCK_PAIR_RULES_SQL = """
WITH b AS (SELECT DISTINCT invoice_no, upper(stock_code) AS code FROM invoice_lines WHERE quantity > 0),
n AS (SELECT count(DISTINCT invoice_no) AS baskets FROM b),
h AS (SELECT code, count(*) AS holders FROM b GROUP BY code),
p AS (SELECT x.code, y.code AS other, count(*) AS basket_count
      FROM b x JOIN b y ON x.invoice_no = y.invoice_no AND x.code <> y.code GROUP BY x.code, y.code)
SELECT p.code AS stock_code, p.other AS other_stock_code, basket_count, basket_count / baskets AS support,
       basket_count / h.holders AS confidence, basket_count / h.holders / (o.holders / baskets) AS lift
FROM p JOIN h ON h.code = p.code JOIN h o ON o.code = p.other CROSS JOIN n
WHERE basket_count * 100 >= baskets
"""


def invoice_frequent_values(spark: SparkSession, folder: str) -> DataFrame:
    """Values on more than one of a hundred lines, per column that joins and groupings use as a key."""
    return stats.frequent_values(invoice_lines(spark, folder), KEY_COLUMNS, Decimal("0.01"))


INVOICE_FREQUENT_VALUES_SQL = "WITH v AS (" + " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS value, count(*) AS line_count FROM invoice_lines GROUP BY {c}"
    for c in KEY_COLUMNS
) + """), n AS (SELECT count(*) AS lines FROM invoice_lines)
SELECT column_name, value, line_count, line_count / lines AS share FROM v CROSS JOIN n WHERE line_count * 100 > lines"""


def invoice_text_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Number of values, smallest and largest text of each text column."""
    return stats.describe_text(invoice_lines(spark, folder), TEXT_COLUMNS)


INVOICE_TEXT_DESCRIBE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS value_count, min({c}) AS min_value, max({c}) AS max_value FROM invoice_lines"
    for c in TEXT_COLUMNS
)


def country_line_sample(spark: SparkSession, folder: str) -> DataFrame:
    """A hundred lines drawn at random from each country, the same ones in every run."""
    return sampling.sample_per_group(invoice_lines(spark, folder), "country", rows=100, seed=9840099767)


def daily_price_summaries(lines: DataFrame) -> DataFrame:
    """One small summary of the unit prices per invoice day."""
    return sketches.price_summaries(
        lines.select(dates.invoice_day("invoice_date").alias("day"), "unit_price").where("day IS NOT NULL"), "day", "unit_price"
    )


def month_span_quartiles(days: DataFrame) -> DataFrame:
    """Price quartiles of every span of whole months, from ``daily_price_summaries`` alone.

    The days of a month are merged first, so a month takes part in each span as one summary.
    """
    months = days.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.sum("values").alias("values"), F.kll_merge_agg_double("sketch").alias("sketch")
    )
    ends = months.agg(F.min("month").alias("first"), F.max("month").alias("last"))
    bounded = months.select("*", ends.select("first").scalar().alias("first"), ends.select("last").scalar().alias("last"))
    spans = bounded.select("*", F.expr("explode(sequence(first, month, interval 1 month))").alias("from_month")).select(
        "from_month", F.expr("explode(sequence(month, last, interval 1 month))").alias("to_month"), "values", "sketch"
    )
    present = months.select("month")
    held = spans.join(present.withColumnRenamed("month", "from_month"), "from_month", "left_semi").join(
        present.withColumnRenamed("month", "to_month"), "to_month", "left_semi"
    )
    quartiles = {"lower_quartile": 0.25, "median": 0.5, "upper_quartile": 0.75}
    return sketches.merged_quantiles(held, ["from_month", "to_month"], quartiles).withColumnRenamed("values", "line_count")


def price_span_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Store one price summary per day, then answer every span of months from these alone."""
    return month_span_quartiles(written_once(daily_price_summaries(invoice_lines(spark, folder)), "daily-prices"))
