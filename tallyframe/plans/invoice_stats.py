"""Statistics of invoice lines: moments, correlation, summaries, quantiles and frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import numeric
from tallyframe.operators import aggregates, stats
from tallyframe.sources.tables import invoice_lines


def quantity_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Variance, deviation, skewness and excess kurtosis of line quantities."""
    return invoice_lines(spark, folder).select("quantity").agg(*aggregates.spread_and_shape("quantity"))


QUANTITY_MOMENTS_SQL = """
WITH c AS (SELECT CAST(quantity AS DOUBLE) - avg(quantity) OVER () AS dev FROM invoice_lines
           WHERE quantity IS NOT NULL),
     m AS (SELECT count(*) AS n, avg(dev * dev) AS m2, avg(dev * dev * dev) AS m3,
                  avg(dev * dev * dev * dev) AS m4 FROM c)
SELECT CASE WHEN n > 1 THEN m2 * n / (n - 1) END AS var_samp,
       CASE WHEN n > 0 THEN m2 END AS var_pop,
       CASE WHEN n > 1 THEN sqrt(m2 * n / (n - 1)) END AS stddev_samp,
       CASE WHEN n > 0 THEN sqrt(m2) END AS stddev_pop,
       CASE WHEN m2 <> 0 THEN m3 / pow(m2, 1.5) END AS skewness,
       CASE WHEN m2 <> 0 THEN m4 / (m2 * m2) - 3 END AS kurtosis
FROM m
"""


def quantity_price_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation and covariances of quantity with unit price and of invoice number with quantity."""
    lines = invoice_lines(spark, folder).select("quantity", "unit_price", "invoice_no")
    number = numeric.as_integer(F.col("invoice_no"))
    return lines.agg(
        *aggregates.pair_statistics(F.col("quantity"), F.col("unit_price"), "quantity_price"),
        *aggregates.pair_statistics(number, F.col("quantity"), "invoice_quantity"),
    )


QUANTITY_PRICE_CORRELATION_SQL = """
WITH p AS (SELECT CAST(quantity AS DOUBLE) AS q, unit_price AS p,
                  CAST(TRY_CAST(invoice_no AS BIGINT) AS DOUBLE) AS inv FROM invoice_lines)
SELECT covar_samp(q, p) / nullif(stddev_samp(q) FILTER (WHERE p IS NOT NULL)
                                 * stddev_samp(p) FILTER (WHERE q IS NOT NULL), 0) AS corr_quantity_price,
       covar_samp(q, p) AS covar_samp_quantity_price,
       covar_pop(q, p) AS covar_pop_quantity_price,
       covar_samp(inv, q) / nullif(stddev_samp(inv) FILTER (WHERE q IS NOT NULL)
                                   * stddev_samp(q) FILTER (WHERE inv IS NOT NULL), 0) AS corr_invoice_quantity,
       covar_samp(inv, q) AS covar_samp_invoice_quantity,
       covar_pop(inv, q) AS covar_pop_invoice_quantity
FROM p
"""


def invoice_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, deviation, minimum and maximum of quantity, unit price and customer id."""
    lines = invoice_lines(spark, folder)
    return stats.describe_numeric(lines, ["quantity", "unit_price", "customer_id"])


INVOICE_DESCRIBE_SQL = """
SELECT 'count' AS summary, CAST(count(quantity) AS DOUBLE) AS quantity,
       CAST(count(unit_price) AS DOUBLE) AS unit_price, CAST(count(customer_id) AS DOUBLE) AS customer_id
FROM invoice_lines
UNION ALL SELECT 'mean', avg(quantity), avg(unit_price), avg(customer_id) FROM invoice_lines
UNION ALL SELECT 'stddev', stddev_samp(quantity), stddev_samp(unit_price), stddev_samp(customer_id)
          FROM invoice_lines
UNION ALL SELECT 'min', CAST(min(quantity) AS DOUBLE), min(unit_price), CAST(min(customer_id) AS DOUBLE)
          FROM invoice_lines
UNION ALL SELECT 'max', CAST(max(quantity) AS DOUBLE), max(unit_price), CAST(max(customer_id) AS DOUBLE)
          FROM invoice_lines
"""


def unit_price_approx_median(spark: SparkSession, folder: str) -> DataFrame:
    """A unit price whose rank is within 5% of the middle (Greenwald-Khanna sketch, merged per task)."""
    prices = invoice_lines(spark, folder).select("unit_price")
    return prices.agg(stats.approx_quantile("unit_price", 0.5, 0.05).alias("median_unit_price"))


def stock_quantity_crosstab(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each (stock code, quantity) pair, one row per stock code, one column per quantity."""
    lines = invoice_lines(spark, folder).select("stock_code", "quantity")
    return stats.crosstab(lines, "stock_code", "quantity")


def stock_quantity_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per (stock code, quantity) pair, one row per pair, for any number of quantities."""
    lines = invoice_lines(spark, folder).select("stock_code", "quantity")
    return stats.pair_counts(lines, "stock_code", "quantity", "line_count")


STOCK_QUANTITY_PAIRS_SQL = """
SELECT stock_code, quantity, count(*) AS line_count FROM invoice_lines GROUP BY stock_code, quantity
"""


def frequent_codes_quantities(spark: SparkSession, folder: str) -> DataFrame:
    """Stock codes and quantities on more than 1% of the lines, with possible false positives."""
    lines = invoice_lines(spark, folder).select("stock_code", "quantity")
    return stats.frequent_items(lines, ["stock_code", "quantity"], 0.01)


def stock_code_approx_distinct(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimate of the distinct stock codes, relative standard deviation 0.1."""
    codes = invoice_lines(spark, folder).select("stock_code")
    return codes.agg(stats.approx_distinct("stock_code", 0.1).alias("approx_distinct_stock_codes"))
