"""Whole-table and grouped aggregates of invoice lines: totals, subtotals, pivots and collections."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import dates, nested
from tallyframe.operators import aggregates, layout
from tallyframe.plans._duck import INVOICE_DAY
from tallyframe.session import written_once
from tallyframe.sources.tables import invoice_lines

# Countries of the pivot, matched exactly, each with its output column name.
PIVOT_COUNTRIES = {
    "Germany": "germany",
    "France": "france",
    "Netherlands": "netherlands",
    "Spain": "spain",
    "Japan": "japan",
    "United Kingdom": "united_kingdom",
}


def _dated(spark: SparkSession, folder: str) -> DataFrame:
    lines = invoice_lines(spark, folder)
    return lines.select(dates.invoice_day("invoice_date").alias("date"), "country", "quantity")


def retail_basic_aggregates(spark: SparkSession, folder: str) -> DataFrame:
    """Row and value counts, distinct stock codes, quantity extremes, sums and mean, in one pass."""
    lines = invoice_lines(spark, folder).select("stock_code", "quantity")
    return lines.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("stock_code").alias("stock_code_count"),
        F.count_distinct("stock_code").alias("distinct_stock_codes"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.sum("quantity").alias("sum_quantity"),
        F.sum_distinct("quantity").alias("sum_distinct_quantity"),
        F.avg("quantity").alias("avg_quantity"),
    )


RETAIL_BASIC_AGGREGATES_SQL = """
SELECT count(*) AS row_count, count(stock_code) AS stock_code_count,
       count(DISTINCT stock_code) AS distinct_stock_codes,
       min(quantity) AS min_quantity, max(quantity) AS max_quantity,
       CAST(sum(quantity) AS BIGINT) AS sum_quantity,
       CAST(sum(DISTINCT quantity) AS BIGINT) AS sum_distinct_quantity,
       avg(quantity) AS avg_quantity
FROM invoice_lines
"""


def daily_country_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity totals by (day, country), by day, and overall, with ``grouping_id``."""
    rolled = aggregates.rollup_totals(_dated(spark, folder), ["date", "country"], "quantity", "total_quantity")
    return rolled.select("date", "country", "grouping_id", "total_quantity")


DAILY_COUNTRY_ROLLUP_SQL = f"""
SELECT date, country, CAST(grouping(date, country) AS INTEGER) AS grouping_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT {INVOICE_DAY} AS date, country, quantity FROM invoice_lines)
GROUP BY ROLLUP (date, country)
"""


def rollup_subtotal_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Only the per-day subtotals and the grand total of the day and country rollup."""
    return aggregates.subtotal_rows(daily_country_rollup(spark, folder), [1, 3])


ROLLUP_SUBTOTAL_ROWS_SQL = f"SELECT * FROM ({DAILY_COUNTRY_ROLLUP_SQL}) WHERE grouping_id IN (1, 3)"


def daily_country_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Quantity totals for every subset of (day, country), with ``grouping_id``."""
    cubed = aggregates.cube_totals(_dated(spark, folder), ["date", "country"], "quantity", "total_quantity")
    return cubed.select("date", "country", "grouping_id", "total_quantity")


DAILY_COUNTRY_CUBE_SQL = f"""
SELECT date, country, CAST(grouping(date, country) AS INTEGER) AS grouping_id,
       CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM (SELECT {INVOICE_DAY} AS date, country, quantity FROM invoice_lines)
GROUP BY CUBE (date, country)
"""


def customer_stock_grouping_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Total quantity per known customer and stock code, as the single grouping set of both."""
    known = invoice_lines(spark, folder).where(F.col("customer_id").isNotNull())
    keys = ["customer_id", "stock_code"]
    return aggregates.grouping_set_totals(known, [keys], keys, "quantity", "total_quantity")


CUSTOMER_STOCK_GROUPING_SETS_SQL = """
SELECT customer_id, stock_code, CAST(sum(quantity) AS BIGINT) AS total_quantity
FROM invoice_lines WHERE customer_id IS NOT NULL
GROUP BY GROUPING SETS ((customer_id, stock_code))
"""


def daily_country_pivot(spark: SparkSession, folder: str) -> DataFrame:
    """One row per invoice day with the total quantity of six fixed countries as columns."""
    return aggregates.pivot_sums(_dated(spark, folder), "date", "country", PIVOT_COUNTRIES, "quantity")


DAILY_COUNTRY_PIVOT_SQL = f"""
SELECT date,
       CAST(sum(quantity) FILTER (WHERE country = 'Germany') AS BIGINT) AS germany,
       CAST(sum(quantity) FILTER (WHERE country = 'France') AS BIGINT) AS france,
       CAST(sum(quantity) FILTER (WHERE country = 'Netherlands') AS BIGINT) AS netherlands,
       CAST(sum(quantity) FILTER (WHERE country = 'Spain') AS BIGINT) AS spain,
       CAST(sum(quantity) FILTER (WHERE country = 'Japan') AS BIGINT) AS japan,
       CAST(sum(quantity) FILTER (WHERE country = 'United Kingdom') AS BIGINT) AS united_kingdom
FROM (SELECT {INVOICE_DAY} AS date, country, quantity FROM invoice_lines)
GROUP BY date
"""


def invoice_customer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per (invoice number, customer)."""
    lines = invoice_lines(spark, folder).select("invoice_no", "customer_id")
    return aggregates.count_by(lines, ["invoice_no", "customer_id"], "line_count")


INVOICE_CUSTOMER_COUNTS_SQL = """
SELECT invoice_no, customer_id, count(*) AS line_count FROM invoice_lines GROUP BY invoice_no, customer_id
"""


def invoice_quantity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice, the non-null quantities counted by a column aggregate and by SQL text."""
    lines = invoice_lines(spark, folder).select("invoice_no", "quantity")
    return aggregates.group_aggregate(
        lines, ["invoice_no"], {"quan": F.count("quantity"), "quantity_count": "count(quantity)"}
    )


INVOICE_QUANTITY_COUNTS_SQL = """
SELECT invoice_no, count(quantity) AS quan, count(quantity) AS quantity_count
FROM invoice_lines GROUP BY invoice_no
"""


def invoice_quantity_moments(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice, the mean and population standard deviation of line quantity."""
    lines = invoice_lines(spark, folder).select("invoice_no", "quantity")
    return aggregates.group_aggregate(
        lines, ["invoice_no"], {"avg_quan": "avg(quantity)", "stddev_quan": "stddev_pop(quantity)"}
    )


INVOICE_QUANTITY_MOMENTS_SQL = """
SELECT invoice_no, avg(quantity) AS avg_quan, stddev_pop(quantity) AS stddev_quan
FROM invoice_lines GROUP BY invoice_no
"""


def customer_country_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Per known customer, the sorted set of country texts on their lines and its size.

    Each task builds partial sets before the shuffle, so a customer with very many lines sends at
    most one small set per task.
    """
    known = invoice_lines(spark, folder).where(F.col("customer_id").isNotNull()).select("customer_id", "country")
    sets = known.groupBy("customer_id").agg(nested.sorted_set("country").alias("countries"))
    return sets.withColumn("country_count", F.size("countries"))


CUSTOMER_COUNTRY_SETS_SQL = """
SELECT customer_id, list_sort(list(DISTINCT country) FILTER (WHERE country IS NOT NULL)) AS countries,
       CAST(count(DISTINCT country) AS INTEGER) AS country_count
FROM invoice_lines WHERE customer_id IS NOT NULL GROUP BY customer_id
"""


def invoice_stock_code_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Per invoice, the sorted list of its lines' stock codes with repeats, and its line count."""
    lines = invoice_lines(spark, folder).select("invoice_no", "stock_code")
    return lines.groupBy("invoice_no").agg(
        nested.sorted_list("stock_code").alias("stock_codes"), F.count(F.lit(1)).alias("line_count")
    )


INVOICE_STOCK_CODE_LISTS_SQL = """
SELECT invoice_no, list_sort(list(stock_code) FILTER (WHERE stock_code IS NOT NULL)) AS stock_codes,
       count(*) AS line_count
FROM invoice_lines GROUP BY invoice_no
"""


def country_text_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Each country text with the key it cleans to (blanks trimmed, lower case) and its line count,
    so case and blank variants of one country can be seen side by side before they are merged."""
    lines = invoice_lines(spark, folder).select("country")
    counted = lines.groupBy("country").agg(F.count(F.lit(1)).alias("line_count"))
    keyed = counted.withColumn("country_key", F.lower(F.trim("country")))
    variants = F.count(F.lit(1)).over(Window.partitionBy("country_key"))
    return keyed.select("country_key", "country", "line_count", variants.alias("variant_count"))


COUNTRY_TEXT_VARIANTS_SQL = """
SELECT lower(trim(country, ' ')) AS country_key, country, count(*) AS line_count,
       count(*) OVER (PARTITION BY lower(trim(country, ' '))) AS variant_count
FROM invoice_lines GROUP BY country
"""


def invoice_cached_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Line statistics per country and per day, both from one projection of the lines that is read once."""
    figures = [
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("total_quantity"),
        F.avg("quantity").alias("avg_quantity"),
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
    ]
    names = ["summary", "country", "date", "line_count", "total_quantity", "avg_quantity", "min_quantity", "max_quantity"]
    with layout.materialised(_dated(spark, folder)) as lines:
        by_country = lines.groupBy("country").agg(*figures).select(F.lit("country").alias("summary"), F.lit(None).cast("date").alias("date"), "*")
        by_day = lines.groupBy("date").agg(*figures).select(F.lit("day").alias("summary"), F.lit(None).cast("string").alias("country"), "*")
        return written_once(by_country.select(*names).union(by_day.select(*names)), "line-summary")


INVOICE_CACHED_SUMMARY_SQL = f"""
WITH t AS (SELECT country, {INVOICE_DAY} AS date, quantity FROM invoice_lines)
SELECT 'country' AS summary, country, CAST(NULL AS DATE) AS date, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity,
       avg(quantity) AS avg_quantity, min(quantity) AS min_quantity, max(quantity) AS max_quantity FROM t GROUP BY country
UNION ALL
SELECT 'day', NULL, date, count(*), CAST(sum(quantity) AS BIGINT), avg(quantity), min(quantity), max(quantity) FROM t GROUP BY date
"""


def _most_frequent(lines: DataFrame, value: str) -> DataFrame:
    """The value on most lines of each product, the smallest among equally frequent ones."""
    counts = lines.groupBy("code", value).agg(F.count(F.lit(1)).alias("n"))
    return counts.groupBy("code").agg(F.min(F.struct((-F.col("n")).alias("n"), value)).alias("_best")).select("code", f"_best.{value}")


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """One row per product, with the description and the price found on most of its lines.

    Codes and descriptions are compared in upper case, and descriptions without needless blanks.
    """
    text = F.regexp_replace(F.trim(F.upper("description")), " +", " ")
    lines = invoice_lines(spark, folder).select(
        F.upper("stock_code").alias("code"), text.alias("text"), "quantity", "unit_price", dates.invoice_day("invoice_date").alias("day")
    )
    products = lines.groupBy("code").agg(F.count(F.lit(1)).alias("line_count"), F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    texts = _most_frequent(lines.where("text != ''"), "text")
    prices = _most_frequent(lines.where("quantity > 0 AND unit_price > 0"), "unit_price")
    catalog = products.join(texts, "code", "left").join(prices, "code", "left").select(
        F.col("code").alias("stock_code"), F.col("text").alias("description"), F.col("unit_price").alias("usual_price"), "line_count", "first_day", "last_day"
    )
    return written_once(catalog, "products")


PRODUCT_CATALOG_SQL = f"""
WITH t AS (SELECT upper(stock_code) AS code, regexp_replace(trim(upper(description), ' '), ' +', ' ', 'g') AS text, quantity, unit_price,
                  {INVOICE_DAY} AS day FROM invoice_lines),
d AS (SELECT code, text, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, text) AS nth FROM t WHERE text <> '' GROUP BY code, text),
p AS (SELECT code, unit_price, row_number() OVER (PARTITION BY code ORDER BY count(*) DESC, unit_price) AS nth
      FROM t WHERE quantity > 0 AND unit_price > 0 GROUP BY code, unit_price)
SELECT t.code AS stock_code, any_value(d.text) AS description, any_value(p.unit_price) AS usual_price, count(*) AS line_count,
       min(day) AS first_day, max(day) AS last_day
FROM t LEFT JOIN d ON d.code = t.code AND d.nth = 1 LEFT JOIN p ON p.code = t.code AND p.nth = 1 GROUP BY t.code
"""
