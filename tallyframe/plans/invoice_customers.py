"""What customers do over time: returns, loyalty, segments and the overlap of months."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import dates
from tallyframe.operators import clusters, matching, sketches
from tallyframe.operators.cleaning import distinct_rows
from tallyframe.plans._duck import INVOICE_DAY, INVOICE_TS
from tallyframe.session import written_once
from tallyframe.sources.tables import invoice_lines

# Months kept in one bitmap, which leaves the sign of a 64-bit number alone.
BITMAP_MONTHS = 60


def trace_cancellations(lines: DataFrame) -> DataFrame:
    """Every cancelled line with the purchase that it most likely undoes: the customer's latest earlier
    line of the same product with at least as many units, the smallest invoice number among equal times."""
    timed = lines.select(
        "invoice_no", "stock_code", "customer_id", "quantity", dates.parse_invoice_time("invoice_date").alias("ts"), F.upper("stock_code").alias("code")
    )
    cancels = F.col("invoice_no").startswith("C")
    cancelled = timed.where(cancels & (F.col("quantity") < 0)).withColumn("units", -F.col("quantity").cast("long"))
    bought = timed.where(~cancels & (F.col("quantity") > 0)).withColumn("units", F.col("quantity").cast("long"))
    origins = matching.latest_sufficient(cancelled, bought, ["customer_id", "code"], "ts", "units", "invoice_no")
    return cancelled.join(origins, ["customer_id", "code", "ts", "units"], "left").select(
        "invoice_no",
        "stock_code",
        "customer_id",
        "quantity",
        F.col("ts").alias("cancelled_ts"),
        F.col("found_label").alias("purchase_invoice_no"),
        F.col("found_time").alias("purchase_ts"),
    )


def cancellation_origins(spark: SparkSession, folder: str) -> DataFrame:
    """The origin of every cancelled invoice line."""
    return trace_cancellations(invoice_lines(spark, folder))


CANCELLATION_ORIGINS_SQL = f"""
WITH t AS (SELECT invoice_no, stock_code, customer_id, quantity, {INVOICE_TS} AS ts FROM invoice_lines),
c AS (SELECT *, row_number() OVER () AS row FROM t WHERE invoice_no LIKE 'C%' AND quantity < 0),
p AS (SELECT * FROM t WHERE invoice_no NOT LIKE 'C%' AND quantity > 0),
o AS (SELECT c.row, p.invoice_no, p.ts, row_number() OVER (PARTITION BY c.row ORDER BY p.ts DESC, p.invoice_no) AS nth
      FROM c JOIN p ON p.customer_id = c.customer_id AND upper(p.stock_code) = upper(c.stock_code)
                   AND p.ts < c.ts AND p.quantity >= -c.quantity)
SELECT c.invoice_no, c.stock_code, c.customer_id, c.quantity, c.ts AS cancelled_ts,
       o.invoice_no AS purchase_invoice_no, o.ts AS purchase_ts
FROM c LEFT JOIN o ON o.row = c.row AND o.nth = 1
"""


def _purchases(lines: DataFrame) -> DataFrame:
    """Lines of known customers that buy something at a known time, with the day."""
    return lines.where("customer_id IS NOT NULL AND quantity > 0").withColumn("day", dates.invoice_day("invoice_date")).where("day IS NOT NULL")


def retention_by_cohort(lines: DataFrame) -> DataFrame:
    """For each month of first purchase, the customers still active in every later month.

    A customer's months are bits of a number, so a line only sets a bit and each task sends at most one
    row per customer and five years. Customers with equal months are then counted together.
    """
    month = F.year("day") * 12 + F.month("day") - 1
    active = _purchases(lines).select(
        "customer_id", F.floor(month / BITMAP_MONTHS).alias("word"), (month % BITMAP_MONTHS).cast("int").alias("bit")
    )
    words = active.groupBy("customer_id", "word").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("months"))
    # The lowest bit that is set: one less than it has as many ones as there are zeros below it.
    lowest = F.bit_count(F.expr("(months & -months) - 1"))
    customers = words.groupBy("customer_id").agg(
        F.min(F.col("word") * BITMAP_MONTHS + lowest).alias("cohort"), F.collect_list(F.struct("word", "months")).alias("words")
    )
    alike = customers.select("cohort", F.explode("words").alias("w")).groupBy("cohort", "w").agg(F.count(F.lit(1)).alias("customers"))
    set_bits = F.expr(f"filter(sequence(0, {BITMAP_MONTHS - 1}), b -> (shiftright(w.months, b) & 1L) = 1L)")
    monthly = (
        alike.select("cohort", "w.word", "customers", F.explode(set_bits).alias("bit"))
        .groupBy("cohort", (F.col("word") * BITMAP_MONTHS + F.col("bit") - F.col("cohort")).cast("int").alias("months_since"))
        .agg(F.sum("customers").alias("active_customers"))
    )
    sizes = monthly.where("months_since = 0").select("cohort", F.col("active_customers").alias("cohort_size"))
    return monthly.join(sizes, "cohort").select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), (F.col("cohort") % 12 + 1).cast("int"), F.lit(1)).alias("cohort_month"),
        "months_since",
        "cohort_size",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_size")).alias("retention"),
    )


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Retention of the customers of each first month."""
    return retention_by_cohort(invoice_lines(spark, folder))


CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_id, CAST(date_trunc('month', {INVOICE_DAY}) AS DATE) AS month FROM invoice_lines
           WHERE customer_id IS NOT NULL AND quantity > 0 AND {INVOICE_DAY} IS NOT NULL),
c AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort_month FROM a),
n AS (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(date_diff('month', cohort_month, month) AS INTEGER) AS months_since, cohort_size,
       count(*) AS active_customers, count(*) / cohort_size AS retention
FROM c JOIN n USING (cohort_month) GROUP BY cohort_month, month, cohort_size
"""


def customer_figures(lines: DataFrame) -> DataFrame:
    """Recency in days, number of invoices and total spend of each known customer; repeated lines count once."""
    bought = _purchases(lines).where("unit_price > 0")
    last_day = bought.agg(F.max("day"))
    return distinct_rows(bought, together=["customer_id", "invoice_no"]).groupBy("customer_id").agg(
        F.max("day").alias("last"),
        F.count_distinct("invoice_no").alias("invoice_count"),
        F.sum(F.col("quantity") * F.col("unit_price")).alias("total_spend"),
    ).select("customer_id", F.datediff(last_day.scalar(), F.col("last")).alias("recency_days"), "invoice_count", "total_spend")


def segment_customers(lines: DataFrame, segments: int = 5) -> DataFrame:
    """Group the known customers by how recently, how often and for how much they buy.

    The three figures are compared by their logarithms, each scaled to the same spread.
    """
    figures = written_once(customer_figures(lines), "customer-figures")
    names = ["recency_days", "invoice_count", "total_spend"]
    logs = figures.select("customer_id", *(F.log1p(c).alias(c) for c in names))
    grouped = clusters.nearest_groups(clusters.standardised(logs, names), names, segments, "segment")
    return figures.join(grouped.select("customer_id", "segment"), "customer_id")


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Five customer segments."""
    return segment_customers(invoice_lines(spark, folder))


def monthly_customers(lines: DataFrame) -> DataFrame:
    """One small summary of the active customers per calendar month."""
    return sketches.member_summaries(_purchases(lines).withColumn("month", F.trunc("day", "month")), "month", "customer_id")


def month_overlaps(months: DataFrame) -> DataFrame:
    """Customers active in both and in either of any two months, estimated from ``monthly_customers``."""
    last = months.agg(F.max("month"))
    later = F.expr("explode(sequence(add_months(month, 1), last, interval 1 month))").alias("later_month")
    pairs = months.withColumn("last", last.scalar()).where("month < last").select("month", "members", later)
    others = months.select(F.col("month").alias("later_month"), F.col("members").alias("later_members"))
    return pairs.join(others, "later_month").select(
        "month",
        "later_month",
        F.round(sketches.common_members("members", "later_members")).cast("long").alias("common_customers"),
        F.round(sketches.all_members("members", "later_members")).cast("long").alias("all_customers"),
    )


def customer_month_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Store one customer summary per month, then compare all pairs of months by these alone."""
    return month_overlaps(written_once(monthly_customers(invoice_lines(spark, folder)), "monthly-customers"))
