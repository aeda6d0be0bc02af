"""Queries that read invoice times and day-file names as dates."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.functions import dates
from tallyframe.plans._duck import INVOICE_DAY, INVOICE_TS
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS, invoice_lines

# Last day of the invoice span, from which ``months_to_end`` counts.
SPAN_END = dt.date(2023, 2, 28)
# Day after which ``invoice_date_filter`` keeps lines.
FILTER_AFTER = dt.date(2023, 2, 20)


def invoice_date_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice time text parsed to a timestamp and its date; unparsable text gives null."""
    lines = invoice_lines(spark, folder).select("invoice_date")
    parsed = lines.withColumn("invoice_ts", dates.parse_invoice_time("invoice_date"))
    return parsed.select("invoice_date", F.to_date("invoice_ts").alias("invoice_day"), "invoice_ts")


INVOICE_DATE_PARSE_SQL = f"""
SELECT invoice_date, CAST(ts AS DATE) AS invoice_day, ts AS invoice_ts
FROM (SELECT invoice_date, {INVOICE_TS} AS ts FROM invoice_lines)
"""


def invoice_date_shifts(spark: SparkSession, folder: str) -> DataFrame:
    """Day arithmetic per line: five days either way, the gap to a week earlier, months to the span end."""
    day = invoice_lines(spark, folder).select(dates.invoice_day("invoice_date").alias("day"))
    return day.select(
        "day",
        dates.shift_days("day", -5).alias("day_minus_5"),
        dates.shift_days("day", 5).alias("day_plus_5"),
        dates.days_between(dates.shift_days("day", -7), "day").alias("days_from_week_ago"),
        dates.months_between("day", SPAN_END).alias("months_to_end"),
    )


INVOICE_DATE_SHIFTS_SQL = f"""
WITH d AS (SELECT {INVOICE_DAY} AS d FROM invoice_lines)
SELECT d AS day,
       CAST(d - 5 AS DATE) AS day_minus_5,
       CAST(d + 5 AS DATE) AS day_plus_5,
       CAST((d - 7) - d AS INTEGER) AS days_from_week_ago,
       CASE WHEN d IS NULL THEN NULL
            WHEN day(d) = 28 OR d = last_day(d)
              THEN CAST(12 * (year(d) - 2023) + month(d) - 2 AS DOUBLE)
            ELSE round(12 * (year(d) - 2023) + month(d) - 2 + (day(d) - 28) / 31.0, 8) END
         AS months_to_end
FROM d
"""


def file_day_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Per distinct day-file name, its day text read as yyyy-MM-dd and as yyyy-dd-MM."""
    names = invoice_lines(spark, folder).select("file_name").distinct()
    text = names.withColumn("day_text", dates.file_day_text("file_name"))
    return text.select(
        "file_name",
        "day_text",
        dates.parse_date("day_text", "yyyy-MM-dd").alias("file_day"),
        dates.parse_date("day_text", "yyyy-dd-MM").alias("file_day_ydm"),
    )


FILE_DAY_PARSE_SQL = r"""
SELECT file_name, day_text,
       CAST(try_strptime(day_text, '%Y-%m-%d') AS DATE) AS file_day,
       CAST(try_strptime(day_text, '%Y-%d-%m') AS DATE) AS file_day_ydm
FROM (SELECT DISTINCT file_name,
             CASE WHEN regexp_matches(file_name, '.{10}\.csv$')
                  THEN regexp_extract(file_name, '(.{10})\.csv$', 1) END AS day_text
      FROM invoice_lines)
"""


def invoice_date_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Lines whose invoice day is later than 2023-02-20, compared as dates."""
    lines = invoice_lines(spark, folder).withColumn("day", dates.invoice_day("invoice_date"))
    return lines.where(dates.after_day("day", FILTER_AFTER)).select(*INVOICE_LINE_COLUMNS, "day")


INVOICE_DATE_FILTER_SQL = f"""
SELECT *, {INVOICE_DAY} AS day FROM invoice_lines WHERE {INVOICE_DAY} > DATE '2023-02-20'
"""


def invoice_day_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Every day from the first to the last invoice day, with its line count, total quantity (0 for
    days without lines) and the day's start as a timestamp.

    The daily totals, one row per day of the span, are computed once and written with
    ``checkpoint()``; their first and last day, two values, size the calendar that
    ``spark.range`` generates in parallel, and the totals are joined to it.
    """
    dated = invoice_lines(spark, folder).select(dates.invoice_day("invoice_date").alias("date"), "quantity")
    daily = (
        dated.where(F.col("date").isNotNull())
        .groupBy("date")
        .agg(F.count(F.lit(1)).alias("line_count"), F.sum("quantity").alias("total_quantity"))
        .checkpoint()
    )
    first, last = daily.agg(F.min("date"), F.max("date")).collect()[0]
    days = 0 if first is None else (last - first).days + 1
    calendar = spark.range(days).select(F.date_add(F.lit(first), F.col("id").cast("int")).alias("date"))
    joined = calendar.join(daily, "date", "left")
    return joined.select(
        "date",
        F.coalesce("line_count", F.lit(0)).alias("line_count"),
        F.coalesce("total_quantity", F.lit(0)).cast("bigint").alias("total_quantity"),
        dates.parse_timestamp("date", "yyyy-dd-MM").alias("day_start"),
    )


INVOICE_DAY_CALENDAR_SQL = f"""
WITH d AS (SELECT {INVOICE_DAY} AS date, quantity FROM invoice_lines),
     daily AS (SELECT date, count(*) AS line_count, CAST(sum(quantity) AS BIGINT) AS total_quantity
               FROM d WHERE date IS NOT NULL GROUP BY date),
     cal AS (SELECT CAST(unnest(generate_series(min(date), max(date), INTERVAL 1 DAY)) AS DATE) AS date FROM daily)
SELECT cal.date, coalesce(line_count, 0) AS line_count, coalesce(total_quantity, 0) AS total_quantity,
       CAST(cal.date AS TIMESTAMP) AS day_start
FROM cal LEFT JOIN daily ON cal.date = daily.date
"""


def invoice_load_stamp(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines stamped with the load date and time; both are fixed once for the whole query."""
    lines = invoice_lines(spark, folder).select("invoice_no", "stock_code", "file_name")
    today, now = dates.clock_columns()
    return lines.select("*", today.alias("loaded_on"), now.alias("loaded_at"))


def invoice_arrival_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Lines per arrival lag: days from the invoice day to the day of the file the line came in.

    This shows how late lines arrive, which bounds how long a running daily total must stay open
    for updates. Lines whose invoice time or file day does not parse have a null lag.
    """
    lines = invoice_lines(spark, folder).select("invoice_date", "file_name")
    lag = dates.days_between(
        dates.parse_date(dates.file_day_text("file_name"), "yyyy-MM-dd"), dates.invoice_day("invoice_date")
    )
    return lines.groupBy(lag.alias("lag_days")).agg(F.count(F.lit(1)).alias("line_count"))


INVOICE_ARRIVAL_LAG_SQL = rf"""
SELECT CAST(date_diff('day', {INVOICE_DAY},
                      CAST(try_strptime(CASE WHEN regexp_matches(file_name, '.{{10}}\.csv$')
                                             THEN regexp_extract(file_name, '(.{{10}})\.csv$', 1) END,
                                        '%Y-%m-%d') AS DATE)) AS INTEGER) AS lag_days,
       count(*) AS line_count
FROM invoice_lines GROUP BY 1
"""
