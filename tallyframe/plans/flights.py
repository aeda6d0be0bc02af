"""Queries over the yearly flight route summaries and their raw JSON lines."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.functions import json as jsonf
from tallyframe.operators import layout, relational, sampling
from tallyframe.operators.networks import long_run_shares
from tallyframe.session import fresh_subdir
from tallyframe.sources.tables import flight_summary, read_table

# Seed of the seeded sample and split.
SAMPLE_SEED = 9840099767
# Route records appended by ``flight_rows_append``: destination, origin, count (file name null).
NEW_ROUTES = [("New Country", "Other Country", 5), ("New Country 2", "Other Country 3", 1)]


def flight_within_country(spark: SparkSession, folder: str) -> DataFrame:
    """Every route row with a flag telling whether destination and origin are the same text."""
    return flight_summary(spark, folder).selectExpr(
        "*", "(dest_country_name = origin_country_name) AS within_country"
    )


FLIGHT_WITHIN_COUNTRY_SQL = """
SELECT *, dest_country_name = origin_country_name AS within_country FROM flight_summary
"""


def flight_low_count_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Rows with a count below 2 whose origin is not Croatia; both filters reach the Parquet scan."""
    routes = flight_summary(spark, folder)
    return routes.where("count < 2").where(F.col("origin_country_name") != "Croatia")


FLIGHT_LOW_COUNT_FILTER_SQL = """
SELECT * FROM flight_summary WHERE "count" < 2 AND origin_country_name <> 'Croatia'
"""


def flight_sql_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Mean count and number of distinct destinations, answered by SQL text over a session view."""
    view = f"flight_routes_{uuid.uuid4().hex[:12]}"
    flight_summary(spark, folder).createOrReplaceTempView(view)
    return spark.sql(
        f"SELECT avg(count) AS avg_count, count(DISTINCT dest_country_name) AS distinct_destinations FROM {view}"
    )


FLIGHT_SQL_SUMMARY_SQL = """
SELECT avg("count") AS avg_count, count(DISTINCT dest_country_name) AS distinct_destinations
FROM flight_summary
"""


def flight_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (origin, destination) pairs and distinct origins, counting null as a value.

    Wrapping the keys in a struct makes the count keep pairs with a null side.
    """
    routes = flight_summary(spark, folder).select("origin_country_name", "dest_country_name")
    return routes.agg(
        F.count_distinct(F.struct("origin_country_name", "dest_country_name")).alias("distinct_routes"),
        F.count_distinct(F.struct("origin_country_name")).alias("distinct_origins"),
    )


FLIGHT_DISTINCT_COUNTS_SQL = """
SELECT (SELECT count(*) FROM (SELECT DISTINCT origin_country_name, dest_country_name FROM flight_summary))
         AS distinct_routes,
       (SELECT count(*) FROM (SELECT DISTINCT origin_country_name FROM flight_summary)) AS distinct_origins
"""


def flight_distinct_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The distinct (origin, destination) pairs."""
    return flight_summary(spark, folder).select("origin_country_name", "dest_country_name").distinct()


FLIGHT_DISTINCT_ROUTES_SQL = """
SELECT DISTINCT origin_country_name, dest_country_name FROM flight_summary
"""


def flight_rows_append(spark: SparkSession, folder: str) -> DataFrame:
    """The routes plus two literal rows, then those with count 1 whose origin is not United States."""
    routes = relational.append_rows(flight_summary(spark, folder), NEW_ROUTES)
    return routes.where("count = 1").where(F.col("origin_country_name") != "United States")


FLIGHT_ROWS_APPEND_SQL = """
SELECT * FROM (SELECT * FROM flight_summary
               UNION ALL SELECT 'New Country', 'Other Country', 5, NULL
               UNION ALL SELECT 'New Country 2', 'Other Country 3', 1, NULL)
WHERE "count" = 1 AND origin_country_name <> 'United States'
"""


def flight_sorted_routes(spark: SparkSession, folder: str) -> DataFrame:
    """All rows by count, then destination, ascending with nulls first."""
    return relational.sorted_rows(
        flight_summary(spark, folder), F.col("count").asc_nulls_first(), F.col("dest_country_name").asc_nulls_first()
    )


FLIGHT_SORTED_ROUTES_SQL = """
SELECT * FROM flight_summary ORDER BY "count" ASC NULLS FIRST, dest_country_name ASC NULLS FIRST
"""


def flight_sorted_mixed(spark: SparkSession, folder: str) -> DataFrame:
    """All rows by count descending (nulls last), destinations ascending within a count."""
    return relational.sorted_rows(
        flight_summary(spark, folder), F.col("count").desc_nulls_last(), F.col("dest_country_name").asc_nulls_first()
    )


FLIGHT_SORTED_MIXED_SQL = """
SELECT * FROM flight_summary ORDER BY "count" DESC NULLS LAST, dest_country_name ASC NULLS FIRST
"""


def flight_top_routes(spark: SparkSession, folder: str) -> DataFrame:
    """The six rows with the largest counts, ties broken by destination, origin and file name."""
    counted = flight_summary(spark, folder).where(F.col("count").isNotNull())
    return relational.top_k(
        counted,
        6,
        F.col("count").desc(),
        F.col("dest_country_name").asc_nulls_last(),
        F.col("origin_country_name").asc_nulls_last(),
        F.col("file_name").asc_nulls_last(),
    )


FLIGHT_TOP_ROUTES_SQL = """
SELECT * FROM flight_summary WHERE "count" IS NOT NULL
ORDER BY "count" DESC, dest_country_name ASC NULLS LAST, origin_country_name ASC NULLS LAST,
         file_name ASC NULLS LAST
LIMIT 6
"""


def flight_limit_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Any five rows."""
    return flight_summary(spark, folder).limit(5)


def flight_sample(spark: SparkSession, folder: str) -> DataFrame:
    """Each row kept with probability one half, seeded, without replacement."""
    return sampling.sample_rows(flight_summary(spark, folder), 0.5, SAMPLE_SEED, with_replacement=False)


def flight_random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every row labelled with part 0 or 1, drawn with weights one quarter and three quarters."""
    return sampling.split_labels(flight_summary(spark, folder), [0.25, 0.75], SAMPLE_SEED, "split")


def flight_sort_within_partitions(spark: SparkSession, folder: str) -> DataFrame:
    """The rows of each partition of the read ordered by count, nulls first, without a shuffle."""
    return layout.sort_each_partition(flight_summary(spark, folder), F.col("count").asc_nulls_first())


FLIGHT_SORT_WITHIN_PARTITIONS_SQL = "SELECT * FROM flight_summary"


def flight_repartition_by_dest(spark: SparkSession, folder: str) -> DataFrame:
    """Place rows in five partitions by destination, merge to two, report partitions and rows per destination."""
    return layout.key_placement(flight_summary(spark, folder), "dest_country_name", 5, 2)


FLIGHT_REPARTITION_BY_DEST_SQL = """
SELECT dest_country_name, CAST(1 AS BIGINT) AS partition_count, count(*) AS row_count
FROM flight_summary GROUP BY dest_country_name
"""


def flight_json_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Destination, origin and count of each raw JSON line as text, numbers as written.

    A line that is not one complete JSON object gives null in all of them.
    """
    raw = read_table(spark, folder, "flight_json_lines")
    read = raw.select("file_name", "line_no", jsonf.object_members("line").alias("members"))
    count = jsonf.member("members", "count")["text"]
    return read.select(
        "file_name",
        "line_no",
        jsonf.member("members", "DEST_COUNTRY_NAME")["text"].alias("dest_text"),
        jsonf.member("members", "ORIGIN_COUNTRY_NAME")["text"].alias("origin_text"),
        count.alias("count_text"),
        count.alias("count_tuple"),
    )


FLIGHT_JSON_FIELDS_SQL = """
SELECT file_name, line_no,
       CASE WHEN ok THEN json_extract_string(line, '$.DEST_COUNTRY_NAME') END AS dest_text,
       CASE WHEN ok THEN json_extract_string(line, '$.ORIGIN_COUNTRY_NAME') END AS origin_text,
       CASE WHEN ok THEN json_extract_string(line, '$.count') END AS count_text,
       CASE WHEN ok THEN json_extract_string(line, '$.count') END AS count_tuple
FROM (SELECT *, CASE WHEN json_valid(line) THEN json_type(line) = 'OBJECT' ELSE FALSE END AS ok FROM flight_json_lines)
"""


def flight_route_export(spark: SparkSession, folder: str) -> DataFrame:
    """The flight summaries as a report shows them: readable headings, the year of each file, and
    counts as text with their unit beside them."""
    year = F.regexp_extract("file_name", r"([0-9]{4})-summary\.json$", 1).try_cast("int")
    rows = flight_summary(spark, folder).withColumn("Year", year)
    counted = rows.selectExpr("*", "CAST(`count` AS string) AS `Number of flights`", "'flights' AS `Unit`")
    headed = counted.withColumnRenamed("dest_country_name", "Flying to").withColumnRenamed(
        "origin_country_name", "Flying from"
    )
    return headed.drop("count", "file_name")


FLIGHT_ROUTE_EXPORT_SQL = """
SELECT dest_country_name AS "Flying to", origin_country_name AS "Flying from",
       TRY_CAST(regexp_extract(file_name, '([0-9]{4})-summary\\.json$', 1) AS INTEGER) AS "Year",
       CAST("count" AS VARCHAR) AS "Number of flights", 'flights' AS "Unit"
FROM flight_summary
"""


def flight_route_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Total flights per (origin, destination) over all summary files, counting a row that was
    delivered twice identically only once; routes with a null side are kept as their own route."""
    unique = flight_summary(spark, folder).distinct()
    return unique.groupBy("origin_country_name", "dest_country_name").agg(
        F.sum("count").alias("total_count"), F.count_distinct("file_name").alias("file_count")
    )


FLIGHT_ROUTE_TOTALS_SQL = """
SELECT origin_country_name, dest_country_name, CAST(sum("count") AS BIGINT) AS total_count,
       count(DISTINCT file_name) AS file_count
FROM (SELECT DISTINCT * FROM flight_summary)
GROUP BY origin_country_name, dest_country_name
"""


# Headings of the yearly report as people read it, in column order.
REPORT_HEADINGS = ("Destination Country", "Origin Country", "Year", "Flights", "Flights Year Before", "Change")


def yearly_flights(summaries: DataFrame) -> DataFrame:
    """Flights of every route per year, with those of the year before and the change.

    Case and outer blanks of country names don't count, nor do rows delivered twice.
    """
    rows = summaries.where(F.col("count").isNotNull()).select(
        F.upper(F.trim("dest_country_name")).alias("destination"), F.upper(F.trim("origin_country_name")).alias("origin"), "count", "file_name"
    )
    year = F.regexp_extract("file_name", r"([0-9]{4})-summary\.json$", 1).try_cast("int")
    totals = rows.distinct().groupBy("destination", "origin", year.alias("year")).agg(F.sum("count").alias("flights"))
    # One row per year is left of each route.
    earlier = Window.partitionBy("destination", "origin").orderBy("year")
    previous = F.when(F.lag("year").over(earlier) == F.col("year") - 1, F.lag("flights").over(earlier))
    return totals.withColumn("previous_flights", previous).withColumn("change", F.col("flights") - F.col("previous_flights"))


def export_report(report: DataFrame, path: str) -> None:
    """Write the yearly report as CSV files under readable headings to a new folder."""
    report.toDF(*REPORT_HEADINGS).write.option("header", True).csv(path)


def flight_yearly_report(spark: SparkSession, folder: str) -> DataFrame:
    """The yearly report, which is also exported as CSV to the shared folder."""
    report = yearly_flights(flight_summary(spark, folder))
    export_report(report, fresh_subdir(spark, "flight-report"))
    return report


FLIGHT_YEARLY_REPORT_SQL = """
WITH r AS (SELECT DISTINCT upper(trim(dest_country_name, ' ')) AS destination, upper(trim(origin_country_name, ' ')) AS origin, "count", file_name
           FROM flight_summary WHERE "count" IS NOT NULL),
t AS (SELECT destination, origin, TRY_CAST(regexp_extract(file_name, '([0-9]{4})-summary\\.json$', 1) AS INTEGER) AS year,
             CAST(sum("count") AS BIGINT) AS flights FROM r GROUP BY ALL)
SELECT t.*, b.flights AS previous_flights, t.flights - b.flights AS change
FROM t LEFT JOIN t b ON b.destination IS NOT DISTINCT FROM t.destination AND b.origin IS NOT DISTINCT FROM t.origin AND b.year = t.year - 1
"""


def rank_hubs(flights: DataFrame) -> DataFrame:
    """The share of stops that an endless traveller makes in each country.

    At each stop they board a departing flight with chance 0.85, any flight being equally likely, or else start
    again in any country. Names are compared without outer blanks and in upper case. Repeated rows of one
    summary file count once, and flights within a country don't count.
    """
    name = lambda column: F.upper(F.trim(column)).alias(column)
    routes = flights.where("count > 0").select(name("origin_country_name"), name("dest_country_name"), "count", "file_name").distinct()
    abroad = routes.where("origin_country_name != dest_country_name")
    return long_run_shares(abroad, "origin_country_name", "dest_country_name", "count").withColumnsRenamed(
        {"place": "country", "share": "hub_score"}
    )


def flight_hub_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Every country with its weight as a hub of the flight network."""
    return rank_hubs(flight_summary(spark, folder))
