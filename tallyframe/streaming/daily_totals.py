"""Running quantity totals per invoice day and country over a stream of invoice lines.

Lines are grouped by their invoice day, not their arrival, so late lines update the day they
belong to; no watermark drops them. Spark keeps the totals in the state store of the checkpoint.
Each micro-batch writes all current totals, one row per day and country, as a table of its own, so
a reader takes the newest one as it is; see ``epochs``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyframe.functions.dates import invoice_day
from tallyframe.streaming import epochs

TOTAL_COLUMNS = ("date", "country", "total_quantity", "line_count")


def daily_totals(lines: DataFrame) -> DataFrame:
    """Total quantity and line count per (invoice day, country); works on batch and stream input."""
    dated = lines.select(invoice_day("invoice_date").alias("date"), "country", "quantity")
    return dated.groupBy("date", "country").agg(
        F.sum("quantity").alias("total_quantity"), F.count(F.lit(1)).alias("line_count")
    )


def start_daily_totals(lines: DataFrame, table: str, checkpoint: str) -> StreamingQuery:
    """Start keeping ``table`` up to date from the streaming ``lines``; stops when input is drained."""
    spark = lines.sparkSession
    epochs.prepare(spark, table)

    def write_totals(totals: DataFrame, epoch: int) -> None:
        epochs.publish(spark, table, epoch, lambda path: totals.select(*TOTAL_COLUMNS).write.parquet(path))

    return (
        daily_totals(lines)
        .writeStream.outputMode("complete")
        .foreachBatch(write_totals)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def read_current_totals(spark: SparkSession, table: str) -> DataFrame:
    """The current total of every (day, country)."""
    return epochs.newest(spark, table).select(*TOTAL_COLUMNS)
