"""Streaming ingestion of CSV and JSON day files into tables like those of the batch ingestion.

Each micro-batch takes in whole files, up to a total size, so the number of batches follows the amount of data
and not the number of files. Large files are spread over many tasks. The lines are numbered and parsed once, as
in the batch ingestion; one write then stores valid and invalid lines apart. After a stop and restart from the same checkpoint, no line is lost and none is written
twice: see ``epochs``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tallyframe.sources import flight_json, invoice_csv
from tallyframe.sources.lines import number_lines, text_lines
from tallyframe.sources.outcomes import write_outcomes
from tallyframe.streaming import epochs

# Size of the files that one micro-batch takes in, unless their number is given; a larger file is a batch of its own.
BATCH_BYTES = 4 * 1024**3


def _start(
    spark: SparkSession, pattern: str, table: str, checkpoint: str, files_per_batch: int | None, store: Callable[[DataFrame, str], None]
) -> StreamingQuery:
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    arrived = text_lines(spark.readStream.option(*limit), pattern)
    epochs.prepare(spark, table)

    def take_in(batch: DataFrame, epoch: int) -> None:
        epochs.publish(spark, table, epoch, lambda path: store(number_lines(batch), path))

    return arrived.writeStream.foreachBatch(take_in).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def start_invoice_csv_ingest(
    spark: SparkSession, pattern: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start taking in all CSV files now matching ``pattern``; the stream stops when it is done."""
    return _start(
        spark, pattern, table, checkpoint, files_per_batch,
        lambda lines, path: invoice_csv.write_ingested(invoice_csv.parse_lines(lines), path),
    )


def start_flight_json_ingest(
    spark: SparkSession, pattern: str, table: str, checkpoint: str, files_per_batch: int | None = None
) -> StreamingQuery:
    """Start taking in all JSON files now matching ``pattern``; the stream stops when it is done."""
    return _start(
        spark, pattern, table, checkpoint, files_per_batch, lambda lines, path: write_outcomes(flight_json.parse_lines(lines), path)
    )


def read_invoice_lines(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Valid and quarantined lines that the CSV stream has taken in."""
    rows = epochs.published(spark, table, invoice_csv.STORED_SCHEMA)
    return invoice_csv.ingested_lines(rows), invoice_csv.ingested_quarantine(rows)


def read_flight_routes(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """Valid routes and quarantined lines that the JSON stream has taken in."""
    rows = epochs.published(spark, table, flight_json.STORED_SCHEMA)
    return flight_json.ingested_routes(rows), flight_json.ingested_quarantine(rows)


def run_to_end(query: StreamingQuery) -> None:
    """Wait until the stream has taken in all files available at its start."""
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed") from None
