"""Tables that a stream extends by one complete piece per micro-batch.

``<table>/rows/epoch=<n>/attempt=<id>`` holds what one attempt at a micro-batch wrote, and ``<table>/commits``
names the one attempt per epoch that counts. An attempt is named only once it is written in full. So a batch
that is cut short leaves rows that nobody reads, and one that is replayed after it was committed is skipped.
Nothing is overwritten or deleted.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_COMMITS = "epoch bigint, attempt string"


def commits(spark: SparkSession, table: str) -> DataFrame:
    """The attempt that counts for each epoch."""
    return spark.read.schema(_COMMITS).parquet(f"{table}/commits")


def prepare(spark: SparkSession, table: str) -> None:
    """Make the list of commits if the table has none yet."""
    spark.createDataFrame([], _COMMITS).write.mode("ignore").parquet(f"{table}/commits")


def publish(spark: SparkSession, table: str, epoch: int, write: Callable[[str], None]) -> None:
    """Let ``write`` fill a new folder with the rows of ``epoch`` and make them count, once per epoch."""
    if not commits(spark, table).where(F.col("epoch") == epoch).isEmpty():
        return
    # A letter in front keeps Spark from reading an attempt of digits as a number.
    attempt = f"a{uuid.uuid4().hex}"
    write(f"{table}/rows/epoch={epoch}/attempt={attempt}")
    spark.createDataFrame([(epoch, attempt)], _COMMITS).coalesce(1).write.mode("append").parquet(f"{table}/commits")


def published(spark: SparkSession, table: str, schema: object) -> DataFrame:
    """All rows that count, with the columns the table is partitioned by."""
    rows = spark.read.schema(schema).parquet(f"{table}/rows")
    return rows.join(commits(spark, table), ["epoch", "attempt"], "left_semi")


def newest(spark: SparkSession, table: str) -> DataFrame:
    """The rows of the newest epoch alone, read as an ordinary Parquet table."""
    last = commits(spark, table).orderBy(F.desc("epoch")).first()
    return spark.read.parquet(f"{table}/rows/epoch={last.epoch}/attempt={last.attempt}")
