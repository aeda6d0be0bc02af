"""Physical layout: repartitioning, merging partitions, partition-local sorts and row ids."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_profile(df: DataFrame, partitions: int) -> DataFrame:
    """Spread rows round-robin over ``partitions`` with a full shuffle; rows per non-empty partition."""
    spread = df.repartition(partitions)
    return spread.groupBy(F.spark_partition_id().alias("partition_id")).agg(
        F.count(F.lit(1)).alias("row_count")
    )


def key_placement(df: DataFrame, key: str, partitions: int, merged: int) -> DataFrame:
    """Hash-partition by ``key`` into ``partitions``, merge to ``merged`` without a shuffle, and
    report per key value the number of partitions holding it (always 1) and its row count."""
    placed = df.repartition(partitions, F.col(key)).coalesce(merged)
    tagged = placed.select(key, F.spark_partition_id().alias("_partition"))
    return tagged.groupBy(key).agg(
        F.count_distinct("_partition").alias("partition_count"), F.count(F.lit(1)).alias("row_count")
    )


def sort_each_partition(df: DataFrame, *cols) -> DataFrame:
    """Order rows inside each partition; no rows move between partitions."""
    return df.sortWithinPartitions(*cols)


def with_row_ids(df: DataFrame, name: str = "row_id") -> DataFrame:
    """Add a unique, non-negative 64-bit id that increases within each partition (not consecutive)."""
    return df.withColumn(name, F.monotonically_increasing_id())


@contextmanager
def materialised(df: DataFrame, level: StorageLevel = StorageLevel.MEMORY_AND_DISK) -> Iterator[DataFrame]:
    """Keep ``df`` computed for several actions inside the ``with`` block, then release it.

    Blocks lost with an executor are recomputed from the plan, so the cache is only a speed-up.
    """
    kept = df.persist(level)
    try:
        yield kept
    finally:
        kept.unpersist()
