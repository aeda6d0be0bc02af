"""Row operators: appending literal rows, global sorts and top-k."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def append_rows(df: DataFrame, rows: Sequence[Sequence]) -> DataFrame:
    """Append literal records to ``df`` by column position, keeping duplicates (SQL ``UNION ALL``).

    The records take ``df``'s schema; a record shorter than the schema is padded with nulls.
    """
    width = len(df.schema.fields)
    padded = [tuple(r) + (None,) * (width - len(r)) for r in rows]
    extra = df.sparkSession.createDataFrame(padded, df.schema)
    return df.union(extra)


def sorted_rows(df: DataFrame, *order: Column) -> DataFrame:
    """Sort globally by ``order``.

    A hidden unique tiebreaker is appended to the sort key, so that Spark's range partitioning can
    split a key that holds a large share of the rows over several tasks; rows equal in ``order``
    keep an arbitrary relative order, as in any sort.
    """
    return (
        df.withColumn("_tiebreak", F.monotonically_increasing_id())
        .orderBy(*order, F.col("_tiebreak"))
        .drop("_tiebreak")
    )


def top_k(df: DataFrame, k: int, *order: Column) -> DataFrame:
    """The first ``k`` rows under ``order``; Spark keeps a ``k``-row heap per task, then merges."""
    return df.orderBy(*order).limit(k)
