"""Helpers shared by the corpus operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import fresh_subdir


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as Parquet in the cluster's shared folder and return the written table.

    Later steps then read the same rows however often they run, also after executors are lost.
    """
    path = fresh_subdir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fold_of(key: str | Column, folds: int) -> Column:
    """A fixed fold of a row: crc32 of its key as text, modulo ``folds`` (a null key: fold 0)."""
    key = F.col(key) if isinstance(key, str) else key
    return F.crc32(F.coalesce(key.cast("string"), F.lit(""))) % F.lit(folds)


def text_of(column: str | Column) -> Column:
    """A text column as a non-null string; null counts as an empty text."""
    column = F.col(column) if isinstance(column, str) else column
    return F.coalesce(column.cast("string"), F.lit(""))


def broadcast_if_small(df: DataFrame, most_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for a broadcast join if it has at most ``most_rows`` (narrow) rows, else as is.

    Either way a join gives the same rows; beyond the limit Spark shuffles both sides. Pass a
    stored table, as its rows are counted first.
    """
    return F.broadcast(df) if df.count() <= most_rows else df


def join_common(rows: DataFrame, lookup: DataFrame, key: str, copies: str, often: int = 10_000) -> DataFrame:
    """Join stored ``rows`` with a stored table of unique keys that knows how many rows hold each key.

    Rows of a key held by ``often`` rows or more are joined where they are, so however common a key is, they
    never meet in one task. At most one key in ``often`` rows is that common.
    """
    common = broadcast_if_small(lookup.where(F.col(copies) >= often))
    others = rows.join(common, key, "left_anti").join(lookup.where(F.col(copies) < often), key)
    return rows.join(common, key).unionByName(others)


def numbered(documents: DataFrame) -> DataFrame:
    """Store ``documents`` as (row, document): a unique number and the whole row as one struct.

    Packing the row into a struct keeps its columns apart from those an operator adds.
    """
    return stored(
        documents.select(F.monotonically_increasing_id().alias("row"), F.struct("*").alias("document")),
        "documents",
    )


def without_rows(rows: DataFrame, dropped: DataFrame) -> DataFrame:
    """The documents of a ``numbered`` table, less those whose ``row`` is in ``dropped``."""
    return rows.join(broadcast_if_small(dropped.select("row")), "row", "left_anti").select("document.*")
