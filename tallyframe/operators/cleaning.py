"""Null handling, value replacement and de-duplication."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def drop_incomplete(df: DataFrame, subset: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null (or a floating NaN) in any column, or in any column of ``subset``."""
    return df.na.drop("any", subset=list(subset) if subset else None)


def drop_all_missing(df: DataFrame, subset: Sequence[str]) -> DataFrame:
    """Drop only rows where every column of ``subset`` is null (or NaN)."""
    return df.na.drop("all", subset=list(subset))


def fill_missing(df: DataFrame, value, subset: Sequence[str] | None = None) -> DataFrame:
    """Replace nulls with one constant in the columns whose type matches the constant."""
    return df.na.fill(value, subset=list(subset) if subset else None)


def fill_per_column(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    """Replace nulls column by column; each constant is cast to its column's type (5 becomes '5')."""
    return df.na.fill(dict(values))


def replace_values(df: DataFrame, old: Sequence, new: Sequence, subset: Sequence[str]) -> DataFrame:
    """Replace whole values, such as the empty string; nulls are left alone."""
    return df.na.replace(list(old), list(new), list(subset))


# Places that rows equal in the ``together`` columns of ``distinct_rows`` are dealt to.
PLACES = 4


def distinct_rows(df: DataFrame, together: Sequence[str] = ()) -> DataFrame:
    """One row per distinct row; nulls compare equal.

    Rows are dealt to tasks before any copies are looked for. A task that reads a large, well compressed file
    thus needn't remember all of its rows. Rows that are equal in the columns ``together`` go to a few places
    and stay side by side there, where what they share compresses well; a very common value still spreads.
    """
    place = F.pmod(F.xxhash64(*df.columns), F.lit(PLACES)) if together else F.xxhash64(*df.columns)
    dealt = df.withColumn("_place", place).repartition(*together, "_place")
    return dealt.distinct().drop("_place")


def fill_descriptions(description: str = "description"):
    """Column fix for descriptions: null becomes 'No Value', the empty string 'UNKNOWN'."""
    c = F.col(description)
    return F.when(c.isNull(), F.lit("No Value")).when(c == "", F.lit("UNKNOWN")).otherwise(c)
