"""Table statistics: summaries, approximate quantiles and distinct counts, frequency tables."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Statistic names of ``describe``, in its row order.
DESCRIBE_ROWS = ("count", "mean", "stddev", "min", "max")


def describe_numeric(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum and maximum per column, as doubles.

    Spark's ``describe`` formats every cell as text; the values are cast back to doubles, which is
    exact because the text of a double reads back as the same double.
    """
    summary = df.describe(*columns)
    return summary.select("summary", *[F.col(c).try_cast("double").alias(c) for c in columns])


def approx_quantile(column: str, probability: float, relative_error: float):
    """Aggregate for a value whose rank lies within ``relative_error * n`` of ``probability * n``."""
    accuracy = max(1, int(round(1.0 / relative_error)))
    return F.percentile_approx(F.col(column), probability, accuracy)


def approx_distinct(column: str, rsd: float):
    """HyperLogLog++ estimate of the distinct non-null values, with relative deviation ``rsd``."""
    return F.approx_count_distinct(F.col(column), rsd)


def frequent_items(df: DataFrame, columns: Sequence[str], support: float) -> DataFrame:
    """Values above ``support`` of the rows per column (false positives possible), as arrays."""
    found = df.stat.freqItems(list(columns), support)
    return found.select(*[F.col(f"{c}_freqItems").alias(f"{c}_items") for c in columns])


def frequent_values(df: DataFrame, columns: Sequence[str], support: Decimal) -> DataFrame:
    """The values on more than ``support`` of the rows of each column, with exact counts.

    A first pass keeps a few candidates per column, a fixed number that depends on ``support`` only; a
    second counts just these. So no column's distinct values are shuffled. Returns column_name, value (as
    text), line_count and share. Null is a value like any other.
    """
    # Twice as many candidates as can be frequent; nulls are no candidates there, so they are added.
    found = df.stat.freqItems(list(columns), float(support) / 2)

    def labelled(column: str) -> Column:
        items = F.concat(F.col(f"{column}_freqItems").cast("array<string>"), F.array(F.lit(None).cast("string")))
        return F.transform(items, lambda item: F.struct(F.lit(column).alias("column_name"), item.alias("value")))

    candidates = found.select(F.inline(F.concat(*map(labelled, columns)))).distinct()
    values = df.select(
        F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value")) for c in columns)))
    )
    chosen = F.broadcast(candidates.alias("_c"))
    same = (F.col("_v.column_name") == F.col("_c.column_name")) & F.col("_v.value").eqNullSafe(F.col("_c.value"))
    counts = values.alias("_v").join(chosen, same, "left_semi").groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("line_count"))
    rows = df.agg(F.count(F.lit(1)))
    return counts.where(F.col("line_count") > rows.scalar() * F.lit(support)).select(
        "column_name", "value", "line_count", (F.col("line_count") / rows.scalar()).alias("share")
    )


def describe_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Per text column: the number of non-null values and the smallest and largest text by code point."""
    summary = df.agg(*(
        F.struct(
            F.lit(c).alias("column_name"), F.count(c).alias("value_count"), F.min(c).alias("min_value"), F.max(c).alias("max_value")
        ).alias(c)
        for c in columns
    ))
    return summary.select(F.inline(F.array(*columns)))


def _label(column: str):
    return F.coalesce(F.col(column).cast("string"), F.lit("null"))


def pair_counts(df: DataFrame, first: str, second: str, name: str = "pairs") -> DataFrame:
    """How often each pair of values occurs, one row per pair; nulls are values of their own.

    This is the long form of ``crosstab``, for columns with very many distinct values: no label
    reaches the driver, and the counts are combined in each task before the shuffle.
    """
    return df.groupBy(first, second).agg(F.count(F.lit(1)).alias(name))


def crosstab(df: DataFrame, row_col: str, col_col: str) -> DataFrame:
    """Pair-frequency table: one row per ``row_col`` value, one column per ``col_col`` value.

    The first column is named ``<row_col>_<col_col>``; cells count pairs, 0 when none; null
    values are labelled ``null``. Only the distinct column labels reach the driver, as they become
    the result's schema. Planning slows down with thousands of columns; ``pair_counts`` does not.
    """
    labels_df = df.select(F.col(col_col).alias("_v")).distinct().orderBy("_v")
    labels = [r[0] for r in labels_df.select(_label("_v")).collect()]
    first = f"{row_col}_{col_col}"
    pairs = df.select(_label(row_col).alias(first), _label(col_col).alias("_col"))
    wide = pairs.groupBy(first).pivot("_col", labels).agg(F.count(F.lit(1)))
    return wide.na.fill(0, subset=labels) if labels else wide
