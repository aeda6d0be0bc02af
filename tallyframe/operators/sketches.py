"""Small summaries of a column that are stored once and merged on demand.

Each function takes or gives ordinary columns, so summaries live in tables like any other value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def price_summaries(df: DataFrame, group: str, value: str, accuracy: int = 400) -> DataFrame:
    """One KLL quantile sketch of ``value`` per ``group``, with the number of values.

    ``accuracy`` is the sketch's k: at 400 ranks are off by less than 1 % of all values, also after any
    number of merges. Nulls don't count.
    """
    return df.where(F.col(value).isNotNull()).groupBy(group).agg(
        F.count(F.lit(1)).alias("values"), F.kll_sketch_agg_double(F.col(value).cast("double"), accuracy).alias("sketch")
    )


def merged_quantiles(summaries: DataFrame, groups: Sequence[str], quantiles: dict[str, float]) -> DataFrame:
    """The exact number of values and the named quantiles over all summaries of each group."""
    merged = summaries.groupBy(*groups).agg(F.sum("values").alias("values"), F.kll_merge_agg_double("sketch").alias("sketch"))
    return merged.select(
        *groups, "values", *(F.kll_sketch_get_quantile_double("sketch", F.lit(q)).alias(name) for name, q in quantiles.items())
    )


def member_summaries(df: DataFrame, group: str, member: str, log_entries: int = 13) -> DataFrame:
    """One theta sketch of the distinct non-null ``member`` values per ``group``.

    A sketch keeps 2 ** ``log_entries`` hashes and is exact below that many members.
    """
    return df.where(F.col(member).isNotNull()).groupBy(group).agg(F.theta_sketch_agg(member, log_entries).alias("members"))


def common_members(first: str | Column, second: str | Column) -> Column:
    """Estimated number of members in both summaries."""
    return F.theta_sketch_estimate(F.theta_intersection(first, second))


def all_members(first: str | Column, second: str | Column, log_entries: int = 13) -> Column:
    """Estimated number of members in at least one of the summaries."""
    return F.theta_sketch_estimate(F.theta_union(first, second, log_entries))
