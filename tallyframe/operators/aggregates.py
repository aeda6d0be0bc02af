"""Aggregates, grouping sets, subtotals and pivots.

Every aggregate here is decomposable: Spark computes partial results inside each task and merges
them after the shuffle, so a key holding a large share of the rows does not end up in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def spread_and_shape(value: str | Column) -> list[Column]:
    """Sample and population variance and deviation, population skewness and excess kurtosis."""
    v = F.col(value) if isinstance(value, str) else value
    return [
        F.var_samp(v).alias("var_samp"),
        F.var_pop(v).alias("var_pop"),
        F.stddev_samp(v).alias("stddev_samp"),
        F.stddev_pop(v).alias("stddev_pop"),
        F.skewness(v).alias("skewness"),
        F.kurtosis(v).alias("kurtosis"),
    ]


def pair_statistics(x: Column, y: Column, suffix: str) -> list[Column]:
    """Pearson correlation, sample and population covariance over rows where both are non-null.

    The correlation is the sample covariance over the product of sample deviations; it is null
    when a deviation is zero instead of failing or giving NaN.
    """
    both = x.isNotNull() & y.isNotNull()
    xs, ys = F.when(both, x.cast("double")), F.when(both, y.cast("double"))
    spread = F.stddev_samp(xs) * F.stddev_samp(ys)
    return [
        F.when(spread != 0, F.try_divide(F.covar_samp(xs, ys), spread)).alias(f"corr_{suffix}"),
        F.covar_samp(xs, ys).alias(f"covar_samp_{suffix}"),
        F.covar_pop(xs, ys).alias(f"covar_pop_{suffix}"),
    ]


def count_by(df: DataFrame, keys: Sequence[str], name: str = "count") -> DataFrame:
    """Rows per key combination; a null key is a group of its own."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def group_aggregate(df: DataFrame, keys: Sequence[str], aggs: Mapping[str, Column | str]) -> DataFrame:
    """Aliased aggregates per group, given as columns or as SQL text."""
    cols = [(F.expr(a) if isinstance(a, str) else a).alias(name) for name, a in aggs.items()]
    return df.groupBy(*keys).agg(*cols)


def aggregate_map(df: DataFrame, keys: Sequence[str], spec: Mapping[str, Sequence[str]]) -> DataFrame:
    """Aggregates per group named by column and function, e.g. ``{"quantity": ["avg", "stddev_pop"]}``.

    Each result is aliased ``<function>_<column>``, so several functions of one column keep
    distinct, predictable names in the order given.
    """
    cols = [F.expr(f"{fn}(`{c}`)").alias(f"{fn}_{c}") for c, fns in spec.items() for fn in fns]
    return df.groupBy(*keys).agg(*cols)


def rollup_totals(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Hierarchical totals: all keys, each prefix of them and the grand total, with ``grouping_id``.

    ``grouping_id`` tells a subtotal from a group whose key value is null in the data.
    """
    return df.rollup(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum(measure).alias(name)
    )


def cube_totals(df: DataFrame, keys: Sequence[str], measure: str, name: str) -> DataFrame:
    """Totals for every subset of the keys, with ``grouping_id`` (bit set = key aggregated away)."""
    return df.cube(*keys).agg(
        F.grouping_id().cast("int").alias("grouping_id"), F.sum(measure).alias(name)
    )


def grouping_set_totals(
    df: DataFrame, sets: Sequence[Sequence[str]], keys: Sequence[str], measure: str, name: str
) -> DataFrame:
    """Totals over an explicit list of key sets."""
    return df.groupingSets([[F.col(k) for k in s] for s in sets], *keys).agg(
        F.sum(measure).alias(name)
    )


def subtotal_rows(rolled: DataFrame, levels: Sequence[int]) -> DataFrame:
    """Only the rows of a rollup or cube whose ``grouping_id`` is in ``levels``."""
    return rolled.where(F.col("grouping_id").isin(list(levels)))


def pivot_sums(
    df: DataFrame, key: str, pivot_col: str, values: Mapping[str, str], measure: str
) -> DataFrame:
    """One row per ``key`` and one column per pivot value holding the sum of ``measure``.

    ``values`` maps each pivot value to its output column name. Giving the values avoids a job
    that would gather the distinct values on the driver, and bounds the output width.
    """
    wide = df.groupBy(key).pivot(pivot_col, list(values)).agg(F.sum(measure))
    return wide.select(key, *[F.col(f"`{v}`").alias(n) for v, n in values.items()])
