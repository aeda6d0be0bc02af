"""Ranking and running aggregates that stay parallel when one group holds a large share of rows.

A plain window function sends each partition key to one task and sorts it there. The operators
below instead reduce the data before the wide step, so no task has to hold a whole hot group:

- ``descending_ranks`` counts lines per distinct value first. The window then runs over one row
  per (group, value), and the ranks are joined back to the lines.
- ``running_max`` range-partitions the rows by the full ordering, so a hot group is spread over
  many tasks, and writes these slices once. Each task then computes the running maximum of its slice, and a small table of slice
  maxima supplies the maximum of all earlier slices of the same group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.session import written_once


def _null_safe_on(left: str, right: str, cols: Sequence[str]) -> Column:
    cond = None
    for c in cols:
        term = F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
        cond = term if cond is None else cond & term
    return cond


def descending_ranks(
    df: DataFrame,
    groups: Sequence[str],
    value: str,
    rank: str = "rank",
    dense_rank: str = "dense_rank",
    maximum: str = "max",
) -> DataFrame:
    """Add rank, dense rank and group maximum of ``value`` in descending order within ``groups``.

    Equal values share a rank and leave a gap (``rank``), or leave none (``dense_rank``); nulls
    rank last, and null group keys form groups of their own. The result equals
    ``rank()``/``dense_rank()``/``max()`` over ``Window.partitionBy(groups).orderBy(desc(value))``.
    """
    keys = [*groups, value]
    counts = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_lines"))
    order = Window.partitionBy(*groups).orderBy(F.col(value).desc_nulls_last())
    ranked = counts.select(
        *keys,
        (F.coalesce(F.sum("_lines").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1)
        .cast("int")
        .alias(rank),
        F.row_number().over(order).cast("int").alias(dense_rank),
        F.max(value).over(order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias(maximum),
    )
    joined = df.alias("_l").join(ranked.alias("_r"), _null_safe_on("_l", "_r", keys), "inner")
    return joined.select("_l.*", f"_r.{rank}", f"_r.{dense_rank}", f"_r.{maximum}")


def running_max(
    df: DataFrame, groups: Sequence[str], order: Sequence[str], value: str, name: str
) -> DataFrame:
    """Add the largest ``value`` among the rows of the group up to and including each row.

    Rows are ordered by ``order`` ascending within ``groups``. Rows that tie on every order key
    get the same result whenever ``value`` is one of the order keys, as with a RANGE frame;
    otherwise ties are taken in an arbitrary but fixed order. Group keys must not be null.
    """
    tagged = df.withColumn("_seq", F.monotonically_increasing_id())
    # Both the running and the slice maxima must come from the same slices, so these are written.
    sliced = written_once(
        tagged.repartitionByRange(*groups, *order, "_seq").withColumn("_slice", F.spark_partition_id()), "slices"
    )
    within = Window.partitionBy(*groups, "_slice").orderBy(*order, "_seq").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local = sliced.withColumn("_local_max", F.max(value).over(within))
    slice_max = local.groupBy(*groups, "_slice").agg(F.max(value).alias("_slice_max"))
    earlier = Window.partitionBy(*groups).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    prior = slice_max.select(*groups, "_slice", F.max("_slice_max").over(earlier).alias("_prior_max"))
    joined = local.join(prior, [*groups, "_slice"], "inner")
    return joined.withColumn(name, F.greatest("_local_max", "_prior_max")).drop(
        "_seq", "_slice", "_local_max", "_prior_max"
    )
