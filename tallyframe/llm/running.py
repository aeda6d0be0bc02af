"""Running sums that stay parallel when one group holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import stored


def running_sums(df: DataFrame, groups: Sequence[str], order: Sequence[str], values: Sequence[str], last: str) -> DataFrame:
    """Replace each of ``values`` by its sum over the rows of the group up to and including each row.

    Rows are ordered by ``order`` ascending within ``groups``, nulls first; together these columns must
    tell all rows apart. ``last`` is added: whether the row is the last of its group. Null group keys form
    groups of their own.

    The rows are cut into slices by the full order, so a group with a third of all rows spreads over many tasks.
    Each slice is summed up by itself and then takes over the totals of the group's earlier slices.
    """
    sliced = stored(df.repartitionByRange(*groups, *order).withColumn("_slice", F.spark_partition_id()), "slices")
    within = Window.partitionBy(*groups, "_slice").orderBy(*order)
    so_far = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    others = [c for c in df.columns if c not in values]
    local = sliced.select(
        *others, "_slice", *(F.sum(v).over(so_far).alias(v) for v in values), F.lead(F.lit(False), 1, True).over(within).alias(last)
    )
    totals = sliced.groupBy(*groups, "_slice").agg(*(F.sum(v).alias(v) for v in values))
    slices = Window.partitionBy(*groups).orderBy("_slice")
    earlier = slices.rowsBetween(Window.unboundedPreceding, -1)
    carried = totals.select(
        *groups,
        "_slice",
        *(F.sum(v).over(earlier).alias(f"_prior_{v}") for v in values),
        F.row_number().over(slices).alias("_nth"),
        F.lead(F.lit(True), 1, False).over(slices).alias("_goes_on"),
    ).where("_nth > 1 or _goes_on")
    # Only groups that cross a slice's edge are left, so there are at most two rows for each slice.
    same = reduce(and_, (F.col(f"_l.{c}").eqNullSafe(F.col(f"_r.{c}")) for c in [*groups, "_slice"]))
    joined = local.alias("_l").join(F.broadcast(carried.alias("_r")), same, "left")
    return joined.select(
        *(f"_l.{c}" for c in others),
        *((F.col(f"_l.{v}") + F.coalesce(f"_prior_{v}", F.lit(0))).alias(v) for v in values),
        (F.col(last) & ~F.coalesce("_goes_on", F.lit(False))).alias(last),
    )
