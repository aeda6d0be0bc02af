"""Forecasts of how often each item of a log will occur in a coming period."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyframe.session import written_once


def _long_run(period: int) -> Column:
    """An item's share of all lines so far, times the lines of the latest ``period``."""
    share = F.try_divide(f"until_{period}", F.col(f"all.until_{period}"))
    return F.coalesce(share * F.col(f"all.in_{period}"), F.lit(0.0))


def period_forecast(lines: DataFrame, item: str, day: str, start: dt.date, days: int = 28, trials: int = 6) -> DataFrame:
    """Expected and true number of lines of each item in the ``days`` from ``start`` on.

    Returns (item, forecast, actual) for every item with a line before ``start``; a null day doesn't count.
    The forecast lies between two simple ones: the item's long-run share of the lines of the latest period, and
    its own lines in that period. How far it follows the latter is the weight that would have forecast the
    ``trials`` periods before ``start`` with the least squared error, so no later line has a part in it.
    """
    period = F.floor((F.datediff(F.lit(start), F.col(day)) - 1) / days)
    counts = lines.select(item, period.alias("period")).where("period >= -1").groupBy(item, "period").agg(F.count(F.lit(1)).alias("n"))
    numbers = [F.sum(F.when(F.col("period") == p, F.col("n")).otherwise(0)).alias(f"in_{p}") for p in range(trials + 1)]
    numbers += [F.sum(F.when(F.col("period") >= p, F.col("n")).otherwise(0)).alias(f"until_{p}") for p in range(trials + 1)]
    actual = F.sum(F.when(F.col("period") == -1, F.col("n")).otherwise(0)).alias("actual")
    items = written_once(counts.groupBy(item).agg(actual, *numbers).where("until_0 > 0"), "item-periods")
    sums = items.agg(*(F.sum(c).alias(c) for c in items.columns if c not in (item, "actual")))
    known = items.withColumn("all", sums.select(F.struct("*")).scalar())

    def trial(p: int) -> tuple[Column, Column]:
        own = F.col(f"in_{p}") - _long_run(p)
        return own * (F.col(f"in_{p - 1}") - _long_run(p)), own * own

    hits, sizes = zip(*(trial(p) for p in range(1, trials + 1)))
    best = F.try_divide(F.sum(sum(hits, F.lit(0.0))), F.sum(sum(sizes, F.lit(0.0))))
    # Rounded, so that the order in which Spark adds up the items leaves no trace.
    weight = known.agg(F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.coalesce(best, F.lit(0.0)))), 3)).scalar()
    forecast = _long_run(0) + weight * (F.col("in_0") - _long_run(0))
    return known.select(item, F.greatest(forecast, F.lit(0.0)).alias("forecast"), "actual")
