"""As-of matching with a condition on size: the latest earlier event that is large enough."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.operators.windows import running_max

# Amounts have at most this many bits.
AMOUNT_BITS = 32


def latest_sufficient(
    wanted: DataFrame, offered: DataFrame, keys: Sequence[str], time: str, amount: str, label: str
) -> DataFrame:
    """For each distinct (keys, time, amount) of ``wanted``, the latest ``offered`` row of equal keys and
    earlier time whose amount is at least as large.

    Returns the keys, time and amount of the request with ``found_time`` and ``found_label``; of offers at
    the same time the smallest label counts. Requests without an offer are left out, as are rows with a
    null key, time or amount and those with an amount below one.

    An offer p exceeds a number n exactly if, at one binary digit, p has a one and n a zero and all higher
    digits agree. So each offer joins one class for each of its ones, each request looks into one class for
    each of its zeros, and within a class only time matters. That turns the search into a running maximum,
    which spreads a common key over many tasks and never pairs up the rows of a key.
    """
    needed = [*keys, time, amount]
    present = " AND ".join(f"`{c}` IS NOT NULL" for c in needed) + f" AND `{amount}` >= 1"
    requests = wanted.select(*needed).where(present).distinct().withColumn("_units", F.col(amount).cast("long") - 1)
    offers = (
        offered.select(*needed, label)
        .where(present)
        .join(requests.select(*keys).distinct(), list(keys), "left_semi")
        .withColumn("_units", F.col(amount).cast("long"))
    )

    def classes(digit: int) -> F.Column:
        held = f"filter(sequence(0, {AMOUNT_BITS - 1}), d -> (shiftright(_units, d) & 1L) = {digit}L)"
        return F.explode(F.expr(held)).alias("_digit")

    prefix = F.expr("shiftright(_units, _digit) | 1L").alias("_prefix")
    groups = [*keys, "_digit", "_prefix"]
    asked = requests.select("*", classes(0)).select(*groups[:-1], prefix, time, amount)
    given = (
        offers.select("*", classes(1))
        .select(*groups[:-1], prefix, time, label)
        .groupBy(*groups, time)
        .agg(F.min(label).alias("_label"))
    )
    # At equal times requests come first, so they see earlier offers only.
    latest = F.struct(F.col(time).alias("time"), F.col("_label").alias("label"))
    timeline = asked.select(*groups, time, F.lit(0).alias("_kind"), amount, F.lit(None).alias("_offer")).unionByName(
        given.select(*groups, time, F.lit(1).alias("_kind"), F.lit(None).alias(amount), latest.alias("_offer"))
    )
    seen = running_max(timeline, groups, [time, "_kind"], "_offer", "_latest").where("_kind = 0 AND _latest IS NOT NULL")
    # Over all classes: the latest time, then the smallest label at that time.
    ago = F.struct((-F.unix_micros("_latest.time")).alias("ago"), F.col("_latest.label").alias("label"), F.col("_latest.time").alias("time"))
    return (
        seen.groupBy(*needed)
        .agg(F.min(ago).alias("_found"))
        .select(*needed, F.col("_found.time").alias("found_time"), F.col("_found.label").alias("found_label"))
    )
