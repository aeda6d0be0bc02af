"""Which items lie together in many baskets.

Only items that are frequent by themselves can be part of a frequent pair, so the others are left out
before any pair is formed. At most (mean basket size / smallest share) items are frequent, whatever the
number of baskets, and no basket lists more than these.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A basket of more frequent items than this has its pairs formed by several tasks.
WIDE_BASKET = 256


def pair_rules(rows: DataFrame, basket: str, item: str, min_share: Decimal) -> DataFrame:
    """Ordered pairs of different items that share at least ``min_share`` of all baskets.

    Returns item, other_item, basket_count, support, confidence and lift; each pair comes in both
    directions. A repeated (basket, item) row counts once, and rows with a null in either column
    don't count.
    """
    members = (
        rows.select(F.col(basket).alias("basket"), F.col(item).alias("item")).where("basket IS NOT NULL AND item IS NOT NULL").distinct()
    )
    total = members.agg(F.count_distinct("basket").alias("baskets"))
    least = total.select(F.col("baskets") * F.lit(min_share)).scalar()
    frequent = members.groupBy("item").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") >= least)

    lists = members.join(frequent.select("item"), "item").groupBy("basket").agg(F.collect_set("item").alias("items"))
    firsts = lists.select("basket", F.explode("items").alias("item"), "items")
    wide = F.size("items") > WIDE_BASKET
    spread = firsts.where(~wide).union(firsts.where(wide).repartition("basket", "item"))
    pairs = (
        spread.select("item", F.explode("items").alias("other_item"))
        .where("item < other_item")
        .groupBy("item", "other_item")
        .agg(F.count(F.lit(1)).alias("basket_count"))
        .where(F.col("basket_count") >= least)
    )
    both = pairs.select(
        F.explode(F.array(F.struct("item", "other_item"), F.struct(F.col("other_item").alias("item"), F.col("item").alias("other_item")))).alias("pair"),
        "basket_count",
    ).select("pair.*", "basket_count")
    others = frequent.select(F.col("item").alias("other_item"), F.col("holders").alias("other_holders"))
    share = F.col("basket_count") / F.col("holders")
    return both.join(frequent, "item").join(others, "other_item").select(
        "item",
        "other_item",
        "basket_count",
        (F.col("basket_count") / total.scalar()).alias("support"),
        share.alias("confidence"),
        (share / (F.col("other_holders") / total.scalar())).alias("lift"),
    )
