"""Places linked by weighted moves, such as countries linked by flights."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import written_once


def long_run_shares(moves: DataFrame, origin: str, destination: str, weight: str, follow: float = 0.85, doublings: int = 8) -> DataFrame:
    """The share of its stops that an endless random walk makes at each place: (place, share).

    At each stop the walk follows a move with chance ``follow``, in proportion to ``weight``; otherwise, and
    wherever no move departs, it goes on to any place with equal chance. Weights must be above zero.

    A place's share is in proportion to the visits of walks that start once at every place and end where they
    would jump. Each doubling joins walks of n steps to walks of n steps, so eight of them cover 256 steps, after
    which ``follow`` leaves a share of 1e-18. The table of walks has up to one row per pair of places: use this
    for networks of some thousand places, with any number of moves between them.
    """
    totals = moves.groupBy(F.col(origin).alias("a"), F.col(destination).alias("b")).agg(F.sum(F.col(weight).cast("double")).alias("weight"))
    links = written_once(totals, "links")
    departing = links.groupBy("a").agg(F.sum("weight").alias("all"))
    walks = written_once(links.join(departing, "a").select("a", "b", (F.lit(follow) * F.col("weight") / F.col("all")).alias("chance")), "walks")
    visits = links.select(F.col("a").alias("place")).union(links.select("b")).distinct().withColumn("visits", F.lit(1.0))
    for left in reversed(range(doublings)):
        moved = visits.join(walks, F.col("place") == F.col("a")).select("b", F.col("visits") * F.col("chance"))
        visits = written_once(visits.union(moved).groupBy("place").agg(F.sum("visits").alias("visits")), "visits")
        if left:
            onward = walks.select(F.col("a").alias("b"), F.col("b").alias("c"), F.col("chance").alias("next"))
            joined = walks.join(onward, "b").groupBy("a", F.col("c").alias("b"))
            walks = written_once(joined.agg(F.sum(F.col("chance") * F.col("next")).alias("chance")), "walks")
    return visits.select("place", (F.col("visits") / visits.agg(F.sum("visits")).scalar()).alias("share"))
