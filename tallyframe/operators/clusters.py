"""Grouping rows by how close a few figures are."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyframe.session import written_once


def standardised(df: DataFrame, figures: Sequence[str]) -> DataFrame:
    """Scale each figure to mean 0 and population deviation 1; one that never varies becomes 0."""
    moments = df.agg(*(f(c).alias(f"{name}_{c}") for c in figures for name, f in (("mean", F.mean), ("dev", F.stddev_pop)))).first()
    scaled = [
        ((F.col(c) - F.lit(moments[f"mean_{c}"])) / F.lit(moments[f"dev_{c}"])).alias(c) if moments[f"dev_{c}"] else F.lit(0.0).alias(c)
        for c in figures
    ]
    return df.select(*(c for c in df.columns if c not in figures), *scaled)


def nearest_groups(df: DataFrame, figures: Sequence[str], groups: int, name: str, starts: int = 5) -> DataFrame:
    """Add the number of the group, from 0, that k-means puts each row in.

    K-means ends in a nearby optimum that depends on where it starts. It is therefore run from several
    starts, and the grouping with the smallest sum of squared distances is used. Figures must not be null.
    """
    points = written_once(VectorAssembler(inputCols=list(figures), outputCol="_point").transform(df), "points")
    if points.isEmpty():
        return df.withColumn(name, F.lit(0))
    best = None
    for seed in range(starts):
        model = KMeans(k=groups, seed=seed, maxIter=50, tol=1e-4, featuresCol="_point", predictionCol=name).fit(points)
        if best is None or model.summary.trainingCost < best.summary.trainingCost:
            best = model
    return best.transform(points).drop("_point")
