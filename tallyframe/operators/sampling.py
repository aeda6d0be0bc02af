"""Seeded sampling and random splits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sample_rows(df: DataFrame, fraction: float, seed: int, with_replacement: bool = False) -> DataFrame:
    """Keep each row with probability ``fraction`` (Bernoulli), or draw with replacement (Poisson).

    The same seed on the same input layout returns the same rows.
    """
    return df.sample(withReplacement=with_replacement, fraction=fraction, seed=seed)


def split_labels(df: DataFrame, weights: Sequence[float], seed: int, name: str = "split") -> DataFrame:
    """Label every row with the index of one part, chosen at random in proportion to ``weights``.

    This is ``randomSplit`` done in one pass: one seeded uniform draw per row picks the part, so
    the parts are disjoint and together hold every row exactly once. The input is read once and
    is not sorted. The same seed on the same input layout gives the same labels.
    """
    return df.withColumn(name, _label(F.rand(seed), weights))


def _label(draw, weights: Sequence[float]):
    """The index of the part whose share of [0, 1), in proportion to ``weights``, holds ``draw``."""
    total = float(sum(weights))
    if total <= 0 or any(w < 0 for w in weights):
        raise ValueError("weights must be non-negative and not all zero")
    label = F.lit(len(weights) - 1)
    bound, bounds = 0.0, []
    for w in weights[:-1]:
        bound += w / total
        bounds.append(bound)
    for i in reversed(range(len(bounds))):
        label = F.when(draw < bounds[i], F.lit(i)).otherwise(label)
    return label.cast("int")


def _key_fraction(seed: int, keys: Sequence[str]):
    """A number in [0, 1) fixed by the seed and the key values, the same in every layout.

    It is read from the first 8 hex digits of ``md5("<seed>:<key text>")``.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in keys])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("double") / F.lit(float(2**32))


def keyed_sample(df: DataFrame, fraction: float, seed: int, keys: Sequence[str]) -> DataFrame:
    """Keep the rows whose keys hash below ``fraction``: the choice depends only on the seed and
    the key values, so it does not change when the input is repartitioned or reordered.

    Rows with equal keys are kept or dropped together.
    """
    return df.where(_key_fraction(seed, keys) < F.lit(fraction))


def keyed_split_labels(
    df: DataFrame, weights: Sequence[float], seed: int, keys: Sequence[str], name: str = "split"
) -> DataFrame:
    """``split_labels`` with the draw taken from the key hash instead of a per-task random stream."""
    return df.withColumn(name, _label(_key_fraction(seed, keys), weights))


# Copies of one row that are numbered at a time.
_COPIES = 4096


def sample_per_group(df: DataFrame, group: str, rows: int, seed: int) -> DataFrame:
    """Draw ``rows`` rows of each group, or all if it has fewer, without replacement.

    Every copy of a row gets a number, and with it a draw that depends on the seed and the row alone; the
    smallest draws of each group stay. So the same rows come out however the input is laid out. Each task
    passes on ``rows`` rows of a group at most, so a large group meets in one task only as that many rows
    from each.
    """
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    block = F.explode(F.sequence(F.lit(0), F.floor((F.col("_copies") - 1) / _COPIES))).alias("_block")
    first = F.col("_block") * _COPIES + 1
    numbered = counted.select("*", block).select(
        *df.columns, F.explode(F.sequence(first, F.least(first + (_COPIES - 1), F.col("_copies")))).alias("_copy")
    )
    # The hash skips nulls, so a flag for each column tells a null from no value.
    flags = F.concat(*(F.col(c).isNull().cast("string") for c in df.columns))
    drawn = numbered.withColumn("_draw", F.xxhash64(F.lit(seed), flags, *df.columns, "_copy"))
    order = Window.partitionBy(group).orderBy("_draw", *df.columns, "_copy")
    return drawn.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows).select(*df.columns)
