"""Text quality by a sparse ensemble of rules over text statistics.

Shallow trees are grown on labelled documents. Every path from a root is a rule, a conjunction of
limits on a few statistics. A logistic regression with an L1 penalty, fitted on a bounded sample of
the labelled documents, keeps the rules that matter, and these become one Spark column expression, so
scoring runs inside the scan.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass, field

import numpy as np
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import fold_of, stored, text_of
from tallyframe.sources.tables import read_table

# Labelled documents that a model learns from, about so many; all if there are fewer.
LABELLED_SAMPLE = 20_000
# One condition of a path in a tree's printed form, with its indentation.
CONDITION = re.compile(r"^( *)(?:If|Else) \(feature (\d+) (<=|>) (\S+)\)$")


def text_statistics(text: Column) -> dict[str, Column]:
    """Statistics of a text, by name; all are finite, also for an empty text."""
    chars = F.length(text)
    left = lambda pattern: F.length(F.regexp_replace(text, pattern, ""))
    share = lambda part, whole: part / F.greatest(whole, F.lit(1))
    words = F.split(F.lower(text), r"\s+")
    lines = F.split(text, "\n")
    letters = left(r"[^\p{L}]+")
    return {
        "chars": chars.cast("double"),
        "letter_share": share(letters, chars),
        "upper_share": share(left(r"[^\p{Lu}]+"), letters),
        "digit_share": share(left(r"[^0-9]+"), chars),
        "symbol_share": share(left(r"[\p{L}\p{N}\s.,]+"), chars),
        "word_chars": share(chars, F.size(words)),
        "distinct_words": share(F.size(F.array_distinct(words)), F.size(words)),
        "words_by_root": F.size(F.array_distinct(words)) / F.sqrt(F.size(words)),
        "distinct_lines": share(F.size(F.array_distinct(lines)), F.size(lines)),
        "line_chars": share(chars, F.size(lines)),
    }


@dataclass
class RuleModel:
    """Rules as lists of (statistic, "<=" or ">", limit), their weights, and the intercept."""

    intercept: float
    rules: list[tuple[tuple[str, str, float], ...]] = field(default_factory=list)
    weights: list[float] = field(default_factory=list)

    def score(self) -> Column:
        """Probability of label 1, from columns named like the statistics."""
        terms = [f"IF({condition(rule)}, {w!r}D, 0D)" for rule, w in zip(self.rules, self.weights)]
        total = " + ".join([f"{self.intercept!r}D", *terms])
        return F.expr(f"1D / (1D + exp(-({total})))")


def condition(rule: tuple[tuple[str, str, float], ...]) -> str:
    """The conditions of a rule as SQL text."""
    return " AND ".join(f"`{name}` {sign} {limit!r}D" for name, sign, limit in rule)


def followed(rule: tuple[tuple[str, str, float], ...], values: dict[str, np.ndarray]) -> np.ndarray:
    """Which rows of a table of statistics meet all conditions of a rule."""
    return np.logical_and.reduce(
        [values[name] <= limit if sign == "<=" else values[name] > limit for name, sign, limit in rule]
    )


def lasso_weights(
    features: np.ndarray, labels: np.ndarray, penalty: float, rounds: int = 1000
) -> tuple[float, np.ndarray]:
    """Intercept and weights that minimise the mean logistic loss plus ``penalty`` times the sum of
    the weights' sizes, by proximal gradient steps with momentum. The intercept isn't penalised."""
    # Rows that follow the same rules are one row with a count of each label.
    rows, place = np.unique(np.packbits(features, axis=1), axis=0, return_inverse=True)
    x = np.unpackbits(rows, axis=1, count=features.shape[1]).astype(np.float64)
    x = np.hstack([np.ones((len(x), 1)), x])
    share = np.bincount(place.ravel(), minlength=len(x)) / len(labels)
    ones = np.bincount(place.ravel(), labels, len(x)) / len(labels)
    step = 4 / np.linalg.eigvalsh(x.T @ (x * share[:, None]))[-1]
    limits = np.full(x.shape[1], step * penalty)
    limits[0] = 0
    weights = ahead = np.zeros(x.shape[1])
    momentum = 1.0
    for _ in range(rounds):
        slope = x.T @ (share / (1 + np.exp(-(x @ ahead))) - ones)
        moved = ahead - step * slope
        new = np.sign(moved) * np.maximum(np.abs(moved) - limits, 0)
        if (ahead - new) @ (new - weights) > 0:  # going uphill: start the momentum afresh
            momentum = 1.0
        following = (1 + math.sqrt(1 + 4 * momentum * momentum)) / 2
        ahead = new + (momentum - 1) / following * (new - weights)
        weights, momentum = new, following
    return float(weights[0]), weights[1:]


def tree_rules(printed: str, names: list[str]) -> list[tuple[tuple[str, str, float], ...]]:
    """The paths of printed trees as rules, each once, with the tightest limit for each side."""
    found: dict[tuple, None] = {}
    path: list[tuple[int, tuple[str, str, float]]] = []
    for line in printed.splitlines():
        if not (m := CONDITION.match(line)):
            continue
        depth, condition = len(m[1]), (names[int(m[2])], m[3], float(m[4]))
        path = [x for x in path if x[0] < depth] + [(depth, condition)]
        limits: dict[tuple[str, str], float] = {}
        for _, (name, sign, limit) in path:
            tighter = min if sign == "<=" else max
            limits[name, sign] = tighter(limit, limits.get((name, sign), limit))
        found[tuple(sorted((name, sign, limit) for (name, sign), limit in limits.items()))] = None
    return list(found)


def fit_rules(
    labelled: DataFrame,
    names: list[str],
    label_column: str = "label",
    trees: int = 20,
    depth: int = 3,
    penalty: float = 0.0005,
    sample: int = LABELLED_SAMPLE,
    seed: int = 7,
) -> RuleModel:
    """Learn a rule ensemble from statistics and labels 0 and 1; rows without a label are ignored.

    Learns from about ``sample`` labelled rows, drawn at random, or all if there are fewer. With labels
    of one kind only, every text gets that label's probability; without any, 0.5.
    """
    rows = labelled.where(F.col(label_column).isin(0, 1)).select(
        *names, F.col(label_column).cast("double").alias("label"), array_to_vector(F.array(*names)).alias("features")
    )
    counts = {row["label"]: row["count"] for row in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        ones, zeros = counts.get(1.0, 0), counts.get(0.0, 0)
        return RuleModel(math.log((ones + 1) / (zeros + 1)))
    share = min(1.0, sample / sum(counts.values()))
    drawn = rows.sample(share, seed) if share < 1 else rows
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, featureSubsetStrategy="onethird", seed=seed, maxBins=64)
    grown = forest.fit(drawn)
    rules = tree_rules(grown.toDebugString, names)
    if not rules and grown.totalNumNodes > trees:
        raise RuntimeError("the trees have splits, but no rule could be read from their description")
    table = drawn.select("label", *names).toPandas()
    values = {name: table[name].to_numpy() for name in names}
    if not rules:
        return RuleModel(math.log((counts[1.0] + 1) / (counts[0.0] + 1)))
    features = np.column_stack([followed(rule, values) for rule in rules])
    intercept, weights = lasso_weights(features, table["label"].to_numpy(), penalty)
    kept = [(rule, float(w)) for rule, w in zip(rules, weights) if w]
    return RuleModel(intercept, [rule for rule, _ in kept], [w for _, w in kept])


def labelled_statistics(
    documents: DataFrame, labels: DataFrame, label_column: str = "quality", sample: int = LABELLED_SAMPLE
) -> DataFrame:
    """Statistics of about ``sample`` documents that ``labels`` covers: doc_id, the statistics, label.

    The labels are drawn at random first, so only the texts drawn are gone through.
    """
    known = labels.where(F.col(label_column).isNotNull()).select("doc_id", F.col(label_column).alias("label"))
    share = min(1.0, sample / max(1, known.count()))
    drawn = F.broadcast(known.sample(share, seed=7) if share < 1 else known)
    statistics = text_statistics(text_of("text"))
    return documents.select("doc_id", "text").join(drawn, "doc_id").select(
        "doc_id", *[c.alias(n) for n, c in statistics.items()], "label"
    )


def good_documents(documents: DataFrame, model: RuleModel, least: float = 0.7, text_column: str = "text") -> DataFrame:
    """The documents with a score of at least ``least``, all columns as they are.

    A null text is scored as an empty one; documents repeated in full are treated alike.
    """
    document = F.struct("*").alias("document")
    statistics = text_statistics(text_of(F.col("document")[text_column]))
    # Spark moves a filter below a projection and would work out each statistic anew for every rule
    # that names it, but moves none below a generator.
    row = F.struct("document", *[c.alias(n) for n, c in statistics.items()])
    scored = documents.select(document).select(F.inline(F.array(row)))
    return scored.where(model.score() >= least).select("document.*")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for every document of ``folder``, learned from three of four folds."""
    statistics = text_statistics(text_of("text"))
    documents = stored(
        read_table(spark, folder, "documents").select(
            "doc_id",
            (fold_of("doc_id", 4) == 2).alias("held_out"),
            *[c.alias(n) for n, c in statistics.items()],
        ),
        "statistics",
    )
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    labelled = stored(documents.where(~F.col("held_out")).join(labels, "doc_id"), "labelled")
    model = fit_rules(labelled, list(statistics))
    scored = documents.select("doc_id", "held_out", model.score().alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= 0.7, 1).otherwise(0))
