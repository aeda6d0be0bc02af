"""Hard negatives: rows of another label that lie nearly as close to an anchor as its positives.

Scores are inner products. Every anchor is a query against all rows, and anchors that point the same way
share one list of candidates:

* Rows are dealt over tasks, and each task gets a share of the anchors with a share of the rows.
* For a block of rows and a cluster of anchors, the task sorts the rows once by the largest score that any
  vector within the cluster's angle can reach.
* Every anchor of the cluster walks down that list. It stops when the best score still possible is below
  what it has found, so nothing after that point can matter, and its result is exact.

What a task has found so far carries over from block to block, so later walks are short. A task holds its
anchors, their results and one block of rows, whatever the size of the table or of a label.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import stored

# Anchors that one task searches for at a time, and the rows it is given at most.
TASK_ANCHORS, TASK_ROWS = 200_000, 2_000_000
# Rows that are worth a task of their own.
LEAST_ROWS = 5_000
# Anchors, picked by a hash of their id, from which the directions of the clusters are learned.
CLUSTERED_SAMPLE = 4_096
# Anchors per cluster in that sample.
CLUSTER_ANCHORS = 32
# No score, and an id after all others.
NOTHING, LAST = -(1 << 62), (1 << 63) - 1


def cluster_directions(vectors: np.ndarray, seed: int = 0) -> np.ndarray:
    """Unit vectors along which the given vectors gather, by a few rounds of spherical k-means."""
    lengths = np.linalg.norm(vectors, axis=1)
    units = vectors[lengths > 0] / lengths[lengths > 0, None]
    if not len(units):
        return np.zeros((1, vectors.shape[1]))
    rng = np.random.default_rng(seed)
    centres = units[rng.choice(len(units), math.ceil(len(units) / CLUSTER_ANCHORS), replace=False)]
    for _ in range(8):
        nearest = (units @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, units)
        sizes = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(sizes > 0, sums / np.maximum(sizes, 1e-300), centres)
    return centres


def exact_products(a: np.ndarray, b: np.ndarray, most: float) -> np.ndarray:
    """Inner products of whole-number vectors, none over ``most``, in the fastest type that is exact."""
    if most < 1 << 53:
        kind = np.float32 if most < 1 << 24 else np.float64
        return (a.astype(kind) @ b.astype(kind).T).astype(np.int64)
    return (a.astype(object) @ b.astype(object).T).astype(np.int64)


def _lengths(vectors: np.ndarray) -> np.ndarray:
    return np.sqrt((vectors.astype(np.float64) ** 2).sum(axis=1))


class AnchorSearch:
    """The best rows for each of many queries, over blocks of rows.

    A query belongs to an anchor. It wants ``best`` rows of the anchor's own label, or of others, with a score
    from ``low`` to ``high``; higher scores come first, then smaller ids.
    """

    def __init__(self, ids, labels, vectors, directions, of, low, high, best: int, own_label: bool) -> None:
        self._ids, self._labels, self._vectors = ids, labels, vectors
        self._of, self._low, self._high = of, low, high
        self._own_label = own_label
        self._sizes = _lengths(vectors)
        self.scores = np.full((len(of), best), NOTHING, np.int64)
        self.rows = np.full((len(of), best), LAST, np.int64)
        units = vectors / np.maximum(self._sizes, 1e-300)[:, None]
        cosines = units @ directions.T
        nearest = cosines.argmax(axis=1)
        # Per cluster: its direction, its widest angle, and the queries of its anchors.
        self._clusters = []
        for k in np.unique(nearest):
            angle = np.arccos(np.clip(cosines[nearest == k, k].min(), -1, 1))
            self._clusters.append((directions[k], angle, np.flatnonzero(nearest[of] == k)))

    def search(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> None:
        """Take a block of rows into account."""
        sizes = _lengths(vectors)
        longest = float(sizes.max(initial=0.0))
        for direction, widest, queries in self._clusters:
            cosines = np.clip(vectors @ direction / np.maximum(sizes, 1e-300), -1, 1)
            bounds = sizes * np.cos(np.maximum(0.0, np.arccos(cosines) - widest))
            order = np.argsort(-bounds, kind="stable")
            first, step = 0, 64
            while first < len(order):
                # Slightly more than the bound, to be safe from rounding.
                reach = self._sizes[self._of[queries]] * (bounds[order[first]] + 1e-6 * longest) + 1e-3
                queries = queries[reach >= np.maximum(self.scores[queries, -1], self._low[queries])]
                if not len(queries):
                    break
                some = order[first : first + step]
                self._compare(queries, ids[some], labels[some], vectors[some], longest)
                first, step = first + step, min(2 * step, 2048)

    def _compare(self, queries, ids, labels, vectors, longest: float) -> None:
        anchors, place = np.unique(self._of[queries], return_inverse=True)
        most = float(self._sizes[anchors].max()) * longest
        products = exact_products(self._vectors[anchors], vectors, most)
        fits = (self._labels[anchors, None] == labels) == self._own_label
        fits &= self._ids[anchors, None] != ids
        # Thousands of queries at a time keep these tables small.
        for start in range(0, len(queries), 4096):
            some, at = queries[start : start + 4096], place[start : start + 4096]
            scores = products[at]
            bar, last = self.scores[some, -1:], self.rows[some, -1:]
            better = fits[at] & (scores >= self._low[some, None]) & (scores <= self._high[some, None])
            better &= (scores > bar) | ((scores == bar) & (ids < last))
            query, row = np.nonzero(better)
            if len(query):
                self._keep(some[query], scores[query, row], ids[row])

    def _keep(self, queries, scores, ids) -> None:
        """Merge new rows into the best of their queries."""
        touched, place = np.unique(queries, return_inverse=True)
        best = self.scores.shape[1]
        place = np.concatenate([np.repeat(np.arange(len(touched)), best), place])
        scores = np.concatenate([self.scores[touched].ravel(), scores])
        ids = np.concatenate([self.rows[touched].ravel(), ids])
        order = np.lexsort((ids, -scores, place))
        place = place[order]
        nth = np.arange(len(place)) - np.searchsorted(place, np.arange(len(touched)))[place]
        kept = order[nth < best]
        self.scores[touched], self.rows[touched] = scores[kept].reshape(-1, best), ids[kept].reshape(-1, best)


def _matrix(lists: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as the rows of a matrix; shorter ones end in zeros."""
    sizes = np.diff(np.asarray(lists.offsets))
    found = np.zeros((len(lists), width))
    values = np.asarray(lists.flatten())
    row = np.repeat(np.arange(len(lists)), sizes)
    found[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return found


def _best_rows(anchors: DataFrame, rows: DataFrame, directions: np.ndarray, best: int, own_label: bool) -> DataFrame:
    """The best rows for the queries of each anchor: anchor, positive, positive_score, row and score.

    ``anchors`` has an array ``queries`` of structs (positive, score, low, high).
    """
    spark = rows.sparkSession
    n_anchors, n_rows = anchors.count(), rows.count()
    shares = max(1, math.ceil(n_anchors / TASK_ANCHORS))
    tasks = max(math.ceil(2 * spark.sparkContext.defaultParallelism / shares), math.ceil(n_rows / TASK_ROWS))
    parts = max(1, min(tasks, math.ceil(n_rows / LEAST_ROWS)))
    width = directions.shape[1]
    shared = spark.sparkContext.broadcast(directions)

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, gathered, state = None, [], None

        def begin() -> AnchorSearch:
            table = pa.Table.from_batches(gathered).combine_chunks()
            lists = table["queries"].chunk(0)
            of = np.repeat(np.arange(len(lists)), np.diff(np.asarray(lists.offsets)))
            positive, score, low, high = (np.asarray(x) for x in lists.flatten().flatten())
            ids, labels = (table[c].to_numpy() for c in ("id", "label"))
            found = AnchorSearch(ids, labels, _matrix(table["vector"].chunk(0), width), shared.value, of, low, high, best, own_label)
            found.named = ids[of], positive, score
            return found

        def results(found: AnchorSearch) -> pa.RecordBatch:
            query, nth = np.nonzero(found.rows != LAST)
            columns = [*(x[query] for x in found.named), found.rows[query, nth], found.scores[query, nth]]
            return pa.RecordBatch.from_arrays([pa.array(x) for x in columns], names=["anchor", "positive", "positive_score", "row", "score"])

        # Rows come by task, its anchors before all others.
        for batch in batches:
            tasks, is_row = np.asarray(batch.column(0)), np.asarray(batch.column(1))
            edges = np.flatnonzero((np.diff(tasks) != 0) | (np.diff(is_row) != 0)) + 1
            for first, after in zip([0, *edges.tolist()], [*edges.tolist(), len(tasks)]):
                if first == after:
                    continue
                if tasks[first] != task:
                    if state:
                        yield results(state)
                    task, gathered, state = tasks[first], [], None
                some = batch.slice(first, after - first)
                if not is_row[first]:
                    gathered.append(some)
                elif gathered:
                    state = state or begin()
                    state.search(np.asarray(some.column(2)), np.asarray(some.column(3)), _matrix(some.column(4), width))
        if state:
            yield results(state)

    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    share = F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))
    asked = anchors.select("id", "label", "vector", "queries", F.pmod(F.xxhash64("id"), F.lit(shares)).alias("share"), part.alias("part"))
    given = rows.select(
        "id", "label", "vector", F.lit(None).cast(anchors.schema["queries"].dataType).alias("queries"), share.alias("share"),
        F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"),
    )
    both = asked.withColumn("is_row", F.lit(0)).unionByName(given.withColumn("is_row", F.lit(1)))
    tasks_of = both.select((F.col("share") * parts + F.col("part")).cast("int").alias("task"), "is_row", "id", "label", "vector", "queries")
    dealt = tasks_of.repartitionById(shares * parts, "task").sortWithinPartitions("task", "is_row")
    return dealt.mapInArrow(search, "anchor long, positive long, positive_score long, row long, score long")


def whole_vectors(vector: str) -> F.Column:
    """256 times each component, rounded down; null for vectors with a null or non-finite component, and for
    those so long that a score's percentage could exceed 64 bits (components of about a million)."""
    wide = F.transform(vector, lambda x: x.cast("double") * 256)
    whole = F.when(F.forall(wide, lambda x: x.isNotNull() & (F.abs(x) < 2.0**28)), F.transform(wide, lambda x: F.floor(x).cast("int")))
    square = F.aggregate(whole, F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    return F.when(square < 2.0**56, whole)


def mine_hard_negatives(
    vectors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """Hard negatives for every positive of every anchor.

    ``vectors`` has id (unique), label (a whole number), vector and a boolean ``anchor``. Rows with a null
    id, label or vector, or a vector that ``whole_vectors`` can't take, take no part. Shorter vectors count as
    if they ended in zeros. An anchor's positives are its best ``positives`` other rows of the same label. For
    each, the best ``negatives`` rows of other labels are returned whose score is from ``least_percent`` to
    ``most_percent`` of the positive's. Ties go to the smaller id.

    Returns anchor_id, positive_id, rank, negative_id, positive_score and negative_score.
    """
    whole = stored(
        vectors.select(F.col("id").cast("long"), F.col("label").cast("long"), whole_vectors("vector").alias("vector"), "anchor")
        .where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL"),
        "vectors",
    )
    anchors, rows = whole.where("anchor"), whole.drop("anchor")
    width = whole.agg(F.coalesce(F.max(F.size("vector")), F.lit(0))).first()[0]
    sample = anchors.orderBy(F.xxhash64("id")).limit(CLUSTERED_SAMPLE).select("vector").toPandas()["vector"]
    directions = cluster_directions(np.array([np.pad(np.asarray(v, float), (0, width - len(v))) for v in sample]).reshape(len(sample), width))

    anything = F.struct(
        F.lit(0).cast("long").alias("positive"), F.lit(0).cast("long").alias("score"), F.lit(NOTHING).alias("low"), F.lit(-NOTHING).alias("high")
    )
    near = _best_rows(anchors.withColumn("queries", F.array(anything)), rows, directions, positives, own_label=True)
    order = Window.partitionBy("anchor").orderBy(F.desc("score"), "row")
    chosen = near.withColumn("nth", F.row_number().over(order)).where(F.col("nth") <= positives)
    # The lowest and highest whole scores within the two percentages; no score is, if the positive's is negative.
    low, high = F.expr(f"(score * {least_percent} + 99) div 100"), F.expr(f"(score * {most_percent}) div 100")
    windows = chosen.where("score >= 0").select("anchor", F.struct(F.col("row").alias("positive"), "score", low.alias("low"), high.alias("high")).alias("query")).where("query.low <= query.high")
    asked = stored(windows.groupBy("anchor").agg(F.collect_list("query").alias("queries")), "positives")
    wanted = anchors.join(asked, anchors["id"] == asked["anchor"]).select("id", "label", "vector", "queries")

    far = _best_rows(wanted, rows, directions, negatives, own_label=False)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "row")
    return far.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives).select(
        F.col("anchor").alias("anchor_id"),
        F.col("positive").alias("positive_id"),
        "rank",
        F.col("row").alias("negative_id"),
        "positive_score",
        F.col("score").alias("negative_score"),
    )
