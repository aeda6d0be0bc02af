"""Language identification by the nearest of several centroids per language.

A text is a normalised vector of its letters' n-grams, weighted by TF-IDF. Each language's documents
are clustered, as one language may hold several kinds of text, and a text takes the language of the
centroid of largest cosine. A text further from it than that cluster's own documents is rejected.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import fold_of, stored
from tallyframe.sources.tables import read_table

# N-grams of one to three letters are counted in so many hashed slots.
SLOTS = 8192
UNKNOWN = "und"
# Combining marks, such as the vowel signs of Hindi, belong to the word of the letter before them.
NO_LETTERS, LETTER = regex.compile(r"[^\p{L}\p{M}]+"), regex.compile(r"\p{L}")
# Multipliers that spread n-grams over the slots: any large odd numbers.
SPREAD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9], dtype=np.uint64)


def ngram_counts(text: str | None) -> np.ndarray | None:
    """Slot counts of the n-grams of 1 to 3 characters; None without a letter.

    Case doesn't count, and whatever stands between letters counts as one blank.
    """
    letters = NO_LETTERS.sub(" ", (text or "").lower()).strip()
    if not LETTER.search(letters):
        return None
    codes = np.frombuffer(f" {letters} ".encode("utf-32-le"), dtype="<u4").astype(np.uint64)
    counts = np.zeros(SLOTS, np.int64)
    key = np.zeros_like(codes)
    for n in range(3):
        key = (key[: len(codes) - n] + codes[n:]) * SPREAD[n]
        counts += np.bincount((key >> np.uint64(51)).astype(np.int64), minlength=SLOTS)
    return counts


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)


def _clusters(rows: np.ndarray, most: int, rounds: int = 10) -> tuple[np.ndarray, np.ndarray]:
    """Spherical k-means from mutually distant first rows: centroids, and each row's cosine to its."""
    chosen = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    while len(chosen) < min(most, len(rows)):
        chosen.append(rows[int(np.argmin((rows @ np.array(chosen).T).max(axis=1)))])
    centroids = np.array(chosen)
    for _ in range(rounds):
        nearest = (rows @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([rows[nearest == k].mean(axis=0) for k in np.unique(nearest)]))
    return centroids, rows @ centroids.T


@dataclass
class LanguageModel:
    """Centroids with their languages and the least cosine at which each accepts a text."""

    languages: list[str]
    centroids: np.ndarray
    least: np.ndarray
    idf: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts).astype(np.float32) * self.idf)

    def predict(self, texts: list[str | None]) -> tuple[list[str], list[float], list[bool]]:
        """Language, cosine (0 to 1) and whether the text was rejected, for each text."""
        counts = [ngram_counts(text) for text in texts]
        known = [k for k, x in enumerate(counts) if x is not None]
        languages, scores, rejected = [UNKNOWN] * len(texts), [0.0] * len(texts), [True] * len(texts)
        if known and self.languages:
            cosines = self.vectors(np.array([counts[k] for k in known])) @ self.centroids.T
            for k, nearest, row in zip(known, cosines.argmax(axis=1).tolist(), cosines):
                languages[k] = self.languages[nearest]
                scores[k] = float(min(1.0, max(0.0, row[nearest])))
                rejected[k] = bool(row[nearest] < self.least[nearest])
        return languages, scores, rejected


def fit_languages(
    labelled: DataFrame,
    text_column: str = "text",
    lang_column: str = "lang",
    sample: int = 500,
    clusters: int = 3,
    outliers: float = 0.001,
) -> LanguageModel:
    """Learn centroids from about ``sample`` different texts of each language, picked by their hash.

    A language with fewer texts teaches all of them, so none is missed, however rare it is. Rows without
    a language or a letter teach nothing; with none left, the model knows no language. ``outliers`` is the
    share of a cluster's own documents that it would reject.

    Each language is clustered in a task of its own; only its centroids reach the driver.
    """
    some = labelled.select(F.col(lang_column).alias("lang"), F.col(text_column).alias("text")).where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    some = some.withColumn("draw", F.xxhash64(F.lit("sample"), "text"))
    # Copies have one hash, so a text repeated very often neither fills nor empties a sample.
    shares = some.groupBy("lang").agg((sample / F.approx_count_distinct("draw", 0.02)).alias("share"))
    drawn = F.pmod("draw", F.lit(1 << 30)) < F.col("share") * (1 << 30)
    picked = some.join(F.broadcast(shares), "lang").where(drawn)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            rows = [(lang, ngram_counts(text)) for lang, text in zip(*(c.to_pylist() for c in batch.columns))]
            rows = [(lang, x.astype(np.int32).tobytes()) for lang, x in rows if x is not None]
            yield pa.RecordBatch.from_pylist(
                [{"lang": lang, "counts": x} for lang, x in rows],
                schema=pa.schema([("lang", pa.string()), ("counts", pa.binary())]),
            )

    def matrix(table: pa.Table) -> np.ndarray:
        return np.array([np.frombuffer(x, dtype=np.int32) for x in table["counts"].to_pylist()])

    def holding(table: pa.Table) -> pa.Table:
        """How many texts of a language there are, and how many hold each slot."""
        held = (matrix(table) > 0).sum(axis=0)
        return pa.table({"n": pa.array([table.num_rows], pa.int64()), "held": pa.array([held.tolist()], pa.list_(pa.int64()))})

    distinct = picked.select("lang", "text").distinct()
    counts = stored(distinct.mapInArrow(count, "lang string, counts binary"), "language-samples")
    totals = counts.groupBy("lang").applyInArrow(holding, "n long, held array<long>").collect()
    n, held = sum(row["n"] for row in totals), np.zeros(SLOTS, np.int64)
    for row in totals:
        held += np.array(row["held"])
    idf = np.log((1 + n) / (1 + held)).astype(np.float32) + 1
    model = LanguageModel([], np.zeros((0, SLOTS), np.float32), np.zeros(0), idf)
    if not n:
        return model

    def cluster(table: pa.Table) -> pa.Table:
        own, cosines = _clusters(model.vectors(matrix(table)), clusters)
        nearest = cosines.argmax(axis=1)
        members = [cosines[nearest == k, k] for k in range(len(own))]
        least = [float(np.quantile(x, outliers)) if len(x) else 1.0 for x in members]
        rows = [x.astype(np.float32).tobytes() for x in own]
        columns = {"lang": pa.array([table["lang"][0].as_py()] * len(own), pa.string()), "least": pa.array(least, pa.float64())}
        return pa.table({**columns, "centroid": pa.array(rows, pa.binary())})

    found = counts.groupBy("lang").applyInArrow(cluster, "lang string, least double, centroid binary").collect()
    found.sort(key=lambda row: row["lang"])
    centroids = np.array([np.frombuffer(row["centroid"], np.float32) for row in found])
    return LanguageModel([row["lang"] for row in found], centroids, np.array([row["least"] for row in found]), idf)


def identify_language(documents: DataFrame, model: LanguageModel, text_column: str = "text") -> DataFrame:
    """The language of each text: document (the whole row), lang_pred, score, rejected.

    A null text and one without a letter are ``und`` with score 0, and rejected.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def predict(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        found: tuple[list, list, list] = ([], [], [])
        for k in range(0, len(texts), 256):
            for column, part in zip(found, shared.value.predict(texts[k : k + 256])):
                column += part
        columns = [pa.array(x, kind) for x, kind in zip(found, (pa.string(), pa.float64(), pa.bool_()))]
        return pa.StructArray.from_arrays(columns, names=["lang_pred", "score", "rejected"])

    predicted = F.arrow_udf(predict, "struct<lang_pred: string, score: double, rejected: boolean>")
    found = predicted.asNondeterministic()(F.col(text_column)).alias("found")
    return documents.select(F.struct("*").alias("document"), found).select("document", "found.*")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document of ``folder``, learned from three of four folds."""
    documents = read_table(spark, folder, "documents")
    held_out = fold_of("doc_id", 4) == 2
    model = fit_languages(documents.where(~held_out))
    texts = documents.select("doc_id", held_out.alias("held_out"), "text")
    return identify_language(texts, model).select(
        "document.doc_id", "document.held_out", "lang_pred", "score", "rejected"
    )
