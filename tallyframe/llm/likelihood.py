"""Likelihood of texts under a subword lattice.

A word is the sum over all its segmentations into pieces of an existing vocabulary, each weighted by
the product of its pieces' probabilities. Pieces that end a word are separate from the others, so the
probabilities of all words add up to one. For a word of the training texts, the word as a whole is one
more arc of the lattice, with its own share there as its weight.

As no piece crosses a word's end, a text's marginal probability is the product over its words and the
end of the text. Each distinct word is therefore scored once for the whole corpus.
"""

from __future__ import annotations

import json
import math
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import fold_of, stored, text_of
from tallyframe.llm.encoding import byte_letters, read_tokenizer
from tallyframe.llm.shingles import mixed
from tallyframe.sources.tables import read_table

# Bytes of words handled together; bounds the memory of a lattice batch.
BATCH_BYTES = 100_000
# Words that make up at least this share of all training tokens are scored where they are read. There
# can't be more of them than its inverse, which bounds what is broadcast.
FREQUENT_SHARE = 1e-5
# Distinct words counted by a task before it hands on its counts.
COUNTED_WORDS = 500_000
STEP = np.uint64(0x9E3779B97F4A7C15)
BYTES = mixed(np.arange(1, 257, dtype=np.uint64))


def vocabulary_pieces(definition: str) -> list[tuple[bytes, bool]]:
    """The pieces of a byte-level vocabulary with word ends, as (bytes, ends a word), in its order.

    The vocabulary holds every single byte in both forms, so every word has a segmentation.
    """
    model = json.loads(definition)["model"]
    ending = model["end_of_word_suffix"]
    byte_of = {letter: byte for byte, letter in byte_letters().items()}
    pieces = []
    for piece in sorted(model["vocab"], key=model["vocab"].get):
        ends = piece.endswith(ending) and piece != ending
        letters = piece[: -len(ending)] if ends else piece
        if all(x in byte_of for x in letters):
            pieces.append((bytes(byte_of[x] for x in letters), ends))
    return pieces


@dataclass
class Lattice:
    """Pieces by length and kind, sorted by hash, and the log probability of each."""

    tables: dict[tuple[int, bool], tuple[np.ndarray, np.ndarray]]
    scores: np.ndarray

    @classmethod
    def of(cls, pieces: list[tuple[bytes, bool]]) -> Lattice:
        """A lattice whose first scores fall with the place in the vocabulary, frequent ones first."""
        groups: dict[tuple[int, bool], list[int]] = defaultdict(list)
        for k, (piece, ends) in enumerate(pieces):
            groups[len(piece), ends].append(k)
        tables = {}
        for (length, ends), numbers in groups.items():
            raw = np.frombuffer(b"".join(pieces[k][0] for k in numbers), np.uint8).reshape(-1, length)
            hashes = np.zeros(len(raw), np.uint64)
            for k in range(length):
                hashes = hashes * STEP + BYTES[raw[:, k]]
            order = np.argsort(hashes)
            tables[length, ends] = hashes[order], np.array(numbers)[order]
        weights = 1 / (np.arange(len(pieces)) + 100.0)
        return cls(tables, np.log(weights / weights.sum()))

    def _arcs(self, words: np.ndarray) -> dict[int, np.ndarray]:
        """For each piece length, the piece at each start in each word (rows of equal length), or -1.

        Lengths of which no word holds a piece are left out, except 1.
        """
        length, longest = words.shape[1], max(n for n, _ in self.tables)
        hashes, arcs = np.zeros(words.shape, np.uint64), {}
        for n in range(1, min(length, longest) + 1):
            hashes = hashes[:, : length - n + 1] * STEP + BYTES[words[:, n - 1 :]]
            found = np.full(hashes.shape, -1)
            for ends, part in ((False, np.s_[:, :-1]), (True, np.s_[:, -1:])):
                table = self.tables.get((n, ends))
                if table is not None:
                    at = np.minimum(np.searchsorted(table[0], hashes[part]), len(table[0]) - 1)
                    found[part] = np.where(table[0][at] == hashes[part], table[1][at], -1)
            if n == 1 or (found >= 0).any():
                arcs[n] = found
        return arcs

    def _forward(self, weights: dict[int, np.ndarray], length: int) -> np.ndarray:
        """Log probability of all segmentations of each word's first k bytes, for each k."""
        total = np.full((len(weights[1]), length + 1), -np.inf)
        total[:, 0] = 0
        for end in range(1, length + 1):
            terms = np.array([total[:, end - n] + w[:, end - n] for n, w in weights.items() if n <= end])
            most = terms.max(axis=0)
            total[:, end] = most + np.log(np.exp(terms - most).sum(axis=0))
        return total

    def _weights(self, arcs: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
        padded = np.append(self.scores, -1e4)  # a piece that isn't there
        return {n: padded[found] for n, found in arcs.items()}

    def word_scores(self, words: np.ndarray) -> np.ndarray:
        """Natural log of each word's marginal probability; one row of bytes for each word."""
        return self._forward(self._weights(self._arcs(words)), words.shape[1])[:, -1]

    def expected(self, words: np.ndarray) -> np.ndarray:
        """How often each piece is expected in the segmentations of the words, one row of bytes each."""
        length = words.shape[1]
        arcs = self._arcs(words)
        weights = self._weights(arcs)
        before = self._forward(weights, length)
        # Backward: the same recursion from the end.
        turned = {n: w[:, ::-1] for n, w in weights.items()}
        after = self._forward(turned, length)[:, ::-1]
        result = np.zeros(len(self.scores))
        for n, found in arcs.items():
            share = np.exp(before[:, : length - n + 1] + weights[n] + after[:, n:] - before[:, -1:])
            there = found >= 0
            result += np.bincount(found[there], share[there], len(result))
        return result


def _by_length(words: list[bytes]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places and byte rows of words of equal length, in batches."""
    groups: dict[int, list[int]] = defaultdict(list)
    for k, word in enumerate(words):
        groups[len(word)].append(k)
    for length, places in groups.items():
        most = max(1, BATCH_BYTES // length)
        for first in range(0, len(places), most):
            some = places[first : first + most]
            raw = np.frombuffer(b"".join(words[k] for k in some), np.uint8)
            yield np.array(some), raw.reshape(-1, length)


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in training texts: word, count (0 if only in others).

    ``texts`` has text (UTF-8) and train. Words are runs of anything but ASCII white space, with A-Z
    lower-cased.
    """

    def rows(counts: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.binary()), pa.array(list(counts.values()), pa.int64())],
            names=["word", "count"],
        )

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        counts: Counter = Counter()
        for batch in batches:
            for text, train in zip(batch.column(0), batch.column(1).to_pylist()):
                words = text.as_py().lower().split()
                counts.update(words if train else dict.fromkeys(words, 0))
                if len(counts) >= COUNTED_WORDS:
                    yield rows(counts)
                    counts.clear()
        yield rows(counts)

    counted = texts.select("text", "train").mapInArrow(count, "word binary, count long")
    return counted.groupBy("word").agg(F.sum("count").alias("count"))


def fit_lattice(words: DataFrame, lattice: Lattice, rounds: int = 3) -> Lattice:
    """Fit the pieces' probabilities to all training words by expectation maximisation.

    Every distinct word counts once: the pieces are there for words not seen before, which are like
    the many rare words rather than the few frequent ones. Each round is one pass over the distinct
    words. Only a sum for each piece reaches the driver.
    """
    for _ in range(rounds):
        shared = words.sparkSession.sparkContext.broadcast(lattice)

        def expect(batches: Iterable[pa.RecordBatch], shared=shared) -> Iterable[pa.RecordBatch]:
            total = np.zeros(len(shared.value.scores))
            for batch in batches:
                for _, rows in _by_length(batch.column(0).to_pylist()):
                    total += shared.value.expected(rows)
            pieces = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays([pa.array(pieces), pa.array(total[pieces])], names=["piece", "n"])

        seen = words.where(F.col("count") > 0).select("word")
        found = seen.mapInArrow(expect, "piece long, n double").groupBy("piece").agg(F.sum("n")).collect()
        expected = np.full(len(lattice.scores), 0.01)
        for piece, n in found:
            expected[piece] += n
        lattice = Lattice(lattice.tables, np.log(expected / expected.sum()))
    return lattice


@dataclass
class TokenShares:
    """Counts of the training tokens: words, and one end for each text."""

    tokens: int
    distinct: int
    texts: int
    once: int

    def base(self, counts: np.ndarray) -> np.ndarray:
        """log10 of the add-one estimate for tokens seen ``counts`` times."""
        return np.log10((counts + 1.0) / (self.tokens + self.distinct + 1.0))

    def word(self, counts: np.ndarray, lattice_scores: np.ndarray) -> np.ndarray:
        """log10 probability of words: their own arc and those of all segmentations.

        Words seen once show how much is left to words never seen; that share goes to the pieces.
        """
        words = self.tokens - self.texts
        new = min(1.0, max(1e-6, self.once / words)) if words else 1.0
        with np.errstate(divide="ignore"):  # a word never seen has no arc of its own
            own = np.log((1 - new) * counts / max(1, words))
        return (np.logaddexp(own, math.log(new) + lattice_scores) + math.log(1 - self.end_share)) / math.log(10)

    def pieces(self, lattice_scores: np.ndarray) -> np.ndarray:
        """log10 probability of words by the segmentations alone."""
        return (lattice_scores + math.log(1 - self.end_share)) / math.log(10)

    @property
    def end_share(self) -> float:
        """Probability that a text ends here rather than goes on with a word."""
        return (self.texts + 0.5) / (self.tokens + 1.0)


def text_likelihoods(
    documents: DataFrame,
    train,
    tokenizer: str,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Score every whole text: doc_id, train, n_tokens, n_known, train_tokens, base_score, score, lattice_score.

    Learns from the rows for which the column ``train`` is true, and scores all. ``score`` is the
    log10 probability of the text, ``lattice_score`` that of its pieces alone, without the arcs of
    whole words, and ``base_score`` that of an add-one word model for comparison.
    ``n_known`` counts the tokens seen in training. A null or empty text is its end alone. Texts
    are scored also if there is nothing to learn from. Rows of equal id stay separate.

    Frequent words are scored where the text is read. The others are joined with their scores, which
    moves each text's rare words once.
    """
    context = documents.sparkSession.sparkContext
    texts = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        F.coalesce(train, F.lit(False)).alias("train"),
        text_of(text_column).cast("binary").alias("text"),
    )
    words = stored(word_counts(texts), "words")
    known = F.col("count") > 0
    sums = words.agg(F.sum("count"), F.count_if(known), F.count_if(F.col("count") == 1)).first()
    n_texts = documents.where(train).count()
    shares = TokenShares((sums[0] or 0) + n_texts, sums[1] + (n_texts > 0), n_texts, sums[2])
    lattice = fit_lattice(words, Lattice.of(vocabulary_pieces(tokenizer)))
    fitted = context.broadcast(lattice)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        for batch in batches:
            counts, scores = batch.column(1).to_numpy(), np.zeros(batch.num_rows)
            for places, rows in _by_length(batch.column(0).to_pylist()):
                scores[places] = fitted.value.word_scores(rows)
            found = shares.base(counts), shares.word(counts, scores), shares.pieces(scores)
            yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, found)], names=["word", "count", *kept])

    kept = ["base", "score", "lattice"]
    schema = "word binary, count long, base double, score double, lattice double"
    scored = stored(words.mapInArrow(score, schema), "word-scores")
    often = scored.where(F.col("count") >= max(1.0, FREQUENT_SHARE * shares.tokens)).collect()
    frequent = context.broadcast({bytes(row["word"]): tuple(row[name] for name in kept) for row in often})
    ending = math.log10(shares.end_share)
    end = float(shares.base(np.array([n_texts]))[0]), ending, ending

    names = ["row", "word", "times", "n_tokens", "n_known", *(f"{x}_part" for x in kept), "doc_id", "train"]
    kinds = [pa.int64(), pa.binary(), *[pa.int64()] * 3, *[pa.float64()] * 3]

    def spread(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        of = frequent.value
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                rows, rare, times, totals = [], [], [], []
                for row, text in zip(some.column(0).to_pylist(), some.column(1)):
                    found = text.as_py().lower().split()
                    base, total, pieces = end
                    n_known = int(n_texts > 0)
                    for word, n in Counter(found).items():
                        if word in of:
                            a, b, c = of[word]
                            base += n * a
                            total += n * b
                            pieces += n * c
                            n_known += n
                        else:
                            rows.append(row)
                            rare.append(word)
                            times.append(n)
                    totals.append((len(found) + 1, n_known, base, total, pieces))
                # A text's own row is joined with nothing: no word in UTF-8 begins with this byte.
                own = some.column(0).to_pylist()
                columns = [
                    rows + own,
                    rare + [b"\xff%d" % row for row in own],
                    times + [0] * len(own),
                    *([0] * len(rows) + list(column) for column in zip(*totals)),
                ]
                about = [pa.concat_arrays([pa.nulls(len(rows), x.type), x]) for x in some.columns[2:]]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(x, kind) for x, kind in zip(columns, kinds)), *about], names=names
                )

    schema = (
        "row long, word binary, times long, n_tokens long, n_known long, base_part double, "
        f"score_part double, lattice_part double, doc_id {texts.schema['doc_id'].dataType.simpleString()}, train boolean"
    )
    parts = texts.select("row", "text", "doc_id", "train").mapInArrow(spread, schema).join(scored, "word", "left")
    part = lambda name: F.sum(F.col(f"{name}_part") + F.coalesce(F.col("times") * F.col(name), F.lit(0.0)))
    return (
        parts.groupBy("row")
        .agg(
            F.max("doc_id").alias("doc_id"),
            F.max("train").alias("train"),
            F.sum("n_tokens").alias("n_tokens"),
            F.sum(F.col("n_known") + F.when(known, F.col("times")).otherwise(0)).alias("n_known"),
            F.lit(shares.tokens).cast("long").alias("train_tokens"),
            part("base").alias("base_score"),
            part("score").alias("score"),
            part("lattice").alias("lattice_score"),
        )
        .drop("row")
    )


def document_likelihoods(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Score every document of ``folder``, learning from six of seven folds."""
    held_out = fold_of("doc_id", 7) == 2
    documents = read_table(spark, folder, "documents")
    scored = text_likelihoods(documents, ~held_out, read_tokenizer(tokenizer_path, "word_bpe_49k.json"))
    return scored.select(
        "doc_id",
        (~F.col("train")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "lattice_score",
    )
