"""Finding and removing benchmark passages in training documents.

The benchmark's word windows are hashed into a set that every task receives. Each document's words
are then scanned once. Only stretches in which every word occurs in the benchmark can hold a window,
so most of a text is passed over quickly; a hit compares the words themselves, not their hash alone.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import stored, text_of
from tallyframe.sources.tables import read_table

# Characters of benchmark text whose windows are broadcast together (some 10 bytes of memory each).
# A larger benchmark is scanned for in several blocks.
BLOCK_CHARS = 20_000_000
# UTF-8 bytes of a word: digits, letters and every non-ASCII character.
WORD = rb"[0-9A-Za-z\x80-\xff]+"
# Lower-cases A-Z and turns every byte that is not part of a word into a blank.
TO_WORDS = bytes(bytes([b]).lower()[0] if re.fullmatch(WORD, bytes([b])) else 32 for b in range(256))


class Windows:
    """The windows of a set of items: ``size`` consecutive words, or a shorter item as a whole."""

    def __init__(self, items: list[tuple[str, bytes]], size: int) -> None:
        self.words: dict[bytes, int] = {}
        self.items: dict[int, dict[bytes, list[str]]] = defaultdict(dict)
        for item, text in items:
            words = text.translate(TO_WORDS).split()
            ids = np.array([self.words.setdefault(w, len(self.words)) for w in words], np.int32)
            n = min(size, len(ids))
            for k in range(len(ids) - n + 1 if n else 0):
                of = self.items[n].setdefault(ids[k : k + n].tobytes(), [])
                if item not in of:
                    of.append(item)

    def find(self, text: bytes) -> tuple[int, list[tuple[int, int]], list[str]]:
        """Number of words, merged (first, after last) word positions of hits, and items found."""
        words = text.translate(TO_WORDS).split()
        ids = np.array([self.words.get(w, -1) for w in words], np.int32)
        known = np.concatenate([[0], np.cumsum(ids >= 0)])
        found: set[str] = set()
        hits = []
        for n, windows in self.items.items():
            for k in np.flatnonzero(known[n:] - known[:-n] == n).tolist():
                if (items := windows.get(ids[k : k + n].tobytes())) is not None:
                    found.update(items)
                    hits.append((k, k + n))
        spans: list[tuple[int, int]] = []
        for first, last in sorted(hits):
            if spans and first <= spans[-1][1]:
                spans[-1] = (spans[-1][0], max(last, spans[-1][1]))
            else:
                spans.append((first, last))
        return len(words), spans, sorted(found)


def benchmark_windows(
    benchmark: DataFrame, window: int, id_column: str = "item_id", text_column: str = "text"
) -> Iterator[Broadcast[Windows]]:
    """The benchmark's windows, broadcast in blocks of about ``BLOCK_CHARS``; at least one block."""
    items = benchmark.select(
        text_of(id_column).alias("item"), text_of(text_column).alias("text")
    )
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = max(1, -(-chars // BLOCK_CHARS))
    for k in range(blocks):
        some = items.where(F.pmod(F.xxhash64("item", "text"), F.lit(blocks)) == k)
        texts = [(row[0], bytes(row[1])) for row in some.select("item", F.col("text").cast("binary")).collect()]
        yield benchmark.sparkSession.sparkContext.broadcast(Windows(texts, window))


SPAN = pa.struct([("first", pa.int64()), ("after", pa.int64())])
FOUND = "struct<n_words: long, spans: array<struct<first: long, after: long>>, items: array<string>>"


def _finder(windows: Broadcast[Windows]):
    """A column function: what one block of windows finds in a text (as UTF-8)."""

    def find(texts: pa.Array) -> pa.Array:
        found = [windows.value.find(text) for text in texts.to_pylist()]
        spans = [[{"first": a, "after": b} for a, b in x[1]] for x in found]
        return pa.StructArray.from_arrays(
            [
                pa.array([x[0] for x in found], pa.int64()),
                pa.array(spans, pa.list_(SPAN)),
                pa.array([x[2] for x in found], pa.list_(pa.string())),
            ],
            names=["n_words", "spans", "items"],
        )

    # Not to be run again where its result is used a second time.
    return F.arrow_udf(find, FOUND).asNondeterministic()


def benchmark_hits(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    text_column: str = "text",
    item_column: str = "item_id",
    item_text_column: str = "text",
) -> DataFrame:
    """Where each document repeats a benchmark item: document, n_words, n_hit, spans, items.

    ``document`` is the whole input row as a struct. Words are runs of ASCII letters and digits and
    all non-ASCII characters, with A-Z lower-cased. A span is the position of its first word and
    that after its last; ``n_hit`` counts the words in spans. ``items`` holds the ids, as text, of
    the items found. Null and empty texts have no words; an empty benchmark hits nothing; documents
    repeated in full are separate rows. One pass over the documents for each block of the benchmark,
    without a shuffle.
    """
    hits = None
    for windows in benchmark_windows(benchmark, window, item_column, item_text_column):
        text = text_of(text_column if hits is None else F.col("document")[text_column]).cast("binary")
        found = _finder(windows)(text).alias("found")
        if hits is None:
            hits = documents.select(F.struct("*").alias("document"), found).select("document", "found.*")
        else:
            hits = stored(hits, "hits").select("*", found).select(
                "document",
                "n_words",
                F.array_sort(F.concat("spans", "found.spans")).alias("spans"),
                F.array_sort(F.array_union("items", "found.items")).alias("items"),
            )
    # Spans of different blocks may overlap, so each adds the words beyond those counted already.
    zero = F.lit(0).cast("long")
    n_hit = F.aggregate(
        "spans",
        F.struct(zero.alias("after"), zero.alias("n")),
        lambda done, x: F.struct(
            F.greatest(done["after"], x["after"]).alias("after"),
            (done["n"] + F.greatest(zero, x["after"] - F.greatest(done["after"], x["first"]))).alias("n"),
        ),
        lambda done: done["n"],
    )
    return hits.select("document", "n_words", n_hit.alias("n_hit"), "spans", "items")


def is_contaminated(percent: int = 5) -> Column:
    """Whether at least ``percent`` of a document's words, and not none, are in benchmark spans."""
    return (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))


def cut_spans(text: str | None, spans: list) -> str | None:
    """``text`` without the words of each span and what stands between them."""
    if not spans:
        return text
    raw = text.encode("utf-8")
    words = [m.span() for m in re.finditer(WORD, raw)]
    kept, after = [], 0
    for span in spans:
        kept.append(raw[after : max(after, words[span["first"]][0])])
        after = max(after, words[span["after"] - 1][1])
    return b"".join([*kept, raw[after:]]).decode("utf-8")


def without_benchmark(
    documents: DataFrame,
    benchmark: DataFrame,
    remove: str = "documents",
    window: int = 13,
    percent: int = 5,
    text_column: str = "text",
) -> DataFrame:
    """The documents without benchmark passages; all columns stay.

    ``remove="documents"`` leaves out those of which at least ``percent`` of the words are repeated
    from the benchmark. ``remove="spans"`` keeps every document and cuts the repeated words.
    """
    hits = benchmark_hits(documents, benchmark, window, text_column)
    if remove == "documents":
        return hits.where(~is_contaminated(percent)).select("document.*")
    if remove != "spans":
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")

    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return pa.array(map(cut_spans, texts.to_pylist(), spans.to_pylist()), pa.string())

    clean = F.arrow_udf(cut, "string")(F.col("document")[text_column], "spans")
    return hits.select(F.col("document").withField(text_column, clean).alias("document")).select("document.*")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document of ``folder`` repeats items of the ``benchmark`` table."""
    hits = benchmark_hits(read_table(spark, folder, "documents").select("doc_id", "text"), read_table(spark, folder, "benchmark"))
    return hits.select(
        "document.doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        is_contaminated().alias("contaminated"),
    )
