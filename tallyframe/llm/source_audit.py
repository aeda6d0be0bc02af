"""How the sources of a language differ in the words they use.

Each source's words are compared with those of the whole language and of every other source. Words are
told apart by 64-bit digests while they are counted and compared:

1. Each task counts its own words and writes one row per word, with the text and its digest.
2. Only digests and counts are shuffled. Parquet leaves the texts on disk when they aren't asked for.
3. For the digests that are kept, the smallest and the largest text tell whether two words share one. Such
   words are counted again by their text, and split up.
4. Texts are joined back to the words that are reported, and to no others.

Shares are whole billionths and all arithmetic is on whole numbers, so results are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import broadcast_if_small, stored, text_of
from tallyframe.sources.tables import read_table

# A word is a run of letters and of anything beyond ASCII; A-Z count as a-z.
LETTERS = bytes(b + 32 if 0x41 <= b <= 0x5A else b if 0x61 <= b <= 0x7A or b > 0x7F else 0x20 for b in range(256))
# Distinct words that a task counts before it writes them down and starts afresh (about 150 MB).
COUNTED_WORDS = 500_000
# Cells of one table of shares, words by sources, that a task compares at a time.
COMPARED_CELLS = 1_000_000
WORD = ["digest", "variant"]


def count_words(documents: DataFrame, digest_bits: int = 64) -> DataFrame:
    """Words of (lang, source, text) rows as each task has seen them: lang, source, digest, term, count and
    documents. ``first`` marks one of a word's rows, enough for a list of words. Every lang and source also has
    a row without a word."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        used: dict[tuple[str, str], Counter] = defaultdict(Counter)
        held: dict[tuple[str, str], Counter] = defaultdict(Counter)

        def written() -> Iterator[pa.RecordBatch]:
            seen: set[bytes] = set()
            for (lang, source), counts in used.items():
                new = counts.keys() - seen
                seen |= new
                terms = list(counts)
                digests = [(xxhash.xxh3_64_intdigest(t) >> (64 - digest_bits)) - (1 << (digest_bits - 1)) for t in terms]
                n = len(terms) + 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([lang] * n, pa.string()),
                        pa.array([source] * n, pa.string()),
                        pa.array([*digests, None], pa.int64()),
                        pa.array([*terms, None], pa.binary()).cast(pa.string()),
                        pa.array([*counts.values(), 0], pa.int64()),
                        pa.array([*map(held[lang, source].__getitem__, terms), 0], pa.int64()),
                        pa.array([*map(new.__contains__, terms), False], pa.bool_()),
                    ],
                    names=["lang", "source", "digest", "term", "count", "documents", "first"],
                )
            used.clear()
            held.clear()

        for batch in batches:
            langs, sources = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            for k, text in enumerate(batch.column(2)):
                words = text.as_py().translate(LETTERS).split()
                used[langs[k], sources[k]].update(words)
                held[langs[k], sources[k]].update(set(words))
                if k % 256 == 255 and sum(map(len, used.values())) > COUNTED_WORDS:
                    yield from written()
        yield from written()

    return documents.select("lang", "source", F.col("text").cast("binary")).mapInArrow(
        count, "lang string, source string, digest long, term string, count long, documents long, first boolean"
    )


def split_collisions(words: DataFrame, totals: DataFrame, names: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Count words that share a digest apart: ``totals`` and ``names`` with a ``variant`` column.

    ``names`` has the smallest and the largest text of each digest. If they are one, so is the word, and its
    variant is 0; the words of another digest are numbered from 1.
    """
    single = names.where("least = most").select("digest", F.lit(0).alias("variant"), F.col("least").alias("term"))
    shared = stored(names.where("least != most").select("digest"), "shared-digests")
    if shared.isEmpty():
        return totals.withColumn("variant", F.lit(0)), single
    again = words.join(broadcast_if_small(shared), "digest")
    numbered = stored(
        again.select("digest", "term").distinct().withColumn("variant", F.row_number().over(Window.partitionBy("digest").orderBy("term"))),
        "variants",
    )
    exact = again.join(numbered, ["digest", "term"]).groupBy("lang", "source", *WORD).agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    others = totals.join(broadcast_if_small(shared), "digest", "left_anti").withColumn("variant", F.lit(0))
    return others.unionByName(exact), single.unionByName(numbered)


def share(count: str | Column, total: str | Column, terms: str | Column) -> Column:
    """One more than the billionths of ``total`` that fall to ``count``, when each term has one more."""
    count, total, terms = (F.col(c) if isinstance(c, str) else c for c in (count, total, terms))
    # Decimals, as a billion times a count may exceed 64 bits.
    part = (count + 1).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    return F.call_function("div", part, (total + terms).cast("decimal(20,0)")) + 1


def divergence(own: Column, other: Column) -> Column:
    """The squared difference of two shares in units of the second, rounded down."""
    return F.call_function("div", (own - other) * (own - other), other)


def compare_sources(shares: DataFrame, groups: DataFrame) -> DataFrame:
    """Sum the divergence of every source from every other one of its language over all terms.

    ``shares`` has lang, the word and p for each source (``number``) that uses the word; ``groups`` has the
    share ``rest`` of a word that the source doesn't use. Returns lang, a, b and value. Each task adds up
    a table of sources by sources for a language, as large as the result itself.
    """
    rests: dict[str, np.ndarray] = {}
    for lang, rows in groups.select("lang", "number", "rest").toPandas().groupby("lang"):
        rests[lang] = rows.sort_values("number")["rest"].to_numpy(np.int64)
    shared = shares.sparkSession.sparkContext.broadcast(rests)

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            langs = np.array(batch.column(0).to_pylist(), object)
            lists = batch.column(1)
            of = np.repeat(np.arange(batch.num_rows), np.diff(np.asarray(lists.offsets)))
            number, p = (np.asarray(x) for x in lists.flatten().flatten())
            for lang in set(langs.tolist()):
                rest = shared.value[lang]
                rows = np.flatnonzero(langs == lang)
                total = sums.setdefault(lang, np.zeros((len(rest), len(rest)), np.int64))
                step = max(1, COMPARED_CELLS // len(rest))
                for first in range(0, len(rows), step):
                    some = rows[first : first + step]
                    place = np.full(batch.num_rows, -1)
                    place[some] = np.arange(len(some))
                    inside = place[of] >= 0
                    table = np.tile(rest, (len(some), 1))
                    table[place[of[inside]], number[inside]] = p[inside]
                    for a in range(len(rest)):
                        apart = table[:, a : a + 1] - table
                        total[a] += (apart * apart // table).sum(axis=0)
        for lang, total in sums.items():
            a, b = np.divmod(np.arange(total.size), len(total))
            columns = [pa.array([lang] * total.size, pa.string()), pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "a", "b", "value"])

    lists = shares.groupBy("lang", *WORD).agg(F.collect_list(F.struct("number", "p")).alias("uses")).select("lang", "uses")
    sums = lists.mapInArrow(compare, "lang string, a int, b int, value long")
    return sums.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))


def audit_sources(documents: DataFrame, least_documents: int = 3, top_terms: int = 200, digest_bits: int = 64) -> DataFrame:
    """Compare the sources of each language by their words.

    ``documents`` has lang, source and text; nulls count as empty, repeated rows count each time, and other
    columns are ignored. Words in fewer than ``least_documents`` documents of a language are left out.

    Returns lang, source, part, item, value and rank. Part ``pair`` has every other source of the language
    as item, with the divergence over all words; part ``term`` has the ``top_terms`` words that set the source
    apart most from its language. A source without words is compared like the others.
    """
    words = stored(count_words(documents.select(*(text_of(c).alias(c) for c in ("lang", "source", "text"))), digest_bits), "words")
    found = words.where("digest IS NOT NULL")
    totals = stored(found.groupBy("lang", "source", "digest").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents")), "totals")
    enough = F.sum("documents") >= least_documents
    often = totals.groupBy("lang", "digest").agg(enough.alias("kept")).where("kept").select("digest").distinct()
    names = stored(found.where("first").join(often, "digest", "left_semi").groupBy("digest").agg(F.min("term").alias("least"), F.max("term").alias("most")), "names")
    totals, names = split_collisions(found, totals, names)
    kept = stored(
        totals.groupBy("lang", *WORD).agg(F.sum("count").alias("lang_count"), enough.alias("kept")).where("kept").drop("kept"), "kept"
    )
    langs = kept.groupBy("lang").agg(F.sum("lang_count").alias("lang_total"), F.count(F.lit(1)).alias("terms"))
    uses = stored(totals.join(kept, ["lang", *WORD]).select("lang", "source", *WORD, "count", "lang_count"), "uses")

    sizes = uses.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    all_groups = words.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(langs, "lang", "left")
    number = F.row_number().over(Window.partitionBy("lang").orderBy("source")) - 1
    groups = stored(
        all_groups.na.fill(0).select("*", number.alias("number")).withColumn("rest", F.when(F.col("terms") > 0, share(F.lit(0), "total", "terms"))),
        "groups",
    )
    shares = stored(
        uses.join(broadcast_if_small(groups), ["lang", "source"]).select(
            "lang", "source", "number", *WORD, share("count", "total", "terms").alias("p"), share("lang_count", "lang_total", "terms").alias("q")
        ),
        "shares",
    )

    # Every other source of the language, also when the language has no word to compare.
    one, other = groups.select("lang", "source", F.col("number").alias("a")), groups.select("lang", F.col("source").alias("item"), F.col("number").alias("b"))
    sums = compare_sources(shares, groups.where("terms > 0"))
    pairs = one.join(other, "lang").where("a != b").join(sums, ["lang", "a", "b"], "left").select("lang", "source", "item", F.coalesce("value", F.lit(0)).alias("value"))

    apart = shares.where("p > q").select("lang", "source", *WORD, divergence(F.col("p"), F.col("q")).alias("value"))
    best = Window.partitionBy("lang", "source").orderBy(F.desc("value"))
    bars = apart.select("lang", "source", "value", F.row_number().over(best).alias("rank")).where(F.col("rank") <= top_terms)
    bars = bars.groupBy("lang", "source").agg(F.min("value").alias("bar"))
    # Words as far apart as the last one reported may still tie with it, so their texts decide.
    reported = apart.join(broadcast_if_small(stored(bars, "bars")), ["lang", "source"]).where("value >= bar")
    terms = reported.join(names, WORD).select("lang", "source", F.col("term").alias("item"), "value")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return (
        pairs.select("*", rank).withColumn("part", F.lit("pair")).select(*columns)
        .union(terms.select("*", rank).where(F.col("rank") <= top_terms).withColumn("part", F.lit("term")).select(*columns))
    )


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """The sources of ``folder``'s documents, compared within each language."""
    return audit_sources(read_table(spark, folder, "documents"))
