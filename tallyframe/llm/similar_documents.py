"""Documents that share most of their word shingles, joined into groups.

All pairs with a Jaccard similarity of at least a threshold count, in four steps:

1. Every document becomes its set of shingle hashes; equal sets are one from then on.
2. Candidates. Two similar sets differ in few elements. When the elements are dealt into more parts
   than that, one part at least holds the same elements in both. Each set therefore leaves a
   signature for each part, and sets that share one are linked provisionally. Shingles that a large
   share of all documents repeats (a licence, a page header) are left out of the parts, as they link
   documents which have nothing else in common.
3. Each provisional group, mostly a few documents, is searched exactly: see ``SetIndex``.
4. The links found are joined into components.

No step forms all pairs of a group, and none loses a pair.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterable
from functools import lru_cache, reduce
from heapq import merge

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import join_common, stored, text_of
from tallyframe.llm.components import connected_components
from tallyframe.llm.shingles import WORDS, Shingler, mixed
from tallyframe.sources.tables import read_table

# A shingle is common if more than this share of documents holds it. At most (shingles per document)
# / (half this share) shingles are, which bounds what is broadcast.
COMMON_SHARE = 0.001
# Shingles counted together when looking for common ones.
COUNTED_SHINGLES = 4_000_000
# Shingles of a provisional group that one task searches; a larger group is searched by several.
GROUP_SHINGLES = 8_000_000
# Signatures that a task gathers before it passes them on, and shingles for which one range of signatures is made.
GATHERED_SIGNATURES = 2_000_000
RANGE_SHINGLES = 2_000_000
# Sets to search at most in one reading of the texts; more take further readings.
SETS_A_READING = 1_000_000


class SetIndex:
    """Finds which of a series of sets are linked, directly or through others.

    The inverted lists hold leaders only. A set similar to a leader becomes its follower, with its
    distance noted. As Jaccard distance obeys the triangle inequality, a set similar to a follower is
    at most twice the limit away from the leader, so leaders are searched up to there, and then only
    followers far enough out are compared.

    The search is a T-occurrence search: leaders in at least T of the set's lists. The longest lists
    are put aside; the short ones are merged, and what occurs in enough of them is looked up in the
    long ones by binary search. A heap merges lists of few entries, a sort those of many.

    Only elements that several sets hold have a list. All lists lie in one array, with room for each set
    that holds the element.
    """

    def __init__(self, percent: int, elements: np.ndarray, edges: np.ndarray) -> None:
        """Take the sets, each sorted and not empty: the k-th is ``elements[edges[k] : edges[k + 1]]``."""
        self._percent = percent
        self._limit = 1 - percent / 100
        self._elements, self._edges = elements, edges
        ordered = np.sort(elements)
        self._shared = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
        first = np.searchsorted(ordered, self._shared)
        room = np.searchsorted(ordered, self._shared, "right") - first
        del ordered, first
        self._starts = np.cumsum(room) - room
        self._ends = self._starts.copy()
        self._entries = np.empty(int(room.sum()), np.int32)
        self._followers: dict[int, list[tuple[float, int]]] = defaultdict(list)
        self._parent = list(range(len(edges) - 1))
        # Lists name sets by when they were added, so each list is sorted; this gives back their numbers.
        self._added: list[int] = []

    def root(self, k: int) -> int:
        """The component of the k-th set: the number of one of its sets."""
        while self._parent[k] != k:
            self._parent[k] = k = self._parent[self._parent[k]]
        return k

    def _listed(self, k: int) -> np.ndarray:
        """The numbers of the k-th set's elements that have a list."""
        own = self._elements[self._edges[k] : self._edges[k + 1]]
        if not len(self._shared):
            return np.zeros(0, np.int64)
        at = np.minimum(np.searchsorted(self._shared, own), len(self._shared) - 1)
        return at[self._shared[at] == own]

    def _occurrences(self, lists: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
        """The leaders that occur in at least ``least`` of the lists, and in how many they do."""
        sizes = self._ends[lists] - self._starts[lists]
        if int((sizes > 0).sum()) < least:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        order = np.argsort(sizes, kind="stable")
        order = order[sizes[order] > 0]
        lists, sizes = lists[order], sizes[order]
        aside = min(least - 1, int(least / (0.01 * math.log2(1 + int(sizes[-1])) + 1)))
        short, long = lists[: len(lists) - aside], lists[len(lists) - aside :]
        spans = [self._entries[a:b] for a, b in zip(self._starts[short].tolist(), self._ends[short].tolist())]
        entries = int(sizes[: len(short)].sum())
        if entries <= 1000:
            merged = np.fromiter(merge(*(span.tolist() for span in spans)), np.int64, entries)
        else:
            merged = np.sort(np.concatenate(spans), kind="stable")
        first = np.flatnonzero(np.append(True, merged[1:] != merged[:-1]))
        leaders, counts = merged[first], np.diff(np.append(first, entries))
        for left in range(aside, 0, -1):
            possible = counts + left >= least
            if not possible.all():
                leaders, counts = leaders[possible], counts[possible]
            if not len(leaders):
                break
            among = self._entries[self._starts[long[left - 1]] : self._ends[long[left - 1]]]
            at = np.minimum(np.searchsorted(among, leaders), len(among) - 1)
            counts = counts + (among[at] == leaders)
        enough = counts >= least
        return np.array([self._added[k] for k in leaders[enough].tolist()], np.int64), counts[enough]

    def _linked(self, shared, a, b):
        return 100 * shared >= self._percent * (a + b - shared)

    def add(self, new: int) -> None:
        """Join a set with those added before that it is similar to."""
        size = int(self._edges[new + 1] - self._edges[new])
        lists = self._listed(new)
        near = max(0.0, 1 - 2 * self._limit)
        leaders, shared = self._occurrences(lists, max(1, math.ceil(near * size - 1e-9)))
        follows = False
        if len(leaders):
            sizes = self._edges[leaders + 1] - self._edges[leaders]
            distances = 1 - shared / (size + sizes - shared)
            linked = self._linked(shared, size, sizes)
            for leader in leaders[linked].tolist():
                self._parent[self.root(new)] = self.root(leader)
            around = ~linked & (distances <= 2 * self._limit + 1e-9)
            for leader, distance in zip(leaders[around].tolist(), distances[around].tolist()):
                if leader in self._followers and self.root(new) != self.root(leader):
                    self._join_followers(new, lists, leader, distance)
            if follows := bool(linked.any()):
                closest = int(np.argmin(distances))
                self._followers[int(leaders[closest])].append((float(distances[closest]), new))
        if not follows:
            self._entries[self._ends[lists]] = len(self._added)
            self._ends[lists] += 1
            self._added.append(new)

    def _join_followers(self, new: int, lists: np.ndarray, leader: int, distance: float) -> None:
        """Link a set with a follower of a leader at ``distance``, if it is similar to one."""
        size = int(self._edges[new + 1] - self._edges[new])
        for out, follower in self._followers[leader]:
            if out >= distance - self._limit - 1e-9:
                shared = len(np.intersect1d(lists, self._listed(follower), assume_unique=True))
                if self._linked(shared, size, int(self._edges[follower + 1] - self._edges[follower])):
                    self._parent[self.root(new)] = self.root(follower)
                    return


def _differences(elements: float, percent: int) -> int:
    """The most elements that only one of two similar sets has, if they have this many together."""
    return math.floor(elements * (100 - percent) / (100 + percent) + 1e-9)


def _largest(size_class: int, percent: int) -> int:
    """The size of the largest sets of a size class."""
    return math.floor((100 / percent) ** (size_class + 1) + 1e-6)


@lru_cache(None)
def _parts(size_class: int, percent: int) -> tuple[int, int, int]:
    """(parts, spare, least) for pairs of which the larger set is in a size class.

    There are more parts than a similar pair can have differences, by one and ``spare``. So a pair
    has an equal part of ``least`` elements or more, unless over ``spare`` parts hold fewer in both.
    Parts of one element say little: a single shared passage would link documents by them.
    """
    differences = _differences(2 * _largest(size_class, percent), percent)
    if differences < 20:
        return differences + 1 + min(4, differences), min(4, differences), 1
    spare = 4 + math.ceil(0.18 * differences)
    return differences + 1 + spare, spare, 2


def signatures(hashes: np.ndarray, common: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set: similar sets share at least one.

    The set takes part in its own size class and, as the smaller of a pair, in the next. Similar sets have
    more than ``spare`` equal parts. If none of these is signed in one step below, both sets have too many
    parts that the step leaves out, so both go on to the next: parts of enough elements, then those of
    one, then parts of all elements, common ones too. Empty parts are never signed, as they are equal in
    unrelated sets. Instead the last step signs single elements: of two similar sets in the same order, the
    first element in common is among the first of both. Common elements come last in that order.

    A set of known size has more spare parts than its class. Those that a step doesn't need for parts that
    are too small are left unsigned, the last of the smallest signed size: if all equal parts have that size,
    there are so many that the first one is still signed in both sets.
    """
    size_class = math.floor(math.log(len(hashes)) / math.log(100 / percent) + 1e-9) if percent < 100 else 0
    own, often = hashes, hashes[:0]
    if len(common):
        at = np.searchsorted(common, hashes)
        held = common[np.minimum(at, len(common) - 1)] == hashes
        own, often = hashes[~held], hashes[held]
    found, settled = [], True
    for k in (size_class, size_class + 1):
        parts, _, least = _parts(k, percent)
        partner = min(_largest(k, percent), 100 * len(hashes) // percent)
        spare = parts - 1 - _differences(len(hashes) + partner, percent)
        edges = np.arange(parts, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // parts)
        numbers = np.arange(parts, dtype=np.uint64) + np.uint64(k << 40)
        for kind, elements, leasts in ((0, own, (least, 1)), (1, hashes, (least,))):
            # Sorted hashes: each part is a stretch of them.
            cuts = np.append(np.searchsorted(elements, edges), len(elements))
            sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed(elements ^ WORDS[9]))])
            signed = mixed((sums[cuts[1:]] - sums[cuts[:-1]]) + mixed(numbers + np.uint64(1 + (kind << 32))))
            sizes = np.diff(cuts)
            enough = next((n for n in leasts if int((sizes < n).sum()) <= spare), None)
            chosen = sizes >= (enough or leasts[-1])
            if enough and (unused := spare - int((sizes < enough).sum())):
                chosen[np.flatnonzero(sizes == enough)[-unused:]] = False
            found.append(signed[chosen])
            if enough:
                break
        else:
            settled = False
    if not settled:
        first = len(hashes) - -(-percent * len(hashes) // 100) + 1
        found.append(mixed(np.concatenate([own, often])[:first] ^ WORDS[8]))
    return np.concatenate(found)


def _set_id(hashes: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(hashes.tobytes()) - (1 << 63)


def _joined_by_signature(signatures: np.ndarray, sets: np.ndarray) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Each distinct signature, sorted, with the least of its sets, and links (a, b) from its other sets to that."""
    order = np.argsort(signatures)
    signatures, sets = signatures[order], sets[order]
    starts = np.flatnonzero(np.append(True, signatures[1:] != signatures[:-1])[: len(signatures)])
    least = np.minimum.reduceat(sets, starts) if len(starts) else sets
    to = np.repeat(least, np.diff(np.append(starts, len(sets))))
    other = sets != to
    links = pa.table({"a": sets[other].view(np.int64), "b": to[other].view(np.int64)})
    return signatures[starts], least, links.group_by(["a", "b"]).aggregate([])


def _packed(values: np.ndarray) -> bytes:
    """The lower 40 bits of 64-bit values, all first bytes first, so that those of sorted values compress well."""
    return values.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :5].T.tobytes()


def _unpacked(packed: bytes) -> np.ndarray:
    values = np.zeros((len(packed) // 5, 8), np.uint8)
    values[:, :5] = np.frombuffer(packed, np.uint8).reshape(5, -1).T
    return values.view("<u8").reshape(-1)


def _provisional_links(texts: DataFrame, words: int, percent: int, common: np.ndarray, ranges: int) -> DataFrame:
    """Links (a, b) between sets that share a signature; a set goes by the upper 40 bits of its id.

    Signatures are compared within ``ranges`` ranges, by 40 bits there. Should two sets agree in such bits by
    chance, they are only searched together in vain. A task passes on one set for each signature.
    """
    left_out = texts.sparkSession.sparkContext.broadcast(common)
    width = ((1 << 64) - 1) // ranges
    spread = np.uint64(max(0, width.bit_length() - 40))

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        shingler, seen = Shingler(words), set()
        found: list[np.ndarray] = []
        owners: list[int] = []

        def gathered(turn: int) -> pa.RecordBatch:
            sets = np.repeat(np.array(owners, np.uint64), [len(x) for x in found])
            signed, least, links = _joined_by_signature(np.concatenate(found), sets)
            part = np.minimum(signed // np.uint64(width), np.uint64(ranges - 1))
            place = (signed - part * np.uint64(width)) >> spread
            held, starts = np.unique(part, return_index=True)
            ends = np.append(starts[1:], len(signed))
            rows = [(int(k), _packed(place[i:j]), _packed(least[i:j]), b"", b"") for k, i, j in zip(held, starts, ends)]
            rows.append((turn % ranges, b"", b"", *(_packed(links[x].to_numpy().view(np.uint64)) for x in "ab")))
            return pa.RecordBatch.from_arrays(
                [pa.array(column, kind) for column, kind in zip(zip(*rows), [pa.int32()] + [pa.binary()] * 4)],
                names=["range", "signatures", "sets", "a", "b"],
            )

        waiting = 0
        for batch in batches:
            for text in batch.column(0):
                hashes = shingler.hashes(text.as_py())
                if len(hashes) and (own := _set_id(hashes)) not in seen:
                    seen.add(own)
                    found.append(signatures(hashes, left_out.value, percent))
                    owners.append((own & ((1 << 64) - 1)) >> 24)
                    waiting += len(found[-1])
                    if waiting >= GATHERED_SIGNATURES:
                        yield gathered(own)
                        found.clear()
                        owners.clear()
                        waiting = 0
        if found:
            yield gathered(own)

    def compare(table: pa.Table) -> pa.Table:
        columns = {
            name: np.concatenate([_unpacked(x.as_py()) for x in table[name]]) for name in ("signatures", "sets", "a", "b")
        }
        links = _joined_by_signature(columns["signatures"], columns["sets"])[2]
        return pa.concat_tables([links, pa.table({x: columns[x].view(np.int64) for x in "ab"})])

    signed = texts.select("text").mapInArrow(sign, "range int, signatures binary, sets binary, a binary, b binary")
    return signed.groupBy("range").applyInArrow(compare, "a long, b long")


def document_sets(documents: DataFrame, size: int) -> DataFrame:
    """Two kinds of rows: (id, n, set_id) for documents, (shingle, documents) for repeated shingles.

    ``documents`` has id and text (UTF-8). A stretch of documents reports the shingles that more than
    ``COMMON_SHARE`` of them hold; one held by more of all documents is so in some stretch.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        shingler = Shingler(size)
        held: list[np.ndarray] = []

        def repeated() -> pa.RecordBatch:
            shingles, times = np.unique(np.concatenate(held), return_counts=True)
            often = times >= max(8, COMMON_SHARE * len(held))
            n = int(often.sum())
            columns = [pa.nulls(n, kind), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())]
            columns += [pa.array(shingles[often].view(np.int64)), pa.array(times[often])]
            return pa.RecordBatch.from_arrays(columns, names=names)

        names = ["id", "n", "set_id", "shingle", "documents"]
        kind = None
        for batch in batches:
            kind = batch.column(0).type
            sizes, ids = [], []
            for text in batch.column(1):
                hashes = shingler.hashes(text.as_py())
                sizes.append(len(hashes))
                ids.append(_set_id(hashes) if len(hashes) else None)
                held.append(hashes)
                if sum(map(len, held[-1:])) and len(held) % 512 == 0 and sum(map(len, held)) > COUNTED_SHINGLES:
                    yield repeated()
                    held.clear()
            n = len(sizes)
            columns = [batch.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64())]
            columns += [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=names)
        if held:
            yield repeated()

    kind = documents.schema["id"].dataType.simpleString()
    schema = f"id {kind}, n long, set_id long, shingle long, documents long"
    return documents.select("id", "text").mapInArrow(count, schema)


def similar_groups(
    documents: DataFrame,
    words: int = 5,
    percent: int = 80,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Group documents linked by a Jaccard similarity of at least ``percent`` / 100.

    Returns one row per document: doc_id, n_shingles and component_id, the smallest id among the
    documents that it reaches by links, itself included. Texts are sets of distinct ``words``-word
    shingles. Null, empty and blank texts have no shingle and are linked with nothing. Rows of equal
    id stay separate. Sets and shingles are told apart by 64-bit hashes. ``percent`` must be from 50 to 100:
    below that, two linked texts need not both resemble the text that their group is searched by.
    """
    if not 50 <= percent <= 100:
        raise ValueError(f"percent must be from 50 to 100, not {percent}")
    texts = documents.select(F.col(id_column).alias("id"), text_of(text_column).cast("binary").alias("text"))
    counted = stored(document_sets(texts, words), "shingle-sets")
    sets = counted.where(F.col("n").isNotNull()).select("id", "n", "set_id")
    total, shingles = sets.agg(F.count(F.lit(1)), F.sum("n")).first()
    common = (
        counted.where(F.col("shingle").isNotNull())
        .groupBy("shingle")
        .agg(F.sum("documents").alias("documents"))
        .where(F.col("documents") >= max(8, COMMON_SHARE / 2 * total))
        .select("shingle")
    )
    left_out = np.sort(common.toPandas()["shingle"].to_numpy(np.int64).view(np.uint64))
    together = _provisional_links(texts, words, percent, left_out, 1 + (shingles or 0) // RANGE_SHINGLES)
    groups = connected_components(together).select("node", F.col("component").alias("group"))

    classes = stored(sets.where("n > 0").groupBy("set_id").agg(F.min("id").alias("id"), F.first("n").alias("n"), F.count(F.lit(1)).alias("copies")), "classes")
    candidates = stored(classes.join(groups, F.shiftrightunsigned("set_id", 24) == F.col("node")).drop("node"), "candidates")
    links = connected_components(_exact_links(texts, candidates, words, percent))
    component = links.join(classes, links["node"] == classes["set_id"])
    smallest = component.groupBy("component").agg(F.min("id").alias("smallest"))
    linked = component.join(smallest, "component").select(F.col("node").alias("set_id"), "smallest")
    settled = classes.join(linked, "set_id", "left").select("set_id", "copies", F.coalesce("smallest", "id").alias("component_id"))
    columns = [F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), "component_id"]
    alone = sets.where("n = 0").withColumn("component_id", F.col("id"))
    return join_common(sets.where("n > 0"), stored(settled, "settled"), "set_id", "copies").select(*columns).union(alone.select(*columns))


def _exact_links(texts: DataFrame, candidates: DataFrame, words: int, percent: int) -> DataFrame:
    """Links (a, b) that join the similar sets of each provisional group.

    A group of more than ``GROUP_SHINGLES`` is dealt into blocks, and every two blocks are searched
    together.
    """
    sizes = candidates.groupBy("group").agg(
        F.ceil(F.sum("n") * 2 / GROUP_SHINGLES).alias("halves")
    ).select("group", F.when(F.col("halves") <= 2, 1).otherwise(F.col("halves")).cast("int").alias("blocks"))
    wanted = stored(candidates.join(sizes, "group").select(F.col("id").alias("of"), "set_id", "group", "blocks"), "wanted")

    def read(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        shingler = Shingler(words)
        for batch in batches:
            for first in range(0, batch.num_rows, 512):
                some = batch.slice(first, 512)
                hashes = [shingler.hashes(text.as_py()) for text in some.column(3)]
                # Another document of the same id may have another text.
                same = [len(x) > 0 and _set_id(x) == own for x, own in zip(hashes, some.column(0).to_pylist())]
                sets = pa.array([x.tobytes() for x in hashes], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [*some.columns[:3], sets], names=["set_id", "group", "blocks", "hashes"]
                ).filter(pa.array(same))

    # The texts stay where they are, however many are wanted: each reading looks for some of them.
    readings = 1 + wanted.count() // SETS_A_READING
    some = [wanted.where(F.pmod(F.xxhash64("set_id"), F.lit(readings)) == k) for k in range(readings)]
    found = reduce(
        DataFrame.union,
        (texts.join(F.broadcast(x), F.col("id").eqNullSafe(F.col("of"))).select("set_id", "group", "blocks", "text") for x in some),
    ).mapInArrow(read, "set_id long, group long, blocks int, hashes binary")
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks")).cast("int")
    dealt = found.select("*", block.alias("own"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
    keyed = dealt.select("group", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "set_id", "hashes")

    def search(table: pa.Table) -> pa.Table:
        # One row per set; the hashes stay in the table's own memory.
        ids = table["set_id"].to_numpy()
        _, rows = np.unique(ids, return_index=True)
        if len(rows) < len(ids):
            table, ids = table.take(rows), ids[rows]
        hashes = table["hashes"].combine_chunks()
        hashes = hashes.chunk(0) if isinstance(hashes, pa.ChunkedArray) else hashes
        edges = np.frombuffer(hashes.buffers()[1], np.int32)[hashes.offset : hashes.offset + len(hashes) + 1].astype(np.int64) // 8
        index = SetIndex(percent, np.frombuffer(hashes.buffers()[2], np.uint64)[edges[0] : edges[-1]], edges - edges[0])
        for k in np.lexsort((ids, np.diff(edges))).tolist():
            index.add(k)
        roots = np.array([index.root(k) for k in range(len(ids))], np.int64)
        return pa.table({"a": pa.array(ids), "b": pa.array(ids[roots])})

    return keyed.groupBy("group", "i", "j").applyInArrow(search, "a long, b long")


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near-equal documents of ``folder``: four-word shingles, similarity 0.85 or more."""
    return similar_groups(read_table(spark, folder, "documents"), words=4, percent=85)
