"""Packing documents into fixed-length training sequences by the sum-of-squares rule.

A piece of a document goes into the open sequence (or a new one) for which the sum, over all
residual gaps, of the squared number of open sequences with that gap becomes smallest. This keeps
gaps of every size at hand, so later pieces fill sequences completely.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tallyframe.llm.common import stored, text_of
from tallyframe.llm.encoding import read_tokenizer, worker_encoder
from tallyframe.sources.tables import read_table

# Pieces packed together by one task. Each such group leaves a few sequences partly filled, about
# one in ten thousand at this size.
PIECES_PER_TASK = 100_000
# The smallest pieces of a group, this many at most, are packed last and fill the gaps left open.
SMALL_PIECES = 10_000


def sum_of_squares_packing(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Sequence number and offset of each piece, for lengths from 1 to ``capacity``."""
    # open_[g]: sequences with gap g. A full one (gap 0) and a new one (gap = capacity) count for
    # nothing in the sum; the halves make the difference below come out so.
    open_ = np.zeros(capacity + 1)
    open_[0], open_[capacity] = -0.5, 0.5
    with_gap: dict[int, list[int]] = defaultdict(list)
    sequences, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    started = 0
    sizes = np.asarray(lengths, dtype=np.int64)
    by_size = np.argsort(-sizes, kind="stable")
    last = by_size[max(0, len(sizes) - SMALL_PIECES) :]
    first = np.sort(by_size[: len(sizes) - len(last)])
    for k in np.concatenate([first, last]).tolist():
        size = int(sizes[k])
        # Half the change of the sum when the piece goes into a sequence of gap size, size + 1, ...
        change = np.where(open_[size:] > 0, open_[: capacity - size + 1] - open_[size:], np.inf)
        gap = size + int(np.argmin(change))
        if gap == capacity:
            sequence, started = started, started + 1
        else:
            sequence = with_gap[gap].pop()
            open_[gap] -= 1
        if gap > size:
            with_gap[gap - size].append(sequence)
            open_[gap - size] += 1
        sequences[k], offsets[k] = sequence, capacity - gap
    return sequences, offsets


def token_pieces(
    documents: DataFrame,
    tokenizer: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Encode every whole text, ``end_id`` after it, and cut those of over ``capacity`` ids.

    All pieces of a cut document hold ``capacity`` ids but the first, which holds the remainder.
    ``row`` tells apart documents that share an id.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)
    fields = [
        StructField("row", LongType()),
        StructField("doc_id", documents.schema[id_column].dataType),
        StructField("piece", IntegerType()),
        StructField("start", LongType()),
        StructField("length", LongType()),
        StructField("ids_crc32", LongType()),
    ] + [StructField("ids", ArrayType(IntegerType()))] * keep_ids
    schema = StructType(fields)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        for batch in batches:
            for first in range(0, batch.num_rows, 256):
                some = batch.slice(first, 256)
                source, numbers, starts, lengths, sums, parts = [], [], [], [], [], []
                for k, text in enumerate(some.column(2).to_pylist()):
                    ids = encoder.encode(text) + end
                    total = len(ids) // 4
                    cuts = [0, *range(total % capacity or capacity, total + 1, capacity)]
                    for piece, (a, b) in enumerate(zip(cuts, cuts[1:] if total > capacity else [total])):
                        part = ids[4 * a : 4 * b]
                        source.append(k)
                        numbers.append(piece)
                        starts.append(a)
                        lengths.append(b - a)
                        sums.append(zlib.crc32(part))
                        parts.append(part)
                rows = some.take(pa.array(source, pa.int64()))
                columns = [
                    rows.column(0),
                    rows.column(1),
                    pa.array(numbers, pa.int32()),
                    pa.array(starts, pa.int64()),
                    pa.array(lengths, pa.int64()),
                    pa.array(sums, pa.int64()),
                ]
                if keep_ids:
                    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
                    values = np.frombuffer(b"".join(parts), dtype="<i4")
                    columns.append(pa.ListArray.from_arrays(pa.array(ends), pa.array(values)))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    rows = documents.select(
        F.monotonically_increasing_id().alias("row"),
        F.col(id_column).alias("doc_id"),
        text_of(text_column).alias("text"),
    )
    return rows.mapInArrow(encode, schema)


def pack_documents(
    documents: DataFrame,
    tokenizer: str,
    capacity: int = 2048,
    end_id: int = 0,
    id_column: str = "doc_id",
    text_column: str = "text",
    keep_ids: bool = False,
) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` ids; one row per piece.

    Columns: doc_id, piece, start (ids of its document before it), length, ids_crc32, sequence_id,
    offset (its place in the sequence) and, if ``keep_ids``, the token ids. A sequence is the
    concatenation of its pieces in order of offset, without gaps. Null and empty texts are a piece
    of the end id alone; repeated documents are packed each time; an empty table gives no rows.

    Pieces that fill a sequence need no packing and stay where they are. The others are spread at
    random over tasks of about ``PIECES_PER_TASK``; only their lengths are packed, and their ids
    joined afterwards.
    """
    pieces = stored(
        token_pieces(documents, tokenizer, capacity, end_id, id_column, text_column, keep_ids), "pieces"
    )
    partial = pieces.where(F.col("length") < capacity)
    short = partial.drop("ids")
    groups = max(1, round(short.count() / PIECES_PER_TASK))
    placed = StructType(
        [*short.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())]
    )

    def place(key: tuple, table: pa.Table) -> pa.Table:
        table = table.drop_columns(["group"]).sort_by([("row", "ascending"), ("piece", "ascending")])
        sequences, offsets = sum_of_squares_packing(table["length"].to_pylist(), capacity)
        base = key[0].as_py() << 32
        return table.append_column("sequence_id", pa.array(base + sequences)).append_column(
            "offset", pa.array(offsets)
        )

    group = F.pmod(F.xxhash64("row", "piece"), F.lit(groups)).alias("group")
    packed = short.select("*", group).groupBy("group").applyInArrow(place, placed)
    if keep_ids:
        packed = packed.join(partial.select("row", "piece", "ids"), ["row", "piece"])
    full = pieces.where(F.col("length") == capacity).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    columns = ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]
    return packed.unionByName(full).select(*columns, *["ids"] * keep_ids)


def packed_documents(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Pack the documents of ``folder`` into sequences of 2048 ids of a byte-level vocabulary."""
    definition = read_tokenizer(tokenizer_path, "byte_bpe_50k.json")
    return pack_documents(read_table(spark, folder, "documents"), definition)
