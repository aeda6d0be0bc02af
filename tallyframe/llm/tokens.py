"""A corpus as token ids in Parquet, read back in part or in full.

Each row of the token table is one document: its id, its number of ids and the ids as a list column.

* Rows are in ascending order of the document id, over all files in turn, so the row groups' and
  pages' minimum and maximum ids let a reader skip to the documents that it wants.
* Token ids are dictionary encoded (a vocabulary's ids fit one dictionary page); document ids and
  positions are delta encoded.
* Pages are small and Parquet's page indexes are written, so a reader of some documents, or of the
  counts alone, doesn't touch the rest of the tokens.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tallyframe.llm.common import text_of
from tallyframe.llm.encoding import read_tokenizer, worker_encoder
from tallyframe.session import fresh_subdir
from tallyframe.sources.tables import read_table

# Documents encoded into one Arrow batch, which bounds a worker's memory.
DOCUMENTS_PER_BATCH = 256


def _token_schema(documents: DataFrame, id_column: str) -> StructType:
    return StructType(
        [
            StructField("doc_id", documents.schema[id_column].dataType),
            StructField("part", IntegerType()),
            StructField("part_start", LongType()),
            StructField("n_tokens", IntegerType()),
            StructField("tokens", ArrayType(IntegerType())),
        ]
    )


def write_tokens(
    documents: DataFrame,
    path: str,
    tokenizer: str,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    row_group_bytes: int = 64 * 1024 * 1024,
    page_bytes: int = 64 * 1024,
) -> None:
    """Write the ids of every whole text, ``end_id`` after each, to a new Parquet table at ``path``.

    ``tokenizer`` is the definition of a ``tokenizers`` vocabulary as JSON text. Null and empty
    texts consist of the end id alone. Documents of equal id stay separate rows, next to each
    other; a null id comes first. Other columns of ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(tokenizer)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
        encoder = worker_encoder(shared.value)
        end = np.array([end_id], dtype="<u4").tobytes()
        before = 0
        for batch in batches:
            for first in range(0, batch.num_rows, DOCUMENTS_PER_BATCH):
                some = batch.slice(first, DOCUMENTS_PER_BATCH)
                ids = [encoder.encode(text) + end for text in some.column(1).to_pylist()]
                counts = np.array([len(x) // 4 for x in ids], dtype=np.int32)
                ends = np.cumsum(counts, dtype=np.int64)
                values = np.frombuffer(b"".join(ids), dtype="<i4")
                offsets = np.concatenate([[0], ends]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [
                        some.column(0),
                        some.column(2),
                        pa.array(before + ends - counts),
                        pa.array(counts),
                        pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)),
                    ],
                    names=["doc_id", "part", "part_start", "n_tokens", "tokens"],
                )
                before += int(ends[-1])

    ordered = (
        documents.select(F.col(id_column).alias("doc_id"), text_of(text_column).alias("text"))
        # The text's hash orders equal ids, and lets a very common id spread over several tasks.
        .repartitionByRange("doc_id", F.xxhash64("text"))
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
        .select("doc_id", "text", F.spark_partition_id().alias("part"))
    )
    (
        ordered.mapInArrow(encode, _token_schema(documents, id_column))
        .write.option("compression", "zstd")
        .option("parquet.writer.version", "v2")
        .option("parquet.block.size", row_group_bytes)
        .option("parquet.page.size", page_bytes)
        .option("parquet.enable.dictionary", "true")
        .option("parquet.enable.dictionary#doc_id", "false")
        .option("parquet.enable.dictionary#part_start", "false")
        .parquet(path)
    )


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """The token table at ``path``: doc_id, start, n_tokens, tokens.

    ``start`` is the number of ids of all documents before this one. Select or filter columns as
    usual: a query that leaves out ``tokens`` reads none of them, and a filter on ``doc_id`` skips
    row groups and pages.
    """
    table = spark.read.parquet(path)
    # One row per written file, so the window's single task and the broadcast stay small.
    files = table.groupBy("part").agg(F.max(F.col("part_start") + F.col("n_tokens")).alias("ids"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    files = files.select("part", F.coalesce(F.sum("ids").over(earlier), F.lit(0)).alias("before"))
    return table.join(F.broadcast(files), "part").select(
        "doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "tokens"
    )


@F.arrow_udf(LongType())
def ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each list of ids, taken as little-endian unsigned 32-bit integers."""
    raw = memoryview(np.asarray(ids.values).astype("<i4", copy=False)).cast("B")
    ends = (np.asarray(ids.offsets) * 4).tolist()
    return pa.array([zlib.crc32(raw[first:after]) for first, after in zip(ends, ends[1:])], pa.int64())


def document_tokens(spark: SparkSession, folder: str, tokenizer_path: str | None = None) -> DataFrame:
    """Encode every document of ``folder`` with a 50,000-entry byte-level vocabulary, write the
    token table, and describe each document as read back from it."""
    path = fresh_subdir(spark, "tokens")
    definition = read_tokenizer(tokenizer_path, "byte_bpe_50k.json")
    write_tokens(read_table(spark, folder, "documents"), path, definition, end_id=2)
    return read_tokens(spark, path).select(
        "doc_id",
        "start",
        F.size("tokens").cast("long").alias("n_tokens"),
        ids_crc32("tokens").alias("ids_crc32"),
    )
