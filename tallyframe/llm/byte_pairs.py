"""Texts to byte-pair token ids and back, with a vocabulary given as a file of ranks.

The ranks are those of a ``.tiktoken`` file: a base64 token and its id on each line. Ids are the ranks
themselves, so they cover every byte string and decoding gives back the exact bytes of a text.
"""

from __future__ import annotations

import base64
import os
import sys
import types
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import text_of
from tallyframe.sources.tables import read_table

# The split pattern of the byte-level vocabularies: tokens never reach over its matches.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# A text is encoded in stretches of about this many characters.
STRETCH = 100_000
# White space in a row from which on it is encoded by itself: the library's pattern search can't take in
# runs of a million.
LONG_BLANK = 10_000
# Where the pattern always ends one match and starts the next, whatever stands before or after: white
# space begins, or a row of letters or of digits ends.
_SAFE = regex.compile(
    r"(?<=\P{White_Space})(?=\p{White_Space})|(?<=\p{L})(?=[^\p{L}\p{White_Space}])|(?<=\p{N})(?=[^\p{N}\p{White_Space}])"
)
_BLANKS = regex.compile(r"\p{White_Space}{%d,}+" % LONG_BLANK)
# Documents put into one Arrow batch, which bounds a worker's memory.
DOCUMENTS_PER_BATCH = 256


class BytePairCodec:
    """Encodes whole texts of any length and decodes ids to bytes."""

    def __init__(self, ranks: bytes) -> None:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines()) if token}
        self._encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})

    def encode(self, text: str) -> list[int]:
        """The ids of a text, as of each match of the pattern by itself; no text is a special token."""
        if len(text) <= STRETCH:
            return self._encoding.encode_ordinary(text) if len(text) < LONG_BLANK else self._encode_blanks(text)
        ids: list[int] = []
        first = 0
        while first < len(text):
            cut = _SAFE.search(text, first + STRETCH) if first + STRETCH < len(text) else None
            after = cut.start() if cut else len(text)
            ids += self._encode_blanks(text[first:after])
            first = after
        return ids

    def _encode_blanks(self, text: str) -> list[int]:
        """Encode a stretch, its very long runs of white space apart.

        Before visible text the pattern leaves the last character of such a run to the next match.
        """
        ids: list[int] = []
        first = 0
        for run in _BLANKS.finditer(text):
            end = run.end() - (run.end() < len(text))
            ids += self._encoding.encode_ordinary(text[first : run.start()])
            ids += self._encoding._encode_single_piece(text[run.start() : end])
            first = end
        return ids + self._encoding.encode_ordinary(text[first:])

    def decode(self, ids: Iterable[int]) -> bytes:
        """The exact bytes behind the ids, which need not be whole characters."""
        return self._encoding.decode_bytes(ids)


def _worker_codec(ranks: bytes) -> BytePairCodec:
    """The codec of this Python process, which goes on from task to task."""
    state = sys.modules.setdefault("tallyframe_worker_state", types.ModuleType("tallyframe_worker_state"))
    if getattr(state, "ranks", None) != ranks:
        state.ranks, state.codec = ranks, BytePairCodec(ranks)
    return state.codec


def read_ranks(path: str | None, name: str) -> bytes:
    """A file of ranks: the file ``path``, or ``name`` in the folder $TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def _slices(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, DOCUMENTS_PER_BATCH):
            yield batch.slice(first, DOCUMENTS_PER_BATCH)


def encode_documents(documents: DataFrame, ranks: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The token ids of every whole text: doc_id and ids.

    A null text counts as empty and has no ids. Rows of equal or null id stay separate, and other columns of
    ``documents`` are ignored.
    """
    shared = documents.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(shared.value)
        for some in _slices(batches):
            found = [np.array(codec.encode(text.as_py().decode("utf-8", "replace")), np.int32) for text in some.column(1)]
            ends = np.cumsum([0, *map(len, found)]).astype(np.int32)
            ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate([np.zeros(0, np.int32), *found])))
            yield pa.RecordBatch.from_arrays([some.column(0), ids], names=["doc_id", "ids"])

    texts = documents.select(F.col(id_column).alias("doc_id"), text_of(text_column).cast("binary").alias("text"))
    return texts.mapInArrow(encode, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, ids array<int>")


def decode_documents(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``decoded``, the bytes behind the ids of each row of ``encode_documents``."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _worker_codec(shared.value)
        for some in _slices(batches):
            lists = some.column(1)
            ids, ends = np.asarray(lists.values), np.asarray(lists.offsets).tolist()
            texts = [codec.decode(ids[first:after].tolist()) for first, after in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*some.columns, pa.array(texts, pa.binary())], names=["doc_id", "ids", "decoded"])

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids array<int>, decoded binary")


def document_byte_pairs(spark: SparkSession, folder: str, ranks_path: str | None = None) -> DataFrame:
    """Encode and decode every document of ``folder``; digests of the ids and of the bytes decoded from them."""
    ranks = read_ranks(ranks_path, "byte_bpe_50k.tiktoken")
    decoded = decode_documents(encode_documents(read_table(spark, folder, "documents"), ranks), ranks)
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
