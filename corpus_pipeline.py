"""From raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before it kept and the folder of tables,
and returns what it keeps; the last returns the packed pieces. Stages are written as Parquet between
one another, so a run can be resumed and its steps be looked at.

Null texts count as empty, rows may repeat or share a doc_id, and columns of any other name stay with
their rows. A stage of an empty table gives an empty table with the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import numbered, stored, without_rows
from tallyframe.llm.decontamination import without_benchmark
from tallyframe.llm.encoding import read_tokenizer
from tallyframe.llm.exact_dedup import unique_documents
from tallyframe.llm.packing import pack_documents
from tallyframe.llm.quality import fit_rules, good_documents, labelled_statistics
from tallyframe.llm.similar_documents import similar_groups
from tallyframe.sources.tables import read_table

SEQUENCE_TOKENS = 2048


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that a rule ensemble, learned from ``labels.quality``, rejects.

    An empty text is scored by its statistics like any other. Without labels of both kinds there are
    no rules, and all documents get the same score.
    """
    labelled = stored(labelled_statistics(docs, read_table(spark, sf_dir, "labels")), "labelled")
    names = [name for name in labelled.columns if name not in ("doc_id", "label")]
    return good_documents(docs, fit_rules(labelled, names), least=0.5)


def keep_distinct_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts: the longest, then that of the smallest doc_id.

    Texts that differ in white space alone are equal, so one of all null, empty and blank texts stays.
    """
    return unique_documents(docs)


def keep_dissimilar_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group linked by a five-word shingle similarity of 0.8.

    Of fewer than five words, all together are the one shingle. Texts without words are linked with nothing.
    """
    rows = numbered(docs)
    texts = rows.select("row", F.col("document.text").alias("text"))
    groups = stored(similar_groups(texts, words=5, percent=80, id_column="row"), "groups")
    dropped = stored(groups.where("component_id != doc_id").select(F.col("doc_id").alias("row")), "dropped")
    return without_rows(rows, dropped)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents of which a twentieth or more repeats benchmark items.

    Texts without words stay, and so does everything if there are no items.
    """
    return without_benchmark(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the documents' token ids into sequences of 2048.

    A null or empty text is the end id alone. Longer documents are cut, repeated ones packed each time.
    """
    tokenizer = read_tokenizer(None, "byte_bpe_50k.json")
    return pack_documents(docs, tokenizer, capacity=SEQUENCE_TOKENS, keep_ids=True)


STAGES = [
    ("quality", keep_good_texts),
    ("exact_dedup", keep_distinct_texts),
    ("near_dedup", keep_dissimilar_texts),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name)
    return docs
