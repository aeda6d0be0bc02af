"""Exact de-duplication against a persistent index of text digests.

The index is a Parquet table, bucketed and sorted by digest, that outlives the session. A new batch
is first reduced to one row per distinct text, so a text with very many copies is a single row from
then on. A sort-merge anti-join with the index, which is not shuffled, finds the texts not seen
before, and these are appended.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyframe.llm.common import join_common, numbered, stored, text_of, without_rows
from tallyframe.session import fresh_subdir
from tallyframe.sources.tables import read_table

# Characters that don't count when texts are compared: blank, tab, line feed, vertical tab, form
# feed, carriage return.
IGNORED = " \t\n\x0b\x0c\r"


def text_digest(text: Column) -> Column:
    """SHA-256 (32 bytes) of a text without the ignored characters."""
    return F.unhex(F.sha2(F.translate(text, IGNORED, ""), 256))


def open_index(spark: SparkSession, path: str, buckets: int | None = None) -> str:
    """Attach the digest index stored at ``path`` to the session's catalog and return its table name.

    An index that doesn't exist yet is created, with ``buckets`` buckets (default: the session's number of
    shuffle partitions). The number is kept beside the index and holds for its whole life, whatever later
    sessions ask for; choose it so that one bucket's digests (about 50 bytes each) fit an executor's sort memory.
    """
    wanted = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    # Written only if there is none yet.
    spark.range(1).select(F.lit(wanted).alias("buckets")).coalesce(1).write.mode("ignore").parquet(f"{path}/_layout")
    kept = bucket_number(spark, path)
    name = "digest_index_" + hashlib.md5(path.encode()).hexdigest()
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} (digest BINARY, keep_id STRING, batch STRING) USING parquet "
        f"CLUSTERED BY (digest) SORTED BY (digest) INTO {kept} BUCKETS "
        f"LOCATION '{path.replace(chr(39), chr(92) + chr(39))}/digests'"
    )
    return name


def bucket_number(spark: SparkSession, path: str) -> int:
    """The number of buckets of the index stored at ``path``."""
    return spark.read.schema("buckets int").parquet(f"{path}/_layout").first().buckets


def deduplicate(rows: DataFrame, index: str, batch: str, row_column: str = "row", id_column: str = "doc_id") -> DataFrame:
    """Compare a batch with the index and within itself, and add its new texts to the index.

    ``rows`` is a stored table with a unique row number, the document id, ``chars`` (code points)
    and ``digest``. Of equal texts the one with the most code points stays, then that of the
    smallest id (null last), then the first row. A text that the index knows from another batch
    stays in no row. Returns one row per input row: row, doc_id, digest, keep_id (as text; from the
    index for known texts), group_size (copies in this batch) and kept.

    ``batch`` names the batch. If what was kept of it got lost before it was written, give the same rows
    under the same name again: texts that the index has from this very batch count as new.
    """
    spark = rows.sparkSession
    row, key = F.col(row_column), F.col(id_column)
    groups = stored(
        rows.groupBy("digest").agg(
            F.min(F.struct((-F.col("chars")).alias("chars"), key.isNull().alias("no_id"), key.alias("id"), row.alias("row"))).alias("first"),
            F.count(F.lit(1)).alias("group_size"),
        ),
        "groups",
    )
    buckets = int(spark.sql(f"DESCRIBE EXTENDED {index}").where("col_name = 'Num Buckets'").first().data_type)
    new = groups.hint("merge").join(spark.table(index).select("digest"), "digest", "left_anti")
    new.select(
        "digest", F.col("first.id").cast("string").alias("keep_id"), F.lit(batch).alias("batch")
    ).repartition(buckets, "digest").write.insertInto(index)
    spark.catalog.refreshTable(index)
    own = F.col("batch") == batch
    settled = groups.hint("merge").join(spark.table(index), "digest").select(
        "digest",
        F.when(own, F.col("first.id").cast("string")).otherwise(F.col("keep_id")).alias("keep_id"),
        "group_size",
        F.when(own, F.col("first.row")).alias("keep_row"),
    )
    return join_common(rows, stored(settled, "settled"), "digest", "group_size").select(
        row.alias("row"),
        key.alias("doc_id"),
        "digest",
        "keep_id",
        "group_size",
        F.coalesce(row == F.col("keep_row"), F.lit(False)).alias("kept"),
    )


def unique_documents(
    documents: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    index_path: str | None = None,
    batch: str | None = None,
) -> DataFrame:
    """The rows of ``documents`` whose text is new, one row for each group of equal texts.

    All columns are kept as they are. Null texts count as empty, and empty texts as equal; rows
    repeated in full leave one. Without ``index_path`` the batch is compared with itself only. Name the
    ``batch`` to be able to try again if the rows returned get lost: see ``deduplicate``.
    """
    spark = documents.sparkSession
    rows = numbered(documents)
    text = text_of(F.col("document")[text_column])
    digests = stored(
        rows.select(
            "row", F.col("document")[id_column].alias("doc_id"), F.length(text).alias("chars"), text_digest(text).alias("digest")
        ),
        "digests",
    )
    index = open_index(spark, index_path or fresh_subdir(spark, "digest-index"))
    dropped = stored(deduplicate(digests, index, batch or uuid.uuid4().hex).where(~F.col("kept")).select("row"), "dropped")
    return without_rows(rows, dropped)


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Each document of ``folder`` with the copy of its text that stays, on a new digest index."""
    text = text_of("text")
    digests = stored(
        read_table(spark, folder, "documents").select(
            F.monotonically_increasing_id().alias("row"),
            "doc_id",
            F.length(text).alias("chars"),
            text_digest(text).alias("digest"),
        ),
        "digests",
    )
    index = open_index(spark, fresh_subdir(spark, "digest-index"))
    return deduplicate(digests, index, "all").select(
        "doc_id",
        F.col("keep_id").cast("long").alias("keep_id"),
        "group_size",
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


# The same result in SQL; U&-free character codes keep the ignored characters readable.
DOCUMENT_COPIES_SQL = """
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text,
           sha256(regexp_replace(coalesce(text, ''), '[\\x20\\x09-\\x0D]', '', 'g')) AS text_sha256
    FROM documents
), ranked AS (
    SELECT doc_id, text_sha256,
           first_value(doc_id) OVER copies AS keep_id,
           count(*) OVER (PARTITION BY text_sha256) AS group_size,
           row_number() OVER copies = 1 AS kept
    FROM texts
    WINDOW copies AS (PARTITION BY text_sha256 ORDER BY length(text) DESC, doc_id NULLS LAST)
)
SELECT doc_id, keep_id, group_size, kept, text_sha256 FROM ranked
"""
