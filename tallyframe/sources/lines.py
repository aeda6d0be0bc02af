"""Raw text files as ``(file_name, line_no, line)`` rows.

Spark's text source splits large files into blocks that different tasks read, and it does not
number lines. ``read_numbered_lines`` numbers them without reading any file in one piece:

1. The text is read once. Every line is written, with its file, its block and a per-task sequence
   number, to a table in the shared folder. How Spark splits files depends on the number of cores,
   so a second read could cut other blocks; the written table can't change.
2. A small table of lines per (file, block) gives each block's offset within its file, and the file's name.
3. A join adds both to the lines.

The block table has one row per file block, a tiny fraction of the lines. Within ``BROADCAST_BYTES``
(about two million blocks, some 250 TB of input at 128 MB blocks) it is broadcast, and the lines are
joined where they are read, without a shuffle. A larger table is joined with a shuffle instead. Lines
end at ``\\n`` only, so a carriage return before it stays part of the line, where the parsers can see
it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tallyframe.session import written_once

# Largest estimated size of the (file, block) table that is joined by broadcast.
BROADCAST_BYTES = 256 * 1024 * 1024
# Estimated bytes of one block-table row besides its path and name: block start, first number, offset.
_ROW_OVERHEAD = 48


def relative_name(path: Column, depth: int) -> Column:
    """The last ``depth`` components of a file path, e.g. ``feed000/2021-03-01.csv`` for 2.

    Spark reports file paths percent-encoded (a blank as ``%20``); the name is decoded, with a
    literal ``+`` protected first so that it does not turn into a blank.
    """
    tail = "[^/]+" + "/[^/]+" * (depth - 1)
    decoded = F.url_decode(F.regexp_replace(path, r"\+", "%2B"))
    return F.regexp_extract(decoded, f"({tail})$", 1)


def text_lines(reader: DataFrameReader | DataStreamReader, pattern: str | list[str]) -> DataFrame:
    """Every line of the files matching ``pattern``, or of the files listed, with its file and block.

    Works on ``spark.read`` and, with a pattern, on ``spark.readStream``.
    """
    return reader.option("lineSep", "\n").text(pattern).select(
        F.col("value").alias("line"),
        F.col("_metadata.file_path").alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
    )


def read_numbered_lines(spark: SparkSession, pattern: str | list[str], name_depth: int = 2) -> DataFrame:
    """Every physical line of the files matching ``pattern``, or of the files listed, with its 1-based
    number in its file.

    ``file_name`` is the last ``name_depth`` components of each file's path.
    """
    return number_lines(text_lines(spark.read, pattern), name_depth)


def number_lines(text: DataFrame, name_depth: int = 2) -> DataFrame:
    """Number the lines of whole files, given as ``text_lines`` reads them."""
    raw = written_once(text.withColumn("_seq", F.monotonically_increasing_id()), "lines")
    blocks = raw.groupBy("_path", "_block").agg(
        F.min("_seq").alias("_first"), F.count(F.lit(1)).alias("_lines")
    )
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.select(
        "_path",
        "_block",
        "_first",
        F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before"),
        # Worked out here once per block: per line it would take longer than parsing the line.
        relative_name(F.col("_path"), name_depth).alias("file_name"),
    ).checkpoint()
    rows, path_bytes = offsets.agg(F.count(F.lit(1)), F.sum(F.length("_path") + F.length("file_name"))).collect()[0]
    small = (path_bytes or 0) + rows * _ROW_OVERHEAD <= BROADCAST_BYTES
    numbered = raw.join(F.broadcast(offsets) if small else offsets, ["_path", "_block"], "inner")
    return numbered.select(
        "file_name",
        (F.col("_before") + F.col("_seq") - F.col("_first") + 1).alias("line_no"),
        "line",
    )
