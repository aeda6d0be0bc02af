"""Logged conversations to chat training texts.

A chat log often stores a conversation again after each turn. Only the longest snapshot is worth
training on: a conversation whose turns are the first turns of a longer one is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyframe.llm.common import broadcast_if_small, stored
from tallyframe.llm.running import running_sums
from tallyframe.sources.tables import read_table

# Turns, and bytes of their texts, rendered into one row; a longer conversation continues in further rows.
TURNS_PER_ROW = 1000
BYTES_PER_ROW = 4_000_000
# Characters by which texts of one turn number are ordered; a hash orders those that begin alike.
ORDERED_CHARS = 200


def prefix_hashes(turns: DataFrame) -> DataFrame:
    """For each turn of each conversation, a hash of the conversation up to there.

    The hash is the running sum of two 64-bit hashes of (turn number, role, text), 128 bits in all.
    A turn logged twice in the same words counts once. Turns without a number come first.
    """
    parts = [F.col("turn").isNull(), F.coalesce("turn", F.lit(0)), F.col("role").isNull(), F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))]
    size = F.octet_length(F.coalesce("role", F.lit(""))) + F.octet_length(F.coalesce("text", F.lit("")))
    hashed = turns.select(
        "conv_id",
        "turn",
        F.xxhash64(*parts).alias("a"),
        F.xxhash64(F.lit("second"), *parts).alias("b"),
        size.cast("long").alias("n_bytes"),
    ).distinct()
    wide = [F.sum(F.col(x).cast("decimal(20,0)")).alias(x) for x in ("a", "b")]
    by_turn = hashed.groupBy("conv_id", "turn").agg(
        *wide, F.count(F.lit(1)).alias("n_turns"), F.sum("n_bytes").alias("n_bytes")
    )
    return running_sums(by_turn, ["conv_id"], ["turn"], ["n_turns", "a", "b", "n_bytes"], last="whole")


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Conversations that no longer one begins with: conv_id, n_turns, copies, n_bytes.

    Of equal conversations that with the smallest id stays; ``copies`` is their number.
    """
    prefixes = stored(prefix_hashes(turns), "prefixes")
    whole = prefixes.where("whole").groupBy("n_turns", "a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("copies"), F.max("n_bytes").alias("n_bytes")
    )
    longer = prefixes.where("not whole").select("n_turns", "a", "b").distinct()
    kept = whole.join(longer, ["n_turns", "a", "b"], "left_anti")
    return kept.select("conv_id", "n_turns", "copies", "n_bytes")


def _with_parts(spoken: DataFrame, turns_per_row: int, bytes_per_row: int) -> DataFrame:
    """Add ``part``, from 0 without gaps, and the number of ``parts`` to the turns of long conversations."""
    size = (F.octet_length("role") + F.octet_length("text")).cast("long")
    turns = spoken.distinct().select("*", F.lit(1).cast("long").alias("number"), size.alias("up_to"), size.alias("size"))
    placed = running_sums(turns, ["conv_id"], ["turn", "role", "head", "hash"], ["number", "up_to"], last="last")
    block = F.floor((F.col("number") - 1) / turns_per_row) + F.floor((F.col("up_to") - F.col("size")) / bytes_per_row)
    placed = placed.select(*spoken.columns, block.alias("block"))
    # A text of many times ``bytes_per_row`` leaves out numbers of blocks. There is one narrow row per block here.
    blocks = Window.partitionBy("conv_id")
    parts = placed.select("conv_id", "block").distinct().select(
        F.col("conv_id").alias("id"),
        F.col("block").alias("nth"),
        (F.row_number().over(blocks.orderBy("block")) - 1).cast("long").alias("part"),
        F.count(F.lit(1)).over(blocks).alias("parts"),
    )
    same = F.col("conv_id").eqNullSafe(F.col("id")) & (F.col("block") == F.col("nth"))
    return placed.join(broadcast_if_small(stored(parts, "parts")), same).select(*spoken.columns, "part", "parts")


def chat_texts(
    turns: DataFrame,
    start: str = "<|im_start|>",
    end: str = "<|im_end|>",
    turns_per_row: int = TURNS_PER_ROW,
    bytes_per_row: int = BYTES_PER_ROW,
) -> DataFrame:
    """Render every maximal conversation as text: conv_id, part, parts, n_turns, copies, text.

    ``turns`` has conv_id, turn (a number), role and text; other columns are ignored. Each turn
    becomes ``start role newline text end newline``, in order of turn number; a null role is written
    as ``unknown`` and a null text as an empty one. Turns of one number are ordered by role, then by the
    first ``ORDERED_CHARS`` characters of the text, then by its hash. Turns without a conversation id form
    one conversation.

    A conversation of over ``turns_per_row`` turns or ``bytes_per_row`` bytes continues in further
    rows: ``part`` counts them from 0, and ``parts`` is their number. Whatever their turn numbers, a row has at
    most ``turns_per_row`` turns, and begins no turn after ``bytes_per_row`` bytes. So an id that many
    chats share makes many rows, not one that outgrows a task.
    """
    turns = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), "role", "text")
    kept = stored(maximal_conversations(turns), "conversations")
    long = (F.col("n_turns") > turns_per_row) | (F.col("n_bytes") > bytes_per_row)

    def spoken(of: DataFrame) -> DataFrame:
        return turns.join(of, turns["conv_id"].eqNullSafe(of["conv_id"])).select(
            turns["conv_id"],
            "n_turns",
            "copies",
            "turn",
            F.coalesce("role", F.lit("unknown")).alias("role"),
            F.coalesce("text", F.lit("")).alias("text"),
        ).select("*", F.substring("text", 1, ORDERED_CHARS).alias("head"), F.xxhash64("text").alias("hash"))

    placed = spoken(kept.where(~long)).select("*", F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("parts"))
    if not kept.where(long).isEmpty():
        placed = placed.union(_with_parts(spoken(kept.where(long)), turns_per_row, bytes_per_row))
    grouped = placed.groupBy("conv_id", "part", "parts", "n_turns", "copies").agg(
        F.array_sort(F.collect_set(F.struct("turn", "role", "head", "hash", "text"))).alias("spoken")
    )
    line = lambda x: F.concat(F.lit(start), x["role"], F.lit("\n"), x["text"], F.lit(end + "\n"))
    return grouped.select(
        "conv_id", "part", "parts", "n_turns", "copies", F.array_join(F.transform("spoken", line), "").alias("text")
    )


def conversation_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Chat training texts of the conversations of ``folder``."""
    return chat_texts(read_table(spark, folder, "conversations"))
