"""Parsed lines in one table, valid and invalid ones apart.

The table is partitioned by ``outcome`` first, so a single write, and thus a single parse, feeds both, and a
reader of one outcome never opens the files of the other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VALID, INVALID = "valid", "invalid"


def write_outcomes(parsed: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True) -> None:
    """Write lines with their ``reason`` (null when valid) to a new table, partitioned by the outcome and then
    by ``partition_by``. Only invalid lines keep their text.

    Rows of one partition go to few tasks, so files stay large; Spark splits up a partition that is too
    large for one task by the sizes it has seen, without a second look at the rows. Without ``gather`` each
    task writes what it has parsed, which saves moving the rows but leaves a file or two per task.
    """
    outcome = F.when(F.col("reason").isNull(), VALID).otherwise(INVALID)
    rows = parsed.withColumn("outcome", outcome).withColumn("line", F.when(F.col("reason").isNotNull(), F.col("line")))
    layout = ["outcome", *partition_by]
    (rows.hint("rebalance", *layout) if gather else rows).write.mode("errorifexists").partitionBy(*layout).parquet(path)
