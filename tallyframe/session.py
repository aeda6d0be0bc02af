"""Session helpers: where shared intermediate data lives."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """Return the folder the cluster shares for checkpoints and intermediate tables.

    It is read from the session (``SparkContext.setCheckpointDir`` or the
    ``spark.checkpoint.dir`` setting), so every executor can reach it. A machine-local temporary
    folder would not survive the loss of the machine, so there is deliberately no fallback.
    """
    folder = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    return folder.rstrip("/")


def fresh_subdir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing folder name under ``shared_dir`` for one run of a job."""
    return f"{shared_dir(spark)}/{label}-{uuid.uuid4().hex}"


def written_once(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new table in the shared folder and return that table.

    Steps that read it see the same rows in the same parts, whatever becomes of the executors or of
    the way in which Spark would split the input a second time.
    """
    path = fresh_subdir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
