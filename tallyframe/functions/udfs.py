"""User-defined Python functions.

Built-in functions run inside Spark's generated code; Python functions leave it, so they are kept
to this module. ``power3`` is written once for a single value and once for an Arrow batch: Spark
calls the batch form, a vector of values per call, rather than one Python call per row.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType


# Ship this module's functions to the Python workers by value, so executors need not have the
# package installed to run them.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def power3(value: float | None) -> float | None:
    """The cube of a number as a float, keeping its sign; None passes through."""
    return None if value is None else float(value) ** 3


def _power3_batch(values: pd.Series) -> pd.Series:
    return values.astype("float64") ** 3


# Declared return type: a double, whatever the input's numeric type.
power3_udf = F.pandas_udf(_power3_batch, DoubleType())


def cube(column: str | Column) -> Column:
    """Apply ``power3`` to a column through the vectorised Python function."""
    return power3_udf(F.col(column) if isinstance(column, str) else column)


def register_power3(spark: SparkSession, name: str = "power3py") -> None:
    """Make ``power3`` callable by ``name`` from SQL text in this session."""
    spark.udf.register(name, power3_udf)
