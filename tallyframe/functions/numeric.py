"""Arithmetic and rounding expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions._cols import as_col


def squared_value_plus(quantity: str | Column, price: str | Column, constant: float = 5) -> Column:
    """``(quantity * price) ^ 2 + constant`` as a double; null when either input is null."""
    return F.pow(as_col(quantity) * as_col(price), 2) + F.lit(float(constant))


def half(value: str | Column) -> Column:
    """Half of a number as a double; exact for integers."""
    return as_col(value).cast("double") / F.lit(2.0)


def round_half_up(value: str | Column, scale: int = 0) -> Column:
    """Round with halves away from zero (2.5 to 3, -2.5 to -3)."""
    return F.round(as_col(value), scale)


def round_half_even(value: str | Column, scale: int = 0) -> Column:
    """Round with halves to the even neighbour (2.5 to 2, 3.5 to 4)."""
    return F.bround(as_col(value), scale)


def as_integer(text: str | Column) -> Column:
    """Text read as a 64-bit integer; null, never an error, when it is not one (e.g. ``C123``)."""
    return as_col(text).try_cast("bigint")
