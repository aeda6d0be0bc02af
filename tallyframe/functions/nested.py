"""Struct, array and map expressions that stay null-safe under ANSI mode."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions._cols import as_col


def pack(*names: str) -> Column:
    """A struct of the named columns, in the order given; fields keep their nulls."""
    return F.struct(*names)


def split_words(text: str | Column, sep: str = " ") -> Column:
    """Split on every ``sep`` (a regular expression), keeping empty pieces; null text gives null."""
    return F.split(as_col(text), sep, -1)


def element(array: str | Column, index: int) -> Column:
    """The element at a 0-based index; null when the array is null or too short."""
    return F.get(as_col(array), index)


def element_count(array: str | Column) -> Column:
    """Number of elements; null for a null array in every ANSI mode."""
    return F.array_size(as_col(array))


def has_element(array: str | Column, value: str) -> Column:
    """True when some element equals ``value`` exactly."""
    return F.array_contains(as_col(array), value)


def one_entry_map(key: str | Column, value: str | Column) -> Column:
    """A one-entry map from ``key`` to ``value``; a null key gives a null map instead of an error."""
    k = as_col(key)
    return F.when(k.isNotNull(), F.create_map(k, as_col(value)))


def lookup(mapping: str | Column, key: str) -> Column:
    """The value stored under ``key``; null when the key is absent."""
    return F.try_element_at(as_col(mapping), F.lit(key))


def sorted_set(values: str | Column) -> Column:
    """Distinct non-null values, sorted so that equal sets compare equal."""
    return F.array_sort(F.collect_set(as_col(values)))


def sorted_list(values: str | Column) -> Column:
    """All non-null values with repeats, sorted so that equal bags compare equal."""
    return F.array_sort(F.collect_list(as_col(values)))
