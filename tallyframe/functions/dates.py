"""Date and time expressions.

Invoice times arrive as text such as ``6/12/2022 13:17``: month, day and hour without padding.
Parsing never raises, whatever the ANSI setting: text of any other shape gives null.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions._cols import as_col

# Spark pattern for invoice times: unpadded month, day and hour, two-digit minute.
INVOICE_TIME_PATTERN = "M/d/yyyy H:mm"
# The exact shape the pattern must cover; Spark alone would accept, for instance, a five-digit year.
INVOICE_TIME_SHAPE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4} [0-9]{1,2}:[0-9]{2}\z"


def parse_invoice_time(text: str | Column) -> Column:
    """Timestamp of an ``M/d/yyyy H:mm`` text, in the session time zone; null when it does not match."""
    c = as_col(text)
    return F.when(c.rlike(INVOICE_TIME_SHAPE), F.try_to_timestamp(c, F.lit(INVOICE_TIME_PATTERN)))


def invoice_day(text: str | Column) -> Column:
    """The date part of ``parse_invoice_time``."""
    return F.to_date(parse_invoice_time(text))


def parse_date(text: str | Column, pattern: str | None = None) -> Column:
    """Date of a text under a pattern (ISO when none is given); null when it does not parse."""
    c = as_col(text)
    return F.try_to_date(c) if pattern is None else F.try_to_date(c, pattern)


def parse_timestamp(value: str | Column, pattern: str | None = None) -> Column:
    """Timestamp of a text under a pattern, or of a date (the pattern is then ignored)."""
    c = as_col(value)
    return F.try_to_timestamp(c) if pattern is None else F.try_to_timestamp(c, F.lit(pattern))


def shift_days(day: str | Column, days: int) -> Column:
    """The date ``days`` whole days later (earlier when negative)."""
    c = as_col(day)
    return F.date_add(c, days) if days >= 0 else F.date_sub(c, -days)


def days_between(end: str | Column, start: str | Column) -> Column:
    """Signed whole days from ``start`` to ``end``, as Spark's ``datediff(end, start)``."""
    return F.datediff(as_col(end), as_col(start))


def months_between(later: str | Column, earlier: str | Column | dt.date) -> Column:
    """Signed months on a 31-day basis, rounded to 8 decimals; whole for matching days or month ends."""
    other = F.lit(earlier) if isinstance(earlier, dt.date) else as_col(earlier)
    return F.months_between(as_col(later), other, roundOff=True)


def after_day(day: str | Column, limit: dt.date) -> Column:
    """True when ``day`` is later than ``limit``, compared as dates, never as text."""
    return as_col(day) > F.lit(limit)


def file_day_text(file_name: str | Column) -> Column:
    """The ten characters before a trailing ``.csv`` in a file name, else null."""
    c = as_col(file_name)
    return F.when(c.rlike(r".{10}\.csv$"), F.regexp_extract(c, r"(.{10})\.csv$", 1))


def clock_columns() -> list[Column]:
    """Today's date and the current time; both are fixed once per query."""
    return [F.current_date().alias("today"), F.current_timestamp().alias("now")]
