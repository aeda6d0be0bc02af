"""String expressions over descriptions and other text columns.

All matching is case-sensitive and counts Unicode characters, as Spark's string functions do.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyframe.functions._cols import as_col

# The colour words the description jobs look for, in upper case as they appear in descriptions.
COLOUR_WORDS = ("BLACK", "WHITE", "RED", "GREEN", "BLUE")
# Character substitution used by the translate job: L, E, T become 1, 3, 7 (first mapping of E wins).
LEET_FROM, LEET_TO = "LEET", "1337"


def alternation(words: Iterable[str]) -> str:
    """A Java regular expression matching any of ``words`` literally."""
    return "|".join(_quote(w) for w in words)


def _quote(word: str) -> str:
    special = set(r"\^$.|?*+()[]{}")
    return "".join("\\" + ch if ch in special else ch for ch in word)


def word_case_forms(text: str | Column) -> list[Column]:
    """Word-capitalised, lower and upper case forms; the upper form is taken of the lower one."""
    c = as_col(text)
    lower = F.lower(c)
    return [F.initcap(c), lower, F.upper(lower)]


def trimmed_forms(text: str | Column) -> list[Column]:
    """Left, right and both-end trims of the space character only; tabs stay."""
    c = as_col(text)
    return [F.ltrim(c), F.rtrim(c), F.trim(c)]


def pad_left(text: str | Column, width: int, fill: str = " ") -> Column:
    """Left-pad to ``width`` characters, cutting longer text to its first ``width`` characters."""
    return F.lpad(as_col(text), width, fill)


def pad_right(text: str | Column, width: int, fill: str = " ") -> Column:
    """Right-pad to ``width`` characters, cutting longer text to its first ``width`` characters."""
    return F.rpad(as_col(text), width, fill)


def replace_words(text: str | Column, words: Iterable[str], replacement: str) -> Column:
    """Replace every non-overlapping occurrence of any word, left to right, ignoring word bounds."""
    return F.regexp_replace(as_col(text), alternation(words), replacement)


def first_word_found(text: str | Column, words: Iterable[str]) -> Column:
    """The leftmost occurrence of any word; the empty string when none occurs."""
    return F.regexp_extract(as_col(text), f"({alternation(words)})", 1)


def translate_chars(text: str | Column, source: str, target: str) -> Column:
    """Substitute characters by position; for a repeated source character the first mapping wins."""
    return F.translate(as_col(text), source, target)


def contains_any(text: str | Column, terms: Iterable[str]) -> Column:
    """True when the text contains any term as a substring; null for null text.

    ``contains`` is the same test as ``instr(text, term) >= 1`` but Spark can hand it to the
    Parquet reader as a pushed filter.
    """
    c = as_col(text)
    tests = [c.contains(t) for t in terms]
    out = tests[0]
    for t in tests[1:]:
        out = out | t
    return out


def keyword_flags(text: str | Column, words: Iterable[str], prefix: str = "is_") -> list[Column]:
    """One boolean column ``is_<word>`` per word: the upper-cased word occurs in the text."""
    c = as_col(text)
    return [(F.locate(w.upper(), c) > 0).alias(f"{prefix}{w}") for w in words]
