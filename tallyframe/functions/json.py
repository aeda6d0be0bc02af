"""JSON text expressions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyframe.functions._cols import as_col


# Text that starts with "{" and ends with "}", apart from JSON white space (blank, tab, CR, LF).
OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*\z"


def looks_like_object(text: str | Column) -> Column:
    """A cheap shape test: apart from surrounding JSON white space, the text is ``{...}``.

    Spark's JSON functions stop after the first complete value, so this catches trailing text.
    """
    return as_col(text).rlike(OBJECT_SHAPE)


def is_json_object(text: str | Column) -> Column:
    """True when the text is exactly one complete JSON object: false for blank, cut-off or
    non-object text, and for text holding a second value after the first.

    Wrapped in brackets, the text must parse as an array of exactly one element. Strings and names
    in single quotes are not JSON, though Spark's JSON functions read them unless told otherwise.
    """
    c = as_col(text)
    wrapped = F.concat(F.lit("["), c, F.lit("]"))
    single = F.json_array_length(wrapped) == 1
    strict = F.from_json(wrapped, "array<string>", {"allowSingleQuotes": "false"}).isNotNull()
    return F.coalesce(looks_like_object(c) & single & strict, F.lit(False))


def path_text(text: str | Column, path: str) -> Column:
    """The value at a JSON path as text: strings unescaped, numbers as written, null for JSON null.

    Lines that are not one complete JSON object give null.
    """
    c = as_col(text)
    return F.when(is_json_object(c), F.get_json_object(c, path))


# Every string (1) or number (2) of a JSON text. Quantifiers are possessive, so long strings need no
# backtracking. A number before a colon is no valid key, and is left as it is.
_TOKENS = (
    r'(?s)"((?:[^"\\]++|\\.)*+)"'
    r"|(-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+(?:[eE][+-]?[0-9]++)?+)(?![ \t\r\n]*:)"
)
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def object_members(text: str | Column) -> Column:
    """The top-level members of a JSON object in order, each as a struct of ``name``, ``kind`` and ``text``.

    Strings are unescaped and numbers keep the text as written, so ``1.50`` stays ``1.50``; objects and
    arrays come as compact JSON. The kind is string, number, boolean, null, object or array. Repeated names
    stay. Text that is not exactly one complete JSON object gives null.

    Spark's parser rewrites numbers. So each number is quoted before parsing, with a ``#`` in front, and each
    string gets one at its end, which also tells the two apart.
    """
    c = as_col(text)
    marked = F.regexp_replace(c, F.lit(_TOKENS), F.lit('"$1#$2"'))
    parsed = F.from_json(F.concat(F.lit("["), marked, F.lit("]")), "array<map<string,string>>", _STRICT)

    def member(entry: Column) -> Column:
        name, value = F.substring(entry["key"], F.lit(1), F.length(entry["key"]) - 1), entry["value"]
        nested = F.call_function("get_json_object", c, F.concat(F.lit("$['"), name, F.lit("']")))
        is_text, is_number = value.endswith("#"), value.startswith("#")
        kind = F.when(value.isNull(), "null").when(is_text, "string").when(is_number, "number")
        kind = kind.when(value.startswith("{"), "object").when(value.startswith("["), "array").otherwise("boolean")
        plain = F.when(is_text, F.substring(value, F.lit(1), F.length(value) - 1)).when(is_number, F.substring(value, F.lit(2), F.length(value)))
        plain = plain.when(value.startswith("{") | value.startswith("["), nested).otherwise(value)
        return F.struct(name.alias("name"), kind.alias("kind"), plain.alias("text"))

    return F.when(F.size(parsed) == 1, F.transform(F.map_entries(F.get(parsed, F.lit(0))), member))


def member(members: str | Column, name: str) -> Column:
    """The last member called ``name`` among ``object_members``, or null if there is none.

    Put the members into a column of their own first, so that a line is parsed once for all names.
    """
    return F.try_element_at(F.filter(as_col(members), lambda m: m["name"] == name), F.lit(-1))


def to_json_text(struct: Column) -> Column:
    """Compact JSON of a struct, leaving out null fields."""
    return F.to_json(struct)


def from_json_text(text: str | Column, schema: StructType) -> Column:
    """Parse JSON text with a declared schema; malformed text gives null fields."""
    return F.from_json(as_col(text), schema)
