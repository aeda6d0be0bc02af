"""Compare a Spark result with the result of DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = ("invoice_lines", "invoice_csv_lines", "flight_summary", "flight_json_lines")

# DuckDB column types and the Spark simple type names they correspond to.
TYPE_NAMES = {
    "VARCHAR": "string",
    "BIGINT": "bigint",
    "INTEGER": "int",
    "DOUBLE": "double",
    "DATE": "date",
    "TIMESTAMP": "timestamp",
    "BOOLEAN": "boolean",
}


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def canon(value, digits: int = 9):
    """A hashable, engine-neutral form of a value; floats keep ``digits`` significant digits."""
    if value is None:
        return None
    if isinstance(value, Row):
        return canon(value.asDict(recursive=False), digits)
    if isinstance(value, dict):
        return tuple(sorted((canon(k, digits), canon(v, digits)) for k, v in value.items()))
    if isinstance(value, (list, tuple)):
        return tuple(canon(v, digits) for v in value)
    if isinstance(value, bool):
        return value
    if isinstance(value, (float, decimal.Decimal)):
        f = float(value)
        if math.isnan(f):
            return "NaN"
        if f == int(f) and abs(f) < 2**53:
            return float(int(f))
        return float(f"{f:.{digits}g}")
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def spark_rows(df: DataFrame, digits: int = 9) -> list[tuple]:
    return [tuple(canon(v, digits) for v in r) for r in df.collect()]


def duck_rows(con, sql: str, digits: int = 9) -> tuple[list[str], list[str], list[tuple]]:
    rel = con.sql(sql)
    names = list(rel.columns)
    types = [str(t) for t in rel.types]
    rows = [tuple(canon(v, digits) for v in r) for r in rel.fetchall()]
    return names, types, rows


def compare(df: DataFrame, con, sql: str, digits: int = 9) -> list[str]:
    """Problems found comparing ``df`` with ``sql``: names, scalar types, then rows as a multiset."""
    problems = []
    names, types, expected = duck_rows(con, sql, digits)
    if [c.lower() for c in df.columns] != [n.lower() for n in names]:
        problems.append(f"columns {df.columns} != {names}")
    for field, t in zip(df.schema.fields, types):
        want = TYPE_NAMES.get(t)
        if want is not None and field.dataType.simpleString() != want:
            problems.append(f"type of {field.name}: {field.dataType.simpleString()} != {t}")
    actual = spark_rows(df, digits)
    if len(actual) != len(expected):
        problems.append(f"row count {len(actual)} != {len(expected)}")
    got, want = Counter(actual), Counter(expected)
    if got != want:
        extra = list((got - want).elements())[:3]
        missing = list((want - got).elements())[:3]
        problems.append(f"rows differ: spark-only {extra} duckdb-only {missing}")
    return problems
