"""Every query with DuckDB SQL beside it returns the same rows, columns and types as DuckDB does."""

from __future__ import annotations

import pytest

from tests.catalog import queries_with_sql
from tests.oracle import compare, duck

CASES = queries_with_sql()
FOLDERS = ("sf0.001", "odd")


@pytest.fixture(scope="module")
def connections(data_root):
    return {f: duck(f"{data_root}/{f}") for f in FOLDERS}


def test_catalog_is_complete():
    assert len(CASES) >= 60


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name,query,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_duckdb(spark, data_root, connections, folder, name, query, sql):
    df = query(spark, f"{data_root}/{folder}")
    assert compare(df, connections[folder], sql) == []
