"""The library's named queries that come with DuckDB SQL, found by the ``<NAME>_SQL`` convention."""

from __future__ import annotations

from tallyframe.catalog import PLAN_MODULES, named_queries


def queries_with_sql() -> list[tuple[str, object, str]]:
    found = []
    for module in PLAN_MODULES:
        names = vars(module)
        for name, fn in named_queries().items():
            sql = names.get(f"{name.upper()}_SQL")
            if fn.__module__ == module.__name__ and isinstance(sql, str):
                found.append((name, fn, sql))
    return sorted(found, key=lambda t: t[0])
