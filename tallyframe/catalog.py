"""Named queries of ``tallyframe.plans``, looked up by name.

A query is a public function of a plans module taking ``(spark, folder)``; its name is the
function name.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyframe.plans import (
    flights,
    invoice_aggregates,
    invoice_customers,
    invoice_dates,
    invoice_history,
    invoice_layout,
    invoice_mining,
    invoice_nested,
    invoice_nulls,
    invoice_stats,
    invoice_text,
    invoice_windows,
)

PLAN_MODULES = (
    flights,
    invoice_aggregates,
    invoice_customers,
    invoice_dates,
    invoice_history,
    invoice_layout,
    invoice_mining,
    invoice_nested,
    invoice_nulls,
    invoice_stats,
    invoice_text,
    invoice_windows,
)

Query = Callable[[SparkSession, str], DataFrame]


def named_queries() -> dict[str, Query]:
    """Every query of the plans modules by name."""
    found: dict[str, Query] = {}
    for module in PLAN_MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            if list(inspect.signature(fn).parameters) == ["spark", "folder"]:
                found[name] = fn
    return dict(sorted(found.items()))
