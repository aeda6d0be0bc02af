"""The command-line runner: query discovery and one run into a new folder."""

from __future__ import annotations

import pytest

from tallyframe.__main__ import main
from tallyframe.catalog import named_queries


def test_catalog_lists_plan_queries():
    names = named_queries()
    assert {"purchase_ranking", "daily_country_rollup", "flight_top_routes"} <= set(names)
    assert "clean_invoice_lines" not in names and "rank_purchases" not in names


def test_runner_writes_a_query(spark, data_root, tmp_path):
    out = tmp_path / "top"
    assert main(["flight_top_routes", f"{data_root}/sf0.001", str(out)]) == 0
    assert spark.read.parquet(str(out)).count() == 6


def test_runner_lists_names(capsys):
    assert main(["--list"]) == 0
    assert "purchase_ranking" in capsys.readouterr().out.split()


def test_every_query_says_what_it_does():
    undocumented = [name for name, fn in named_queries().items() if not (fn.__doc__ or "").strip()]
    assert undocumented == []


def test_runner_refuses_unknown_queries(tmp_path):
    with pytest.raises(SystemExit):
        main(["no_such_query", str(tmp_path), str(tmp_path / "out")])
    assert not (tmp_path / "out").exists()
