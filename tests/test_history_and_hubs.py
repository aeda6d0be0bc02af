"""The retail history, demand forecast and flight hubs against plain versions in Python."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators.networks import long_run_shares
from tallyframe.plans import flights, invoice_history
from tallyframe.session import fresh_subdir
from tallyframe.sources import invoice_csv
from tallyframe.sources.tables import flight_summary, invoice_lines, read_table


@pytest.fixture(params=("sf0.001", "odd"))
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _time(text):
    try:
        return dt.datetime.strptime(text or "", "%m/%d/%Y %H:%M")
    except ValueError:
        return None


def test_history_holds_every_distinct_line_once(spark, folder):
    got = [tuple(r) for r in invoice_history.retail_history(spark, folder).collect()]
    want = {
        (r.invoice_no, r.stock_code, r.description, r.quantity, _time(r.invoice_date), r.unit_price, r.customer_id, r.country)
        for r in invoice_lines(spark, folder).collect()
    }
    parsed = invoice_csv.parse_lines(read_table(spark, folder, "invoice_csv_lines"))
    want |= {tuple(r) for r in invoice_csv.valid_rows(parsed).select(*invoice_history.HISTORY_COLUMNS).collect()}
    assert len(got) == len(set(got)) and set(got) == want


def test_history_is_unchanged_by_files_that_arrive_again(spark, data_root):
    lines, csv = invoice_lines(spark, f"{data_root}/odd"), read_table(spark, f"{data_root}/odd", "invoice_csv_lines")
    again = F.concat(F.lit("again/"), "file_name").alias("file_name")
    once, twice = fresh_subdir(spark, "history"), fresh_subdir(spark, "history")
    first = invoice_history.write_history(lines, csv, once)
    second = invoice_history.write_history(
        lines.union(lines.withColumn("file_name", again)), csv.union(csv.select(again, "line_no", "line")), twice
    )
    assert first.exceptAll(second).isEmpty() and second.exceptAll(first).isEmpty()
    set_aside = invoice_history.history_quarantine(spark, once)
    assert set_aside.count() * 2 == invoice_history.history_quarantine(spark, twice).count() > 0
    assert set_aside.where("line IS NULL OR reason IS NULL OR file_name IS NULL").isEmpty()


def test_history_of_empty_feeds_is_empty(spark, folder):
    none = invoice_history.write_history(
        invoice_lines(spark, folder).limit(0), read_table(spark, folder, "invoice_csv_lines").limit(0), fresh_subdir(spark, "history")
    )
    assert none.columns == list(invoice_history.HISTORY_COLUMNS) and none.isEmpty()


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01", "odd"])
def test_demand_forecast_is_near_what_happened(spark, data_root, size):
    start = invoice_history.FORECAST_START
    lines = invoice_lines(spark, f"{data_root}/{size}")
    found = {r.stock_code: r for r in invoice_history.forecast_demand(lines, start).collect()}
    sold = lines.where("quantity > 0").select("stock_code", "invoice_date").collect()
    days = [(r.stock_code.upper(), (_time(r.invoice_date).date() - start).days) for r in sold if _time(r.invoice_date)]
    earlier, actual = Counter(c for c, d in days if d < 0), Counter(c for c, d in days if 0 <= d < 28)
    lately = sum(-28 <= d < 0 for _, d in days)
    assert {c: r.actual_lines for c, r in found.items()} == {c: actual[c] for c in earlier}
    plain = sum((n / earlier.total() * lately - actual[c]) ** 2 for c, n in earlier.items())
    error = sum((r.forecast_lines - r.actual_lines) ** 2 for r in found.values())
    assert min(r.forecast_lines for r in found.values()) >= 0 and error <= 1.1 * plain


def test_demand_forecast_uses_earlier_lines_only(spark, data_root):
    start = invoice_history.FORECAST_START
    lines = invoice_lines(spark, f"{data_root}/sf0.001")
    day = F.to_date(F.try_to_timestamp("invoice_date", F.lit("M/d/yyyy H:mm")))
    forecast = lambda rows: {r.stock_code: r.forecast_lines for r in invoice_history.forecast_demand(rows, start).collect()}
    assert forecast(lines) == pytest.approx(forecast(lines.where(day < F.lit(start))), rel=1e-12)
    assert forecast(lines.where(day >= F.lit(start))) == {}


def _solved_shares(moves, follow=0.85):
    """Shares from the linear equations of the walk."""
    places = sorted({p for a, b, _ in moves for p in (a, b)})
    at = {p: i for i, p in enumerate(places)}
    chances = np.zeros((len(places), len(places)))
    for a, b, n in moves:
        chances[at[a], at[b]] += n
    out = chances.sum(axis=1, keepdims=True)
    even = 1 / len(places)
    steps = np.where(out > 0, follow * chances / np.where(out > 0, out, 1) + (1 - follow) * even, even)
    equations = np.vstack([steps.T - np.eye(len(places)), np.ones(len(places))])
    return dict(zip(places, np.linalg.lstsq(equations, np.r_[np.zeros(len(places)), 1], rcond=None)[0]))


def test_long_run_shares_solve_the_walk(spark):
    # A chain that ends nowhere, two places that only lead to one another, and a repeated move.
    moves = [("a", "b", 3), ("b", "c", 1), ("a", "c", 1), ("x", "y", 5), ("y", "x", 2), ("a", "b", 4)]
    df = spark.createDataFrame(moves, "start string, stop string, n long")
    got = {r.place: r.share for r in long_run_shares(df, "start", "stop", "n").collect()}
    assert got == pytest.approx(_solved_shares(moves), rel=1e-9)
    assert long_run_shares(df.limit(0), "start", "stop", "n").count() == 0


def test_hub_scores_solve_the_walk_between_countries(spark, folder):
    rows = {
        (r.origin_country_name.strip(" ").upper(), r.dest_country_name.strip(" ").upper(), r["count"], r.file_name)
        for r in flight_summary(spark, folder).collect()
        if r.origin_country_name is not None and r.dest_country_name is not None and (r["count"] or 0) > 0
    }
    got = {r.country: r.hub_score for r in flights.flight_hub_ranking(spark, folder).collect()}
    assert got == pytest.approx(_solved_shares([(a, b, n) for a, b, n, _ in rows if a != b]), rel=1e-9)
    assert sum(got.values()) == pytest.approx(1)
