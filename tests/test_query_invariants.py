"""Queries whose result is approximate, random or layout-dependent: check what they promise."""

from __future__ import annotations

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.plans import flights, invoice_dates, invoice_layout, invoice_nulls, invoice_stats
from tallyframe.sources.tables import flight_summary, invoice_lines

FOLDERS = ("sf0.001", "odd")


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_approx_median_rank_bound(spark, folder):
    median = invoice_stats.unit_price_approx_median(spark, folder).collect()[0][0]
    prices = invoice_lines(spark, folder).where(F.col("unit_price").isNotNull())
    n = prices.count()
    below = prices.where(F.col("unit_price") < median).count()
    at_most = prices.where(F.col("unit_price") <= median).count()
    # Some rank of the returned value lies within 0.05 n of 0.5 n.
    assert below - 0.05 * n <= 0.5 * n <= at_most + 0.05 * n


def test_approx_distinct_within_three_deviations(spark, folder):
    estimate = invoice_stats.stock_code_approx_distinct(spark, folder).collect()[0][0]
    exact = invoice_lines(spark, folder).select("stock_code").where(F.col("stock_code").isNotNull()).distinct().count()
    assert abs(estimate - exact) <= 0.3 * exact


def test_frequent_items_hold_every_heavy_hitter(spark, folder):
    row = invoice_stats.frequent_codes_quantities(spark, folder).collect()[0]
    lines = invoice_lines(spark, folder)
    n = lines.count()
    for column, items in (("stock_code", row.stock_code_items), ("quantity", row.quantity_items)):
        heavy = {r[0] for r in lines.groupBy(column).count().where(F.col("count") > 0.01 * n).collect()}
        assert heavy <= set(items)
        assert len(items) == len(set(items))


def test_crosstab_matches_pair_counts(spark, folder):
    table = invoice_stats.stock_quantity_crosstab(spark, folder)
    assert table.columns[0] == "stock_code_quantity"
    pairs = Counter(
        (r.stock_code if r.stock_code is not None else "null", str(r.quantity) if r.quantity is not None else "null")
        for r in invoice_lines(spark, folder).select("stock_code", "quantity").collect()
    )
    seen = Counter()
    for r in table.collect():
        d = r.asDict()
        code = d.pop("stock_code_quantity")
        for q, n in d.items():
            if n:
                seen[(code, q)] = n
    assert seen == pairs


def test_partition_profile_is_even_and_complete(spark, folder):
    rows = invoice_layout.invoice_partition_profile(spark, folder).collect()
    n = invoice_lines(spark, folder).count()
    assert sum(r.row_count for r in rows) == n
    assert len(rows) == min(5, n)
    assert all(0 <= r.partition_id <= 4 for r in rows)
    assert max(r.row_count for r in rows) <= 2 * n / 5 + 1


def test_row_ids_are_unique_and_rows_unchanged(spark, folder):
    df = invoice_layout.invoice_row_ids(spark, folder)
    ids = [r.row_id for r in df.select("row_id").collect()]
    assert len(ids) == len(set(ids)) and min(ids) >= 0
    assert _rows(df.drop("row_id")) == _rows(invoice_lines(spark, folder))


def test_limit_takes_five_input_rows(spark, folder):
    taken = _rows(flights.flight_limit_rows(spark, folder))
    source = _rows(flight_summary(spark, folder))
    assert sum(taken.values()) == min(5, sum(source.values()))
    assert all(source[r] >= c for r, c in taken.items())


def test_sample_size_and_repeatability(spark, folder):
    n = flight_summary(spark, folder).count()
    first = _rows(flights.flight_sample(spark, folder))
    assert abs(sum(first.values()) - 0.5 * n) <= 2 * math.sqrt(n)
    assert first == _rows(flights.flight_sample(spark, folder))
    source = _rows(flight_summary(spark, folder))
    assert all(source[r] >= c for r, c in first.items())


def test_random_split_partitions_the_rows(spark, folder):
    split = flights.flight_random_split(spark, folder)
    source = _rows(flight_summary(spark, folder))
    n = sum(source.values())
    assert _rows(split.drop("split")) == source
    part0 = split.where("split = 0").count()
    assert abs(part0 - 0.25 * n) <= 2 * math.sqrt(n)
    assert set(r.split for r in split.select("split").distinct().collect()) <= {0, 1}
    assert _rows(split) == _rows(flights.flight_random_split(spark, folder))


def test_sort_within_partitions_orders_each_partition(spark, folder):
    df = flights.flight_sort_within_partitions(spark, folder)
    tagged = df.withColumn("_p", F.spark_partition_id()).collect()
    by_part = {}
    for r in tagged:
        by_part.setdefault(r._p, []).append(r["count"])
    for counts in by_part.values():
        keys = [(c is not None, c if c is not None else 0) for c in counts]
        assert keys == sorted(keys)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def _is_sorted(keys):
    return all(a <= b for a, b in zip(keys, keys[1:]))


def test_sorted_routes_order(spark, folder):
    rows = flights.flight_sorted_routes(spark, folder).collect()
    keys = [(r["count"] is not None, r["count"] or 0, r.dest_country_name is not None, r.dest_country_name or "") for r in rows]
    assert _is_sorted(keys)
    assert len(rows) == flight_summary(spark, folder).count()


def test_sorted_mixed_order(spark, folder):
    rows = flights.flight_sorted_mixed(spark, folder).collect()
    keys = [(r["count"] is None, -(r["count"] or 0), r.dest_country_name is not None, r.dest_country_name or "") for r in rows]
    assert _is_sorted(keys)


def test_top_routes_order(spark, folder):
    rows = flights.flight_top_routes(spark, folder).collect()
    assert len(rows) == min(6, flight_summary(spark, folder).where("count IS NOT NULL").count())
    assert _is_sorted([-r["count"] for r in rows])


def test_lines_sorted_nulls_order(spark, folder):
    rows = invoice_nulls.lines_sorted_nulls(spark, folder).collect()
    keys = [
        (r.customer_id is None, -(r.customer_id or 0), r.description is not None, (r.description or "").encode("utf-8"))
        for r in rows
    ]
    assert _is_sorted(keys)


def test_repartition_by_dest_keeps_each_destination_together(spark, folder):
    rows = flights.flight_repartition_by_dest(spark, folder).collect()
    assert all(r.partition_count == 1 for r in rows)
    assert sum(r.row_count for r in rows) == flight_summary(spark, folder).count()


def test_load_stamp_is_one_value_per_query(spark, folder):
    df = invoice_dates.invoice_load_stamp(spark, folder)
    stamps = df.select("loaded_on", "loaded_at").distinct().collect()
    assert len(stamps) == 1
    assert df.count() == invoice_lines(spark, folder).count()
