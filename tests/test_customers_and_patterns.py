"""Customer histories and purchase patterns against brute-force versions on small built rows."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyframe.operators import baskets, clusters, matching, sampling, stats
from tallyframe.plans import invoice_customers, invoice_mining
from tallyframe.sources.tables import INVOICE_LINE_COLUMNS, invoice_lines

FOLDERS = ("sf0.001", "odd")
LINE_SCHEMA = (
    "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
    "unit_price double, customer_id long, country string, file_name string"
)


@pytest.fixture(params=FOLDERS)
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def _purchases(spark, folder):
    """(customer, day, row) of every line of a known customer that buys something at a known time."""
    for r in invoice_lines(spark, folder).where("customer_id IS NOT NULL AND quantity > 0").collect():
        try:
            yield r.customer_id, dt.datetime.strptime(r.invoice_date or "", "%m/%d/%Y %H:%M").date(), r
        except ValueError:
            pass


def test_latest_sufficient_equals_a_nested_loop(spark):
    rnd = random.Random(5)
    start = dt.datetime(2022, 1, 1)

    def rows(n, amounts):
        # One customer holds half of the rows; times and amounts often tie, some values are null.
        return [
            (
                rnd.choice([1, 1, 1, 2, 3, None]),
                rnd.choice("ab"),
                rnd.choice([None, *(start + dt.timedelta(hours=rnd.randrange(40)) for _ in range(20))]),
                rnd.choice(amounts),
                f"i{rnd.randrange(30):02}",
            )
            for _ in range(n)
        ]

    asked, given = rows(150, [1, 2, 3, 7, 8, 2**31, None, 0, -4]), rows(400, [1, 2, 3, 4, 6, 7, 8, 9, 2**31, None, 0, -4])
    schema = "customer long, code string, ts timestamp, units long, no string"
    got = matching.latest_sufficient(
        spark.createDataFrame(asked, schema), spark.createDataFrame(given, schema), ["customer", "code"], "ts", "units", "no"
    )
    want = set()
    for c, s, t, u, _ in asked:
        if None in (c, t, u) or u < 1:
            continue
        fits = [(ts, no) for cc, ss, ts, uu, no in given if (cc, ss) == (c, s) and ts and uu and ts < t and uu >= u]
        if fits:
            latest = max(ts for ts, _ in fits)
            want.add((c, s, t, u, latest, min(no for ts, no in fits if ts == latest)))
    rows_out = [tuple(r) for r in got.collect()]
    assert len(rows_out) == len(set(rows_out)) and set(rows_out) == want and want


def test_latest_sufficient_spreads_a_hot_customer(spark):
    lines = spark.range(4000).select(
        F.lit(1).alias("customer"), F.timestamp_seconds(F.col("id") * 60).alias("ts"), F.lit(4).alias("units"), F.col("id").cast("string").alias("no")
    )
    conf, name = spark.conf, "spark.sql.adaptive.coalescePartitions.enabled"
    before = conf.get(name)
    conf.set(name, "false")
    try:
        found = matching.latest_sufficient(lines.where("units = 4"), lines, ["customer"], "ts", "units", "no")
        tasks = found.select(F.spark_partition_id()).distinct().count()
        assert found.where("cast(found_label AS long) * 60 = unix_seconds(ts) - 60").count() == 3999
    finally:
        conf.set(name, before)
    assert tasks > 1


def test_pair_rules_equal_a_count_of_all_pairs(spark):
    rnd = random.Random(6)
    rows = [(b, f"i{int(rnd.paretovariate(0.7))}") for b in range(200) for _ in range(rnd.randrange(1, 9))]
    # One basket holds every item, and more frequent ones than a single task pairs up.
    rows += [(1000, f"i{k}") for k in range(1, 400)] + [(b, f"w{k}") for b in (1001, 1002, 1003) for k in range(300)]
    rows += [(None, "i1"), (5, None)] + rows[:50]
    share = Decimal("0.01")
    got = {(r.item, r.other_item): r for r in baskets.pair_rules(spark.createDataFrame(rows, "b long, i string"), "b", "i", share).collect()}
    held = defaultdict(set)
    for b, i in rows:
        if b is not None and i is not None:
            held[b].add(i)
    single = Counter(i for items in held.values() for i in items)
    pairs = Counter(p for items in held.values() for p in permutations(items, 2))
    want = {p: n for p, n in pairs.items() if n >= share * len(held)}
    assert {p: r.basket_count for p, r in got.items()} == want and ("w0", "w1") in want
    for (a, b), r in list(got.items())[:500]:
        assert r.support == pytest.approx(want[a, b] / len(held))
        assert r.confidence == pytest.approx(want[a, b] / single[a])
        assert r.lift == pytest.approx(want[a, b] * len(held) / single[a] / single[b])


def _spread(points, labels):
    return sum(((points[labels == k] - points[labels == k].mean(axis=0)) ** 2).sum() for k in set(labels.tolist()))


def _lloyd(points, groups, rng):
    centres = points[rng.choice(len(points), groups, replace=False)]
    for _ in range(60):
        labels = ((points[:, None] - centres) ** 2).sum(axis=2).argmin(axis=1)
        centres = np.array([points[labels == k].mean(axis=0) if (labels == k).any() else centres[k] for k in range(groups)])
    return labels


def test_segments_are_near_the_best_grouping(spark, folder):
    rows = invoice_customers.customer_segments(spark, folder).collect()
    figures = np.log1p(np.array([[r.recency_days, r.invoice_count, r.total_spend] for r in rows], float))
    points = (figures - figures.mean(axis=0)) / figures.std(axis=0)
    rng = np.random.default_rng(1)
    best = min(_spread(points, _lloyd(points, 5, rng)) for _ in range(40))
    assert _spread(points, np.array([r.segment for r in rows])) <= 1.2 * best
    assert {r.segment for r in rows} <= set(range(5)) and len({r.customer_id for r in rows}) == len(rows)


def test_segment_figures_equal_a_plain_count(spark, folder):
    unique = {tuple(r): (c, day) for c, day, r in _purchases(spark, folder) if r.unit_price > 0}
    last = max(day for _, day in unique.values())
    days, invoices, spend = defaultdict(list), defaultdict(set), defaultdict(float)
    for row, (customer, day) in unique.items():
        days[customer].append(day)
        invoices[customer].add(row[0])
        spend[customer] += row[3] * row[5]
    got = {r.customer_id: r for r in invoice_customers.customer_figures(invoice_lines(spark, folder)).collect()}
    assert set(got) == set(days)
    for c, r in got.items():
        assert (r.recency_days, r.invoice_count) == ((last - max(days[c])).days, len(invoices[c]))
        assert r.total_spend == pytest.approx(spend[c])


def test_groups_of_constant_and_of_no_rows(spark):
    same = spark.createDataFrame([(k, 1.0, float(k % 2)) for k in range(20)], "id long, a double, b double")
    scaled = clusters.standardised(same, ["a", "b"])
    assert {tuple(r)[1:] for r in scaled.collect()} == {(0.0, -1.0), (0.0, 1.0)}
    grouped = clusters.nearest_groups(scaled, ["a", "b"], 5, "g").collect()
    assert len({(r.b, r.g) for r in grouped}) == 2
    assert clusters.nearest_groups(scaled.where("id < 0"), ["a", "b"], 5, "g").count() == 0


def test_month_overlap_is_within_its_bound(spark, folder):
    active = defaultdict(set)
    for customer, day, _ in _purchases(spark, folder):
        active[day.replace(day=1)].add(customer)
    got = {(r.month, r.later_month): r for r in invoice_customers.customer_month_overlap(spark, folder).collect()}
    assert set(got) == {(a, b) for a in active for b in active if a < b}
    for (a, b), r in got.items():
        either = len(active[a] | active[b])
        assert abs(r.all_customers - either) <= 0.1 * either and abs(r.common_customers - len(active[a] & active[b])) <= 0.1 * either


def test_span_quartiles_are_within_their_rank_bound(spark, folder):
    prices = defaultdict(list)
    for r in invoice_lines(spark, folder).collect():
        try:
            prices[dt.datetime.strptime(r.invoice_date or "", "%m/%d/%Y %H:%M").date().replace(day=1)].append(r.unit_price)
        except ValueError:
            pass
    got = {(r.from_month, r.to_month): r for r in invoice_mining.price_span_quantiles(spark, folder).collect()}
    assert set(got) == {(a, b) for a in prices for b in prices if a <= b}
    for (a, b), r in got.items():
        held = np.sort(np.concatenate([p for m, p in prices.items() if a <= m <= b]))
        assert r.line_count == len(held)
        for value, q in ((r.lower_quartile, 0.25), (r.median, 0.5), (r.upper_quartile, 0.75)):
            low, high = np.searchsorted(held, value, "left") + 1, np.searchsorted(held, value, "right")
            slack = 0.05 * len(held) + 1
            assert value in held and low - slack <= q * len(held) <= high + slack


def test_country_sample_has_its_size_and_ignores_the_layout(spark, folder):
    lines = invoice_lines(spark, folder)
    source = Counter(tuple(r) for r in lines.collect())
    got = Counter(tuple(r) for r in invoice_mining.country_line_sample(spark, folder).collect())
    assert not got - source
    sizes, drawn = Counter(), Counter()
    at = INVOICE_LINE_COLUMNS.index("country")
    for bag, total in ((source, sizes), (got, drawn)):
        for row, n in bag.items():
            total[row[at]] += n
    assert drawn == {c: min(100, n) for c, n in sizes.items()}
    mixed = sampling.sample_per_group(lines.repartition(13).orderBy(F.rand(2)), "country", 100, 9840099767)
    assert Counter(tuple(r) for r in mixed.collect()) == got


def test_sample_of_a_row_repeated_very_often(spark):
    rows = spark.range(30_000).select(F.lit("x").alias("g"), F.when(F.col("id") < 10_000, F.col("id")).alias("v"))
    got = sampling.sample_per_group(rows, "g", 3000, 1)
    # Two thirds of the rows are one row, and so are about two thirds of the sample.
    assert got.count() == 3000 and abs(got.where("v IS NULL").count() - 2000) < 150


def test_frequent_values_count_nulls_and_empty_texts(spark):
    rows = [(None, 1)] * 30 + [("", 2)] * 20 + [("a", 3)] * 10 + [(f"r{k}", k) for k in range(40)]
    got = {tuple(r) for r in stats.frequent_values(spark.createDataFrame(rows, "s string, n int"), ["s", "n"], Decimal("0.1")).collect()}
    assert got == {("s", None, 30, 0.3), ("s", "", 20, 0.2), ("n", "1", 31, 0.31), ("n", "2", 21, 0.21), ("n", "3", 11, 0.11)}


def test_queries_on_a_table_without_rows(spark, tmp_path):
    spark.createDataFrame([], LINE_SCHEMA).write.parquet(f"{tmp_path}/invoice_lines.parquet")
    for module in (invoice_customers, invoice_mining):
        for name in ("cancellation_origins", "customer_cohort_retention", "customer_segments", "customer_month_overlap",
                     "stock_pair_rules", "invoice_frequent_values", "country_line_sample", "price_span_quantiles"):
            if hasattr(module, name):
                assert getattr(module, name)(spark, str(tmp_path)).count() == 0
