"""Operators on small built tables, checked against brute-force Window or Python versions."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyframe.operators import aggregates, cleaning, relational, sampling, stats, windows


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def lines(spark):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        # One hot customer holds half of the rows, with many ties and some null values.
        cust = 1 if i % 2 == 0 else rnd.choice([2, 3, 4, None])
        day = rnd.choice(["d1", "d2", None])
        qty = rnd.choice([1, 1, 2, 5, 12, -3, None])
        rows.append((cust, day, qty, rnd.randint(0, 50)))
    return spark.createDataFrame(rows, "customer_id long, day string, quantity int, t int")


def test_descending_ranks_equal_window_functions(lines):
    got = windows.descending_ranks(lines, ["customer_id", "day"], "quantity")
    w = Window.partitionBy("customer_id", "day").orderBy(F.desc("quantity"))
    want = lines.select(
        "*",
        F.rank().over(w).alias("rank"),
        F.dense_rank().over(w).alias("dense_rank"),
        F.max("quantity").over(Window.partitionBy("customer_id", "day")).alias("max"),
    )
    assert _bag(got) == _bag(want)


def test_running_max_equals_window(spark, lines):
    known = lines.where("customer_id IS NOT NULL AND quantity IS NOT NULL")
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    try:
        got = windows.running_max(known, ["customer_id"], ["t", "day", "quantity"], "quantity", "run")
        w = Window.partitionBy("customer_id").orderBy("t", "day", "quantity")
        want = known.withColumn("run", F.max("quantity").over(w))
        assert _bag(got) == _bag(want)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)


def test_split_labels_cover_every_row_once(spark):
    df = spark.range(4000)
    split = sampling.split_labels(df, [1, 3], seed=11)
    counts = Counter(r.split for r in split.collect())
    assert sum(counts.values()) == 4000 and set(counts) == {0, 1}
    assert abs(counts[0] - 1000) < 130
    with pytest.raises(ValueError):
        sampling.split_labels(df, [0, 0], seed=1)


def test_append_rows_by_position(spark):
    df = spark.createDataFrame([("a", "b", 1, "f")], "d string, o string, c long, f string")
    out = relational.append_rows(df, [("x", "y", 5), ("x", "y", 5)])
    assert sorted(tuple(r) for r in out.collect()) == [("a", "b", 1, "f"), ("x", "y", 5, None), ("x", "y", 5, None)]


def test_sorted_rows_with_hot_key(spark):
    rows = [(1, i % 3) for i in range(500)] + [(0, 9), (None, 1)]
    df = spark.createDataFrame(rows, "k int, v int")
    out = [tuple(r) for r in relational.sorted_rows(df, F.col("k").asc_nulls_first()).collect()]
    assert [r[0] for r in out] == [None, 0] + [1] * 500
    assert Counter(out) == Counter(rows)
    conf = spark.conf
    before = conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        spread = relational.sorted_rows(df.repartition(4), F.col("k").asc_nulls_first())
        parts = spread.where("k = 1").select(F.spark_partition_id()).distinct().count()
    finally:
        conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    # The common key is split over several range partitions, not sent to one task.
    assert parts > 1


def test_rollup_tells_subtotals_from_null_keys(spark):
    df = spark.createDataFrame([("d1", None, 2), ("d1", "A", 3), (None, "A", 4)], "date string, country string, q int")
    got = {tuple(r) for r in aggregates.rollup_totals(df, ["date", "country"], "q", "t").collect()}
    assert ("d1", None, 0, 2) in got and ("d1", None, 1, 5) in got and (None, None, 3, 9) in got
    assert (None, "A", 0, 4) in got and (None, None, 1, 4) in got


def test_pivot_absent_value_gives_null_column(spark):
    df = spark.createDataFrame([("d1", "A", 2), ("d2", "B", 3)], "date string, country string, q int")
    got = {tuple(r) for r in aggregates.pivot_sums(df, "date", "country", {"A": "a", "Z": "z"}, "q").collect()}
    assert got == {("d1", 2, None), ("d2", None, None)}


def test_pair_statistics_null_when_undefined(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (None, 1.0)], "x double, y double")
    corr, cs, cp = df.agg(*aggregates.pair_statistics(F.col("x"), F.col("y"), "s")).collect()[0]
    assert corr is None and cs == 0.0 and cp == 0.0
    single = spark.createDataFrame([(1.0, 2.0)], "x double, y double")
    corr, cs, cp = single.agg(*aggregates.pair_statistics(F.col("x"), F.col("y"), "s")).collect()[0]
    assert corr is None and cs is None and cp == 0.0


def test_moments_null_for_constant_input(spark):
    df = spark.createDataFrame([(3,), (3,)], "q int")
    r = df.agg(*aggregates.spread_and_shape("q")).collect()[0]
    assert r.var_pop == 0.0 and r.skewness is None and r.kurtosis is None


def test_describe_numeric_on_empty_column(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 3.0)], "a double, b double")
    got = {r.summary: (r.a, r.b) for r in stats.describe_numeric(df, ["a", "b"]).collect()}
    assert got["count"] == (0.0, 2.0) and got["mean"] == (None, 2.0) and got["max"] == (None, 3.0)


def test_crosstab_labels_nulls(spark):
    df = spark.createDataFrame([("a", 1), ("a", 1), (None, 2), ("b", None)], "s string, q int")
    got = {r[0]: r.asDict() for r in stats.crosstab(df, "s", "q").collect()}
    assert got["a"]["1"] == 2 and got["null"]["2"] == 1 and got["b"]["null"] == 1 and got["b"]["1"] == 0


def test_crosstab_and_pair_counts_have_no_limit(spark):
    rows = spark.range(12_000).withColumn("s", F.lit("x"))
    assert len(stats.crosstab(rows.where("id < 300"), "s", "id").columns) == 301
    assert stats.pair_counts(rows, "s", "id").agg(F.count("id"), F.sum("pairs")).first() == (12_000, 12_000)


def test_running_max_does_not_depend_on_the_plan(spark):
    rnd = random.Random(8)
    rows = [(rnd.randrange(5), k, rnd.randrange(10_000), "more") for k in range(5000)]
    df = spark.createDataFrame(rows, "customer_id long, t long, quantity int, extra string").repartition(8)
    want = df.withColumn("run", F.max("quantity").over(Window.partitionBy("customer_id").orderBy("t")))
    names = ["spark.sql.exchange.reuse", "spark.sql.adaptive.coalescePartitions.enabled"]
    before = [spark.conf.get(name) for name in names]
    try:
        for name in names:
            spark.conf.set(name, "false")
        assert _bag(windows.running_max(df, ["customer_id"], ["t"], "quantity", "run")) == _bag(want)
    finally:
        for name, value in zip(names, before):
            spark.conf.set(name, value)


def test_cleaning_keeps_empty_strings_and_nan_counts_missing(spark):
    df = spark.createDataFrame([("", 1.0), (None, 2.0), ("x", float("nan"))], "d string, p double")
    assert {tuple(r) for r in cleaning.drop_incomplete(df).collect()} == {("", 1.0)}
    filled = cleaning.fill_per_column(df, {"d": "No Value"})
    assert sorted(r.d for r in filled.collect()) == ["", "No Value", "x"]
    replaced = cleaning.replace_values(df, [""], ["UNKNOWN"], ["d"])
    assert sorted((r.d or "-") for r in replaced.collect()) == ["-", "UNKNOWN", "x"]


def test_distinct_rows_treat_nulls_as_equal(spark):
    df = spark.createDataFrame([(None, 1), (None, 1), ("a", 1), ("A", 1)], "d string, q int")
    assert cleaning.distinct_rows(df).count() == 3


def test_keyed_sample_ignores_layout(spark):
    df = spark.range(5000).withColumn("k", F.col("id") % 997)
    once = {r.id for r in sampling.keyed_sample(df, 0.3, 42, ["id"]).collect()}
    shuffled = {r.id for r in sampling.keyed_sample(df.repartition(7).orderBy(F.rand(3)), 0.3, 42, ["id"]).collect()}
    assert once == shuffled and abs(len(once) - 1500) < 150
    labels = sampling.keyed_split_labels(df, [1, 1], 5, ["k"]).groupBy("k").agg(F.count_distinct("split").alias("n"))
    assert labels.where("n > 1").count() == 0


def test_aggregate_map_names_each_result(spark):
    df = spark.createDataFrame([("a", 1), ("a", 3), ("b", 5)], "k string, quantity int")
    out = aggregates.aggregate_map(df, ["k"], {"quantity": ["avg", "stddev_pop", "max"]})
    assert out.columns == ["k", "avg_quantity", "stddev_pop_quantity", "max_quantity"]
    assert {tuple(r) for r in out.collect()} == {("a", 2.0, 1.0, 3), ("b", 5.0, 0.0, 5)}


def test_running_max_spreads_a_hot_group_over_tasks(spark):
    rnd = random.Random(3)
    # One customer holds a third of the rows.
    rows = [(0 if i % 3 == 0 else rnd.randint(1, 50), i, rnd.randint(-5, 40)) for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id long, t long, quantity int")
    conf = spark.conf
    before = conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = windows.running_max(df, ["customer_id"], ["t"], "quantity", "run")
        hot_parts = out.where("customer_id = 0").select(F.spark_partition_id()).distinct().count()
        want = df.withColumn("run", F.max("quantity").over(Window.partitionBy("customer_id").orderBy("t")))
        assert _bag(out) == _bag(want)
    finally:
        conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert hot_parts > 1


def test_descending_ranks_spread_a_hot_group_over_tasks(spark):
    rnd = random.Random(4)
    # One (customer, day) group holds a third of the rows.
    rows = [((0, "d0") if i % 3 == 0 else (rnd.randint(1, 50), "d1")) + (rnd.randint(-5, 40),) for i in range(6000)]
    df = spark.createDataFrame(rows, "customer_id long, day string, quantity int").repartition(8)
    conf = spark.conf
    before = conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = windows.descending_ranks(df, ["customer_id", "day"], "quantity")
        hot_parts = out.where("customer_id = 0").select(F.spark_partition_id()).distinct().count()
    finally:
        conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    assert hot_parts > 1


def test_distinct_rows_deal_rows_before_they_look_for_copies(spark):
    rows = [("a", k % 500, 0.0 if k % 2 else -0.0, None) for k in range(4000)] + [(None, None, float("nan"), "x")] * 3
    df = spark.createDataFrame(rows, "invoice string, line int, price double, note string")
    for together in ([], ["invoice"]):
        found = cleaning.distinct_rows(df, together)
        assert found.columns == df.columns and found.count() == df.distinct().count() == 501
        plan = found._jdf.queryExecution().executedPlan().toString()
        # Nothing is aggregated below the one exchange.
        assert plan.count("Exchange hashpartitioning") == 1
        assert "HashAggregate" not in plan[plan.index("Exchange hashpartitioning") :]
    # One very common value of the columns kept together still spreads.
    places = df.where("invoice = 'a'").select(F.pmod(F.xxhash64(*df.columns), F.lit(cleaning.PLACES)).alias("place"))
    assert places.distinct().count() == cleaning.PLACES
