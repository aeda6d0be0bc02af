"""Physical plans: filters and column pruning reach the Parquet scan, Python stays out of the
hot path, and partition-local operators do not shuffle."""

from __future__ import annotations

import re

import pytest

from tallyframe.plans import flights, invoice_dates, invoice_nested, invoice_nulls, invoice_text, invoice_windows
from tests.catalog import queries_with_sql


def plan(df) -> str:
    """The physical plan as text, with scan details (pushed filters, read schema) in full."""
    conf = df.sparkSession.conf
    before = conf.get("spark.sql.maxMetadataStringLength")
    conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        conf.set("spark.sql.maxMetadataStringLength", before)


def test_filter_is_pushed_to_the_scan(spark, data_root):
    p = plan(invoice_text.invoice_number_filter(spark, f"{data_root}/sf0.001"))
    assert "EqualTo(invoice_no,100000043)" in p


def test_flight_filters_are_pushed(spark, data_root):
    p = plan(flights.flight_low_count_filter(spark, f"{data_root}/sf0.001"))
    assert "LessThan(count,2)" in p and "Not(EqualTo(origin_country_name,Croatia))" in p


def test_only_needed_columns_are_read(spark, data_root):
    p = plan(invoice_text.description_case_forms(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<description:string>" in p


@pytest.mark.parametrize("name,query,sql", queries_with_sql(), ids=[c[0] for c in queries_with_sql()])
def test_no_python_evaluation_outside_udf_queries(spark, data_root, name, query, sql):
    p = plan(query(spark, f"{data_root}/sf0.001"))
    python_nodes = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas")
    if name == "quantity_cube_udf":
        assert "ArrowEvalPython" in p
    else:
        assert not any(n in p for n in python_nodes)


def test_sort_within_partitions_does_not_shuffle(spark, data_root):
    assert "Exchange" not in plan(flights.flight_sort_within_partitions(spark, f"{data_root}/sf0.001"))


def test_repartition_then_merge_has_one_exchange_before_coalesce(spark, data_root):
    p = plan(flights.flight_repartition_by_dest(spark, f"{data_root}/sf0.001"))
    assert "hashpartitioning(dest_country_name" in p and "Coalesce 2" in p


def test_running_max_spreads_groups_by_slice(spark, data_root):
    p = plan(invoice_windows.customer_running_max_quantity(spark, f"{data_root}/sf0.001"))
    assert re.search(r"hashpartitioning\(customer_id#\d+L?, _slice", p)


def test_top_k_avoids_a_full_sort(spark, data_root):
    assert "TakeOrderedAndProject" in plan(flights.flight_top_routes(spark, f"{data_root}/sf0.001"))


# Row-by-row queries: each output row depends on one input row, so no data should move.
ROW_LEVEL = [
    (invoice_text, ["expensive_dot_lines", "price_above_250", "invoice_number_filter", "description_case_forms",
                    "description_trim_pad", "description_color_replace", "description_leet_translate",
                    "description_color_extract", "description_black_white", "color_keyword_flags",
                    "description_customer_coalesce", "line_value_power", "price_rounding"]),
    (flights, ["flight_within_country", "flight_low_count_filter", "flight_rows_append", "flight_route_export",
               "flight_json_fields", "flight_sample", "flight_random_split"]),
    (invoice_dates, ["invoice_date_parse", "invoice_date_shifts", "invoice_date_filter", "invoice_load_stamp"]),
    (invoice_nested, ["description_invoice_struct", "description_word_arrays", "description_word_rows",
                      "description_invoice_map", "description_map_entries", "invoice_json_roundtrip"]),
    (invoice_nulls, ["lines_drop_any_null", "lines_drop_all_null_subset", "lines_fill_value", "lines_fill_map",
                     "description_empty_replace"]),
]


@pytest.mark.parametrize("module,name", [(m, n) for m, names in ROW_LEVEL for n in names])
def test_row_level_queries_do_not_shuffle(spark, data_root, module, name):
    assert "Exchange" not in plan(getattr(module, name)(spark, f"{data_root}/sf0.001"))
