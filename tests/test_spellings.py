"""The same query written with column objects, SQL text and a session view gives the same rows."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.errors import PySparkValueError
from pyspark.sql import Row
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tallyframe.operators import layout
from tallyframe.plans import flights, invoice_text
from tallyframe.sources.tables import flight_summary, invoice_lines


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_filter_spellings_agree(spark, data_root):
    routes = flight_summary(spark, f"{data_root}/odd")
    by_text = routes.where("count < 2").where("origin_country_name != 'Croatia'")
    by_column = routes.where(F.col("count") < 2).where(F.col("origin_country_name") != "Croatia")
    routes.createOrReplaceTempView("routes_for_spelling_test")
    by_sql = spark.sql(
        "SELECT * FROM routes_for_spelling_test WHERE count < 2 AND origin_country_name <> 'Croatia'"
    )
    want = _bag(flights.flight_low_count_filter(spark, f"{data_root}/odd"))
    assert _bag(by_text) == _bag(by_column) == _bag(by_sql) == want


def test_flag_spellings_agree(spark, data_root):
    lines = invoice_lines(spark, f"{data_root}/odd")
    by_text = lines.where("stock_code in ('DOT')").where("unit_price > 600 OR instr(description, 'POSTAGE') >= 1")
    want = _bag(invoice_text.expensive_dot_lines(spark, f"{data_root}/odd").drop("is_expensive"))
    assert _bag(by_text) == want


def test_table_from_rows_keeps_declared_schema(spark):
    schema = StructType(
        [
            StructField("dest_country_name", StringType(), True),
            StructField("origin_country_name", StringType(), True),
            StructField("count", LongType(), False, metadata={"unit": "flights"}),
        ]
    )
    df = spark.createDataFrame([Row("Malta", None, 12)], schema)
    assert df.schema == schema
    assert df.collect() == [Row(dest_country_name="Malta", origin_country_name=None, count=12)]
    with pytest.raises(PySparkValueError):
        spark.createDataFrame([Row("Malta", "Chad", None)], schema)


def test_materialised_is_released(spark):
    df = spark.range(100)
    with layout.materialised(df) as kept:
        assert kept.count() == 100 and kept.is_cached
    assert not df.is_cached
