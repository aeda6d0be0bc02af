"""Column functions on small literal rows, with ANSI mode both on and off."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tallyframe.functions import dates, json as jsonf, nested, numeric, text, udfs


@pytest.fixture(params=["true", "false"])
def ansi(spark, request):
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield request.param
    spark.conf.set("spark.sql.ansi.enabled", before)


def one(spark, rows, schema, *cols):
    return spark.createDataFrame(rows, schema).select(*cols).collect()


def test_rounding_halves(spark, ansi):
    got = one(spark, [(2.5,), (-2.5,), (3.5,)], "x double", numeric.round_half_up("x"), numeric.round_half_even("x"))
    assert [tuple(r) for r in got] == [(3.0, 2.0), (-3.0, -2.0), (4.0, 4.0)]


def test_padding_cuts_long_text(spark, ansi):
    got = one(spark, [("HELLO",), ("É",), (None,)], "s string", text.pad_left("s", 3), text.pad_right("s", 10))
    assert [tuple(r) for r in got] == [("HEL", "HELLO     "), ("  É", "É         "), (None, None)]


def test_trim_keeps_tabs(spark, ansi):
    got = one(spark, [("  a\t ",)], "s string", *text.trimmed_forms("s"))
    assert tuple(got[0]) == ("a\t ", "  a\t", "a\t")


def test_translate_first_mapping_wins(spark, ansi):
    got = one(spark, [("LITTLE ÉTÉ let",)], "s string", text.translate_chars("s", text.LEET_FROM, text.LEET_TO))
    assert got[0][0] == "1I7713 É7É let"


def test_colour_words(spark, ansi):
    rows = [("REDCURRANT red WHITE",), ("plain",), (None,)]
    got = one(
        spark,
        rows,
        "s string",
        text.replace_words("s", text.COLOUR_WORDS, "COLOR"),
        text.first_word_found("s", text.COLOUR_WORDS),
        text.contains_any("s", ["BLACK", "WHITE"]),
        *text.keyword_flags("s", ["white", "red"]),
    )
    assert tuple(got[0]) == ("COLORCURRANT red COLOR", "RED", True, True, True)
    assert tuple(got[1]) == ("plain", "", False, False, False)
    assert tuple(got[2]) == (None, None, None, None, None)


def test_case_forms(spark, ansi):
    got = one(spark, [("hello-world  ÉCOLE",)], "s string", *text.word_case_forms("s"))
    assert tuple(got[0]) == ("Hello-world  École", "hello-world  école", "HELLO-WORLD  ÉCOLE")


def test_dates(spark, ansi):
    rows = [("6/12/2011 13:17",), ("2022-05-01 10:00:00",), ("2/30/2022 1:00",), ("12/1/2022 24:00",), (None,)]
    got = one(spark, rows, "s string", dates.parse_invoice_time("s"), dates.invoice_day("s"))
    assert tuple(got[0]) == (dt.datetime(2011, 6, 12, 13, 17), dt.date(2011, 6, 12))
    assert all(tuple(r) == (None, None) for r in got[1:])


def test_date_patterns_and_arithmetic(spark, ansi):
    got = one(
        spark,
        [("2024-03-02", "2024-29-02")],
        "a string, b string",
        dates.parse_date("a", "yyyy-dd-MM"),
        dates.parse_date("b"),
        dates.parse_date("b", "yyyy-dd-MM"),
        dates.months_between(F.lit(dt.date(2024, 2, 29)), dt.date(2024, 4, 30)),
        dates.days_between(dates.shift_days(F.lit(dt.date(2020, 3, 1)), -7), F.lit(dt.date(2020, 3, 1))),
    )
    assert tuple(got[0]) == (dt.date(2024, 2, 3), None, dt.date(2024, 2, 29), -2.0, -7)


def test_file_day_text(spark, ansi):
    got = one(spark, [("by-day/2021-03-11.csv",), ("notes.txt",)], "f string", dates.file_day_text("f"))
    assert [r[0] for r in got] == ["2021-03-11", None]


def test_arrays_and_maps_are_null_safe(spark, ansi):
    rows = [("a  b ",), ("",), (None,)]
    got = one(
        spark,
        rows,
        "s string",
        nested.split_words("s"),
        nested.element(nested.split_words("s"), 9),
        nested.element_count(nested.split_words("s")),
        nested.lookup(nested.one_entry_map("s", F.lit("v")), "POSTAGE"),
        nested.one_entry_map("s", F.lit("v")),
    )
    assert tuple(got[0]) == (["a", "", "b", ""], None, 4, None, {"a  b ": "v"})
    assert tuple(got[1]) == ([""], None, 1, None, {"": "v"})
    assert tuple(got[2]) == (None, None, None, None, None)


def test_json_paths(spark, ansi):
    rows = [
        ('{"count": 3, "legs" : {"stops" : ["Malta", "Chad"]}}',),
        ('{"legs": 1',),
        ("",),
        ('{"a":1} x',),
        ('\t{"legs": {"stops": [1, 5]}}\r',),
        ('{"legs": 1} {"legs": 2}',),
    ]
    got = one(spark, rows, "s string", jsonf.path_text("s", "$.legs.stops[1]"), jsonf.is_json_object("s"))
    assert [tuple(r) for r in got] == [
        ("Chad", True), (None, False), (None, False), (None, False), ("5", True), (None, False)
    ]


def test_cube_udf(spark, ansi):
    got = one(spark, [(0,), (1,), (2,), (3,), (4,), (-2,), (None,)], "n int", udfs.cube("n"))
    assert [r[0] for r in got] == [0.0, 1.0, 8.0, 27.0, 64.0, -8.0, None]
    assert udfs.power3(2) == 8.0 and udfs.power3(None) is None


def test_registered_udf_in_sql(spark):
    udfs.register_power3(spark, "power3py")
    assert spark.range(5).selectExpr("power3py(id) AS c").collect()[3].c == 27.0


def test_integer_reading(spark, ansi):
    got = one(spark, [("100000043",), ("C100000043",), (None,)], "s string", numeric.as_integer("s"))
    assert [r[0] for r in got] == [100000043, None, None]


def test_only_strict_json_is_an_object(spark):
    # Lines made up for this test: single quotes, a second value, a missing end.
    wrong = ["{'count':3}", """{"a":1,"b":'x'}""", """{"a":{"b":'c'}}""", '{"a":1} {"b":2}', '{"a":1', ""]
    right = ["{}", """{"a":"it's"}""", '{"a":[1,2],"c":null,"d":1.50}']
    rows = spark.createDataFrame([(x,) for x in wrong + right], "line string")
    found = {r[0]: r[1] for r in rows.select("line", jsonf.is_json_object("line")).collect()}
    assert found == {x: False for x in wrong} | {x: True for x in right}


def test_members_keep_number_text_and_repeated_names(spark):
    lines = {
        '{"count":1.50,"x":1,"x":2}': ("number", "1.50"),
        '{"count":1e2}': ("number", "1e2"),
        '{"count":6,"count":5}': ("number", "5"),
        '{"count":"a\\"#","n":-0}': ("string", 'a"#'),
        '{"count":""}': ("string", ""),
        '{"count":null}': ("null", None),
        '{"count":true}': ("boolean", "true"),
        '{"count":{"a":[1,"#2"]}}': ("object", '{"a":[1,"#2"]}'),
        '{"Count":5,"a":{"count":5}}': None,
        '{"count":01}': None,
        '{"count":5},{"count":6}': None,
        '{"count":NaN}': None,
        '{5:1,"count":5}': None,
        "{'count':5}": None,
        '{"count":5': None,
        "null": None,
        "": None,
    }
    rows = spark.createDataFrame([(t,) for t in lines], "s string").select("s", jsonf.object_members("s").alias("m"))
    got = {r[0]: r[1] and tuple(r[1])[1:] for r in rows.select("s", jsonf.member("m", "count")).collect()}
    assert got == lines
    long = '{"a":"' + 'x\\"' * 200_000 + '"}'
    text = spark.createDataFrame([(long,)], "s string").select(jsonf.object_members("s").alias("m"))
    assert text.select(F.length(jsonf.member("m", "a")["text"])).first()[0] == 400_000
