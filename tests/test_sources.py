"""File sources on small made-up files: line numbering, CSV and JSON validity, streaming restarts."""

from __future__ import annotations

import csv
import datetime as dt
import re
import time
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tallyframe.sources import flight_json, invoice_csv, outcomes
from tallyframe.sources.lines import read_numbered_lines
from tallyframe.streaming import daily_totals, epochs, ingest

HEADER = invoice_csv.HEADER

# Made-up day-file lines covering the dirty cases: quoting, bad numbers, bad dates, stray text.
CSV_LINES = [
    "\ufeff" + HEADER,
    '1,10001,"BOX, LARGE",6,3/1/2021 8:24,2.5,116697.0,Germany',
    '1,10002,"12"" TALL CUP",-2,3/1/2021 8:24,3,,Germany\r',
    "1,10003,,1,3/1/2021 8:24,0.5,12.0,France",
    '1,10004,"",1,3/1/2021 8:24,0.5,12.0,France',
    "",
    HEADER,
    "2,10005,SHORT LINE,1,3/1/2021 8:24",
    '2,10006,"UNTERMINATED,1,3/1/2021 8:24,1.0,1.0,Spain',
    "2,10007,CUP,twelve,3/1/2021 8:24,1.0,1.0,Spain",
    "2,10008,CUP,1O,3/1/2021 8:24,1.0,1.0,Spain",
    "2,10009,CUP,3.5,3/1/2021 8:24,1.0,1.0,Spain",
    "2,10010,CUP, 6,3/1/2021 8:24,1.0,1.0,Spain",
    "2,10011,CUP,1,3/1/2021 8:24,N/A,1.0,Spain",
    '2,10012,CUP,1,3/1/2021 8:24,"1,25",1.0,Spain',
    "2,10013,CUP,1,3/1/2021 8:24,£2.10,1.0,Spain",
    "2,10014,CUP,1,3/1/2021 8:24,,1.0,Spain",
    "2,10015,CUP,1,13/1/2021 8:24,1.0,1.0,Spain",
    "2,10016,CUP,1,2021-03-01 08:24:00,1.0,1.0,Spain",
    "2,10017,CUP,1,3/1/2021 8:24,1.0,1.5,Spain",
    ",10018,CUP,1,3/1/2021 8:24,1.0,1.0,Spain",
    "2,10019,CUP,+4,12/31/2021 23:59,-1.25,77.00,Spain",
    "2,10019,CUP,+4,12/31/2021 23:59,-1.25,77.00,Spain",
    "   ",
    '3,10020,"' + "VERY LONG, ""QUOTED"" TEXT " * 4000 + '",1,3/1/2021 8:24,1.0,,Spain',
    '3,10021,"' + "UNTERMINATED LONG TEXT " * 4000 + ",1,3/1/2021 8:24,1.0,,Spain",
]


def _write(folder, name, lines):
    path = folder / name
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("".join(line + "\n" for line in lines).encode("utf-8"))


def _expected_csv(files):
    """Brute force: the validity rules applied with Python's csv module, line by line."""
    out = []
    for name, lines in files.items():
        for no, raw in enumerate(lines, 1):
            t = raw[:-1] if raw.endswith("\r") else raw
            t = t[1:] if t.startswith("\ufeff") else t
            if t.strip(" \t\x0b\f\r") == "" or t == HEADER:
                continue
            try:
                fields = next(csv.reader([t], strict=True))
            except csv.Error:
                continue
            if len(fields) != 8:
                continue
            inv, sc, desc, qty, date, price, cust, country = fields
            if not (inv and sc and date and country):
                continue
            if not re.fullmatch(r"[+-]?[0-9]+", qty):
                continue
            m = re.fullmatch(r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{2})", date)
            try:
                ts = dt.datetime(int(m[3]), int(m[1]), int(m[2]), int(m[4]), int(m[5])) if m else None
            except ValueError:
                ts = None
            if ts is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", price):
                continue
            if cust and not re.fullmatch(r"[+-]?[0-9]+(\.0*)?", cust):
                continue
            quoted_desc = re.match(r'^(?:"(?:[^"]|"")*"|[^,"]*),(?:"(?:[^"]|"")*"|[^,"]*),"', t) is not None
            out.append(
                (
                    inv,
                    sc,
                    desc if (desc or quoted_desc) else None,
                    int(qty),
                    ts,
                    float(price),
                    int(cust.split(".")[0]) if cust else None,
                    country,
                    name,
                    no,
                )
            )
    return Counter(out)


def test_csv_lines_typed_and_quarantined(spark, tmp_path):
    files = {"feed1/2021-03-01.csv": CSV_LINES, "feed2/2021-03-01.csv": CSV_LINES[:4]}
    for name, lines in files.items():
        _write(tmp_path / "src", name, lines)
    valid, quarantine = invoice_csv.read_invoice_csv(spark, f"{tmp_path}/src/*/*.csv")
    got = Counter(tuple(r) for r in valid.collect())
    assert got == _expected_csv(files)
    quarantined = {(r.file_name, r.line_no) for r in quarantine.collect()}
    assert ("feed1/2021-03-01.csv", 8) in quarantined and ("feed1/2021-03-01.csv", 9) in quarantined
    skipped = {("feed1/2021-03-01.csv", n) for n in (1, 6, 7, 24)} | {("feed2/2021-03-01.csv", 1)}
    assert ("feed1/2021-03-01.csv", 26) in quarantined and ("feed1/2021-03-01.csv", 25) not in quarantined
    assert not skipped & quarantined
    rows = {(r.file_name, r.line_no) for r in valid.collect()}
    assert len(rows | quarantined | skipped) == sum(len(v) for v in files.values())


def test_line_numbers_survive_block_splits(spark, tmp_path):
    lines = [f"line {i} " + "x" * (i % 17) for i in range(400)]
    _write(tmp_path / "src", "a/one.txt", lines)
    _write(tmp_path / "src", "b c+d%/two é.txt", lines[:33])
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "256")
    try:
        got = {(r.file_name, r.line_no): r.line for r in read_numbered_lines(spark, f"{tmp_path}/src/*/*.txt").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    want = {("a/one.txt", i + 1): t for i, t in enumerate(lines)}
    want.update({("b c+d%/two é.txt", i + 1): t for i, t in enumerate(lines[:33])})
    assert got == want


# Made-up summary-file lines: valid objects plus every kind of broken line.
JSON_LINES = [
    '{"DEST_COUNTRY_NAME":"United States","ORIGIN_COUNTRY_NAME":"Romania","count":15}',
    '{"ORIGIN_COUNTRY_NAME":"Croatia","DEST_COUNTRY_NAME":"United States","count":1}',
    '{ "DEST_COUNTRY_NAME" : "Aruba", "ORIGIN_COUNTRY_NAME" : "Sweden", "count" : 3 }',
    '{"DEST_COUNTRY_NAME":"Curaçao","ORIGIN_COUNTRY_NAME":"United States","count":0,"note":"seasonal"}',
    '{"DEST_COUNTRY_NAME":null,"ORIGIN_COUNTRY_NAME":"Norway","count":3}',
    '{"ORIGIN_COUNTRY_NAME":"Switzerland","count":4}',
    '{"DEST_COUNTRY_NAME":"United States","ORIGIN_COUNTRY_NAME":"Brazil"',
    '{"DEST_COUNTRY_NAME":"India","ORIGIN_COUNTRY_NAME":"United States","count":"820"}',
    '{"DEST_COUNTRY_NAME":"Peru","ORIGIN_COUNTRY_NAME":"United States","count":12.0}',
    '{"DEST_COUNTRY_NAME":"Peru","ORIGIN_COUNTRY_NAME":"United States","count":null}',
    '{"DEST_COUNTRY_NAME":5,"ORIGIN_COUNTRY_NAME":"United States","count":2}',
    '{"dest_country_name":"Chile","count":7}',
    '{"DEST_COUNTRY_NAME":"Chile","count":7} trailing',
    "[1, 2]",
    "",
    "   ",
    '{"DEST_COUNTRY_NAME":"United States","ORIGIN_COUNTRY_NAME":"Romania","count":15}',
    '{"DEST_COUNTRY_NAME":"Chile","count":7} {"DEST_COUNTRY_NAME":"Peru","count":8}',
    '{"DEST_COUNTRY_NAME":"Chile","count":7,"x":1,"x":2,"note":{"count":1.5}}',
    '{"DEST_COUNTRY_NAME":"Chile","count":99999999999999999999}',
]


def test_json_lines_validity(spark, tmp_path):
    _write(tmp_path / "src", "src00000001/2015-summary.json", JSON_LINES)
    valid, quarantine = flight_json.read_flight_json(spark, f"{tmp_path}/src/*/*-summary.json")
    got = sorted((r.line_no, r.dest_country_name, r.origin_country_name, r["count"], r.year) for r in valid.collect())
    assert got == [
        (1, "United States", "Romania", 15, 2015),
        (2, "United States", "Croatia", 1, 2015),
        (3, "Aruba", "Sweden", 3, 2015),
        (4, "Curaçao", "United States", 0, 2015),
        (5, None, "Norway", 3, 2015),
        (6, None, "Switzerland", 4, 2015),
        (12, None, None, 7, 2015),
        (17, "United States", "Romania", 15, 2015),
        (19, "Chile", None, 7, 2015),
    ]
    assert sorted(r.line_no for r in quarantine.collect()) == [7, 8, 9, 10, 11, 13, 14, 18, 20]
    assert valid.schema["count"].metadata == {"hello": "world"}


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


def test_one_write_keeps_valid_and_invalid_lines_apart(spark, tmp_path, monkeypatch):
    _write(tmp_path / "src", "feed1/2021-03-01.csv", CSV_LINES)
    _write(tmp_path / "src", "feed1/2021-03-02.csv", [HEADER])
    path = f"{tmp_path}/table"
    persisted = []
    monkeypatch.setattr("pyspark.sql.DataFrame.persist", lambda df, *a: persisted.append(df) or df)
    lines = invoice_csv.ingest_invoice_csv(spark, f"{tmp_path}/src/*/*.csv", path)
    valid, quarantine = invoice_csv.read_invoice_csv(spark, f"{tmp_path}/src/*/*.csv")
    assert _bag(lines) == _bag(valid) and not persisted
    assert _bag(invoice_csv.ingested_quarantine(spark.read.parquet(path))) == _bag(quarantine)
    assert (tmp_path / "table" / "outcome=valid" / "invoice_day=2021-03-01").is_dir()
    # Files without a data line make a table without rows.
    assert invoice_csv.ingest_invoice_csv(spark, f"{tmp_path}/src/*/2021-03-02.csv", f"{tmp_path}/none").count() == 0


def test_csv_stream_restarts_without_loss_or_repeats(spark, tmp_path):
    src, out = tmp_path / "src", tmp_path / "out"
    _write(src, "feed1/2021-03-01.csv", CSV_LINES)
    args = (spark, f"{src}/*/*.csv", f"{out}/table", f"{out}/checkpoint")

    def run():
        ingest.run_to_end(ingest.start_invoice_csv_ingest(*args, files_per_batch=1))

    run()
    _write(src, "feed1/2021-03-02.csv", CSV_LINES[:5])
    _write(src, "feed 2+%/2021-03-02.csv", CSV_LINES[:3])
    run()
    run()
    streamed, quarantined = ingest.read_invoice_lines(spark, f"{out}/table")
    batch, quarantine = invoice_csv.read_invoice_csv(spark, f"{src}/*/*.csv")
    assert _bag(streamed) == _bag(batch) and _bag(quarantined) == _bag(quarantine)


def test_json_stream_equals_the_batch_reader(spark, tmp_path):
    src, out = tmp_path / "src", tmp_path / "out"
    _write(src, "src00000001/2015-summary.json", JSON_LINES)
    _write(src, "src00000001/2016-summary.json", JSON_LINES[:4])
    ingest.run_to_end(ingest.start_flight_json_ingest(spark, f"{src}/*/*.json", f"{out}/table", f"{out}/checkpoint"))
    for got, want in zip(ingest.read_flight_routes(spark, f"{out}/table"), flight_json.read_flight_json(spark, f"{src}/*/*.json")):
        assert _bag(got) == _bag(want) and got.count()


def test_epochs_count_once_and_only_when_complete(spark, tmp_path):
    table = str(tmp_path / "table")
    epochs.prepare(spark, table)
    epochs.prepare(spark, table)

    def write(value):
        return lambda path: spark.createDataFrame([(value,)], "v int").write.parquet(path)

    def cut_short(path):
        write(9)(path)
        raise OSError("made up: the disk is full")

    epochs.publish(spark, table, 0, write(1))
    epochs.publish(spark, table, 0, write(2))
    with pytest.raises(OSError):
        epochs.publish(spark, table, 1, cut_short)
    assert {r.v for r in epochs.published(spark, table, "v int").collect()} == {1}
    epochs.publish(spark, table, 1, write(3))
    assert {r.v for r in epochs.published(spark, table, "v int").collect()} == {1, 3}
    assert [r.v for r in epochs.newest(spark, table).collect()] == [3]


def test_daily_totals_stream_counts_late_lines_once(spark, tmp_path):
    schema = (
        "invoice_no string, stock_code string, description string, quantity int, invoice_date string, "
        "unit_price double, customer_id long, country string, file_name string"
    )
    # Made-up day files: the second arrives with lines of earlier days, one line has no valid time.
    day1 = [("1", "A", "x", 2, "3/1/2021 8:00", 1.0, None, "Spain", "by-day/2021-03-01.csv")] * 2
    day2 = [
        ("2", "B", "y", 5, "3/2/2021 9:00", 1.0, 7, "Spain", "by-day/2021-03-02.csv"),
        ("3", "C", "z", 7, "3/1/2021 23:59", 1.0, 7, "Spain", "by-day/2021-03-02.csv"),
        ("4", "C", "z", 1, "2021-03-01 10:00:00", 1.0, 7, "France", "by-day/2021-03-02.csv"),
    ]
    day3 = [("5", "D", "w", -3, "3/1/2021 7:00", 1.0, None, "Spain", "by-day/2021-03-03.csv")]
    source, out = f"{tmp_path}/days", f"{tmp_path}/out"
    everything = []
    for batch in (day1, day2 + day3):
        spark.createDataFrame(batch, schema).write.mode("append").partitionBy("file_name").parquet(source)
        everything += batch
        stream = spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(source)
        daily_totals.start_daily_totals(stream, f"{out}/totals", f"{out}/checkpoint").awaitTermination()
    got = Counter(tuple(r) for r in daily_totals.read_current_totals(spark, f"{out}/totals").collect())
    want = Counter(tuple(r) for r in daily_totals.daily_totals(spark.createDataFrame(everything, schema)).collect())
    assert got == want
    assert (dt.date(2021, 3, 1), "Spain", 8, 4) in got
    newest = max((tmp_path / "out" / "totals" / "rows").iterdir(), key=lambda path: int(path.name[6:]))
    assert Counter(tuple(r) for r in spark.read.parquet(str(newest)).drop("attempt").collect()) == want


def test_csv_stream_stopped_midway_resumes_exactly_once(spark, tmp_path):
    src, out = tmp_path / "src", tmp_path / "out"
    for day in range(1, 7):
        _write(src, f"feed1/2021-03-0{day}.csv", CSV_LINES[: 4 + day])
    args = (spark, f"{src}/*/*.csv", f"{out}/table", f"{out}/checkpoint")
    query = ingest.start_invoice_csv_ingest(*args, files_per_batch=1)
    deadline = time.time() + 120
    while time.time() < deadline and len(query.recentProgress) < 2 and query.isActive:
        time.sleep(0.2)
    query.stop()
    ingest.run_to_end(ingest.start_invoice_csv_ingest(*args, files_per_batch=2))
    streamed, quarantined = ingest.read_invoice_lines(spark, f"{out}/table")
    batch, quarantine = invoice_csv.read_invoice_csv(spark, f"{src}/*/*.csv")
    assert _bag(streamed) == _bag(batch) and _bag(quarantined) == _bag(quarantine)


def test_line_numbers_without_broadcast(spark, tmp_path, monkeypatch):
    from tallyframe.sources import lines as lines_module

    monkeypatch.setattr(lines_module, "BROADCAST_BYTES", 0)
    text = [f"row {i}" for i in range(120)]
    _write(tmp_path / "src", "a/one.txt", text)
    previous = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "200")
    try:
        df = read_numbered_lines(spark, f"{tmp_path}/src/*/*.txt")
        got = {(r.file_name, r.line_no): r.line for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", previous)
    assert got == {("a/one.txt", i + 1): t for i, t in enumerate(text)}


def test_line_numbers_survive_a_change_of_cores(spark, tmp_path):
    """Spark splits files by the number of cores, which can change between planning and running."""
    name = "spark.sql.leafNodeDefaultParallelism"
    (tmp_path / "src" / "feed").mkdir(parents=True)
    sizes = {"large.txt": 600_000} | {f"small{k}.txt": 2000 for k in range(20)}
    for file, n in sizes.items():
        (tmp_path / "src" / "feed" / file).write_text("".join(f"{k} a line of text\n" for k in range(1, n + 1)))
    try:
        spark.conf.set(name, "2")
        lines = read_numbered_lines(spark, f"{tmp_path}/src/*/*.txt")
        spark.conf.set(name, "16")
        right = F.sum((F.col("line_no") == F.split("line", " ")[0].cast("long")).cast("long"))
        assert lines.agg(F.count("line"), right).first() == (sum(sizes.values()),) * 2
    finally:
        spark.conf.unset(name)


def test_customer_ids_are_whole_numbers_of_64_bits(spark):
    # Ids made up for this test.
    ids = {"12345": 12345, "12345.0": 12345, "1.2e4": 12000, "": None}
    wrong = ["12345678901234567890", "1.5e0", "1.5", "9e40", "e4"]
    line = "536365,85123A,LANTERN,6,12/1/2010 8:26,2.55,{},France"
    rows = [("f.csv", n + 1, line.format(x)) for n, x in enumerate([*ids, *wrong])]
    parsed = invoice_csv.parse_lines(spark.createDataFrame(rows, "file_name string, line_no long, line string"))
    found = {r["line_no"]: (r["customer_id"], r["reason"]) for r in parsed.collect()}
    assert [found[k + 1] for k in range(len(ids))] == [(x, None) for x in ids.values()]
    assert {found[k + 1][1] for k in range(len(ids), len(rows))} == {"customer id is not a whole number"}


def test_csv_values_are_worked_out_once_per_line(spark):
    lines = spark.createDataFrame([("a/b.csv", 1, "1,A,B,2,6/12/2022 13:17,1.5,7,France")], "file_name string, line_no long, line string")
    plan = invoice_csv.parse_lines(lines)._jdf.queryExecution().optimizedPlan().toString()
    rules = next(step for step in plan.splitlines() if "Generate inline" in step)
    assert "regexp_replace" not in rules


def test_outcomes_can_be_written_where_they_were_parsed(spark, tmp_path):
    parsed = spark.range(100, numPartitions=4).select("id", F.lit("line").alias("line"), F.when(F.col("id") % 10 == 0, "odd").alias("reason"))
    for gather, files in ((True, 1), (False, 4)):
        outcomes.write_outcomes(parsed, str(tmp_path / str(gather)), gather=gather)
        assert len(list((tmp_path / str(gather) / "outcome=invalid").glob("*.parquet"))) == files
        assert spark.read.parquet(str(tmp_path / str(gather))).where("outcome = 'invalid'").count() == 10


def test_file_names_are_not_worked_out_for_each_line(spark, tmp_path, capsys):
    _write(tmp_path / "src", "feed 1/2021-03-01.csv", CSV_LINES)
    lines = read_numbered_lines(spark, f"{tmp_path}/src/*/*.csv")
    assert {r.file_name for r in lines.collect()} == {"feed 1/2021-03-01.csv"}
    lines.explain()
    plan = capsys.readouterr().out
    assert "line_no" in plan and "url_decode" not in plan.lower() and "regexp" not in plan.lower()


def test_quarantine_reads_quoted_and_plain_lines_alike(spark, tmp_path, capsys):
    # Made-up lines: the same fields without quotes and with them, valid and not.
    plain = [["536365", "85123A", "LAMP", q, "3/1/2021 8:26", "2.55", "17850", "Spain"] for q in ("6", "six", "")]
    plain += [plain[0][:7], plain[0] + ["more"]]
    rows = [",".join(fields) for fields in plain] + [",".join(f'"{f}"' for f in fields) for fields in plain]
    _write(tmp_path / "src", "feed1/2021-03-01.csv", [HEADER, *rows])
    valid, quarantine = invoice_csv.read_invoice_csv(spark, f"{tmp_path}/src/*/*.csv")
    first, second = (tuple(r)[:8] for r in valid.orderBy("line_no").collect())
    assert first == second
    reasons = {r.line_no: r.reason for r in quarantine.collect()}
    assert set(reasons) == {3, 4, 5, 6, 8, 9, 10, 11} and all(reasons[n] == reasons[n + 5] for n in (3, 4, 5, 6))
    quarantine.explain()
    assert "url_decode" not in capsys.readouterr().out.lower()


def test_stream_batches_follow_the_size_of_the_files(spark, tmp_path, monkeypatch):
    src = tmp_path / "src"
    for year in range(2015, 2019):
        _write(src, f"src00000001/{year}-summary.json", JSON_LINES)
    size = (src / "src00000001" / "2015-summary.json").stat().st_size
    for limit, batches in ((2 * size, 2), (4 * size, 1)):
        monkeypatch.setattr(ingest, "BATCH_BYTES", limit)
        out = f"{tmp_path}/out{batches}"
        ingest.run_to_end(ingest.start_flight_json_ingest(spark, f"{src}/*/*.json", f"{out}/table", f"{out}/checkpoint"))
        assert epochs.commits(spark, f"{out}/table").count() == batches
        assert _bag(ingest.read_flight_routes(spark, f"{out}/table")[0]) == _bag(flight_json.read_flight_json(spark, f"{src}/*/*.json")[0])
