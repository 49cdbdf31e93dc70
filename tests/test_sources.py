"""Readers: raw meter text, whitespace exports, JSON room requests and minute validation."""

import os
import tempfile
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from wattlens.functions.parse import normalize_meter_id, parse_number, parse_reading_time
from wattlens.operators.columns import power_columns, power_readings
from wattlens.operators.minutes import validate_minutes
from wattlens.operators.windows import fill_gaps
from wattlens.sources.requests import explode_rooms, parse_requests
from wattlens.sources.text import read_meter_text, read_series_csv, read_text_exports

RAW_TEXT = """Date;Time;Global_active_power;Voltage
1/2/2007;00:00:00;?;?
1/2/2007;00:01:00;2.0;240
1/2/2007;00:02:00;?;
1/2/2007;00:03:00;0;238
1/2/2007;00:04:00;?;?
1/2/2007;00:05:00;20;236
1/2/2007;02:00:00;4.0;242
"""


def _write(folder, name, text):
    path = os.path.join(folder, name)
    with open(path, "w") as fh:
        fh.write(text)
    return path


def test_raw_text_fill_filter_and_hourly_means(spark):
    folder = tempfile.mkdtemp(prefix="wattlens-test-")
    path = _write(folder, "household.txt", RAW_TEXT)
    raw = read_meter_text(spark, path, columns=["Date", "Time", "Global_active_power", "Voltage"])
    typed = raw.select(
        F.lit("M1").alias("meter_id"),
        parse_reading_time(F.col("Date"), F.col("Time")).alias("ts"),
        parse_number(F.col("Global_active_power")).alias("p"),
    )
    assert typed.where(F.col("ts") == datetime(2007, 2, 1, 0, 1)).count() == 1
    filled = fill_gaps(typed, ["p"], ["meter_id"], ["ts"])
    assert [r["p"] for r in filled.orderBy("ts").collect()] == [2, 2, 2, 0, 0, 20, 4]
    kept = filled.where((F.col("p") > 0) & (F.col("p") < 20))
    hourly = kept.groupBy(F.date_trunc("hour", "ts").alias("h")).agg(F.avg("p").alias("m")).orderBy("h").collect()
    assert [r["m"] for r in hourly] == [2.0, 4.0]
    unfilled = typed.where((F.col("p") > 0) & (F.col("p") <= 20)).groupBy(F.hour("ts").alias("h")).agg(F.avg("p").alias("m"))
    assert sorted(r["m"] for r in unfilled.collect()) == [4.0, 11.0]


def test_series_csv_takes_first_existing_path(spark):
    folder = tempfile.mkdtemp(prefix="wattlens-test-")
    path = _write(folder, "hourly.csv", "datetime,power_kw\n2024-01-01 00:00:00,1.5\n")
    df = read_series_csv(spark, os.path.join(folder, "missing.csv"), path)
    assert df.count() == 1
    with pytest.raises(FileNotFoundError):
        read_series_csv(spark, os.path.join(folder, "missing.csv"))


def test_number_and_id_parsing(spark):
    texts = ["1.406", " 2.5 ", "1e3", "-0.318", "0", "?", "", None, "NaN", "Infinity", "err", "1,406", "1e999", "1d", ".5"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(parse_number(F.col("t"))).collect()]
    assert got == [1.406, 2.5, 1000.0, -0.318, 0.0, None, None, None, None, None, None, None, None, None, 0.5]
    ids = spark.createDataFrame([(" em012-00345 ",)], "m string").select(normalize_meter_id(F.col("m"))).first()[0]
    assert ids == "EM012-00345"
    times = [("1/2/2023", "7:05:00"), ("31/2/2023", "00:00:00"), ("1/2/2023", "24:00:00"), ("2023-03-14", "00:00:00"), (None, "01:00:00"), ("1/2/2023", "12:60:00")]
    tdf = spark.createDataFrame(times, "d string, t string").select(parse_reading_time(F.col("d"), F.col("t")).alias("ts"))
    assert [r["ts"] for r in tdf.collect()] == [datetime(2023, 2, 1, 7, 5), None, None, None, None, None]


def test_text_exports_column_choice_and_line_numbers(spark):
    folder = tempfile.mkdtemp(prefix="wattlens-test-")
    # Made-up export files: a stray header, blank and junk lines, a tagged file and a file with no numbers.
    _write(folder, "dump_A_0000.txt", "power volts\n1.0 240\n\n?\n2.5\t241\t\n n/a  n/a\n3.0 239 7\n4.0 240\n5.0 238\n")
    _write(folder, "dump_B_0000.txt", "t00001 0.5\nt00002 0.75\nt00003 x\n")
    _write(folder, "dump_C_0000.txt", "a b\nc d\n")
    lines = read_text_exports(spark, folder)
    a_lines = [r["line"] for r in lines.where(F.col("source_file") == "dump_A_0000.txt").orderBy("line_no").collect()]
    assert a_lines[0] == "power volts" and a_lines[-1] == "5.0 238" and len(a_lines) == 9
    choice = {r["source_file"]: r for r in power_columns(lines).collect()}
    assert choice["dump_A_0000.txt"]["column"] == 0 and choice["dump_A_0000.txt"]["numeric_lines"] == 5
    assert choice["dump_A_0000.txt"]["max_tokens"] == 3
    assert choice["dump_B_0000.txt"]["column"] == 1
    assert choice["dump_C_0000.txt"]["column"] is None and choice["dump_C_0000.txt"]["numeric_lines"] == 0
    readings = power_readings(lines, power_columns(lines))
    got = sorted((r["source_file"], r["line_no"], r["power_kw"]) for r in readings.collect())
    assert got == [
        ("dump_A_0000.txt", 2, 1.0), ("dump_A_0000.txt", 5, 2.5), ("dump_A_0000.txt", 7, 3.0),
        ("dump_A_0000.txt", 8, 4.0), ("dump_A_0000.txt", 9, 5.0),
        ("dump_B_0000.txt", 1, 0.5), ("dump_B_0000.txt", 2, 0.75),
    ]


def test_room_request_bodies(spark):
    # Made-up request bodies, including broken and oddly typed ones.
    bodies = [
        (1, '{"rooms": [{"name": "Kitchen", "power": 0.5}, {"name": null, "power": "1.25"}, {"power": 2}, {"name": " den ", "power": "x"}]}'),
        (2, '{"rooms": [{"name": "A", "power": 0.5}'),
        (3, '{"rooms": []}'),
        (4, '{"other": 1}'),
        (5, '{"rooms": "abc"}'),
        (6, None),
        (7, '{"rooms": [5, null, {"name": "Кухня", "power": 0.123456}]}'),
    ]
    df = spark.createDataFrame(bodies, "request_id long, body string")
    parsed = parse_requests(df)
    valid = {r["request_id"]: (r["valid"], len(r["rooms"])) for r in parsed.collect()}
    assert valid == {1: (True, 4), 2: (False, 0), 3: (True, 0), 4: (True, 0), 5: (False, 0), 6: (False, 0), 7: (True, 3)}
    rooms = sorted((r["request_id"], r["position"], r["name"], r["power"]) for r in explode_rooms(parsed, ["request_id"]).collect())
    assert rooms == [
        (1, 0, "Kitchen", 0.5), (1, 1, "Unknown", 1.25), (1, 2, "Unknown", 2.0), (1, 3, " den ", 0.0),
        (7, 0, "Unknown", 0.0), (7, 1, "Unknown", 0.0), (7, 2, "Кухня", 0.1235),
    ]


def test_minute_validation_reasons(spark):
    # Made-up raw minute rows covering every reason, with a copied row.
    rows = [
        (1, "EM1", "1/1/2023", "00:00:00", "1.000", datetime(2023, 1, 1, 0, 1)),
        (1, "EM1", "1/1/2023", "00:00:00", "1.000", datetime(2023, 1, 1, 0, 1)),
        (2, "em1 ", "1/1/2023", "00:01:00", "1.000", datetime(2023, 1, 1, 0, 2)),
        (3, "EM1", "1/1/2023", "00:01:00", "1.500", datetime(2023, 1, 2, 0, 2)),
        (4, "EM1", "31/2/2023", "00:02:00", "1.000", datetime(2023, 1, 1, 0, 3)),
        (5, "EM1", "1/1/2023", "00:03:00", "?", datetime(2023, 1, 1, 0, 4)),
        (6, "EM1", "1/1/2023", "00:04:00", "1,406", datetime(2023, 1, 1, 0, 5)),
        (7, "EM1", "1/1/2023", "00:05:00", "25.000", datetime(2023, 1, 1, 0, 6)),
        (8, "EM1", "1/1/2023", "00:06:00", "", datetime(2023, 1, 1, 0, 7)),
    ]
    df = spark.createDataFrame(rows, "reading_id long, meter_id string, date_text string, time_text string, global_active_power string, received_at timestamp_ntz")
    df = df.withColumn("_pos", F.monotonically_increasing_id())
    out = validate_minutes(df, row_id=F.col("_pos"))
    got = sorted((r["reading_id"], r["meter_id"], r["reason"]) for r in out.collect())
    assert got == [
        (1, "EM1", "duplicate"), (1, "EM1", "ok"), (2, "EM1", "superseded"), (3, "EM1", "ok"),
        (4, "EM1", "bad_time"), (5, "EM1", "missing_power"), (6, "EM1", "bad_power"),
        (7, "EM1", "out_of_range"), (8, "EM1", "missing_power"),
    ]


def test_writers_round_trip_and_keep_replaced_tables(spark):
    from wattlens.sources.sinks import append_note, latest_note, write_csv, write_json_report, write_table

    folder = tempfile.mkdtemp(prefix="wattlens-test-")
    df = spark.createDataFrame(
        [(1, "a", [1.5, 2.0], datetime(2024, 1, 1, 5)), (2, "b", [], datetime(2024, 1, 2, 6))],
        "request_id long, name string, powers array<double>, ts timestamp_ntz",
    )
    nested = df.select("request_id", F.struct("name", "powers").alias("room"), "ts")
    write_json_report(nested, os.path.join(folder, "report"))
    back = spark.read.schema(nested.schema).json(os.path.join(folder, "report"))
    assert sorted(back.collect()) == sorted(nested.collect())
    flat = df.select("request_id", "name", "ts")
    write_csv(flat, os.path.join(folder, "export"))
    csv = spark.read.schema("request_id long, name string, ts timestamp_ntz").option("header", "true").csv(os.path.join(folder, "export"))
    assert sorted(csv.collect()) == sorted(flat.collect())
    target = os.path.join(folder, "table")
    write_table(flat, target)
    write_table(flat.where(F.col("request_id") == 1), target)
    assert spark.read.parquet(target).count() == 1
    assert [n for n in os.listdir(folder) if n.startswith("table.__retired-")]
    append_note(spark, os.path.join(folder, "notes"), '{"n": 1}')
    append_note(spark, os.path.join(folder, "notes"), '{"n": 2}')
    assert latest_note(spark, os.path.join(folder, "notes")) == '{"n": 2}'


def test_single_column_time_parsing(spark):
    from wattlens.functions.parse import parse_time_text

    df = spark.createDataFrame([("2024-01-02 03:04:05",), ("2024-02-30 00:00:00",), ("junk",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_time_text(F.col("t"))).collect()]
    assert got == [datetime(2024, 1, 2, 3, 4, 5), None, None, None]
