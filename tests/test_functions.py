import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxfact.functions import (
    casefold_trim,
    local_to_utc,
    parse_decimal,
    parse_hour_key,
    parse_wall_clock,
    split_csv_line,
)
from wxfact.functions.times import standard_to_utc


def _one(spark, rows, schema, expr):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


@pytest.mark.parametrize(
    "text, zone, expected",
    [
        ("2024-06-01 00:00", "America/Toronto", dt.datetime(2024, 6, 1, 4, 0)),
        ("2024-06-01 00:00", "-05:00", dt.datetime(2024, 6, 1, 5, 0)),
        ("2024-03-10 01:00", "America/Toronto", dt.datetime(2024, 3, 10, 6, 0)),
        ("2024-03-10 02:00", "America/Toronto", None),  # skipped by the spring change
        ("2024-03-10 03:00", "America/Toronto", dt.datetime(2024, 3, 10, 7, 0)),
        ("2024-11-03 00:00", "America/Toronto", dt.datetime(2024, 11, 3, 4, 0)),
        ("2024-11-03 01:00", "America/Toronto", None),  # occurs twice in autumn
        ("2024-11-03 02:00", "America/Toronto", dt.datetime(2024, 11, 3, 7, 0)),
        ("2024-11-03 01:30", "America/St_Johns", None),
        ("2024-03-10 02:30", "America/St_Johns", None),
        ("2024-03-10 02:00", "America/Regina", dt.datetime(2024, 3, 10, 8, 0)),
        ("2024-06-01T10:00", "America/Regina", dt.datetime(2024, 6, 1, 16, 0)),
        (" 2024-06-01 10:00:30 ", "UTC", dt.datetime(2024, 6, 1, 10, 0, 30)),
        ("2024-02-30 10:00", "UTC", None),
        ("2024-06-01 24:00", "UTC", None),
        ("2024-6-01 10:00", "UTC", None),
        ("junk", "UTC", None),
        ("", "UTC", None),
        (None, "UTC", None),
        ("2024-06-01 10:00", None, None),
    ],
)
def test_local_to_utc(spark, text, zone, expected):
    out = _one(spark, [(text, zone)], "t string, z string", local_to_utc(parse_wall_clock("t"), F.col("z")))
    assert out == [expected]


def test_parse_hour_key(spark):
    keys = ["2024060123", "2024060124", "2024023000", "bad", "202406012", "+024060112", None]
    out = _one(spark, [(k,) for k in keys], "k string", parse_hour_key("k"))
    assert out == [dt.datetime(2024, 6, 1, 23), None, None, None, None, None, None]


def test_parse_decimal(spark):
    texts = ["12.5", " -3.0 ", "", None, "NaN", "junk", "-", "50", "49.5"]
    out = _one(spark, [(t,) for t in texts], "t string", parse_decimal("t"))
    assert out == [12.5, -3.0, None, None, None, None, None, 50.0, 49.5]


def test_split_csv_line(spark):
    lines = [
        '﻿"Longitude (x)","Latitude (y)","Date/Time (LST)"',
        'a,"b, with comma","say ""hi"""',
        "<!DOCTYPE html>",
        "x,,y",
    ]
    out = _one(spark, [(s,) for s in lines], "s string", split_csv_line("s"))
    assert out == [
        ["Longitude (x)", "Latitude (y)", "Date/Time (LST)"],
        ["a", "b, with comma", 'say "hi"'],
        ["<!DOCTYPE html>"],
        ["x", "", "y"],
    ]


def test_casefold_trim(spark):
    out = _one(spark, [("  Lowmere Harbour CS ",), ("STRASSE",), ("straße",)], "s string", casefold_trim("s"))
    assert out == ["lowmere harbour cs", "strasse", "strasse"]


def test_only_plain_numbers_are_read(spark):
    cells = ["12.3F", "5d", "0x1p3", "NaN", "", " 7.5 ", "-.5", "1e2", None]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, c string")
    got = [r.v for r in rows.select("i", parse_decimal("c").alias("v")).orderBy("i").collect()]
    assert got == [None] * 5 + [7.5, -0.5, 100.0, None]


def test_headers_with_empty_and_very_long_fields(spark):
    lines = [",Date/Time (LST),Temp", '"' + "x" * 20_000 + '","a ""b"", c",', ""]
    rows = spark.createDataFrame([(i, c) for i, c in enumerate(lines)], "i int, c string")
    got = [r.v for r in rows.select("i", split_csv_line("c").alias("v")).orderBy("i").collect()]
    assert got == [["", "Date/Time (LST)", "Temp"], ["x" * 20_000, 'a "b", c', ""], [""]]


def test_standard_time_has_no_clock_changes(spark):
    cases = [("2024-06-01 12:00", "America/Toronto", "2024-06-01 17:00"), ("2024-03-10 02:30", "America/Toronto", "2024-03-10 07:30"),
             ("2024-07-01 00:00", "America/St_Johns", "2024-07-01 03:30"), ("2024-07-01 00:00", "America/Regina", "2024-07-01 06:00")]
    rows = spark.createDataFrame(cases, "wall string, zone string, utc string")
    got = rows.select("utc", F.date_format(standard_to_utc(F.col("wall").cast("timestamp_ntz"), "zone"), "yyyy-MM-dd HH:mm").alias("v"))
    assert all(r.utc == r.v for r in got.collect())


def test_two_hour_clock_change_repeats_two_hours(spark):
    walls = ["1988-10-29 21:59", "1988-10-29 22:01", "1988-10-29 23:00", "1988-10-30 00:01", "2024-11-03 01:30", "2024-03-10 02:30"]
    df = spark.createDataFrame([(w,) for w in walls], "w string")
    got = df.select("w", local_to_utc(parse_wall_clock("w"), F.lit("America/St_Johns")).isNull().alias("none")).collect()
    assert {r.w for r in got if r.none} == {"1988-10-29 22:01", "1988-10-29 23:00", "2024-11-03 01:30", "2024-03-10 02:30"}


def test_case_folding(spark):
    pairs = [("Straße", "STRASSE", True), ("ΣΑΣ", "σας", True), ("É", "e", False), ("ı", "i", False)]
    df = spark.createDataFrame(pairs, "a string, b string, same boolean")
    assert df.where((casefold_trim("a") == casefold_trim("b")) != F.col("same")).count() == 0
