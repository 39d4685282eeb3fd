import datetime as dt

from pyspark.sql import functions as F

from tests.landing_rows import frames
from wxfact.operators import quality, staging


def test_check_files_present(spark):
    stations, files, _, _ = frames(spark)
    out = quality.check_files_present(stations, files, end=dt.date(2024, 6, 30), days=31)
    got = {(r.source_file, r.detail) for r in out.collect()}
    # The window runs from May 31 to June 30. June 30 landed for both stations;
    # station 2's May 31 landing is an error page, which has bytes, so it is not flagged.
    assert ("1_20240630.csv", "missing") not in got
    assert ("2_20240630.csv", "missing") not in got
    assert ("1_20240629.csv", "missing") in got
    assert ("1_20240531.csv", "empty") in got
    assert len(got) == 2 * 31 - 3
    may = quality.check_files_present(stations, files, end=dt.date(2024, 5, 31), days=1)
    assert {(r.source_file, r.detail) for r in may.collect()} == {("1_20240531.csv", "empty")}


def test_check_required_columns(spark):
    _, files, _, _ = frames(spark)
    got = {r.file_id: r.missing for r in quality.check_required_columns(files).collect()}
    assert got == {
        102: ["Wind Spd (km/h)"],
        103: ["Date/Time (LST)", "Longitude (x)", "Latitude (y)", "Temp (°C)", "Wind Spd (km/h)"],
    }


def test_check_timestamps(spark):
    _, files, rows, _ = frames(spark)
    got = {r.file_id: (r.check, r.rows, r.bad_rows) for r in quality.check_timestamps(files, rows).collect()}
    assert got == {100: ("unparseable_time", 5, 1), 103: ("no_time_column", 0, None)}


def test_solar_document_findings(spark):
    _, _, _, docs = frames(spark)
    got = {(r.doc_id, r.check, r.detail) for r in quality.solar_document_findings(docs).collect()}
    assert got == {
        (200, "bad_hour_key", "2024060124"),
        (201, "missing_parameter", "ALLSKY_SFC_SW_DIFF"),
        (202, "missing_parameter", "ALLSKY_SFC_SW_DNI"),
        (202, "missing_parameter", "ALLSKY_SFC_SW_DIFF"),
        (203, "http_error", None),
        (203, "not_json", None),
        (204, "not_json", None),
        (205, "http_error", None),
        (205, "no_body", None),
        (206, "no_coordinates", None),
        (206, "missing_parameter", "ALLSKY_SFC_SW_DNI"),
        (206, "missing_parameter", "ALLSKY_SFC_SW_DIFF"),
        (207, "http_error", None),
        (207, "no_coordinates", None),
        (207, "missing_parameter", "ALLSKY_SFC_SW_DWN"),
        (207, "missing_parameter", "ALLSKY_SFC_SW_DNI"),
        (207, "missing_parameter", "ALLSKY_SFC_SW_DIFF"),
    }


def test_quarantine_splits_the_bag(spark):
    stations, files, rows, _ = frames(spark)
    staged = staging.stage_observations(rows, files, stations)
    marked = quality.quarantine_observations(staged)
    assert marked.count() == staged.count()
    reasons = sorted(tuple(r.reasons) for r in marked.where(F.size("reasons") > 0).collect())
    assert reasons == [("no_measure",), ("no_measure",), ("null_time",)]


def test_duplicates_and_continuity(spark):
    stations, files, rows, _ = frames(spark)
    staged = staging.stage_observations(rows, files, stations)
    dups = {(r.timestamp_utc, r.row_count) for r in quality.check_duplicate_keys(staged).collect()}
    assert dups == {(dt.datetime(2024, 6, 1, 5), 3)}
    gaps = [tuple(r) for r in quality.check_hourly_continuity(staged).collect()]
    assert gaps == [(1, dt.datetime(2024, 6, 1, 7), dt.datetime(2024, 6, 1, 7), 1)]


def test_register_mismatches_and_dst(spark):
    stations, files, rows, _ = frames(spark)
    lines = staging.observation_lines(rows, files, stations)
    got = [tuple(r) for r in quality.station_register_mismatches(lines, stations).collect()]
    assert got == [(102, 2, False, True, True)]
    dst_rows = spark.createDataFrame(
        [(1, "2024-03-10 02:00", "America/Toronto"), (1, "2024-03-10 02:00", "America/Toronto"),
         (1, "2024-11-03 01:00", "America/Toronto"), (2, "2024-03-10 02:00", "America/Regina"),
         (1, "junk", "America/Toronto")],
        "station_id long, date_time_lst string, tz_name string",
    )
    got = {tuple(r) for r in quality.dst_null_times(dst_rows).collect()}
    assert got == {(1, dt.date(2024, 3, 10), 2), (1, dt.date(2024, 11, 3), 1)}


def test_zone_rules_are_asked_once_for_each_time(spark):
    lines = spark.range(3000).select(
        (F.col("id") % 3).alias("station_id"),
        F.when(F.col("id") % 5 == 0, "2024-11-03T01:30").otherwise("2024-03-10 02:00").alias("date_time_lst"),
        F.lit("America/Toronto").alias("tz_name"),
    )
    found = quality.dst_null_times(lines)
    assert {tuple(r) for r in found.collect()} == {
        (s, day, n) for s in range(3) for day, n in ((dt.date(2024, 11, 3), 200), (dt.date(2024, 3, 10), 800))
    }
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    rules = [line for line in plan.splitlines() if "convert_timezone" in line]
    assert len(rules) == 1 and "Aggregate [" in plan[plan.index("convert_timezone") :]


def test_late_landings(spark):
    files = spark.createDataFrame(
        [(1, 1, dt.date(2024, 6, 30), dt.datetime(2024, 7, 7, 23, 59, 59, 999999)),
         (2, 1, dt.date(2024, 6, 15), dt.datetime(2024, 7, 8, 0, 0, 1)),
         (3, 1, dt.date(2024, 2, 29), dt.datetime(2024, 4, 1, 0, 0))],
        "file_id long, station_id long, request_date date, landed_at timestamp",
    )
    got = {(r.file_id, r.days_late) for r in quality.late_landings(files).collect()}
    assert got == {(2, 7), (3, 31)}
