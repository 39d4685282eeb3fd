"""Version history, join audit and backfill manifest on small inputs with answers worked out by hand."""

import datetime as dt

from wxfact.operators.fact import join_audit
from wxfact.operators.latest import version_history
from wxfact.operators.manifest import backfill_request_manifest
from wxfact.sources.landing import Landing

HOUR = dt.datetime(2024, 5, 1, 12)
OBS = "station_id long, file_id long, timestamp_utc timestamp, latitude double, longitude double, air_temp_c double, wind_speed_kmh double"
SOLAR = "doc_id long, timestamp_utc timestamp, latitude double, longitude double, ghi_wm2 double"


def day(n, month=6):
    return dt.datetime(2024, month, n)


def test_a_returning_value_is_a_new_version(spark):
    readings = [
        (1, 10, day(1), None, 5.0), (1, 11, day(2), None, 5.0), (1, 12, day(3), 1.0, 5.0),
        (1, 13, day(3), 2.0, 5.0),  # same landing time: the larger file counts
        (1, 14, day(4), None, 5.0), (1, 14, day(4), None, 5.0),
    ]
    rows = [(s, f, HOUR, 1.0, 2.0, temp, wind, at) for s, f, at, temp, wind in readings]
    rows.append((1, 15, None, 1.0, 2.0, 9.0, 9.0, day(5)))  # no time, no version
    got = version_history(spark.createDataFrame(rows, OBS + ", landed_at timestamp")).orderBy("valid_from").collect()
    assert [(r.air_temp_c, r.wind_speed_kmh, r.file_id, r.valid_from, r.valid_to) for r in got] == [
        (None, 5.0, 10, day(1), day(3)), (2.0, 5.0, 13, day(3), day(4)), (None, 5.0, 14, day(4), None),
    ]


def test_join_audit_gives_each_row_one_reason(spark):
    later = HOUR + dt.timedelta(hours=1)
    places = [(1, HOUR, 1.0), (1, HOUR, 1.0), (1, later, 1.0), (1, None, 1.0), (1, HOUR, None), (1, HOUR, 3.0), (None, HOUR, 3.0)]
    obs = spark.createDataFrame([(s, 1, t, lat, 2.0, 0.0, 0.0) for s, t, lat in places], OBS)
    solar = spark.createDataFrame([(1, HOUR, 1.0, 2.0, 5.0), (2, HOUR, 1.0, 2.0, 6.0), (2, None, 4.0, 2.0, 6.0)], SOLAR)
    got = join_audit(obs, solar).collect()
    assert {tuple(r) for r in got} == {(1, 6, 2, 1, 1, 2, 4), (None, 1, 0, 1, 0, 0, 0)}


def test_backfill_asks_for_months_without_any_success(spark):
    files = [(1, 7, day(5, 1), day(9, 1)), (2, 7, day(5, 1), day(8, 1)), (3, 7, day(5, 2), day(8, 2))]
    landing = Landing(
        stations=spark.createDataFrame([(7,)], "station_id long"),
        solar_points=spark.createDataFrame([(8,)], "point_id long"),
        obs_files=spark.createDataFrame(files, "file_id long, station_id long, request_date timestamp, landed_at timestamp"),
        obs_rows=spark.createDataFrame([(2,), (2,)], "file_id long"),
        solar_docs=spark.createDataFrame([(4, 8, day(1, 3), day(2, 4))], "doc_id long, point_id long, window_start timestamp, fetched_at timestamp"),
    )
    got = backfill_request_manifest(landing, spark.createDataFrame([], SOLAR), dt.date(2024, 1, 31), dt.date(2024, 3, 1))
    assert {tuple(r) for r in got.collect()} == {
        ("observations", 7, "2024-02", "no_data", 1, day(8, 2)),
        ("observations", 7, "2024-03", "never_landed", 0, None),
        ("solar", 8, "2024-01", "never_landed", 0, None),
        ("solar", 8, "2024-02", "never_landed", 0, None),
        ("solar", 8, "2024-03", "no_data", 1, day(2, 4)),
    }
