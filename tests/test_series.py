import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxfact.operators import latest, series

SCHEMA = "latitude double, longitude double, timestamp_utc timestamp, station_id long, file_id long, air_temp_c double, wind_speed_kmh double, landed_at timestamp"


def h(hour, day=1):
    return dt.datetime(2024, 6, day, 0) + dt.timedelta(hours=hour)


def current(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_latest_wins_and_is_idempotent(spark):
    t = h(0)
    rows = [
        (1.0, 2.0, t, 5, 10, 20.0, 5.0, h(10)),
        (1.0, 2.0, t, 5, 11, 19.0, None, h(20)),
        (1.0, 2.0, t, 5, 11, 18.0, 9.0, h(20)),
        (1.0, 2.0, t, 5, 12, 30.0, 1.0, h(20)),
        (1.0, 2.0, None, 5, 13, 30.0, 1.0, h(30)),
    ]
    df = current(spark, rows)
    got = [tuple(r) for r in latest.latest_observations(df).collect()]
    assert got == [(1.0, 2.0, t, 5, 12, 30.0, 1.0, h(20))]
    first = latest.latest_observations(df.where("file_id <= 11"))
    merged = latest.merge_latest(first, df.where("file_id > 11"))
    again = latest.merge_latest(merged, df.where("file_id = 12"))
    assert [tuple(r) for r in again.collect()] == got


def test_fill_and_interpolate(spark):
    rows = [(1.0, 2.0, h(0), 5, 1, 10.0, 1.0, h(0)), (1.0, 2.0, h(1), 5, 1, None, 2.0, h(0)),
            (1.0, 2.0, h(4), 5, 1, 16.0, None, h(0)), (3.0, 4.0, h(0), 6, 1, 1.0, 1.0, h(0))]
    df = current(spark, rows)
    none = {(r.timestamp_utc, r.air_temp_c, r.is_filled) for r in series.fill_hourly_gaps(df).where("latitude = 1").collect()}
    assert none == {(h(0), 10.0, False), (h(1), None, False), (h(2), None, True), (h(3), None, True), (h(4), 16.0, False)}
    fwd = {(r.timestamp_utc, r.air_temp_c, r.wind_speed_kmh) for r in series.fill_hourly_gaps(df, "forward").where("latitude = 1").collect()}
    assert (h(2), 10.0, 2.0) in fwd and (h(3), 10.0, 2.0) in fwd
    assert series.fill_hourly_gaps(df).where("latitude = 3").count() == 1
    interp = {r.timestamp_utc: (r.air_temp_c, r.is_interpolated)
              for r in series.interpolate_temperature_gaps(series.fill_hourly_gaps(df)).where("latitude = 1").collect()}
    assert interp[h(1)] == (pytest.approx(11.5), True)
    assert interp[h(3)] == (pytest.approx(14.5), True)
    assert interp[h(0)] == (10.0, False)
    short = {r.timestamp_utc: r.is_interpolated for r in series.interpolate_temperature_gaps(series.fill_hourly_gaps(df), 3).collect()}
    assert short[h(1)] is False


def test_episodes_and_rolling(spark):
    winds = [55.0, 60.0, 10.0, 70.0, 50.0, 51.0]
    rows = [(1.0, 2.0, h(i), 5, 1, float(i), w, h(0)) for i, w in enumerate(winds)]
    rows.append((1.1, 2.0, h(2), 5, 1, 0.0, 80.0, h(0)))  # second position of the station
    df = current(spark, rows)
    eps = sorted(tuple(r) for r in series.high_wind_episodes(df).collect())
    assert eps == [(5, h(0), h(5), 6, 80.0)]
    roll = {(r.latitude, r.timestamp_utc): (r.rolling_mean, r.n_window)
            for r in series.rolling_temperature_anomaly(df).collect()}
    assert roll[(1.0, h(2))] == (pytest.approx((0 + 1 + 2 + 0) / 4), 4)


def test_proximity_clusters_follow_chains(spark):
    from wxfact.operators.spatial import station_proximity_clusters

    # A chain of 12 stations 0.4 degrees apart, a far pair, and a loner.
    rows = [(100 + i, 45.0, -80.0 + 0.4 * i) for i in range(12)]
    rows += [(7, 60.0, -120.0), (3, 60.0, -120.3), (50, 10.0, 10.0)]
    stations = spark.createDataFrame(rows, "station_id long, latitude double, longitude double")
    got = {r.station_id: (r.cluster_id, r.cluster_size) for r in station_proximity_clusters(stations).collect()}
    assert all(got[100 + i] == (100, 12) for i in range(12))
    assert got[7] == (3, 2) and got[3] == (3, 2)
    assert got[50] == (50, 1)
    # Brute force over all pairs agrees on the number of components.
    import itertools
    parent = {s: s for s, _, _ in rows}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for (s1, a1, o1), (s2, a2, o2) in itertools.combinations(rows, 2):
        if ((a1 - a2) ** 2 + (o1 - o2) ** 2) ** 0.5 <= 0.5:
            parent[find(s1)] = find(s2)
    assert len({find(s) for s in parent}) == len({c for c, _ in got.values()})


def test_off_hour_readings_keep_the_grid_and_split_episodes(spark):
    rows = [(1.0, 2.0, h(t), 5, 1, 1.0, 60.0, h(0)) for t in (10, 10.5, 12)]
    filled = series.fill_hourly_gaps(current(spark, rows)).where("is_filled").collect()
    assert [r.timestamp_utc for r in filled] == [h(11)]
    assert sorted(r.hours for r in series.high_wind_episodes(current(spark, rows)).collect()) == [1, 1, 1]
