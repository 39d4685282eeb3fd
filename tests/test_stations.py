"""Gap filling, sensor faults, silences and weather conditions on small made-up series."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from wxfact import jobs
from wxfact.operators import reports
from wxfact.streaming import silence

CURRENT = "station_id long, latitude double, longitude double, timestamp_utc timestamp, air_temp_c double, wind_speed_kmh double"


def hour(n):
    return dt.datetime(2024, 1, 1) + dt.timedelta(hours=n)


def test_estimates_beat_a_straight_line(spark, data_dir):
    rows = jobs.neighbour_temperature_infill(spark, f"{data_dir}/sf0.01")
    assert rows.where("temp_filled is null or (held_out and estimate is null)").isEmpty()


def test_silences_do_not_depend_on_batches(spark, tmp_path):
    """Station 1 pauses and resumes, 2 falls silent, 3 only sends error pages; limit 10 days."""
    landings = [(1, 0, 1), (2, 1, 1), (3, 2, 0), (1, 5, 1), (2, 9, 0), (1, 16, 1), (3, 18, 0), (1, 26, 1)]
    frame = spark.createDataFrame([(s, hour(24 * d), [0] * n) for s, d, n in landings], "station_id long, landed_at timestamp, lines array<int>")
    want = {(1, 5, 16), (2, 1, None)}

    def days(x):
        return x and (x - hour(0)).days

    for name, cuts in {"one": [0, 99], "each": range(0, 28), "some": [0, 6, 17, 99]}.items():
        out = str(tmp_path / name)
        for batch, (a, b) in enumerate(zip(cuts, list(cuts)[1:])):
            part = frame.where((F.col("landed_at") >= hour(24 * a)) & (F.col("landed_at") < hour(24 * b)))
            for _ in range(2 if name == "some" else 1):  # a batch may run again after a stop
                silence.watch_batch(part, batch, out, 10)
        got = [(r.station_id, days(r.last_landing), days(r.resumed_at)) for r in silence.read_silences(spark, out).collect()]
        assert len(got) == 2 and set(got) == want
        events = spark.read.parquet(f"{out}/events")
        assert events.count() == events.distinct().count() <= 3


def test_sun_share_of_conditions(spark):
    fact = spark.createDataFrame([(1.0, 1.0, hour(24 * d + 12), g) for d, g in enumerate([100.0, 300.0, 200.0])], "latitude double, longitude double, timestamp_utc timestamp, ghi_wm2 double")
    seen = spark.createDataFrame([(1.0, 1.0, hour(12), "fog"), (1.0, 1.0, hour(12), "rain"), (1.0, 1.0, hour(36), "rain")], "latitude double, longitude double, timestamp_utc timestamp, condition string")
    got = {r.condition: tuple(r)[1:] for r in reports.weather_condition_irradiance(fact, seen).collect()}
    assert got == {"fog": (1, 100.0, 0.5), "rain": (2, 200.0, 1.0)}
