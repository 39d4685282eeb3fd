"""The fact table and the five reports on a small hand-made series with known answers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from wxfact.operators import fact, reports
from wxfact.schemas import STAGED_OBSERVATIONS, STAGED_SOLAR

LAT, LON = 45.5, -73.5


def ts(day, hour):
    return dt.datetime(2024, 6, day, hour)


OBS = [
    # (time, temperature, wind)
    (ts(1, 16), 10.0, 50.0),
    (ts(1, 17), 20.0, 49.5),
    (ts(2, 16), 33.0, 60.0),
    (ts(2, 17), None, None),
    (ts(3, 16), 17.0, 70.0),
]
SOLAR = [
    # (time, ghi, dni, dif)
    (ts(1, 16), 400.0, 600.0, 100.0),
    (ts(1, 17), 500.0, 700.0, 120.0),
    (ts(2, 16), 800.0, 900.0, 90.0),
    (ts(2, 17), 50.0, None, 40.0),
    (ts(4, 16), 950.0, 950.0, 80.0),
]


def staged(spark, repeat=1):
    obs = spark.createDataFrame(
        [(1, 10, t, LAT, LON, temp, wind) for t, temp, wind in OBS] * repeat, STAGED_OBSERVATIONS
    )
    solar = spark.createDataFrame(
        [(7, 70, t.strftime("%Y%m%d%H"), t, LAT, LON, g, d, f) for t, g, d, f in SOLAR], STAGED_SOLAR
    )
    return obs, solar


def test_fact_rows(spark):
    obs, solar = staged(spark)
    rows = fact.build_fact(obs, solar).orderBy("timestamp_utc").collect()
    assert [r.timestamp_utc for r in rows] == [ts(1, 16), ts(1, 17), ts(2, 16), ts(2, 17)]
    assert [r.temp_anomaly_c for r in rows] == [-10.0, 0.0, 13.0, None]  # baseline 20, not 21
    assert [r.wind_flag_high for r in rows] == [1, 0, 1, 0]
    assert [r.solar_score for r in rows] == [500.0, 600.0, 850.0, None]


@pytest.mark.parametrize("repeat", [1, 30])
def test_reports(spark, repeat):
    obs, solar = staged(spark, repeat)
    f = fact.build_fact(obs, solar).cache()
    assert [tuple(r) for r in reports.best_solar_day(f).collect()] == [(dt.date(2024, 6, 2), 850.0)]
    assert [tuple(r) for r in reports.top_ghi_day(f).collect()] == [(dt.date(2024, 6, 1), 900.0 * repeat)]
    assert [tuple(r) for r in reports.windiest_hour(f).collect()] == [("16", 2 * repeat)]
    corr = reports.temperature_ghi_correlation(f).collect()[0][0]
    assert corr == pytest.approx(0.978883, abs=1e-6)
    top = [tuple(r) for r in reports.top_temperature_anomalies(f).collect()]
    assert top == [(1, "16", 13.0, 800.0), (2, "16", -10.0, 400.0), (3, "17", 0.0, 500.0), (4, "17", None, 50.0)]
    moments = reports.pair_moments(f).collect()[0]
    assert moments.n == 3 * repeat
    assert moments.sum_xy == pytest.approx((10 * 400 + 20 * 500 + 33 * 800) * repeat)


def test_correlation_degenerate(spark):
    obs, solar = staged(spark)
    f = fact.build_fact(obs, solar)
    constant = f.withColumn("air_temp_c", F.lit(5.0))
    assert reports.temperature_ghi_correlation(constant).collect()[0][0] is None
    one = f.where(F.col("timestamp_utc") == ts(1, 16))
    assert reports.temperature_ghi_correlation(one).collect()[0][0] is None
    empty = f.limit(0)
    assert reports.temperature_ghi_correlation(empty).collect()[0][0] is None


def test_duplicate_keys_multiply(spark):
    obs, solar = staged(spark)
    obs2 = obs.unionByName(obs.where(F.col("timestamp_utc") == ts(1, 16)))
    solar3 = solar.unionByName(solar.where(F.col("timestamp_utc") == ts(1, 16))).unionByName(
        solar.where(F.col("timestamp_utc") == ts(1, 16))
    )
    nulls = obs2.unionByName(obs.limit(1).withColumn("latitude", F.lit(None).cast("double")))
    rows = fact.build_fact(nulls, solar3).where(F.col("timestamp_utc") == ts(1, 16)).count()
    assert rows == 6


def test_ties_go_to_earlier_day_and_smaller_hour(spark):
    obs, solar = staged(spark)
    f = fact.build_fact(obs, solar)
    calm = f.withColumn("wind_flag_high", F.lit(0))
    assert [tuple(r) for r in reports.windiest_hour(calm).collect()] == [("16", 0)]
    same = f.withColumn("solar_score", F.lit(1.0))
    assert reports.best_solar_day(same).collect()[0].day == dt.date(2024, 6, 1)


def test_per_location_reports(spark):
    obs, solar = staged(spark)
    f = fact.build_fact(obs, solar)
    loc = reports.location_temperature_correlation(f).collect()[0]
    assert loc.n == 3 and loc.correlation == pytest.approx(0.978883, abs=1e-6)
    best = reports.best_solar_day_by_location(f).collect()[0]
    assert (best.day, best.avg_solar_score) == (dt.date(2024, 6, 2), 850.0)
    windy = reports.windiest_hour_by_location(f).collect()[0]
    assert (windy.hour_of_day, windy.events) == ("16", 2)
    reg = reports.ghi_temperature_regression(f).collect()[0]
    xs, ys = [10.0, 20.0, 33.0], [400.0, 500.0, 800.0]
    mx, my = sum(xs) / 3, sum(ys) / 3
    sxy = sum((x - mx) * (y - my) for x, y in zip(xs, ys))
    sxx = sum((x - mx) ** 2 for x in xs)
    assert reg.slope == pytest.approx(sxy / sxx)
    assert reg.intercept == pytest.approx(my - sxy / sxx * mx)
