"""Hand-worked cases: request windows, stray numbers, clock rules and landings without a match."""

import datetime as dt

from pyspark.sql import functions as F

from tests.landing_rows import frames
from wxfact.functions.times import standard_to_utc
from wxfact.operators import fact, manifest, series, staging
from wxfact.plans import etl
from wxfact.sources.landing import Landing


def test_requests_across_a_leap_day(spark):
    stations = spark.createDataFrame([(7,)], "station_id long")
    rows = manifest.daily_request_manifest(stations, dt.date(2024, 3, 1), 3).orderBy("request_date").collect()
    assert [(r.file_name, r.year, r.month, r.day) for r in rows] == [
        ("7_20240228.csv", 2024, 2, 28), ("7_20240229.csv", 2024, 2, 29), ("7_20240301.csv", 2024, 3, 1),
    ]
    points = spark.createDataFrame([(8, 1.5, 2.5)], "point_id long, latitude double, longitude double")
    row = manifest.range_request_manifest(points, dt.date(2024, 3, 1), 3).first()
    assert (row.start_key, row.end_key, row.file_name) == ("20240228", "20240301", "8_20240228_20240301.json")


def test_stray_numbers_in_solar_documents(spark):
    """The body is made up."""
    body = '{"geometry": {"coordinates": [1, 2]}, "properties": {"parameter": {"ALLSKY_SFC_SW_DWN": {"2024060100": "NaN", "2024060101": "5d", "2024060102": " 7.5 "}}}}'
    docs = spark.createDataFrame([(1, 9, body)], "doc_id long, point_id long, body string")
    assert [r.ghi_wm2 for r in staging.stage_solar(docs).orderBy("hour_key").collect()] == [None, None, 7.5]


def test_means_include_very_large_values(spark):
    rows = [(1, 1.0, 1.0, dt.datetime(2024, 1, day), t) for day, t in ((1, 1e19), (2, 1.0), (3, 2.0), (30, 4.0), (31, 6.0))]
    obs = spark.createDataFrame(rows, "station_id long, latitude double, longitude double, timestamp_utc timestamp, air_temp_c double")
    assert fact.mean_temperature(obs).first().baseline == sum(r[4] for r in rows) / 5
    means = {r.timestamp_utc.day: r.rolling_mean for r in series.rolling_temperature_anomaly(obs, 5).collect()}
    assert (means[1], means[30], means[31]) == (1e19, 4.0, 5.0)


def test_standard_time_where_clocks_stay_ahead(spark):
    cases = [("2020-01-15 12:00", 20), ("2020-07-15 12:00", 20), ("2020-12-15 12:00", 19), ("2021-07-15 12:00", 19)]
    rows = spark.createDataFrame(cases, "wall string, utc int").withColumn("w", F.col("wall").cast("timestamp_ntz"))
    assert all(r.utc == r.v for r in rows.select("utc", F.hour(standard_to_utc("w", F.lit("America/Whitehorse"))).alias("v")).collect())


def test_the_batch_job_finishes_without_solar_documents(spark, tmp_path):
    stations, files, rows, docs = frames(spark)
    points = spark.createDataFrame([], "point_id long, latitude double, longitude double, station_id long")
    landing = Landing(stations=stations, solar_points=points, obs_files=files, obs_rows=rows, solar_docs=docs.limit(0))
    for _ in range(2):
        assert etl.run_weather_etl(landing, str(tmp_path)).count() == 0
    assert len(list((tmp_path / "reports").iterdir())) == 5
