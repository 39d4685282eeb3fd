"""Models judged on held-out data. All series here are synthetic and made up for the tests."""

import datetime as dt
import math
import random

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from wxfact.models import climate, forecast, nowcast

CURRENT = "latitude double, longitude double, timestamp_utc timestamp, station_id long, file_id long, air_temp_c double, wind_speed_kmh double, landed_at timestamp"
START = dt.datetime(2024, 1, 1)


def hour(i):
    return START + dt.timedelta(hours=i)


def test_climate_clusters_separate_regimes(spark):
    rng = random.Random(1)
    rows = []
    for station in range(8):
        warm = station < 4
        for i in range(24 * 10):
            h = i % 24
            temp = (25 if warm else 0) + 5 * math.sin(2 * math.pi * h / 24) + rng.gauss(0, 0.5)
            wind = (10 if warm else 40) + rng.gauss(0, 2)
            rows.append((1.0 * station, 2.0, hour(i), station, 1, temp, wind, START))
    out = climate.station_climate_clusters(spark.createDataFrame(rows, CURRENT), k=2)
    labels = {r.station_id: r.cluster for r in out.collect()}
    assert len({labels[s] for s in range(4)}) == 1
    assert len({labels[s] for s in range(4, 8)}) == 1
    assert labels[0] != labels[4]


def test_nowcast_beats_chance_on_held_out_hours(spark):
    rng = random.Random(2)
    rows = []
    for station in range(3):
        wind = 30.0
        for i in range(24 * 60):
            wind = min(90.0, max(0.0, wind + rng.gauss(0, 6)))
            if rng.random() < 0.02:
                continue  # a missing hour
            rows.append((1.0 * station, 2.0, hour(i), station, 1, 10.0, wind, START))
    scored = nowcast.high_wind_nowcast(spark.createDataFrame(rows, CURRENT))
    held = scored.where(F.col("held_out") & F.col("label").isNotNull()).withColumn("label", F.col("label").cast("double"))
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(held)
    assert auc > 0.85


def test_forecast_beats_a_constant(spark):
    rng = random.Random(4)
    fact_rows, model_rows = [], []
    level = 300.0
    for day in range(120):
        level = 0.8 * level + 0.2 * 300 + rng.gauss(0, 40)
        d = START + dt.timedelta(days=day)
        for h in range(24):
            ts = d + dt.timedelta(hours=h)
            fact_rows.append((ts, 45.0, -75.0, level, level))
            model_rows.append((ts, 45.0, -75.0, 5.0 + level / 100))
    fact = spark.createDataFrame(fact_rows, "timestamp_utc timestamp, latitude double, longitude double, solar_score double, ghi_wm2 double")
    wide = spark.createDataFrame(model_rows, "timestamp_utc timestamp, latitude double, longitude double, t2m_c double")
    *out, ahead = forecast.solar_score_forecast(fact, wide).where("held_out").orderBy("day").collect()
    assert ahead.day == (START + dt.timedelta(days=120)).date()  # the day after the last one is forecast too
    assert ahead.actual_avg_solar_score is None and ahead.predicted_avg_solar_score > 0
    actual = [r.actual_avg_solar_score for r in out]
    mean = sum(actual) / len(actual)
    model_rmse = math.sqrt(sum((r.predicted_avg_solar_score - r.actual_avg_solar_score) ** 2 for r in out) / len(out))
    const_rmse = math.sqrt(sum((a - mean) ** 2 for a in actual) / len(actual))
    assert model_rmse < const_rmse
