"""Next-hour high-wind nowcast per station, by logistic regression on recent hours."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfact.constants import HIGH_WIND_KMH
from wxfact.models.features import calendar, filled, neighbour

LAGS = (1, 2, 3)


def station_hours(current: DataFrame) -> DataFrame:
    """One row per station and hour: peak wind and mean temperature over its locations."""
    return current.groupBy("station_id", "timestamp_utc").agg(
        F.max("wind_speed_kmh").alias("wind"), F.avg("air_temp_c").alias("temp")
    )


def nowcast_features(current: DataFrame, threshold: float = HIGH_WIND_KMH) -> DataFrame:
    """Features from the current and previous hours, and the label of the next hour.

    ``label`` is 1 when the station reaches the threshold exactly one hour
    later, 0 when it reports a lower wind then, and null when that hour or its
    wind is missing.
    """
    rows = station_hours(current)
    keys = ["station_id"]
    for lag in LAGS:
        rows = neighbour(rows, keys, "wind", -lag, f"wind_lag{lag}")
    rows = neighbour(rows, keys, "wind", 1, "wind_next")
    cols = [F.col("station_id"), F.col("timestamp_utc"), F.col("wind")]
    cols += filled("wind") + filled("temp")
    for lag in LAGS:
        cols += filled(f"wind_lag{lag}")
    cols += calendar()
    label = F.when(F.col("wind_next").isNotNull(), (F.col("wind_next") >= threshold).cast("double"))
    return rows.select(*cols, label.alias("label"))


FEATURES = (
    ["wind_v", "wind_present", "temp_v", "temp_present"]
    + [f"wind_lag{lag}_{s}" for lag in LAGS for s in ("v", "present")]
    + ["hour_sin", "hour_cos", "doy_sin", "doy_cos"]
)


SCORED = "station_id long, timestamp_utc timestamp, wind_speed_kmh double, probability double, prediction int, label int, held_out boolean"


def high_wind_nowcast(current: DataFrame, train_share: float = 0.8, threshold: float = HIGH_WIND_KMH) -> DataFrame:
    """Train on the earliest ``train_share`` of labelled hours and score every station hour.

    Returns station_id, timestamp_utc, wind_speed_kmh, probability of reaching
    the threshold next hour, the 0/1 prediction, the label where known, and
    whether the row is in the held-out (later) period. High-wind hours are rare,
    so the classes are weighted to balance. Without a labelled hour there are no rows.
    """
    data = nowcast_features(current, threshold).withColumn("t", F.unix_seconds("timestamp_utc")).checkpoint(eager=True)
    labelled = data.where(F.col("label").isNotNull())
    cuts = labelled.approxQuantile("t", [train_share], 0.001)
    if not cuts:  # nothing to learn from
        return data.sparkSession.createDataFrame([], SCORED)
    cut = cuts[0]
    train = labelled.where(F.col("t") <= cut)
    positive = train.agg(F.avg("label")).first()[0] or 0.0
    weight = F.when(F.col("label") == 1, 0.5 / max(positive, 1e-6)).otherwise(0.5 / max(1 - positive, 1e-6))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LogisticRegression(featuresCol="features", labelCol="label", weightCol="w", maxIter=50, regParam=0.01),
        ]
    ).fit(train.withColumn("w", weight))
    scored = model.transform(data)
    return scored.select(
        "station_id",
        "timestamp_utc",
        F.col("wind").alias("wind_speed_kmh"),
        vector_to_array("probability")[1].alias("probability"),
        F.col("prediction").cast("int").alias("prediction"),
        F.col("label").cast("int").alias("label"),
        (F.col("t") > F.lit(cut)).alias("held_out"),
    )
