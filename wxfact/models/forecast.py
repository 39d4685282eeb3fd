"""Next-day mean solar score per location, by linear regression on past days.

Features for a target day, all known on the day before: the location's mean score
on that day and over the last seven days, the feed's modelled mean temperature of
that day at that location, and the time of year.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfact.models.features import cyclic, filled

LOCATION = ["latitude", "longitude"]
FEATURES = [
    "prev_score_v", "prev_score_present", "week_score_v", "week_score_present",
    "t2m_day_v", "t2m_day_present", "doy_sin", "doy_cos",
]


def forecast_features(fact: DataFrame, model_wide: DataFrame) -> DataFrame:
    """One row per location and day with the day's mean score and the features known the day before.

    The day after each location's last one is there too, without a score.
    """
    daily = fact.groupBy(*LOCATION, F.to_date("timestamp_utc").alias("day")).agg(
        F.avg("solar_score").alias("score")
    )
    ahead = daily.groupBy(*LOCATION).agg(F.date_add(F.max("day"), 1).alias("day"), F.lit(None).cast("double").alias("score"))
    daily = daily.unionByName(ahead)
    t2m = model_wide.where(F.col("t2m_c").isNotNull()).groupBy(
        *LOCATION, F.date_add(F.to_date("timestamp_utc"), 1).alias("day")
    ).agg(F.avg("t2m_c").alias("t2m_day"))
    d = F.unix_date("day")
    w = Window.partitionBy(*LOCATION).orderBy(d)
    with_past = daily.select(
        "*",
        F.avg("score").over(w.rangeBetween(-1, -1)).alias("prev_score"),
        F.avg("score").over(w.rangeBetween(-7, -1)).alias("week_score"),
    )
    rows = with_past.join(t2m, [*LOCATION, "day"], "left")
    return rows.select(
        *LOCATION, "day", "score",
        *filled("prev_score"), *filled("week_score"), *filled("t2m_day"),
        *cyclic(F.dayofyear("day"), 366, "doy"),
    )


FORECAST = (
    "latitude double, longitude double, day date, predicted_avg_solar_score double, actual_avg_solar_score double, held_out boolean"
)


def solar_score_forecast(fact: DataFrame, model_wide: DataFrame, train_share: float = 0.8) -> DataFrame:
    """Fit on the earliest ``train_share`` of days and predict every location-day and the day after the last.

    Returns latitude, longitude, day, the predicted mean score, the actual one
    (null when the day has no score) and whether the day is held out. Without a
    scored day there are no rows.
    """
    data = forecast_features(fact, model_wide).withColumn("d", F.unix_date("day")).checkpoint(eager=True)
    known = data.where(F.col("score").isNotNull())
    cuts = known.approxQuantile("d", [train_share], 0.001)
    if not cuts:  # nothing to learn from
        return data.sparkSession.createDataFrame([], FORECAST)
    cut = cuts[0]
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="features"),
            LinearRegression(featuresCol="features", labelCol="score", regParam=0.01),
        ]
    ).fit(known.where(F.col("d") <= cut))
    return model.transform(data).select(
        *LOCATION,
        "day",
        F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_avg_solar_score"),
        F.col("score").alias("actual_avg_solar_score"),
        (F.col("d") > F.lit(cut)).alias("held_out"),
    )
