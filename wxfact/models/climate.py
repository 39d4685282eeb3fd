"""Station climate regimes: k-means on each station's mean daily temperature and wind cycles."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfact.functions.times import hour_of_day

HOURS = [f"{h:02d}" for h in range(24)]


def daily_cycles(current: DataFrame) -> DataFrame:
    """Per station: 24 hourly mean temperatures and 24 hourly mean wind speeds.

    An hour a station never reported takes the station's overall mean, so
    every station gets a complete profile.
    """
    by_hour = current.groupBy("station_id", hour_of_day("timestamp_utc").alias("h")).agg(
        F.avg("air_temp_c").alias("t"), F.avg("wind_speed_kmh").alias("w")
    )
    wide = by_hour.groupBy("station_id").pivot("h", HOURS).agg(F.first("t").alias("t"), F.first("w").alias("w"))
    overall = current.groupBy("station_id").agg(
        F.avg("air_temp_c").alias("mean_temp"), F.avg("wind_speed_kmh").alias("mean_wind")
    )
    joined = wide.join(overall, "station_id")
    cols = [F.coalesce(F.col(f"{h}_t"), F.col("mean_temp"), F.lit(0.0)).alias(f"t{h}") for h in HOURS]
    cols += [F.coalesce(F.col(f"{h}_w"), F.col("mean_wind"), F.lit(0.0)).alias(f"w{h}") for h in HOURS]
    return joined.select("station_id", "mean_temp", "mean_wind", *cols)


CLUSTERS = "station_id long, cluster int, mean_temp double, mean_wind double, distance double"


def station_climate_clusters(current: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Cluster stations by their standardised daily cycles.

    Returns station_id, cluster (0 to k-1), the station's mean temperature and
    wind, and its distance to the cluster centre in standardised units.
    """
    profiles = daily_cycles(current)
    if profiles.isEmpty():
        return current.sparkSession.createDataFrame([], CLUSTERS)
    features = [f"t{h}" for h in HOURS] + [f"w{h}" for h in HOURS]
    pipeline = Pipeline(
        stages=[
            VectorAssembler(inputCols=features, outputCol="raw"),
            StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
            KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster"),
        ]
    )
    model = pipeline.fit(profiles)
    centres = model.stages[-1].clusterCenters()
    scored = model.transform(profiles)
    spark = current.sparkSession
    centre_df = spark.createDataFrame(
        [(i, [float(x) for x in c]) for i, c in enumerate(centres)], "cluster int, centre array<double>"
    )
    with_centre = scored.withColumn("f", vector_to_array("features")).join(centre_df, "cluster")
    distance = F.sqrt(
        F.aggregate(
            F.zip_with("f", "centre", lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return with_centre.select(
        "station_id", F.col("cluster").cast("int").alias("cluster"), "mean_temp", "mean_wind",
        distance.alias("distance"),
    )
