"""Current values: one row per location and hour, the most recent landing winning.

Re-fetched months repeat keys with revised values. The winner of a key is the
row from the file with the latest ``landed_at``, then the largest ``file_id``;
inside that file the largest temperature, then the largest wind (nulls
lowest). The rule is a total order on rows, so merging loads one at a time in
any grouping gives the same table as merging everything at once, and merging
a file again changes nothing.

The winner is a ``max`` over a struct whose fields are the order keys, so each
map task already reduces repeated keys before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfact.schemas import KEY

CURRENT_COLUMNS = [
    "latitude",
    "longitude",
    "timestamp_utc",
    "station_id",
    "file_id",
    "air_temp_c",
    "wind_speed_kmh",
    "landed_at",
]


def latest_observations(staged_with_landing: DataFrame) -> DataFrame:
    """Current observation rows from staged rows that carry their file's ``landed_at``.

    Rows with a null latitude, longitude or time are left out.
    """
    complete = staged_with_landing.where(
        F.col("latitude").isNotNull()
        & F.col("longitude").isNotNull()
        & F.col("timestamp_utc").isNotNull()
    )
    ranked = F.struct(
        F.col("landed_at"),
        F.col("file_id"),
        F.col("air_temp_c"),
        F.col("wind_speed_kmh"),
        F.col("station_id"),
    )
    winners = complete.groupBy(*KEY).agg(F.max(ranked).alias("w"))
    return winners.select(
        *KEY,
        F.col("w.station_id").alias("station_id"),
        F.col("w.file_id").alias("file_id"),
        F.col("w.air_temp_c").alias("air_temp_c"),
        F.col("w.wind_speed_kmh").alias("wind_speed_kmh"),
        F.col("w.landed_at").alias("landed_at"),
    )


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Merge new staged rows (with ``landed_at``) into a current table by the winner rule."""
    return latest_observations(current.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS)))


def latest_solar(staged_with_fetch: DataFrame, values: list[str]) -> DataFrame:
    """One solar row per point and UTC hour from the latest fetched document (then largest doc id)."""
    timed = staged_with_fetch.where(F.col("timestamp_utc").isNotNull())
    ranked = F.struct(F.col("fetched_at"), F.col("doc_id"), *[F.col(v) for v in values])
    winners = timed.groupBy("point_id", "timestamp_utc").agg(F.max(ranked).alias("w"))
    return winners.select(
        "point_id",
        "timestamp_utc",
        F.col("w.doc_id").alias("doc_id"),
        F.col("w.fetched_at").alias("fetched_at"),
        *[F.col(f"w.{v}").alias(v) for v in values],
    )


def version_history(staged_with_landing: DataFrame) -> DataFrame:
    """Every version of each location's hourly reading, with the time it was valid.

    A version starts where a landing changes a measure and ends (``valid_to``)
    where the next one starts; the last is open. The versions valid at an
    instant are the current observations of that instant.
    """
    measures = ("air_temp_c", "wind_speed_kmh")
    timed = staged_with_landing.dropna(subset=KEY)
    reading = F.max(F.struct("file_id", *measures)).alias("r")
    readings = timed.groupBy(*KEY, "landed_at").agg(reading).select(*KEY, "landed_at", "r.*")
    by_landing = Window.partitionBy(*KEY).orderBy("landed_at")
    changed = F.row_number().over(by_landing) == 1
    for m in measures:
        changed = changed | ~F.col(m).eqNullSafe(F.lag(m).over(by_landing))
    versions = readings.withColumn("starts", changed).where("starts")
    return versions.select(
        *KEY,
        *measures,
        "file_id",
        F.col("landed_at").alias("valid_from"),
        F.lead("landed_at").over(by_landing).alias("valid_to"),
    )
