"""Download request manifests: which files the two feeds should deliver.

Stations, points and dates are data, so a manifest for one station-month and
one for a network over decades are the same plan: the register is crossed
with a generated date sequence inside each row (``explode(sequence(...))``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wxfact.constants import (
    OBS_TIME_BASIS,
    OBS_TIME_FRAME,
    REQUESTED_PARAMETERS,
    SOLAR_COMMUNITY,
    SOLAR_FORMAT,
    SOLAR_TIME_STANDARD,
)
from wxfact.sources.landing import Landing

DEFAULT_END = dt.date(2024, 12, 31)
DEFAULT_DAYS = 30


def daily_request_manifest(
    stations: DataFrame, end: dt.date = DEFAULT_END, days: int = DEFAULT_DAYS
) -> DataFrame:
    """One observation request per station and date of the window ending on ``end``."""
    last = F.lit(end).cast("date")
    dates = F.sequence(F.date_sub(last, days - 1), last)
    rows = stations.select(
        F.col("station_id").cast("long").alias("station_id"),
        F.explode(dates).alias("request_date"),
    )
    return rows.select(
        "station_id",
        "request_date",
        F.year("request_date").alias("year"),
        F.month("request_date").alias("month"),
        F.dayofmonth("request_date").alias("day"),
        F.lit(OBS_TIME_BASIS).alias("time_basis"),
        F.lit(OBS_TIME_FRAME).cast("int").alias("time_frame"),
        F.concat(
            F.col("station_id").cast("string"),
            F.lit("_"),
            F.date_format("request_date", "yyyyMMdd"),
            F.lit(".csv"),
        ).alias("file_name"),
    )


def range_request_manifest(
    points: DataFrame,
    end: dt.date = DEFAULT_END,
    days: int = DEFAULT_DAYS,
    parameters: list[str] | None = None,
) -> DataFrame:
    """One solar request per point covering the whole window ending on ``end``."""
    parameters = list(parameters or REQUESTED_PARAMETERS)
    last = F.lit(end).cast("date")
    start_key = F.date_format(F.date_sub(last, days - 1), "yyyyMMdd")
    end_key = F.date_format(last, "yyyyMMdd")
    return points.select(
        F.col("point_id").cast("long").alias("point_id"),
        "latitude",
        "longitude",
        start_key.alias("start_key"),
        end_key.alias("end_key"),
        F.lit(",".join(parameters)).alias("parameters"),
        F.lit(SOLAR_COMMUNITY).alias("community"),
        F.lit(SOLAR_FORMAT).alias("format"),
        F.lit(SOLAR_TIME_STANDARD).alias("time_standard"),
        F.concat_ws("_", F.col("point_id").cast("string"), start_key, end_key).alias("stem"),
    ).select(
        "point_id", "latitude", "longitude", "start_key", "end_key", "parameters",
        "community", "format", "time_standard",
        F.concat(F.col("stem"), F.lit(".json")).alias("file_name"),
    )


def _without_data(due: DataFrame, attempts: DataFrame, feed: str, first: dt.date, last: dt.date) -> DataFrame:
    """Months from ``first`` to ``last`` in which no attempt of a source brought data."""
    months = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("INTERVAL 1 MONTH"))
    wanted = due.select("source_id", F.explode(F.transform(months, lambda m: F.date_format(m, "yyyy-MM"))).alias("month"))
    tried = attempts.groupBy("source_id", F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.count("*").alias("attempts"), F.max("at").alias("last_attempt"), F.bool_or("ok").alias("ok")
    )
    return (
        wanted.join(tried, ["source_id", "month"], "left")
        .where(~F.coalesce("ok", F.lit(False)))
        .select(
            F.lit(feed).alias("feed"),
            "source_id",
            "month",
            F.when(F.col("attempts").isNull(), "never_landed").otherwise("no_data").alias("reason"),
            F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
            "last_attempt",
        )
    )


def backfill_request_manifest(
    landing: Landing, staged_solar: DataFrame, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """Station months and solar point months that still have no data and must be requested again.

    One attempt that brought rows is enough, whatever failed before or after it.
    ``first`` and ``last`` are days in the first and last month.
    """
    first, last = first.replace(day=1), last.replace(day=1)

    def outcome(files: DataFrame, rows: DataFrame, file_id: str, source: str, day: str, at: str) -> DataFrame:
        filled = rows.select(file_id).distinct().withColumn("ok", F.lit(True))
        return files.join(filled, file_id, "left").select(
            F.col(source).alias("source_id"), F.col(day).alias("day"), F.col(at).alias("at"), "ok"
        )

    observed = outcome(landing.obs_files, landing.obs_rows, "file_id", "station_id", "request_date", "landed_at")
    fetched = outcome(landing.solar_docs, staged_solar, "doc_id", "point_id", "window_start", "fetched_at")
    stations = landing.stations.select(F.col("station_id").alias("source_id"))
    points = landing.solar_points.select(F.col("point_id").alias("source_id"))
    return _without_data(stations, observed, "observations", first, last).unionByName(
        _without_data(points, fetched, "solar", first, last)
    )
