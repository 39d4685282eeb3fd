"""Hourly series per location or station: gaps, gap filling, interpolation,
high-wind episodes and trailing means.

Windows here are partitioned by a location or a station and ordered by time.
They run on current or distinct hourly rows, so one partition holds at most one
row per hour of the span (per location), however often the source repeats a
key; the calendar bounds every partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfact.constants import HIGH_WIND_KMH

LOCATION = ["latitude", "longitude"]
HOUR_US = 3_600_000_000
DAY_US = 24 * HOUR_US


def fill_hourly_gaps(current: DataFrame, method: str = "none") -> DataFrame:
    """Add a row for every missing hour between each location's first and last hour.

    Added rows have ``is_filled`` true and null measures under ``method='none'``;
    under ``'forward'`` each measure takes the latest earlier non-null value of
    the location. Existing rows are never changed. Hours are counted from the
    location's first reading; the missing ones are generated between each row and
    its successor, so no calendar table is joined.
    """
    if method not in ("none", "forward"):
        raise ValueError("method must be 'none' or 'forward'")
    w = Window.partitionBy(*LOCATION).orderBy("timestamp_utc")
    so_far = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base = current.select(*LOCATION, "timestamp_utc", "air_temp_c", "wind_speed_kmh").withColumns(
        {
            "first_us": F.first(F.unix_micros("timestamp_utc")).over(so_far),
            "next_us": F.lead(F.unix_micros("timestamp_utc")).over(w),
            "carry_temp": F.last("air_temp_c", ignorenulls=True).over(so_far),
            "carry_wind": F.last("wind_speed_kmh", ignorenulls=True).over(so_far),
        }
    )
    existing = base.select(
        *LOCATION, "timestamp_utc", "air_temp_c", "wind_speed_kmh", F.lit(False).alias("is_filled")
    )
    here = F.unix_micros("timestamp_utc") - F.col("first_us")
    first_missing = F.floor(here / HOUR_US) + 1
    last_missing = F.ceil((F.col("next_us") - F.col("first_us")) / HOUR_US) - 1
    gaps = base.where(last_missing >= first_missing)
    forward = method == "forward"
    filled = gaps.select(
        *LOCATION,
        F.explode(F.sequence(first_missing, last_missing)).alias("hour"),
        "first_us",
        (F.col("carry_temp") if forward else F.lit(None).cast("double")).alias("air_temp_c"),
        (F.col("carry_wind") if forward else F.lit(None).cast("double")).alias("wind_speed_kmh"),
        F.lit(True).alias("is_filled"),
    ).withColumn("timestamp_utc", F.timestamp_micros(F.col("first_us") + F.col("hour") * HOUR_US))
    return existing.unionByName(filled.select(*existing.columns))


def interpolate_temperature_gaps(filled: DataFrame, max_gap_hours: int = 6) -> DataFrame:
    """Linearly interpolate null temperatures between the nearest known neighbours.

    A row is filled when the nearest earlier and later non-null temperatures of
    its location lie at most ``max_gap_hours`` apart; the search frames are
    bounded by that distance, so each row looks at a fixed number of rows.
    """
    t = F.unix_micros("timestamp_utc")
    span = max_gap_hours * HOUR_US
    w = Window.partitionBy(*LOCATION).orderBy(F.col("_t"))
    known = F.when(F.col("air_temp_c").isNotNull(), F.struct(F.col("_t").alias("t"), F.col("air_temp_c").alias("v")))
    rows = filled.withColumn("_t", t).withColumns(
        {
            "_prev": F.last(known, ignorenulls=True).over(w.rangeBetween(-span, -1)),
            "_next": F.first(known, ignorenulls=True).over(w.rangeBetween(1, span)),
        }
    )
    can = (
        F.col("air_temp_c").isNull()
        & F.col("_prev").isNotNull()
        & F.col("_next").isNotNull()
        & ((F.col("_next.t") - F.col("_prev.t")) <= span)
    )
    value = F.col("_prev.v") + (F.col("_next.v") - F.col("_prev.v")) * (
        (F.col("_t") - F.col("_prev.t")) / (F.col("_next.t") - F.col("_prev.t"))
    )
    return rows.select(
        *LOCATION,
        "timestamp_utc",
        F.when(can, value).otherwise(F.col("air_temp_c")).alias("air_temp_c"),
        can.alias("is_interpolated"),
    )


def high_wind_episodes(current: DataFrame, threshold: float = HIGH_WIND_KMH) -> DataFrame:
    """Runs of consecutive high-wind hours per station, with start, end, length and peak.

    A run starts where the reading before is not exactly one hour earlier.
    """
    high = (
        current.where(F.col("wind_speed_kmh") >= threshold)
        .groupBy("station_id", "timestamp_utc")
        .agg(F.max("wind_speed_kmh").alias("peak"))
    )
    w = Window.partitionBy("station_id").orderBy("timestamp_utc")
    since = F.unix_micros("timestamp_utc") - F.lag(F.unix_micros("timestamp_utc")).over(w)
    starts = F.coalesce(since != HOUR_US, F.lit(True)).cast("int")
    return (
        high.withColumn("starts", starts)
        .withColumn("island", F.sum("starts").over(w))
        .groupBy("station_id", "island")
        .agg(
            F.min("timestamp_utc").alias("start_utc"),
            F.max("timestamp_utc").alias("end_utc"),
            F.count(F.lit(1)).alias("hours"),
            F.max("peak").alias("peak_wind"),
        )
        .select("station_id", "start_utc", "end_utc", "hours", "peak_wind")
    )


def rolling_temperature_anomaly(current: DataFrame, days: int = 30) -> DataFrame:
    """Each row's temperature against its station's mean over the trailing ``days`` days.

    The frame is ``(t - days, t]`` over the station's current rows, the row itself included.
    Its sum is the difference of two running sums, which grow with each row
    instead of adding up every frame anew; decimals keep the difference exact.
    """
    rows = current.where(F.col("air_temp_c").isNotNull() & F.col("station_id").isNotNull())
    ordered = Window.partitionBy("station_id").orderBy(F.unix_micros("timestamp_utc"))
    now, before = (ordered.rangeBetween(Window.unboundedPreceding, end) for end in (0, -days * DAY_US))
    exact = F.col("air_temp_c").try_cast("decimal(28,10)")
    total = F.coalesce(F.sum(exact).over(now), F.lit(0)) - F.coalesce(F.sum(exact).over(before), F.lit(0))
    # Values beyond the decimal are rare junk: a running sum of doubles would keep their rounding for ever.
    frame = ordered.rangeBetween(-days * DAY_US + 1, 0)
    beyond = F.coalesce(F.sum(F.when(exact.isNull(), F.col("air_temp_c"))).over(frame), F.lit(0.0))
    n_window = F.count("air_temp_c").over(now) - F.count("air_temp_c").over(before)
    return rows.select(
        "station_id",
        "latitude",
        "longitude",
        "timestamp_utc",
        "air_temp_c",
        ((total.cast("double") + beyond) / n_window).alias("rolling_mean"),
        n_window.alias("n_window"),
    ).select(
        "station_id",
        "latitude",
        "longitude",
        "timestamp_utc",
        "air_temp_c",
        "rolling_mean",
        (F.col("air_temp_c") - F.col("rolling_mean")).alias("anomaly"),
        "n_window",
    )
