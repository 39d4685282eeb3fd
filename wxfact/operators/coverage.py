"""Which hours each load brought, kept as bitmaps that can be merged.

A station's hours in one load are bits: one bitmap holds 32,768 hours, about four
years. Loads are united by OR, so a repeated hour counts once and a load can be
counted again without reading the loads before it. Readings off the full hour have
bitmaps of their own for each offset into the hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wxfact.functions.times import utc_month

HOUR_US = 3_600_000_000
BITMAPS = ["station_id", "load_month", "past_hour", "bucket"]


def load_bitmaps(staged_with_landing: DataFrame) -> DataFrame:
    """Rows and hours of each station and monthly load, as one row for each bitmap."""
    at = F.unix_micros("timestamp_utc")
    hour = F.floor(at / HOUR_US)
    rows = staged_with_landing.where("timestamp_utc is not null").select(
        "station_id", utc_month("landed_at").alias("load_month"), (at - hour * HOUR_US).alias("past_hour"), hour.alias("hour")
    )
    bits = rows.groupBy(*BITMAPS[:3], F.bitmap_bucket_number("hour").alias("bucket"))
    return bits.agg(F.count("*").alias("rows"), F.bitmap_construct_agg(F.bitmap_bit_position("hour")).alias("hours"))


def coverage_by_load(bitmaps: DataFrame) -> DataFrame:
    """Per station and load: rows, hours in it, hours that no earlier load has, and all hours so far."""
    so_far = Window.partitionBy("station_id", "past_hour", "bucket").orderBy("load_month")
    loads = bitmaps.withColumn("known", F.bitmap_count(F.bitmap_or_agg("hours").over(so_far)))
    before = F.coalesce(F.lag("known").over(so_far), F.lit(0))
    each = loads.withColumn("new", F.col("known") - before).groupBy("station_id", "load_month").agg(
        F.sum("rows").alias("rows"), F.sum(F.bitmap_count("hours")).alias("hours_in_load"), F.sum("new").alias("new_hours")
    )
    return each.withColumn("total_hours", F.sum("new_hours").over(Window.partitionBy("station_id").orderBy("load_month")))
