"""Local time to UTC by a table of each zone's clock changes.

Converting a wall-clock time row by row asks the zone's rules several times a row.
The changes of a zone are few, though: two a year at most places. Here they are
looked up once for each zone in the station register, and kept as the periods of
wall-clock time in which one offset holds. A row then finds its period in a join on
zone and year. Times skipped or repeated by a clock change lie in no period.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.functions.times import local_to_utc

# Years in the table; other times are converted by the zone's rules row by row.
FIRST_YEAR, LAST_YEAR = 1950, 2049
START_US, END_US = -631_152_000_000_000, 2_524_608_000_000_000  # their first and last instant
# No zone has changed its clocks twice in so short a time.
STEP_US = 3 * 86_400_000_000
# Halvings from STEP_US to a second.
HALVINGS = 18


def _offset(instant_us: Column, zone: Column) -> Column:
    """The zone's offset in microseconds at an instant."""
    utc = F.timestamp_micros(instant_us).cast("timestamp_ntz")
    return F.unix_micros(F.convert_timezone(F.lit("UTC"), zone, utc).cast("timestamp")) - instant_us


def clock_changes(zones: DataFrame) -> DataFrame:
    """tz_name, change_us, before and after (offsets) of every clock change; the start of the table counts as one."""
    named = zones.where(F.col("tz_name").isNotNull()).select("tz_name").distinct()
    probes = named.select("tz_name", F.explode(F.sequence(F.lit(START_US), F.lit(END_US), F.lit(STEP_US))).alias("at"))
    probes = probes.withColumn("after", _offset(F.col("at"), F.col("tz_name")))
    before = F.lag("after").over(Window.partitionBy("tz_name").orderBy("at"))
    changed = probes.withColumn("before", before).where("before is null or before != after")

    def halve(span: Column, _: Column) -> Column:
        middle = F.floor((span["low"] + span["high"]) / 2_000_000) * 1_000_000
        later = _offset(middle, F.col("tz_name")) == F.col("before")
        return F.struct(F.when(later, middle).otherwise(span["low"]).alias("low"), F.when(later, span["high"]).otherwise(middle).alias("high"))

    span = F.struct((F.col("at") - STEP_US).alias("low"), F.col("at").alias("high"))
    found = F.aggregate(F.sequence(F.lit(1), F.lit(HALVINGS)), span, halve)["high"]
    return changed.select("tz_name", F.when(F.col("before").isNull(), F.col("at")).otherwise(found).alias("change_us"), "before", "after")


def clock_periods(zones: DataFrame) -> DataFrame:
    """Wall-clock periods (clock_zone, clock_year, wall_from, wall_to, offset_us) in which each time occurs once.

    A period that spans several years has a row for each. At most a few rows for
    each of the world's zones and years, so the table can go to every task.
    """
    following = Window.partitionBy("tz_name").orderBy("change_us")
    starts = F.col("change_us") + F.greatest("before", "after")
    ends = F.lead("change_us").over(following) + F.least("after", F.lead("after").over(following))
    periods = clock_changes(zones).select(
        F.col("tz_name").alias("clock_zone"),
        starts.alias("wall_from"),
        F.coalesce(ends, F.lit(END_US + STEP_US)).alias("wall_to"),
        F.col("after").alias("offset_us"),
    )
    years = F.sequence(F.year(F.timestamp_micros("wall_from")), F.year(F.timestamp_micros("wall_to")))
    return F.broadcast(periods.select("*", F.explode(years).alias("clock_year")))


def with_utc(rows: DataFrame, wall: str, zone: str, periods: DataFrame, name: str = "timestamp_utc") -> DataFrame:
    """Add the UTC instant of a wall-clock time (TIMESTAMP_NTZ) in the row's zone; null if it occurs never or twice."""
    local = F.unix_micros(F.col(wall).cast("timestamp"))
    here = (F.col("clock_zone") == F.col(zone)) & (F.col("clock_year") == F.year(wall))
    joined = rows.join(periods, here & (local >= F.col("wall_from")) & (local < F.col("wall_to")), "left")
    # Offsets at the ends of the table need the years beyond.
    beyond = ~F.year(wall).between(FIRST_YEAR + 1, LAST_YEAR - 1)
    utc = F.when(beyond, local_to_utc(wall, zone)).otherwise(F.timestamp_micros(local - F.col("offset_us")))
    return joined.withColumn(name, utc).drop("clock_zone", "clock_year", "wall_from", "wall_to", "offset_us")
