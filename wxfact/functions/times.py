"""Wall-clock parsing, zone conversion and UTC calendar parts.

All functions assume the session time zone is UTC (see ``wxfact.session``), so
that TIMESTAMP values, dates and hour texts are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Local observation time: date and time separated by a space or 'T', optional seconds.
WALL_CLOCK_PATTERN = r"^\s*\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}(:\d{2})?\s*$"

# Solar feed hour key: UTC year, month, day and hour.
HOUR_KEY_PATTERN = r"^\d{10}$"

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_wall_clock(text: Column | str) -> Column:
    """Read local wall-clock text as TIMESTAMP_NTZ; anything else gives null.

    Accepts ``yyyy-MM-dd HH:mm`` with optional ``:ss`` and a space or ``T``
    between date and time, after trimming white space. Impossible dates and
    times (2024-02-30, hour 24, second 60) give null. Spark's cast reads more
    shapes than that, so the pattern decides first.
    """
    text = _col(text)
    return F.when(text.rlike(WALL_CLOCK_PATTERN), text.try_cast("timestamp_ntz"))


def local_to_utc(wall: Column | str, zone: Column | str) -> Column:
    """Convert a wall-clock time in ``zone`` to a UTC instant (TIMESTAMP).

    A time that does not exist (skipped by a spring clock change) or occurs
    twice (repeated by an autumn change) gives null: Spark would silently shift
    the first forward and resolve the second to its earlier instant. So the
    time exists when the instant converts back to the same wall time. The zone's
    offset a day later gives the only other instant that can show the same wall
    time, however far the clocks move.
    """
    wall, zone = _col(wall), _col(zone)
    utc = F.convert_timezone(zone, F.lit("UTC"), wall)

    def back(instant: Column) -> Column:
        return F.convert_timezone(F.lit("UTC"), zone, instant)

    day = F.expr("INTERVAL 1 DAY")
    moved = back(utc + day) - (wall + day)
    once = (moved == F.expr("INTERVAL 0 SECOND")) | (back(utc - moved) != wall)
    return F.when((back(utc) == wall) & once, utc.cast("timestamp"))


def standard_to_utc(wall: Column | str, zone: Column | str) -> Column:
    """Read a wall-clock time as the zone's standard time, in summer too, and convert it to UTC.

    Standard time is the smaller of the year's January and July offsets, so that
    it holds on both hemispheres and no clock change loses or repeats an hour. From
    November on the next January counts: where clocks are no longer set back, as in
    Yukon in 2020, what was summer time is standard time from then on.
    """
    wall, zone = _col(wall), _col(zone)

    def behind(year: Column, month: int) -> Column:
        start = F.make_timestamp_ntz(year, F.lit(month), F.lit(1), F.lit(0), F.lit(0), F.lit(0))
        return F.convert_timezone(zone, F.lit("UTC"), start) - start

    january = F.year(wall) + F.when(F.month(wall) >= 11, 1).otherwise(0)
    return (wall + F.greatest(behind(january, 1), behind(F.year(wall), 7))).cast("timestamp")


def zone_rule_null(wall: Column | str, zone: Column | str) -> Column:
    """True when the wall-clock time is readable but falls in a clock-change gap or overlap."""
    wall = _col(wall)
    return wall.isNotNull() & _col(zone).isNotNull() & local_to_utc(wall, zone).isNull()


def parse_hour_key(key: Column | str) -> Column:
    """Read a ten-digit ``yyyyMMddHH`` key as a UTC hour; invalid keys (hour 24, junk) give null."""
    key = _col(key)
    day = [F.substring(key, 1, 4), F.lit("-"), F.substring(key, 5, 2), F.lit("-"), F.substring(key, 7, 2)]
    spelled = F.concat(*day, F.lit(" "), F.substring(key, 9, 2), F.lit(":00"))
    return F.when(key.rlike(HOUR_KEY_PATTERN), spelled.try_cast("timestamp"))


def hour_of_day(ts: Column | str) -> Column:
    """The UTC hour as two-digit text, '00' to '23'."""
    return F.date_format(_col(ts), "HH")


def utc_month(ts: Column | str) -> Column:
    """The UTC calendar month as ``yyyy-MM`` text."""
    return F.date_format(_col(ts), "yyyy-MM")


def hours_in_month(ts: Column | str) -> Column:
    """Number of hours in the calendar month of ``ts`` (696 for 2024-02)."""
    return (F.dayofmonth(F.last_day(_col(ts))) * 24).cast("int")


def epoch_hours(ts: Column | str) -> Column:
    """Whole hours since 1970-01-01 UTC, for hour arithmetic on timestamps."""
    return F.floor(F.unix_micros(_col(ts)) / F.lit(3_600_000_000)).cast("long")
