"""Staging: landed text and documents to typed hourly rows in UTC.

Observations are typed row by row after joining each line to its file (for the
requested station) and the station register (for the local time zone); no row
is shuffled except by those two dimension joins, which Spark broadcasts when
the dimensions are small. Solar documents are parsed with a declared schema
and unnested inside each row, so the solar side does not shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfact.constants import (
    IRRADIANCE_PARAMETERS,
    PARAMETER_COLUMNS,
    REQUESTED_PARAMETERS,
    SOLAR_FILL_VALUE,
)
from wxfact.functions.numbers import parse_decimal
from wxfact.functions.times import parse_hour_key, parse_wall_clock, standard_to_utc
from wxfact.operators.clocks import clock_periods, with_utc
from wxfact.schemas import SOLAR_DOCUMENT

OBS_COLUMNS = [
    "station_id",
    "file_id",
    "timestamp_utc",
    "latitude",
    "longitude",
    "air_temp_c",
    "wind_speed_kmh",
]


def observation_lines(obs_rows: DataFrame, obs_files: DataFrame, stations: DataFrame) -> DataFrame:
    """Raw observation lines with their file's station, landing time and the station's zone.

    Every line is kept, even one whose file or station is unknown.
    """
    files = obs_files.select("file_id", "station_id", "landed_at")
    zones = stations.select("station_id", "tz_name")
    return obs_rows.join(files, "file_id", "left").join(zones, "station_id", "left")


def type_observation_lines(
    lines: DataFrame, stations: DataFrame, zone: str | None = None, standard: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Typed staged columns from raw observation lines (see ``observation_lines``).

    Local times are read in each station's ``tz_name``, or in ``zone`` for all
    rows when given (an IANA name or a fixed offset such as ``-05:00``, which
    reads the times as true standard time). ``standard`` reads them as each
    station's standard time all year. ``landed_at`` and the columns of ``carry`` are
    kept after the staged columns. ``stations`` names the zones whose clock changes are needed.
    """
    if zone is not None:
        lines, stations = lines.withColumn("tz_name", F.lit(zone)), stations.sparkSession.range(1).select(F.lit(zone).alias("tz_name"))
    timed = lines.withColumn("_wall", parse_wall_clock("date_time_lst"))
    if standard:
        timed = timed.withColumn("timestamp_utc", standard_to_utc("_wall", "tz_name"))
    else:
        timed = with_utc(timed, "_wall", "tz_name", clock_periods(stations))
    return timed.select(
        F.col("station_id").cast("long").alias("station_id"),
        F.col("file_id").cast("long").alias("file_id"),
        "timestamp_utc",
        parse_decimal("latitude_y").alias("latitude"),
        parse_decimal("longitude_x").alias("longitude"),
        parse_decimal("temp_c").alias("air_temp_c"),
        parse_decimal("wind_spd_kmh").alias("wind_speed_kmh"),
        "landed_at",
        *carry,
    )


def stage_observations(
    obs_rows: DataFrame, obs_files: DataFrame, stations: DataFrame, zone: str | None = None
) -> DataFrame:
    """One typed row per landed observation line, a bag: repeats and nulls are kept.

    ``timestamp_utc`` is the line's local standard time read in the station's
    zone and converted to UTC; it is null when the text is unreadable or the
    wall time is skipped or repeated by a clock change. Numbers are null when
    empty, absent from the file's header, non-numeric or NaN.
    """
    lines = observation_lines(obs_rows, obs_files, stations)
    return type_observation_lines(lines, stations, zone).select(*OBS_COLUMNS)


def stage_observations_with_landing(
    obs_rows: DataFrame, obs_files: DataFrame, stations: DataFrame
) -> DataFrame:
    """``stage_observations`` plus the landing time of each row's file."""
    lines = observation_lines(obs_rows, obs_files, stations)
    return type_observation_lines(lines, stations)


# ---------------------------------------------------------------------------
# Solar documents
# ---------------------------------------------------------------------------


def parse_solar_documents(solar_docs: DataFrame) -> DataFrame:
    """Add ``doc`` (the parsed body), its position, and ``is_object`` (the whole body is one JSON object).

    The position is read here, once for a document and not for each of its hours.
    """
    # Spark's JSON functions ignore what follows a value; as an array's only element, the body must be all of it.
    alone = F.json_array_length(F.concat(F.lit("["), F.col("body"), F.lit("]"))) == 1
    is_object = F.coalesce(alone & F.col("body").rlike(r"^\s*\{") & F.col("body").rlike(r"\}\s*$"), F.lit(False))
    docs = solar_docs.withColumn("doc", F.from_json("body", SOLAR_DOCUMENT, {"mode": "PERMISSIVE"}))
    return docs.withColumns({"is_object": is_object, "latitude": _coordinate(1), "longitude": _coordinate(0)})


def _coordinate(i: int) -> Column:
    return parse_decimal(F.get(F.col("doc.geometry.coordinates"), i))


def has_coordinates() -> Column:
    """Whether the parsed body's first two coordinates are numbers."""
    return F.col("latitude").isNotNull() & F.col("longitude").isNotNull()


def valid_document() -> Column:
    """A body counts when it holds two coordinate numbers and a parameter object."""
    return (
        F.col("is_object")
        & has_coordinates()
        & F.col("doc.properties.parameter").isNotNull()
    )


def _series(name: str) -> Column:
    """One parameter's hour → value map, empty when the parameter is absent."""
    empty = F.create_map().cast("map<string,string>")
    return F.coalesce(F.col("doc.properties.parameter").getField(name), empty)


def _measure(text: Column) -> Column:
    value = parse_decimal(text)
    return F.when(value != F.lit(SOLAR_FILL_VALUE), value)


def _appender(i: int):
    """Lambda adding series ``i`` as field ``p{i}`` to the struct of the series before it."""

    def combine(k: Column, acc: Column, v: Column) -> Column:
        fields = [acc.getField(f"p{j}").alias(f"p{j}") for j in range(i)]
        return F.struct(*fields, v.alias(f"p{i}"))

    return combine


def _aligned(parameters: list[str]) -> Column:
    """Merge parameter series on their hour keys into one map of hour → struct of values.

    ``map_zip_with`` joins two maps by key inside the row, so aligning the series
    of one document needs neither a shuffle nor a per-key lookup.
    """
    merged = F.transform_values(_series(parameters[0]), lambda k, v: F.struct(v.alias("p0")))
    for i, name in enumerate(parameters[1:], start=1):
        merged = F.map_zip_with(merged, _series(name), _appender(i))
    return merged


def _stage_solar(solar_docs: DataFrame, parameters: list[str], carry: tuple = ()) -> DataFrame:
    # Validity is folded into the explode (an invalid document explodes to nothing)
    # rather than written as a filter: Catalyst would push such a filter below the
    # projection and parse every body twice.
    docs = parse_solar_documents(solar_docs)
    series = F.when(valid_document(), _aligned(parameters))
    hours = docs.select(
        F.col("point_id").cast("long").alias("point_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "latitude",
        "longitude",
        *carry,
        F.explode(series).alias("hour_key", "v"),
    )
    values = [
        _measure(F.col("v").getField(f"p{i}")).alias(PARAMETER_COLUMNS[name])
        for i, name in enumerate(parameters)
    ]
    return hours.select(
        "point_id",
        "doc_id",
        "hour_key",
        parse_hour_key("hour_key").alias("timestamp_utc"),
        "latitude",
        "longitude",
        *values,
        *carry,
    )


def stage_solar(solar_docs: DataFrame) -> DataFrame:
    """One row per valid document and hour key found in any irradiance parameter.

    Longitude is coordinate 0 and latitude coordinate 1. Values equal to the
    fill value -999.0 become null; other negatives stay. Hours present only in
    the modelled temperature or wind series give no row. Unparseable bodies are
    skipped. A document fetched twice contributes its rows twice.
    """
    return _stage_solar(solar_docs, IRRADIANCE_PARAMETERS)


def stage_solar_all_parameters(solar_docs: DataFrame) -> DataFrame:
    """Like ``stage_solar`` over all five requested parameters, adding ``t2m_c`` and ``ws10m_ms``."""
    return _stage_solar(solar_docs, REQUESTED_PARAMETERS)


def stage_solar_with_fetch(solar_docs: DataFrame) -> DataFrame:
    """``stage_solar`` rows with the document's ``fetched_at``."""
    return _stage_solar(solar_docs, IRRADIANCE_PARAMETERS, carry=("fetched_at",))


def stage_solar_all_parameters_with_fetch(solar_docs: DataFrame) -> DataFrame:
    """``stage_solar_all_parameters`` rows with the document's ``fetched_at``."""
    return _stage_solar(solar_docs, REQUESTED_PARAMETERS, carry=("fetched_at",))


def stage_any_parameter(solar_docs: DataFrame) -> DataFrame:
    """One row per valid document, parameter and hour key, whatever the parameters are called.

    Parameters are read as a map of texts, each of which is then read as a map of
    hours. So no name is declared, and a parameter that holds something else gives
    no rows and spoils no other. Values follow the same rules as in ``stage_solar``.
    """
    texts = F.from_json("body", "properties struct<parameter: map<string,string>>").properties.parameter
    docs = parse_solar_documents(solar_docs).select(
        F.col("point_id").cast("long").alias("point_id"),
        F.col("doc_id").cast("long").alias("doc_id"),
        "latitude",
        "longitude",
        F.when(valid_document(), texts).alias("parameters"),
    )
    named = docs.select("point_id", "doc_id", "latitude", "longitude", F.explode("parameters").alias("parameter", "hours"))
    hours = F.explode(F.from_json("hours", "map<string,string>")).alias("hour_key", "text")
    rows = named.select("point_id", "doc_id", "parameter", "latitude", "longitude", hours)
    timed = rows.withColumns({"timestamp_utc": parse_hour_key("hour_key"), "value": _measure(F.col("text"))})
    return timed.select("point_id", "doc_id", "parameter", "hour_key", "timestamp_utc", "latitude", "longitude", "value")
