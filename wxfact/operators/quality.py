"""Data-quality checks over the landing area and the staged tables.

Every check is a job over all landings at once and returns findings as rows,
so one bad file never stops a run: it becomes a row in the findings table.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.constants import IRRADIANCE_PARAMETERS, REQUIRED_OBS_COLUMNS, TIME_COLUMN
from wxfact.functions.numbers import parse_decimal
from wxfact.functions.text import casefold_trim, split_csv_line
from wxfact.functions.times import parse_hour_key, parse_wall_clock, zone_rule_null
from wxfact.operators.manifest import DEFAULT_DAYS, DEFAULT_END, daily_request_manifest
from wxfact.operators.staging import has_coordinates, parse_solar_documents
from wxfact.schemas import KEY

# --------------------------------------------------------------------------- landed observation files


def check_files_present(
    stations: DataFrame,
    obs_files: DataFrame,
    end: dt.date = DEFAULT_END,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """Requested observation files that never landed ('missing') or landed only empty ('empty')."""
    requests = daily_request_manifest(stations, end, days).select(
        "file_name", "station_id", "request_date"
    )
    landed = obs_files.groupBy("file_name").agg(F.max(F.col("byte_size") > 0).alias("has_data"))
    joined = requests.join(landed, "file_name", "left").where(~F.coalesce("has_data", F.lit(False)))
    return joined.select(
        F.col("file_name").alias("source_file"),
        "station_id",
        "request_date",
        F.lit("file_present").alias("check"),
        F.when(F.col("has_data").isNull(), "missing").otherwise("empty").alias("detail"),
    )


def header_fields(obs_files: DataFrame) -> DataFrame:
    """Landings with a header line, with the header split into its column names."""
    return obs_files.where(F.col("header").isNotNull()).withColumn(
        "fields", split_csv_line("header")
    )


def check_required_columns(
    obs_files: DataFrame, required: list[str] | None = None
) -> DataFrame:
    """Landings whose header lacks required columns, with the missing names in required order."""
    required = list(REQUIRED_OBS_COLUMNS if required is None else required)
    if not required:
        return obs_files.select(
            "file_id", F.col("file_name").alias("source_file"),
            F.array().cast("array<string>").alias("missing"),
        ).limit(0)
    wanted = F.array(*[F.lit(c) for c in required])
    missing = F.filter(wanted, lambda c: ~F.array_contains(F.col("fields"), c))
    return (
        header_fields(obs_files)
        .select("file_id", F.col("file_name").alias("source_file"), missing.alias("missing"))
        .where(F.size("missing") > 0)
    )


def check_timestamps(obs_files: DataFrame, obs_rows: DataFrame) -> DataFrame:
    """Landings without a time column, or with time text that cannot be read.

    ``rows`` counts the landing's data lines; ``bad_rows`` counts lines whose
    time text does not match the staging pattern (null for a missing column).
    """
    counts = obs_rows.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(parse_wall_clock("date_time_lst").isNull()).alias("bad_rows"),
    )
    files = header_fields(obs_files).select(
        "file_id",
        F.col("file_name").alias("source_file"),
        F.array_contains("fields", TIME_COLUMN).alias("has_time"),
    )
    joined = files.join(counts, "file_id", "left")
    rows = F.coalesce("rows", F.lit(0)).cast("long")
    bad = F.coalesce("bad_rows", F.lit(0)).cast("long")
    return joined.where(~F.col("has_time") | (bad > 0)).select(
        "file_id",
        "source_file",
        F.when(F.col("has_time"), "unparseable_time").otherwise("no_time_column").alias("check"),
        rows.alias("rows"),
        F.when(F.col("has_time"), bad).alias("bad_rows"),
    )


# --------------------------------------------------------------------------- solar documents


def _finding(check: str, detail: Column | None = None) -> Column:
    return F.struct(F.lit(check).alias("check"), (detail if detail is not None else F.lit(None).cast("string")).alias("detail"))


def solar_document_findings(solar_docs: DataFrame) -> DataFrame:
    """Problems of each solar response: HTTP error, no body, not JSON, no coordinates,
    a missing irradiance parameter, or hour keys that are not valid UTC hours."""
    docs = parse_solar_documents(solar_docs)
    body = F.col("body")
    empty = body.isNull() | (F.length(body) == 0)
    is_object = ~empty & F.col("is_object")
    params = F.col("doc.properties.parameter")
    # A parameter that is there but holds no hours isn't absent.
    named = F.coalesce(F.json_object_keys(F.get_json_object("body", "$.properties.parameter")), F.array().cast("array<string>"))
    empty_keys = F.array().cast("array<string>")
    keys = F.array_distinct(
        F.concat(*[F.coalesce(F.map_keys(params.getField(p)), empty_keys) for p in IRRADIANCE_PARAMETERS])
    )
    bad_keys = F.transform(
        F.filter(keys, lambda k: parse_hour_key(k).isNull()),
        lambda k: _finding("bad_hour_key", k),
    )
    none = F.array().cast("array<struct<check:string,detail:string>>")
    single = [
        F.when(F.col("http_status") != 200, _finding("http_error")),
        F.when(empty, _finding("no_body")),
        F.when(~empty & ~F.col("is_object"), _finding("not_json")),
        F.when(is_object & ~has_coordinates(), _finding("no_coordinates")),
    ] + [
        F.when(is_object & ~F.array_contains(named, p), _finding("missing_parameter", F.lit(p)))
        for p in IRRADIANCE_PARAMETERS
    ]
    findings = F.concat(
        F.array_compact(F.array(*single)),
        F.when(is_object, bad_keys).otherwise(none),
    )
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.col("file_name").alias("source_file"),
        F.explode(findings).alias("f"),
    ).select("doc_id", "source_file", F.col("f.check").alias("check"), F.col("f.detail").alias("detail"))


def quality_findings(
    stations: DataFrame,
    obs_files: DataFrame,
    obs_rows: DataFrame,
    solar_docs: DataFrame,
    end: dt.date = DEFAULT_END,
    days: int = DEFAULT_DAYS,
) -> DataFrame:
    """All landing-area findings as one bag of (source_file, check, detail)."""
    parts = [
        check_files_present(stations, obs_files, end, days).select("source_file", "check", "detail"),
        landing_findings(obs_files, obs_rows),
        solar_document_findings(solar_docs).select("source_file", "check", "detail"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _column_findings(obs_files: DataFrame) -> DataFrame:
    return check_required_columns(obs_files).select(
        "source_file",
        F.lit("required_columns").alias("check"),
        F.array_join("missing", ", ").alias("detail"),
    )


def file_findings(obs_files: DataFrame) -> DataFrame:
    """Empty files and headers without required columns, as (source_file, check, detail)."""
    empty = obs_files.where(F.col("byte_size") == 0)
    return empty.select(F.col("file_name").alias("source_file"), F.lit("empty").alias("check"), F.lit(None).cast("string").alias("detail")).unionByName(
        _column_findings(obs_files)
    )


def landing_findings(obs_files: DataFrame, obs_rows: DataFrame) -> DataFrame:
    """Header and time findings of observation landings as (source_file, check, detail)."""
    columns = _column_findings(obs_files)
    times = check_timestamps(obs_files, obs_rows).select(
        "source_file", "check", F.col("bad_rows").cast("string").alias("detail")
    )
    return columns.unionByName(times)


# --------------------------------------------------------------------------- staged observations


QUARANTINE_RULES = ["null_time", "null_location", "no_measure"]


def quarantine_reasons() -> Column:
    """Names of the rules a staged observation breaks, in rule order; empty when accepted."""
    broken = [
        F.when(F.col("timestamp_utc").isNull(), F.lit("null_time")),
        F.when(F.col("latitude").isNull() | F.col("longitude").isNull(), F.lit("null_location")),
        F.when(F.col("air_temp_c").isNull() & F.col("wind_speed_kmh").isNull(), F.lit("no_measure")),
    ]
    return F.array_compact(F.array(*broken))


def quarantine_observations(staged: DataFrame) -> DataFrame:
    """Every staged row with ``reasons``; accepted rows have an empty list."""
    return staged.withColumn("reasons", quarantine_reasons())


def check_duplicate_keys(staged: DataFrame) -> DataFrame:
    """Location-hour keys carried by more than one staged row, with their counts."""
    complete = staged.where(
        F.col("latitude").isNotNull() & F.col("longitude").isNotNull() & F.col("timestamp_utc").isNotNull()
    )
    return (
        complete.groupBy(*KEY)
        .agg(F.count(F.lit(1)).alias("row_count"))
        .where(F.col("row_count") > 1)
    )


def check_hourly_continuity(staged: DataFrame) -> DataFrame:
    """Gaps between consecutive observed hours of each station.

    Distinct hours are taken first, so a station's ordered series is bounded by
    the hours of its time span no matter how often files are re-fetched.
    """
    hours = (
        staged.where(F.col("station_id").isNotNull() & F.col("timestamp_utc").isNotNull())
        .select("station_id", "timestamp_utc")
        .distinct()
    )
    w = Window.partitionBy("station_id").orderBy("timestamp_utc")
    hour_us = 3_600_000_000
    paired = hours.withColumn("next_ts", F.lead("timestamp_utc").over(w))
    step = (F.unix_micros("next_ts") - F.unix_micros("timestamp_utc")) / F.lit(hour_us)
    gaps = paired.where(F.col("next_ts").isNotNull() & (step > 1))
    return gaps.select(
        "station_id",
        (F.col("timestamp_utc") + F.expr("INTERVAL 1 HOUR")).alias("gap_start"),
        (F.col("next_ts") - F.expr("INTERVAL 1 HOUR")).alias("gap_end"),
        (F.floor(step) - 1).cast("long").alias("missing_hours"),
    )


def dst_null_times(lines: DataFrame) -> DataFrame:
    """Readable local times that fall in a clock-change gap or overlap, per station and local date.

    ``lines`` are raw observation lines with the station's ``tz_name``. Asking a zone's
    rules takes far longer than reading a line, so they are asked once for each
    zone and time: those are bounded by the calendar, however many lines repeat them.
    """
    clocks = lines.select("tz_name", "date_time_lst").distinct().withColumn("wall", parse_wall_clock("date_time_lst"))
    # A filter on the join's own columns would be applied to every line as well; on an aggregate it stays here.
    changed = clocks.groupBy("tz_name", "date_time_lst").agg(F.min("wall").alias("wall")).where(zone_rule_null("wall", "tz_name"))
    hit = lines.select("station_id", "tz_name", "date_time_lst").join(changed, ["tz_name", "date_time_lst"])
    return hit.groupBy(
        F.col("station_id").cast("long").alias("station_id"),
        F.to_date("wall").alias("local_date"),
    ).agg(F.count(F.lit(1)).alias("rows"))


def station_register_mismatches(lines: DataFrame, stations: DataFrame) -> DataFrame:
    """Landings whose rows disagree with the station register on name, code or position.

    ``lines`` are raw observation lines with their file's ``station_id``.
    Names and codes compare trimmed and case-insensitively; positions differ
    when more than 0.001 degrees apart. Null or unreadable cells never differ.
    """
    register = stations.select(
        "station_id",
        casefold_trim("station_name").alias("reg_name"),
        casefold_trim("climate_id").alias("reg_id"),
        F.col("latitude").alias("reg_lat"),
        F.col("longitude").alias("reg_lon"),
    )
    rows = lines.select("file_id", "station_id", "station_name", "climate_id", "latitude_y", "longitude_x")
    joined = rows.join(register, "station_id", "inner")
    lat = parse_decimal("latitude_y")
    lon = parse_decimal("longitude_x")
    flags = joined.select(
        "file_id",
        "station_id",
        F.coalesce(casefold_trim("station_name") != F.col("reg_name"), F.lit(False)).alias("name"),
        F.coalesce(casefold_trim("climate_id") != F.col("reg_id"), F.lit(False)).alias("code"),
        (
            F.coalesce(F.abs(lat - F.col("reg_lat")) > 0.001, F.lit(False))
            | F.coalesce(F.abs(lon - F.col("reg_lon")) > 0.001, F.lit(False))
        ).alias("place"),
    )
    per_file = flags.groupBy("file_id", "station_id").agg(
        F.max("name").alias("name_mismatch"),
        F.max("code").alias("id_mismatch"),
        F.max("place").alias("location_mismatch"),
    )
    return per_file.where(
        F.col("name_mismatch") | F.col("id_mismatch") | F.col("location_mismatch")
    ).select(
        F.col("file_id").cast("long").alias("file_id"),
        F.col("station_id").cast("long").alias("station_id"),
        "name_mismatch",
        "id_mismatch",
        "location_mismatch",
    )


def late_landings(obs_files: DataFrame, days: int = 7) -> DataFrame:
    """Landings that arrived more than ``days`` after the end of the month they report."""
    day_us = 86_400_000_000
    # Last instant of the request month: midnight after its last day, less one microsecond.
    month_end_us = F.unix_micros(F.to_timestamp(F.date_add(F.last_day("request_date"), 1))) - 1
    late_us = F.unix_micros("landed_at") - month_end_us
    return obs_files.where(late_us > F.lit(days * day_us)).select(
        "file_id",
        "station_id",
        "request_date",
        "landed_at",
        F.floor(late_us / F.lit(day_us)).cast("int").alias("days_late"),
    )
