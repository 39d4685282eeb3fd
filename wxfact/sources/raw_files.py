"""Read raw downloaded files into the landing-table shapes.

A file is one row with its whole text. Executors split it into lines and bind
each cell by the header of its own file, so a reordered file never swaps values,
a missing column becomes null, and neither paths nor headers pass through the
Spark driver. A file holds one month at most, so its text fits a row.

Observation files are named ``<yyyyMMdd>.csv`` or ``<station_id>_<yyyyMMdd>.csv``,
solar files ``<point_id>_<start yyyyMMdd>_<end yyyyMMdd>.json`` or
``solar_<yyyyMM>.json``; what a name lacks stays null.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wxfact.functions.text import split_csv_line

# Raw observation CSV header names and the landing column each one fills.
RAW_OBS_COLUMNS = {
    "Longitude (x)": "longitude_x",
    "Latitude (y)": "latitude_y",
    "Station Name": "station_name",
    "Climate ID": "climate_id",
    "Date/Time (LST)": "date_time_lst",
    "Temp (°C)": "temp_c",
    "Temp Flag": "temp_flag",
    "Dew Point Temp (°C)": "dew_point_c",
    "Rel Hum (%)": "rel_hum_pct",
    "Wind Dir (10s deg)": "wind_dir_10s_deg",
    "Wind Spd (km/h)": "wind_spd_kmh",
    "Wind Spd Flag": "wind_spd_flag",
    "Stn Press (kPa)": "stn_press_kpa",
    "Weather": "weather",
}


def read_folder(spark: SparkSession, folder: str, pattern: str) -> DataFrame:
    """Files below ``folder`` whose names match ``pattern``: raw_id, file_name, landed_at and content.

    raw_id is the number that the file's own folder is named by, or else a hash
    of its path; landed_at is its modification time. Spark skips zero-byte files.
    """
    path = F.col("_metadata.file_path")
    own_folder = F.regexp_extract(path, r"/(\d+)/[^/]+$", 1).try_cast("long")
    return (
        spark.read.option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .text(folder, wholetext=True)
        .select(
            F.coalesce(own_folder, F.abs(F.xxhash64(path))).alias("raw_id"),
            F.col("_metadata.file_name").alias("file_name"),
            F.col("_metadata.file_modification_time").alias("landed_at"),
            F.col("value").alias("content"),
        )
    )


def _landed_at(raw: DataFrame) -> Column:
    """When each file landed; null for archives that don't record it."""
    return F.col("landed_at") if "landed_at" in raw.columns else F.lit(None).cast("timestamp")


def _header() -> Column:
    """A file's first line; null for an empty file."""
    return F.when(F.length("content") > 0, F.regexp_extract("content", r"^[^\r\n]*", 0))


def observation_files(raw: DataFrame) -> DataFrame:
    """One ``obs_files`` row per CSV file, empty files and error pages included."""
    return raw.where(F.col("file_name").endswith(".csv")).select(
        F.col("raw_id").alias("file_id"),
        F.regexp_extract("file_name", r"^(\d+)_\d{8}\.csv$", 1).try_cast("long").alias("station_id"),
        F.try_to_date(F.regexp_extract("file_name", r"(?:^|_)(\d{8})\.csv$", 1), "yyyyMMdd").alias("request_date"),
        "file_name",
        _landed_at(raw).alias("landed_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.octet_length("content").cast("long").alias("byte_size"),
        _header().alias("header"),
    )


def observation_rows(raw: DataFrame) -> DataFrame:
    """One ``obs_rows`` row per non-empty line after each CSV file's header, with its line number.

    Files whose header has none of the known names, such as error pages, give no rows.
    """
    known = F.array(*[F.lit(name) for name in RAW_OBS_COLUMNS])
    lines = F.when(F.arrays_overlap("names", known), F.split("content", "\r?\n", -1))
    split = (
        raw.where(F.col("file_name").endswith(".csv"))
        .select("raw_id", "content", split_csv_line(_header()).alias("names"))
        .select("raw_id", "names", F.posexplode(lines).alias("at", "line"))
        .where((F.col("at") > 0) & (F.length("line") > 0))
        .select("raw_id", "names", "at", split_csv_line("line").alias("cells"))
    )

    def cell(name: str) -> Column:
        # Position 0 means that the header lacks the name; get() of -1 gives null.
        return F.get("cells", (F.array_position("names", name) - 1).cast("int"))

    return split.select(
        F.col("raw_id").alias("file_id"),
        (F.col("at") + 1).cast("long").alias("line_no"),
        *[cell(name).alias(column) for name, column in RAW_OBS_COLUMNS.items()],
    )


def solar_documents(raw: DataFrame) -> DataFrame:
    """One ``solar_docs`` row per JSON file, with its whole text as body."""
    name = F.col("file_name")
    window = r"^(\d+)_(\d{8})_(\d{8})\.json$"
    month = F.try_to_date(F.concat(F.regexp_extract(name, r"^solar_(\d{6})\.json$", 1), F.lit("01")), "yyyyMMdd")
    return raw.where(name.endswith(".json")).select(
        F.col("raw_id").alias("doc_id"),
        F.regexp_extract(name, window, 1).try_cast("long").alias("point_id"),
        "file_name",
        F.coalesce(F.try_to_date(F.regexp_extract(name, window, 2), "yyyyMMdd"), month).alias("window_start"),
        F.coalesce(F.try_to_date(F.regexp_extract(name, window, 3), "yyyyMMdd"), F.last_day(month)).alias("window_end"),
        _landed_at(raw).alias("fetched_at"),
        F.lit(None).cast("int").alias("http_status"),
        F.when(F.length("content") > 0, F.col("content")).alias("body"),
    )


def scan_observation_files(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Read every ``*.csv`` below ``folder``: returns (obs_files, obs_rows) in landing shape."""
    raw = read_folder(spark, folder, "*.csv")
    return observation_files(raw), observation_rows(raw)


def scan_solar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read every ``*.json`` below ``folder`` as one document per file, in ``solar_docs`` shape."""
    return solar_documents(read_folder(spark, folder, "*.json"))
