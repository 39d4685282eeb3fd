"""The landing area: landed observation files and solar feed responses.

The landing area is a folder of Parquet tables, one row per landed file or
fetched document, plus the two registers:

* ``stations``: station register (``station_id``, ``climate_id``, name, position, ``tz_name``)
* ``solar_points``: points requested from the solar feed
* ``obs_files``: one row per landed observation CSV, with its header line
* ``obs_rows``: the data lines of those CSVs, one column per raw header name, as text
* ``solar_docs``: one row per fetched solar document, with its body text

Reading is lazy; Spark prunes columns and pushes filters into each scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wxfact.session import prepare

TABLES = ("stations", "solar_points", "obs_files", "obs_rows", "solar_docs")


@dataclass(frozen=True)
class Landing:
    """Lazy handles on the landing tables."""

    stations: DataFrame
    solar_points: DataFrame
    obs_files: DataFrame
    obs_rows: DataFrame
    solar_docs: DataFrame


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def load_landing(spark: SparkSession, root: str) -> Landing:
    """Open the landing tables stored below ``root``."""
    prepare(spark)
    return Landing(**{name: spark.read.parquet(table_path(root, name)) for name in TABLES})
