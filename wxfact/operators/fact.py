"""The hourly fact table: observations joined to solar rows on location and hour.

The temperature baseline is one mean over every staged observation, taken
before the join: repeats count, and so do rows with no time or no solar
partner. Spark evaluates it once as an uncorrelated scalar subquery.

Both sides grow with the data, so the join is a shuffled sort-merge join on
the three key columns; the solar side is marked so that the planner's size
estimate of exploded documents cannot turn it into a broadcast. Repeated keys
multiply, as in SQL.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wxfact.constants import HIGH_WIND_KMH
from wxfact.operators.partitioning import shuffled
from wxfact.schemas import KEY

FACT_COLUMNS = [
    "timestamp_utc",
    "latitude",
    "longitude",
    "air_temp_c",
    "wind_speed_kmh",
    "ghi_wm2",
    "dni_wm2",
    "dif_wm2",
    "temp_anomaly_c",
    "wind_flag_high",
    "solar_score",
]


def exact_total(value: str, add: Callable[[Column], Column] = F.sum) -> Column:
    """Sum as decimals, so that no order of adding changes its last digits.

    Values too large for the decimal are added as doubles. ``add`` may be a sum over a window.
    """
    exact = F.col(value).try_cast("decimal(28,10)")
    large = F.when(exact.isNull(), F.col(value))
    return F.coalesce(add(exact).cast("double"), F.lit(0.0)) + F.coalesce(add(large), F.lit(0.0))


def _exact_mean(value: str) -> Column:
    return F.when(F.count(value) > 0, exact_total(value) / F.count(value))


def mean_temperature(obs: DataFrame) -> DataFrame:
    """One row: ``baseline``, the mean of all non-null ``air_temp_c``, and ``n_values``."""
    return obs.agg(
        _exact_mean("air_temp_c").alias("baseline"),
        F.count("air_temp_c").alias("n_values"),
    )


def baseline_value(obs: DataFrame) -> Column:
    """The global temperature baseline as a scalar-subquery column."""
    return obs.agg(_exact_mean("air_temp_c")).scalar()


def high_wind_flag(wind: Column | str = "wind_speed_kmh", threshold: float = HIGH_WIND_KMH) -> Column:
    """1 when wind reaches the threshold, else 0; null wind gives 0."""
    wind = F.col(wind) if isinstance(wind, str) else wind
    return F.when(wind >= F.lit(threshold), 1).otherwise(0).cast("int")


def solar_score(ghi: str = "ghi_wm2", dni: str = "dni_wm2") -> Column:
    """Mean of global and direct irradiance; null if either is null."""
    return (F.col(ghi) + F.col(dni)) / F.lit(2.0)


def complete_keys(df: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Rows whose key columns are all non-null."""
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return df.where(cond)


def join_observations_solar(obs: DataFrame, solar: DataFrame) -> DataFrame:
    """Inner equi-join on exact latitude, longitude and UTC hour, all non-null."""
    o = complete_keys(obs).select(*KEY, "air_temp_c", "wind_speed_kmh")
    s = complete_keys(solar).select(*KEY, "ghi_wm2", "dni_wm2", "dif_wm2")
    return o.join(shuffled(s), KEY, "inner")


def derive_fact_columns(joined: DataFrame, baseline: Column, extra: list[str] | None = None) -> DataFrame:
    """Add anomaly, high-wind flag and solar score to joined rows (``extra`` columns follow)."""
    return joined.select(
        "timestamp_utc",
        "latitude",
        "longitude",
        "air_temp_c",
        "wind_speed_kmh",
        "ghi_wm2",
        "dni_wm2",
        "dif_wm2",
        (F.col("air_temp_c") - baseline).alias("temp_anomaly_c"),
        high_wind_flag().alias("wind_flag_high"),
        solar_score().alias("solar_score"),
        *(extra or []),
    )


def build_fact(obs: DataFrame, solar: DataFrame) -> DataFrame:
    """Fact rows from staged observations and staged solar rows."""
    return derive_fact_columns(join_observations_solar(obs, solar), baseline_value(obs))


def join_audit(obs: DataFrame, solar: DataFrame) -> DataFrame:
    """Per station, how many observations reach the fact table and why the others don't.

    Each staged row counts once: as lacking a key column, as being where no solar
    row is, as having solar rows there but not for its hour, or as matched.
    ``fact_rows`` counts a matched row once for each of its solar partners.
    Repeated keys are counted before the join, so a station fetched many times
    is no heavier than others.
    """
    place = ["latitude", "longitude"]
    rows = obs.groupBy("station_id", *KEY).agg(F.count("*").alias("n"))
    partners = complete_keys(solar).groupBy(*KEY).agg(F.count("*").alias("partners"))
    places = complete_keys(solar, place).select(*place, F.lit(True).alias("known")).distinct()
    joined = rows.join(partners, KEY, "left").join(places, place, "left")
    no_key = F.col("latitude").isNull() | F.col("longitude").isNull() | F.col("timestamp_utc").isNull()
    reached = (
        F.when(no_key, "null_key_rows")
        .when(F.col("known").isNull(), "no_location_rows")
        .when(F.col("partners").isNull(), "no_hour_rows")
        .otherwise("matched_rows")
    )
    classes = ("null_key_rows", "no_location_rows", "no_hour_rows", "matched_rows")
    return (
        joined.withColumn("reached", reached)
        .groupBy("station_id")
        .agg(
            F.sum("n").alias("staged_rows"),
            *[F.sum(F.when(F.col("reached") == c, F.col("n")).otherwise(0)).alias(c) for c in classes],
            F.sum(F.col("n") * F.coalesce("partners", F.lit(0))).alias("fact_rows"),
        )
    )
