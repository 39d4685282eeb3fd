"""Reports over the fact table: daily, hourly, correlation and top-k questions.

Each report is an aggregate with map-side partial aggregation, followed where
needed by a top-k (``TakeOrderedAndProject``), so no report sorts the whole
fact table. Ties are broken on the output columns so results are deterministic.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wxfact.functions.times import hour_of_day, utc_month

LOCATION = ["latitude", "longitude"]


def _ranked(top: DataFrame, order: list[Column]) -> DataFrame:
    """Number the (already limited) rows of a top-k from 1 in the given order."""
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


# --------------------------------------------------------------------------- pooled aggregates


def daily_avg_solar_score(fact: DataFrame) -> DataFrame:
    """Mean solar score per UTC day, every location and hour pooled."""
    return fact.groupBy(F.to_date("timestamp_utc").alias("day")).agg(
        F.avg("solar_score").alias("avg_solar_score")
    )


def daily_total_ghi(fact: DataFrame) -> DataFrame:
    """Sum of global irradiance per UTC day; null for a day with no value."""
    return fact.groupBy(F.to_date("timestamp_utc").alias("day")).agg(
        F.sum("ghi_wm2").alias("total_ghi")
    )


def hourly_wind_events(fact: DataFrame) -> DataFrame:
    """High-wind rows per UTC hour of day ('00'–'23'); hours with none are kept."""
    return fact.groupBy(hour_of_day("timestamp_utc").alias("hour_of_day")).agg(
        F.sum("wind_flag_high").cast("long").alias("events")
    )


def complete_pairs(df: DataFrame, x: str = "air_temp_c", y: str = "ghi_wm2") -> DataFrame:
    """Rows where both variables are present."""
    return df.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def pair_moments(fact: DataFrame, x: str = "air_temp_c", y: str = "ghi_wm2") -> DataFrame:
    """Count and raw sums over complete (x, y) pairs: n, Σx, Σy, Σx², Σy², Σxy."""
    pairs = complete_pairs(fact, x, y)
    return pairs.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(x).alias("sum_x"),
        F.sum(y).alias("sum_y"),
        F.sum(F.col(x) * F.col(x)).alias("sum_xx"),
        F.sum(F.col(y) * F.col(y)).alias("sum_yy"),
        F.sum(F.col(x) * F.col(y)).alias("sum_xy"),
    )


def within_one(r: Column) -> Column:
    """Rounding can carry a perfect correlation past 1."""
    return F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))


def pearson(x: str, y: str) -> Column:
    """Pearson's r from centred co-moments; null for fewer than two pairs or a constant variable.

    Spark's ``corr`` raises on a zero variance in ANSI mode, and raw power sums
    can leave rounding noise where the variance is really zero, so the centred
    sums (updated incrementally by Spark) are used instead.
    """
    sxx = F.regr_sxx(F.col(y), F.col(x))
    syy = F.regr_syy(F.col(y), F.col(x))
    sxy = F.regr_sxy(F.col(y), F.col(x))
    ok = (F.regr_count(F.col(y), F.col(x)) >= 2) & (sxx > 0) & (syy > 0)
    return F.when(ok, within_one(sxy / F.sqrt(sxx * syy)))


def temperature_ghi_correlation(fact: DataFrame) -> DataFrame:
    """One row: Pearson correlation of air temperature and global irradiance."""
    return complete_pairs(fact).agg(pearson("air_temp_c", "ghi_wm2").alias("correlation"))


def distinct_anomaly_rows(fact: DataFrame) -> DataFrame:
    """Distinct (hour of day, anomaly, irradiance); date and place are not part of it."""
    return fact.select(
        hour_of_day("timestamp_utc").alias("hour_of_day"), "temp_anomaly_c", "ghi_wm2"
    ).distinct()


# --------------------------------------------------------------------------- top-k reports


def best_solar_day(fact: DataFrame, k: int = 1) -> DataFrame:
    """The k days with the highest mean solar score; nulls last, earlier day first on ties."""
    return daily_avg_solar_score(fact).orderBy(
        F.col("avg_solar_score").desc_nulls_last(), F.col("day").asc()
    ).limit(k)


def top_ghi_day(fact: DataFrame, k: int = 1) -> DataFrame:
    """The k days with the highest total global irradiance; nulls last, earlier day first."""
    return daily_total_ghi(fact).orderBy(
        F.col("total_ghi").desc_nulls_last(), F.col("day").asc()
    ).limit(k)


def windiest_hour(fact: DataFrame, k: int = 1) -> DataFrame:
    """The k hours of day with the most high-wind rows; smaller hour text first on ties."""
    return hourly_wind_events(fact).orderBy(
        F.col("events").desc(), F.col("hour_of_day").asc()
    ).limit(k)


def top_temperature_anomalies(fact: DataFrame, k: int = 5) -> DataFrame:
    """The k distinct (hour, anomaly, irradiance) rows with the largest |anomaly|, ranked from 1."""
    order = [
        F.abs("temp_anomaly_c").desc_nulls_last(),
        F.col("hour_of_day").asc_nulls_last(),
        F.col("temp_anomaly_c").asc_nulls_last(),
        F.col("ghi_wm2").asc_nulls_last(),
    ]
    top = distinct_anomaly_rows(fact).orderBy(*order).limit(k)
    return _ranked(top, order).select("rank", "hour_of_day", "temp_anomaly_c", "ghi_wm2")


# --------------------------------------------------------------------------- per-location reports


def location_temperature_correlation(fact: DataFrame) -> DataFrame:
    """Per location: complete pairs ``n`` and Pearson's r of temperature and irradiance."""
    pair = F.col("air_temp_c").isNotNull() & F.col("ghi_wm2").isNotNull()
    x = F.when(pair, F.col("air_temp_c"))
    y = F.when(pair, F.col("ghi_wm2"))
    sxx, syy, sxy = F.regr_sxx(y, x), F.regr_syy(y, x), F.regr_sxy(y, x)
    n = F.count_if(pair)
    return fact.groupBy(*LOCATION).agg(
        n.alias("n"),
        F.when((n >= 2) & (sxx > 0) & (syy > 0), within_one(sxy / F.sqrt(sxx * syy))).alias("correlation"),
    )


def location_monthly_report(fact: DataFrame) -> DataFrame:
    """Per location and UTC month: rows, mean score, total irradiance, wind events, mean anomaly."""
    return fact.groupBy(*LOCATION, utc_month("timestamp_utc").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("solar_score").alias("avg_solar_score"),
        F.sum("ghi_wm2").alias("total_ghi"),
        F.sum("wind_flag_high").cast("long").alias("wind_events"),
        F.avg("temp_anomaly_c").alias("mean_anomaly"),
    )


def windiest_hour_by_location(fact: DataFrame) -> DataFrame:
    """Per location, the hour of day with most high-wind rows (smaller hour on ties)."""
    hourly = fact.groupBy(*LOCATION, hour_of_day("timestamp_utc").alias("hour_of_day")).agg(
        F.sum("wind_flag_high").cast("long").alias("events")
    )
    # Largest events first, then the smallest hour: negate the hour for max().
    best = F.max(F.struct(F.col("events"), (-F.col("hour_of_day").cast("int")).alias("neg_hour")))
    return hourly.groupBy(*LOCATION).agg(best.alias("b")).select(
        *LOCATION,
        F.lpad((-F.col("b.neg_hour")).cast("string"), 2, "0").alias("hour_of_day"),
        F.col("b.events").alias("events"),
    )


def best_solar_day_by_location(fact: DataFrame) -> DataFrame:
    """Per location, the UTC day with the highest mean solar score (nulls below values, earlier day on ties)."""
    daily = fact.groupBy(*LOCATION, F.to_date("timestamp_utc").alias("day")).agg(
        F.avg("solar_score").alias("avg_solar_score")
    )
    best = F.max(
        F.struct(
            F.col("avg_solar_score").isNotNull().alias("has"),
            F.col("avg_solar_score").alias("score"),
            (-F.unix_date("day")).alias("neg_day"),
        )
    )
    return daily.groupBy(*LOCATION).agg(best.alias("b")).select(
        *LOCATION,
        F.date_from_unix_date(-F.col("b.neg_day")).alias("day"),
        F.col("b.score").alias("avg_solar_score"),
    )


def ghi_temperature_regression(fact: DataFrame) -> DataFrame:
    """Per location, least-squares line of irradiance on temperature over complete pairs.

    Locations with fewer than two pairs or a constant temperature are left out;
    ``r2`` is null when irradiance is constant.
    """
    pairs = complete_pairs(fact)
    y, x = F.col("ghi_wm2"), F.col("air_temp_c")
    stats = pairs.groupBy(*LOCATION).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_sxx(y, x).alias("sxx"),
        F.regr_syy(y, x).alias("syy"),
        F.regr_sxy(y, x).alias("sxy"),
        F.avg(x).alias("mx"),
        F.avg(y).alias("my"),
    ).where((F.col("n") >= 2) & (F.col("sxx") > 0))
    slope = F.col("sxy") / F.col("sxx")
    return stats.select(
        *LOCATION,
        "n",
        slope.alias("slope"),
        (F.col("my") - slope * F.col("mx")).alias("intercept"),
        F.when(
            F.col("syy") > 0, F.col("sxy") * F.col("sxy") / (F.col("sxx") * F.col("syy"))
        ).alias("r2"),
    )


def location_rank_correlation(fact: DataFrame) -> DataFrame:
    """Per location: complete pairs ``n`` and the correlation of the ranks of temperature and irradiance.

    Equal values share the mean of their ranks. Null for fewer than two pairs or a constant variable.
    """
    place = Window.partitionBy(*LOCATION)

    def mean_rank(value: str) -> Column:
        ties = F.count("*").over(Window.partitionBy(*LOCATION, value))
        return F.rank().over(place.orderBy(value)) + (ties - 1) / 2

    ranked = complete_pairs(fact).select(*LOCATION, mean_rank("air_temp_c").alias("x"), mean_rank("ghi_wm2").alias("y"))
    rated = ranked.groupBy(*LOCATION).agg(F.count("*").alias("n"), pearson("x", "y").alias("rank_correlation"))
    everywhere = fact.select(*LOCATION).distinct()
    return everywhere.join(rated, LOCATION, "left").select(*LOCATION, F.coalesce("n", F.lit(0)).alias("n"), "rank_correlation")


def weather_condition_irradiance(fact: DataFrame, conditions: DataFrame) -> DataFrame:
    """Per reported condition: hours, mean irradiance, and its share of what is usual there at that time.

    ``conditions`` lists the conditions of each location and hour. Usual is the mean
    at the same place, in the same UTC month and at the same hour of day.
    """
    place = Window.partitionBy(*LOCATION, utc_month("timestamp_utc"), hour_of_day("timestamp_utc"))
    sunny = fact.where(F.col("ghi_wm2").isNotNull()).select(*LOCATION, "timestamp_utc", "ghi_wm2", F.avg("ghi_wm2").over(place).alias("usual"))
    return sunny.join(conditions, [*LOCATION, "timestamp_utc"]).groupBy("condition").agg(
        F.count("*").alias("hours"),
        F.avg("ghi_wm2").alias("mean_ghi"),
        (F.sum("ghi_wm2") / F.nullif(F.sum("usual"), F.lit(0.0))).alias("sun_share"),
    )


def all_answers(fact: DataFrame) -> DataFrame:
    """The five reports in one table: report, rank, label (day or hour), value, ghi_wm2."""
    day, none = F.date_format("day", "yyyy-MM-dd"), F.lit(None)

    def rows(report: int, df: DataFrame, label: Column, value: str, rank: Column, ghi: Column) -> DataFrame:
        number = F.lit(report).alias("report")
        return df.select(number, rank.cast("int").alias("rank"), label.cast("string").alias("label"), F.col(value).cast("double").alias("value"), ghi.cast("double").alias("ghi_wm2"))

    return (
        rows(1, best_solar_day(fact), day, "avg_solar_score", F.lit(1), none)
        .union(rows(2, top_ghi_day(fact), day, "total_ghi", F.lit(1), none))
        .union(rows(3, windiest_hour(fact), F.col("hour_of_day"), "events", F.lit(1), none))
        .union(rows(4, temperature_ghi_correlation(fact), none, "correlation", F.lit(1), none))
        .union(rows(5, top_temperature_anomalies(fact), F.col("hour_of_day"), "temp_anomaly_c", F.col("rank"), F.col("ghi_wm2")))
    )
