"""Named jobs over a landing folder: each takes ``(spark, root)`` and returns a DataFrame.

``root`` is a folder holding the landing tables (see ``wxfact.sources.landing``).
Jobs that read the staged or fact tables compute those first, when called; their
own result is computed when the caller writes, counts or collects it. Jobs that
write files take an output folder; by default they use a fresh folder below the
cluster's shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

import datetime as dt

from wxfact.functions.text import strip_space
from wxfact.functions.times import utc_month
from wxfact.models import climate, forecast, imputation, nowcast
from wxfact.operators import arrivals, coverage, infill
from wxfact.operators import fact as fact_ops
from wxfact.operators import latest, manifest, quality, reports, sensors, series, sketches, spatial, staging, stats
from wxfact.operators.manifest import DEFAULT_DAYS, DEFAULT_END
from wxfact.operators.partitioning import materialize
from wxfact.plans import etl, export, maintained
from wxfact.schemas import KEY
from wxfact.session import scratch_path
from wxfact.sources import raw_files
from wxfact.sources.landing import Landing, load_landing, table_path


# --------------------------------------------------------------------------- shared inputs


def staged_observations(landing: Landing) -> DataFrame:
    """Lazy staged observation rows of a landing area."""
    return staging.stage_observations(landing.obs_rows, landing.obs_files, landing.stations)


def staged_solar(landing: Landing) -> DataFrame:
    """Lazy staged solar rows of a landing area."""
    return staging.stage_solar(landing.solar_docs)


def staged_observations_with_landing(landing: Landing) -> DataFrame:
    """Lazy staged observation rows with their file's landing time."""
    return staging.stage_observations_with_landing(landing.obs_rows, landing.obs_files, landing.stations)


def staged_for_analysis(landing: Landing, with_landing: bool = False) -> DataFrame:
    """Staged observations computed once into the shared checkpoint folder.

    Jobs that filter on the staged key columns read this instead of the lazy
    staging plan: Catalyst would otherwise push those filters below the
    projection and evaluate the time-zone conversion twice per row.

    Landed text compresses so well that one split of it can hold many millions
    of rows, too many for one task to sort. So the rows are spread by file over
    partitions of the usual size.
    """
    staged = staged_observations_with_landing(landing)
    staged = staged if with_landing else staged.select(*staging.OBS_COLUMNS)
    return materialize(staged.hint("rebalance", "file_id"))


def current_observations(landing: Landing) -> DataFrame:
    """One row per location and hour, the latest landing winning."""
    return latest.latest_observations(staged_for_analysis(landing, with_landing=True))


def current_solar(landing: Landing) -> DataFrame:
    """One row of irradiance per location and hour, from the latest document."""
    newest = F.max_by(F.struct("ghi_wm2", "dni_wm2", "dif_wm2"), F.struct("fetched_at", "doc_id")).alias("v")
    solar = staging.stage_solar_with_fetch(landing.solar_docs).where("timestamp_utc is not null")
    return solar.groupBy("latitude", "longitude", "timestamp_utc").agg(newest).select("*", "v.*").drop("v")


def current_fact(landing: Landing) -> DataFrame:
    """Fact rows from current readings only, one per location and hour."""
    return fact_ops.build_fact(current_observations(landing), current_solar(landing))


def fact_table(landing: Landing) -> DataFrame:
    """Fact rows, built from staged tables computed once each."""
    obs = staged_for_analysis(landing)
    solar = materialize(staged_solar(landing))
    return fact_ops.build_fact(obs, solar)


def _fact(spark: SparkSession, root: str) -> DataFrame:
    return fact_table(load_landing(spark, root))


# --------------------------------------------------------------------------- staging and fact


def stage_observations(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Typed observation rows in UTC, one per landed line, written to the staged table at ``table``."""
    return etl.write_staged_observations(load_landing(spark, root), table or scratch_path(spark, "staged_observations"))


def stage_observations_standard_time(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Typed observation rows whose times are read as standard time all year, as the feed delivers them.

    Replaces the staged table at ``table`` and returns it.
    """
    landing = load_landing(spark, root)
    lines = staging.observation_lines(landing.obs_rows, landing.obs_files, landing.stations)
    staged = staging.type_observation_lines(lines, landing.stations, standard=True).select(*staging.OBS_COLUMNS)
    return etl.replace_table(staged, table or scratch_path(spark, "staged_standard_time"))


def stage_solar(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Typed hourly irradiance rows, one per valid document and hour key, written to the staged table at ``table``."""
    return etl.write_staged_solar(load_landing(spark, root), table or scratch_path(spark, "staged_solar"))


def stage_solar_all_parameters(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """All five solar parameters side by side per document and hour, written to the wide staged table at ``table``."""
    return etl.write_staged_solar_wide(load_landing(spark, root), table or scratch_path(spark, "staged_solar_wide"))


def stage_any_solar_parameter(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every parameter of the solar documents in long form, so that a new one needs no change; written to ``table``."""
    staged = staging.stage_any_parameter(load_landing(spark, root).solar_docs)
    return etl.replace_table(staged, table or scratch_path(spark, "staged_parameters"))


def build_weather_fact(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """The hourly fact table, written to ``table`` by UTC month.

    Reports read it there: ``reports.best_solar_day(fact)`` and so on take any fact table.
    """
    return etl.write_month_partitioned(_fact(spark, root), table or scratch_path(spark, "weather_fact"))


def answers_from_raw_files(spark: SparkSession, root: str, zone: str = "America/Toronto", out: str | None = None) -> DataFrame:
    """From an archive of downloaded files, the table ``raw_files``, to the answers of the five reports.

    There is no station register, so all local times are in ``zone``. Clean CSVs,
    staged tables, findings, the fact table and the answers as CSV lie below ``out``.
    """
    raw, out = spark.read.parquet(table_path(root, "raw_files")), out or scratch_path(spark, "answers")
    files = raw_files.observation_files(raw)
    lines = raw_files.observation_rows(raw).join(files.select("file_id", "station_id", "landed_at"), "file_id")
    typed = staging.type_observation_lines(lines, files, zone, carry=("line_no",)).drop("landed_at")
    typed = etl.replace_table(typed, f"{out}/observation_lines")
    solar = etl.replace_table(staging.stage_solar(raw_files.solar_documents(raw)), f"{out}/staged_solar")
    export.write_per_source(typed, "file_id", f"{out}/clean/observations", order="line_no")
    solar.write.mode("overwrite").options(**export.CSV_OPTIONS).csv(f"{out}/clean/solar")
    etl.replace_table(quality.file_findings(files), f"{out}/findings")
    staged = etl.replace_table(typed.select(*staging.OBS_COLUMNS), f"{out}/staged_observations")
    fact = etl.write_fact(staged, solar, f"{out}/weather_fact")
    export.export_report_csv(fact, f"{out}/reports")
    return reports.all_answers(fact)


def current_weather_fact(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The fact table from current readings only, so that months fetched again don't inflate totals.

    The latest landing wins for each observed hour, the latest document for each
    solar hour. Writes the table and its five reports below ``out``.
    """
    landing = load_landing(spark, root)
    out = out or scratch_path(spark, "current_fact")
    fact = etl.write_fact(current_observations(landing), current_solar(landing), f"{out}/weather_fact")
    export.export_report_csv(fact, f"{out}/reports")
    return fact


def maintained_weather_reports(spark: SparkSession, root: str, state: str | None = None) -> DataFrame:
    """The five reports after each monthly load, from a fact table that every load brings up to date.

    A load is what arrived in one UTC month. The table and its sums lie below ``state``.
    """
    landing, state = load_landing(spark, root), state or scratch_path(spark, "maintained")
    arrived = maintained.arrivals(staged_observations_with_landing(landing), staging.stage_solar_with_fetch(landing.solar_docs))
    arrived.write.mode("overwrite").partitionBy("load").parquet(f"{state}/arrivals")
    arrived = spark.read.schema(arrived.schema).parquet(f"{state}/arrivals")
    times = landing.obs_files.select(utc_month("landed_at").alias("load"))
    times = times.union(landing.solar_docs.select(utc_month("fetched_at"))).distinct()
    loads = sorted(r.load for r in times.collect())  # calendar months
    for load in loads:
        maintained.apply_load(arrived, load, state)
    return maintained.reports_by_load(spark, state, loads)


def fact_join_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per station, how many observations reach the fact table and why the others drop out."""
    landing = load_landing(spark, root)
    return fact_ops.join_audit(staged_for_analysis(landing), materialize(staged_solar(landing)))


def mean_temperature_baseline(spark: SparkSession, root: str) -> DataFrame:
    """The single temperature baseline the fact anomalies subtract."""
    return fact_ops.mean_temperature(staged_observations(load_landing(spark, root)))


# --------------------------------------------------------------------------- reports


def daily_avg_solar_score(spark: SparkSession, root: str) -> DataFrame:
    """Mean solar score per UTC day over the fact table."""
    return reports.daily_avg_solar_score(_fact(spark, root))


def daily_total_ghi(spark: SparkSession, root: str) -> DataFrame:
    """Total global irradiance per UTC day over the fact table."""
    return reports.daily_total_ghi(_fact(spark, root))


def hourly_wind_events(spark: SparkSession, root: str) -> DataFrame:
    """High-wind fact rows per UTC hour of day."""
    return reports.hourly_wind_events(_fact(spark, root))


def pair_moments(spark: SparkSession, root: str) -> DataFrame:
    """Count and sums of temperature, irradiance, their squares and product over complete fact rows."""
    return reports.pair_moments(_fact(spark, root))


def distinct_anomaly_rows(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (hour of day, anomaly, irradiance) combinations of the fact table."""
    return reports.distinct_anomaly_rows(_fact(spark, root))


def best_solar_day(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Report 1: the day with the highest mean solar score."""
    return reports.best_solar_day(_fact(spark, root), k)


def top_ghi_day(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Report 2: the day with the highest total global irradiance."""
    return reports.top_ghi_day(_fact(spark, root), k)


def windiest_hour(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    """Report 3: the hour of day with the most high-wind rows."""
    return reports.windiest_hour(_fact(spark, root), k)


def temperature_ghi_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Report 4: Pearson correlation of temperature and global irradiance."""
    return reports.temperature_ghi_correlation(_fact(spark, root))


def top_temperature_anomalies(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """Report 5: the largest anomalies by magnitude with hour and irradiance."""
    return reports.top_temperature_anomalies(_fact(spark, root), k)


def location_temperature_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per location, Pearson correlation of temperature and global irradiance."""
    return reports.location_temperature_correlation(_fact(spark, root))


def location_monthly_report(spark: SparkSession, root: str) -> DataFrame:
    """Per location and UTC month: rows, mean score, total irradiance, wind events, mean anomaly."""
    return reports.location_monthly_report(_fact(spark, root))


def location_rank_correlation(spark: SparkSession, root: str) -> DataFrame:
    """Per location, how steadily irradiance rises with temperature, by their ranks."""
    return reports.location_rank_correlation(materialize(current_fact(load_landing(spark, root))))


def weather_condition_irradiance(spark: SparkSession, root: str) -> DataFrame:
    """How much sunlight remains under each reported weather condition."""
    landing = load_landing(spark, root)
    lines = staging.observation_lines(landing.obs_rows, landing.obs_files, landing.stations)
    typed = materialize(staging.type_observation_lines(lines, landing.stations, carry=("weather",)))
    current = materialize(latest.latest_observations(typed))
    kept = typed.join(current.select(*KEY, "file_id"), [*KEY, "file_id"], "left_semi")
    parts = F.transform(F.split(F.lower("weather"), ","), strip_space)
    conditions = kept.select(*KEY, F.explode(parts).alias("condition")).where("condition not in ('', 'na')").distinct()
    return reports.weather_condition_irradiance(fact_ops.build_fact(current, current_solar(landing)), conditions)


def windiest_hour_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the hour of day with the most high-wind rows."""
    return reports.windiest_hour_by_location(_fact(spark, root))


def best_solar_day_by_location(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the UTC day with the highest mean solar score."""
    return reports.best_solar_day_by_location(_fact(spark, root))


def ghi_temperature_regression(spark: SparkSession, root: str) -> DataFrame:
    """Per location, the least-squares line of irradiance on temperature."""
    return reports.ghi_temperature_regression(_fact(spark, root))


# --------------------------------------------------------------------------- manifests


def daily_request_manifest(
    spark: SparkSession, root: str, end: dt.date = DEFAULT_END, days: int = DEFAULT_DAYS
) -> DataFrame:
    """One observation download request per station and date of the window."""
    return manifest.daily_request_manifest(load_landing(spark, root).stations, end, days)


def range_request_manifest(
    spark: SparkSession, root: str, end: dt.date = DEFAULT_END, days: int = DEFAULT_DAYS,
    parameters: list[str] | None = None,
) -> DataFrame:
    """One solar download request per point for the window."""
    return manifest.range_request_manifest(load_landing(spark, root).solar_points, end, days, parameters)


def backfill_request_manifest(
    spark: SparkSession, root: str, first: dt.date = dt.date(2024, 1, 1), last: dt.date = dt.date(2024, 12, 1)
) -> DataFrame:
    """Station months and solar point months without data, to be requested again."""
    landing = load_landing(spark, root)
    return manifest.backfill_request_manifest(landing, staged_solar(landing), first, last)


# --------------------------------------------------------------------------- raw files


def raw_file_landing(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Read an archive of whole downloaded files, the table ``raw_files``, into landing tables below ``out``.

    Returns the observation rows; ``raw_files.read_folder`` makes such an archive
    from a folder of files.
    """
    raw = spark.read.parquet(table_path(root, "raw_files"))
    out = out or scratch_path(spark, "landing")
    raw_files.observation_files(raw).write.mode("overwrite").parquet(table_path(out, "obs_files"))
    raw_files.solar_documents(raw).write.mode("overwrite").parquet(table_path(out, "solar_docs"))
    rows = raw_files.observation_rows(raw)
    rows.write.mode("overwrite").parquet(table_path(out, "obs_rows"))
    return spark.read.schema(rows.schema).parquet(table_path(out, "obs_rows"))


# --------------------------------------------------------------------------- quality


def check_files_present(
    spark: SparkSession, root: str, end: dt.date = DEFAULT_END, days: int = DEFAULT_DAYS
) -> DataFrame:
    """Requested observation files that never landed or landed only empty."""
    landing = load_landing(spark, root)
    return quality.check_files_present(landing.stations, landing.obs_files, end, days)


def check_required_columns(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose header lacks required columns."""
    return quality.check_required_columns(load_landing(spark, root).obs_files)


def check_timestamps(spark: SparkSession, root: str) -> DataFrame:
    """Landed files without a time column or with unreadable times."""
    landing = load_landing(spark, root)
    return quality.check_timestamps(landing.obs_files, landing.obs_rows)


def solar_document_findings(spark: SparkSession, root: str) -> DataFrame:
    """Problems of each solar response."""
    return quality.solar_document_findings(load_landing(spark, root).solar_docs)


def quality_findings(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """All landing-area findings in one (source_file, check, detail) bag, written to ``table``."""
    return etl.write_findings(load_landing(spark, root), table or scratch_path(spark, "quality_findings"))


def check_hourly_continuity(spark: SparkSession, root: str) -> DataFrame:
    """Gaps in each station's hourly series."""
    return quality.check_hourly_continuity(staged_for_analysis(load_landing(spark, root)))


def check_duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    """Location-hour keys carried by more than one staged row."""
    return quality.check_duplicate_keys(staged_for_analysis(load_landing(spark, root)))


def quarantine_observations(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every staged observation with the list of rules it breaks.

    Rows that break none go to the table ``accepted`` below ``out``, the others to ``quarantined``.
    """
    out = out or scratch_path(spark, "quarantine")
    return etl.write_quarantine(staged_observations(load_landing(spark, root)), f"{out}/accepted", f"{out}/quarantined")


def quarantine_counts(spark: SparkSession, root: str) -> DataFrame:
    """Rows that break each quarantine rule; a row that breaks two counts under both."""
    marked = quality.quarantine_observations(staged_observations(load_landing(spark, root)))
    rules = ("null_time", "null_location", "no_measure")
    counts = marked.agg(*[F.count_if(F.array_contains("reasons", rule)).alias(rule) for rule in rules])
    pairs = [F.struct(F.lit(rule).alias("reason"), F.col(rule).alias("rows")) for rule in rules]
    return counts.select(F.inline(F.array(*pairs)))


def dst_null_times(spark: SparkSession, root: str) -> DataFrame:
    """Readable local times skipped or repeated by a clock change, per station and date."""
    landing = load_landing(spark, root)
    lines = staging.observation_lines(landing.obs_rows, landing.obs_files, landing.stations)
    return quality.dst_null_times(lines)


def station_register_mismatches(spark: SparkSession, root: str) -> DataFrame:
    """Landed files whose name, code or position disagree with the register."""
    landing = load_landing(spark, root)
    lines = staging.observation_lines(landing.obs_rows, landing.obs_files, landing.stations)
    return quality.station_register_mismatches(lines, landing.stations)


def sensor_fault_report(spark: SparkSession, root: str, quarantine: str | None = None) -> DataFrame:
    """Stations whose thermometer got stuck or shifted; their readings go to the table ``quarantine``."""
    landing = load_landing(spark, root)
    current = materialize(current_observations(landing))
    runs = sensors.equal_runs(current)
    breaks = sensors.level_breaks(stats.model_pairs(model_temperature(landing), landing.solar_points, current))
    faults = materialize(sensors.sensor_faults(runs, breaks))
    etl.replace_table(sensors.faulty_readings(current, runs, faults), quarantine or scratch_path(spark, "faulty_readings"))
    return faults


def late_landings(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Landings that arrived long after the month they report."""
    return quality.late_landings(load_landing(spark, root).obs_files, days)


# --------------------------------------------------------------------------- current values and series


def upsert_latest_observations(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all landings into the current table at ``table``: one row per location and hour, latest landing winning."""
    staged = staged_observations_with_landing(load_landing(spark, root))
    return etl.merge_into_current(staged, table or scratch_path(spark, "current_observations"))


def observation_version_history(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Every version of each hourly reading with the time it was valid, written to ``table``."""
    history = latest.version_history(staged_for_analysis(load_landing(spark, root), with_landing=True))
    return etl.write_month_partitioned(history, table or scratch_path(spark, "observation_history"))


def fill_hourly_gaps(spark: SparkSession, root: str, method: str = "none") -> DataFrame:
    """Each location's hourly series completed with marked filler rows."""
    return series.fill_hourly_gaps(current_observations(load_landing(spark, root)), method)


def interpolate_temperature_gaps(spark: SparkSession, root: str, max_gap_hours: int = 6) -> DataFrame:
    """Short temperature gaps filled by linear interpolation in time."""
    return series.interpolate_temperature_gaps(fill_hourly_gaps(spark, root, "none"), max_gap_hours)


def neighbour_temperature_infill(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each station's hourly temperatures with gaps of any length filled from the stations around it.

    Writes the series to ``filled`` below ``out``, and to ``errors`` how far the estimates
    and a straight line are from readings that were held out.
    """
    landing, out = load_landing(spark, root), out or scratch_path(spark, "infill")
    filled = etl.replace_table(infill.fill_from_neighbours(current_observations(landing), landing.stations), f"{out}/filled")
    etl.replace_table(infill.held_out_errors(filled), f"{out}/errors")
    return filled.drop("straight_line")


def high_wind_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of consecutive high-wind hours per station."""
    return series.high_wind_episodes(current_observations(load_landing(spark, root)))


def rolling_30day_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Temperature against the station's trailing 30-day mean."""
    return series.rolling_temperature_anomaly(current_observations(load_landing(spark, root)), 30)


# --------------------------------------------------------------------------- statistics


def station_month_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Hour coverage and repetition per station and UTC month."""
    return stats.station_month_coverage(staged_for_analysis(load_landing(spark, root)))


def coverage_by_load(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """How many new station hours each monthly load brought.

    The hours of each load are kept as bitmaps in ``table``, partitioned by load. A
    repeated load replaces its own.
    """
    table = table or scratch_path(spark, "load_hours")
    bitmaps = coverage.load_bitmaps(staged_observations_with_landing(load_landing(spark, root)))
    bitmaps.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_month").parquet(table)
    return coverage.coverage_by_load(spark.read.schema(bitmaps.schema).parquet(table))


def solar_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Hours with a valid value per solar point and irradiance column."""
    return stats.solar_completeness(staged_solar(load_landing(spark, root)))


def observation_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Station hours whose landed files report different values."""
    return stats.observation_revisions(staged_for_analysis(load_landing(spark, root), with_landing=True))


def solar_revisions(spark: SparkSession, root: str) -> DataFrame:
    """Point hours whose documents report different irradiance."""
    return stats.solar_revisions(staging.stage_solar_with_fetch(load_landing(spark, root).solar_docs))


def station_daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per station and UTC day summary of current observations."""
    return stats.station_daily_summary(current_observations(load_landing(spark, root)))


def hourly_temperature_climatology(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per station and UTC hour of day."""
    return stats.hourly_temperature_climatology(current_observations(load_landing(spark, root)))


def station_temperature_anomaly(spark: SparkSession, root: str) -> DataFrame:
    """Each observation's temperature against its own station's mean."""
    return stats.station_temperature_anomaly(staged_for_analysis(load_landing(spark, root)))


def top_anomaly_stations(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Stations ranked by their largest absolute anomaly."""
    return stats.top_anomaly_stations(station_temperature_anomaly(spark, root), k)


def temperature_outliers(spark: SparkSession, root: str) -> DataFrame:
    """Current observations far from their station-month median, by MAD."""
    return stats.temperature_outliers(current_observations(load_landing(spark, root)))


def daily_solar_energy_by_point(spark: SparkSession, root: str) -> DataFrame:
    """Daily irradiation per solar point in kWh/m², latest document per hour."""
    rows = staging.stage_solar_with_fetch(load_landing(spark, root).solar_docs)
    return stats.daily_solar_energy(latest.latest_solar(rows, ["ghi_wm2", "dni_wm2", "dif_wm2"]))


def model_temperature(landing: Landing) -> DataFrame:
    """The solar feed's modelled 2 m temperature per point and hour, latest document winning."""
    wide = staging.stage_solar_all_parameters_with_fetch(landing.solar_docs)
    return latest.latest_solar(wide.where(F.col("t2m_c").isNotNull()), ["t2m_c"])


def model_vs_station_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Station temperature against the modelled 2 m temperature, per station and month."""
    landing = load_landing(spark, root)
    return stats.model_vs_station_temperature(
        model_temperature(landing), landing.solar_points, current_observations(landing)
    )


# --------------------------------------------------------------------------- locations


def nearest_point_match(spark: SparkSession, root: str, degrees: float = 0.05) -> DataFrame:
    """Nearest solar point location within a tolerance for each observed location."""
    landing = load_landing(spark, root)
    # Only positions are needed, so the lazy staging plan never runs the zone conversion.
    return spatial.nearest_point_match(staged_observations(landing), staged_solar(landing), degrees)


def tolerant_weather_fact(
    spark: SparkSession, root: str, degrees: float = 0.05, table: str | None = None
) -> DataFrame:
    """Fact rows joined to the nearest solar point within tolerance, written to ``table`` by UTC month."""
    landing = load_landing(spark, root)
    obs = staged_for_analysis(landing)
    solar = materialize(staged_solar(landing))
    return etl.write_tolerant_fact(obs, solar, table or scratch_path(spark, "tolerant_fact"), degrees)


def nearest_hour_weather_fact(spark: SparkSession, root: str, degrees: float = 0.05, table: str | None = None) -> DataFrame:
    """Fact rows joined to the nearest point and the nearest solar hour, for stations off the full hour; written to ``table``."""
    landing = load_landing(spark, root)
    match = materialize(spatial.nearest_point_match(staged_observations(landing), staged_solar(landing), degrees))
    fact = spatial.nearest_hour_fact(current_observations(landing), current_solar(landing), match)
    return etl.write_month_partitioned(fact, table or scratch_path(spark, "nearest_hour_fact"))


def station_proximity_clusters(spark: SparkSession, root: str, radius: float = 0.5) -> DataFrame:
    """Register stations grouped by chains of nearby stations."""
    return spatial.station_proximity_clusters(load_landing(spark, root).stations, radius)


# --------------------------------------------------------------------------- approximate answers


def approx_distinct_station_hours(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct observed hours per station."""
    return sketches.approx_distinct_hours(staged_for_analysis(load_landing(spark, root)))


def approx_temperature_percentiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate 5th, 50th and 95th temperature percentiles per station."""
    return sketches.approx_percentiles(current_observations(load_landing(spark, root)))


def approx_high_wind_heavy_hitters(spark: SparkSession, root: str) -> DataFrame:
    """Stations with the most high-wind hours, by count-min sketch."""
    return sketches.high_wind_heavy_hitters(current_observations(load_landing(spark, root)))


# --------------------------------------------------------------------------- jobs that write


def run_weather_etl(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The whole batch job; returns the written fact rows."""
    return etl.run_weather_etl(load_landing(spark, root), out or scratch_path(spark, "etl"))


def export_report_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the five reports as CSV folders; return rows written per report."""
    return export.export_report_csv(_fact(spark, root), out or scratch_path(spark, "reports"))


def export_clean_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write clean CSV per source file and document; return rows written per output."""
    landing = load_landing(spark, root)
    return export.export_clean_csv(
        staged_observations(landing), staged_solar(landing), out or scratch_path(spark, "clean")
    )


def reload_clean_csv(spark: SparkSession, root: str, out: str | None = None, solar_table: str | None = None) -> DataFrame:
    """Export clean CSV, read it back with declared types and restage it.

    The solar rows are written to the staged solar table (``solar_table``);
    the observation rows are returned.
    """
    landing, out = load_landing(spark, root), out or scratch_path(spark, "clean")
    export.write_clean_csv(staged_observations(landing), staged_solar(landing), out)
    obs, solar = export.read_clean_csv(spark, out)
    solar.write.mode("overwrite").parquet(solar_table or f"{out.rstrip('/')}/staged_solar")
    return obs


def incremental_observation_load(
    spark: SparkSession, root: str, after=None, until=None, table: str | None = None
) -> DataFrame:
    """Append the staged rows of files landed in (after, until]; no bounds loads everything."""
    table = table or scratch_path(spark, "staged_observations_incremental")
    return etl.incremental_observation_load(load_landing(spark, root), table, after, until)


# --------------------------------------------------------------------------- arrival rules (batch forms of the streams)


def high_wind_alerts(spark: SparkSession, root: str) -> DataFrame:
    """First high-wind alert per station and hour, from the whole landing history."""
    return arrivals.high_wind_alerts(staged_for_analysis(load_landing(spark, root), with_landing=True))


def daily_station_stats(spark: SparkSession, root: str) -> DataFrame:
    """Per station and day statistics of rows that arrived within the lateness limit."""
    return arrivals.daily_station_stats(staged_for_analysis(load_landing(spark, root), with_landing=True))


def late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    """Per station and month, rows that arrived after the lateness limit."""
    return arrivals.late_arrivals(staged_for_analysis(load_landing(spark, root), with_landing=True))


# --------------------------------------------------------------------------- models


def station_climate_clusters(spark: SparkSession, root: str, k: int = 4) -> DataFrame:
    """Stations grouped into climate regimes by their mean daily temperature and wind cycles."""
    return climate.station_climate_clusters(current_observations(load_landing(spark, root)), k)


def high_wind_nowcast(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each station reaches 50 km/h in the next hour, scored on every station hour."""
    return nowcast.high_wind_nowcast(current_observations(load_landing(spark, root)))


def latest_solar_wide(landing: Landing) -> DataFrame:
    """All five solar parameters per point and hour from the latest document."""
    wide = staging.stage_solar_all_parameters_with_fetch(landing.solar_docs)
    return latest.latest_solar(wide, ["ghi_wm2", "dni_wm2", "dif_wm2", "t2m_c", "ws10m_ms"])


def ghi_imputation_model(spark: SparkSession, root: str) -> DataFrame:
    """Staged solar hours with missing GHI filled by a trained model."""
    landing = load_landing(spark, root)
    return imputation.impute_ghi(latest_solar_wide(landing), landing.solar_points)


def solar_score_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next-day mean solar score per location from past fact days and modelled temperature."""
    landing = load_landing(spark, root)
    wide = staging.stage_solar_all_parameters(landing.solar_docs)
    return forecast.solar_score_forecast(fact_table(landing), wide)
