"""The batch job: landing area → staged tables → findings → fact table → report files.

Every step writes its output with ``overwrite`` and is a deterministic function
of the landing tables and of the outputs of earlier steps. A run stopped at any
point is resumed by running it again: each rewritten output replaces the
partial one, so nothing is doubled or lost, and a second run reproduces the
first. Later steps read the written tables, which cuts the lineage and means
each parsing expression runs once per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from wxfact.functions.times import utc_month
from wxfact.operators import fact as fact_ops
from wxfact.operators import quality, spatial, staging
from wxfact.operators.latest import CURRENT_COLUMNS, latest_observations
from wxfact.plans.export import export_report_csv
from wxfact.sources.landing import Landing


@dataclass(frozen=True)
class Outputs:
    """Where the batch job writes, below one root folder."""

    root: str

    def path(self, name: str) -> str:
        return f"{self.root.rstrip('/')}/{name}"

    @property
    def staged_observations(self) -> str:
        return self.path("staged_observations")

    @property
    def staged_solar(self) -> str:
        return self.path("staged_solar")

    @property
    def findings(self) -> str:
        return self.path("quality_findings")

    @property
    def fact(self) -> str:
        return self.path("weather_fact")

    @property
    def reports(self) -> str:
        return self.path("reports")


def replace_table(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df`` and return the written rows."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_staged_observations(landing: Landing, path: str) -> DataFrame:
    """Stage all landed observation lines and replace the staged table at ``path``."""
    staged = staging.stage_observations(landing.obs_rows, landing.obs_files, landing.stations)
    return replace_table(staged, path)


def write_staged_solar(landing: Landing, path: str) -> DataFrame:
    """Stage all solar documents and replace the staged table at ``path``."""
    staged = staging.stage_solar(landing.solar_docs)
    return replace_table(staged, path)


def write_fact(obs: DataFrame, solar: DataFrame, path: str) -> DataFrame:
    """Build the fact table and replace it at ``path``, partitioned by UTC month.

    The whole table is rebuilt on every run: new observations move the global
    baseline and so every anomaly.
    """
    return write_month_partitioned(fact_ops.build_fact(obs, solar), path)


def write_month_partitioned(df: DataFrame, path: str) -> DataFrame:
    """Replace the table at ``path`` with ``df``, partitioned by UTC month of ``timestamp_utc``."""
    by_month = df.withColumn("month", utc_month("timestamp_utc")).hint("rebalance", "month")
    by_month.write.mode("overwrite").partitionBy("month").parquet(path)
    # With the declared schema, as a table without rows has no file to read one from.
    return df.sparkSession.read.schema(by_month.schema).parquet(path).select(*df.columns)


def write_tolerant_fact(obs: DataFrame, solar: DataFrame, path: str, degrees: float = 0.05) -> DataFrame:
    """Build the tolerance-matched fact table and replace it at ``path``, partitioned by UTC month."""
    return write_month_partitioned(spatial.tolerant_fact(obs, solar, degrees), path)


def write_staged_solar_wide(landing: Landing, path: str) -> DataFrame:
    """Stage all five solar parameters and replace the wide staged table at ``path``."""
    staged = staging.stage_solar_all_parameters(landing.solar_docs)
    return replace_table(staged, path)


def write_quarantine(staged: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Split staged observations into an accepted and a quarantined table; return all rows with their reasons.

    The rows are marked once and checkpointed, so both tables come from the
    same evaluation; accepted plus quarantined rows equal the input.
    """
    marked = quality.quarantine_observations(staged).checkpoint(eager=True)
    accepted = replace_table(marked.where(F.size("reasons") == 0).drop("reasons"), accepted_path)
    held = replace_table(marked.where(F.size("reasons") > 0), quarantine_path)
    return accepted.withColumn("reasons", F.array().cast("array<string>")).unionByName(held)


def write_findings(landing: Landing, path: str) -> DataFrame:
    findings = quality.quality_findings(
        landing.stations, landing.obs_files, landing.obs_rows, landing.solar_docs
    )
    return replace_table(findings, path)


def run_weather_etl(landing: Landing, out_root: str) -> DataFrame:
    """Run every step and return the written fact rows. Findings never stop the run."""
    out = Outputs(out_root)
    obs = write_staged_observations(landing, out.staged_observations)
    solar = write_staged_solar(landing, out.staged_solar)
    write_findings(landing, out.findings)
    fact = write_fact(obs, solar, out.fact)
    export_report_csv(fact, out.reports).collect()
    return fact


def load_window(after, until) -> str:
    """A stable name for a landing window, used as the partition of its rows."""
    def part(t):
        return "start" if t is None else t.strftime("%Y%m%dT%H%M%S%f")

    return f"{part(after)}__{part(until)}"


def incremental_observation_load(landing: Landing, table_path: str, after=None, until=None) -> DataFrame:
    """Append the staged rows of files landed in ``(after, until]`` to the table at ``table_path``.

    The table is partitioned by ``load_window`` and written with dynamic
    partition overwrite. Repeating or resuming a window rewrites only that
    window's partition, so its rows are never doubled. Files whose rows lie in
    the table under another window are skipped, so overlapping windows load a
    file once; the table itself is the only record of that.
    Returns the staged rows of the files this window holds.
    """
    spark = landing.obs_files.sparkSession
    window = load_window(after, until)
    columns = staging.stage_observations(landing.obs_rows, landing.obs_files, landing.stations).schema
    table = spark.read.schema(T.StructType([*columns, T.StructField("load_window", T.StringType())]))
    in_window = landing.obs_files
    if after is not None:
        in_window = in_window.where(F.col("landed_at") > F.lit(after))
    if until is not None:
        in_window = in_window.where(F.col("landed_at") <= F.lit(until))
    try:
        earlier = table.parquet(table_path).where(F.col("load_window") != window).select("file_id").distinct()
        earlier = earlier.checkpoint(eager=True)
        in_window = in_window.join(earlier, "file_id", "left_anti")
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
    files = in_window.checkpoint(eager=True)
    rows = landing.obs_rows.join(files.select("file_id"), "file_id", "left_semi")
    staged = staging.stage_observations(rows, files, landing.stations)
    dynamic = {"partitionOverwriteMode": "dynamic"}
    staged.withColumn("load_window", F.lit(window)).write.mode("overwrite").options(**dynamic).partitionBy(
        "load_window"
    ).parquet(table_path)
    return table.parquet(table_path).where(F.col("load_window") == window).select(*staging.OBS_COLUMNS)


def merge_into_current(incoming_with_landing: DataFrame, table_path: str) -> DataFrame:
    """Merge staged rows (with ``landed_at``) into the current observation table at ``table_path``.

    The table is partitioned by UTC month. Only the months the incoming rows
    touch are read, merged by the winner rule and rewritten (dynamic partition
    overwrite), so a late landing for one month rewrites that month, not the
    whole table. The merged months are checkpointed to the shared folder before
    they replace the old ones, so the write never reads the files it replaces.
    Merging the same rows again leaves the table unchanged.
    """
    spark = incoming_with_landing.sparkSession
    month = utc_month("timestamp_utc")
    incoming = latest_observations(incoming_with_landing).withColumn("month", month).checkpoint(eager=True)
    # At most one entry per calendar month of the incoming rows.
    months = [r.month for r in incoming.select("month").distinct().collect()]
    schema = incoming.select(*CURRENT_COLUMNS, "month").schema
    if not months:  # nothing to write: the table stays as it is, or empty if there is none yet
        try:
            return spark.read.schema(schema).parquet(table_path).select(*CURRENT_COLUMNS)
        except AnalysisException:
            return incoming.select(*CURRENT_COLUMNS)
    try:
        stored = spark.read.schema(schema).parquet(table_path).where(F.col("month").isin(months))
        merged = latest_observations(
            stored.select(*CURRENT_COLUMNS).unionByName(incoming.select(*CURRENT_COLUMNS))
        ).withColumn("month", month)
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        merged = incoming
    merged = merged.select(*CURRENT_COLUMNS, "month").checkpoint(eager=True)
    merged.hint("rebalance", "month").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("month").parquet(table_path)
    return read_current(spark, table_path)


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The current observation table written by ``merge_into_current``."""
    return spark.read.parquet(table_path).select(*CURRENT_COLUMNS)
