"""Round trips and reruns of the writing jobs, on the smallest landing data set."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from wxfact import jobs
from wxfact.plans import etl
from wxfact.sources.landing import load_landing


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


def same_bag(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def rounded(df):
    return df.withColumn("temp_anomaly_c", F.round("temp_anomaly_c", 9))


def test_etl_rerun_is_identical(spark, root, tmp_path):
    out = str(tmp_path / "etl")
    landing = load_landing(spark, root)
    first = etl.run_weather_etl(landing, out).collect()
    second = etl.run_weather_etl(landing, out)
    assert same_bag(second, spark.createDataFrame(first, second.schema))
    # The baseline mean may differ in its last bits with the summation order.
    assert same_bag(rounded(second), rounded(jobs.build_weather_fact(spark, root)))
    months = spark.read.parquet(out + "/weather_fact").select("month").distinct().count()
    assert months >= 1


def test_incremental_windows(spark, root, tmp_path):
    table = str(tmp_path / "staged")
    landing = load_landing(spark, root)
    cut = dt.datetime(2024, 7, 1)
    etl.incremental_observation_load(landing, table, None, cut)
    etl.incremental_observation_load(landing, table, cut, None)
    etl.incremental_observation_load(landing, table, cut, None)  # repeated window adds nothing
    etl.incremental_observation_load(landing, table, None, None)  # overlapping window adds nothing new
    loaded = spark.read.parquet(table).drop("load_window")
    assert same_bag(loaded, jobs.stage_observations(spark, root))


def test_merge_into_current(spark, root, tmp_path):
    table = str(tmp_path / "current")
    landing = load_landing(spark, root)
    staged = jobs.staged_observations_with_landing(landing)
    ids = [r.file_id for r in landing.obs_files.orderBy("landed_at").select("file_id").collect()]
    half = ids[: len(ids) // 2]
    etl.merge_into_current(staged.where(F.col("file_id").isin(half)), table)
    etl.merge_into_current(staged.where(~F.col("file_id").isin(half)), table)
    merged = etl.merge_into_current(staged.where(F.col("file_id").isin(half[:1])), table)
    assert same_bag(merged, jobs.upsert_latest_observations(spark, root))


def test_quarantine_tables(spark, root, tmp_path):
    staged = jobs.stage_observations(spark, root)
    marked = etl.write_quarantine(staged, str(tmp_path / "accepted"), str(tmp_path / "quarantine"))
    accepted = spark.read.parquet(str(tmp_path / "accepted"))
    held = spark.read.parquet(str(tmp_path / "quarantine"))
    assert accepted.count() + held.count() == staged.count()
    assert same_bag(accepted.unionByName(held.drop("reasons")), staged)
    assert held.where(F.size("reasons") == 0).isEmpty()
    assert same_bag(marked, jobs.quarantine_observations(spark, root))


def test_wide_solar_and_tolerant_fact_tables(spark, root, tmp_path):
    landing = load_landing(spark, root)
    wide = etl.write_staged_solar_wide(landing, str(tmp_path / "wide"))
    assert same_bag(wide, jobs.stage_solar_all_parameters(spark, root))
    obs, solar = jobs.stage_observations(spark, root), jobs.stage_solar(spark, root)
    written = etl.write_tolerant_fact(obs, solar, str(tmp_path / "tolerant"))
    assert written.count() == jobs.tolerant_weather_fact(spark, root).count()


def test_an_empty_first_window_does_not_stop_later_ones(spark, root, tmp_path):
    table, landing = str(tmp_path / "quiet"), load_landing(spark, root)
    early = dt.datetime(1990, 1, 1)
    assert etl.incremental_observation_load(landing, table, None, early).count() == 0
    assert same_bag(etl.incremental_observation_load(landing, table, early, None), jobs.stage_observations(spark, root))


def test_merging_nothing_first_leaves_a_table_that_can_be_merged_into(spark, root, tmp_path):
    staged = jobs.staged_observations_with_landing(load_landing(spark, root))
    assert etl.merge_into_current(staged.limit(0), str(tmp_path / "calm")).count() == 0
    merged = etl.merge_into_current(staged, str(tmp_path / "calm"))
    assert same_bag(merged, jobs.upsert_latest_observations(spark, root))


def test_current_fact_has_one_row_per_hour(spark, root, tmp_path):
    fact = jobs.current_weather_fact(spark, root, str(tmp_path / "fact"))
    assert fact.count() == fact.select("latitude", "longitude", "timestamp_utc").distinct().count() > 0
    assert (tmp_path / "fact" / "reports").is_dir()


def test_quarantine_counts_match_the_marked_rows(spark, root):
    marked = [r.reasons for r in jobs.quarantine_observations(spark, root).collect()]
    counts = {r.reason: r.rows for r in jobs.quarantine_counts(spark, root).collect()}
    assert counts == {reason: sum(reason in (x or []) for x in marked) for reason in ("null_time", "null_location", "no_measure")}
