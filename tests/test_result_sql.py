"""Spark jobs agree with the result SQL, run by DuckDB over the same landing tables."""

import os

import pytest

from tests.sql_compare import duckdb_over, rows_of, spark_rows, unmatched
from wxfact import jobs
from wxfact.operators.sql import RESULT_SQL


@pytest.fixture(scope="module")
def root(data_dir):
    return os.path.join(data_dir, "sf0.001")


@pytest.fixture(scope="module")
def con(root):
    return duckdb_over(root)


@pytest.mark.parametrize("name", sorted(n for n in RESULT_SQL if not n.startswith("stream_")))
def test_matches_result_sql(spark, con, root, name):
    expected = rows_of(con.execute(RESULT_SQL[name]).fetchdf())
    got = spark_rows(getattr(jobs, name)(spark, root))
    missing, extra = unmatched(expected, got)
    assert not missing and not extra, (
        f"{name}: {len(missing)} rows missing, {len(extra)} extra; e.g. missing {missing[:2]} extra {extra[:2]}"
    )


ODD_SUBSET = [
    "stage_observations",
    "stage_solar",
    "build_weather_fact",
    "top_temperature_anomalies",
    "check_timestamps",
    "check_required_columns",
    "solar_document_findings",
    "upsert_latest_observations",
    "check_duplicate_keys",
    "observation_revisions",
]


@pytest.fixture(scope="module")
def odd_root(data_dir):
    return os.path.join(data_dir, "odd")


@pytest.fixture(scope="module")
def odd_con(odd_root):
    return duckdb_over(odd_root)


@pytest.mark.parametrize("name", ODD_SUBSET)
def test_matches_result_sql_on_odd_rows(spark, odd_con, odd_root, name):
    """The same agreement on tables with nulls, repeated rows and repeated keys."""
    expected = rows_of(odd_con.execute(RESULT_SQL[name]).fetchdf())
    got = spark_rows(getattr(jobs, name)(spark, odd_root))
    missing, extra = unmatched(expected, got)
    assert not missing and not extra, f"{name}: {len(missing)} rows missing, {len(extra)} extra"
