"""Reports kept current load by load equal those of a full rebuild."""

import datetime as dt

from tests.landing_rows import DOCS, DOCS_SCHEMA, FILES, FILES_SCHEMA, ROWS, ROWS_SCHEMA, STATIONS, STATIONS_SCHEMA
from wxfact import jobs
from wxfact.operators import reports
from wxfact.sources.landing import load_landing, table_path


def write_landing(spark, root, files, docs):
    """The shared made-up landing, with given files and documents."""
    tables = {"stations": (STATIONS, STATIONS_SCHEMA), "obs_files": (files, FILES_SCHEMA), "obs_rows": (ROWS, ROWS_SCHEMA), "solar_docs": (docs, DOCS_SCHEMA)}
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(table_path(root, name))
    spark.createDataFrame([], "point_id long, latitude double, longitude double, station_id long").write.mode("overwrite").parquet(table_path(root, "solar_points"))


def answers(df):
    return {(r.report, r.rank): (r.label, r.value and round(r.value, 6), r.ghi_wm2) for r in df.collect()}


def test_each_load_equals_a_rebuild(spark, tmp_path):
    """A corrected file and a corrected document land in later months; one load has documents only."""
    later = [(101, *FILES[1][1:4], dt.datetime(2024, 9, 9, 12), *FILES[1][5:])]
    files = [f for f in FILES if f[0] != 101] + later
    docs = [(*d[:5], dt.datetime(2024, 8 if d[0] == 201 else 7, 5), *d[6:]) for d in DOCS]
    write_landing(spark, str(tmp_path / "all"), files, docs)
    got = jobs.maintained_weather_reports(spark, str(tmp_path / "all"), str(tmp_path / "state")).collect()
    loads = sorted({r.load_month for r in got})
    assert loads == ["2024-07", "2024-08", "2024-09"]
    for load in loads:
        end = dt.datetime(2024, int(load[5:]) + 1, 1)
        some = str(tmp_path / load)
        write_landing(spark, some, [f for f in files if f[4] < end], [d for d in docs if d[5] < end])
        rows = spark.read.parquet(table_path(some, "obs_rows")).join(spark.read.parquet(table_path(some, "obs_files")).select("file_id"), "file_id", "left_semi")
        rows.write.parquet(f"{some}-rows")
        landing = load_landing(spark, some)
        landing = type(landing)(**{**landing.__dict__, "obs_rows": spark.read.parquet(f"{some}-rows")})
        want = answers(reports.all_answers(jobs.current_fact(landing)))
        assert answers(spark.createDataFrame([r for r in got if r.load_month == load], "load_month string, report int, rank int, label string, value double, ghi_wm2 double")) == want
