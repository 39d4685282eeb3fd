import datetime as dt

from pyspark.sql import functions as F

from tests.landing_rows import frames
from wxfact import jobs
from wxfact.operators import staging
from wxfact.operators.quality import solar_document_findings
from wxfact.sources.landing import load_landing


def june1(hour):
    return dt.datetime(2024, 6, 1, hour)


def test_stage_observations(spark):
    stations, files, rows, _ = frames(spark)
    staged = staging.stage_observations(rows, files, stations)
    assert staged.columns == [
        "station_id", "file_id", "timestamp_utc", "latitude", "longitude", "air_temp_c", "wind_speed_kmh",
    ]
    got = sorted(
        (tuple(r) for r in staged.collect()),
        key=lambda r: (r[1], str(r[2]), str(r[5])),
    )
    assert got == sorted(
        [
            (1, 100, june1(4), 45.5, -73.5, 20.0, 10.0),
            (1, 100, june1(5), 45.5, -73.5, 21.0, 50.0),
            (1, 100, june1(5), 45.5, -73.5, 21.0, 50.0),
            (1, 100, june1(8), 45.5, -73.5, None, None),
            (1, 100, None, 45.5, -73.5, 5.0, 3.0),
            (1, 101, june1(5), 45.5, -73.5, 22.5, 49.5),
            (1, 101, june1(6), 45.5, -73.5, None, None),
            (2, 102, june1(6), 50.0, -104.0, 15.0, None),
            (2, 102, june1(7), 50.0, -104.2, 16.0, None),
        ],
        key=lambda r: (r[1], str(r[2]), str(r[5])),
    )


def test_stage_solar(spark):
    _, _, _, docs = frames(spark)
    staged = staging.stage_solar(docs)
    got = {(r.doc_id, r.hour_key): r for r in staged.collect()}
    assert set(got) == {
        (200, "2024060104"), (200, "2024060105"), (200, "2024060124"), (200, "2024060106"),
        (201, "2024060104"),
        (202, "2024060200"),
    }
    r = got[(200, "2024060104")]
    assert (r.latitude, r.longitude, r.ghi_wm2, r.dni_wm2, r.dif_wm2) == (45.5, -73.5, 400.0, 600.0, -3.0)
    assert got[(200, "2024060105")].dni_wm2 is None  # fill value
    assert got[(200, "2024060124")].timestamp_utc is None  # hour 24
    assert got[(200, "2024060106")].ghi_wm2 is None  # only in DNI
    assert got[(201, "2024060104")].dif_wm2 is None  # parameter absent
    assert got[(200, "2024060104")].timestamp_utc == dt.datetime(2024, 6, 1, 4)


def test_stage_solar_all_parameters(spark):
    _, _, _, docs = frames(spark)
    wide = staging.stage_solar_all_parameters(docs)
    keys = {(r.doc_id, r.hour_key) for r in wide.collect()}
    assert (200, "2024060107") in keys  # hour only in T2M
    row = wide.where((F.col("doc_id") == 200) & (F.col("hour_key") == "2024060104")).collect()[0]
    assert (row.t2m_c, row.ws10m_ms) == (19.0, 3.5)


def test_fixed_zone_override(spark):
    stations, files, rows, _ = frames(spark)
    staged = staging.stage_observations(rows, files, stations, zone="-05:00")
    first = staged.where((F.col("file_id") == 100) & (F.col("air_temp_c") == 20.0)).first()
    assert first.timestamp_utc == june1(5)  # 00:00 standard time is 05:00 UTC


def test_one_odd_part_does_not_void_a_solar_document(spark):
    # Made-up bodies: a parameter without hours, a text coordinate, and text after the closing brace.
    hours = '"ALLSKY_SFC_SW_DWN": {"2024060100": 5.0}'
    good = '{"geometry": {"coordinates": [1, 2, "high"]}, "properties": {"parameter": {%s, "T2M": "n/a"}}}' % hours
    bodies = [(1, good), (2, good + " more"), (3, good + good), (4, good.replace("[1, 2", '[1, "x"'))]
    docs = spark.createDataFrame([(i, 9, "f", 200, b) for i, b in bodies], "doc_id long, point_id long, file_name string, http_status int, body string")
    assert [(r.doc_id, r.latitude, r.longitude, r.ghi_wm2) for r in staging.stage_solar(docs).collect()] == [(1, 2.0, 1.0, 5.0)]
    found = {(r.doc_id, r.check) for r in solar_document_findings(docs).where("check <> 'missing_parameter'").collect()}
    assert found == {(2, "not_json"), (3, "not_json"), (4, "no_coordinates")}


def test_staged_rows_are_spread_over_tasks(spark, tmp_path):
    """Rows that one task reads don't stay with one task, which would have to sort them all."""
    stations, files, rows, docs = frames(spark)
    tables = {"stations": stations, "solar_points": stations, "obs_files": files, "obs_rows": rows, "solar_docs": docs}
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/{name}.parquet")
    landing = load_landing(spark, str(tmp_path))
    merging = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(merging)
    spark.conf.set(merging, "false")
    try:
        staged = jobs.staged_for_analysis(landing, with_landing=True)
    finally:
        spark.conf.set(merging, before)
    places = {tuple(r) for r in staged.select("file_id", F.spark_partition_id()).collect()}
    assert len(places) == len({file for file, _ in places}) and len({place for _, place in places}) > 1
