"""Raw CSV and JSON files read back into the landing shapes, columns bound by each file's header."""

import csv
import io

from pyspark.sql import functions as F

from tests.landing_rows import DOCS, FILES, ROWS
from wxfact.functions.text import split_csv_line
from wxfact.sources import raw_files
from wxfact.sources.raw_files import RAW_OBS_COLUMNS, scan_observation_files, scan_solar_documents

FIELDS = list(RAW_OBS_COLUMNS.values())


def render(tmp_path, spark):
    folder = tmp_path / "obs"
    folder.mkdir()
    headers = {fid: header for fid, _, _, _, _, _, _, header in FILES}
    names = {fid: name for fid, _, _, name, *_ in FILES}
    for fid, header in headers.items():
        if fid == 101:
            continue  # same name as 100: the later landing of a file name replaces the earlier on disk
        path = folder / names[fid]
        if header is None:
            path.write_bytes(b"")
            continue
        cols = spark.range(1).select(split_csv_line(F.lit(header)).alias("h")).first().h
        out = io.StringIO()
        out.write(header + "\r\n")
        writer = csv.writer(out, lineterminator="\r\n")
        for row in ROWS:
            if row[0] != fid:
                continue
            values = dict(zip(FIELDS, row[1:]))
            writer.writerow([values[RAW_OBS_COLUMNS[c]] if c in RAW_OBS_COLUMNS else "" for c in cols])
        path.write_text(out.getvalue(), encoding="utf-8")
    return str(folder)


def test_scan_observation_files(spark, tmp_path):
    folder = render(tmp_path, spark)
    files, rows = scan_observation_files(spark, folder)
    by_name = {r.file_name: r for r in files.collect()}
    # Spark's file sources skip zero-byte files, so the empty landing is not listed.
    assert set(by_name) == {"1_20240630.csv", "2_20240630.csv", "2_20240531.csv"}
    assert by_name["2_20240531.csv"].header == "<!DOCTYPE html>"
    assert by_name["1_20240630.csv"].station_id == 1
    got = rows.join(files.select("file_id", "file_name"), "file_id")
    assert got.where(F.col("file_name") == "2_20240531.csv").count() == 0
    plains = got.where(F.col("file_name") == "2_20240630.csv").collect()
    assert {r.date_time_lst for r in plains} == {"2024-06-01 00:00", "2024-06-01 01:00"}
    assert all(r.wind_spd_kmh is None for r in plains)  # column absent from the header
    first = got.where(F.col("file_name") == "1_20240630.csv").select("date_time_lst", "temp_c", "wind_spd_kmh")
    expected = [(r[5], r[6], r[11]) for r in ROWS if r[0] == 100]
    assert sorted(tuple(r) for r in first.collect()) == sorted(expected)


def test_scan_solar_documents(spark, tmp_path):
    folder = tmp_path / "solar"
    folder.mkdir()
    for doc_id, point_id, name, *_, body in DOCS:
        if doc_id in (200, 206):
            (folder / name).write_text(body or "", encoding="utf-8")
    docs = {r.file_name: r for r in scan_solar_documents(spark, str(folder)).collect()}
    assert set(docs) == {"7_20240601_20240630.json", "9_20240601_20240630.json"}
    assert docs["7_20240601_20240630.json"].point_id == 7
    assert docs["7_20240601_20240630.json"].body == DOCS[0][-1]
    assert str(docs["9_20240601_20240630.json"].window_end) == "2024-06-30"


def test_lines_bind_to_their_own_header(spark):
    # Made-up files: reordered columns, a byte order mark, CRLF and blank lines, a line cut short, and no rows at all.
    files = [
        (1, "20240101.csv", '﻿"Temp (°C)","Station Name","Other"\r\n"1.5","A, ""B""","x"\r\n\r\n"2.5","CUT, HE'),
        (2, "7_20240101.csv", "Station Name,Date/Time (LST)\nC,,\n,2024-01-01 00:00\n"),
        (3, "20240102.csv", "<html>\n<p>,Weather</p>\n"),
        (4, "20240103.csv", ""),
        (5, "solar_202402.json", '{"a":\n1}'),
    ]
    raw = spark.createDataFrame(files, "raw_id long, file_name string, content string")
    rows = raw_files.observation_rows(raw).select("file_id", "line_no", "station_name", "temp_c", "date_time_lst", "weather")
    assert sorted(map(tuple, rows.collect())) == [
        (1, 2, 'A, "B"', "1.5", None, None),
        (1, 4, "CUT, HE", "2.5", None, None),
        (2, 2, "C", None, "", None),
        (2, 3, "", None, "2024-01-01 00:00", None),
    ]
    landed = {r.file_id: r for r in raw_files.observation_files(raw).collect()}
    assert {i: (r.station_id, str(r.request_date)) for i, r in landed.items()} == {
        1: (None, "2024-01-01"), 2: (7, "2024-01-01"), 3: (None, "2024-01-02"), 4: (None, "2024-01-03"),
    }
    assert landed[4].header is None and landed[4].byte_size == 0
    (doc,) = raw_files.solar_documents(raw).collect()
    assert (doc.doc_id, str(doc.window_start), str(doc.window_end), doc.body) == (5, "2024-02-01", "2024-02-29", files[4][2])
