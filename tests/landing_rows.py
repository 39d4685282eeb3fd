"""Small hand-made landing tables for tests. All names, ids and values are made up."""

import datetime as dt

STATIONS_SCHEMA = (
    "station_id long, climate_id string, station_name string, province string, "
    "latitude double, longitude double, elevation_m double, tz_name string"
)
FILES_SCHEMA = (
    "file_id long, station_id long, request_date date, file_name string, landed_at timestamp, "
    "http_status int, byte_size long, header string"
)
ROWS_SCHEMA = (
    "file_id long, longitude_x string, latitude_y string, station_name string, climate_id string, "
    "date_time_lst string, temp_c string, temp_flag string, dew_point_c string, rel_hum_pct string, "
    "wind_dir_10s_deg string, wind_spd_kmh string, wind_spd_flag string, stn_press_kpa string, weather string"
)
DOCS_SCHEMA = (
    "doc_id long, point_id long, file_name string, window_start date, window_end date, "
    "fetched_at timestamp, http_status int, body string"
)

HEADER = (
    '"Longitude (x)","Latitude (y)","Station Name","Climate ID","Date/Time (LST)","Temp (°C)",'
    '"Temp Flag","Dew Point Temp (°C)","Rel Hum (%)","Wind Dir (10s deg)","Wind Spd (km/h)",'
    '"Wind Spd Flag","Stn Press (kPa)","Weather"'
)
NO_WIND_HEADER = (
    '"Longitude (x)","Latitude (y)","Station Name","Climate ID","Date/Time (LST)","Temp (°C)",'
    '"Temp Flag","Dew Point Temp (°C)","Rel Hum (%)","Stn Press (kPa)","Weather"'
)

STATIONS = [
    (1, "X000001", "TESTVILLE A", "ON", 45.5, -73.5, 10.0, "America/Toronto"),
    (2, "X000002", "PLAINSTOWN", "SK", 50.0, -104.0, None, "America/Regina"),
]


def landed(day, hour=12):
    return dt.datetime(2024, 7, day, hour)


FILES = [
    (100, 1, dt.date(2024, 6, 30), "1_20240630.csv", landed(1), 200, 500, HEADER),
    (101, 1, dt.date(2024, 6, 30), "1_20240630.csv", landed(9), 200, 500, "﻿" + HEADER),
    (102, 2, dt.date(2024, 6, 30), "2_20240630.csv", landed(2), 200, 400, NO_WIND_HEADER),
    (103, 2, dt.date(2024, 5, 31), "2_20240531.csv", landed(3), 502, 2000, "<!DOCTYPE html>"),
    (104, 1, dt.date(2024, 5, 31), "1_20240531.csv", landed(4), 200, 0, None),
]


def obs_row(file_id, lon, lat, when, temp, wind, name="TESTVILLE A", code="X000001"):
    return (file_id, lon, lat, name, code, when, temp, "", "", "", "", wind, "", "", "")


ROWS = [
    obs_row(100, "-73.50", "45.50", "2024-06-01 00:00", "20.0", "10"),
    obs_row(100, "-73.50", "45.50", "2024-06-01 01:00", "21.0", "50"),
    obs_row(100, "-73.50", "45.50", "2024-06-01 01:00", "21.0", "50"),  # repeated line
    obs_row(100, "-73.50", "45.50", "2024-06-01 04:00", "", "NaN"),
    obs_row(100, "-73.50", "45.50", "####", "5.0", "3"),
    obs_row(101, "-73.500", "45.500", "2024-06-01T01:00", "22.5", "49.5", name="Testville A "),
    obs_row(101, "-73.50", "45.50", "2024-06-01 02:00:00", "junk", "", code=" X000001"),
    (102, "-104.00", "50.00", "PLAINSTOWN", "X000002", "2024-06-01 00:00", "15.0", "", "", "", None, None, None, "", ""),
    (102, "-104.20", "50.00", "PLAINSTOWN", "X000009", "2024-06-01 01:00", "16.0", "", "", "", None, None, None, "", ""),
]


def doc(parameters, coordinates="[-73.5, 45.5, 30.0]"):
    params = ", ".join(f'"{name}": {{{values}}}' for name, values in parameters.items())
    return (
        '{"type": "Feature", "geometry": {"type": "Point", "coordinates": ' + coordinates + "}, "
        '"properties": {"parameter": {' + params + "}}, "
        '"header": {"title": "made up"}, "messages": []}'
    )


GOOD = doc(
    {
        "ALLSKY_SFC_SW_DWN": '"2024060104": 400.0, "2024060105": 500.0, "2024060124": 1.0',
        "ALLSKY_SFC_SW_DNI": '"2024060104": 600.0, "2024060105": -999.0, "2024060106": 30.0',
        "ALLSKY_SFC_SW_DIFF": '"2024060104": -3.0, "2024060105": 120.0',
        "T2M": '"2024060104": 19.0, "2024060107": 18.0',
        "WS10M": '"2024060104": 3.5',
    }
)
NO_DIFF = doc(
    {
        "ALLSKY_SFC_SW_DWN": '"2024060104": 410.0',
        "ALLSKY_SFC_SW_DNI": '"2024060104": 610.0',
        "T2M": '"2024060104": 19.5',
    }
)
TWO_COORDS = doc({"ALLSKY_SFC_SW_DWN": '"2024060200": 0.0'}, coordinates="[-104.0, 50.0]")
ONE_COORD = doc({"ALLSKY_SFC_SW_DWN": '"2024060200": 0.0'}, coordinates="[-104.0]")

DOCS = [
    (200, 7, "7_20240601_20240630.json", dt.date(2024, 6, 1), dt.date(2024, 6, 30), landed(1), 200, GOOD),
    (201, 7, "7_20240601_20240630.json", dt.date(2024, 6, 1), dt.date(2024, 6, 30), landed(5), 200, NO_DIFF),
    (202, 8, "8_20240601_20240630.json", dt.date(2024, 6, 1), dt.date(2024, 6, 30), landed(1), 200, TWO_COORDS),
    (203, 8, "8_20240501_20240531.json", dt.date(2024, 5, 1), dt.date(2024, 5, 31), landed(1), 504, "<html><body>504</body></html>"),
    (204, 8, "8_20240401_20240430.json", dt.date(2024, 4, 1), dt.date(2024, 4, 30), landed(1), 200, GOOD[:120]),
    (205, 8, "8_20240301_20240331.json", dt.date(2024, 3, 1), dt.date(2024, 3, 31), landed(1), 204, None),
    (206, 9, "9_20240601_20240630.json", dt.date(2024, 6, 1), dt.date(2024, 6, 30), landed(1), 200, ONE_COORD),
    (207, 9, "9_20240501_20240531.json", dt.date(2024, 5, 1), dt.date(2024, 5, 31), landed(1), 422, '{"messages": ["made up"], "status": 422}'),
]


def frames(spark):
    return (
        spark.createDataFrame(STATIONS, STATIONS_SCHEMA),
        spark.createDataFrame(FILES, FILES_SCHEMA),
        spark.createDataFrame(ROWS, ROWS_SCHEMA),
        spark.createDataFrame(DOCS, DOCS_SCHEMA),
    )
