"""Declared schemas of the staged, fact and nested source data."""

from pyspark.sql import types as T

from wxfact.constants import REQUESTED_PARAMETERS

# Logical key of every hourly table: a point and a UTC hour.
KEY = ["latitude", "longitude", "timestamp_utc"]

STAGED_OBSERVATIONS = T.StructType(
    [
        T.StructField("station_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("air_temp_c", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
    ]
)

STAGED_SOLAR = T.StructType(
    [
        T.StructField("point_id", T.LongType()),
        T.StructField("doc_id", T.LongType()),
        T.StructField("hour_key", T.StringType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("ghi_wm2", T.DoubleType()),
        T.StructField("dni_wm2", T.DoubleType()),
        T.StructField("dif_wm2", T.DoubleType()),
    ]
)

STAGED_SOLAR_WIDE = T.StructType(
    STAGED_SOLAR.fields
    + [T.StructField("t2m_c", T.DoubleType()), T.StructField("ws10m_ms", T.DoubleType())]
)

FACT = T.StructType(
    [
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("air_temp_c", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("ghi_wm2", T.DoubleType()),
        T.StructField("dni_wm2", T.DoubleType()),
        T.StructField("dif_wm2", T.DoubleType()),
        T.StructField("temp_anomaly_c", T.DoubleType()),
        T.StructField("wind_flag_high", T.IntegerType()),
        T.StructField("solar_score", T.DoubleType()),
    ]
)

CURRENT_OBSERVATIONS = T.StructType(
    [
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("timestamp_utc", T.TimestampType()),
        T.StructField("station_id", T.LongType()),
        T.StructField("file_id", T.LongType()),
        T.StructField("air_temp_c", T.DoubleType()),
        T.StructField("wind_speed_kmh", T.DoubleType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

FINDINGS = T.StructType(
    [
        T.StructField("source_file", T.StringType()),
        T.StructField("check", T.StringType()),
        T.StructField("detail", T.StringType()),
    ]
)

# A solar feed response. Each parameter is a field of its own and values are read as
# text and converted afterwards, so what is odd becomes null and voids nothing else.
SOLAR_DOCUMENT = T.StructType(
    [
        T.StructField(
            "geometry", T.StructType([T.StructField("coordinates", T.ArrayType(T.StringType()))])
        ),
        T.StructField(
            "properties",
            T.StructType(
                [
                    T.StructField(
                        "parameter",
                        T.StructType(
                            [
                                T.StructField(name, T.MapType(T.StringType(), T.StringType()))
                                for name in REQUESTED_PARAMETERS
                            ]
                        ),
                    )
                ]
            ),
        ),
    ]
)
