"""Names and thresholds shared by the operators."""

# Raw observation CSV header names the cleaning step needs, in reporting order.
REQUIRED_OBS_COLUMNS = [
    "Date/Time (LST)",
    "Longitude (x)",
    "Latitude (y)",
    "Temp (°C)",
    "Wind Spd (km/h)",
]
TIME_COLUMN = "Date/Time (LST)"

# Solar feed parameters: global, direct and diffuse irradiance (W/m²), then the
# modelled 2 m temperature (°C) and 10 m wind speed (m/s).
GHI = "ALLSKY_SFC_SW_DWN"
DNI = "ALLSKY_SFC_SW_DNI"
DIF = "ALLSKY_SFC_SW_DIFF"
T2M = "T2M"
WS10M = "WS10M"
IRRADIANCE_PARAMETERS = [GHI, DNI, DIF]
REQUESTED_PARAMETERS = [GHI, DNI, DIF, T2M, WS10M]

# Staged column each solar parameter becomes.
PARAMETER_COLUMNS = {
    GHI: "ghi_wm2",
    DNI: "dni_wm2",
    DIF: "dif_wm2",
    T2M: "t2m_c",
    WS10M: "ws10m_ms",
}

# The solar feed's fill value for a missing measurement.
SOLAR_FILL_VALUE = -999.0

# Wind at or above this speed (km/h) is a high-wind hour.
HIGH_WIND_KMH = 50.0

# Request parameters of the two feeds.
OBS_TIME_BASIS = "LST"
OBS_TIME_FRAME = 1
SOLAR_COMMUNITY = "RE"
SOLAR_FORMAT = "JSON"
SOLAR_TIME_STANDARD = "UTC"
