"""Column names and schemas shared by the jobs.

KEY is the logical key of every wide hourly table: one row per station and
hour.  The measure lists are the variables each feed delivers, in the order
the serving table stores them.
"""

from __future__ import annotations

from pyspark.sql import types as T

KEY = ["location_id", "datetime"]

# Hourly weather variables of the modelled weather feed, in stored order.
WEATHER_MEASURES = [
    "temperature_2m",
    "relative_humidity_2m",
    "precipitation",
    "rain",
    "wind_speed_10m",
    "wind_direction_10m",
    "pressure_msl",
    "boundary_layer_height",
]

# Pollutant variables of the modelled air-quality feed, as the API names them.
AIR_VARIABLES = ["pm10", "pm2_5", "carbon_monoxide", "nitrogen_dioxide", "sulphur_dioxide", "ozone"]

# Suffix that marks modelled pollutant columns.
AIR_SUFFIX = "_cams"
AIR_MEASURES = [v + AIR_SUFFIX for v in AIR_VARIABLES]

# The older air-quality files also carry dust.
DUST = "dust_cams"

# Serving table: key, eight weather measures, six pollutants, coordinates.
SERVING_COLUMNS = KEY + WEATHER_MEASURES + AIR_MEASURES + ["lat", "lon"]

# Merged history file order: time, pollutants, station, weather, coordinates.
MERGED_COLUMNS = ["datetime"] + AIR_MEASURES + ["location_id"] + WEATHER_MEASURES + ["lat", "lon"]

# Measured pollutants of the station archive, as stored in `parameter`.
POLLUTANT_PARAMETERS = ["co", "no2", "o3", "pm10", "pm25", "so2"]

SERVING_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType(), False),
        T.StructField("datetime", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.FloatType(), True) for c in WEATHER_MEASURES + AIR_MEASURES]
    + [T.StructField("lat", T.DoubleType(), True), T.StructField("lon", T.DoubleType(), True)]
)

STATIONS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("start_date", T.TimestampType()),
        T.StructField("end_date", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
    ]
)

READINGS_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("sensors_id", T.LongType()),
        T.StructField("location", T.StringType()),
        T.StructField("datetime", T.TimestampType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("parameter", T.StringType()),
        T.StructField("units", T.StringType()),
        T.StructField("value", T.DoubleType()),
        T.StructField("file_key", T.StringType()),
    ]
)
READINGS_COLUMNS = [f.name for f in READINGS_SCHEMA.fields]

# Place of a station in the study: longitude and latitude bounds, edges included.
STUDY_BOX = {"lon_min": 105.7, "lat_min": 20.9, "lon_max": 106.0, "lat_max": 21.2}

# Local wall-clock zone of the study area (no daylight saving).
LOCAL_OFFSET = "+07:00"
LOCAL_OFFSET_HOURS = 7


def hourly_schema(measures: list[str]) -> T.StructType:
    """Columns of a station's hourly file: its time, then the measures."""
    return T.StructType([T.StructField("datetime", T.TimestampType()), *[T.StructField(m, T.DoubleType()) for m in measures]])
