"""Weather-station jobs: name repair, radius search, mapping, reference data."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.functions.columns import column_presence, standardize_columns as standardize
from hourlake.operators import nearest as nn
from hourlake.operators.stations import keep_ids, place_labels
from hourlake.session import fresh_path, path_exists
from hourlake.sinks.files import write_csv
from hourlake.sources.files import read_csv
from hourlake.sources.tables import read_table

UTC = dt.timezone.utc

# Search radius of the neighbour listing and of the station mapping.
NEIGHBOUR_RADIUS_KM = 100.0
MAPPING_RADIUS_KM = 30.0
# Columns every standardised table must carry.
REQUIRED_COLUMNS = ["location_id", "datetime", "lat", "lon"]
# Reference weather period and its country filter.
REFERENCE_SINCE = dt.datetime(2022, 1, 1, tzinfo=UTC)
REFERENCE_UNTIL = dt.datetime(2025, 10, 20, tzinfo=UTC)
REFERENCE_COUNTRY = "VN"
# Reference weather columns and their names in the output.
MAPPING_SCHEMA = T.StructType(
    [
        T.StructField("aq_station_id", T.LongType()),
        T.StructField("assigned_weather_station_id", T.StringType()),
        T.StructField("distance_km", T.DoubleType()),
    ]
)
REFERENCE_RENAMES = {"temp": "temp_ref", "rhum": "rhum_ref", "prcp": "prcp_ref", "pres": "pres_ref", "wspd": "wspd_ref", "wdir": "wdir_ref"}


def _stations(spark, data_dir):
    return read_table(spark, data_dir, "stations")


def _weather_stations(spark, data_dir):
    return read_table(spark, data_dir, "weather_stations")


def standardize_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather stations with canonical column names."""
    return standardize(_weather_stations(spark, data_dir))


def require_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Presence of the required columns in each standardised table.

    Checks schemas only; no data rows are read.  The raising form used by
    the merge job is :func:`hourlake.functions.columns.require_columns`.
    """
    tables = {
        "weather_stations": standardize(_weather_stations(spark, data_dir)),
        "reference_weather": standardize(read_table(spark, data_dir, "reference_weather")),
    }
    rows = [(t, c, ok) for t, df in tables.items() for c, ok in column_presence(df.columns, REQUIRED_COLUMNS)]
    return spark.createDataFrame(rows, "table_name string, column_name string, present boolean")


def within_radius(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather stations within 100 km of each station, nearest first."""
    ranked = nn.ranked_within(nn.station_points(_stations(spark, data_dir)), nn.weather_candidates(_weather_stations(spark, data_dir)), NEIGHBOUR_RADIUS_KM)
    return ranked.select(
        F.col("pid").alias("aq_station_id"), F.col("cid").alias("weather_station_id"), "distance_km", F.col("rank").cast("int").alias("rank")
    )


def nearest_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """The nearest weather station of each station, at any distance."""
    best = nn.nearest_any(nn.station_points(_stations(spark, data_dir)), nn.weather_candidates(_weather_stations(spark, data_dir)))
    return best.select(F.col("pid").alias("aq_station_id"), F.col("cid").alias("weather_station_id"), "distance_km")


def station_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's nearest weather station if within 30 km."""
    best = nn.nearest_within(nn.station_points(_stations(spark, data_dir)), nn.weather_candidates(_weather_stations(spark, data_dir)), MAPPING_RADIUS_KM)
    return best.select(F.col("pid").alias("aq_station_id"), F.col("cid").alias("assigned_weather_station_id"), "distance_km")


def weather_station_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """The station mapping, written as a headered CSV and returned."""
    mapping = station_mapping(spark, data_dir)
    out = fresh_path(spark, "station-mapping")
    write_csv(mapping, out)
    return read_csv(spark, out, MAPPING_SCHEMA)


def id_allowlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather stations assigned by the mapping."""
    assigned = station_mapping(spark, data_dir).select(F.col("assigned_weather_station_id").alias("id"))
    return keep_ids(_weather_stations(spark, data_dir), assigned)


def label_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """A place label per weather station from its address."""
    return place_labels(_weather_stations(spark, data_dir), read_table(spark, data_dir, "addresses"))


def reference_weather_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference observations of the country's weather stations in the period."""
    chosen = _weather_stations(spark, data_dir).where(F.col("country") == F.lit(REFERENCE_COUNTRY)).select(F.col("id").alias("_id"))
    obs = read_table(spark, data_dir, "reference_weather").where(F.col("time").between(F.lit(REFERENCE_SINCE), F.lit(REFERENCE_UNTIL)))
    return obs.join(chosen, F.col("id") == F.col("_id"), "left_semi")


def reference_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reference weather since 2022 of assigned weather stations, *_ref columns."""
    assigned = station_mapping(spark, data_dir).select(F.col("assigned_weather_station_id").alias("_id")).distinct()
    obs = read_table(spark, data_dir, "reference_weather").where(F.col("time") >= F.lit(REFERENCE_SINCE))
    return obs.join(assigned, F.col("id") == F.col("_id"), "left_semi").select(
        "id", "time", *[F.col(k).alias(v) for k, v in REFERENCE_RENAMES.items()]
    )


def write_new_stations(spark: SparkSession, df: DataFrame, path: str, key: str = "id") -> None:
    """Write one output per weather station, skipping stations whose output
    already exists (a resumed extract fetches only what is missing)."""
    if path_exists(spark, path):
        done = spark.read.schema(df.schema).parquet(path).select(F.col(key).alias("_done")).distinct()
        df = df.join(done, F.col(key) == F.col("_done"), "left_anti")
    df.write.mode("append").partitionBy(key).parquet(path)


def reference_weather_extract(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Extract reference weather per assigned weather station into one
    output each (existing outputs are kept) and return what is stored."""
    out = out or fresh_path(spark, "reference-weather")
    extract = reference_extract(spark, data_dir)
    write_new_stations(spark, extract, out)
    stored = spark.read.schema(extract.schema).parquet(out)
    return stored.select("id", "time", *REFERENCE_RENAMES.values())


# Result SQL (DuckDB dialect, tables as views) stating what the jobs return.

_DISTANCE_SQL = """
SELECT s.location_id AS aq_station_id, w.id AS weather_station_id,
       2 * 6371.0 * asin(sqrt(least(1.0, pow(sin(radians(w.latitude - s.lat) / 2), 2)
         + cos(radians(s.lat)) * cos(radians(w.latitude)) * pow(sin(radians(w.longitude - s.lon) / 2), 2)))) AS distance_km
FROM stations s, weather_stations w
WHERE s.lat IS NOT NULL AND s.lon IS NOT NULL AND w.latitude IS NOT NULL AND w.longitude IS NOT NULL
"""

STANDARDIZE_COLUMNS_SQL = """
SELECT id AS location_id, name, country, latitude AS lat, longitude AS lon, elevation FROM weather_stations
"""

WITHIN_RADIUS_SQL = f"""
SELECT aq_station_id, weather_station_id, distance_km,
       row_number() OVER (PARTITION BY aq_station_id ORDER BY distance_km, weather_station_id)::INTEGER AS rank
FROM ({_DISTANCE_SQL}) WHERE distance_km <= 100.0
"""

NEAREST_RANK_SQL = f"""
SELECT aq_station_id, weather_station_id, distance_km FROM ({_DISTANCE_SQL})
QUALIFY row_number() OVER (PARTITION BY aq_station_id ORDER BY distance_km, weather_station_id) = 1
"""

WEATHER_STATION_MAPPING_SQL = f"""
SELECT aq_station_id, weather_station_id AS assigned_weather_station_id, distance_km
FROM ({NEAREST_RANK_SQL}) WHERE distance_km <= 30.0
"""

ID_ALLOWLIST_SQL = f"""
SELECT * FROM weather_stations WHERE id IN (SELECT assigned_weather_station_id FROM ({WEATHER_STATION_MAPPING_SQL}))
"""

LABEL_LOOKUP_SQL = """
SELECT w.id,
       CASE WHEN a.id IS NULL THEN w.id
            ELSE regexp_replace(regexp_replace(lower(coalesce(a.city_district, a.suburb, a.city, 'Unknown') || '_'
                                                     || coalesce(a.country_code, 'un')),
                                               '[^\\p{L}\\p{N}]+', '_', 'g'), '^_+|_+$', '', 'g') END AS label
FROM weather_stations w LEFT JOIN addresses a ON a.id = w.id
"""

REFERENCE_WEATHER_SCAN_SQL = """
SELECT * FROM reference_weather
WHERE id IN (SELECT id FROM weather_stations WHERE country = 'VN')
  AND time BETWEEN TIMESTAMPTZ '2022-01-01 00:00:00+00' AND TIMESTAMPTZ '2025-10-20 00:00:00+00'
"""

REFERENCE_WEATHER_EXTRACT_SQL = f"""
SELECT id, time, temp AS temp_ref, rhum AS rhum_ref, prcp AS prcp_ref, pres AS pres_ref, wspd AS wspd_ref,
       wdir AS wdir_ref
FROM reference_weather
WHERE id IN (SELECT assigned_weather_station_id FROM ({WEATHER_STATION_MAPPING_SQL}))
  AND time >= TIMESTAMPTZ '2022-01-01 00:00:00+00'
"""
