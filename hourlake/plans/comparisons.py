"""How well modelled history agrees with what stations measured."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators import comparison as cmp
from hourlake.operators import readings as rd
from hourlake.operators.history import air_quality_files, weather_files
from hourlake.plans.weather_stations import station_mapping
from hourlake.schemas import KEY
from hourlake.sources.tables import read_table

# The unit that modelled pollutants are in.
MODELLED_UNIT = "µg/m³"


def modelled_measured_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common hours, means and errors of modelled pollutants per station."""
    readings = read_table(spark, data_dir, "readings_long").where(
        (F.col("units") == MODELLED_UNIT) & F.col("parameter").isin(list(cmp.MODELLED_POLLUTANTS))
    )
    alive = rd.within_lifetime(readings, read_table(spark, data_dir, "stations"))
    measured = rd.pivot_mean(rd.clean_readings(rd.distinct_by_key_partition(alive)))
    hours = measured.join(air_quality_files(read_table(spark, data_dir, "aq_history"), keep_dust=False), KEY)
    pairs = cmp.value_pairs(hours, {p: (m, p) for p, m in cmp.MODELLED_POLLUTANTS.items()}, "parameter", ["location_id"])
    return pairs.groupBy("location_id", "parameter").agg(
        F.count("*").alias("hours"),
        F.avg("other").alias("mean_measured"),
        F.avg("modelled").alias("mean_modelled"),
        *cmp.errors(F.col("modelled") - F.col("other")),
    )


MODELLED_MEASURED_COMPARISON_SQL = """
WITH measured AS (
  SELECT location_id, datetime, parameter, avg(value) AS m
  FROM (SELECT DISTINCT r.* FROM readings_long r JOIN stations s USING (location_id)
        WHERE r.units = 'µg/m³' AND r.datetime BETWEEN s.start_date AND s.end_date)
  WHERE value >= 0 AND NOT isnan(value) GROUP BY ALL),
modelled AS (
  SELECT CAST(regexp_extract(file_name, '([0-9]+)[.]csv$', 1) AS BIGINT) AS location_id, datetime,
         unnest(['pm25', 'pm10', 'co', 'no2', 'so2', 'o3']) AS parameter,
         unnest([pm2_5_cams, pm10_cams, carbon_monoxide_cams, nitrogen_dioxide_cams, sulphur_dioxide_cams, ozone_cams]) AS v
  FROM aq_history WHERE regexp_full_match(file_name, 'air_quality_cams_[0-9]+[.]csv'))
SELECT location_id, parameter, count(*) AS hours, avg(m) AS mean_measured, avg(v) AS mean_modelled,
       avg(abs(v - m)) AS mae, sqrt(avg((v - m) * (v - m))) AS rmse
FROM measured JOIN modelled USING (location_id, datetime, parameter)
WHERE v IS NOT NULL AND NOT isnan(v) GROUP BY location_id, parameter
"""


def weather_reference_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Common hours and errors of modelled weather per station and measure,
    against the reference station assigned to it."""
    assigned = station_mapping(spark, data_dir).select(
        F.col("aq_station_id").alias("location_id"), F.col("assigned_weather_station_id").alias("weather_station_id")
    )
    modelled = weather_files(read_table(spark, data_dir, "weather_history")).join(assigned, "location_id")
    reference = read_table(spark, data_dir, "reference_weather").withColumnsRenamed({"id": "weather_station_id", "time": "datetime"})
    hours = modelled.join(reference, ["weather_station_id", "datetime"])
    ids = ["location_id", "weather_station_id"]
    pairs = cmp.value_pairs(hours, {m: (m, r) for m, r in cmp.REFERENCE_MEASURES.items()}, "measure", ids)
    modelled_value, other = F.col("modelled"), F.col("other")
    turning = F.col("measure") == "wind_direction_10m"
    difference = F.when(turning, cmp.angle_between(modelled_value, other)).otherwise(modelled_value - other)
    return pairs.groupBy("location_id", "measure", "weather_station_id").agg(F.count("*").alias("hours"), *cmp.errors(difference))


WEATHER_REFERENCE_COMPARISON_SQL = """
WITH near AS (
  SELECT s.location_id, w.id AS weather_station_id,
         2 * 6371 * asin(sqrt(sin(radians(w.latitude - s.lat) / 2) ** 2
           + cos(radians(s.lat)) * cos(radians(w.latitude)) * sin(radians(w.longitude - s.lon) / 2) ** 2)) AS km
  FROM stations s, weather_stations w),
assigned AS (
  SELECT * FROM near WHERE km <= 30 QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY km, weather_station_id) = 1),
pairs AS (
  SELECT a.location_id, a.weather_station_id,
         unnest(['temperature_2m', 'relative_humidity_2m', 'precipitation', 'pressure_msl', 'wind_speed_10m', 'wind_direction_10m']) AS measure,
         unnest([temperature_2m - temp, relative_humidity_2m - rhum, h.precipitation - prcp, pressure_msl - pres, wind_speed_10m - wspd,
                 180 - abs(180 - abs(wind_direction_10m - wdir) % 360)]) AS d
  FROM weather_history h
  JOIN assigned a ON h.file_name = 'weather_meteo_' || a.location_id || '.csv'
  JOIN reference_weather r ON r.id = a.weather_station_id AND r.time = h.datetime)
SELECT location_id, measure, weather_station_id, count(*) AS hours, avg(abs(d)) AS mae, sqrt(avg(d * d)) AS rmse
FROM pairs WHERE d IS NOT NULL AND NOT isnan(d) GROUP BY ALL
"""
