"""Serving queries over the wide hourly table: latest readings with PM2.5."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.time import offset_micros, render_wall_clock
from hourlake.schemas import AIR_MEASURES, LOCAL_OFFSET_HOURS, WEATHER_MEASURES

# Columns the latest-readings query returns.
LATEST_COLUMNS = ["datetime", "location_id", "pm2_5_cams", "temperature_2m", "relative_humidity_2m", "wind_speed_10m"]


def with_pm25(observations: DataFrame, station: int) -> DataFrame:
    """One station's rows that carry a PM2.5 value (pushed to the scan)."""
    return observations.where((F.col("location_id") == F.lit(station)) & F.col("pm2_5_cams").isNotNull())


def latest_readings(observations: DataFrame, station: int, n: int = 10) -> DataFrame:
    """The ``n`` newest station-hours with PM2.5 for one station, newest
    first.  Plans as a per-task top-k merged once (TakeOrderedAndProject)."""
    return with_pm25(observations, station).orderBy(F.col("datetime").desc()).limit(n).select(*LATEST_COLUMNS)


def latest_per_station(observations: DataFrame, n: int = 10) -> DataFrame:
    """Every station's ``n`` newest hours with PM2.5, ranked 1..n.

    ``row_number() <= n`` lets the planner keep only n rows per station
    before the shuffle (WindowGroupLimit), so a busy station costs no more
    than n rows downstream.
    """
    order = Window.partitionBy("location_id").orderBy(F.col("datetime").desc())
    ranked = observations.where(F.col("pm2_5_cams").isNotNull()).withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= n).select(
        "location_id", "rank", "datetime", "pm2_5_cams", "temperature_2m", "relative_humidity_2m", "wind_speed_10m"
    )


def render_local(latest: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """Latest readings with the time shown as local wall-clock text."""
    return latest.select(
        render_wall_clock(F.col("datetime"), offset_hours).alias("datetime_local"),
        *[c for c in latest.columns if c != "datetime"],
    )


def daily_summary(obs: DataFrame, offset_hours: int = LOCAL_OFFSET_HOURS) -> DataFrame:
    """One row per station and local day: hours stored, hours with PM2.5 and
    their peak, and one figure for each measure.

    Precipitation and rain are summed, the wind's direction is that of the sum
    of one unit vector per hour, and everything else is averaged.  NaN counts
    as no value.  Sums combine before the shuffle, so no station is too large.
    """
    def value(name: str) -> Column:
        return F.when(~F.isnan(name), F.col(name).cast("double"))

    pm25, wind = value("pm2_5_cams"), F.radians(value("wind_direction_10m"))
    day = F.date_from_unix_date(F.floor((F.unix_micros("datetime") + offset_micros(offset_hours)) / F.lit(86_400_000_000)).cast("int"))
    figures = {name: F.sum(value(name)) if name in ("precipitation", "rain") else F.avg(value(name)) for name in WEATHER_MEASURES + AIR_MEASURES}
    north, east = F.sum(F.cos(wind)), F.sum(F.sin(wind))
    degrees = F.round(F.pmod(F.degrees(F.atan2(east, north)), F.lit(360.0)), 1)
    direction = F.when(degrees == 360.0, 0.0).otherwise(degrees)
    figures["wind_direction_10m"] = F.when(F.hypot(north, east) >= 0.001, direction)
    return obs.groupBy("location_id", day.alias("day")).agg(
        F.count(F.lit(1)).alias("hours"), F.count(pm25).alias("pm2_5_hours"), F.max(pm25).alias("pm2_5_max"),
        *[figure.alias(name) for name, figure in figures.items()],
    )
