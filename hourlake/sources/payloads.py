"""Decoding landed poller payloads into hourly rows.

A payload is one response for one poll, station and feed: a grid start,
end (exclusive) and step in epoch seconds, the variable names, and one
array of values per variable by position on the grid.  Decoding is pure
Spark SQL: ``posexplode`` over the grid and ``get`` into each array, so
arrays shorter than the grid give NULLs, surplus values are ignored and
nothing leaves the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hourlake.schemas import AIR_SUFFIX, AIR_VARIABLES, WEATHER_MEASURES

# Variables each feed delivers and the suffix its columns get.
FEED_VARIABLES = {"weather": (WEATHER_MEASURES, ""), "air_quality": (AIR_VARIABLES, AIR_SUFFIX)}

# Columns that identify one landed payload; equal rows are copies.
PAYLOAD_ID = ["batch_seq", "feed", "location_id"]

def _null_double():
    return F.lit(None).cast("double")


def grid_length(time_start: Column, time_end: Column, interval_s: Column) -> Column:
    """Number of grid hours ``start + i*step`` below ``end``; 0 when empty."""
    n = F.ceil(F.try_divide(time_end - time_start, interval_s))
    return F.when((time_end > time_start) & (interval_s > 0), n).otherwise(F.lit(0)).cast("int")


def distinct_payloads(payloads: DataFrame) -> DataFrame:
    """Exact repeated payload rows count once."""
    return payloads.dropDuplicates(PAYLOAD_ID)


def decode_hours(payloads: DataFrame, feed: str, keep: list[str] | None = None) -> DataFrame:
    """Hourly rows of one feed's successful payloads.

    Returns ``batch_seq, location_id, datetime, lat, lon``, one column per
    variable (suffixed for air quality) and any extra payload columns in
    ``keep``.  NaN becomes NULL.  Input must already be free of repeats.
    """
    variables, suffix = FEED_VARIABLES[feed]
    keep = keep or []
    ok = payloads.where((F.col("feed") == F.lit(feed)) & (F.col("status") == 200))
    arrays = {v: F.get(F.col("series"), F.array_position(F.col("variables"), F.lit(v)).cast("int") - 1) for v in variables}
    g = grid_length(F.col("time_start"), F.col("time_end"), F.col("interval_s"))
    per_payload = ok.select(
        "batch_seq",
        "location_id",
        "lat",
        "lon",
        "time_start",
        "interval_s",
        *keep,
        *[arrays[v].alias(f"_a{i}") for i, v in enumerate(variables)],
        F.when(g > 0, F.sequence(F.lit(0), g - 1)).alias("_grid"),
    )
    hours = per_payload.select("*", F.explode("_grid").alias("_i"))

    def value(i: int) -> Column:
        return F.nanvl(F.get(F.col(f"_a{i}"), F.col("_i")), _null_double())

    return hours.select(
        "batch_seq",
        "location_id",
        F.timestamp_seconds(F.col("time_start") + F.col("_i") * F.col("interval_s")).alias("datetime"),
        "lat",
        "lon",
        *[value(i).alias(v + suffix) for i, v in enumerate(variables)],
        *keep,
    )


def payload_errors(payloads: DataFrame) -> DataFrame:
    """Failed requests and series whose length does not fit the grid.

    One row per distinct payload with ``issue`` ``http_error``,
    ``short_series`` or ``long_series`` and the missing and surplus value
    counts summed over its arrays.
    """
    g = grid_length(F.col("time_start"), F.col("time_end"), F.col("interval_s"))
    series = F.coalesce("series", F.array().cast("array<array<double>>"))

    def length(a: Column) -> Column:
        return F.coalesce(F.size(a), F.lit(0))

    zero = F.lit(0).cast("bigint")
    missing = F.aggregate(series, zero, lambda acc, a: acc + F.greatest(F.lit(0), F.col("_g") - length(a)))
    surplus = F.aggregate(series, zero, lambda acc, a: acc + F.greatest(F.lit(0), length(a) - F.col("_g")))
    measured = distinct_payloads(payloads).withColumn("_g", g).select(
        "batch_seq",
        "location_id",
        "feed",
        "status",
        F.when(F.col("status") == 200, missing).otherwise(F.lit(0)).cast("bigint").alias("missing_values"),
        F.when(F.col("status") == 200, surplus).otherwise(F.lit(0)).cast("bigint").alias("surplus_values"),
        F.exists(series, lambda a: length(a) < F.col("_g")).alias("_short"),
        F.exists(series, lambda a: length(a) > F.col("_g")).alias("_long"),
    )
    issue = (
        F.when(F.col("status") != 200, F.lit("http_error"))
        .when(F.col("_short"), F.lit("short_series"))
        .when(F.col("_long"), F.lit("long_series"))
    )
    return measured.select("batch_seq", "location_id", "feed", "status", issue.alias("issue"), "missing_values", "surplus_values").where(
        F.col("issue").isNotNull()
    )


def combine_feeds(weather: DataFrame, air: DataFrame, unit: list[str] | None = None) -> DataFrame:
    """Both feeds of each poll unit joined full outer on the hour.

    A failed or absent feed leaves its columns NULL; lat and lon come from
    whichever payload is present.
    """
    unit = unit or ["batch_seq", "location_id"]
    on = unit + ["datetime"]
    w = weather.withColumnsRenamed({"lat": "_wlat", "lon": "_wlon"})
    a = air.withColumnsRenamed({"lat": "_alat", "lon": "_alon"})
    joined = w.join(a, on, "full")
    measures = [c for c in joined.columns if c not in on and not c.startswith("_")]
    return joined.select(
        *on, F.coalesce("_wlat", "_alat").alias("lat"), F.coalesce("_wlon", "_alon").alias("lon"), *measures
    )
