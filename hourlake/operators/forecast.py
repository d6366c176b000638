"""PM2.5 a day ahead: a blend of the latest value and recent means.

The weights of the blend are those with the least mean absolute error over
the hours before the back-test, of all stations together.  Keeping the latest
value is one of the blends, so the forecast falls back to it where means do
not help.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds
AHEAD = 24 * HOUR
#: Before a station's last hour; later hours are forecast and never trained on.
TEST_SPAN = 192 * HOUR
PARTS = 10


def forecast_inputs(observations: DataFrame) -> DataFrame:
    """Per station-hour with PM2.5: its value, the means of the last day and
    week, the value a day later and the station's last hour."""
    pm25 = observations.select("location_id", F.unix_micros("datetime").alias("at"), F.col("pm2_5_cams").cast("double").alias("now"))
    station = Window.partitionBy("location_id").orderBy("at")
    return pm25.where(F.col("now").isNotNull() & ~F.isnan("now")).select(
        "location_id",
        "at",
        "now",
        F.avg("now").over(station.rangeBetween(-23 * HOUR, 0)).alias("day"),
        F.avg("now").over(station.rangeBetween(-167 * HOUR, 0)).alias("week"),
        F.max("now").over(station.rangeBetween(AHEAD, AHEAD)).alias("actual"),
        F.max("at").over(Window.partitionBy("location_id")).alias("last"),
    )


def blend(day: float, week: float) -> Column:
    return F.greatest(F.lit(0.0), F.col("now") * (1 - day - week) + F.col("day") * day + F.col("week") * week)


def fit_weights(inputs: DataFrame) -> tuple[float, float]:
    """Weights of the two means; zero without hours to learn from."""
    weights = [(d / PARTS, w / PARTS) for d in range(PARTS + 1) for w in range(PARTS + 1 - d)]
    past = inputs.where(F.col("actual").isNotNull() & (F.col("at") + AHEAD <= F.col("last") - TEST_SPAN))
    errors = past.agg(*[F.avg(F.abs(blend(*w) - F.col("actual"))).alias(str(i)) for i, w in enumerate(weights)]).first()
    return min(zip(errors, weights))[1] if errors[0] is not None else (0.0, 0.0)


def forecast_day_ahead(observations: DataFrame) -> DataFrame:
    """Forecasts from each hour of a station's last eight days."""
    inputs = forecast_inputs(observations)
    weights = fit_weights(inputs)
    return inputs.where(F.col("at") > F.col("last") - TEST_SPAN).select(
        "location_id",
        F.timestamp_micros(F.col("at") + AHEAD).alias("datetime"),
        blend(*weights).alias("forecast"),
        "actual",
        F.col("now").alias("persistence"),
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Mean absolute errors of the forecast and of keeping the latest value."""
    return forecasts.agg(
        F.avg(F.abs(F.col("forecast") - F.col("actual"))).alias("forecast_mae"),
        F.avg(F.abs(F.col("persistence") - F.col("actual"))).alias("persistence_mae"),
    )
