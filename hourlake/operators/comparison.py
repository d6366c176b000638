"""Errors of modelled hours against measured or reference hours."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Measured parameter and the modelled column of the same pollutant.
MODELLED_POLLUTANTS = {
    "pm25": "pm2_5_cams",
    "pm10": "pm10_cams",
    "co": "carbon_monoxide_cams",
    "no2": "nitrogen_dioxide_cams",
    "so2": "sulphur_dioxide_cams",
    "o3": "ozone_cams",
}

# Modelled weather measure and the reference column of the same measure.
REFERENCE_MEASURES = {
    "temperature_2m": "temp",
    "relative_humidity_2m": "rhum",
    "precipitation": "prcp",
    "pressure_msl": "pres",
    "wind_speed_10m": "wspd",
    "wind_direction_10m": "wdir",
}


def angle_between(a: Column, b: Column) -> Column:
    """The smaller angle between two directions, 0 to 180 degrees."""
    turn = F.abs(a - b) % 360
    return F.least(turn, 360 - turn)


def value_pairs(hours: DataFrame, columns: dict[str, tuple[str, str]], name: str, keep: list[str]) -> DataFrame:
    """Rows (keep..., name, modelled, other) for each named pair of columns in
    which both hold a value; NULL and NaN are none."""
    pairs = [
        F.struct(F.lit(n).alias(name), F.col(m).cast("double").alias("modelled"), F.col(o).cast("double").alias("other"))
        for n, (m, o) in columns.items()
    ]
    both = hours.select(*keep, F.inline(F.array(*pairs)))
    return both.where(F.col("modelled").isNotNull() & F.col("other").isNotNull() & ~F.isnan("modelled") & ~F.isnan("other"))


def errors(difference: Column) -> list[Column]:
    """Mean absolute error and root mean squared error, as aggregates."""
    return [F.avg(F.abs(difference)).alias("mae"), F.sqrt(F.avg(difference * difference)).alias("rmse")]
