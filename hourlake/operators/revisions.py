"""How far polled values still move after they were first delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hourlake.operators.comparison import angle_between, errors

HOUR = 3_600_000_000  # microseconds

# Directions in degrees, which differ by the smaller angle between them.
DIRECTIONS = ["wind_direction_10m"]


def revisions(hours: DataFrame, measures: list[str]) -> DataFrame:
    """Rows (measure, age_hours, difference): every polled value against the
    settled one, which the newest poll asked at or after the hour delivered.

    ``hours`` holds one row per poll, station and hour, with ``batch_seq`` and
    ``fetched_at``; NULL measures are no values.  All polls of an hour meet in
    one shuffle of whole rows; measures become rows only after it.
    """
    same_hour = Window.partitionBy("location_id", "datetime")
    past = F.col("fetched_at") >= F.col("datetime")
    settled = {
        m: F.max(F.when(past & F.col(m).isNotNull(), F.struct("batch_seq", F.col(m).alias("value")))).over(same_hour) for m in measures
    }
    age = F.floor((F.unix_micros("fetched_at") - F.unix_micros("datetime")) / F.lit(HOUR)).cast("int")

    def compared(m: str):
        last = F.col(f"_settled_{m}")
        difference = angle_between(F.col(m), last["value"]) if m in DIRECTIONS else F.col(m) - last["value"]
        return F.struct(F.lit(m).alias("measure"), F.when(F.col("batch_seq") < last["batch_seq"], difference).alias("difference"))

    return (
        hours.select("batch_seq", age.alias("age_hours"), *measures, *[s.alias(f"_settled_{m}") for m, s in settled.items()])
        .select("age_hours", F.inline(F.array(*[compared(m) for m in measures])))
        .where(F.col("difference").isNotNull())
        .select("measure", "age_hours", "difference")
    )


def revision_report(compared: DataFrame) -> DataFrame:
    """Number and size of the differences per measure and age of the hour."""
    return compared.groupBy("measure", "age_hours").agg(F.count("*").alias("comparisons"), *errors(F.col("difference")))
