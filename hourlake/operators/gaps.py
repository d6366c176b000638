"""Hours of the serving table that lack a feed's values, and their repair."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.schemas import AIR_MEASURES, KEY, WEATHER_MEASURES

FEED_MEASURES = {"weather": WEATHER_MEASURES, "air_quality": AIR_MEASURES}
HOUR = 3_600_000_000  # microseconds


def has_value(columns: list[str]) -> Column:
    """Whether any of the columns holds a value; NULL and NaN are none."""
    return F.coalesce(*[F.nanvl(F.col(c).cast("double"), F.lit(None).cast("double")) for c in columns]).isNotNull()


def feed_gaps(observations: DataFrame) -> DataFrame:
    """The longest runs of hours without values, per station and feed.

    A run ends before the next hour with values, or with the station's last
    row, so the hours between rows need not be generated.
    """
    micros = F.unix_micros("datetime")
    hours = observations.groupBy("location_id", (micros - F.pmod(micros, F.lit(HOUR))).alias("hour")).agg(
        *[F.bool_or(has_value(measures)).alias(feed) for feed, measures in FEED_MEASURES.items()]
    )
    order = Window.partitionBy("location_id").orderBy("hour")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    whole = order.rowsBetween(Window.unboundedPreceding, 0)
    runs = []
    for feed in FEED_MEASURES:
        filled = F.col(feed)
        start = F.coalesce(F.last(F.when(filled, F.col("hour")), ignorenulls=True).over(before) + HOUR, F.first("hour").over(whole))
        end = F.when(filled, F.col("hour") - HOUR).when(F.lead("hour").over(order).isNull(), F.col("hour"))
        runs.append(F.struct(F.lit(feed).alias("feed"), start.alias("start"), end.alias("end")))
    return (
        hours.select("location_id", *[r.alias(f) for r, f in zip(runs, FEED_MEASURES)])
        .select("location_id", F.inline(F.array(*FEED_MEASURES)))
        .where(F.col("start") <= F.col("end"))
        .select(
            "location_id",
            "feed",
            F.timestamp_micros("start").alias("gap_from"),
            F.timestamp_micros("end").alias("gap_to"),
            F.expr(f"(end - start) div {HOUR} + 1").alias("hours"),
        )
    )


def feed_answers(answers: DataFrame) -> DataFrame:
    """Per station-hour, the measures of each feed (a struct named after it)
    from the answer of the highest ``rank`` that has the feed; NULL without one."""

    def best(measures: list[str]) -> Column:
        values = [F.nanvl(F.col(m).cast("double"), F.lit(None).cast("double")).cast("float").alias(m) for m in measures]
        return F.max_by(F.struct(*values), F.when(has_value(measures), F.col("rank")))

    return answers.groupBy(*KEY).agg(*[best(measures).alias(feed) for feed, measures in FEED_MEASURES.items()])


def gap_repairs(observations: DataFrame, answers: DataFrame, stations: DataFrame) -> DataFrame:
    """The stored rows that an answer gives a missing feed, and new rows for
    hours without one between a station's first and last stored hour.

    ``<feed>_filled`` says what was filled.  A feed that holds any value stays
    as it is, as do the coordinates of stored rows; new rows take those of the
    catalogue.
    """
    measures = [m for names in FEED_MEASURES.values() for m in names]
    has = [has_value(names).alias(f"has_{feed}") for feed, names in FEED_MEASURES.items()]
    stored = observations.select(*KEY, F.struct(*measures, "lat", "lon", *has).alias("stored"))
    spans = observations.groupBy("location_id").agg(F.min("datetime").alias("first"), F.max("datetime").alias("last"))
    places = stations.groupBy("location_id").agg(F.first(F.struct("lat", "lon")).alias("place"))
    rows = (
        feed_answers(answers)
        .join(spans, "location_id")
        .where(F.col("datetime").between(F.col("first"), F.col("last")))
        .join(stored, KEY, "left")
        .join(places, "location_id", "left")
    )
    old = F.col("stored")
    fills = {feed: F.col(feed).isNotNull() & ~F.coalesce(old[f"has_{feed}"], F.lit(False)) for feed in FEED_MEASURES}
    values = [
        F.when(fills[feed], F.col(feed)[m]).otherwise(old[m]).alias(m) for feed, names in FEED_MEASURES.items() for m in names
    ]
    coordinates = [F.when(old.isNull(), F.col("place")[c]).otherwise(old[c]).alias(c) for c in ("lat", "lon")]
    filled = [fill.alias(f"{feed}_filled") for feed, fill in fills.items()]
    return rows.select(*KEY, *values, *coordinates, *filled).where(" or ".join(f"{feed}_filled" for feed in FEED_MEASURES))
