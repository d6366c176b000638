"""A complete hourly series from gappy measurements.

Missing hours are estimated from the line between the nearest known hours, the
means of the hours around, and how far the modelled pollutant departs from its
own line.  The weights are those that serve best when known hours are estimated
from their neighbours; the line alone is one of the choices.
Every fifth hour is held out of all of this, to test the estimates on it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.operators.partitions import dealt

HOUR = 3_600_000_000  # microseconds
HELD_OUT_EVERY = 5
#: Hours to each side of the two means.
NEAR, WIDE = 3, 12
#: Choices of the weights: each mean in place of the line, and the modelled departure.
MEAN_WEIGHTS = [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]
MODEL_WEIGHTS = [0.0, 0.25, 0.5, 1.0]
WEIGHTS = [(n, w, m) for n in MEAN_WEIGHTS for w in MEAN_WEIGHTS if n + w <= 1 for m in MODEL_WEIGHTS]


def clock_hour(time: str) -> Column:
    """Start of the UTC hour, in microseconds since 1970."""
    micros = F.unix_micros(time)
    return micros - F.pmod(micros, F.lit(HOUR))


def hourly_means(rows: DataFrame, value: str, name: str) -> DataFrame:
    """Mean value per station and clock hour ``at``; NULL and NaN are no values."""
    number = F.nanvl(F.col(value).cast("double"), F.lit(None).cast("double"))
    return rows.select("location_id", clock_hour("datetime").alias("at"), number.alias(name)).where(
        F.col("location_id").isNotNull() & F.col("at").isNotNull() & F.col(name).isNotNull()
    ).groupBy("location_id", "at").agg(F.avg(name).alias(name))


def complete_hours(means: DataFrame) -> DataFrame:
    """One row per hour from a station's first to its last: each measured hour is followed by the gap after it."""
    order = Window.partitionBy("location_id").orderBy("at")
    last = F.coalesce(F.lead("at").over(order) - HOUR, F.col("at"))
    spans = dealt(means, "location_id").select("location_id", F.col("at").alias("start"), "measured", last.alias("end"))
    return spans.select("location_id", "start", "measured", F.explode(F.sequence("start", "end", F.lit(HOUR))).alias("at")).select(
        "location_id", "at", F.when(F.col("at") == F.col("start"), F.col("measured")).alias("measured")
    )


def with_neighbours(measured: DataFrame, modelled: DataFrame) -> DataFrame:
    """The complete series of hourly means ``measured`` with what estimates of
    each hour rest on; ``modelled`` holds hourly means of the modelled pollutant."""
    held_out = F.col("measured").isNotNull() & (F.pmod(F.col("at") / HOUR, F.lit(HELD_OUT_EVERY)) == 0)
    series = complete_hours(measured).join(modelled, ["location_id", "at"], "left").withColumn("held_out", held_out)
    series = dealt(series.withColumn("known", F.when(~F.col("held_out"), F.col("measured"))), "location_id")
    station = Window.partitionBy("location_id")
    forwards, backwards = station.orderBy("at"), station.orderBy(F.col("at").desc())
    neighbour = F.last(F.when(F.col("known").isNotNull(), F.struct("at", "known", "modelled")), ignorenulls=True)

    def mean_around(hours: int) -> Column:
        around = forwards.rangeBetween(-hours * HOUR, hours * HOUR)
        others = F.count("known").over(around) - F.col("known").isNotNull().cast("int")
        return F.when(others > 0, (F.sum("known").over(around) - F.coalesce("known", F.lit(0.0))) / others)

    return series.select(
        "*",
        neighbour.over(forwards.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        neighbour.over(backwards.rowsBetween(Window.unboundedPreceding, -1)).alias("after"),
        mean_around(NEAR).alias("near"),
        mean_around(WIDE).alias("wide"),
    )


def line(value: str) -> Column:
    """The value on the straight line between both neighbours."""
    start, end = F.col("before")[value], F.col("after")[value]
    share = (F.col("at") - F.col("before")["at"]) / (F.col("after")["at"] - F.col("before")["at"])
    return start + (end - start) * share


def from_neighbours() -> Column:
    return F.coalesce(line("known"), F.col("before")["known"], F.col("after")["known"])


def blend(near: float | Column, wide: float | Column, model: float | Column) -> Column:
    """The estimate from other hours, for one choice of weights."""
    base = from_neighbours()
    means = (F.coalesce("near", base) - base) * near + (F.coalesce("wide", base) - base) * wide
    return F.greatest(F.lit(0.0), base + means + F.coalesce(F.col("modelled") - line("modelled"), F.lit(0.0)) * model)


def beside_known() -> Column:
    """Whether the hours just before and after are known; such hours get weights of their own."""
    return F.coalesce(F.col("after")["at"] - F.col("before")["at"] <= 2 * HOUR, F.lit(False))


def fit_weights(series: DataFrame) -> dict[bool, tuple[float, float, float]]:
    """Weights for hours beside known ones and for others.

    Those with the least error are taken, where a choice has to beat the line
    alone by more than twice the standard error of its gain: few hours to learn
    from leave the line.
    """
    known = series.where(F.col("known").isNotNull() & F.col("before").isNotNull() & F.col("after").isNotNull())
    choices = F.array(*[F.struct(*[F.lit(x).alias(name) for name, x in zip(("near", "wide", "model"), w)]) for w in WEIGHTS])

    def miss(*weights) -> Column:
        return F.abs(blend(*weights) - F.col("known"))

    gains = known.select("*", beside_known().alias("beside"), F.explode(choices).alias("choice")).select(
        "beside", "choice", (miss(0.0, 0.0, 0.0) - miss(*[F.col("choice")[n] for n in ("near", "wide", "model")])).alias("gain")
    )
    doubt = 2 * F.coalesce(F.stddev("gain"), F.lit(0.0)) / F.sqrt(F.count("*"))
    sure = gains.groupBy("beside", "choice").agg((F.avg("gain") - doubt).alias("sure"))
    best = sure.groupBy("beside").agg(F.max_by("choice", "sure").alias("choice"), F.max("sure").alias("sure")).collect()  # two rows at most
    return {True: WEIGHTS[0], False: WEIGHTS[0]} | {row["beside"]: tuple(row["choice"]) for row in best if row["sure"] > 0}


def fill_gaps(series: DataFrame) -> DataFrame:
    """Rows (location_id, datetime, measured, held_out, interpolated, estimate).

    A station without known hours takes the modelled value, then the mean of
    all known hours, then zero.
    """
    weights = fit_weights(series)
    usual = series.agg(F.avg("known")).first()[0] or 0.0
    model = F.when(beside_known(), blend(*weights[True])).otherwise(blend(*weights[False]))
    elsewhere = F.when(from_neighbours().isNotNull(), model).otherwise(F.greatest(F.lit(0.0), F.coalesce("modelled", F.lit(usual))))
    return series.select(
        "location_id",
        F.timestamp_micros("at").alias("datetime"),
        "measured",
        "held_out",
        F.coalesce("known", from_neighbours()).alias("interpolated"),
        F.coalesce("known", elsewhere).alias("estimate"),
    )


def held_out_errors(filled: DataFrame) -> DataFrame:
    """Mean absolute errors of estimates and of the line, over held-out hours that have both."""
    tested = filled.where(F.col("held_out") & F.col("interpolated").isNotNull())
    return tested.agg(*[F.avg(F.abs(F.col(c) - F.col("measured"))).alias(f"{c}_mae") for c in ("estimate", "interpolated")])
