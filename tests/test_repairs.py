"""Repair of the serving table, estimates of measured hours, and revisions of polled values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourlake.operators import gap_fill as gf
from hourlake.operators.gaps import gap_repairs
from hourlake.operators.revisions import revision_report, revisions
from hourlake.plans import repairs
from hourlake.schemas import SERVING_SCHEMA, WEATHER_MEASURES
from hourlake.session import fresh_path
from hourlake.sinks.serving_table import ServingTable
from hourlake.sources.tables import read_table
from tests.helpers import rows_of

UTC = dt.timezone.utc


def at(hour: int) -> dt.datetime:
    return dt.datetime(2025, 1, 1, tzinfo=UTC) + dt.timedelta(hours=hour)


def row(station: int, hour: int, **values):
    return tuple({"location_id": station, "datetime": at(hour), **values}.get(name) for name in SERVING_SCHEMA.names)


def test_repairs_fill_whole_feeds_and_leave_stored_values(spark):
    nan = float("nan")
    stored = spark.createDataFrame(
        [
            row(1, 0, temperature_2m=1.0, pm10_cams=1.0, lat=5.0, lon=6.0),
            row(1, 1, temperature_2m=nan, pm10_cams=2.0, lat=5.0, lon=6.0),  # no weather: NaN is no value
            row(1, 2, temperature_2m=0.0, lat=5.0, lon=6.0),  # weather is there, its other measures stay NULL
            row(1, 5, temperature_2m=3.0, pm10_cams=3.0, lat=5.0, lon=6.0),
        ],
        SERVING_SCHEMA,
    )
    columns = "location_id bigint, datetime timestamp, rank bigint, temperature_2m double, rain double, pm10_cams double"
    answers = [
        (1, at(1), 1, 10.0, 10.0, 10.0), (1, at(1), 2, None, 20.0, None), (1, at(1), 3, nan, None, 30.0),
        (1, at(2), 1, 11.0, 11.0, None),
        (1, at(3), 1, 12.0, nan, None),  # between stored hours: added
        (1, at(6), 1, 13.0, 13.0, 13.0), (2, at(1), 1, 14.0, 14.0, 14.0),  # after the last stored hour; a station without any
    ]
    wide = spark.createDataFrame(answers, columns)
    wide = wide.withColumns({c: F.lit(None).cast("double") for c in SERVING_SCHEMA.names[2:-2] if c not in wide.columns})
    stations = spark.createDataFrame([(1, 7.0, 8.0), (1, 7.0, 8.0)], "location_id bigint, lat double, lon double")
    found = gap_repairs(stored, wide, stations).select(
        "datetime", "temperature_2m", "rain", "pm10_cams", "lat", "weather_filled", "air_quality_filled"
    )
    assert rows_of(found.collect()) == rows_of(
        [(at(1), None, 20.0, 2.0, 5.0, True, False), (at(3), 12.0, None, None, 7.0, True, False)]
    )


def test_a_second_repair_changes_nothing(spark, sf001):
    table = ServingTable.create(spark, "serving_twice_repaired", fresh_path(spark, "serving"))
    table.load(read_table(spark, sf001, "observations"))
    answers = repairs.landed_answers(repairs.merged(spark, sf001), read_table(spark, sf001, "hourly_payloads"))
    stations = read_table(spark, sf001, "stations")
    first = repairs.repair(table, answers, stations)
    before = rows_of(table.read().collect())
    assert min(first.values()) > 0
    assert repairs.repair(table, answers, stations) == {"weather": 0, "air_quality": 0}
    assert rows_of(table.read().collect()) == before


def test_held_out_values_never_reach_an_estimate(spark):
    # Made-up readings: station 1 has gaps, station 2 only hours that are held out.
    values = [(1, at(h), float(h * 7 % 13)) for h in range(200) if h % 11 and h not in range(60, 90)]
    values += [(2, at(h), 500.0) for h in range(200) if (at(h).timestamp() // 3600) % 5 == 0]
    modelled = spark.createDataFrame([(1, at(3), 2.0)], "location_id bigint, datetime timestamp, modelled double")

    def estimates(held_out: float | None):
        rows = [(s, t, v if held_out is None or (t.timestamp() // 3600) % 5 else held_out) for s, t, v in values]
        means = gf.hourly_means(spark.createDataFrame(rows, "location_id bigint, datetime timestamp, v double"), "v", "measured")
        series = gf.with_neighbours(means, gf.hourly_means(modelled, "modelled", "modelled"))
        return rows_of(gf.fill_gaps(series).select("location_id", "datetime", "estimate").collect())

    found = estimates(None)
    assert found == estimates(9999.0)
    assert all(0 <= value < 100 for _, _, value in found)


def test_gap_fill_of_no_readings_is_empty(spark):
    none = spark.createDataFrame([], "location_id bigint, datetime timestamp, v double")
    series = gf.with_neighbours(gf.hourly_means(none, "v", "measured"), gf.hourly_means(none, "v", "modelled"))
    assert gf.fill_gaps(series).count() == 0


def test_revisions_compare_with_the_newest_value_that_is_no_forecast(spark):
    polls = [
        (1, 1, at(5), at(0), 10.0, 350.0),  # a forecast, five hours ahead
        (2, 1, at(5), at(6), 14.0, None),
        (3, 1, at(5), at(7), 12.0, 10.0),
        (4, 1, at(5), at(8), None, None),
        (1, 1, at(9), at(0), 1.0, 1.0),  # never asked for again after the hour
        (2, 1, at(9), at(6), 2.0, 2.0),
    ]
    columns = "batch_seq bigint, location_id bigint, datetime timestamp, fetched_at timestamp, temperature_2m double, wind_direction_10m double"
    hours = spark.createDataFrame(polls, columns)
    found = revision_report(revisions(hours, [m for m in WEATHER_MEASURES if m in hours.columns]))
    assert rows_of(found.collect()) == rows_of(
        [("temperature_2m", -5, 1, 2.0, 2.0), ("temperature_2m", 1, 1, 2.0, 2.0), ("wind_direction_10m", -5, 1, 20.0, 20.0)]
    )
