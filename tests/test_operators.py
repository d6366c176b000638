"""Operators on small hand-built tables with nulls, repeats and ties."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F
from hourlake.functions.geo import haversine_km
from hourlake.operators import batches as bt
from hourlake.operators import nearest as nn
from hourlake.operators import stations as st
from hourlake.operators.quality import duplicate_count, missing_profile, quality_report
from hourlake.schemas import READINGS_SCHEMA
from hourlake.sources import payloads as pl

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC)


def _readings(spark, rows):
    full = [
        (loc, 1, "x", ts, 21.0, 105.8, p, "u", v, f"records/csv.gz/locationid={loc}/year=2024/month=01/f.csv.gz")
        for loc, ts, p, v in rows
    ]
    return spark.createDataFrame(full, READINGS_SCHEMA)


def test_grid_search_equals_brute_force(spark):
    rng = random.Random(7)
    pts = [(i, rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(60)]
    # Points near the poles and across the antimeridian.
    pts += [(100, 89.95, 10.0), (101, -89.9, -170.0), (102, 0.0, 179.99), (103, 0.0, -179.99)]
    cands = [(f"c{i:03d}", rng.uniform(-89.9, 89.9), rng.uniform(-180, 180)) for i in range(200)]
    cands += [("p1", 89.99, -150.0), ("p2", 0.1, -179.95), ("p3", 0.2, 179.9)]
    points = spark.createDataFrame(pts, "pid long, plat double, plon double")
    candidates = spark.createDataFrame(cands, "cid string, clat double, clon double")
    for radius in (300.0, 1500.0):
        brute = (
            points.join(candidates)  # all pairs, as the reference answer
            .select("pid", "cid", haversine_km(F.col("plat"), F.col("plon"), F.col("clat"), F.col("clon")).alias("d"))
            .where(F.col("d") <= radius)
        )
        want = sorted((r.pid, r.cid) for r in brute.collect())
        got = sorted((r.pid, r.cid) for r in nn.pairs_within(points, candidates, radius).collect())
        assert got == want
    nearest = {r.pid: r.cid for r in nn.nearest_any(points, candidates).collect()}
    brute_all = points.join(candidates).select(
        "pid", "cid", haversine_km(F.col("plat"), F.col("plon"), F.col("clat"), F.col("clon")).alias("d")
    )
    best = {}
    for r in brute_all.collect():
        if r.pid not in best or (r.d, r.cid) < best[r.pid]:
            best[r.pid] = (r.d, r.cid)
    assert nearest == {k: v[1] for k, v in best.items()}


def test_nearest_ties_go_to_smaller_id(spark):
    points = spark.createDataFrame([(1, 0.0, 0.0)], "pid long, plat double, plon double")
    candidates = spark.createDataFrame([("b", 0.0, 0.1), ("a", 0.0, -0.1), ("c", 0.5, 0.0)], "cid string, clat double, clon double")
    got = nn.nearest_within(points, candidates, 30.0).collect()
    assert [(r.pid, r.cid) for r in got] == [(1, "a")]
    assert math.isclose(got[0].distance_km, 11.119, rel_tol=1e-3)


def test_catalog_keeps_latest_usable_record(spark):
    # Listing records made up for the test, including an unparseable time.
    schema = (
        "id long, name string, country struct<code:string,name:string>, coordinates struct<latitude:double,longitude:double>, "
        "datetime_first struct<utc:string,local:string>, datetime_last struct<utc:string,local:string>, listing_seq long"
    )
    rows = [
        (1, "old", None, (21.0, 105.0), ("2023-01-01T00:00:00Z", None), ("2024-01-01T00:00:00Z", None), 0),
        (1, None, None, (21.1, 105.1), ("2023-01-01T07:00:00+07:00", None), None, 5),
        (1, "newest but unusable", None, None, ("2023-01-01T00:00:00Z", None), None, 9),
        (2, "no first", None, (20.0, 105.0), ("garbage", None), None, 3),
        (3, "half coords", None, (20.0, None), ("2023-01-01T00:00:00Z", None), None, 4),
    ]
    listing = spark.createDataFrame(rows, schema)
    as_of = _utc(2025, 10, 20)
    got = st.build_catalog(listing, as_of).collect()
    assert len(got) == 1
    r = got[0]
    assert (r.location_id, r.name, r.lat) == (1, "Unknown", 21.1)
    assert r.start_date.astimezone(UTC) == _utc(2023, 1, 1) and r.end_date.astimezone(UTC) == as_of


def test_arrival_order_picks_first_and_last(spark):
    rows = [
        (1, 10, _utc(2025, 1, 2), 7, _utc(2025, 1, 1, 5), 1.0),
        (2, 3, _utc(2025, 1, 3), 7, _utc(2025, 1, 1, 5), 2.0),
        (2, 4, _utc(2025, 1, 3), 7, _utc(2025, 1, 1, 5), 3.0),
        (2, 4, _utc(2025, 1, 3), 7, _utc(2025, 1, 1, 5), 3.0),  # exact repeat
        (3, 1, _utc(2025, 1, 1), 7, _utc(2025, 1, 1, 5), 9.0),  # forecast hour
    ]
    df = spark.createDataFrame(rows, "batch_seq long, row_seq long, polled_at timestamp, location_id long, datetime timestamp, v double")
    assert bt.pick_by_arrival(df, last=True).first().v == 9.0
    assert bt.pick_by_arrival(bt.drop_future(df), last=True).first().v == 3.0
    assert bt.pick_by_arrival(bt.drop_future(df), last=False).first().v == 1.0
    counts = duplicate_count(df.select("location_id", "datetime")).first()
    assert (counts.rows, counts.distinct_keys, counts.duplicate_rows) == (5, 1, 4)


def test_quality_report_and_empty_tables(spark):
    df = spark.createDataFrame(
        [(1, _utc(2025, 1, 1), None), (1, _utc(2025, 1, 1), 2.0), (2, _utc(2025, 1, 2), None)], "location_id long, datetime timestamp, v double"
    )
    rep = {r.column_name: r for r in quality_report(df).collect()}
    assert rep["v"].missing_pct == 66.67 and rep["location_id"].missing_pct == 0.0
    assert rep["v"].duplicate_keys == 1 and rep["v"].station_count == 2 and rep["v"].row_count == 3
    empty = df.where("false")
    assert missing_profile(empty).count() == 0
    assert [r.missing_pct for r in quality_report(empty).collect()] == [None, None, None]
    assert tuple(duplicate_count(empty).first()) == (0, 0, 0)


def test_payload_decoding_handles_ragged_and_failed(spark):
    schema = (
        "batch_seq long, location_id long, lat double, lon double, feed string, status int, time_start long, time_end long, "
        "interval_s long, variables array<string>, series array<array<double>>, fetched_at timestamp, landed_at timestamp"
    )
    t0 = 1_700_000_000
    rows = [
        (1, 5, 21.0, 105.0, "weather", 200, t0, t0 + 3 * 3600, 3600, ["rain", "temperature_2m"], [[1.0, float("nan")], [5.0, 6.0, 7.0, 8.0]], _utc(2025, 1, 1), _utc(2025, 1, 1)),
        (1, 5, 21.0, 105.0, "air_quality", 500, None, None, None, None, None, _utc(2025, 1, 1), _utc(2025, 1, 1)),
        (2, 5, 21.0, 105.0, "weather", 200, t0, t0, 3600, ["rain"], [[]], _utc(2025, 1, 1), _utc(2025, 1, 1)),
    ]
    df = spark.createDataFrame(rows, schema)
    hours = sorted(pl.decode_hours(df, "weather").collect(), key=lambda r: (r.batch_seq, r.datetime))
    assert [(r.rain, r.temperature_2m) for r in hours] == [(1.0, 5.0), (None, 6.0), (None, 7.0)]
    assert all(r.pressure_msl is None for r in hours)
    errors = {(r.batch_seq, r.feed): (r.issue, r.missing_values, r.surplus_values) for r in pl.payload_errors(df).collect()}
    assert errors == {(1, "weather"): ("short_series", 1, 1), (1, "air_quality"): ("http_error", 0, 0)}
    combined = pl.combine_feeds(pl.decode_hours(df, "weather"), pl.decode_hours(df, "air_quality")).collect()
    assert len(combined) == 3 and all(r.pm2_5_cams is None and r.lat == 21.0 for r in combined)


def test_first_week_is_seven_times_24_hours_in_every_zone(spark):
    # The clocks of New York change on 9 March 2025.
    start = dt.datetime(2025, 3, 5, tzinfo=dt.timezone.utc)
    stations = spark.createDataFrame([(1, start, start + dt.timedelta(days=90))], "location_id long, start_date timestamp, end_date timestamp")
    readings = spark.createDataFrame([(1, start + dt.timedelta(days=7))], "location_id long, datetime timestamp")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert st.probe_first_week(stations, readings).first()["has_data"]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_quality_report_shuffles_keys_only(spark):
    wide = spark.range(10).selectExpr("id AS location_id", "timestamp_seconds(id) AS datetime", *[f"id * {n} AS m{n}" for n in range(5)])
    plan = quality_report(wide)._jdf.queryExecution().executedPlan().toString()
    grouped = [line for line in plan.splitlines() if "HashAggregate(keys=[location_id" in line and "datetime" in line]
    assert grouped and not any("isnull" in line for line in grouped)


def test_load_metrics_counts_each_side_once(spark):
    hours = [dt.datetime(2025, 1, 1, h, tzinfo=dt.timezone.utc) for h in range(4)]
    stored = spark.createDataFrame([(1, hours[0]), (1, hours[1])], "location_id long, datetime timestamp")
    # Hour 1 is polled twice, hour 2 is new, hour 3 is a forecast, and the last row is a copy.
    rows = [(1, hours[1], hours[2], 1), (1, hours[1], hours[2], 2), (1, hours[2], hours[2], 3), (1, hours[3], hours[2], 4), (1, hours[2], hours[2], 3)]
    batches = spark.createDataFrame(rows, "location_id long, datetime timestamp, polled_at timestamp, row_seq long")
    assert tuple(bt.load_metrics(stored, batches).first()) == (2, 3, 2, 1, 1)
