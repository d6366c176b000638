"""Column helpers on hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from hourlake.functions.columns import MissingColumnsError, require_columns, resolve_aliases, standardize_columns
from hourlake.functions.text import place_slug
from hourlake.functions.time import LOCAL_NAIVE_OFFSET, parse_instant, render_wall_clock

UTC = dt.timezone.utc


def _utc(*args):
    return dt.datetime(*args, tzinfo=UTC)


def test_parse_instant_offsets_and_naive_text(spark):
    texts = [
        ("2024-01-15T08:00:00Z",),
        ("2024-01-15T08:00:00.000Z",),
        ("2024-01-15T08:00:00+07:00",),
        ("2024-01-15T08:00:00+00:00",),
        ("2024-01-15 08:00:00",),
        ("not a time",),
        (None,),
    ]
    df = spark.createDataFrame(texts, "t string")
    got = df.select(parse_instant(F.col("t")).alias("u"), parse_instant(F.col("t"), LOCAL_NAIVE_OFFSET).alias("l")).collect()
    as_utc = [None if r.u is None else r.u.astimezone(UTC) for r in got]
    as_local = [None if r.l is None else r.l.astimezone(UTC) for r in got]
    assert as_utc[:5] == [_utc(2024, 1, 15, 8), _utc(2024, 1, 15, 8), _utc(2024, 1, 15, 1), _utc(2024, 1, 15, 8), _utc(2024, 1, 15, 8)]
    assert as_local[4] == _utc(2024, 1, 15, 1)
    assert as_local[2] == _utc(2024, 1, 15, 1)
    assert as_utc[5] is None and as_utc[6] is None


def test_render_wall_clock_ignores_session_zone(spark):
    df = spark.createDataFrame([(_utc(2024, 1, 15, 20, 0, 5),), (None,)], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        got = df.select(render_wall_clock(F.col("ts"), 7).alias("a"), render_wall_clock(F.col("ts"), 7, True).alias("b")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got[0].a == "2024-01-16 03:00:05"
    assert got[0].b == "2024-01-16 03:00:05+07:00"
    assert got[1].a is None


def test_place_slug_keeps_diacritics(spark):
    df = spark.createDataFrame([("Sơn Mai", "vn"), ("  Hà Đông / Phường__3 ", "la"), ("Unknown", "un")], "p string, c string")
    got = [r.s for r in df.select(place_slug(F.col("p"), F.col("c")).alias("s")).collect()]
    assert got == ["sơn_mai_vn", "hà_đông_phường_3_la", "unknown_un"]


def test_aliases_first_match_wins_case_insensitively():
    assert resolve_aliases(["ID", "Name", "Latitude", "LONG", "Time"]) == ["location_id", "Name", "lat", "lon", "datetime"]
    assert resolve_aliases(["station_id", "id"]) == ["location_id", "id"]


def test_standardize_and_require(spark):
    df = spark.createDataFrame([("x", 1.0, 2.0)], "Station_ID string, latitude double, longitude double")
    std = standardize_columns(df)
    assert std.columns == ["location_id", "lat", "lon"]
    with pytest.raises(MissingColumnsError) as err:
        require_columns(std, ["location_id", "datetime", "lat", "lon"], "stations")
    assert err.value.missing == ["datetime"]
    assert err.value.present == ["location_id", "lat", "lon"]


def test_parsing_does_not_depend_on_session_zone(spark):
    df = spark.createDataFrame([("2024-01-15 08:00:00",), ("2024-01-15T08:00:00+07:00",), ("2024-01-15",)], "t string")
    results = []
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        for zone in ("UTC", "Asia/Tokyo", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", zone)
            got = df.select(F.unix_micros(parse_instant(F.col("t"), LOCAL_NAIVE_OFFSET)).alias("m")).collect()
            results.append([r.m for r in got])
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]
    assert results[0][0] == results[0][1]


def test_text_without_a_date_is_no_instant(spark):
    texts = ["10:00:00", "12:00:00+07:00", "T10:00:00Z", "2024-01-15T10:00:00Z", "2024-01-15 10:00:00"]
    found = [r[0] for r in spark.createDataFrame([(t,) for t in texts], "t string").select(parse_instant(F.col("t"))).collect()]
    assert found[:3] == [None] * 3 and None not in found[3:]
