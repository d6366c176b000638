"""The serving table, file sinks and streaming loads."""

from __future__ import annotations

import datetime as dt
import glob
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from hourlake.plans import polls, serving, weather_stations
from hourlake.sinks.files import BOM, export_csv
from hourlake.sinks.serving_table import KeyViolation, ServingTable
from hourlake.sources.tables import read_table
from hourlake.streaming import realtime as rt
from tests.helpers import rows_of

UTC = dt.timezone.utc


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="hourlake-test-")


def test_load_is_all_or_nothing(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    table = ServingTable.create(spark, "t_load", _scratch())
    assert table.describe().where("not nullable").count() == 2
    doubled = obs.unionByName(obs.limit(1))
    with pytest.raises(KeyViolation):
        table.load(doubled)
    assert table.read().count() == 0
    null_key = obs.limit(1).withColumn("datetime", F.lit(None).cast("timestamp"))
    with pytest.raises(KeyViolation):
        table.load(obs.unionByName(null_key))
    assert table.read().count() == 0
    assert table.load(obs) == obs.count()
    assert "key (location_id, datetime)" in table.comment()


def test_first_wins_replay_changes_nothing(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    batches = read_table(spark, sf001, "obs_batches")
    table = ServingTable.create(spark, "t_first", _scratch())
    table.load(obs)
    inserted = table.insert_if_absent(batches)
    after = rows_of(table.read().collect())
    assert inserted == len(after) - obs.count() > 0
    assert table.insert_if_absent(batches) == 0
    assert rows_of(table.read().collect()) == after
    assert table.insert_if_absent(batches.where("false")) == 0


def test_last_wins_is_idempotent_and_rewrites_touched_months_only(spark, sf001):
    obs = read_table(spark, sf001, "observations")
    batches = read_table(spark, sf001, "obs_batches")
    table = ServingTable.create(spark, "t_last", _scratch())
    table.load(obs)
    months_before = {month: (path, sorted(os.listdir(path))) for month, path in table.month_folders().items()}
    added = table.upsert_keep_last(batches)
    touched = {r.m for r in batches.select(F.substring(F.col("datetime").cast("string"), 1, 7).alias("m")).distinct().collect()}
    assert set(months_before) - touched
    for month, (path, files) in months_before.items():
        if month in touched:
            assert not os.path.exists(path)
        else:
            assert table.month_folders()[month] == path and sorted(os.listdir(path)) == files
    after = rows_of(table.read().collect())
    assert added == len(after) - obs.count()
    assert table.upsert_keep_last(batches) == 0
    assert rows_of(table.read().collect()) == after


def test_merges_refuse_null_keys_and_show_in_the_catalog(spark, sf001):
    obs = read_table(spark, sf001, "observations").limit(50)
    table = ServingTable.create(spark, "t_null_keys", _scratch())
    table.load(obs.limit(40))
    before = rows_of(table.read().collect())
    for column, kind in (("location_id", "long"), ("datetime", "timestamp")):
        with pytest.raises(KeyViolation):
            table.merge(obs.withColumn(column, F.lit(None).cast(kind)), F.lit(True))
    with pytest.raises(KeyViolation):
        table.merge(obs.unionByName(obs), F.lit(True))
    assert rows_of(table.read().collect()) == before
    assert len(glob.glob(f"{table.root}/write=*")) == 1
    table.merge(obs, F.lit(True))
    assert rows_of(spark.table("t_null_keys").select(*obs.columns).collect()) == rows_of(table.read().collect())


def test_export_writes_bom_header_and_local_times(spark, sf001):
    obs = read_table(spark, sf001, "observations").limit(3).repartition(3)
    out = _scratch() + "/export"
    export_csv(obs, out)
    text = "".join(open(p, encoding="utf-8").read() for p in sorted(glob.glob(out + "/*.csv")))
    lines = [line for line in text.splitlines() if line]
    assert lines[0].startswith(BOM + "datetime,pm10_cams")
    data = lines[1:]
    assert BOM not in "".join(data)
    assert len(data) == 3 and all(line[19:25] == "+07:00" for line in data)


def test_jobs_write_to_a_named_folder_and_write_again(spark, sf001):
    out = _scratch()
    first = rows_of(weather_stations.reference_weather_extract(spark, sf001, out + "/extract").collect())
    files = sorted(glob.glob(out + "/extract/id=*/*.parquet"))
    assert files
    # The second run finds every station's output and adds nothing.
    assert rows_of(weather_stations.reference_weather_extract(spark, sf001, out + "/extract").collect()) == first
    assert sorted(glob.glob(out + "/extract/id=*/*.parquet")) == files
    exports = [serving.csv_export(spark, sf001, out + "/export").count() for _ in range(2)]
    assert exports[0] == exports[1] == read_table(spark, sf001, "observations").count()


def test_insert_stream_resumes_to_the_batch_result(spark, sf001):
    table = serving.serving_copy(spark, sf001, "t_stream")
    run = _scratch()
    schema = read_table(spark, sf001, "hourly_payloads").schema
    log: list = []
    source = rt.payload_stream(spark, sf001, schema, name_filter="hourly_payloads*.parquet")
    rt.run_insert_stream(source, table, f"{run}/ck", f"{run}/err", log)
    first = rows_of(table.read().collect())
    # A second run on the same checkpoint finds nothing new and changes nothing.
    rt.run_insert_stream(source, table, f"{run}/ck", f"{run}/err", log)
    assert rows_of(table.read().collect()) == first
    assert sum(entry["inserted"] for entry in log) == len(first) - read_table(spark, sf001, "observations").count()
    assert spark.read.parquet(f"{run}/err").where("issue = 'http_error'").count() > 0
    batch = rows_of(polls.realtime_insert_stream(spark, sf001, "t_stream_batch").collect())
    assert batch == first


def test_upsert_stream_resumes_to_the_same_table(spark, sf001):
    table = serving.serving_copy(spark, sf001, "t_upsert_stream")
    run = _scratch()
    schema = read_table(spark, sf001, "hourly_payloads").schema
    log: list = []
    source = rt.payload_stream(spark, sf001, schema, name_filter="hourly_payloads*.parquet")
    rt.run_upsert_stream(source, table, f"{run}/ck", f"{run}/err", 5, log)
    first = rows_of(table.read().collect())
    rt.run_upsert_stream(source, table, f"{run}/ck", f"{run}/err", 5, log)
    assert rows_of(table.read().collect()) == first
    assert sum(entry["added"] for entry in log) == len(first) - read_table(spark, sf001, "observations").count()


@pytest.mark.parametrize("last", [False, True])
def test_streams_do_not_depend_on_how_payloads_land(spark, sf001, last):
    payloads = read_table(spark, sf001, "hourly_payloads")
    stations = [r[0] for r in payloads.select("location_id").distinct().orderBy("location_id").limit(3).collect()]
    payloads = payloads.where(F.col("location_id").isin(stations) & (F.col("batch_seq") <= 3)).dropDuplicates(["batch_seq", "feed", "location_id"])
    obs = read_table(spark, sf001, "observations").where(F.col("location_id").isin(stations) & (F.col("datetime") > "2025-10-01"))
    feed = F.col("feed")
    splits = {
        "whole": [F.lit(True)],
        "feeds": [feed == "weather", feed == "air_quality"],
        "polls": [F.col("batch_seq") == n for n in (3, 1, 2)],
    }
    results = {}
    for name, parts in splits.items():
        run = _scratch()
        table = ServingTable.create(spark, f"t_landing_{name}_{last}".lower(), run + "/table")
        table.load(obs)
        load = rt.run_upsert_stream if last else rt.run_insert_stream
        for n, part in enumerate(parts):
            payloads.where(part).coalesce(1).write.mode("append").parquet(run + "/in")
            source = rt.payload_stream(spark, run + "/in", payloads.schema)
            load(source, table, run + "/checkpoint", run + "/errors")
        results[name] = rows_of(table.read().collect())
    assert len(results["whole"]) > obs.count()
    assert results["feeds"] == results["whole"]
    assert results["polls"] == results["whole"]


def test_deduplicated_stream_takes_late_hours_inside_the_horizon_only(spark):
    def payload(poll: int, feed: str, day: int, hours: int) -> tuple:
        start = dt.datetime(2025, 10, day, tzinfo=UTC)
        names = ["temperature_2m"] if feed == "weather" else ["pm10"]
        return (poll, 7, 21.0, 105.0, feed, 200, int(start.timestamp()), int(start.timestamp()) + hours * 3600, 3600, names, [[1.0] * hours],
                dt.datetime(2025, 11, 1, tzinfo=UTC), dt.datetime(2025, 11, 1, tzinfo=UTC))

    schema = (
        "batch_seq long, location_id long, lat double, lon double, feed string, status int, time_start long, time_end long, "
        "interval_s long, variables array<string>, series array<array<double>>, fetched_at timestamp, landed_at timestamp"
    )
    run = _scratch()
    # Day 20 comes first; then again by both feeds, with day 15 (inside eight days) and day 2 (outside).
    for rows in ([payload(1, "weather", 20, 3)], [payload(2, "air_quality", 20, 4), payload(2, "weather", 20, 3), payload(2, "weather", 15, 2), payload(2, "weather", 2, 2)]):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(run + "/in")
        source = rt.payload_stream(spark, run + "/in", spark.createDataFrame([], schema).schema)
        hours = rt.dedupe_stream_hours(source)
        hours.writeStream.format("parquet").option("path", run + "/out").option("checkpointLocation", run + "/ck").trigger(availableNow=True).start().awaitTermination()
    found = spark.read.parquet(run + "/out").groupBy(F.dayofmonth("datetime").alias("day")).count().collect()
    assert {r["day"]: r["count"] for r in found} == {20: 4, 15: 2}


def test_micro_batches_read_the_days_they_cover_only(spark, sf001):
    payloads = read_table(spark, sf001, "hourly_payloads").where("status = 200").drop("series")
    folder, day = _scratch() + "/payloads", rt.DAY_S
    first = payloads.agg(F.min("time_start")).first()[0]
    for n, shift in enumerate((0, 30, 60)):
        moved = {name: F.col(name) + shift * day for name in ("time_start", "time_end")}
        for _ in range(2):  # a repeated micro-batch overwrites itself
            rt.keep_payloads(payloads.withColumns(moved), n, folder)
    start = first + 30 * day
    found = rt.kept_payloads(spark, payloads.schema, folder, start, start + day)
    covering = payloads.where((F.col("time_end") > first) & (F.col("time_start") < first + day)).count()
    assert found.count() == covering > 0
    days = {int(path.split("first_day=")[1].split("/")[0]) for path in found.inputFiles()}
    assert days == {start // day}
    assert rt.kept_payloads(spark, payloads.schema, folder, 0, day).count() == 0
