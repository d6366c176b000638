"""Streaming loads of landed poller payloads into the serving table.

The poller lands one payload per poll, station and feed.  Polls overlap:
each re-reads a trailing window, so the same station-hour arrives many
times, sometimes revised.  Two loaders keep the serving table current:

* first write wins (``run_insert_stream``): a KEY is written once and never
  replaced by a later poll, even if it is half-empty because a feed was down;
* last write wins (``run_upsert_stream``): within a look-back window the
  newest poll replaces the stored row whole.

Both read the landing folder with the file stream source and run each
micro-batch through ``foreachBatch``.  The two feeds of a poll may land in
different micro-batches, and polls may land out of order.  Landed payloads are
therefore kept beside the stream's checkpoint, by day, and each micro-batch
works out anew the station-hours that its payloads cover, from everything
landed for them so far.  Days that polls no longer reach are never read again
and may be removed.  The final table depends on what landed, not on how it was split.
For first write wins this means that a row which the stream itself inserted is
completed when the other feed of its poll lands; rows that were in the table
before never change.

The checkpoint records which files were consumed, so a stopped run resumes
without loss, and both merges are idempotent, so a re-run micro-batch after a
failure changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hourlake.functions.time import plus_days, utc_midnight
from hourlake.schemas import KEY
from hourlake.session import path_exists, subfolders
from hourlake.sinks.serving_table import ARRIVAL, ServingTable
from hourlake.sources.payloads import FEED_VARIABLES, combine_feeds, decode_hours, distinct_payloads, payload_errors

UNIT = ["batch_seq", "location_id"]
DAY_S = 86_400


def payload_stream(
    spark: SparkSession, folder: str, schema: T.StructType, name_filter: str = "*.parquet", files_per_trigger: int | None = None
) -> DataFrame:
    """Payload files landing in ``folder`` (matching ``name_filter``) as a stream."""
    reader = spark.readStream.schema(schema).option("pathGlobFilter", name_filter)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def poll_units(payloads: DataFrame, hour_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Hourly rows of each poll unit (poll and station), feeds combined.

    ``hour_filter`` cuts each payload's hours (by its own ``fetched_at``)
    before the feeds are joined.  Every row carries the unit's arrival time:
    the latest ``landed_at`` among its decoded payloads.
    """
    unique = distinct_payloads(payloads)
    keep = ["fetched_at", "landed_at"]
    weather = hour_filter(decode_hours(unique, "weather", keep)).drop(*keep)
    air = hour_filter(decode_hours(unique, "air_quality", keep)).drop(*keep)
    arrival = unique.where(F.col("status") == 200).groupBy(*UNIT).agg(F.max("landed_at").alias(ARRIVAL))
    return combine_feeds(weather, air, UNIT).join(arrival, UNIT, "left")


def not_after_fetch(hours: DataFrame) -> DataFrame:
    """Hours at or before the payload's fetch time (no forecast hours)."""
    return hours.where(F.col("datetime") <= F.col("fetched_at"))


def look_back(days: int) -> Callable[[DataFrame], DataFrame]:
    """Hours from UTC midnight of the fetch day minus ``days`` to the fetch time."""

    def cut(hours: DataFrame) -> DataFrame:
        start = plus_days(utc_midnight(F.col("fetched_at")), -days)
        return hours.where((F.col("datetime") >= start) & (F.col("datetime") <= F.col("fetched_at")))

    return cut


def one_per_key(units: DataFrame, last: bool) -> DataFrame:
    """One unit row per KEY: the earliest (or latest) arrival; ties go to
    the lower (or higher) poll number."""
    cols = units.columns
    pick = F.max_by if last else F.min_by
    chosen = units.groupBy(*KEY).agg(pick(F.struct(*cols), F.struct(ARRIVAL, "batch_seq")).alias("_r"))
    return chosen.select(*[F.col("_r." + c).alias(c) for c in cols])


def keep_payloads(batch: DataFrame, batch_id: int, folder: str) -> None:
    """Copy a micro-batch's answers to ``folder``, by the number of UTC days
    they cover and the first of them; a repeated micro-batch overwrites itself."""
    first = F.floor(F.col("time_start") / DAY_S)
    days = F.floor((F.col("time_end") - 1) / DAY_S) - first + 1
    placed = batch.where("status = 200 and time_end > time_start").withColumns({"days": days, "first_day": first, "stream_batch": F.lit(batch_id)})
    writer = placed.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("days", "first_day", "stream_batch").parquet(folder)


def kept_payloads(spark: SparkSession, schema: T.StructType, folder: str, start: int, end: int) -> DataFrame:
    """The copied answers that cover a time between two instants in epoch
    seconds.  Only the folders of those days are listed and read."""
    paths = [
        f"{folder}/{length}/first_day={first}"
        for length in subfolders(spark, folder)
        if length.startswith("days=")
        for first in range(start // DAY_S - int(length.split("=")[1]) + 1, (end - 1) // DAY_S + 1)
    ]
    paths = [path for path in paths if path_exists(spark, path)]
    found = spark.read.schema(schema).option("basePath", folder).parquet(*paths).select(*schema.names) if paths else spark.createDataFrame([], schema)
    return found.where((F.col("time_end") > start) & (F.col("time_start") < end))


def landed_rows(batch: DataFrame, batch_id: int, folder: str, hour_filter: Callable[[DataFrame], DataFrame], last: bool) -> DataFrame | None:
    """One row per station-hour that a micro-batch covers, chosen among all
    payloads landed so far; None if none of its payloads holds data.

    The micro-batch is added to the payloads in ``folder`` first.  Of those,
    only the ones of its stations and days are read again, and of the day
    before and after: the feeds of a poll may be asked on both sides of
    midnight, and a poll's arrival is that of the later one.
    """
    keep_payloads(batch, batch_id, folder)
    own = batch.where("status = 200 and time_end > time_start")
    span = own.agg(F.min("time_start").alias("start"), F.max("time_end").alias("end")).first()
    if span["start"] is None:
        return None
    landed = kept_payloads(batch.sparkSession, batch.schema, folder, span["start"] - DAY_S, span["end"] + DAY_S)
    landed = landed.join(own.select("location_id").distinct(), "location_id", "left_semi")
    hour = F.unix_seconds("datetime")
    units = poll_units(landed, hour_filter).where((hour >= span["start"]) & (hour < span["end"]))
    return one_per_key(units, last)


def _run(source: DataFrame, table: ServingTable, checkpoint: str, errors_path: str, hour_filter, last: bool, count: str, log: list | None) -> None:
    #: With first write wins, only rows that a stream inserted may be completed.
    replaces = F.lit(True) if last else F.col(f"old.{ARRIVAL}").isNotNull()

    def merge(batch: DataFrame, batch_id: int) -> None:
        payload_errors(batch).write.mode("overwrite").parquet(f"{errors_path}/stream_batch={batch_id}")
        rows = landed_rows(batch, batch_id, f"{checkpoint}/payloads", hour_filter, last)
        added = table.merge(rows, replaces) if rows is not None else 0
        if log is not None:
            log.append({"batch": batch_id, count: added})
        print(f"stream batch {batch_id}: {added} rows {count}")

    query = source.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def run_insert_stream(source: DataFrame, table: ServingTable, checkpoint: str, errors_path: str, log: list | None = None) -> None:
    """Load a payload stream into ``table`` with first write wins."""
    _run(source, table, checkpoint, errors_path, not_after_fetch, False, "inserted", log)


def run_upsert_stream(
    source: DataFrame, table: ServingTable, checkpoint: str, errors_path: str, days: int = 5, log: list | None = None
) -> None:
    """Load a payload stream into ``table`` with last write wins over a
    ``days`` look-back; only months holding touched KEYs are rewritten."""
    _run(source, table, checkpoint, errors_path, look_back(days), True, "added", log)


def dedupe_stream_hours(source: DataFrame, horizon: str = "8 days") -> DataFrame:
    """The station-hours that a payload stream delivers, each once: its place
    and the poll that delivered it first, whichever feed that was.

    Forecast hours are dropped first.  The watermark on the hour bounds the
    state: an hour that arrives late is taken only while it is inside
    ``horizon`` of the latest hour of earlier micro-batches, which is the
    look-back that the polls re-read.
    """
    columns = ["location_id", "datetime", "lat", "lon", "batch_seq", "fetched_at"]
    feeds = [not_after_fetch(decode_hours(source, feed, ["fetched_at"])).select(*columns) for feed in FEED_VARIABLES]
    return feeds[0].unionByName(feeds[1]).withWatermark("datetime", horizon).dropDuplicates(KEY)
