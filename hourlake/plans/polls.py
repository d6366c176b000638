"""Poller jobs: landed hourly payloads and paged measurement crawls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.functions.time import plus_days, utc_midnight
from hourlake.operators.planning import range_plan
from hourlake.operators.quality import print_report
from hourlake.operators.revisions import revision_report, revisions
from hourlake.plans.serving import serving_copy
from hourlake.schemas import AIR_MEASURES, AIR_VARIABLES, WEATHER_MEASURES
from hourlake.session import fresh_path
from hourlake.sources import feeds
from hourlake.sources import pages as pg
from hourlake.sources import payloads as pl
from hourlake.sources.tables import read_table
from hourlake.streaming import realtime as rt

# Look-back of the last-write-wins loader, in days before the fetch day.
UPSERT_LOOK_BACK_DAYS = 5

# Days before today that a poll asks for.
POLL_PAST_DAYS = 7


def _payloads(spark, data_dir):
    return read_table(spark, data_dir, "hourly_payloads")


def weather_payload_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather payloads decoded into hourly rows per poll and station."""
    return pl.decode_hours(pl.distinct_payloads(_payloads(spark, data_dir)), "weather")


def air_quality_payload_unpack(spark: SparkSession, data_dir: str) -> DataFrame:
    """Air-quality payloads decoded into hourly rows, columns suffixed _cams."""
    return pl.decode_hours(pl.distinct_payloads(_payloads(spark, data_dir)), "air_quality")


def payload_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed requests and ragged series of the landed payloads."""
    return pl.payload_errors(_payloads(spark, data_dir))


def poll_feeds_fetch(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Ask both feeds again for every catalogued station of each landed poll,
    answered from the landed payloads; land the answers in the folder ``out``
    and return the log of requests.

    For live feeds give :func:`hourlake.sources.feeds.fetch` an
    ``HttpTransport`` and the requests of ``planning.poll_plan``.
    """
    landed = _payloads(spark, data_dir)
    polled = landed.groupBy("batch_seq", "location_id").agg(F.min("fetched_at").alias("asked_at"))
    stations = read_table(spark, data_dir, "stations").select("location_id", "lat", "lon").join(polled, "location_id")
    today = utc_midnight(F.col("asked_at"))
    requests = range_plan(stations, plus_days(today, -POLL_PAST_DAYS), plus_days(today, 1))
    fetched = feeds.fetch(feeds.with_stored_answers(requests, landed), feeds.stored_answer, pause_s=0)
    return feeds.request_log(feeds.land(fetched, out or fresh_path(spark, "poll")))


def merge_partial_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both feeds of each poll and station joined on the hour."""
    unique = pl.distinct_payloads(_payloads(spark, data_dir))
    return pl.combine_feeds(pl.decode_hours(unique, "weather"), pl.decode_hours(unique, "air_quality"))


def poll_revision_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far polled values and forecasts were from the settled ones, by
    measure and age of the hour: what the look-back of the loaders should cover."""
    unique = pl.distinct_payloads(_payloads(spark, data_dir))
    weather = revisions(pl.decode_hours(unique, "weather", ["fetched_at"]), WEATHER_MEASURES)
    air = revisions(pl.decode_hours(unique, "air_quality", ["fetched_at"]), AIR_MEASURES)
    return revision_report(weather.unionByName(air))


def paged_measurements_crawl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readings decoded from landed measurement pages."""
    return pg.decode_pages(read_table(spark, data_dir, "measurement_pages"))


def measurement_crawl_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request of the measurement crawl: pages taken and the status that
    ended it (200 when the landed pages ran out before a stop page)."""
    return pg.crawl_summary(read_table(spark, data_dir, "measurement_pages"))


def _payload_source(spark: SparkSession, data_dir: str) -> DataFrame:
    schema = read_table(spark, data_dir, "hourly_payloads").schema
    return rt.payload_stream(spark, data_dir, schema, name_filter="hourly_payloads*.parquet")


def realtime_insert_stream(spark: SparkSession, data_dir: str, table_name: str = "serving_insert_stream") -> DataFrame:
    """Stream landed payloads into the serving table, first write wins."""
    table = serving_copy(spark, data_dir, table_name)
    run = fresh_path(spark, "insert-stream")
    print_report("before insert stream", table.read())
    rt.run_insert_stream(_payload_source(spark, data_dir), table, f"{run}/checkpoint", f"{run}/errors")
    print_report("after insert stream", table.read())
    return table.read()


def realtime_upsert_stream(spark: SparkSession, data_dir: str, table_name: str = "serving_upsert_stream") -> DataFrame:
    """Stream landed payloads into the serving table, last write wins."""
    table = serving_copy(spark, data_dir, table_name)
    run = fresh_path(spark, "upsert-stream")
    print_report("before upsert stream", table.read())
    rt.run_upsert_stream(
        _payload_source(spark, data_dir), table, f"{run}/checkpoint", f"{run}/errors", UPSERT_LOOK_BACK_DAYS
    )
    print_report("after upsert stream", table.read())
    return table.read()


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station-hours of the payload stream, each once across overlapping polls."""
    run = fresh_path(spark, "dedupe-stream")
    hours = rt.dedupe_stream_hours(_payload_source(spark, data_dir))
    query = (
        hours.writeStream.format("parquet")
        .option("path", f"{run}/out")
        .option("checkpointLocation", f"{run}/checkpoint")
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(hours.schema).parquet(f"{run}/out")


# Result SQL (DuckDB dialect, tables as views) stating what the jobs return.

_DISTINCT_PAYLOADS_SQL = """
SELECT *, CASE WHEN time_end > time_start AND interval_s > 0
               THEN ceil((time_end - time_start) / interval_s)::BIGINT ELSE 0 END AS g
FROM hourly_payloads QUALIFY row_number() OVER (PARTITION BY batch_seq, feed, location_id) = 1
"""


def _unpack_sql(feed: str, variables: list[str], suffix: str, extra: str = "") -> str:
    values = ", ".join(
        f"CASE WHEN isnan(series[list_position(variables, '{v}')][i + 1]) THEN NULL "
        f"ELSE series[list_position(variables, '{v}')][i + 1] END AS {v}{suffix}"
        for v in variables
    )
    return f"""
SELECT batch_seq, location_id, to_timestamp(time_start + i * interval_s) AS datetime, lat, lon, {values}{extra}
FROM (SELECT *, unnest(range(g)) AS i FROM ({_DISTINCT_PAYLOADS_SQL}) WHERE feed = '{feed}' AND status = 200)
"""


WEATHER_PAYLOAD_UNPACK_SQL = _unpack_sql("weather", WEATHER_MEASURES, "")
AIR_QUALITY_PAYLOAD_UNPACK_SQL = _unpack_sql("air_quality", AIR_VARIABLES, "_cams")

POLL_FEEDS_FETCH_SQL = f"""
WITH answers AS ({_DISTINCT_PAYLOADS_SQL}),
requests AS (SELECT DISTINCT p.batch_seq, s.location_id, f.feed, s.lat, s.lon
             FROM stations s JOIN hourly_payloads p USING (location_id), (VALUES ('weather'), ('air_quality')) f(feed))
SELECT r.batch_seq, r.location_id, r.feed, r.lat, r.lon, a.status, CASE WHEN a.status = 200 THEN a.g ELSE 0 END AS hours,
       CASE WHEN a.status = 200 THEN coalesce(list_sum(list_transform(a.series, lambda s:
         len(list_filter(s[1:a.g], lambda x: x IS NOT NULL AND NOT isnan(x))))), 0)::BIGINT ELSE 0 END AS value_count
FROM requests r LEFT JOIN answers a USING (batch_seq, location_id, feed)
"""

MERGE_PARTIAL_FEEDS_SQL = f"""
SELECT coalesce(w.batch_seq, a.batch_seq) AS batch_seq, coalesce(w.location_id, a.location_id) AS location_id,
       coalesce(w.datetime, a.datetime) AS datetime, coalesce(w.lat, a.lat) AS lat, coalesce(w.lon, a.lon) AS lon,
       {", ".join("w." + v for v in WEATHER_MEASURES)}, {", ".join("a." + v + "_cams" for v in AIR_VARIABLES)}
FROM ({WEATHER_PAYLOAD_UNPACK_SQL}) w FULL JOIN ({AIR_QUALITY_PAYLOAD_UNPACK_SQL}) a
  ON w.batch_seq = a.batch_seq AND w.location_id = a.location_id AND w.datetime = a.datetime
"""

POLL_REVISION_REPORT_SQL = f"""
WITH polled AS (
  FROM (UNPIVOT ({_unpack_sql("weather", WEATHER_MEASURES, "", ", fetched_at")})
        ON {", ".join(WEATHER_MEASURES)} INTO NAME measure VALUE v)
  UNION ALL
  FROM (UNPIVOT ({_unpack_sql("air_quality", AIR_VARIABLES, "_cams", ", fetched_at")})
        ON {", ".join(AIR_MEASURES)} INTO NAME measure VALUE v)),
settled AS (SELECT location_id, datetime, measure, max(batch_seq) AS newest, max_by(v, batch_seq) AS final
            FROM polled WHERE fetched_at >= datetime GROUP BY ALL),
compared AS (SELECT measure, floor((epoch_us(fetched_at) - epoch_us(datetime)) / 3600000000)::INTEGER AS age_hours, abs(v - final) AS d
             FROM polled JOIN settled USING (location_id, datetime, measure) WHERE batch_seq < newest)
SELECT measure, age_hours, count(*) AS comparisons, avg(e) AS mae, sqrt(avg(e * e)) AS rmse
FROM (SELECT *, CASE WHEN measure = 'wind_direction_10m' THEN least(d % 360, 360 - d % 360) ELSE d END AS e FROM compared)
GROUP BY ALL
"""

PAYLOAD_ERRORS_SQL = f"""
SELECT batch_seq, location_id, feed, status, issue, missing_values, surplus_values FROM (
  SELECT batch_seq, location_id, feed, status,
         CASE WHEN status <> 200 THEN 'http_error'
              WHEN list_bool_or(list_transform(coalesce(series, []), lambda s: coalesce(len(s), 0) < g)) THEN 'short_series'
              WHEN list_bool_or(list_transform(coalesce(series, []), lambda s: coalesce(len(s), 0) > g)) THEN 'long_series'
         END AS issue,
         CASE WHEN status <> 200 THEN 0 ELSE
           coalesce(list_sum(list_transform(coalesce(series, []), lambda s: greatest(0, g - coalesce(len(s), 0)))), 0) END
           AS missing_values,
         CASE WHEN status <> 200 THEN 0 ELSE
           coalesce(list_sum(list_transform(coalesce(series, []), lambda s: greatest(0, coalesce(len(s), 0) - g))), 0) END
           AS surplus_values
  FROM ({_DISTINCT_PAYLOADS_SQL}))
WHERE issue IS NOT NULL
"""


def _stream_merge_sql(hour_window: str, last: bool) -> str:
    order = "r.arrival DESC, u.batch_seq DESC" if last else "r.arrival, u.batch_seq"
    measures = WEATHER_MEASURES + [v + "_cams" for v in AIR_VARIABLES]
    as_float = ", ".join(f"{m}::FLOAT AS {m}" for m in measures)
    units = f"""
SELECT coalesce(w.batch_seq, a.batch_seq) AS batch_seq, coalesce(w.location_id, a.location_id) AS location_id,
       coalesce(w.datetime, a.datetime) AS datetime, coalesce(w.lat, a.lat) AS lat, coalesce(w.lon, a.lon) AS lon,
       {", ".join("w." + v for v in WEATHER_MEASURES)}, {", ".join("a." + v + "_cams" for v in AIR_VARIABLES)}
FROM (SELECT * FROM ({_unpack_sql("weather", WEATHER_MEASURES, "", ", fetched_at")}) WHERE {hour_window}) w
FULL JOIN (SELECT * FROM ({_unpack_sql("air_quality", AIR_VARIABLES, "_cams", ", fetched_at")}) WHERE {hour_window}) a
  ON w.batch_seq = a.batch_seq AND w.location_id = a.location_id AND w.datetime = a.datetime
"""
    chosen = f"""
SELECT u.* FROM ({units}) u
JOIN (SELECT batch_seq, location_id, max(landed_at) AS arrival FROM ({_DISTINCT_PAYLOADS_SQL}) WHERE status = 200
      GROUP BY ALL) r ON r.batch_seq = u.batch_seq AND r.location_id = u.location_id
QUALIFY row_number() OVER (PARTITION BY u.location_id, u.datetime ORDER BY {order}) = 1
"""
    fresh = f"SELECT location_id, datetime, {as_float}, lat, lon FROM ({chosen})"
    if last:
        return f"""
WITH c AS ({fresh})
SELECT o.* FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM c WHERE c.location_id = o.location_id AND c.datetime = o.datetime)
UNION ALL SELECT * FROM c
"""
    return f"""
WITH c AS ({fresh})
SELECT * FROM observations
UNION ALL
SELECT * FROM c
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE c.location_id = o.location_id AND c.datetime = o.datetime)
"""


REALTIME_INSERT_STREAM_SQL = _stream_merge_sql("datetime <= fetched_at", last=False)
REALTIME_UPSERT_STREAM_SQL = _stream_merge_sql(
    "datetime >= date_trunc('day', fetched_at) - INTERVAL 5 DAY AND datetime <= fetched_at", last=True
)

PAGED_MEASUREMENTS_CRAWL_SQL = """
WITH p AS (SELECT * FROM measurement_pages WHERE status <> 429
           QUALIFY row_number() OVER (PARTITION BY location_id, chunk_from, chunk_to, page, status ORDER BY fetched_at) = 1),
flag AS (SELECT *, json_extract(body, '$.results') AS res,
                status <> 200 OR coalesce(json_array_length(json_extract(body, '$.results')), 0) = 0 AS stop
         FROM p),
stops AS (SELECT location_id, chunk_from, chunk_to, min(page) FILTER (WHERE stop) AS s FROM flag GROUP BY ALL)
SELECT f.location_id, f.chunk_from, f.page, (j ->> 'sensorsId')::BIGINT AS sensors_id,
       j -> 'parameter' ->> 'name' AS parameter, j -> 'parameter' ->> 'units' AS units,
       (j -> 'period' -> 'datetimeFrom' ->> 'utc')::TIMESTAMPTZ AS datetime, (j ->> 'value')::DOUBLE AS value
FROM flag f JOIN stops s USING (location_id, chunk_from, chunk_to), unnest(from_json(f.res, '["json"]')) t(j)
WHERE f.status = 200 AND (s.s IS NULL OR f.page < s.s)
"""
