"""Station catalogue jobs: listing records, catalogue, request plans, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators import history as hist
from hourlake.operators import planning as plan
from hourlake.operators import stations as st
from hourlake.schemas import STATIONS_SCHEMA
from hourlake.session import fresh_path
from hourlake.sinks.files import write_csv
from hourlake.sources.files import read_csv
from hourlake.sources.tables import read_table

UTC = dt.timezone.utc

# Run time the catalogue jobs treat as "now".
CATALOG_AS_OF = dt.datetime(2025, 10, 20, tzinfo=UTC)
# Stations last seen before this are inactive.
ACTIVE_SINCE = dt.datetime(2023, 1, 1, tzinfo=UTC)
# Earliest hour the history downloads ask for.
HISTORY_FLOOR = dt.datetime(2022, 1, 1, tzinfo=UTC)
# Run time of the planned poll.
POLL_AS_OF = dt.datetime(2025, 10, 19, 6, 0, tzinfo=UTC)


def _listing(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_listing")


def _stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "stations")


def location_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw listing records flattened into typed fields."""
    return st.flatten_listing(_listing(spark, data_dir))


def local_time_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-seen times parsed from the local text of each listing record."""
    return st.parse_local_first_seen(_listing(spark, data_dir))


def station_catalog_build(spark: SparkSession, data_dir: str, as_of: dt.datetime = CATALOG_AS_OF) -> DataFrame:
    """Build the catalogue, write it as a BOM-prefixed CSV and read it back."""
    catalog = st.build_catalog(_listing(spark, data_dir), as_of)
    out = fresh_path(spark, "stations-csv")
    write_csv(catalog, out)
    return read_csv(spark, out, STATIONS_SCHEMA)


def active_since(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing records of stations last seen since 2023."""
    return st.active_since(_listing(spark, data_dir), ACTIVE_SINCE)


def bbox_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogued stations inside the study bounding box."""
    return st.in_box(_stations(spark, data_dir))


def clamp_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lifetimes clamped to start no earlier than 2022."""
    return st.clamp_window(_stations(spark, data_dir), HISTORY_FLOOR)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Station count and first month of the catalogue."""
    return st.catalog_summary(_stations(spark, data_dir), CATALOG_AS_OF)


def month_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calendar-month request windows tiling each lifetime."""
    return plan.month_chunks(_stations(spark, data_dir))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """First day of each month a lifetime touches."""
    return plan.month_spine(_stations(spark, data_dir))


def semester_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Twelve months of each year a lifetime touches, by half-year."""
    return plan.semester_spine(_stations(spark, data_dir))


def poll_request_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Requests of one poll: each station and feed, past week plus today."""
    return plan.poll_plan(_stations(spark, data_dir), POLL_AS_OF)


def history_download_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """History requests per station and feed, flagged pending until landed."""
    return hist.download_plan(
        _stations(spark, data_dir),
        read_table(spark, data_dir, "aq_history"),
        read_table(spark, data_dir, "weather_history"),
        HISTORY_FLOOR,
    )


def coverage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed files, rows and span per source and catalogued station."""
    return hist.coverage_audit(
        _stations(spark, data_dir), read_table(spark, data_dir, "aq_history"), read_table(spark, data_dir, "weather_history")
    )


# Result SQL (DuckDB dialect, tables as views, session zone UTC) stating
# what the jobs return.

_HAS_OFFSET_SQL = r"'[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]*)?)?\s*([zZ]|[+-][0-9]{2}(:?[0-9]{2})?)$'"


def _instant_sql(text: str, naive_offset: str = "Z") -> str:
    return (
        f"CASE WHEN regexp_matches(trim({text}), {_HAS_OFFSET_SQL}) THEN TRY_CAST(trim({text}) AS TIMESTAMPTZ) "
        f"ELSE TRY_CAST(trim({text}) || '{naive_offset}' AS TIMESTAMPTZ) END"
    )


LOCATION_SCAN_SQL = f"""
SELECT id, name, country.name AS country_name, coordinates.latitude AS lat, coordinates.longitude AS lon,
       {_instant_sql("datetime_first.utc")} AS first_utc, {_instant_sql("datetime_last.utc")} AS last_utc, listing_seq
FROM station_listing
"""

LOCAL_TIME_PARSE_SQL = f"""
SELECT listing_seq, id, {_instant_sql("datetime_first.local", "+07:00")} AS first_local FROM station_listing
"""

STATION_CATALOG_BUILD_SQL = f"""
SELECT id AS location_id, coalesce(arg_max(name, listing_seq), 'Unknown') AS name,
       arg_max(first_utc, listing_seq) AS start_date,
       coalesce(arg_max(last_utc, listing_seq), TIMESTAMPTZ '2025-10-20 00:00:00+00') AS end_date,
       arg_max(lat, listing_seq) AS lat, arg_max(lon, listing_seq) AS lon
FROM ({LOCATION_SCAN_SQL})
WHERE lat IS NOT NULL AND lon IS NOT NULL AND first_utc IS NOT NULL
GROUP BY id
"""

ACTIVE_SINCE_SQL = f"""
SELECT id, listing_seq, last_utc FROM ({LOCATION_SCAN_SQL})
WHERE last_utc >= TIMESTAMPTZ '2023-01-01 00:00:00+00'
"""

BBOX_FILTER_SQL = "SELECT * FROM stations WHERE lon BETWEEN 105.7 AND 106.0 AND lat BETWEEN 20.9 AND 21.2"

CLAMP_WINDOW_SQL = """
SELECT location_id, greatest(start_date, TIMESTAMPTZ '2022-01-01 00:00:00+00') AS start_date, end_date
FROM stations
WHERE start_date IS NOT NULL AND end_date IS NOT NULL
  AND greatest(start_date, TIMESTAMPTZ '2022-01-01 00:00:00+00') <= end_date
"""

CATALOG_SUMMARY_SQL = """
SELECT count(*) AS n_stations,
       strftime(least(coalesce(min(start_date), TIMESTAMPTZ '2025-10-20 00:00:00+00'),
                      TIMESTAMPTZ '2025-10-20 00:00:00+00'), '%Y-%m') AS first_month
FROM stations
"""

MONTH_SPINE_SQL = """
SELECT location_id, m::DATE AS month_start
FROM (SELECT location_id, unnest(generate_series(date_trunc('month', start_date), date_trunc('month', end_date),
                                                 INTERVAL 1 MONTH)) AS m
      FROM stations WHERE start_date <= end_date)
"""

MONTH_CHUNKS_SQL = """
WITH cuts AS (
  SELECT location_id, start_date, end_date, c
  FROM (SELECT location_id, start_date, end_date,
               unnest(generate_series(date_trunc('month', start_date) + INTERVAL 1 MONTH,
                                      date_trunc('month', end_date), INTERVAL 1 MONTH)) AS c
        FROM stations WHERE start_date <= end_date)
  WHERE c < end_date),
bounds AS (
  SELECT location_id, start_date AS b FROM stations WHERE start_date <= end_date
  UNION ALL SELECT location_id, c FROM cuts
  UNION ALL SELECT location_id, end_date FROM stations WHERE start_date <= end_date),
ordered AS (
  SELECT location_id, b, row_number() OVER (PARTITION BY location_id ORDER BY b) AS i,
         lead(b) OVER (PARTITION BY location_id ORDER BY b) AS nxt
  FROM bounds)
SELECT location_id, i::INTEGER AS chunk_no, b AS chunk_from, nxt AS chunk_to FROM ordered WHERE nxt IS NOT NULL
"""

SEMESTER_SPINE_SQL = """
SELECT location_id, y::INTEGER AS year, CASE WHEN m <= 6 THEN 'H1' ELSE 'H2' END AS semester, m::INTEGER AS month
FROM (SELECT location_id, unnest(generate_series(year(start_date), year(end_date))) AS y FROM stations
      WHERE start_date <= end_date), range(1, 13) t(m)
"""

POLL_REQUEST_PLAN_SQL = """
SELECT location_id, feed, lat, lon, TIMESTAMPTZ '2025-10-12 00:00:00+00' AS window_start,
       TIMESTAMPTZ '2025-10-20 00:00:00+00' AS window_end
FROM stations, (VALUES ('weather'), ('air_quality')) f(feed)
"""

_LANDED_SQL = """
SELECT 'air_quality' AS feed, regexp_extract(file_name, '^air_quality_cams_([0-9]+)\\.csv$', 1)::BIGINT AS location_id,
       file_name, datetime FROM aq_history WHERE regexp_matches(file_name, '^air_quality_cams_[0-9]+\\.csv$')
UNION ALL
SELECT 'weather', regexp_extract(file_name, '^weather_meteo_([0-9]+)\\.csv$', 1)::BIGINT, file_name, datetime
FROM weather_history WHERE regexp_matches(file_name, '^weather_meteo_[0-9]+\\.csv$')
"""

HISTORY_DOWNLOAD_PLAN_SQL = f"""
WITH extent AS (SELECT feed, location_id, min(datetime) AS f, max(datetime) AS l FROM ({_LANDED_SQL}) GROUP BY ALL),
req AS (SELECT location_id, feed, greatest(start_date, TIMESTAMPTZ '2022-01-01 00:00:00+00')::DATE AS start_date,
               end_date::DATE AS end_date, lat, lon
        FROM stations, (VALUES ('weather'), ('air_quality')) t(feed))
SELECT r.location_id, r.feed, r.start_date, r.end_date, r.lat, r.lon,
       NOT coalesce(e.f <= r.start_date::TIMESTAMPTZ AND e.l >= r.end_date::TIMESTAMPTZ + INTERVAL 23 HOUR, false) AS pending
FROM req r LEFT JOIN extent e ON e.location_id = r.location_id AND e.feed = r.feed
WHERE r.start_date <= r.end_date
"""

COVERAGE_AUDIT_SQL = f"""
WITH extent AS (SELECT feed, location_id, count(DISTINCT file_name) AS files, count(*) AS n,
                       min(datetime) AS f, max(datetime) AS l
                FROM ({_LANDED_SQL}) GROUP BY ALL)
SELECT t.feed AS source, s.location_id, coalesce(e.files, 0) AS files, coalesce(e.n, 0) AS rows,
       e.f AS first_time, e.l AS last_time, coalesce(e.n, 0) > 0 AS has_data
FROM stations s CROSS JOIN (VALUES ('weather'), ('air_quality')) t(feed)
LEFT JOIN extent e ON e.location_id = s.location_id AND e.feed = t.feed
"""
