"""Serving-table jobs: queries, exports, audits and batch merges.

``observations`` is the serving table: one row per station and hour with
the eight weather measures, six modelled pollutants and coordinates.
``obs_batches`` are wide batches staged by the poller before merging.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from hourlake.operators import batches as bt
from hourlake.operators import serving as sv
from hourlake.operators.forecast import forecast_day_ahead, forecast_errors
from hourlake.operators.gaps import feed_gaps
from hourlake.operators.quality import duplicate_count as count_duplicates
from hourlake.operators.quality import print_report, quality_report
from hourlake.schemas import SERVING_COLUMNS
from hourlake.session import fresh_path
from hourlake.sinks.files import export_csv, read_export_lines
from hourlake.sinks.serving_table import ServingTable
from hourlake.sources.tables import read_table

# Station and depth of the serving queries.
SERVING_STATION = 3000000
LATEST_N = 10

# Statement of the serving read; the station is a bound parameter.
SERVING_READ_SQL = "SELECT * FROM {table} WHERE location_id = :station"


def _obs(spark, data_dir):
    return read_table(spark, data_dir, "observations")


def _batches(spark, data_dir):
    return read_table(spark, data_dir, "obs_batches")


def station_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """One station's serving rows that carry PM2.5."""
    return sv.with_pm25(_obs(spark, data_dir), SERVING_STATION)


def serving_gap_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of hours to fetch again, per station and feed."""
    return feed_gaps(_obs(spark, data_dir))


def pm25_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """PM2.5 a day ahead of each station's last eight days of hours; prints
    how far forecasts and latest values were off."""
    forecasts = forecast_day_ahead(_obs(spark, data_dir))
    print(f"PM2.5 a day ahead: {forecast_errors(forecasts).first().asDict()}")
    return forecasts


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest ten station-hours with PM2.5 for one station."""
    return sv.latest_readings(_obs(spark, data_dir), SERVING_STATION, LATEST_N)


def daily_station_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weather, pollutants and the PM2.5 peak of every station and local day."""
    return sv.daily_summary(_obs(spark, data_dir))


def latest_readings_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each station's newest ten hours with PM2.5."""
    return sv.latest_per_station(_obs(spark, data_dir), LATEST_N)


def render_local(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest readings with times shown at UTC+7."""
    return sv.render_local(sv.latest_readings(_obs(spark, data_dir), SERVING_STATION, LATEST_N))


def serving_table_read(spark: SparkSession, data_dir: str, station: int = SERVING_STATION) -> DataFrame:
    """One station's serving rows through SQL with the station bound as a
    parameter marker, never spliced into the statement text."""
    view = f"serving_{uuid.uuid4().hex[:8]}"
    _obs(spark, data_dir).createOrReplaceTempView(view)
    return spark.sql(SERVING_READ_SQL.format(table=view), args={"station": station})


def csv_export(spark: SparkSession, data_dir: str, out: str | None = None) -> DataFrame:
    """Export the serving table as CSV and return its data lines."""
    out = out or fresh_path(spark, "serving-export")
    export_csv(_obs(spark, data_dir), out)
    return read_export_lines(spark, out)


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality report of the serving table."""
    return quality_report(_obs(spark, data_dir))


def create_serving_table(spark: SparkSession, data_dir: str, table_name: str = "serving_observations") -> DataFrame:
    """Drop and recreate the empty serving table, then describe it."""
    order = [c for c in _obs(spark, data_dir).columns if c in SERVING_COLUMNS]
    table = ServingTable.create(spark, table_name, fresh_path(spark, "serving"), order)
    return table.describe()


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surplus rows per station-hour in the staged batches."""
    return count_duplicates(_batches(spark, data_dir))


def dedupe_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """The last-arrived staged row per station-hour."""
    return bt.pick_by_arrival(_batches(spark, data_dir), last=True)


def drop_future(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows without forecast hours."""
    return bt.drop_future(_batches(spark, data_dir))


def new_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged rows whose station-hour is not yet stored."""
    return bt.keys_not_stored(bt.drop_future(_batches(spark, data_dir)), _obs(spark, data_dir))


def load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts around the two batch merges."""
    return bt.load_metrics(_obs(spark, data_dir), _batches(spark, data_dir))


def serving_copy(spark: SparkSession, data_dir: str, name: str) -> ServingTable:
    table = ServingTable.create(spark, name, fresh_path(spark, "serving"))
    table.load(_obs(spark, data_dir))
    return table


def insert_if_absent(spark: SparkSession, data_dir: str, table_name: str = "serving_first_wins") -> DataFrame:
    """Merge the staged batches with first write wins; return the table."""
    table = serving_copy(spark, data_dir, table_name)
    print_report("before insert", table.read())
    inserted = table.insert_if_absent(_batches(spark, data_dir))
    print(f"insert_if_absent: {inserted} rows inserted")
    after = table.read()
    print_report("after insert", after)
    return after


def upsert_keep_last(spark: SparkSession, data_dir: str, table_name: str = "serving_last_wins") -> DataFrame:
    """Merge the staged batches with last write wins; return the table."""
    table = serving_copy(spark, data_dir, table_name)
    print_report("before upsert", table.read())
    added = table.upsert_keep_last(_batches(spark, data_dir))
    print(f"upsert_keep_last: {added} net rows added")
    after = table.read()
    print_report("after upsert", after)
    return after


# Result SQL (DuckDB dialect, tables as views, session zone UTC) stating
# what the jobs return.

_MEASURES = [
    "temperature_2m", "relative_humidity_2m", "precipitation", "rain", "wind_speed_10m", "wind_direction_10m",
    "pressure_msl", "boundary_layer_height", "pm10_cams", "pm2_5_cams", "carbon_monoxide_cams",
    "nitrogen_dioxide_cams", "sulphur_dioxide_cams", "ozone_cams",
]
_AS_FLOAT = ", ".join(f"{m}::FLOAT AS {m}" for m in _MEASURES)

STATION_FILTER_SQL = f"SELECT * FROM observations WHERE location_id = {SERVING_STATION} AND pm2_5_cams IS NOT NULL"

LATEST_READINGS_SQL = f"""
SELECT datetime, location_id, pm2_5_cams, temperature_2m, relative_humidity_2m, wind_speed_10m
FROM observations WHERE location_id = {SERVING_STATION} AND pm2_5_cams IS NOT NULL
ORDER BY datetime DESC LIMIT {LATEST_N}
"""

LATEST_READINGS_PER_STATION_SQL = f"""
SELECT location_id, rank::INTEGER AS rank, datetime, pm2_5_cams, temperature_2m, relative_humidity_2m, wind_speed_10m
FROM (SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY datetime DESC) AS rank
      FROM observations WHERE pm2_5_cams IS NOT NULL)
WHERE rank <= {LATEST_N}
"""

RENDER_LOCAL_SQL = f"""
SELECT strftime(datetime + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') AS datetime_local, location_id, pm2_5_cams,
       temperature_2m, relative_humidity_2m, wind_speed_10m
FROM ({LATEST_READINGS_SQL})
"""

SERVING_TABLE_READ_SQL = f"SELECT * FROM observations WHERE location_id = {SERVING_STATION}"

_EXPORT_FIELDS = (
    ["strftime(datetime + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') || '+07:00'"]
    + [f"coalesce(printf('%.6f', {m}::DOUBLE), '')" for m in _MEASURES[8:]]
    + ["location_id::VARCHAR"]
    + [f"coalesce(printf('%.6f', {m}::DOUBLE), '')" for m in _MEASURES[:8]]
    + ["coalesce(printf('%.6f', lat), '')", "coalesce(printf('%.6f', lon), '')"]
)

CSV_EXPORT_SQL = f"""
SELECT location_id, strftime(datetime + INTERVAL 7 HOUR, '%Y-%m-%d %H:%M:%S') || '+07:00' AS datetime_text,
       concat_ws(',', {", ".join(_EXPORT_FIELDS)}) AS line
FROM observations
"""

_QUALITY_COLUMNS = ["location_id", "datetime"] + _MEASURES + ["lat", "lon"]

DATA_QUALITY_REPORT_SQL = (
    "WITH t AS (SELECT count(*) AS row_count, count(DISTINCT location_id) AS station_count, "
    "min(datetime) AS first_time, max(datetime) AS last_time, "
    "count(*) - count(DISTINCT (location_id, datetime)) AS duplicate_keys, "
    + ", ".join(f"count(*) FILTER (WHERE {c} IS NULL) AS n_{c}" for c in _QUALITY_COLUMNS)
    + " FROM observations)\n"
    + "\nUNION ALL\n".join(
        f"SELECT '{c}' AS column_name, round_even(100.0 * n_{c} / nullif(row_count, 0), 2) AS missing_pct, row_count, "
        f"18::INTEGER AS column_count, station_count, first_time, last_time, duplicate_keys FROM t"
        for c in _QUALITY_COLUMNS
    )
)

DUPLICATE_COUNT_SQL = """
SELECT count(*) AS rows, count(DISTINCT (location_id, datetime)) AS distinct_keys,
       count(*) - count(DISTINCT (location_id, datetime)) AS duplicate_rows
FROM obs_batches
"""

DEDUPE_BY_ARRIVAL_SQL = """
SELECT * FROM obs_batches
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY batch_seq DESC, row_seq DESC) = 1
"""

DROP_FUTURE_SQL = """
SELECT * FROM obs_batches WHERE datetime <= polled_at QUALIFY row_number() OVER (PARTITION BY row_seq) = 1
"""

NEW_KEYS_SQL = f"""
SELECT b.* FROM ({DROP_FUTURE_SQL}) b
WHERE NOT EXISTS (SELECT 1 FROM observations o WHERE o.location_id = b.location_id AND o.datetime = b.datetime)
"""

LOAD_METRICS_SQL = f"""
WITH usable AS ({DROP_FUTURE_SQL}),
keys AS (SELECT DISTINCT location_id, datetime FROM usable),
flagged AS (SELECT k.*, EXISTS (SELECT 1 FROM observations o WHERE o.location_id = k.location_id
                                AND o.datetime = k.datetime) AS stored FROM keys k)
SELECT (SELECT count(*) FROM observations) AS stored_rows, (SELECT count(*) FROM usable) AS batch_rows,
       (SELECT count(*) FROM keys) AS batch_keys, (SELECT count(*) FROM flagged WHERE NOT stored) AS inserted_rows,
       (SELECT count(*) FROM flagged WHERE stored) AS replaced_rows
"""

INSERT_IF_ABSENT_SQL = f"""
SELECT * FROM observations
UNION ALL
SELECT location_id, datetime, {_AS_FLOAT}, lat, lon
FROM ({NEW_KEYS_SQL})
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY batch_seq, row_seq) = 1
"""

UPSERT_KEEP_LAST_SQL = f"""
WITH last AS (SELECT * FROM ({DROP_FUTURE_SQL})
              QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY batch_seq DESC, row_seq DESC) = 1)
SELECT o.* FROM observations o
WHERE NOT EXISTS (SELECT 1 FROM last l WHERE l.location_id = o.location_id AND l.datetime = o.datetime)
UNION ALL
SELECT location_id, datetime, {_AS_FLOAT}, lat, lon FROM last
"""

SERVING_GAP_PLAN_SQL = """
WITH filled AS (
  SELECT location_id, date_trunc('hour', datetime) AS hour, unnest(['weather', 'air_quality']) AS feed,
         unnest([len(list_filter([temperature_2m, relative_humidity_2m, precipitation, rain, wind_speed_10m, wind_direction_10m,
                                  pressure_msl, boundary_layer_height], lambda x: x IS NOT NULL AND NOT isnan(x))),
                 len(list_filter([pm10_cams, pm2_5_cams, carbon_monoxide_cams, nitrogen_dioxide_cams, sulphur_dioxide_cams,
                                  ozone_cams], lambda x: x IS NOT NULL AND NOT isnan(x)))]) AS n
  FROM observations),
spine AS (
  SELECT location_id, feed, unnest(generate_series(min(hour), max(hour), INTERVAL 1 HOUR)) AS hour FROM filled GROUP BY location_id, feed),
missing AS (
  SELECT *, hour - row_number() OVER (PARTITION BY location_id, feed ORDER BY hour) * INTERVAL 1 HOUR AS run
  FROM spine s WHERE NOT EXISTS (
    FROM filled f WHERE f.location_id = s.location_id AND f.feed = s.feed AND f.hour = s.hour AND f.n > 0))
SELECT location_id, feed, min(hour) AS gap_from, max(hour) AS gap_to, count(*) AS hours
FROM missing GROUP BY location_id, feed, run
"""

_SUMMED = ("precipitation", "rain")
DAILY_STATION_SUMMARY_SQL = f"""
WITH v AS (SELECT location_id, (datetime AT TIME ZONE 'UTC' + INTERVAL 7 HOUR)::DATE AS day,
                  {", ".join(f"CASE WHEN NOT isnan({m}) THEN {m}::DOUBLE END AS {m}" for m in _MEASURES)} FROM observations),
w AS (SELECT *, cos(radians(wind_direction_10m)) AS north, sin(radians(wind_direction_10m)) AS east FROM v)
SELECT location_id, day, count(*) AS hours, count(pm2_5_cams) AS pm2_5_hours, max(pm2_5_cams) AS pm2_5_max,
       {", ".join(
           "CASE WHEN sqrt(sum(north) ** 2 + sum(east) ** 2) >= 0.001 THEN "
           "round((degrees(atan2(sum(east), sum(north))) + 360) % 360, 1) % 360 END AS wind_direction_10m" if m == "wind_direction_10m"
           else f"{'sum' if m in _SUMMED else 'avg'}({m}) AS {m}" for m in _MEASURES)}
FROM w GROUP BY location_id, day
"""
