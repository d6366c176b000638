"""Repair of the serving table: hours that a feed left out are filled from
landed history and later polls."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hourlake.operators.gaps import FEED_MEASURES, gap_repairs
from hourlake.plans.history import HISTORICAL_MERGE_SQL, merged
from hourlake.plans.polls import AIR_QUALITY_PAYLOAD_UNPACK_SQL, WEATHER_PAYLOAD_UNPACK_SQL
from hourlake.plans.serving import serving_copy
from hourlake.schemas import AIR_MEASURES, SERVING_COLUMNS, WEATHER_MEASURES
from hourlake.session import fresh_path
from hourlake.sinks.serving_table import ServingTable
from hourlake.sources.payloads import decode_hours, distinct_payloads
from hourlake.sources.tables import read_table

# Rank of landed history among answers: before any poll.
HISTORY_RANK = 2**63 - 1


def landed_answers(history: DataFrame, payloads: DataFrame) -> DataFrame:
    """All hours that history and polls have values for, by ``rank``: history
    first, then the newest poll.  Hours after a poll was asked are forecasts and
    left out."""
    unique = distinct_payloads(payloads)
    polled = [
        decode_hours(unique, feed, ["fetched_at"]).where(F.col("datetime") <= F.col("fetched_at")).withColumnRenamed("batch_seq", "rank")
        for feed in FEED_MEASURES
    ]
    ranked = history.withColumn("rank", F.lit(HISTORY_RANK))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), polled, ranked)


def repair(table: ServingTable, answers: DataFrame, stations: DataFrame) -> dict[str, int]:
    """Fill the table's gaps; returns the hours filled per feed.

    The repairs are written to a folder of their own before the table changes,
    so they are worked out once and can be looked up later.
    """
    path = fresh_path(table.spark, "repairs")
    gap_repairs(table.read(), answers, stations).write.parquet(path)
    repairs = table.spark.read.parquet(path)
    filled = repairs.agg(*[F.count_if(f"{feed}_filled").alias(feed) for feed in FEED_MEASURES]).first().asDict()
    table.merge(repairs, replaces=F.lit(True))
    return filled


def serving_gap_repair(spark: SparkSession, data_dir: str, table_name: str = "serving_repaired") -> DataFrame:
    """Repair a serving table loaded from the stored hours; return the table."""
    table = serving_copy(spark, data_dir, table_name)
    answers = landed_answers(merged(spark, data_dir), read_table(spark, data_dir, "hourly_payloads"))
    filled = repair(table, answers, read_table(spark, data_dir, "stations"))
    print(f"serving table: hours filled {filled}")
    return table.read()


# Result SQL (DuckDB dialect, tables as views) stating what the repair returns.


def _has(measures: list[str]) -> str:
    return "(" + " OR ".join(f"({m} IS NOT NULL AND NOT isnan({m}))" for m in measures) + ")"


def _answers_sql(feed: str, measures: list[str], polled: str) -> str:
    columns = ", ".join(measures)
    values = ", ".join(f"(CASE WHEN NOT isnan({m}) THEN {m} END)::FLOAT AS {m}" for m in measures)
    return f"""
SELECT location_id, datetime, {values} FROM (
  SELECT location_id, datetime, {columns}, NULL AS batch_seq FROM ({HISTORICAL_MERGE_SQL})
  UNION ALL
  SELECT location_id, datetime, {columns}, batch_seq FROM ({polled})
  JOIN (SELECT DISTINCT batch_seq, location_id, fetched_at FROM hourly_payloads WHERE feed = '{feed}' AND status = 200)
  USING (batch_seq, location_id) WHERE datetime <= fetched_at)
WHERE {_has(measures)}
QUALIFY row_number() OVER (PARTITION BY location_id, datetime ORDER BY batch_seq DESC NULLS FIRST) = 1
"""


def _chosen(measures: list[str], answer: str) -> str:
    return ", ".join(f"CASE WHEN has_{answer} OR {answer}.location_id IS NULL THEN o.{m} ELSE {answer}.{m} END AS {m}" for m in measures)


SERVING_GAP_REPAIR_SQL = f"""
WITH w AS ({_answers_sql("weather", WEATHER_MEASURES, WEATHER_PAYLOAD_UNPACK_SQL)}),
a AS ({_answers_sql("air_quality", AIR_MEASURES, AIR_QUALITY_PAYLOAD_UNPACK_SQL)}),
spans AS (SELECT location_id, min(datetime) AS first, max(datetime) AS last FROM observations GROUP BY ALL),
new AS (SELECT location_id, datetime FROM w UNION SELECT location_id, datetime FROM a),
o AS (SELECT *, {_has(WEATHER_MEASURES)} AS has_w, {_has(AIR_MEASURES)} AS has_a FROM observations
      UNION ALL BY NAME
      SELECT n.location_id, n.datetime, s.lat, s.lon, false AS has_w, false AS has_a
      FROM new n JOIN spans p ON p.location_id = n.location_id AND n.datetime BETWEEN p.first AND p.last
      LEFT JOIN stations s ON s.location_id = n.location_id
      WHERE NOT EXISTS (SELECT 1 FROM observations b WHERE b.location_id = n.location_id AND b.datetime = n.datetime))
SELECT {", ".join(SERVING_COLUMNS)} FROM (
  SELECT o.location_id, o.datetime, {_chosen(WEATHER_MEASURES, "w")}, {_chosen(AIR_MEASURES, "a")}, o.lat, o.lon
  FROM o LEFT JOIN w ON w.location_id = o.location_id AND w.datetime = o.datetime
  LEFT JOIN a ON a.location_id = o.location_id AND a.datetime = o.datetime)
"""
