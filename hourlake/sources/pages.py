"""Paged REST crawl of station measurements.

A request is one station and monthly window; its pages are fetched in
order until an empty page, a 404 or another error.  Rate-limited pages
(HTTP 429) are retried a bounded number of times.  The crawl itself runs on
executors with ``mapInPandas`` over the request table and lands raw pages;
decoding the landed pages is plain Spark SQL.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

REQUEST = ["location_id", "chunk_from", "chunk_to"]

_ITEM = T.StructType(
    [
        T.StructField("value", T.DoubleType()),
        T.StructField("parameter", T.StructType([T.StructField("name", T.StringType()), T.StructField("units", T.StringType())])),
        T.StructField(
            "period",
            T.StructType(
                [
                    T.StructField("datetimeFrom", T.StructType([T.StructField("utc", T.StringType())])),
                    T.StructField("datetimeTo", T.StructType([T.StructField("utc", T.StringType())])),
                ]
            ),
        ),
        T.StructField("sensorsId", T.LongType()),
    ]
)
PAGE_BODY = T.StructType(
    [
        T.StructField("meta", T.StructType([T.StructField("found", T.LongType()), T.StructField("page", T.IntegerType()), T.StructField("limit", T.IntegerType())])),
        T.StructField("results", T.ArrayType(_ITEM)),
    ]
)

LANDED_PAGE = T.StructType(
    [
        T.StructField("location_id", T.LongType()),
        T.StructField("chunk_from", T.TimestampType()),
        T.StructField("chunk_to", T.TimestampType()),
        T.StructField("page", T.IntegerType()),
        T.StructField("status", T.IntegerType()),
        T.StructField("body", T.StringType()),
        T.StructField("fetched_at", T.TimestampType()),
    ]
)

RATE_LIMITED = 429


def _taken_pages(pages: DataFrame) -> DataFrame:
    """Landed pages with a flag telling whether the crawl used them.

    Bodies are long, so they are shuffled once, by request; repeated pages
    and stop pages are found inside that partitioning."""
    parsed = (
        pages.where(F.col("status") != RATE_LIMITED)
        .repartition(*REQUEST)
        .dropDuplicates(REQUEST + ["page", "status"])
        .withColumn("_results", F.from_json("body", PAGE_BODY).getField("results"))
    )
    stops = (F.col("status") != 200) | (F.coalesce(F.size("_results"), F.lit(0)) == 0)
    first_stop = F.min(F.when(stops, F.col("page"))).over(Window.partitionBy(*REQUEST))
    return parsed.withColumn("_stop", first_stop).withColumn(
        "_taken", (F.col("status") == 200) & (F.col("_stop").isNull() | (F.col("page") < F.col("_stop")))
    )


def decode_pages(pages: DataFrame) -> DataFrame:
    """Readings from landed pages, following the crawl's stop rules.

    Per request, pages count from 1 up to (not including) the first page
    that is empty or failed; 429 retries are ignored, repeated landings of a
    page count once, later pages are ignored.
    """
    taken = _taken_pages(pages).where("_taken")
    return taken.select("location_id", "chunk_from", "page", F.explode("_results").alias("r")).select(
        "location_id",
        "chunk_from",
        "page",
        F.col("r.sensorsId").alias("sensors_id"),
        F.col("r.parameter.name").alias("parameter"),
        F.col("r.parameter.units").alias("units"),
        F.col("r.period.datetimeFrom.utc").try_cast("timestamp").alias("datetime"),
        F.col("r.value").alias("value"),
    )


def crawl_summary(pages: DataFrame) -> DataFrame:
    """Per request: pages taken and the status that ended the crawl: 429 when
    a page was rate-limited to the last, 200 when it ended on an empty page or
    ran out of landed pages."""
    status, page = F.col("status"), F.col("page")
    empty = (status == 200) & (F.coalesce(F.size(F.from_json("body", PAGE_BODY).getField("results")), F.lit(0)) <= 0)
    answers = pages.select(*REQUEST, "page", "status", empty.alias("empty")).groupBy(*REQUEST, "page").agg(
        F.coalesce(F.max(F.when(status != RATE_LIMITED, status)), F.lit(RATE_LIMITED)).alias("status"),
        F.bool_or("empty").alias("empty"),
    )
    end = F.min(F.when((status != 200) | F.col("empty"), page)).over(Window.partitionBy(*REQUEST))
    return answers.withColumn("end", end).groupBy(*REQUEST).agg(
        F.count_if(F.col("end").isNull() | (page < F.col("end"))).alias("pages_taken"),
        F.coalesce(F.max(F.when(page == F.col("end"), status)), F.lit(200)).alias("last_status"),
    )


Transport = Callable[[int, dt.datetime, dt.datetime, int], tuple[int, str]]


def crawl_pages(
    requests: DataFrame,
    transport: Transport,
    max_retries: int = 3,
    retry_pause_s: float = 10.0,
) -> DataFrame:
    """Fetch every request's pages on the executors and land them raw.

    ``transport(location_id, chunk_from, chunk_to, page)`` returns
    ``(status, body)``.  Pages are fetched in order until an empty page or
    a status other than 200, however many there are.  A 429 is retried up to ``max_retries``
    times, pausing ``retry_pause_s`` between tries; every attempt is landed
    with its status, so retries are visible.  Requests are spread over tasks
    by the planner; each task keeps its own pace.
    """

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for req in batch.itertuples(index=False):
                page, more = 1, True
                while more:
                    rows, tries = [], 0
                    while True:
                        status, body = transport(req.location_id, req.chunk_from, req.chunk_to, page)
                        rows.append((req.location_id, req.chunk_from, req.chunk_to, page, status, body, pd.Timestamp.now(tz="UTC")))
                        if status != RATE_LIMITED or tries >= max_retries:
                            break
                        tries += 1
                        time.sleep(retry_pause_s)
                    yield pd.DataFrame(rows, columns=[f.name for f in LANDED_PAGE.fields])
                    more = status == 200 and bool(json.loads(body).get("results"))
                    page += 1

    return requests.select(*REQUEST).mapInPandas(fetch, LANDED_PAGE)
