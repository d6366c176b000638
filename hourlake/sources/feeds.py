"""Asking the weather and air-quality feeds for the hours of many stations.

A request is one station, feed and time window.  Requests are rows; executors
answer them through a transport, a function from a request to its answer, so
the same job runs against live feeds, stored answers or a test's own.  A
request that fails, for whatever reason, is asked again a few times and then
recorded as it stands; no other request notices.

Answers are landed as they were received, one row each in the shape that the
payload decoder and the streams read.
"""

from __future__ import annotations

import datetime as dt
import json
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.sources.payloads import FEED_VARIABLES, PAYLOAD_ID, distinct_payloads, grid_length

#: What a request names, and what a transport answers: the status, and for 200
#: the hourly grid and one series for each variable.
REQUEST = [("batch_seq", pa.int64()), ("location_id", pa.int64()), ("lat", pa.float64()), ("lon", pa.float64()), ("feed", pa.string())]
ANSWER = [
    ("status", pa.int32()), ("time_start", pa.int64()), ("time_end", pa.int64()), ("interval_s", pa.int64()),
    ("variables", pa.list_(pa.string())), ("series", pa.list_(pa.list_(pa.float64()))),
    ("fetched_at", pa.timestamp("us", "UTC")), ("landed_at", pa.timestamp("us", "UTC")),
]
#: The same columns as a Spark schema.
LANDED = (
    "batch_seq bigint, location_id bigint, lat double, lon double, feed string, status int, time_start bigint, time_end bigint, "
    "interval_s bigint, variables array<string>, series array<array<double>>, fetched_at timestamp, landed_at timestamp"
)
#: Requests whose answers a task holds at once.
AT_ONCE = 50

#: Partition column that keeps requests without an answer out of the landed ones.
ANSWERED = "answered"

#: From a request, a dict of its row, to an answer, a dict of the fields above; None or an error if there is none.
Transport = Callable[[dict], dict | None]


def fails(answer: dict | None) -> bool:
    """Whether asking again may help: no answer, too many requests, or a fault of the server."""
    return answer is None or answer["status"] == 429 or answer["status"] >= 500


def ask(transport: Transport, request: dict, retries: int, pause_s: float) -> dict | None:
    """The answer to one request; the last one if all fail.  Pauses double from try to try."""
    answer = None
    for tries in range(retries + 1):
        if tries:
            time.sleep(pause_s * 2 ** (tries - 1))
        try:
            answer = transport(request) or answer
        except Exception as error:  # whatever a transport raises concerns this request alone
            print(f"{request['feed']} of station {request['location_id']}: {error!r}")
            continue
        if answer and not fails(answer):
            break
    return answer


def fetch(requests: DataFrame, transport: Transport, retries: int = 5, pause_s: float = 0.2) -> DataFrame:
    """One row per request in the shape of landed payloads; one without an answer has a null status.

    The requests' partitions are asked side by side, each at its own pace.
    """
    shape = pa.schema(REQUEST + ANSWER)

    def outcome(request: dict) -> dict:
        asked_at = dt.datetime.now(dt.timezone.utc)
        found = ask(transport, request, retries, pause_s) or {}
        return {**request, "fetched_at": asked_at, "landed_at": asked_at, **found}

    def answer(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, AT_ONCE):
                yield pa.RecordBatch.from_pylist([outcome(request) for request in batch.slice(at, AT_ONCE).to_pylist()], schema=shape)

    return requests.mapInArrow(answer, LANDED)


def land(fetched: DataFrame, folder: str) -> DataFrame:
    """Write the outcome of all requests once, and return what was written.

    The answers lie in the subfolder :func:`landed_folder`, from which the
    streams can read them.
    """
    fetched.withColumn(ANSWERED, F.col("status").isNotNull()).write.partitionBy(ANSWERED).mode("append").parquet(folder)
    return fetched.sparkSession.read.schema(f"{LANDED}, {ANSWERED} boolean").parquet(folder)


def landed_folder(folder: str) -> str:
    return f"{folder}/{ANSWERED}=true"


def request_log(landed: DataFrame) -> DataFrame:
    """Per request: its status, the hours of the answer's grid and how many values lie on them."""
    grid = grid_length(F.col("time_start"), F.col("time_end"), F.col("interval_s"))
    hours = F.coalesce(F.when(F.col("status") == 200, grid), F.lit(0))
    on_grid = F.flatten(F.transform(F.filter("series", lambda a: a.isNotNull()), lambda a: F.slice(a, 1, F.col("hours").cast("int"))))
    values = F.size(F.filter(on_grid, lambda x: x.isNotNull() & ~F.isnan(x)))
    return landed.withColumn("hours", hours.cast("long")).select(
        "batch_seq", "location_id", "feed", "lat", "lon", "status", "hours",
        F.when((F.col("hours") > 0) & F.col("series").isNotNull(), values).otherwise(F.lit(0)).cast("long").alias("value_count"),
    )


def with_stored_answers(requests: DataFrame, payloads: DataFrame) -> DataFrame:
    """The requests, each with the payload stored for it as ``stored``; :func:`stored_answer` replays it."""
    stored = distinct_payloads(payloads).select(*PAYLOAD_ID, F.struct(*[name for name, _ in ANSWER]).alias("stored"))
    return requests.join(stored, PAYLOAD_ID, "left")


def stored_answer(request: dict) -> dict | None:
    """A transport for requests that carry their answer."""
    return request["stored"]


@dataclass(frozen=True)
class HttpTransport:
    """Live feeds that answer ``GET`` with JSON: under ``hourly`` the list
    ``time`` in epoch seconds and a list for each variable.

    ``urls`` names the address of each feed.  Requests carry their window as
    ``window_start`` and ``window_end`` (exclusive).
    """

    urls: dict[str, str]
    timeout_s: float = 30.0

    def query(self, request: dict) -> dict[str, object]:
        last_day = request["window_end"] - dt.timedelta(microseconds=1)
        return {
            "latitude": request["lat"], "longitude": request["lon"], "hourly": ",".join(FEED_VARIABLES[request["feed"]][0]),
            "start_date": f"{request['window_start']:%Y-%m-%d}", "end_date": f"{last_day:%Y-%m-%d}", "timeformat": "unixtime", "timezone": "UTC",
        }

    def __call__(self, request: dict) -> dict:
        try:
            with urlopen(f"{self.urls[request['feed']]}?{urlencode(self.query(request))}", timeout=self.timeout_s) as response:
                return self.answer(response.status, response.read())
        except HTTPError as error:
            return {"status": error.code}

    @staticmethod
    def answer(status: int, body: bytes) -> dict:
        hourly = json.loads(body)["hourly"]
        times = hourly.pop("time")
        step = times[1] - times[0] if len(times) > 1 else 3600
        grid = {"time_start": times[0], "time_end": times[-1] + step, "interval_s": step} if times else {}
        return {"status": status, **grid, "variables": list(hourly), "series": list(hourly.values())}
