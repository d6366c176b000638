"""Readers over real files: archive folders and the paged crawler."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

from hourlake.functions.columns import widen_numerics
from hourlake.sources.pages import crawl_pages, crawl_summary, decode_pages

UTC = dt.timezone.utc


def test_crawler_retries_rate_limits_a_bounded_number_of_times(spark):
    # Pages made up for the test: request 1 has two pages then an empty one,
    # request 2 is rate-limited on every try.
    def transport(location_id, chunk_from, chunk_to, page):
        if location_id == 2:
            return 429, '{"detail":"Too Many Requests"}'
        if page <= 2:
            item = {"value": float(page), "parameter": {"name": "pm25", "units": "µg/m³"},
                    "period": {"datetimeFrom": {"utc": f"2025-01-01T0{page}:00:00Z"}, "datetimeTo": {"utc": "2025-01-01T09:00:00Z"}},
                    "sensorsId": 7}
            return 200, json.dumps({"meta": {"page": page}, "results": [item]})
        return 200, '{"meta":{"page":3},"results":[]}'

    start, end = dt.datetime(2025, 1, 1, tzinfo=UTC), dt.datetime(2025, 2, 1, tzinfo=UTC)
    requests = spark.createDataFrame([(1, start, end), (2, start, end)], "location_id long, chunk_from timestamp, chunk_to timestamp")
    landed = crawl_pages(requests, transport, max_retries=2, retry_pause_s=0.0).cache()
    statuses = sorted((r.location_id, r.page, r.status) for r in landed.collect())
    assert statuses == [(1, 1, 200), (1, 2, 200), (1, 3, 200), (2, 1, 429), (2, 1, 429), (2, 1, 429)]
    values = sorted(r.value for r in decode_pages(landed).collect())
    assert values == [1.0, 2.0]
    ends = sorted((r.location_id, r.pages_taken, r.last_status) for r in crawl_summary(landed).collect())
    assert ends == [(1, 2, 200), (2, 0, 429)]


def test_widen_numerics_keeps_ids_integral(spark):
    df = spark.createDataFrame([(2539, 1, 2.5, "x")], "location_id long, n int, v float, s string")
    out = widen_numerics(df)
    assert [f.dataType.simpleString() for f in out.schema.fields] == ["bigint", "double", "double", "string"]
