"""Asking feeds for hours through any transport."""

from __future__ import annotations

import datetime as dt
import json
import math
import tempfile

import pytest
from hourlake.sources import feeds
from hourlake.sources.payloads import decode_hours
from hourlake.streaming.realtime import payload_stream

UTC = dt.timezone.utc
START = dt.datetime(2025, 10, 12, tzinfo=UTC)


def moody(request: dict) -> dict | None:
    """Answers made up for the test: station 1 is refused, 2 breaks for one feed, 3 is silent."""
    if request["location_id"] == 1:
        return {"status": 500}
    if request["location_id"] == 2 and request["feed"] == "weather":
        raise ConnectionError("line down")
    if request["location_id"] == 3:
        return None
    start = int(request["window_start"].timestamp())
    series = [[request["lat"], math.nan, None, 4.0, 5.0], [1.0]]
    return {"status": 200, "time_start": start, "time_end": start + 4 * 3600, "interval_s": 3600, "variables": ["pm10", "rain"], "series": series}


def test_failed_requests_are_asked_again_a_few_times():
    asked = []

    def after_three(request):
        asked.append(request)
        return {"status": 200 if len(asked) > 3 else 429}

    request = {"feed": "weather", "location_id": 1}
    assert feeds.ask(after_three, request, retries=5, pause_s=0) == {"status": 200} and len(asked) == 4
    asked.clear()
    assert feeds.ask(lambda r: asked.append(r), request, retries=5, pause_s=0) is None and len(asked) == 6
    asked.clear()
    assert feeds.ask(lambda r: asked.append(r) or {"status": 400}, request, retries=5, pause_s=0) == {"status": 400} and len(asked) == 1


def test_http_answers_become_payloads():
    live = feeds.HttpTransport({"weather": "http://feeds.invalid/weather"})
    query = live.query({"feed": "weather", "lat": 1.0, "lon": 2.0, "window_start": START, "window_end": START + dt.timedelta(days=8)})
    assert (query["start_date"], query["end_date"]) == ("2025-10-12", "2025-10-19") and "rain" in query["hourly"]
    body = json.dumps({"hourly": {"time": [0, 3600, 7200], "rain": [0.1, None, 0.3]}}).encode()
    found = {"status": 200, "time_start": 0, "time_end": 10800, "interval_s": 3600, "variables": ["rain"], "series": [[0.1, None, 0.3]]}
    assert live.answer(200, body) == found
