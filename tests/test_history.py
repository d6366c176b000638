"""The history merge and its audits over small station files made up for the tests."""

from __future__ import annotations

import datetime as dt

import pytest

from hourlake.operators import stations

CATALOG = "location_id bigint, start_date timestamp, end_date timestamp, lat double, lon double"


def hour(h: int) -> dt.datetime:
    return dt.datetime(2024, 5, 1, h, tzinfo=dt.timezone.utc)


def write_file(path, columns: list[str], rows: dict[int, str]) -> None:
    """Rows of an hour and one value for all measures; an empty value is missing."""
    lines = [",".join(["datetime", *columns])]
    lines += [",".join([f"2024-05-01 {h:02}:00:00+00:00", *[value] * len(columns)]) for h, value in rows.items()]
    path.write_text("\n".join(lines) + "\n")


@pytest.fixture
def catalog(spark):
    return spark.createDataFrame([(7, hour(0), hour(5), 21.0, 105.8), (8, hour(0), hour(5), 21.1, 105.9), (6, hour(0), hour(5), 20.9, 105.7)], CATALOG)


def test_places_without_an_address_keep_their_id(spark):
    places = spark.createDataFrame([("A1",), ("B2",), ("C3",)], "id string")
    addresses = spark.createDataFrame(
        [("A1", None, "Sơn Mai", "Town", "vn"), ("B2", None, None, None, None)],
        "id string, city_district string, suburb string, city string, country_code string",
    )
    assert {r["id"]: r["label"] for r in stations.place_labels(places, addresses).collect()} == {"A1": "sơn_mai_vn", "B2": "unknown_un", "C3": "C3"}
