"""Station catalogue: build it from listing records, filter and summarise it.

The listing service returns one record per location and poll, with optional
nested parts (coordinates, first and last seen times).  The catalogue keeps
the newest usable record of each station.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hourlake.functions.text import place_slug
from hourlake.functions.time import LOCAL_NAIVE_OFFSET, parse_instant, plus_days, utc_month_text
from hourlake.schemas import STUDY_BOX


def flatten_listing(listing: DataFrame) -> DataFrame:
    """Typed, flat fields of raw listing records; NULL-safe on nested parts.

    Times are ISO-8601 text; without an offset they are read as UTC.
    Nothing is filtered or deduplicated.
    """
    return listing.select(
        "id",
        "name",
        F.col("country.name").alias("country_name"),
        F.col("coordinates.latitude").alias("lat"),
        F.col("coordinates.longitude").alias("lon"),
        parse_instant(F.col("datetime_first.utc")).alias("first_utc"),
        parse_instant(F.col("datetime_last.utc")).alias("last_utc"),
        "listing_seq",
    )


def parse_local_first_seen(listing: DataFrame) -> DataFrame:
    """First-seen time from the local text: an offset keeps its instant,
    text without one is wall-clock time in the study area (UTC+7)."""
    return listing.select(
        "listing_seq", "id", parse_instant(F.col("datetime_first.local"), LOCAL_NAIVE_OFFSET).alias("first_local")
    )


def build_catalog(listing: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The station catalogue from listing records.

    Records without coordinates or a parseable first-seen time are dropped.
    Each id keeps its record with the largest ``listing_seq``; a missing or
    unparseable last-seen time becomes ``as_of`` and a missing name
    ``Unknown``.
    """
    flat = flatten_listing(listing).where(
        F.col("lat").isNotNull() & F.col("lon").isNotNull() & F.col("first_utc").isNotNull()
    )
    newest = flat.groupBy("id").agg(
        F.max_by(F.struct("name", "first_utc", "last_utc", "lat", "lon"), F.col("listing_seq")).alias("r")
    )
    return newest.select(
        F.col("id").alias("location_id"),
        F.coalesce(F.col("r.name"), F.lit("Unknown")).alias("name"),
        F.col("r.first_utc").alias("start_date"),
        F.coalesce(F.col("r.last_utc"), F.lit(as_of)).alias("end_date"),
        F.col("r.lat").alias("lat"),
        F.col("r.lon").alias("lon"),
    )


def active_since(listing: DataFrame, threshold: dt.datetime) -> DataFrame:
    """Listing records last seen at or after ``threshold``; records without
    a parseable last-seen time are dropped."""
    flat = flatten_listing(listing)
    return flat.where(F.col("last_utc") >= F.lit(threshold)).select("id", "listing_seq", "last_utc")


def in_box(stations: DataFrame, box: dict[str, float] = STUDY_BOX) -> DataFrame:
    """Stations inside a longitude/latitude box, edges included."""
    return stations.where(
        F.col("lon").between(box["lon_min"], box["lon_max"]) & F.col("lat").between(box["lat_min"], box["lat_max"])
    )


def clamp_window(stations: DataFrame, floor: dt.datetime) -> DataFrame:
    """Lifetimes starting no earlier than ``floor``; stations with missing
    bounds or ending before the new start are dropped."""
    start = F.greatest(F.col("start_date"), F.lit(floor))
    return (
        stations.where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
        .select("location_id", start.alias("start_date"), "end_date")
        .where(F.col("start_date") <= F.col("end_date"))
    )


def catalog_summary(stations: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Station count and the UTC month of the earliest start, capped at ``as_of``."""
    return stations.agg(
        F.count(F.lit(1)).alias("n_stations"),
        utc_month_text(F.least(F.min("start_date"), F.lit(as_of))).alias("first_month"),
    )


def probe_first_week(stations: DataFrame, readings: DataFrame, days: int = 7) -> DataFrame:
    """Whether each station's first week (start to the earlier of end and
    start + ``days``, both inclusive) holds any archive reading.

    Readings are semi-joined to the small probe windows (broadcast by the
    planner), reduced to distinct station ids, then joined back, so the
    large side is never shuffled whole.
    """
    windows = stations.select(
        F.col("location_id").alias("_sid"),
        F.col("start_date").alias("_from"),
        F.least(F.col("end_date"), plus_days(F.col("start_date"), days)).alias("_to"),
    )
    hit = (
        readings.select("location_id", "datetime")
        .join(
            windows,
            (F.col("location_id") == F.col("_sid"))
            & (F.col("datetime") >= F.col("_from"))
            & (F.col("datetime") <= F.col("_to")),
            "left_semi",
        )
        .select(F.col("location_id").alias("_hit"))
        .distinct()
    )
    return stations.select("location_id").join(hit, F.col("location_id") == F.col("_hit"), "left").select(
        "location_id", F.col("_hit").isNotNull().alias("has_data")
    )


def keep_ids(weather_stations: DataFrame, allowed_ids: DataFrame, id_col: str = "id") -> DataFrame:
    """Weather stations whose id is on an allow list (exact text match)."""
    allow = allowed_ids.select(F.col(id_col).alias("_allowed")).distinct()
    return weather_stations.join(allow, F.col("id") == F.col("_allowed"), "left_semi")


def place_labels(weather_stations: DataFrame, addresses: DataFrame) -> DataFrame:
    """A place label per weather station from its reverse-geocoded address.

    With no address row the label is the station id; otherwise the first of
    district, suburb and city (``Unknown`` when none) plus the country code
    (``un`` when missing), slugged.
    """
    addr = addresses.select(
        F.col("id").alias("_aid"),
        F.coalesce("city_district", "suburb", "city", F.lit("Unknown")).alias("_place"),
        F.coalesce("country_code", F.lit("un")).alias("_code"),
    )
    joined = weather_stations.select("id").join(addr, F.col("id") == F.col("_aid"), "left")
    return joined.select(
        "id",
        F.when(F.col("_aid").isNull(), F.col("id")).otherwise(place_slug(F.col("_place"), F.col("_code"))).alias(
            "label"
        ),
    )
