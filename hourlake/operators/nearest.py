"""Nearest weather stations for catalogued stations.

Distance is the haversine great-circle distance.  Instead of comparing every
station with every candidate, both sides are placed on latitude/longitude
grids, so the work is an equi-join on cell ids.

For all neighbours within a radius the cells are as tall as the radius, and
the work grows with the number of neighbours found.  For the nearest one, each
station uses cells as small as the candidates around it allow: where many lie
close together it looks only at the few next to it.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hourlake.functions.geo import KM_PER_DEGREE, haversine_km

# The finest grid of the search for the nearest: its cells are some 40 metres wide.
FINEST_LEVEL = 20


def _cells(radius_km: float) -> tuple[float, int, int]:
    cell = min(radius_km / KM_PER_DEGREE, 180.0)
    return cell, int(math.ceil(180.0 / cell)) + 1, int(math.ceil(360.0 / cell))


def pairs_within(points: DataFrame, candidates: DataFrame, radius_km: float) -> DataFrame:
    """All (point, candidate) pairs at most ``radius_km`` apart.

    ``points`` has ``pid, plat, plon`` and ``candidates`` has ``cid, clat,
    clon`` (degrees, non-NULL).  Returns ``pid, cid, distance_km``.
    """
    cell, n_lat, n_lon = _cells(radius_km)
    cand = candidates.select(
        "cid",
        "clat",
        "clon",
        F.floor((F.col("clat") + 90.0) / cell).cast("int").alias("lat_cell"),
        F.pmod(F.floor((F.col("clon") + 180.0) / cell).cast("int"), F.lit(n_lon)).alias("lon_cell"),
    )
    home_lat = F.floor((F.col("plat") + 90.0) / cell).cast("int")
    home_lon = F.floor((F.col("plon") + 180.0) / cell).cast("int")
    # Widest latitude the radius reaches from the point sets how many
    # longitude cells a radius spans there.
    reach = F.least(F.lit(89.999), F.abs(F.col("plat")) + F.lit(cell))
    span = F.ceil(F.lit(radius_km) / (F.lit(KM_PER_DEGREE) * F.cos(F.radians(reach))) / F.lit(cell)).cast("int") + 1
    all_lon = F.sequence(F.lit(0), F.lit(n_lon - 1))
    near_lon = F.transform(F.sequence(-span, span), lambda d: F.pmod(home_lon + d, F.lit(n_lon)))
    lon_cells = F.when(span * 2 + 1 >= n_lon, all_lon).otherwise(near_lon)
    probe = (
        points.select("pid", "plat", "plon", home_lat.alias("_home_lat"), lon_cells.alias("_lon_cells"))
        .withColumn("lat_cell", F.explode(F.sequence(F.col("_home_lat") - 1, F.col("_home_lat") + 1)))
        .where(F.col("lat_cell").between(0, n_lat))
        .withColumn("lon_cell", F.explode(F.array_distinct("_lon_cells")))
        .drop("_home_lat", "_lon_cells")
    )
    return (
        probe.join(cand, ["lat_cell", "lon_cell"])
        .select("pid", "cid", haversine_km(F.col("plat"), F.col("plon"), F.col("clat"), F.col("clon")).alias("distance_km"))
        .where(F.col("distance_km") <= F.lit(radius_km))
    )


def _cells_at(lat: str, lon: str, level: Column) -> dict[str, Column]:
    """The cell of a place on the grid whose cells are 360 / 2**level degrees wide."""
    size = F.lit(360.0) / F.pow(F.lit(2.0), level)
    around = F.pow(F.lit(2.0), level).cast("long")
    return {
        "lat_cell": F.floor((F.col(lat) + 90.0) / size),
        "lon_cell": F.pmod(F.floor((F.col(lon) + 180.0) / size), around),
    }


def nearby_pairs(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Pairs (pid, cid, distance_km) among which each point has its nearest candidate.

    One candidate from each cell that a point lies in, on grids from coarse to
    fine, gives a distance within which the nearest must be.  The point then
    meets the candidates in the cells around it, on the finest grid whose
    cells are as wide as that distance.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(FINEST_LEVEL))).alias("level")
    places = candidates.groupBy("clat", "clon").agg(F.min("cid").alias("cid"))  # of equal places the smallest id counts
    placed = places.select("*", levels).withColumns(_cells_at("clat", "clon", F.col("level")))
    cell = ["level", "lat_cell", "lon_cell"]
    one_each = placed.groupBy(*cell).agg(F.min(F.struct("clat", "clon")).alias("one"))
    distance = haversine_km(F.col("plat"), F.col("plon"), F.col("one.clat"), F.col("one.clon"))
    bound = (
        points.select("pid", "plat", "plon", levels).withColumns(_cells_at("plat", "plon", F.col("level")))
        .join(one_each, cell)
        .groupBy("pid", "plat", "plon")
        .agg((F.min(distance) * 1.000001 + 0.000001).alias("within_km"))
    )
    # Towards the poles a distance spans more degrees of longitude.
    widest = F.abs("plat") + F.col("within_km") / KM_PER_DEGREE
    cells_round = F.lit(360.0 * KM_PER_DEGREE) * F.cos(F.radians(widest)) / F.col("within_km")
    level = F.when((widest >= 90.0) | (cells_round < 1), 0).otherwise(F.least(F.floor(F.log2(cells_round)), F.lit(FINEST_LEVEL)))
    around = F.pow(F.lit(2.0), F.col("level")).cast("long")
    near = F.array(*map(F.lit, (-1, 0, 1)))
    probe = (
        bound.withColumn("level", level.cast("int")).withColumns(_cells_at("plat", "plon", F.col("level")))
        .withColumn("lon_cell", F.explode(F.array_distinct(F.transform(near, lambda d: F.pmod(F.col("lon_cell") + d, around)))))
        .withColumn("lat_cell", F.explode(F.transform(near, lambda d: F.col("lat_cell") + d)))
    )
    return probe.join(placed, cell).select(
        "pid", "cid", haversine_km(F.col("plat"), F.col("plon"), F.col("clat"), F.col("clon")).alias("distance_km")
    )


def nearest_any(points: DataFrame, candidates: DataFrame) -> DataFrame:
    """Closest candidate per point with no distance limit (ties: smaller candidate id)."""
    best = nearby_pairs(points, candidates).groupBy("pid").agg(F.min(F.struct("distance_km", "cid")).alias("b"))
    return best.select("pid", F.col("b.cid").alias("cid"), F.col("b.distance_km").alias("distance_km"))


def nearest_within(points: DataFrame, candidates: DataFrame, radius_km: float) -> DataFrame:
    """Closest candidate per point if it lies within ``radius_km``; points without one get no row."""
    return nearest_any(points, candidates).where(F.col("distance_km") <= radius_km)


def ranked_within(points: DataFrame, candidates: DataFrame, radius_km: float) -> DataFrame:
    """Every pair within ``radius_km``, ranked per point by distance then id."""
    order = Window.partitionBy("pid").orderBy("distance_km", "cid")
    return pairs_within(points, candidates, radius_km).withColumn("rank", F.row_number().over(order))


def station_points(stations: DataFrame) -> DataFrame:
    return stations.where(F.col("lat").isNotNull() & F.col("lon").isNotNull()).select(
        F.col("location_id").alias("pid"), F.col("lat").alias("plat"), F.col("lon").alias("plon")
    )


def weather_candidates(weather_stations: DataFrame) -> DataFrame:
    return weather_stations.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("id").alias("cid"), F.col("latitude").alias("clat"), F.col("longitude").alias("clon")
    )
