"""Rides known by coordinates placed into the taxi zone whose point is nearest.

Points on the globe are turned into points of a unit sphere in space, which a grid of cubes divides without seams at the
poles or the date line. For every cube near a zone the index lists the zones that can be nearest to a place in it. A ride
looks its cube up and compares the few zones listed there, so rides are never sorted or paired with all zones.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.features import EARTH_RADIUS_MILES, haversine_miles

#: Cubes along the greatest distance at which a ride is placed.
CUBES_PER_REACH = 8
#: Allowance for rounding, far above that of doubles and far below a cube's side.
SLACK = 1e-9


def _cube_side(max_miles: float) -> float:
    """A cube's side, from the straight line between two points ``max_miles`` apart on the unit sphere."""
    return 2 * math.sin(min(max_miles / EARTH_RADIUS_MILES, math.pi) / 2) / CUBES_PER_REACH


def on_sphere(latitude: Column, longitude: Column) -> list[Column]:
    """The three coordinates of a place on the unit sphere."""
    lat, lon = F.radians(latitude), F.radians(longitude)
    return [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]


def _is_point(latitude: Column, longitude: Column) -> Column:
    return (F.abs(latitude) < float("inf")) & (F.abs(longitude) < float("inf"))


def zone_index(zone_points: DataFrame, max_miles: float = 10.0) -> DataFrame:
    """Per ``cube``: the ``zones`` (id, latitude and longitude) that can be nearest to a place in it within reach.

    ``zone_points`` has ``location_id``, ``lat`` and ``lon``. The index grows with the number of zones alone.
    """
    side, lat, lon = _cube_side(max_miles), F.col("lat"), F.col("lon")
    half_diagonal = side * math.sqrt(3) / 2 + SLACK
    reach = range(-CUBES_PER_REACH - 1, CUBES_PER_REACH + 2)
    placed = zone_points.where(_is_point(lat, lon)).withColumn("at", F.array(*on_sphere(lat, lon)))
    for axis in range(3):
        own = F.floor(F.col("at")[axis] / side)
        placed = placed.withColumn(f"c{axis}", F.explode(F.array(*[own + step for step in reach])))
    centre = [(F.col(f"c{axis}") + 0.5) * side for axis in range(3)]
    apart = F.sqrt(sum(F.pow(c - F.col("at")[axis], 2) for axis, c in enumerate(centre)))
    # Only cubes that the sphere passes through hold places.
    surface = F.abs(F.sqrt(sum(c * c for c in centre)) - 1) <= half_diagonal
    near = placed.select(
        F.struct("c0", "c1", "c2").alias("cube"), F.struct("location_id", "lat", "lon").alias("zone"), apart.alias("apart"), surface.alias("surface")
    ).where(F.col("surface") & (F.col("apart") <= side * CUBES_PER_REACH + half_diagonal))
    least = F.min("apart").over(Window.partitionBy("cube"))
    able = near.withColumn("least", least).where(F.col("apart") <= F.col("least") + 2 * half_diagonal)
    return able.groupBy("cube").agg(F.collect_list("zone").alias("zones"))


def _nearest(zones: str, latitude: Column, longitude: Column, max_miles: float) -> Column:
    """Distance and id of the nearest of the listed zones; NULL if none is within ``max_miles``."""
    apart = lambda z: haversine_miles(latitude, longitude, z["lat"], z["lon"])
    found = F.transform(zones, lambda z: F.struct(apart(z).alias("miles"), z["location_id"].alias("zone")))
    return F.array_min(F.filter(found, lambda m: m["miles"] <= max_miles))


def place_rides(rides: DataFrame, index: DataFrame, max_miles: float = 10.0) -> DataFrame:
    """Every ride's ``key`` with the zone nearest to its pickup and to its drop-off, and the distances in miles.

    ``index`` comes from :func:`zone_index` with the same ``max_miles``. Of zones equally far the lower id wins. An end
    without finite coordinates, or further than ``max_miles`` from every zone, has NULL zone and distance.
    """
    side, placed, columns = _cube_side(max_miles), rides, ["key"]
    for end in ("pickup", "dropoff"):
        lat, lon = F.col(f"{end}_latitude"), F.col(f"{end}_longitude")
        cube = F.struct(*[F.floor(x / side).alias(f"c{axis}") for axis, x in enumerate(on_sphere(lat, lon))])
        found = index.select(F.col("cube").alias(f"{end}_cube"), F.col("zones").alias(f"{end}_zones"))
        placed = placed.withColumn("_cube", F.when(_is_point(lat, lon), cube))
        placed = placed.join(found, F.col("_cube") == F.col(f"{end}_cube"), "left").drop("_cube")
        placed = placed.withColumn(f"{end}_nearest", _nearest(f"{end}_zones", lat, lon, max_miles))
        columns += [F.col(f"{end}_nearest.zone").alias(f"{end}_zone"), F.col(f"{end}_nearest.miles").alias(f"{end}_miles")]
    return placed.select(*columns)
