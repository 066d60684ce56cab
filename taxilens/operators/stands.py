"""Places where many rides start close together, found from coordinates alone.

The globe is cut into cells so small that any two places in one are close. Rides are counted per place first, and cells
whose surroundings hold too few rides are left out, so the work depends on the area of busy places, not on their rides.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.features import EARTH_RADIUS_MILES, haversine_miles
from taxilens.operators.placement import on_sphere


def ride_places(rides: DataFrame) -> DataFrame:
    """Rides per pickup place: coordinates to 4 decimals. Rides without coordinates, or with both 0, are left out."""
    lat, lon = F.col("pickup_latitude"), F.col("pickup_longitude")
    known = lat.between(-90, 90) & lon.between(-180, 180) & ((lat != 0) | (lon != 0))
    place = F.round(lat, 4).alias("latitude"), F.round(lon, 4).alias("longitude")
    return rides.where(known).groupBy(*place).agg(F.count("*").alias("ride_count"))


def _cells(places: DataFrame, radius: float) -> DataFrame:
    """The ``places`` of each ``cell`` and their ``rides``; a cell's corners are less than ``radius`` miles apart."""
    side = 2 * math.sin(min(radius / EARTH_RADIUS_MILES, math.pi) / 2) / math.sqrt(3) * (1 - 1e-6)
    cell = F.struct(*[F.floor(x / side).alias(f"c{axis}") for axis, x in enumerate(on_sphere(F.col("latitude"), F.col("longitude")))])
    return places.groupBy(cell.alias("cell")).agg(F.sum("ride_count").alias("rides"), F.collect_list(F.struct(*places.columns)).alias("places"))


def _with_neighbours(cells: DataFrame) -> DataFrame:
    """Every cell's row once for each cell that can hold a place within the radius (``near``), its own included."""
    for axis in range(3):
        own = F.col(f"cell.c{axis}")
        cells = cells.withColumn(f"c{axis}", F.explode(F.sequence(own - 2, own + 2)))
    return cells.withColumn("near", F.struct("c0", "c1", "c2")).drop("c0", "c1", "c2")


def _close_places(cells: DataFrame, others: DataFrame, radius: float) -> DataFrame:
    """Each ``place`` of ``cells`` with each place of ``others`` within ``radius`` miles (``other``), itself included."""
    pairs = _with_neighbours(cells).join(others.select(F.col("cell").alias("near"), F.col("places").alias("others")), "near")
    pairs = pairs.select("cell", "near", F.explode("places").alias("place"), "others")
    pairs = pairs.select("cell", "near", "place", F.explode("others").alias("other"))
    return pairs.where(haversine_miles("place.latitude", "place.longitude", "other.latitude", "other.longitude") <= radius)


def _linked(links: list[tuple]) -> dict:
    """The smallest cell that each cell reaches by links."""
    first = {}

    def find(cell):
        while (up := first.setdefault(cell, cell)) != cell:
            first[cell] = first[up]
            cell = up
        return cell

    for a, b in links:
        low, high = sorted((find(a), find(b)))
        first[high] = low
    return {cell: find(cell) for cell in first}


def crowded_places(places: DataFrame, radius: float = 0.1, one_in: int = 500) -> DataFrame:
    """Places around which at least one in ``one_in`` of all rides starts, within ``radius`` miles (``nearby_rides``).

    ``places`` comes from :func:`ride_places`.
    """
    cells, rides = _cells(places, radius), places.agg(F.sum("ride_count")).first()[0] or 0
    busy = _with_neighbours(cells.select("cell", "rides")).groupBy(F.col("near").alias("cell")).agg(F.sum("rides").alias("around"))
    busy = busy.where(F.col("around") * one_in >= rides).select("cell")
    nearby = _close_places(cells.join(busy, "cell"), cells, radius).groupBy("place").agg(F.sum("other.ride_count").alias("nearby_rides"))
    return nearby.where(F.col("nearby_rides") * one_in >= rides).select("place.*", "nearby_rides")


def cab_stands(crowded: DataFrame, radius: float = 0.1) -> DataFrame:
    """The ``crowded`` places with the place of their stand: the one with the most rides nearby.

    Places within ``radius`` miles of each other, also by way of others, form one stand. Of places with equally many
    rides nearby the one with the lower latitude, then longitude, stands for all.

    Cells are linked on the Spark driver. However many rides there are, at most ``one_in`` crowded places can lie more
    than two radii apart, and about 60 cells surround each, so the number of cells has a fixed bound.
    """
    cells = _cells(crowded, radius)
    links = _close_places(cells, cells, radius).select("cell", "near").distinct().collect()
    stand_of = [(*cell, str(stand)) for cell, stand in _linked([(tuple(a), tuple(b)) for a, b in links]).items()]
    stands = crowded.sparkSession.createDataFrame(stand_of, "c0 long, c1 long, c2 long, stand string")
    stands = stands.select(F.struct("c0", "c1", "c2").alias("cell"), "stand")
    places = cells.join(stands, "cell").select("stand", F.explode("places").alias("place")).select("stand", "place.*")
    busiest = places.groupBy("stand").agg(F.min(F.struct(-F.col("nearby_rides"), "latitude", "longitude")).alias("best"))
    return places.join(busiest, "stand").select(
        "latitude",
        "longitude",
        "ride_count",
        "nearby_rides",
        F.col("best.latitude").alias("stand_latitude"),
        F.col("best.longitude").alias("stand_longitude"),
    )
