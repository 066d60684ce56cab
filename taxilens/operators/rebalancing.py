"""Where to send spare cabs: the moves between zones that take the fewest empty miles."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from taxilens.functions.features import EARTH_RADIUS_MILES

MOVES_SCHEMA = "hour int, from_zone int, to_zone int, cabs bigint, miles double"


def miles_between(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle miles from each (latitude, longitude) of ``a`` to each of ``b``."""
    (lat1, lon1), (lat2, lon2) = np.radians(a).T[:, :, None], np.radians(b).T[:, None, :]
    h = np.sin((lat2 - lat1) / 2) ** 2 + np.cos(lat1) * np.cos(lat2) * np.sin((lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_MILES * np.arcsin(np.sqrt(np.minimum(h, 1.0)))


def fewest_miles(spare: np.ndarray, lacking: np.ndarray, miles: np.ndarray) -> np.ndarray:
    """Cabs to send from each row to each column so that as many as possible move, over the fewest miles in total.

    Cabs are sent along the shortest way that is left, which may divert cabs sent before.
    """
    spare, lacking, cabs = spare.copy(), lacking.copy(), np.zeros(miles.shape, dtype=np.int64)
    rows, columns = np.arange(len(spare)), np.arange(len(lacking))
    while spare.any() and lacking.any():
        to_row, row_from = np.where(spare > 0, 0.0, np.inf), np.full(len(spare), -1)
        to_column, column_from = np.full(len(lacking), np.inf), np.full(len(lacking), -1)
        while True:
            ways = to_row[:, None] + miles
            best = ways.argmin(axis=0)
            shorter = ways[best, columns] < to_column - 1e-9
            if not shorter.any():
                break
            to_column[shorter], column_from[shorter] = ways[best, columns][shorter], best[shorter]
            ways = np.where(cabs > 0, to_column - miles, np.inf)
            best = ways.argmin(axis=1)
            shorter = ways[rows, best] < to_row - 1e-9
            to_row[shorter], row_from[shorter] = ways[rows, best][shorter], best[shorter]
        column = int(np.where(lacking > 0, to_column, np.inf).argmin())
        sent, diverted, end = [], [], column
        while True:
            row = column_from[column]
            sent.append((row, column))
            column = row_from[row]
            if column < 0:
                break
            diverted.append((row, column))
        n = min(spare[row], lacking[end], *(cabs[way] for way in diverted))
        for way in sent:
            cabs[way] += n
        for way in diverted:
            cabs[way] -= n
        spare[row] -= n
        lacking[end] -= n
    return cabs


def rebalance_cabs(balance: DataFrame, zone_points: DataFrame) -> DataFrame:
    """Per hour the cabs that zones with more arrivals than pickups send to zones with fewer.

    ``balance`` has ``hour``, ``location_id`` and ``net_arrivals``; ``zone_points`` has ``location_id``, ``lat`` and
    ``lon``. Zones without a point take no part. Each hour is planned by itself, from one row per zone.
    """

    def plan(hour: pd.DataFrame) -> pd.DataFrame:
        hour = hour.sort_values("location_id")
        giving, taking = hour[hour.net_arrivals > 0], hour[hour.net_arrivals < 0]
        miles = miles_between(giving[["lat", "lon"]].to_numpy(), taking[["lat", "lon"]].to_numpy())
        cabs = fewest_miles(giving.net_arrivals.to_numpy(), -taking.net_arrivals.to_numpy(), miles)
        i, j = np.nonzero(cabs)
        zones = {"from_zone": giving.location_id.to_numpy()[i], "to_zone": taking.location_id.to_numpy()[j]}
        return pd.DataFrame({"hour": hour.hour.iloc[0], **zones, "cabs": cabs[i, j], "miles": miles[i, j]})

    placed = balance.join(zone_points.select("location_id", "lat", "lon"), "location_id").where("net_arrivals <> 0")
    return placed.groupBy("hour").applyInPandas(plan, MOVES_SCHEMA)
