"""Trips charged far above what their route normally costs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.operators.summaries import ROUTE_KEYS


def route_fares(trips: DataFrame, more_than: int = 5) -> DataFrame:
    """Mean and sample standard deviation of the total per route with more than ``more_than`` trips.

    Routes whose trips all cost the same have no outliers and are left out. There are as many rows as pairs of zones.
    """
    total = F.col("total_amount")
    fares = trips.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("n"), F.avg(total).alias("avg_fare"), F.stddev_samp(total).alias("fare_std"),
        F.min(total).alias("least"), F.max(total).alias("most"),
    )
    return fares.where((F.col("n") > more_than) & (F.col("least") < F.col("most"))).select(*ROUTE_KEYS, "avg_fare", "fare_std")


def fare_outliers(trips: DataFrame, fares: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Trips whose total is over the route's mean by more than ``threshold`` standard deviations, repeated rows included.

    ``fares`` comes from :func:`route_fares`. Read it from a stored table, so that Spark knows how small it is and sends
    it to the trips instead of sorting all trips by route.
    """
    beyond = F.col("total_amount") > F.col("avg_fare") + threshold * F.col("fare_std")
    return trips.join(fares, ROUTE_KEYS).where(beyond).select(
        *ROUTE_KEYS,
        "tpep_pickup_datetime",
        "total_amount",
        "avg_fare",
        "fare_std",
        ((F.col("total_amount") - F.col("avg_fare")) / F.col("fare_std")).alias("deviation"),
    )
