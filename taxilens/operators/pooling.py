"""Cab runs that would be saved if trips of one route that start close together shared a cab."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.features import wall_clock_micros
from taxilens.operators.quality import dedupe_trips
from taxilens.operators.summaries import ROUTE_KEYS

#: Two parties of this size fit the largest cab that cleaning allows.
MOST_PASSENGERS = 3


def ride_pooling(trips: DataFrame, max_wait_minutes: float = 5.0) -> DataFrame:
    """Per route of cleaned trips: trips of small parties, those that could share, and cabs saved by pairing them.

    Two trips can share when their pickup times differ by ``max_wait_minutes`` at most. Sorted by time, a route's trips
    fall into chains in which each starts soon enough after the one before. Pairing neighbours in a chain saves as many
    cabs as any pairing can: half the chain's length, rounded down. Repeated rows count once.

    Trips are first counted per slot of one waiting time, all of which belong to one chain. What is sorted by route is
    one row per slot, so a route's share of all trips doesn't matter.
    """
    wait = round(max_wait_minutes * 60_000_000)
    small = dedupe_trips(trips.where(F.col("passenger_count") <= MOST_PASSENGERS))
    times = small.select(*ROUTE_KEYS, wall_clock_micros("tpep_pickup_datetime").alias("at"))
    slots = times.groupBy(*ROUTE_KEYS, F.floor(F.col("at") / max(wait, 1)).alias("slot")).agg(
        F.count(F.lit(1)).alias("n"), F.min("at").alias("first"), F.max("at").alias("last")
    )
    in_order = Window.partitionBy(*ROUTE_KEYS).orderBy("slot")
    breaks = F.coalesce((F.col("first") - F.lag("last").over(in_order) > wait).cast("int"), F.lit(0))
    chains = slots.withColumn("breaks", breaks).withColumn("chain", F.sum("breaks").over(in_order))
    chains = chains.groupBy(*ROUTE_KEYS, "chain").agg(F.sum("n").alias("n"))
    return chains.groupBy(*ROUTE_KEYS).agg(
        F.sum("n").alias("trip_count"),
        F.sum(F.when(F.col("n") > 1, F.col("n")).otherwise(0)).alias("shareable_count"),
        F.sum(F.floor(F.col("n") / 2)).alias("saved_count"),
    )
