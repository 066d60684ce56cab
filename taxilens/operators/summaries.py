"""Grouped trip summaries: routes, zones, hours, weekdays and passengers.

Every summary is one hash aggregate. Spark computes it in two phases - a
partial aggregate inside each scan task and a final one after the shuffle -
so only one partial row per group and task crosses the network. That also
absorbs skew: a pickup zone holding a tenth of all trips still produces one
partial row per task. The group counts are bounded by the zone codes
(at most 265 x 265 routes), which keeps the final phase small at any scale.

Rankings break ties by ascending key so results are deterministic, and a
sort followed by a limit plans as a single top-k (``TakeOrderedAndProject``).

Means skip NULL and NaN: ``avg_fare`` is always the mean of ``total_amount``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.features import nan_to_null
from taxilens.functions.labels import route_label
from taxilens.operators.enrich import basic_time_features

ROUTE_KEYS = ["PULocationID", "DOLocationID"]


def mean(col: str) -> Column:
    """Mean over values that are neither NULL nor NaN."""
    return F.avg(nan_to_null(col))


def rows() -> Column:
    """Count of rows, repeated rows each time."""
    return F.count(F.lit(1))


def in_order(summary: DataFrame, *order) -> DataFrame:
    """A keyed summary in the given order, sorted by one task.

    For summaries that have few keys whatever the input (hours, weekdays).
    The aggregation stays parallel; then its rows are gathered into one
    partition and sorted there, which needs no sampling job as a global sort does.
    """
    return summary.repartition(1).sortWithinPartitions(*order)


def ranked(df: DataFrame, count_col: str, keys: list[str], limit: int | None = None) -> DataFrame:
    """Order a keyed summary by ``count_col`` descending, ties by ascending keys; keep the first ``limit``.

    With a limit this plans as a single top-k. Without one the summary gets a
    distributed sort, as nothing bounds the number of zone ids in the input.
    """
    order = [F.desc(count_col), *[F.asc(k) for k in keys]]
    ordered = df.orderBy(*order)
    return ordered if limit is None else ordered.limit(limit)


def hot_routes(trips: DataFrame, min_trips: int = 5, limit: int | None = 100) -> DataFrame:
    """Busiest directed routes of cleaned, enriched trips.

    One row per (pickup, drop-off) zone pair with more than ``min_trips``
    trips: count, mean distance, fare (total), duration and tip, and the sample
    standard deviation of the total; the ``limit`` busiest.
    """
    agg = trips.groupBy(*ROUTE_KEYS).agg(
        rows().alias("trip_count"),
        mean("trip_distance").alias("avg_distance"),
        mean("total_amount").alias("avg_fare"),
        mean("trip_duration_minutes").alias("avg_duration"),
        mean("tip_amount").alias("avg_tip"),
        F.stddev_samp(nan_to_null("total_amount")).alias("fare_std"),
    )
    if min_trips is not None:
        agg = agg.where(F.col("trip_count") > min_trips)
    return ranked(agg, "trip_count", ROUTE_KEYS, limit)


def route_means(trips: DataFrame) -> DataFrame:
    """Trips per route with mean distance, fare and tip, in no order."""
    return trips.groupBy(*ROUTE_KEYS).agg(
        rows().alias("trip_count"),
        mean("trip_distance").alias("avg_distance"),
        mean("total_amount").alias("avg_fare"),
        mean("tip_amount").alias("avg_tip"),
    )


def hot_routes_plain(trips: DataFrame, limit: int | None = 100, min_trips: int | None = None) -> DataFrame:
    """Busiest routes with count and mean distance, fare and tip (basic and minimal runs)."""
    agg = route_means(trips)
    if min_trips is not None:
        agg = agg.where(F.col("trip_count") > min_trips)
    return ranked(agg, "trip_count", ROUTE_KEYS, limit)


def hot_routes_compact(trips: DataFrame, min_trips: int = 5, limit: int | None = 100) -> DataFrame:
    """Busiest routes of the narrow extract: trips with a total, mean total and distance."""
    agg = trips.groupBy(*ROUTE_KEYS).agg(
        F.count(nan_to_null("total_amount")).alias("trip_count"),
        mean("total_amount").alias("avg_fare"),
        mean("trip_distance").alias("avg_distance"),
    )
    return ranked(agg.where(F.col("trip_count") > min_trips), "trip_count", ROUTE_KEYS, limit)


def route_revenue(trips: DataFrame, sep: str = "->") -> DataFrame:
    """Revenue per route of uncleaned trips, busiest first, no limit.

    Trips count when their total is neither NULL nor NaN; the label is added
    after grouping so it is built once per route, not once per trip.
    """
    total = nan_to_null("total_amount")
    agg = (
        trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .groupBy(*ROUTE_KEYS)
        .agg(F.count(total).alias("trip_count"), F.avg(total).alias("avg_fare"), F.sum(total).alias("total_fare"))
    )
    labelled = agg.select(
        *ROUTE_KEYS,
        route_label("PULocationID", "DOLocationID", sep).alias("route"),
        "trip_count",
        "avg_fare",
        F.coalesce(F.col("total_fare"), F.lit(0.0)).alias("total_fare"),
    )
    return ranked(labelled, "trip_count", ROUTE_KEYS)


def pickup_hotspots(trips: DataFrame, limit: int | None = 50) -> DataFrame:
    """Busiest pickup zones with mean fare, distance and duration."""
    agg = trips.groupBy("PULocationID").agg(
        rows().alias("pickup_count"),
        mean("total_amount").alias("avg_fare"),
        mean("trip_distance").alias("avg_distance"),
        mean("trip_duration_minutes").alias("avg_duration"),
    )
    return ranked(agg, "pickup_count", ["PULocationID"], limit)


def dropoff_hotspots(trips: DataFrame, limit: int | None = 50) -> DataFrame:
    """Busiest drop-off zones with mean fare."""
    agg = trips.groupBy("DOLocationID").agg(rows().alias("dropoff_count"), mean("total_amount").alias("avg_fare"))
    return ranked(agg, "dropoff_count", ["DOLocationID"], limit)


def zone_counts(trips: DataFrame, side: str = "pickup", limit: int | None = None) -> DataFrame:
    """Trips per pickup (or drop-off) zone, busiest first."""
    key, name = ("PULocationID", "pickup_count") if side == "pickup" else ("DOLocationID", "dropoff_count")
    agg = trips.where(F.col(key).isNotNull()).groupBy(key).agg(rows().alias(name))
    return ranked(agg, name, [key], limit)


def pickup_hotspots_compact(trips: DataFrame, limit: int | None = 50) -> DataFrame:
    """Busiest pickup zones of the narrow extract with mean total."""
    agg = trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        rows().alias("pickup_count"), mean("total_amount").alias("avg_fare")
    )
    return ranked(agg, "pickup_count", ["PULocationID"], limit)


def pickup_hotspots_raw(trips: DataFrame) -> DataFrame:
    """Trips per known pickup zone of uncleaned trips with mean distance, no limit."""
    agg = trips.where(F.col("PULocationID").isNotNull()).groupBy("PULocationID").agg(
        rows().alias("pickup_count"), mean("trip_distance").alias("avg_distance")
    )
    return ranked(agg, "pickup_count", ["PULocationID"])


def hourly_traffic(trips: DataFrame) -> DataFrame:
    """Trips per pickup hour with mean fare, distance and tip percentage; hour order."""
    return (
        trips.groupBy("pickup_hour")
        .agg(
            rows().alias("trip_count"),
            mean("total_amount").alias("avg_fare"),
            mean("trip_distance").alias("avg_distance"),
            mean("tip_percentage").alias("avg_tip_percentage"),
        )
        .transform(lambda t: in_order(t, "pickup_hour"))
    )


def _hour_of_pickup(trips: DataFrame) -> DataFrame:
    return trips.where(F.col("tpep_pickup_datetime").isNotNull()).withColumn(
        "hour", F.hour("tpep_pickup_datetime")
    )


def hourly_counts(trips: DataFrame) -> DataFrame:
    """Trips per hour of the pickup time (``hour``, ``trip_count``); hour order."""
    timed = basic_time_features(trips.where(F.col("tpep_pickup_datetime").isNotNull()))
    return timed.groupBy("hour").agg(rows().alias("trip_count")).transform(lambda t: in_order(t, "hour"))


def hourly_traffic_compact(trips: DataFrame) -> DataFrame:
    """Trips with a total and mean total per pickup hour of the narrow extract."""
    return (
        _hour_of_pickup(trips)
        .groupBy(F.col("hour").alias("pickup_hour"))
        .agg(F.count(nan_to_null("total_amount")).alias("trip_count"), mean("total_amount").alias("avg_fare"))
        .transform(lambda t: in_order(t, "pickup_hour"))
    )


def hourly_traffic_raw(trips: DataFrame) -> DataFrame:
    """Trips and mean distance per pickup hour of uncleaned trips."""
    return (
        _hour_of_pickup(trips)
        .groupBy("hour")
        .agg(rows().alias("trip_count"), mean("trip_distance").alias("avg_distance"))
        .transform(lambda t: in_order(t, "hour"))
    )


def daily_traffic(trips: DataFrame) -> DataFrame:
    """Trips per day of week (1 = Sunday) with mean fare and tip; key order."""
    return (
        trips.groupBy("pickup_dayofweek")
        .agg(rows().alias("trip_count"), mean("total_amount").alias("avg_fare"), mean("tip_amount").alias("avg_tip"))
        .transform(lambda t: in_order(t, "pickup_dayofweek"))
    )


def passenger_stats(trips: DataFrame) -> DataFrame:
    """Trips per known passenger count with mean fare and distance; key order."""
    return (
        trips.where(F.col("passenger_count").isNotNull())
        .groupBy("passenger_count")
        .agg(rows().alias("trip_count"), mean("total_amount").alias("avg_fare"), mean("trip_distance").alias("avg_distance"))
        .transform(lambda t: in_order(t, "passenger_count"))
    )


def passenger_stats_compact(trips: DataFrame) -> DataFrame:
    """Trips and mean total per known passenger count, implausible counts included."""
    return (
        trips.where(F.col("passenger_count").isNotNull())
        .groupBy("passenger_count")
        .agg(rows().alias("trip_count"), mean("total_amount").alias("avg_fare"))
        .transform(lambda t: in_order(t, "passenger_count"))
    )


def efficiency_stats(fare_per_mile_trips: DataFrame) -> DataFrame:
    """Per pickup hour: mean of per-trip fare per mile, mean speed and trip count."""
    return (
        fare_per_mile_trips.groupBy("pickup_hour")
        .agg(
            mean("fare_per_mile").alias("avg_fare_per_mile"),
            mean("speed_mph").alias("avg_speed"),
            rows().alias("trip_count"),
        )
        .transform(lambda t: in_order(t, "pickup_hour"))
    )


def trip_profile(trips: DataFrame) -> DataFrame:
    """One-row profile: row and column counts, pickup time and zone range, mean and max total."""
    total = nan_to_null("total_amount")
    return trips.agg(
        rows().alias("row_count"),
        F.lit(len(trips.columns)).cast("int").alias("column_count"),
        F.min("tpep_pickup_datetime").alias("min_pickup"),
        F.max("tpep_pickup_datetime").alias("max_pickup"),
        F.min("PULocationID").alias("min_pu_zone"),
        F.max("PULocationID").alias("max_pu_zone"),
        F.avg(total).alias("avg_total"),
        F.max(total).alias("max_total"),
    )


# Grouping sets of the strict summary bundle, by result name.
BUNDLE_SETS = {
    "hot_routes": ["PULocationID", "DOLocationID"],
    "pickup_hotspots": ["PULocationID"],
    "dropoff_hotspots": ["DOLocationID"],
    "hourly_traffic": ["pickup_hour"],
    "daily_traffic": ["pickup_dayofweek"],
    "passenger_stats": ["passenger_count"],
    "all_trips": [],
}
BUNDLE_KEYS = ["PULocationID", "DOLocationID", "pickup_hour", "pickup_dayofweek", "passenger_count"]


def strict_summary_grouping(trips: DataFrame) -> DataFrame:
    """Every strict summary's groups in one aggregate over cleaned, enriched trips.

    One scan feeds all six grouping sets; each set's rows carry the union of
    the measures, and ``_set`` tells them apart. The efficiency measures
    (trips with a positive fare per mile) ride along as conditional
    aggregates on the hour set, and the grand-total set (``all_trips``)
    carries the means and standard deviations that standardise the
    clustering features. The result is bounded by the zone, hour, weekday
    and passenger codes.
    """
    ratio = F.try_divide(F.col("total_amount"), F.col("trip_distance"))
    positive = (ratio > 0) & ~F.isnan(ratio)
    grouped = trips.groupingSets([[F.col(k) for k in keys] for keys in BUNDLE_SETS.values()], *BUNDLE_KEYS).agg(
        F.grouping_id(*BUNDLE_KEYS).alias("_gid"),
        rows().alias("trip_count"),
        mean("trip_distance").alias("avg_distance"),
        mean("total_amount").alias("avg_fare"),
        mean("trip_duration_minutes").alias("avg_duration"),
        mean("tip_amount").alias("avg_tip"),
        F.stddev_samp(nan_to_null("total_amount")).alias("fare_std"),
        mean("tip_percentage").alias("avg_tip_percentage"),
        F.avg(F.when(positive, ratio)).alias("avg_fare_per_mile"),
        F.avg(F.when(positive, nan_to_null("speed_mph"))).alias("avg_speed"),
        F.count(F.when(positive, F.lit(1))).alias("efficient_trips"),
        F.stddev_samp(nan_to_null("trip_distance")).alias("distance_std"),
        F.stddev_samp(nan_to_null("trip_duration_minutes")).alias("duration_std"),
    )
    names = F.lit(None).cast("string")
    for name, keys in BUNDLE_SETS.items():
        gid = sum(1 << (len(BUNDLE_KEYS) - 1 - i) for i, k in enumerate(BUNDLE_KEYS) if k not in keys)
        names = F.when(F.col("_gid") == gid, F.lit(name)).otherwise(names)
    return grouped.withColumn("_set", names).drop("_gid")


def strict_summaries(grouping: DataFrame) -> dict[str, DataFrame]:
    """The six strict summaries and the efficiency table from :func:`strict_summary_grouping`."""

    def part(name: str) -> DataFrame:
        return grouping.where(F.col("_set") == name)

    routes = part("hot_routes").where(F.col("trip_count") > 5).select(
        *ROUTE_KEYS, "trip_count", "avg_distance", "avg_fare", "avg_duration", "avg_tip", "fare_std"
    )
    hours = part("hourly_traffic")
    return {
        "hot_routes": ranked(routes, "trip_count", ROUTE_KEYS, 100),
        "pickup_hotspots": ranked(
            part("pickup_hotspots").select("PULocationID", F.col("trip_count").alias("pickup_count"), "avg_fare",
                                           "avg_distance", "avg_duration"),
            "pickup_count", ["PULocationID"], 50),
        "dropoff_hotspots": ranked(
            part("dropoff_hotspots").select("DOLocationID", F.col("trip_count").alias("dropoff_count"), "avg_fare"),
            "dropoff_count", ["DOLocationID"], 50),
        "hourly_traffic": hours.select("pickup_hour", "trip_count", "avg_fare", "avg_distance",
                                       "avg_tip_percentage").transform(lambda t: in_order(t, "pickup_hour")),
        "daily_traffic": part("daily_traffic").select("pickup_dayofweek", "trip_count", "avg_fare",
                                                      "avg_tip").transform(lambda t: in_order(t, "pickup_dayofweek")),
        "passenger_stats": part("passenger_stats").where(F.col("passenger_count").isNotNull()).select(
            "passenger_count", "trip_count", "avg_fare", "avg_distance").transform(lambda t: in_order(t, "passenger_count")),
        "efficiency_stats": hours.where(F.col("efficient_trips") > 0).select(
            "pickup_hour", "avg_fare_per_mile", "avg_speed", F.col("efficient_trips").alias("trip_count")
        ).transform(lambda t: in_order(t, "pickup_hour")),
    }


def feature_moments_from_grouping(grouping: DataFrame) -> tuple[list[tuple[float, float]], int]:
    """Clustering feature moments (distance, duration, total) and the trip count from the grand-total set."""
    row = grouping.where(F.col("_set") == "all_trips").first()
    if row is None:
        return [(None, None)] * 3, 0
    moments = [(row["avg_distance"], row["distance_std"]), (row["avg_duration"], row["duration_std"]),
               (row["avg_fare"], row["fare_std"])]
    return moments, row["trip_count"]
