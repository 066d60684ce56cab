"""Dashboard insights derived from the summaries: rankings, spreads, KPIs.

Their inputs are bounded summary tables (at most one row per route or
zone, usually a top-k cut), so the unpartitioned windows used here to put a
global minimum or maximum beside each row never see trip-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.labels import cluster_summary_label, route_summary_label, weekday_name
from taxilens.operators.summaries import ROUTE_KEYS, in_order, ranked


def top_routes(routes: DataFrame, k: int = 15) -> DataFrame:
    """The ``k`` busiest routes, ties by ascending ids."""
    return ranked(routes, "trip_count", ROUTE_KEYS, k)


def top_zones(trips: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` busiest pickup and drop-off zones, one row per side and zone with its rank.

    Every trip counts for its two zones in one pass over the trips; counting starts in the scan tasks.
    """
    ends = F.array(*[
        F.struct(F.lit(side).alias("side"), F.col(key).alias("location_id"))
        for side, key in zip(("pickup", "dropoff"), ROUTE_KEYS)
    ])
    counts = trips.select(F.inline(ends)).groupBy("side", "location_id").agg(F.count(F.lit(1)).alias("trip_count"))
    busiest = Window.partitionBy("side").orderBy(F.desc("trip_count"), F.asc("location_id"))
    return counts.withColumn("rank", F.row_number().over(busiest).cast("int")).where(F.col("rank") <= k)


def peak_hour(hourly: DataFrame) -> DataFrame:
    """The hour with the most trips; the earliest hour on a tie; no row for empty input."""
    return hourly.orderBy(F.desc("trip_count"), F.asc("pickup_hour")).limit(1)


def route_fare_summary(routes: DataFrame) -> DataFrame:
    """Unweighted mean, maximum and minimum of the per-route mean fare."""
    return routes.agg(
        F.avg("avg_fare").alias("mean_route_fare"),
        F.max("avg_fare").alias("max_route_fare"),
        F.min("avg_fare").alias("min_route_fare"),
    )


def route_fare_histogram(routes: DataFrame, bins: int = 20) -> DataFrame:
    """Per-route mean fares in ``bins`` equal-width bins between their least and greatest value.

    The greatest value falls in the last bin; when all values are equal every
    route is in bin 1. Only bins holding a route get a row.
    """
    everything = Window.partitionBy()
    with_bounds = routes.where(F.col("avg_fare").isNotNull()).withColumns(
        {"lo": F.min("avg_fare").over(everything), "hi": F.max("avg_fare").over(everything)}
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(float(bins)))
    raw_bin = F.floor(F.try_divide(F.col("avg_fare") - F.col("lo"), F.col("width"))) + 1
    binned = with_bounds.withColumn("bin", F.least(F.coalesce(raw_bin, F.lit(1)), F.lit(bins)).cast("int"))
    return (
        binned.groupBy("bin", "lo", "width")
        .agg(F.count(F.lit(1)).alias("route_count"))
        .select(
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
            (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
            "route_count",
        )
        .transform(lambda t: in_order(t, "bin"))
    )


def distance_fare_corr(routes: DataFrame) -> DataFrame:
    """Pearson r of mean distance and mean fare across routes, each route once.

    NULL (never NaN) when there are fewer than two routes or a column is constant.
    """
    x, y = F.col("avg_distance"), F.col("avg_fare")
    stats = routes.agg(
        F.covar_samp(x, y).alias("cov"),
        F.stddev_samp(x).alias("sx"),
        F.stddev_samp(y).alias("sy"),
        F.count(F.lit(1)).alias("n_routes"),
    )
    r = F.try_divide(F.col("cov"), F.col("sx") * F.col("sy"))
    valid = (F.col("n_routes") >= 2) & (F.col("sx") > 0) & (F.col("sy") > 0)
    # Rounding can carry a perfect correlation a hair past 1.
    clipped = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), r))
    return stats.select(F.when(valid, clipped).alias("r"), "n_routes")


def route_value_ranges(routes: DataFrame, pad: float = 0.15) -> DataFrame:
    """Padded axis ranges of mean distance and mean fare: ``[max(0, lo - p), hi + p]``, p = pad x span."""

    def one(measure: str) -> Column:
        lo, hi = F.min(measure), F.max(measure)
        p = F.lit(pad) * (hi - lo)
        return F.struct(
            F.lit(measure).alias("measure"),
            F.greatest(F.lit(0.0), lo - p).alias("range_low"),
            (hi + p).alias("range_high"),
        )

    return routes.agg(F.array(one("avg_distance"), one("avg_fare")).alias("ranges")).select(F.inline("ranges"))


def relative_volume(summary: DataFrame, keys: list[str] | None = None, scale: float = 20.0) -> DataFrame:
    """Trip count relative to the largest in ``summary``, times ``scale`` (bubble size)."""
    keys = ROUTE_KEYS if keys is None else keys
    largest = F.max("trip_count").over(Window.partitionBy())
    return summary.select(
        *keys,
        "trip_count",
        (F.try_divide(F.col("trip_count").cast("double"), largest) * F.lit(scale)).alias("relative_size"),
    )


def summary_labels(routes: DataFrame) -> DataFrame:
    """Hover text per route: ids, trip count, mean distance and fare to two decimals."""
    return routes.select(
        *ROUTE_KEYS,
        route_summary_label("PULocationID", "DOLocationID", "trip_count", "avg_distance", "avg_fare").alias("label"),
    )


def cluster_labels(clusters: DataFrame) -> DataFrame:
    """Hover text per cluster: id, trip count, mean distance and fare."""
    return clusters.select(
        "prediction",
        cluster_summary_label("prediction", "trip_count", "avg_distance", "avg_fare").alias("label"),
    )


def weekday_names(daily: DataFrame, labels: dict[int, str] | None = None) -> DataFrame:
    """Day-of-week summary rows with their day names (1 = Sunday)."""
    return daily.select("pickup_dayofweek", "trip_count", weekday_name("pickup_dayofweek", labels).alias("day_name"))


def overview_kpis(counts: DataFrame, routes: DataFrame | None) -> DataFrame:
    """Headline figures from per-table row counts and the route table.

    ``counts`` has one row per loaded table (``table_name``, ``row_count``).
    Both route figures are 0 when ``routes`` is None.
    """
    totals = counts.agg(
        F.count(F.lit(1)).alias("table_count"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("total_rows"),
    )
    if routes is None:
        route_figures = counts.sparkSession.range(1).select(
            F.lit(0).cast("bigint").alias("route_count"), F.lit(0).cast("bigint").alias("hot_route_trips")
        )
    else:
        route_figures = routes.agg(
            F.count(F.lit(1)).alias("route_count"),
            F.coalesce(F.sum("trip_count"), F.lit(0)).cast("bigint").alias("hot_route_trips"),
        )
    one = F.lit(1).alias("_one")
    return totals.select("*", one).join(route_figures.select("*", one), "_one").drop("_one")
