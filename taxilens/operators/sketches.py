"""Approximate aggregates built from mergeable sketches.

Each sketch is filled inside the scan tasks and merged after the shuffle, so
a hot group (one pickup zone holding a large share of trips) costs one small
sketch per task rather than a pile of rows in one reducer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Quantile sketch accuracy: the rank error is at most n / accuracy (0.1% here, ten times inside a 1%
# allowance), and each task ships one sketch of that size per group.
DEFAULT_ACCURACY = 1_000


def fare_quantiles(trips: DataFrame, accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Exact trip count and approximate median and 90th percentile of the total per pickup zone."""
    q = F.percentile_approx(F.col("total_amount"), [0.5, 0.9], accuracy)
    return (
        trips.where(F.col("total_amount").isNotNull() & ~F.isnan("total_amount"))
        .groupBy("PULocationID")
        .agg(F.count(F.lit(1)).alias("trip_count"), q.alias("q"))
        .select("PULocationID", "trip_count", F.col("q")[0].alias("p50_fare"), F.col("q")[1].alias("p90_fare"))
    )
