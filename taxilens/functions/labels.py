"""Text labels for routes, weekdays and chart hover text."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Weekday labels keyed by Spark's dayofweek numbering (1 = Sunday ... 7 = Saturday),
# in Chinese as the dashboard shows them: Sunday, Monday, ..., Saturday.
WEEKDAY_LABELS = {1: "周日", 2: "周一", 3: "周二", 4: "周三", 5: "周四", 6: "周五", 7: "周六"}

# Hover-text templates of the dashboard charts: route id pair or cluster id,
# trip count, mean distance and mean fare.
ROUTE_LABEL_PREFIX = "路线: "
CLUSTER_LABEL_PREFIX = "聚类: "
TRIPS_CAPTION = "<br>行程数: "
DISTANCE_CAPTION = "<br>距离: "
FARE_CAPTION = "<br>费用: $"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def route_label(pickup: str | Column, dropoff: str | Column, sep: str = "->") -> Column:
    """``'<pickup><sep><dropoff>'`` with plain decimal ids."""
    return F.concat(_c(pickup).cast("string"), F.lit(sep), _c(dropoff).cast("string"))


def weekday_name(day: str | Column, labels: Mapping[int, str] | None = None) -> Column:
    """Label of a 1..7 day-of-week key; any other key gives NULL."""
    labels = WEEKDAY_LABELS if labels is None else labels
    pairs = []
    for key, name in sorted(labels.items()):
        pairs += [F.lit(int(key)), F.lit(name)]
    return F.try_element_at(F.create_map(*pairs), _c(day).cast("int"))


def two_decimals(value: str | Column) -> Column:
    """A number rounded half away from zero and printed with two decimals.

    ``round`` on a double rounds half up on its decimal form, and
    ``format_number`` would add thousands separators, so the rounded value is
    cast to a two-place decimal and printed as text.
    """
    return F.round(_c(value).cast("decimal(38,10)"), 2).cast("decimal(38,2)").cast("string")


def route_summary_label(pickup: str | Column, dropoff: str | Column, trips: str | Column,
                        distance: str | Column, fare: str | Column) -> Column:
    """Hover text for one route: ids, trip count, mean distance and fare."""
    return F.concat(
        F.lit(ROUTE_LABEL_PREFIX), _c(pickup).cast("string"), F.lit("→"), _c(dropoff).cast("string"),
        F.lit(TRIPS_CAPTION), _c(trips).cast("string"),
        F.lit(DISTANCE_CAPTION), two_decimals(distance),
        F.lit(FARE_CAPTION), two_decimals(fare),
    )


def cluster_summary_label(cluster: str | Column, trips: str | Column, distance: str | Column,
                          fare: str | Column) -> Column:
    """Hover text for one cluster: id, trip count, mean distance and fare."""
    return F.concat(
        F.lit(CLUSTER_LABEL_PREFIX), _c(cluster).cast("string"),
        F.lit(TRIPS_CAPTION), _c(trips).cast("string"),
        F.lit(DISTANCE_CAPTION), two_decimals(distance),
        F.lit(FARE_CAPTION), two_decimals(fare),
    )
