"""Dashboard insight queries: rankings, spreads, labels and axis ranges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import insights, summaries
from taxilens.plans import tables
from taxilens.plans.sql_base import STRICT_CTE
from taxilens.plans.trip_queries import (
    DAILY_TRAFFIC_SELECT,
    DROPOFF_HOTSPOTS_SELECT,
    HOT_ROUTES_SELECT,
    HOURLY_TRAFFIC_SELECT,
    PICKUP_HOTSPOTS_SELECT,
)


def _hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    return summaries.hot_routes(tables.cleaned_trips(spark, data_dir, "strict"))


# The strict route summary as CTE ``hot``.
_HOT = STRICT_CTE + f", hot AS ({HOT_ROUTES_SELECT})\n"
# Its 50 busiest routes as CTE ``top50``.
_TOP50 = _HOT + ", top50 AS (SELECT * FROM hot ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 50)\n"


def top_routes(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """The ``k`` (default 15) busiest strictly cleaned routes."""
    return insights.top_routes(_hot_routes(spark, data_dir), k)


TOP_ROUTES_SQL = _HOT + "SELECT * FROM hot ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 15"


def top_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 10 busiest pickup and drop-off zones with their ranks."""
    return insights.top_zones(tables.cleaned_trips(spark, data_dir, "strict"), 10)


TOP_ZONES_SQL = STRICT_CTE + f"""
, pu AS ({PICKUP_HOTSPOTS_SELECT}), dof AS ({DROPOFF_HOTSPOTS_SELECT})
SELECT * FROM (
  SELECT 'pickup' AS side, PULocationID AS location_id, pickup_count AS trip_count,
    CAST(row_number() OVER (ORDER BY pickup_count DESC, PULocationID) AS INTEGER) AS rank FROM pu
) WHERE rank <= 10
UNION ALL
SELECT * FROM (
  SELECT 'dropoff' AS side, DOLocationID AS location_id, dropoff_count AS trip_count,
    CAST(row_number() OVER (ORDER BY dropoff_count DESC, DOLocationID) AS INTEGER) AS rank FROM dof
) WHERE rank <= 10
"""


def peak_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """The pickup hour with the most strictly cleaned trips."""
    return insights.peak_hour(summaries.hourly_traffic(tables.cleaned_trips(spark, data_dir, "strict")))


PEAK_HOUR_SQL = STRICT_CTE + f", hourly AS ({HOURLY_TRAFFIC_SELECT})\n" + """
SELECT * FROM hourly ORDER BY trip_count DESC, pickup_hour LIMIT 1
"""


def route_fare_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unweighted mean, max and min of the busiest routes' mean fares."""
    return insights.route_fare_summary(_hot_routes(spark, data_dir))


ROUTE_FARE_SUMMARY_SQL = _HOT + """
SELECT avg(avg_fare) AS mean_route_fare, max(avg_fare) AS max_route_fare, min(avg_fare) AS min_route_fare FROM hot
"""


def route_fare_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest routes' mean fares in 20 equal-width bins."""
    return insights.route_fare_histogram(_hot_routes(spark, data_dir), 20)


ROUTE_FARE_HISTOGRAM_SQL = _HOT + """
, b AS (SELECT min(avg_fare) AS lo, max(avg_fare) AS hi, (max(avg_fare) - min(avg_fare)) / 20.0 AS width FROM hot)
, binned AS (
  SELECT CAST(CASE WHEN b.width = 0 THEN 1 ELSE least(floor((h.avg_fare - b.lo) / b.width) + 1, 20) END AS INTEGER)
    AS bin, b.lo, b.width
  FROM hot h, b
)
SELECT bin, lo + (bin - 1) * width AS bin_low, lo + bin * width AS bin_high, count(*) AS route_count
FROM binned GROUP BY bin, lo, width ORDER BY bin
"""


def distance_fare_corr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson r of mean distance and mean fare over the 50 busiest routes."""
    return insights.distance_fare_corr(insights.top_routes(_hot_routes(spark, data_dir), 50))


DISTANCE_FARE_CORR_SQL = _TOP50 + """
, s AS (SELECT covar_samp(avg_distance, avg_fare) AS c, stddev_samp(avg_distance) AS sx,
          stddev_samp(avg_fare) AS sy, count(*) AS n FROM top50)
SELECT CASE WHEN n >= 2 AND sx > 0 AND sy > 0 THEN greatest(-1.0, least(1.0, c / (sx * sy))) END AS r,
  n AS n_routes FROM s
"""


def route_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Padded axis ranges of mean distance and fare over the 50 busiest routes."""
    return insights.route_value_ranges(insights.top_routes(_hot_routes(spark, data_dir), 50))


ROUTE_VALUE_RANGES_SQL = _TOP50 + """
SELECT 'avg_distance' AS measure,
  greatest(0.0, min(avg_distance) - 0.15 * (max(avg_distance) - min(avg_distance))) AS range_low,
  max(avg_distance) + 0.15 * (max(avg_distance) - min(avg_distance)) AS range_high FROM top50
UNION ALL
SELECT 'avg_fare', greatest(0.0, min(avg_fare) - 0.15 * (max(avg_fare) - min(avg_fare))),
  max(avg_fare) + 0.15 * (max(avg_fare) - min(avg_fare)) FROM top50
"""


def relative_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bubble size per top-50 route: trip count over the largest, times 20."""
    top50 = insights.top_routes(_hot_routes(spark, data_dir), 50)
    return insights.relative_volume(top50, scale=20.0)


RELATIVE_VOLUME_SQL = _TOP50 + """
SELECT PULocationID, DOLocationID, trip_count,
  CAST(trip_count AS DOUBLE) / max(trip_count) OVER () * 20.0 AS relative_size FROM top50
"""


def summary_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hover text for each of the 50 busiest routes."""
    return insights.summary_labels(insights.top_routes(_hot_routes(spark, data_dir), 50))


SUMMARY_LABEL_SQL = _TOP50 + """
SELECT PULocationID, DOLocationID,
  '路线: ' || CAST(PULocationID AS VARCHAR) || '→' || CAST(DOLocationID AS VARCHAR)
  || '<br>行程数: ' || CAST(trip_count AS VARCHAR)
  || '<br>距离: ' || CAST(round(CAST(avg_distance AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2))
  || '<br>费用: $' || CAST(round(CAST(avg_fare AS DECIMAL(38, 10)), 2) AS DECIMAL(38, 2)) AS label
FROM top50
"""


def weekday_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Day-of-week summary rows named Sunday (1) to Saturday (7)."""
    return insights.weekday_names(summaries.daily_traffic(tables.cleaned_trips(spark, data_dir, "strict")))


WEEKDAY_NAME_SQL = STRICT_CTE + f", daily AS ({DAILY_TRAFFIC_SELECT})\n" + """
SELECT pickup_dayofweek, trip_count,
  CASE pickup_dayofweek WHEN 1 THEN '周日' WHEN 2 THEN '周一' WHEN 3 THEN '周二' WHEN 4 THEN '周三'
    WHEN 5 THEN '周四' WHEN 6 THEN '周五' WHEN 7 THEN '周六' END AS day_name
FROM daily
"""
