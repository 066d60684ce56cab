"""Cleaning, feature and summary queries over a data folder's trip tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.functions import labels
from taxilens.functions.timeparse import parse_trip_time
from taxilens.operators import cleaning, enrich, quality, summaries
from taxilens.plans import tables
from taxilens.plans.sql_base import EXTRACT_CTE, MINIMAL_CTE, STRICT_CTE, nan_null
from taxilens.schema import ENRICHED_COLUMNS, TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.sources import trips as trip_sources
from taxilens.sources.trips import conform

TRIP_COLS_SQL = ", ".join(TRIP_COLUMNS)
STRICT_COLS_SQL = ", ".join(TRIP_COLUMNS + ENRICHED_COLUMNS)


# ---- cleaning profiles ---------------------------------------------------

def clean_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips with both zones and a total strictly between 0 and 1000."""
    return cleaning.clean_minimal(tables.trips(spark, data_dir))


CLEAN_MINIMAL_SQL = MINIMAL_CTE + f"SELECT {TRIP_COLS_SQL} FROM minimal"


def clean_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal cleaning plus a known pickup time."""
    return cleaning.clean_basic(tables.trips(spark, data_dir))


CLEAN_BASIC_SQL = MINIMAL_CTE + f"SELECT {TRIP_COLS_SQL} FROM basic"


def clean_validity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimal cleaning plus known times, plausible distance and passenger count."""
    return cleaning.clean_validity(tables.trips(spark, data_dir))


CLEAN_VALIDITY_SQL = STRICT_CTE + f"SELECT {TRIP_COLS_SQL} FROM valid"


def clean_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validity cleaning, derived features, then plausible duration, speed and tip share."""
    return cleaning.clean_strict(tables.trips(spark, data_dir))


CLEAN_STRICT_SQL = STRICT_CTE + f"SELECT {STRICT_COLS_SQL} FROM strict"


def clean_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow extract with minimal rules and a plausible distance."""
    return cleaning.clean_compact(tables.extract(spark, data_dir))


CLEAN_COMPACT_SQL = EXTRACT_CTE + """
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, trip_distance, total_amount, tip_amount, passenger_count,
  CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(tpep_dropoff_datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime
FROM compact
"""


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows before and after strict cleaning, rows removed and percent removed."""
    return cleaning.cleaning_audit(tables.trips(spark, data_dir), "strict")


CLEANING_AUDIT_SQL = STRICT_CTE + """
SELECT (SELECT count(*) FROM yellow_trips) AS rows_before,
       (SELECT count(*) FROM strict) AS rows_after,
       (SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM strict) AS rows_removed,
       CASE WHEN (SELECT count(*) FROM yellow_trips) = 0 THEN 0.0
            ELSE ((SELECT count(*) FROM yellow_trips) - (SELECT count(*) FROM strict)) * 100.0
                 / (SELECT count(*) FROM yellow_trips) END AS removal_percent
"""


def dedupe_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct trip record over all 18 columns."""
    return quality.dedupe_trips(tables.trips(spark, data_dir))


DEDUPE_TRIPS_SQL = f"SELECT DISTINCT {TRIP_COLS_SQL} FROM yellow_trips"


def sample_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """A seeded Bernoulli 10% sample of the strictly cleaned trips."""
    trips = cleaning.clean_strict(tables.trips(spark, data_dir, row_id="row_id"))
    return quality.sample_trips(trips, fraction=0.1, seed=42, row_id="row_id")


# ---- features ------------------------------------------------------------

def enrich_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip with calendar parts, duration, speed and tip percentage."""
    return enrich.enrich_trips(tables.trips(spark, data_dir))


ENRICH_TRIPS_SQL = """
WITH timed AS (
  SELECT *,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0
      AS trip_duration_minutes
  FROM yellow_trips
)
SELECT *,
  CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0) ELSE 0.0 END AS speed_mph,
  CASE WHEN fare_amount > 0 AND NOT isnan(fare_amount) THEN tip_amount / fare_amount * 100.0 ELSE 0.0 END
    AS tip_percentage
FROM timed
"""


def fare_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per strictly cleaned trip, total over distance where that ratio is positive."""
    strict = cleaning.clean_strict(tables.trips(spark, data_dir))
    return enrich.with_fare_per_mile(strict).select(
        "tpep_pickup_datetime", "PULocationID", "DOLocationID", "total_amount", "trip_distance",
        "pickup_hour", "speed_mph", "fare_per_mile",
    )


FARE_PER_MILE_SQL = STRICT_CTE + """
SELECT tpep_pickup_datetime, PULocationID, DOLocationID, total_amount, trip_distance, pickup_hour, speed_mph,
       total_amount / trip_distance AS fare_per_mile
FROM strict WHERE total_amount / trip_distance > 0
"""


def parse_pickup_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup text of the narrow extract, its parsed time and hour."""
    raw = spark.read.parquet(tables.table_path(data_dir, "trip_samples"))
    parsed = raw.select(F.col("tpep_pickup_datetime").cast("string").alias("pickup_text")).withColumn(
        "pickup_time", parse_trip_time("pickup_text")
    )
    return parsed.withColumn("pickup_hour", F.hour("pickup_time"))


PARSE_PICKUP_TIME_SQL = r"""
WITH p AS (
  SELECT tpep_pickup_datetime AS pickup_text,
    CASE WHEN regexp_full_match(trim(tpep_pickup_datetime),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS pickup_time
  FROM trip_samples
)
SELECT pickup_text, pickup_time, CAST(hour(pickup_time) AS INTEGER) AS pickup_hour FROM p
"""


def scan_trip_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """The trip table read into the canonical schema."""
    return tables.trips(spark, data_dir)


SCAN_TRIP_PARQUET_SQL = f"SELECT {TRIP_COLS_SQL} FROM yellow_trips"


def scan_trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow extract with pickup and drop-off text parsed into times."""
    return tables.extract(spark, data_dir)


SCAN_TRIP_EXTRACT_SQL = r"""
SELECT
  CASE WHEN regexp_full_match(trim(tpep_pickup_datetime),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime,
  PULocationID, DOLocationID, trip_distance, total_amount, tip_amount, passenger_count,
  CASE WHEN regexp_full_match(trim(tpep_dropoff_datetime),
                              '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
       THEN TRY_CAST(replace(trim(tpep_dropoff_datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_dropoff_datetime
FROM trip_samples
"""


def scan_trip_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip file of the folder matching ``yellow_trips*.parquet``, stacked."""
    return trip_sources.scan_trip_folder(spark, data_dir, "yellow_trips*.parquet")


# A folder holding one trip file reads as that file.
SCAN_TRIP_FOLDER_SQL = SCAN_TRIP_PARQUET_SQL


def preview_rows(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` trips in storage order, in the canonical schema."""
    scan = spark.read.parquet(tables.table_path(data_dir, "yellow_trips"))
    return conform(quality.preview_rows(scan, n), TRIP_SCHEMA)


# A single stored file is scanned in storage order.
PREVIEW_ROWS_SQL = f"SELECT {TRIP_COLS_SQL} FROM yellow_trips LIMIT 5"


def trip_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row profile of the raw trip table."""
    return summaries.trip_profile(tables.trips(spark, data_dir))


TRIP_PROFILE_SQL = f"""
SELECT count(*) AS row_count, CAST(18 AS INTEGER) AS column_count,
  min(tpep_pickup_datetime) AS min_pickup, max(tpep_pickup_datetime) AS max_pickup,
  min(PULocationID) AS min_pu_zone, max(PULocationID) AS max_pu_zone,
  avg({nan_null('total_amount')}) AS avg_total, max({nan_null('total_amount')}) AS max_total
FROM yellow_trips
"""


# ---- strict summaries ----------------------------------------------------

def _strict(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_strict(tables.trips(spark, data_dir))


def hot_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 strictly cleaned routes with more than 5 trips."""
    return summaries.hot_routes(_strict(spark, data_dir))


HOT_ROUTES_SELECT = """
SELECT PULocationID, DOLocationID, count(*) AS trip_count,
  avg(trip_distance) AS avg_distance, avg(total_amount) AS avg_fare,
  avg(trip_duration_minutes) AS avg_duration, avg(tip_amount) AS avg_tip,
  stddev_samp(total_amount) AS fare_std
FROM strict GROUP BY PULocationID, DOLocationID HAVING count(*) > 5
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 100
"""
HOT_ROUTES_SQL = STRICT_CTE + HOT_ROUTES_SELECT


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 pickup zones of strictly cleaned trips."""
    return summaries.pickup_hotspots(_strict(spark, data_dir))


PICKUP_HOTSPOTS_SELECT = """
SELECT PULocationID, count(*) AS pickup_count, avg(total_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance, avg(trip_duration_minutes) AS avg_duration
FROM strict GROUP BY PULocationID ORDER BY pickup_count DESC, PULocationID LIMIT 50
"""
PICKUP_HOTSPOTS_SQL = STRICT_CTE + PICKUP_HOTSPOTS_SELECT


def dropoff_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 drop-off zones of strictly cleaned trips."""
    return summaries.dropoff_hotspots(_strict(spark, data_dir))


DROPOFF_HOTSPOTS_SELECT = """
SELECT DOLocationID, count(*) AS dropoff_count, avg(total_amount) AS avg_fare
FROM strict GROUP BY DOLocationID ORDER BY dropoff_count DESC, DOLocationID LIMIT 50
"""
DROPOFF_HOTSPOTS_SQL = STRICT_CTE + DROPOFF_HOTSPOTS_SELECT


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned trips per pickup hour."""
    return summaries.hourly_traffic(_strict(spark, data_dir))


HOURLY_TRAFFIC_SELECT = """
SELECT pickup_hour, count(*) AS trip_count, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance,
  avg(tip_percentage) AS avg_tip_percentage
FROM strict GROUP BY pickup_hour ORDER BY pickup_hour
"""
HOURLY_TRAFFIC_SQL = STRICT_CTE + HOURLY_TRAFFIC_SELECT


def daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned trips per day of week, Sunday as 1."""
    return summaries.daily_traffic(_strict(spark, data_dir))


DAILY_TRAFFIC_SELECT = """
SELECT pickup_dayofweek, count(*) AS trip_count, avg(total_amount) AS avg_fare, avg(tip_amount) AS avg_tip
FROM strict GROUP BY pickup_dayofweek ORDER BY pickup_dayofweek
"""
DAILY_TRAFFIC_SQL = STRICT_CTE + DAILY_TRAFFIC_SELECT


def passenger_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned trips per passenger count."""
    return summaries.passenger_stats(_strict(spark, data_dir))


PASSENGER_STATS_SQL = STRICT_CTE + """
SELECT passenger_count, count(*) AS trip_count, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM strict WHERE passenger_count IS NOT NULL GROUP BY passenger_count ORDER BY passenger_count
"""


def efficiency_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup hour: mean fare per mile, mean speed, trip count."""
    return summaries.efficiency_stats(enrich.with_fare_per_mile(_strict(spark, data_dir)))


EFFICIENCY_STATS_SQL = STRICT_CTE + """
SELECT pickup_hour, avg(total_amount / trip_distance) AS avg_fare_per_mile, avg(speed_mph) AS avg_speed,
  count(*) AS trip_count
FROM strict WHERE total_amount / trip_distance > 0 GROUP BY pickup_hour ORDER BY pickup_hour
"""


# ---- basic and minimal summaries -----------------------------------------

def _basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_basic(tables.trips(spark, data_dir))


def hot_routes_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 routes under basic cleaning."""
    return summaries.hot_routes_plain(_basic(spark, data_dir), limit=100)


_PLAIN_ROUTES = f"""
SELECT PULocationID, DOLocationID, count(*) AS trip_count, avg({nan_null('trip_distance')}) AS avg_distance,
  avg(total_amount) AS avg_fare, avg({nan_null('tip_amount')}) AS avg_tip
"""

HOT_ROUTES_BASIC_SQL = MINIMAL_CTE + _PLAIN_ROUTES + """
FROM basic GROUP BY PULocationID, DOLocationID ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 100
"""


def hot_routes_minimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 1000 routes under minimal cleaning."""
    return summaries.hot_routes_plain(cleaning.clean_minimal(tables.trips(spark, data_dir)), limit=1000)


HOT_ROUTES_MINIMAL_SQL = MINIMAL_CTE + _PLAIN_ROUTES + """
FROM minimal GROUP BY PULocationID, DOLocationID ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 1000
"""


def pickup_hotspots_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup zone under basic cleaning, busiest first."""
    return summaries.zone_counts(_basic(spark, data_dir), "pickup")


PICKUP_HOTSPOTS_BASIC_SQL = MINIMAL_CTE + """
SELECT PULocationID, count(*) AS pickup_count FROM basic GROUP BY PULocationID
ORDER BY pickup_count DESC, PULocationID
"""


def dropoff_hotspots_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off zone under basic cleaning, busiest first."""
    return summaries.zone_counts(_basic(spark, data_dir), "dropoff")


DROPOFF_HOTSPOTS_BASIC_SQL = MINIMAL_CTE + """
SELECT DOLocationID, count(*) AS dropoff_count FROM basic GROUP BY DOLocationID
ORDER BY dropoff_count DESC, DOLocationID
"""


def hourly_traffic_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per pickup hour under basic cleaning."""
    return summaries.hourly_counts(_basic(spark, data_dir))


HOURLY_TRAFFIC_BASIC_SQL = MINIMAL_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count FROM basic
GROUP BY 1 ORDER BY 1
"""


# ---- narrow extract summaries --------------------------------------------

def _compact(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_compact(tables.extract(spark, data_dir))


def hot_routes_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 100 routes of the compactly cleaned extract with more than 5 trips."""
    return summaries.hot_routes_compact(_compact(spark, data_dir))


HOT_ROUTES_COMPACT_SQL = EXTRACT_CTE + """
SELECT PULocationID, DOLocationID, count(total_amount) AS trip_count, avg(total_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance
FROM compact GROUP BY PULocationID, DOLocationID HAVING count(total_amount) > 5
ORDER BY trip_count DESC, PULocationID, DOLocationID LIMIT 100
"""


def pickup_hotspots_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top 50 pickup zones of the compactly cleaned extract."""
    return summaries.pickup_hotspots_compact(_compact(spark, data_dir))


PICKUP_HOTSPOTS_COMPACT_SQL = EXTRACT_CTE + """
SELECT PULocationID, count(*) AS pickup_count, avg(total_amount) AS avg_fare
FROM compact GROUP BY PULocationID ORDER BY pickup_count DESC, PULocationID LIMIT 50
"""


def hourly_traffic_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per pickup hour of the compactly cleaned extract."""
    return summaries.hourly_traffic_compact(_compact(spark, data_dir))


HOURLY_TRAFFIC_COMPACT_SQL = EXTRACT_CTE + """
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour, count(total_amount) AS trip_count,
  avg(total_amount) AS avg_fare
FROM compact WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def passenger_stats_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean total per passenger count of the compactly cleaned extract."""
    return summaries.passenger_stats_compact(_compact(spark, data_dir))


PASSENGER_STATS_COMPACT_SQL = EXTRACT_CTE + """
SELECT passenger_count, count(*) AS trip_count, avg(total_amount) AS avg_fare
FROM compact WHERE passenger_count IS NOT NULL GROUP BY passenger_count ORDER BY passenger_count
"""


def route_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per route of the uncleaned extract, with a route label."""
    return summaries.route_revenue(tables.extract(spark, data_dir))


ROUTE_REVENUE_SQL = f"""
SELECT PULocationID, DOLocationID, CAST(PULocationID AS VARCHAR) || '->' || CAST(DOLocationID AS VARCHAR) AS route,
  count({nan_null('total_amount')}) AS trip_count, avg({nan_null('total_amount')}) AS avg_fare,
  coalesce(sum({nan_null('total_amount')}), 0.0) AS total_fare
FROM trip_samples WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
GROUP BY PULocationID, DOLocationID ORDER BY trip_count DESC, PULocationID, DOLocationID
"""


def pickup_hotspots_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per pickup zone of the uncleaned extract."""
    return summaries.pickup_hotspots_raw(tables.extract(spark, data_dir))


PICKUP_HOTSPOTS_RAW_SQL = f"""
SELECT PULocationID, count(*) AS pickup_count, avg({nan_null('trip_distance')}) AS avg_distance
FROM trip_samples WHERE PULocationID IS NOT NULL GROUP BY PULocationID ORDER BY pickup_count DESC, PULocationID
"""


def hourly_traffic_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and mean distance per pickup hour of the uncleaned extract."""
    return summaries.hourly_traffic_raw(tables.extract(spark, data_dir))


HOURLY_TRAFFIC_RAW_SQL = EXTRACT_CTE + f"""
SELECT CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, count(*) AS trip_count,
  avg({nan_null('trip_distance')}) AS avg_distance
FROM extract WHERE tpep_pickup_datetime IS NOT NULL GROUP BY 1 ORDER BY 1
"""


def route_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct directed route with its ``'PU->DO'`` label."""
    pairs = (
        tables.trips(spark, data_dir)
        .where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
        .select("PULocationID", "DOLocationID")
        .distinct()
    )
    return pairs.withColumn("route", labels.route_label("PULocationID", "DOLocationID"))


ROUTE_LABEL_SQL = """
SELECT DISTINCT PULocationID, DOLocationID,
  CAST(PULocationID AS VARCHAR) || '->' || CAST(DOLocationID AS VARCHAR) AS route
FROM yellow_trips WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
"""
