"""Shared SQL fragments (DuckDB dialect) that restate the queries for cross-engine tests.

Each fragment defines the cleaned trip sets of one cleaning profile as a CTE
list over the stored tables; the query modules append their own SELECT.
NaN fails every comparison, so each double comparison carries an explicit
``NOT isnan`` guard, and day of week is shifted so Sunday is 1.
"""

# Strictly cleaned, enriched trips as CTE ``strict``.
STRICT_CTE = """
WITH valid AS (
  SELECT * FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND total_amount > 0 AND total_amount < 1000 AND NOT isnan(total_amount)
    AND tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL
    AND trip_distance > 0 AND trip_distance < 100 AND NOT isnan(trip_distance)
    AND passenger_count > 0 AND passenger_count <= 6
), timed AS (
  SELECT *,
    CAST(hour(tpep_pickup_datetime) AS INTEGER) AS pickup_hour,
    CAST(day(tpep_pickup_datetime) AS INTEGER) AS pickup_day,
    CAST(dayofweek(tpep_pickup_datetime) + 1 AS INTEGER) AS pickup_dayofweek,
    CAST(month(tpep_pickup_datetime) AS INTEGER) AS pickup_month,
    (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0
      AS trip_duration_minutes
  FROM valid
), enriched AS (
  SELECT *,
    CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0) ELSE 0.0 END AS speed_mph,
    CASE WHEN fare_amount > 0 AND NOT isnan(fare_amount) THEN tip_amount / fare_amount * 100.0 ELSE 0.0 END
      AS tip_percentage
  FROM timed
), strict AS (
  SELECT * FROM enriched
  WHERE trip_duration_minutes > 0 AND trip_duration_minutes < 180
    AND speed_mph < 100 AND NOT isnan(speed_mph)
    AND tip_percentage < 100 AND NOT isnan(tip_percentage)
)
"""

# Minimally and basically cleaned trips as CTEs ``minimal`` and ``basic``.
MINIMAL_CTE = """
WITH minimal AS (
  SELECT * FROM yellow_trips
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND total_amount > 0 AND total_amount < 1000 AND NOT isnan(total_amount)
), basic AS (
  SELECT * FROM minimal WHERE tpep_pickup_datetime IS NOT NULL
)
"""

# The narrow extract with parsed pickup time (``extract``) and its compact cleaning (``compact``).
EXTRACT_CTE = r"""
WITH extract AS (
  SELECT * REPLACE (
    CASE WHEN regexp_full_match(trim(tpep_pickup_datetime),
                                '[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?')
         THEN TRY_CAST(replace(trim(tpep_pickup_datetime), 'T', ' ') AS TIMESTAMP) END AS tpep_pickup_datetime)
  FROM trip_samples
), compact AS (
  SELECT * FROM extract
  WHERE PULocationID IS NOT NULL AND DOLocationID IS NOT NULL
    AND total_amount > 0 AND total_amount < 1000 AND NOT isnan(total_amount)
    AND trip_distance > 0 AND trip_distance < 100 AND NOT isnan(trip_distance)
)
"""


def nan_null(col: str) -> str:
    """SQL for a double with NaN turned into NULL."""
    return f"CASE WHEN isnan({col}) THEN NULL ELSE {col} END"
