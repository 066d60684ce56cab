"""Per-trip derived features: calendar parts, duration, speed and tip share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from taxilens.functions.features import fare_per_mile, tip_percentage, trip_duration_minutes, trip_speed_mph


def time_features(df: DataFrame, ts: str = "tpep_pickup_datetime", prefix: str = "pickup_") -> DataFrame:
    """Hour, day of month, day of week (1 = Sunday) and month of a wall-clock time."""
    t = F.col(ts)
    return df.withColumns(
        {
            f"{prefix}hour": F.hour(t),
            f"{prefix}day": F.dayofmonth(t),
            f"{prefix}dayofweek": F.dayofweek(t),
            f"{prefix}month": F.month(t),
        }
    )


def enrich_trips(df: DataFrame) -> DataFrame:
    """Add calendar parts, duration in minutes, speed in mph and tip percentage.

    Every row is kept. Duration is NULL when either time is NULL and negative
    when the drop-off is earlier; speed is 0 unless the duration is positive;
    the tip share is 0 unless the fare is positive.
    """
    with_time = time_features(df)
    with_duration = with_time.withColumn(
        "trip_duration_minutes", trip_duration_minutes("tpep_pickup_datetime", "tpep_dropoff_datetime")
    )
    return with_duration.withColumns(
        {
            "speed_mph": trip_speed_mph("trip_distance", "trip_duration_minutes"),
            "tip_percentage": tip_percentage("tip_amount", "fare_amount"),
        }
    )


def basic_time_features(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """The basic profile's calendar parts: ``hour``, ``day_of_week`` and ``month``."""
    t = F.col(ts)
    return df.withColumns({"hour": F.hour(t), "day_of_week": F.dayofweek(t), "month": F.month(t)})


def with_fare_per_mile(df: DataFrame) -> DataFrame:
    """Add ``fare_per_mile`` and keep only trips where it is defined and positive."""
    ratio = fare_per_mile("total_amount", "trip_distance")
    out = df.withColumn("fare_per_mile", ratio)
    return out.where((F.col("fare_per_mile") > 0) & ~F.isnan("fare_per_mile"))
