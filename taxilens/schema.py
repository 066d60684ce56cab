"""Canonical column sets and Spark schemas for the trip, ride and zone tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The 18 columns of a metered trip record, in feed order.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("RatecodeID", T.IntegerType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("payment_type", T.IntegerType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
    ]
)
TRIP_COLUMNS = [f.name for f in TRIP_SCHEMA.fields]

# The narrow trip extract: eight columns, no fare_amount.
EXTRACT_SCHEMA = T.StructType(
    [
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("PULocationID", T.IntegerType()),
        T.StructField("DOLocationID", T.IntegerType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
    ]
)
EXTRACT_COLUMNS = [f.name for f in EXTRACT_SCHEMA.fields]

# Columns added by the trip enrichment step, in order.
ENRICHED_COLUMNS = [
    "pickup_hour",
    "pickup_day",
    "pickup_dayofweek",
    "pickup_month",
    "trip_duration_minutes",
    "speed_mph",
    "tip_percentage",
]

# Rides with coordinates and the fare charged (the fare model's input).
RIDE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("pickup_datetime", T.TimestampNTZType()),
        T.StructField("pickup_longitude", T.DoubleType()),
        T.StructField("pickup_latitude", T.DoubleType()),
        T.StructField("dropoff_longitude", T.DoubleType()),
        T.StructField("dropoff_latitude", T.DoubleType()),
        T.StructField("passenger_count", T.IntegerType()),
    ]
)

# The processed zone dimension.
ZONE_SCHEMA = T.StructType(
    [
        T.StructField("location_id", T.IntegerType()),
        T.StructField("borough", T.StringType()),
        T.StructField("zone_name", T.StringType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
    ]
)
ZONE_COLUMNS = [f.name for f in ZONE_SCHEMA.fields]
