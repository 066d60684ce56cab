"""Loading the trip, extract, ride and zone tables of a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators.cleaning import clean
from taxilens.sources.trips import read_rides, read_zones, scan_trip_extract, scan_trip_parquet


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def trips(spark: SparkSession, data_dir: str, row_id: str | None = None) -> DataFrame:
    """The metered trip table in the canonical 18-column schema, and a column that numbers its rows if one is named."""
    return scan_trip_parquet(spark, table_path(data_dir, "yellow_trips"), row_id)


def cleaned_trips(spark: SparkSession, data_dir: str, profile: str = "strict") -> DataFrame:
    return clean(trips(spark, data_dir), profile)


def extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """The narrow trip extract with parsed times."""
    return scan_trip_extract(spark, table_path(data_dir, "trip_samples"))


def rides(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_rides(spark, table_path(data_dir, "fare_rides"))


def zones(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_zones(spark, table_path(data_dir, "taxi_zones"))


def raw_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "zone_lookup_raw"))
