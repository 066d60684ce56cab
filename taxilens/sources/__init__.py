"""Readers and writers: trip, extract, ride and zone tables; result sinks."""

from taxilens.sources.sinks import write_csv, write_json, write_parquet
from taxilens.sources.trips import (
    conform,
    read_rides,
    read_zones,
    scan_trip_csv,
    scan_trip_extract,
    scan_trip_folder,
    scan_trip_parquet,
)

__all__ = [
    "conform",
    "read_rides",
    "read_zones",
    "scan_trip_csv",
    "scan_trip_extract",
    "scan_trip_folder",
    "scan_trip_parquet",
    "write_csv",
    "write_json",
    "write_parquet",
]
