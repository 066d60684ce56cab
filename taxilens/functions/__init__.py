"""Column expressions: scalar functions used by the operators.

Everything here returns a ``pyspark.sql.Column`` built from built-in
functions, so it stays inside whole-stage code generation.
"""

from taxilens.functions.features import (
    fare_per_mile,
    haversine_miles,
    nan_to_null,
    strictly_between,
    tip_percentage,
    trip_duration_minutes,
    trip_speed_mph,
)
from taxilens.functions.labels import route_label, route_summary_label, cluster_summary_label, weekday_name
from taxilens.functions.timeparse import parse_trip_time

__all__ = [
    "fare_per_mile",
    "haversine_miles",
    "nan_to_null",
    "parse_trip_time",
    "route_label",
    "route_summary_label",
    "strictly_between",
    "tip_percentage",
    "trip_duration_minutes",
    "trip_speed_mph",
    "weekday_name",
]
