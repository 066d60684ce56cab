"""Numeric trip features as column expressions.

Spark orders NaN above every number, so ``NaN > 0`` is true. The trip rules
treat NaN as failing every comparison, which is why the comparison helpers
here guard against NaN explicitly.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_MILES = 3958.8


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def nan_to_null(col: str | Column) -> Column:
    """NaN becomes NULL, so that aggregates skip it the way they skip NULL."""
    c = _c(col)
    return F.when(~F.isnan(c), c)


def greater_than(col: str | Column, bound: float) -> Column:
    """``col > bound`` that is false for NaN and NULL-propagating for NULL."""
    c = _c(col)
    return (c > F.lit(bound)) & ~F.isnan(c)


def less_than(col: str | Column, bound: float) -> Column:
    """``col < bound`` that is false for NaN."""
    c = _c(col)
    return (c < F.lit(bound)) & ~F.isnan(c)


def strictly_between(col: str | Column, low: float, high: float, include_high: bool = False) -> Column:
    """``low < col < high`` (or ``<= high``), false for NaN, NULL for NULL."""
    c = _c(col)
    upper = c <= F.lit(high) if include_high else c < F.lit(high)
    return (c > F.lit(low)) & upper & ~F.isnan(c)


def trip_duration_minutes(pickup: str | Column, dropoff: str | Column) -> Column:
    """Minutes between two wall-clock times, each cut to whole epoch seconds first.

    ``unix_timestamp`` of a zone-less timestamp counts wall-clock seconds, so a
    trip across a daylight-saving change keeps its metered length.
    """
    seconds = F.unix_timestamp(_c(dropoff)) - F.unix_timestamp(_c(pickup))
    return (seconds / F.lit(60.0)).cast("double")


def wall_clock_micros(time: str | Column) -> Column:
    """Microseconds of a zone-less time since 1970, fractions of a second included."""
    fraction = F.date_format(_c(time), "SSSSSS").cast("long")
    return F.unix_timestamp(_c(time)) * F.lit(1_000_000) + fraction


def wall_clock_time(micros: str | Column) -> Column:
    """The zone-less time of that many microseconds since 1970."""
    seconds = (_c(micros).cast("decimal(18,0)") / F.lit(1_000_000)).cast("decimal(18,6)")
    return F.lit("1970-01-01 00:00:00").cast("timestamp_ntz") + F.make_dt_interval(secs=seconds)


def trip_speed_mph(distance: str | Column, minutes: str | Column) -> Column:
    """Miles per hour when the duration is positive, else 0."""
    m = _c(minutes)
    return F.when(greater_than(m, 0.0), _c(distance) / (m / F.lit(60.0))).otherwise(F.lit(0.0))


def tip_percentage(tip: str | Column, fare: str | Column) -> Column:
    """Tip as a percentage of the fare when the fare is positive, else 0."""
    f = _c(fare)
    return F.when(greater_than(f, 0.0), _c(tip) / f * F.lit(100.0)).otherwise(F.lit(0.0))


def fare_per_mile(total: str | Column, distance: str | Column) -> Column:
    """Total over distance; NULL where the division is undefined."""
    return F.try_divide(_c(total), _c(distance))


def haversine_miles(lat1: str | Column, lon1: str | Column, lat2: str | Column, lon2: str | Column) -> Column:
    """Great-circle distance in miles between two points given in degrees."""
    f1, f2 = F.radians(_c(lat1)), F.radians(_c(lat2))
    dphi = f2 - f1
    dlmb = F.radians(_c(lon2)) - F.radians(_c(lon1))
    a = F.pow(F.sin(dphi / 2), 2) + F.cos(f1) * F.cos(f2) * F.pow(F.sin(dlmb / 2), 2)
    # Rounding can push a a hair above 1 for antipodal points; asin would then be NaN.
    return F.lit(2 * EARTH_RADIUS_MILES) * F.asin(F.sqrt(F.least(a, F.lit(1.0))))
