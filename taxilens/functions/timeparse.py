"""Strict parsing of trip times delivered as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Date, a space or 'T', time, and an optional fraction of a second.
TRIP_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?\z"


def parse_trip_time(text: str | Column) -> Column:
    """Parse trip time text into a wall-clock ``timestamp_ntz``.

    After trimming spaces the text must be ``YYYY-MM-DD HH:MM:SS`` (or with
    ``T`` between date and time), optionally with a fraction of a second,
    which is kept to microseconds. Anything else - empty, blank, words,
    impossible dates or hours - gives NULL instead of an error.
    """
    c = F.col(text) if isinstance(text, str) else text
    trimmed = F.trim(c.cast("string"))
    return F.when(trimmed.rlike(TRIP_TIME_PATTERN), trimmed.try_cast("timestamp_ntz"))
