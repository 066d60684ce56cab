"""Trip cleaning profiles, the cleaning audit and the quarantine split.

A profile is an ordered list of named rules. Each rule is a boolean column
expression; a row is kept when every rule is true (NULL counts as false).
The same rule list serves the filters, the audit and the quarantine reasons,
so they can never disagree.

Profiles, from loosest to strictest:

- ``minimal``: both zone ids known and ``0 < total_amount < 1000``;
- ``basic``: minimal plus a known pickup time;
- ``compact``: minimal plus ``0 < trip_distance < 100`` when that column exists;
- ``validity``: minimal, both times known, ``0 < trip_distance < 100`` and
  ``0 < passenger_count <= 6``;
- ``strict``: validity, then the derived features, then
  ``0 < trip_duration_minutes < 180``, ``speed_mph < 100`` and
  ``tip_percentage < 100``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.functions.features import less_than, strictly_between
from taxilens.operators.enrich import enrich_trips

Rule = tuple[str, Column]

PROFILES = ("minimal", "basic", "compact", "validity", "strict")


def _zone_rule() -> Rule:
    return "missing_zone", F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull()


def _total_rule(low: float = 0.0, high: float = 1000.0) -> Rule:
    return "bad_total", strictly_between("total_amount", low, high)


def _distance_rule(low: float = 0.0, high: float = 100.0) -> Rule:
    return "bad_distance", strictly_between("trip_distance", low, high)


def rules_for(profile: str, columns: list[str] | None = None) -> list[Rule]:
    """The ordered rules of ``profile``; ``columns`` lets ``compact`` skip absent ones."""
    minimal = [_zone_rule(), _total_rule()]
    if profile == "minimal":
        return minimal
    if profile == "basic":
        return minimal + [("missing_time", F.col("tpep_pickup_datetime").isNotNull())]
    if profile == "compact":
        if columns is not None and "trip_distance" not in columns:
            return minimal
        return minimal + [_distance_rule()]
    validity = minimal + [
        ("missing_time", F.col("tpep_pickup_datetime").isNotNull() & F.col("tpep_dropoff_datetime").isNotNull()),
        _distance_rule(),
        ("bad_passengers", (F.col("passenger_count") > 0) & (F.col("passenger_count") <= 6)),
    ]
    if profile == "validity":
        return validity
    if profile == "strict":
        return validity + [
            ("bad_duration", strictly_between("trip_duration_minutes", 0.0, 180.0)),
            ("bad_speed", less_than("speed_mph", 100.0)),
            ("bad_tip", less_than("tip_percentage", 100.0)),
        ]
    raise ValueError(f"unknown cleaning profile {profile!r}; expected one of {PROFILES}")


def _all_of(rules: list[Rule]) -> Column:
    # A plain conjunction: a filter treats NULL as false already, and leaving
    # the comparisons bare lets Catalyst push them into the Parquet scan
    # (row-group skipping on min/max statistics).
    keep = None
    for _, predicate in rules:
        keep = predicate if keep is None else keep & predicate
    return keep


def _prepared(df: DataFrame, profile: str) -> DataFrame:
    # The strict rules look at derived columns, so enrich first; the
    # projection is lazy and collapses into the scan's stage.
    return enrich_trips(df) if profile == "strict" else df


def keep_predicate(df: DataFrame, profile: str) -> Column:
    """One boolean column that is true exactly for the rows ``profile`` keeps."""
    return _all_of(rules_for(profile, df.columns))


def clean(df: DataFrame, profile: str = "strict") -> DataFrame:
    """Rows of ``df`` kept by ``profile``, unchanged (strict also adds its features).

    Repeated rows are kept as often as stored. Applying a profile twice gives
    the same rows as applying it once.
    """
    prepared = _prepared(df, profile)
    return prepared.where(keep_predicate(prepared, profile))


def clean_minimal(df: DataFrame) -> DataFrame:
    return clean(df, "minimal")


def clean_basic(df: DataFrame) -> DataFrame:
    return clean(df, "basic")


def clean_compact(df: DataFrame) -> DataFrame:
    return clean(df, "compact")


def clean_validity(df: DataFrame) -> DataFrame:
    return clean(df, "validity")


def clean_strict(df: DataFrame) -> DataFrame:
    return clean(df, "strict")


def cleaning_audit(df: DataFrame, profile: str = "strict") -> DataFrame:
    """Rows before and after cleaning, rows removed and percent removed, in one pass.

    The percentage is 0 for empty input.
    """
    prepared = _prepared(df, profile)
    keep = keep_predicate(prepared, profile)
    counts = prepared.agg(
        F.count(F.lit(1)).alias("rows_before"),
        F.count_if(F.coalesce(keep, F.lit(False))).alias("rows_after"),
    )
    removed = F.col("rows_before") - F.col("rows_after")
    return counts.select(
        "rows_before",
        "rows_after",
        removed.alias("rows_removed"),
        F.coalesce(F.try_divide(removed * F.lit(100.0), F.col("rows_before")), F.lit(0.0)).alias("removal_percent"),
    )


def failure_reason(df: DataFrame, profile: str = "strict") -> Column:
    """Name of the first rule a row fails under ``profile``; NULL when it passes."""
    reason = None
    for name, predicate in rules_for(profile, df.columns):
        failed = ~F.coalesce(predicate, F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    return reason


def with_failure_reason(df: DataFrame, profile: str = "strict") -> DataFrame:
    """``df`` (plus strict features) with a ``reason`` column, NULL for rows that pass."""
    prepared = _prepared(df, profile)
    return prepared.withColumn("reason", failure_reason(prepared, profile))
