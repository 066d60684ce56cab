"""A stored daily summary per pickup zone that late trip files keep correct.

Each refresh reads only files it has not seen, adds their trips to the days they touch and writes these days anew, beside
their older versions::

    <table>/days/pickup_date=2023-01-05/run=r00000002-5f3c.../   the day's totals after that refresh
    <table>/log/                                                 per refresh its files and the days it wrote

The log entry is one file, written last. A refresh that stops before it has changed nothing: the log still points to the
older versions, and the next refresh takes the same files again. Days without new trips keep their files. Superseded
versions are not read and may be deleted at any time.
"""

from __future__ import annotations

import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators.cleaning import clean
from taxilens.plans.sql_base import STRICT_CTE
from taxilens.session import run_folder
from taxilens.sources.folders import glob_entries, leaf_files, path_exists
from taxilens.sources.trips import scan_trip_parquet

KEYS = ["pickup_date", "PULocationID"]
DAY_SCHEMA = "PULocationID int, trip_count bigint, total_revenue double, total_distance double, pickup_date date, run string"
LOG_SCHEMA = "run string, files array<string>, days array<date>"


def zone_day_totals(trips: DataFrame) -> DataFrame:
    """Trips, revenue and miles per pickup day and zone of cleaned trips: sums, so that more trips can be added."""
    return trips.groupBy(F.col("tpep_pickup_datetime").cast("date").alias("pickup_date"), "PULocationID").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("total_amount").alias("total_revenue"),
        F.sum("trip_distance").alias("total_distance"),
    )


def _log(spark: SparkSession, table: str) -> DataFrame:
    path = f"{table}/log"
    return spark.read.schema(LOG_SCHEMA).json(path) if path_exists(spark, path) else spark.createDataFrame([], LOG_SCHEMA)


def _current_days(spark: SparkSession, table: str) -> DataFrame:
    """The latest logged version of every day."""
    if not path_exists(spark, f"{table}/days"):
        return spark.createDataFrame([], DAY_SCHEMA)
    latest = _log(spark, table).select("run", F.explode("days").alias("pickup_date"))
    latest = latest.groupBy("pickup_date").agg(F.max("run").alias("run"))
    return spark.read.schema(DAY_SCHEMA).parquet(f"{table}/days").join(latest, ["pickup_date", "run"])


def read_zone_days(spark: SparkSession, table: str) -> DataFrame:
    """The summary as of the last finished refresh, one row per pickup day and zone."""
    return _current_days(spark, table).select(
        *KEYS,
        "trip_count",
        "total_revenue",
        (F.col("total_revenue") / F.col("trip_count")).alias("avg_fare"),
        (F.col("total_distance") / F.col("trip_count")).alias("avg_distance"),
    )


def refresh_zone_days(spark: SparkSession, source: str, table: str, pattern: str = "*.parquet") -> list[str]:
    """Add the strictly cleaned trips of new Parquet files in ``source`` to the summary at ``table``.

    A file counts as seen by its path. Returns the files added. Only one refresh of a table may run at a time.
    """
    log = _log(spark, table)
    seen = {r[0] for r in log.select(F.explode("files")).collect()}
    new = [f for entry in glob_entries(spark, source, pattern) for f in leaf_files(spark, entry) if f not in seen]
    if not new:
        return []
    run = f"r{log.count() + 1:08d}-{uuid.uuid4().hex[:12]}"
    added = zone_day_totals(clean(scan_trip_parquet(spark, new), "strict")).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        days = added.select("pickup_date").distinct()
        before = _current_days(spark, table).join(days, "pickup_date", "left_semi").select(*added.columns)
        totals = before.unionByName(added).groupBy(*KEYS).agg(
            *[F.sum(c).alias(c) for c in ("trip_count", "total_revenue", "total_distance")]
        )
        versions = totals.withColumn("run", F.lit(run)).repartition("pickup_date")
        versions.write.mode("append").partitionBy("pickup_date", "run").parquet(f"{table}/days")
        touched = [r[0] for r in days.collect()]
    finally:
        added.unpersist()
    _record(spark, table, run, new, touched)
    return new


def _record(spark: SparkSession, table: str, run: str, files: list[str], days: list) -> None:
    spark.createDataFrame([(run, files, days)], LOG_SCHEMA).coalesce(1).write.mode("append").json(f"{table}/log")


def zone_day_refresh_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily summary per pickup zone after a refresh from the folder's trip files."""
    table = run_folder(spark, "zone-days")
    refresh_zone_days(spark, data_dir, table, "yellow_trips*.parquet")
    return read_zone_days(spark, table)


ZONE_DAY_REFRESH_RUN_SQL = STRICT_CTE + """
SELECT CAST(tpep_pickup_datetime AS DATE) AS pickup_date, PULocationID, count(*) AS trip_count,
  sum(total_amount) AS total_revenue, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM strict GROUP BY 1, 2
"""
