"""Zone dimension queries and the trip summaries that join zones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from taxilens.operators import sketches, summaries, zones
from taxilens.plans import tables
from taxilens.plans.sql_base import STRICT_CTE
from taxilens.plans.trip_queries import DROPOFF_HOTSPOTS_SELECT, PICKUP_HOTSPOTS_SELECT
from taxilens.session import run_folder


def centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per zone id from the zone table, the last stored row winning."""
    scan = spark.read.parquet(tables.table_path(data_dir, "taxi_zones"))
    return zones.zone_centroids(zones.with_storage_order(scan))


def normalize_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The raw zone lookup with normalised headers and parsed ids."""
    return zones.normalize_zones(tables.raw_zone_lookup(spark, data_dir))


_NORMALIZED = r"""
WITH normalized AS (
  SELECT * FROM (
    SELECT CASE WHEN regexp_full_match(trim(LocationID), '[+-]?[0-9]+(\.0*)?')
                THEN TRY_CAST(regexp_extract(trim(LocationID), '^([+-]?[0-9]+)', 1) AS INTEGER) END AS location_id,
      Borough AS borough, Zone AS zone_name, CAST(NULL AS DOUBLE) AS latitude, CAST(NULL AS DOUBLE) AS longitude
    FROM zone_lookup_raw
  ) WHERE location_id IS NOT NULL
)
"""

NORMALIZE_ZONES_SQL = _NORMALIZED + "SELECT * FROM normalized"


def fill_zone_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalised raw zones with deterministic imputed coordinates and a flag."""
    return zones.fill_zone_coordinates(zones.normalize_zones(tables.raw_zone_lookup(spark, data_dir)))


FILL_ZONE_COORDINATES_SQL = _NORMALIZED + """
SELECT location_id, borough, zone_name,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN 40.7128 + (location_id % 100) * 0.001 ELSE latitude END
    AS latitude,
  CASE WHEN latitude IS NULL OR longitude IS NULL THEN -74.0060 + ((location_id // 100) % 100) * 0.001
    ELSE longitude END AS longitude,
  latitude IS NULL OR longitude IS NULL AS is_imputed
FROM normalized
"""


def assign_zone_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone rows without ids numbered 1..n by borough, name, latitude, longitude."""
    return zones.assign_zone_ids(tables.zones(spark, data_dir).drop("location_id"))


ASSIGN_ZONE_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY borough NULLS FIRST, zone_name NULLS FIRST, latitude NULLS FIRST,
                                        longitude NULLS FIRST) AS INTEGER) AS location_id,
  borough, zone_name, latitude, longitude
FROM taxi_zones
"""


def zone_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """One representative point, borough and name per zone id."""
    return centroids(spark, data_dir)


# Storage order of the single zone file is its scan order.
_CENTROIDS = """
WITH ordered AS (SELECT *, row_number() OVER () AS pos FROM taxi_zones),
centroids AS (
  SELECT location_id, borough, zone_name, latitude, longitude FROM (
    SELECT *, row_number() OVER (PARTITION BY location_id ORDER BY pos DESC) AS newest FROM ordered
  ) WHERE newest = 1
)
"""

ZONE_CENTROIDS_SQL = _CENTROIDS + "SELECT * FROM centroids"


def zone_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone id to lat, lon, borough and zone for zones with usable coordinates.

    The same content is written as one JSON object, ``zone_mapping.json``, to a folder of the run.
    """
    mapping = zones.zone_mapping(centroids(spark, data_dir))
    zones.zone_mapping_json(mapping).coalesce(1).write.text(f"{run_folder(spark, 'zones')}/zone_mapping.json")
    return mapping


ZONE_MAPPING_SQL = _CENTROIDS + """
SELECT location_id, latitude AS lat, longitude AS lon, borough, zone_name AS zone FROM centroids
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND isfinite(latitude) AND isfinite(longitude)
"""


def zone_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every stored zone row as a map point."""
    return zones.zone_points(tables.zones(spark, data_dir))


ZONE_POINTS_SQL = "SELECT latitude AS lat, longitude AS lon FROM taxi_zones"


def borough_zone_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone rows per borough, largest first."""
    return zones.borough_zone_counts(tables.zones(spark, data_dir))


BOROUGH_ZONE_COUNTS_SQL = """
SELECT borough, count(*) AS zone_count FROM taxi_zones WHERE borough IS NOT NULL
GROUP BY borough ORDER BY zone_count DESC, borough
"""


def pickup_hotspot_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 50 pickup zones placed on the map."""
    strict = tables.cleaned_trips(spark, data_dir, "strict")
    return zones.hotspot_geo(summaries.pickup_hotspots(strict), centroids(spark, data_dir), "pickup")


PICKUP_HOTSPOT_GEO_SQL = STRICT_CTE.replace("WITH valid AS", _CENTROIDS.strip() + ",\nvalid AS", 1) + f"""
, pu AS ({PICKUP_HOTSPOTS_SELECT})
SELECT c.latitude AS lat, c.longitude AS lon, pu.pickup_count, pu.PULocationID
FROM pu JOIN centroids c ON pu.PULocationID = c.location_id
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
"""


def dropoff_hotspot_geo(spark: SparkSession, data_dir: str) -> DataFrame:
    """The top 50 drop-off zones placed on the map."""
    strict = tables.cleaned_trips(spark, data_dir, "strict")
    return zones.hotspot_geo(summaries.dropoff_hotspots(strict), centroids(spark, data_dir), "dropoff")


DROPOFF_HOTSPOT_GEO_SQL = STRICT_CTE.replace("WITH valid AS", _CENTROIDS.strip() + ",\nvalid AS", 1) + f"""
, dof AS ({DROPOFF_HOTSPOTS_SELECT})
SELECT c.latitude AS lat, c.longitude AS lon, dof.dropoff_count, dof.DOLocationID
FROM dof JOIN centroids c ON dof.DOLocationID = c.location_id
WHERE c.latitude IS NOT NULL AND c.longitude IS NOT NULL
"""


def borough_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fare and distance between pickup and drop-off boroughs."""
    return zones.borough_flows(tables.cleaned_trips(spark, data_dir, "strict"), centroids(spark, data_dir))


BOROUGH_FLOWS_SQL = STRICT_CTE.replace("WITH valid AS", _CENTROIDS.strip() + ",\nvalid AS", 1) + """
SELECT coalesce(p.borough, 'Unknown') AS pickup_borough, coalesce(d.borough, 'Unknown') AS dropoff_borough,
  count(*) AS trip_count, avg(s.total_amount) AS avg_fare, avg(s.trip_distance) AS avg_distance
FROM strict s
LEFT JOIN centroids p ON s.PULocationID = p.location_id
LEFT JOIN centroids d ON s.DOLocationID = d.location_id
GROUP BY 1, 2 ORDER BY 1, 2
"""


def approx_distinct_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct routes per pickup borough and overall."""
    return zones.approx_distinct_routes(tables.cleaned_trips(spark, data_dir, "strict"), centroids(spark, data_dir))


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of the trip total per pickup zone."""
    return sketches.fare_quantiles(tables.cleaned_trips(spark, data_dir, "strict"))
