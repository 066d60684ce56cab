"""The zone dimension: header normalisation, ids, coordinates, lookups and joins.

Zone tables are keyed by taxi zone codes, so they stay small at any scale of
trip data; joins against them broadcast the zone side after a size check.
Trip-side work is pre-aggregated to one row per zone or route before it
meets the zones, so the join never touches trip-sized data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from taxilens.functions.features import nan_to_null
from taxilens.operators.summaries import ROUTE_KEYS, ranked
from taxilens.schema import ZONE_COLUMNS
from taxilens.session import shared_root

# Header substrings, tried in this order, that name each zone column.
HEADER_RULES = [
    ("location_id", "location", None),
    ("borough", "borough", None),
    ("zone_name", "zone", "service"),
    ("latitude", "lat", None),
    ("longitude", "lon", None),
]

# Integer ids, or numbers with only zeros after the point.
ZONE_ID_PATTERN = r"^[+-]?[0-9]+(\.0*)?\z"

# Base point and step of the deterministic placement of zones without coordinates.
IMPUTE_BASE_LAT = 40.7128
IMPUTE_BASE_LON = -74.0060
IMPUTE_STEP = 0.001


def header_mapping(headers: list[str]) -> dict[str, str]:
    """Target zone column -> source header.

    Headers are compared lower-cased. A header equal to a target name wins
    that target. Otherwise each header claims the first target whose
    substring it contains (``zone`` only without ``service``); two headers
    claiming one target is an error.
    """
    lowered = {h: h.strip().lower() for h in headers}
    mapping: dict[str, str] = {}
    for target in ZONE_COLUMNS:
        exact = [h for h, low in lowered.items() if low == target]
        if len(exact) > 1:
            raise ValueError(f"zone headers {exact} all name {target!r}")
        if exact:
            mapping[target] = exact[0]
    claims: dict[str, list[str]] = {}
    for header, low in lowered.items():
        if header in mapping.values():
            continue
        for target, needle, excluded in HEADER_RULES:
            if needle in low and (excluded is None or excluded not in low):
                claims.setdefault(target, []).append(header)
                break
    for target, claimants in claims.items():
        if target in mapping:
            continue
        if len(claimants) > 1:
            raise ValueError(f"zone headers {claimants} collide on {target!r}")
        mapping[target] = claimants[0]
    return mapping


def parse_zone_id(col: str | Column) -> Column:
    """Zone id text to int: trimmed integers, or numbers with only zeros after the point; else NULL."""
    c = F.trim((F.col(col) if isinstance(col, str) else col).cast("string"))
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(ZONE_ID_PATTERN), whole.try_cast("int"))


def normalize_zones(df: DataFrame) -> DataFrame:
    """Map a zone file's headers to the five zone columns and parse ids.

    Rows whose id does not parse are dropped; other columns are dropped; an
    absent column is NULL. Text is kept exactly as stored.
    """
    mapping = header_mapping(df.columns)
    types = {"location_id": None, "borough": "string", "zone_name": "string", "latitude": "double",
             "longitude": "double"}
    cols = []
    for target in ZONE_COLUMNS:
        if target not in mapping:
            default = "int" if target == "location_id" else types[target]
            cols.append(F.lit(None).cast(default).alias(target))
            continue
        src = F.col(f"`{mapping[target]}`")
        if target == "location_id":
            cols.append(parse_zone_id(src).alias(target))
        elif types[target] == "double":
            cols.append(F.trim(src.cast("string")).try_cast("double").alias(target))
        else:
            cols.append(src.cast("string").alias(target))
    return df.select(*cols).where(F.col("location_id").isNotNull())


def fill_zone_coordinates(df: DataFrame) -> DataFrame:
    """Give zones without latitude or longitude a deterministic point and flag them.

    latitude = 40.7128 + (id mod 100) x 0.001 and longitude = -74.0060 +
    (floor(id / 100) mod 100) x 0.001 replace both values of any row missing
    either one. No noise is added.
    """
    for name in ("latitude", "longitude"):
        if name not in df.columns:
            df = df.withColumn(name, F.lit(None).cast("double"))
    missing = F.col("latitude").isNull() | F.col("longitude").isNull()
    zone_id = F.col("location_id").cast("long")
    lat = F.lit(IMPUTE_BASE_LAT) + F.pmod(zone_id, F.lit(100)) * F.lit(IMPUTE_STEP)
    lon = F.lit(IMPUTE_BASE_LON) + F.pmod(F.floor(zone_id / F.lit(100)), F.lit(100)) * F.lit(IMPUTE_STEP)
    return df.select(
        *[c for c in df.columns if c not in ("latitude", "longitude")],
        F.when(missing, lat).otherwise(F.col("latitude")).alias("latitude"),
        F.when(missing, lon).otherwise(F.col("longitude")).alias("longitude"),
        missing.alias("is_imputed"),
    ).select(*ZONE_COLUMNS, "is_imputed")


def assign_zone_ids(df: DataFrame, order: list[str] | None = None) -> DataFrame:
    """Consecutive ids 1..n in the given order (ascending, NULLs first), without a global window.

    The rows are range-sorted across partitions; each partition's row count
    gives its offset (a table with one row per partition), and a row's id is
    its offset plus its position inside the partition. The sorted rows are
    checkpointed first so that counting and numbering see the same layout.
    """
    order = ["borough", "zone_name", "latitude", "longitude"] if order is None else order
    shared_root(df.sparkSession)  # checkpoints go to the cluster's shared folder
    sorted_rows = (
        df.orderBy(*[F.col(c).asc_nulls_first() for c in order])
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_seq", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    per_part = sorted_rows.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"))
    offsets = per_part.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
                              F.lit(0))
    )
    numbered = sorted_rows.join(F.broadcast(offsets.select("_part", "_first", "_offset")), "_part")
    ids = (F.col("_offset") + F.col("_seq") - F.col("_first") + 1).cast("int").alias("location_id")
    return numbered.select(ids, *[c for c in df.columns if c != "location_id"])


def with_storage_order(scan: DataFrame) -> DataFrame:
    """Add ``_file`` and ``_row`` (file path, row position) from a direct file scan."""
    return scan.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))


def zone_centroids(zones: DataFrame, order_cols: list[str] | None = None) -> DataFrame:
    """One point, borough and name per zone id; the last stored row wins for a repeated id.

    ``order_cols`` give the storage order (default ``_file``, ``_row`` from
    :func:`with_storage_order`). Absent borough or name columns become
    ``Unknown`` and ``Zone_<id>``.
    """
    order_cols = ["_file", "_row"] if order_cols is None else order_cols
    value_cols = [c for c in ZONE_COLUMNS if c != "location_id" and c in zones.columns]
    latest = zones.groupBy("location_id").agg(
        F.max_by(F.struct(*value_cols), F.struct(*order_cols)).alias("v")
    )
    out = latest.select("location_id", *[F.col(f"v.{c}").alias(c) for c in value_cols])
    if "borough" not in out.columns:
        out = out.withColumn("borough", F.lit("Unknown"))
    if "zone_name" not in out.columns:
        out = out.withColumn("zone_name", F.concat(F.lit("Zone_"), F.col("location_id").cast("string")))
    for name in ("latitude", "longitude"):
        if name not in out.columns:
            out = out.withColumn(name, F.lit(None).cast("double"))
    return out.select(*ZONE_COLUMNS)


def _finite(col: str) -> Column:
    c = F.col(col)
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def zone_mapping(centroids: DataFrame) -> DataFrame:
    """Zone id to lat, lon, borough and zone for zones with finite coordinates."""
    return centroids.where(_finite("latitude") & _finite("longitude")).select(
        "location_id",
        F.col("latitude").alias("lat"),
        F.col("longitude").alias("lon"),
        "borough",
        F.col("zone_name").alias("zone"),
    )


def zone_mapping_json(mapping: DataFrame) -> DataFrame:
    """The mapping as one JSON object keyed by id text, in one row (``mapping_json``).

    A zone mapping is keyed by zone codes, so this one row stays small.
    """
    entry = F.struct(
        F.col("location_id").cast("string").alias("key"),
        F.struct("lat", "lon", "borough", "zone").alias("value"),
    )
    return mapping.agg(F.to_json(F.map_from_entries(F.array_sort(F.collect_list(entry)))).alias("mapping_json"))


def zone_points(zones: DataFrame) -> DataFrame:
    """The zone table projected to map points ``lat``, ``lon``; every stored row kept."""
    return zones.select(F.col("latitude").alias("lat"), F.col("longitude").alias("lon"))


def borough_zone_counts(zones: DataFrame) -> DataFrame:
    """Stored zone rows per non-NULL borough, largest first."""
    counts = zones.where(F.col("borough").isNotNull()).groupBy("borough").agg(F.count(F.lit(1)).alias("zone_count"))
    return ranked(counts, "zone_count", ["borough"])


def hotspot_geo(hotspots: DataFrame, centroids: DataFrame, side: str = "pickup") -> DataFrame:
    """Top zones placed on the map; zones without a point (or unknown ids) are dropped."""
    key, count_col = ("PULocationID", "pickup_count") if side == "pickup" else ("DOLocationID", "dropoff_count")
    points = centroids.where(F.col("latitude").isNotNull() & F.col("longitude").isNotNull()).select(
        F.col("location_id").alias(key), F.col("latitude").alias("lat"), F.col("longitude").alias("lon")
    )
    return hotspots.join(points, key, "inner").select("lat", "lon", count_col, key)


def _boroughs(centroids: DataFrame, key: str, name: str) -> DataFrame:
    return centroids.select(F.col("location_id").alias(key), F.col("borough").alias(name))


def borough_flows(trips: DataFrame, centroids: DataFrame) -> DataFrame:
    """Trips, mean fare and mean distance between pickup and drop-off boroughs.

    Trips are first reduced to one row per route (sums and counts), then the
    routes take their boroughs from the zone table and are re-aggregated, so
    the join sees at most one row per route. Unknown zones or NULL boroughs
    are ``Unknown``.
    """
    total, dist = nan_to_null("total_amount"), nan_to_null("trip_distance")
    per_route = trips.groupBy(*ROUTE_KEYS).agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(total).alias("fare_sum"),
        F.count(total).alias("fare_n"),
        F.sum(dist).alias("dist_sum"),
        F.count(dist).alias("dist_n"),
    )
    lookup = centroids.select("location_id", "borough")
    pickup = lookup.select(F.col("location_id").alias("PULocationID"), F.col("borough").alias("pickup_borough"))
    dropoff = lookup.select(F.col("location_id").alias("DOLocationID"), F.col("borough").alias("dropoff_borough"))
    named = per_route.join(pickup, "PULocationID", "left").join(dropoff, "DOLocationID", "left")
    unknown = F.lit("Unknown")
    return (
        named.groupBy(
            F.coalesce("pickup_borough", unknown).alias("pickup_borough"),
            F.coalesce("dropoff_borough", unknown).alias("dropoff_borough"),
        )
        .agg(
            F.sum("n").alias("trip_count"),
            F.try_divide(F.sum("fare_sum"), F.sum("fare_n")).alias("avg_fare"),
            F.try_divide(F.sum("dist_sum"), F.sum("dist_n")).alias("avg_distance"),
        )
    )


def approx_distinct_routes(trips: DataFrame, centroids: DataFrame, log_size: int = 13) -> DataFrame:
    """Estimated distinct directed routes per pickup borough, plus an ``ALL`` row.

    Scan tasks fill one HyperLogLog sketch (``2 ** log_size`` registers) per pickup zone, so a zone holding a third
    of all trips costs one sketch per task. Only these sketches meet the zone table, to be merged per borough.
    """
    route = F.shiftleft(F.col("PULocationID").cast("long"), 32) + F.col("DOLocationID")
    per_zone = trips.groupBy("PULocationID").agg(F.hll_sketch_agg(route, log_size).alias("sketch"))
    named = per_zone.join(_boroughs(centroids, "PULocationID", "borough"), "PULocationID", "left")
    named = named.withColumn("borough", F.coalesce("borough", F.lit("Unknown")))
    merged = named.rollup("borough").agg(
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("route_count"), F.grouping("borough").alias("_total")
    )
    return merged.select(F.when(F.col("_total") == 1, F.lit("ALL")).otherwise(F.col("borough")).alias("borough"), "route_count")
