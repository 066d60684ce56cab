"""Whole jobs: read, clean, summarise, cluster, write and report.

Each job takes explicit input and output locations (local paths or object
store URIs). The ``*_run`` functions of ``(spark, data_dir)`` at the end run
a job over a data folder's tables into a fresh folder under the session's
shared output root and return what the job reports.
"""

from __future__ import annotations

import datetime
import logging
import time

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from taxilens.operators import clustering, fares, insights, quality, summaries, zones
from taxilens.operators.cleaning import clean, cleaning_audit, with_failure_reason
from taxilens.operators.reporting import result_report, table_counts
from taxilens.plans import tables, trip_queries, zone_queries
from taxilens.schema import EXTRACT_SCHEMA, TRIP_COLUMNS
from taxilens.session import run_folder
from taxilens.sources.folders import list_entries
from taxilens.sources.sinks import write_all, write_csv, write_json, write_parquet
from taxilens.sources.trips import (
    conform,
    read_any,
    scan_trip_extract,
    scan_trip_folder,
    scan_trip_parquet,
    scan_zones,
)

log = logging.getLogger(__name__)

# Columns of the strictly cleaned trips that the summaries and clustering read.
ANALYSIS_COLUMNS = [
    "tpep_pickup_datetime", "PULocationID", "DOLocationID", "passenger_count", "trip_distance", "total_amount",
    "tip_amount", "pickup_hour", "pickup_dayofweek", "trip_duration_minutes", "speed_mph", "tip_percentage",
]

# Column that numbers the trips of a run, for its sample.
ROW_ID = "row_id"

STRICT_RESULTS = [
    "hot_routes", "pickup_hotspots", "dropoff_hotspots", "hourly_traffic",
    "daily_traffic", "passenger_stats", "cluster_stats", "efficiency_stats",
]


def strict_results(cleaned: DataFrame, clustered: DataFrame | None,
                   grouping: DataFrame | None = None) -> list[tuple[str, DataFrame, list]]:
    """The result tables of a strict run, each with its defined row order.

    The six summaries and the efficiency table come from one grouping-sets
    aggregate (``grouping``, computed from ``cleaned`` when not given).
    Without ``clustered`` the cluster and efficiency tables are left out.
    """
    c = F.col
    grouping = summaries.strict_summary_grouping(cleaned) if grouping is None else grouping
    bundle = summaries.strict_summaries(grouping)
    orders = {
        "hot_routes": [c("trip_count").desc(), c("PULocationID"), c("DOLocationID")],
        "pickup_hotspots": [c("pickup_count").desc(), c("PULocationID")],
        "dropoff_hotspots": [c("dropoff_count").desc(), c("DOLocationID")],
        "hourly_traffic": [c("pickup_hour")],
        "daily_traffic": [c("pickup_dayofweek")],
        "passenger_stats": [c("passenger_count")],
        "cluster_stats": [c("prediction")],
        "efficiency_stats": [c("pickup_hour")],
    }
    out = []
    for name in STRICT_RESULTS:
        if name == "cluster_stats":
            if clustered is None:
                continue
            out.append((name, clustering.cluster_stats(clustered), orders[name]))
        elif name == "efficiency_stats" and clustered is None:
            continue
        else:
            out.append((name, bundle[name], orders[name]))
    return out


def run_trip_analysis(spark: SparkSession, input_folder: str, output: str, pattern: str = "*.parquet",
                      sample_fraction: float = 0.1, seed: int = 42, advanced: bool = True) -> DataFrame:
    """The full strict analysis run.

    Reads every trip file in ``input_folder`` matching ``pattern`` (a missing
    or unreadable input fails the run), cleans strictly and persists the
    cleaned, narrowed trips once, computes the six summaries, the k-means
    clusters and the efficiency table, and writes under ``output``:
    ``<name>.parquet`` per result, ``csv/<name>.csv`` per result,
    ``exports/clustered_sample.parquet`` (a 10% sample of the clustered
    trips), ``analysis_report.json`` and ``run_info.json`` (start time and
    elapsed seconds). Returns one row per result table with its row and
    column count, read back from what was written. With ``advanced`` false
    the clustering, its sample export and the efficiency table are skipped.
    """
    started = time.time()
    started_at = datetime.datetime.now(datetime.timezone.utc).replace(tzinfo=None)
    trips = scan_trip_folder(spark, input_folder, pattern, row_id=ROW_ID if advanced else None)
    kept = ANALYSIS_COLUMNS + ([ROW_ID] if advanced else [])
    cleaned = clean(trips, "strict").select(*kept).persist(StorageLevel.MEMORY_AND_DISK)
    # One pass computes every summary; its small result is kept for the writes.
    grouping = summaries.strict_summary_grouping(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if advanced:
            moments, _ = summaries.feature_moments_from_grouping(grouping)
            clustered = clustering.cluster_trips(cleaned, k=3, seed=seed, keep=kept,
                                                 moments=moments)
            results = strict_results(cleaned, clustered, grouping)
            exports = [_writer(write_parquet, quality.sample_trips(clustered, sample_fraction, seed, ROW_ID),
                               f"{output}/exports/clustered_sample.parquet")]
        else:
            results = strict_results(cleaned, None, grouping)
            exports = []
        write_all(
            [_writer(write_parquet, _in_order(df, order), f"{output}/{name}.parquet") for name, df, order in results]
            + exports
        )
        written = [(name, spark.read.parquet(f"{output}/{name}.parquet"), order) for name, _, order in results]
        write_all(
            [_writer(write_csv, _in_order(df, order), f"{output}/csv/{name}.csv") for name, df, order in written]
            + [_writer(write_json, result_report(written), f"{output}/analysis_report.json")]
        )
    finally:
        grouping.unpersist()
        cleaned.unpersist()
    elapsed = time.time() - started
    info = spark.createDataFrame(
        [(started_at, float(elapsed), input_folder, output)],
        "run_started_at timestamp_ntz, elapsed_seconds double, input string, output string",
    )
    write_json(info, f"{output}/run_info.json")
    log.info("strict analysis of %s finished in %.2f s", input_folder, elapsed)
    return spark.read.json(f"{output}/analysis_report.json", schema=REPORT_SCHEMA).select(
        "table_name", "row_count", "column_count"
    )


def _in_order(result: DataFrame, order: list) -> DataFrame:
    """A bounded result table in its defined order, as one sorted partition.

    Result tables hold at most one row per zone, route, hour or cluster, so
    one task sorts them; this avoids the sampling job of a global sort and
    writes one file per table.
    """
    return result.coalesce(1).sortWithinPartitions(*order)


def _writer(sink, df: DataFrame, path: str):
    return lambda: sink(df, path)


REPORT_SCHEMA = T.StructType(
    [
        T.StructField("table_name", T.StringType()),
        T.StructField("row_count", T.LongType()),
        T.StructField("column_count", T.IntegerType()),
        T.StructField("sample_rows", T.ArrayType(T.StringType())),
    ]
)


def run_basic_analysis(spark: SparkSession, input_folder: str, output: str, pattern: str = "*.parquet") -> DataFrame:
    """The basic run: basic cleaning, four summaries written as Snappy Parquet.

    Also writes ``busiest_route.json``, the first row of the route summary.
    Returns one row per written table.
    """
    cleaned = clean(scan_trip_folder(spark, input_folder, pattern), "basic").select(
        "PULocationID", "DOLocationID", "tpep_pickup_datetime", "trip_distance", "total_amount", "tip_amount"
    ).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        results = [
            ("hot_routes", summaries.hot_routes_plain(cleaned, limit=100)),
            ("pickup_hotspots", summaries.zone_counts(cleaned, "pickup")),
            ("dropoff_hotspots", summaries.zone_counts(cleaned, "dropoff")),
            ("hourly_traffic", summaries.hourly_counts(cleaned)),
        ]
        write_all([_writer(write_parquet, df, f"{output}/{name}.parquet") for name, df in results])
    finally:
        cleaned.unpersist()
    routes = spark.read.parquet(f"{output}/hot_routes.parquet")
    write_json(insights.top_routes(routes, 1), f"{output}/busiest_route.json")
    return table_counts([(name, spark.read.parquet(f"{output}/{name}.parquet")) for name, _ in results])


def remote_hot_routes(spark: SparkSession, input_uri: str, output_uri: str, limit: int = 1000) -> tuple[DataFrame, int]:
    """The cluster job: minimal cleaning, the top ``limit`` routes, written to ``output_uri``.

    Returns the written routes (read back) and the number of cleaned rows.
    """
    cleaned = clean(scan_trip_parquet(spark, input_uri), "minimal")
    # Every cleaned trip belongs to one route, so the routes' counts add up to the cleaned rows.
    routes = summaries.route_means(cleaned).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_parquet(summaries.ranked(routes, "trip_count", summaries.ROUTE_KEYS, limit), output_uri)
        cleaned_rows = routes.agg(F.coalesce(F.sum("trip_count"), F.lit(0))).first()[0]
    finally:
        routes.unpersist()
    log.info("cleaned rows: %d", cleaned_rows)
    return spark.read.parquet(output_uri), cleaned_rows


# Input columns each compact summary needs; a summary is skipped when any is absent.
COMPACT_NEEDS = {
    "hot_routes": {"PULocationID", "DOLocationID", "total_amount", "trip_distance"},
    "hourly_traffic": {"tpep_pickup_datetime", "total_amount"},
    "pickup_hotspots": {"PULocationID", "total_amount"},
    "passenger_stats": {"passenger_count", "total_amount"},
}


def run_compact_analysis(spark: SparkSession, extract_path: str, output: str) -> DataFrame:
    """The compact run over the narrow extract; each result written as one headed CSV.

    Summaries whose input columns are absent are left out, never invented.
    """
    raw = read_any(spark, extract_path)
    present = set(raw.columns)
    extract = conform(raw, EXTRACT_SCHEMA, fill_missing=False)
    cleaned = clean(extract, "compact").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        builders = {
            "hot_routes": lambda: summaries.hot_routes_compact(cleaned),
            "hourly_traffic": lambda: summaries.hourly_traffic_compact(cleaned),
            "pickup_hotspots": lambda: summaries.pickup_hotspots_compact(cleaned),
            "passenger_stats": lambda: summaries.passenger_stats_compact(cleaned),
        }
        names = [n for n in builders if COMPACT_NEEDS[n] <= present]
        for name in sorted(set(builders) - set(names)):
            log.warning("compact run: %s skipped, input lacks %s", name, sorted(COMPACT_NEEDS[name] - present))
        write_all(
            [_writer(write_csv, builders[name](), f"{output}/{name}.csv") for name in names]
            + [_writer(write_csv, cleaning_audit(extract, "compact"), f"{output}/cleaning_audit.csv")]
        )
    finally:
        cleaned.unpersist()
    written = names + ["cleaning_audit"]
    return table_counts([(n, spark.read.option("header", "true").csv(f"{output}/{n}.csv")) for n in written])


def run_raw_analysis(spark: SparkSession, extract_path: str, output: str) -> DataFrame:
    """The exploration run over the uncleaned extract; three headed CSV files."""
    extract = scan_trip_extract(spark, extract_path)
    results = [
        ("route_revenue", summaries.route_revenue(extract)),
        ("pickup_hotspots", summaries.pickup_hotspots_raw(extract)),
        ("hourly_traffic", summaries.hourly_traffic_raw(extract)),
    ]
    write_all([_writer(write_csv, df, f"{output}/{name}.csv") for name, df in results])
    return table_counts([(n, spark.read.option("header", "true").csv(f"{output}/{n}.csv")) for n, _ in results])


def build_zone_lookup(spark: SparkSession, candidates: list[str], output: str) -> DataFrame:
    """Build the processed zone table from the first readable raw lookup.

    Writes ``taxi_zones_processed.csv`` (headed CSV) and
    ``zone_mapping.json`` (one JSON object keyed by zone id). Fails when no
    candidate is readable. Returns the processed rows.
    """
    raw = scan_zones(spark, candidates)
    processed = zones.fill_zone_coordinates(zones.normalize_zones(raw))
    write_csv(processed, f"{output}/taxi_zones_processed.csv")
    order = F.monotonically_increasing_id()
    centroids = zones.zone_centroids(processed.withColumn("_order", order), ["_order"])
    write_zone_mapping(zones.zone_mapping(centroids), f"{output}/zone_mapping.json")
    return processed


def write_zone_mapping(mapping: DataFrame, path: str) -> None:
    """Write the zone mapping as one JSON object keyed by zone id."""
    zones.zone_mapping_json(mapping).coalesce(1).write.mode("overwrite").text(path)


class Bundle(dict[str, DataFrame]):
    """Loaded result tables by name; ``row_counts`` has the rows that each held when it was loaded."""

    def __init__(self) -> None:
        super().__init__()
        self.row_counts: dict[str, int] = {}


def load_bundle(spark: SparkSession, folder: str) -> tuple[Bundle, list[str]]:
    """Every readable result table (``*.parquet`` or ``*.csv`` entry) of ``folder``.

    An entry that cannot be read is skipped and reported in the returned
    warnings instead of failing the load.
    """
    bundle = Bundle()
    warnings: list[str] = []
    for entry in list_entries(spark, folder):
        lower = entry.lower()
        if not (lower.endswith(".parquet") or lower.endswith(".csv")):
            continue
        name = entry.rsplit(".", 1)[0]
        try:
            df = read_any(spark, f"{folder.rstrip('/')}/{entry}")
            row_count = df.count()
        except Exception as exc:  # an unreadable result file is skipped, not fatal
            message = f"skipped {entry}: {type(exc).__name__}"
            log.warning(message)
            warnings.append(message)
            continue
        bundle[name], bundle.row_counts[name] = df, row_count
    return bundle, warnings


def bundle_counts(bundle: dict[str, DataFrame]) -> DataFrame:
    """``table_name``, ``row_count``, ``column_count`` per loaded table; rows counted on loading are not counted again."""
    return table_counts(sorted(bundle.items()), bundle.row_counts if isinstance(bundle, Bundle) else None)


def train_fare_model(spark: SparkSession, rides: DataFrame, model_dir: str, kind: str = "random_forest",
                     seed: int = 42) -> DataFrame:
    """Train the fare regressor, evaluate it on the test split and save it.

    Writes the fitted pipeline to ``model_dir/model`` and the metrics beside
    it as ``model_dir/metrics.json``. Returns one row per metric (mae, rmse,
    r2) with the number of test rows.
    """
    feats = fares.train_test_split(fares.trainable(fares.fare_features(rides)))
    train, test = feats.where(F.col("split") == "train"), feats.where(F.col("split") == "test")
    model = fares.fit_fare_model(train, kind, seed)
    model.write().overwrite().save(f"{model_dir}/model")
    metrics = fares.regression_metrics(fares.predict_fares(model, test))
    long_form = metrics.select(
        F.explode(
            F.array(
                F.struct(F.lit("mae").alias("metric"), F.col("mae").alias("value")),
                F.struct(F.lit("rmse").alias("metric"), F.col("rmse").alias("value")),
                F.struct(F.lit("r2").alias("metric"), F.col("r2").alias("value")),
            )
        ).alias("m"),
        F.col("n").alias("n_test"),
    ).select("m.metric", "m.value", "n_test")
    write_json(long_form, f"{model_dir}/metrics.json")
    return spark.read.schema("metric string, value double, n_test bigint").json(f"{model_dir}/metrics.json")


def score_fares(spark: SparkSession, rides: DataFrame, model_dir: str, output: str) -> DataFrame:
    """Load the saved fare model, predict one fare per ride and write them as Parquet."""
    model = PipelineModel.load(f"{model_dir}/model")
    write_parquet(fares.score_rides(model, rides), output)
    return spark.read.parquet(output)


def quarantine_trips(spark: SparkSession, trips: DataFrame, output: str) -> DataFrame:
    """Split trips by the strict rules into a clean table and a quarantine folder.

    One pass over the input: each row gets the first rule it fails (or none)
    and the rows are written once, partitioned by ``status``:
    ``<output>/trips/status=clean`` holds the strictly cleaned trips and
    ``status=quarantine`` the failing ones with their ``reason``. Counts per
    reason go to ``<output>/reason_counts.json``. Returns the quarantined rows
    (the 18 trip columns and ``reason``).
    """
    labelled = with_failure_reason(trips, "strict").withColumn(
        "status", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    write_parquet(labelled, f"{output}/trips", partition_by=["status"])
    written = spark.read.schema(labelled.schema).parquet(f"{output}/trips")
    quarantined = written.where(F.col("status") == "quarantine").select(*TRIP_COLUMNS, "reason")
    counts = quarantined.groupBy("reason").agg(F.count(F.lit(1)).alias("trip_count"))
    write_json(counts, f"{output}/reason_counts.json")
    return quarantined


def clean_table(spark: SparkSession, output: str) -> DataFrame:
    """The clean side written by :func:`quarantine_trips`."""
    written = spark.read.parquet(f"{output}/trips")
    return written.where(F.col("status") == "clean").drop("status", "reason")


# ---- runs over a data folder ---------------------------------------------

TRIP_FILES = "yellow_trips*.parquet"


def trip_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The full strict run over the folder's trip files."""
    return run_trip_analysis(spark, data_dir, run_folder(spark, "trip-analysis"), TRIP_FILES)


def basic_trip_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The basic run over the folder's trip files."""
    return run_basic_analysis(spark, data_dir, run_folder(spark, "basic-analysis"), TRIP_FILES)


def remote_hot_routes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cluster job from the trip table's URI to a fresh output URI."""
    routes, _ = remote_hot_routes(spark, tables.table_path(data_dir, "yellow_trips"),
                                  run_folder(spark, "hot-routes") + "/hot_routes.parquet")
    return routes


def compact_trip_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The compact run over the narrow extract."""
    return run_compact_analysis(spark, tables.table_path(data_dir, "trip_samples"), run_folder(spark, "compact"))


def raw_sample_analysis_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The exploration run over the uncleaned narrow extract."""
    return run_raw_analysis(spark, tables.table_path(data_dir, "trip_samples"), run_folder(spark, "raw-sample"))


def zone_lookup_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the processed zone table from the raw lookup."""
    return build_zone_lookup(spark, [tables.table_path(data_dir, "zone_lookup_raw")], run_folder(spark, "zones"))


def dashboard_bundle_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict analysis, then load its result folder as the dashboard does."""
    output = run_folder(spark, "dashboard")
    run_trip_analysis(spark, data_dir, output, TRIP_FILES)
    bundle, _ = load_bundle(spark, output)
    return bundle_counts(bundle)


def overview_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline dashboard figures over the strict run's result bundle."""
    output = run_folder(spark, "overview")
    run_trip_analysis(spark, data_dir, output, TRIP_FILES)
    bundle, _ = load_bundle(spark, output)
    return insights.overview_kpis(bundle_counts(bundle), bundle.get("hot_routes"))


def result_report_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run report rows of the eight strict result tables.

    They come from a whole run, which summarises the trips in one pass and
    records its start time and elapsed seconds in ``run_info.json``.
    """
    output = run_folder(spark, "report")
    run_trip_analysis(spark, data_dir, output, TRIP_FILES)
    return spark.read.schema(REPORT_SCHEMA).json(f"{output}/analysis_report.json")


def sink_results_parquet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the route summary as Parquet and read it back."""
    target = run_folder(spark, "sink-parquet") + "/hot_routes.parquet"
    routes = summaries.hot_routes(tables.cleaned_trips(spark, data_dir, "strict"))
    write_parquet(routes, target)
    return spark.read.parquet(target)


HOURLY_SCHEMA = "pickup_hour int, trip_count bigint, avg_fare double, avg_distance double, avg_tip_percentage double"


def sink_results_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the hourly summary as one headed CSV file and read it back typed."""
    target = run_folder(spark, "sink-csv") + "/hourly_traffic.csv"
    write_csv(summaries.hourly_traffic(tables.cleaned_trips(spark, data_dir, "strict")), target)
    return spark.read.option("header", "true").schema(HOURLY_SCHEMA).csv(target)


def sink_report_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the strict run report as JSON and read it back."""
    target = run_folder(spark, "sink-json") + "/analysis_report.json"
    write_json(result_report_query(spark, data_dir), target)
    return spark.read.schema(REPORT_SCHEMA).json(target)


def fare_model_training_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, evaluate and save the random-forest fare model."""
    return train_fare_model(spark, tables.rides(spark, data_dir), run_folder(spark, "fare-model"))


def fare_scoring_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the fare model, then score every ride with the reloaded model."""
    model_dir = run_folder(spark, "fare-model")
    rides = tables.rides(spark, data_dir)
    train_fare_model(spark, rides, model_dir)
    return score_fares(spark, rides, model_dir, model_dir + "/predictions.parquet")


def quarantine_invalid_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips failing the strict rules, each with the first rule it fails."""
    return quarantine_trips(spark, tables.trips(spark, data_dir), run_folder(spark, "quarantine"))

QUARANTINE_INVALID_TRIPS_SQL = """
WITH timed AS (
  SELECT *,
    (floor(epoch_us(tpep_dropoff_datetime) / 1000000.0) - floor(epoch_us(tpep_pickup_datetime) / 1000000.0)) / 60.0
      AS trip_duration_minutes
  FROM yellow_trips
), enriched AS (
  SELECT *,
    CASE WHEN trip_duration_minutes > 0 THEN trip_distance / (trip_duration_minutes / 60.0) ELSE 0.0 END AS speed_mph,
    CASE WHEN fare_amount > 0 AND NOT isnan(fare_amount) THEN tip_amount / fare_amount * 100.0 ELSE 0.0 END
      AS tip_percentage
  FROM timed
), labelled AS (
  SELECT *, CASE
    WHEN NOT coalesce(PULocationID IS NOT NULL AND DOLocationID IS NOT NULL, false) THEN 'missing_zone'
    WHEN NOT coalesce(total_amount > 0 AND total_amount < 1000 AND NOT isnan(total_amount), false) THEN 'bad_total'
    WHEN NOT coalesce(tpep_pickup_datetime IS NOT NULL AND tpep_dropoff_datetime IS NOT NULL, false)
      THEN 'missing_time'
    WHEN NOT coalesce(trip_distance > 0 AND trip_distance < 100 AND NOT isnan(trip_distance), false)
      THEN 'bad_distance'
    WHEN NOT coalesce(passenger_count > 0 AND passenger_count <= 6, false) THEN 'bad_passengers'
    WHEN NOT coalesce(trip_duration_minutes > 0 AND trip_duration_minutes < 180, false) THEN 'bad_duration'
    WHEN NOT coalesce(speed_mph < 100 AND NOT isnan(speed_mph), false) THEN 'bad_speed'
    WHEN NOT coalesce(tip_percentage < 100 AND NOT isnan(tip_percentage), false) THEN 'bad_tip'
  END AS reason
  FROM enriched
)
SELECT VendorID, tpep_pickup_datetime, tpep_dropoff_datetime, passenger_count, trip_distance, PULocationID,
  DOLocationID, RatecodeID, store_and_fwd_flag, payment_type, fare_amount, extra, mta_tax, tip_amount, tolls_amount,
  improvement_surcharge, total_amount, congestion_surcharge, reason
FROM labelled WHERE reason IS NOT NULL
"""


# ---- SQL restatements of the jobs whose results SQL can state ------------

REMOTE_HOT_ROUTES_JOB_SQL = trip_queries.HOT_ROUTES_MINIMAL_SQL
SINK_RESULTS_PARQUET_SQL = trip_queries.HOT_ROUTES_SQL
SINK_RESULTS_CSV_SQL = trip_queries.HOURLY_TRAFFIC_SQL
ZONE_LOOKUP_BUILD_SQL = zone_queries.FILL_ZONE_COORDINATES_SQL


def _counts_sql(parts: list[tuple[str, str, int]]) -> str:
    """Table counts as SQL: one row per (name, query text, column count)."""
    rows = [
        f"SELECT '{name}' AS table_name, (SELECT count(*) FROM ({sql.strip()})) AS row_count, "
        f"CAST({width} AS INTEGER) AS column_count"
        for name, sql, width in parts
    ]
    return "\nUNION ALL\n".join(rows)


BASIC_TRIP_ANALYSIS_RUN_SQL = _counts_sql([
    ("hot_routes", trip_queries.HOT_ROUTES_BASIC_SQL, 6),
    ("pickup_hotspots", trip_queries.PICKUP_HOTSPOTS_BASIC_SQL, 2),
    ("dropoff_hotspots", trip_queries.DROPOFF_HOTSPOTS_BASIC_SQL, 2),
    ("hourly_traffic", trip_queries.HOURLY_TRAFFIC_BASIC_SQL, 2),
])

COMPACT_TRIP_ANALYSIS_RUN_SQL = _counts_sql([
    ("hot_routes", trip_queries.HOT_ROUTES_COMPACT_SQL, 5),
    ("hourly_traffic", trip_queries.HOURLY_TRAFFIC_COMPACT_SQL, 3),
    ("pickup_hotspots", trip_queries.PICKUP_HOTSPOTS_COMPACT_SQL, 3),
    ("passenger_stats", trip_queries.PASSENGER_STATS_COMPACT_SQL, 3),
    ("cleaning_audit", "SELECT 1", 4),
])

RAW_SAMPLE_ANALYSIS_RUN_SQL = _counts_sql([
    ("route_revenue", trip_queries.ROUTE_REVENUE_SQL, 6),
    ("pickup_hotspots", trip_queries.PICKUP_HOTSPOTS_RAW_SQL, 3),
    ("hourly_traffic", trip_queries.HOURLY_TRAFFIC_RAW_SQL, 3),
])

# The strict run's tables; k-means leaves all three clusters non-empty
# whenever the cleaned trips hold at least three distinct points.
_STRICT_COUNTS = [
    ("hot_routes", trip_queries.HOT_ROUTES_SQL, 8),
    ("pickup_hotspots", trip_queries.PICKUP_HOTSPOTS_SQL, 5),
    ("dropoff_hotspots", trip_queries.DROPOFF_HOTSPOTS_SQL, 3),
    ("hourly_traffic", trip_queries.HOURLY_TRAFFIC_SQL, 5),
    ("daily_traffic", trip_queries.DAILY_TRAFFIC_SQL, 4),
    ("passenger_stats", trip_queries.PASSENGER_STATS_SQL, 4),
    ("cluster_stats", "SELECT * FROM range(3)", 5),
    ("efficiency_stats", trip_queries.EFFICIENCY_STATS_SQL, 4),
]

TRIP_ANALYSIS_RUN_SQL = _counts_sql(_STRICT_COUNTS)
DASHBOARD_BUNDLE_LOAD_SQL = TRIP_ANALYSIS_RUN_SQL

OVERVIEW_KPIS_SQL = f"""
WITH counts AS ({TRIP_ANALYSIS_RUN_SQL}),
hot AS ({trip_queries.HOT_ROUTES_SQL.strip()})
SELECT (SELECT count(*) FROM counts) AS table_count, (SELECT CAST(sum(row_count) AS BIGINT) FROM counts) AS total_rows,
  (SELECT count(*) FROM hot) AS route_count, (SELECT CAST(coalesce(sum(trip_count), 0) AS BIGINT) FROM hot)
    AS hot_route_trips
"""
