"""Fleet planning and revenue control: pooling, moving and placing cabs, forecasts, drill-down, fare checks and profiles."""

from __future__ import annotations

import datetime

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilens.operators import demand, drift, fares, outliers, placement, pooling, quality, rebalancing, stands, zones
from taxilens.plans import tables, zone_queries
from taxilens.plans.sql_base import STRICT_CTE
from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.session import run_folder
from taxilens.sources.sinks import write_csv, write_json, write_parquet

FORECAST_ORIGIN = datetime.datetime(2023, 3, 25)
WATCH_CUTOFF = datetime.datetime(2023, 2, 6)
SELECTION_SCHEMA = "kind string, validation_rmse double, test_mae double, test_rmse double, test_r2 double, selected boolean"


def _stored(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_parquet(df, path))


def ride_pooling_potential(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cab runs saved per route if trips that start within 5 minutes of each other shared a cab."""
    return pooling.ride_pooling(tables.cleaned_trips(spark, data_dir, "strict"))


RIDE_POOLING_POTENTIAL_SQL = STRICT_CTE + """
, small AS (SELECT DISTINCT * FROM strict WHERE passenger_count <= 3),
marked AS (
  SELECT PULocationID, DOLocationID, tpep_pickup_datetime AS t,
    coalesce(t - lag(t) OVER route > INTERVAL 5 MINUTE, true) AS breaks
  FROM small WINDOW route AS (PARTITION BY PULocationID, DOLocationID ORDER BY tpep_pickup_datetime)
), numbered AS (
  SELECT PULocationID, DOLocationID, sum(CAST(breaks AS INTEGER)) OVER (
    PARTITION BY PULocationID, DOLocationID ORDER BY t ROWS UNBOUNDED PRECEDING) AS chain
  FROM marked
), chains AS (SELECT PULocationID, DOLocationID, count(*) AS n FROM numbered GROUP BY PULocationID, DOLocationID, chain)
SELECT PULocationID, DOLocationID, CAST(sum(n) AS BIGINT) AS trip_count,
  CAST(sum(CASE WHEN n > 1 THEN n ELSE 0 END) AS BIGINT) AS shareable_count, CAST(sum(n // 2) AS BIGINT) AS saved_count
FROM chains GROUP BY PULocationID, DOLocationID
"""


def place_rides_run(spark: SparkSession, rides: DataFrame, zone_points: DataFrame, output: str, max_miles: float = 10.0) -> DataFrame:
    """Write the zone index and every ride's pickup and drop-off zone under ``output``; return the placed rides."""
    index = _stored(placement.zone_index(zone_points, max_miles), f"{output}/zone_index.parquet")
    return _stored(placement.place_rides(rides, index, max_miles), f"{output}/placed_rides.parquet")


def ride_zone_assignment_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """The taxi zones of every ride's ends, by the nearest zone point within 10 miles."""
    points = zones.zone_mapping(zone_queries.centroids(spark, data_dir))
    return place_rides_run(spark, tables.rides(spark, data_dir), points, run_folder(spark, "placed-rides"))


_MILES = """2 * 3958.8 * asin(sqrt(least(pow(sin((radians(latitude) - radians({end}_latitude)) / 2), 2)
  + cos(radians({end}_latitude)) * cos(radians(latitude))
    * pow(sin((radians(longitude) - radians({end}_longitude)) / 2), 2), 1.0)))"""

_NEAREST = """
{end}s AS (
  SELECT key, min({{'miles': miles, 'zone': location_id}}) AS {end} FROM (
    SELECT key, location_id, """ + _MILES + """ AS miles FROM fare_rides, points
    WHERE isfinite({end}_latitude) AND isfinite({end}_longitude)
  ) WHERE miles <= 10 GROUP BY key
)"""

RIDE_ZONE_ASSIGNMENT_RUN_SQL = f"""
WITH ordered AS (SELECT *, row_number() OVER () AS pos FROM taxi_zones),
points AS (
  SELECT location_id, latitude, longitude FROM ordered
  QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY pos DESC) = 1
    AND isfinite(latitude) AND isfinite(longitude)
), {_NEAREST.format(end="pickup")}, {_NEAREST.format(end="dropoff")}
SELECT key, pickup.zone AS pickup_zone, pickup.miles AS pickup_miles, dropoff.zone AS dropoff_zone,
  dropoff.miles AS dropoff_miles
FROM fare_rides LEFT JOIN pickups USING (key) LEFT JOIN dropoffs USING (key)
"""


def demand_forecast_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast and actual pickups per zone and hour for the week from 25 March 2023, written as a table."""
    forecast = demand.hourly_forecast(tables.cleaned_trips(spark, data_dir, "strict"), FORECAST_ORIGIN)
    return _stored(forecast, f"{run_folder(spark, 'forecast')}/hourly_forecast.parquet")


def select_fare_model(spark: SparkSession, rides: DataFrame, output: str, seed: int = 42) -> DataFrame:
    """Tune every kind of fare model, fit each on all training rides, and save the one that validates best.

    Only training rides decide; the test rides are scored afterwards. Writes the chosen pipeline to ``output/model`` and
    one row per kind, which is also returned, to ``output/models.parquet``.
    """
    split = fares.train_test_split(fares.trainable(fares.fare_features(rides))).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train, test = split.where("split = 'train'"), split.where("split = 'test'")
        tuned = fares.tune_fare_models(train, seed)
        chosen = min(tuned, key=lambda kind: (tuned[kind][0], kind))
        models = fares.fit_fare_models(train, [(kind, settings) for kind, (_, settings) in tuned.items()], seed)
        rows = []
        for (kind, (error, _)), model in zip(tuned.items(), models, strict=True):
            if kind == chosen:
                model.write().overwrite().save(f"{output}/model")
            found = fares.regression_metrics(fares.predict_fares(model, test)).first()
            rows.append((kind, error, found["mae"], found["rmse"], found["r2"], kind == chosen))
    finally:
        split.unpersist()
    return _stored(spark.createDataFrame(rows, SELECTION_SCHEMA).coalesce(1), f"{output}/models.parquet")


def fare_model_selection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation and test errors of the three kinds of fare model, and which one was saved."""
    return select_fare_model(spark, tables.rides(spark, data_dir), run_folder(spark, "fare-models"))


def watch_fare_model(spark: SparkSession, rides: DataFrame, output: str, cutoff: datetime.datetime = WATCH_CUTOFF) -> DataFrame:
    """Fit the fare model on rides before ``cutoff`` and check it on each later week.

    Writes the model to ``output/model`` and one row per week, which is also returned, to ``output/weeks.parquet``.
    """
    weeks = drift.rides_by_week(rides, cutoff).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        model = fares.fit_fare_model(weeks.where("week_start IS NULL"))
        model.write().overwrite().save(f"{output}/model")
        found = drift.weekly_errors(model, weeks).join(drift.distance_shifts(weeks), "week_start")
        return _stored(found, f"{output}/weeks.parquet")
    finally:
        weeks.unpersist()


def fare_model_watch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Errors of the fare model and shift of the ride distances in each week from 6 February 2023 on."""
    return watch_fare_model(spark, tables.rides(spark, data_dir), run_folder(spark, "fare-watch"))


def trip_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A profile of every trip column per pickup month, written as a table."""
    return _stored(quality.column_profile(tables.trips(spark, data_dir)), f"{run_folder(spark, 'quality')}/columns.parquet")


def _profile_sql(column: str, number: bool) -> str:
    nan = f"coalesce(isnan({column}), false)" if number else "false"
    return f"""
SELECT coalesce(strftime(tpep_pickup_datetime, '%Y-%m'), 'unknown') AS pickup_month, '{column}' AS column_name,
  count(*) AS row_count, count(*) FILTER ({column} IS NULL) AS null_count, count(*) FILTER ({nan}) AS nan_count,
  count(DISTINCT {column}) FILTER (NOT {nan}) AS distinct_count
FROM yellow_trips GROUP BY 1"""


TRIP_QUALITY_RUN_SQL = "\nUNION ALL".join(
    _profile_sql(name, TRIP_SCHEMA[name].dataType.typeName() == "double") for name in TRIP_COLUMNS
)


def demand_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean fares and distances from city to zone and from all times to the hour."""
    return demand.demand_drilldown(tables.cleaned_trips(spark, data_dir, "strict"), zone_queries.centroids(spark, data_dir))


DEMAND_DRILLDOWN_SQL = STRICT_CTE + """
, ordered AS (SELECT *, row_number() OVER () AS pos FROM taxi_zones),
centroids AS (
  SELECT location_id, borough FROM ordered QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY pos DESC) = 1
), placed AS (
  SELECT coalesce(c.borough, 'Unknown') AS area, s.* FROM strict s LEFT JOIN centroids c ON c.location_id = s.PULocationID
)
SELECT CASE WHEN grouping(PULocationID) = 0 THEN 'zone' WHEN grouping(area) = 0 THEN 'borough' ELSE 'city' END AS area_level,
  CASE WHEN grouping(pickup_hour) = 0 THEN 'hour' WHEN grouping(pickup_dayofweek) = 0 THEN 'weekday' ELSE 'all' END
    AS time_level,
  area AS borough, PULocationID, pickup_dayofweek, pickup_hour, count(*) AS trip_count, avg(total_amount) AS avg_fare,
  avg(trip_distance) AS avg_distance
FROM placed GROUP BY ROLLUP (area, PULocationID), ROLLUP (pickup_dayofweek, pickup_hour)
"""


def zone_hour_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop-offs against pickups per zone and hour of day."""
    return demand.zone_hour_balance(tables.cleaned_trips(spark, data_dir, "strict"))


ZONE_HOUR_BALANCE_SQL = STRICT_CTE + """
, ends AS (
  SELECT PULocationID AS location_id, CAST(hour(tpep_pickup_datetime) AS INTEGER) AS hour, 1 AS p, 0 AS d FROM strict
  UNION ALL SELECT DOLocationID, CAST(hour(tpep_dropoff_datetime) AS INTEGER), 0, 1 FROM strict
)
SELECT location_id, hour, CAST(sum(p) AS BIGINT) AS pickups, CAST(sum(d) AS BIGINT) AS dropoffs,
  CAST(sum(d) - sum(p) AS BIGINT) AS net_arrivals
FROM ends GROUP BY location_id, hour
"""


def cab_rebalancing_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spare cabs to send from zone to zone in each hour of the day, written as a table."""
    balance, points = zone_hour_balance(spark, data_dir), zones.zone_mapping(zone_queries.centroids(spark, data_dir))
    return _stored(rebalancing.rebalance_cabs(balance, points), f"{run_folder(spark, 'rebalancing')}/moves.parquet")


def find_cab_stands(spark: SparkSession, rides: DataFrame, output: str, radius: float = 0.1, one_in: int = 500) -> DataFrame:
    """Write rides per place, the crowded places and their stands under ``output``; return the last."""
    places = _stored(stands.ride_places(rides), f"{output}/places.parquet")
    crowded = _stored(stands.crowded_places(places, radius, one_in), f"{output}/crowded.parquet")
    return _stored(stands.cab_stands(crowded, radius), f"{output}/stands.parquet")


def cab_stand_discovery_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pickup places with at least one in 500 rides within a tenth of a mile, grouped into stands."""
    return find_cab_stands(spark, tables.rides(spark, data_dir), run_folder(spark, "stands"))


def route_fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips over their route's mean total by more than three standard deviations."""
    trips = tables.cleaned_trips(spark, data_dir, "strict")
    fares_of = _stored(outliers.route_fares(trips), f"{run_folder(spark, 'route-fares')}/route_fares.parquet")
    return outliers.fare_outliers(trips, fares_of)


ROUTE_FARE_OUTLIERS_SQL = STRICT_CTE + """
, fares AS (
  SELECT PULocationID, DOLocationID, avg(total_amount) AS avg_fare, stddev_samp(total_amount) AS fare_std
  FROM strict GROUP BY PULocationID, DOLocationID HAVING count(*) > 5 AND min(total_amount) < max(total_amount)
)
SELECT PULocationID, DOLocationID, tpep_pickup_datetime, total_amount, avg_fare, fare_std,
  (total_amount - avg_fare) / fare_std AS deviation
FROM strict JOIN fares USING (PULocationID, DOLocationID) WHERE total_amount > avg_fare + 3 * fare_std
"""


def cabs_in_use_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cabs carrying passengers at the same time, hour by hour, written as a table."""
    in_use = demand.cabs_in_use(tables.cleaned_trips(spark, data_dir, "strict"))
    return _stored(in_use, f"{run_folder(spark, 'cabs')}/cabs_in_use.parquet")


CABS_IN_USE_RUN_SQL = STRICT_CTE + """
, trips AS (
  SELECT epoch_us(tpep_pickup_datetime) AS p, epoch_us(tpep_dropoff_datetime) AS d FROM (SELECT DISTINCT * FROM strict)
), hours AS (SELECT p, d, unnest(range(p // 3600000000, (d - 1) // 3600000000 + 1)) AS h FROM trips),
pieces AS (SELECT h, greatest(p, h * 3600000000) AS p, least(d, (h + 1) * 3600000000) AS d FROM hours),
changes AS (SELECT h, p AS t, 1 AS c FROM pieces UNION ALL SELECT h, d, -1 FROM pieces),
moments AS (SELECT h, t, sum(sum(c)) OVER (PARTITION BY h ORDER BY t) AS cabs FROM changes GROUP BY h, t),
peaks AS (SELECT h, max(cabs) AS peak FROM moments GROUP BY h)
SELECT make_timestamp(h * 3600000000) AS hour_start, CAST(any_value(peak) AS BIGINT) AS peak_cabs,
  make_timestamp(min(t)) AS peak_start, any_value(mean_cabs) AS mean_cabs
FROM moments JOIN peaks USING (h) JOIN (SELECT h, sum(d - p) / 3600000000.0 AS mean_cabs FROM pieces GROUP BY h) USING (h)
WHERE cabs = peak GROUP BY h
"""

RELEASE_SCHEMA = """level string, period_start timestamp_ntz, pickup_borough string, dropoff_borough string, pickup_zone int,
  dropoff_zone int, trip_count bigint, avg_fare double, avg_distance double"""


def release_trips(spark: SparkSession, trips: DataFrame, centroids: DataFrame, output: str, min_trips: int = 10) -> DataFrame:
    """Write the groups fit for publication as headed CSV to ``output/trips.csv``, and return them.

    The number of trips withheld goes to ``output/withheld.json``.
    """
    found = demand.public_release(trips, centroids, min_trips).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_csv(found.where("level IS NOT NULL"), f"{output}/trips.csv", single_file=False)
        withheld = found.where("level IS NULL").agg(F.coalesce(F.sum("trip_count"), F.lit(0)).alias("withheld_trips"))
        write_json(withheld, f"{output}/withheld.json")
    finally:
        found.unpersist()
    return spark.read.option("header", "true").option("escape", '"').schema(RELEASE_SCHEMA).csv(f"{output}/trips.csv")


def public_trip_release_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strictly cleaned trips as open data in which every row covers at least 10 trips."""
    trips, centroids = tables.cleaned_trips(spark, data_dir, "strict"), zone_queries.centroids(spark, data_dir)
    return release_trips(spark, trips, centroids, run_folder(spark, "release"))


PUBLIC_TRIP_RELEASE_RUN_SQL = STRICT_CTE + """
, ordered AS (SELECT *, row_number() OVER () AS pos FROM taxi_zones),
centroids AS (
  SELECT location_id, borough FROM ordered QUALIFY row_number() OVER (PARTITION BY location_id ORDER BY pos DESC) = 1
), placed AS (
  SELECT t.*, coalesce(a.borough, 'Unknown') AS pb, coalesce(b.borough, 'Unknown') AS db,
    date_trunc('hour', tpep_pickup_datetime) AS h, CAST(CAST(tpep_pickup_datetime AS DATE) AS TIMESTAMP) AS day
  FROM (SELECT DISTINCT * FROM strict) t
  LEFT JOIN centroids a ON a.location_id = PULocationID LEFT JOIN centroids b ON b.location_id = DOLocationID
), one AS (SELECT *, count(*) OVER (PARTITION BY h, PULocationID, DOLocationID) AS n1 FROM placed),
two AS (SELECT *, count(*) OVER (PARTITION BY h, pb, db) AS n2 FROM one WHERE n1 < 10),
three AS (SELECT *, count(*) OVER (PARTITION BY day, pb, db) AS n3 FROM two WHERE n2 < 10)
SELECT 'zone_hour' AS level, h AS period_start, pb AS pickup_borough, db AS dropoff_borough, PULocationID AS pickup_zone,
  DOLocationID AS dropoff_zone, count(*) AS trip_count, avg(total_amount) AS avg_fare, avg(trip_distance) AS avg_distance
FROM one WHERE n1 >= 10 GROUP BY ALL
UNION ALL SELECT 'borough_hour', h, pb, db, NULL, NULL, count(*), avg(total_amount), avg(trip_distance)
FROM two WHERE n2 >= 10 GROUP BY ALL
UNION ALL SELECT 'borough_day', day, pb, db, NULL, NULL, count(*), avg(total_amount), avg(trip_distance)
FROM three WHERE n3 >= 10 GROUP BY ALL
"""
