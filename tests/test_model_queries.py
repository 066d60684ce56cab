"""Clustering and fare queries: SQL restatements where the answer is fixed, laws elsewhere."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from taxilens.operators import clustering
from taxilens.plans import tables


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_cluster_cost_close_to_best_restart(spark, folder):
    """The fit costs at most 1.05 times the best of ten seeded MLlib fits."""
    strict = tables.cleaned_trips(spark, os.path.join(os.environ["TEST_DATA_DIR"], folder), "strict")
    scaled = clustering.scale_features(clustering.assemble_features(strict)).cache()
    ours = clustering.fit_centres(scaled, 3, 42)
    ours_cost = clustering.within_cluster_ss(clustering.assign_clusters(scaled, ours), ours)
    vectors = scaled.select(array_to_vector("scaled_features").alias("features")).cache()
    best = min(KMeans(k=3, seed=seed, maxIter=100).fit(vectors).summary.trainingCost for seed in range(10))
    assert ours_cost <= 1.05 * best


@pytest.mark.parametrize("most_border_rows", [50_000, 20, 0])
def test_repeated_vectors_leave_the_clusters_as_they_are(spark, monkeypatch, most_border_rows):
    monkeypatch.setattr(clustering, "MOST_BORDER_ROWS", most_border_rows)
    few = [(i % 7 * 1.5, i % 11 * 3.0, i % 5 * 10.0 + i) for i in range(40)]
    once = spark.createDataFrame(few, "trip_distance double, trip_duration_minutes double, total_amount double")
    often = once.crossJoin(spark.range(2500)).drop("id")
    # Both are scaled alike, as the sample deviation depends on the number of rows.
    moments = clustering.feature_moments(clustering.assemble_features(once))
    of = [clustering.cluster_trips(df, moments=moments).distinct().collect() for df in (once, often)]
    assert sorted(of[0]) == sorted(of[1]) and {r.prediction for r in of[0]} == {0, 1, 2}


def test_clusters_of_few_or_equal_rows(spark):
    one = spark.createDataFrame([(1.0, 2.0, 3.0)] * 4, "trip_distance double, trip_duration_minutes double, total_amount double")
    assert {r.prediction for r in clustering.cluster_trips(one).collect()} == {0}
    assert clustering.cluster_trips(one.limit(0)).collect() == []


@pytest.mark.parametrize("persisted", [True, False])
def test_trips_are_persisted_once_for_clustering(spark, monkeypatch, persisted):
    columns = "trip_distance double, trip_duration_minutes double, total_amount double"
    few = [(i % 7 * 1.5, i % 11 * 3.0, i % 5 * 10.0 + i) for i in range(40)]
    trips = spark.createDataFrame(few * 2, columns)
    expected = sorted(clustering.cluster_trips(trips).collect())
    if persisted:
        trips.persist()
    copies, fit = [], clustering.fit_centres
    monkeypatch.setattr(clustering, "fit_centres",
                        lambda scaled, *rest: copies.append(scaled.storageLevel.useMemory) or fit(scaled, *rest))
    assert sorted(clustering.cluster_trips(trips).collect()) == expected
    assert copies == [not persisted] and trips.storageLevel.useMemory == persisted
    trips.unpersist()


def test_margins_are_exact_and_compiled(spark):
    rows = [([0.0, 0.0, 0.0],), ([3.0, 4.0, 0.0],), ([float("nan"), 0.0, 0.0],), ([None, 0.0, 0.0],)]
    scaled = spark.createDataFrame(rows, "scaled_features array<double>")
    placed = clustering.with_margins(scaled, [[0.0, 0.0, 0.0], [3.0, 4.0, 0.0], [30.0, 40.0, 0.0]])
    near, far, nan, unknown = placed.collect()
    assert (near["at"], near["margin"], far["at"], far["margin"]) == (0, 5.0, 1, 5.0)
    assert math.isnan(nan["margin"]) and unknown["margin"] is None
    # An operator that Spark compiles is marked with a star.
    assert "*(1) Project" in placed._jdf.queryExecution().executedPlan().toString()


def feature_rows(spark, copies):
    """Made-up rides of 20 distances on five weekdays, with noisy fares."""
    rides = spark.range(20 * copies).select(
        F.col("id").cast("string").alias("key"),
        (F.col("id") % 20 + 1.0).alias("distance_miles"),
        F.lit(1).alias("pickup_hour"),
        (F.floor(F.col("id") / 20) % 5 + 2).cast("int").alias("pickup_dayofweek"),
        F.lit(1).alias("passenger_count"),
        (F.pow(F.col("id") % 20, 2) + F.pmod(F.hash("id"), F.lit(100)) / 10 + 1).alias("fare_amount"),
    )
    weekend = F.col("pickup_dayofweek").isin(1, 7).cast("int")
    miles = F.col("distance_miles")
    return rides.select("*", weekend.alias("is_weekend"), miles.alias("distance_x_hour"),
                        (miles * weekend).alias("distance_x_weekend"), miles.alias("distance_x_passengers"))
