"""End-to-end jobs: what they write, what they return and their SQL restatements."""

from __future__ import annotations

import os

import pytest

from pyspark.sql import functions as F

from taxilens.operators import summaries
from taxilens.plans import runs, tables, trip_queries
from tests.compare import assert_same_rows, spark_result, sql_result
from tests.conftest import duck


def test_quarantine_matches_sql_and_partitions_input(spark, odd_dir, tmp_dir):
    trips = tables.trips(spark, odd_dir)
    quarantined = runs.quarantine_trips(spark, trips, tmp_dir)
    assert_same_rows(spark_result(quarantined), sql_result(duck(odd_dir), runs.QUARANTINE_INVALID_TRIPS_SQL))
    clean_rows = runs.clean_table(spark, tmp_dir)
    assert clean_rows.count() + quarantined.count() == trips.count()
    assert_same_rows(spark_result(clean_rows), spark_result(trip_queries.clean_strict(spark, odd_dir)))
    reasons = spark.read.json(f"{tmp_dir}/reason_counts.json").agg(F.sum("trip_count")).first()[0]
    assert reasons == quarantined.count()


def test_trip_analysis_run_writes_every_result(spark, sf001, tmp_dir):
    report = {r.table_name: r for r in runs.run_trip_analysis(spark, sf001, tmp_dir, "yellow_trips*.parquet").collect()}
    assert list(report) == runs.STRICT_RESULTS
    widths = dict(zip(runs.STRICT_RESULTS, [8, 5, 3, 5, 4, 4, 5, 4]))
    for name, row in report.items():
        assert row.column_count == widths[name]
        written = spark.read.parquet(f"{tmp_dir}/{name}.parquet")
        assert written.count() == row.row_count
        assert spark.read.option("header", "true").csv(f"{tmp_dir}/csv/{name}.csv").count() == row.row_count
    strict = tables.cleaned_trips(spark, sf001, "strict")
    assert_same_rows(spark_result(spark.read.parquet(f"{tmp_dir}/hot_routes.parquet")),
                     spark_result(summaries.hot_routes(strict)))
    clusters = spark.read.parquet(f"{tmp_dir}/cluster_stats.parquet")
    assert clusters.agg(F.sum("trip_count")).first()[0] == strict.count()
    info = spark.read.json(f"{tmp_dir}/run_info.json").first()
    assert info.elapsed_seconds > 0
    assert os.path.isdir(f"{tmp_dir}/exports/clustered_sample.parquet")


def test_missing_input_fails_the_run(spark, tmp_dir):
    missing = os.path.join(tmp_dir, "nothing-here")
    os.makedirs(missing)
    try:
        runs.run_trip_analysis(spark, missing, os.path.join(tmp_dir, "out"))
    except FileNotFoundError:
        return
    raise AssertionError("an empty input folder must fail the run")


def test_bundle_skips_unreadable_files(spark, sf001, tmp_dir):
    runs.run_basic_analysis(spark, sf001, tmp_dir, "yellow_trips*.parquet")
    with open(os.path.join(tmp_dir, "broken.parquet"), "wb") as fh:
        fh.write(b"not a parquet file")  # deliberately corrupt, made up for this test
    bundle, warnings = runs.load_bundle(spark, tmp_dir)
    assert sorted(bundle) == ["dropoff_hotspots", "hot_routes", "hourly_traffic", "pickup_hotspots"]
    assert any("broken.parquet" in w for w in warnings)


def test_loaded_tables_are_counted_once(spark, tmp_dir):
    rows = spark.createDataFrame([(1, None), (1, None), (None, "x")], "a int, b string")
    rows.write.parquet(f"{tmp_dir}/some.parquet")
    rows.limit(0).write.parquet(f"{tmp_dir}/none.parquet")
    bundle, _ = runs.load_bundle(spark, tmp_dir)
    counts = runs.bundle_counts(bundle)
    assert [tuple(r) for r in counts.collect()] == [("none", 0, 2), ("some", 3, 2)]
    assert "FileScan" not in counts._jdf.queryExecution().executedPlan().toString()
    again = runs.bundle_counts(dict(bundle))
    assert again.collect() == counts.collect() and again.dtypes == counts.dtypes


def test_compact_run_skips_summaries_without_columns(spark, sf001, tmp_dir):
    narrow = spark.read.parquet(tables.table_path(sf001, "trip_samples")).drop("passenger_count")
    source = os.path.join(tmp_dir, "extract.parquet")
    narrow.write.parquet(source)
    out = runs.run_compact_analysis(spark, source, os.path.join(tmp_dir, "out"))
    names = [r.table_name for r in out.collect()]
    assert names == ["hot_routes", "hourly_traffic", "pickup_hotspots", "cleaning_audit"]


def test_zone_lookup_build_writes_mapping(spark, odd_dir, tmp_dir):
    built = runs.build_zone_lookup(spark, [os.path.join(tmp_dir, "absent.csv"),
                                           tables.table_path(odd_dir, "zone_lookup_raw")], tmp_dir)
    assert built.where("is_imputed").count() == built.count()
    text = spark.read.text(f"{tmp_dir}/zone_mapping.json").collect()
    assert len(text) == 1 and text[0].value.startswith("{")
    try:
        runs.build_zone_lookup(spark, [os.path.join(tmp_dir, "absent.csv")], tmp_dir)
    except FileNotFoundError:
        return
    raise AssertionError("no readable zone source must fail")


def test_fare_model_round_trip(spark, sf001, tmp_dir):
    rides = tables.rides(spark, sf001)
    metrics = {r.metric: r for r in runs.train_fare_model(spark, rides, tmp_dir).collect()}
    assert set(metrics) == {"mae", "rmse", "r2"}
    first = runs.score_fares(spark, rides, tmp_dir, f"{tmp_dir}/p1.parquet")
    second = runs.score_fares(spark, rides, tmp_dir, f"{tmp_dir}/p2.parquet")
    assert_same_rows(spark_result(first), spark_result(second))
    assert first.where(F.isnan("predicted_fare")).count() == 0


def test_simple_run_skips_clustering(spark, sf001, tmp_dir):
    names = [r.table_name for r in runs.run_trip_analysis(spark, sf001, tmp_dir, "yellow_trips*.parquet",
                                                           advanced=False).collect()]
    assert names == runs.STRICT_RESULTS[:6]
    assert not os.path.exists(f"{tmp_dir}/exports")


def test_command_line_basic_run(spark, sf001, tmp_dir):
    from taxilens.__main__ import main

    assert main(["basic", "--input", sf001, "--output", tmp_dir, "--pattern", "yellow_trips*.parquet"]) == 0
    assert spark.read.parquet(f"{tmp_dir}/hot_routes.parquet").count() > 0


RUN_SQL = ["remote_hot_routes_job", "sink_results_parquet", "sink_results_csv", "zone_lookup_build",
           "basic_trip_analysis_run", "compact_trip_analysis_run", "raw_sample_analysis_run",
           "trip_analysis_run", "dashboard_bundle_load", "overview_kpis"]


@pytest.mark.parametrize("name", RUN_SQL)
def test_job_matches_sql(spark, sf01, name):
    from tests.conftest import duck

    actual = spark_result(getattr(runs, name)(spark, sf01))
    expected = sql_result(duck(sf01), getattr(runs, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)


def test_scan_fails_on_a_missing_path(spark, tmp_dir):
    from taxilens.sources.trips import scan_trip_parquet

    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        scan_trip_parquet(spark, os.path.join(tmp_dir, "no-such-trips.parquet")).count()


def test_report_samples_follow_each_tables_order(spark, sf001):
    import json

    from taxilens.operators.reporting import result_report

    strict = tables.cleaned_trips(spark, sf001, "strict")
    hourly = summaries.hourly_traffic(strict)
    routes = summaries.hot_routes(strict)
    report = {r.table_name: r for r in result_report([
        ("hourly_traffic", hourly, [F.col("pickup_hour")]),
        ("hot_routes", routes, [F.col("trip_count").desc(), F.col("PULocationID"), F.col("DOLocationID")]),
    ]).collect()}
    hours = [json.loads(j)["pickup_hour"] for j in report["hourly_traffic"].sample_rows]
    assert hours == [r.pickup_hour for r in hourly.collect()][:3]
    first = [json.loads(j) for j in report["hot_routes"].sample_rows]
    expected = [r.asDict() for r in routes.collect()][:3]
    assert [(d["PULocationID"], d["DOLocationID"], d["trip_count"]) for d in first] == [
        (d["PULocationID"], d["DOLocationID"], d["trip_count"]) for d in expected]
    assert report["hot_routes"].row_count == routes.count() and report["hot_routes"].column_count == 8
