"""Operator laws and boundary cases on small rows built by the tests."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from taxilens.functions.labels import route_summary_label
from taxilens.operators import cleaning, insights, sketches, summaries, zones
from taxilens.plans import tables, zone_queries
from taxilens.schema import TRIP_COLUMNS, TRIP_SCHEMA
from taxilens.sources.trips import scan_trip_extract, scan_trip_folder, scan_trip_parquet

T0 = dt.datetime(2023, 1, 2, 10, 0, 0)


def trip(**kw):
    """One trip record; the values are made up for the tests."""
    base = dict(
        VendorID=1, tpep_pickup_datetime=T0, tpep_dropoff_datetime=T0 + dt.timedelta(minutes=10),
        passenger_count=1, trip_distance=2.0, PULocationID=1, DOLocationID=2, RatecodeID=1,
        store_and_fwd_flag="N", payment_type=1, fare_amount=10.0, extra=0.0, mta_tax=0.5, tip_amount=2.0,
        tolls_amount=0.0, improvement_surcharge=1.0, total_amount=14.0, congestion_surcharge=2.5,
    )
    base.update(kw)
    return tuple(base[c] for c in TRIP_COLUMNS)


def frame(spark, rows):
    return spark.createDataFrame(rows, TRIP_SCHEMA)


BOUNDARY_CASES = [
    ("plain", {}, None),
    ("null zone", {"DOLocationID": None}, "missing_zone"),
    ("total zero", {"total_amount": 0.0}, "bad_total"),
    ("total 1000", {"total_amount": 1000.0}, "bad_total"),
    ("total nan", {"total_amount": float("nan")}, "bad_total"),
    ("no drop-off", {"tpep_dropoff_datetime": None}, "missing_time"),
    ("distance 100", {"trip_distance": 100.0}, "bad_distance"),
    ("distance nan", {"trip_distance": float("nan")}, "bad_distance"),
    ("seven riders", {"passenger_count": 7}, "bad_passengers"),
    ("six riders", {"passenger_count": 6}, None),
    ("no riders", {"passenger_count": 0}, "bad_passengers"),
    ("backwards", {"tpep_dropoff_datetime": T0 - dt.timedelta(minutes=1)}, "bad_duration"),
    ("three hours", {"tpep_dropoff_datetime": T0 + dt.timedelta(minutes=180)}, "bad_duration"),
    ("too fast", {"trip_distance": 99.0}, "bad_speed"),
    ("tip 100%", {"tip_amount": 10.0}, "bad_tip"),
    ("null tip, paid fare", {"tip_amount": None}, "bad_tip"),
    ("null tip, no fare", {"tip_amount": None, "fare_amount": None}, None),
    ("nan fare", {"fare_amount": float("nan")}, None),
    ("negative tip", {"tip_amount": -1.0}, None),
]


@pytest.mark.parametrize("label,change,reason", BOUNDARY_CASES, ids=[c[0] for c in BOUNDARY_CASES])
def test_strict_rules_and_first_reason(spark, label, change, reason):
    df = frame(spark, [trip(**change)])
    kept = cleaning.clean(df, "strict").count()
    got = cleaning.with_failure_reason(df).first()["reason"]
    assert got == reason
    assert kept == (1 if reason is None else 0)


def test_sub_second_times_are_cut_before_subtracting(spark):
    start = dt.datetime(2023, 1, 1, 0, 0, 0, 900000)
    df = frame(spark, [trip(tpep_pickup_datetime=start, tpep_dropoff_datetime=start + dt.timedelta(seconds=0.2))])
    assert cleaning.enrich_trips(df).first()["trip_duration_minutes"] == pytest.approx(1 / 60)


def test_profiles_nest_and_are_idempotent(spark, odd_dir):
    trips = tables.trips(spark, odd_dir)
    counts = {p: cleaning.clean(trips, p).count() for p in ("minimal", "basic", "validity", "strict")}
    assert counts["strict"] <= counts["validity"] <= counts["basic"] <= counts["minimal"] <= trips.count()
    for p in ("minimal", "basic", "validity"):
        once = cleaning.clean(trips, p)
        assert cleaning.clean(once, p).count() == once.count()
    strict_rows = cleaning.clean(trips, "strict").select(*TRIP_COLUMNS)
    assert cleaning.clean(strict_rows, "strict").count() == counts["strict"]
    audit = cleaning.cleaning_audit(trips).first()
    assert audit.rows_before == trips.count() and audit.rows_after == counts["strict"]


def test_audit_of_empty_input_reports_zero(spark):
    audit = cleaning.cleaning_audit(frame(spark, [])).first()
    assert (audit.rows_before, audit.rows_after, audit.removal_percent) == (0, 0, 0.0)


def test_strict_counts_add_up_across_summaries(spark, sf01):
    strict = tables.cleaned_trips(spark, sf01, "strict")
    n = strict.count()
    for table in (summaries.hourly_traffic(strict), summaries.daily_traffic(strict), summaries.passenger_stats(strict)):
        assert table.agg(F.sum("trip_count")).first()[0] == n


def test_folder_scan_stacks_parquet_and_csv(spark, sf001, tmp_dir):
    trips = scan_trip_parquet(spark, tables.table_path(sf001, "yellow_trips"))
    trips.limit(100).write.parquet(os.path.join(tmp_dir, "a.parquet"))
    trips.limit(50).select(*reversed(TRIP_COLUMNS)).write.option("header", "true").csv(os.path.join(tmp_dir, "b.csv"))
    both = scan_trip_folder(spark, tmp_dir, "*")
    assert both.count() == 150
    assert both.schema == TRIP_SCHEMA
    only_parquet = scan_trip_folder(spark, tmp_dir, "*.parquet")
    assert only_parquet.count() == 100


def test_folder_scan_rejects_unknown_formats_and_empty_matches(spark, tmp_dir):
    with open(os.path.join(tmp_dir, "trips.json"), "w") as fh:
        fh.write("{}")
    with pytest.raises(ValueError):
        scan_trip_folder(spark, tmp_dir, "*")
    with pytest.raises(FileNotFoundError):
        scan_trip_folder(spark, tmp_dir, "*.parquet")


def test_extract_time_text_rules(spark, tmp_dir):
    texts = [" 2023-01-05 10:11:12 ", "2023-01-05T10:11:12", "2023-01-05 10:11:12.123456789", "2023-02-30 25:61:00",
             "0000-00-00 00:00:00", "2023-1-5 10:11:12", "", "   ", None, "noon"]
    rows = [(t, 1, 2, 1.0, 5.0, 0.0, 1, t) for t in texts]
    schema = ("tpep_pickup_datetime string, PULocationID int, DOLocationID int, trip_distance double, "
              "total_amount double, tip_amount double, passenger_count int, tpep_dropoff_datetime string")
    path = os.path.join(tmp_dir, "extract.csv")
    spark.createDataFrame(rows, schema).coalesce(1).write.option("header", "true").csv(path)
    parsed = [r.tpep_pickup_datetime for r in scan_trip_extract(spark, path, fmt="csv").collect()]
    ok = dt.datetime(2023, 1, 5, 10, 11, 12)
    assert sorted(parsed, key=lambda v: (v is None, v)) == sorted(
        [ok, ok, ok.replace(microsecond=123456)] + [None] * 7, key=lambda v: (v is None, v))


def test_header_mapping_rules():
    assert zones.header_mapping(["LocationID", "Borough", "Zone", "service_zone"]) == {
        "location_id": "LocationID", "borough": "Borough", "zone_name": "Zone"}
    assert zones.header_mapping(["location_id", "zone_lat", "latitude"])["latitude"] == "latitude"
    with pytest.raises(ValueError):
        zones.header_mapping(["zone", "zone_lat"])


def test_zone_ids_parse(spark):
    df = spark.createDataFrame([(" 17 ",), ("30.0",), ("30.5",), ("N/A",), (None,), ("7.",)], "LocationID string")
    got = [r.location_id for r in zones.normalize_zones(df).collect()]
    assert sorted(got) == [7, 17, 30]


def test_assign_zone_ids_are_consecutive(spark, odd_dir):
    zone_rows = tables.zones(spark, odd_dir).drop("location_id").repartition(5)
    ids = sorted(r.location_id for r in zones.assign_zone_ids(zone_rows).collect())
    assert ids == list(range(1, zone_rows.count() + 1))


def test_fill_coordinates_rule(spark):
    df = spark.createDataFrame([(1, "a", "x", None, 1.0), (250, "b", "y", 2.0, 3.0)],
                               "location_id int, borough string, zone_name string, latitude double, longitude double")
    rows = {r.location_id: r for r in zones.fill_zone_coordinates(df).collect()}
    assert rows[1].is_imputed and rows[1].latitude == pytest.approx(40.7138) and rows[1].longitude == pytest.approx(-74.006)
    assert not rows[250].is_imputed and rows[250].latitude == 2.0


def test_centroids_fill_missing_columns(spark):
    df = spark.createDataFrame([(5, 1.0, 2.0, 0), (5, 3.0, 4.0, 1)], "location_id int, latitude double, longitude double, _o int")
    row = zones.zone_centroids(df, ["_o"]).first()
    assert (row.borough, row.zone_name, row.latitude) == ("Unknown", "Zone_5", 3.0)


def test_borough_flows_cover_every_trip(spark, odd_dir):
    flows = zone_queries.borough_flows(spark, odd_dir)
    assert flows.agg(F.sum("trip_count")).first()[0] == tables.cleaned_trips(spark, odd_dir, "strict").count()


def test_approx_distinct_routes_within_tolerance(spark, odd_dir):
    approx = {r.borough: r.route_count for r in zone_queries.approx_distinct_routes(spark, odd_dir).collect()}
    strict = tables.cleaned_trips(spark, odd_dir, "strict").select("PULocationID", "DOLocationID").distinct()
    boroughs = {r.location_id: r.borough for r in zone_queries.centroids(spark, odd_dir).collect()}
    exact: dict[str, set] = {"ALL": set()}
    for r in strict.collect():
        name = boroughs.get(r.PULocationID) or "Unknown"
        exact.setdefault(name, set()).add((r.PULocationID, r.DOLocationID))
        exact["ALL"].add((r.PULocationID, r.DOLocationID))
    assert set(approx) == set(exact)
    for name, pairs in exact.items():
        assert abs(approx[name] - len(pairs)) <= 0.05 * len(pairs), name


def test_fare_quantile_ranks_within_tolerance(spark, sf01):
    strict = tables.cleaned_trips(spark, sf01, "strict")
    got = {r.PULocationID: r for r in sketches.fare_quantiles(strict).collect()}
    values = {}
    for r in strict.select("PULocationID", "total_amount").collect():
        values.setdefault(r.PULocationID, []).append(r.total_amount)
    for zone, vals in values.items():
        vals.sort()
        n = len(vals)
        assert got[zone].trip_count == n
        for q, value in ((0.5, got[zone].p50_fare), (0.9, got[zone].p90_fare)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(vals) if v == value]
            assert ranks and min(abs(rk - target) for rk in ranks) <= math.ceil(0.01 * n)


def test_insights_on_empty_one_row_and_constant_inputs(spark):
    schema = ("PULocationID int, DOLocationID int, trip_count bigint, avg_distance double, avg_fare double, "
              "avg_duration double, avg_tip double, fare_std double")
    empty = spark.createDataFrame([], schema)
    one = spark.createDataFrame([(1, 2, 10, 1.0, 5.0, 3.0, 1.0, None)], schema)
    const = spark.createDataFrame([(1, 2, 10, 1.0, 5.0, 3.0, 1.0, None), (2, 3, 9, 2.0, 5.0, 3.0, 1.0, None)], schema)
    assert insights.route_fare_summary(empty).first().mean_route_fare is None
    assert insights.route_fare_histogram(empty).count() == 0
    assert insights.distance_fare_corr(one).first().r is None
    assert insights.distance_fare_corr(const).first().r is None
    hist = insights.route_fare_histogram(const).collect()
    assert [(h.bin, h.route_count) for h in hist] == [(1, 2)]
    assert insights.peak_hour(spark.createDataFrame([], "pickup_hour int, trip_count bigint")).count() == 0
    assert [r.relative_size for r in insights.relative_volume(one).collect()] == [20.0]


def test_summary_label_rounds_half_away_from_zero(spark):
    df = spark.createDataFrame([(1, 2, 3, 2.675, 0.125)], "a int, b int, n bigint, d double, f double")
    label = df.select(route_summary_label("a", "b", "n", "d", "f")).first()[0]
    assert label == "路线: 1→2<br>行程数: 3<br>距离: 2.68<br>费用: $0.13"


def test_summary_bundle_equals_the_single_summaries(spark, odd_dir):
    from taxilens.operators import enrich
    from tests.compare import assert_same_rows, spark_result

    strict = tables.cleaned_trips(spark, odd_dir, "strict")
    bundle = summaries.strict_summaries(summaries.strict_summary_grouping(strict))
    single = {
        "hot_routes": summaries.hot_routes(strict),
        "pickup_hotspots": summaries.pickup_hotspots(strict),
        "dropoff_hotspots": summaries.dropoff_hotspots(strict),
        "hourly_traffic": summaries.hourly_traffic(strict),
        "daily_traffic": summaries.daily_traffic(strict),
        "passenger_stats": summaries.passenger_stats(strict),
        "efficiency_stats": summaries.efficiency_stats(enrich.with_fare_per_mile(strict)),
    }
    assert set(bundle) == set(single)
    for name, df in single.items():
        assert_same_rows(spark_result(bundle[name]), spark_result(df), ordered=True)


def test_overview_figures_without_route_table(spark):
    counts = spark.createDataFrame([("daily_traffic", 7), ("hourly_traffic", 24)], "table_name string, row_count bigint")
    row = insights.overview_kpis(counts, None).first()
    assert (row.table_count, row.total_rows, row.route_count, row.hot_route_trips) == (2, 31, 0, 0)
    routes = spark.createDataFrame([(1, 2, 5), (3, 4, 6)], "PULocationID int, DOLocationID int, trip_count bigint")
    row = insights.overview_kpis(counts, routes).first()
    assert (row.route_count, row.hot_route_trips) == (2, 11)


def test_folder_scan_survives_type_drift(spark, tmp_dir):
    import pyarrow as pa
    import pyarrow.parquet as pq

    # Two made-up monthly files whose column types drifted, plus a column only the later one has.
    pq.write_table(pa.table({"VendorID": pa.array([1], pa.int32()), "passenger_count": pa.array([2], pa.int32()),
                             "total_amount": [10.0]}), os.path.join(tmp_dir, "trips_01.parquet"))
    pq.write_table(pa.table({"VendorID": pa.array([2], pa.int64()), "passenger_count": pa.array([3.0], pa.float64()),
                             "total_amount": [11.0], "airport_fee": [1.25]}), os.path.join(tmp_dir, "trips_02.parquet"))
    rows = scan_trip_folder(spark, tmp_dir, "*.parquet").select("VendorID", "passenger_count", "total_amount")
    assert sorted(tuple(r) for r in rows.collect()) == [(1, 2, 10.0), (2, 3, 11.0)]
    assert rows.schema["passenger_count"].dataType.simpleString() == "int"


def test_csv_counts_written_as_decimals_keep_their_value(spark, tmp_dir):
    path = os.path.join(tmp_dir, "trips.csv")
    with open(path, "w") as fh:
        # Made-up rows in the shape CSV writers give integer columns that hold NULLs.
        fh.write("VendorID,passenger_count,PULocationID,total_amount\n")
        fh.write("1,2.0,161,10.5\n2,1.5,,NaN\n 2 , 3 ,7,x\n")
    rows = [tuple(r) for r in scan_trip_folder(spark, tmp_dir, "*.csv")
            .select("VendorID", "passenger_count", "PULocationID", "total_amount").collect()]
    assert rows[0] == (1, 2, 161, 10.5)
    assert rows[1][:3] == (2, None, None) and math.isnan(rows[1][3])
    assert rows[2] == (2, 3, 7, None)


def test_grouping_carries_the_clustering_moments(spark, odd_dir):
    from taxilens.operators import clustering

    strict = tables.cleaned_trips(spark, odd_dir, "strict")
    moments, rows = summaries.feature_moments_from_grouping(summaries.strict_summary_grouping(strict))
    direct, n = clustering.feature_stats(clustering.assemble_features(strict))
    assert rows == n
    for (m1, s1), (m2, s2) in zip(moments, direct):
        assert m1 == pytest.approx(m2, rel=1e-12) and s1 == pytest.approx(s2, rel=1e-12)
