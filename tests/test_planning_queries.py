"""Fleet planning queries: SQL restatements, brute force and the laws that their results keep."""

from __future__ import annotations

import datetime
import itertools
import math
import os
import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pytest
from pyspark.sql import functions as F

from taxilens.operators import  outliers, placement, pooling, rebalancing, zones
from taxilens.plans import planning_queries, tables, zone_days, zone_queries
from tests.compare import assert_same_rows, spark_result, sql_result
from tests.conftest import duck

MODULES = [planning_queries, zone_days]
PAIRS = [(m, n[:-4].lower()) for m in MODULES for n in sorted(dir(m)) if n.endswith("_RUN_SQL") or n.endswith("_SQL") and hasattr(m, n[:-4].lower())]


@pytest.mark.parametrize("module, name", PAIRS, ids=[p[1] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_query_matches_sql(spark, request, module, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = spark_result(getattr(module, name)(spark, data_dir))
    assert_same_rows(actual, sql_result(duck(data_dir), getattr(module, f"{name.upper()}_SQL")))


# ---- zone days -------------------------------------------------------------

def files_under(folder) -> dict[str, float]:
    paths = (os.path.join(d, f) for d, _, names in os.walk(folder) for f in names if f.endswith(".parquet"))
    return {p: os.stat(p).st_mtime_ns for p in paths}


def test_zone_days_don_t_depend_on_files_runs_or_stops(spark, sf01, tmp_dir, monkeypatch):
    trips = tables.trips(spark, sf01)
    source, table = f"{tmp_dir}/in", f"{tmp_dir}/table"
    whole = spark_result(zone_days.zone_day_refresh_run(spark, sf01))
    early = F.col("tpep_pickup_datetime") < "2023-02-01"
    trips.where(early | F.col("tpep_pickup_datetime").isNull()).repartition(3).write.parquet(f"{source}/a.parquet")
    assert len(zone_days.refresh_zone_days(spark, source, table)) == 3
    first = files_under(table)

    # The next refresh stops before it is recorded, and is run again.
    trips.where(~early).repartition(2).write.parquet(f"{source}/b.parquet")
    before = spark_result(zone_days.read_zone_days(spark, table))
    record = zone_days._record
    monkeypatch.setattr(zone_days, "_record", lambda *args: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        zone_days.refresh_zone_days(spark, source, table)
    assert_same_rows(spark_result(zone_days.read_zone_days(spark, table)), before)
    monkeypatch.setattr(zone_days, "_record", record)
    assert len(zone_days.refresh_zone_days(spark, source, table)) == 2
    assert_same_rows(spark_result(zone_days.read_zone_days(spark, table)), whole)

    # Files offered again change nothing, and days without new trips keep their files.
    after = files_under(table)
    assert zone_days.refresh_zone_days(spark, source, table) == [] and files_under(table) == after
    assert all(after[path] == time for path, time in first.items())
    days = {p.split("pickup_date=")[1][:10] for p in after.keys() - first.keys()}
    assert min(days) >= "2023-02-01"


# ---- pooling ---------------------------------------------------------------

def most_pairs(times: list[float], wait: float) -> int:
    """The largest number of disjoint pairs, by trying every one."""
    if len(times) < 2:
        return 0
    first, rest = times[0], times[1:]
    with_first = [1 + most_pairs(rest[:i] + rest[i + 1:], wait) for i, t in enumerate(rest) if abs(t - first) <= wait]
    return max([most_pairs(rest, wait), *with_first])


@pytest.mark.parametrize("wait", [0, 1.0, 5.0])
def test_pooling_equals_every_possible_matching(spark, wait):
    random.seed(5)
    start, rows = datetime.datetime(2023, 1, 1, 23, 50), []
    for route in range(30):
        for _ in range(random.randint(1, 8)):
            minutes = random.choice([0, 1, 5, 10, 10 + 1e-6 / 60 * 1, random.uniform(0, 40)])
            rows.append((route, route % 3, start + datetime.timedelta(minutes=minutes), random.randint(1, 4), random.random()))
    trips = spark.createDataFrame(rows + rows[:20], "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, passenger_count int, x double")
    got = {(r.PULocationID, r.DOLocationID): tuple(r)[2:] for r in pooling.ride_pooling(trips, wait).collect()}
    want = {}
    for key, group in itertools.groupby(sorted(r for r in rows if r[3] <= 3), key=lambda r: r[:2]):
        times = [(r[2] - start) / datetime.timedelta(microseconds=1) for r in group]
        near = sum(any(i != j and abs(a - b) <= wait * 6e7 for j, b in enumerate(times)) for i, a in enumerate(times))
        want[key] = (len(times), near, most_pairs(times, wait * 6e7))
    assert got == want


# ---- placing rides ---------------------------------------------------------

def miles(a, b) -> float:
    (lat1, lon1), (lat2, lon2) = (map(math.radians, p) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
    return 2 * 3958.8 * math.asin(math.sqrt(min(h, 1.0)))


@pytest.mark.parametrize("reach", [0.5, 10.0, 3000.0, 20000.0])
def test_nearest_zones_equal_brute_force_anywhere(spark, reach):
    random.seed(int(reach))
    near = lambda lat, lon, spread: (lat + random.uniform(-spread, spread), lon + random.uniform(-spread, spread))
    # Places in a city, around the north pole and on both sides of the date line; two zones share a point.
    bases = [(40.7, -74.0), (89.95, 10.0), (-17.0, 179.99), (-17.0, -179.99)]
    points = [near(*base, 0.1) for base in bases for _ in range(12)]
    zones = [(i + 1, *p) for i, p in enumerate([*points, points[0]])] + [(99, None, 1.0), (98, float("nan"), 1.0)]
    ends = [near(*base, 0.2) for base in bases for _ in range(40)] + points[:3] + [(0.0, 0.0), (-74.0, 40.7), (None, 1.0), (float("inf"), 0.0)]
    rides = [(str(i), *end, *ends[-1 - i]) for i, end in enumerate(ends)]
    df = spark.createDataFrame(rides, "key string, pickup_latitude double, pickup_longitude double, dropoff_latitude double, dropoff_longitude double")
    index = placement.zone_index(spark.createDataFrame(zones, "location_id int, lat double, lon double"), reach)
    got = {r.key: r for r in placement.place_rides(df, index, reach).collect()}
    assert len(got) == len(rides)
    for key, *ride in rides:
        for end, name in ((ride[:2], "pickup"), (ride[2:], "dropoff")):
            found = (got[key][f"{name}_miles"], got[key][f"{name}_zone"])
            known = None not in end and all(map(math.isfinite, end))
            all_miles = {i: miles(end, p) for i, *p in zones[:-2]} if known else {}
            least = min(all_miles.values(), default=math.inf)
            if least > reach:
                assert found == (None, None)
            else:
                assert found[0] == pytest.approx(least, abs=1e-6) and all_miles[found[1]] == pytest.approx(least, abs=1e-6)
                assert found[1] != 49  # shares its point with zone 1, whose id is lower


# ---- forecast, selection, drill-down, outliers --------------------------------


def test_drilldown_rows_are_sums_of_those_below(spark, sf01):
    rows = planning_queries.demand_drilldown(spark, sf01).collect()
    total = tables.cleaned_trips(spark, sf01, "strict").count()
    levels = {}
    for r in rows:
        levels.setdefault((r.area_level, r.time_level), {})[r.borough, r.PULocationID, r.pickup_dayofweek, r.pickup_hour] = r.trip_count
    assert len(levels) == 9 and all(sum(level.values()) == total for level in levels.values())
    for fine, coarse, cut in (("zone", "borough", 1), ("borough", "city", 0)):
        for time in ("all", "weekday", "hour"):
            sums = {}
            for key, n in levels[fine, time].items():
                up = tuple(None if i == cut else v for i, v in enumerate(key))
                sums[up] = sums.get(up, 0) + n
            assert sums == levels[coarse, time]


def test_outliers_keep_repeats_and_trips_stay_where_they_are(spark, sf001):
    rows = [(1, 2, datetime.datetime(2023, 1, 1), 10.0 + i % 2) for i in range(40)] + [(1, 2, datetime.datetime(2023, 1, 2), 90.0)] * 2
    rows += [(3, 3, datetime.datetime(2023, 1, 1), 5.1)] * 20 + [(4, 4, datetime.datetime(2023, 1, 1), x) for x in (1.0, 1.0, 1.0, 1.0, 500.0)]
    trips = spark.createDataFrame(rows, "PULocationID int, DOLocationID int, tpep_pickup_datetime timestamp_ntz, total_amount double")
    found = outliers.fare_outliers(trips, outliers.route_fares(trips)).collect()
    assert [(r.PULocationID, r.total_amount) for r in found] == [(1, 90.0)] * 2
    assert outliers.fare_outliers(trips, outliers.route_fares(trips), 5.0).count() <= 2
    plan = planning_queries.route_fare_outliers(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


@pytest.mark.parametrize("min_trips", [1, 3, 10])
def test_released_and_withheld_trips_add_up(spark, sf01, tmp_dir, min_trips):
    strict = tables.cleaned_trips(spark, sf01, "strict")
    rows = planning_queries.release_trips(spark, strict.union(strict), zone_queries.centroids(spark, sf01), tmp_dir, min_trips).collect()
    withheld = spark.read.json(f"{tmp_dir}/withheld.json").first().withheld_trips
    assert rows and min(r.trip_count for r in rows) >= min_trips
    assert sum(r.trip_count for r in rows) + withheld == strict.distinct().count()


# ---- moving cabs, stands, model watch -----------------------------------------

def least_total(spare: list[int], lacking: list[int], cost) -> float:
    """The fewest miles at which as many cabs as possible move, by trying every assignment of single cabs."""
    giving = [i for i, n in enumerate(spare) for _ in range(n)]
    taking = [j for j, n in enumerate(lacking) for _ in range(n)]
    if len(giving) > len(taking):
        return min(sum(cost[i][j] for i, j in zip(chosen, taking)) for chosen in itertools.permutations(giving, len(taking)))
    return min(sum(cost[i][j] for i, j in zip(giving, chosen)) for chosen in itertools.permutations(taking, len(giving)))


def test_moved_cabs_take_the_fewest_miles():
    rng = np.random.default_rng(4)
    for _ in range(150):
        spare, lacking = rng.integers(1, 4, rng.integers(1, 4)), rng.integers(1, 4, rng.integers(1, 4))
        cost = rng.integers(0, 9, (len(spare), len(lacking))) + rng.choice([0, 0.5])
        cabs = rebalancing.fewest_miles(spare, lacking, cost)
        assert cabs.min() >= 0 and (cabs.sum(1) <= spare).all() and (cabs.sum(0) <= lacking).all()
        assert cabs.sum() == min(spare.sum(), lacking.sum())
        assert (cabs * cost).sum() == pytest.approx(least_total(list(spare), list(lacking), cost))


@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_every_hour_moves_as_many_cabs_as_it_can(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    points = {r.location_id: (r.lat, r.lon) for r in zones.zone_mapping(zone_queries.centroids(spark, data_dir)).collect()}
    net = {(r.hour, r.location_id): r.net_arrivals for r in planning_queries.zone_hour_balance(spark, data_dir).collect() if r.location_id in points}
    sent, got = Counter(), Counter()
    for r in planning_queries.cab_rebalancing_run(spark, data_dir).collect():
        assert r.cabs > 0 and r.miles == pytest.approx(miles(points[r.from_zone], points[r.to_zone]), abs=1e-6)
        sent[r.hour, r.from_zone] += r.cabs
        got[r.hour, r.to_zone] += r.cabs
    assert all(n <= net[key] for key, n in sent.items()) and all(n <= -net[key] for key, n in got.items())
    for hour in range(24):
        balances = [n for (h, _), n in net.items() if h == hour]
        possible = min(sum(n for n in balances if n > 0), -sum(n for n in balances if n < 0))
        assert sum(n for (h, _), n in sent.items() if h == hour) == possible


def brute_force_stands(coordinates, radius: float, one_in: int) -> dict:
    known = [p for p in coordinates if None not in p and abs(p[0]) <= 90 and abs(p[1]) <= 180 and p != (0, 0)]
    rounded = lambda x: float(Decimal(repr(x)).quantize(Decimal("0.0001"), ROUND_HALF_UP))
    counts = Counter((rounded(a), rounded(b)) for a, b in known)
    places, n = np.array(list(counts)), np.array(list(counts.values()))
    close = rebalancing.miles_between(places, places) <= radius
    nearby = close @ n
    crowded, stand = np.flatnonzero(nearby * one_in >= len(known)), {}
    best_first = sorted(crowded, key=lambda i: (-nearby[i], *places[i]))
    for start in best_first:
        queue = [] if start in stand else [start]
        while queue:
            if (i := queue.pop()) not in stand:
                stand[i] = start
                queue += [j for j in crowded if close[i, j] and j not in stand]
    return {tuple(places[i]): (n[i], nearby[i], *places[stand[i]]) for i in crowded}


RIDE_PLACES = "pickup_latitude double, pickup_longitude double"


def assert_stands(spark, rides, output, radius, one_in):
    found = planning_queries.find_cab_stands(spark, rides, output, radius, one_in).collect()
    want = brute_force_stands([tuple(r) for r in rides.select("pickup_latitude", "pickup_longitude").collect()], radius, one_in)
    assert want and len(found) == len(want) and {tuple(r)[:2]: tuple(r)[2:] for r in found} == want


@pytest.mark.parametrize("folder", ["sf001", "sf01", "odd_dir"])
def test_stands_equal_brute_force(spark, request, tmp_dir, folder):
    assert_stands(spark, tables.rides(spark, request.getfixturevalue(folder)), tmp_dir, 0.1, 500)


def test_stands_at_the_pole_and_the_date_line(spark, tmp_dir):
    random.seed(8)
    bases = [(40.7, -74.0), (89.999, 10.0), (-17.0, 180.0), (-17.0, -180.0), (0.0, 0.0)]
    rows = [(max(-90.0, min(90.0, a + random.gauss(0, 0.004))), max(-180.0, min(180.0, b + random.gauss(0, 0.004)))) for a, b in bases for _ in range(150)]
    rows += [(0.0, 0.0)] * 500 + [(None, 1.0), (91.0, 1.0), (-74.0, 400.0), (40.70005, -73.99995)]
    assert_stands(spark, spark.createDataFrame(rows, RIDE_PLACES), tmp_dir, 0.15, 60)
    assert planning_queries.find_cab_stands(spark, spark.createDataFrame([], RIDE_PLACES), f"{tmp_dir}/none").collect() == []
