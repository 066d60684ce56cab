"""Physical plans: pruned scans, pushed filters, top-k, broadcast zone joins, no Python."""

from __future__ import annotations

import re

import pytest

from taxilens.operators import summaries
from taxilens.plans import insight_queries, tables, trip_queries, zone_queries


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas")


@pytest.mark.parametrize(
    "query",
    [trip_queries.hot_routes, trip_queries.route_revenue, trip_queries.hourly_traffic, trip_queries.dedupe_trips,
     trip_queries.scan_trip_extract, insight_queries.summary_label, zone_queries.borough_flows,
     zone_queries.approx_fare_quantiles],
)
def test_no_python_evaluation(spark, sf001, query):
    text = plan(query(spark, sf001))
    assert not any(node in text for node in PYTHON_NODES)


def test_ranked_summary_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(trip_queries.hot_routes(spark, sf001))


def test_cleaning_bounds_reach_the_scan(spark, sf001):
    text = plan(trip_queries.hot_routes(spark, sf001))
    assert "GreaterThan(total_amount,0.0)" in text and "LessThan(total_amount,1000.0)" in text
    assert "LessThan(trip_distance,100.0)" in text


def test_scan_reads_only_needed_columns(spark, sf001):
    text = plan(trip_queries.hot_routes_minimal(spark, sf001))
    read_schema = text[text.index("ReadSchema"):].split("\n")[0]
    assert "total_amount" in read_schema
    assert "store_and_fwd_flag" not in read_schema and "congestion_surcharge" not in read_schema


def test_zone_joins_broadcast_the_zone_side(spark, sf001):
    text = plan(zone_queries.borough_flows(spark, sf001))
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_summary_bundle_scans_once(spark, sf001):
    strict = tables.cleaned_trips(spark, sf001, "strict")
    text = plan(summaries.strict_summary_grouping(strict))
    assert len(re.findall(r"\(\d+\) Scan parquet", text)) == 1
    assert "Expand" in text


@pytest.mark.parametrize(
    "query", [insight_queries.top_zones, insight_queries.route_value_ranges, zone_queries.approx_distinct_routes]
)
def test_trips_are_scanned_once(spark, sf001, query):
    assert len(re.findall(r"Location: \w+ \[[^\]]*yellow_trips", plan(query(spark, sf001)))) == 1
