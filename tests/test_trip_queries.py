"""Trip queries against their SQL restatements, on a regular and an odd data folder."""

from __future__ import annotations

import pytest

from taxilens.plans import trip_queries
from tests.compare import assert_same_rows, spark_result, sql_result
from tests.conftest import duck

PAIRS = sorted(
    name[: -len("_SQL")].lower()
    for name in dir(trip_queries)
    if name.endswith("_SQL") and callable(getattr(trip_queries, name[: -len("_SQL")].lower(), None))
)


@pytest.mark.parametrize("name", PAIRS)
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_query_matches_sql(spark, request, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = spark_result(getattr(trip_queries, name)(spark, data_dir))
    expected = sql_result(duck(data_dir), getattr(trip_queries, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)


def test_pairs_found():
    assert {"hot_routes", "clean_strict", "route_revenue"} <= set(PAIRS)
