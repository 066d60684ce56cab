"""Insight and zone queries against their SQL restatements."""

from __future__ import annotations

import pytest

from taxilens.plans import insight_queries, zone_queries
from tests.compare import assert_same_rows, spark_result, sql_result
from tests.conftest import duck


def _pairs(module):
    return sorted(
        (module, name[: -len("_SQL")].lower())
        for name in dir(module)
        if name.endswith("_SQL") and callable(getattr(module, name[: -len("_SQL")].lower(), None))
    )


PAIRS = _pairs(insight_queries) + _pairs(zone_queries)


@pytest.mark.parametrize("module,name", PAIRS, ids=[p[1] for p in PAIRS])
@pytest.mark.parametrize("folder", ["sf01", "odd_dir"])
def test_query_matches_sql(spark, request, module, name, folder):
    data_dir = request.getfixturevalue(folder)
    actual = spark_result(getattr(module, name)(spark, data_dir))
    expected = sql_result(duck(data_dir), getattr(module, f"{name.upper()}_SQL"))
    assert_same_rows(actual, expected)
