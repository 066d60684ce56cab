"""Comparison of Spark results with results of their SQL restatements, as plain Python rows."""

from __future__ import annotations

import datetime
import math
from decimal import Decimal


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "nan"
    if isinstance(v, Decimal):
        return float(v)
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, f"{v:.6e}"))
        else:
            out.append((2, str(v)))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    if a is None or b is None:
        return a is None and b is None
    if a == "nan" or b == "nan":
        return a == b
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def spark_result(df) -> tuple[list[str], list[tuple]]:
    return list(df.columns), [tuple(_norm(v) for v in r) for r in df.collect()]


def sql_result(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(v) for v in r) for r in cur.fetchall()]


def assert_same_rows(actual, expected, ordered: bool = False) -> None:
    """Same column names and the same multiset (or sequence) of rows, floats within 1e-9."""
    (acols, a), (ecols, e) = actual, expected
    assert acols == ecols, (acols, ecols)
    assert len(a) == len(e), f"row count {len(a)} != {len(e)}"
    if not ordered:
        a, e = sorted(a, key=_sort_key), sorted(e, key=_sort_key)
    for i, (ra, re_) in enumerate(zip(a, e)):
        assert all(_close(x, y) for x, y in zip(ra, re_)), f"row {i}: {ra} != {re_}"
