"""The trip-time text rule against a plain-Python reading of the same rule."""

from __future__ import annotations

import datetime as dt
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from taxilens.functions.timeparse import parse_trip_time

SHAPE = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?$")


def expected(text):
    if text is None:
        return None
    m = SHAPE.match(text.strip(" "))
    if not m:
        return None
    y, mo, d, h, mi, s = (int(g) for g in m.groups()[:6])
    frac = m.group(7)
    micros = int((frac[1:] + "000000")[:6]) if frac else 0
    try:
        return dt.datetime(y, mo, d, h, mi, s, micros)
    except ValueError:
        return None


digits = st.integers(min_value=0, max_value=99)
texts = st.one_of(
    st.none(),
    st.text(alphabet="0123456789-: T.x", max_size=24),
    st.builds(
        lambda y, mo, d, h, mi, s, sep, frac, pad: f"{pad}{y:04d}-{mo:02d}-{d:02d}{sep}{h:02d}:{mi:02d}:{s:02d}{frac}{pad}",
        st.integers(min_value=1, max_value=9999), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61), st.sampled_from([" ", "T", "_"]),
        st.sampled_from(["", ".5", ".123456", ".123456789", "."]), st.sampled_from(["", " ", "  "]),
    ),
)


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(texts, min_size=1, max_size=40))
def test_parse_matches_plain_rule(spark, batch):
    df = spark.createDataFrame([(t,) for t in batch], "t string")
    got = [r[0] for r in df.select(parse_trip_time("t")).collect()]
    assert got == [expected(t) for t in batch]
