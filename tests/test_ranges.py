"""Range totals by block decomposition equal a direct filter."""

from __future__ import annotations

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscope.operators import ranges

BASE = 1_741_000_000


@settings(max_examples=10, deadline=None)
@given(
    st.lists(st.integers(min_value=0, max_value=4000), min_size=1, max_size=40),
    st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 4)), st.one_of(st.none(), st.integers(0, 4))),
             min_size=1, max_size=6),
)
def test_range_totals_match_a_filter(spark, offsets_ms, bounds):
    times = [(i, "e", dt.datetime.fromtimestamp(BASE + ms / 1000, dt.timezone.utc)) for i, ms in enumerate(offsets_ms)]
    facts = spark.createDataFrame(times, "seq bigint, edge string, ts timestamp")
    reqs = [(i, None if a is None else BASE + a, None if b is None else BASE + b) for i, (a, b) in enumerate(bounds)]
    requests = spark.createDataFrame(reqs, "request_id bigint, start_s bigint, end_s bigint")
    got = {
        r["request_id"]: r["n"]
        for r in ranges.range_totals(facts, requests, [], ["edge"], "ts", {"n": F.count(F.lit(1))}).collect()
    }
    want = {}
    for rid, a, b in reqs:
        n = sum(
            1 for ms in offsets_ms
            if (a is None or BASE * 1000 + ms >= a * 1000) and (b is None or BASE * 1000 + ms <= b * 1000)
        )
        if n:
            want[rid] = n
    assert got == want
