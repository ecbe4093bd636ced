"""Own time of calls against a count of small steps, on random nested calls made up for the test."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from callscope.operators import nesting
from tests.builders import CALL_SCHEMA

BASE = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def test_own_time_equals_a_direct_count(spark, monkeypatch):
    monkeypatch.setattr(nesting, "SLICE_MS", 20)
    draw = random.Random(8)
    calls = {k: (draw.randrange(300), draw.choice([0, 3, 40, 150]), draw.choice("ab")) for k in range(120)}
    links = {k: draw.choice([None, k, 999, *range(6)]) for k in calls}
    want = {}
    for k, (start, length, callee) in calls.items():
        nested = [calls[c][:2] for c, parent in links.items() if parent == k and c != k]
        waited = sum(any(a <= t < a + n for a, n in nested) for t in range(start, start + length))
        count, total, own = want.get(callee, (0, 0, 0))
        want[callee] = (count + 1, total + length, own + length - waited)
    rows = [(k, BASE + dt.timedelta(milliseconds=a), "w", "m", "p", "t", "x", "->", c, float(n)) for k, (a, n, c) in calls.items()]
    rows += [(500, None, "w", "m", "p", "t", "x", "->", "a", 5.0), (501, BASE, "w", "m", "p", "t", "x", "->", "a", -1.0), (502, BASE, "w", "m", "p", "t", "x", "->", None, 9e9)]
    pairs = [*links.items(), *links.items(), (500, 0), (501, 0)]
    got = nesting.service_self_time(spark.createDataFrame(rows, CALL_SCHEMA), spark.createDataFrame(pairs, "seq long, parent_seq long"))
    assert {r["callee"]: (r["calls"], r["total_ms"], pytest.approx(r["self_ms"])) for r in got.collect()} == want
