"""Error rates, mispaired calls and peak concurrency on hand-worked rows (made up for the tests)."""

from __future__ import annotations

import datetime as dt
import random

from callscope.operators import incidents
from tests.builders import CALL_SCHEMA, LINE_SCHEMA

DAY = "Jun 3, 2025 @ 10:00:"


def _lines(spark, rows):
    return spark.createDataFrame(
        [(seq, DAY + sec, "web", code, "p", trace, "x", message) for seq, sec, code, trace, message in rows], LINE_SCHEMA
    )


def test_error_rates(spark):
    messages = ["status=OK", "status=ok", "status=", "", "status=OK then status=500 late", "status=500 status=OK"]
    rows = [(i, "00.000", "m", "t", f"<- Client:cart:get {m}") for i, m in enumerate(messages)]
    rows += [rows[1], (9, "00.000", "m", "t", "-> Client:cart:get status=500")]
    got = incidents.service_error_rates(_lines(spark, rows)).collect()
    assert [tuple(r)[1:] for r in got] == [("web", "cart", "m", 6, 2, 2 / 6)]
    assert got[0]["hour"] == dt.datetime(2025, 6, 3, 10)


def test_error_origins(spark):
    rows = [  # seq, second, caller, trace, callee, status
        (1, "05.000", "web", "t", "cart", "500"),  # passed on: cart itself got a failure before
        (2, "04.000", "cart", "t", "db", "500"),
        (3, "03.000", "web", "t", "cart", "500"),  # began: before the failure of cart's own call
        (4, "04.000", "web", "u", "cart", "500"),  # another trace
        (5, "04.000", "loop", "u", "loop", "500"),  # doesn't explain itself
        (6, "04.000", "pair", "u", "pair", "500"), (7, "04.000", "pair", "u", "pair", "500"),  # explain each other
        (8, "05.000", "web", None, "cart", "500"), (9, "01.000", "cart", "t", "db", "OK"),
    ]
    lines = [(k, DAY + at, who, "m", "p", trace, "x", f"<- Client:{to}:m status={status}") for k, at, who, trace, to, status in [*rows, rows[0]]]
    got = incidents.error_origins(spark.createDataFrame(lines, LINE_SCHEMA)).collect()
    assert {r[0]: tuple(r)[2:] for r in got} == {"cart": (3, 1, 2), "db": (1, 0, 1), "loop": (1, 0, 1), "pair": (2, 2, 0)}


def test_mispaired_calls(spark):
    ask, answer = "-> Client:cart:get", "<- Client:cart:get"
    rows = [
        (0, "00.000", "a", "t1", ask), (1, "00.100", "a", "t2", ask), (2, "00.300", "a", "t2", answer),
        (3, "00.700", "a", "t1", answer), (4, "01.000", "b", "t3", ask), (5, "01.500", "a", "t3", answer),
        (6, "02.000", "b", None, ask), (7, "02.100", "b", "t9", answer), (7, "02.100", "b", "t9", answer),
    ]
    for chunk in (2, 1 << 20):
        got = sorted(map(tuple, incidents.mispaired_calls(_lines(spark, rows), chunk).collect()))
        assert got == [(0, 2, 300.0, 3, 700.0), (4, 5, 500.0, None, None)]


def test_peak_concurrency_equals_a_direct_count(spark):
    base, draw = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc), random.Random(3)
    calls = [(draw.choice("ab"), draw.randrange(400), draw.choice([0, 1, 5, 60, 200])) for _ in range(150)]
    rows = [(i, base + dt.timedelta(seconds=s), "w", "m", "p", "t", "x", "->", c, 1000.0 * n) for i, (c, s, n) in enumerate(calls)]
    rows += [(900, None, "w", "m", "p", "t", "x", "->", "a", 9e9), (901, base, "w", "m", "p", "t", "x", "->", "far", 1e300)]
    want = {"far": (1, base.replace(tzinfo=None))}
    for name in "ab":
        counts = {s: sum(c == name and a <= s < a + n for c, a, n in calls) for s in range(400)}
        first = min(s for s, n in counts.items() if n == max(counts.values()))
        want[name] = (max(counts.values()), base.replace(tzinfo=None) + dt.timedelta(seconds=first))
    got = incidents.peak_concurrent_calls(spark.createDataFrame(rows, CALL_SCHEMA)).collect()
    assert {r["callee"]: (r["peak_calls"], r["peak_at"]) for r in got} == want
