"""Critical paths and the wide heatmap against plain Python versions."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd

from callscope.operators import critical_path, stats
from tests.builders import CALL_SCHEMA

BASE = dt.datetime(2025, 3, 3, 10, tzinfo=dt.timezone.utc)
SERVICES = ["gw", "cart", "price", "coupon", "db"]


def _made_up_calls(seed: int) -> list[tuple]:
    """Random nested calls over a few traces (made up for the test)."""
    rng = random.Random(seed)
    rows, seq = [], 0
    for t in range(12):
        start = 0
        for _ in range(rng.randint(1, 9)):
            caller, callee = rng.choice(SERVICES), rng.choice(SERVICES + [None])
            start += rng.randint(0, 40)
            ms = float(rng.choice([0, 5, 20, 80, 200]))
            rows.append((seq, BASE + dt.timedelta(milliseconds=start), caller, "m", "p", f"t{t}", "x",
                         "-> Client", callee, ms))
            seq += rng.randint(1, 3)
    return rows


def _roots(trace: list[tuple]) -> set:
    called = {r[8] for r in trace if r[8] is not None}
    return {r[2] for r in trace if r[2] is not None and r[2] not in called}


def _walk(trace: list[tuple]) -> list[int]:
    def start(r):
        return int(r[1].timestamp() * 1000)

    def end(r):
        return start(r) + r[9]

    roots = _roots(trace)
    pool = [r for r in trace if r[2] in roots] or trace
    cur = sorted(pool, key=lambda r: (-end(r), start(r), r[0]))[0]
    path = [cur[0]]
    while True:
        kids = [r for r in trace if r[2] == cur[8] and r[0] > cur[0] and start(cur) <= start(r) <= end(cur)]
        if not kids:
            return path
        cur = sorted(kids, key=lambda r: (-end(r), r[0]))[0]
        path.append(cur[0])


def test_critical_paths_match_a_walk(spark):
    for seed in (1, 2, 3):
        rows = _made_up_calls(seed)
        calls = spark.createDataFrame(rows, CALL_SCHEMA)
        got: dict = {}
        for r in critical_path.critical_paths(calls).orderBy("trace_id", "step").collect():
            got.setdefault(r["trace_id"], []).append(r["seq"])
        want = {}
        for t in sorted({r[5] for r in rows}):
            want[t] = _walk([r for r in rows if r[5] == t])
        assert got == want


def test_wide_heatmap_is_the_pivot_of_the_cells(spark):
    rows = [(i, None, f"s{i % 2}", f"m{i % 3}", "p", "t", "x", "->", f"c{i % 4}", float(i)) for i in range(40)]
    rows.append((99, None, "s0", "m0", "p", "t", "x", "->", " c 9 ", None))
    calls = spark.createDataFrame(rows, CALL_SCHEMA)
    got = stats.latency_heatmap_wide(calls).toPandas().set_index(["service_name", "event_code"]).sort_index()
    frame = pd.DataFrame(rows, columns=["seq", "ts", "service_name", "event_code", "p", "t", "x", "m", "callee", "d"])
    want = frame.dropna(subset=["d"]).pivot_table(index=["service_name", "event_code"], columns="callee",
                                                  values="d", aggfunc="mean").sort_index()
    assert list(got.columns) == sorted(want.columns)
    pd.testing.assert_frame_equal(got[sorted(want.columns)], want[sorted(want.columns)], check_names=False)
