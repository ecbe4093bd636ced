"""Calls as trees against plain recursion, on random calls and links made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
import statistics
from collections import defaultdict

import pytest

from callscope.operators import call_trees
from tests.builders import CALL_SCHEMA

SPANS = ["x", "x", "y", "x", None, "y", "y"]
BASE = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)


def _tables(spark, seed):
    """Calls as (trace, caller, callee, ms, duration) by seq, and links with loops, copies and missing parents."""
    draw = random.Random(seed)
    calls = {k: (draw.choice([None, *(f"t{k // 3}" for _ in range(9))]), draw.choice("ab"), draw.choice(["a", "b", " c", None]),
                 draw.choice([None, *[draw.randrange(200_000)] * 9]), draw.choice([None, 1.0, 2.0, 7.0])) for k in range(240)}
    links = {k: draw.choice([None, k, 9999, k // 3 * 3, k // 3 * 3 + 1, k - 1, k - 1, k + 1]) for k in calls}
    rows = [(k, None if at is None else BASE + dt.timedelta(milliseconds=at), s, "m", "p", t, SPANS[k % 7], "->", c, d) for k, (t, s, c, at, d) in calls.items()]
    return calls, links, spark.createDataFrame(rows, CALL_SCHEMA), spark.createDataFrame([*links.items(), *links.items()], "seq long, parent_seq long")


@pytest.mark.parametrize("seed", [1, 2])
def test_trace_shapes_equal_plain_recursion(spark, seed):
    calls, links, table, link_table = _tables(spark, seed)
    calls = {k: c for k, c in calls.items() if c[0] is not None}
    parent = {k: p for k, p in links.items() if k in calls and p != k and p in calls and calls[p][0] == calls[k][0]}
    looping = set()
    for k in parent:
        at, seen = parent.get(k), set()
        while at is not None and at not in seen and at != k:
            seen.add(at)
            at = parent.get(at)
        looping |= {k} if at == k else set()
    parent = {k: p for k, p in parent.items() if k not in looping}
    inside = defaultdict(list)
    for k, p in parent.items():
        inside[p].append(k)
    form = lambda k: repr((calls[k][1:3], sorted(form(c) for c in inside[k])))
    traces = defaultdict(list)
    for k in calls:
        traces[calls[k][0]].append(k)
    shapes = defaultdict(list)
    for trace, members in traces.items():
        shapes[tuple(sorted(form(k) for k in members if k not in parent)), len(members)].append(trace)
    want = {}
    for (_, size), same in shapes.items():
        times = [calls[k][4] for t in same for k in traces[t] if k not in parent and calls[k][4] is not None]
        want[min(same)] = (size, len(same), statistics.median(times) if times else None)
    got = call_trees.trace_shapes(table, link_table).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want and len(looping) > 0


def test_outage_impact_equals_plain_recursion(spark):
    calls, links, table, link_table = _tables(spark, 3)
    lost, hit = defaultdict(set), defaultdict(set)
    for k, call in calls.items():
        at, seen = k, set()
        while at in calls and at not in seen:
            seen.add(at)
            lost[calls[at][2]].add(k)
            at = links[at]
        hit[call[2]].add(call[0])
    total = len({c[0] for c in calls.values()} - {None})
    want = {s: (sum(c[2] == s for c in calls.values()), len(lost[s]), len(hit[s] - {None}), len(hit[s] - {None}) / total) for s in lost if s is not None}
    got = call_trees.service_outage_impact(table, link_table).collect()
    assert {r[0]: tuple(r)[1:] for r in got} == want


def test_deduced_parents_are_the_latest_fitting_calls(spark):
    calls, _, table, _ = _tables(spark, 4)
    calls[500] = calls[501] = ("t0", "a", "a", 7, 1.0)  # calls to itself at one time
    extra = [(k, BASE + dt.timedelta(milliseconds=7), "a", "m", "p", "t0", SPANS[k % 7], "->", "a", 1.0) for k in (500, 501)]
    table = table.unionByName(spark.createDataFrame(extra, CALL_SCHEMA))
    want = {}
    for k, (trace, caller, _, at, _) in calls.items():
        fits = [(SPANS[k % 7] is not None and SPANS[p % 7] == SPANS[k % 7], c[3], p) for p, c in calls.items() if None not in (trace, at, c[3]) and c[0] == trace and (c[2] or "").strip() == caller and (c[3], p) < (at, k)]
        want[k] = max(fits)[2] if fits else None
    got = call_trees.infer_call_parents(table, slice_s=20).collect()
    assert {r.seq: r.parent_seq for r in got} == want and len(got) == len(calls)


def test_empty_tables(spark):
    none, links = spark.createDataFrame([], CALL_SCHEMA), spark.createDataFrame([], "seq long, parent_seq long")
    assert call_trees.trace_shapes(none, links).count() == call_trees.service_outage_impact(none, links).count() == 0
    assert call_trees.infer_call_parents(none).count() == 0
