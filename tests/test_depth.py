"""Depths below root services, reachability, closure and cycle groups."""

from __future__ import annotations

import pytest

from callscope.operators import depth, graph
from tests.builders import calls_from_edges

CASES = [
    ("shortcut", [("a", "b"), ("b", "c"), ("a", "c")], {"a": 0, "b": 1, "c": 1}, set()),
    ("two roots", [("a", "b"), ("b", "c"), ("d", "c")], {"a": 0, "d": 0, "b": 1, "c": 1}, set()),
    ("cycle under a root", [("a", "b"), ("b", "c"), ("c", "b")], {"a": 0, "b": 1, "c": 2}, set()),
    ("cycle with no root", [("a", "b"), ("b", "a"), ("b", "c")], {"a": 0, "b": 0, "c": 0}, {"a", "b", "c"}),
    ("self-loop", [("a", "a"), ("a", "b")], {"a": 0, "b": 0}, {"a", "b"}),
    ("null callee", [("a", None)], {"a": 0}, set()),
    ("null caller", [(None, "a"), ("a", "b")], {"a": 1, "b": 2}, set()),
]


@pytest.mark.parametrize("name,edges,depths,unreached", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("scope", ["trace_id", "transaction_id"])
def test_call_graph_nodes(spark, name, edges, depths, unreached, scope):
    calls = calls_from_edges(spark, scope, edges)
    nodes = {r["service"]: (r["depth"], r["reachable"]) for r in depth.call_graph_nodes(calls, scope).collect()}
    assert nodes == {s: (d, s not in unreached) for s, d in depths.items()}


def test_global_depths_closure_and_cycles(spark):
    calls = calls_from_edges(
        spark, "trace_id",
        [("gw", "cart"), ("cart", "price"), ("price", "coupon"), ("coupon", "price"), ("orders", "orders"), ("gw", "orders")],
    )
    edges = graph.dependency_edges(calls)
    got = {r["service"]: (r["depth"], r["reachable"]) for r in depth.global_service_depths(edges).collect()}
    assert got == {"gw": (0, True), "cart": (1, True), "orders": (1, True), "price": (2, True), "coupon": (3, True)}
    closure = {(r[0], r[1]): r[2] for r in depth.transitive_dependencies(edges).collect()}
    assert closure[("gw", "coupon")] == 3
    assert closure[("price", "price")] == 2
    assert closure[("orders", "orders")] == 1
    assert ("cart", "gw") not in closure
    cycles = {r["service"]: (r["group_id"], r["size"], r["self_call"]) for r in depth.dependency_cycles(edges).collect()}
    assert cycles == {"price": ("coupon", 2, False), "coupon": ("coupon", 2, False), "orders": ("orders", 1, True)}
