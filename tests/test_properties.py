"""Invariants on the small tables: partitioning never changes results; counts and depths agree."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from callscope.operators import depth, graph, stats
from callscope.plans import jobs


@pytest.fixture(scope="module")
def calls(spark, small):
    return jobs.calls_of(spark, small).cache()


@pytest.mark.parametrize("parts", [1, 3, 17])
def test_results_survive_repartitioning(calls, parts):
    shuffled = calls.repartition(parts, F.rand(seed=parts))
    for op in (graph.dependency_edges, stats.method_counts, stats.list_traces, stats.edge_method_counts):
        assert sorted(map(tuple, op(shuffled).collect())) == sorted(map(tuple, op(calls).collect()))


def test_edge_counts_sum_to_calls_with_both_ends(calls):
    total = graph.dependency_edges(calls).agg(F.sum("calls")).first()[0]
    both = calls.filter(F.col("service_name").isNotNull() & F.col("callee").isNotNull()).count()
    assert total == both


def test_a_reached_child_is_at_most_one_level_below(calls):
    depths = depth.service_depths(calls, "trace_id")
    parent = depths.select("trace_id", F.col("service").alias("service_name"), F.col("depth").alias("pd"))
    child = depths.select("trace_id", F.col("service").alias("callee"), F.col("depth").alias("cd"))
    edges = calls.filter(F.col("trace_id").isNotNull() & F.col("callee").isNotNull()).select(
        "trace_id", "service_name", "callee"
    ).distinct()
    joined = edges.join(parent, ["trace_id", "service_name"]).join(child, ["trace_id", "callee"], "left")
    assert joined.filter(F.col("cd").isNull()).count() == 0
    assert joined.filter(F.col("cd") > F.col("pd") + 1).count() == 0


def test_span_positions_number_every_span(calls):
    table = stats.list_spans(calls).groupBy("trace_id").agg(F.max("position").alias("n"))
    spans = calls.filter(F.col("trace_id").isNotNull() & F.col("transaction_id").isNotNull()).groupBy(
        "trace_id"
    ).agg(F.count_distinct("transaction_id").alias("n"))
    assert sorted(map(tuple, table.collect())) == sorted(map(tuple, spans.collect()))
