"""Dashboard views answered for every view request at once.

Each function takes the typed calls and the request table and returns one
result set keyed by ``request_id``: a request is a selection (trace, span,
caller or edge) plus an optional closed range of whole epoch seconds.
Selections by id are equi-joins; views of the whole graph over a range use
the block decomposition in :mod:`callscope.operators.ranges`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import calls_label
from callscope.functions.time import within_epoch_seconds
from callscope.operators import depth, graph, latency, ranges, stats

REQUEST = "request_id"


def requests_of(requests: DataFrame, view: str, *required: str) -> DataFrame:
    """Requests of one view kind whose listed selector columns are non-null."""
    cond = F.col("view") == view
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return requests.filter(cond)


def selected_calls(
    calls: DataFrame, requests: DataFrame, on: list[str], ranged: bool = True, copies: bool = False
) -> DataFrame:
    """Calls each request selects: equal on ``on`` (exactly) and, if ``ranged``, in its range.

    ``calls`` may still hold copies of a row (same ``seq``); they are dropped
    after the selection, so only selected rows are shuffled for it. With ``copies``
    they stay, for callers that only ask which values occur.
    """
    req = requests.select(REQUEST, *on, "start_s", "end_s")
    chosen = req.join(calls, on)
    if ranged:
        chosen = chosen.filter(within_epoch_seconds("timestamp", F.col("start_s"), F.col("end_s")))
    chosen = chosen.drop("start_s", "end_s")
    return chosen if copies else chosen.dropDuplicates([REQUEST, "seq"])


def trace_requests(requests: DataFrame) -> DataFrame:
    return requests_of(requests, "trace", "trace_id")


def span_requests(requests: DataFrame) -> DataFrame:
    return requests_of(requests, "span", "transaction_id")


def call_graph_nodes(calls: DataFrame, requests: DataFrame, on: str) -> DataFrame:
    """Services of each request's selected calls with depth and reachability."""
    chosen = selected_calls(calls, requests, [on])
    return depth.call_graph_nodes(chosen, REQUEST)


def call_graph_edges(calls: DataFrame, requests: DataFrame, on: str) -> DataFrame:
    """Caller-callee-method edges of each request's selected calls, with labels."""
    chosen = selected_calls(calls, requests, [on])
    return graph.method_edges(chosen, REQUEST)


def call_table(calls: DataFrame, requests: DataFrame, on: str) -> DataFrame:
    """Each request's selected calls as a table; ``seq`` gives file order."""
    chosen = selected_calls(calls, requests, [on])
    return chosen.select(REQUEST, "seq", "service_name", "callee", "event_code", "duration_ms")


def _graph_edges_in_range(calls: DataFrame, requests: DataFrame) -> DataFrame:
    facts = calls.filter(
        F.col("service_name").isNotNull() & F.col("callee").isNotNull() & F.col("timestamp").isNotNull()
    )
    return ranges.range_totals(
        facts, requests, [], ["service_name", "callee"], "timestamp", {"calls": F.count(F.lit(1))}
    ).withColumn("calls", F.col("calls").cast("bigint"))


def _trace_hits(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """Calls in range of each request's selected trace, copies included (requests without one select nothing)."""
    return selected_calls(calls, requests.filter(F.col("trace_id").isNotNull()), ["trace_id"], copies=True)


def dependency_nodes(calls: DataFrame, requests: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """For every trace request: graph nodes in its range with load and trace highlight.

    Load is scaled by the incoming range of the whole table, as at start-up.
    ``rows`` (the calls with copies still in) may be given for the trace
    selection; ``calls`` must hold one row per ``seq``.
    """
    reqs = requests_of(requests, "trace")
    edges = _graph_edges_in_range(calls, reqs)
    # Each edge names its caller, which receives nothing by it, and its callee.
    ends = F.array(
        F.struct(F.col("service_name").alias("service"), F.lit(0).cast("bigint").alias("received")),
        F.struct(F.col("callee").alias("service"), F.col("calls").alias("received")),
    )
    nodes = edges.select(REQUEST, F.inline(ends)).groupBy(REQUEST, "service").agg(
        F.sum("received").alias("incoming_calls")
    )
    bounds = graph.incoming_range(graph.dependency_edges(calls))
    touched = (
        _trace_hits(calls if rows is None else rows, reqs)
        .select(REQUEST, F.explode(F.array("service_name", "callee")).alias("service"))
        .filter(F.col("service").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        nodes.crossJoin(F.broadcast(bounds))
        .join(touched, [REQUEST, "service"], "left")
        .select(
            REQUEST,
            "service",
            "incoming_calls",
            graph.scaled_load(F.col("incoming_calls"), F.col("incoming_min"), F.col("incoming_max")).alias("load"),
            F.coalesce("_hit", F.lit(False)).alias("in_trace"),
        )
    )


def dependency_edges(calls: DataFrame, requests: DataFrame, rows: DataFrame | None = None) -> DataFrame:
    """For every trace request: graph edges in its range with counts, labels and highlight.

    ``rows`` as in :func:`dependency_nodes`.
    """
    reqs = requests_of(requests, "trace")
    edges = _graph_edges_in_range(calls, reqs)
    touched = (
        _trace_hits(calls if rows is None else rows, reqs)
        .filter(F.col("service_name").isNotNull() & F.col("callee").isNotNull())
        .select(REQUEST, "service_name", "callee")
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return edges.join(touched, [REQUEST, "service_name", "callee"], "left").select(
        REQUEST,
        "service_name",
        "callee",
        "calls",
        calls_label(F.col("calls")).alias("label"),
        F.coalesce("_hit", F.lit(False)).alias("in_trace"),
    )


def heatmap(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """For every heatmap request: mean latency per callee and method of its caller in range."""
    reqs = requests_of(requests, "heatmap", "service_name")
    facts = calls.filter(
        F.col("service_name").isNotNull()
        & F.col("callee").isNotNull()
        & F.col("event_code").isNotNull()
        & F.col("duration_ms").isNotNull()
        & F.col("timestamp").isNotNull()
    )
    totals = ranges.range_totals(
        facts,
        reqs,
        ["service_name"],
        ["callee", "event_code"],
        "timestamp",
        {"_sum": F.sum("duration_ms"), "_n": F.count(F.lit(1))},
    )
    return totals.select(REQUEST, "callee", "event_code", (F.col("_sum") / F.col("_n")).alias("avg_ms"))


def edge_method_histogram(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """For every edge request: calls per method on its edge over the whole table, ranked."""
    reqs = requests_of(requests, "edge", "service_name", "callee").select(REQUEST, "service_name", "callee")
    counts = stats.edge_method_counts(calls)
    joined = reqs.join(counts, ["service_name", "callee"])
    return joined.select(REQUEST, "event_code", "calls", F.col("rank").cast("int").alias("rank"))


def _edge_selection(calls: DataFrame, requests: DataFrame) -> DataFrame:
    reqs = requests_of(requests, "edge", "trace_id", "service_name", "callee")
    return selected_calls(calls, reqs, ["trace_id", "service_name", "callee"])


def edge_latency_stats(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """For every edge request: box statistics per method on its edge, trace and range."""
    return latency.box_stats(_edge_selection(calls, requests), [REQUEST, "event_code"])


def edge_latency_density(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """For every edge request: latency density curve per method on its edge, trace and range."""
    return latency.density_curves(_edge_selection(calls, requests), [REQUEST, "event_code"])


__all__ = [
    "call_graph_edges",
    "call_graph_nodes",
    "call_table",
    "dependency_edges",
    "dependency_nodes",
    "edge_latency_density",
    "edge_latency_stats",
    "edge_method_histogram",
    "heatmap",
    "requests_of",
    "selected_calls",
    "span_requests",
    "trace_requests",
]
