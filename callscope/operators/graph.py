"""The service dependency graph: edges, nodes, incoming load and trace overlays.

Edges count calls per (caller, callee) with both ends known; nodes are the
ends of those edges. Node load scales a node's incoming calls between the
smallest and largest incoming count of any callee over the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.functions.text import calls_label, method_label
from callscope.functions.time import floor_timestamp, utc_date


def _both_ends(calls: DataFrame) -> DataFrame:
    return calls.filter(F.col("service_name").isNotNull() & F.col("callee").isNotNull())


def dependency_edges(calls: DataFrame) -> DataFrame:
    """Calls per caller and callee; rows with a null end are left out."""
    return _both_ends(calls).groupBy("service_name", "callee").agg(F.count(F.lit(1)).alias("calls"))


def graph_nodes(edges: DataFrame) -> DataFrame:
    """Every service that is a caller or callee of some edge."""
    return edges.select(F.explode(F.array("service_name", "callee")).alias("service")).distinct()


def incoming_calls(edges: DataFrame) -> DataFrame:
    """Calls received per node (self-calls included), 0 for services that only call."""
    received = edges.groupBy(F.col("callee").alias("service")).agg(F.sum("calls").alias("_in"))
    return graph_nodes(edges).join(received, "service", "left").select(
        "service", F.coalesce("_in", F.lit(0)).cast("bigint").alias("incoming_calls")
    )


def incoming_range(edges: DataFrame) -> DataFrame:
    """One row: smallest and largest calls received by any callee; 0 and 1 with no edge."""
    received = edges.groupBy("callee").agg(F.sum("calls").alias("_in"))
    return received.agg(
        F.coalesce(F.min("_in"), F.lit(0)).cast("bigint").alias("incoming_min"),
        F.coalesce(F.max("_in"), F.lit(1)).cast("bigint").alias("incoming_max"),
    )


def scaled_load(incoming: Column, lo: Column, hi: Column) -> Column:
    """(incoming - lo) / (hi - lo), 0 when hi equals lo; not clamped."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((incoming - lo).cast("double") / (hi - lo).cast("double"))


def node_load(edges: DataFrame, load_range: DataFrame | None = None) -> DataFrame:
    """Each node's incoming calls and their scaled load.

    ``load_range`` (one row, ``incoming_min`` and ``incoming_max``) defaults to
    the range of ``edges`` itself. It is a single row, so it is broadcast.
    """
    bounds = incoming_range(edges) if load_range is None else load_range
    return (
        incoming_calls(edges)
        .crossJoin(F.broadcast(bounds))
        .select(
            "service",
            "incoming_calls",
            scaled_load(F.col("incoming_calls"), F.col("incoming_min"), F.col("incoming_max")).alias("load"),
        )
    )


def trace_overlay(calls: DataFrame) -> DataFrame:
    """For every trace, the dependency edges its calls touch, with its calls on each."""
    return (
        _both_ends(calls)
        .filter(F.col("trace_id").isNotNull())
        .groupBy("trace_id", "service_name", "callee")
        .agg(F.count(F.lit(1)).alias("calls"))
    )


def _selected_calls(calls: DataFrame, trace: DataFrame) -> DataFrame:
    """Calls of the selected trace; ``trace`` has at most one row (broadcast)."""
    return calls.join(F.broadcast(trace.select("trace_id")), "trace_id", "left_semi")


def dependency_graph_nodes(calls: DataFrame, trace: DataFrame, load_range: DataFrame | None = None) -> DataFrame:
    """Graph nodes with incoming calls, load and whether the selected trace touches them."""
    edges = dependency_edges(calls)
    chosen = _selected_calls(calls, trace)
    touched = (
        chosen.select(F.explode(F.array("service_name", "callee")).alias("service"))
        .filter(F.col("service").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    return (
        node_load(edges, load_range)
        .join(touched, "service", "left")
        .select("service", "incoming_calls", "load", F.coalesce("_hit", F.lit(False)).alias("in_trace"))
    )


def dependency_graph_edges(calls: DataFrame, trace: DataFrame) -> DataFrame:
    """Graph edges with counts, ``Calls: N`` labels and the selected trace's highlight."""
    chosen = _both_ends(_selected_calls(calls, trace)).select("service_name", "callee").distinct()
    return (
        dependency_edges(calls)
        .join(chosen.withColumn("_hit", F.lit(True)), ["service_name", "callee"], "left")
        .select(
            "service_name",
            "callee",
            "calls",
            calls_label(F.col("calls")).alias("label"),
            F.coalesce("_hit", F.lit(False)).alias("in_trace"),
        )
    )


def method_edges(calls: DataFrame, scope: str | list[str]) -> DataFrame:
    """Caller-callee-method edges per scope with mean latency and their label.

    ``scope`` is ``trace_id``, ``transaction_id`` or a request key; groups need
    every key non-null. Means skip null durations and are null when none.
    """
    scope_cols = [scope] if isinstance(scope, str) else list(scope)
    keys = scope_cols + ["service_name", "callee", "event_code"]
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return (
        calls.filter(cond)
        .groupBy(*keys)
        .agg(F.avg("duration_ms").alias("avg_ms"))
        .withColumn("label", method_label(F.col("event_code"), F.col("avg_ms")))
    )


def service_fan_out_fan_in(edges: DataFrame) -> DataFrame:
    """Distinct callees and callers per node, and the calls over those edges."""
    out = edges.groupBy(F.col("service_name").alias("service")).agg(
        F.count(F.lit(1)).alias("fan_out"), F.sum("calls").alias("calls_out")
    )
    inn = edges.groupBy(F.col("callee").alias("service")).agg(
        F.count(F.lit(1)).alias("fan_in"), F.sum("calls").alias("calls_in")
    )
    zero = F.lit(0)
    return (
        graph_nodes(edges)
        .join(out, "service", "left")
        .join(inn, "service", "left")
        .select(
            "service",
            F.coalesce("fan_out", zero).cast("bigint").alias("fan_out"),
            F.coalesce("fan_in", zero).cast("bigint").alias("fan_in"),
            F.coalesce("calls_out", zero).cast("bigint").alias("calls_out"),
            F.coalesce("calls_in", zero).cast("bigint").alias("calls_in"),
        )
    )


def callee_only_services(calls: DataFrame) -> DataFrame:
    """Callees that never call anyone, with the calls naming them from a known caller."""
    called = (
        calls.filter(F.col("callee").isNotNull())
        .groupBy(F.col("callee").alias("service"))
        .agg(F.count(F.when(F.col("service_name").isNotNull(), 1)).alias("incoming_calls"))
    )
    callers = calls.select(F.col("service_name").alias("service")).filter(F.col("service").isNotNull()).distinct()
    return called.join(callers, "service", "left_anti")


def service_load_per_hour(calls: DataFrame) -> DataFrame:
    """Incoming calls and scaled load per service and UTC hour.

    Each hour's nodes are the services its calls name; the scale comes from
    the whole table's incoming range, as the dashboard colours a window.
    """
    timed = _both_ends(calls).filter(F.col("timestamp").isNotNull()).withColumn(
        "hour", floor_timestamp("timestamp", 3600)
    )
    per_edge = timed.groupBy("hour", "service_name", "callee").agg(F.count(F.lit(1)).alias("calls"))
    nodes = per_edge.select("hour", F.explode(F.array("service_name", "callee")).alias("service")).distinct()
    received = per_edge.groupBy("hour", F.col("callee").alias("service")).agg(F.sum("calls").alias("_in"))
    bounds = incoming_range(dependency_edges(calls))
    return (
        nodes.join(received, ["hour", "service"], "left")
        .withColumn("incoming_calls", F.coalesce("_in", F.lit(0)).cast("bigint"))
        .crossJoin(F.broadcast(bounds))
        .select(
            "hour",
            "service",
            "incoming_calls",
            scaled_load(F.col("incoming_calls"), F.col("incoming_min"), F.col("incoming_max")).alias("load"),
        )
    )


def dependency_graph_diff(calls: DataFrame, before: str, after: str) -> DataFrame:
    """Edges of two UTC days: calls on each and whether the edge is new, gone or in both."""
    day = utc_date("timestamp")
    timed = _both_ends(calls).filter(F.col("timestamp").isNotNull()).withColumn("_day", day)
    b, a = F.lit(before).cast("date"), F.lit(after).cast("date")
    counts = (
        timed.filter(F.col("_day").isin(b, a))
        .groupBy("service_name", "callee")
        .agg(
            F.count(F.when(F.col("_day") == b, 1)).alias("calls_before"),
            F.count(F.when(F.col("_day") == a, 1)).alias("calls_after"),
        )
    )
    status = (
        F.when(F.col("calls_before") == 0, "new").when(F.col("calls_after") == 0, "gone").otherwise("both")
    )
    return counts.withColumn("status", status)
