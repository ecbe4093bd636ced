"""Jobs over a data folder: each reads the tables it needs and returns a DataFrame.

Every job takes ``(spark, folder)`` where ``folder`` holds ``log_lines``,
``call_records`` and ``view_requests`` as Parquet. Jobs over calls load the
processed export with :func:`callscope.sources.calls.load_calls`; jobs over
raw lines prepare them first. Parameters that a dashboard would pass (time
range, edge, days) have defaults and can be given explicitly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators import call_trees, depth, graph, incidents, latency, nesting, prepare, quality, select, stats
from callscope.plans import views
from callscope.sources.calls import dedupe_by_seq, load_calls, type_calls
from callscope.sources.tables import read_call_records, read_log_lines, read_table, read_view_requests


def calls_of(spark: SparkSession, folder: str) -> DataFrame:
    """Typed calls of a folder's processed export, one per ``seq``."""
    return load_calls(read_call_records(spark, folder))


def rows_of(spark: SparkSession, folder: str) -> DataFrame:
    """Typed export rows with copies still in.

    Rows sharing a ``seq`` are full copies, so a selection may filter or join
    these first and drop copies afterwards: the filter then reaches the scan
    and only selected rows are shuffled.
    """
    return type_calls(read_call_records(spark, folder))


def _edges(spark: SparkSession, folder: str) -> DataFrame:
    return graph.dependency_edges(calls_of(spark, folder))


def _unique_lines(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.dedupe_lines(read_log_lines(spark, folder))


def _paired(spark: SparkSession, folder: str) -> DataFrame:
    return prepare.pairing_rows(read_log_lines(spark, folder))


# ----- log preparation -------------------------------------------------------

def client_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Log lines recording a client call or its response, one per line position."""
    return prepare.dedupe_lines(prepare.client_lines(read_log_lines(spark, folder)))


def with_event_time(spark: SparkSession, folder: str) -> DataFrame:
    """Every line's exported time text and its parsed UTC time (ms)."""
    lines = _unique_lines(spark, folder).select("seq", "timestamp")
    return prepare.with_event_time(lines)


def with_callee(spark: SparkSession, folder: str) -> DataFrame:
    """Every client line's message and the callee it names."""
    lines = client_lines(spark, folder).select("seq", "message")
    return prepare.with_callee(lines)


def pair_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Every client line with the response it pairs with and the duration."""
    return _paired(spark, folder).select(
        "seq", "event_provider", "is_request", "is_response", "response_seq", "duration_ms"
    )


def prepared_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The call table built from raw lines (not written)."""
    return prepare.prepare_calls(read_log_lines(spark, folder))


def unpaired_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Requests that give no timed call, each with its reason."""
    return quality.unpaired_requests(_paired(spark, folder))


def provider_pairing_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Per emitting pod: how well its requests pair."""
    return quality.provider_pairing_quality(_paired(spark, folder))


def shared_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Response lines answering two or more requests."""
    return quality.shared_responses(_paired(spark, folder))


def late_line_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per export file: lines that reached the collector more than five minutes late."""
    return quality.late_line_report(_unique_lines(spark, folder))


def heavy_hitter_providers(spark: SparkSession, folder: str) -> DataFrame:
    """Emitting pods with at least 1% of all lines."""
    return quality.heavy_hitter_providers(_unique_lines(spark, folder))


def service_error_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Share of failed responses per hour, caller, callee and method."""
    return incidents.service_error_rates(read_log_lines(spark, folder))


def error_origins(spark: SparkSession, folder: str) -> DataFrame:
    """Per called method, failures that began there and those passed on from services it called."""
    return incidents.error_origins(read_log_lines(spark, folder))


def mispaired_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls timed against another call's response, with the latency their own gives."""
    return incidents.mispaired_calls(read_log_lines(spark, folder))


def peak_concurrent_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The most calls every service had open at once, and when."""
    return incidents.peak_concurrent_calls(calls_of(spark, folder))


def service_self_time(spark: SparkSession, folder: str) -> DataFrame:
    """Own time of every called method, without the time it waited for nested calls."""
    return nesting.service_self_time(calls_of(spark, folder), read_table(spark, folder, "call_links"))


def trace_shapes(spark: SparkSession, folder: str) -> DataFrame:
    """Kinds of request: traces that made the same calls in the same nesting."""
    return call_trees.trace_shapes(calls_of(spark, folder), read_table(spark, folder, "call_links"))


def service_outage_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Traces and calls that an outage of each called service would cost."""
    return call_trees.service_outage_impact(calls_of(spark, folder), read_table(spark, folder, "call_links"))


# ----- selections and listings ----------------------------------------------

def load_calls_job(spark: SparkSession, folder: str) -> DataFrame:
    """The typed call table."""
    return calls_of(spark, folder)


def in_time_range(spark: SparkSession, folder: str, start_s: int = 1741132800, end_s: int = 1741219199) -> DataFrame:
    """Calls in a closed range of whole epoch seconds (default: 2025-03-05 UTC)."""
    return dedupe_by_seq(select.in_time_range(rows_of(spark, folder), start_s, end_s))


def select_calls(spark: SparkSession, folder: str, service_name: str = "checkout", callee: str = "payments") -> DataFrame:
    """Calls on one caller-callee edge, compared exactly."""
    return dedupe_by_seq(select.select_calls(rows_of(spark, folder), service_name=service_name, callee=callee))


def call_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every trace's calls in file order."""
    return select.call_table(calls_of(spark, folder), "trace_id")


def dataset_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Number of calls and first and last request time."""
    return stats.dataset_summary(calls_of(spark, folder))


def list_traces(spark: SparkSession, folder: str) -> DataFrame:
    """Traces in order of first appearance."""
    return stats.list_traces(rows_of(spark, folder))


def list_services(spark: SparkSession, folder: str) -> DataFrame:
    """Calling services in name order."""
    return stats.list_services(rows_of(spark, folder))


def list_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of every trace in order of first appearance."""
    return stats.list_spans(rows_of(spark, folder))


def method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per method, ranked."""
    return stats.method_counts(calls_of(spark, folder))


def edge_method_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per method on every edge, ranked within the edge."""
    return stats.edge_method_counts(calls_of(spark, folder))


def latency_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Mean latency per caller, callee and method."""
    return stats.latency_matrix(calls_of(spark, folder))


def latency_heatmap_wide(spark: SparkSession, folder: str) -> DataFrame:
    """Mean latency per caller and method, one column per callee."""
    return stats.latency_heatmap_wide(calls_of(spark, folder))


def trace_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per trace."""
    calls = calls_of(spark, folder)
    return stats.trace_summary(calls, depth.service_depths(calls, "trace_id"))


def span_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One profile row per span."""
    return stats.span_summary(calls_of(spark, folder))


def span_id_reuse(spark: SparkSession, folder: str) -> DataFrame:
    """Span ids shared by more than one trace."""
    return stats.span_id_reuse(calls_of(spark, folder))


def busiest_traces(spark: SparkSession, folder: str) -> DataFrame:
    """The hundred traces with the most calls."""
    return stats.busiest_traces(calls_of(spark, folder), 100)


def edge_calls_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Calls and mean latency per edge and minute."""
    return stats.edge_calls_per_minute(calls_of(spark, folder))


def top_slowest_calls(spark: SparkSession, folder: str) -> DataFrame:
    """The ten slowest calls per edge."""
    return stats.top_slowest_calls(calls_of(spark, folder), 10)


def approx_distinct_traces_per_service(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct traces per calling service."""
    return stats.approx_distinct_traces_per_service(rows_of(spark, folder))


# ----- latency ---------------------------------------------------------------

_EDGE = ["service_name", "callee"]
_TRACE_EDGE_METHOD = ["trace_id", "service_name", "callee", "event_code"]


def edge_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Latency statistics with exact percentiles per edge."""
    return latency.latency_stats(calls_of(spark, folder), _EDGE)


def method_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Latency statistics with exact percentiles per method."""
    return latency.latency_stats(calls_of(spark, folder), ["event_code"])


def edge_latency_quantiles_approx(spark: SparkSession, folder: str) -> DataFrame:
    """Sketch-based p50/p95/p99 per edge."""
    return latency.approx_quantiles(calls_of(spark, folder), _EDGE)


def latency_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Box statistics per method on every edge of every trace."""
    return latency.box_stats(calls_of(spark, folder), _TRACE_EDGE_METHOD)


def latency_outlier_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls outside their trace-edge-method box-plot fences."""
    out = latency.outlier_calls(calls_of(spark, folder), _TRACE_EDGE_METHOD)
    return out.select("seq", *_TRACE_EDGE_METHOD, "duration_ms", "side")


def latency_density(spark: SparkSession, folder: str) -> DataFrame:
    """Density curve per method on every edge of every trace."""
    return latency.density_curves(calls_of(spark, folder), _TRACE_EDGE_METHOD)


# ----- dependency graph ------------------------------------------------------

def dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Calls per caller and callee."""
    return _edges(spark, folder)


def graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Services of the dependency graph."""
    return graph.graph_nodes(_edges(spark, folder))


def incoming_calls(spark: SparkSession, folder: str) -> DataFrame:
    """Calls received per node."""
    return graph.incoming_calls(_edges(spark, folder))


def incoming_range(spark: SparkSession, folder: str) -> DataFrame:
    """Smallest and largest calls received by a callee."""
    return graph.incoming_range(_edges(spark, folder))


def node_load(spark: SparkSession, folder: str) -> DataFrame:
    """Scaled incoming load per node."""
    return graph.node_load(_edges(spark, folder))


def trace_overlay(spark: SparkSession, folder: str) -> DataFrame:
    """Dependency edges each trace touches."""
    return graph.trace_overlay(calls_of(spark, folder))


def dependency_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Graph nodes with load and the default trace's highlight."""
    calls = calls_of(spark, folder)
    return graph.dependency_graph_nodes(calls, stats.default_trace(calls))


def dependency_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Graph edges with labels and the default trace's highlight."""
    calls = calls_of(spark, folder)
    return graph.dependency_graph_edges(calls, stats.default_trace(calls))


def service_fan_out_fan_in(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct callees and callers, and call volumes, per node."""
    return graph.service_fan_out_fan_in(_edges(spark, folder))


def callee_only_services(spark: SparkSession, folder: str) -> DataFrame:
    """Services that are called but never call."""
    return graph.callee_only_services(calls_of(spark, folder))


def service_load_per_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Incoming calls and scaled load per service and hour."""
    return graph.service_load_per_hour(calls_of(spark, folder))


def dependency_graph_diff(spark: SparkSession, folder: str, before: str = "2025-03-04", after: str = "2025-03-05") -> DataFrame:
    """Edges that appeared, disappeared or persisted between two days."""
    return graph.dependency_graph_diff(calls_of(spark, folder), before, after)


def trace_method_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace: caller-callee-method edges with mean latency and label."""
    return graph.method_edges(calls_of(spark, folder), "trace_id")


def span_method_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Per span: caller-callee-method edges with mean latency and label."""
    return graph.method_edges(calls_of(spark, folder), "transaction_id")


def trace_service_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace: each reached service's fewest hops from a root."""
    return depth.service_depths(rows_of(spark, folder), "trace_id")


def span_service_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Per span: each reached service's fewest hops from a root."""
    return depth.service_depths(rows_of(spark, folder), "transaction_id")


def trace_call_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per trace: every service with depth and reachability."""
    return depth.call_graph_nodes(rows_of(spark, folder), "trace_id")


def span_call_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Per span: every service with depth and reachability."""
    return depth.call_graph_nodes(rows_of(spark, folder), "transaction_id")


def transitive_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Every direct or indirect dependency of every service, with fewest hops."""
    return depth.transitive_dependencies(_edges(spark, folder))


def dependency_cycles(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of services calling each other in a cycle, and self-callers."""
    return depth.dependency_cycles(_edges(spark, folder))


def global_service_depths(spark: SparkSession, folder: str) -> DataFrame:
    """Depth of every service below the entry services of the whole graph."""
    return depth.global_service_depths(_edges(spark, folder))


# ----- dashboard views, for every request ------------------------------------

def _views(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Export rows with copies (views select first, then drop copies) and requests."""
    return rows_of(spark, folder), read_view_requests(spark, folder)


def view_trace_call_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Trace requests: services of the selected trace in range, with depth."""
    calls, reqs = _views(spark, folder)
    return views.call_graph_nodes(calls, views.trace_requests(reqs), "trace_id")


def view_trace_call_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Trace requests: method edges of the selected trace in range."""
    calls, reqs = _views(spark, folder)
    return views.call_graph_edges(calls, views.trace_requests(reqs), "trace_id")


def view_trace_call_table(spark: SparkSession, folder: str) -> DataFrame:
    """Trace requests: the selected trace's calls in range."""
    calls, reqs = _views(spark, folder)
    return views.call_table(calls, views.trace_requests(reqs), "trace_id")


def view_span_call_graph_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Span requests: services of the selected span in range, with depth."""
    calls, reqs = _views(spark, folder)
    return views.call_graph_nodes(calls, views.span_requests(reqs), "transaction_id")


def view_span_call_graph_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Span requests: method edges of the selected span in range."""
    calls, reqs = _views(spark, folder)
    return views.call_graph_edges(calls, views.span_requests(reqs), "transaction_id")


def view_span_call_table(spark: SparkSession, folder: str) -> DataFrame:
    """Span requests: the selected span's calls in range."""
    calls, reqs = _views(spark, folder)
    return views.call_table(calls, views.span_requests(reqs), "transaction_id")


def view_dependency_nodes(spark: SparkSession, folder: str) -> DataFrame:
    """Trace requests: dependency-graph nodes in range with load and highlight."""
    rows, reqs = _views(spark, folder)
    return views.dependency_nodes(calls_of(spark, folder), reqs, rows)


def view_dependency_edges(spark: SparkSession, folder: str) -> DataFrame:
    """Trace requests: dependency-graph edges in range with counts and highlight."""
    rows, reqs = _views(spark, folder)
    return views.dependency_edges(calls_of(spark, folder), reqs, rows)


def view_heatmap(spark: SparkSession, folder: str) -> DataFrame:
    """Heatmap requests: mean latency per callee and method of the caller in range."""
    return views.heatmap(calls_of(spark, folder), read_view_requests(spark, folder))


def view_edge_method_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Edge requests: calls per method on the edge over the whole table."""
    return views.edge_method_histogram(calls_of(spark, folder), read_view_requests(spark, folder))


def view_edge_latency_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Edge requests: box statistics per method within trace and range."""
    calls, reqs = _views(spark, folder)
    return views.edge_latency_stats(calls, reqs)


def view_edge_latency_density(spark: SparkSession, folder: str) -> DataFrame:
    """Edge requests: latency density per method within trace and range."""
    calls, reqs = _views(spark, folder)
    return views.edge_latency_density(calls, reqs)


__all__ = [
    name
    for name, value in list(globals().items())
    if callable(value) and getattr(value, "__module__", None) == __name__ and not name.startswith("_")
]
