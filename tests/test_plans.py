"""Plan shapes: no Python in any plan, no cartesian products, no unbounded single-task steps."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from callscope.operators import prepare
from callscope.plans import jobs, runs

# Jobs whose plans may hold a nested-loop join: each crosses a single-row table
# (the incoming range or the line total) with a grouped result.
ONE_ROW_CROSS = {"node_load", "dependency_graph_nodes", "service_load_per_hour", "heavy_hitter_providers",
                 "view_dependency_nodes"}
# Jobs whose plans may gather into one partition: global aggregates over
# partial results, or windows over distinct service or method names and
# per-bucket count tables.
SINGLE_PARTITION = {"dataset_summary", "dependency_graph_edges", "dependency_graph_nodes", "incoming_range",
                    "list_services", "list_traces", "method_counts", "node_load", "service_load_per_hour",
                    "heavy_hitter_providers", "view_dependency_nodes", "busiest_traces", "latency_heatmap_wide"}
SKIP = {"calls_of", "rows_of", "prepared_calls"}
NAMES = sorted(n for n in jobs.__all__ if callable(getattr(jobs, n)) and n not in SKIP and not n[0].isupper())


@pytest.mark.parametrize("name", NAMES)
def test_plan_shape(spark, small, name):
    plan = getattr(jobs, name)(spark, small)._jdf.queryExecution().executedPlan().toString()
    for python in ("PythonUDF", "BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas"):
        assert python not in plan
    assert "CartesianProduct" not in plan
    if name not in ONE_ROW_CROSS:
        assert "BroadcastNestedLoopJoin" not in plan
    if name not in SINGLE_PARTITION:
        assert not re.search(r"Exchange SinglePartition", plan)


def test_pairing_reads_only_what_it_needs(spark, small):
    plan = jobs.pair_calls(spark, small)._jdf.queryExecution().executedPlan().toString()
    scans = re.findall(r"ReadSchema: struct<([^>]*)>", plan)
    assert scans and all(set(s.split(",")) == {"seq:bigint", "timestamp:string", "event_provider:string",
                                               "message:string"} for s in scans)


def test_pairing_keeps_its_tasks_however_well_lines_compress(spark):
    lines = spark.range(400).select(
        F.col("id").alias("seq"), F.concat(F.lit("pod-"), F.col("id") % 40).alias("event_provider"),
        F.lit("-> Client:cart:Get").alias("message"), F.lit("Mar 3, 2025 @ 00:00:02.698").alias("timestamp"),
    )
    assert prepare.pairing_rows(lines).select(F.spark_partition_id()).distinct().count() > 4


@pytest.mark.parametrize("job", [jobs.view_dependency_edges, jobs.view_dependency_nodes])
def test_ranges_meet_their_blocks_in_many_tasks(spark, small, job):
    plan = job(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\(_part#\d+, level#\d+, block#\d+L?, 8\), REPARTITION_BY_NUM", plan)


def test_calls_of_a_request_are_summed_in_many_tasks(spark, small):
    plan = runs.answer_view_requests(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"hashpartitioning\([^)]*_key#\d+L?, 8\), REPARTITION_BY_NUM", plan)


@pytest.mark.parametrize("job", [jobs.shared_responses, jobs.view_dependency_edges, jobs.view_dependency_nodes])
def test_rows_are_counted_without_sorting_them(spark, small, job):
    assert "SortAggregate" not in job(spark, small)._jdf.queryExecution().executedPlan().toString()
