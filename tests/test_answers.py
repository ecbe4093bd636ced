"""Answers to dashboard requests do not depend on where the call table comes from, and range queries skip files."""

from __future__ import annotations

import shutil

from callscope.operators import select
from callscope.plans import runs
from callscope.plans.jobs import calls_of


def test_answers_from_a_written_table(spark, small, tmp_path):
    runs.write_call_table(calls_of(spark, small), f"{tmp_path}/call_records.parquet")
    shutil.copy(f"{small}/view_requests.parquet", tmp_path)
    first, second = (runs.answer_view_requests(spark, folder).orderBy("request_id").collect() for folder in (small, str(tmp_path)))
    assert [r[:5] for r in first] == [r[:5] for r in second] and len(first) > 0


def test_a_time_range_reads_only_its_files(spark, small, tmp_path):
    """The scan of a table in time order gives out few more rows than the range holds."""
    runs.write_call_table(calls_of(spark, small), f"{tmp_path}/calls", file_rows=50)
    stored = spark.read.parquet(f"{tmp_path}/calls")
    ranged = select.in_time_range(stored, 1741132800, 1741219199)
    plan = ranged._jdf.queryExecution().executedPlan()
    rows = plan.execute().count()
    read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert 0 < rows <= read < stored.count() / 2
