"""CSV export and raw CSV files, seq-keyed upserts and partitioned writes."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope.operators import prepare
from callscope.plans import jobs, runs
from callscope.sources import upsert
from tests.builders import CALL_SCHEMA, PAIRING_DURATIONS, pairing_lines

UTC = dt.timezone.utc


def _scratch() -> str:
    return tempfile.mkdtemp(prefix="callscope-io-")


def test_upsert_is_idempotent(spark):
    target = f"{_scratch()}/t"
    rows = [(i, None, "s", "m", "p", "t", "x", "-> Client", "c", float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, CALL_SCHEMA)
    upsert.merge_by_seq(spark, df.filter("seq < 30"), target, block_bits=3)
    upsert.merge_by_seq(spark, df.filter("seq >= 20"), target, block_bits=3)
    upsert.merge_by_seq(spark, df.filter("seq >= 20"), target, block_bits=3)
    changed = df.filter("seq = 5").withColumn("duration_ms", F.lit(-1.0))
    upsert.merge_by_seq(spark, changed, target, deletes=df.filter("seq = 6").select("seq"), block_bits=3)
    got = {r["seq"]: r["duration_ms"] for r in upsert.read_table(spark, target).collect()}
    assert got == {i: (-1.0 if i == 5 else float(i)) for i in range(50) if i != 6}


def test_raw_export_gives_the_calls_of_its_lines(spark):
    folder, target = _scratch(), f"{_scratch()}/calls"
    lines = pairing_lines(spark).toPandas().sort_values("seq")
    for i in range(3):
        part = lines[(lines.seq >= 7 * i) & (lines.seq < 7 * i + 7)].drop(columns="seq")
        part.to_csv(os.path.join(folder, f"part-{i}.csv"), index=False)
    report = runs.prepare_raw_export(spark, folder, target)
    assert (report.source_rows, report.calls_written) == (19, 6)
    got = {r["seq"]: r["duration_ms"] for r in spark.read.parquet(target).collect()}
    assert got == PAIRING_DURATIONS


def test_jobs_answer_alike_from_the_export_and_from_the_typed_table(spark, small):
    folder = _scratch()
    jobs.calls_of(spark, small).write.parquet(f"{folder}/call_records.parquet")
    for job in (jobs.edge_latency_stats, jobs.list_traces, jobs.call_table):
        assert Counter(map(repr, job(spark, folder).collect())) == Counter(map(repr, job(spark, small).collect()))


@pytest.mark.parametrize("stop_at", ["the rows' write", "the version switch"])
def test_stopped_merge_loses_no_row(spark, monkeypatch, stop_at):
    target = f"{_scratch()}/t"
    rows = [(i, None, "s", "m", "p", "t", "x", "-> Client", "c", float(i)) for i in range(20)]
    df = spark.createDataFrame(rows, CALL_SCHEMA)
    changed = df.filter("seq >= 10").withColumn("duration_ms", F.lit(-1.0))
    before = {i: float(i) for i in range(20)}
    after = {i: float(i) if i < 10 else -1.0 for i in range(20)}

    def stored():
        return {r["seq"]: r["duration_ms"] for r in upsert.read_table(spark, target).collect()}

    upsert.merge_by_seq(spark, df, target, block_bits=3)
    write = upsert.write_text_file

    def stopped(*args):
        if stop_at == "the version switch":
            write(*args)
        raise KeyboardInterrupt

    monkeypatch.setattr(upsert, "write_text_file", stopped)
    with pytest.raises(KeyboardInterrupt):
        upsert.merge_by_seq(spark, changed, target, block_bits=3)
    assert stored() == (after if stop_at == "the version switch" else before)
    monkeypatch.undo()
    upsert.merge_by_seq(spark, changed, target, block_bits=3)
    assert stored() == after


def test_block_can_lose_all_its_rows(spark):
    target = f"{_scratch()}/t"
    df = spark.createDataFrame([(1, None, "s", "m", "p", "t", "x", "->", "c", 1.0)], CALL_SCHEMA)
    upsert.merge_by_seq(spark, df, target)
    upsert.merge_by_seq(spark, df.limit(0), target, deletes=df.select("seq"))
    assert upsert.read_table(spark, target).collect() == []


def test_days_are_replaced_not_appended(spark):
    calls = prepare.prepare_calls(pairing_lines(spark)).drop("ingested_at", "source_file")
    next_day = calls.withColumn("seq", F.col("seq") + 100).withColumn(
        "timestamp", F.col("timestamp") + F.expr("INTERVAL 1 DAY")
    )
    target = f"{_scratch()}/by-day"
    runs.write_calls_by_day(calls.unionByName(next_day), target)
    runs.write_calls_by_day(calls.unionByName(next_day), target)
    assert spark.read.parquet(target).count() == 12
    runs.write_calls_by_day(next_day.filter("seq < 105"), target)
    per_day = {r["day"].isoformat(): r["count"] for r in spark.read.parquet(target).groupBy("day").count().collect()}
    assert per_day == {"2025-06-03": 6, "2025-06-04": 3}


def test_edge_history_rerun_replaces_a_day(spark):
    t1 = dt.datetime(2025, 3, 3, 1, tzinfo=UTC)
    t2 = dt.datetime(2025, 3, 4, 1, tzinfo=UTC)
    rows = [(1, t1, "a", "m", "p", "t", "x", "->", "b", 1.0), (2, t1, "a", "m", "p", "t", "x", "->", "c", 3.0),
            (3, t2, "a", "m", "p", "t", "x", "->", "b", 5.0)]
    calls = spark.createDataFrame(rows, CALL_SCHEMA)
    target = f"{_scratch()}/hist"
    runs.upsert_edge_history(calls, ["2025-03-03", "2025-03-04"], target)
    runs.upsert_edge_history(calls.filter("seq != 2"), ["2025-03-03"], target)
    runs.upsert_edge_history(calls.filter("seq != 2"), ["2025-03-03"], target)
    got = sorted((r["day"].isoformat(), r["callee"], r["calls"]) for r in runs.read_edge_history(spark, target).collect())
    assert got == [("2025-03-03", "b", 1), ("2025-03-04", "b", 1)]
    runs.upsert_edge_history(calls.filter("seq = 3"), ["2025-03-03"], target)
    got = sorted((r["day"].isoformat(), r["callee"], r["calls"]) for r in runs.read_edge_history(spark, target).collect())
    assert got == [("2025-03-04", "b", 1)]


def test_preparation_reports_lines_and_calls(spark):
    report = runs.run_preparation(pairing_lines(spark), f"{_scratch()}/calls")
    assert (report.source_rows, report.calls_written) == (19, 6)
    text = runs.run_preparation(pairing_lines(spark), f"{_scratch()}/export", text=True)
    assert (text.source_rows, text.calls_written) == (19, 6)
