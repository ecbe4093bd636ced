"""Streaming and incremental jobs end equal to their batch counterparts, across restarts."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pandas as pd
from pyspark.sql import functions as F

from callscope.operators import prepare, stats
from callscope.streaming import edge_windows, incremental, method_counts, stream_prepare
from tests.builders import pairing_lines

UTC = dt.timezone.utc


def _land(frame: pd.DataFrame, folder: str, pieces: list[tuple[int, int]], first: int) -> None:
    """Write rows with seq in each [a, b) as one file, oldest first."""
    for i, (a, b) in enumerate(pieces, start=first):
        part = frame[(frame.seq >= a) & (frame.seq < b)]
        part.to_parquet(os.path.join(folder, f"part-{i:04d}.parquet"), index=False)
        time.sleep(0.05)


def _records() -> pd.DataFrame:
    """Made-up processed call export rows, some late, some copies, some without time."""
    base = dt.datetime(2025, 3, 3, 10, tzinfo=UTC)
    rows = []
    for i in range(120):
        minutes = i // 4
        if i % 17 == 0:
            minutes -= 30
        ts = base + dt.timedelta(minutes=minutes, milliseconds=i)
        text = ts.strftime("%Y-%m-%d %H:%M:%S:") + f"{ts.microsecond // 1000:03d}"
        if i % 29 == 0:
            text = None
        rows.append((i, text, f"s{i % 3}", f"m{i % 5}", "p", "t", "x", "-> Client", f"c{i % 2}" if i % 11 else None, "0.010"))
    frame = pd.DataFrame(rows, columns=["seq", "timestamp", "service_name", "event_code", "event_provider",
                                        "trace_id", "transaction_id", "message", "callee", "call_duration"])
    return pd.concat([frame, frame[frame.seq % 13 == 0]]).sort_values("seq", kind="stable")


def test_method_counts_stream_restarts_without_double_counting(spark):
    frame = _records()
    land, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(frame, land, [(0, 40), (40, 80)], 0)
    method_counts.run_method_counts(spark, land, state)
    _land(frame, land, [(80, 120), (30, 50)], 2)
    got = {r[0]: r[1] for r in method_counts.run_method_counts(spark, land, state).collect()}
    batch = spark.createDataFrame(frame.drop_duplicates("seq"))
    from callscope.sources.calls import load_calls
    want = {r["event_code"]: r["calls"] for r in stats.method_counts(load_calls(batch)).collect()}
    assert got == want


def test_rows_far_behind_the_newest_still_count(spark):
    frame = _records()
    frame["seq"] *= 100_000
    land, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(frame, land, [(6_000_000, 12_000_000), (0, 6_000_000), (5_000_000, 7_000_000)], 0)
    got = {r[0]: r[1] for r in method_counts.run_method_counts(spark, land, state).collect()}
    assert got == frame.drop_duplicates("seq").groupby("event_code").size().to_dict()


def test_edge_windows_apply_the_per_row_late_rule(spark):
    frame = _records()
    land, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(frame, land, [(0, 50)], 0)
    edge_windows.run_edge_windows(spark, land, state)
    _land(frame, land, [(50, 90), (90, 120)], 1)
    got = {(r[0], r[1], r[2]): r[3] for r in edge_windows.run_edge_windows(spark, land, state).collect()}
    want: dict = {}
    best = None
    for r in frame.drop_duplicates("seq").itertuples():
        ts = None if r.timestamp is None else dt.datetime.strptime(r.timestamp[:19], "%Y-%m-%d %H:%M:%S")
        late = ts is not None and best is not None and ts < best - dt.timedelta(minutes=10)
        if ts is not None and r.callee is not None and not late:
            key = (ts.replace(second=0), r.service_name, r.callee)
            want[key] = want.get(key, 0) + 1
        if ts is not None:
            best = ts if best is None else max(best, ts)
    assert got == want


def test_prepare_stream_equals_batch(spark):
    lines = pairing_lines(spark).toPandas()
    lines = pd.concat([lines, lines[lines.seq == 3]]).sort_values("seq", kind="stable")
    land, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(lines, land, [(0, 3), (3, 7)], 0)
    stream_prepare.run_prepare_stream(spark, land, state)
    _land(lines, land, [(7, 14), (14, 19)], 2)
    got = sorted(map(tuple, stream_prepare.run_prepare_stream(spark, land, state).collect()))
    want = sorted(map(tuple, prepare.prepare_calls(pairing_lines(spark)).collect()))
    assert got == want


def test_incremental_handles_late_files_and_redelivery(spark):
    lines = pairing_lines(spark)
    # Made-up export files: the second file holds lines older than the first one's.
    files = F.when(F.col("seq").isin(3, 8, 12, 16), "late.csv").otherwise("main.csv")
    lines = lines.withColumn("source_file", files)
    state = tempfile.mkdtemp()
    main = lines.filter(F.col("source_file") == "main.csv")
    late = lines.filter(F.col("source_file") == "late.csv")
    target = f"{state}/calls"
    incremental.process_file(spark, main, "main.csv", state, target, block_bits=2)
    early = {r["seq"]: r["duration_ms"] for r in incremental.upsert.read_table(spark, target).collect()}
    # Without line 3, requests 0 and 2 of p1 have no response yet; 6 pairs with 8's absence
    # as "no response", and 11 has no response until line 12 arrives.
    assert 0 not in early and 2 not in early and 11 not in early
    incremental.process_file(spark, late, "late.csv", state, target, block_bits=2)
    assert not incremental.process_file(spark, late, "late.csv", state, target, block_bits=2)
    got = sorted(map(tuple, incremental.upsert.read_table(spark, target).collect()))
    want = sorted(map(tuple, prepare.prepare_calls(lines).collect()))
    assert got == want


def test_a_backlog_takes_few_steps_and_gives_the_same_table(spark):
    waiting = [(f"{i}.csv", 10) for i in range(100)]
    steps = incremental.backlog_steps(waiting, 0)
    assert [name for step in steps for name in step] == [name for name, _ in waiting]
    assert len(steps) <= 9 and len(steps[0]) == 1
    assert incremental.backlog_steps([("new.csv", 10)], 1000) == [["new.csv"]]

    # Made-up export files of two lines each.
    lines = pairing_lines(spark).withColumn("source_file", F.concat(F.floor(F.col("seq") / 2).cast("string"), F.lit(".csv")))
    state = tempfile.mkdtemp()
    incremental.run_incremental(spark, lines.filter("seq < 8"), state, block_bits=2)
    got = incremental.run_incremental(spark, lines, state, block_bits=2)
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, prepare.prepare_calls(lines).collect()))


def test_lines_delivered_again_change_nothing_and_no_line_is_remembered(spark):
    lines = pairing_lines(spark).toPandas()
    land, state = tempfile.mkdtemp(), tempfile.mkdtemp()
    _land(lines, land, [(0, 10), (10, 19), (0, 7)], 0)
    got = sorted(map(tuple, stream_prepare.run_prepare_stream(spark, land, state).collect()))
    assert got == sorted(map(tuple, prepare.prepare_calls(pairing_lines(spark)).collect()))
    assert not os.path.exists(f"{state}/checkpoint/state")


def test_edge_windows_know_calls_delivered_again(spark):
    frame = _records()
    whole, pieces = [tempfile.mkdtemp() for _ in range(2)], [tempfile.mkdtemp() for _ in range(2)]
    _land(frame, whole[0], [(0, 120)], 0)
    _land(frame, pieces[0], [(0, 60), (60, 120), (20, 70)], 0)
    want, got = (sorted(map(tuple, edge_windows.run_edge_windows(spark, *at).collect())) for at in (whole, pieces))
    assert got == want
    assert not os.path.exists(f"{pieces[1]}/checkpoint/state")
