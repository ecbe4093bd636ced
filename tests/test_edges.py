"""Edge values: text that nearly parses, empty text in exports, times far from today, and late answers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callscope.functions.numbers import seconds_to_ms
from callscope.functions.time import parse_call_time
from callscope.operators import prepare, ranges
from callscope.streaming import incremental


def test_trailing_break_and_infinite_product_are_null(spark):
    texts = spark.createDataFrame([("0.5\n",), ("1e306",), ("0.5",)], "t string")
    assert [r[0] for r in texts.select(seconds_to_ms("t")).collect()] == [None, None, 500.0]
    times = spark.createDataFrame([("2025-03-03 10:00:05:269\n",), ("2025-03-03 10:00:05:269",)], "t string")
    assert [r[0] is None for r in times.select(parse_call_time("t")).collect()] == [True, False]


def test_open_bounds_reach_all_times(spark):
    facts = spark.sql("SELECT 'e' AS edge, explode(array(timestamp'1500-01-01', timestamp'1969-12-31 23:59:59.5', timestamp'2025-03-03', timestamp'2300-01-01')) AS ts")
    requests = spark.createDataFrame([(1, None, None), (2, None, -1), (3, -1, None), (4, 5, 4)], "request_id long, start_s long, end_s long")
    found = ranges.range_totals(facts, requests, [], ["edge"], "ts", {"n": F.count(F.lit(1))}).collect()
    assert {r.request_id: r.n for r in found} == {1: 4, 2: 1, 3: 3}


def test_a_later_block_still_answers_after_another_pods_file(spark, tmp_path):
    """Made-up log lines: pod x asks at 0 and is answered at 5, in another block, before pod y's file arrives."""
    def line(seq: int, pod: str, text: str, file: str):
        return (seq, f"Mar 3, 2025 @ 10:00:0{seq}.000", "s", "m", pod, "t", "u", text, dt.datetime(2025, 3, 3), file)

    ask, answer = "-> Client:c:m", "<- Client:c:m status=OK"
    rows = [line(0, "x", ask, "a"), line(5, "x", answer, "a"), line(1, "y", ask, "b"), line(6, "y", ask, "b"), line(7, "y", answer, "b")]
    columns = "seq long, timestamp string, service_name string, event_code string, event_provider string, trace_id string, transaction_id string, message string, ingested_at timestamp, source_file string"
    lines = spark.createDataFrame(rows, columns)
    found = incremental.run_incremental(spark, lines, str(tmp_path / "state"), block_bits=2)
    assert sorted(r.seq for r in found.collect()) == sorted(r.seq for r in prepare.prepare_calls(lines).collect()) == [0, 1, 6]
