"""Request/response pairing on hand-worked lines, and what follows from them."""

from __future__ import annotations

import random

import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from callscope.operators import depth, graph, prepare, quality, select, stats
from tests.builders import PAIRING_DURATIONS, pairing_lines


def test_pairing_rules(spark):
    calls = prepare.prepare_calls(pairing_lines(spark))
    got = {r["seq"]: r["duration_ms"] for r in calls.collect()}
    assert got == PAIRING_DURATIONS


def test_callee_and_time_come_from_the_request(spark):
    calls = {r["seq"]: r for r in prepare.prepare_calls(pairing_lines(spark)).collect()}
    assert calls[11]["callee"] is None
    assert calls[0]["callee"] == "auth"
    assert calls[4]["timestamp"].isoformat() == "2025-06-03T10:00:01"
    assert calls[4]["transaction_id"] == "x2"


def test_pairing_outcomes_explain_every_request(spark):
    paired = prepare.pairing_rows(pairing_lines(spark))
    rows = {r["seq"]: r for r in paired.collect()}
    assert rows[6]["response_seq"] == 7 and rows[6]["duration_ms"] is None
    assert rows[9]["response_seq"] is None
    assert rows[0]["response_seq"] == 3 and rows[2]["response_seq"] == 3
    assert rows[14]["response_seq"] == 16
    lost = {r["seq"]: r["reason"] for r in quality.unpaired_requests(paired).collect()}
    assert lost == {6: "bad_response_time", 9: "null_provider", 15: "bad_request_time", 17: "no_later_response"}


def test_downstream_of_pairing(spark):
    calls = prepare.prepare_calls(pairing_lines(spark))
    summary = stats.dataset_summary(calls).first()
    assert summary["num_records"] == 6
    assert (summary["first_timestamp"], summary["last_timestamp"]) == ("2025-06-03 10:00:00", "2025-06-03 10:00:05")
    assert [r["trace_id"] for r in stats.list_traces(calls).orderBy("position").collect()] == ["t1", "t2"]
    assert [r["service_name"] for r in stats.list_services(calls).orderBy("position").collect()] == ["auth", "db", "web"]
    edges = {(r[0], r[1]): r[2] for r in graph.dependency_edges(calls).collect()}
    assert edges == {("web", "auth"): 1, ("web", "cart"): 1, ("auth", "db"): 1, ("db", "cache"): 2}
    assert tuple(graph.incoming_range(graph.dependency_edges(calls)).first()) == (1, 2)
    load = {r["service"]: r["load"] for r in graph.node_load(graph.dependency_edges(calls)).collect()}
    assert load == {"web": -1.0, "auth": 0.0, "cart": 0.0, "db": 0.0, "cache": 1.0}
    depths = {(r[0], r[1]): r[2] for r in depth.service_depths(calls, "trace_id").collect()}
    assert depths == {
        ("t1", "web"): 0, ("t1", "auth"): 1, ("t1", "cart"): 1, ("t1", "db"): 2,
        ("t2", "web"): 0, ("t2", "db"): 0, ("t2", "cache"): 1,
    }


def test_copies_of_lines_change_nothing(spark):
    lines = pairing_lines(spark)
    doubled = lines.unionByName(lines.filter(F.col("seq") % 3 == 0))
    a = sorted(map(tuple, prepare.prepare_calls(lines).collect()))
    b = sorted(map(tuple, prepare.prepare_calls(doubled).collect()))
    assert a == b


def _brute_force(rows: list[tuple]) -> dict[int, int | None]:
    """Next response seq per request, by scanning (made-up lines)."""
    out = {}
    for seq, prov, req, resp in rows:
        if not req:
            continue
        later = [s for s, p, _, r in rows if r and p is not None and p == prov and s > seq]
        out[seq] = min(later) if later and prov is not None else None
    return out


@settings(max_examples=15, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["a", "b", "c", None]), st.sampled_from(["->", "<-", "-><-"])),
                min_size=1, max_size=60), st.integers(min_value=1, max_value=8))
def test_chunked_pairing_matches_a_scan(spark, lines, chunk):
    rows = []
    for i, (prov, marker) in enumerate(lines):
        msg = f"{'-> Client' if '->' in marker else ''}{'<- Client' if '<-' in marker else ''}:svc:m"
        rows.append((i * 3, f"Jun 3, 2025 @ 10:00:{i % 60:02d}.000", "s", "m", prov, "t", "x", msg))
    df = spark.createDataFrame(rows, "seq BIGINT, timestamp STRING, service_name STRING, event_code STRING, "
                               "event_provider STRING, trace_id STRING, transaction_id STRING, message STRING")
    random.seed(len(rows))
    df = df.repartition(random.randint(1, 5))
    paired = prepare.pairing_rows(df, chunk=chunk).toPandas()
    want = _brute_force([(r[0], r[4], "->" in r[7], "<-" in r[7]) for r in rows])
    got = {int(r.seq): (None if pd.isna(r.response_seq) else int(r.response_seq))
           for r in paired.itertuples() if r.is_request}
    assert got == want


def test_time_range_bounds_are_instants(spark):
    calls = prepare.prepare_calls(pairing_lines(spark))
    summary = stats.dataset_summary(calls).first()
    kept = select.in_time_range(calls, summary["min_timestamp"], summary["max_timestamp"])
    assert sorted(r["seq"] for r in kept.collect()) == [0, 2, 4, 11, 13]


def test_text_rows_are_not_sorted_again_to_drop_copies(spark):
    lines = pairing_lines(spark)
    copied = lines.union(lines.filter("seq in (2, 14)"))
    for unique in (prepare.dedupe_lines(copied), prepare.pairing_rows(copied)):
        assert "SortAggregate" not in unique._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, prepare.dedupe_lines(copied).collect()), key=lambda r: r[0]) == sorted(map(tuple, lines.collect()))
