"""Quantiles, box statistics, densities, sketches and the anomaly model against numpy."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from callscope.operators import anomaly, stats

# Made-up latency groups: one value, constant values, ties, a wide spread.
GROUPS = {
    "one": [5.0],
    "constant": [3.0, 3.0, 3.0, 3.0],
    "ties": [1.0, 2.0, 2.0, 2.0, 9.0, 100.0, -4.0],
    "spread": [float(x) for x in np.random.default_rng(7).gamma(2.0, 30.0, 400).round(3)],
}


def _frame(spark):
    rows = [(k, v) for k, vals in GROUPS.items() for v in vals] + [("ties", None)]
    return spark.createDataFrame(rows, "g string, duration_ms double")


def test_small_services_are_counted_exactly(spark):
    rows = [(i, None, "a" if i % 3 else "b", "m", "p", f"t{i % 57}", "x", "-> Client", "c", 1.0) for i in range(600)]
    calls = spark.createDataFrame(rows, "seq bigint, timestamp timestamp, service_name string, event_code string, "
                                  "event_provider string, trace_id string, transaction_id string, message string, "
                                  "callee string, duration_ms double")
    got = {r[0]: r[1] for r in stats.approx_distinct_traces_per_service(calls).collect()}
    assert got == {"a": len({i % 57 for i in range(600) if i % 3}), "b": len({i % 57 for i in range(600) if not i % 3})}


def test_anomaly_model_flags_held_out_spikes(spark):
    rng = np.random.default_rng(3)
    base = dt.datetime(2025, 3, 3, tzinfo=dt.timezone.utc)
    rows, spikes = [], set()
    for i in range(3000):
        hour = i % 24
        normal = 20.0 + hour + rng.normal(0, 2.0)
        spike = i % 250 == 7
        if spike:
            spikes.add(i)
        ts = base + dt.timedelta(hours=hour, minutes=int(i % 60))
        rows.append((i, ts, "web", "m", "p", "t", "x", "-> Client", "cart", normal * (10 if spike else 1)))
    calls = spark.createDataFrame(rows, "seq bigint, timestamp timestamp, service_name string, event_code string, "
                                  "event_provider string, trace_id string, transaction_id string, message string, "
                                  "callee string, duration_ms double")
    flagged = {r["seq"] for r in anomaly.flag_latency_anomalies(calls).filter("anomalous").collect()}
    assert spikes <= flagged
    assert len(flagged - spikes) <= 0.01 * len(rows)


@pytest.mark.parametrize("k", [1, 3])
def test_top_k_per_edge_survives_salting(spark, k):
    rows = [(i, None, "a", "m", "p", "t", "x", "-> Client", "b", float(i % 7)) for i in range(200)]
    calls = spark.createDataFrame(rows, "seq bigint, timestamp timestamp, service_name string, event_code string, "
                                  "event_provider string, trace_id string, transaction_id string, message string, "
                                  "callee string, duration_ms double")
    got = [(r["rank"], r["seq"]) for r in stats.top_slowest_calls(calls, k).orderBy("rank").collect()]
    want = sorted(range(200), key=lambda i: (-(i % 7), i))[:k]
    assert got == list(zip(range(1, k + 1), want))
