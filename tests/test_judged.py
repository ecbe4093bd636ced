"""Anomalies learnt from verdicts, on latencies made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from callscope.operators import judged

WATCHED = "call_id long, started_at timestamp, service_name string, callee string, duration_ms double, verdict string"
BASE = dt.datetime(2025, 2, 3, tzinfo=dt.timezone.utc)


def _normal(edge: int, hour: float) -> float:
    return 10 * (edge + 1) * math.exp(0.9 * math.cos((hour - 3 - edge) / 24 * 2 * math.pi))


@pytest.fixture(scope="module")
def watched(spark):
    """Three busy edges and one rare one, each with its own daily wave; one call in thirty is far too slow or too fast."""
    draw, rows = random.Random(1), []
    for k in range(6000):
        edge, minute, bad = (3 if k % 500 == 0 else draw.randrange(3)), draw.randrange(28 * 1440), k % 30 == 0
        ms = _normal(edge, minute / 60) * math.exp(draw.gauss(0, 0.2)) * (draw.choice([8, 1 / 8]) if bad else 1)
        verdict = ("anomalous" if bad else "normal") if k % 2 == 0 else draw.choice([None, "unsure"])
        rows.append((k, BASE + dt.timedelta(minutes=minute), "web", f"s{edge}", ms, verdict))
    odd = [(9000, BASE, None, "s1", 20.0, "normal"), (9001, BASE, "new", None, 0.0, None), (9002, BASE, "web", "s1", None, "anomalous"), (9003, BASE, "web", "s1", -5.0, None)]
    return spark.createDataFrame(rows + odd, WATCHED)


def test_precision_recall_and_a_stored_model(spark, watched, tmp_path):
    judged.learn_latency(watched).save(str(tmp_path))
    model = judged.load_model(spark, str(tmp_path))
    scored = judged.score_latency(watched, model, learnt_from=True)
    report = judged.judged_report(scored).first()
    assert report["precision"] > 0.97 and report["recall"] > 0.97
    rows = {r["call_id"]: r for r in scored.collect()}
    assert rows[9002]["score"] is None and rows[9002]["anomalous"] is None and all(r["expected_ms"] > 0 for r in rows.values())
    assert all(0 <= r["score"] <= 1 and r["anomalous"] == (r["score"] >= 0.5) for r in rows.values() if r["duration_ms"] is not None)

    new = [(1, BASE + dt.timedelta(hours=h), "web", "s1", _normal(1, h) * f, None) for h in (3, 9, 15) for f in (1, 9, 1 / 9)]
    found = judged.score_latency(spark.createDataFrame(new, WATCHED), model, learnt_from=False).collect()
    assert [r["anomalous"] for r in found] == [False, True, True] * 3
    assert all(r["expected_ms"] == pytest.approx(_normal(1, h), rel=0.1) for r, h in zip(found[::3], (3, 9, 15)))


def test_a_verdict_does_not_change_its_own_call(spark, watched):
    flipped = watched.replace({"normal": "anomalous", "anomalous": "normal"}, subset=["verdict"]).filter("call_id = 44")
    other = watched.filter("call_id <> 44").unionByName(flipped)
    first, second = (judged.score_latency(w, judged.learn_latency(w), learnt_from=True).filter("call_id = 44").first() for w in (watched, other))
    assert (first["score"], first["expected_ms"]) == pytest.approx((second["score"], second["expected_ms"]))


def test_no_calls_and_no_verdicts(spark, watched):
    none = judged.learn_latency(watched.limit(0))
    assert judged.score_latency(watched.limit(0), none, True).count() == 0
    unjudged = watched.filter("verdict is null")
    assert judged.score_latency(unjudged, judged.learn_latency(unjudged), True).filter("score is null").count() == 0
