"""Text, time and number rules on single values."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from callscope.functions import (
    call_time_text,
    callee_of,
    is_client_line,
    method_label,
    parse_call_time,
    parse_event_time,
    seconds_to_ms,
)

UTC = dt.timezone.utc


def _one(spark, value, expr, kind="string"):
    return spark.createDataFrame([(value,)], f"v {kind}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,want", [
    ("Mar 3, 2025 @ 10:00:00.123", "2025-03-03T10:00:00.123"),
    ("Mar 3, 2025  @  10:00:00.123", "2025-03-03T10:00:00.123"),
    ("Mar 13, 2025 @ 1:2:3.127128", "2025-03-13T01:02:03.127"),
    ("Mar 3, 2025 @ 10:00:00.9", "2025-03-03T10:00:00.900"),
    ("Mar 3, 2025 @ 10:00:00", None),
    ("March 3, 2025 @ 10:00:00.123", None),
    ("Feb 30, 2025 @ 10:00:00.123", None),
    ("Mar 3, 2025 @ 10:00:60.000", None),
    ("Mar 3, 2025 @ 24:00:00.000", None),
    ("-", None),
    ("", None),
    (None, None),
])
def test_event_time(spark, text, want):
    got = _one(spark, text, parse_event_time)
    assert (None if got is None else got.isoformat(timespec="milliseconds")) == want


@pytest.mark.parametrize("text,ok", [
    ("2025-03-03 10:00:05:269", True), ("2025-03-03 10.00:05:269", False),
    ("2025-03-03 10:00:05", False), ("", False), (None, False), ("2025-02-30 10:00:05:269", False),
])
def test_call_time(spark, text, ok):
    got = _one(spark, text, parse_call_time)
    assert (got is not None) == ok
    if ok:
        assert _one(spark, got, call_time_text, "timestamp") == text


def test_time_rules_ignore_the_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        df = spark.createDataFrame([("2025-03-03 10:00:05:269",)], "v string")
        row = df.select(F.unix_millis(parse_call_time("v")).alias("ms"), call_time_text(parse_call_time("v")).alias("t")).first()
        assert row["ms"] == int(dt.datetime(2025, 3, 3, 10, 0, 5, 269000, tzinfo=UTC).timestamp() * 1000)
        assert row["t"] == "2025-03-03 10:00:05:269"
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)


@pytest.mark.parametrize("text,want", [
    ("0.153", 153.0), ("-0.004", -4.0), ("0.0", 0.0), ("1e-3", 1.0), ("NaN", None), ("", None),
    ("1,25", None), (None, None), ("inf", None), (" 0.5", None),
])
def test_seconds_to_ms(spark, text, want):
    assert _one(spark, text, seconds_to_ms) == want


@pytest.mark.parametrize("msg,want", [
    ("-> Client:cart:Get", "cart"), ("-> Client: cart :Get", " cart "), ("-> Client::Get", None),
    ("-> Client:cart", None), ("retrying -> Client:pay:Go attempt=2", "pay"), (None, None),
])
def test_callee(spark, msg, want):
    assert _one(spark, msg, callee_of) == want


@pytest.mark.parametrize("msg,want", [
    ("-> Client:a:b", True), ("<- Client:a:b status=200", True), ("-> CLIENT:a:b", False),
    ("-> Server:a:b", False), (None, False), ("x <- Client", True),
])
def test_client_line(spark, msg, want):
    assert _one(spark, msg, is_client_line) == want


@pytest.mark.parametrize("avg,want", [
    (0.25, "m (avg: 0.2ms)"), (0.35, "m (avg: 0.3ms)"), (12.34, "m (avg: 12.3ms)"),
    (-0.04, "m (avg: -0.0ms)"), (1234567.89, "m (avg: 1234567.9ms)"), (None, "m (avg: nanms)"),
])
def test_method_label(spark, avg, want):
    df = spark.createDataFrame([("m", avg)], "c string, a double")
    assert df.select(method_label(F.col("c"), F.col("a"))).first()[0] == want
