"""Small hand-built inputs for tests (all rows are made up for the tests)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LINE_SCHEMA = (
    "seq BIGINT, timestamp STRING, service_name STRING, event_code STRING, event_provider STRING, "
    "trace_id STRING, transaction_id STRING, message STRING"
)
CALL_SCHEMA = (
    "seq BIGINT, timestamp TIMESTAMP, service_name STRING, event_code STRING, event_provider STRING, "
    "trace_id STRING, transaction_id STRING, message STRING, callee STRING, duration_ms DOUBLE"
)

_P = "Jun 3, 2025 @ 10:00:"

# Pairing cases: (seq, seconds text, caller, method, provider, trace, span, message).
PAIRING_LINES = [
    (0, "00.000", "web", "Auth.login", "p1", "t1", "x1", "-> Client:auth:login"),
    (1, "00.050", "web", "Log.tick", "p1", "t1", "x1", "<- Server:web:tick"),
    (2, "00.100", "web", "Cart.get", "p1", "t1", "x1", "-> Client:cart:get"),
    (3, "00.250", "web", "Cart.get", "p1", "t1", "x1", "<- Client:cart:get"),
    (4, "01.000999", "auth", "Db.read", "p2", "t1", "x2", "-> Client:db:read"),
    (5, "01.040", "auth", "Db.read", "p2", "t2", "x9", "<- Client:db:read"),
    (6, "02.000", "cart", "Db.read", "p3", "t1", "x2", "-> Client:db:read"),
    (7, None, "cart", "Db.read", "p3", "t1", "x2", "<- Client:db:read"),
    (8, "02.500", "cart", "Db.read", "p3", "t1", "x2", "<- Client:db:read"),
    (9, "03.000", "web", "Auth.login", None, "t2", "x3", "-> Client:auth:login"),
    (10, "03.100", "web", "Auth.login", None, "t2", "x3", "<- Client:auth:login"),
    (11, "04.000", "web", "Ping.run", "p4", "t2", "x3", "-> Client:ping"),
    (12, "03.900", "web", "Ping.run", "p4", "t2", "x3", "<- Client:ping"),
    (13, "05.000", "db", "Cache.get", "p5", "t2", "x3", "-> Client:cache:get"),
    (14, "05.200", "db", "Cache.put", "p5", "t2", "x3", "-> Client:cache:put<-v"),
    (15, None, "db", "Cache.put", "p5", "t2", "x3", "-> Client:cache:put"),
    (16, "05.700", "db", "Cache.put", "p5", "t2", "x3", "<- Client:cache:put"),
    (17, "06.400", "web", "Db.read", "p6", "t2", "x3", "-> Client:db:read"),
    (18, "07.000", "web", "Log.tick", "p6", "t2", "x3", None),
]

# Expected durations (ms) of the calls the pairing cases produce, by seq.
PAIRING_DURATIONS = {0: 250.0, 2: 150.0, 4: 40.0, 11: -100.0, 13: 200.0, 14: 500.0}


def pairing_lines(spark: SparkSession) -> DataFrame:
    """The pairing cases as raw log lines; a missing time is unparseable text."""
    rows = [
        (seq, "bad time" if sec is None else _P + sec, caller, code, prov, tr, sp, msg)
        for seq, sec, caller, code, prov, tr, sp, msg in PAIRING_LINES
    ]
    return spark.createDataFrame(rows, LINE_SCHEMA)


def calls_from_edges(spark: SparkSession, scope: str, edges: list[tuple[str, str | None]], scope_id: str = "t") -> DataFrame:
    """Calls of one trace or span, one per (caller, callee) pair, durations 1 ms."""
    rows = []
    for i, (src, dst) in enumerate(edges):
        trace = scope_id if scope == "trace_id" else "tr"
        span = scope_id if scope == "transaction_id" else "sp"
        rows.append((i, None, src, "m", "p", trace, span, "-> Client", dst, 1.0))
    return spark.createDataFrame(rows, CALL_SCHEMA)
