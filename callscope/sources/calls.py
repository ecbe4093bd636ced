"""Typed call table from the processed call export (text columns)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.numbers import seconds_to_ms
from callscope.functions.time import parse_call_time
from callscope.operators.prepare import dedupe_lines

# Columns of the typed call table, in order.
CALL_COLUMNS = [
    "seq", "timestamp", "service_name", "event_code", "event_provider",
    "trace_id", "transaction_id", "message", "callee", "duration_ms",
]


def dedupe_by_seq(df: DataFrame) -> DataFrame:
    """One row per ``seq``; rows sharing a ``seq`` are full copies."""
    return dedupe_lines(df)


def load_calls(records: DataFrame) -> DataFrame:
    """Processed export to typed calls, one per ``seq``: time parsed as UTC, seconds to ms.

    Unparseable times and durations become null and the row stays. Ids stay
    text, nothing is trimmed and extra columns pass through.
    """
    return type_calls(dedupe_by_seq(records))


def type_calls(records: DataFrame) -> DataFrame:
    """Row-wise part of :func:`load_calls` (no dedupe), usable on streams too.

    A call table that is typed already, as the preparation jobs write it, passes unchanged.
    """
    typed = records if "duration_ms" in records.columns else (
        records.withColumn("timestamp", parse_call_time("timestamp"))
        .withColumn("duration_ms", seconds_to_ms("call_duration"))
        .drop("call_duration")
    )
    extras = [c for c in typed.columns if c not in CALL_COLUMNS]
    return typed.select(*CALL_COLUMNS, *extras)


def call_defects(records: DataFrame) -> DataFrame:
    """Rows of the export whose time or latency does not parse, with raw text."""
    bad_time = parse_call_time("timestamp").isNull()
    bad_duration = seconds_to_ms("call_duration").isNull()
    return (
        dedupe_by_seq(records.select("seq", "timestamp", "call_duration"))
        .select(
            "seq",
            bad_time.alias("bad_time"),
            bad_duration.alias("bad_duration"),
            "timestamp",
            "call_duration",
        )
        .filter(F.col("bad_time") | F.col("bad_duration"))
    )
