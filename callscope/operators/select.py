"""Selections over the call table: time range, equality slices, the call table view."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TABLE_COLUMNS = ["seq", "service_name", "callee", "event_code", "duration_ms"]
#: The last whole second that fits into a timestamp.
LAST_SECOND = 9_223_372_036_854


def in_time_range(calls: DataFrame, start_s: int | None, end_s: int | None) -> DataFrame:
    """Calls whose request time is in the closed range of whole epoch seconds.

    Bounds compare as instants (a call at ``end_s + 0.5`` is out); a null
    bound is open; a null time is never in range. Bounds are plain timestamps in the
    plan, so a scan of a stored call table skips files by their statistics.
    """
    def instant(second: int) -> F.Column:
        return F.timestamp_seconds(F.lit(max(-LAST_SECOND, min(second, LAST_SECOND))))

    kept = F.col("timestamp").isNotNull()
    if start_s is not None:
        kept = kept & (F.col("timestamp") >= instant(start_s))
    if end_s is not None:
        kept = kept & (F.col("timestamp") <= instant(end_s))
    return calls.filter(kept)


def select_calls(calls: DataFrame, **equal_to: str) -> DataFrame:
    """Calls whose columns equal the given values exactly (null never matches).

    ``select_calls(calls, service_name='checkout', callee='payments')`` is the
    drill-down behind one edge; any conjunction of columns works.
    """
    cond = F.lit(True)
    for column, value in equal_to.items():
        cond = cond & (F.col(column) == F.lit(value))
    return calls.filter(cond)


def call_table(calls: DataFrame, scope: str = "trace_id") -> DataFrame:
    """Every scope's calls as the dashboard table lists them; ``seq`` gives file order."""
    return calls.filter(F.col(scope).isNotNull()).select(scope, *TABLE_COLUMNS)
