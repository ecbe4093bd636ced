"""Column expressions shared by the operators: text rules, time and numbers.

All are built-in Spark SQL expressions, so they run inside whole-stage codegen.
"""

from callscope.functions.numbers import seconds_text, seconds_to_ms
from callscope.functions.text import (
    callee_of,
    calls_label,
    is_client_line,
    is_request,
    is_response,
    method_label,
)
from callscope.functions.time import (
    call_time_text,
    epoch_seconds_floor,
    floor_timestamp,
    parse_call_time,
    parse_event_time,
    second_text,
    utc_date,
    within_epoch_seconds,
)

__all__ = [
    "call_time_text",
    "callee_of",
    "calls_label",
    "epoch_seconds_floor",
    "floor_timestamp",
    "is_client_line",
    "is_request",
    "is_response",
    "method_label",
    "parse_call_time",
    "parse_event_time",
    "second_text",
    "seconds_text",
    "seconds_to_ms",
    "utc_date",
    "within_epoch_seconds",
]
