"""Rules on the message text of a log line, and the labels graphs show."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Markers of a client call in a log message: a request and its response.
REQUEST_MARKER = "-> Client"
RESPONSE_MARKER = "<- Client"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_client_line(message: Column | str = "message") -> Column:
    """A line records a client call when either marker appears, case-sensitive.

    A null message never counts.
    """
    m = _col(message)
    return F.coalesce(m.contains(REQUEST_MARKER) | m.contains(RESPONSE_MARKER), F.lit(False))


def is_request(message: Column | str = "message") -> Column:
    """Among client lines, a request carries a bare ``->`` anywhere."""
    return F.coalesce(_col(message).contains("->"), F.lit(False))


def is_response(message: Column | str = "message") -> Column:
    """Among client lines, a response carries a bare ``<-`` anywhere."""
    return F.coalesce(_col(message).contains("<-"), F.lit(False))


def callee_of(message: Column | str = "message") -> Column:
    """Second ``:``-separated field when there are at least three, else null.

    Not trimmed; an empty field gives null (it cannot survive a text export).
    """
    parts = F.split(_col(message), ":", -1)
    return F.when(F.size(parts) >= 3, F.nullif(F.get(parts, 1), F.lit("")))


def method_label(event_code: Column | str, avg_ms: Column | str) -> Column:
    """``<method> (avg: 12.3ms)``: the mean with one decimal, ties to even.

    ``format_number`` with a ``0.0`` pattern rounds the exact double half-even,
    as Python's ``.1f`` does; a missing mean is written ``nan``.
    """
    number = F.coalesce(
        F.call_function("format_number", _col(avg_ms), F.lit("0.0")), F.lit("nan")
    )
    return F.concat(_col(event_code), F.lit(" (avg: "), number, F.lit("ms)"))


def calls_label(calls: Column | str) -> Column:
    """``Calls: N`` with N in plain digits."""
    return F.concat(F.lit("Calls: "), _col(calls).cast("string"))
