"""Latency numbers: seconds text in, milliseconds out, and back."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A finite decimal number, optionally signed, with an optional exponent.
_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def seconds_to_ms(text: Column | str) -> Column:
    """Seconds as decimal text to milliseconds rounded to 6 places, else null.

    Null, empty, 'NaN', '1,25' and anything that is not a finite decimal
    number give null.
    """
    t = F.col(text) if isinstance(text, str) else text
    ms = t.try_cast("double") * 1000
    ok = t.rlike(_DECIMAL) & ~F.isnan(ms) & (F.abs(ms) < float("inf"))
    return F.when(ok, F.round(ms, 6))


def seconds_text(duration_ms: Column | str) -> Column:
    """Milliseconds as plain decimal seconds text, no exponent ('0.153000000')."""
    ms = F.col(duration_ms) if isinstance(duration_ms, str) else duration_ms
    exact = ms.cast("decimal(28,6)") * F.lit(0.001).cast("decimal(4,3)")
    return exact.cast("string")
