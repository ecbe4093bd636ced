"""Time parsing and formatting that never depends on the session time zone.

Log times carry no zone and are read as UTC. Parsing builds the instant with
``try_make_timestamp(..., 'UTC')`` and formatting works from epoch
milliseconds, so results are the same whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month abbreviations, January to December.
MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]

# Raw export time, e.g. 'Mar 3, 2025 @ 10:00:00.123' (after white space is collapsed).
_EVENT_TIME = (
    r"^(" + "|".join(MONTHS) + r") (\d{1,2}), (\d{4}) @ (\d{1,2}):(\d{1,2}):(\d{1,2})\.(\d{1,6})\z"
)
# Processed export time, e.g. '2025-03-03 10:00:05:269' (milliseconds after the last colon).
_CALL_TIME = r"^(\d{4})-(\d{2})-(\d{2}) (\d{2}):(\d{2}):(\d{2}):(\d{3})\z"

_MS_PER_DAY = 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _utc_instant(y: Column, mo: Column, d: Column, h: Column, mi: Column, s: Column, ms: Column) -> Column:
    """Timestamp for UTC wall-clock fields; null for impossible dates or times."""
    secs = (s * 1000 + ms).cast("decimal(8,3)") / 1000
    made = F.call_function(
        "try_make_timestamp", y, mo, d, h, mi, secs.cast("decimal(8,6)"), F.lit("UTC")
    )
    return F.when(s < 60, made)


def _event_fields(t: Column) -> Column:
    """Instant from normalised event-time text; string slicing only, one regex test."""
    clock = F.substring_index(t, " ", -1)
    sec_frac = F.substring_index(clock, ":", -1)
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), F.substring_index(t, " ", 1)).cast("int")
    day = F.substring_index(F.substring_index(t, ",", 1), " ", -1).cast("int")
    year = F.substring_index(F.substring_index(t, " @", 1), " ", -1).cast("int")
    hour = F.substring_index(clock, ":", 1).cast("int")
    minute = F.substring_index(F.substring_index(clock, ":", 2), ":", -1).cast("int")
    sec = F.substring_index(sec_frac, ".", 1).cast("int")
    ms = F.rpad(F.substring(F.substring_index(sec_frac, ".", -1), 1, 3), 3, "0").cast("int")
    return F.when(t.rlike(_EVENT_TIME), _utc_instant(year, month, day, hour, minute, sec, ms))


def _normalised(text: Column) -> Column:
    return F.regexp_replace(text, r"\s+", " ")


def parse_event_time(text: Column | str = "timestamp") -> Column:
    """Raw line time to a timestamp cut to milliseconds, or null.

    White-space runs become one space; then month abbreviation, day, year,
    '@', H:m:s and a 1 to 6 digit fraction. A missing fraction, a full month
    name, impossible dates, '-', empty text and null give null. On large
    tables prefer :func:`add_event_time`, which normalises the text once.
    """
    return _event_fields(_normalised(_col(text)))


def add_event_time(df, source: str = "timestamp", target: str = "event_time"):
    """Add the parsed event time as a column, normalising the text only once.

    The normalised text is its own projection, so Catalyst keeps it as one
    evaluation instead of inlining the regex into every field it feeds.
    """
    return (
        df.withColumn("_norm_time", _normalised(F.col(source)))
        .withColumn(target, _event_fields(F.col("_norm_time")))
        .drop("_norm_time")
    )


def parse_call_time(text: Column | str = "timestamp") -> Column:
    """Processed export time 'yyyy-MM-dd HH:mm:ss:SSS' (UTC) to a timestamp, or null.

    The shape is checked with one regex; the fields then sit at fixed
    positions and are cut out with plain substrings.
    """
    t = _col(text)

    def field(pos: int, length: int) -> Column:
        return F.substring(t, pos, length).cast("int")

    inst = _utc_instant(field(1, 4), field(6, 2), field(9, 2), field(12, 2), field(15, 2), field(18, 2), field(21, 3))
    return F.when(t.rlike(_CALL_TIME), inst)


def _ms(ts: Column | str) -> Column:
    return F.unix_millis(_col(ts))


def _clock(ms: Column) -> tuple[Column, Column]:
    days = F.floor(ms / _MS_PER_DAY)
    return F.date_from_unix_date(days.cast("int")), ms - days * _MS_PER_DAY


def call_time_text(ts: Column | str) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss:SSS' in UTC (the processed export form)."""
    date, in_day = _clock(_ms(ts))
    return F.format_string(
        "%s %02d:%02d:%02d:%03d",
        date.cast("string"),
        (in_day / 3_600_000).cast("int"),
        ((in_day % 3_600_000) / 60_000).cast("int"),
        ((in_day % 60_000) / 1000).cast("int"),
        (in_day % 1000).cast("int"),
    )


def second_text(ts: Column | str) -> Column:
    """Timestamp as 'yyyy-MM-dd HH:mm:ss' in UTC, fraction dropped."""
    date, in_day = _clock(_ms(ts))
    return F.format_string(
        "%s %02d:%02d:%02d",
        date.cast("string"),
        (in_day / 3_600_000).cast("int"),
        ((in_day % 3_600_000) / 60_000).cast("int"),
        ((in_day % 60_000) / 1000).cast("int"),
    )


def epoch_seconds_floor(ts: Column | str) -> Column:
    """Whole epoch seconds, rounded down."""
    return F.floor(_ms(ts) / 1000).cast("bigint")


def floor_timestamp(ts: Column | str, seconds: int) -> Column:
    """Truncate to a whole multiple of ``seconds`` since the epoch (UTC minute, hour...)."""
    step = seconds * 1000
    return F.timestamp_millis((F.floor(_ms(ts) / step) * step).cast("bigint"))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp."""
    return F.date_from_unix_date(F.floor(_ms(ts) / _MS_PER_DAY).cast("int"))


def within_epoch_seconds(ts: Column | str, start_s: Column | int | None, end_s: Column | int | None) -> Column:
    """Closed range of whole epoch seconds compared as instants; a null bound is open.

    A null time is never in range, and start after end selects nothing.
    """
    ms = _ms(ts)
    start = F.lit(start_s) if not isinstance(start_s, Column) else start_s
    end = F.lit(end_s) if not isinstance(end_s, Column) else end_s
    lower = start.isNull() | (ms >= start.cast("bigint") * 1000)
    upper = end.isNull() | (ms <= end.cast("bigint") * 1000)
    return F.coalesce(ms.isNotNull() & lower & upper, F.lit(False))
