"""Failed responses, calls timed against another call's response, and peak concurrency."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import is_response
from callscope.functions.time import floor_timestamp
from callscope.operators import prepare

#: Fields by which a request and its own response agree, besides the pod.
CALL_FIELDS = ("trace_id", "transaction_id", "event_code")


def _failed() -> Column:
    """Whether a response's last ``status=`` is followed by anything but ``OK``."""
    status = F.regexp_extract(F.substring_index("message", "status=", -1), r"^\S+", 0)
    return F.col("message").contains("status=") & ~status.isin("", "OK")


def service_error_rates(lines: DataFrame) -> DataFrame:
    """Responses and failed ones per UTC hour, caller, callee and method.

    A response's status follows the last ``status=`` of its message. Any status but ``OK``
    is an error; a response without one counts as a response only.
    """
    responses = prepare.dedupe_lines(prepare.client_lines(lines).filter(is_response("message")))
    keys = ["hour", "service_name", "callee", "event_code"]
    return (
        prepare.with_callee(prepare.with_event_time(responses))
        .withColumn("hour", floor_timestamp("event_time", 3600))
        .dropna(subset=keys)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("responses"), F.count(F.when(_failed(), 1)).alias("errors"))
        .withColumn("error_rate", F.col("errors") / F.col("responses"))
    )


def error_origins(lines: DataFrame) -> DataFrame:
    """Failures of every called method: those passed on from services that it called, and those that began in it.

    A failure is passed on when the called service itself got another failed response in the same
    trace, no later. For that, each service's earliest failure in a trace is enough, with the number
    of failures at that time, since a service that calls itself mustn't explain its own failure.
    """
    responses = prepare.dedupe_lines(prepare.client_lines(lines).filter(is_response("message") & _failed()))
    failures = prepare.with_callee(prepare.with_event_time(responses)).dropna(subset=["trace_id", "event_time"])
    failures = failures.groupBy("trace_id", "service_name", "callee", "event_code", "event_time").agg(F.count(F.lit(1)).alias("n"))
    known = failures.groupBy("trace_id", F.col("service_name").alias("callee"), "event_time").agg(F.sum("n").alias("n"))
    first = known.groupBy("trace_id", "callee").agg(F.min(F.struct("event_time", "n")).alias("first"))
    itself = F.when(F.col("service_name") == F.col("callee"), 1).otherwise(0)
    passed_on = (F.col("first.event_time") < F.col("event_time")) | (
        (F.col("first.event_time") == F.col("event_time")) & (F.col("first.n") > itself)
    )
    return (
        failures.dropna(subset=["callee", "event_code"])
        .join(first, ["trace_id", "callee"], "left")
        .groupBy("callee", "event_code")
        .agg(F.sum("n").alias("failures"), F.sum(F.when(passed_on, F.col("n")).otherwise(0)).alias("passed_on"))
        .withColumn("began", F.col("failures") - F.col("passed_on"))
    )


def mispaired_calls(lines: DataFrame, chunk: int = prepare.DEFAULT_CHUNK) -> DataFrame:
    """Timed calls whose response carries another trace, span or method, and their own response.

    The own response is the next one that agrees in pod, trace, span and method. It is found by
    the same pairing, with these four fields together in the place of the pod.
    """
    client = prepare.with_event_time(prepare.client_lines(lines)).select(
        "seq", "event_provider", "message", "event_time", *CALL_FIELDS
    )
    timed = prepare.completed_calls(prepare.pair_calls(client, chunk)).select(
        "seq", "response_seq", "duration_ms", *CALL_FIELDS
    )
    answers = prepare.dedupe_lines(client.filter(is_response("message"))).select(
        F.col("seq").alias("response_seq"), *[F.col(c).alias(f"_{c}") for c in CALL_FIELDS]
    )
    differs = F.lit(False)
    for c in CALL_FIELDS:
        differs = differs | F.coalesce(F.col(c) != F.col(f"_{c}"), F.lit(False))
    wrong = timed.join(answers, "response_seq").filter(differs).select("seq", "response_seq", "duration_ms")

    fields = ["event_provider", *CALL_FIELDS]
    known = F.lit(True)
    for c in fields:
        known = known & F.col(c).isNotNull()
    by_call = client.withColumn("event_provider", F.when(known, F.struct(*fields)))
    own = prepare.pair_calls(by_call, chunk).filter(F.col("response_seq").isNotNull()).select(
        "seq", F.col("response_seq").alias("own_response_seq"), F.col("duration_ms").alias("own_duration_ms")
    )
    return wrong.join(own, "seq", "left")


def peak_concurrent_calls(calls: DataFrame) -> DataFrame:
    """The most calls each service had open at once, and the first instant with that number.

    A call is open from its time up to, not including, its end. Starts count 1 and ends -1;
    their running sum is taken inside each minute, then over the minutes' totals, so a busy
    service is split over many tasks.
    """
    start = F.unix_micros("timestamp")
    # Ends stay within the range of 64-bit microseconds however long a call lasts.
    length = F.least(F.round(F.col("duration_ms") * 1000), F.lit(4e18)).cast("bigint")
    steps = (
        calls.filter(F.col("callee").isNotNull() & F.col("timestamp").isNotNull() & (F.col("duration_ms") > 0))
        .select("callee", F.inline(F.array(
            F.struct(start.alias("at"), F.lit(1).alias("step")),
            F.struct((start + length).alias("at"), F.lit(-1).alias("step")),
        )))
        .groupBy("callee", "at")
        .agg(F.sum("step").alias("step"))
        .withColumn("minute", F.floor(F.col("at") / 60_000_000))
    )
    inside = Window.partitionBy("callee", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    minutes = (
        steps.withColumn("open", F.sum("step").over(inside))
        .groupBy("callee", "minute")
        .agg(F.sum("step").alias("total"), F.max(F.struct("open", (-F.col("at")).alias("before"))).alias("top"))
    )
    earlier = Window.partitionBy("callee").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    peak = F.struct(
        (F.col("top.open") + F.coalesce(F.sum("total").over(earlier), F.lit(0))).alias("open"), F.col("top.before")
    )
    return (
        minutes.select("callee", peak.alias("peak"))
        .groupBy("callee")
        .agg(F.max("peak").alias("peak"))
        .select(
            "callee", F.col("peak.open").alias("peak_calls"), F.timestamp_micros(-F.col("peak.before")).alias("peak_at")
        )
    )
