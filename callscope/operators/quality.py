"""Explaining preparation: lost requests, shared responses, late and bad lines, skew."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.time import add_event_time


def unpaired_requests(paired: DataFrame) -> DataFrame:
    """Requests that yield no timed call, with the first reason that applies.

    'null_provider', 'bad_request_time', 'no_later_response', then
    'bad_response_time'.
    """
    lost = paired.filter(F.col("is_request") & F.col("duration_ms").isNull())
    reason = (
        F.when(F.col("event_provider").isNull(), "null_provider")
        .when(F.col("event_time").isNull(), "bad_request_time")
        .when(F.col("response_seq").isNull(), "no_later_response")
        .otherwise("bad_response_time")
    )
    return lost.select("seq", "event_provider", reason.alias("reason"))


def _sharers(paired: DataFrame) -> DataFrame:
    """Requests per response line, for responses answering at least two requests.

    A response and its requests come from one provider. As a key it lets requests be counted
    without sorting them, which a text among the aggregates would need.
    """
    return (
        paired.filter(F.col("is_request") & F.col("response_seq").isNotNull())
        .groupBy("response_seq", "event_provider")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.min("seq").alias("first_request_seq"),
            F.max("seq").alias("last_request_seq"),
        )
        .filter(F.col("requests") >= 2)
    )


def shared_responses(paired: DataFrame) -> DataFrame:
    """Response lines that at least two requests pair with."""
    return _sharers(paired).select(
        "response_seq", "event_provider", "requests", "first_request_seq", "last_request_seq"
    )


def provider_pairing_quality(paired: DataFrame) -> DataFrame:
    """Per provider: client lines, requests, responses, calls, lost and suspicious calls.

    ``shared_calls`` counts calls whose response also answers another request;
    ``negative_calls`` counts calls with a negative duration. Lines are counted per
    response first (a response and its requests come from one pod), then per provider.
    """
    is_call = F.col("is_request") & F.col("duration_ms").isNotNull()
    per_response = paired.filter(F.col("event_provider").isNotNull()).groupBy("event_provider", "response_seq").agg(
        F.count(F.lit(1)).alias("client_lines"),
        F.count(F.when(F.col("is_request"), 1)).alias("requests"),
        F.count(F.when(F.col("is_response"), 1)).alias("responses"),
        F.count(F.when(is_call, 1)).alias("calls"),
        F.count(F.when(is_call & (F.col("duration_ms") < 0), 1)).alias("negative_calls"),
    )
    is_shared = F.col("response_seq").isNotNull() & (F.col("requests") >= 2)
    agg = per_response.withColumn("shared_calls", F.when(is_shared, F.col("calls")).otherwise(0)).groupBy(
        "event_provider"
    ).agg(
        *[
            F.sum(c).alias(c)
            for c in ("client_lines", "requests", "responses", "calls", "shared_calls", "negative_calls")
        ]
    )
    return agg.select(
        "event_provider",
        "client_lines",
        "requests",
        "responses",
        "calls",
        (F.col("requests") - F.col("calls")).alias("unpaired"),
        "shared_calls",
        "negative_calls",
    )


def quarantine_bad_lines(client: DataFrame) -> DataFrame:
    """Client lines that cannot take part in pairing, with a reason.

    'null_provider' first, then 'bad_time'. The call table is unaffected: a
    response with a bad time still blocks the requests that reach it.
    """
    reason = F.when(F.col("event_provider").isNull(), "null_provider").when(
        F.col("_t").isNull(), "bad_time"
    )
    return (
        add_event_time(client, "timestamp", "_t")
        .withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("seq", "reason", "timestamp", "event_provider", "message")
    )


def late_line_report(lines: DataFrame, late_after_s: int = 300) -> DataFrame:
    """Per export file: lines, timed lines, lines ingested late and the worst lateness."""
    timed = add_event_time(lines, "timestamp", "_t")
    lateness = (F.unix_micros(F.col("ingested_at")) - F.unix_micros(F.col("_t"))) / 1e6
    return (
        timed.withColumn("_late", lateness)
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.count("_t").alias("timed_lines"),
            F.count(F.when(F.col("_late") > late_after_s, 1)).alias("late_lines"),
            F.max("_late").alias("max_lateness_s"),
        )
    )


def heavy_hitter_providers(lines: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Providers emitting at least ``min_share`` of all lines, with their line counts.

    Counts are exact: one count per provider with map-side combining, and the
    total is a single broadcast row.
    """
    per = lines.groupBy("event_provider").agg(F.count(F.lit(1)).alias("lines_est"))
    total = per.agg(F.sum("lines_est").alias("_total"))
    return (
        per.filter(F.col("event_provider").isNotNull())
        .crossJoin(F.broadcast(total))
        .filter(F.col("lines_est") >= F.col("_total") * min_share)
        .select("event_provider", F.col("lines_est").cast("bigint"))
    )
