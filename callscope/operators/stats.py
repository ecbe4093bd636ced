"""Counts, listings and per-trace or per-span profiles of the call table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.time import epoch_seconds_floor, floor_timestamp, second_text
from callscope.operators.ranking import global_position, top_k_per_group


def dataset_summary(calls: DataFrame) -> DataFrame:
    """One row: number of calls and the first and last request time.

    Times are written 'yyyy-MM-dd HH:mm:ss' and given as whole epoch seconds;
    they are null when no call has a time.
    """
    agg = calls.agg(
        F.count(F.lit(1)).alias("num_records"),
        F.min("timestamp").alias("_first"),
        F.max("timestamp").alias("_last"),
    )
    return agg.select(
        "num_records",
        second_text("_first").alias("first_timestamp"),
        second_text("_last").alias("last_timestamp"),
        epoch_seconds_floor("_first").alias("min_timestamp"),
        epoch_seconds_floor("_last").alias("max_timestamp"),
    )


def list_traces(calls: DataFrame) -> DataFrame:
    """Distinct traces in order of first appearance (position 1 is the default)."""
    firsts = (
        calls.filter(F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(F.min("seq").alias("first_seq"))
    )
    return global_position(firsts, "first_seq").select("trace_id", "first_seq", "position")


def default_trace(calls: DataFrame) -> DataFrame:
    """The trace of the first call that has one: a single row, or none."""
    return (
        calls.filter(F.col("trace_id").isNotNull())
        .agg(F.min_by("trace_id", "seq").alias("trace_id"))
        .filter(F.col("trace_id").isNotNull())
    )


def list_services(calls: DataFrame) -> DataFrame:
    """Distinct callers in binary name order; services only ever called are absent.

    The window runs over the distinct caller names only.
    """
    names = calls.select("service_name").filter(F.col("service_name").isNotNull()).distinct()
    return names.withColumn("position", F.row_number().over(Window.orderBy("service_name")).cast("bigint"))


def list_spans(calls: DataFrame) -> DataFrame:
    """For every trace, its distinct spans in order of first appearance."""
    firsts = (
        calls.filter(F.col("trace_id").isNotNull() & F.col("transaction_id").isNotNull())
        .groupBy("trace_id", "transaction_id")
        .agg(F.min("seq").alias("first_seq"))
    )
    w = Window.partitionBy("trace_id").orderBy("first_seq")
    return firsts.withColumn("position", F.row_number().over(w).cast("bigint"))


def method_counts(calls: DataFrame) -> DataFrame:
    """Calls per method, most frequent first; ties by method name."""
    counts = (
        calls.filter(F.col("event_code").isNotNull())
        .groupBy("event_code")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    w = Window.orderBy(F.col("calls").desc(), F.col("event_code"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def edge_method_counts(calls: DataFrame) -> DataFrame:
    """Calls per method on every caller-callee edge, ranked within the edge."""
    counts = (
        calls.filter(
            F.col("service_name").isNotNull() & F.col("callee").isNotNull() & F.col("event_code").isNotNull()
        )
        .groupBy("service_name", "callee", "event_code")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    w = Window.partitionBy("service_name", "callee").orderBy(F.col("calls").desc(), F.col("event_code"))
    return counts.withColumn("rank", F.row_number().over(w).cast("bigint"))


def latency_matrix(calls: DataFrame) -> DataFrame:
    """Mean latency per caller, callee and method: the heatmap's cells."""
    return (
        calls.filter(
            F.col("service_name").isNotNull()
            & F.col("callee").isNotNull()
            & F.col("event_code").isNotNull()
            & F.col("duration_ms").isNotNull()
        )
        .groupBy("service_name", "callee", "event_code")
        .agg(F.avg("duration_ms").alias("avg_ms"), F.count(F.lit(1)).alias("calls"))
    )


def latency_heatmap_wide(calls: DataFrame) -> DataFrame:
    """The heatmap as a wide table: a row per caller and method, a column per callee.

    The callee columns come from the distinct callee names (a bounded list of
    services); cells are mean latency, null where the pair has no timed call.
    """
    cells = latency_matrix(calls)
    callees = [r[0] for r in cells.select("callee").distinct().orderBy("callee").collect()]
    return (
        cells.groupBy("service_name", "event_code")
        .pivot("callee", callees)
        .agg(F.first("avg_ms"))
        .orderBy("service_name", "event_code")
    )


def _services_per_group(calls: DataFrame, key: str) -> DataFrame:
    """Distinct non-null names among caller and callee, per group."""
    names = calls.select(key, F.explode(F.array("service_name", "callee")).alias("_svc")).filter(
        F.col(key).isNotNull() & F.col("_svc").isNotNull()
    )
    return names.groupBy(key).agg(F.count_distinct("_svc").alias("services"))


def trace_summary(calls: DataFrame, depths: DataFrame) -> DataFrame:
    """One profile row per trace: calls, services, spans, time span, summed latency, depth.

    ``depths`` is the per-trace depth table (``trace_id, service, depth``).
    """
    base = (
        calls.filter(F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("transaction_id").alias("spans"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )
    deepest = depths.groupBy("trace_id").agg(F.max("depth").cast("int").alias("max_depth"))
    return (
        base.join(_services_per_group(calls, "trace_id"), "trace_id", "left")
        .join(deepest, "trace_id", "left")
        .select(
            "trace_id",
            "calls",
            F.coalesce("services", F.lit(0)).cast("bigint").alias("services"),
            "spans",
            "first_time",
            "last_time",
            "total_ms",
            "max_depth",
        )
    )


def span_summary(calls: DataFrame) -> DataFrame:
    """One profile row per span: calls, traces it appears in, time span, summed latency."""
    return (
        calls.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count(F.lit(1)).alias("calls"),
            F.count_distinct("trace_id").alias("traces"),
            F.min("timestamp").alias("first_time"),
            F.max("timestamp").alias("last_time"),
            F.sum("duration_ms").alias("total_ms"),
        )
    )


def span_id_reuse(calls: DataFrame) -> DataFrame:
    """Span ids carried by calls of two or more traces."""
    return (
        calls.filter(F.col("transaction_id").isNotNull())
        .groupBy("transaction_id")
        .agg(
            F.count_distinct("trace_id").alias("traces"),
            F.min("trace_id").alias("first_trace"),
            F.count(F.lit(1)).alias("calls"),
        )
        .filter(F.col("traces") >= 2)
    )


def busiest_traces(calls: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` traces with the most calls (ties by trace id), ranked 1..k."""
    per_trace = (
        calls.filter(F.col("trace_id").isNotNull())
        .groupBy("trace_id")
        .agg(F.count(F.lit(1)).alias("calls"))
    )
    top = per_trace.orderBy(F.col("calls").desc(), F.col("trace_id")).limit(k)
    services = _services_per_group(calls.join(top.select("trace_id"), "trace_id", "left_semi"), "trace_id")
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("calls").desc(), F.col("trace_id"))).cast("int")
    )
    return ranked.join(services, "trace_id", "left").select(
        "rank", "trace_id", "calls", F.coalesce("services", F.lit(0)).cast("bigint").alias("services")
    )


def edge_calls_per_minute(calls: DataFrame) -> DataFrame:
    """Calls and mean latency per caller-callee edge and UTC minute of request time."""
    return (
        calls.filter(
            F.col("timestamp").isNotNull() & F.col("service_name").isNotNull() & F.col("callee").isNotNull()
        )
        .withColumn("minute", floor_timestamp("timestamp", 60))
        .groupBy("service_name", "callee", "minute")
        .agg(F.count(F.lit(1)).alias("calls"), F.avg("duration_ms").alias("avg_ms"))
    )


def top_slowest_calls(calls: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` slowest calls of every caller-callee edge (ties by seq)."""
    timed = calls.filter(
        F.col("service_name").isNotNull() & F.col("callee").isNotNull() & F.col("duration_ms").isNotNull()
    ).select("service_name", "callee", "seq", "trace_id", "event_code", "duration_ms")
    top = top_k_per_group(
        timed,
        ["service_name", "callee"],
        [F.col("duration_ms").desc(), F.col("seq")],
        k,
        salt_col="seq",
    )
    return top.select(
        "service_name", "callee", F.col("rank").cast("int").alias("rank"), "seq", "trace_id", "event_code", "duration_ms"
    )


def approx_distinct_traces_per_service(calls: DataFrame) -> DataFrame:
    """Distinct traces per calling service, 0 for a service whose calls have none.

    Counted exactly: pairs of service and trace are combined before the shuffle, so a
    hot service spreads over tasks by trace.
    """
    pairs = calls.filter(F.col("service_name").isNotNull()).select("service_name", "trace_id").distinct()
    return pairs.groupBy("service_name").agg(F.count("trace_id").alias("traces_est"))
