"""One line for every dashboard request, whatever its view: what its selection holds.

A request selects calls by a few exact values and a time range. Calls are counted once
per selection and aligned block of time, and a range is put together from its largest
blocks (see :mod:`callscope.operators.ranges`). Counts and sums of blocks add up, but
distinct edges and methods don't. Each block therefore also holds bitmaps: edges and
methods are numbered, 64 of them share a word, and the words of a range are or-ed. Work
grows with the calls and the requests, not with the calls in every request's range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.ranges import range_totals

#: Columns in which the calls equal the request, per view.
SELECTORS = {
    "trace": ["trace_id"],
    "span": ["transaction_id"],
    "heatmap": ["service_name"],
    "edge": ["trace_id", "service_name", "callee"],
}
SELECTION = ["view", "chosen"]


def _chosen(columns: list[str]) -> Column:
    """The values that select calls, null when one of them is."""
    known = F.lit(True)
    for c in columns:
        known = known & F.col(c).isNotNull()
    return F.when(known, F.array(*columns))


def _bit(number: str) -> Column:
    """A word, named by the column family and a number, and the bit in it."""
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), (F.col(number) % 64).cast("int"))
    return F.struct("family", F.floor(F.col(number) / 64).alias("word"), bit.alias("bit"))


def _edge_bits(calls: DataFrame) -> DataFrame:
    """The bit of every edge in a word that it shares with its caller's other edges."""
    edges = calls.select("service_name", "callee").dropna().distinct()
    number = F.row_number().over(Window.partitionBy("service_name").orderBy("callee"))
    numbered = edges.withColumn("number", number).withColumn("family", F.col("service_name"))
    return numbered.select("service_name", "callee", _bit("number").alias("edge"))


def _method_bits(calls: DataFrame) -> DataFrame:
    """The bit of every method in a word that it shares with others of its class, the text before the last dot."""
    name = F.substring_index("event_code", ".", -1)
    class_ = F.substring("event_code", F.lit(1), F.char_length("event_code") - F.char_length(name))
    methods = calls.select("event_code").dropna().distinct().withColumn("family", class_)
    number = F.row_number().over(Window.partitionBy("family").orderBy("event_code"))
    return methods.withColumn("number", number).select("event_code", _bit("number").alias("method"))


def _whole_table(calls: DataFrame) -> DataFrame:
    """Calls, edges, methods and mean latency over all calls, as one row."""
    groups = calls.groupBy("service_name", "callee", "event_code").agg(
        F.count(F.lit(1)).alias("n"), F.count("duration_ms").alias("timed"), F.sum("duration_ms").alias("total")
    )
    edge = F.when(F.col("service_name").isNotNull() & F.col("callee").isNotNull(), F.struct("service_name", "callee"))
    return groups.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("_calls"), F.count_distinct(edge).alias("_edges"),
        F.count_distinct("event_code").alias("_methods"), (F.sum("total") / F.nullif(F.sum("timed"), F.lit(0))).alias("_avg_ms"),
    )


def answer_requests(calls: DataFrame, requests: DataFrame) -> DataFrame:
    """calls, edges, methods and avg_ms of what every request selects, zeros when it selects nothing.

    Trace, span, heatmap and edge views select calls that equal the request in the columns of
    ``SELECTORS`` and lie in its closed range of epoch seconds. The histogram view selects all
    calls, other views none. ``calls`` holds one row per call.
    """
    key = F.lit(None).cast("array<string>")
    for view, columns in SELECTORS.items():
        key = F.when(F.col("view") == view, _chosen(columns)).otherwise(key)
    asked = requests.withColumn("chosen", key).filter(F.col("chosen").isNotNull())
    asked = asked.select("request_id", *SELECTION, "start_s", "end_s")

    selections = F.array(*(F.struct(F.lit(v).alias("view"), _chosen(c).alias("chosen")) for v, c in SELECTORS.items()))
    facts = calls.filter(F.col("timestamp").isNotNull()).select(
        F.inline(selections), "timestamp", "service_name", "callee", "event_code", "duration_ms"
    )
    facts = facts.join(asked.select(*SELECTION).distinct(), SELECTION, "left_semi")
    facts = facts.join(_edge_bits(calls), ["service_name", "callee"], "left").join(_method_bits(calls), "event_code", "left")
    kinds = {"call": F.struct(F.lit("").alias("family"), F.lit(0).cast("bigint").alias("word"), F.lit(0).cast("bigint").alias("bit"))}
    kinds |= {"edge": F.col("edge"), "method": F.col("method")}
    marks = F.filter(F.array(*(F.struct(F.lit(k).alias("kind"), c.alias("of")) for k, c in kinds.items())), lambda m: m["of"].isNotNull())
    facts = facts.select(*SELECTION, "timestamp", "duration_ms", F.explode(marks).alias("mark")).select("*", "mark.kind", "mark.of.*")
    sums = {"n": F.count(F.lit(1)), "timed": F.count("duration_ms"), "total": F.sum("duration_ms"), "bits": F.bit_or("bit")}
    parts = range_totals(
        facts, asked, SELECTION, ["kind", "family", "word"], "timestamp", sums, merge=lambda c: F.bit_or(c) if c == "bits" else F.sum(c)
    )

    def of(kind: str, value: Column | str) -> Column:
        return F.sum(F.when(F.col("kind") == kind, value))

    counted = parts.groupBy("request_id").agg(
        *(of("call", F.col(c)).alias(c) for c in ("n", "timed", "total")),
        *(of(kind, F.bit_count("bits")).alias(f"{kind}s") for kind in ("edge", "method")),
    )
    found = requests.select("request_id", "view").join(counted, "request_id", "left")
    every = F.col("view") == "histogram"

    def value(whole: str, own: Column) -> Column:
        return F.when(every, F.col(whole)).otherwise(own)

    return found.crossJoin(F.broadcast(_whole_table(calls))).select(
        "request_id", "view",
        F.coalesce(value("_calls", F.col("n")), F.lit(0)).cast("bigint").alias("calls"),
        F.coalesce(value("_edges", F.col("edges")), F.lit(0)).cast("bigint").alias("edges"),
        F.coalesce(value("_methods", F.col("methods")), F.lit(0)).cast("bigint").alias("methods"),
        value("_avg_ms", F.col("total") / F.nullif(F.col("timed"), F.lit(0))).alias("avg_ms"),
    )
