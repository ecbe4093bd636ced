"""Calls inside calls: the time that a call spends itself, without waiting for nested ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Nested calls that start within the same second of their parent are put in order together.
SLICE_MS = 1000


def nested_runs(calls: DataFrame, links: DataFrame) -> DataFrame:
    """parent_seq and the start and end of every directly nested call, in ms after its parent's start.

    What lies outside the parent's own run is cut off, and calls that lie outside it whole are left out.
    """
    timed = calls.select("seq", F.unix_micros("timestamp").alias("start_us"), "duration_ms")
    named = links.filter(F.col("parent_seq") != F.col("seq")).select("seq", "parent_seq").dropDuplicates(["seq"])
    parents = timed.toDF("parent_seq", "parent_us", "parent_ms")
    start = (F.col("start_us") - F.col("parent_us")) / 1000
    return (
        named.join(timed, "seq")
        .join(parents, "parent_seq")
        .select(
            "parent_seq",
            F.greatest(start, F.lit(0.0)).alias("start_ms"),
            F.least(start + F.col("duration_ms"), F.col("parent_ms")).alias("end_ms"),
        )
        .filter(F.col("end_ms") > F.col("start_ms"))
    )


def covered_time(runs: DataFrame) -> DataFrame:
    """parent_seq and waited_ms, the length of the union of its runs.

    In order of their starts, each run adds what reaches beyond all earlier ones. Runs with
    the same start are reduced to the longest, and the latest end is carried from one slice
    of time to the next, so that a parent with very many nested calls spreads over many tasks.
    """
    slice_ = F.floor(F.col("start_ms") / SLICE_MS).alias("slice")
    longest = runs.groupBy("parent_seq", slice_, "start_ms").agg(F.max("end_ms").alias("end_ms")).repartition("parent_seq", "slice")
    inside = Window.partitionBy("parent_seq", "slice").orderBy("start_ms").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("parent_seq").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    ends = longest.groupBy("parent_seq", "slice").agg(F.max("end_ms").alias("latest"))
    carried = ends.select("parent_seq", "slice", F.max("latest").over(earlier).alias("carried"))
    reached = F.greatest("start_ms", F.max("end_ms").over(inside), "carried")
    return (
        longest.join(carried, ["parent_seq", "slice"])
        .withColumn("added", F.greatest(F.col("end_ms") - reached, F.lit(0.0)))
        .groupBy("parent_seq")
        .agg(F.sum("added").alias("waited_ms"))
    )


def service_self_time(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Calls, total time and own time of every called method.

    ``links`` says in which call (parent_seq) a call (seq) ran; copies of a link count
    once, and links to missing calls or to the call itself don't count. A call's own time is
    its duration less the part of its run in which at least one directly nested call runs.
    Calls without a time, or with a missing or negative duration, take no part. Calls
    without a callee or method have no row, but their parents still wait for them.
    """
    timed = calls.filter(F.col("timestamp").isNotNull() & (F.col("duration_ms") >= 0))
    waited = covered_time(nested_runs(timed, links)).withColumnRenamed("parent_seq", "seq")
    own = F.greatest(F.col("duration_ms") - F.coalesce("waited_ms", F.lit(0.0)), F.lit(0.0))
    named = timed.dropna(subset=["callee", "event_code"]).select("seq", "callee", "event_code", "duration_ms")
    return (
        named.join(waited, "seq", "left")
        .groupBy("callee", "event_code")
        .agg(F.count(F.lit(1)).alias("calls"), F.sum("duration_ms").alias("total_ms"), F.sum(own).alias("self_ms"))
        .withColumn("self_ms", F.least("self_ms", "total_ms"))
    )
