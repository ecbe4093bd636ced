"""Calls as trees: which kinds of request exist, and what hangs on each called service.

``links`` says in which call (parent_seq) a call (seq) ran. Copies of a link count once;
links to missing calls or to the call itself don't count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.latency import latency_stats
from callscope.session import materialize, run_folder


def call_parents(calls: DataFrame, links: DataFrame, within: str | None = None) -> DataFrame:
    """seq and parent_seq of every call that ran inside another one, with an equal column ``within`` if that is given."""
    named = links.filter(F.col("parent_seq") != F.col("seq")).select("seq", "parent_seq").dropDuplicates(["seq"])
    scope = F.col(within) if within else F.lit(True)
    own, outer = calls.select("seq", scope.alias("own")), calls.select(F.col("seq").alias("parent_seq"), scope.alias("outer"))
    return named.join(own, "seq").join(outer, "parent_seq").filter("own = outer").select("seq", "parent_seq")


def _latest_fitting(calls: DataFrame, scope: list[str], slice_s: int) -> DataFrame:
    """seq and fits, the latest earlier call in the same scope to the service that makes the call.

    A scope's latest call to a service is carried from one slice of time to the next, so that
    a scope with very many calls spreads over many tasks.
    """
    both = F.array(
        F.struct(F.col("service_name").alias("service"), F.lit(0).alias("called"), F.lit(None).cast("struct<at:bigint,seq:bigint>").alias("call")),
        F.struct(F.col("callee").alias("service"), F.lit(1).alias("called"), F.struct("at", "seq").alias("call")),
    )
    keys = [*scope, "service", "slice"]
    events = calls.select("seq", "at", *scope, F.inline(both)).dropna(subset=["at", "service", *scope])
    events = events.withColumn("slice", F.floor(F.col("at") / (slice_s * 1_000_000))).repartition(*keys)
    inside = Window.partitionBy(*keys).orderBy("at", "seq", "called").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(*scope, "service").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    latest = events.groupBy(*keys).agg(F.max("call").alias("latest"))
    carried = latest.select(*keys, F.max("latest").over(earlier).alias("carried"))
    found = events.withColumn("nearest", F.max("call").over(inside)).filter("called = 0").join(carried, keys)
    return found.select("seq", F.coalesce("nearest.seq", "carried.seq").alias("fits"))


def infer_call_parents(calls: DataFrame, slice_s: int = 60) -> DataFrame:
    """seq and parent_seq, the call that each call most likely ran inside; null where none fits.

    That is the latest earlier call, in the same trace and span, to the service that makes this
    call, or else the latest one in the same trace. Calls at the same time count in the order of
    seq, so parents never lead round in a loop.
    """
    callee = F.regexp_replace("callee", r"^\s+|\s+$", "").alias("callee")
    rows = calls.select("seq", "trace_id", "transaction_id", "service_name", callee, F.unix_micros("timestamp").alias("at"))
    in_span = _latest_fitting(rows, ["trace_id", "transaction_id"], slice_s).withColumnRenamed("fits", "near")
    in_trace = _latest_fitting(rows, ["trace_id"], slice_s)
    found = in_trace.join(in_span, "seq", "left").select("seq", F.coalesce("near", "fits").alias("parent_seq"))
    return calls.select("seq").join(found, "seq", "left")


def call_levels(parents: DataFrame) -> DataFrame:
    """seq, parent_seq and level, the number of calls around it, for every call that has a parent.

    Calls that lead back to themselves lose their parents and so have no row. Each round doubles
    how far up a call looks, so rounds grow with the logarithm of the depth. Calls in
    loops are those still looked at when a round no longer makes their number smaller.
    """
    parents, _ = materialize(parents, "call-parents")
    steps, before = parents.select("seq", F.col("parent_seq").alias("up"), F.lit(1).cast("long").alias("level")), None
    while True:
        above = steps.select(F.col("seq").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        open_ = steps.join(above, "up", "left")
        seen, _ = materialize(open_, "call-steps")
        looked_at = seen.filter("next is not null").select("up").distinct()
        left = looked_at.count()
        if not left:
            return parents.join(seen.select("seq", "level"), "seq")
        if left == before:
            return call_levels(parents.join(looked_at.withColumnRenamed("up", "seq"), "seq", "left_anti"))
        before = left
        steps = seen.select("seq", F.coalesce("next", "up").alias("up"), (F.col("level") + F.coalesce("more", F.lit(0))).alias("level"))


def _marks(*values: Column) -> list[Column]:
    """Two independent hashes of some values, in which a null differs from any text."""
    parts = [x for v in values for x in (v.isNull(), v)]
    return [F.xxhash64(F.lit(seed), *parts).alias(f"mark{seed}") for seed in (1, 2)]


def _together() -> list[Column]:
    """What a set of marked rows adds up to in any order: sums of half hashes, which can't overflow."""
    halves = [(f"{m}_{k}", half) for m in ("mark1", "mark2") for k, half in (("low", F.col(m).bitwiseAND(0xFFFFFFFF)), ("high", F.shiftrightunsigned(m, 32)))]
    return [F.sum(half).alias(name) for name, half in halves]


SUMS = ["mark1_low", "mark1_high", "mark2_low", "mark2_high"]


def trace_shapes(calls: DataFrame, links: DataFrame) -> DataFrame:
    """Traces grouped by the calls that they made and how these were nested.

    One row per shape: example_trace_id (the smallest), calls in each trace, traces, and median_ms of
    the outermost calls' durations. Order, times and ids don't matter. From the deepest level up,
    each call is marked by its caller, callee and method and by the marks of the calls inside it.
    """
    calls = calls.filter(F.col("trace_id").isNotNull())
    levels = call_levels(call_parents(calls, links, "trace_id"))
    labels = _marks(F.col("service_name"), F.col("callee"), F.col("event_code"))
    nodes = calls.select("seq", "trace_id", "duration_ms", *labels).join(levels, "seq", "left")
    place = run_folder(calls.sparkSession, "call-levels")
    nodes.withColumn("level", F.coalesce("level", F.lit(0))).write.partitionBy("level").parquet(place)
    nodes = calls.sparkSession.read.schema(nodes.schema).parquet(place)  # one folder per level
    deepest = nodes.agg(F.max("level")).first()[0] or 0
    inside = None
    for level in range(deepest, -1, -1):
        here = nodes.filter(F.col("level") == level)
        if inside is not None:
            joined = here.join(inside, "seq", "left")
            whole = _marks(F.col("mark1"), F.col("mark2"), *[F.coalesce(F.col(s), F.lit(0)) for s in SUMS])
        else:
            joined, whole = here, _marks(F.col("mark1"), F.col("mark2"), *[F.lit(0).cast("long") for _ in SUMS])
        marked, _ = materialize(joined.select("trace_id", "parent_seq", "duration_ms", *whole), "call-marks")
        inside = marked.groupBy(F.col("parent_seq").alias("seq")).agg(*_together())
    sizes = nodes.groupBy("trace_id").agg(F.count(F.lit(1)).alias("calls"))
    traces, _ = materialize(marked.groupBy("trace_id").agg(*_together()).join(sizes, "trace_id"), "trace-shapes")
    shapes = traces.groupBy(*SUMS, "calls").agg(F.min("trace_id").alias("example_trace_id"), F.count(F.lit(1)).alias("traces"))
    named = traces.join(shapes, [*SUMS, "calls"]).select("trace_id", "example_trace_id")
    top = latency_stats(marked.join(named, "trace_id"), ["example_trace_id"])
    medians = top.select("example_trace_id", F.col("p50_ms").alias("median_ms"))
    return shapes.join(medians, "example_trace_id", "left").select("example_trace_id", "calls", "traces", "median_ms")


def service_outage_impact(calls: DataFrame, links: DataFrame) -> DataFrame:
    """What an outage of each called service would cost.

    One row per callee: calls to it, calls_lost (those and all that ran inside them, however deep),
    traces_hit and traces_share of all traces. A service is passed down from each call to it to the
    calls inside, and stops at the next call to the same service, which passes it on itself. So each lost
    call is met once per service, also where links form a loop.
    """
    parents = call_parents(calls, links).join(calls.select("seq", "callee"), "seq")
    parents, _ = materialize(parents.select("seq", F.col("parent_seq").alias("outer"), "callee"), "call-parents")
    reached = calls.filter(F.col("callee").isNotNull()).select("seq", F.col("callee").alias("service"))
    lost = []
    while True:
        inner = reached.withColumnRenamed("seq", "outer").join(parents, "outer")
        reached, found = materialize(inner.filter(~F.col("callee").eqNullSafe(F.col("service"))).select("seq", "service"), "calls-inside")
        if not found:
            break
        lost.append(reached.groupBy("service").agg(F.count(F.lit(1)).alias("inside")))
    own = calls.filter(F.col("callee").isNotNull()).groupBy("callee").agg(
        F.count(F.lit(1)).alias("calls"), F.count_distinct("trace_id").alias("traces_hit")
    )
    all_traces = calls.select("trace_id").dropna().distinct().count()
    inside = own.select(F.col("callee").alias("service"), F.lit(0).cast("long").alias("inside"))
    for level in lost:
        inside = inside.unionByName(level)
    inside = inside.groupBy(F.col("service").alias("callee")).agg(F.sum("inside").alias("inside"))
    return own.join(inside, "callee").select(
        "callee", "calls", (F.col("calls") + F.col("inside")).alias("calls_lost"), "traces_hit",
        (F.col("traces_hit") / F.lit(all_traces or None).cast("double")).alias("traces_share"),
    )
