"""Critical path of every trace: the chain of calls that bounds its latency.

The log has no parent-span column, so nesting is inferred: a call B -> C is a
child of a call A -> B in the same trace when it was logged after it and
started within A's interval [start, start + duration]. The path starts at
the latest-ending call made by one of the trace's root services (any call if
the trace has none) and repeatedly steps to the latest-ending child. Each
step joins one frontier call per trace with that trace's calls from the
callee service, so the work is the path length times those calls, never all
pairs of a trace's calls. ``seq`` grows along the path, so it always ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.operators.depth import service_depths
from callscope.session import materialize

_COLS = ["trace_id", "seq", "service_name", "callee", "event_code", "timestamp", "duration_ms"]


def critical_paths(calls: DataFrame) -> DataFrame:
    """Per trace, the critical path as ordered steps (1 = outermost call)."""
    timed, _ = materialize(
        calls.filter(
            F.col("trace_id").isNotNull() & F.col("timestamp").isNotNull() & F.col("duration_ms").isNotNull()
        )
        .select(*_COLS)
        .withColumn("_start", F.unix_millis("timestamp"))
        .withColumn("_end", F.col("_start") + F.col("duration_ms")),
        "path-calls",
    )
    roots = (
        service_depths(calls, "trace_id")
        .filter(F.col("depth") == 0)
        .select("trace_id", F.col("service").alias("service_name"), F.lit(True).alias("_root"))
    )
    flagged = timed.join(roots, ["trace_id", "service_name"], "left").withColumn(
        "_root", F.coalesce("_root", F.lit(False))
    )
    has_root = Window.partitionBy("trace_id")
    best = Window.partitionBy("trace_id").orderBy(
        F.col("_root").desc(), F.col("_end").desc(), F.col("_start"), F.col("seq")
    )
    first, _ = materialize(
        flagged.withColumn("_any_root", F.max("_root").over(has_root))
        .filter(F.col("_root") | ~F.col("_any_root"))
        .withColumn("_r", F.row_number().over(best))
        .filter(F.col("_r") == 1)
        .select(*timed.columns),
        "path-step",
    )
    steps = [first.withColumn("step", F.lit(1))]
    frontier = first
    n = 1
    while True:
        parent = frontier.select(
            "trace_id",
            F.col("callee").alias("_p_callee"),
            F.col("seq").alias("_p_seq"),
            F.col("_start").alias("_p_start"),
            F.col("_end").alias("_p_end"),
        )
        children = timed.join(
            parent,
            (timed["trace_id"] == parent["trace_id"])
            & (timed["service_name"] == parent["_p_callee"])
            & (timed["seq"] > parent["_p_seq"])
            & (timed["_start"] >= parent["_p_start"])
            & (timed["_start"] <= parent["_p_end"]),
        ).select(*[timed[c] for c in timed.columns])
        pick = Window.partitionBy("trace_id").orderBy(F.col("_end").desc(), F.col("seq"))
        nxt, found = materialize(
            children.withColumn("_r", F.row_number().over(pick)).filter(F.col("_r") == 1).drop("_r"),
            "path-step",
        )
        if found == 0:
            break
        n += 1
        steps.append(nxt.withColumn("step", F.lit(n)))
        frontier = nxt
    out = steps[0]
    for s in steps[1:]:
        out = out.unionByName(s)
    return out.select(
        "trace_id",
        F.col("step").cast("int"),
        "seq",
        "service_name",
        "callee",
        "event_code",
        F.col("timestamp").alias("start_time"),
        "duration_ms",
    )
