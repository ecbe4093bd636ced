"""Depth below root services, transitive dependencies and cycle groups.

All of these are breadth-first searches written as a DataFrame loop: each
level joins the frontier with the distinct edges, drops nodes already reached
(``left_anti``) and is written once to the shared folder, which cuts lineage
and gives the level's size from an observed count. Every scope (trace, span, view request) is searched in the same job;
Spark's driver only checks whether the new frontier is empty. Edges are distinct
per scope before the loop, so a busy trace costs its distinct edges, not its
calls. Cycles end the search because reached nodes never come back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize


def _step(frontier: DataFrame, edges: DataFrame, scope: list[str], node: str, src: str, dst: str, null_safe: bool) -> DataFrame:
    """Join the frontier to the edges leaving its nodes; columns are renamed so
    the two sides never share a name, whatever their lineage."""
    renamed = edges.select(*[F.col(s).alias(f"_e_{s}") for s in scope], F.col(src).alias("_e_src"), F.col(dst).alias("_e_dst"))
    cond = F.col(node).eqNullSafe(F.col("_e_src")) if null_safe else F.col(node) == F.col("_e_src")
    for s in scope:
        cond = cond & (F.col(s) == F.col(f"_e_{s}"))
    return frontier.join(renamed, cond)


def bfs_depths(callers: DataFrame, edges: DataFrame, scope: list[str]) -> DataFrame:
    """Fewest hops from a root, per scope.

    ``callers``: scope columns and ``node`` (every caller, a null one included).
    ``edges``: scope columns, ``src`` (may be null) and ``dst`` (never null).
    Roots are callers that are never a ``dst`` in their scope; a self-call
    stops a root. Returns scope, ``node`` and ``depth`` for every node reached
    from a root, roots at depth 0 (a null root included; callers drop it).
    """
    edges, _ = materialize(edges.select(*scope, "src", "dst").distinct(), "bfs-edges")
    targets = edges.select(*scope, F.col("dst").alias("node")).distinct()
    roots = callers.select(*scope, "node").distinct().join(
        targets, [*scope, "node"], "left_anti"
    )
    frontier, _ = materialize(roots, "bfs-level")
    levels = [frontier.withColumn("depth", F.lit(0))]
    depth = 0
    while True:
        step = (
            _step(frontier, edges, scope, "node", "src", "dst", null_safe=True)
            .select(*scope, F.col("_e_dst").alias("node"))
            .distinct()
        )
        reached = levels[0].select(*scope, "node")
        for lvl in levels[1:]:
            reached = reached.unionByName(lvl.select(*scope, "node"))
        fresh, found = materialize(step.join(reached, [*scope, "node"], "left_anti"), "bfs-level")
        if found == 0:
            break
        depth += 1
        levels.append(fresh.withColumn("depth", F.lit(depth)))
        frontier = fresh
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.withColumn("depth", F.col("depth").cast("int"))


def _scope_graph(calls: DataFrame, scope: list[str]) -> tuple[DataFrame, DataFrame]:
    """Callers (null included) and edges with a known callee, per scope."""
    scoped = calls
    for s in scope:
        scoped = scoped.filter(F.col(s).isNotNull())
    callers = scoped.select(*scope, F.col("service_name").alias("node"))
    edges = scoped.filter(F.col("callee").isNotNull()).select(
        *scope, F.col("service_name").alias("src"), F.col("callee").alias("dst")
    )
    return callers, edges


def service_depths(calls: DataFrame, scope: str | list[str]) -> DataFrame:
    """Per scope, each non-null service reached from a root, with its depth."""
    scope_cols = [scope] if isinstance(scope, str) else list(scope)
    callers, edges = _scope_graph(calls, scope_cols)
    return (
        bfs_depths(callers, edges, scope_cols)
        .filter(F.col("node").isNotNull())
        .select(*scope_cols, F.col("node").alias("service"), "depth")
    )


def call_graph_nodes(calls: DataFrame, scope: str | list[str], depths: DataFrame | None = None) -> DataFrame:
    """Per scope, every service of its calls with depth and reachability.

    Nodes are non-null callers and callees; a node no root reaches gets depth
    0 and ``reachable`` false.
    """
    scope_cols = [scope] if isinstance(scope, str) else list(scope)
    if depths is None:
        depths = service_depths(calls, scope_cols)
    scoped = calls
    for s in scope_cols:
        scoped = scoped.filter(F.col(s).isNotNull())
    nodes = (
        scoped.select(*scope_cols, F.explode(F.array("service_name", "callee")).alias("service"))
        .filter(F.col("service").isNotNull())
        .distinct()
    )
    return nodes.join(depths, [*scope_cols, "service"], "left").select(
        *scope_cols,
        "service",
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        F.col("depth").isNotNull().alias("reachable"),
    )


def global_service_depths(edges: DataFrame) -> DataFrame:
    """Depth of every dependency-graph node below the services nobody calls."""
    callers = edges.select(F.col("service_name").alias("node"))
    links = edges.select(F.col("service_name").alias("src"), F.col("callee").alias("dst"))
    depths = bfs_depths(callers, links, [])
    nodes = edges.select(F.explode(F.array("service_name", "callee")).alias("service")).distinct()
    return nodes.join(depths.withColumnRenamed("node", "service"), "service", "left").select(
        "service",
        F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        F.col("depth").isNotNull().alias("reachable"),
    )


def transitive_dependencies(edges: DataFrame) -> DataFrame:
    """Every (service, dependency) joined by a directed path, with the fewest hops.

    A breadth-first search from every service at once; a service is its own
    dependency only through a self-call or a cycle.
    """
    links, _ = materialize(
        edges.select(F.col("service_name").alias("src"), F.col("callee").alias("dst")).distinct(), "closure-edges"
    )
    frontier, _ = materialize(
        links.select(F.col("src").alias("service"), F.col("dst").alias("dependency")), "closure-level"
    )
    levels = [frontier.withColumn("hops", F.lit(1))]
    hops = 1
    while True:
        step = (
            _step(frontier, links, [], "dependency", "src", "dst", null_safe=False)
            .select("service", F.col("_e_dst").alias("dependency"))
            .distinct()
        )
        reached = levels[0].select("service", "dependency")
        for lvl in levels[1:]:
            reached = reached.unionByName(lvl.select("service", "dependency"))
        fresh, found = materialize(step.join(reached, ["service", "dependency"], "left_anti"), "closure-level")
        if found == 0:
            break
        hops += 1
        levels.append(fresh.withColumn("hops", F.lit(hops)))
        frontier = fresh
    out = levels[0]
    for lvl in levels[1:]:
        out = out.unionByName(lvl)
    return out.withColumn("hops", F.col("hops").cast("int"))


def dependency_cycles(edges: DataFrame, closure: DataFrame | None = None) -> DataFrame:
    """Strongly connected groups of two or more services, and self-calling services.

    Two services share a group when each reaches the other; the group is
    named after its smallest member.
    """
    if closure is None:
        closure = transitive_dependencies(edges)
    back = closure.select(F.col("service").alias("_b_service"), F.col("dependency").alias("_b_dependency"))
    mutual = closure.join(
        back, (F.col("service") == F.col("_b_dependency")) & (F.col("dependency") == F.col("_b_service"))
    ).select("service", F.col("dependency").alias("member"))
    selfs = edges.filter(F.col("service_name") == F.col("callee")).select(
        F.col("service_name").alias("service")
    ).distinct().withColumn("self_call", F.lit(True))
    groups = mutual.groupBy("service").agg(
        F.min("member").alias("_min"),
        F.count_distinct(F.when(F.col("member") != F.col("service"), F.col("member"))).alias("_others"),
    )
    return (
        groups.join(selfs, "service", "left")
        .select(
            "service",
            F.least(F.col("service"), F.col("_min")).alias("group_id"),
            (F.col("_others") + 1).cast("int").alias("size"),
            F.coalesce("self_call", F.lit(False)).alias("self_call"),
        )
    )
