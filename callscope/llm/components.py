"""Connected components of a large graph by passing on the smallest id."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.session import materialize


def _least(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("to").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """node and component (its smallest node) for every node of the edges (a, b).

    Rounds alternate two steps: the larger neighbours of every node move to the
    smallest node it can see, then the smaller ones do. Links end as stars around the
    smallest node of each component, after a number of rounds that grows with the
    logarithm of the size. Each step is written to the shared folder. An edge from a
    node to itself only names the node.
    """
    pairs = edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
    links, _ = materialize(pairs.filter("node <> to").distinct(), "links")
    seen = None
    while True:
        mark = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(node, to))")).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = _least(both).select(F.col("node").alias("to"), F.least("node", "least").alias("least"))
        links = links.join(least, "to").select("node", F.col("least").alias("to")).distinct()
        links, _ = materialize(links, "links")
        least = _least(links)
        moved = links.join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        links = moved.unionByName(least.select("node", F.col("least").alias("to"))).filter("node <> to").distinct()
        links, _ = materialize(links, "links")
    alone = edges.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(links, "node", "left")
    return alone.select("node", F.coalesce("to", "node").alias("component"))
