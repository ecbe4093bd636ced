"""Mix sources to target weights by hash thresholds, without sorting documents.

Every document has a fixed 63-bit hash. A source that should give ``target`` words
gives each document ``floor(target / source_size)`` times, and once more those whose
hash lies below the source's threshold. The threshold comes from histograms: words
are summed by source and leading hash bits, the bucket in which the budget runs out
is found, and only that bucket is split further by the next bits. Everything is
built from DataFrame functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.batches import unused_name
from callscope.llm.totals import totals_before
from callscope.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (5.0, 2.0, 1.0)
#: Leading hash bits that each histogram splits by; the last one compares what is left of the hash.
LEVELS = (12, 12, 39)


def word_count(text: Column) -> Column:
    """Runs of characters other than blanks, tabs and line breaks; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0) -> DataFrame:
    """Words that each source should give, from one row (source, source_size) per source.

    Sources in code-point order, null last, take ``weights`` in turn and split
    ``share`` times all words by weight. No source gives more than ``most`` times
    its size; what it can't give goes to the others by weight. The final split is
    ``min(most * size, level * weight)`` for one common level, found by walking
    the sources in the order in which they reach their limit.
    """
    cycle = F.array(*map(F.lit, weights))
    ranked = totals_before(
        sizes.withColumn("one", F.lit(1)), [F.col("source").asc_nulls_last()], {"rank": "one"}, "mix-order"
    )
    limits = ranked.withColumns({
        "weight": F.element_at(cycle, (F.col("rank") % len(weights) + 1).cast("int")),
        "limit": most * F.col("source_size"),
    })
    limits = limits.withColumn("full_at", F.col("limit") / F.col("weight"))
    walked = totals_before(
        limits, [F.col("full_at"), F.col("rank")], {"limit_before": "limit", "weight_before": "weight"}, "mix-limits"
    )
    sums = sizes.agg(F.sum("source_size").alias("words")).crossJoin(limits.agg(F.sum("weight").alias("weights")))
    level = (share * F.col("words") - F.col("limit_before")) / (F.col("weights") - F.col("weight_before"))
    open_ones = walked.crossJoin(F.broadcast(sums)).withColumn("level", level).filter(F.col("full_at") > F.col("level"))
    common = open_ones.agg(F.min_by("level", F.struct("full_at", "rank")).alias("level"))
    target = F.least(F.col("limit"), F.coalesce(F.col("level") * F.col("weight"), F.col("limit")))
    return limits.crossJoin(F.broadcast(common)).select("source", "source_size", target.alias("target"))


def _thresholds(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Per source: whole rounds, and the largest hash that is taken once more (-1: none)."""
    rounds = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = targets.withColumn("rounds", rounds.cast("long"))
    plan = plan.withColumn("left", F.col("target") - F.col("rounds") * F.col("source_size")).withColumn("prefix", F.lit(0).cast("long"))
    part, shift = rows, 63
    for bits in LEVELS:
        shift -= bits
        sums = part.groupBy("source", F.shiftright("hash", shift).alias("bucket")).agg(F.sum("size").alias("words"))
        inside = Window.partitionBy("source").orderBy("bucket")
        sums = sums.withColumn("upto", F.sum("words").over(inside)).withColumnRenamed("source", "of")
        boundary = plan.join(sums, F.col("source").eqNullSafe(F.col("of")) & (F.col("upto") >= F.col("left")) & (F.col("left") > 0))
        found = boundary.groupBy("source").agg(F.min(F.struct("bucket", "upto", "words")).alias("b"))
        found = found.select(F.col("source").alias("of"), "b.*")
        plan = plan.join(found, F.col("source").eqNullSafe(F.col("of")), "left")
        over = F.col("upto") - F.col("left")
        under = F.col("left") - (F.col("upto") - F.col("words"))
        plan = plan.select(
            "source", "source_size", "target", "rounds",
            F.when(F.col("bucket").isNull(), 0.0).otherwise(under).alias("left"),
            F.coalesce(F.when(F.lit(shift > 0) | (over <= under), F.col("bucket")).otherwise(F.col("bucket") - 1), F.lit(-1)).alias("prefix"),
        )
        plan, _ = materialize(plan, "mix-thresholds")
        if shift:
            near = plan.filter("prefix >= 0").select(F.col("source").alias("of"), "prefix")
            part = rows.join(near, F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("hash", shift) == F.col("prefix")), "left_semi")
    return plan


def _hash(seed: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1)


def _planned(documents: DataFrame, weights: tuple[float, ...], share: float, most: float, seed: int) -> tuple[DataFrame, DataFrame]:
    """The documents' sizes and hashes, and each source's threshold."""
    rows = documents.select("doc_id", "source", word_count(F.col("text")).alias("size"), _hash(seed).alias("hash"))
    rows, _ = materialize(rows, "mix-sizes")
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    return rows, _thresholds(rows, source_targets(sizes, weights, share, most)).withColumnRenamed("source", "of")


def _times() -> Column:
    return F.col("rounds") + (F.col("hash") <= F.col("prefix")).cast("long")


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 11
) -> DataFrame:
    """Return each document's size, its source's size and target, and the words taken from it.

    Columns: doc_id, source, size, source_size, target, taken. ``taken`` is a whole
    multiple of ``size``, at most ``ceil(most)`` times. A source ends within half a
    document of its target. Null and empty texts have size 0 and give nothing; a null
    source is a source of its own. Rows that repeat both doc_id and text share a hash
    and are taken or left together. The result depends on the rows alone, not on
    their order or partitions. An empty table gives an empty result.
    """
    rows, plan = _planned(documents, weights, share, most, seed)
    return rows.join(plan, F.col("source").eqNullSafe(F.col("of"))).select(
        "doc_id", "source", "size", "source_size", "target", (_times() * F.col("size")).alias("taken")
    )


def mixed_documents(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, share: float = 1.5, most: float = 2.0, seed: int = 11, copy: str | None = None
) -> DataFrame:
    """The rows of ``documents`` as often as :func:`mix_sources` takes them.

    ``copy`` names a column to add that numbers the copies of a row from 1; one that has
    this name already is replaced.
    """
    _, plan = _planned(documents, weights, share, most, seed)
    of, rule, times, place = (unused_name(documents, name) for name in ("of", "rule", "times", copy or "copy"))
    plan = plan.select(F.col("of").alias(of), F.struct("rounds", "prefix").alias(rule))
    taken = F.col(f"{rule}.rounds") + (_hash(seed) <= F.col(f"{rule}.prefix")).cast("long")
    chosen = documents.join(plan, documents["source"].eqNullSafe(F.col(of))).withColumn(times, taken.cast("int"))
    numbered = chosen.filter(F.col(times) > 0).withColumn(place, F.explode(F.sequence(F.lit(1), F.col(times))))
    kept = [c for c in documents.columns if c != copy]
    return numbered.select(*kept, *([F.col(place).alias(copy)] if copy else []))
