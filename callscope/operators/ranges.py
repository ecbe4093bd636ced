"""Totals over many closed time ranges without a range join.

Joining every request to every call in its range grows with requests times
calls. Instead each time is mapped to an integer key, facts are summed per
aligned block of ``64**level`` keys for every level, and each range is cut into
the largest blocks that fit, fewer than 128 per level. A range total is then an
equi-join on (level, block) plus a sum: work grows with facts times levels and
requests times levels, never with their product.

Keys: a time of whole second ``s`` maps to ``2s``, a time inside second ``s``
to ``2s + 1``, both counted from the start of the year 1, the first that a
timestamp can hold. A closed range of whole epoch seconds ``[a, b]`` compared as
instants is then exactly the key range from ``a``'s key to ``b``'s.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.session import shuffle_tasks

# Bits of a key that one level adds, and levels 0..LEVELS: they cover all times up to the year 9999.
BITS, LEVELS = 6, 6
_FIRST_SECOND, _LAST_SECOND = -62_135_596_800, 253_402_300_799
# Parts into which the requests for one block are dealt when nothing but the time selects facts.
PARTS = 16


def _shr(value: Column, bits: Column) -> Column:
    return F.call_function("shiftright", value, bits)


def time_key(ts: Column | str) -> Column:
    """2 * whole seconds since the year 1, plus 1 when the time is not on a whole second."""
    ms = F.unix_millis(F.col(ts) if isinstance(ts, str) else ts)
    sec = F.floor(ms / 1000)
    return ((sec - _FIRST_SECOND) * 2 + F.when(ms % 1000 != 0, 1).otherwise(0)).cast("bigint")


def _run(first: Column, end: Column) -> Column:
    """The whole numbers from ``first`` up to, not including, ``end``."""
    return F.when(first < end, F.sequence(first, end - 1)).otherwise(F.array().cast("array<bigint>"))


def range_blocks(start_s: Column, end_s: Column) -> Column:
    """Array of (level, block) structs covering the closed range of whole epoch seconds.

    A null bound is open; start after end gives an empty array.
    """
    def key(bound: Column, open_end: int) -> Column:
        within = F.least(F.greatest(bound.cast("bigint"), F.lit(_FIRST_SECOND)), F.lit(_LAST_SECOND + 1))
        return (F.when(bound.isNull(), F.lit(open_end)).otherwise(within) - _FIRST_SECOND) * 2

    a, b = key(start_s, _FIRST_SECOND), key(end_s, _LAST_SECOND + 1)

    def lo(level: int) -> Column:
        return F.shiftright(a + ((1 << BITS * level) - 1), BITS * level)

    def hi(level: int) -> Column:
        return F.shiftright(b + 1, BITS * level)

    def of_level(level: int) -> Column:
        first, end = lo(level), hi(level)
        up, down = lo(level + 1) * (1 << BITS), hi(level + 1) * (1 << BITS)
        inner = up < down  # what larger blocks cover
        found = F.when(inner, F.concat(_run(first, up), _run(down, end))).otherwise(_run(first, end))
        return F.transform(found, lambda i: F.struct(F.lit(level).alias("level"), i.alias("block")))

    blocks = F.concat(*(of_level(level) for level in range(LEVELS + 1)))
    return F.when(a <= b, blocks).otherwise(F.array().cast("array<struct<level:int,block:bigint>>"))


def block_totals(
    facts: DataFrame,
    keys: list[str],
    ts: str,
    sums: dict[str, Column],
    merge: Callable[[str], Column] = F.sum,
    needed: DataFrame | None = None,
) -> DataFrame:
    """Sums per (keys, level, block), pre-combined per (keys, time key) first.

    ``needed`` names the blocks that anyone asks for, by any of the keys besides level and
    block; others are dropped before they are shuffled.
    """
    dealt = facts.withColumn("_key", time_key(ts)).repartition(shuffle_tasks(facts), *keys, "_key")
    per_key = dealt.groupBy(*keys, "_key").agg(
        *[expr.alias(name) for name, expr in sums.items()]
    )
    expanded = per_key.withColumn("level", F.explode(F.sequence(F.lit(0), F.lit(LEVELS)))).withColumn(
        "block", _shr(F.col("_key"), F.col("level") * BITS)
    )
    if needed is not None:
        expanded = expanded.join(needed, needed.columns, "left_semi")
    return expanded.groupBy(*keys, "level", "block").agg(*[merge(n).alias(n) for n in sums])


def range_totals(
    facts: DataFrame,
    requests: DataFrame,
    match: list[str],
    group: list[str],
    ts: str,
    sums: dict[str, Column],
    request_key: str = "request_id",
    start: str = "start_s",
    end: str = "end_s",
    merge: Callable[[str], Column] = F.sum,
) -> DataFrame:
    """Per request and ``group``: sums of facts whose time is in the request's range.

    ``match`` columns must be equal between request and fact (may be empty).
    Returns request key, ``group`` and the summed columns; only combinations
    with facts in range appear. ``merge`` combines what ``sums`` gives for parts of a
    range, ``F.bit_or`` for bitmaps.
    """
    cover = requests.select(
        request_key, *match, F.explode(range_blocks(F.col(start), F.col(end))).alias("_b")
    ).select(request_key, *match, F.col("_b.level").alias("level"), F.col("_b.block").alias("block"))
    needed = cover.select(*match, "level", "block").distinct()
    totals = block_totals(facts, match + group, ts, sums, merge, needed)
    # A long range's block meets every request for it, each with all groups: few bytes make many rows.
    parts = 1 if match else PARTS
    on, tasks = ["_part", *match, "level", "block"], shuffle_tasks(facts)
    cover = cover.withColumn("_part", F.pmod(F.xxhash64(request_key), F.lit(parts)).cast("int"))
    totals = totals.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    joined = cover.repartition(tasks, *on).join(totals.repartition(tasks, *on), on)
    return joined.groupBy(request_key, *match, *group).agg(*[merge(n).alias(n) for n in sums])
