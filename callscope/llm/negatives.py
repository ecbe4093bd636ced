"""Hard negatives from Parquet blocks in Hilbert-curve order, chosen by their zone maps.

Vectors become whole numbers and are written in blocks that follow a Hilbert curve
through a random projection, so that near vectors share a block. A zone map holds each
dimension's smallest and largest value in a block. Interval arithmetic turns it into the
lowest and highest inner product that an anchor can have with any row of the block, and
an anchor reads only blocks where this range meets one of its score windows. For its
positives the window starts at the k-th best score in the anchor's own block; for the
negatives each positive gives a window below its own score.

The more vectors cluster, the fewer blocks an anchor reads; if they are spread evenly,
it reads all of them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.blocks import as_matrix
from callscope.session import materialize

BLOCK_ROWS = 16_384
#: Zone maps that one task compares with anchors at a time.
PAGE_BLOCKS = 1024
#: The Hilbert curve runs through this many projected dimensions, with this many bits each.
CURVE_DIMENSIONS, CURVE_BITS = 8, 7
LONG = np.iinfo(np.int64)
Answer = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def hilbert_position(cells: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of each row of whole coordinates below ``2**bits``.

    Follows Skilling (2004), "Programming the Hilbert curve": undo the excess rotations
    from the highest bit down, then Gray encode, then interleave the bits.
    """
    x = cells.T.astype(np.int64)
    for low in ((1 << b) - 1 for b in range(bits - 1, 0, -1)):
        for axis in x:
            upper = (axis & (low + 1)) > 0
            swap = np.where(upper, 0, (x[0] ^ axis) & low)
            x[0] ^= np.where(upper, low, swap)
            axis ^= swap
    x = np.bitwise_xor.accumulate(x)
    turn = np.zeros_like(x[0])
    for b in range(bits - 1, 0, -1):
        turn ^= np.where(x[-1] >> b & 1, (1 << b) - 1, 0)
    out = np.zeros_like(x[0])
    for b in range(bits - 1, -1, -1):
        for axis in x ^ turn:
            out = out << 1 | (axis >> b & 1)
    return out


def exact_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Inner products of whole-number vectors, one row per anchor; those beyond 64 bits count as the limit."""
    if np.abs(rows).max(initial=0) * np.abs(anchors).max(initial=0) * max(1, rows.shape[1]) < 2.0**53:
        return (anchors @ rows.T).astype(np.int64)
    whole = np.frompyfunc(int, 1, 1)
    return np.clip(whole(anchors) @ whole(rows).T, LONG.min + 1, LONG.max).astype(np.int64)


def product_range(low: np.ndarray, high: np.ndarray, anchors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest and highest inner product of each anchor with any vector between ``low`` and ``high``."""
    up, down = np.maximum(anchors, 0), np.minimum(anchors, 0)
    least, most = up @ low.T + down @ high.T, up @ high.T + down @ low.T
    slack = 1e-12 * (np.abs(anchors) @ np.maximum(np.abs(low), np.abs(high)).T)
    return least - slack, most + slack


def labelled_vectors(embeddings: DataFrame, scale: float) -> DataFrame:
    """vec_id, label and ``floor(scale * x)`` of every component, as doubles, of the rows that take part."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.col("embedding").cast("array<double>").alias("vector"),
    ).dropna()
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    one = rows.filter(fine).groupBy("vec_id").agg(F.min(F.struct("vector", "label")).alias("row"))
    whole = F.transform("row.vector", lambda x: F.rint(F.lit(scale) * x - F.pmod(F.lit(scale) * x, F.lit(1.0))))
    return one.select("vec_id", "row.label", whole.alias("vector"))


def curve_blocks(vectors: DataFrame, rows: int, width: int, block_rows: int, seed: int) -> DataFrame:
    """Write ``vectors`` in Hilbert-curve order, with the number of the block that each row is in."""
    axes = np.random.default_rng(seed).standard_normal((width, CURVE_DIMENSIONS))
    longest = vectors.agg(F.max(F.aggregate("vector", F.lit(0.0), lambda a, x: F.greatest(a, F.abs(x))))).first()[0] or 1.0

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch.column("vector"), width) / longest
            size = np.sqrt((points**2).sum(axis=1, keepdims=True))
            # Coordinates of a direction have unit variance; four of them to either side fill the grid.
            cells = np.floor((points @ axes / np.where(size > 0, size, 1) / 8 + 0.5) * (1 << CURVE_BITS))
            at = hilbert_position(cells.clip(0, (1 << CURVE_BITS) - 1), CURVE_BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(at)], [*batch.schema.names, "at"])

    placed = vectors.mapInArrow(place, vectors.withColumn("at", F.lit(0).cast("long")).schema)
    placed, _ = materialize(placed, "curve-places")
    dealt = placed.repartitionByRange(max(1, -(-rows // block_rows)), "at", "vec_id").withColumn("block", F.spark_partition_id())
    return materialize(dealt.drop("at"), "curve-blocks")[0]


def zone_maps(blocks: DataFrame, width: int) -> DataFrame:
    """block, and per dimension the smallest and largest value, for each run of a block's rows."""

    def zones(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            block, matrix = batch.column("block").to_numpy(), as_matrix(batch.column("vector"), width)
            order = np.argsort(block, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1) if len(block) else []:
                ends = [pa.array([x.tolist()], pa.list_(pa.float64())) for x in (matrix[rows].min(axis=0), matrix[rows].max(axis=0))]
                yield pa.RecordBatch.from_arrays([pa.array(block[rows[:1]], pa.int32()), *ends], ["block", "low", "high"])

    return blocks.select("block", "vector").mapInArrow(zones, "block int, low array<double>, high array<double>")


def meet(members: DataFrame, asking: DataFrame, place: str, places: int, ready: Callable[[pa.Table], Answer], result: str) -> DataFrame:
    """Bring the rows of ``asking`` to the ``members`` of the same place, numbered in column ``place``.

    In each task a place's members come first and make an answer; the rows that ask
    follow as a stream, so that a task holds one place's members and one batch.
    """
    rows = members.withColumn("asks", F.lit(False)).unionByName(asking.withColumn("asks", F.lit(True)), allowMissingColumns=True)
    dealt = rows.repartitionById(places, F.col(place).cast("int")).sortWithinPartitions(place, "asks")

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, answer = None, [], None
        for batch in batches:
            at, asks = batch.column(place).to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(at) != 0) | (asks[1:] != asks[:-1])) + 1), len(at)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if at[a] != current:
                    current, parts, answer = at[a], [], None
                if not asks[a]:
                    parts.append(batch.slice(a, b - a))
                elif parts:
                    answer = answer or ready(pa.Table.from_batches(parts))
                    for c in range(a, b, 256):
                        yield from answer(batch.slice(c, min(256, b - c)))

    return dealt.mapInArrow(work, result)


def _matrix(rows: pa.Table | pa.RecordBatch, column: str, width: int) -> np.ndarray:
    values = rows.column(column)
    return as_matrix(values.combine_chunks() if isinstance(values, pa.ChunkedArray) else pa.concat_arrays([values]), width)


def choose_blocks(zones: DataFrame, anchors: DataFrame, blocks: int, width: int) -> DataFrame:
    """The anchors once for each block whose scores can fall in one of their windows (arrays lows and highs)."""
    pages = -(-blocks // PAGE_BLOCKS)
    asking, names = anchors.withColumn("page", F.explode(F.sequence(F.lit(0), F.lit(pages - 1)))), anchors.columns

    def ready(members: pa.Table) -> Answer:
        block = members.column("block").to_numpy()
        low, high = _matrix(members, "low", width), _matrix(members, "high", width)

        def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            least, most = product_range(low, high, _matrix(batch, "vector", width))
            lows, highs = batch.column("lows").to_pylist(), batch.column("highs").to_pylist()
            reads = [
                np.unique(block[np.any([(most[k] >= a) & (least[k] <= b) for a, b in zip(lows[k], highs[k])], axis=0)]) if lows[k] else block[:0]
                for k in range(len(batch))
            ]
            row = pa.array(np.repeat(np.arange(len(batch)), [len(r) for r in reads]))
            kept = [batch.column(c).take(row) for c in names]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(np.concatenate(reads), pa.int32())], [*names, "block"])

        return answer

    result = anchors.withColumn("block", F.lit(0)).schema
    return meet(zones.withColumn("page", F.floor(F.col("block") / PAGE_BLOCKS).cast("int")), asking, "page", pages, ready, result)


def search_windows(blocks: DataFrame, asking: DataFrame, count: int, width: int, k: int, same: bool) -> DataFrame:
    """anchor_id, window, rank, vec_id, score: the ``k`` highest scores in each window of each anchor.

    Only rows of the anchor's own label count if ``same``, else only those of other labels.
    ``asking`` names a block in each row.
    """
    names = ["anchor_id", "window", "vec_id", "score"]

    def ready(members: pa.Table) -> Answer:
        order = np.argsort(members.column("vec_id").to_numpy())
        ids, labels = members.column("vec_id").to_numpy()[order], members.column("label").to_numpy()[order]
        matrix = _matrix(members, "vector", width)[order]

        def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            found = []
            scores = exact_products(matrix, _matrix(batch, "vector", width))
            anchors, own = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            lows, highs = batch.column("lows").to_pylist(), batch.column("highs").to_pylist()
            for n, anchor in enumerate(anchors):
                rows = np.flatnonzero(((labels == own[n]) == same) & (ids != anchor))
                rows = rows[np.argsort(-scores[n, rows], kind="stable")]
                falling = -scores[n, rows]
                for window, (low, high) in enumerate(zip(lows[n], highs[n])):
                    first, end = np.searchsorted(falling, -high), np.searchsorted(falling, -low, side="right")
                    best = rows[first : min(end, first + k)]
                    found.append((np.full(len(best), anchor), np.full(len(best), window), ids[best], scores[n, best]))
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in zip(*found)], names)

        return answer

    answers = meet(blocks, asking, "block", count, ready, "anchor_id long, window long, vec_id long, score long")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.col("score").desc(), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(
    embeddings: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10, scale: float = 256.0,
    least: float = 0.3, most: float = 0.9, block_rows: int = BLOCK_ROWS, seed: int = 7,
) -> DataFrame:
    """Rows of other labels that an anchor scores almost as high as its positives.

    ``embeddings`` has vec_id, label and embedding; ``anchors`` is a condition on vec_id.
    A component x counts as ``floor(scale * x)``, and a row's score is its inner product
    with the anchor. An anchor's positives are its ``positives`` best other rows of its
    label. For each of them come the ``negatives`` best rows of other labels that score
    from ``least`` to ``most`` times as much as the positive: anchor_id, positive_id, rank,
    negative_id, positive_score, negative_score. Ties go to the smaller vec_id, and the
    result is exact. A positive with a negative score has no negatives.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take
    no part. A repeated vec_id counts once, with the smallest of its vectors. Vectors of
    different lengths compare as if the shorter one ended in zeros.
    """
    vectors, rows = materialize(labelled_vectors(embeddings, scale), "labelled-vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = curve_blocks(vectors, rows, width, block_rows, seed)
    count = (blocks.agg(F.max("block")).first()[0] or 0) + 1
    zones, _ = materialize(zone_maps(blocks, width), "zone-maps")

    def window(low: Column, high: Column) -> list[Column]:
        return [F.array(low.cast("long")).alias("lows"), F.array(high.cast("long")).alias("highs")]

    asked = blocks.filter(anchors)
    everything = window(F.lit(int(LONG.min) + 1), F.lit(int(LONG.max)))
    near = search_windows(blocks, asked.select("*", *everything), count, width, positives, same=True)
    bars = near.filter(F.col("rank") == positives).select(F.col("anchor_id").alias("vec_id"), F.col("score").alias("bar"))
    asked, _ = materialize(asked.drop("block").join(bars, "vec_id", "left"), "anchors")
    open_ones = asked.select("vec_id", "label", "vector", *window(F.coalesce("bar", F.lit(int(LONG.min) + 1)), F.lit(int(LONG.max))))
    found = search_windows(blocks, choose_blocks(zones, open_ones, count, width), count, width, positives, same=True)
    found, _ = materialize(found.select("anchor_id", "rank", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score")), "positives")

    share = F.col("positive_score").cast("decimal(20,0)")
    ends = F.struct("rank", F.ceil(share * F.lit(str(least)).cast("decimal(9,6)")).cast("long").alias("low"), F.floor(share * F.lit(str(most)).cast("decimal(9,6)")).cast("long").alias("high"))
    windows = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(ends)).alias("ends"))
    asking = asked.join(windows, "vec_id").select("vec_id", "label", "vector", F.col("ends.low").alias("lows"), F.col("ends.high").alias("highs"))
    mined = search_windows(blocks, choose_blocks(zones, asking, count, width), count, width, negatives, same=False)
    mined = mined.withColumns({"place": F.col("rank"), "of": F.col("window") + 1}).drop("rank")
    return mined.join(found.withColumnRenamed("rank", "of"), ["anchor_id", "of"]).select(
        "anchor_id", "positive_id", F.col("place").alias("rank"), F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
