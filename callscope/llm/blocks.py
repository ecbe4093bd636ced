"""Search a table of vectors in blocks: every block answers a stream of queries.

Vectors are dealt evenly into blocks of bounded size. In each task a block's vectors
come first and build its index; the queries follow as a stream, so that a task holds
one block and one batch of queries, however many there are. The best answers of all
blocks are then merged for each query.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.session import materialize

BLOCK_ROWS = 16_384
#: Builds an index from (ids, matrix); the index answers (ids, matrix) with (positions, ids, scores).
Index = Callable[[np.ndarray, np.ndarray], Callable[[np.ndarray, np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]]


def usable_vectors(embeddings: DataFrame, zero: bool) -> DataFrame:
    """vec_id and vector, as doubles, of the rows that take part in a search.

    Left out are rows with a null vec_id, a null vector, or a null or non-finite
    component, and all-zero vectors unless ``zero``. Rows that repeat a vec_id count
    once, with the smallest of its vectors. An empty vector counts as all zero.
    """
    rows = embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    fine = F.forall("vector", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    some = F.lit(True) if zero else F.exists("vector", lambda x: x != 0)
    return rows.dropna().filter(fine).filter(some).groupBy("vec_id").agg(F.min("vector").alias("vector"))


def as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Vectors as rows of ``width`` numbers; shorter ones end in zeros."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(vectors), width))
    out[np.arange(width) < lengths[:, None]] = vectors.flatten().to_numpy()
    return out


def search_blocks(vectors: DataFrame, queries: Column, index: Index, k: int, most_first: bool, kind: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` best answers of every row of ``vectors`` that meets ``queries``, among all other rows.

    Returns query_id, rank from 1, vec_id and score (of type ``kind``), best score first
    and ties by vec_id. A query without other rows has no answers.
    """
    vectors, rows = materialize(vectors, "vectors")
    width = vectors.agg(F.max(F.size("vector"))).first()[0] or 0
    blocks = max(1, -(-rows // block_rows))
    members = vectors.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), F.lit(False).alias("asks"), "vec_id", "vector")
    asked = vectors.filter(queries).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), F.lit(True).alias("asks"), "vec_id", "vector")
    dealt = members.unionByName(asked).repartition(blocks, "block").sortWithinPartitions("block", "asks")
    types = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.int64() if kind == "long" else pa.float64())])

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, ready = None, [], None
        for batch in batches:
            block, asks = batch.column(0).to_numpy(), batch.column(1).to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero((np.diff(block) != 0) | (asks[1:] != asks[:-1])) + 1), len(block)]
            for a, b in zip(cuts[:-1], cuts[1:]):
                if a == b:
                    continue
                if block[a] != current:
                    current, parts, ready = block[a], [], None
                ids, matrix = batch.column(2)[a:b].to_numpy(), as_matrix(pa.concat_arrays([batch.column(3)[a:b]]), width)
                if not asks[a]:
                    parts.append((ids, matrix))
                    continue
                if not parts:
                    continue
                ready = ready or index(np.concatenate([p[0] for p in parts]), np.concatenate([p[1] for p in parts]))
                for c in range(0, b - a, 1024):
                    position, found, scores = ready(ids[c : c + 1024], matrix[c : c + 1024])
                    yield pa.RecordBatch.from_arrays([pa.array(ids[c : c + 1024][position]), pa.array(found), pa.array(scores)], schema=types)

    answers = dealt.mapInArrow(answer, f"query_id long, vec_id long, score {kind}")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc() if most_first else F.col("score").asc(), "vec_id")
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
