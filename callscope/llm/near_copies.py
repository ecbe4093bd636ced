"""Join documents whose word shingles overlap, by a MinHash forest and exact verification.

1. Equal word sequences are one text. Each text has its 5-word shingles and a
   signature of minimum hashes.
2. A forest of prefix trees proposes pairs. Each tree files texts under a string of
   signature values. The prefix that texts must share is as long as the target recall
   allows, and all texts that share one are compared, however many they are.
3. Pairs whose signatures agree too little are dropped, and the rest are gathered
   into clusters.
4. Every cluster is verified exactly, all texts against all, in blocks of bounded size.
   A task returns one row per text with its number of links, not the pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.batches import unused_name
from callscope.llm.components import connected_components
from callscope.llm.pieces import scramble
from callscope.session import materialize

WORDS, VALUES, TREES, PREFIX = 5, 128, 24, 8
#: Texts of a cluster that are compared in one task; larger clusters are split into pairs of parts.
PART = 512
#: Texts that share a prefix and are compared in one task; more are dealt out in pairs of parts.
CROWD = 512
#: Word hashes that a worker keeps; it starts afresh beyond that.
KEPT = 400_000
STEP = np.uint64(0x9E3779B97F4A7C15)

_words: dict[str, int] = {}


def shingles(text: str | None, size: int = WORDS) -> tuple[int, np.ndarray]:
    """A hash of the text's words in order, and the distinct hashes of each ``size`` in a row.

    Words stand between white space. A shorter text is one shingle; a text without words has none.
    """
    words = (text or "").split()
    if not words:
        return 0, np.empty(0, dtype=np.uint64)
    if len(_words) > KEPT:
        _words.clear()
    for w in set(words).difference(_words):
        _words[w] = xxhash.xxh64_intdigest(w)
    with np.errstate(over="ignore"):
        each = np.fromiter(map(_words.__getitem__, words), np.uint64, len(words))
        whole = int(scramble(scramble(each + np.arange(len(each), dtype=np.uint64) * STEP).sum(keepdims=True))[0])
        size = min(size, len(each))
        row = np.zeros(len(each) - size + 1, dtype=np.uint64)
        for k in range(size):
            row = scramble(row * STEP + each[k : len(each) - size + k + 1]) if k == size - 1 else row * STEP + each[k : len(each) - size + k + 1]
    return whole, np.unique(row)


def _factors(seed: int = 3) -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(seed)
    return random.integers(1, 2**32, VALUES, dtype=np.uint32) | np.uint32(1), random.integers(0, 2**32, VALUES, dtype=np.uint32)


def signature(found: np.ndarray, factors: tuple[np.ndarray, np.ndarray]) -> np.ndarray:
    """The low 16 bits of the smallest of all shingle hashes under each of many hash functions."""
    low, high, least = (found & np.uint64(0xFFFFFFFF)).astype(np.uint32), (found >> np.uint64(32)).astype(np.uint32), None
    for a in range(0, len(found), 1024):
        part = (low[a : a + 1024, None] * factors[0] + (high[a : a + 1024, None] ^ factors[1])).min(axis=0)
        least = part if least is None else np.minimum(least, part)
    return (least ^ (least >> np.uint32(16))).astype("<u2")


def tree_values(seed: int = 4) -> np.ndarray:
    """Which signature values each tree's strings consist of; no two trees begin with the same ones."""
    order = np.random.default_rng(seed).permutation(VALUES)
    first = order[: TREES * (VALUES // TREES)].reshape(TREES, -1)
    return np.stack([np.r_[own, np.roll(order, -k * 7)[~np.isin(np.roll(order, -k * 7), own)]][:PREFIX] for k, own in enumerate(first)])


def shortest_prefix(similarity: float, recall: float) -> int:
    """The longest prefix at which a pair of this similarity still meets in some tree with probability ``recall``."""
    length = PREFIX
    while length > 1 and 1 - (1 - similarity**length) ** TREES < recall:
        length -= 1
    return length


def _sketch(documents: DataFrame) -> DataFrame:
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        factors = _factors()
        for batch in batches:
            nodes, values = [], []
            for text in batch.column(2).to_pylist():
                whole, found = shingles(text)
                nodes.append(whole)
                values.append(signature(found, factors).tobytes() if len(found) else None)
            node = np.array(nodes, dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(node), pa.array(values, pa.binary())], ["doc_id", "text_hash", "node", "signature"])

    return rows.mapInArrow(sketch, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, text_hash long, node long, signature binary")


def connecting_pairs(block: np.ndarray, signatures: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows that connect all rows of a block whose signatures agree in at least the share ``least``.

    Rows of a block stand together. Each is compared with all others of its block, except
    those that the pairs found so far connect it to.
    """
    ends = np.searchsorted(block, block, side="right")
    root = at = np.arange(len(block))
    found = [at[:0]], [at[:0]]
    apart = 1
    while len(at := at[at + apart < ends[at]]):
        new = at[root[at] != root[at + apart]]
        parts = [new[k : k + 4096] for k in range(0, len(new), 4096)]
        near = np.concatenate([at[:0], *(p[np.count_nonzero(signatures[p] == signatures[p + apart], axis=1) >= least * VALUES] for p in parts)])
        if len(near):
            found[0].append(near)
            found[1].append(near + apart)
            ones, others = root[near], root[near + apart]
            root = root.copy()
            np.minimum.at(root, np.maximum(ones, others), np.minimum(ones, others))
            while (root[root] != root).any():
                root = root[root]
        apart += 1
    return np.concatenate(found[0]), np.concatenate(found[1])


def _forest_pairs(texts: DataFrame, prefix: int, least: float) -> DataFrame:
    """Pairs that connect all texts which share ``prefix`` values in a tree and agree in the share ``least`` of all values."""

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chosen = tree_values()[:, :prefix]
        for batch in batches:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), dtype="<u2").reshape(-1, VALUES)
            for tree, own in enumerate(chosen):
                key = np.full(len(values), tree, dtype=np.uint64)
                for k in own:
                    key = scramble(key * STEP + values[:, k])
                yield pa.RecordBatch.from_arrays([pa.array(key.view(np.int64)), batch.column(0)], ["prefix", "node"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, VALUES), "<u2")

        def pairs(rows: list[np.ndarray]) -> pa.RecordBatch:
            one, other = connecting_pairs(rows[0], rows[2], least)
            return pa.RecordBatch.from_arrays([pa.array(rows[1][one]), pa.array(rows[1][other])], ["a", "b"])

        for batch in batches:
            signatures = np.frombuffer(b"".join(batch.column(2).to_pylist()), dtype="<u2").reshape(-1, VALUES)
            rows = [np.concatenate(x) for x in zip(held, (batch.column(0).to_numpy(), batch.column(1).to_numpy(), signatures))]
            whole = int(np.searchsorted(rows[0], rows[0][-1])) if len(rows[0]) else 0  # the last block may go on
            yield pairs([x[:whole] for x in rows])
            held = [x[whole:] for x in rows]
        yield pairs(held)

    spread = texts.select("node", "signature").mapInArrow(prefixes, "prefix long, node long")
    crowds = spread.groupBy("prefix").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    crowds = crowds.select("prefix", F.ceil(F.col("n") / CROWD).cast("int").alias("parts"))
    dealt = spread.join(crowds, "prefix").withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("parts = 1 or part <> other")
    block = F.xxhash64("prefix", F.least("part", "other"), F.greatest("part", "other")).alias("block")
    signed = dealt.select(block, "node").join(texts.select("node", "signature"), "node").select("block", "node", "signature")
    pairs = signed.repartition("block").sortWithinPartitions("block").mapInArrow(compare, "a long, b long")
    return pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def linked(sets: list[np.ndarray], similarity: float) -> np.ndarray:
    """Which pairs of shingle sets have a Jaccard similarity of at least ``similarity``, as a matrix.

    Shingles that the same sets share count as one with their number as weight.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.float64)
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    order = np.argsort(np.concatenate(sets), kind="stable")
    values, owner = np.concatenate(sets)[order], owner[order]
    starts = np.flatnonzero(np.r_[True, values[1:] != values[:-1]])
    lengths = np.diff(np.r_[starts, len(values)])
    marks = np.random.default_rng(1).integers(0, 2**63, len(sets), dtype=np.uint64)
    with np.errstate(over="ignore"):
        patterns = np.add.reduceat(marks[owner], starts)
    starts, lengths, patterns = starts[lengths > 1], lengths[lengths > 1], patterns[lengths > 1]
    _, first, weights = np.unique(patterns, return_index=True, return_counts=True)
    common = np.zeros((len(sets), len(sets)))
    for a in range(0, len(first), 4096):
        part = first[a : a + 4096]
        column = np.repeat(np.arange(len(part)), lengths[part])
        place = np.arange(len(column)) - np.repeat(np.cumsum(lengths[part]) - lengths[part], lengths[part])
        has = np.zeros((len(sets), len(part)), dtype=np.float32)
        has[owner[starts[part][column] + place], column] = 1
        common += (has * weights[a : a + 4096].astype(np.float32)) @ has.T
    return common >= similarity * (sizes[:, None] + sizes - common) - 1e-6


def _verified(clusters: DataFrame, texts: DataFrame, documents: DataFrame, similarity: float) -> DataFrame:
    """node, links and root, the smallest node it is connected to, for each part of a cluster that a text is compared with."""
    sizes = clusters.groupBy("component").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias("parts"))
    dealt = clusters.join(sizes, "component").join(texts.select("node", "doc_id", "text_hash"), "node")
    part = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    dealt = dealt.withColumn("part", part).withColumnRenamed("doc_id", "of")
    wanted = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    found = wanted.join(dealt, ["text_hash"]).filter(F.col("doc_id").eqNullSafe(F.col("of")))
    found = found.select("node", "component", "part", "parts", "text")

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = [shingles(t)[1].tobytes() for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([*batch.columns[:4], pa.array(data, pa.binary())], ["node", "component", "part", "parts", "found"])

    def compare(group: pa.Table) -> pa.Table:
        rows = group.sort_by("node")
        node, part = rows.column("node").to_numpy(), rows.column("part").to_numpy()
        keep = np.r_[True, node[1:] != node[:-1]]  # rows that repeat a document
        data = rows.column("found").to_pylist()
        node, part, data = node[keep], part[keep], [np.frombuffer(d, dtype=np.uint64) for d, k in zip(data, keep) if k]
        link = linked(data, similarity)
        np.fill_diagonal(link, False)
        if part.min() != part.max():
            link &= part[:, None] != part
        root = np.arange(len(node))
        while True:
            least = np.minimum(root, np.where(link, root, len(node)).min(axis=1))
            least = least[least]
            if (least == root).all():
                break
            root = least
        return pa.table({"node": node, "links": link.sum(axis=1).astype(np.int64), "root": node[root]})

    other = F.explode(F.sequence(F.lit(0), F.col("parts") - 1)).alias("other")
    spread = found.mapInArrow(sets, "node long, component long, part int, parts int, found binary").select("node", "component", "part", "found", other)
    spread = spread.select("node", "component", "part", "found", F.least("part", "other").alias("i"), F.greatest("part", "other").alias("j"))
    return spread.groupBy("component", "i", "j").applyInArrow(compare, "node long, links long, root long")


def join_near_copies(documents: DataFrame, similarity: float = 0.8, recall: float = 0.9999, slack: float = 0.16) -> DataFrame:
    """One row per row of ``documents``: doc_id, text_hash, class_id, n_links and n_copies.

    Documents are linked when the Jaccard similarity of their 5-word shingles is at
    least ``similarity``; a class holds all that links connect, and class_id is its
    smallest doc_id. n_links counts the other texts a document is linked to and
    n_copies the rows with the same words in the same order, itself included. Null,
    empty and blank texts have no words and are copies of each other. A text of fewer
    than five words is one shingle. text_hash, Spark's xxhash64 of the text, tells
    apart rows that repeat a doc_id with other texts. ``slack`` is how far the estimate
    from signatures may fall short before a proposed pair is given up.
    """
    rows, _ = materialize(_sketch(documents), "sketches")
    least = F.min(F.struct("doc_id", "text_hash"))
    texts = rows.groupBy("node").agg(F.count(F.lit(1)).alias("n_copies"), least.alias("least"), F.first("signature").alias("signature"))
    texts, _ = materialize(texts.select("node", "n_copies", "least.*", "signature"), "texts")
    signed = texts.filter("signature is not null")
    pairs, _ = materialize(_forest_pairs(signed, shortest_prefix(similarity, recall), similarity - slack), "pairs")
    checked, _ = materialize(_verified(connected_components(pairs), texts, documents, similarity), "verified")
    groups = connected_components(checked.select(F.col("node").alias("a"), F.col("root").alias("b")))
    links = checked.groupBy("node").agg(F.sum("links").alias("n_links"))
    known = texts.select("node", "doc_id", "n_copies").join(groups, "node", "left").join(links, "node", "left")
    known = known.select("node", "n_copies", F.coalesce("component", "node").alias("component"), F.coalesce("n_links", F.lit(0)).alias("n_links"), "doc_id")
    known, _ = materialize(known, "classes")
    names = known.groupBy("component").agg(F.min("doc_id").alias("class_id"))
    known = known.drop("doc_id").join(names, "component")
    return rows.select("doc_id", "text_hash", "node").join(known, "node").select("doc_id", "text_hash", "class_id", "n_links", "n_copies", F.col("component").alias("class_key"))


def keep_one_per_class(documents: DataFrame, **settings) -> DataFrame:
    """The rows of ``documents`` without near copies: one stays of each class, that with the smallest doc_id."""
    joined, _ = materialize(join_near_copies(documents, **settings), "near-copies")
    key = F.struct("doc_id", "text_hash")
    kept = joined.groupBy("class_key").agg(F.min(key).alias("kept")).select("kept.*")
    times = joined.groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("times"))
    of, mark, n = (unused_name(documents, name) for name in ("of", "mark", "times"))
    named = kept.toDF(of, mark)
    kept = named.join(times, F.col(of).eqNullSafe(F.col("doc_id")) & (F.col(mark) == F.col("text_hash"))).select(of, mark, F.col("times").alias(n))
    same = documents["doc_id"].eqNullSafe(F.col(of)) & (F.xxhash64(documents["text"]) == F.col(mark))
    once = documents.join(kept.filter(F.col(n) == 1), same, "left_semi")
    # Rows that repeat both doc_id and text would all stay; one of them is enough.
    again = documents.join(kept.filter(F.col(n) > 1), same, "left_semi").dropDuplicates(["doc_id", "text"])
    return once.unionByName(again)
