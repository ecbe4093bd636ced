"""Which beginnings conversations share, as a trie of their turns.

Every turn becomes a code, and conversations are dealt into shards by ranges of their
code sequences. Each shard builds ternary search trees, one per node for its next turns,
and inserts the middle sequence of every range first, which keeps them balanced. One pass
from the newest node back to the root then adds up members, leaves and savings.

Neighbouring shards share the nodes that the last sequence of one and the first sequence
of the next have in common. Only nodes on these two paths of a shard are merged by key;
what both shards counted once each is taken off again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.mixing import word_count
from callscope.session import materialize

SHARD_ROWS = 50_000
#: Conversations named in one row of the members that end at a node.
PART_ROWS = 500
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
#: A node as a shard sees it. Nodes shared with other shards have a key, their children a parent_key.
NODE = (
    "key binary, parent_key binary, parent_conv_id long, conv_id long, depth long, "
    "n_convs long, n_children long, n_leaves long, saved_tokens long, shard int, ends array<long>"
)
#: The first and last sequence of a shard, in the same rows as its root.
EDGE = "first array<binary>, last array<binary>, last_words array<long>"


def _keys(path: list[bytes]) -> list[bytes]:
    """A key for every beginning of a sequence of codes, the empty one included."""
    keys = [bytes(16)]
    for code in path:
        keys.append(hashlib.sha256(keys[-1] + code).digest()[:16])
    return keys


class TernaryTrie:
    """A trie whose nodes each keep their children in a binary search tree."""

    def __init__(self):
        self.code, self.low, self.high, self.down = [-1], [0], [0], [0]
        self.parent, self.depth, self.words = [0], [0], [0]
        self.members, self.smallest, self.ends = [0], [None], [()]

    def _add(self, code: int, words: int, parent: int) -> int:
        for values, value in (
            (self.code, code), (self.low, 0), (self.high, 0), (self.down, 0), (self.parent, parent), (self.depth, self.depth[parent] + 1),
            (self.words, words), (self.members, 0), (self.smallest, None), (self.ends, ()),
        ):
            values.append(value)
        return len(self.code) - 1

    def _child(self, node: int, code: int, words: int) -> int:
        links, at, child = self.down, node, self.down[node]
        while child and self.code[child] != code:
            links = self.low if code < self.code[child] else self.high
            at, child = child, links[child]
        if not child:
            child = links[at] = self._add(code, words, node)
        return child

    def insert(self, path: list[int], words: list[int], ids: list[int]) -> list[int]:
        """Add conversations with the same turns, ids ascending; returns the nodes on their path."""
        node, nodes = 0, [0]
        for code, size in zip(path, words):
            node = self._child(node, code, size)
            nodes.append(node)
        for node in nodes:
            self.members[node] += len(ids)
            self.smallest[node] = ids[0] if self.smallest[node] is None else min(self.smallest[node], ids[0])
        self.ends[node] = ids
        return nodes

    def totals(self) -> tuple[list[int], list[int], list[int]]:
        """Children, leaves and saved tokens of every node; children come after their parents."""
        children, leaves, saved = ([0] * len(self.code) for _ in range(3))
        for node in range(len(self.code) - 1, -1, -1):
            leaves[node] += not children[node]
            saved[node] += (self.members[node] - 1) * self.words[node]
            if node:
                up = self.parent[node]
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
        return children, leaves, saved


def middle_first(count: int) -> Iterator[int]:
    """The numbers below ``count``, each range's middle before its two halves."""
    open_ = [(0, count)]
    while open_:
        a, b = open_.pop()
        if a < b:
            middle = (a + b) // 2
            yield middle
            open_ += [(middle + 1, b), (a, middle)]


def _shard_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard from its conversations, sorted by path and conv_id."""
    rows = pa.Table.from_batches(batches)
    if not len(rows):
        return
    codes, words = (rows.column(c).combine_chunks() for c in ("path", "words"))
    starts = codes.offsets.to_pylist()
    known = codes.flatten().dictionary_encode()
    names = known.dictionary.to_pylist()
    rank = {k: n for n, k in enumerate(sorted(range(len(names)), key=names.__getitem__))}
    coded, sizes, ids = known.indices.to_pylist(), words.flatten().to_pylist(), rows.column("conv_id").to_pylist()
    turns = [rank[k] for k in coded]
    starts = [s - starts[0] for s in starts]

    distinct: list[tuple[int, int]] = []  # first row and end of every run of equal sequences
    for row in range(len(ids)):
        same = distinct and turns[starts[row] : starts[row + 1]] == turns[starts[distinct[-1][0]] : starts[distinct[-1][0] + 1]]
        distinct[-1:] = [(distinct[-1][0], row + 1)] if same else [*distinct[-1:], (row, row + 1)]

    trie, edges = TernaryTrie(), {}
    for n in middle_first(len(distinct)):
        row, end = distinct[n]
        nodes = trie.insert(turns[starts[row] : starts[row + 1]], sizes[starts[row] : starts[row + 1]], ids[row:end])
        if n in (0, len(distinct) - 1):
            edges[n] = nodes
    children, leaves, saved = trie.totals()

    paths = [[names[k] for k in coded[starts[r] : starts[r + 1]]] for r in (0, len(ids) - 1)]
    keys = {node: key for n, path in zip((0, len(distinct) - 1), paths) for node, key in zip(edges[n], _keys(path))}
    shard = rows.column("shard")[0].as_py()
    columns = [f.split()[0] for f in f"{NODE}, {EDGE}".split(", ")]
    for a in range(0, len(trie.code), 5_000):
        found = []
        for node in range(a, min(a + 5_000, len(trie.code))):
            up = trie.parent[node]
            shared_up = node and up in keys
            found.append((
                keys.get(node), keys[up] if shared_up else None, None if shared_up or not node else trie.smallest[up], trie.smallest[node],
                trie.depth[node], trie.members[node], children[node], leaves[node], saved[node], shard, trie.ends[node],
                *((None, None, None) if node else (*paths, sizes[starts[-2] : starts[-1]])),
            ))
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), TYPES)], columns)


_ID, _KEY = pa.int64(), pa.binary()
TYPES = [_KEY, _KEY, *[_ID] * 7, pa.int32(), pa.list_(_ID), pa.list_(_KEY), pa.list_(_KEY), pa.list_(_ID)]


def _counted_twice(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of neighbouring shards, what to add to the nodes that they share."""
    for batch in batches:
        for pair in batch.to_pylist():
            last, following = pair["last"], pair["following"]
            shared = next((n for n, (a, b) in enumerate(zip(last, following)) if a != b), min(len(last), len(following)))
            rows, saved, keys = [], 0, _keys(last[:shared])
            for depth in range(shared, -1, -1):
                saved += pair["last_words"][depth - 1] if depth else 0
                rows.append((keys[depth], 0, -int(depth < shared), -int(shared == len(last)), saved))
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], ["key", *SUMS])


def _code(turn: Column) -> Column:
    """128 bits of a hash of role and text, which stand for the turn."""
    said = F.concat_ws(":", F.char_length(turn["role"]).cast("string"), turn["role"], turn["text"])
    return F.substring(F.unhex(F.sha2(said, 256)), 1, 16)


def prefix_trie(conversations: DataFrame, shard_rows: int = SHARD_ROWS) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie of all conversations, and the conversations that end at each node.

    ``conversations`` has conv_id and ``turns``, an array of (role, text); null roles and
    texts count as empty, a null array as one without turns. Each distinct sequence of the
    first ``depth`` turns is a node, the root has none, and every conversation that begins
    with it is a member. A node is named by its smallest member, ``conv_id``, and depth.

    - nodes: conv_id, depth, parent_conv_id (null for the root), n_convs, n_children,
      n_leaves (nodes without children in its subtree, itself included) and saved_tokens
      (words that need not be read again when members share their common turns: for each
      node of the subtree, the words of its last turn times its members but one)
    - ends: conv_id, depth, part and ``members``, ids in ascending order. Parts of a node
      follow each other in order of ``part`` and hold at most ``PART_ROWS`` ids each.

    Rows without conv_id are left out, and repeated ones count each time. No rows give no nodes.
    """
    empty = F.array().cast("array<struct<role:string,text:string>>")
    turns = F.transform(F.coalesce("turns", empty), lambda t: F.struct(*(F.coalesce(t[c], F.lit("")).alias(c) for c in ("role", "text"))))
    paths = conversations.filter(F.col("conv_id").isNotNull()).select(F.col("conv_id").cast("long").alias("conv_id"), turns.alias("turns"))
    paths = paths.select("conv_id", F.transform("turns", _code).alias("path"), F.transform("turns", lambda t: word_count(t["text"])).alias("words"))
    paths, rows = materialize(paths, "turn-paths")
    dealt = paths.repartitionByRange(max(1, -(-rows // shard_rows)), "path", "conv_id").sortWithinPartitions("path", "conv_id")
    found, _ = materialize(dealt.withColumn("shard", F.spark_partition_id()).mapInArrow(_shard_nodes, f"{NODE}, {EDGE}"), "shard-nodes")

    neighbours = found.filter(F.col("first").isNotNull()).select("last", "last_words", F.lead("first").over(Window.orderBy("shard")).alias("following"))
    twice = neighbours.filter(F.col("following").isNotNull()).mapInArrow(_counted_twice, "key binary, " + ", ".join(f"{c} long" for c in SUMS))
    shared = found.filter(F.col("key").isNotNull())
    merged = shared.unionByName(twice, allowMissingColumns=True).groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), *(F.sum(c).alias(c) for c in SUMS)
    )
    merged, _ = materialize(merged, "shared-nodes")
    own = found.filter(F.col("key").isNull())
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS]
    below = own.filter(F.col("parent_key").isNotNull()).drop("parent_conv_id").select("parent_key", "conv_id", "depth", *SUMS)
    below = below.unionByName(merged.drop("key")).join(parents, "parent_key", "left")
    nodes = own.filter(F.col("parent_key").isNull()).select(*columns).unionByName(below.select(*columns))

    places = F.sequence(F.lit(0), F.floor((F.size("ends") - 1) / PART_ROWS).cast("int"))
    parts = found.filter(F.size("ends") > 0).select("key", "conv_id", "depth", "shard", "ends", F.explode(places).alias("place"))
    part = F.struct("shard", "place").alias("part")
    parts = parts.select("key", "conv_id", "depth", part, F.slice("ends", F.col("place") * PART_ROWS + 1, PART_ROWS).alias("members"))
    names = merged.select("key", F.col("conv_id").alias("_conv_id"))
    across = parts.filter(F.col("key").isNotNull()).join(names, "key").withColumn("conv_id", F.col("_conv_id")).drop("_conv_id")
    return nodes, parts.filter(F.col("key").isNull()).unionByName(across).drop("key")
