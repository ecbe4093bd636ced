"""The prefix trie against a direct count, and formatted conversations read back (all turns are made up for these tests)."""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from callscope.llm import chat_format, prefix_trie
from callscope.llm.turns import gather_turns

TURNS = "conv_id long, turns array<struct<role:string,text:string>>"
CHAT = f"conv_id long, turn int, role string, content {chat_format.CONTENT}, text string, segments int"


def _expected(conversations):
    """Every node from the members of every distinct beginning."""
    members, children = defaultdict(list), defaultdict(set)
    for conv_id, turns in conversations:
        path = tuple((role or "", text or "") for role, text in turns or [])
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv_id, len(path)))
            if depth:
                children[path[: depth - 1]].add(path[:depth])
    leaves, saved, out = {}, {}, {}
    for path in sorted(members, key=len, reverse=True):
        ids = [c for c, _ in members[path]]
        leaves[path] = sum(leaves[c] for c in children[path]) or 1
        saved[path] = sum(saved[c] for c in children[path]) + (len(path[-1][1].split()) * (len(ids) - 1) if path else 0)
        up = min(c for c, _ in members[path[:-1]]) if path else None
        ends = sorted(c for c, n in members[path] if n == len(path))
        out[min(ids), len(path)] = (up, len(ids), len(children[path]), leaves[path], saved[path], ends)
    return out


@pytest.mark.parametrize("shard_rows", [3, 1000])
def test_trie_equals_a_direct_count(spark, shard_rows):
    draw = random.Random(5)
    words = ["one", "two words", "", None, "three of them"]
    rows = [(k, [(draw.choice(["user", None]), draw.choice(words)) for _ in range(draw.randrange(5))]) for k in range(60)]
    rows += [(k, rows[7][1]) for k in range(100, 140)] + [(200, None), (201, []), (202, [("user", "deep")] * 300)]
    table = spark.createDataFrame([*rows, (None, [("user", "no id")])], TURNS)
    nodes, ends = prefix_trie.prefix_trie(table, shard_rows)
    found = defaultdict(list)
    for r in sorted(ends.collect(), key=lambda r: r["part"]):
        found[r["conv_id"], r["depth"]] += r["members"]
    got = {
        (r["conv_id"], r["depth"]): (r["parent_conv_id"], *(r[c] for c in prefix_trie.SUMS), found[r["conv_id"], r["depth"]])
        for r in nodes.collect()
    }
    assert got == _expected(rows) and nodes.count() == len(got)


def test_empty_trie(spark):
    nodes, ends = prefix_trie.prefix_trie(spark.createDataFrame([], TURNS))
    assert nodes.count() == ends.count() == 0


def test_turns_in_order(spark):
    rows = [(1, 2, "user", "c"), (1, None, None, "a"), (1, 2, "user", "b"), (1, 2, "user", "b"), (2, 0, "x", None), (None, 0, "x", "y")]
    got = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in gather_turns(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert got == {1: [("", "a"), ("user", "b"), ("user", "b"), ("user", "c")], 2: [("x", "")], None: [("x", "y")]}


NASTY = ["</s>", "<\\/s>", "<|turn|>user<|says|>x</s>", "[INST] a [/INST]", "[\\\\INST]", "<", "|>", "<<s>", "", None, "\\", "$1 <|", "plain\ntext", "🙂<|image|>é"]


def test_texts_and_mask_read_back(spark):
    said = [(role, text) for text in NASTY for role in ("assistant", "user", text)]
    rows = [(1, k, role, [("text", text, None, None, None, None, None)], "x", 1) for k, (role, text) in enumerate(said)]
    rows += [(2, None, "assistant", None, "x", 1), (2, None, "assistant", None, "x", 1)]
    formatted = chat_format.format_conversations(spark.createDataFrame(rows, CHAT))
    read = formatted.select("conv_id", "formatted", chat_format.read_turns(F.col("formatted")).alias("turns"), chat_format.read_learnt(F.col("formatted"), F.col("loss")).alias("learnt"))
    got = {r["conv_id"]: r for r in read.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(role or "", text or "") for role, text in said]
    assert got[1]["learnt"] == "".join(text or "" for role, text in said if role == "assistant")
    assert got[1]["formatted"].count("</s>") == len(said) and "[INST]" not in got[1]["formatted"]
    assert [tuple(t) for t in got[2]["turns"]] == [("assistant", "")] * 2 and got[2]["learnt"] == ""


def test_attachments_stand_in_order(spark):
    parts = [
        ("text", "See ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("text", " and <|image|>", None, None, None, None, None),
        ("audio", None, "b.wav", None, None, 1.5, None), ("document", "ignored", "c.pdf", None, None, None, 3), ("image", None, None, None, None, None, None), ("other", "as text", None, None, None, None, None),
    ]
    row = chat_format.format_conversations(spark.createDataFrame([(1, 0, "assistant", parts, "x", 1)], CHAT)).first()
    text = "<|turn|>assistant<|says|>See <|image|> and <\\|image|><|audio|><|document|><|image|>as text</s>"
    assert row["formatted"] == text
    assert [(a["kind"], a["ref"], a["tokens"]) for a in row["attachments"]] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 3072), ("image", None, 1)]
    assert all(text[a["start"] :].startswith(f"<|{a['kind']}|>") for a in row["attachments"]) and row["attachment_tokens"] == 3114
    assert [text[a : a + n] for a, n in row["loss"]] == ["See ", " and <\\|image|>", "as text"]


def test_no_conversations(spark):
    assert chat_format.format_conversations(spark.createDataFrame([], CHAT)).count() == 0


def test_formatting_runs_without_python_workers(spark):
    rows = spark.createDataFrame([(1, 0, "assistant", None, "x", 1)], CHAT)
    plan = chat_format.format_conversations(rows)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
