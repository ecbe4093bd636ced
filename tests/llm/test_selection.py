"""Mixing, near copies and classifiers on small made-up tables."""

from __future__ import annotations

import numpy as np
import pytest

from callscope.llm import mixing, near_copies, quality, samples, toxicity


def plain_targets(sizes: dict, weights=(5, 2, 1)) -> dict:
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % 3] for k, s in enumerate(order)}
    target, free = {}, 1.5 * sum(sizes.values())
    while True:
        rest = [s for s in order if s not in target]
        level = free / max(1, sum(weight[s] for s in rest))
        full = [s for s in rest if level * weight[s] > 2 * sizes[s]]
        if not full:
            return target | {s: level * weight[s] for s in rest}
        for s in full:
            target[s] = 2 * sizes[s]
            free -= target[s]


def test_mix_meets_targets(spark):
    rows = [(k, "w " * (k % 17 + 1), [None, "a", "b", "c", "ä", ""][k % 6 if k % 3 else 1]) for k in range(1200)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = mixing.mix_sources(documents).collect()
    sizes: dict = {}
    for k, text, source in rows:
        sizes[source] = sizes.get(source, 0) + len(text.split())
    want, taken = plain_targets(sizes), dict.fromkeys(sizes, 0)
    for r in found:
        taken[r.source] += r.taken
        assert r.taken in (0, r.size, 2 * r.size) and r.source_size == sizes[r.source]
        assert r.target == pytest.approx(want[r.source])
    assert all(abs(taken[s] - want[s]) <= 17 for s in sizes)
    again = mixing.mix_sources(documents.repartition(5)).collect()
    assert sorted((r.doc_id, r.taken) for r in again) == sorted((r.doc_id, r.taken) for r in found)
    assert mixing.mixed_documents(documents).count() == sum(r.taken // r.size for r in found)


def test_mix_of_odd_rows(documents):
    found = mixing.mix_sources(documents).collect()
    assert len(found) == documents.count() and all(r.taken <= 2 * r.size for r in found)
    assert mixing.mix_sources(documents.limit(0)).count() == 0
    assert mixing.mixed_documents(documents).columns == documents.columns


def jaccard(a: str, b: str) -> float:
    sets = [{tuple(t.split()[k : k + 5]) for k in range(max(1, len(t.split()) - 4))} for t in (a, b)]
    return len(sets[0] & sets[1]) / len(sets[0] | sets[1])


def test_near_copies_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "PART", 16)
    random = np.random.default_rng(0)
    texts = []
    for group in range(12):
        words = [f"g{group}w{k}" for k in range(80)]
        for _ in range(int(random.integers(1, 8)) if group else 45):
            copy = list(words)
            for k in random.integers(0, 80, int(random.integers(0, 3))):
                copy[k] = f"new{random.integers(10**6)}"
            texts.append(" ".join(copy))
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in near_copies.join_near_copies(documents).collect()}
    group = {t: t for t in texts}
    for a in texts:
        for b in texts:
            if group[a] != group[b] and jaccard(a, b) >= 0.8:
                group = {t: group[a] if g == group[b] else g for t, g in group.items()}
    for a, text in enumerate(texts):
        links = {b for b in set(texts) if b != text and jaccard(text, b) >= 0.8}
        assert found[a].n_links == len(links) and found[a].n_copies == texts.count(text)
        assert found[a].class_id == min(k for k, t in enumerate(texts) if group[t] == group[text])


@pytest.mark.parametrize("crowd", [4096, 64])
def test_short_copies_meet_inside_large_families(spark, monkeypatch, crowd):
    """Made-up texts: two short ones fill in a template that thousands of longer ones use too."""
    monkeypatch.setattr(near_copies, "CROWD", crowd, raising=False)
    texts = []
    for family in range(2):
        template = " ".join(f"t{family}w{k}" for k in range(64))
        own = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
        texts += [f"{template} {own(f'f{family}s{k}', 7)}" for k in range(2)]
        texts += [f"{template} {own(f'f{family}m{k}', 40)}" for k in range(3000)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    linked = near_copies.join_near_copies(documents).filter("n_links > 0").collect()
    pairs = [(first + k, first) for first in range(0, len(texts), 3002) for k in (0, 1)]
    assert sorted((r.doc_id, r.class_id) for r in linked) == pairs


def test_one_document_of_each_class_stays(documents):
    kept = near_copies.keep_one_per_class(documents)
    assert kept.columns == documents.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 4, 5, 8, 9, 10, 10]
    assert near_copies.join_near_copies(documents).count() == documents.count()
    assert near_copies.keep_one_per_class(documents.limit(0)).count() == 0


def held_out(spark, folder: str, label: str):
    documents, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    return documents, labels, dict(labels.filter("doc_id % 3 = 0").select("doc_id", label).collect())


def test_quality_on_held_out_rows(spark, data_root):
    documents, labels, truth = held_out(spark, f"{data_root}/sf0.1", "quality")
    model = quality.train_quality(documents, labels.filter("doc_id % 3 <> 0"))
    found = {r.doc_id: r.score for r in quality.score_quality(documents, model).select("doc_id", "score").collect()}
    assert np.mean([(found[d] >= 0.5) == t for d, t in truth.items()]) > 0.95


def test_toxicity_on_held_out_rows(spark, data_root):
    documents, labels, truth = held_out(spark, f"{data_root}/sf0.1", "toxic")
    model = toxicity.train_severity(documents, labels.filter("doc_id % 3 <> 0"))
    found = {r.doc_id: r for r in toxicity.score_severity(documents, model).select("doc_id", "toxic", "severity").collect()}
    assert np.mean([found[d].toxic for d, t in truth.items() if t]) > 0.8
    assert np.mean([not found[d].toxic for d, t in truth.items() if not t]) > 0.97
    assert all(0 <= r.severity <= 2 for r in found.values())


def test_labelled_texts_are_whole_or_left_out(spark):
    """Made-up texts, one of them with its telling passage at the end."""
    long = "word " * 5000 + "telling end"
    documents = spark.createDataFrame([(1, long), (2, "short"), (3, "brief")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, toxic int")
    assert sorted(samples.labelled_sample(documents, labels, "toxic", 3)) == [("brief", 0), ("short", 0), (long, 1)]
    assert sorted(samples.labelled_sample(documents, labels, "toxic", 3, chars=10)) == [("brief", 0), ("short", 0)]


def test_classifiers_take_odd_rows(spark, documents):
    labels = spark.createDataFrame([(5, 1, 0), (None, None, 1), (8, 0, None)], "doc_id long, quality int, toxic int")
    scored = quality.score_quality(documents, quality.train_quality(documents, labels)).collect()
    assert len(scored) == documents.count() and all(0 <= r.score <= 1 for r in scored)
    graded = toxicity.score_severity(documents, toxicity.train_severity(documents, labels)).collect()
    assert len(graded) == documents.count() and not any(r.toxic for r in graded)
