"""Severity of toxic language by cumulative-link ordinal regression.

Severity has ordered grades: 0 clean, 1 toxic, 2 toxic in many ways. One
weight vector places a text on a line and ordered thresholds cut the line into
grades, so P(grade >= k) = logistic(w.x - threshold_k), and the expected severity is
the sum of these probabilities.

Labels only say toxic or not. The grade of a toxic text in the sample comes from how
many telling features it has: the half with more of them is grade 2. Features are sparse: the
words and word beginnings that mark toxic texts most, each present or not.
"""

from __future__ import annotations

import functools
import pickle
import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.samples import labelled_sample

WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that count as features beside the words themselves.
STEMS = (5, 7)
GRADES = 2
#: Standard deviations by which a telling feature is more common in toxic texts than its share of clean ones implies.
SURE = 3.0


def features(text: str) -> set[str]:
    """Lower-case words, and their first letters marked with a star."""
    words = set(WORD.findall(text.lower()))
    return words.union(*({w[:n] + "*" for w in words if len(w) > n} for n in STEMS))


class SeverityModel:
    """Feature weights and thresholds."""

    def __init__(self, weights: dict[str, float], thresholds: np.ndarray):
        self.weights, self.thresholds = weights, thresholds
        self.names = weights.keys()

    def __getstate__(self):
        return self.weights, self.thresholds

    def __setstate__(self, state):
        self.__init__(*state)

    def position(self, text: str) -> float:
        """Where the text lies on the line that the thresholds cut."""
        return sum(map(self.weights.__getitem__, sorted(features(text) & self.names)))

    def at_least(self, texts: list[str]) -> np.ndarray:
        """P(grade >= 1), P(grade >= 2) of every text."""
        line = np.array([self.position(t) for t in texts]).reshape(-1, 1)
        return 1 / (1 + np.exp(np.clip(self.thresholds - line, -30, 30)))


def telling_features(found: list[set[str]], labels: np.ndarray, most: int) -> list[str]:
    """The features that mark toxic texts most surely."""
    toxic, clean = Counter(), Counter()
    for names, label in zip(found, labels):
        (toxic if label else clean).update(names)
    share = labels.sum() / max(1, len(labels) - labels.sum())

    def surplus(name: str) -> float:
        expected = (clean[name] + 0.5) * share
        return (toxic[name] - expected) / np.sqrt(expected + 1)

    scores = {n: surplus(n) for n, c in toxic.items() if c > 1}
    return sorted((n for n, s in scores.items() if s > SURE), key=lambda n: (-scores[n], n))[:most]


def fit_severity(sample: list[tuple[str, int]], most: int = 3_000, steps: int = 400, ridge: float = 3e-4) -> SeverityModel:
    """Fit weights and thresholds by gradient descent on the likelihood of the grades.

    Without
    toxic texts in the sample every text is clean.
    """
    labels = np.array([label for _, label in sample], dtype=int)
    common = Counter(name for text, label in sample if label for name in features(text))
    common = {name for name, count in common.items() if count > 1}
    found = [features(t) & common for t, _ in sample]  # only what several toxic texts share can tell
    if not labels.any() or labels.all():
        return SeverityModel({}, np.array([9.0, 10.0]))
    names = {n: k for k, n in enumerate(telling_features(found, labels, most))}
    hits = [sorted(names[n] for n in f & names.keys()) for f in found]
    rows, columns = np.repeat(np.arange(len(hits)), [len(h) for h in hits]), np.array([k for h in hits for k in h], dtype=int)
    many = np.array([len(h) for h in hits])
    grade = labels + (labels & (many > np.median(many[labels == 1])))
    w, cuts = np.zeros(len(names)), np.array([2.0, 3.0])
    speed = np.zeros(len(names) + GRADES)
    squares = speed + 1e-8
    for step in range(steps):
        line = np.bincount(rows, w[columns], len(sample))
        above = np.c_[np.ones(len(line)), 1 / (1 + np.exp(np.clip(cuts - line[:, None], -30, 30))), np.zeros(len(line))]
        each = np.arange(len(line))
        upper, lower = above[each, grade], above[each, grade + 1]
        chance = np.maximum(upper - lower, 1e-9)
        rise = (upper * (1 - upper) - lower * (1 - lower)) / chance
        by_cut = [np.mean((grade == k + 1) * upper * (1 - upper) / chance - (grade == k) * lower * (1 - lower) / chance) for k in range(GRADES)]
        slopes = np.r_[np.bincount(columns, -rise[rows], len(w)) / len(line) + ridge * w, by_cut]
        speed = 0.9 * speed + 0.1 * slopes
        squares = 0.99 * squares + 0.01 * slopes**2
        move = 0.05 * (1 - step / steps) * speed / np.sqrt(squares)
        w, cuts = w - move[: len(w)], np.maximum.accumulate(cuts - move[-GRADES:])
    return SeverityModel({n: float(w[k]) for n, k in names.items()}, cuts)


@functools.lru_cache(maxsize=2)
def _loaded(data: bytes):
    return pickle.loads(data)


def train_severity(documents: DataFrame, labels: DataFrame, keep: Column | None = None, rows: int = 6_000) -> SeverityModel:
    """Fit on up to ``rows`` labelled documents for which ``keep``, a condition on doc_id, holds."""
    return fit_severity(labelled_sample(documents, labels, "toxic", rows, keep))


def score_severity(documents: DataFrame, model: SeverityModel, cutoff: float = 0.2) -> DataFrame:
    """The rows and columns of ``documents`` plus severity (0 to 2), p_toxic and toxic.

    ``toxic`` is true where p_toxic, P(grade >= 1), reaches ``cutoff``; it is low because
    one telling word in a long text is enough to reject it. The whole text counts;
    a null text counts as empty and is as clean as a text without telling words.
    Columns that already have these names are replaced.
    """
    rows, data = documents.drop("severity", "p_toxic", "toxic"), pickle.dumps(model)
    schema = rows.withColumns({"severity": F.lit(0.0), "p_toxic": F.lit(0.0), "toxic": F.lit(True)}).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            above = _loaded(data).at_least([t or "" for t in batch.column("text").to_pylist()])
            found = [pa.array(above.sum(axis=1)), pa.array(above[:, 0]), pa.array(above[:, 0] >= cutoff)]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, "severity", "p_toxic", "toxic"])

    return rows.mapInArrow(score, schema)
