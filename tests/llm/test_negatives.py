"""Hard negatives against brute force, and which blocks an anchor reads."""

from __future__ import annotations

import itertools

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import negatives

ROWS = "vec_id long, label int, embedding array<double>, block string, at int"


def _expected(vectors, labels, anchors, positives, count):
    """Every negative by sorting all rows for each anchor."""
    whole, out = np.floor(256 * vectors).astype(int), set()
    for a in anchors:
        scores = whole @ whole[a]
        order = [int(k) for k in np.lexsort((np.arange(len(whole)), -scores)) if k != a]
        for p in [k for k in order if labels[k] == labels[a]][:positives]:
            fitting = [k for k in order if labels[k] != labels[a] and 30 * scores[p] <= 100 * scores[k] <= 90 * scores[p]]
            out |= {(a, p, n + 1, k, int(scores[p]), int(scores[k])) for n, k in enumerate(fitting[:count])}
    return out


def test_hard_negatives_are_exact(spark):
    random = np.random.default_rng(2)
    centres = random.standard_normal((6, 8))
    vectors = (centres[np.arange(600) % 6] + 0.3 * random.standard_normal((600, 8))).round(2)
    vectors[40:80] = vectors[40]  # many ties
    vectors[599] = 0
    labels = random.integers(0, 3, 600)
    odd = [(700, None, [1.0] * 8), (701, 1, None), (702, 1, [None] + [1.0] * 7), (703, 1, [float("inf")] * 8), (None, 1, [1.0] * 8)]
    rows = [(k, int(labels[k]), v.tolist()) for k, v in enumerate(vectors)]
    table = spark.createDataFrame([(*r, "x", 1) for r in [*rows, rows[5], *odd]], ROWS)
    got = negatives.hard_negatives(table, F.col("vec_id") % 50 == 0, positives=3, negatives=4, block_rows=60)
    assert {tuple(r) for r in got.collect()} == _expected(vectors, labels, range(0, 600, 50), 3, 4)


def test_anchors_read_only_blocks_that_can_answer(spark):
    """Two far clusters: an anchor's window above zero can't be met by the opposite one."""
    zones = spark.createDataFrame([(0, [1.0, 1.0], [2.0, 2.0]), (1, [-2.0, -2.0], [-1.0, -1.0])], "block int, low array<double>, high array<double>")
    anchors = spark.createDataFrame([(7, [1.0, 0.0], [1], [9]), (8, [1.0, 0.0], [-9, 2], [-2, 2]), (9, [1.0, 1.0], [5], [9])], "vec_id long, vector array<double>, lows array<long>, highs array<long>")
    got = negatives.choose_blocks(zones, anchors, 2, 2).select("vec_id", "block").collect()
    assert sorted(map(tuple, got)) == [(7, 0), (8, 0), (8, 1)]


def test_scores_beyond_double_precision():
    rows = np.array([[2.0**40, 3.0], [2.0**70, 0.0]])
    assert negatives.exact_products(rows, rows[:1]).tolist() == [[2**63 - 1, 2**63 - 1]]
    assert negatives.exact_products(np.array([[2.0**30, 1.0]]), np.array([[2.0**30, 1.0]])).tolist() == [[2**60 + 1]]


def test_empty_and_lonely(spark):
    one = spark.createDataFrame([(1, 1, [1.0], "x", 1)], ROWS)
    assert negatives.hard_negatives(one, F.lit(True)).count() == 0
    assert negatives.hard_negatives(one.limit(0), F.lit(True)).count() == 0


@pytest.mark.parametrize("dimensions, bits", [(2, 4), (3, 3), (4, 2)])
def test_the_curve_visits_neighbours_in_turn(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    at = negatives.hilbert_position(cells, bits)
    assert sorted(at) == list(range(len(cells))) and (np.abs(np.diff(cells[np.argsort(at)], axis=0)).sum(axis=1) == 1).all()
