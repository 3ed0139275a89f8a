"""Hard negatives against brute force, and the tree that leaves parts of the search out."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shelflake.llm import hard_negatives as module

SCHEMA = "vec_id long, embedding array<double>, label int, leaf string, rank int"


def rows_of(n, spread=0.5, seed=1):
    """Clustered vectors whose labels mostly follow the cluster."""
    draw = np.random.default_rng(seed)
    centres = draw.normal(size=(8, 12))
    return [(i, (centres[i % 8] + spread * draw.normal(size=12)).tolist(), i % 8 if i % 5 else i % 3) for i in range(n)]


def brute(rows, every=50, scale=256):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    vectors = np.floor(scale * np.array([r[1] for r in rows])).astype(np.int64)
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        scores = vectors @ vectors[a]
        order = [j for j in np.lexsort((ids, -scores)) if j != a]
        for p in [j for j in order if labels[j] == labels[a]][:5]:
            fit = [j for j in order if labels[j] != labels[a] and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            out |= {(int(ids[a]), int(ids[p]), n, int(ids[j]), int(scores[p]), int(scores[j])) for n, j in enumerate(fit[:3], start=1)}
    return out


@pytest.mark.parametrize("group, sample", [(32_768, 20_000), (100, 300)])
def test_hard_negatives_equal_brute_force(spark, monkeypatch, group, sample):
    monkeypatch.setattr(module, "GROUP", group)
    monkeypatch.setattr(module, "SAMPLE", sample)
    rows = rows_of(1200)
    rows += [(i, rows[3][1], 4) for i in range(1200, 1500)]  # one vector many times, in a leaf larger than a group
    odd = [(1500, None, 1), (1550, [], 1), (1600, [1.0, None], 1), (1650, [math.nan] * 12, 1), (1700, [math.inf] * 12, 1),
           (1750, rows[0][1], None), (None, rows[0][1], 1), rows[50], rows[51]]
    df = spark.createDataFrame([(*r, "x", 1) for r in rows + odd], SCHEMA)
    found = [tuple(r) for r in module.hard_negatives(df).collect()]
    assert len(found) == len(set(found)) and set(found) == brute(rows)


def test_tree_skips_leaves_but_no_match():
    rows = np.floor(256 * np.array([r[1] for r in rows_of(3000, spread=0.1)])).astype(np.int64)
    tree = module.SplitTree(rows[:1000], int((rows ** 2).sum(axis=1).max()), rows.shape[1])
    leaves = tree.place(rows, widen=True)
    anchors = rows[::100]
    scores = anchors @ rows.T
    lows, highs = np.sort(scores, axis=1)[:, -20], np.sort(scores, axis=1)[:, -5]
    reached = tree.reached(anchors, lows, highs)
    for i in range(len(anchors)):
        assert reached[i][leaves[(scores[i] >= lows[i]) & (scores[i] <= highs[i])]].all()
    assert reached.mean() < 0.7


def test_few_or_no_vectors(spark):
    assert module.hard_negatives(spark.createDataFrame([], SCHEMA)).count() == 0
    three = [(0, [1.0, 0.5], 1), (1, [1.0, 0.4], 1), (2, [0.8], 2)]
    found = module.hard_negatives(spark.createDataFrame([(*r, "x", 1) for r in three], SCHEMA)).collect()
    assert [(r.anchor_id, r.positive_id, r.negative_id) for r in found] == [(0, 1, 2)]
