"""Vector searches against brute force."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa

from shelflake.llm.exact_search import exact_neighbours
from shelflake.llm.nearest_neighbours import nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>, vector string, ids int"


def table(spark):
    """Clustered vectors with many copies of one, and rows that take no part."""
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(12, 24))
    rows = [(i, (centres[i % 12] + 0.4 * draw.normal(size=24)).tolist()) for i in range(900)]
    rows += [(i, rows[5][1]) for i in range(900, 1000)] + [(7, rows[7][1])]
    odd = [(1000, None), (1100, []), (1200, [1.0, None]), (1300, [math.nan] * 24), (1400, [math.inf] * 24), (None, rows[0][1])]
    good = {i: np.array(v, np.float32).astype(float) for i, v in rows}
    return spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], SCHEMA), good


def brute(vectors, every, k):
    ids = np.array(sorted(vectors))
    rows = np.stack([vectors[i] for i in ids])
    out = {}
    for i in ids[ids % every == 0]:
        scores = rows @ vectors[i]
        order = np.lexsort((ids, -scores))
        out[int(i)] = [(int(ids[j]), scores[j]) for j in order if ids[j] != i][:k]
    return out


def results(found):
    out = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r["rank"])):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
    return out


def test_exact_search(spark):
    df, good = table(spark)
    assert results(exact_neighbours(df)) == brute({i: np.floor(1024 * v).astype(np.int64) for i, v in good.items()}, 100, 10)


def test_nearest_neighbours_recall(spark):
    df, good = table(spark)
    found, expected = results(nearest_neighbours(df, probes=2)), brute(good, 20, 20)
    assert found.keys() == expected.keys()
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in found]) >= 0.9
    assert all(abs(s - good[q] @ good[i]) < 1e-9 for q, rows in found.items() for i, s in rows)


def test_recall_holds_with_many_lists(spark, monkeypatch):
    monkeypatch.setattr("shelflake.llm.nearest_neighbours.LIST_SIZE", 8)
    rows = np.random.default_rng(2).normal(size=(16_000, 32))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    df = spark.createDataFrame(pa.table({"vec_id": np.arange(len(rows)), "embedding": list(rows)}))
    found, expected = results(nearest_neighbours(df, every=200)), brute(dict(enumerate(rows)), 200, 20)
    assert np.mean([len({i for i, _ in found[q]} & {i for i, _ in expected[q]}) / 20 for q in expected]) >= 0.9


def test_few_or_no_vectors(spark):
    for search in (exact_neighbours, nearest_neighbours):
        assert search(spark.createDataFrame([], SCHEMA)).count() == 0
        two = spark.createDataFrame([(0, [1.0, 2.0], "x", 1), (1, [2.0, 1.0], "x", 1)], SCHEMA)
        assert [(r.query_id, r["rank"], r.vec_id) for r in search(two).collect()] == [(0, 1, 1)]
