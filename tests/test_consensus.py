"""Consensus strengths against a direct fit, and against the strengths that made-up lists were drawn with."""

from __future__ import annotations

import random
from math import exp, log

import pytest

from shelflake.operators.consensus import consensus_strengths

LISTINGS = "run_id string, product_id string, rank long"


def direct_fit(lists: list[list[str]], imagined: float) -> dict[str, float]:
    """The same strengths by small steps up the slope of the likelihood, list by list."""
    score = {b: 0.0 for books in lists for b in books}
    for _ in range(6000):
        slope = {b: imagined * (1 - 2 * exp(s) / (1 + exp(s))) for b, s in score.items()}
        for books in lists:
            for at in range(len(books) - 1):
                left = sum(exp(score[b]) for b in books[at:])
                slope[books[at]] += 1
                for b in books[at:]:
                    slope[b] -= exp(score[b]) / left
        score = {b: s + 0.05 * slope[b] for b, s in score.items()}
    assert max(map(abs, slope.values())) < 1e-6
    return {b: exp(s) for b, s in score.items()}


def listings_of(lists: list[list[str]]) -> list[tuple[str, str, int]]:
    return [(f"r{i}", b, 3 * k + 1) for i, books in enumerate(lists) for k, b in enumerate(books)]


def test_strengths_equal_a_direct_fit(spark):
    """Made-up lists: one book always first, one always last, one list of a single book, and two that share nothing."""
    lists = [["top", "a", "b", "low"], ["top", "b", "a"], ["a", "c", "low"], ["c"], ["x", "y"], ["c", "b", "low"]]
    rows = consensus_strengths(spark.createDataFrame(listings_of(lists), LISTINGS), tolerance=1e-5).collect()
    assert {r.product_id: r.strength for r in rows} == pytest.approx(direct_fit(lists, 3.0), rel=1e-3)
    assert {r.product_id: r.runs_listed for r in rows} == {"top": 2, "a": 3, "b": 3, "low": 3, "c": 3, "x": 1, "y": 1}


def test_lists_drawn_from_known_strengths_give_their_order_back(spark):
    """Made-up books from weak to strong; later lists hold stronger books, so that mean ranks would mislead."""
    rng = random.Random(4)
    true = {f"b{i:02d}": exp(i / 2) for i in range(24)}
    names = sorted(true)
    lists = []
    for k in range(400):
        start = k * 17 // 400
        books = names[start:start + 8]
        lists.append(sorted(books, key=lambda b: log(rng.random()) / true[b], reverse=True))
    rows = consensus_strengths(spark.createDataFrame(listings_of(lists), LISTINGS)).collect()
    found = [r.product_id for r in sorted(rows, key=lambda r: r.strength)]
    assert max(abs(found.index(b) - i) for i, b in enumerate(names)) <= 1


def test_no_listings_and_missing_ids(spark):
    assert consensus_strengths(spark.createDataFrame([], LISTINGS)).count() == 0
    rows = consensus_strengths(spark.createDataFrame([("r", None, 1), ("r", "a", 1), ("r", "b", 1)], LISTINGS)).collect()
    strengths = {r.product_id: r.strength for r in rows}
    assert strengths["a"] > 1 > strengths["b"] and len(strengths) == 2


def test_groups_that_seldom_meet_are_compared_rightly(spark):
    """Made-up lists: 900 of one group of books, 900 of another, and a single one that holds both."""
    lists = [["a", "b"], ["b", "a"], ["a", "b"]] * 300 + [["x", "y"], ["y", "x"], ["x", "y"]] * 300 + [["x", "a"]]
    found = {r.product_id: r.strength for r in consensus_strengths(spark.createDataFrame(listings_of(lists), LISTINGS)).collect()}
    assert found["a"] / found["b"] == pytest.approx(2, rel=0.01) and found["x"] / found["y"] == pytest.approx(2, rel=0.01)
    log_odds = {b: log(s) for b, s in found.items()}
    for one, other, met in (("a", "b", -1), ("x", "y", 1)):  # slope of the likelihood if both books of a group grow alike
        pull = sum(3 * (1 - 2 / (1 + exp(-log_odds[b]))) for b in (one, other))
        assert pull + met / (1 + found["x"] / found["a"]) == pytest.approx(0, abs=0.02)
