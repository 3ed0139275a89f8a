"""Graph algorithms against brute force, and sketches against exact counts."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict

import numpy as np

from shelflake.operators import graph
from shelflake.plans import graph_queries
from tests.compare import duckdb_rows

WS = "\t\n\x0b\x0c\r \x85\xa0                　"


def _key(s):
    import re

    t = unicodedata.normalize("NFC", s).strip(WS)
    return re.sub(f"[{WS}]+", " ", t).lower()


def test_author_clusters_match_union_find(spark, sf001):
    rows, _ = duckdb_rows(sf001, "SELECT DISTINCT author, product_id FROM scraped_cards")
    nodes = {a for a, _ in rows if _key(a) != ""}
    parent = {a: a for a in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        parent[find(a)] = find(b)

    groups = defaultdict(list)
    for a, p in rows:
        if a in nodes:
            groups["p" + p].append(a)
    for a in nodes:
        groups["k" + _key(a)].append(a)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    comp = defaultdict(list)
    for a in nodes:
        comp[find(a)].append(a)
    expected = {}
    for members in comp.values():
        label = min(_key(a) for a in members)
        for a in members:
            expected[a] = (label, len(members))
    got = {r["author"]: (r["cluster"], r["cluster_size"]) for r in graph_queries.author_name_clusters(spark, sf001).collect()}
    assert got == expected


def test_pagerank_matches_dense_power_iteration(spark, sf001):
    lst, _ = duckdb_rows(sf001, "SELECT run_id, product_id, min(rank) r FROM typed_cards GROUP BY ALL ORDER BY run_id, r")
    nodes = sorted({p for _, p, _ in lst})
    idx = {p: i for i, p in enumerate(nodes)}
    n = len(nodes)
    w = np.zeros((n, n))
    for (r1, p1, _), (r2, p2, _) in zip(lst, lst[1:]):
        if r1 == r2:
            w[idx[p2], idx[p1]] += 1
    out = w.sum(1)
    s = np.full(n, 1.0 / n)
    for _ in range(2000):
        contrib = (w[out > 0] / out[out > 0, None] * s[out > 0, None]).sum(0)
        s = 0.15 / n + 0.85 * (contrib + s[out == 0].sum() / n)
    got = {r["product_id"]: r["score"] for r in graph_queries.book_pagerank(spark, sf001).collect()}
    assert set(got) == set(nodes)
    assert max(abs(got[p] - s[idx[p]]) for p in nodes) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_distinct_products_within_five_percent(spark, sf001):
    exact, _ = duckdb_rows(sf001, "SELECT snapshot_date, count(DISTINCT product_id), count(*) FROM scraped_cards GROUP BY 1")
    got = {r["snapshot_date"]: (r["products"], r["cards"]) for r in graph_queries.approx_distinct_products(spark, sf001).collect()}
    assert set(got) == {d for d, _, _ in exact}
    for d, products, cards in exact:
        assert abs(got[d][0] - products) <= 0.05 * products and got[d][1] == cards


def test_heavy_hitters_bounds(spark, sf001):
    rows, _ = duckdb_rows(sf001, "SELECT author FROM scraped_cards")
    counts = Counter(k for (a,) in rows if (k := _key(a)) != "")
    n = sum(counts.values())
    got = {r["author_key"]: r["est_cards"] for r in graph_queries.heavy_hitter_authors(spark, sf001).collect()}
    assert len(got) <= 20
    for k, est in got.items():
        assert abs(est - counts[k]) <= 0.005 * n
    for k, c in counts.items():
        if c >= 0.02 * n:
            assert k in got
    smallest_present = min(counts[k] for k in got)
    assert all(c <= smallest_present + 0.01 * n for k, c in counts.items() if k not in got)


def test_star_components_on_long_chains_and_stars(spark):
    from shelflake.operators.graph import star_components

    # A 300-node path (large diameter), a star, a cycle and a pair, with shuffled ids.
    import random

    rng = random.Random(7)
    ids = [f"n{i:04d}" for i in range(600)]
    rng.shuffle(ids)
    edges = [(ids[i], ids[i + 1]) for i in range(299)]
    edges += [(ids[300], ids[301 + i]) for i in range(100)]
    edges += [(ids[401 + i], ids[401 + (i + 1) % 50]) for i in range(50)]
    edges += [(ids[451], ids[452])]
    got = {r["node"]: r["root"] for r in star_components(spark.createDataFrame(edges, "src string, dst string")).collect()}
    comps = [ids[0:300], ids[300:401], ids[401:451], ids[451:453]]
    expected = {n: min(c) for c in comps for n in c}
    assert got == expected


def test_editions_of_a_work_hold_one_place(spark):
    """Made-up listings: 3 and 20 share a spelling in another run, 20 and 100 another one; empty names link nothing."""
    rows = [("r1", 1, "3", "El Mar", "Ana"), ("r1", 2, "20", " el  MAR", "ana "), ("r1", 3, "5", "", "Ana"), ("r1", 4, "6", "", "Ana"),
            ("r1", 5, "100", "Sol", "Eva"), ("r1", 6, "3", "El Mar", "Ana"), ("r2", 1, "20", "Sol", "Eva"), ("r2", 2, "9", "Sol", "Ana")]
    cards = spark.createDataFrame(rows + rows[:2], "run_id string, rank long, product_id string, title string, author string")
    assert sorted(map(tuple, graph.work_ranking(cards).collect())) == [
        ("r1", "100", 1, 1, 3), ("r1", "5", 2, 3, 1), ("r1", "6", 3, 4, 1), ("r2", "100", 1, 1, 1), ("r2", "9", 2, 2, 1)]
