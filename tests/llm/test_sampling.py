"""Resampling towards a target collection and mixing of sources, against direct computation."""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections import Counter, defaultdict

import pytest

from shelflake.llm import mixing, resampling
from tests.llm.tables import documents, odd_texts, words

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def features(text):
    """The number of words, and the bucket of every run of one to three words."""
    found = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(found), [zlib.crc32(" ".join(found[i:i + n]).encode()) % 10_000 for n in (1, 2, 3) for i in range(len(found) - n + 1)]


def expected_draw(texts, target, percent):
    """`doc_id -> n_features, weight, score, rank` by the definition."""
    own = {i: features(t) for i, t in enumerate(texts)}
    corpus, wanted = Counter(b for _, f in own.values() for b in f), Counter(b for t in target for b in features(t)[1])
    whole, whole_target = corpus.total() + 10_000, wanted.total() + 10_000
    out = {}
    for i, (_, found) in own.items():
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * whole / ((corpus[b] + 1) * whole_target))) for b in found)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None]
    able = sorted((i for i in own if own[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(able[:len(able) * percent // 100], start=1):
        out[i][3] = rank
    return out


def test_resampling_equals_its_definition(spark):
    texts = odd_texts() + [words(i, 15 + i % 30) for i in range(300)] + ["Ärger, İstanbul 12-3 " + "Q" * 70 + " " + words(5, 30)] * 3
    target = [words(7, 200), None, "İstanbul 12"]
    docs = documents(spark, texts).repartition(5)
    found = {r.doc_id: [r.n_features, r.weight, r.score, r["rank"]] for r in resampling.resample(docs, documents(spark, target), 30).collect()}
    assert found == expected_draw(texts, target, 30)


def test_resampling_of_few_and_repeated_documents(spark):
    none = documents(spark, ["a"]).limit(0)
    assert resampling.resample(none, none).count() == 0
    assert [r["rank"] for r in resampling.resample(documents(spark, ["a", None]), none).collect()] == [None, None]
    same = documents(spark, [words(1, 30)]).union(documents(spark, [words(1, 30)]))
    ranks = [r["rank"] for r in resampling.resample(same, none, percent=50).collect()]
    assert sorted(ranks, key=str) == [1, None]


@pytest.mark.parametrize("k", [1, 2, 500, 999, 1500])
def test_quickselect_finds_every_place(spark, k):
    rows = [(i * 7919 % 50, i % 700) for i in range(1500)]
    found = resampling.kth_key(spark.createDataFrame(rows, "score long, tie long"), k)
    assert found == sorted(rows, key=lambda r: (-r[0], r[1]))[k - 1]


def filled(sizes, weights=(5, 2, 1)):
    """Targets by pouring one and a half times all words over the sources until none holds more than twice its own."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    full, rest = {}, 1.5 * sum(sizes.values())
    while True:
        level = (rest - sum(full.values())) / max(1, sum(weight[s] for s in names if s not in full))
        over = [s for s in names if s not in full and level * weight[s] > 2 * sizes[s]]
        if not over:
            return {s: full.get(s, level * weight[s]) for s in names}
        full |= {s: 2.0 * sizes[s] for s in over}


@pytest.mark.parametrize("block", [50_000, 40])
def test_mix_meets_the_targets(spark, monkeypatch, block):
    monkeypatch.setattr(mixing, "BLOCK", block)
    sources = ["big"] * 300 + ["B", "", None, "é", "z"] * 30 + ["blank"] * 2
    texts = [words(i, 1 + i * 37 % 90) for i in range(len(sources) - 4)] + [words(1, 5000), None, "", " \t"]
    rows = [(i, t, s, 1, 2) for i, (t, s) in enumerate(zip(texts, sources, strict=True))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, size int, blocks int")
    mix = [tuple(r) for r in mixing.mix_sources(docs).collect()]
    again = [tuple(r) for r in mixing.mix_sources(docs.repartition(7)).collect()]
    assert sorted(mix, key=str) == sorted(again, key=str) and len(mix) == len(rows)
    sizes, taken = defaultdict(int), defaultdict(int)
    for doc_id, size, _, _, took, source, copies in mix:
        assert size == len((texts[doc_id] or "").split()) and took == copies * size and 0 <= copies <= 2 and source == sources[doc_id]
        sizes[source] += size
        taken[source] += took
    targets = filled(sizes)
    for _, _, source_size, target, _, source, _ in mix:
        assert source_size == sizes[source] and abs(target - targets[source]) < 1e-6
    assert all(abs(taken[s] - targets[s]) <= 90 for s in targets)


def test_flight_keeps_both_totals():
    sizes = [500, 90, 90, 40, 33, 7, 7, 7, 1]
    chances = mixing.fly(sizes, [0.3] * len(sizes), seed=1)
    still = [p for p in chances if 0 < p < 1]
    assert len(still) <= 2 and abs(sum(chances) - 0.3 * len(sizes)) < 1e-6
    assert abs(sum(s * p for s, p in zip(sizes, chances, strict=True)) - 0.3 * sum(sizes)) < 1e-4


def test_mix_of_nothing(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty).count() == 0
    blank = spark.createDataFrame([(1, None, "a"), (2, " ", None)], "doc_id long, text string, source string")
    assert [(r.target, r.taken) for r in mixing.mix_sources(blank).collect()] == [(0, 0), (0, 0)]
