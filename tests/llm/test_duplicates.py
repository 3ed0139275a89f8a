"""Near-duplicate groups and repeated passages against direct computation on small tables."""

from __future__ import annotations

import re

import pytest

from shelflake.llm.near_duplicates import near_duplicates
from shelflake.llm.repeated_passages import remove_repeats
from tests.llm.tables import DOCUMENTS, documents, odd_texts, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def shingles(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
    return {tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))} if found else set()


def components(texts):
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    for i in range(len(sets)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if sets[i] and 100 * both >= 85 * len(sets[i] | sets[j]):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return root


def edited(text, *places):
    parts = text.split(" ")
    for p in places:
        parts[p] = f"edit{p}"
    return " ".join(parts)


def test_groups_of_copies_and_near_copies(spark):
    base = words(7, 150)
    # every pair of edited texts is below the limit, and each is linked to the plain one only
    star = [edited(base, 20 + 9 * k, 25 + 9 * k) for k in range(12)] + [base]
    texts = odd_texts() + star + [base.upper().replace(" ", "\n"), words(8, 60), edited(words(8, 60), 59)]
    rows = near_duplicates(documents(spark, texts)).collect()
    assert {r.doc_id: r.component_id for r in rows} == dict(enumerate(components(texts)))
    assert {r.doc_id: r.n_shingles for r in rows} == {i: len(shingles(t)) for i, t in enumerate(texts)}
    assert all(r.kept == (r.doc_id == r.component_id) for r in rows)


def test_ids_missing_or_repeated_and_no_rows(spark):
    rows = [(None, "a b", None, None, None), (3, "a b", None, None, None), (3, "a b", None, None, None), (5, "a  B", None, None, None)]
    found = near_duplicates(spark.createDataFrame(rows, DOCUMENTS)).orderBy("doc_id").collect()
    assert [(r.doc_id, r.component_id) for r in found] == [(3, 3), (5, 3)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_of_repeated_ids_the_smaller_set_counts_in_any_order(spark):
    base = words(21, 80)
    repeated = [(2, edited(base, 79)), (2, words(22, 300))]
    for rows in (repeated, repeated[::-1]):
        docs = spark.createDataFrame([(1, base), *rows], "doc_id long, text string").coalesce(1)
        found = near_duplicates(docs).collect()
        assert {(r.doc_id, r.n_shingles, r.component_id) for r in found} == {(1, 76, 1), (2, 76, 1)}


def without_repeats(texts, window=20):
    seen, out = set(), []
    for text in texts:
        found = WORD.findall(text or "")
        gone = [False] * len(found)
        for k in range(len(found) - window + 1):
            sequence = tuple(found[k:k + window])
            if sequence in seen:
                gone[k:k + window] = [True] * window
            seen.add(sequence)
        out.append((len(found), sum(gone), " ".join(w for w, g in zip(found, gone, strict=True) if not g)))
    return out


def test_repeated_passages(spark):
    passage, other = words(9, 25), words(10, 20)
    texts = odd_texts() + [f"{words(11, 30)} {passage} {words(12, 9)}", f"x {passage}\n{other}", f"{other} {passage} {other}",
                           passage.rsplit(" ", 6)[0], "same " * 60, f"{words(13, 19)} end", f"{words(13, 19)} END"]
    rows = {r.doc_id: r for r in remove_repeats(documents(spark, texts)).collect()}
    expected = without_repeats(texts)
    assert {i: (r.n_words, r.n_removed, r.kept_text) for i, r in rows.items()} == dict(enumerate(expected))
    assert all(sum(f.length for f in r.factors) == r.n_removed for r in rows.values())


def test_passages_without_rows_and_with_too_small_a_window(spark):
    assert remove_repeats(documents(spark, [])).count() == 0
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, ["a"]), window=5)
