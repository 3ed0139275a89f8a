"""Misspelt names against comparing all pairs, and stored daily sketches against exact counts."""

from __future__ import annotations

import random
from datetime import date
from itertools import combinations

from pyspark.sql import functions as F

from shelflake.operators import sketches, spelling


def slip_between(a: str, b: str) -> str | None:
    """The one slip that turns a into b, by trying them all."""
    if len(a) != len(b):
        short, long = sorted((a, b), key=len)
        return "letter" if any(long[:i] + long[i + 1:] == short for i in range(len(long))) else None
    wrong = [i for i, (x, y) in enumerate(zip(a, b)) if x != y]
    if len(wrong) == 1:
        return "change"
    swapped = len(wrong) == 2 and wrong[1] == wrong[0] + 1 and (a[wrong[0]], a[wrong[1]]) == (b[wrong[1]], b[wrong[0]])
    return "swap" if swapped else None


def test_slips_equal_comparing_all_pairs(spark):
    """Made-up names of few different letters, so that many are close; one part is common to a third of them."""
    rng = random.Random(3)
    names = {"".join(rng.choice("añb ") for _ in range(rng.randint(4, 9))) for _ in range(600)}
    names |= {"maría josé " + "".join(rng.choice("abcdefgh") for _ in range(4)) for _ in range(300)}
    expected = {(a, b, s) for a, b in combinations(sorted(n for n in names if len(n) >= 6), 2) if (s := slip_between(a, b))}
    rows = [(n,) for n in names] + [(None,), ("",), ("maría josé abcd",), ("maría josé abcd",)]
    names_given = {n for n, in rows if n}
    expected |= {(*sorted((a, "maría josé abcd")), s) for a in names_given
                 if len(a) >= 6 and a != "maría josé abcd" and (s := slip_between(a, "maría josé abcd"))}
    got = [tuple(r) for r in spelling.one_slip_apart(spark.createDataFrame(rows, "name string")).collect()]
    assert len(got) == len(set(got)) and set(got) == expected
    assert {s for _, _, s in expected} == {"letter", "change", "swap"}


def test_the_rarer_name_is_the_misspelt_one(spark):
    """Made-up cards: one slip on the same book, one other person, and spellings that differ by case only."""
    cards = [("Julia Moreno", "1")] * 5 + [("julia  MORENO", "2")] + [("Julia Moerno", "1"), ("Julio Moreno", "7"), ("Julio Moreno", "8"),
                                                                     ("", "1"), ("Ana", "3"), ("Ava", "3")]
    got = spelling.author_misspellings(spark.createDataFrame(cards, "author string, product_id string"))
    assert sorted(map(tuple, got.collect())) == [
        ("julia moerno", "julia moreno", "swap", 1, 6, 1), ("julio moreno", "julia moreno", "change", 2, 6, 0)]


def test_sketches_of_late_and_repeated_runs_merge(spark, scratch):
    """Made-up days of 30,000 books each, half of them shared; the second day lands in two parts and once again."""
    def day(n, first, last):
        return spark.range(first, last).select(F.col("id").cast("string").alias("product_id"), F.lit(date(2026, 1, n)).alias("snapshot_date"))

    root = scratch + "/books"
    for cards in (day(1, 0, 30000), day(2, 15000, 30000), day(2, 30000, 45000), day(2, 15000, 45000), day(2, 0, 0)):
        sketches.add_daily_books(cards, root)
    periods = [("both", date(2026, 1, 1), date(2026, 1, 9)), ("second", date(2026, 1, 2), date(2026, 1, 2)),
               ("none", date(2025, 1, 1), date(2025, 1, 5)), ("reversed", date(2026, 1, 2), date(2026, 1, 1)), ("open", date(2026, 1, 1), None)]
    out = sketches.distinct_books(spark, root, spark.createDataFrame(periods, "name string, first_day date, last_day date"))
    got = {r["name"]: (r.listed_days, r.books) for r in out.collect()}
    assert abs(got["both"][1] - 45000) < 0.03 * 45000 and got["both"][0] == 2
    assert abs(got["second"][1] - 30000) < 0.03 * 30000 and got["second"][0] == 1
    assert got["none"] == got["reversed"] == got["open"] == (0, 0)
