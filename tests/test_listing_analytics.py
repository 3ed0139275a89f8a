"""Listing analytics on three small runs, with results worked out by hand.

The listings are made up: Monday the 5th, Tuesday the 6th and Thursday the 8th of January 2026.
"""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from shelflake.operators import prices, rankings
from shelflake.operators.listings import listings

MON, TUE, THU = "20260105_060000", "20260106_060000", "20260108_060000"
D5, D6, D8 = date(2026, 1, 5), date(2026, 1, 6), date(2026, 1, 8)
CARDS = [(MON, "a", 1, 100), (MON, "b", 2, 50), (MON, "c", 3, 70), (MON, "a", 4, 100), (MON, "b", 2, 50),
         (TUE, "b", 1, 45), (TUE, "a", 2, 100), (TUE, "d", 3, 20),
         (THU, "c", 1, 70), (THU, "b", 2, 45), (THU, "a", 3, 80)]


@pytest.fixture(scope="module")
def lst(spark):
    cards = spark.createDataFrame(CARDS, "run_id string, product_id string, rank long, price int").withColumn(
        "snapshot_date", F.to_date(F.substring("run_id", 1, 8), "yyyyMMdd"))
    return listings(cards, "snapshot_date", "price")


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_entries_and_dropouts(lst):
    assert rows(rankings.new_entries(lst)) == [(TUE, "d", 3), (THU, "c", 1)]
    assert rows(rankings.dropouts(lst)) == [(TUE, "c", 3), (THU, "d", 3)]


def test_moves(lst):
    assert rows(rankings.rank_moves(lst)) == [(TUE, "a", 1, 2, -1), (TUE, "b", 2, 1, 1), (THU, "a", 2, 3, -1), (THU, "b", 1, 2, -1)]
    assert rows(rankings.biggest_climbers(lst)) == [(D6, 1, TUE, "b", 1)]
    assert rows(rankings.rank_correlation(lst)) == [(TUE, MON, 2, -1.0), (THU, TUE, 2, 1.0)]
    assert rows(rankings.list_overlap(lst)) == [(TUE, MON, 2, 0.5), (THU, TUE, 2, 0.5)]


def test_stays(lst):
    assert rows(rankings.days_on_list(lst)) == [
        ("a", D5, D8, 3, 3, 1, 3), ("b", D5, D8, 3, 3, 1, 3), ("c", D5, D8, 2, 2, 1, 2), ("d", D6, D6, 1, 1, 3, 1)]
    assert rows(rankings.longest_streak(lst)) == [("a", 2, D5, 2), ("b", 2, D5, 2), ("c", 1, D5, 2), ("d", 1, D6, 1)]
    assert rows(rankings.weekly_top_books(lst)) == [
        (D5, 1, "a", 3, 1), (D5, 2, "b", 3, 1), (D5, 3, "c", 2, 1), (D5, 4, "d", 1, 3)]


def test_prices(lst):
    assert rows(prices.price_history(lst)) == [
        ("a", 80, 100, 80, 3, 1), ("b", 45, 50, 45, 3, 1), ("c", 70, 70, 70, 2, 0), ("d", 20, 20, 20, 1, 0)]
    assert rows(prices.price_changes(lst)) == [(TUE, "b", MON, 50, 45, -10.0), (THU, "a", TUE, 100, 80, -20.0)]


def test_price_levels_keep_changes_and_drop_spikes(spark):
    """Made-up daily prices: an offer of one day, one of two days, then a lasting change; a day with two runs counts once."""
    daily = [100, 100, 60, 100, 100, 100, 70, 70, 100, 100, 100, 120, 120, 120, 120]
    cards = [(f"202601{d:02d}_060000", "a", p) for d, p in enumerate(daily, 1)] + [("20260101_050000", "a", 999), ("20260101_060000", "b", 5)]
    lst = spark.createDataFrame(cards, "run_id string, product_id string, price int").withColumn(
        "snapshot_date", F.to_date(F.substring("run_id", 1, 8), "yyyyMMdd"))
    assert rows(prices.price_levels(lst)) == [
        ("a", date(2026, 1, 1), date(2026, 1, 11), 11, 100), ("a", date(2026, 1, 12), date(2026, 1, 15), 4, 120),
        ("b", date(2026, 1, 1), date(2026, 1, 1), 1, 5)]
