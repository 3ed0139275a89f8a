"""Listings: one row per run and product, from the product's lowest-rank card in that run.

Repeated cards and exact copies collapse here, so every analytic over listings counts each
product once per run.  The dedup has map-side partial results: a hash aggregate for numbers and
dates, a sorted one where text is carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def listings(cards: DataFrame, *cols: str) -> DataFrame:
    """``run_id, product_id, rank`` plus ``cols`` taken from each product's lowest-rank card."""
    return cards.groupBy("run_id", "product_id").agg(
        F.min("rank").alias("rank"), *(F.min_by(c, "rank").alias(c) for c in cols))
