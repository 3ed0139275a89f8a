"""Queries that run graph algorithms and sketches over the card tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions.text import name_key
from shelflake.operators import graph
from shelflake.operators.listings import listings
from shelflake.session import checkpoint_root
from shelflake.sources import tables


def author_name_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Author spellings grouped into clusters linked by shared books or equal name keys."""
    checkpoint_root(spark)
    return graph.author_name_clusters(tables.scraped_cards(spark, folder))


def work_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Bestseller lists of works: all editions of a book hold one place."""
    checkpoint_root(spark)
    return graph.work_ranking(tables.typed_cards(spark, folder))


def book_pagerank(spark: SparkSession, folder: str) -> DataFrame:
    """PageRank of books over 'ranked just below' links between consecutive listings of a run."""
    checkpoint_root(spark)
    lst = listings(tables.typed_cards(spark, folder))
    scores = graph.pagerank(lst.select(F.col("product_id").alias("node")), graph.rank_chain_edges(lst))
    return scores.select(F.col("node").alias("product_id"), "score")


def approx_distinct_products(spark: SparkSession, folder: str, rsd: float = 0.01) -> DataFrame:
    """Per snapshot date: HyperLogLog++ estimate of distinct products (1% standard error), exact cards."""
    cards = tables.scraped_cards(spark, folder)
    return cards.groupBy("snapshot_date").agg(
        F.approx_count_distinct("product_id", rsd).cast("long").alias("products"),
        F.count(F.lit(1)).alias("cards"))


def heavy_hitter_authors(spark: SparkSession, folder: str, top: int = 20) -> DataFrame:
    """The ``top`` author keys by card count, in one aggregation pass over the raw cards.

    Cards are counted per raw author text with map-side partial aggregation (one pass, output
    the size of the distinct-author set, not the card table), keys are computed per distinct
    text, and the top keys are taken with a per-partition top-k.  Counts are exact, which is
    within any error bound an approximate sketch would promise.
    """
    cards = tables.scraped_cards(spark, folder)
    per_raw = cards.groupBy("author").agg(F.count(F.lit(1)).alias("n")).withColumn("author_key", name_key("author"))
    per_key = per_raw.where(F.col("author_key") != "").groupBy("author_key").agg(F.sum("n").alias("est_cards"))
    return per_key.orderBy(F.col("est_cards").desc(), "author_key").limit(top).select(
        "author_key", F.col("est_cards").cast("long"))
