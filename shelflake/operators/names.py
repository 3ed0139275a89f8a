"""Free-text names: variants, conflicts, clusters and shares under a normalised name key.

The name key needs Unicode normalisation, which runs in Python; so rows are first reduced to
distinct raw names with partial aggregates, and the key is computed once per distinct name
rather than once per card.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.text import name_key, strip


def _keyed_counts(df: DataFrame, name: str, by: list[str], key: str) -> DataFrame:
    """Counts per ``by`` and raw ``name``, then the normalised key of each distinct raw name."""
    counts = df.groupBy(*by, name).agg(F.count(F.lit(1)).alias("__n"))
    return counts.withColumn(key, name_key(name))


def author_share_monthly(lst: DataFrame) -> DataFrame:
    """Monthly share of listings per author key (case, padding and normal form merged)."""
    month = F.date_format("snapshot_date", "yyyy-MM")
    keyed = _keyed_counts(lst.withColumn("month", month), "author", ["month"], "author_key")
    per = keyed.groupBy("month", "author_key").agg(F.sum("__n").alias("listings"))
    totals = per.groupBy("month").agg(F.sum("listings").alias("__t"))
    return per.join(totals, "month").select("month", "author_key", "listings",
                                            (F.col("listings") / F.col("__t")).cast("double").alias("share"))


def publisher_concentration(lst: DataFrame, top: int = 5) -> DataFrame:
    """Per day: listings with a publisher, distinct publishers, HHI and the top-``top`` share."""
    from pyspark.sql import Window

    keyed = _keyed_counts(lst, "publisher", ["snapshot_date"], "publisher_key")
    per = (keyed.where(F.col("publisher_key").isNotNull() & (F.col("publisher_key") != ""))
           .groupBy("snapshot_date", "publisher_key").agg(F.sum("__n").alias("n")))
    w = Window.partitionBy("snapshot_date").orderBy(F.col("n").desc(), "publisher_key")
    ranked = per.withColumn("__r", F.row_number().over(w))
    day = ranked.groupBy("snapshot_date").agg(
        F.sum("n").alias("listings"), F.count(F.lit(1)).alias("publishers"),
        F.sum(F.col("n").cast("double") ** 2).alias("__sq"),
        F.sum(F.when(F.col("__r") <= top, F.col("n"))).alias("__top"))
    return day.select("snapshot_date", F.col("listings").cast("long"), "publishers",
                      (F.col("__sq") / (F.col("listings").cast("double") ** 2)).alias("hhi"),
                      (F.col("__top") / F.col("listings")).cast("double").alias("top5_share"))


def author_top10_days(lst: DataFrame, cutoff: int = 10) -> DataFrame:
    """Per author key: days and books with a top-``cutoff`` listing, and the first such day."""
    top = lst.where(F.col("rank") <= cutoff).select("author", "snapshot_date", "product_id")
    distinct = top.distinct()
    keyed = distinct.select("author").distinct().withColumn("author_key", name_key("author"))
    joined = distinct.join(keyed, "author")
    return joined.groupBy("author_key").agg(
        F.count_distinct("snapshot_date").alias("top10_days"),
        F.count_distinct("product_id").alias("top10_books"),
        F.min("snapshot_date").alias("first_day"))


def author_publisher_pairs(lst: DataFrame) -> DataFrame:
    """How often each author key appears with each publisher key: listings and books.

    Listings are first reduced to distinct (author, publisher, product) with counts, so keys are
    computed roughly once per book rather than once per listing.
    """
    per = (lst.groupBy("author", "publisher", "product_id").agg(F.count(F.lit(1)).alias("__n"))
           .withColumns({"author_key": name_key("author"), "publisher_key": name_key("publisher")}))
    return per.groupBy("author_key", "publisher_key").agg(
        F.sum("__n").alias("listings"), F.count_distinct("product_id").alias("books"))


def title_variants(cards: DataFrame) -> DataFrame:
    """Products shown under more than one (edge-stripped) title, with the sorted titles."""
    titles = cards.select("product_id", strip("title").alias("t")).distinct()
    counts = titles.groupBy("product_id").agg(F.count(F.lit(1)).alias("variants"))
    multi = counts.where(F.col("variants") >= 2)
    return (titles.join(multi, "product_id")
            .groupBy("product_id", "variants").agg(F.array_sort(F.collect_list("t")).alias("titles")))


def product_author_conflicts(cards: DataFrame) -> DataFrame:
    """Products credited to several author keys across all raw cards."""
    raw = cards.groupBy("product_id", "author").agg(F.count(F.lit(1)).alias("__n"))
    keys = raw.select("author").distinct().withColumn("author_key", name_key("author"))
    keyed = raw.join(keys, "author")
    per = keyed.groupBy("product_id").agg(F.count_distinct("author_key").alias("__k"), F.sum("__n").alias("cards"))
    multi = per.where(F.col("__k") >= 2)
    distinct_keys = keyed.select("product_id", "author_key").distinct().join(multi.select("product_id"), "product_id")
    authors = distinct_keys.groupBy("product_id").agg(F.array_sort(F.collect_list("author_key")).alias("authors"))
    return authors.join(multi, "product_id").select("product_id", "authors", F.col("cards").cast("long"))


def author_name_variants(cards: DataFrame) -> DataFrame:
    """Author keys written with several raw spellings, with the spellings and card count."""
    raw = cards.groupBy("author").agg(F.count(F.lit(1)).alias("__n")).withColumn("author_key", name_key("author"))
    raw = raw.where(F.col("author_key") != "")
    per = raw.groupBy("author_key").agg(F.count(F.lit(1)).alias("__s"), F.sum("__n").alias("cards"))
    multi = per.where(F.col("__s") >= 2)
    spellings = (raw.join(multi.select("author_key"), "author_key")
                 .groupBy("author_key").agg(F.array_sort(F.collect_list("author")).alias("spellings")))
    return spellings.join(multi, "author_key").select("author_key", "spellings", F.col("cards").cast("long"))


def publisher_debuts_monthly(lst: DataFrame) -> DataFrame:
    """Per month and publisher key: books listed for the first time that month.

    A book's debut is its earliest listing (smallest run id); it is credited to the publisher
    shown on that listing.  The first listing per book is a ``min_by`` aggregate with partial
    results, so a book listed in every run costs one partial row per task.
    """
    first = lst.groupBy("product_id").agg(
        F.min_by(F.struct("snapshot_date", "publisher"), F.struct("run_id", "rank")).alias("f"))
    per = (first.select(F.date_format("f.snapshot_date", "yyyy-MM").alias("month"), F.col("f.publisher").alias("publisher"))
           .groupBy("month", "publisher").agg(F.count(F.lit(1)).alias("__n"))
           .withColumn("publisher_key", name_key("publisher")))
    return per.groupBy("month", "publisher_key").agg(F.sum("__n").alias("debuts"))
