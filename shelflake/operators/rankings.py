"""Analytics over listings: how books move, enter, leave and stay on the list.

Inputs are listings (:func:`shelflake.operators.listings.listings`).  Comparisons between a run
and the run before it join listings to :func:`shelflake.operators.sequence.run_predecessors` on
run ids, so they shuffle by key instead of ordering the whole table in one window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.operators.sequence import run_predecessors


def book_daily_best_rank(lst: DataFrame) -> DataFrame:
    """Per product and day: best rank, runs listing it and mean rank."""
    return lst.groupBy("product_id", "snapshot_date").agg(
        F.min("rank").alias("best_rank"),
        F.count("run_id").alias("runs_listed"),
        F.avg("rank").cast("double").alias("mean_rank"))


def days_on_list(lst: DataFrame, top: int = 10) -> DataFrame:
    """Lifetime per product: first/last day, distinct days and runs, best rank, top-ten runs."""
    return lst.groupBy("product_id").agg(
        F.min("snapshot_date").alias("first_date"),
        F.max("snapshot_date").alias("last_date"),
        F.count_distinct("snapshot_date").alias("days_listed"),
        F.count("run_id").alias("runs_listed"),
        F.min("rank").alias("best_rank"),
        F.sum((F.col("rank") <= top).cast("long")).alias("top10_runs"))


def _with_prev(lst: DataFrame) -> tuple[DataFrame, DataFrame]:
    pairs = run_predecessors(lst).where(F.col("prev_run_id").isNotNull())
    return pairs, lst.select("run_id", "product_id", "rank")


def new_entries(lst: DataFrame) -> DataFrame:
    """Per run, products not listed in the run just before it (the first run gives none)."""
    pairs, cur = _with_prev(lst)
    prev = cur.select(F.col("run_id").alias("prev_run_id"), "product_id")
    return (cur.join(pairs, "run_id")
            .join(prev, ["prev_run_id", "product_id"], "left_anti")
            .select("run_id", "product_id", "rank"))


def dropouts(lst: DataFrame) -> DataFrame:
    """Per run, products of the run just before it that are gone, with their previous rank."""
    pairs, cur = _with_prev(lst)
    prev = cur.select(F.col("run_id").alias("prev_run_id"), "product_id", F.col("rank").alias("prev_rank"))
    return (prev.join(pairs, "prev_run_id")
            .join(cur.select("run_id", "product_id"), ["run_id", "product_id"], "left_anti")
            .select("run_id", "product_id", "prev_rank"))


def rank_moves(lst: DataFrame) -> DataFrame:
    """Rank change of products listed in a run and in the run before it (positive = climbed)."""
    pairs, cur = _with_prev(lst)
    return _moves(pairs, cur)


def _moves(pairs: DataFrame, cur: DataFrame) -> DataFrame:
    prev = cur.select(F.col("run_id").alias("prev_run_id"), "product_id", F.col("rank").alias("prev_rank"))
    return (cur.join(pairs, "run_id").join(prev, ["prev_run_id", "product_id"])
            .select("run_id", "product_id", "prev_rank", "rank",
                    (F.col("prev_rank") - F.col("rank")).alias("change")))


def biggest_climbers(lst: DataFrame, top: int = 5) -> DataFrame:
    """Per day, the ``top`` largest climbs (ties by run id, then product id).

    ``row_number() <= top`` is planned as a WindowGroupLimit before and after the shuffle, so at
    most ``top`` rows per day and task cross the network.
    """
    dates = lst.select("run_id", "snapshot_date").distinct()
    climbs = rank_moves(lst).where(F.col("change") > 0).join(dates, "run_id")
    w = Window.partitionBy("snapshot_date").orderBy(F.col("change").desc(), "run_id", "product_id")
    return (climbs.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= top)
            .select("snapshot_date", "position", "run_id", "product_id", "change"))


def longest_streak(cards: DataFrame) -> DataFrame:
    """Longest stretch of consecutive calendar days each product was listed.

    Rows are first reduced to distinct ``(product, day)``, so a product's window holds at most
    one row per calendar day of the data's span, however many runs and cards there are.
    """
    days = cards.select("product_id", "snapshot_date").distinct()
    w = Window.partitionBy("product_id").orderBy("snapshot_date")
    islands = days.withColumn("__g", F.date_sub("snapshot_date", F.row_number().over(w).cast("int")))
    streaks = islands.groupBy("product_id", "__g").agg(F.count(F.lit(1)).cast("int").alias("len"),
                                                      F.min("snapshot_date").alias("start"))
    best = F.max_by("start", F.struct(F.col("len"), F.negative(F.datediff("start", F.lit("1970-01-01")))))
    return streaks.groupBy("product_id").agg(
        F.max("len").alias("streak_days"), best.alias("streak_start"),
        F.count(F.lit(1)).cast("int").alias("streaks"))


def weekly_top_books(lst: DataFrame, top: int = 10, cutoff: int = 10) -> DataFrame:
    """Per ISO week (Monday), the ``top`` products with the most runs ranked <= ``cutoff``."""
    week = F.date_trunc("week", F.col("snapshot_date").cast("timestamp")).cast("date")
    counts = (lst.where(F.col("rank") <= cutoff).withColumn("week", week)
              .groupBy("week", "product_id")
              .agg(F.count(F.lit(1)).alias("top10_runs"), F.min("rank").alias("best_rank")))
    w = Window.partitionBy("week").orderBy(F.col("top10_runs").desc(), "best_rank", "product_id")
    return (counts.withColumn("position", F.row_number().over(w).cast("int"))
            .where(F.col("position") <= top)
            .select("week", "position", "product_id", "top10_runs", "best_rank"))


def list_overlap(lst: DataFrame, cutoff: int = 20) -> DataFrame:
    """Jaccard similarity of the top ``cutoff`` sets of each run and the run before it."""
    pairs = run_predecessors(lst).where(F.col("prev_run_id").isNotNull())
    top = lst.where(F.col("rank") <= cutoff).select("run_id", "product_id")
    sizes = top.groupBy("run_id").agg(F.count(F.lit(1)).alias("n"))
    prev_top = top.select(F.col("run_id").alias("prev_run_id"), "product_id")
    common = (top.join(pairs, "run_id").join(prev_top, ["prev_run_id", "product_id"])
              .groupBy("run_id").agg(F.count(F.lit(1)).alias("common")))
    prev_sizes = sizes.select(F.col("run_id").alias("prev_run_id"), F.col("n").alias("pn"))
    out = (pairs.join(sizes, "run_id", "left").join(prev_sizes, "prev_run_id", "left").join(common, "run_id", "left")
           .select("run_id", "prev_run_id", F.coalesce("common", F.lit(0)).cast("long").alias("common"),
                   F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("pn", F.lit(0)).alias("pn")))
    union = F.col("n") + F.col("pn") - F.col("common")
    return out.select("run_id", "prev_run_id", "common",
                      F.when(union > 0, F.col("common") / union).cast("double").alias("jaccard"))


def rank_correlation(lst: DataFrame) -> DataFrame:
    """Spearman correlation between each run and the run before it, over products in both.

    Positions are re-ranked 1..m inside the common set with windows per run (a run is one
    page, so its window is bounded by the page's card count).
    """
    pairs, cur = _with_prev(lst)
    moves = _moves(pairs, cur)
    by_cur = Window.partitionBy("run_id").orderBy("rank")
    by_prev = Window.partitionBy("run_id").orderBy("prev_rank")
    ranked = moves.withColumns({"p1": F.row_number().over(by_cur), "p2": F.row_number().over(by_prev)})
    agg = ranked.groupBy("run_id").agg(F.count(F.lit(1)).alias("m"),
                                       F.sum(((F.col("p1") - F.col("p2")) ** 2)).alias("d2"))
    m = F.coalesce(F.col("m"), F.lit(0)).cast("long")
    rho = F.lit(1.0) - F.lit(6.0) * F.col("d2") / (m.cast("double") * (m.cast("double") ** 2 - 1))
    return (pairs.join(agg, "run_id", "left")
            .select("run_id", "prev_run_id", m.alias("common"), F.when(m >= 2, rho).cast("double").alias("spearman")))


def rank_gaps_audit(cards: DataFrame) -> DataFrame:
    """Runs where one product occupies several places: ranks, products, repeated products, max rank."""
    distinct = cards.select("run_id", "rank", "product_id").dropDuplicates(["run_id", "rank"])
    per_product = distinct.groupBy("run_id", "product_id").agg(F.count(F.lit(1)).alias("n"),
                                                               F.max("rank").alias("mr"))
    return (per_product.groupBy("run_id").agg(
        F.sum("n").alias("cards"), F.count(F.lit(1)).alias("books"),
        F.sum((F.col("n") > 1).cast("long")).alias("repeated"), F.max("mr").alias("max_rank"))
        .where(F.col("repeated") > 0)
        .select("run_id", F.col("cards").cast("long"), "books", "repeated", "max_rank"))


def rank_volatility(lst: DataFrame) -> DataFrame:
    """Per product and ISO week (Monday): listings, best and worst rank, spread and std deviation."""
    week = F.date_trunc("week", F.col("snapshot_date").cast("timestamp")).cast("date")
    return (lst.withColumn("week", week).groupBy("week", "product_id")
            .agg(F.count(F.lit(1)).alias("runs"), F.min("rank").alias("best_rank"), F.max("rank").alias("worst_rank"),
                 F.stddev_samp("rank").cast("double").alias("rank_stddev"))
            .select("week", "product_id", "runs", "best_rank", "worst_rank",
                    (F.col("worst_rank") - F.col("best_rank")).alias("rank_spread"), "rank_stddev"))
