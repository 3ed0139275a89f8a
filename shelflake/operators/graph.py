"""Graph algorithms as iterated DataFrame joins: connected components and PageRank.

Both iterate on the executors; the Spark driver only sees one number per check (whether the edge set
changed, or how far the scores moved) to decide when to stop.  Each round's state is
checkpointed to the shared folder, so lineage stays one round deep and a lost executor costs
at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.text import name_key


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    return both.where(F.col("src") != F.col("dst")).distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """Connected components by alternating large-star and small-star contraction.

    ``edges``: undirected ``(src, dst)`` rows between comparable node ids.  Returns
    ``(node, root)`` with ``root`` the least node id of the node's component.  Each step sends
    every node's edges to the least id in its neighbourhood (so a node emits at most its degree in
    edges, never pairs of neighbours), and the number of rounds grows with the logarithm of the
    component size rather than its diameter.  Neighbourhood minima are partial aggregates.
    """
    current = _undirected(edges).checkpoint(eager=True)
    while True:
        lows = current.groupBy("src").agg(F.min("dst").alias("m"))
        large = (current.where(F.col("dst") > F.col("src")).join(lows, "src")
                 .select(F.col("dst").alias("src"), F.least(F.col("src"), F.col("m")).alias("dst")))
        large = _undirected(large).checkpoint(eager=True)
        below = large.where(F.col("dst") < F.col("src"))
        lows2 = below.groupBy("src").agg(F.min("dst").alias("m"))
        small = (below.join(lows2, "src").select(F.col("dst").alias("src"), "m")
                 .unionByName(lows2.select("src", "m"))
                 .select("src", F.col("m").alias("dst")))
        nxt = _undirected(small).checkpoint(eager=True)
        if nxt.count() == current.count() and nxt.exceptAll(current).limit(1).count() == 0:
            roots = nxt.groupBy("src").agg(F.min("dst").alias("m"))
            return roots.select(F.col("src").alias("node"), F.least("src", "m").alias("root"))
        current = nxt


def author_name_clusters(cards: DataFrame) -> DataFrame:
    """Clusters of raw author spellings linked by a shared product or an equal name key.

    Returns ``author`` (raw text), ``cluster`` (least name key in the component) and
    ``cluster_size`` (raw spellings in it).  Spellings whose key is empty are not nodes.
    The graph links each spelling to its products and to its key (never spelling to spelling),
    and its components come from :func:`star_components`.
    """
    pairs = cards.select("author", "product_id").distinct()
    nodes = (pairs.select("author").distinct().withColumn("author_key", name_key("author"))
             .where(F.col("author_key") != "").checkpoint(eager=True))
    spelling = F.concat(F.lit("a:"), "author")
    by_product = pairs.join(nodes.select("author"), "author").select(
        spelling.alias("src"), F.concat(F.lit("p:"), "product_id").alias("dst"))
    by_key = nodes.select(spelling.alias("src"), F.concat(F.lit("k:"), "author_key").alias("dst"))
    roots = star_components(by_product.unionByName(by_key))
    members = nodes.join(roots.withColumnRenamed("node", "__node"), F.concat(F.lit("a:"), "author") == F.col("__node"))
    clusters = members.groupBy("root").agg(F.min("author_key").alias("cluster"),
                                           F.count(F.lit(1)).alias("cluster_size"))
    return members.join(clusters, "root").select("author", "cluster", "cluster_size")


def work_ids(cards: DataFrame) -> DataFrame:
    """``product_id, work_id``: editions of one work, which share a title and an author in any listing.

    Names are compared by key, and empty ones link nothing.  Products are linked to the names they were
    listed under, never to each other.  A work is named by its smallest product id.
    """
    names = cards.select("product_id", "title", "author").distinct()
    keyed = names.withColumns({"title_key": name_key("title"), "author_key": name_key("author")}).where("title_key != '' and author_key != ''")
    product = F.concat(F.lit("p:"), "product_id")
    links = keyed.select(product.alias("src"), F.concat_ws("\u0000", F.lit("k:"), "title_key", "author_key").alias("dst"))
    roots = star_components(links).where(F.col("node").startswith("p:")).select(F.substring("node", 3, 2**31 - 1).alias("product_id"), "root")
    least = roots.groupBy("root").agg(F.min("product_id").alias("work_id"))
    known = roots.join(least, "root").select("product_id", "work_id")
    rest = names.select("product_id").distinct().join(known, "product_id", "left_anti")
    return known.unionByName(rest.withColumn("work_id", F.col("product_id")))


def work_ranking(cards: DataFrame) -> DataFrame:
    """Per run and work: ``place`` among the run's works, ``best_rank``, and how many ``editions`` are listed."""
    ranks = cards.groupBy("run_id", "product_id").agg(F.min("rank").alias("rank"))
    works = ranks.join(work_ids(cards), "product_id").groupBy("run_id", "work_id").agg(
        F.min("rank").alias("best_rank"), F.count(F.lit(1)).alias("editions"))
    place = F.row_number().over(Window.partitionBy("run_id").orderBy("best_rank", "work_id")).cast("long")
    return works.select("run_id", "work_id", place.alias("place"), "best_rank", "editions")


def rank_chain_edges(lst: DataFrame) -> DataFrame:
    """Weighted links from each listed product to the one ranked just above it in a run."""
    w = Window.partitionBy("run_id").orderBy("rank")
    chained = lst.select("product_id", F.lag("product_id").over(w).alias("dst"))
    return (chained.where(F.col("dst").isNotNull())
            .groupBy(F.col("product_id").alias("src"), "dst").agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tol: float = 1e-11,
             rounds_per_check: int = 20) -> DataFrame:
    """PageRank with uniform teleport and dangling mass spread uniformly; scores sum to 1.

    ``nodes``: ``(node)``; ``edges``: ``(src, dst, w)`` with positive weights.

    Spreading dangling mass couples every node to a global sum each round.  Instead this solves
    ``x = 1/N + damping * P^T x`` (P the row-normalised link matrix, zero rows for dangling
    nodes), which needs no global value: the PageRank vector is ``x / sum(x)``, because adding the
    dangling mass uniformly only rescales the solution.  So ``rounds_per_check`` rounds run as
    one job (each a join and an aggregate; a self-row per node keeps nodes without in-links),
    the result is checkpointed, and the Spark driver only reads the change since the last check.
    Iteration stops when that change, relative to ``sum(x)``, is below ``tol``.
    """
    nodes = nodes.select("node").distinct().checkpoint(eager=True)
    n = nodes.count()
    if n == 0:
        return nodes.withColumn("score", F.lit(0.0))
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    links = edges.join(out_w, "src").select("src", "dst", (F.col("w") / F.col("out")).alias("p"))
    selves = nodes.select(F.col("node").alias("src"), F.col("node").alias("dst"), F.lit(0.0).alias("p"))
    table = links.unionByName(selves).checkpoint(eager=True)
    x = nodes.select("node", F.lit(1.0 / n).alias("x")).checkpoint(eager=True)
    while True:
        previous = x
        for _ in range(rounds_per_check):
            flow = (table.join(x.select(F.col("node").alias("src"), "x"), "src")
                    .groupBy("dst").agg(F.sum(F.col("p") * F.col("x")).alias("inflow")))
            x = flow.select(F.col("dst").alias("node"), (F.lit(1.0 / n) + damping * F.col("inflow")).alias("x"))
        x = x.checkpoint(eager=True)
        stats = (x.join(previous.withColumnRenamed("x", "prev"), "node")
                 .agg(F.sum(F.abs(F.col("x") - F.col("prev"))).alias("delta"), F.sum("x").alias("total")).first())
        if stats["delta"] <= tol * stats["total"]:
            return x.select("node", (F.col("x") / F.lit(stats["total"])).alias("score"))
