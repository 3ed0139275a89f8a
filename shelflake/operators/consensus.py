"""One ranking of all books from many lists that each rank only some of them.

Mean ranks are unfair to books that met strong lists.  Here every book has a strength, and a list is read as
drawn from the top: each place goes to one of the books not yet placed, with a chance in proportion to its
strength (the Plackett-Luce model).  The strengths under which the given lists are likeliest are the consensus.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.session import checkpoint_root

#: Lists are kept in blocks of about this many places.  A round sends each strength once to a block, not to every place.
BLOCK_PLACES = 200_000


def block_rivals(lists: pa.Table, books: pa.Table) -> pa.Table:
    """``books`` of a block with the wins that their rivals in its ``lists`` let expect, as ``rivals``.

    A list holds the numbers of its books from the top, ``books`` the logarithm of each one's strength.
    """
    strength, rivals = np.zeros(len(books)), np.zeros(len(books))
    number = books["number"].to_numpy()
    strength[number] = np.exp(books["ahead"].to_numpy())
    column = lists["places"].combine_chunks()
    sizes, places = column.value_lengths().to_numpy(), column.flatten().to_numpy()
    starts = np.cumsum(sizes) - sizes
    for size in np.unique(sizes):  # lists of one length are summed side by side
        of_lists = places[starts[sizes == size][:, None] + np.arange(size)]
        left = np.cumsum(strength[of_lists][:, ::-1], axis=1)[:, ::-1]
        draws = 1 / left
        draws[:, -1] = 0  # the last place is not won against anyone
        rivals += np.bincount(of_lists.ravel(), np.cumsum(draws, axis=1).ravel(), len(books))
    return books.drop_columns(["of_block", "number"]).append_column("rivals", pa.array(rivals[number]))


def consensus_strengths(lst: DataFrame, imagined: float = 3.0, tolerance: float = 1e-3, memory: int = 20) -> DataFrame:
    """``product_id, runs_listed, strength`` from listings; the chance that a stands above b is a / (a + b).

    Each book also wins and loses ``imagined`` times against a book of strength 1.  This keeps strengths finite
    where a book is always first or last, holds back books seen in few lists, and makes lists comparable that
    share no book.  Books of equal rank in a run are taken in the order of their ids.

    A round divides a book's wins by what its rivals let expect.  It is one join of books with the blocks of lists
    that hold them, and one sum for each book; only a run, which is one page, is ordered as a whole, and that once.
    Groups of books that seldom meet move towards each other by tiny steps only, the tinier the more lists there are.
    So the next strengths are extrapolated from the last ``memory`` rounds (Anderson acceleration).
    The fit ends when no strength changes by more than a factor of 1 + ``tolerance`` in a round, and no book's wins
    are off by more than ``tolerance`` of the imagined ones: many lists make steps tiny long before they lead nowhere.
    """
    checkpoint_root(lst.sparkSession)
    listed = lst.where("product_id is not null").select("run_id", "product_id", "rank").checkpoint()
    blocks = -(-listed.count() // BLOCK_PLACES) or 1
    places = listed.withColumn("block", F.pmod(F.hash("run_id"), F.lit(blocks)))
    last = F.row_number().over(Window.partitionBy("run_id").orderBy(F.col("rank").desc(), F.col("product_id").desc())) == 1
    none = F.expr("cast(array() as array<double>)")
    books = places.withColumn("won", F.when(last, 0.0).otherwise(1.0)).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("runs_listed"), (F.sum("won") + imagined).alias("wins")).select(
        "*", *[F.lit(start).alias(c) for c, start in {"ahead": 0.0, "moved": float("inf"), "score": 0.0, "step": 0.0}.items()], none.alias("scores"), none.alias("steps")).checkpoint()
    numbered = places.select("block", "product_id").distinct().withColumn(
        "number", F.row_number().over(Window.partitionBy("block").orderBy("product_id")) - 1).checkpoint()
    lists = places.join(numbered, ["block", "product_id"]).groupBy("block", "run_id").agg(
        F.sort_array(F.collect_list(F.struct("rank", "product_id", "number"))).alias("places")).select(
        "block", F.col("places.number").alias("places")).checkpoint()
    products = np.zeros((memory, memory))  # of the remembered changes with one another
    known, before = -1, float("inf")  # changes between rounds that are remembered, and how far the last round was off
    while True:
        sent = numbered.join(books, "product_id").select(F.col("block").alias("of_block"), "number", "product_id", "ahead")
        found = lists.groupBy("block").cogroup(sent.groupBy("of_block")).applyInArrow(
            block_rivals, "product_id string, ahead double, rivals double")
        rivals = found.groupBy("product_id").agg(F.sum("rivals").alias("rivals"))
        score = F.log(F.col("wins") / (F.col("rivals") + 2 * imagined / (1 + F.exp("ahead"))))
        both = books.join(rivals, "product_id").withColumn("new", score).withColumn("off", F.col("new") - F.col("ahead"))
        known = min(known + 1, memory)
        changes = {"scores": F.col("new") - F.col("score"), "steps": F.col("off") - F.col("step")}
        books = both.select("product_id", "runs_listed", "wins", "ahead", "moved", F.col("new").alias("score"), F.col("off").alias("step"), *[
            (F.slice(F.concat(F.array(change), c), 1, known) if known else none).alias(c) for c, change in changes.items()]).checkpoint()
        steps = [F.col("steps")[i] for i in range(known)]
        moved, missed, off, *sums = books.agg(F.max("moved"), F.max(F.col("wins") * F.abs("step")), F.sum(F.col("wins") * F.col("step") ** 2), *[
            F.sum(F.col("wins") * one * other) for one in ([F.col("step"), steps[0]] if known else []) for other in steps]).first()
        if moved is None or (moved <= tolerance and missed <= tolerance * imagined) or off == 0:
            return books.select("product_id", "runs_listed", F.exp("score").alias("strength"))
        if known:  # only those of the latest change are new
            products[1:, 1:] = products[:-1, :-1].copy()
            products[0, :known] = products[:known, 0] = sums[known:]
        if off > 4 * before:  # extrapolated too far: go on from here without what was remembered
            known = 0
        before = off
        shares = np.linalg.lstsq(products[:known, :known], np.array(sums[:known]), rcond=1e-12)[0] if known else []
        ahead = F.col("score")
        if known:
            ahead -= F.aggregate(F.zip_with("scores", F.array(*map(F.lit, map(float, shares))), lambda a, b: a * b), F.lit(0.0), lambda a, b: a + b)
        books = books.withColumn("next", ahead).withColumn("moved", F.abs(F.col("next") - F.col("ahead"))).withColumn("ahead", F.col("next")).drop("next")


cloudpickle.register_pickle_by_value(sys.modules[__name__])
