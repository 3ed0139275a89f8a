"""Names that differ by one typing slip: a letter missing, changed or swapped with its neighbour.

Comparing every name with every other grows with the square of their number.  Instead each name is
listed with all its *remainders*, the texts left when one letter is taken out.  Two names are one slip
apart exactly when they have a remainder in common whose letters were taken out at matching places, so an
equality join on the remainder finds all pairs.  A remainder belongs only to names that are themselves a
few letters apart, never to all names with a common part, so its group stays small however many names there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelflake.functions.text import name_key

#: Names with fewer letters are left out: Ana and Eva are people, not slips.
SHORTEST_NAME = 6


def remainders(names: DataFrame) -> DataFrame:
    """Each ``name`` once whole (``at`` 0, no ``letter``) and once without each of its letters."""
    without = F.transform(
        F.sequence(F.lit(1), F.length("name")),
        lambda i: F.struct(i.alias("at"), F.substring("name", i, F.lit(1)).alias("letter"),
                           F.concat(F.substring("name", F.lit(1), i - 1), F.substring("name", i + 1, F.length("name"))).alias("rest")))
    whole = F.array(F.struct(F.lit(0).alias("at"), F.lit("").alias("letter"), F.col("name").alias("rest")))
    return names.select("name", F.inline(F.concat(whole, without)))


def one_slip_apart(names: DataFrame, shortest: int = SHORTEST_NAME) -> DataFrame:
    """Pairs ``name < other`` of distinct names one slip apart, with the kind of ``slip``.

    ``names`` has one text column ``name``; nulls, repeats and names under ``shortest`` letters take no
    part.  ``slip`` is ``letter`` (one more or less), ``change`` (another letter) or ``swap`` (two
    neighbours in the wrong order).
    """
    parts = remainders(names.where(F.length("name") >= shortest).distinct())
    left, right = parts.alias("l"), parts.alias("r")
    gap = F.abs(F.col("l.at") - F.col("r.at"))
    slip = (F.when((F.col("l.at") == 0) | (F.col("r.at") == 0), "letter")
            .when(gap == 0, "change")
            .when((gap == 1) & (F.col("l.letter") == F.col("r.letter")), "swap"))
    pairs = left.join(right, (F.col("l.rest") == F.col("r.rest")) & (F.col("l.name") < F.col("r.name")))
    return (pairs.select(F.col("l.name").alias("name"), F.col("r.name").alias("other"), slip.alias("slip"))
            .where("slip is not null").distinct())


def author_misspellings(cards: DataFrame, shortest: int = SHORTEST_NAME) -> DataFrame:
    """Author names that may be misspellings of more frequent ones, with the evidence for it.

    Names are compared by key, so case, spacing and Unicode form never count as slips.  Of each pair the
    name with fewer cards is ``author_key`` and the other ``likely_key`` (ties: the smaller key is the
    likely one).  ``shared_books`` counts products listed under both, which all but proves a slip; without
    any, the two may be different people.
    """
    raw = cards.groupBy("author", "product_id").agg(F.count(F.lit(1)).alias("n"))
    keys = raw.select("author").distinct().withColumn("key", name_key("author")).where("key != ''")
    books = raw.join(keys, "author").groupBy("key", "product_id").agg(F.sum("n").alias("n")).checkpoint(eager=True)
    totals = books.groupBy("key").agg(F.sum("n").alias("n"))
    pairs = one_slip_apart(totals.select(F.col("key").alias("name")), shortest)
    counted = (pairs.join(totals.select(F.col("key").alias("name"), F.col("n").alias("name_cards")), "name")
               .join(totals.select(F.col("key").alias("other"), F.col("n").alias("other_cards")), "other"))
    # ``name`` is the smaller key, so it is the rarer one only if it has strictly fewer cards.
    rarer = F.col("name_cards") < F.col("other_cards")
    ordered = counted.select(
        F.when(rarer, F.col("name")).otherwise(F.col("other")).alias("author_key"),
        F.when(rarer, F.col("other")).otherwise(F.col("name")).alias("likely_key"), "slip",
        F.least("name_cards", "other_cards").alias("cards"), F.greatest("name_cards", "other_cards").alias("likely_cards"))
    shared = (ordered.select("author_key", "likely_key")
              .join(books.select(F.col("key").alias("author_key"), "product_id"), "author_key")
              .join(books.select(F.col("key").alias("likely_key"), "product_id"), ["likely_key", "product_id"])
              .groupBy("author_key", "likely_key").agg(F.count(F.lit(1)).alias("shared_books")))
    return (ordered.join(shared, ["author_key", "likely_key"], "left")
            .select("author_key", "likely_key", "slip", "cards", "likely_cards",
                    F.coalesce("shared_books", F.lit(0)).cast("long").alias("shared_books")))
