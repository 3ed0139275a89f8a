"""Queries that train and apply models over the typed-card history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.operators import learn
from shelflake.operators.listings import listings
from shelflake.session import checkpoint_root
from shelflake.sources import tables

TRAIN_BEFORE = "2026-07-01"


def top10_next_day_model(spark: SparkSession, folder: str, train_before: str = TRAIN_BEFORE) -> DataFrame:
    """Next-day top-ten probability for every listed product-day from ``train_before`` on."""
    lst = listings(tables.typed_cards(spark, folder), "snapshot_date")
    return learn.top10_next_day(lst, train_before)


def binding_classifier(spark: SparkSession, folder: str, new_from: str = TRAIN_BEFORE) -> DataFrame:
    """The binding of listings that name none, and of all listings of books new since ``new_from``.

    Returns ``run_id, product_id, predicted_binding, probability``.
    """
    checkpoint_root(spark)
    lst = listings(tables.daily_cards(spark, folder), "publisher", "pub_year", "price", "list_price", "binding",
                   "snapshot_date").checkpoint()
    books = learn.book_signals(lst, new_from).checkpoint()
    asked = lst.join(books.select("product_id", "new"), "product_id").where(F.col("new") | (F.col("binding") == learn.BINDINGS_UNKNOWN))
    return asked.join(learn.predict_bindings(books), "product_id").select("run_id", "product_id", "predicted_binding", "probability")


def list_survival_model(spark: SparkSession, folder: str) -> DataFrame:
    """Expected further snapshot days on the list of each book that is listed on the last one.

    The model learns from all earlier days, so no scored row was trained on:
    ``product_id, as_of, days_so_far, predicted_days_left``.
    """
    checkpoint_root(spark)
    examples = learn.streak_examples(listings(tables.typed_cards(spark, folder), "snapshot_date")).checkpoint()
    current = examples.where(F.col("ends").isNull())
    return learn.predict_days_left(learn.survival_model(examples), current).select(
        "product_id", F.col("snapshot_date").alias("as_of"), "days_so_far", "predicted_days_left")


def books_listed_together(spark: SparkSession, folder: str) -> DataFrame:
    """Sets of books that share the top ten in at least one run of twenty, to find series and joint campaigns."""
    return learn.books_listed_together(listings(tables.typed_cards(spark, folder)))
