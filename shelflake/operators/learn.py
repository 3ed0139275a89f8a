"""Learned estimates over the listing history, trained and applied with Spark ML.

Features are built with DataFrame joins and aggregates (no per-row Python), and models are
Spark ML estimators, so training is distributed like any other aggregation.  Every feature of an
example uses only rows dated on or before the example's own date.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.fpm import FPGrowth
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions.text import name_key


def daily_listing_features(lst: DataFrame, cutoff: int = 10) -> DataFrame:
    """Per product and listed day: today's rank summary plus history up to and including today."""
    daily = lst.groupBy("product_id", "snapshot_date").agg(
        F.min("rank").alias("best_rank"), F.avg("rank").alias("mean_rank"),
        F.count(F.lit(1)).alias("runs"), F.sum((F.col("rank") <= cutoff).cast("long")).alias("top_runs"))
    prev = daily.select("product_id", F.date_add("snapshot_date", 1).alias("snapshot_date"),
                        F.col("best_rank").alias("prev_best"), F.col("top_runs").alias("prev_top"))
    # A product's window holds one row per day it was listed: bounded by the calendar span.
    hist = Window.partitionBy("product_id").orderBy("snapshot_date").rowsBetween(Window.unboundedPreceding, 0)
    return (daily.join(prev, ["product_id", "snapshot_date"], "left")
            .withColumns({
                "log_best": F.log1p("best_rank"), "log_mean": F.log1p("mean_rank"),
                "top_frac": F.col("top_runs") / F.col("runs"),
                "listed_yesterday": F.col("prev_best").isNotNull().cast("double"),
                "log_prev_best": F.log1p(F.coalesce("prev_best", F.lit(1000))),
                "top_yesterday": (F.coalesce("prev_top", F.lit(0)) > 0).cast("double"),
                "log_days_so_far": F.log1p(F.count(F.lit(1)).over(hist)),
                "top_days_so_far": F.sum((F.col("top_runs") > 0).cast("long")).over(hist).cast("double"),
            }))


TOP10_FEATURES = ["log_best", "log_mean", "top_frac", "listed_yesterday", "log_prev_best", "top_yesterday",
                  "log_days_so_far", "top_days_so_far"]


def top10_next_day(lst: DataFrame, train_before: str, cutoff: int = 10) -> DataFrame:
    """Probability that a listed product is in the top ``cutoff`` on the next calendar day.

    Trains a logistic regression on examples dated before ``train_before`` and scores every
    example from ``train_before`` to the day before the last listed date.
    """
    feats = daily_listing_features(lst, cutoff)
    nxt = (feats.where(F.col("top_runs") > 0)
           .select("product_id", F.date_sub("snapshot_date", 1).alias("snapshot_date"), F.lit(1).alias("label")))
    examples = (feats.join(nxt, ["product_id", "snapshot_date"], "left")
                .withColumn("label", F.coalesce("label", F.lit(0)).cast("int")))
    last = lst.agg(F.max("snapshot_date")).first()[0]
    model = Pipeline(stages=[
        VectorAssembler(inputCols=TOP10_FEATURES, outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.001),
    ]).fit(examples.where(F.col("snapshot_date") < F.lit(train_before)).withColumn("label", F.col("label").cast("double")))
    scoring = examples.where((F.col("snapshot_date") >= F.lit(train_before)) & (F.col("snapshot_date") < F.lit(last)))
    return (model.transform(scoring)
            .select("product_id", "snapshot_date", "label",
                    vector_to_array("probability")[1].cast("double").alias("probability")))


BINDINGS_UNKNOWN = "n/a"
BINDINGS = ["Tapa Blanda", "Tapa Dura", "Rústica con Solapas", "Rústica"]
BINDING_FEATURES = ["log_price", "log_full", "year", *(f"share{i}" for i in range(len(BINDINGS)))]


def book_signals(lst: DataFrame, new_from: str) -> DataFrame:
    """One row per book: its price level, publisher and year, and what its listings say of the binding.

    ``binding`` is set if all named listings agree.  A book first listed on ``new_from`` or later is
    ``new``; its binding is never used to learn.
    """
    full = F.greatest("list_price", "price")
    return lst.groupBy("product_id").agg(
        F.avg(F.log1p("price")).alias("log_price"), F.avg(F.log1p(full)).alias("log_full"),
        F.max("pub_year").cast("double").alias("year"), F.min("publisher").alias("publisher"),
        F.min(F.when(F.col("binding") != BINDINGS_UNKNOWN, F.col("binding"))).alias("low"),
        F.max(F.when(F.col("binding") != BINDINGS_UNKNOWN, F.col("binding"))).alias("high"),
        (F.min("snapshot_date") >= F.lit(new_from).cast("date")).alias("new"),
    ).withColumns({
        "binding": F.when(F.col("low") == F.col("high"), F.col("low")),
        "publisher_key": F.coalesce(name_key("publisher"), F.lit("?")),
    }).drop("low", "high", "publisher")


def predict_bindings(books: DataFrame) -> DataFrame:
    """``product_id, predicted_binding, probability`` of every book.

    A book that is not new keeps the binding that its listings name.  For the others a random forest
    learns from the books that are not new: price level, year, and how often the publisher uses each
    binding.
    """
    known = books.where(~F.col("new") & F.col("binding").isin(BINDINGS))
    by_publisher = known.groupBy("publisher_key").agg(
        *(F.sum((F.col("binding") == b).cast("int")).alias(f"n{i}") for i, b in enumerate(BINDINGS)))
    counts = [F.coalesce(f"n{i}", F.lit(0)) + 1 for i in range(len(BINDINGS))]
    total = sum(counts[1:], counts[0])
    ready = books.join(by_publisher, "publisher_key", "left").withColumns({f"share{i}": n / total for i, n in enumerate(counts)})
    label = F.array_position(F.lit(BINDINGS), F.col("binding")) - 1
    train = ready.where(~F.col("new") & F.col("binding").isin(BINDINGS)).withColumn("label", label.cast("double"))
    model = Pipeline(stages=[
        VectorAssembler(inputCols=BINDING_FEATURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="label", numTrees=60, maxDepth=7, seed=7),
    ]).fit(train)
    stated = ~F.col("new") & F.col("binding").isNotNull()
    return model.transform(ready).select(
        "product_id",
        F.when(stated, F.col("binding")).otherwise(F.element_at(F.lit(BINDINGS), F.col("prediction").cast("int") + 1)).alias("predicted_binding"),
        F.when(stated, F.lit(1.0)).otherwise(F.array_max(vector_to_array("probability"))).alias("probability"))


def streak_examples(lst: DataFrame) -> DataFrame:
    """Per product and listed day: its current streak over consecutive snapshot days.

    Days without any snapshot do not count, so a streak ends only when a later snapshot day lacks
    the book.  ``days_so_far`` counts the streak up to today, ``days_left`` is how many more snapshot
    days it goes on (NULL while it still runs), ``ends`` tells whether today is its last day (NULL on
    the last snapshot day).
    """
    dates = lst.select("snapshot_date").distinct()  # at most the calendar's days
    dates = dates.withColumn("day", F.row_number().over(Window.orderBy("snapshot_date")))
    last = dates.agg(F.max("day")).first()[0]
    days = lst.groupBy("product_id", "snapshot_date").agg(F.min("rank").alias("best_rank"), F.count(F.lit(1)).alias("runs"))
    by_day = Window.partitionBy("product_id").orderBy("day")
    numbered = (days.join(dates, "snapshot_date").withColumn("days_listed", F.row_number().over(by_day))
                .withColumn("streak", F.col("day") - F.col("days_listed")))
    whole = Window.partitionBy("product_id", "streak")
    end = F.max("day").over(whole)
    return numbered.select(
        "product_id", "snapshot_date", "best_rank", "runs", "days_listed",
        (F.col("day") - F.min("day").over(whole) + 1).alias("days_so_far"),
        F.when(end < last, end - F.col("day")).alias("days_left"),
        F.when(F.col("day") < last, (end == F.col("day")).cast("double")).alias("ends"))


SURVIVAL_FEATURES = ["log_best", "log_days_so_far", "log_days_listed", "runs"]


def _survival_features(examples: DataFrame) -> DataFrame:
    return examples.withColumns({"log_best": F.log1p("best_rank"), "log_days_so_far": F.log1p("days_so_far"),
                                 "log_days_listed": F.log1p("days_listed")})


def survival_model(examples: DataFrame):
    """The chance that a streak ends today, learned from every day whose next snapshot day is known.

    Days of streaks that still run count as well, so long stays are not underrated.
    """
    return Pipeline(stages=[
        VectorAssembler(inputCols=SURVIVAL_FEATURES, outputCol="features"),
        RandomForestClassifier(featuresCol="features", labelCol="ends", numTrees=30, maxDepth=6, minInstancesPerNode=100, seed=7),
    ]).fit(_survival_features(examples.where(F.col("ends").isNotNull())))


def predict_days_left(model, examples: DataFrame) -> DataFrame:
    """Examples with ``predicted_days_left``: the mean stay if the chance of ending remains as it is."""
    chance = F.greatest(vector_to_array("probability")[1], F.lit(1e-3))
    return model.transform(_survival_features(examples)).withColumn("predicted_days_left", (1 - chance) / chance)


def books_listed_together(lst: DataFrame, cutoff: int = 10, share: float = 0.05) -> DataFrame:
    """Sets of two and more books that are among the first ``cutoff`` places of the same runs.

    A set counts if it does so in at least ``share`` of all runs, and in more than one.  Returns the sorted ``books``, the number of
    ``runs`` with all of them, and ``together``: the part of the runs of its most listed book that has the
    others too, so 1 means that none of them is ever there alone.  A run adds at most ``cutoff`` books, and
    at most ``cutoff / share`` books are frequent enough to be in a set.
    """
    baskets = lst.where(F.col("rank") <= cutoff).groupBy("run_id").agg(F.collect_set("product_id").alias("items"))
    found = FPGrowth(itemsCol="items", minSupport=share).fit(baskets).freqItemsets
    single = found.where(F.size("items") == 1).select(F.col("items")[0].alias("book"), F.col("freq").alias("book_runs"))
    sets = found.where((F.size("items") > 1) & (F.col("freq") > 1)).select(F.array_sort("items").alias("books"), F.col("freq").alias("runs"))
    return (sets.withColumn("book", F.explode("books")).join(single, "book").groupBy("books", "runs")
            .agg((F.col("runs") / F.max("book_runs")).alias("together")))
