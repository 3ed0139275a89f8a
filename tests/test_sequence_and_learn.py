"""Bucketed previous-row lookups against a plain window, and the learned estimates' quality."""

from __future__ import annotations

import os
import random
from collections import Counter
from itertools import combinations

from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from shelflake.operators import learn
from shelflake.operators.listings import listings
from shelflake.plans import learn_queries
from shelflake.sources import tables
from tests.compare import diff, duckdb_rows


def test_top10_next_day_auc(spark, data_dir):
    df = learn_queries.top10_next_day_model(spark, os.path.join(data_dir, "sf0.1"))
    assert df.columns == ["product_id", "snapshot_date", "label", "probability"]
    assert df.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    assert str(df.agg(F.min("snapshot_date")).first()[0]) >= "2026-07-01"
    auc = BinaryClassificationEvaluator(rawPredictionCol="probability", labelCol="label").evaluate(
        df.withColumn("label", F.col("label").cast("double")))
    assert auc >= 0.80


def test_binding_classifier_on_books_it_never_saw(spark, data_dir):
    for size in ("sf0.01", "sf0.1"):
        folder = os.path.join(data_dir, size)
        out = learn_queries.binding_classifier(spark, folder)
        assert out.columns == ["run_id", "product_id", "predicted_binding", "probability"]
        cards = listings(tables.daily_cards(spark, folder), "binding", "snapshot_date")
        new = cards.groupBy("product_id").agg(F.min("snapshot_date").alias("first")).where("first >= '2026-07-01'")
        named = cards.join(new, "product_id").where("binding != 'n/a'").select("run_id", "product_id", "binding")
        right = F.avg((F.col("predicted_binding") == F.col("binding")).cast("double"))
        assert named.join(out, ["run_id", "product_id"]).agg(right).first()[0] >= 0.8
        assert out.count() == cards.join(new, "product_id", "left").where("binding = 'n/a' or first is not null").count()


def test_survival_model_beats_mean_on_later_days(spark, data_dir):
    lst = listings(tables.typed_cards(spark, os.path.join(data_dir, "sf0.1")), "snapshot_date")
    ex = learn.streak_examples(lst).where(F.col("days_left").isNotNull())
    train, test = ex.where(F.col("snapshot_date") < "2026-01-01"), ex.where(F.col("snapshot_date") >= "2026-01-01")
    model = learn.survival_model(train)
    pred = learn.predict_days_left(model, test)
    mean = train.agg(F.avg("days_left")).first()[0]
    mae = pred.agg(F.avg(F.abs(F.col("predicted_days_left") - F.col("days_left")))).first()[0]
    base = test.agg(F.avg(F.abs(F.lit(mean) - F.col("days_left")))).first()[0]
    assert mae < base


def test_streaks_count_snapshot_days_only(spark):
    """Made-up listings: no snapshot on the 3rd; book b leaves after the 2nd."""
    days = {"a": ["01", "02", "04", "05"], "b": ["01", "02", "05"]}
    rows = [(f"202601{d}_000000", p, 1) for p, ds in days.items() for d in ds]
    lst = spark.createDataFrame(rows, "run_id string, product_id string, rank long").withColumn(
        "snapshot_date", F.to_date(F.substring("run_id", 1, 8), "yyyyMMdd"))
    found = {(r.product_id, r.snapshot_date.day): (r.days_so_far, r.days_left, r.ends) for r in learn.streak_examples(lst).collect()}
    assert found == {("a", 1): (1, None, 0), ("a", 2): (2, None, 0), ("a", 4): (3, None, 0), ("a", 5): (4, None, None),
                     ("b", 1): (1, 1, 0), ("b", 2): (2, 0, 1), ("b", 5): (1, None, None)}


def test_books_listed_together_equal_direct_counts(spark, sf001):
    lists, _ = duckdb_rows(sf001, """SELECT list_sort(list(DISTINCT product_id)) FROM (
        SELECT run_id, product_id, min(rank) AS r FROM typed_cards GROUP BY ALL) WHERE r <= 10 GROUP BY run_id""")
    counts = Counter(c for (books,) in lists for n in range(1, len(books) + 1) for c in combinations(books, n))
    least = 0.05 * len(lists)
    expected = {c: (n, n / max(counts[b,] for b in c)) for c, n in counts.items() if len(c) > 1 and n >= least}
    got = {tuple(r.books): (r.runs, r.together) for r in learn_queries.books_listed_together(spark, sf001).collect()}
    assert expected and got == expected


def test_no_runs_give_no_sets(spark):
    assert learn.books_listed_together(spark.createDataFrame([], "run_id string, product_id string, rank long")).count() == 0
