"""Classifiers on small labelled tables made up for the test, and on held-out rows of the given ones."""

from __future__ import annotations

import os

import numpy as np
from pyspark.sql import functions as F

from shelflake.llm.calibration import pool_adjacent
from shelflake.llm.quality import document_quality, score_quality
from shelflake.llm.toxicity import score_toxicity, toxic_documents
from tests.llm.tables import documents, odd_texts


def accuracy(scored, labels, column):
    rows = scored.where("held_out").join(labels, "doc_id").select("predicted", F.col(column).cast("int").alias("label")).collect()
    return np.mean([r.predicted == r.label for r in rows]), max(np.mean([r.label == k for r in rows]) for k in (0, 1))


def test_held_out_accuracy(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    right, majority = accuracy(document_quality(spark, folder), labels, "quality")
    assert right > 0.98 > majority
    right, majority = accuracy(toxic_documents(spark, folder), labels, "toxic")
    assert right > 0.97 > majority


def test_odd_rows_get_scores_between_0_and_1(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(i, i % 2, i % 2) for i in range(11)] + [(None, 1, 1), (4, None, None), (99, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        rows = score(docs, labels).collect()
        assert len(rows) == len(odd_texts()) and all(0 <= r.score <= 1 for r in rows)


def test_no_labels_and_no_documents(spark):
    none = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        assert {r.score for r in score(documents(spark, ["a b", None]), none).collect()} == {0.5}
        assert score(documents(spark, []), none).count() == 0


def test_pool_adjacent():
    values = pool_adjacent(np.array([0.1, 0.5, 0.3, 0.9]), np.array([1.0, 1.0, 3.0, 1.0]))
    assert np.allclose(values, [0.1, 0.35, 0.35, 0.9])
