"""The stages of the corpus pipeline on a small given corpus."""

from __future__ import annotations

import os

import corpus_pipeline
from shelflake.llm.near_duplicates import near_duplicates
from tests.llm.tables import documents, odd_texts, words


def test_stages_keep_columns_and_take_effect(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, counts = docs.columns, [docs.count()]
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(str(tmp_path / name))
        docs = spark.read.parquet(str(tmp_path / name))
        if name != "packing":
            assert docs.columns == columns
            counts.append(docs.count())
    assert counts == sorted(counts, reverse=True) and 0 < counts[-1] < counts[0]
    assert docs.select("doc_id").distinct().count() == counts[-1]


def test_documents_four_fifths_alike_are_near_duplicates(spark):
    text = words(1, 200).split()
    changed = [f"new{i}" if i in (30, 80, 130, 180) else w for i, w in enumerate(text)]  # 176 of 216 shingles are common: 0.815
    docs = documents(spark, [" ".join(text), " ".join(changed), words(2, 200)])
    assert near_duplicates(docs).where("kept").count() == 3
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2}


def test_repeated_rows_stay_once(spark):
    shared = words(3, 40)
    docs = documents(spark, [f"{words(1, 60)} {shared}", f"{words(2, 60)} {shared}"])
    docs = docs.union(docs).union(docs.where("doc_id = 1").selectExpr("cast(null as long)", "text", "lang", "anchors", "features"))
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert sorted(str(r.doc_id) for r in once.collect()) == ["0", "1", "None"]
    cut = corpus_pipeline.cut_repeated_passages(spark, once.where("doc_id is not null"), "")
    assert sorted(r.doc_id for r in cut.collect()) == [0, 1]


def test_odd_rows_and_clashing_columns_pass_every_stage(spark, data_dir, tmp_path):
    folder = os.path.join(data_dir, "sf0.001")
    rows = [(i, t, "own", 7, 8) for i, t in enumerate(odd_texts())]
    schema = "doc_id long, text string, kept_text string, n_replaced int, score int"
    for name, some in (("rows", rows), ("none", [])):
        docs = spark.createDataFrame(some, schema)
        for step, stage in corpus_pipeline.STAGES:
            stage(spark, docs, folder).write.parquet(str(tmp_path / name / step))
            docs = spark.read.parquet(str(tmp_path / name / step))
            if step != "packing":
                assert docs.columns == ["doc_id", "text", "kept_text", "n_replaced", "score"]
                assert {tuple(r)[2:] for r in docs.collect()} == ({("own", 7, 8)} if some else set())
        # of the two equal tiny texts and the two equal long ones, one each is left
        assert {r.doc_id for r in docs.select("doc_id").collect()} == (set(range(len(rows))) - {4, 10} if some else set())
