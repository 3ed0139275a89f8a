"""Clean a document corpus and pack it for training, stage by stage.

Each stage takes all documents that the one before it kept and returns the columns of `documents`; the
last returns packed pieces.  Between stages the data is written as Parquet and read again, so a lost
executor costs no more than the stage at work.

Null, empty and blank texts are neither toxic nor near duplicates nor cut; they pass through to packing, where
a null text counts as empty.  Texts of any length are worked on whole.  An empty table gives no pieces.  Further
columns stay as they are, whatever their names, until packing.  Of rows with one id, one stays from the
near-duplicate stage on; rows without an id all stay.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelflake.llm.common import read, tokenizer_folder
from shelflake.llm.near_duplicates import near_duplicates
from shelflake.llm.packing import pack_documents
from shelflake.llm.repeated_passages import remove_repeats
from shelflake.llm.surrogates import replace_entities
from shelflake.llm.toxicity import score_toxicity
from shelflake.session import scratch_path

TOXIC_FROM = 0.5
SURROGATE_KEY = "corpus"
#: Documents whose shingle sets are this alike, in percent, count as near duplicates.
ALIKE_FROM = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose toxicity score is below one half; rows without an id stay."""
    toxic = score_toxicity(docs, read(spark, sf_dir, "labels")).where(F.col("score") >= TOXIC_FROM)
    return docs.join(toxic.select("doc_id").where("doc_id is not null"), "doc_id", "left_anti").select(docs.columns)


def one_row_per_id(docs: DataFrame) -> DataFrame:
    """`docs` with only the row with the least text of every repeated id; all rows without an id stay."""
    repeated = docs.where("doc_id is not null").groupBy("doc_id").count().where("count > 1").select("doc_id").checkpoint()
    if repeated.isEmpty():
        return docs
    place = F.row_number().over(Window.partitionBy("doc_id").orderBy("text"))
    first = docs.join(repeated, "doc_id", "left_semi").withColumn("__place", place).where("__place = 1")
    return docs.join(repeated, "doc_id", "left_anti").select(docs.columns).union(first.select(docs.columns))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id.

    Of rows with the same id one stays, so later stages can join by it.
    """
    docs = one_row_per_id(docs)
    extra = near_duplicates(docs, percent=ALIKE_FROM).where("not kept").select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages that stand in an earlier one; untouched texts keep their white space.

    Documents of which nothing is left go.
    """
    cut = remove_repeats(docs).where("n_removed > 0").select(F.col("doc_id").alias("__doc"), F.col("kept_text").alias("__kept"))
    kept = docs.join(cut, F.col("doc_id") == F.col("__doc"), "left").where("__kept is null or __kept != ''")
    text = F.coalesce("__kept", "text")
    return kept.withColumns({"text": text} | ({"n_chars": F.length(text).cast(docs.schema["n_chars"].dataType)}
                                              if "n_chars" in docs.columns else {})).select(docs.columns)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with surrogates for personal data and secrets."""
    replaced = replace_entities(docs.withColumnRenamed("n_replaced", "__n_replaced"), SURROGATE_KEY)
    replaced = replaced.drop("n_replaced").withColumnRenamed("__n_replaced", "n_replaced")
    if "n_chars" in docs.columns:
        replaced = replaced.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return replaced.select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The pieces of all documents in training windows."""
    return pack_documents(docs, os.path.join(tokenizer_folder(), "word_bpe_49k.json"))


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("personal_data", hide_personal_data),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the packed pieces."""
    docs = read(spark, sf_dir, "documents")
    root = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{root}/{name}")
        docs = spark.read.parquet(f"{root}/{name}")
    return docs
