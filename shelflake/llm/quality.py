"""Score documents for quality: kernel ridge regression on document statistics, calibrated.

Random Fourier features turn the statistics into cosines whose inner products approximate a
Gaussian kernel, so a linear ridge fit on them is a kernel fit.  Each task sums its part of the normal
equations; only those sums, whose size depends on the number of features alone, are solved on the
Spark driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import words
from shelflake.llm.calibration import fit_isotonic
from shelflake.llm.common import held_out, read

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_DIGITS = (_CODES >= 48) & (_CODES <= 57)
_SENTENCE = np.isin(_CODES, list(b".,;:'?"))
_SYMBOLS = (_CODES > 32) & (_CODES < 127) & ~words.LETTERS & ~_DIGITS & ~_SENTENCE
STATISTICS = ["length", "word_length", "capitals", "digits", "sentence_marks", "symbols", "symbol_words", "lines",
              "repeated_words", "distinct_words", "repeated_pairs"]


def text_statistics(texts: pa.Array) -> np.ndarray:
    """One row of STATISTICS per text, most of them shares between 0 and 1; 0 for a text without words."""
    table = words.split_words(texts, lower=True)
    data, offsets = words.text_bytes(texts)
    n, size = np.diff(table.firsts), np.maximum(1, np.diff(offsets))
    some = np.maximum(1, n)
    of_text = np.repeat(np.arange(len(texts)), n)
    same = np.zeros(len(table.hashes), bool)
    same[1:] = (table.hashes[1:] == table.hashes[:-1]) & (of_text[1:] == of_text[:-1])

    def distinct(hashes: np.ndarray, owner: np.ndarray) -> np.ndarray:
        keys = np.unique(hashes >> np.uint64(20) | owner.astype(np.uint64) << np.uint64(44))
        return np.bincount((keys >> np.uint64(44)).astype(np.int64), minlength=len(texts))

    inside = words.whole(table.firsts, 2)
    pairs, pair_owner = words.sequences(table.hashes, 2)[inside], of_text[:len(inside)][inside]
    symbol = _SYMBOLS[data]
    ends_odd = _SYMBOLS[data[table.ends - 1]] if len(table.ends) else np.zeros(0, bool)
    return np.column_stack([
        np.log1p(n) / 10, np.minimum(1, (size / some) / 20), words.sums(_UPPER[data], offsets) / size,
        words.sums(_DIGITS[data], offsets) / size, words.sums(_SENTENCE[data], offsets) / size,
        words.sums(symbol, offsets) / size, words.sums(ends_odd, table.firsts) / some,
        np.minimum(1, 10 * words.sums(data == 10, offsets) / some), words.sums(same, table.firsts) / some,
        distinct(table.hashes, of_text) / some, 1 - distinct(pairs, pair_owner) / np.maximum(1, n - 1)]).astype(float)


class FourierFeatures:
    """Cosines of random projections: their products approximate exp(-|x - y|^2 / (2 width^2))."""

    def __init__(self, inputs: int, features: int, width: float, seed: int):
        random = np.random.default_rng(seed)
        self.directions = random.normal(0, 1 / width, (inputs, features))
        self.phases = random.uniform(0, 2 * np.pi, features)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        cosines = np.sqrt(2 / len(self.phases)) * np.cos(x @ self.directions + self.phases)
        return np.hstack([cosines, np.ones((len(x), 1))])


def with_statistics(docs: DataFrame) -> DataFrame:
    """`doc_id` and `statistics` of every row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            values = pa.array(list(text_statistics(part["text"])), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], values], ["doc_id", "statistics"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, statistics array<double>")


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, len(STATISTICS)))


def normal_equations(train: DataFrame, features: FourierFeatures) -> np.ndarray:
    """Sums over all rows of the outer product of (features, label) with itself."""
    side = len(features.phases) + 2

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((side, side))
        for batch in batches:
            z = np.hstack([features(matrix(batch["statistics"])), batch["label"].to_numpy()[:, None]])
            total += z.T @ z
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(side), pa.int32()), pa.array(list(total))], ["line", "cells"])

    lines = train.mapInArrow(run, "line int, cells array<double>")
    cells = lines.select("line", F.posexplode("cells").alias("at", "cell")).groupBy("line", "at").agg(F.sum("cell").alias("cell"))
    total = np.zeros((side, side))
    for line, at, cell in cells.collect():  # side * side numbers, whatever the input
        total[line, at] = cell
    return total


def score_quality(docs: DataFrame, labels: DataFrame, features: int = 200, width: float = 0.35, ridge: float = 1e-3,
                  seed: int = 11) -> DataFrame:
    """`doc_id, held_out, score` for every row of `docs`; score is the calibrated chance of label 1.

    `labels` needs `doc_id` and `quality`; rows with a null in either are ignored, and so are those
    whose document is held out.  Without labels every score is 0.5.  Null and empty texts are scored
    like texts without words.
    """
    table = with_statistics(docs).checkpoint()
    known = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double").alias("label")).dropna()
    train = table.join(known.where(~held_out()).dropDuplicates(["doc_id"]), "doc_id").select("statistics", "label")
    cosines = FourierFeatures(len(STATISTICS), features, width, seed)
    total = normal_equations(train, cosines)
    count = max(1.0, total[-2, -2])
    weights = np.linalg.solve(total[:-1, :-1] / count + ridge * np.eye(len(total) - 1) / 100, total[:-1, -1] / count)

    def raw(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                fit = cosines(matrix(batch["statistics"])) @ weights  # about 0 for label 0 and 1 for label 1
                yield pa.RecordBatch.from_arrays([batch[0], pa.array(np.clip((fit + 0.5) / 2, 0, 1))], [batch.schema.names[0], "raw"])

    calibrated = fit_isotonic(train.select("label", "statistics").mapInArrow(raw, "label double, raw double"))
    scored = table.mapInArrow(raw, "doc_id long, raw double")
    return scored.select("doc_id", held_out().alias("held_out"), (F.lit(0.5) if calibrated is None else calibrated).alias("score"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document of the folder; `predicted` is 1 from a score of 0.3."""
    scored = score_quality(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))
