"""Score documents for toxicity: boosted trees over a few dense features, calibrated.

Features come from one pass over each whole text: how many words are of an insult lexicon and how
dense they are, how many of them stand near a second-person word, how many appear only once
look-alike characters are undone ("1d10t"), and the shares of capitals, punctuation and symbols
inside words.

The lexicon has two parts: a list of insults, and word beginnings learned from labelled documents,
which also cover inflected forms and other languages.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import words
from shelflake.llm.calibration import fit_isotonic
from shelflake.llm.common import held_out, read

#: Insults in the languages of the corpus.
INSULTS = """
    idiot idiots moron morons stupid scum trash loser losers clown clowns pathetic worthless disgusting
    imbecile dumbass asshole bastard retard filthy vermin
    dummkopf idioten arschloch abschaum wertlos erbärmlich ekelhaft versager trottel
    idiota imbécil estúpido estúpida escoria basura inútil patético asqueroso
    imbécile abruti crétin connard ordure minable dégoûtant
""".split()
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine tú tu te ti usted vosotros vous toi votre ton".split()
#: Characters written in place of letters.
LOOK_ALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s", "!": "i"}
NEAR = 5
FEATURES = ["density", "hits", "learned_density", "learned_hits", "learned_weight", "near", "disguised", "capitals",
            "punctuation", "broken"]
#: Lengths in bytes of the word beginnings that are learned, and bits of their number.
BEGINNINGS = range(4, 10)
BUCKET_BITS = 20

_CODES = np.arange(256)
_UPPER = (_CODES >= 65) & (_CODES <= 90)
_MARKS = (_CODES > 32) & (_CODES < 127) & ~words.LETTERS & ~((_CODES >= 48) & (_CODES <= 57))
_FOLD = _CODES.astype(np.uint8)
for _sign, _letter in LOOK_ALIKES.items():
    _FOLD[ord(_sign)] = ord(_letter)


def beginnings(table: words.Words) -> Iterator[np.ndarray]:
    """For each length, the bucket of every word's beginning; -1 for shorter words."""
    ends = [np.minimum(table.begins + k, table.ends) for k in BEGINNINGS]
    for k, hashes in zip(BEGINNINGS, words.range_hashes(table.data, table.begins, ends), strict=True):
        buckets = (hashes >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
        yield np.where(table.ends - table.begins >= k, buckets, -1)


def text_features(texts: pa.Array, insults: np.ndarray, second: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """One row of FEATURES per text; all are 0 for a text without words.

    `weights` has the learned weight of each bucket of word beginnings, and a last 0 for short words.
    """
    plain = words.split_words(texts, lower=True, kind=words.LETTERS)
    data, offsets = words.text_bytes(texts)
    learned = np.zeros(len(plain.hashes), np.float32)
    for buckets in beginnings(plain):
        np.maximum(learned, weights[buckets], out=learned)
    listed, you = words.members(plain.hashes, insults), words.members(plain.hashes, second)
    hits, learned_hits = words.sums(listed, plain.firsts), words.sums(learned > 0, plain.firsts)
    before = np.concatenate([[0], np.cumsum(you)])
    at = np.flatnonzero(listed | (learned > 0))
    text = np.searchsorted(plain.firsts, at, "right") - 1
    low, high = np.maximum(at - NEAR, plain.firsts[text]), np.minimum(at + NEAR + 1, plain.firsts[text + 1])
    near = np.bincount(text, before[high] > before[low], len(texts))
    folded = words.split_words(texts, lower=True, kind=words.LETTERS, fold=_FOLD)
    disguised = np.maximum(0, words.sums(words.members(folded.hashes, insults), folded.firsts) - hits)
    n, size = np.maximum(1, np.diff(plain.firsts)), np.maximum(1, np.diff(offsets))
    mark, letter = _MARKS[data], words.LETTERS[data]
    broken = np.zeros(len(data), bool)
    broken[1:-1] = mark[1:-1] & letter[:-2] & letter[2:]
    return np.column_stack([
        1000 * hits / n, np.minimum(hits, 50), 1000 * learned_hits / n, np.minimum(learned_hits, 50),
        words.sums(learned, plain.firsts) / np.sqrt(n), near, disguised, words.sums(_UPPER[data], offsets) / size,
        words.sums(mark, offsets) / size, words.sums(broken, offsets) / n]).astype(float)


def learn_beginnings(docs: DataFrame, known: DataFrame, per_label: int, most: int = 20_000) -> dict[int, float]:
    """Buckets of word beginnings that mark label 1, with the log of how much likelier they make it.

    Learns from at most `per_label` documents of each label, taken in the order of a hash of their
    ids; equal texts count once.  At most `most` buckets are returned, those in most documents first.
    """
    order = F.xxhash64("doc_id", F.lit(1))
    chosen = [known.where(F.col("label") == k).orderBy(order, "doc_id").limit(per_label) for k in (0.0, 1.0)]
    sample = F.broadcast(chosen[0].unionByName(chosen[1]))  # at most 2 * per_label ids
    texts = docs.select(docs["doc_id"].cast("long"), docs["text"]).join(sample, "doc_id").select("text", "label")
    texts = texts.dropDuplicates(["text", "label"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = 1 << BUCKET_BITS
        found, seen = np.zeros((2, size), np.int64), np.zeros(2, np.int64)
        for part in words.slices(batches):
            table = words.split_words(part["text"], lower=True, kind=words.LETTERS)
            owner = np.repeat(np.arange(part.num_rows), np.diff(table.firsts))
            label = part["label"].to_numpy().astype(np.int64)
            keys = np.unique(np.concatenate([owner[b >= 0] * size + b[b >= 0] for b in beginnings(table)]))
            for k in (0, 1):
                found[k] += np.bincount(keys[label[keys // size] == k] % size, minlength=size)
                seen[k] += (label == k).sum()
        at = np.flatnonzero(found.any(axis=0))
        for rows in ([at, *found[:, at]], [np.array([-1]), seen[:1], seen[1:]]):
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in rows], ["bucket", "clean", "toxic"])

    counts = texts.mapInArrow(count, "bucket long, clean long, toxic long").groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).checkpoint()
    total = counts.where("bucket = -1").first()
    if not total or not total["clean"] or not total["toxic"]:
        return {}
    odds = ((F.col("toxic") + 0.5) / total["toxic"]) / ((F.col("clean") + 0.5) / total["clean"])
    marks = (counts.where("bucket >= 0 and toxic >= 3").withColumn("odds", odds).where("odds >= 12")
             .orderBy(F.desc("toxic"), "bucket").limit(most))
    return {r["bucket"]: float(np.log(r["odds"])) for r in marks.collect()}


def with_features(docs: DataFrame, learned: dict[int, float]) -> DataFrame:
    """`doc_id` and `features` of every row, given the learned weights of word beginnings."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        insults, second = words.word_hashes(INSULTS), words.word_hashes(SECOND_PERSON)
        weights = np.zeros((1 << BUCKET_BITS) + 1, np.float32)
        weights[list(learned)] = list(learned.values())
        for part in words.slices(batches):
            values = pa.array(list(text_features(part["text"], insults, second, weights)), pa.list_(pa.float64()))
            yield pa.RecordBatch.from_arrays([part["doc_id"], values], ["doc_id", "features"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).mapInArrow(run, "doc_id long, features array<double>")


def score_toxicity(docs: DataFrame, labels: DataFrame, lexicon_documents: int = 10_000, trees: int = 12, depth: int = 3,
                   seed: int = 7) -> DataFrame:
    """`doc_id, held_out, score` for every row of `docs`; score is the calibrated chance of label 1.

    `labels` needs `doc_id` and `toxic`; rows with a null in either are ignored, and so are those whose
    document is held out.  With labels of one kind only, every score is the share of label 1 (0.5
    without any).  Null and empty texts are scored like texts without words.  `lexicon_documents`
    bounds the documents of each label from which word beginnings are learned.
    """
    known = labels.select(F.col("doc_id").cast("long"), F.col("toxic").cast("double").alias("label")).dropna()
    known = known.where(~held_out()).dropDuplicates(["doc_id"])
    features = with_features(docs, learn_beginnings(docs, known, lexicon_documents)).checkpoint()
    train = features.join(known, "doc_id").select(
        array_to_vector("features").alias("features"), "label")
    kinds = {r["label"]: r["count"] for r in train.groupBy("label").count().collect()}
    if len(kinds) < 2:
        share = float(next(iter(kinds), 0.5))
        return features.select("doc_id", held_out().alias("held_out"), F.lit(share).alias("score"))
    model = GBTClassifier(maxIter=trees, maxDepth=depth, maxBins=64, stepSize=0.3, seed=seed, featuresCol="features",
                          labelCol="label").fit(train)
    raw = vector_to_array("probability")[1].alias("raw")
    calibrated = fit_isotonic(model.transform(train).select(raw, "label"))
    vectors = features.select("doc_id", array_to_vector("features").alias("features"))
    return model.transform(vectors).select("doc_id", raw).select(
        "doc_id", held_out().alias("held_out"), calibrated.alias("score"))


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document of the folder; `predicted` is 1 from a score of 0.5."""
    scored = score_toxicity(read(spark, folder, "documents"), read(spark, folder, "labels"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
