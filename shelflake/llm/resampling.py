"""Importance resampling: draw the documents that look most like a target text collection.

Features are runs of one to three words, hashed to buckets.  A bucket's gain is the log ratio of its share in
the target to that in the corpus; a document's weight is the sum of its features' gains.  Adding Gumbel noise
to the weights makes the highest scores a sample without replacement.

Buckets are computed for whole Arrow batches: CRC-32 is linear, so that of a run of words follows from those
of its words.  The lowest score drawn is found by distributed quickselect: keys of random rows divide the
rest, exact counts of all parts tell which one holds the k-th key.  Only the winners are sorted.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import words
from shelflake.llm.common import read
from shelflake.llm.order import numbered

BUCKETS = 10_000
PIVOTS = 31
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
ALPHANUMERIC = words.LETTERS | ((np.arange(256) >= 48) & (np.arange(256) <= 57))
LONG_WORD = 64


def _byte_steps() -> np.ndarray:
    """What one byte does to a CRC-32 register, for each value of the byte."""
    steps = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        steps = (steps >> np.uint32(1)) ^ (steps & np.uint32(1)) * np.uint32(0xEDB88320)
    return steps


def _mapped(table: np.ndarray, crcs: np.ndarray) -> np.ndarray:
    """A linear map of 32-bit numbers, given by its values for each of their four bytes."""
    return (table[0][crcs & 255] ^ table[1][(crcs >> 8) & 255]) ^ (table[2][(crcs >> 16) & 255] ^ table[3][crcs >> 24])


STEPS = _byte_steps()
#: Appending 1, 2, 4 ... zero bytes to a register, each as a linear map.
APPEND = [np.stack([STEPS, *[np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(3)]])]
for _ in range(30):
    APPEND.append(np.stack([_mapped(APPEND[-1], row) for row in APPEND[-1]]))


def word_crcs(data: np.ndarray, begins: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The CRC-32 of every byte range."""
    lengths = ends - begins
    state, alive = np.full(len(begins), 0xFFFFFFFF, np.uint32), np.flatnonzero(lengths <= LONG_WORD)
    for k in range(LONG_WORD):
        alive = alive[lengths[alive] > k]
        if not len(alive):
            break
        state[alive] = STEPS[(state[alive] ^ data[begins[alive] + k]) & 255] ^ (state[alive] >> 8)
    state = ~state
    for i in np.flatnonzero(lengths > LONG_WORD):
        state[i] = zlib.crc32(data[begins[i]:ends[i]])
    return state


def joined(left: np.ndarray, right: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The CRC-32 of left + space + right, from those of both and the right one's length."""
    crcs = ~(STEPS[(~left ^ 32) & 255] ^ (~left >> 8))
    for bit in range(int(lengths.max(initial=0)).bit_length()):
        some = np.flatnonzero(lengths >> bit & 1)
        crcs[some] = _mapped(APPEND[bit], crcs[some])
    return crcs ^ right


def text_buckets(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """The first word of each text; the buckets of all runs of 1, 2 and 3 words; where these runs begin."""
    table = words.split_words(texts, lower=True, kind=ALPHANUMERIC)
    lengths, single = table.ends - table.begins, word_crcs(table.data, table.begins, table.ends)
    places, crcs = [np.arange(len(single))], [single]
    for more in (1, 2):
        at = np.flatnonzero(words.whole(table.firsts, more + 1))
        before = np.zeros(len(single), np.uint32)
        before[places[-1]] = crcs[-1]
        places.append(at)
        crcs.append(joined(before[at], single[at + more], lengths[at + more]))
    return table.firsts, [c % BUCKETS for c in crcs], places


def bucket_counts(docs: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for part in words.slices(batches):
            for buckets in text_buckets(part["text"])[1]:
                total += np.bincount(buckets, minlength=BUCKETS)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["bucket", "n"])

    out = np.zeros(BUCKETS, np.int64)
    counted = docs.select("text").mapInArrow(run, "bucket long, n long").groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    out[counted["bucket"].to_numpy()] = counted["n"].to_numpy()
    return out


def gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    shares = (target + 1.0) * (corpus.sum() + BUCKETS) / ((corpus + 1.0) * (target.sum() + BUCKETS))
    return np.floor(1000 * np.log(shares)).astype(np.int64)


def weigh(docs: DataFrame, gain: np.ndarray) -> DataFrame:
    """`doc_id, n_words, n_features, weight` of every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            firsts, runs, places = text_buckets(part["text"])
            value = np.zeros(int(firsts[-1]), np.int64)
            for buckets, at in zip(runs, places, strict=True):
                value[at] += gain[buckets]
            n = np.diff(firsts)
            features = n + np.maximum(n - 1, 0) + np.maximum(n - 2, 0)
            yield pa.RecordBatch.from_arrays([part["doc_id"], *map(pa.array, (n, features, words.sums(value, firsts)))],
                                             ["doc_id", "n_words", "n_features", "weight"])

    some = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return some.mapInArrow(run, "doc_id long, n_words long, n_features long, weight long")


def ahead(score: Column | int, tie: Column | int) -> Column:
    """Whether a row comes before the given key: a higher score, or the same and a smaller tie."""
    return (F.col("score") > score) | ((F.col("score") == score) & (F.col("tie") < tie))


def behind(score: Column | int, tie: Column | int) -> Column:
    """Whether a row comes after the given key."""
    return (F.col("score") < score) | ((F.col("score") == score) & (F.col("tie") > tie))


def kth_key(rows: DataFrame, k: int) -> tuple[int, int]:
    """The k-th `score, tie` of at least k rows, highest score and smallest tie first, by quickselect."""
    rest, turn = rows.select("score", "tie"), 0
    low: tuple[int, int] | None = None
    high: tuple[int, int] | None = None
    while True:
        inside = rest.where((behind(*low) if low else F.lit(True)) & (ahead(*high) if high else F.lit(True)))
        drawn = inside.orderBy(F.xxhash64("tie", F.lit(turn))).limit(PIVOTS).collect()
        pivots = sorted({(r.score, r.tie) for r in drawn}, key=lambda key: (-key[0], key[1]))
        place = sum((behind(*p).cast("int") for p in pivots), F.lit(0))
        hit = sum(((F.col("score") == s) & (F.col("tie") == t)).cast("int") for s, t in pivots)
        for place_, hit_, n in sorted(map(tuple, inside.groupBy(place.alias("place"), hit.alias("hit")).count().collect())):
            if n >= k and hit_:
                return pivots[place_]
            if n >= k:
                low = pivots[place_ - 1] if place_ else low
                high = pivots[place_] if place_ < len(pivots) else high
                break
            k -= n
        turn += 1


def resample(docs: DataFrame, target: DataFrame, percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Every document's `doc_id, n_features, weight, score, rank`; the rank is null where it is not drawn.

    Of the documents with at least `least_words` words, `percent` in a hundred are drawn, those with the highest
    scores, ties by smaller id.  Null and empty texts have no features and weight 0.  Repeated rows count each as
    a document.  A null id comes last in ties and draws its noise like an empty one.  The texts of `target` are
    in its column `text`.
    """
    weighed = weigh(docs, gains(bucket_counts(docs), bucket_counts(target)))
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    chance = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("long") + 0.5) / 4294967296
    noise = F.floor(-1000 * F.log(-F.log(chance)))
    scored = weighed.withColumns({"score": F.col("weight") + noise,
                                  "tie": F.coalesce("doc_id", F.lit(2**63 - 1))}).checkpoint()
    able = scored.where(F.col("n_words") >= least_words)
    k = able.count() * percent // 100
    none = F.lit(None).cast("long")
    if not k:
        return scored.select("doc_id", "n_features", "weight", "score", none.alias("rank"))
    last = kth_key(able, k)
    out = (F.col("n_words") < least_words) | behind(*last)
    winners = numbered(scored.where(~out), [F.desc("score"), F.asc("tie")], "place")
    rank = F.when(F.col("place") <= k, F.col("place"))
    return winners.select("doc_id", "n_features", "weight", "score", rank.alias("rank")).union(
        scored.where(out).select("doc_id", "n_features", "weight", "score", none))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of the folder, with those drawn that look most like its benchmark texts."""
    return resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
