"""Remove passages that already stand elsewhere: every document is factored against all others.

A factor is a stretch of words, at least `window` long, each window of which starts earlier in the
corpus.  Parsing works against an index of short reference phrases:

1.  Of the eight-word phrases in each window the one with the least hash is its anchor, so equal
    windows have equal anchors, and neighbouring windows mostly share one.
2.  Anchors found in several documents form the reference index.  Each document gets those of its own.
3.  Only windows with such an anchor can start a factor.  They are compared over the whole corpus by a
    fingerprint of all their words, which also settles the windows at the ends of each factor.

Everything that is shuffled is one number per anchor or window, apart from one shuffle of the texts.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import words
from shelflake.llm.common import read
from shelflake.llm.near_duplicates import list_column

PHRASE = 8


class Windows:
    """All windows of the texts of a batch: fingerprint, anchor, text and first word of each."""

    def __init__(self, texts: pa.Array, window: int):
        self.table = words.split_words(texts)
        inside = words.whole(self.table.firsts, window)
        self.start = np.flatnonzero(inside)
        self.text = np.repeat(np.arange(len(texts)), np.diff(self.table.firsts))[self.start]
        self.hashes = words.sequences(self.table.hashes, window)[self.start]
        least = words.sequences(self.table.hashes, PHRASE)
        span, size = window - PHRASE + 1, 1
        while 2 * size <= span:
            least = np.minimum(least[:-size], least[size:]) if len(least) > size else least[:0]
            size *= 2
        if size < span:
            rest = span - size
            least = np.minimum(least[:-rest], least[rest:]) if len(least) > rest else least[:0]
        self.anchors = least[self.start]


def pairs(owner: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """The first index of every distinct (owner, hash)."""
    order = np.lexsort((hashes, owner))
    a, b = owner[order], hashes[order]
    new = np.ones(len(order), bool)
    new[1:] = (a[1:] != a[:-1]) | (b[1:] != b[:-1])
    return order[new]


def listed(owner: np.ndarray, hashes: np.ndarray, lists: pa.Array) -> np.ndarray:
    """Whether each hash is in the list of its owner; a null list is empty."""
    found = np.zeros(len(hashes), bool)
    sizes = np.asarray(pc.list_value_length(lists).fill_null(0))
    firsts = np.searchsorted(owner, np.arange(len(lists) + 1))
    for i in np.flatnonzero(sizes):
        at = slice(firsts[i], firsts[i + 1])
        wanted = np.sort(lists[i].values.to_numpy().view(np.uint64))
        place = np.minimum(np.searchsorted(wanted, hashes[at]), len(wanted) - 1)
        found[at] = wanted[place] == hashes[at]
    return found


def numbers(ids: pa.Array, owner: np.ndarray, hashes: np.ndarray, names: list[str]) -> pa.RecordBatch:
    """Rows of (hash, id of its owner)."""
    return pa.RecordBatch.from_arrays([pa.array(hashes.view(np.int64)), ids.take(pa.array(owner))], names)


def anchors(docs: DataFrame, window: int) -> DataFrame:
    """`anchor, doc_id`, once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            w = Windows(part["text"], window)
            new = np.ones(len(w.anchors), bool)  # neighbours first: they mostly share their anchor
            new[1:] = (w.anchors[1:] != w.anchors[:-1]) | (w.text[1:] != w.text[:-1])
            owner, values = w.text[new], w.anchors[new]
            once = pairs(owner, values)
            yield numbers(part["doc_id"], owner[once], values[once], ["anchor", "doc_id"])

    return docs.mapInArrow(run, "anchor long, doc_id long")


def indexed_windows(docs: DataFrame, window: int) -> DataFrame:
    """`hash, doc_id` of the windows whose anchor is in the document's list `anchors`, once per document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            w = Windows(part["text"], window)
            known = listed(w.text, w.anchors, part["anchors"])
            owner, values = w.text[known], w.hashes[known]
            once = pairs(owner, values)
            yield numbers(part["doc_id"], owner[once], values[once], ["hash", "doc_id"])

    return docs.mapInArrow(run, "hash long, doc_id long")


def factor(docs: DataFrame, window: int) -> DataFrame:
    """Cut the factors out of each text, given its lists `anchors` and `own` (windows that start in it first)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            w = Windows(part["text"], window)
            known = listed(w.text, w.anchors, part["anchors"])
            repeated = known & ~listed(w.text, w.hashes, part["own"])
            again = np.ones(len(w.start), bool)
            again[pairs(w.text, w.hashes)] = False  # the first in its document
            starts = w.start[repeated | again]
            depth = np.zeros(len(w.table.hashes) + 1, np.int64)
            np.add.at(depth, starts, 1)
            np.add.at(depth, starts + window, -1)
            gone = np.cumsum(depth[:-1]) > 0
            yield cut_out(part["doc_id"], w.table, gone)

    return docs.mapInArrow(run, "doc_id long, n_words long, n_removed long, kept_text string, "
                                "factors array<struct<start: long, length: long>>")


def cut_out(ids: pa.Array, table: words.Words, gone: np.ndarray) -> pa.RecordBatch:
    """The rows of a batch once the words marked `gone` are removed."""
    firsts = table.firsts
    data = table.data.tobytes()
    texts, factors = [], []
    for a, b in zip(firsts[:-1], firsts[1:], strict=True):
        kept = np.flatnonzero(~gone[a:b]) + a
        texts.append(b" ".join([data[s:e] for s, e in zip(table.begins[kept].tolist(), table.ends[kept].tolist(), strict=True)]))
        edge = np.flatnonzero(np.diff(np.concatenate([[0], gone[a:b].astype(np.int8), [0]])))
        factors.append([{"start": int(s), "length": int(e - s)} for s, e in zip(edge[::2], edge[1::2], strict=True)])
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64())]))
    return pa.RecordBatch.from_arrays(
        [ids, pa.array(np.diff(firsts), pa.int64()), pa.array(words.sums(gone, firsts), pa.int64()),
         pa.array(texts, pa.binary()).cast(pa.string()), pa.array(factors, kind)],
        ["doc_id", "n_words", "n_removed", "kept_text", "factors"])


def remove_repeats(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word in a window of `window` words that also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one; windows are judged on
    the texts as given.  Returns `doc_id, n_words, n_removed, kept_text` (kept words joined by one
    space) and the `factors` cut out, as word positions.  `docs` needs `doc_id` and `text`.  A null
    text has no words, rows without an id are left out, and rows with an id in common are each
    compared with all other documents and themselves, but not with one another.
    """
    if window < PHRASE:
        raise ValueError(f"a window needs at least {PHRASE} words")
    texts = docs.select(docs["doc_id"].cast("long"), docs["text"]).where("doc_id is not null")
    found = anchors(texts, window)
    shared = found.groupBy("anchor").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("b")).where("a < b").select("anchor")
    index = found.join(shared, "anchor", "left_semi").groupBy("doc_id").agg(F.collect_set("anchor").alias("anchors")).checkpoint()
    placed = texts.repartition("doc_id")  # both readings below share this shuffle
    candidates = indexed_windows(placed.join(index, "doc_id").select("doc_id", "text", "anchors"), window)
    own = (candidates.groupBy("hash").agg(F.min("doc_id").alias("doc_id"))
           .groupBy("doc_id").agg(F.collect_list("hash").alias("own")))
    return factor(placed.join(index, "doc_id", "left").join(own, "doc_id", "left").select("doc_id", "text", "anchors", "own"), window)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document of the folder, as word counts and a digest of the kept text."""
    return remove_repeats(read(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text"), 256).alias("kept_sha256"))
