"""Group near-duplicate documents: MinHash with tensored banding, and an exact check of every link.

A document is the set of its five-word shingles.  Two small collections of half keys, each made of a few
minimum hashes, are combined pairwise into table keys: with 8 half keys on each side, 32 minimum
hashes serve 64 tables.  Two documents share a table exactly when they share a half key on either
side, so at similarity 0.85 fewer than one pair in ten thousand shares none.

Documents with equal sets count as one from the start.  In each table bucket every document is checked
against the bucket's first one; this links nearly all groups at about one check per document.
Buckets left with several groups are then compared completely, in blocks of bounded size whose tasks
return at most one link per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm import words
from shelflake.llm.common import read
from shelflake.operators.graph import star_components

SHINGLE = 5
HALF_KEYS = 8
HASHES_PER_HALF = 2
BLOCK = 256

_RANDOM = np.random.default_rng(5)
_FLIPS = _RANDOM.integers(0, 2**63, 2 * HALF_KEYS * HASHES_PER_HALF, dtype=np.uint64)
_FACTORS = _RANDOM.integers(0, 2**62, len(_FLIPS), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of every text, sorted, and the first of each text.

    A text with fewer than five words has its whole word sequence as its one shingle; one without
    words has none.
    """
    table = words.split_words(texts, lower=True)
    n = np.diff(table.firsts)
    owner = np.repeat(np.arange(len(texts)), n)
    inside = words.whole(table.firsts, SHINGLE)
    hashes, owners = [words.sequences(table.hashes, SHINGLE)[inside]], [owner[:len(inside)][inside]]
    for length in range(1, SHINGLE):
        short = np.flatnonzero(n == length)
        if len(short):
            hashes.append(words.sequences(table.hashes, length)[table.firsts[short]] ^ np.uint64(length))
            owners.append(short)
    values, owner = np.concatenate(hashes), np.concatenate(owners)
    order = np.lexsort((values, owner))
    values, owner = values[order], owner[order]
    new = np.ones(len(values), bool)
    new[1:] = (values[1:] != values[:-1]) | (owner[1:] != owner[:-1])
    values, owner = values[new], owner[new]
    return values, np.searchsorted(owner, np.arange(len(texts) + 1))


def list_column(values: np.ndarray, firsts: np.ndarray) -> pa.Array:
    """A column of lists of 64-bit numbers from their values and the first of each list."""
    return pa.ListArray.from_arrays(pa.array(firsts, pa.int32()), pa.array(values.astype(np.uint64).view(np.int64)))


def fingerprints(values: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Two 64-bit fingerprints of every set; zero for empty ones."""
    some = np.diff(firsts) > 0
    marks = np.zeros((2, len(some)), np.uint64)
    if some.any():
        for k in (0, 1):
            marks[k, some] = np.add.reduceat(words.mixed(values + np.uint64(k)), firsts[:-1][some])
    return marks


def signatures(docs: DataFrame) -> DataFrame:
    """Per document: size and fingerprint of its shingle set, and its half keys on both sides."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            values, firsts = shingle_sets(part["text"])
            n = np.diff(firsts)
            some = firsts[:-1][n > 0]
            marks, keys = fingerprints(values, firsts), np.zeros((2 * HALF_KEYS, len(n)), np.uint64)
            if len(some):
                for i, (flip, factor) in enumerate(zip(_FLIPS, _FACTORS, strict=True)):
                    least = np.minimum.reduceat((values ^ flip) * factor, some)
                    half = keys[i // HASHES_PER_HALF]
                    half[n > 0] = words.mixed(half[n > 0] + least + np.uint64(i))
            ends = np.arange(len(n) + 1) * HALF_KEYS
            sides = [list_column(keys[s * HALF_KEYS:(s + 1) * HALF_KEYS].T.reshape(-1), ends) for s in (0, 1)]
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"], pa.array(n, pa.int64()), *(pa.array(m.view(np.int64)) for m in marks), *sides],
                ["doc_id", "n_shingles", "mark1", "mark2", "left", "right"])

    return docs.select(docs["doc_id"].cast("long"), docs["text"]).where("doc_id is not null").mapInArrow(
        run, "doc_id long, n_shingles long, mark1 long, mark2 long, left array<long>, right array<long>")


def sets_of(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """`doc_id, shingles` of the documents with the given ids; of repeated ids, the row that `near_duplicates` keeps."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in words.slices(batches):
            found = shingle_sets(part["text"])
            marks = [pa.array(m.view(np.int64)) for m in fingerprints(*found)]
            yield pa.RecordBatch.from_arrays([part["doc_id"], list_column(*found), *marks], ["doc_id", "shingles", "mark1", "mark2"])

    texts = docs.select(docs["doc_id"].cast("long"), docs["text"]).join(ids, "doc_id", "left_semi")
    order = F.struct(F.size("shingles"), "mark1", "mark2")
    return texts.mapInArrow(run, "doc_id long, shingles array<long>, mark1 long, mark2 long").groupBy("doc_id").agg(
        F.min_by("shingles", order).alias("shingles"))


def overlaps(sets: list[np.ndarray], width: int = 1 << 13) -> np.ndarray:
    """The size of the intersection of every two sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = count > 1
    place = np.cumsum(shared) - 1
    owner, column = owner[shared[column]], place[column[shared[column]]]
    total = np.zeros((len(sets), len(sets)), np.float32)
    for at in range(0, int(shared.sum()), width):
        here = (column >= at) & (column < at + width)
        cells = np.zeros((len(sets), width), np.float32)
        cells[owner[here], column[here] - at] = 1
        total += cells @ cells.T
    return total.astype(np.int64)


def compare_block(table: pa.Table, percent: int) -> pa.Table:
    """Link the documents of one block whose sets are similar; each gets the least one it can reach."""
    ids = table["doc_id"].to_numpy()
    group = table["group"].to_numpy()
    half = np.array(table["right"].to_pylist())
    sets = [np.array(s) for s in table["shingles"].to_pylist()]
    sizes = np.array([len(s) for s in sets])
    candidates = np.zeros((len(ids), len(ids)), bool)
    for key in half.T:
        candidates |= key[:, None] == key[None, :]
    candidates &= group[:, None] != group[None, :]
    linked = np.zeros_like(candidates)
    if candidates.any():
        common = overlaps(sets)
        linked = candidates & (100 * common >= percent * (sizes[:, None] + sizes[None, :] - common))
    lowest = ids.copy()
    while True:
        reach = np.minimum(lowest, np.where(linked, lowest[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (reach == lowest).all():
            break
        lowest = reach
    far = lowest != ids
    return pa.table({"src": ids[far], "dst": lowest[far]})


def remaining_links(members: DataFrame, links: DataFrame, sketches: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links inside buckets whose documents the checks against the first one left in several groups."""
    groups = links.groupBy(F.col("dst").alias("doc_id")).agg(F.min("src").alias("group"))
    grouped = members.join(groups, "doc_id", "left").withColumn("group", F.coalesce("group", "doc_id"))
    open_keys = (grouped.groupBy("key").agg(F.min("group").alias("a"), F.max("group").alias("b"), F.count(F.lit(1)).alias("n"))
                 .where("a < b and n > 2").select("key"))
    open_docs = grouped.join(open_keys, "key", "left_semi").select("doc_id", "group").distinct()
    sides = (open_docs.join(sketches, "doc_id").select("doc_id", "group", "right", F.explode("left").alias("side")).checkpoint())
    blocks = sides.groupBy("side").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
    mine = F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    dealt = (sides.join(blocks.where("n > 1"), "side").withColumn("mine", mine)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("mine", "other")).withColumn("high", F.greatest("mine", "other"))
             .select("doc_id", "group", "right", "side", "low", "high").join(sets, "doc_id"))
    return dealt.groupBy("side", "low", "high").applyInArrow(lambda t: compare_block(t, percent), "src long, dst long")


def near_duplicates(docs: DataFrame, percent: int = 85) -> DataFrame:
    """`doc_id, n_shingles, component_id, kept` for every document.

    Documents are linked when 100 * common shingles >= percent * all shingles of both.  `component_id`
    is the least id reachable over links, `kept` tells whether that is the document itself.  `docs`
    needs `doc_id` and `text`.  Rows without an id are left out, repeated ids count as one document (the
    row with the least shingles), and texts without words are linked with nothing.
    """
    columns = ["n_shingles", "mark1", "mark2", "left", "right"]
    documents = (signatures(docs).groupBy("doc_id").agg(F.min(F.struct(*columns)).alias("s"))
                 .select("doc_id", "s.*").checkpoint())
    filled = documents.where("n_shingles > 0")
    copies = filled.groupBy("mark1", "mark2", "n_shingles").agg(F.min("doc_id").alias("first"))
    sketches = documents.join(copies.select(F.col("first").alias("doc_id")), "doc_id", "left_semi").select("doc_id", "left", "right")
    keys = F.flatten(F.transform("left", lambda a: F.transform("right", lambda b: F.xxhash64(a, b))))
    tables = sketches.select("doc_id", F.explode(keys).alias("key"))
    buckets = tables.groupBy("key").agg(F.min("doc_id").alias("leader"), F.max("doc_id").alias("last")).where("leader < last")
    members = tables.join(buckets.select("key", "leader"), "key").checkpoint()
    pairs = members.where("leader < doc_id").select("leader", "doc_id").distinct().checkpoint()
    ids = pairs.select("doc_id").union(pairs.select("leader")).distinct()
    sets = sets_of(docs, ids).checkpoint()
    first = sets.select(F.col("doc_id").alias("leader"), F.col("shingles").alias("others"))
    common = F.size(F.array_intersect("shingles", "others"))
    links = (pairs.join(sets, "doc_id").join(first, "leader")
             .select("leader", "doc_id", common.alias("common"), (F.size("shingles") + F.size("others")).alias("both"))
             .where(100 * F.col("common") >= percent * (F.col("both") - F.col("common")))
             .select(F.col("leader").alias("src"), F.col("doc_id").alias("dst")).checkpoint())
    more = remaining_links(members, links, sketches, sets, percent)
    roots = star_components(links.union(more)).withColumnRenamed("node", "first")
    of_copies = copies.join(roots, "first", "left").select("mark1", "mark2", "n_shingles", F.coalesce("root", "first").alias("root"))
    component = F.coalesce("root", "doc_id")
    return documents.join(of_copies, ["mark1", "mark2", "n_shingles"], "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate groups of every document of the folder."""
    return near_duplicates(read(spark, folder, "documents"))
