"""Mix the sources of a corpus to target weights by balanced sampling with the cube method.

Every source gets a target in words, so each of its documents is expected so many times: a whole number of
copies and one more with some probability.  Which documents get that one is decided by moving these
probabilities together, in directions that change neither the expected number of words nor that of
documents, until they are 0 or 1.  The two constraints leave at most two documents of a source open; these
land where the words taken come nearest to the target.

Sources are worked on in blocks of bounded size.  What a block leaves open meets in the next round, so a
source of any size needs a few rounds and no task sees more than one block.
"""

from __future__ import annotations

import itertools
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.common import read
from shelflake.llm.order import numbered

WORD = r"[^\x20\x09-\x0D]+"
BLOCK = 50_000
#: Probabilities this close to 0 or 1 have arrived there.
SLACK = 1e-9
STATE = "doc_id long, source string, size long, source_size long, target double, copies long, blocks long, chance double"


def move(sizes: list[int], chances: list[float], draw: float) -> list[float]:
    """Three probabilities after one step that keeps their sum and the expected size, and ends at 0 or 1 for one."""
    a, b, c = sizes
    way = (b - c, c - a, a - b) if a != b or b != c else (1, -1, 0)
    ahead = min(((1 - p) if w > 0 else p) / abs(w) for p, w in zip(chances, way, strict=True) if w)
    back = min((p if w > 0 else (1 - p)) / abs(w) for p, w in zip(chances, way, strict=True) if w)
    step = ahead if draw * (ahead + back) < back else -back
    moved = [p + step * w for p, w in zip(chances, way, strict=True)]
    return [0.0 if p < SLACK else 1.0 if p > 1 - SLACK else p for p in moved]


def fly(sizes: list[int], chances: list[float], seed: int) -> list[float]:
    """All probabilities after moving them until at most two lie between 0 and 1."""
    out, still = list(chances), []
    draws = iter(np.random.default_rng(seed).random(len(sizes)).tolist())
    for i in range(len(sizes)):
        still.append(i)
        if len(still) == 3:
            moved = move([sizes[j] for j in still], [out[j] for j in still], next(draws))
            for j, p in zip(still, moved, strict=True):
                out[j] = p
            still = [j for j in still if 0 < out[j] < 1]
    return out


def land(sizes: list[int], chances: list[float], expected: float) -> list[float]:
    """All chances at 0 or 1, with a total size near the expected one.

    The few open documents end where they come nearest to it.  What is missing or too much after that, because
    a very long document was among them, is made up by turning single others, the largest that fit first.
    """
    still, out = [i for i, p in enumerate(chances) if 0 < p < 1], list(chances)
    missing = expected - sum(s for s, p in zip(sizes, chances, strict=True) if p == 1)
    best = min(itertools.product((0.0, 1.0), repeat=len(still)),
               key=lambda ends: abs(missing - sum(sizes[i] * e for i, e in zip(still, ends, strict=True))))
    for i, e in zip(still, best, strict=True):
        out[i] = e
        missing -= sizes[i] * e
    for i, size in enumerate(sizes):  # from the largest on
        change = size if out[i] == 0 else -size
        if abs(missing - change) < abs(missing):
            out[i], missing = 1 - out[i], missing - change
    return out


def settle(block: pa.Table) -> pa.Table:
    """One block of a source after its flight; a source's only block also lands.  Large documents go first."""
    block = block.sort_by([("size", "descending"), ("doc_id", "ascending")])
    sizes, blocks = block["size"].to_pylist(), block["blocks"][0].as_py()
    seed = zlib.crc32(f"{block['source'][0].as_py()}:{block['doc_id'][0].as_py()}:{blocks}".encode())
    before = block["chance"].to_pylist()
    chances = fly(sizes, before, seed)
    if blocks == 1:
        chances = land(sizes, chances, sum(s * p for s, p in zip(sizes, before, strict=True)))
    after = pa.array([-(-2 * blocks // BLOCK)] * len(sizes), pa.int64())
    names = block.schema.names
    return (block.set_column(names.index("chance"), "chance", pa.array(chances, pa.float64()))
            .set_column(names.index("blocks"), "blocks", after))


def source_targets(sources: DataFrame, weights: tuple[int, ...], share: float, most: float) -> DataFrame:
    """`source, source_size, n_docs` with the `target` of each source.

    Sources take turns at the weights in the order of their names, null last.  They divide `share` times all
    words by weight; none gets more than `most` times its own, and what it leaves is divided again.
    """
    turn = F.element_at(F.array(*[F.lit(w) for w in weights]), (F.pmod(F.col("place") - 1, F.lit(len(weights))) + 1).cast("int"))
    weighed = numbered(sources, [F.col("source").asc_nulls_last()], "place").withColumn("weight", turn).checkpoint()
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, None
    while level != before:  # a source that is full stays full, because the level only rises
        full = F.lit(level) * F.col("weight") > most * F.col("source_size")
        taken, open_ = weighed.agg(F.sum(F.when(full, most * F.col("source_size"))), F.sum(F.when(~full, F.col("weight")))).first()
        level, before = (share * total - (taken or 0)) / open_ if open_ else float(total), level
    return weighed.select("source", "source_size", "n_docs",
                          F.least(F.lit(level) * F.col("weight"), most * F.col("source_size")).alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = (5, 2, 1), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """How often the mix takes each document: `doc_id, size, source_size, target, taken, source, copies`.

    `size` is the number of words, `target` that of the document's source (see :func:`source_targets`), and
    `taken` is `copies * size`.  A null source is a source of its own.  Null, empty and blank texts have size 0
    and are not taken.  Repeated rows count each as a document.  The result depends on the rows alone, not on
    how they are partitioned.
    """
    sized = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("source").cast("string").alias("source"),
                        F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("n_docs"))
    targets = source_targets(sources, weights, share, most).withColumnRenamed("source", "__source")
    each = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    state = sized.join(targets, F.col("source").eqNullSafe(F.col("__source"))).withColumns(
        {"copies": F.floor(each), "chance": each - F.floor(each), "blocks": F.ceil(F.col("n_docs") / BLOCK)}).select(
        *[part.split()[0] for part in STATE.split(", ")])
    settled, open_ = state.where("chance = 0"), state.where("chance > 0")
    while not open_.isEmpty():
        flown = (open_.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")))
                 .groupBy("source", "block").applyInArrow(lambda block: settle(block.drop_columns("block")), STATE).checkpoint())
        settled, open_ = settled.union(flown.where("chance in (0, 1)")), flown.where("chance > 0 and chance < 1")
    copies = (F.col("copies") + F.col("chance")).cast("long")
    return settled.select("doc_id", "size", "source_size", "target", (copies * F.col("size")).alias("taken"), "source", copies.alias("copies"))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents of the folder."""
    return mix_sources(read(spark, folder, "documents"))
