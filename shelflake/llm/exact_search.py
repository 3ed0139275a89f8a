"""Exact top-k search by inner product: columnar branch and bound over blocks of vectors.

A block of candidates is stored by dimension.  For a query, partial products grow by a few dimensions at
a time; what the remaining dimensions can add or take away is at most the product of the remaining
lengths.  Candidates that cannot reach the k-th best guaranteed score are dropped before the next
dimensions are read, so most columns are read for few candidates.

Queries and candidates meet in blocks of bounded size, every query block with every candidate block.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.common import read
from shelflake.llm.vectors import best_ids, distinct_vectors, matrix, queries_of, ranked, valid

DIMENSIONS = 16
CANDIDATES, QUERIES = 8192, 2048


class Block:
    """Candidates by dimension, with the length of what follows each group of dimensions."""

    def __init__(self, rows: np.ndarray):
        self.whole = rows
        self.columns = np.ascontiguousarray(rows.T, float)
        self.cuts = range(0, len(self.columns), DIMENSIONS)
        self.rest = [np.sqrt((self.columns[at + DIMENSIONS:] ** 2).sum(axis=0)) for at in self.cuts]

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Rows that may be among the k best, ties included, and their exact scores."""
        alive, partial = np.arange(len(self.whole)), np.zeros(len(self.whole))
        for at, rest in zip(self.cuts, self.rest, strict=True):
            columns = self.columns[at:at + DIMENSIONS]
            part = query[at:at + DIMENSIONS].astype(float)
            partial += part @ (columns if len(alive) == len(self.whole) else columns[:, alive])
            reach = np.sqrt((query[at + DIMENSIONS:].astype(float) ** 2).sum()) * rest[alive]
            reach += 1e-9 * (np.abs(partial) + reach) + 0.5  # rounding; scores are whole numbers
            if len(alive) > k:
                sure = np.partition(partial - reach, len(alive) - k)[len(alive) - k]
                keep = partial + reach >= sure
                alive, partial = alive[keep], partial[keep]
        return alive, self.whole[alive] @ query


def search_blocks(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """The k + 1 best ids of one block of candidates for each query of one block."""
    out: list[tuple[int, int, int]] = []
    if queries.num_rows and candidates.num_rows:
        asked, rows = matrix(queries["vector"]), matrix(candidates["vector"])
        width = max(asked.shape[1], rows.shape[1])
        asked, rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (asked, rows))
        block, ids = Block(rows), candidates["ids"].to_pylist()
        for query, vector in zip(queries["query"].to_pylist(), asked, strict=True):
            alive, scores = block.search(vector, k + 1)
            out += [(query, i, s) for i, s in zip(*best_ids(scores, [ids[a] for a in alive], k + 1), strict=True)]
    columns = list(zip(*out, strict=True)) or [[], [], []]
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query", "vec_id", "score"])


def exact_neighbours(vectors: DataFrame, every: int = 100, k: int = 10, scale: int = 1024) -> DataFrame:
    """The k best candidates of each row whose `vec_id` is divisible by `every`: `query_id, rank, vec_id, score`.

    A component x counts as floor(scale * x), the score is the inner product of these, ties go to the
    smaller id, and a row is no candidate of its own.  Rows without an id and vectors that are null,
    empty or hold a null or non-finite component take no part; a shorter vector counts as if zeros
    followed.  Repeated rows count once.  Scores must fit 64 bits.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = valid(vectors).withColumn("vector", whole).checkpoint()
    candidates = distinct_vectors(rows, k).checkpoint()
    queries, askers = queries_of(rows, F.col("vec_id") % every == 0)
    counts = [max(1, -(-df.count() // size)) for df, size in ((candidates, CANDIDATES), (queries, QUERIES))]

    def dealt(df: DataFrame, key: str, own: int) -> DataFrame:
        """Rows in blocks, each block once for every block of the other side."""
        names = ["candidate_block", "query_block"]
        return (df.withColumn(names[own], F.pmod(F.xxhash64(key), F.lit(counts[own])).cast("int"))
                .withColumn(names[1 - own], F.explode(F.sequence(F.lit(0), F.lit(counts[1 - own] - 1)))))

    pairs = dealt(queries, "query", 1).groupBy("candidate_block", "query_block").cogroup(
        dealt(candidates, "key", 0).groupBy("candidate_block", "query_block"))
    found = pairs.applyInArrow(lambda a, b: search_blocks(a, b, k), "query long, vec_id long, score long")
    return ranked(found, askers, k)


def best_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matches of every hundredth embedding of the folder."""
    return exact_neighbours(read(spark, folder, "embeddings"))
