"""Vector tables for the searches: valid vectors, equal ones once, and the merge of partial results.

However often a vector occurs, only its `k + 1` smallest ids can be among the k best of a query (ties
go to the smaller id, and a query never finds itself), so no more are kept with it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def valid(vectors: DataFrame, *more: str) -> DataFrame:
    """`vec_id`, `vector` (doubles) and more columns of the rows with an id and only finite components, at least one."""
    good = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is not below infinity's own
    rows = vectors.select(vectors["vec_id"].cast("long"), vectors["embedding"].cast("array<double>").alias("vector"),
                          *[vectors[name] for name in more])
    nan = F.exists("vector", lambda x: F.isnan(x))
    return rows.where(F.col("vec_id").isNotNull() & (F.size("vector") > 0) & good & ~nan)


def distinct_vectors(rows: DataFrame, k: int) -> DataFrame:
    """`key, vector, ids`: every different vector once, its smallest id as key and its k + 1 smallest ids."""
    place = F.row_number().over(Window.partitionBy("vector").orderBy("vec_id"))
    kept = rows.withColumn("place", place).where(F.col("place") <= k + 1)
    return kept.groupBy("vector").agg(F.array_sort(F.collect_set("vec_id")).alias("ids")).select(
        F.element_at("ids", 1).alias("key"), "vector", "ids")


def queries_of(rows: DataFrame, chosen: Column) -> tuple[DataFrame, DataFrame]:
    """The different query vectors (`query, vector`), and which rows (`query_id`) ask with each (`query`)."""
    asked = rows.where(chosen)
    vectors = asked.groupBy("vector").agg(F.min("vec_id").alias("query")).checkpoint()
    return vectors.select("query", "vector"), asked.join(vectors, "vector").select(F.col("vec_id").alias("query_id"), "query").distinct()


def matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """A column of lists as a matrix; shorter lists end in zeros."""
    lists = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    flat, sizes = lists.flatten().to_numpy(zero_copy_only=False), np.diff(lists.offsets.to_numpy())
    if len(sizes) and (sizes == sizes[0]).all():
        return flat.reshape(len(sizes), -1)
    out = np.zeros((len(sizes), max(sizes, default=0)), flat.dtype)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def best_ids(scores: np.ndarray, ids: list[list[int]], most: int) -> tuple[list[int], list]:
    """The `most` best (id, score) of some vectors: highest score first, then smallest id."""
    pairs = sorted(((-s, i) for s, own in zip(scores.tolist(), ids, strict=True) for i in own))[:most]
    return [i for _, i in pairs], [-s for s, _ in pairs]


def ranked(found: DataFrame, askers: DataFrame, k: int) -> DataFrame:
    """From `query, vec_id, score` of all parts, the k best of every asking row but itself."""
    def top(by: str, most: int, rows: DataFrame) -> DataFrame:
        order = Window.partitionBy(by).orderBy(F.desc("score"), "vec_id")
        return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)

    best = top("query", k + 1, found.groupBy("query", "vec_id").agg(F.max("score").alias("score"))).drop("rank")
    others = askers.join(best, "query").where("query_id != vec_id")
    return top("query_id", k, others).select("query_id", "rank", "vec_id", "score")
