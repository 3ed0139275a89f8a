"""Approximate nearest neighbours by inner product, with balanced posting lists.

Centroids come from splitting the largest cluster of a bounded sample again and again, which keeps
the lists balanced.  All vectors are indexed: each goes to the list of its nearest centroid and to those
of others about as near, so vectors at a border are found from both sides.  A query searches the lists
whose centroids are not much farther than its nearest; how many grows with the number of lists, because
true neighbours spread over more of them.  Lists are found by walking a neighbour graph of the centroids
that every worker holds in memory.  The number of centroids is bounded.

Lists are searched in groups of bounded size.  A query is sent once to each group with a list that it
searches, and queries stream by the group's vectors, so no task holds all of them.

Inner products become distances by one more component, which brings every vector to the length of the
longest; queries have 0 there.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.llm.common import read
from shelflake.llm.streaming_groups import Answer, Groups, pass_by
from shelflake.llm.vectors import best_ids, distinct_vectors, matrix, queries_of, ranked, valid

SAMPLE, LIST_SIZE, MOST_LISTS = 20_000, 256, 4096
#: Links of a centroid, and how many near centroids a walk keeps besides those it is asked for.
LINKS, SPARE = 16, 8
QUERIES = 64
LEAST_PROBES, PROBES_PER_ROOT = 64, 4


def lists_to_search(lists: int) -> int:
    """How many of so many lists a query searches: all of a few, then in proportion to the square root."""
    return max(LEAST_PROBES, math.ceil(PROBES_PER_ROOT * math.sqrt(lists)))


def distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of a to all rows of b."""
    return np.maximum(0, (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1))


def balanced_centroids(sample: np.ndarray, lists: int, seed: int = 3) -> np.ndarray:
    """Centres of clusters of similar size: the largest is split in two halves until there are enough."""
    random = np.random.default_rng(seed)
    parts = [np.arange(len(sample))]
    while len(parts) < min(lists, len(sample)):
        parts.sort(key=len)
        part = parts.pop()
        rows = sample[part]
        centres = rows[random.choice(len(rows), 2, replace=False)]
        for _ in range(6):
            side = rows @ (centres[1] - centres[0])
            far = side > np.median(side)
            if not far.any():  # all project alike: any half will do
                far = np.arange(len(rows)) % 2 == 1
            centres = np.stack([rows[~far].mean(axis=0), rows[far].mean(axis=0)])
        parts += [part[~far], part[far]]
    return np.stack([sample[p].mean(axis=0) for p in parts])


class CentroidGraph:
    """Centroids, each linked to its nearest ones and a few at random."""

    def __init__(self, centroids: np.ndarray, seed: int = 4):
        self.centroids, n = centroids, len(centroids)
        random = np.random.default_rng(seed)
        near = min(LINKS, n)
        self.links = np.hstack([np.argsort(distances(centroids, centroids), axis=1)[:, :near], random.integers(0, n, (n, LINKS // 4))])
        self.entries = random.permutation(n)

    def search(self, points: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
        """About the `most` centroids nearest to each point, nearest first, and their distances.

        All points walk at once: each looks at the links of its nearest centroid not yet visited, until
        everything in its beam is visited.
        """
        entries = self.entries[:most + SPARE]
        n, width = len(points), len(entries)
        beam = np.tile(entries, (n, 1))
        far = np.sqrt(distances(points, self.centroids[entries]))
        visited = np.zeros((n, len(self.centroids)), bool)
        seen = np.zeros_like(visited)
        seen[:, entries] = True
        rows = np.arange(n)
        while len(rows):
            open_ = np.where(np.take_along_axis(visited[rows], beam[rows], 1), np.inf, far[rows])
            best = open_.argmin(axis=1)
            rows = rows[going := np.isfinite(open_[np.arange(len(rows)), best])]
            at = beam[rows, best[going]]
            visited[rows, at] = True
            new = self.links[at]
            apart = np.sqrt(((self.centroids[new] - points[rows, None]) ** 2).sum(axis=2))
            order = np.sort(new, axis=1)
            twice = np.zeros(new.shape, bool)
            np.put_along_axis(twice, np.argsort(new, axis=1, kind="stable"),
                              np.hstack([np.zeros((len(new), 1), bool), order[:, 1:] == order[:, :-1]]), 1)
            apart[seen[rows[:, None], new] | twice] = np.inf
            seen[rows[:, None], new] = True
            both, apart = np.hstack([beam[rows], new]), np.hstack([far[rows], apart])
            keep = np.argsort(apart, axis=1, kind="stable")[:, :width]
            beam[rows], far[rows] = np.take_along_axis(both, keep, 1), np.take_along_axis(apart, keep, 1)
        order = np.argsort(far, axis=1, kind="stable")[:, :most]
        return order, np.take_along_axis(far, order, 1)


def lists_of(part: pa.RecordBatch, graph: CentroidGraph, longest: float, ratio: float, most: int, query: bool) -> tuple[np.ndarray, np.ndarray]:
    """Rows and lists: to which a row belongs or, for a query, which it searches."""
    points = lengthened(matrix(part["vector"]), longest, query, graph.centroids.shape[1])
    found, far = graph.search(points, most)
    row, place = np.nonzero((far <= ratio * far[:, :1] + 1e-12) & np.isfinite(far))
    return row, found[row, place]


def stored_in_lists(rows: DataFrame, graph: CentroidGraph, longest: float, ratio: float, most: int) -> DataFrame:
    """Each row once for every list that it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, found = lists_of(part, graph, longest, ratio, most, False)
                taken = part.take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(found, pa.int32())], [*part.schema.names, "list"])

    return rows.mapInArrow(run, "key long, vector array<double>, ids array<long>, list int")


def sent_to_groups(queries: DataFrame, graph: CentroidGraph, groups: Groups, longest: float, ratio: float, most: int) -> DataFrame:
    """Each query once for every group with a list that it searches, and all its lists."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                row, found = lists_of(part, graph, longest, ratio, most, True)
                ends = np.concatenate([[0], np.cumsum(np.bincount(row, minlength=part.num_rows))])
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(found, pa.int32()))
                to, group = np.nonzero(groups.wanted(row, found, part.num_rows))
                taken = pa.RecordBatch.from_arrays([*part.columns, lists], [*part.schema.names, "lists"]).take(pa.array(to))
                yield pa.RecordBatch.from_arrays([*taken.columns, pa.array(group, pa.int32())], [*taken.schema.names, "group"])

    return queries.mapInArrow(run, "query long, vector array<double>, lists array<int>, group int")


def lengthened(rows: np.ndarray, longest: float, query: bool, width: int) -> np.ndarray:
    """Rows scaled to at most length 1, with the component that makes candidates exactly that long.

    A query's own length does not change its order of candidates, so it is brought to 1 as well.
    """
    rows = np.pad(rows, ((0, 0), (0, max(0, width - 1 - rows.shape[1]))))
    if query:
        return np.hstack([rows / np.linalg.norm(rows, axis=1, keepdims=True), np.zeros((len(rows), 1))])
    rows = rows / longest
    return np.hstack([rows, np.sqrt(np.maximum(0, 1 - (rows ** 2).sum(axis=1)))[:, None]])


def search_group(k: int) -> Callable[[pa.Table], Answer]:
    """How a group of lists answers queries: the k + 1 best ids in the lists that each query searches."""
    def prepare(table: pa.Table) -> Answer:
        _, first, place = np.unique(table["key"].to_numpy(), return_index=True, return_inverse=True)
        rows, ids = matrix(table["vector"])[first], table["ids"].take(pa.array(first)).to_pylist()
        lists = table["list"].to_numpy()
        order = np.argsort(lists, kind="stable")
        held, begins = np.unique(lists[order], return_index=True)
        members = dict(zip(held.tolist(), np.split(place[order], begins[1:]), strict=True))

        def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
            for at in range(0, batch.num_rows, QUERIES):
                part, out = batch.slice(at, QUERIES), []
                asked = matrix(part["vector"])
                width = max(asked.shape[1], rows.shape[1])
                asked, some_rows = (np.pad(m, ((0, 0), (0, width - m.shape[1]))) for m in (asked, rows))
                searched = part["lists"].flatten().to_numpy()
                owner = np.repeat(np.arange(len(asked)), np.asarray(pc.list_value_length(part["lists"])))
                scores = np.full((len(asked), len(rows)), -np.inf)
                for number in np.intersect1d(searched, held).tolist():
                    some, columns = owner[searched == number], members[number]
                    scores[np.ix_(some, columns)] = asked[some] @ some_rows[columns].T
                for query, own in zip(part["query"].to_pylist(), scores, strict=True):
                    least = np.partition(own, -k - 1)[-k - 1] if len(own) > k + 1 else -np.inf
                    some = np.flatnonzero((own >= least) & (own > -np.inf))
                    out += [(query, i, s) for i, s in zip(*best_ids(own[some], [ids[a] for a in some], k + 1), strict=True)]
                columns = list(zip(*out, strict=True)) or [[], [], []]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)],
                                                 ["query", "vec_id", "score"])
        return answer
    return prepare


def nearest_neighbours(vectors: DataFrame, every: int = 20, k: int = 20, copies: int = 4, border: float = 1.1,
                       probes: int | None = None, reach: float = 1.5) -> DataFrame:
    """About the k nearest of each row whose `vec_id` is divisible by `every`: `query_id, rank, vec_id, score`.

    Near means a large inner product in double precision; ties go to the smaller id, and a row is no
    candidate of its own.  A vector is stored in up to `copies` lists whose centroids are at most
    `border` times as far as its nearest; a query searches up to `probes` lists within `reach` times, by
    default as many as `lists_to_search` tells.
    Rows without an id and vectors that are null, empty, zero or hold a null or non-finite component
    take no part.  Repeated rows count once.
    """
    length = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x))
    rows = valid(vectors).withColumn("length", length).where("length > 0").checkpoint()
    candidates = distinct_vectors(rows.drop("length"), k).checkpoint()
    queries, askers = queries_of(rows.drop("length"), F.col("vec_id") % every == 0)
    size, longest = candidates.count(), rows.agg(F.max("length")).first()[0] or 1.0
    width = rows.agg(F.max(F.size("vector"))).first()[0] or 1
    some = candidates.select("vector").orderBy(F.xxhash64("key")).limit(SAMPLE).toArrow()
    sample = lengthened(matrix(some["vector"]) if some.num_rows else np.ones((1, width)), longest, False, width + 1)
    graph = CentroidGraph(balanced_centroids(sample, min(MOST_LISTS, max(1, size // LIST_SIZE))))
    probes = probes or lists_to_search(len(graph.centroids))
    stored = stored_in_lists(candidates, graph, longest, border, copies).checkpoint()
    counts = np.zeros(len(graph.centroids), np.int64)
    for number, n in stored.groupBy("list").count().collect():
        counts[number] = n
    groups = Groups(counts)
    asked = sent_to_groups(queries, graph, groups, longest, reach, probes)
    found = pass_by(stored.withColumn("group", groups.of("list", "key")), asked, search_group(k), "query long, vec_id long, score double")
    return ranked(found, askers, k)


def near_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """About the twenty nearest of every twentieth embedding of the folder."""
    return nearest_neighbours(read(spark, folder, "embeddings"))
