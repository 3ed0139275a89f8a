"""Mine hard negatives: for every anchor and each of its nearest positives, rows of other labels about as near.

The index is a multiway hyperplane tree.  Each inner node has some split points, and a row goes down to the
nearest of them.  For every split point the node also stores how near and how far the rows below each of its
siblings are.  A search wants scores in a window, which is a ring around the anchor: siblings whose range no
point of the ring can have are left out, and the leaves that remain are searched exactly.

Inner products become distances by one more component, which brings every vector to the length of the
longest; anchors have 0 there.

The tree is fitted on a bounded sample and small enough for every worker; all rows are then put into its
leaves, and the ranges come from all rows.  Leaves are searched in groups of bounded size, each with the
anchors that still reach it, so an anchor is sent once per group and not once per leaf.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelflake.llm.streaming_groups import GROUP, Answer, Groups, pass_by
from shelflake.llm.vectors import matrix, valid

SAMPLE, FANOUT, LEAF = 20_000, 8, 128
ANCHORS = 64
LEAST, MOST = -(2**62), 2**62
FOUND = "query long, window int, vec_id long, score long"


def scores_of(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-numbered rows; in doubles, which is faster, where these are exact."""
    bound = np.sqrt(float((a.astype(float) ** 2).sum(axis=1).max(initial=0)) * float((b.astype(float) ** 2).sum(axis=1).max(initial=0)))
    return (a.astype(float) @ b.astype(float).T).astype(np.int64) if bound < 2**52 else a @ b.T


def padded(rows: np.ndarray, width: int) -> np.ndarray:
    """Rows with zeros behind them, up to a common width."""
    return np.pad(rows, ((0, 0), (0, width - rows.shape[1])))


def apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Distances of all rows of a to all rows of b."""
    return np.sqrt(np.maximum(0, (a ** 2).sum(axis=1)[:, None] - 2 * a @ b.T + (b ** 2).sum(axis=1)))


class SplitTree:
    """Inner nodes with their split points; children are numbered nodes, or leaves as negative numbers."""

    def __init__(self, sample: np.ndarray, square: int, width: int, seed: int = 7):
        self.square, self.width = square, width
        self.slack = 1e-6 * np.sqrt(square) + 1e-9
        self.points: list[np.ndarray] = []
        self.children: list[np.ndarray] = []
        self.leaves = 0
        self._split(self.lengthened(sample), np.random.default_rng(seed))
        shape = (len(self.points), FANOUT, FANOUT)
        self.low, self.high = np.full(shape, np.inf), np.full(shape, -np.inf)

    def lengthened(self, rows: np.ndarray, anchors: bool = False) -> np.ndarray:
        """Rows with the component that makes them as long as the longest; 0 for anchors."""
        rows = padded(rows, self.width).astype(float)
        last = np.zeros(len(rows)) if anchors else np.sqrt(np.maximum(0, self.square - (rows ** 2).sum(axis=1)))
        return np.hstack([rows, last[:, None]])

    def _split(self, rows: np.ndarray, random: np.random.Generator) -> int:
        """Build the part of the tree for these sample rows; returns its number."""
        chosen = rows[:0]
        if len(rows) > LEAF:
            some = rows[random.permutation(len(rows))[:4 * FANOUT]]
            chosen, far = some[:1], apart(some, some[:1])[:, 0]
            while len(chosen) < FANOUT and far.max() > self.slack:  # next the one farthest from those chosen
                chosen = np.vstack([chosen, some[far.argmax()]])
                far = np.minimum(far, apart(some, chosen[-1:])[:, 0])
        if len(chosen) < 2:
            self.leaves += 1
            return -self.leaves
        node = len(self.points)
        self.points.append(chosen)
        self.children.append(np.zeros(len(chosen), int))
        nearest = apart(rows, chosen).argmin(axis=1)
        for child in range(len(chosen)):
            self.children[node][child] = self._split(rows[nearest == child], random)
        return node

    def place(self, rows: np.ndarray, widen: bool = False) -> np.ndarray:
        """The leaf of each row; `widen` also extends the stored ranges to these rows."""
        points, at = self.lengthened(rows), np.zeros(len(rows), int) if self.points else np.full(len(rows), -1)
        for node, splits in enumerate(self.points):  # children come after their parents
            here = np.flatnonzero(at == node)
            if not len(here):
                continue
            far = apart(points[here], splits)
            nearest = far.argmin(axis=1)
            at[here] = self.children[node][nearest]
            for child in np.unique(nearest) if widen else ():
                some = far[nearest == child]
                n = len(splits)
                self.low[node, :n, child] = np.minimum(self.low[node, :n, child], some.min(axis=0))
                self.high[node, :n, child] = np.maximum(self.high[node, :n, child], some.max(axis=0))
        return -at - 1

    def reached(self, anchors: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
        """For each anchor and leaf: may the leaf hold a row with a score from low to high?"""
        points = self.lengthened(anchors, anchors=True)
        square = (points ** 2).sum(axis=1) + self.square
        inner = np.sqrt(np.maximum(0, square - 2.0 * highs)) - self.slack
        outer = np.sqrt(np.maximum(0, square - 2.0 * lows)) + self.slack
        alive = np.zeros((len(points), len(self.points)), bool)
        out = np.zeros((len(points), self.leaves), bool)
        wanted = lows <= highs
        (alive if self.points else out)[:, 0] = wanted
        for node, splits in enumerate(self.points):
            here = np.flatnonzero(alive[:, node])
            far, n = apart(points[here], splits), len(splits)
            least = np.maximum(far - outer[here, None], inner[here, None] - far) - self.slack
            most = far + outer[here, None] + self.slack
            met = ((self.high[node, :n, :n] >= least[:, :, None]) & (self.low[node, :n, :n] <= most[:, :, None])).all(axis=1)
            for child, number in enumerate(self.children[node]):
                (alive[:, number] if number >= 0 else out[:, -number - 1])[here] = met[:, child]
        return out


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Places of the k highest scores, ties by smaller id."""
    if len(scores) > k:
        some = np.flatnonzero(scores >= np.partition(scores, -k)[-k])
        return some[np.lexsort((ids[some], -scores[some]))[:k]]
    return np.lexsort((ids, -scores))


class WindowSearch:
    """Searches of one tree: where windows of scores lead, and what they find there."""

    def __init__(self, tree: SplitTree, sample: pa.Table, counts: np.ndarray):
        self.tree = tree
        self.ids, self.labels = sample["vec_id"].to_numpy(), sample["label"].to_numpy()
        self.rows = padded(matrix(sample["vector"]), tree.width)
        self.groups = Groups(counts, GROUP)

    def routes(self, same: bool, k: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        """Anchors once for each group that may hold a row they want, with windows as narrow as the sample shows."""
        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for at in range(0, batch.num_rows, ANCHORS):
                    yield self._routed(batch.slice(at, ANCHORS), same, k)
        return run

    def _routed(self, part: pa.RecordBatch, same: bool, k: int) -> pa.RecordBatch:
        asked = padded(matrix(part["vector"]), self.tree.width)
        lows, highs = part["lows"].to_pylist(), part["highs"].to_pylist()
        scores = scores_of(asked, self.rows)
        for i, (query, label) in enumerate(zip(part["query"].to_pylist(), part["label"].to_pylist(), strict=True)):
            own = scores[i][((self.labels == label) == same) & (self.ids != query)]
            for w, (low, high) in enumerate(zip(lows[i], highs[i], strict=True)):
                inside = own[(own >= low) & (own <= high)]
                if len(inside) >= k:  # the k-th best of all is no worse than that of the sample
                    lows[i][w] = int(np.partition(inside, -k)[-k])
        sizes = np.array([len(x) for x in lows])
        owner = np.repeat(np.arange(len(sizes)), sizes)
        reached = self.tree.reached(asked[owner], np.array(sum(lows, []), np.int64), np.array(sum(highs, []), np.int64))
        window, leaf = np.nonzero(reached)
        wanted = self.groups.wanted(owner[window], leaf, len(sizes))
        row, group = np.nonzero(wanted)
        taken = part.set_column(part.schema.names.index("lows"), "lows", pa.array(lows, pa.list_(pa.int64()))).take(pa.array(row))
        return pa.RecordBatch.from_arrays([*taken.columns, pa.array(group, pa.int32())], [*taken.schema.names, "group"])

    def answers(self, same: bool, k: int) -> Callable[[pa.Table], Answer]:
        """How a group of rows answers anchors: the k best of each window."""
        def prepare(table: pa.Table) -> Answer:
            table = table.sort_by("leaf")
            ids, labels, leaves = (table[name].to_numpy() for name in ("vec_id", "label", "leaf"))
            rows = padded(matrix(table["vector"]), self.tree.width)
            held, begins = np.unique(leaves, return_index=True)
            ends = [*begins[1:], len(leaves)]

            def answer(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
                for at in range(0, batch.num_rows, ANCHORS):
                    part, out = batch.slice(at, ANCHORS), []
                    asked = padded(matrix(part["vector"]), self.tree.width)
                    lows, highs = part["lows"].to_pylist(), part["highs"].to_pylist()
                    owner = np.repeat(np.arange(len(lows)), [len(x) for x in lows])
                    reached = self.tree.reached(asked[owner], np.array(sum(lows, []), np.int64), np.array(sum(highs, []), np.int64))
                    scores = np.full((len(asked), len(rows)), LEAST - 1)
                    for leaf, begin, end in zip(held, begins, ends, strict=True):
                        some = np.unique(owner[reached[:, leaf]])
                        if len(some):
                            scores[some, begin:end] = scores_of(asked[some], rows[begin:end])
                    for i, (query, label) in enumerate(zip(part["query"].to_pylist(), part["label"].to_pylist(), strict=True)):
                        fit = ((labels == label) == same) & (ids != query)
                        for w, (low, high) in enumerate(zip(lows[i], highs[i], strict=True)):
                            some = np.flatnonzero(fit & (scores[i] >= low) & (scores[i] <= high))
                            some = some[best(scores[i][some], ids[some], k)]
                            out += [(query, w, int(ids[j]), int(scores[i][j])) for j in some]
                    columns = list(zip(*out, strict=True)) or [[], [], [], []]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64()), strict=True)],
                        ["query", "window", "vec_id", "score"])
            return answer
        return prepare

    def search(self, placed: DataFrame, anchors: DataFrame, same: bool, k: int) -> DataFrame:
        """`query, window, vec_id, score, rank`: the k best rows in each window of each anchor.

        `same` asks for rows of the anchor's label, else for those of others.  Anchors have `query, label, vector`
        and their windows as `lows` and `highs`.
        """
        columns = "query long, label long, vector array<long>, lows array<long>, highs array<long>"
        asked = anchors.select(*[part.split()[0] for part in columns.split(", ")]).mapInArrow(self.routes(same, k), f"{columns}, group int")
        found = pass_by(placed.withColumn("group", self.groups.of("leaf", "vec_id")), asked, self.answers(same, k), FOUND)
        order = Window.partitionBy("query", "window").orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def one_per_id(rows: DataFrame) -> DataFrame:
    """One row of every `vec_id`, the one with the least label and vector."""
    repeated = rows.groupBy("vec_id").count().where("count > 1").select("vec_id").checkpoint()
    if repeated.isEmpty():
        return rows
    least = rows.join(repeated, "vec_id", "left_semi").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("least"))
    return rows.join(repeated, "vec_id", "left_anti").select("vec_id", "label", "vector").union(
        least.select("vec_id", "least.label", "least.vector"))


def build(rows: DataFrame) -> tuple[WindowSearch, DataFrame]:
    """The search over all rows (`vec_id, label, vector`), and the rows with their leaves."""
    square = F.aggregate("vector", F.lit(0).cast("long"), lambda s, x: s + x * x)
    longest, width = rows.agg(F.max(square), F.max(F.size("vector"))).first()
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vec_id", "label", "vector").toArrow()
    tree = SplitTree(matrix(sample["vector"]) if sample.num_rows else np.zeros((0, 1)), longest or 0, width or 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            leaves = pa.array(tree.place(matrix(batch["vector"])), pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.columns, leaves], [*batch.schema.names, "leaf"])

    def ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tree.place(matrix(batch["vector"]), widen=True)
        node, split, child = np.nonzero(np.isfinite(tree.low))
        at = node, split, child
        yield pa.RecordBatch.from_arrays([*map(pa.array, (*at, tree.low[at], tree.high[at]))], ["node", "split", "child", "low", "high"])

    placed = rows.select("vec_id", "label", "vector").mapInArrow(place, "vec_id long, label long, vector array<long>, leaf int").checkpoint()
    seen = placed.select("vector").mapInArrow(ranges, "node long, split long, child long, low double, high double")
    seen = seen.groupBy("node", "split", "child").agg(F.min("low").alias("low"), F.max("high").alias("high")).toArrow()
    at = tuple(seen[name].to_numpy() for name in ("node", "split", "child"))
    tree.low[at], tree.high[at] = seen["low"].to_numpy(), seen["high"].to_numpy()
    counts = np.zeros(tree.leaves, np.int64)
    for leaf, n in placed.groupBy("leaf").count().collect():
        counts[leaf] = n
    return WindowSearch(tree, sample, counts), placed


def hard_negatives(vectors: DataFrame, every: int = 50, positives: int = 5, negatives: int = 3, scale: int = 256,
                   low: int = 50, high: int = 95) -> DataFrame:
    """`anchor_id, positive_id, rank, negative_id, positive_score, negative_score` for all anchors.

    Anchors are the rows whose `vec_id` is divisible by `every`.  A component x counts as floor(scale * x), a
    score is the inner product of these, higher ones come first, ties go to the smaller id.  An anchor's
    positives are its first other rows of the same label; the negatives of a positive are the first rows of
    other labels that score from `low` to `high` percent of it.  A positive with a negative score has none.

    Rows without an id or label and vectors that are null, empty or hold a null or non-finite component take no
    part; a shorter vector counts as if zeros followed.  Of rows with one id, one counts.  Scores must fit 46 bits.
    """
    whole = F.transform("vector", lambda x: F.floor(x * scale))
    rows = valid(vectors.where("label is not null"), "label").select("vec_id", F.col("label").cast("long").alias("label"), whole.alias("vector"))
    search, placed = build(one_per_id(rows))
    anchors = placed.where(F.col("vec_id") % every == 0).select(F.col("vec_id").alias("query"), "label", "vector")
    everything = {"lows": F.array(F.lit(LEAST)), "highs": F.array(F.lit(MOST))}
    near = search.search(placed, anchors.withColumns(everything), True, positives).drop("window").checkpoint()
    pairs = near.where("score >= 0").groupBy("query").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("pairs"))
    asked = anchors.join(pairs, "query").withColumns({
        "lows": F.transform("pairs", lambda p: F.ceil(p["score"] * low / 100)),
        "highs": F.transform("pairs", lambda p: F.floor(p["score"] * high / 100))})
    found = search.search(placed, asked, False, negatives)
    positive = F.element_at("pairs", F.col("window") + 1)
    return found.join(pairs, "query").select(
        F.col("query").alias("anchor_id"), positive["vec_id"].alias("positive_id"), "rank", F.col("vec_id").alias("negative_id"),
        positive["score"].alias("positive_score"), F.col("score").alias("negative_score"))

