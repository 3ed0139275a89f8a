"""Meet two tables group by group, with only one side of one group in memory."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Rows that a task holds of one group; more rows go into several groups.
GROUP = 32_768
Answer = Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]


def pass_by(held: DataFrame, passing: DataFrame, prepare: Callable[[pa.Table], Answer], schema: str) -> DataFrame:
    """What the rows of `passing` find among the `held` rows with the same `group`, an int column of both.

    The held rows of a group must fit in memory.  `prepare` gets them as one table and returns a function that
    answers batches of passing rows; of these a group may have any number, because they stream by.
    """
    both = held.withColumn("__passing", F.lit(False)).unionByName(
        passing.withColumn("__passing", F.lit(True)), allowMissingColumns=True)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, parts, answer = None, [], None
        for batch in batches:
            groups = batch["group"].to_numpy()
            turns = groups * 2 + np.asarray(batch["__passing"].to_numpy(zero_copy_only=False), np.int64)
            cuts = [0, *(np.flatnonzero(np.diff(turns)) + 1), batch.num_rows]
            for at, end in zip(cuts, cuts[1:], strict=False):
                if at == end:
                    continue
                if groups[at] != now:
                    now, parts, answer = groups[at], [], None
                if not turns[at] & 1:
                    parts.append(batch.slice(at, end - at))
                elif parts or answer:
                    if answer is None:
                        answer, parts = prepare(pa.Table.from_batches(parts)), []
                    yield from answer(batch.slice(at, end - at))

    return both.repartition("group").sortWithinPartitions("group", "__passing").mapInArrow(run, schema)


class Groups:
    """Numbered lists dealt to groups of bounded size: small lists share one, a large one has several of its own."""

    def __init__(self, counts: np.ndarray, size: int = GROUP):
        self.chunks = np.maximum(1, -(-counts // size))
        self.firsts, group, held = np.zeros(len(counts), int), 0, 0
        for number, n in enumerate(counts.tolist()):
            if held and held + n > size:
                group, held = group + 1, 0
            self.firsts[number], held = group, held + n
            if n > size:
                group, held = group + int(self.chunks[number]), 0
        self.count = group + 1

    def of(self, number: str, key: str) -> Column:
        """The group of a row, given the columns with the number of its list and with its key."""
        def value(values: np.ndarray) -> Column:
            return F.element_at(F.array(*[F.lit(int(v)) for v in values]), F.col(number) + 1)
        return (value(self.firsts) + F.pmod(F.xxhash64(key), value(self.chunks))).cast("int")

    def wanted(self, rows: np.ndarray, numbers: np.ndarray, n: int) -> np.ndarray:
        """For n rows and each group: does the row want a list that is in the group?"""
        out = np.zeros((n, self.count), bool)
        for number in np.unique(numbers):
            out[rows[numbers == number], self.firsts[number]:self.firsts[number] + self.chunks[number]] = True
        return out
