"""Helpers shared by the text operators: reading a table, and bounded per-process caches."""

from __future__ import annotations

import os
from collections.abc import Callable, Hashable, Iterable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.session import checkpoint_root, share_package, table_path

#: Entries a Python worker keeps before it starts its cache afresh (some 200 MB for words).
CACHE_ENTRIES = 1_000_000


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of a folder; also readies the session: checkpoint folder, imports of workers."""
    checkpoint_root(spark)
    share_package(spark)
    return spark.read.parquet(table_path(folder, table))


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: one in five by the CRC-32 of its id; null counts as held out."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 5 == 0, F.lit(True))


def tokenizer_folder(folder: str | None = None) -> str:
    """The folder of vocabulary files: the argument, else the environment variable TOKENIZER_DIR."""
    return folder or os.environ["TOKENIZER_DIR"]


class Cache(dict):
    """Values computed in bulk from hashable keys and kept until `limit` entries are held."""

    def __init__(self, compute: Callable[[list], Iterable[Any]], limit: int = CACHE_ENTRIES):
        super().__init__()
        self.compute, self.limit = compute, limit

    def learn(self, keys: Iterable[Hashable]) -> None:
        """Make sure that every key has its value."""
        wanted = set(keys)
        missing = list(wanted.difference(self))
        if len(self) + len(missing) > self.limit:
            self.clear()
            missing = list(wanted)
        if missing:
            self.update(zip(missing, self.compute(missing), strict=True))
