"""The lake: merged months, and writes that show as a whole or not at all."""

from __future__ import annotations

import os
import pathlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.plans import pipeline_queries
from shelflake.sources import  tables
from tests.compare import duckdb_rows

RUN = "20260301_0000{:02d}"


def _silver(spark, runs, title="Mar"):
    """Made-up typed cards: two for each run."""
    rows = [(run, k, str(100 + k), title, "Ana", None, 2020, "n/a", None, "n/a", 10, 0, 0, None) for run in runs for k in (1, 2)]
    return spark.createDataFrame(rows, schemas.SILVER)


def _cards(spark, runs, title="Mar", price="10"):
    """Made-up raw cards: two for each run."""
    rows = [(run, k, str(100 + k), title, "Ana", "Alba, 2020", None, price, None, f"{run[:4]}-{run[4:6]}-{run[6:8]}") for run in runs for k in (1, 2)]
    return spark.createDataFrame(rows, schemas.BRONZE)


def test_months_of_the_given_cards(spark, sf001):
    found = sorted(map(tuple, pipeline_queries.lake_compaction(spark, sf001).collect()))
    expected, _ = duckdb_rows(sf001, f"""
        SELECT run_id[1:4] || '-' || run_id[5:6] AS month, count(DISTINCT run_id), count(*)
        FROM ({pipeline_queries.STAGE_SILVER_SQL}) GROUP BY 1 ORDER BY 1""")
    assert [r[:3] for r in found] == expected and len(found) > 2
    assert all(r[3] and r[4] == 1 for r in found[:-1]) and found[-1][3:] == (False, found[-1][1])
    assert tables.scraped_cards(spark, sf001).where(F.col("run_id").isNull()).count() == 0


def test_many_small_files_are_dealt_to_many_tasks(spark, scratch):
    """Files of repeated values are far smaller than their rows, so a task must not get as many as their bytes allow."""
    _silver(spark, [RUN.format(1)]).coalesce(1).write.parquet(f"{scratch}/one")
    content = next(pathlib.Path(scratch, "one").glob("*.parquet")).read_bytes()
    os.makedirs(f"{scratch}/typed_cards.parquet")
    for k in range(40):
        pathlib.Path(scratch, "typed_cards.parquet", f"{k}.parquet").write_bytes(content)
    assert tables.typed_cards(spark, scratch).rdd.getNumPartitions() >= 10
