"""Plan-shape checks for the properties the jobs rely on at scale."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.operators import checks, landings
from shelflake.plans import listing_queries
from shelflake.sources import tables


def _plan(df) -> str:
    df.write.format("noop").mode("overwrite").save()
    return df._jdf.queryExecution().executedPlan().toString()


def _below(plan: str, marker: str) -> str:
    """The part of a plan tree printed under the first line containing ``marker``."""
    lines = plan.split("\n")
    for i, line in enumerate(lines):
        if marker in line:
            depth = len(line) - len(line.lstrip(" :+-"))
            rest = []
            for other in lines[i + 1:]:
                if len(other) - len(other.lstrip(" :+-")) <= depth and other.strip():
                    break
                rest.append(other)
            return "\n".join(rest)
    raise AssertionError(f"{marker} not in plan")


def _without_subtrees(plan: str, marker: str) -> str:
    """The plan text with every subtree printed under a ``marker`` line removed."""
    out, skip_depth = [], None
    for line in plan.split("\n"):
        depth = len(line) - len(line.lstrip(" :+-"))
        if skip_depth is not None and depth > skip_depth:
            continue
        skip_depth = depth if marker in line else None
        out.append(line)
    return "\n".join(out)


def test_pages_are_parsed_before_any_shuffle(spark, sf001):
    plan = _plan(landings.latest_pages(tables.listing_pages(spark, sf001)))
    under = _below(plan, "MapInArrow")
    assert "Exchange" not in under
    assert re.search(r"hashpartitioning\(run_id", plan)


def test_card_scan_reads_only_needed_columns(spark, sf001):
    from shelflake.plans import card_queries

    plan = _plan(card_queries.clean_year(spark, sf001))
    schema = re.search(r"ReadSchema: struct<([^>]*)>", plan).group(1)
    assert set(re.findall(r"(\w+):", schema)) == {"run_id", "rank", "metadata"}


@pytest.mark.parametrize("query", ["biggest_climbers", "dropouts", "rank_correlation"])
def test_listings_in_small_files_are_not_broadcast(spark, scratch, query):
    """Repeated values make small files of many rows; joined listings must not be sent whole to each executor."""
    path, n = os.path.join(scratch, "typed_cards.parquet"), F.col("id")
    made = {"run_id": F.format_string("202603%02d_000000", (n / 1000).cast("int") + 1), "rank": n % 1000 + 1, "product_id": (n % 1000).cast("string"),
            "snapshot_date": F.lit("2026-03-01").cast("date")}
    spark.range(20000).select(*[made.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in schemas.SILVER]).coalesce(1).write.parquet(path)
    size = sum(os.path.getsize(os.path.join(path, f)) for f in os.listdir(path) if f.endswith(".parquet"))
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(size))
    try:
        plan = getattr(listing_queries, query)(spark, scratch)._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert re.search(r"SortMergeJoin \[[^]]*product_id", plan) and not re.search(r"BroadcastHashJoin \[[^]]*product_id", plan)
