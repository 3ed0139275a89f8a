"""Stages and the lake: reruns replace only their runs, rejections, end-to-end consistency."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from shelflake.plans import page_queries, pipeline_queries
from shelflake.sources import tables
from tests.compare import diff


def _page(run_id, html, status=200, minute=0):
    return (run_id, "https://shop.example/list", status, html, dt.datetime(2026, 7, 19, 20, minute))


def test_end_to_end_matches_extracted_cards(spark, sf001):
    """The fact of the full pipeline equals the lowest rank per product of extracted, accepted runs."""
    fact = pipeline_queries.end_to_end_runs(spark, sf001)
    cards = page_queries.html_cards(spark, sf001)
    bad = page_queries.run_violations(spark, sf001).select("run_id").distinct()
    expected = (cards.join(bad, "run_id", "left_anti")
                .groupBy("run_id", F.col("product_id").alias("book_id"))
                .agg(F.min("rank").alias("rank"), F.first(F.to_date("snapshot_date")).alias("rank_date")))
    a, b = diff([tuple(r) for r in fact.collect()], [tuple(r) for r in expected.select(*fact.columns).collect()])
    assert not a and not b


def test_silver_scan_reads_only_chosen_partitions(spark, sf001):
    df = pipeline_queries.silver_run_scan(spark, sf001)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters" in plan and "year" in plan
    assert {str(r["snapshot_date"]) for r in df.collect()} <= {f"2025-03-0{d}" for d in range(1, 8)}


def test_ledger_agrees_with_the_violations_of_the_latest_landings(spark, sf001):
    ledger = pipeline_queries.run_ledger(spark, sf001).collect()
    expected = {(r["run_id"], r["reason"]) for r in page_queries.run_violations(spark, sf001).collect()}
    assert {(r["run_id"], reason) for r in ledger for reason in r["reasons"]} == expected
    fact = {r["run_id"]: r["count"] for r in pipeline_queries.end_to_end_runs(spark, sf001).groupBy("run_id").count().collect()}
    assert {r["run_id"]: r["fact_rows"] for r in ledger if r["fact_rows"]} == fact
    assert len(ledger) == tables.listing_pages(spark, sf001).select("run_id").distinct().count()
