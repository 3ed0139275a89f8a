"""Streaming queries: the input table folder is read as a file stream and drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelflake import schemas
from shelflake.session import scratch_path
from shelflake.streaming import jobs
from shelflake.streaming.incremental import incremental_pipeline
from shelflake.streaming.sinks import file_stream


def streaming_dedup_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Final latest landing of every run (greatest ``fetched_at``), whatever the arrival order."""
    stream = file_stream(spark, folder, schemas.LISTING_PAGES, "listing_pages")
    return jobs.latest_landings(stream, scratch_path(spark, "stream"))


def streaming_top10_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Per product: first run (smallest run id) in the top ``cutoff``, its rank there, and the count."""
    stream = file_stream(spark, folder, schemas.BRONZE, "scraped_cards")
    return jobs.first_top10_runs(stream, scratch_path(spark, "stream"))


def streaming_daily_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC fetch date: landings, usable landings, late landings, distinct runs."""
    stream = file_stream(spark, folder, schemas.LISTING_PAGES, "listing_pages")
    return jobs.daily_landings(stream, scratch_path(spark, "stream"))


def missing_run_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Days without a usable page landed in time, with failed landings and the first later success."""
    stream = file_stream(spark, folder, schemas.LISTING_PAGES, "listing_pages")
    return jobs.missing_run_alerts(stream, scratch_path(spark, "stream"))


def incremental_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking fact of every accepted run after streaming the landed pages through all layers."""
    stream = file_stream(spark, folder, schemas.LISTING_PAGES, "listing_pages")
    return incremental_pipeline(stream, scratch_path(spark, "stream")).fact()


# Plain-SQL statements of the final results, over the same tables as views.

STREAMING_DEDUP_PAGES_SQL = """
SELECT run_id, url, status, fetched_at, octet_length(encode(html)) AS html_bytes FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) AS n FROM listing_pages) WHERE n = 1"""

STREAMING_TOP10_ENTRIES_SQL = """
WITH p AS (SELECT product_id, run_id, min(rank) AS rank FROM scraped_cards WHERE rank <= 10 GROUP BY ALL)
SELECT product_id, min(run_id) AS first_run, arg_min(rank, (run_id, rank)) AS first_rank, count(*) AS runs_in_top10
FROM p GROUP BY product_id"""

STREAMING_DAILY_LANDINGS_SQL = """
WITH t AS (SELECT *, CASE WHEN regexp_full_match(run_id, '[0-9]{8}_[0-9]{6}')
                          THEN try_strptime(run_id, '%Y%m%d_%H%M%S') END AS lt FROM listing_pages)
SELECT (fetched_at AT TIME ZONE 'UTC')::DATE AS fetch_date, count(*) AS landings,
       count(*) FILTER (WHERE status BETWEEN 200 AND 299 AND html IS NOT NULL) AS ok_landings,
       count(*) FILTER (WHERE lt IS NOT NULL AND epoch_us(fetched_at) - epoch_us(lt) > 86400000000) AS late_landings,
       count(DISTINCT run_id) AS runs
FROM t GROUP BY 1"""


MISSING_RUN_ALERTS_SQL = """
WITH t AS (SELECT DISTINCT run_id, fetched_at AT TIME ZONE 'UTC' AS fetched, status BETWEEN 200 AND 299 AND html IS NOT NULL AS ok,
                  CASE WHEN regexp_full_match(run_id, '[0-9]{8}_[0-9]{6}') THEN try_strptime(run_id, '%Y%m%d_%H%M%S') END::DATE AS day
           FROM listing_pages),
l AS (SELECT * FROM t WHERE day IS NOT NULL),
cal AS (SELECT unnest(generate_series((SELECT min(day) FROM l), (SELECT max(fetched)::DATE - 2 FROM l), INTERVAL 1 DAY))::DATE AS day)
SELECT cal.day AS missed_date, count(*) FILTER (WHERE fetched < cal.day + INTERVAL 2 DAY) AS failed_landings,
       min(fetched) FILTER (WHERE ok AND fetched >= cal.day + INTERVAL 2 DAY) AS recovered_at
FROM cal LEFT JOIN l ON l.day = cal.day
GROUP BY cal.day HAVING count(*) FILTER (WHERE ok AND fetched < cal.day + INTERVAL 2 DAY) = 0"""
