"""Queries over landed listing pages: extraction, page checks and landing monitoring."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake.functions import runid
from shelflake.operators import checks, landings, markup
from shelflake.operators.extract import LIST_ITEM_SPEC, LISTING_SPEC, CardSpec, explode_cards, parse_pages
from shelflake.session import checkpoint_root
from shelflake.sources import tables


def _usable_latest(spark: SparkSession, folder: str) -> DataFrame:
    latest = landings.latest_pages(tables.listing_pages(spark, folder))
    return latest.where(F.col("status").between(200, 299) & ~F.col("html_null"))


def html_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Every card of every run's latest usable page, raw, nothing rejected."""
    cards = _usable_latest(spark, folder).select("run_id", F.inline("cards"))
    return cards.select("run_id", "rank", *LISTING_SPEC.names, runid.date_text("run_id").alias("snapshot_date"))


def spec_driven_extract(spark: SparkSession, folder: str, spec: CardSpec = LISTING_SPEC) -> DataFrame:
    """Records of the latest usable page of each run under any declared card spec.

    Pages are parsed where they are read and only the extracted records are shuffled to pick
    each run's latest landing.
    """
    latest = landings.latest_pages(tables.listing_pages(spark, folder), spec)
    usable = latest.where(F.col("status").between(200, 299) & ~F.col("html_null"))
    return explode_cards(usable, spec, ["run_id"])


def foreign_markup_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Each list item of the generic web pages with the text of its first link."""
    pages = tables.web_pages(spark, folder).select("page_id", "html")
    return explode_cards(parse_pages(pages, LIST_ITEM_SPEC), LIST_ITEM_SPEC, ["page_id"])


def required_field_check(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of latest usable pages lacking a required field: ``run_id, rank, field``."""
    return checks.required_field_check(_usable_latest(spark, folder))


def empty_page_check(spark: SparkSession, folder: str) -> DataFrame:
    """Latest usable pages with no product card: ``run_id, url, html_bytes``."""
    return checks.empty_pages(landings.latest_pages(tables.listing_pages(spark, folder)))


def _changed_pages(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """Bodies of the latest usable pages without a card, and the class names found for their cards."""
    checkpoint_root(spark)
    pages = tables.listing_pages(spark, folder)
    latest = landings.latest_pages(pages).where(F.col("status").between(200, 299) & ~F.col("html_null")).checkpoint()
    empty = latest.where(landings.card_count() == 0).select("run_id", "fetched_at")
    changed = pages.join(empty, ["run_id", "fetched_at"], "left_semi").dropDuplicates(["run_id", "fetched_at"]).select("run_id", "html").checkpoint()
    return changed, markup.new_class_names(markup.outlines(changed), latest.select(F.inline("cards")))


def markup_recovery(spark: SparkSession, folder: str) -> DataFrame:
    """Cards of pages whose class names have changed, found by the books known from other pages."""
    changed, names = _changed_pages(spark, folder)
    return markup.recover_cards(changed, names).select("run_id", "rank", "product_id", "title", "author", "metadata", "price")


def changed_class_names(spark: SparkSession, folder: str) -> DataFrame:
    """Which tag and class name cards and their fields have on each page with changed markup."""
    return _changed_pages(spark, folder)[1]


def page_status_gate(spark: SparkSession, folder: str) -> DataFrame:
    """Runs whose latest landing is not a usable response: ``run_id, status, url, fetched_at``."""
    return landings.page_status_gate(tables.listing_pages(spark, folder))


def page_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per landing ``(run_id, fetched_at)``: size, cards, discounted cards, distinct products."""
    return landings.page_profile(tables.listing_pages(spark, folder))


def run_id_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct run id with its validity, logical time, date and partition values."""
    return landings.run_id_parse(tables.listing_pages(spark, folder))


def run_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Every run failing a check from landed page to typed rows, with reasons and card counts."""
    latest = landings.latest_pages(tables.listing_pages(spark, folder))
    return checks.page_violations(checks.with_page_checks(latest))


def run_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Per calendar day from the first to the last valid run date: landings, runs, usable runs."""
    return landings.run_coverage(tables.listing_pages(spark, folder))


def duplicate_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Runs landed more than once, telling identical repeats from refetches with another body."""
    return landings.duplicate_landings(tables.listing_pages(spark, folder))


def late_landings(spark: SparkSession, folder: str) -> DataFrame:
    """Landings that arrived more than ``max_hours`` after their run's logical time."""
    return landings.late_landings(tables.listing_pages(spark, folder))


# Plain-SQL statements of what the queries above return, over the same tables as views.

_VALID_TIME = ("CASE WHEN regexp_full_match(run_id, '[0-9]{8}_[0-9]{6}') "
               "THEN try_strptime(run_id, '%Y%m%d_%H%M%S') END")

PAGE_STATUS_GATE_SQL = """
SELECT run_id, status, url, fetched_at FROM (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) AS n FROM listing_pages)
WHERE n = 1 AND (status NOT BETWEEN 200 AND 299 OR html IS NULL)"""

RUN_ID_PARSE_SQL = f"""
SELECT run_id, t IS NOT NULL AS valid, t AS logical_time, t::DATE AS snapshot_date,
       strftime(t, '%Y') AS year, strftime(t, '%m') AS month, strftime(t, '%d') AS day
FROM (SELECT run_id, {_VALID_TIME} AS t FROM (SELECT DISTINCT run_id FROM listing_pages))"""

LATE_LANDINGS_SQL = f"""
SELECT DISTINCT run_id, fetched_at, status,
       (epoch_us(fetched_at) - epoch_us({_VALID_TIME})) / 3.6e9 AS delay_hours
FROM listing_pages
WHERE {_VALID_TIME} IS NOT NULL AND (epoch_us(fetched_at) - epoch_us({_VALID_TIME})) / 3.6e9 > 24"""

DUPLICATE_LANDINGS_SQL = """
SELECT run_id, count(*) AS landings,
       count(DISTINCT html) + max(CASE WHEN html IS NULL THEN 1 ELSE 0 END) AS distinct_bodies,
       min(fetched_at) AS first_fetched, max(fetched_at) AS last_fetched,
       count(DISTINCT (url, status, coalesce(md5(html), '<null>'), fetched_at)) = 1 AS identical
FROM listing_pages GROUP BY run_id HAVING count(*) >= 2"""

RUN_COVERAGE_SQL = f"""
WITH dated AS (SELECT run_id, fetched_at, status, html, ({_VALID_TIME})::DATE AS date FROM listing_pages),
valid AS (SELECT * FROM dated WHERE date IS NOT NULL),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC) AS n FROM valid)
           WHERE n = 1),
cal AS (SELECT unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date FROM valid)
SELECT cal.date,
       (SELECT count(*) FROM valid v WHERE v.date = cal.date) AS landings,
       (SELECT count(DISTINCT run_id) FROM valid v WHERE v.date = cal.date) AS runs,
       (SELECT count(*) FROM latest l WHERE l.date = cal.date AND l.status BETWEEN 200 AND 299
                                          AND l.html IS NOT NULL) AS ok_runs
FROM cal"""
