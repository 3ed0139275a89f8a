"""Queries that run the stages and write a lake, returning what was stored.

Each call writes to a new folder under the session's checkpoint root, so calls never see each
other's output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.functions import runid
from shelflake.operators import model
from shelflake.plans import card_queries, sql_text, stages
from shelflake.session import scratch_path
from shelflake.sources import lake, tables

SILVER_SCAN_DATES = ("2025-03-01", "2025-03-07")
REWRITE_DATE = "2025-06-15"


def stage_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze rows of every accepted run, as written to and read back from a fresh lake."""
    root = scratch_path(spark, "lake")
    stages.stage_bronze(tables.listing_pages(spark, folder), root, on_error="reject")
    return stages.read_layer(spark, root, "bronze")


def stage_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Silver rows of every run without an untypeable price, as stored."""
    root = scratch_path(spark, "lake")
    stages.stage_silver(tables.scraped_cards(spark, folder), root, on_error="reject")
    return stages.read_layer(spark, root, "silver")


def stage_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Rows per run of each of the four Gold tables written from the typed cards."""
    root = scratch_path(spark, "lake")
    stages.stage_gold(tables.typed_cards(spark, folder), root)
    return stages.gold_row_counts(spark, root)


def end_to_end_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking fact of every accepted run after Bronze, Silver and Gold over all landed pages."""
    root = scratch_path(spark, "lake")
    stages.run_pipeline(tables.listing_pages(spark, folder), root)
    return stages.read_layer(spark, root, "fact_ranking")


def bronze_to_gold_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Ranking fact of the accepted runs after Silver and Gold over already extracted cards."""
    root = scratch_path(spark, "lake")
    stages.stage_silver(tables.scraped_cards(spark, folder), root, on_error="reject")
    stages.stage_gold(stages.read_layer(spark, root, "silver"), root)
    return stages.read_layer(spark, root, "fact_ranking")


def ranking_report(spark: SparkSession, folder: str) -> DataFrame:
    """The bestseller lists in readable form, from the four Gold tables as stored."""
    root = scratch_path(spark, "lake")
    stages.stage_gold(tables.typed_cards(spark, folder), root)
    return model.ranking_report(*[stages.read_layer(spark, root, name)
                                  for name in ("fact_ranking", "dim_book", "dim_author", "dim_publisher")])


def run_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Every landed run after all landings went through the stages in turn: its state and stored rows."""
    root = scratch_path(spark, "lake")
    stages.replay_landings(tables.listing_pages(spark, folder), root)
    return stages.run_ledger(spark, root)


def run_rewrite(spark: SparkSession, folder: str, date: str = REWRITE_DATE) -> DataFrame:
    """Write Bronze for all runs, rewrite the runs of ``date``, and read the whole lake back."""
    root = scratch_path(spark, "lake")
    pages = tables.listing_pages(spark, folder)
    stages.stage_bronze(pages, root, on_error="reject")
    one_day = pages.where(runid.date_text("run_id") == F.lit(date))
    stages.stage_bronze(one_day, root, on_error="reject")
    return lake.read_runs(spark, root, "bronze", schemas.BRONZE, with_dates=True)


def lake_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Per month of a Silver lake its runs, cards and data files, after all months but the latest were merged."""
    root = scratch_path(spark, "lake")
    stages.stage_silver(tables.scraped_cards(spark, folder), root, on_error="reject")
    lake.merge_months(spark, root, "silver", schemas.SILVER)
    return lake.month_files(spark, root, "silver", schemas.SILVER)


def silver_rebuild(spark: SparkSession, folder: str) -> DataFrame:
    """What changes in a stored Silver lake when keywords are recognised in upper and lower case alike."""
    root = scratch_path(spark, "lake")
    cards = tables.scraped_cards(spark, folder)
    stages.stage_silver(cards, root, on_error="reject")
    return stages.rebuild_silver(cards, root, any_case=True)


def silver_run_scan(spark: SparkSession, folder: str, run_ids: list[str] | None = None,
                    dates: tuple[str, str] = SILVER_SCAN_DATES) -> DataFrame:
    """Stored Silver rows of chosen runs, reading only those runs' partitions.

    ``run_ids`` names the runs; by default they are all runs whose logical date is in ``dates``,
    which is a filter on the date partitions alone.
    """
    root = scratch_path(spark, "lake")
    stages.stage_silver(tables.scraped_cards(spark, folder), root, on_error="reject")
    if run_ids is not None:
        return lake.read_runs(spark, root, "silver", schemas.SILVER, run_ids=run_ids)
    return lake.read_runs(spark, root, "silver", schemas.SILVER, date_range=dates)


# Plain-SQL statements of what the queries above return, over the same tables as views.

_GOOD_CARDS = """good AS (
  SELECT DISTINCT ON (run_id, rank) * FROM scraped_cards
  WHERE run_id NOT IN (SELECT run_id FROM scraped_cards
                       WHERE TRY_CAST(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INT) IS NULL
                         AND price IS NOT NULL))"""

_W = r"[^\pL\pN_]"


def _bounded(core: str, edge: str = _W) -> str:
    return f"(?:^|{edge})({core})(?:{edge}|$)"


STAGE_SILVER_SQL = f"""
WITH {_GOOD_CARDS}
SELECT run_id, rank, product_id, title, author,
       CASE WHEN regexp_matches(metadata, '^[^,]+') THEN {sql_text.strip("regexp_extract(metadata, '^[^,]+')")} END AS publisher,
       coalesce(TRY_CAST(nullif(regexp_extract(metadata, '{_bounded("[0-9]{4}")}', 1), '') AS INT), 0) AS pub_year,
       coalesce(list_filter(list_transform(string_split(metadata, ','), lambda s: {sql_text.strip("s")}),
                            lambda s: regexp_matches(s, '{_bounded("edici[óo]n", r"[^\pL\pN]")}'))[1], 'n/a') AS edition,
       nullif(regexp_extract(metadata, '{_bounded("Nuevo|Usado|Como nuevo")}', 1), '') AS item_condition,
       coalesce(nullif(regexp_extract(metadata, '{_bounded("Tapa Blanda|Tapa Dura|Rústica con Solapas|Rústica")}', 1), ''),
                'n/a') AS binding,
       TRY_CAST(nullif(regexp_replace(price, '[^0-9]', '', 'g'), '') AS INT) AS price,
       coalesce(TRY_CAST(nullif(regexp_extract(discount_pct, '^[0-9]+'), '') AS INT), 0) AS discount_pct,
       coalesce(TRY_CAST(nullif(regexp_replace(list_price, '[^0-9]', '', 'g'), '') AS INT), 0) AS list_price,
       snapshot_date::DATE AS snapshot_date
FROM good"""

SILVER_RUN_SCAN_SQL = f"""
SELECT * FROM ({STAGE_SILVER_SQL}) WHERE snapshot_date BETWEEN DATE '{SILVER_SCAN_DATES[0]}' AND DATE '{SILVER_SCAN_DATES[1]}'"""

BRONZE_TO_GOLD_RUNS_SQL = f"""
WITH {_GOOD_CARDS}
SELECT run_id, product_id AS book_id, min(rank) AS rank, snapshot_date::DATE AS rank_date
FROM good GROUP BY run_id, product_id, snapshot_date"""

STAGE_GOLD_SQL = f"""
SELECT run_id, 'dim_publisher' AS table_name, count(DISTINCT coalesce(lower(publisher), '<null>')) AS row_count
FROM typed_cards GROUP BY run_id
UNION ALL SELECT run_id, 'dim_author', count(DISTINCT lower(author)) FROM typed_cards GROUP BY run_id
UNION ALL SELECT run_id, 'dim_book', count(DISTINCT product_id) FROM typed_cards GROUP BY run_id
UNION ALL SELECT run_id, 'fact_ranking', count(DISTINCT (product_id, snapshot_date)) FROM typed_cards GROUP BY run_id"""

RANKING_REPORT_SQL = f"""
SELECT f.run_id, rank_date, rank, f.book_id, book_title, author_name, publisher_name
FROM ({card_queries.FACT_RANKING_SQL}) f
LEFT JOIN ({card_queries.DIM_BOOK_SQL}) b ON b.run_id = f.run_id AND b.book_id = f.book_id
LEFT JOIN ({card_queries.DIM_AUTHOR_SQL}) a ON a.run_id = f.run_id AND a.author_id = b.author_id
LEFT JOIN ({card_queries.DIM_PUBLISHER_SQL}) p ON p.run_id = f.run_id AND p.publisher_id = b.publisher_id"""
