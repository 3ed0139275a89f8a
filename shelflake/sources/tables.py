"""Readers of the input tables, always with a declared schema (no inference, no surprises)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shelflake import schemas
from shelflake.session import apply_core_conf, table_path


def read_table(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read Parquet at ``path`` with ``schema``; columns are pruned and filters pushed by Catalyst.

    The session settings every job relies on (UTC time zone, ANSI casts, ...) are applied first,
    so a caller's own session computes the same dates and keys.
    """
    apply_core_conf(spark)
    return spark.read.schema(schema).parquet(path)


def listing_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Landed listing-page fetches ``(run_id, url, status, html, fetched_at)`` of a table folder."""
    return read_table(spark, table_path(folder, "listing_pages"), schemas.LISTING_PAGES)


def scraped_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Raw extracted cards (Bronze rows) of a table folder."""
    return read_table(spark, table_path(folder, "scraped_cards"), schemas.BRONZE)


def typed_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cleaned cards (Silver rows) of a table folder."""
    return read_table(spark, table_path(folder, "typed_cards"), schemas.SILVER)


def daily_cards(spark: SparkSession, folder: str) -> DataFrame:
    """Typed cards of lists that are fetched every day, of a table folder."""
    return read_table(spark, table_path(folder, "daily_cards"), schemas.SILVER)


def web_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Generic web pages ``(page_id, url, html)`` of a table folder."""
    return read_table(spark, table_path(folder, "pages"), schemas.WEB_PAGES)


def html_files(spark: SparkSession, folder: str, suffix: str = ".html") -> DataFrame:
    """Pages landed as files, one whole file per row, in the landed-page table's shape.

    A file ``<run_id><suffix>`` is one successful fetch of that run: ``run_id`` comes from the
    file name, ``url`` is the file's path, ``status`` is 200 and ``fetched_at`` the file's
    modification time.  Each file is read whole (``wholetext``), so a page is never split.
    """
    apply_core_conf(spark)
    raw = (spark.read.option("pathGlobFilter", f"*{suffix}").text(folder, wholetext=True)
           .select(F.col("value").alias("html"), F.col("_metadata.file_name").alias("__name"),
                   F.col("_metadata.file_path").alias("url"),
                   F.col("_metadata.file_modification_time").alias("fetched_at")))
    run_id = F.expr(f"substring(__name, 1, length(__name) - {len(suffix)})")
    return raw.select(run_id.alias("run_id"), "url", F.lit(200).alias("status"), "html", "fetched_at")
