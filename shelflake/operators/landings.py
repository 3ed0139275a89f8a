"""Landed page fetches: choosing each run's page, and monitoring what landed when."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions import runid
from shelflake.operators.extract import LISTING_SPEC, CardSpec, parse_pages


def is_ok(status: str = "status", html: str = "html") -> Column:
    """A usable response: a 2xx status (redirects fail too) with a body."""
    return F.col(status).between(200, 299) & F.col(html).isNotNull()


def latest_landing(landings: DataFrame) -> DataFrame:
    """Each run's landing with the greatest ``fetched_at``; later landings replace earlier ones.

    Rows equal in ``(run_id, fetched_at)`` are identical copies, so whichever copy survives gives
    the same row.  Spark plans the ``row_number() == 1`` filter as a WindowGroupLimit on both
    sides of the shuffle, so a run landed many times is cut down before it moves.
    """
    w = Window.partitionBy("run_id").orderBy(F.col("fetched_at").desc())
    return landings.withColumn("__n", F.row_number().over(w)).where(F.col("__n") == 1).drop("__n")


def parsed_landings(pages: DataFrame, spec: CardSpec = LISTING_SPEC) -> DataFrame:
    """Every landing with its cards parsed (only usable responses are parsed).

    Columns: ``run_id, url, status, fetched_at, html_bytes, html_null, cards``.  Parsing happens
    before any shuffle, so page bodies never cross the network; only the extracted cards do.
    """
    slim = pages.select("run_id", "url", "status", "fetched_at", "html",
                        F.col("html").isNull().alias("html_null"))
    return parse_pages(slim, spec, parse_when=is_ok())


def latest_pages(pages: DataFrame, spec: CardSpec = LISTING_SPEC) -> DataFrame:
    """The latest landing of every run, parsed: one row per run."""
    return latest_landing(parsed_landings(pages, spec))


def card_count(cards: str = "cards") -> Column:
    """Number of cards in a parsed page; 0 when the page was not parsed."""
    return F.when(F.col(cards).isNull(), F.lit(0)).otherwise(F.size(cards)).cast("long")


def page_status_gate(pages: DataFrame) -> DataFrame:
    """Runs whose latest landing is not a usable response: ``run_id, status, url, fetched_at``."""
    meta = pages.select("run_id", "status", "url", "fetched_at", is_ok().alias("ok"))
    return latest_landing(meta).where(~F.col("ok")).select("run_id", "status", "url", "fetched_at")


def page_profile(pages: DataFrame, spec: CardSpec = LISTING_SPEC) -> DataFrame:
    """Per landing ``(run_id, fetched_at)``: size, cards, discounted cards, distinct products."""
    parsed = parsed_landings(pages, spec)
    ids = F.filter(F.transform("cards", lambda c: c["product_id"]), lambda x: x.isNotNull())
    profiled = parsed.select(
        "run_id", "fetched_at", "status", "html_bytes",
        card_count().alias("cards"),
        F.coalesce(F.size(F.filter("cards", lambda c: c["discount_pct"].isNotNull())), F.lit(0))
        .cast("long").alias("discounted"),
        F.coalesce(F.size(F.array_distinct(ids)), F.lit(0)).cast("long").alias("distinct_products"),
    )
    # Copies of one landing are identical; dedupe the small profile rows, not the pages.
    return profiled.dropDuplicates(["run_id", "fetched_at"])


def run_id_parse(pages: DataFrame) -> DataFrame:
    """Each distinct run id with its validity, logical time, date and partition values."""
    ids = pages.select("run_id").distinct()
    t = runid.logical_time("run_id")
    parts = runid.partition_values("run_id")
    return ids.select("run_id", runid.is_valid("run_id").alias("valid"), t.alias("logical_time"),
                      F.to_date(t).alias("snapshot_date"), parts["year"].alias("year"),
                      parts["month"].alias("month"), parts["day"].alias("day"))


def late_landings(pages: DataFrame, max_hours: float = 24.0) -> DataFrame:
    """Landings that arrived more than ``max_hours`` after their run's logical time."""
    t = runid.logical_time("run_id")
    delay = (F.unix_micros("fetched_at") - F.unix_micros(t)) / F.lit(3.6e9)
    return (pages.select("run_id", "fetched_at", "status")
            .where(t.isNotNull())
            .dropDuplicates(["run_id", "fetched_at"])
            .withColumn("delay_hours", delay.cast("double"))
            .where(F.col("delay_hours") > max_hours))


def duplicate_landings(pages: DataFrame) -> DataFrame:
    """Runs landed more than once, telling identical repeats from refetches with another body.

    Bodies are compared by SHA-256 digest, so only 64 hex characters per landing are shuffled.
    """
    body = F.sha2(F.col("html"), 256)
    row = F.struct("url", "status", F.coalesce(body, F.lit("<null>")), "fetched_at")
    agg = (pages.select("run_id", "url", "status", "fetched_at", body.alias("body"), row.alias("row"))
           .groupBy("run_id")
           .agg(F.count(F.lit(1)).alias("landings"),
                F.count_distinct("body").alias("bodies"),
                F.max(F.col("body").isNull().cast("int")).alias("null_body"),
                F.min("fetched_at").alias("first_fetched"),
                F.max("fetched_at").alias("last_fetched"),
                F.count_distinct("row").alias("variants")))
    return agg.where(F.col("landings") >= 2).select(
        "run_id", "landings", (F.col("bodies") + F.col("null_body")).cast("long").alias("distinct_bodies"),
        "first_fetched", "last_fetched", (F.col("variants") == 1).alias("identical"))


def run_coverage(pages: DataFrame) -> DataFrame:
    """Per calendar day from the first to the last valid run date: landings, runs, usable runs."""
    dated = pages.select("run_id", "fetched_at", runid.logical_date("run_id").alias("date"),
                         is_ok().alias("ok")).where(F.col("date").isNotNull())
    latest_ok = latest_landing(dated).groupBy("date").agg(F.sum(F.col("ok").cast("long")).alias("ok_runs"))
    per_day = dated.groupBy("date").agg(F.count(F.lit(1)).alias("landings"),
                                         F.count_distinct("run_id").alias("runs"))
    span = dated.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return (calendar.join(per_day, "date", "left").join(latest_ok, "date", "left")
            .select("date", F.coalesce("landings", F.lit(0)).cast("long").alias("landings"),
                    F.coalesce("runs", F.lit(0)).cast("long").alias("runs"),
                    F.coalesce("ok_runs", F.lit(0)).cast("long").alias("ok_runs")))
