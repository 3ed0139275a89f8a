"""Run-level checks between a landed page and typed rows.

A job holds many runs, and a bad page must fail only its own run.  So checks do not raise per
row: they produce violations ``(run_id, reason, cards)``, and a stage either raises when any
exist (``on_error='raise'``) or drops each offending run whole (``on_error='reject'``).  Page
checks read one parsed page row per run, so they need no join at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelflake.functions import clean, runid
from shelflake.operators.extract import LISTING_SPEC, CardSpec
from shelflake.operators.landings import card_count
from shelflake.session import run_partitions

BAD_RUN_ID = "bad_run_id"
BAD_STATUS = "bad_status"
NO_CARDS = "no_cards"
MISSING_FIELD = "missing_field"
BAD_PRICE = "bad_price"
REASONS = (BAD_RUN_ID, BAD_STATUS, NO_CARDS, MISSING_FIELD, BAD_PRICE)

PAGE_REASONS = (BAD_RUN_ID, BAD_STATUS, NO_CARDS, MISSING_FIELD)


class RunCheckError(RuntimeError):
    """Raised by a stage in ``on_error='raise'`` mode when some run fails a check."""


def missing_fields(card: Column, spec: CardSpec = LISTING_SPEC) -> Column:
    """Names of the required fields a card lacks (present but empty counts as present)."""
    return F.filter(F.array(*[F.when(card[name].isNull(), F.lit(name)) for name in spec.required]),
                    lambda x: x.isNotNull())


def with_page_checks(latest: DataFrame, spec: CardSpec = LISTING_SPEC, price_field: str | None = "price") -> DataFrame:
    """Add ``reasons`` (failed checks) and ``checked_cards`` to one parsed page row per run.

    Run-id and status failures stop further checks; otherwise an empty page is ``no_cards``, a
    card lacking a required field is ``missing_field``, and only a page passing both is checked
    for untypeable final prices (``bad_price``).
    """
    valid = runid.is_valid("run_id")
    ok = F.col("status").between(200, 299) & ~F.col("html_null")
    n = card_count()
    examined = valid & ok
    missing = F.exists("cards", lambda c: F.size(missing_fields(c, spec)) > 0)
    checks = [
        F.when(~valid, F.lit(BAD_RUN_ID)),
        F.when(~ok, F.lit(BAD_STATUS)),
        F.when(examined & (n == 0), F.lit(NO_CARDS)),
        F.when(examined & (n > 0) & missing, F.lit(MISSING_FIELD)),
    ]
    if price_field is not None:
        bad_price = F.exists("cards", lambda c: clean.price_problem(c[price_field]).isNotNull())
        checks.append(F.when(examined & (n > 0) & ~missing & bad_price, F.lit(BAD_PRICE)))
    return latest.withColumns({
        "reasons": F.filter(F.array(*checks), lambda x: x.isNotNull()),
        "checked_cards": F.when(examined, n).otherwise(F.lit(0).cast("long")),
    })


def page_violations(checked: DataFrame) -> DataFrame:
    """One row per (run_id, reason) of checked pages."""
    return checked.select("run_id", F.explode("reasons").alias("reason"), F.col("checked_cards").alias("cards"))


def accepted(checked: DataFrame, reasons: tuple[str, ...] = PAGE_REASONS) -> Column:
    """True for pages with none of ``reasons``."""
    return ~F.exists("reasons", lambda r: r.isin(*reasons))


def required_field_check(latest: DataFrame, spec: CardSpec = LISTING_SPEC) -> DataFrame:
    """One row per (run_id, rank, field) for each required field a card lacks."""
    cards = latest.select("run_id", F.inline("cards"))
    card = F.struct(*[F.col(name) for name in spec.required])
    return cards.select("run_id", "rank", F.explode(missing_fields(card, spec)).alias("field"))


def empty_pages(latest: DataFrame) -> DataFrame:
    """Usable latest pages in which no card was found: ``run_id, url, html_bytes``."""
    usable = F.col("status").between(200, 299) & ~F.col("html_null")
    return latest.where(usable & (card_count() == 0)).select("run_id", "url", "html_bytes")


def price_rejects(cards: DataFrame) -> DataFrame:
    """Cards whose final price cannot be typed: ``run_id, rank, price, reason``."""
    problem = clean.price_problem("price")
    return cards.select("run_id", "rank", "price", problem.alias("reason")).where(F.col("reason").isNotNull())


def distinct_cards(cards: DataFrame) -> DataFrame:
    """One row per ``(run_id, rank)``: exact copies (whole runs landed twice) collapse.

    This is a hash aggregate with map-side partial results, so copies are dropped before the
    shuffle, however many there are of one run.
    """
    return cards.dropDuplicates(["run_id", "rank"])


def distinct_cards_of_good_runs(cards: DataFrame) -> DataFrame:
    """Drop exact repeats and every run with an untypeable price.

    Copies collapse first (see :func:`distinct_cards`); the distinct cards are then clustered by
    run, in as many partitions as :func:`shelflake.session.run_partitions` gives; the run-wide price
    flag is a window over that clustering, and the rows stay clustered by run for
    the write.
    """
    bad = clean.price_problem("price").isNotNull().cast("int")
    run = Window.partitionBy("run_id")
    clustered = distinct_cards(cards).repartition(run_partitions(cards), "run_id")
    return (clustered.withColumn("__bad", F.max(bad).over(run))
            .where(F.col("__bad") == 0)
            .drop("__bad"))


def raise_if_any(violations: DataFrame, what: str) -> None:
    """Fail before anything is written when ``violations`` has rows (first few shown)."""
    sample = violations.limit(5).collect()
    if sample:
        shown = ", ".join(f"{r['run_id']}: {r['reason']}" for r in sample)
        raise RunCheckError(f"{what} rejected runs ({shown} ...)")
