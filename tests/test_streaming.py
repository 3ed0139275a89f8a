"""Streaming jobs: any split of the arrivals gives the batch result; reruns change nothing."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from shelflake import schemas
from shelflake.plans import page_queries, pipeline_queries, stream_queries
from shelflake.sources import tables
from shelflake.streaming import jobs
from shelflake.streaming.incremental import incremental_pipeline
from shelflake.streaming.sinks import file_stream
from tests import golden
from tests.compare import diff, duckdb_rows


def _land(df, folder, name):
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def _same(a, b):
    x, y = diff([tuple(r) for r in a], [tuple(r) for r in b])
    assert not x and not y, (list(x)[:3], list(y)[:3])


def test_latest_landing_and_daily_counts_in_parts(spark, sf001, scratch):
    pages = tables.listing_pages(spark, sf001)
    landing = os.path.join(scratch, "landing")
    late_first = pages.where(F.col("run_id") >= "20260101")
    early_later = pages.where(~(F.col("run_id") >= "20260101"))
    _land(late_first, landing, "part1")
    state = os.path.join(scratch, "state")
    stream = file_stream(spark, landing + "/*", schemas.LISTING_PAGES)
    jobs.latest_landings(stream, state)
    _land(early_later, landing, "part2")
    result = jobs.latest_landings(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), state)
    again = jobs.latest_landings(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), state)
    expected, _ = duckdb_rows(sf001, stream_queries.STREAMING_DEDUP_PAGES_SQL)
    _same(result.collect(), expected)
    _same(again.collect(), expected)


def test_daily_landings_in_parts(spark, sf001, scratch):
    pages = tables.listing_pages(spark, sf001)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    for i, part in enumerate(pages.randomSplit([0.5, 0.5], seed=3)):
        _land(part, landing, f"part{i}")
        out = jobs.daily_landings(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), state)
    expected, _ = duckdb_rows(sf001, stream_queries.STREAMING_DAILY_LANDINGS_SQL)
    _same(out.collect(), expected)


def test_top10_entries_with_late_earlier_runs(spark, sf001, scratch):
    cards = tables.scraped_cards(spark, sf001)
    landing = os.path.join(scratch, "landing")
    state = os.path.join(scratch, "state")
    _land(cards.where(F.col("run_id") >= "20260101"), landing, "later_runs")
    jobs.first_top10_runs(file_stream(spark, landing + "/*", schemas.BRONZE), state)
    _land(cards.where(F.col("run_id") < "20260101"), landing, "earlier_runs")
    out = jobs.first_top10_runs(file_stream(spark, landing + "/*", schemas.BRONZE), state)
    expected, _ = duckdb_rows(sf001, stream_queries.STREAMING_TOP10_ENTRIES_SQL)
    _same(out.collect(), expected)


def test_incremental_pipeline_equals_batch(spark, sf001, scratch):
    pages = tables.listing_pages(spark, sf001)
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "inc")
    first, second = pages.where(F.col("run_id") < "20260301"), pages.where(~(F.col("run_id") < "20260301"))
    _land(first, landing, "part1")
    incremental_pipeline(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), root)
    _land(second, landing, "part2")
    target = incremental_pipeline(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), root)
    nothing_new = incremental_pipeline(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), root)
    batch = pipeline_queries.end_to_end_runs(spark, sf001).collect()
    _same(target.fact().collect(), batch)
    _same(nothing_new.fact().collect(), batch)
    listed = [(r["run_id"], r["reason"], r["cards"]) for r in target.violations().collect()]
    assert listed
    _same(listed, page_queries.run_violations(spark, sf001).select("run_id", "reason", "cards").collect())


def test_a_refetch_replaces_the_violations_of_its_run(spark, scratch):
    """Made-up landings of one run: bad, good, and bad for another reason; a second run stays bad."""
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "inc")
    bad_price = golden.PAGE.replace('data-precio="5000"', 'data-precio="agotado"')
    run, other = "20260719_000001", "20260720_000001"
    for minute, (html, reasons) in enumerate([("<p>none</p>", {"no_cards"}), (golden.PAGE, set()), (bad_price, {"bad_price"})]):
        rows = [(run, "u", 200, html, dt.datetime(2026, 7, 20, 1, minute))]
        if not minute:
            rows.append((other, "u", 404, None, dt.datetime(2026, 7, 20, 1)))
        _land(spark.createDataFrame(rows, schemas.LISTING_PAGES), landing, f"part{minute}")
        target = incremental_pipeline(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), root)
        assert {(r.run_id, r.reason) for r in target.violations().collect()} == {(run, x) for x in reasons} | {(other, "bad_status")}
        assert target.fact().count() == (3 if not reasons else 0)


def test_alerts_in_any_order_and_after_restarts(spark, scratch):
    """Made-up landings around 2026-03: a missed day, one saved later, one with no landing, and late news."""
    landing, state = os.path.join(scratch, "landing"), os.path.join(scratch, "state")

    def land(name, *rows):
        pages = [(run, "u", status, "<p>" if status == 200 else None, dt.datetime.fromisoformat(at + "+00:00")) for run, status, at in rows]
        _land(spark.createDataFrame(pages, schemas.LISTING_PAGES), landing, name)
        found = jobs.missing_run_alerts(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), state)
        return {(r.missed_date.day, r.failed_landings, r.recovered_at and r.recovered_at.day) for r in found.collect()}

    first = ("20260301_080000", 200, "2026-03-01T08:00:00")
    assert land("a", first, first, ("20260302_080000", 503, "2026-03-02T08:00:00"), ("yesterday", 200, "2026-04-01T00:00:00")) == set()
    assert land("b", ("20260304_080000", 500, "2026-03-04T00:00:00")) == {(2, 1, None)}
    assert land("c", ("20260302_080000", 200, "2026-03-05T00:00:00")) == {(2, 1, 5), (3, 0, None)}
    assert land("d", ("20260303_090000", 200, "2026-03-04T23:59:59")) == {(2, 1, 5)}  # fetched in time, arrived late
    log = jobs.UpdateLog(f"{state}/alerts", jobs.ALERT, ["missed_date"])
    before = sorted(os.listdir(log.path))
    assert {r.missed_date.day for r in jobs.missing_run_alerts(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), state).collect()} == {2}
    assert sorted(os.listdir(log.path)) == before


def test_incremental_replays_a_batch_after_a_crash(spark, sf001, scratch):
    """A batch whose commit was never recorded is run again on restart and changes nothing."""
    pages = tables.listing_pages(spark, sf001)
    landing = os.path.join(scratch, "landing")
    root = os.path.join(scratch, "inc")
    _land(pages, landing, "all")
    first = incremental_pipeline(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), root).fact().collect()
    # Simulate a stop after the batch's output was written but before its commit was recorded.
    commits = os.path.join(root, "checkpoint", "commits")
    last = max(int(f) for f in os.listdir(commits) if f.isdigit())
    os.remove(os.path.join(commits, str(last)))
    if os.path.exists(os.path.join(commits, f".{last}.crc")):
        os.remove(os.path.join(commits, f".{last}.crc"))
    again = incremental_pipeline(file_stream(spark, landing + "/*", schemas.LISTING_PAGES), root)
    _same(again.fact().collect(), first)
    assert os.path.exists(os.path.join(commits, str(last)))


def test_update_log_snapshots_keep_the_same_state(spark, scratch):
    from pyspark.sql.types import LongType, StringType, StructField, StructType

    from shelflake.streaming.sinks import UpdateLog

    schema = StructType([StructField("k", StringType()), StructField("v", LongType())])
    plain = UpdateLog(os.path.join(scratch, "plain"), schema, ["k"], snapshot_every=1000)
    snapped = UpdateLog(os.path.join(scratch, "snapped"), schema, ["k"], snapshot_every=3)
    for batch_id in range(8):
        rows = [(f"k{(batch_id * 3 + i) % 7}", batch_id * 10 + i) for i in range(3)]
        batch = spark.createDataFrame(rows, schema)
        plain.write(batch, batch_id)
        snapped.write(batch, batch_id)
    assert os.path.isdir(os.path.join(scratch, "snapped_snapshots"))
    _same(snapped.current(spark).collect(), plain.current(spark).collect())
    _same(snapped.current(spark, before_batch=5).collect(), plain.current(spark, before_batch=5).collect())


def test_streams_read_tables_of_several_files(spark, sf001, scratch):
    tables.listing_pages(spark, sf001).repartition(3).write.parquet(os.path.join(scratch, "listing_pages.parquet"))
    whole = stream_queries.streaming_daily_landings(spark, sf001).collect()
    _same(stream_queries.streaming_daily_landings(spark, scratch).collect(), whole)
    assert whole
