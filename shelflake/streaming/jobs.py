"""Streaming jobs: latest landing per run, first top-ten run per book, daily landing counts.

Each job keeps its aggregation in Spark's state store (checkpointed under ``state_root``),
emits changed keys in update mode, and logs them with :class:`UpdateLog`; the current result is
the latest logged row per key.  No watermark drops late rows: every row counts however late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from shelflake.functions import runid
from shelflake.streaming.sinks import UpdateLog, drain

LATEST_LANDING = StructType([
    StructField("run_id", StringType()), StructField("url", StringType()), StructField("status", IntegerType()),
    StructField("fetched_at", TimestampType()), StructField("html_bytes", LongType())])

RUN_TOP10 = StructType([StructField("product_id", StringType()), StructField("run_id", StringType()),
                        StructField("rank", LongType())])

DAY_RUN_LANDINGS = StructType([
    StructField("fetch_date", DateType()), StructField("run_id", StringType()), StructField("landings", LongType()),
    StructField("ok_landings", LongType()), StructField("late_landings", LongType())])

DATED_LANDING = StructType([
    StructField("day", DateType()), StructField("run_id", StringType()), StructField("fetched_at", TimestampType()),
    StructField("ok", BooleanType())])

ALERT = StructType([
    StructField("missed_date", DateType()), StructField("failed_landings", LongType()),
    StructField("recovered_at", TimestampType()), StructField("raised", BooleanType())])


def latest_landings(pages_stream: DataFrame, state_root: str) -> DataFrame:
    """Final latest landing of every run (greatest ``fetched_at``), whatever the arrival order."""
    spark = pages_stream.sparkSession
    row = F.struct("url", "status", "fetched_at", F.octet_length("html").cast("long").alias("html_bytes"))
    agg = (pages_stream.groupBy("run_id").agg(F.max_by(row, "fetched_at").alias("l"))
           .select("run_id", "l.url", "l.status", "l.fetched_at", "l.html_bytes"))
    log = UpdateLog(f"{state_root}/latest_landings", LATEST_LANDING, ["run_id"])
    drain(agg, f"{state_root}/checkpoint-latest", log.write)
    return log.current(spark)


def first_top10_runs(cards_stream: DataFrame, state_root: str, cutoff: int = 10) -> DataFrame:
    """Per product: first run (smallest run id) in the top ``cutoff``, its rank there, and the count."""
    spark = cards_stream.sparkSession
    agg = (cards_stream.where(F.col("rank") <= cutoff)
           .groupBy("product_id", "run_id").agg(F.min("rank").alias("rank")))
    log = UpdateLog(f"{state_root}/top10_runs", RUN_TOP10, ["product_id", "run_id"])
    drain(agg, f"{state_root}/checkpoint-top10", log.write)
    pairs = log.current(spark)
    return (pairs.groupBy("product_id")
            .agg(F.min(F.struct("run_id", "rank")).alias("f"), F.count(F.lit(1)).alias("runs_in_top10"))
            .select("product_id", F.col("f.run_id").alias("first_run"), F.col("f.rank").alias("first_rank"),
                    "runs_in_top10"))


def daily_landings(pages_stream: DataFrame, state_root: str, late_hours: float = 24.0) -> DataFrame:
    """Per UTC fetch date: landings, usable landings, late landings, distinct runs."""
    spark = pages_stream.sparkSession
    ok = F.col("status").between(200, 299) & F.col("html").isNotNull()
    t = runid.logical_time("run_id")
    late = t.isNotNull() & ((F.unix_micros("fetched_at") - F.unix_micros(t)) > F.lit(int(late_hours * 3.6e9)))
    agg = (pages_stream.select(F.to_date("fetched_at").alias("fetch_date"), "run_id",
                               ok.cast("long").alias("ok"), late.cast("long").alias("late"))
           .groupBy("fetch_date", "run_id")
           .agg(F.count(F.lit(1)).alias("landings"), F.sum("ok").alias("ok_landings"),
                F.sum("late").alias("late_landings")))
    log = UpdateLog(f"{state_root}/day_run_landings", DAY_RUN_LANDINGS, ["fetch_date", "run_id"])
    drain(agg, f"{state_root}/checkpoint-daily", log.write)
    per = log.current(spark)
    return per.groupBy("fetch_date").agg(
        F.sum("landings").alias("landings"), F.sum("ok_landings").alias("ok_landings"),
        F.sum("late_landings").alias("late_landings"), F.count(F.lit(1)).alias("runs"))


def missed_days(landings: DataFrame) -> DataFrame:
    """Days without a usable landing in time: ``missed_date, failed_landings, recovered_at``.

    ``landings``: ``day, run_id, fetched_at, ok``, each once.  A day's deadline is 24 hours after it ends.  The
    latest fetch is the clock: days count from the first one with a landing to the last whose deadline it passed,
    whether anything of them landed or not.
    """
    deadline = F.date_add("day", 2).cast("timestamp")
    in_time = F.col("fetched_at") < deadline
    days = landings.groupBy("day").agg(
        F.max(F.col("ok") & in_time).alias("met"), F.count(F.when(in_time, 1)).alias("failed_landings"),
        F.min(F.when(F.col("ok") & ~in_time, F.col("fetched_at"))).alias("recovered_at"))
    span = landings.agg(F.min("day").alias("first"), F.date_sub(F.to_date(F.max("fetched_at")), 2).alias("last"))
    calendar = span.where("first <= last").select(F.explode(F.sequence("first", "last")).alias("missed_date"))
    return (calendar.join(days, F.col("missed_date") == F.col("day"), "left").where(~F.coalesce("met", F.lit(False)))
            .select("missed_date", F.coalesce("failed_landings", F.lit(0)).cast("long").alias("failed_landings"), "recovered_at"))


def missing_run_alerts(pages_stream: DataFrame, state_root: str, every: str | None = None) -> DataFrame:
    """Alerts for days on which no usable page landed in time, raised as soon as their deadline has passed.

    Landings are kept once each in Spark's state store.  After every micro-batch the alerts are worked out anew
    and only changes are logged: a new alert, other figures of one, or its withdrawal when a landing fetched in
    time arrives late in the stream.  A batch that is run again after a stop replaces its own changes, so no
    alert is lost or raised twice.  Returns the alerts that stand now, see :func:`missed_days`.
    """
    spark = pages_stream.sparkSession
    ok = F.col("status").between(200, 299) & F.col("html").isNotNull()
    seen = (pages_stream.select(runid.logical_date("run_id").alias("day"), "run_id", "fetched_at", ok.alias("ok"))
            .where("day is not null").groupBy("day", "run_id", "fetched_at").agg(F.max("ok").alias("ok")))
    landings = UpdateLog(f"{state_root}/dated_landings", DATED_LANDING, ["run_id", "fetched_at"])
    alerts = UpdateLog(f"{state_root}/alerts", ALERT, ["missed_date"])

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        landings.write(batch, batch_id)
        now = missed_days(landings.current(spark, before_batch=batch_id + 1)).withColumn("raised", F.lit(True))
        before = alerts.current(spark, before_batch=batch_id).where("raised")
        gone = before.join(now, "missed_date", "left_anti").withColumn("raised", F.lit(False))
        alerts.write(now.exceptAll(before).unionByName(gone), batch_id)

    drain(seen, f"{state_root}/checkpoint-alerts", on_batch, every=every)
    return alerts.current(spark).where("raised").drop("raised")
