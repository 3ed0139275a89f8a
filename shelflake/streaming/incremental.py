"""Incremental pipeline: newly landed pages flow through Bronze, Silver and Gold as a stream.

Each micro-batch keeps, per run, its latest landing in the batch, drops landings not newer than
the run's last processed landing (so replays and stale refetches do nothing), runs the
end-to-end pipeline over the rest with run-level overwrite, and records every processed landing
in a run registry.  Readers see a run's output only while the registry's latest landing of that
run was accepted, so a refetch that fails its checks withdraws the run without deleting files.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from shelflake import schemas
from shelflake.plans import stages
from shelflake.streaming.sinks import UpdateLog, _exists, drain

REGISTRY = StructType([
    StructField("run_id", StringType()), StructField("fetched_at", TimestampType()),
    StructField("accepted", BooleanType())])
VIOLATION_LOG = StructType([StructField("run_id", StringType()), StructField("fetched_at", TimestampType()),
                            StructField("reason", StringType()), StructField("cards", LongType())])


@dataclass
class IncrementalLake:
    """The lake written by :func:`incremental_pipeline` and the registry that masks it."""

    root: str
    query: object = None

    @property
    def lake_root(self) -> str:
        return f"{self.root}/lake"

    def registry(self) -> UpdateLog:
        return UpdateLog(f"{self.root}/registry", REGISTRY, ["run_id"])

    def violation_log(self) -> UpdateLog:
        return UpdateLog(f"{self.root}/violations", VIOLATION_LOG, ["run_id", "fetched_at", "reason"])

    def accepted_runs(self, spark) -> DataFrame:
        current = self.registry().current(spark)
        return current.where(F.col("accepted")).select("run_id")

    def layer(self, table: str) -> DataFrame:
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        if not _exists(spark, f"{self.lake_root}/{table}"):
            schema = {"bronze": schemas.BRONZE, "silver": schemas.SILVER, **schemas.GOLD}[table]
            return spark.createDataFrame([], schema)
        return stages.read_layer(spark, self.lake_root, table).join(self.accepted_runs(spark), "run_id", "left_semi")

    def fact(self) -> DataFrame:
        return self.layer("fact_ranking")

    def violations(self) -> DataFrame:
        """`run_id, fetched_at, reason, cards` of the runs whose latest landing was rejected."""
        from pyspark.sql import SparkSession

        spark = SparkSession.getActiveSession()
        return self.violation_log().current(spark).join(self.registry().current(spark), ["run_id", "fetched_at"], "left_semi")


def incremental_pipeline(pages_stream: DataFrame, root: str, every: str | None = None) -> IncrementalLake:
    """Drain ``pages_stream`` through the pipeline into ``root``; safe to call again later.

    With ``every`` (a trigger interval) the stream keeps running in the background instead.
    """
    spark = pages_stream.sparkSession
    target = IncrementalLake(root)
    registry = target.registry()
    violation_log = target.violation_log()

    def process(batch: DataFrame, batch_id: int) -> None:
        # Parse first (page bodies stay where they were read), one checked row per run.
        latest = stages.checked_pages(batch, check_prices=True)
        # As of the earlier batches only: a replay of this batch must redo exactly the same runs.
        seen = (registry.current(spark, before_batch=batch_id)
                .select("run_id", F.col("fetched_at").alias("__seen")))
        checked = (latest.join(seen, "run_id", "left")
                   .where(F.col("__seen").isNull() | (F.col("fetched_at") > F.col("__seen"))).drop("__seen"))
        stages.run_checked(checked, target.lake_root)
        registry.write(checked.select("run_id", "fetched_at", (F.size("reasons") == 0).alias("accepted")), batch_id)
        violation_log.write(checked.select("run_id", "fetched_at", F.explode("reasons").alias("reason"),
                                           F.col("checked_cards").alias("cards")), batch_id)

    target.query = drain(pages_stream.select(*[f.name for f in schemas.LISTING_PAGES.fields]), f"{root}/checkpoint",
                         process, output_mode="append", every=every)
    return target
