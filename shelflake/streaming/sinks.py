"""Stream sources and an idempotent, replay-safe keyed sink."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from shelflake.session import apply_core_conf, is_folder, table_path


def file_stream(spark: SparkSession, folder: str, schema: StructType, table: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``folder`` as a stream, or one table of that folder.

    A table ``<table>.parquet`` that is a folder of part files is streamed itself; one that is a
    single file is picked by name, because a stream reads folders only.
    """
    apply_core_conf(spark)
    reader = spark.readStream.schema(schema)
    if table is not None:
        path = table_path(folder, table)
        if is_folder(spark, path):
            folder = path
        else:
            reader = reader.option("pathGlobFilter", f"{table}.parquet")
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


class UpdateLog:
    """Keeps the rows of an update-mode stream under ``path/batch_id=N``.

    Writing a batch overwrites its own ``batch_id`` partition only, so a batch replayed after a
    failure replaces its earlier partial output.  :meth:`current` keeps, per key, the row of the
    latest batch, which in update mode is the key's current aggregate.

    Every ``snapshot_every`` batches the current state is also written as a snapshot, and reads
    start from the latest complete snapshot, so reading the state costs the state's size plus the
    batches since the snapshot, not the whole history of updates.
    """

    def __init__(self, path: str, schema: StructType, keys: list[str], snapshot_every: int = 50) -> None:
        self.path = path.rstrip("/")
        self.schema = schema
        self.keys = keys
        self.snapshot_every = snapshot_every
        self._full = StructType(list(schema.fields) + [StructField("batch_id", LongType(), True)])

    @property
    def snapshots(self) -> str:
        return f"{self.path}_snapshots"

    def write(self, batch: DataFrame, batch_id: int) -> None:
        (batch.select(*[f.name for f in self.schema.fields]).withColumn("batch_id", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(self.path))
        if (batch_id + 1) % self.snapshot_every == 0:
            state = self._rows(batch.sparkSession, batch_id + 1)
            state.write.mode("overwrite").parquet(f"{self.snapshots}/upto={batch_id:012d}")

    def _latest_snapshot(self, spark: SparkSession, before_batch: int | None) -> int | None:
        jvm = spark.sparkContext._jvm
        root = jvm.org.apache.hadoop.fs.Path(self.snapshots)
        fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        if not fs.exists(root):
            return None
        best = None
        for status in fs.listStatus(root):
            name = status.getPath().getName()
            if not name.startswith("upto="):
                continue
            upto = int(name[5:])
            done = fs.exists(jvm.org.apache.hadoop.fs.Path(f"{self.snapshots}/{name}/_SUCCESS"))
            if done and (before_batch is None or upto < before_batch) and (best is None or upto > best):
                best = upto
        return best

    def _rows(self, spark: SparkSession, before_batch: int | None) -> DataFrame:
        """Latest row per key with its batch id, as of the batches before ``before_batch``."""
        values = [f.name for f in self.schema.fields if f.name not in self.keys]
        if not _exists(spark, self.path):
            return spark.createDataFrame([], self._full)
        log = spark.read.schema(self._full).parquet(self.path)
        if before_batch is not None:
            log = log.where(F.col("batch_id") < before_batch)
        upto = self._latest_snapshot(spark, before_batch)
        if upto is not None:
            base = spark.read.schema(self._full).parquet(f"{self.snapshots}/upto={upto:012d}")
            log = base.unionByName(log.where(F.col("batch_id") > upto))
        latest = log.groupBy(*self.keys).agg(F.max_by(F.struct(*values, "batch_id"), "batch_id").alias("__v"))
        return latest.select(*self.keys, *[F.col("__v")[v].alias(v) for v in values + ["batch_id"]])

    def current(self, spark: SparkSession, before_batch: int | None = None) -> DataFrame:
        """Latest row per key, optionally as of the batches before ``before_batch``."""
        return self._rows(spark, before_batch).select(*[f.name for f in self.schema.fields])


def drain(stream: DataFrame, checkpoint: str, on_batch, output_mode: str = "update",
          every: str | None = None) -> StreamingQuery:
    """Run the stream through ``on_batch``.

    By default everything available now is processed in micro-batches and the call returns when
    it is done (a scheduled, restartable batch).  With ``every`` (say ``"10 minutes"``) the query
    keeps running with that trigger interval and is returned still running.
    """
    writer = (stream.writeStream.outputMode(output_mode).foreachBatch(on_batch)
              .option("checkpointLocation", checkpoint))
    if every is not None:
        return writer.trigger(processingTime=every).start()
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)
