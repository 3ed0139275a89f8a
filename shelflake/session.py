"""Session settings the library relies on, and where jobs keep their working data."""

from __future__ import annotations

import math
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every job assumes: UTC wall clock (run ids are UTC), ANSI casts so a bad strict cast
# fails loudly, AQE for runtime re-planning and skew splitting, and sub-key co-partitioning so a
# table already clustered by run_id is joined on (run_id, key) without a second shuffle.
CORE_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    # Lists repeat the same books and days, so their files are far smaller than their rows.  Without this
    # factor Spark takes a table of millions of rows for a small one and sends it whole to every executor.
    "spark.sql.sources.fileCompressionFactor": "10.0",
    # For the same reason a task gets fewer bytes of files than usual, and Python fewer bytes of pages at once.
    "spark.sql.files.maxPartitionBytes": "16m",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.parquet.compression.codec": "zstd",
    # Task commits move files straight into the job's staging folder; with dynamic partition
    # overwrite the runs only become visible when the job commits, so this stays safe.
    "spark.hadoop.mapreduce.fileoutputcommitter.algorithm.version": "2",
}

#: Runs whose folders one task writes: the most, and so many at least while there are tasks enough for all cores.
RUNS_PER_TASK = 1000
LEAST_RUNS_PER_TASK = 100


def build_session(master: str | None = None, app_name: str = "shelflake", shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with :data:`CORE_CONF` applied."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(CORE_CONF)
    conf["spark.ui.enabled"] = "false"
    conf["spark.ui.showConsoleProgress"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_core_conf(spark)
    return spark


def apply_core_conf(spark: SparkSession) -> None:
    """Apply the runtime-settable part of :data:`CORE_CONF` to an existing session."""
    for key, value in CORE_CONF.items():
        if key.startswith("spark.hadoop.") or spark.conf.get(key, None) == value:
            continue
        try:
            spark.conf.set(key, value)
        except Exception:  # static settings of a session that is already running
            pass


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``, where checkpoints and scratch data go.

    The setting must be given when the session is built, and on a cluster it must name storage
    that the Spark driver and all executors share.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder when building the Spark session")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def share_package(spark: SparkSession) -> None:
    """Let Python workers import this package from the folder it was loaded from.

    Needed where the package is neither installed nor shipped with the job; a folder that an executor
    does not have is ignored there.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    environment = spark.sparkContext.environment
    paths = [p for p in environment.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the checkpoint root for one job's lake or state."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def run_partitions(df: DataFrame) -> int:
    """Partitions for rows about to be written one folder per run: one for each RUNS_PER_TASK runs.

    Writing a folder per run costs file-system operations rather than bytes, so the number follows
    the number of runs, at every size.  Few runs are dealt to all cores.
    """
    runs = df.agg(F.approx_count_distinct("run_id", 0.02)).first()[0]
    cores = 2 * df.sparkSession.sparkContext.defaultParallelism
    return max(1, math.ceil(runs / RUNS_PER_TASK), min(cores, math.ceil(runs / LEAST_RUNS_PER_TASK)))


def hadoop_path(spark: SparkSession, path: str) -> tuple[object, object]:
    """A Hadoop path and its file system."""
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target, target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def local_path(spark: SparkSession, path: str) -> str | None:
    """The plain path of a folder that all machines have mounted; None if it is in another store."""
    target, files = hadoop_path(spark, path)
    return target.toUri().getPath() if files.getUri().getScheme() == "file" else None


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of what a folder holds; none if it does not exist."""
    target, files = hadoop_path(spark, path)
    return [s.getPath().getName() for s in files.listStatus(target)] if files.exists(target) else []


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path is a folder, on any file system that Spark reads."""
    target, files = hadoop_path(spark, path)
    return files.exists(target) and files.getFileStatus(target).isDirectory()


def table_path(sf_dir: str, table: str) -> str:
    """Path of one Parquet table inside a folder of tables."""
    return os.path.join(sf_dir, f"{table}.parquet")
