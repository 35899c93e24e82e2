"""Session construction and shared storage locations.

Jobs that write (sinks, manifests, catalog tables, stream checkpoints) need a folder that
every executor can reach.  On a cluster that is the folder named by ``spark.checkpoint.dir``;
the helpers here read it from the running session and only create a local one when the
session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid
from contextlib import contextmanager

from pyspark.sql import SparkSession

LOCAL_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "tallyspark") -> SparkSession:
    """A local session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in LOCAL_DEFAULTS.items():
        builder = builder.config(key, value)
    builder = (builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
               .config("spark.driver.memory", os.environ.get("TALLYSPARK_DRIVER_MEMORY", "8g")))
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's shared checkpoint folder.

    A local folder is created only for a local-mode session that names none; a cluster
    session must name a folder every executor can reach in ``spark.checkpoint.dir``.
    """
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    current = sc.getCheckpointDir()
    if current:
        return current
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder shared by all executors")
    local = tempfile.mkdtemp(prefix="tallyspark-ckpt-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir()


def shared_root(spark: SparkSession) -> str:
    """The shared folder under which jobs keep their own tables and stream checkpoints."""
    sc = spark.sparkContext
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    ckpt = ensure_checkpoint_dir(spark)
    return os.path.dirname(ckpt.rstrip("/"))


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the shared root."""
    return f"{shared_root(spark)}/tallyspark-runs/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def session_settings(spark: SparkSession, values: dict[str, str]):
    """Session settings for the length of a block."""
    before = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


@contextmanager
def quick_listing(spark: SparkSession):
    """List folders with a few tasks for each core while the block lasts.

    By default Spark starts one task for each file or folder it lists, which takes far longer than the
    listing itself where there are many small files.  Up to a few hundred are listed without any task.
    Where their blocks lie is not asked for: that is half of what a listing sends to the driver.
    """
    discovery = "spark.sql.sources.parallelPartitionDiscovery"
    with session_settings(spark, {f"{discovery}.parallelism": str(4 * spark.sparkContext.defaultParallelism),
                                  f"{discovery}.threshold": "256", "spark.sql.sources.ignoreDataLocality": "true"}):
        yield


@contextmanager
def small_files(spark: SparkSession):
    """Let a task read some 250 small files, not 32, while the block lasts.

    Spark counts each file as 4 MB more than it holds.  With files of a few rows the tasks then cost more than
    what they read, and each leaves a small file of its own.  Every core still gets its share.
    """
    with session_settings(spark, {"spark.sql.files.openCostInBytes": str(512 * 1024)}):
        yield


@contextmanager
def few_partitions(spark: SparkSession):
    """Start streams that shuffle into two partitions for each core, or fewer if the session asks for fewer.

    Sessions set their shuffle partitions for whole tables, but a batch of a stream is small.  Each further
    partition costs it a task in every step, and files to read and commit where the stream keeps state.
    """
    key = "spark.sql.shuffle.partitions"
    most = max(8, 2 * spark.sparkContext.defaultParallelism)
    with session_settings(spark, {key: str(min(int(spark.conf.get(key)), most))}):
        yield
