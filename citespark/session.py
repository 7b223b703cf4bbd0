"""Session settings the jobs are written for, and the shared checkpoint folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job assumes: UTC timestamps, adaptive execution with skew
# splitting and partition coalescing, Arrow for the few pandas steps.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = None, app_name: str = "citespark", **conf: str) -> SparkSession:
    """A session with the recommended settings; ``conf`` adds or overrides settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir`` (or the
    context's checkpoint folder when one was set at run time).

    Jobs write intermediate tables, stream progress and upserted tables under
    it, so they survive the loss of any executor.  Without such a setting they go
    beside the session's tables, in its warehouse folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or f"{spark.conf.get('spark.sql.warehouse.dir')}/citespark-checkpoints").rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh folder under the checkpoint root for one run of a job."""
    return f"{checkpoint_root(spark)}/{name}/{uuid.uuid4().hex}"


def lasting_path(spark: SparkSession, name: str, source: str) -> str:
    """The folder under the checkpoint root where a job keeps its progress over ``source`` from run to run."""
    return f"{checkpoint_root(spark)}/{name}/{hashlib.sha256(source.rstrip('/').encode()).hexdigest()[:32]}"


def materialize(df, name: str):
    """Write ``df`` as a Parquet table under the checkpoint root and read it back.

    Used for intermediate tables that several later steps read: the plan of
    every later step starts from the written table (short lineage, exact
    size statistics for join planning), and a lost executor costs a re-read
    rather than a recomputation of everything upstream.
    """
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can read."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def state_of_files(spark: SparkSession, paths: list[str]) -> str:
    """A digest that changes when a file is added to, removed from or rewritten in any of ``paths``."""
    jvm = spark.sparkContext._jvm
    seen = []
    for path in paths:
        p = jvm.org.apache.hadoop.fs.Path(path)
        fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        size, status = fs.getContentSummary(p), fs.getFileStatus(p)
        seen.append((path, size.getLength(), size.getFileCount(), status.getModificationTime()))
    return hashlib.sha256(repr(seen).encode()).hexdigest()[:32]


def kept(spark: SparkSession, name: str, key: str, build):
    """The table that ``build()`` gives, written once under the checkpoint root for each ``key`` and
    read back by every later run.

    ``key`` must name everything the table depends on.  A run that fails leaves an
    unfinished copy that no reader takes; runs at the same time may write one each.
    """
    folder = f"{checkpoint_root(spark)}/{name}/{key}"
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{folder}/*/_SUCCESS")
    found = done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(done)
    if found:
        return spark.read.parquet(min(f.getPath().getParent().toString() for f in found))
    path = f"{folder}/{uuid.uuid4().hex}"
    build().write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
