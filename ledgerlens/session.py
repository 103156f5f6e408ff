"""Session helpers: a sensible local session and the shared work folder.

Jobs that must write intermediate or final tables (ingest, upserts, saved
models, streaming checkpoints) write under the cluster's shared checkpoint
folder, read from the session setting ``spark.checkpoint.dir``.  Only a local
session without that setting gets a private scratch folder of its own.
"""

from __future__ import annotations

import hashlib
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def local_session(app: str = "ledgerlens", cores: int = 8, shuffle_partitions: int = 8) -> SparkSession:
    """A local session tuned for small data: few shuffle partitions, AQE on, UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    return builder.getOrCreate()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints.

    Reads ``spark.checkpoint.dir``; a local session without it gets a fresh
    private folder, which is then recorded in the session so later calls agree.
    A cluster session without the setting is an error, because a
    machine-local folder is not visible to other executors.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by all executors before running this job"
            )
        root = tempfile.mkdtemp(prefix="ledgerlens-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the shared checkpoint root."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def table_folder(spark: SparkSession, name: str, base_dir: str) -> str:
    """The folder of table ``name`` that is kept for the input tables in ``base_dir``: every run finds what earlier ones left."""
    return os.path.join(checkpoint_root(spark), name, hashlib.sha256(base_dir.encode()).hexdigest()[:16])


def materialize(df):
    """Write ``df`` under the shared checkpoint folder and return the written table.

    Used for intermediate tables that a job reads several times (for example
    the per-feature, per-value statistics of binning): they are computed once,
    survive executor loss as files, and keep later plans short.
    """
    spark = df.sparkSession
    path = run_folder(spark, "materialized")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


class ScratchTables:
    """Intermediate tables of one job with many passes, which takes no more disk than its present pass needs.

    Unlike with ``materialize``, the shuffle files behind a table go as soon as
    it is written, and tables that a later one replaces are removed.
    """

    def __init__(self, spark: SparkSession):
        self._spark, self._paths = spark, []

    def write(self, df):
        """Write ``df`` and return the written table."""
        conf, path = self._spark.conf, run_folder(self._spark, "materialized")
        before = conf.get(SHUFFLE_CLEANUP_CONF, None)
        conf.set(SHUFFLE_CLEANUP_CONF, "true")
        try:
            df.write.parquet(path)
        finally:
            if before is None:
                conf.unset(SHUFFLE_CLEANUP_CONF)
            else:
                conf.set(SHUFFLE_CLEANUP_CONF, before)
        self._paths.append(path)
        return self._spark.read.parquet(path)

    def replace(self, df):
        """Write ``df``, which holds all that is still needed of the tables written so far, and remove those."""
        old, self._paths = self._paths, []
        table = self.write(df)
        for path in map(self._spark.sparkContext._jvm.org.apache.hadoop.fs.Path, old):
            path.getFileSystem(self._spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
        return table
