"""Session helpers: a tuned builder and the shared folder for persisted state."""

from __future__ import annotations

import logging
import os
import tempfile
import uuid

from pyspark.sql import SparkSession

log = logging.getLogger(__name__)

# Settings every job relies on: UTC wall clock (date keys are UTC midnights),
# ANSI casts (bad decimals and dates must fail a load), adaptive execution for
# runtime partition coalescing and skew handling.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.sql.variant.allowDuplicateKeys": "true",  # JSON readers commonly let the last of repeated keys win
    "spark.sql.execution.arrow.pyspark.enabled": "true",
}


def build_session(master: str | None = "local[*]", shuffle_partitions: int | None = None, app: str = "starmart") -> SparkSession:
    """Create (or reuse) a session with the settings the library expects.

    ``master=None`` leaves the master to whatever launches the job (spark-submit).
    The number of shuffle partitions is the cluster's own unless given; a local
    session gets 8.
    """
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    if shuffle_partitions is None and (master or "").startswith("local"):
        shuffle_partitions = 8
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    builder = builder.config("spark.ui.enabled", "false")
    for key, value in SESSION_SETTINGS.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Set the runtime settings on an existing session (all are SQL confs)."""
    for key, value in SESSION_SETTINGS.items():
        spark.conf.set(key, value)


def state_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and persisted tables.

    On a cluster this is ``spark.checkpoint.dir``, which must name storage
    every executor can reach; without it the job stops here. Only a local
    session gets a private folder instead, registered as the checkpoint dir.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    try:
        sc = spark.sparkContext
    except Exception:  # a remote session exposes no SparkContext
        sc = None
    if not root and sc is not None:
        root = sc.getCheckpointDir()
    if not root:
        if not spark.conf.get("spark.master", "").startswith("local") or spark.conf.get("spark.master").startswith("local-cluster"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        root = tempfile.mkdtemp(prefix="starmart-")
        log.warning("spark.checkpoint.dir is unset; using local folder %s", root)
    if sc is not None and not sc.getCheckpointDir():
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unused folder under the state root for one run of a job."""
    return f"{state_root(spark)}/starmart/{label}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of a Parquet table ``name`` inside folder ``base``."""
    return os.path.join(base, f"{name}.parquet")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever storage the path names; other failures raise."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jvm_path)


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders directly inside ``path``; none if it is missing."""
    if not path_exists(spark, path):
        return []
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return [f.getPath().getName() for f in jvm_path.getFileSystem(spark._jsc.hadoopConfiguration()).listStatus(jvm_path)]
