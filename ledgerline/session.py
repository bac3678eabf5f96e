"""Session helpers: a tuned local session for tests and tools, and the shared work folder.

Jobs that store tables, checkpoints or stream progress keep them under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system such as HDFS or an object
store). Nothing is written to a machine-local temporary folder unless the session runs in
local mode and names no checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

_LOCAL_FALLBACK: dict[str, str] = {}


def build_session(master: str = "local[8]", shuffle_partitions: int = 8, app: str = "ledgerline",
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs are tuned for."""
    builder = (
        SparkSession.builder.master(master)
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.streaming.stateStore.providerClass",
                "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
    )
    for key, value in (extra or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def work_root(spark: SparkSession) -> str:
    """Return the shared folder for tables, checkpoints and stream progress.

    Reads ``spark.checkpoint.dir`` (or the context's checkpoint folder). A local-mode session
    without one gets a fresh scratch folder; a cluster session without one is an error,
    because executors on other hosts could not see a local folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
        if root:
            root = root.rsplit("/", 1)[0]
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running ledgerline jobs")
        app_id = spark.sparkContext.applicationId
        if app_id not in _LOCAL_FALLBACK:
            _LOCAL_FALLBACK[app_id] = tempfile.mkdtemp(prefix="ledgerline-")
        root = _LOCAL_FALLBACK[app_id]
        spark.sparkContext.setCheckpointDir(os.path.join(root, "rdd-checkpoints"))
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root.rstrip("/") + "/rdd-checkpoints")
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder under the work root for one run of ``job``."""
    return f"{work_root(spark)}/ledgerline/{job}-{uuid.uuid4().hex[:12]}"


def run_suffix() -> str:
    """A short unique suffix for names created by one run."""
    return uuid.uuid4().hex[:10]
