"""Session helpers: shared work and checkpoint folders.

Jobs that write intermediate or output tables need a folder every executor can reach. The
cluster names one in ``spark.checkpoint.dir``; jobs read that setting from the session. Only a
local session with no setting gets a private folder, which is what tests and single-machine
runs use. A cluster session without the setting is an error, because a machine-local folder
would not survive the loss of an executor.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, making sure Spark's checkpoint dir is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None) or sc.getConf().get(CHECKPOINT_CONF, None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_CONF} to a folder shared by the cluster before running this job"
            )
        configured = tempfile.mkdtemp(prefix="ledgerline-checkpoint-")
    sc.setCheckpointDir(configured)
    return (sc.getCheckpointDir() or configured).rstrip("/")


def ensure_workers_import(spark: SparkSession) -> None:
    """Let Python workers import this package when it runs from a source folder.

    Jobs whose tasks run Python (pandas batches) call this first. An installed package is
    already importable and the call changes nothing.
    """
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    env = spark.sparkContext.environment
    paths = [p for p in env.get("PYTHONPATH", "").split(os.pathsep) if p]
    if root not in paths:
        env["PYTHONPATH"] = os.pathsep.join([root, *paths])


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of job ``name`` inside the shared checkpoint folder.

    The folder outlives the call, because returned DataFrames read from it lazily.
    """
    return f"{checkpoint_root(spark)}/work/{name}-{uuid.uuid4().hex[:12]}"


def local_session(app_name: str = "ledgerline", cores: str = "*", shuffle_partitions: int = 8) -> SparkSession:
    """A local session configured for these jobs: AQE on, UTC, no web UI."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app_name)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
